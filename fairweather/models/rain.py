"""Predict whether it rained on days without a precipitation measurement, using the day's other readings."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from fairweather.plans.daily import STATION_DAY_KEY, read_clean_days
from fairweather.sources.scratch import (
    materialize,
    create_scratch_folder,
    temporary_folder,
)

log = logging.getLogger(__name__)

# Columns the model requires from the cleaned daily data, in addition to the date.
INPUT_COLUMNS = [
    "lat",
    "temp_mean",
    "temp_max",
    "temp_min",
    "dewp",
    "slp",
    "visib",
    "wdsp",
    "mxspd",
]

# Rain predictors, centred and scaled so that typical values fall roughly within [-1, 1].
_FEATURE_EXPRESSIONS = {
    "dryness": "(temp_mean - dewp - 4) / 2.5",
    "daily_range": "(temp_max - temp_min - 10) / 3.5",
    "pressure": "(slp - 1015) / 8",
    "visibility": "(visib - 9) / 3.5",
    "wind": "(wdsp - 6) / 3.5",
    "peak_wind": "(mxspd - 10) / 6",
    "warmth": "(temp_mean - 12) / 8",
    "winter": "cos(dayofyear(obs_date) * 2 * pi() / 365.25) * sign(lat)",
}

# Clip features to this magnitude so that a spike in one sensor cannot dominate the prediction.
_FEATURE_CLIP_LIMIT = 4

# Bytes of materialized input per task. Training caches the features in memory, at several times this size.
_FIT_TASK_BYTES = 16 << 20


def fit_rain_model(days: DataFrame) -> PipelineModel:
    """Fit a logistic regression on cleaned daily records with a non-null ``rained`` label.

    Missing features are imputed with zero and flagged in an indicator column.
    """
    features = {}
    for name, feature_expr in _FEATURE_EXPRESSIONS.items():
        features[f"{name}_value"] = (
            f"greatest(-{_FEATURE_CLIP_LIMIT}, least({_FEATURE_CLIP_LIMIT}, coalesce({feature_expr}, 0)))"
        )
        features[f"{name}_missing"] = f"double({feature_expr} IS NULL)"
    columns = ", ".join(
        f"{expression} AS {name}" for name, expression in features.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4),
    ]
    *feature_stages, classifier = (
        Pipeline(stages=stages)
        .fit(days.selectExpr("*", "double(rained) AS label"))
        .stages
    )
    return PipelineModel(
        [*feature_stages, _strip_training_summary(days.sparkSession, classifier)]
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Drop the training summary by saving and reloading the model.

    The summary references the session, which cannot be serialized to tasks once it has observed any query's metrics.
    """
    with temporary_folder(spark) as folder:
        model.save(f"{folder}/model")
        return LogisticRegressionModel.load(f"{folder}/model")


def predict_rain(model: PipelineModel, days: DataFrame) -> DataFrame:
    """Append ``rain_probability``, which is never null."""
    return model.transform(days).select(
        *days.columns, vector_to_array("probability")[1].alias("rain_probability")
    )


def classify_days(days: DataFrame, model_dir: str, test_from: int = 2018) -> DataFrame:
    """Train on the labelled days before ``test_from``, save the model, and score all other days.

    ``model_dir`` must not already exist. The model can be reloaded with ``PipelineModel.load(model_dir)``.
    """
    labelled = materialize(
        days.selectExpr(*STATION_DAY_KEY, *INPUT_COLUMNS, "prcp > 0 AS rained"),
        _FIT_TASK_BYTES,
    )
    training_filter = f"rained IS NOT NULL AND obs_date < DATE '{test_from}-01-01'"
    training_df = labelled.where(training_filter)
    scoring_df = labelled.where(f"NOT ({training_filter})")
    if training_df.isEmpty():
        log.warning(
            "No precipitation was measured before %d, so there is no model and all odds are even",
            test_from,
        )
        predictions = scoring_df.selectExpr("*", "0.5D AS rain_probability")
    else:
        model = fit_rain_model(training_df)
        model.save(model_dir)
        predictions = predict_rain(model, scoring_df)
    return predictions.select(*STATION_DAY_KEY, "rained", "rain_probability")


def rain_day_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the probability of rain for every day from 2018 onward, and for earlier days without a measurement."""
    return classify_days(
        read_clean_days(spark, data_dir),
        f"{out_dir or create_scratch_folder(spark)}/rain_day_classifier",
    )
