"""Predict a department's monthly hotel nights from its recent level, seasonality and weather anomalies.

The model is multiplicative, so it is fitted on a log scale. Level and seasonality use medians because a total drops
sharply whenever one of its series has a gap. The weather effect is a ridge regression pooled across all departments.
"""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.dates import calendar_month, year_of_month
from fairweather.functions.expressions import literal, named_columns
from fairweather.operators.columns import derive_columns
from fairweather.plans.daily import read_clean_months
from fairweather.plans.hotels import read_clean_nights, get_total_nights
from fairweather.plans.tourism import DEPARTMENT_PERIOD_KEY
from fairweather.sources.filesystem import FileSystem
from fairweather.sources.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)

# Normalize rain per station day, since its monthly sum grows with the number of stations.
_WEATHER_FEATURES = {"temp_mean": "temp_mean", "rain": "prcp / days", "wind": "wdsp"}
_SEASON = ["departement", "calendar_month"]


def _weather_effect(coefficients: dict[str, float]) -> str:
    """Build the SQL for the log-scale weather effect, clipped so that outliers at most halve or double the nights."""
    terms = " + ".join(
        f"{literal(coefficient)} * coalesce({name} - normal_{name}, 0)"
        for name, coefficient in coefficients.items()
    )
    return f"greatest(-ln(2), least(ln(2), {terms}))"


@dataclass(frozen=True)
class NightsModel:
    """Seasonal model of hotel nights with a weather adjustment.

    Attributes:
        seasons: Baseline log nights and weather normals per department and calendar month.
        effects: Regression coefficient for each weather feature.
    """

    seasons: DataFrame
    effects: dict[str, float]

    @classmethod
    def fit(cls, history: DataFrame) -> Self:
        """Fit the model on the output of ``build_model_inputs``.

        Every window and median is partitioned by department, so each covers at most one row per month.
        """
        log_history = derive_columns(
            history.repartition("departement"),
            log_nights="log1p(greatest(nights_all, 0))",
        )
        coefficients = _fit_weather_coefficients(log_history)

        year_window = f"OVER (PARTITION BY departement, {year_of_month('ref_month')})"
        season_window = f"OVER (PARTITION BY {', '.join(_SEASON)})"
        normals = {
            f"normal_{name}": f"avg({name}) {season_window}"
            for name in _WEATHER_FEATURES
        }
        recency_rank = (
            "row_number() OVER (PARTITION BY departement ORDER BY ref_month DESC)"
        )
        df = derive_columns(log_history, age=recency_rank, **normals)
        df = derive_columns(
            df, in_usual_weather=f"log_nights - {_weather_effect(coefficients)}"
        )
        df = derive_columns(
            df, swing=f"in_usual_weather - median(in_usual_weather) {year_window}"
        )
        df = derive_columns(df, season=f"median(swing) {season_window}")

        recent_level = "median(IF(age <= 12, in_usual_weather - season, NULL))"
        department_levels = df.groupBy("departement").agg(
            *named_columns(level=recent_level)
        )
        baselines = (
            derive_columns(department_levels, calendar_month="explode(sequence(1, 12))")
            .join(
                df.select(*_SEASON, "season", *normals).dropDuplicates(_SEASON),
                _SEASON,
                "left",
            )
            .selectExpr(*_SEASON, "level + coalesce(season, 0) AS usual", *normals)
        )
        return cls(baselines, coefficients)

    def predict(self, inputs: DataFrame) -> DataFrame:
        """Append ``predicted`` and ``without_weather`` to the output of ``build_model_inputs``.

        Departments not seen during training are dropped.
        """
        log_predictions = {
            "predicted": f"usual + {_weather_effect(self.effects)}",
            "without_weather": "usual",
        }
        prediction_columns = named_columns(
            **{
                name: f"greatest(0, expm1({expression}))"
                for name, expression in log_predictions.items()
            }
        )
        return inputs.join(self.seasons, _SEASON).select(
            *inputs.columns, *prediction_columns
        )

    def save(self, path: str) -> None:
        self.seasons.write.parquet(f"{path}/seasons")
        FileSystem(self.seasons.sparkSession, path).write_json(
            f"{path}/effects.json", self.effects
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            spark.read.parquet(f"{path}/seasons"),
            FileSystem(spark, path).read_json(f"{path}/effects.json"),
        )


def _fit_weather_coefficients(history: DataFrame) -> dict[str, float]:
    """Regress seasonally differenced log nights on seasonally differenced weather features."""

    def seasonal_diff(column: str) -> str:
        return f"{column} - lag({column}) OVER (PARTITION BY {', '.join(_SEASON)} ORDER BY ref_month)"

    weather_diffs = {
        name: f"coalesce({seasonal_diff(name)}, 0)" for name in _WEATHER_FEATURES
    }
    # A total that changes by a factor of 1.5 or more indicates missing data rather than a weather effect.
    differenced = history.select(
        *named_columns(label=seasonal_diff("log_nights"), **weather_diffs)
    ).where("abs(label) < ln(1.5)")
    training_df = materialize(differenced.where("temp_mean <> 0"))
    if training_df.count() < 2 * len(_WEATHER_FEATURES):
        return dict.fromkeys(_WEATHER_FEATURES, 0.0)
    features = VectorAssembler(
        inputCols=list(_WEATHER_FEATURES), outputCol="features"
    ).transform(training_df)
    regression = LinearRegression(regParam=0.01, solver="normal").fit(features)
    return dict(zip(_WEATHER_FEATURES, regression.coefficients.toArray().tolist()))


def build_model_inputs(weather: DataFrame, nights: DataFrame) -> DataFrame:
    """Left join the published totals of hotel nights with the monthly weather features."""
    weather_features = weather.select(
        *DEPARTMENT_PERIOD_KEY, *named_columns(**_WEATHER_FEATURES)
    )
    joined = get_total_nights(nights).join(
        weather_features, DEPARTMENT_PERIOD_KEY, "left"
    )
    return derive_columns(joined, calendar_month=calendar_month("ref_month"))


def backtest_nights(
    weather: DataFrame, nights: DataFrame, model_dir: str, test_from: str = "2018-01"
) -> DataFrame:
    """Fit on the months before ``test_from``, save the model, and predict the later months that have a temperature.

    The test error with and without the weather effect is logged and saved alongside the model as ``test_error.json``.
    """
    spark = weather.sparkSession
    inputs = materialize(build_model_inputs(weather, nights))
    model = NightsModel.fit(inputs.where(f"ref_month < {literal(test_from)}"))
    model.save(model_dir)
    test_df = inputs.where(
        f"ref_month >= {literal(test_from)} AND temp_mean IS NOT NULL"
    )
    predictions = NightsModel.load(spark, model_dir).predict(test_df)
    metrics = predictions.agg(
        *named_columns(
            months="count(*)",
            mean_absolute_error="avg(abs(predicted - nights_all))",
            mean_absolute_error_without_weather="avg(abs(without_weather - nights_all))",
        )
    ).first()
    FileSystem(spark, model_dir).write_json(
        f"{model_dir}/test_error.json", metrics.asDict()
    )
    log.info("Test error of the model in %s: %s", model_dir, metrics.asDict())
    return predictions.select(*DEPARTMENT_PERIOD_KEY, "nights_all", "predicted")


def nights_from_weather_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return actual and predicted hotel nights for 2018 and 2019, using a model trained only on earlier years."""
    model_dir = f"{out_dir or create_scratch_folder(spark)}/nights_from_weather_model"
    return backtest_nights(
        read_clean_months(spark, data_dir),
        read_clean_nights(spark, data_dir),
        model_dir,
    )
