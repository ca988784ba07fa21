"""Climate zones: stations clustered by their mean weather instead of by department."""

import warnings

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairweather.functions.expressions import literal, named_columns
from fairweather.operators.aggregate import aggregate_by_spec
from fairweather.operators.columns import derive_columns
from fairweather.plans.daily import read_clean_days
from fairweather.sources.scratch import materialize

FEATURES = ["temp_mean", "daily_range", "wdsp"]

# Accept a clustering if no zone is empty and at most this fraction of the variance is unexplained. Otherwise restart.
_MAX_UNEXPLAINED_VARIANCE = 0.6
_MAX_STARTS = 8


def build_station_features(days: DataFrame, min_days: int = 30) -> DataFrame:
    """Average ``FEATURES`` per station over days with no missing feature. Drop stations with fewer than ``min_days`` such days."""
    complete_days = derive_columns(days, daily_range="temp_max - temp_min").dropna(
        subset=FEATURES
    )
    means = aggregate_by_spec(
        complete_days, ["station"], dict.fromkeys(FEATURES, "avg"), days="count(*)"
    )
    return means.where(f"days >= {min_days}").drop("days")


def assign_zones(stations: DataFrame, zones: int = 5) -> DataFrame:
    """Append ``zone`` using k-means on the standardised features. Constant features are ignored."""
    stations = materialize(stations)
    stat_exprs = {
        name: f"struct(avg({name}) AS mean, stddev_pop({name}) AS sd)"
        for name in FEATURES
    }
    stats = stations.agg(*named_columns(stations="count(*)", **stat_exprs)).first()
    feature_cols = [name for name in FEATURES if (stats[name].sd or 0) > 1e-9]
    if not feature_cols:
        return derive_columns(stations, zone="0")
    z_scores = ", ".join(
        f"({name} - {literal(stats[name].mean)}) / {literal(stats[name].sd)}"
        for name in feature_cols
    )
    points = stations.withColumn(
        "features", array_to_vector(F.expr(f"array({z_scores})"))
    )
    return (
        _fit_kmeans(points, zones, total_squares=stats.stations * len(feature_cols))
        .transform(points)
        .drop("features")
    )


def _fit_kmeans(points: DataFrame, zones: int, total_squares: float) -> KMeansModel:
    attempts = []
    for seed in range(_MAX_STARTS):
        # Each extra initialisation step can separate stations that were too close together for the earlier steps.
        model = KMeans(
            k=zones,
            predictionCol="zone",
            seed=seed,
            initSteps=2 + seed,
            tol=0.002,
            maxIter=300,
        ).fit(points)
        num_empty = zones - sum(size > 0 for size in model.summary.clusterSizes)
        unexplained_ratio = model.summary.trainingCost / total_squares
        if unexplained_ratio < 1e-20 or (
            not num_empty and unexplained_ratio <= _MAX_UNEXPLAINED_VARIANCE
        ):
            return model
        attempts.append((num_empty, unexplained_ratio, seed, model))
    num_empty, unexplained_ratio, _, model = min(attempts)
    details = f"leaves {num_empty} zones unused and {unexplained_ratio:.0%} of the variance unexplained"
    warnings.warn(
        f"The stations form no clear zones: the best of {_MAX_STARTS} clusterings {details}",
        stacklevel=3,
    )
    return model


def station_climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every station with at least 30 complete days to one of five climate zones."""
    return assign_zones(build_station_features(read_clean_days(spark, data_dir)))
