"""Fixed-effects regression of log hotel nights on temperature and rain, with clustered standard errors.

Fixed effects per series and calendar month keep seasonality, and series that start or end, from confounding the weather
effect. Spark aggregates the observations to sufficient statistics per department, residence and month. Coefficients and
standard errors are computed from these, so the size of each fit is bounded by the number of months.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairweather.functions.dates import calendar_month, year_of_month
from fairweather.functions.expressions import named_columns, is_in
from fairweather.functions.numbers import number
from fairweather.measures import TEMPERATURES
from fairweather.operators.arrays import as_matrix, as_numpy
from fairweather.operators.columns import derive_columns, derive_without_inlining
from fairweather.operators.joins import join_summary
from fairweather.operators.months import select_month_columns, unpivot_months
from fairweather.plans.climate import compute_weather_indicators
from fairweather.plans.daily import (
    STATION_DAY_KEY,
    aggregate_by_month,
    tag_daily_weather,
)
from fairweather.plans.hotels import RESIDENCE_KEYS, RESIDENCES, hotel_series_catalog
from fairweather.plans.tourism import DEPARTMENT_PERIOD_KEY
from fairweather.rules import CORRECTED, Rules
from fairweather.sources.scratch import materialize
from fairweather.sources.tables import read_table

TERMS = ["temp_mean", "rain_mm_per_day", "year"]

_MIN_MONTHS = 24
_MIN_DETERMINANT = 1e-6
_EFFECT_SCHEMA = "departement string, residence string, term string, points bigint, months int, effect double, std_error double"


def monthly_weather_features(department_days: DataFrame) -> DataFrame:
    """Return ``temp_mean`` and ``rain_mm_per_day`` per department and month, dropping rows that lack either."""
    days = materialize(
        department_days.select(
            *STATION_DAY_KEY, "departement", "lat", "lon", *TEMPERATURES, "prcp"
        )
    )
    station_months = aggregate_by_month(
        days, ["departement", "station", "lat", "lon"], {"temp_mean": "avg"}
    )
    temperatures = station_months.groupBy(*DEPARTMENT_PERIOD_KEY).agg(
        *named_columns(temp_mean="avg(temp_mean)")
    )
    rain = compute_weather_indicators(days).select(
        *DEPARTMENT_PERIOD_KEY, "rain_mm_per_day"
    )
    return temperatures.join(rain, DEPARTMENT_PERIOD_KEY).dropna()


def fit_effects(
    series: DataFrame, values: DataFrame, weather: DataFrame, rules: Rules = CORRECTED
) -> DataFrame:
    """Estimate the ``effect`` of each of the ``TERMS`` on log nights, per department and residence.

    ``std_error`` is clustered by month. Both are null when the terms are nearly collinear, and groups with fewer than
    24 months produce no rows. Duplicates on either side of the join count as additional ``points``, but are
    pre-aggregated into weights to avoid join fan-out.
    """
    cells = unpivot_months(
        select_month_columns(values, ["idbank"], rules.months), ["idbank"], "cell"
    )
    grouped_nights = (
        derive_without_inlining(cells, "nights", number("cell"))
        .where("nights > 0")
        .groupBy("idbank", "ref_month")
    )
    series_counts = (
        series.where(is_in("residence", RESIDENCES))
        .groupBy("idbank", *RESIDENCE_KEYS)
        .count()
    )
    joined = grouped_nights.agg(
        *named_columns(rows="count(*)", log_nights="avg(ln(nights))")
    ).join(series_counts, "idbank")
    observations = derive_columns(
        join_summary(joined, weather, DEPARTMENT_PERIOD_KEY),
        weight="rows * count",
        year=year_of_month("ref_month"),
    )

    variables = [*TERMS, "log_nights"]
    season_window = f"OVER (PARTITION BY departement, residence, idbank, {calendar_month('ref_month')})"
    total_weight = f"sum(weight) {season_window}"
    deviations = {
        name: f"{name} - sum(weight * {name}) {season_window} / {total_weight}"
        for name in variables
    }
    demeaned = derive_columns(observations, size=total_weight, **deviations).where(
        "size > 1"
    )
    cross_products = ", ".join(
        f"sum(weight * {term} * {variable})" for term in TERMS for variable in variables
    )
    monthly_stats = demeaned.groupBy(*RESIDENCE_KEYS, "ref_month").agg(
        *named_columns(points="sum(weight)", sums=f"array({cross_products})")
    )
    schema = to_arrow_schema(StructType.fromDDL(_EFFECT_SCHEMA))
    return monthly_stats.groupBy(*RESIDENCE_KEYS).applyInArrow(
        lambda group: pa.Table.from_pylist(_fit_least_squares(group), schema),
        _EFFECT_SCHEMA,
    )


def _fit_least_squares(monthly_stats: pa.Table) -> list[dict]:
    """Compute least-squares coefficients and sandwich standard errors from monthly cross products (X'X and X'y)."""
    if len(monthly_stats) < _MIN_MONTHS:
        return []
    cross_products = as_matrix(monthly_stats, "sums").reshape(
        len(monthly_stats), len(TERMS), -1
    )
    num_points = as_numpy(monthly_stats, "points").sum()
    gram_matrix, effects, std_errors = (
        cross_products[:, :, :-1].sum(axis=0),
        [None] * len(TERMS),
        [None] * len(TERMS),
    )
    if np.linalg.det(gram_matrix / num_points) >= _MIN_DETERMINANT:
        effects = np.linalg.solve(gram_matrix, cross_products[:, :, -1].sum(axis=0))
        std_errors = np.linalg.norm(
            np.linalg.solve(gram_matrix, (cross_products @ np.append(effects, -1)).T),
            axis=1,
        )
    group_fields = monthly_stats.select(RESIDENCE_KEYS).to_pylist()[0] | {
        "points": num_points,
        "months": len(monthly_stats),
    }
    return [
        group_fields | {"term": term, "effect": effect, "std_error": std_error}
        for term, effect, std_error in zip(TERMS, effects, std_errors)
    ]


def weather_effect_on_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the relative change in a department's hotel nights per degree, millimetre of daily rain, and year."""
    series = hotel_series_catalog(spark, data_dir, CORRECTED)
    values = read_table(spark, data_dir, "series_values")
    return fit_effects(
        series, values, monthly_weather_features(tag_daily_weather(spark, data_dir))
    )
