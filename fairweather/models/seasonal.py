"""Per-series models for forecasting, gap imputation and seasonal similarity search.

Each series is one row with an array of monthly values, so a task fits thousands of series in a few matrix products.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.dates import month_at_index
from fairweather.functions.expressions import named_columns, is_in
from fairweather.operators.arrays import append_batch_columns, as_list_array, as_matrix
from fairweather.operators.columns import derive_columns, derive_without_inlining
from fairweather.operators.months import month_column, list_months, years_spanned
from fairweather.operators.similar import nearest_vectors
from fairweather.plans.series import build_series_arrays, build_yearly_arrays
from fairweather.rules import CORRECTED, Rules
from fairweather.sources.tables import read_table

# Months that ``impute_series_gaps`` holds out from the model to evaluate imputation accuracy.
HOLDOUT_MONTHS = ("2013-05", "2016-08", "2018-02")

_MIN_OBSERVED_MONTHS = 24
_LEVEL_SMOOTHING_MONTHS = 8
_MAX_YEARLY_GROWTH = 1.25


def _safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, default: float
) -> np.ndarray:
    return np.divide(
        numerator,
        denominator,
        out=np.full(numerator.shape, default),
        where=denominator > 0,
    )


def fit_series(amounts: np.ndarray) -> np.ndarray:
    """Return fitted values for every month of each row. Rows must span whole years and use NaN for missing values.

    The model multiplies an exponential trend, a seasonal factor per calendar month, and a local level smoothed over
    nearby observations. All three are ratios of sums, so zeros are handled safely. Fitted values are bounded below by
    zero or the minimum observed amount, whichever is lower.
    """
    observed = np.isfinite(amounts)
    lower_bound = np.min(amounts, axis=1, keepdims=True, where=observed, initial=0)
    values = np.where(observed, amounts - lower_bound, 0)
    months = np.arange(amounts.shape[1])

    current_sum = (values[:, 12:] * observed[:, :-12]).sum(axis=1)
    lagged_sum = (values[:, :-12] * observed[:, 12:]).sum(axis=1)
    growth = _safe_divide(current_sum, lagged_sum, 1.0).clip(
        1 / _MAX_YEARLY_GROWTH, _MAX_YEARLY_GROWTH
    )
    factors = growth[:, None] ** (months / 12)

    smoothing_kernel = np.exp(
        -np.abs(months[:, None] - months) / _LEVEL_SMOOTHING_MONTHS
    )
    season_mask = ((months[:, None] - months) % 12 == 0).astype(float)

    def apply_local_level(factors: np.ndarray) -> np.ndarray:
        return factors * _safe_divide(
            values @ smoothing_kernel, (factors * observed) @ smoothing_kernel, 0.0
        )

    for _ in range(3):
        factors = factors * _safe_divide(
            values @ season_mask,
            (apply_local_level(factors) * observed) @ season_mask,
            1.0,
        )
    return apply_local_level(factors) + lower_bound


def _fit_eligible_series(
    values: DataFrame, months: list[str], holdout_months: Sequence[str]
) -> DataFrame:
    """Fit the series that have enough observations outside ``holdout_months``.

    Returns ``amounts``, ``fitted`` and ``known``, the indexes of the observations used for training.
    """
    holdout_indexes = [
        _month_index(month, months)
        for month in holdout_months
        if int(month[:4]) in years_spanned(months)
    ]
    observed_indexes_expr = f"filter(sequence(0, size(amounts) - 1), i -> amounts[i] IS NOT NULL AND NOT {is_in('i', holdout_indexes)})"
    series = derive_without_inlining(
        build_series_arrays(values, months), "known", observed_indexes_expr
    ).where(f"size(known) >= {_MIN_OBSERVED_MONTHS}")

    def fit_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        training_amounts = as_matrix(batch, "amounts").copy()
        training_amounts[:, holdout_indexes] = np.nan
        return [as_list_array(fit_series(training_amounts))]

    return append_batch_columns(series, fit_batch, "fitted array<double>")


def _month_index(month: str, months: list[str]) -> int:
    return (int(month[:4]) - years_spanned(months).start) * 12 + int(month[5:]) - 1


def _explode_at_indexes(
    fitted: DataFrame, indexes_expr: str, months: list[str], output_column: str
) -> DataFrame:
    ref_month = month_at_index(f"{years_spanned(months).start * 12} + i")
    return derive_columns(fitted, i=f"explode({indexes_expr})").select(
        "idbank",
        *named_columns(
            ref_month=ref_month, amount="amounts[i]", **{output_column: "fitted[i]"}
        ),
    )


def forecast_year(values: DataFrame, year: int) -> DataFrame:
    """Forecast ``year`` from earlier months, for series with at least one observation in the previous year.

    ``amount`` is the actual value, or null if it is not available yet.
    """
    forecast_months = [f"{year}-{month:02d}" for month in range(1, 13)]
    available_months = list_months(values)
    months = [
        month for month in available_months if month < forecast_months[0]
    ] + forecast_months
    null_columns = {
        month_column(month): "string(NULL)"
        for month in forecast_months
        if month not in available_months
    }
    extended = derive_columns(values, **null_columns)
    start_index = _month_index(forecast_months[0], months)
    active_series = _fit_eligible_series(extended, months, forecast_months).where(
        f"array_max(known) >= {start_index - 12}"
    )
    return _explode_at_indexes(
        active_series,
        f"sequence({start_index}, {start_index + 11})",
        months,
        "forecast",
    )


def impute_gaps(values: DataFrame, holdout_months: Sequence[str] = ()) -> DataFrame:
    """Impute missing months between a series' first and last observation. ``amount`` is the held-out value, if any."""
    months = list_months(values)
    gap_indexes_expr = (
        "array_except(sequence(array_min(known), array_max(known)), known)"
    )
    return _explode_at_indexes(
        _fit_eligible_series(values, months, holdout_months),
        gap_indexes_expr,
        months,
        "estimate",
    )


def compute_seasonal_profiles(values: DataFrame, rules: Rules = CORRECTED) -> DataFrame:
    """Normalize each series' calendar-month means to sum to one, for series with all twelve and a positive total."""
    mean_exprs = [f"avg(amount[{month}])" for month in range(12)]
    grouped_series = build_yearly_arrays(values, rules.months).groupBy("idbank")
    monthly_means = grouped_series.agg(
        *named_columns(
            means=f"array({', '.join(mean_exprs)})", total=" + ".join(mean_exprs)
        )
    ).where("total > 0")
    return monthly_means.selectExpr(
        "idbank", "transform(means, mean -> mean / total) AS profile"
    )


def series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a twelve-month forecast of each series against the last full year."""
    return forecast_year(
        read_table(spark, data_dir, "series_values"), CORRECTED.last_year
    )


def impute_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ``HOLDOUT_MONTHS`` and the missing or flagged values that contribute nothing to monthly sums."""
    return impute_gaps(read_table(spark, data_dir, "series_values"), HOLDOUT_MONTHS)


def similar_season_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' five nearest neighbours by seasonal profile, for peer comparison."""
    return nearest_vectors(
        compute_seasonal_profiles(read_table(spark, data_dir, "series_values")),
        "idbank",
        "profile",
        5,
    )
