"""Generic statistical time series: observations, seasonal adjustment and revisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.dates import is_valid_month, month_at_index
from fairweather.functions.expressions import named_columns
from fairweather.functions.numbers import number
from fairweather.operators.aggregate import top_per_key
from fairweather.operators.columns import derive_columns
from fairweather.operators.months import (
    CELL_PLACEHOLDER,
    unpivot_to_years,
    cell_array_expr,
    list_months,
    explode_years,
    years_spanned,
)
from fairweather.operators.versions import build_version_history
from fairweather.sources.tables import read_table

OBSERVATION_KEY = ["idbank", "ref_month"]


def build_yearly_arrays(values: DataFrame, months: list[str]) -> DataFrame:
    """Return one row per id and year with 12-month arrays. Duplicate ids resolve to the maximum value per month."""
    return (
        unpivot_to_years(values.where("idbank IS NOT NULL"), ["idbank"], months)
        .groupBy("idbank", "year")
        .agg(
            *named_columns(
                amount=cell_array_expr(f"max({number(CELL_PLACEHOLDER)})"),
                filled=cell_array_expr(f"bool_or(trim({CELL_PLACEHOLDER}) <> '')"),
            )
        )
    )


def unpivot_observations(values: DataFrame) -> DataFrame:
    """Unpivot to one row per id and month, with its ``amount`` and ``cell_state`` (number, flagged or empty)."""
    months = list_months(values)
    state_expr = "CASE WHEN amount IS NOT NULL THEN 'number' WHEN filled THEN 'flagged' ELSE 'empty' END"
    cells = explode_years(
        build_yearly_arrays(values, months), ["amount", "filled"], months
    )
    return cells.select(
        *OBSERVATION_KEY, "amount", *named_columns(cell_state=state_expr)
    )


def build_series_arrays(values: DataFrame, months: list[str]) -> DataFrame:
    """Return one row per id, with an ``amounts`` array covering the full calendar years spanned by ``months``."""
    amounts_expr = "flatten(sort_array(collect_list(struct(year, amount))).amount)"
    return (
        build_yearly_arrays(values, months)
        .groupBy("idbank")
        .agg(*named_columns(amounts=amounts_expr))
    )


def adjust_for_seasonality(values: DataFrame) -> DataFrame:
    """Seasonally adjust each series using classical multiplicative decomposition.

    Series are shuffled as arrays, so the window needs only a local sort.
    """
    months = list_months(values)
    cells = build_series_arrays(values, months).selectExpr(
        "*", "posexplode(amounts) AS (i, amount)"
    )
    inner_sum_expr = " + ".join(
        f"get(amounts, i + {offset})" for offset in range(-5, 6)
    )
    with_trend = derive_columns(
        cells.where("amount IS NOT NULL"),
        trend=f"({inner_sum_expr} + (get(amounts, i - 6) + get(amounts, i + 6)) / 2) / 12",
    )
    decomposed = derive_columns(
        with_trend,
        seasonal_factor="avg(IF(trend > 0, amount / trend, NULL)) OVER (PARTITION BY idbank, i % 12)",
    )
    ref_month_expr = month_at_index(f"{years_spanned(months).start * 12} + i")
    adjusted = derive_columns(
        decomposed,
        ref_month=ref_month_expr,
        adjusted="try_divide(amount, seasonal_factor)",
    )
    return adjusted.select(
        *OBSERVATION_KEY, "amount", "trend", "seasonal_factor", "adjusted"
    )


def audit_join(catalog: DataFrame, values: DataFrame) -> DataFrame:
    """Report row counts and match status per id for the catalog-to-values join. Null ids are grouped into one row."""
    all_ids = catalog.selectExpr("idbank", "true AS listed").union(
        values.selectExpr("idbank", "false")
    )
    id_counts = derive_columns(
        all_ids.groupBy("idbank").agg(
            *named_columns(
                catalog_rows="count_if(listed)", value_rows="count_if(NOT listed)"
            )
        ),
        joined_rows="IF(idbank IS NULL, 0, catalog_rows * value_rows)",
        listed_somehow="max(catalog_rows) OVER (PARTITION BY trim(LEADING '0' FROM idbank)) > 0",
    )
    status_expr = """
        CASE WHEN idbank IS NULL THEN 'null_id'
             WHEN catalog_rows = 0 THEN IF(listed_somehow, 'lost_zeros', 'no_catalog')
             WHEN value_rows = 0 THEN 'no_values'
             WHEN joined_rows > 1 THEN 'multiplied'
             ELSE 'ok' END"""
    return derive_columns(id_counts, status=status_expr).drop("listed_somehow")


def filter_valid_revisions(revisions: DataFrame) -> DataFrame:
    """Keep revisions with a valid observation key and parse their ``amount``. A null amount deletes the observation."""
    valid = revisions.where(f"idbank IS NOT NULL AND {is_valid_month('ref_month')}")
    return valid.select(
        *OBSERVATION_KEY,
        *named_columns(amount=number("cell")),
        "revision_id",
        "published_at",
    )


def invalid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the revisions rejected by ``filter_valid_revisions``, with a ``reason`` column appended."""
    reason_expr = f"CASE WHEN idbank IS NULL THEN 'no_id' WHEN NOT {is_valid_month('ref_month')} THEN 'bad_month' END"
    return derive_columns(revisions, reason=reason_expr).where("reason IS NOT NULL")


def build_baseline_revisions(values: DataFrame) -> DataFrame:
    """Convert the wide table's observations to the revision schema, as a baseline that any real revision overrides."""
    observations = (
        unpivot_observations(values).where("amount IS NOT NULL").drop("cell_state")
    )
    return derive_columns(
        observations,
        revision_id="bigint(NULL)",
        published_at="CAST(NULL AS TIMESTAMP_NTZ)",
    )


def get_latest_observations(
    observations: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the latest published row for each observation.

    Deletes are kept as tombstones so that a late-arriving older revision cannot undo them.
    """
    return top_per_key(
        observations,
        [*OBSERVATION_KEY, *extra_keys],
        "published_at DESC NULLS LAST, revision_id DESC",
    )


def build_revision_history(revisions: DataFrame) -> DataFrame:
    """Build the version history of each revised observation.

    Revisions with the same ``published_at`` are deduplicated, keeping the last to arrive.
    """
    deduplicated = top_per_key(
        filter_valid_revisions(revisions),
        [*OBSERVATION_KEY, "published_at"],
        "revision_id DESC",
    )
    versions = build_version_history(
        deduplicated, OBSERVATION_KEY, "published_at", "amount"
    )
    return versions.select(
        *OBSERVATION_KEY,
        "version_no",
        "revision_id",
        "amount",
        "valid_from",
        "valid_to",
    )


def unpivot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot ``series_values`` to one row per series and month, distinguishing flagged cells from empty ones."""
    return unpivot_observations(read_table(spark, data_dir, "series_values"))


def series_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend, seasonal factor and seasonally adjusted amount of each observation."""
    return adjust_for_seasonality(read_table(spark, data_dir, "series_values"))


def series_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the catalog join for series ids that are silently dropped or duplicated."""
    return audit_join(
        read_table(spark, data_dir, "series_catalog"),
        read_table(spark, data_dir, "series_values"),
    )
