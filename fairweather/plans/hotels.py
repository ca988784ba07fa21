"""Hotel nights by department, guest residence and month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.dates import month_at_index, month_index, year_of_month
from fairweather.functions.expressions import literal, named_columns, is_in
from fairweather.functions.text import extract_area_name
from fairweather.operators.aggregate import aggregate_by_spec, sum_by_category
from fairweather.operators.columns import (
    derive_columns,
    derive_without_inlining,
    filter_text,
    parse_area_label,
)
from fairweather.operators.months import (
    pivot_months,
    select_month_columns,
    sum_month_columns,
)
from fairweather.plans.series import (
    OBSERVATION_KEY,
    get_latest_observations,
    build_series_arrays,
    build_baseline_revisions,
    filter_valid_revisions,
)
from fairweather.rules import CORRECTED, ORIGINAL, Rules
from fairweather.sources.tables import read_table, table_bytes

# Catalog labels for monthly frequency, the hotel nights indicator and the three residence categories.
MONTHLY = "Mensuelle"
HOTEL_NIGHTS = "Nombre de nuitées"
RESIDENCES = {
    "France": "nights_fr",
    "Étranger": "nights_foreign",
    "Ensemble": "nights_all",
}

NIGHT_COLUMNS = list(RESIDENCES.values())
RESIDENCE_KEYS = ("departement", "residence")


def filter_hotel_series(
    catalog: DataFrame, rules: Rules = ORIGINAL, indicator: str = HOTEL_NIGHTS
) -> DataFrame:
    """Filter the catalog to monthly hotel nights by department, excluding regional and national series."""
    monthly = filter_text(
        filter_text(catalog, "periodicite", MONTHLY),
        "indicateur",
        indicator,
        "contains",
    )
    labelled = monthly.selectExpr(
        "idbank", "zone_geo AS departement", "residence", "indicateur"
    )
    return parse_area_label(labelled, "departement", rules.lettered_codes).where(
        "departement <> ''"
    )


def join_series(
    series: DataFrame, values: DataFrame, rules: Rules = ORIGINAL
) -> DataFrame:
    """Join ``filter_hotel_series`` labels to their raw month columns on ``idbank``. Duplicate keys multiply rows."""
    return series.join(
        select_month_columns(values, ["idbank"], rules.months), "idbank"
    ).drop("idbank")


def sum_nights(
    series: DataFrame,
    values: DataFrame,
    rules: Rules = ORIGINAL,
    keys: Sequence[str] = RESIDENCE_KEYS,
    source_bytes: int = 0,
) -> DataFrame:
    """Sum ``nights`` (null if no value is numeric) and count ``cells`` and ``missing_cells`` per key and month.

    ``source_bytes`` is the on-disk size of ``values`` and determines the parallelism for large tables.
    """
    totals = sum_month_columns(
        values, series.select("idbank", *keys), "idbank", rules.months, source_bytes
    )
    return totals.withColumnRenamed("total", "nights")


def pivot_nights_by_month(
    series: DataFrame,
    values: DataFrame,
    rules: Rules = ORIGINAL,
    keys: Sequence[str] = RESIDENCE_KEYS,
    source_bytes: int = 0,
) -> DataFrame:
    """Pivot the output of ``sum_nights`` to one column per month."""
    return pivot_months(
        sum_nights(series, values, rules, keys, source_bytes),
        keys,
        "nights",
        rules.months,
    )


def pivot_by_residence(
    nights: DataFrame, period: str = "ref_month", **extra_aggs: str
) -> DataFrame:
    """Pivot to ``NIGHT_COLUMNS`` per department and period, using the published total rather than recomputing it."""
    return sum_by_category(
        nights, ["departement", period], "residence", "nights", RESIDENCES, **extra_aggs
    )


def get_total_nights(nights: DataFrame) -> DataFrame:
    """Return ``nights_all`` for each department and month with a published total."""
    return nights.where("residence = 'Ensemble'").selectExpr(
        "departement", "ref_month", "nights AS nights_all"
    )


def reconcile_totals(nights: DataFrame) -> DataFrame:
    """Compare each published total with domestic plus foreign nights."""
    pivoted = pivot_by_residence(
        nights.where(is_in("residence", RESIDENCES)), missing_cells="sum(missing_cells)"
    )
    status_expr = """
        CASE WHEN gap IS NULL THEN 'incomplete'
             WHEN abs(gap) <= 0.5 THEN 'ok'
             WHEN missing_cells > 0 THEN 'missing_cells'
             ELSE 'mismatch' END"""
    with_gap = derive_columns(pivoted, gap="nights_all - nights_fr - nights_foreign")
    return derive_columns(with_gap, status=status_expr).drop("missing_cells")


def compute_year_over_year(nights: DataFrame) -> DataFrame:
    """Compute year-over-year growth and trailing twelve-month totals.

    Windows range over calendar months, so a missing month is neither skipped nor treated as zero.
    """
    month_window = "PARTITION BY departement, residence ORDER BY month_no RANGE BETWEEN"
    trailing_window = f"OVER ({month_window} 11 PRECEDING AND CURRENT ROW)"
    windowed = derive_columns(
        derive_columns(nights, month_no=month_index("ref_month")),
        previous_nights=f"max(nights) OVER ({month_window} 12 PRECEDING AND 12 PRECEDING)",
        nights_12m=f"IF(count(*) {trailing_window} = 12, sum(nights) {trailing_window}, NULL)",
    )
    growth_cols = named_columns(growth="try_divide(nights, previous_nights) - 1")
    return windowed.select(
        *RESIDENCE_KEYS,
        "ref_month",
        "nights",
        "previous_nights",
        *growth_cols,
        "nights_12m",
    )


def compute_yearly_ranking(nights: DataFrame) -> DataFrame:
    """Rank departments by yearly nights. Subtotal and grand total rows have nulls in the rolled-up keys."""
    with_year = derive_columns(
        nights.where(is_in("residence", RESIDENCES)), year=year_of_month("ref_month")
    )
    sum_cols = named_columns(**{name: f"sum({name})" for name in NIGHT_COLUMNS})
    totals = (
        pivot_by_residence(with_year, "year").cube("departement", "year").agg(*sum_cols)
    )
    # Spark's cube omits the grand total row on empty input.
    grand_total_placeholder = nights.sparkSession.sql("SELECT NULL AS year")
    rank_expr = (
        "rank() OVER (PARTITION BY year, departement IS NULL ORDER BY nights_all DESC)"
    )
    return derive_columns(
        totals.unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy("departement", "year")
        .agg(*sum_cols),
        foreign_share="try_divide(nights_foreign, nights_fr + nights_foreign)",
        nights_rank=f"IF(departement IS NULL OR nights_all IS NULL, NULL, {rank_expr})",
    )


def count_catalog_exclusions(catalog: DataFrame, rules: Rules = CORRECTED) -> DataFrame:
    """Count catalog rows excluded from ``NIGHT_COLUMNS``, grouped by first failed check and offending value."""
    checks = {
        "periodicite": f"periodicite = {literal(MONTHLY)}",
        "indicateur": f"contains(indicateur, {literal(HOTEL_NIGHTS)})",
        "zone_geo": f"{extract_area_name('zone_geo', rules.lettered_codes)} <> ''",
        "residence": is_in("residence", RESIDENCES),
        "idbank": "idbank IS NOT NULL",
    }
    when_clauses = (
        f"WHEN ({predicate}) IS NOT TRUE THEN array('{name}', {name})"
        for name, predicate in checks.items()
    )
    excluded = derive_without_inlining(
        catalog, "failure", f"CASE {' '.join(when_clauses)} END"
    ).where("failure IS NOT NULL")
    return excluded.groupBy(
        *named_columns(excluded_by="failure[0]", wording="failure[1]")
    ).agg(*named_columns(catalog_rows="count(*)", example_idbank="min(idbank)"))


def compute_like_for_like_growth(
    series: DataFrame, values: DataFrame, rules: Rules = CORRECTED
) -> DataFrame:
    """Compute monthly year-over-year growth across the distinct hotel series that have a value in both periods."""
    labelled = build_series_arrays(values, rules.months).join(
        series.select("idbank", *RESIDENCE_KEYS).distinct(), "idbank"
    )
    exploded = labelled.selectExpr("*", "posexplode(amounts) AS (i, nights)")
    comparable = derive_columns(exploded, previous="get(amounts, i - 12)").where(
        "nights + previous IS NOT NULL"
    )
    totals = comparable.groupBy(*RESIDENCE_KEYS, "i").agg(
        *named_columns(
            series="count(*)", nights="sum(nights)", previous_nights="sum(previous)"
        )
    )
    return derive_columns(
        totals.withColumnRenamed("i", "ref_month"),
        ref_month=month_at_index(f"{rules.first_year * 12} + ref_month"),
        growth="try_divide(nights, previous_nights) - 1",
    )


def sum_nights_by_vintage(
    series: DataFrame, values: DataFrame, revisions: DataFrame, vintages: range
) -> DataFrame:
    """Sum hotel nights as of each year end (vintage), alongside the previous vintage's totals.

    Each observation has at most one version per year. Versions are pre-aggregated by validity interval, so only the
    aggregated rows are exploded into years.
    """
    published = derive_columns(
        build_baseline_revisions(values).unionByName(filter_valid_revisions(revisions)),
        since=f"greatest({vintages.start}, {year_of_month('ref_month')}, year(published_at))",
    )
    valid_until_expr = f"lead(since, 1, {vintages.stop}) OVER (PARTITION BY {', '.join(OBSERVATION_KEY)} ORDER BY since)"
    versions = derive_columns(
        get_latest_observations(published.where(f"since < {vintages.stop}"), ["since"]),
        until=valid_until_expr,
    )
    label_counts = series.groupBy("idbank", *RESIDENCE_KEYS).agg(
        *named_columns(copies="count(*)")
    )
    group_keys = [*RESIDENCE_KEYS, "ref_month"]
    metrics = {
        "nights": "amount * copies",
        "cells": "copies",
        "revised_cells": "IF(revision_id IS NULL, 0, copies)",
    }
    interval_totals = (
        versions.where("amount IS NOT NULL")
        .join(label_counts, "idbank")
        .groupBy(*group_keys, "since", "until")
        .agg(*named_columns(**{name: f"sum({expr})" for name, expr in metrics.items()}))
    )
    exploded = derive_columns(
        interval_totals, vintage="explode(sequence(since, until - 1))"
    )
    prior_vintage_window = f"PARTITION BY {', '.join(group_keys)} ORDER BY vintage RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    totals = aggregate_by_spec(
        exploded, ["vintage", *group_keys], dict.fromkeys(metrics, "sum")
    )
    return derive_columns(
        totals, previous_nights=f"max(nights) OVER ({prior_vintage_window})"
    )


def hotel_series_catalog(
    spark: SparkSession, data_dir: str, rules: Rules = ORIGINAL
) -> DataFrame:
    """Return the hotel nights series from the catalog, each with its department."""
    return filter_hotel_series(read_table(spark, data_dir, "series_catalog"), rules)


def hotel_series_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count series excluded from the clean hotel nights by reason and value, exposing misspelt labels or residences."""
    return count_catalog_exclusions(read_table(spark, data_dir, "series_catalog"))


def read_nights(
    spark: SparkSession, data_dir: str, rules: Rules = ORIGINAL
) -> DataFrame:
    """Read the source tables and aggregate them with ``sum_nights``."""
    values = read_table(spark, data_dir, "series_values")
    source_bytes = table_bytes(spark, data_dir, "series_values")
    return sum_nights(
        hotel_series_catalog(spark, data_dir, rules),
        values,
        rules,
        source_bytes=source_bytes,
    )


def read_clean_nights(
    spark: SparkSession, data_dir: str, rules: Rules = CORRECTED
) -> DataFrame:
    """Return the ``read_nights`` rows with non-null ``nights``, using the corrected rules by default."""
    return read_nights(spark, data_dir, rules).where("nights IS NOT NULL")


def department_hotel_nights(
    spark: SparkSession, data_dir: str, rules: Rules = ORIGINAL
) -> DataFrame:
    """Return hotel nights per department and residence, with one column per month."""
    values = read_table(spark, data_dir, "series_values")
    source_bytes = table_bytes(spark, data_dir, "series_values")
    return pivot_nights_by_month(
        hotel_series_catalog(spark, data_dir, rules),
        values,
        rules,
        source_bytes=source_bytes,
    )


def nights_by_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down hotel nights by department and indicator, with one column per month."""
    values = read_table(spark, data_dir, "series_values")
    source_bytes = table_bytes(spark, data_dir, "series_values")
    keys = ["departement", "indicateur"]
    return pivot_nights_by_month(
        hotel_series_catalog(spark, data_dir),
        values,
        keys=keys,
        source_bytes=source_bytes,
    )


def nights_by_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return domestic, foreign and total nights per department and month, filling nulls with 0.

    Rows are included whether or not matching weather data exists.
    """
    return pivot_by_residence(read_nights(spark, data_dir)).fillna(0.0, NIGHT_COLUMNS)


def residence_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the published hotel nights totals equal domestic plus foreign nights."""
    return reconcile_totals(read_clean_nights(spark, data_dir))


def nights_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth in monthly hotel nights, with trailing twelve-month totals."""
    return compute_year_over_year(read_clean_nights(spark, data_dir))


def nights_like_for_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth in hotel nights, undistorted by series that start, end or have gaps."""
    return compute_like_for_like_growth(
        hotel_series_catalog(spark, data_dir, CORRECTED),
        read_table(spark, data_dir, "series_values"),
    )


def nights_yearly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel nights by department and year, with subtotals, the share of foreign guests and a rank."""
    return compute_yearly_ranking(read_clean_nights(spark, data_dir))


def hotel_nights_vintages(
    spark: SparkSession, data_dir: str, vintages: range = range(2009, 2021)
) -> DataFrame:
    """Return department totals as published at each year end, showing the impact of later revisions."""
    values, revisions = (
        read_table(spark, data_dir, table)
        for table in ("series_values", "series_revisions")
    )
    return sum_nights_by_vintage(
        hotel_series_catalog(spark, data_dir, CORRECTED), values, revisions, vintages
    )
