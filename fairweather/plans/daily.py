"""Clean and deduplicate daily weather reports to one row per station and day, and aggregate them by month."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.dates import month_of, parse_strict_date
from fairweather.functions.expressions import literal
from fairweather.functions.geo import is_valid_coordinate
from fairweather.measures import (
    MISSING_SENTINELS,
    MEASURE_NAMES,
    MONTHLY_AGGREGATIONS,
    TEMPERATURES,
)
from fairweather.operators.aggregate import aggregate_by_spec, top_per_key
from fairweather.operators.columns import cast_measures, derive_columns, to_celsius
from fairweather.operators.spread import repartition_by_key
from fairweather.plans.places import DepartmentLookup, read_departments
from fairweather.rules import CORRECTED, Rules
from fairweather.sources.tables import read_table, table_bytes

STATION_DAY_KEY = ["station", "obs_date"]
DAY_VALUE_COLUMNS = ["french", "lat", "lon", *MEASURE_NAMES]
LATEST_RECEIVED_ORDER = "received_at DESC, report_id DESC"

_READING_COLUMNS = ["latitude", "longitude", *MEASURE_NAMES]


def _year_range_predicate(rules: Rules) -> str:
    """Build a year-range filter on the date string, so that Parquet predicate pushdown can skip row groups."""
    return f"obs_date BETWEEN '{rules.first_year:04d}-01-01' AND '{rules.last_year:04d}-12-31'"


def filter_dated_reports(reports: DataFrame) -> DataFrame:
    """Keep reports that have a station and a valid date, and cast ``obs_date`` to a date."""
    dated_reports = reports.where(
        f"station <> '' AND {parse_strict_date('obs_date')} IS NOT NULL"
    )
    return derive_columns(dated_reports, obs_date="try_cast(obs_date AS DATE)")


def filter_valid_reports(reports: DataFrame, rules: Rules = CORRECTED) -> DataFrame:
    """Apply ``filter_dated_reports`` to reports in the configured year range, regardless of their source folder."""
    return filter_dated_reports(reports.where(_year_range_predicate(rules)))


def filter_invalid_reports(reports: DataFrame, rules: Rules = CORRECTED) -> DataFrame:
    """Return the reports that ``filter_valid_reports`` rejects, unchanged except for an added ``reason`` column."""
    reason_expr = f"""
        CASE WHEN coalesce(station, '') = '' THEN 'no_station'
             WHEN {parse_strict_date("obs_date")} IS NULL THEN 'bad_date'
             WHEN NOT {_year_range_predicate(rules)} THEN 'date_out_of_range' END"""
    return derive_columns(reports, reason=reason_expr).where("reason IS NOT NULL")


def _is_french(rules: Rules) -> str:
    return f"coalesce(endswith(station_name, {literal(rules.country_suffix)}), false)"


def mask_foreign_readings(reports: DataFrame, rules: Rules = CORRECTED) -> DataFrame:
    """Null out the coordinates and measures of foreign reports, for when they are only needed to supersede French ones."""
    return derive_columns(
        reports,
        **{name: f"IF({_is_french(rules)}, {name}, NULL)" for name in _READING_COLUMNS},
    )


def clean_days(
    reports: DataFrame,
    rules: Rules = CORRECTED,
    precedence: str = LATEST_RECEIVED_ORDER,
    only_french: bool = False,
    source_bytes: int = 0,
) -> DataFrame:
    """Deduplicate valid reports, keeping the first per station and day in ``precedence`` order.

    Casts the measures, replaces missing-value sentinels with null and converts temperatures to Celsius. Measures are
    parsed after deduplication, so superseded reports are never parsed. Adds ``french`` (the station name ends with
    ``rules.country_suffix``), ``country``, and ``lat`` and ``lon``, which are both null unless the coordinates are valid.

    With ``only_french``, a foreign report can still supersede a French one, but is shuffled without its readings.
    ``source_bytes``, the input size on disk, determines how many partitions a large archive is sorted in. Partitioning
    is by station and month, which leaves a monthly aggregation little to shuffle. Skewed station-months that are too
    large for one task are deduplicated beforehand.
    """
    enriched = derive_columns(
        filter_valid_reports(
            mask_foreign_readings(reports, rules) if only_french else reports, rules
        ),
        french=_is_french(rules),
        country=r"nullif(regexp_extract(station_name, r', ([A-Z][A-Z])\z', 1), '')",
        _month="trunc(obs_date, 'MM')",
    )
    deduplicate = partial(top_per_key, keys=STATION_DAY_KEY, order=precedence)
    repartitioned = repartition_by_key(
        enriched, ["station", "_month"], source_bytes, deduplicate
    )
    dedup_keys = (
        STATION_DAY_KEY if repartitioned is enriched else [*STATION_DAY_KEY, "_month"]
    )
    deduplicated = (
        top_per_key(repartitioned, dedup_keys, precedence)
        .drop("_month")
        .where("french" if only_french else "true")
    )
    typed = to_celsius(
        cast_measures(deduplicated, _READING_COLUMNS, MISSING_SENTINELS), TEMPERATURES
    )
    has_valid_coords = is_valid_coordinate("latitude", "longitude")
    with_coords = derive_columns(
        typed,
        lat=f"IF({has_valid_coords}, latitude, NULL)",
        lon=f"IF({has_valid_coords}, longitude, NULL)",
    )
    return with_coords.drop("latitude", "longitude")


def filter_located_french_days(days: DataFrame) -> DataFrame:
    """Keep French station-days that have the coordinates needed for a department lookup."""
    return days.where("french AND lat IS NOT NULL")


def assign_day_departments(days: DataFrame, departments: DepartmentLookup) -> DataFrame:
    """Assign each French station-day with coordinates to the department nearest the station's location on that day."""
    tagged = departments.tag(filter_located_french_days(days), how="inner")
    return tagged.select(
        *STATION_DAY_KEY, "departement", "depnum", "lat", "lon", *MEASURE_NAMES
    )


def aggregate_by_month(
    days: DataFrame, keys: Sequence[str], spec: Mapping[str, str], /, **extra_aggs: str
) -> DataFrame:
    """Apply ``aggregate_by_spec`` per key and ``ref_month``, formatting the month as a string only once per group."""
    with_month = derive_columns(days, ref_month="trunc(obs_date, 'MM')")
    months = aggregate_by_spec(with_month, [*keys, "ref_month"], spec, **extra_aggs)
    return derive_columns(months, ref_month=month_of("ref_month"))


def aggregate_monthly_temperatures(
    days: DataFrame, keys: Sequence[str], min_days: int = 10, **extra_aggs: str
) -> DataFrame:
    """Compute ``days`` and ``temp_mean`` per key and month, dropping months with too few readings to be representative."""
    months = aggregate_by_month(
        days.where("temp_mean IS NOT NULL"),
        keys,
        {"temp_mean": "avg"},
        days="int(count(*))",
        **extra_aggs,
    )
    return months.where(f"days >= {min_days}")


def aggregate_station_months(
    days: DataFrame, departments: DepartmentLookup, **extra_aggs: str
) -> DataFrame:
    """Aggregate French days by station, location and month, and assign departments (stage one of the monthly summary).

    ``extra_aggs`` are additional aggregates over the daily rows. Assigning departments after the aggregation avoids a
    lookup for every day.
    """
    keys = ["station", "lat", "lon"]
    months = aggregate_by_month(
        filter_located_french_days(days),
        keys,
        MONTHLY_AGGREGATIONS,
        days="count(*)",
        **extra_aggs,
    )
    return departments.tag(months, how="inner")


def aggregate_area_months(
    station_months: DataFrame,
    area_columns: Sequence[str],
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Aggregate station-months by area, weighting them equally (stage two of the monthly summary).

    ``sum_columns`` are additional columns to sum.
    """
    totals = {name: f"sum({name})" for name in ("days", *sum_columns)}
    keys = [*area_columns, "ref_month"]
    return aggregate_by_spec(
        station_months,
        keys,
        MONTHLY_AGGREGATIONS,
        stations="count(DISTINCT station)",
        **totals,
    )


def department_months(days: DataFrame, departments: DepartmentLookup) -> DataFrame:
    """Aggregate cleaned station-days by month, first per station and then per department."""
    return aggregate_area_months(
        aggregate_station_months(days, departments), ["departement", "depnum"]
    )


def aggregate_country_months(days: DataFrame) -> DataFrame:
    """Aggregate by month per station and then per country. Rows with a null country or location form their own groups."""
    station_months = aggregate_by_month(
        days,
        ["station", "lat", "lon", "country"],
        MONTHLY_AGGREGATIONS,
        days="count(*)",
    )
    return aggregate_area_months(station_months, ["country"])


def _read_days(
    spark: SparkSession, data_dir: str, rules: Rules, only_french: bool
) -> DataFrame:
    reports = read_table(spark, data_dir, "daily_weather")
    source_bytes = table_bytes(spark, data_dir, "daily_weather")
    return clean_days(
        reports, rules, only_french=only_french, source_bytes=source_bytes
    )


def read_clean_days(
    spark: SparkSession, data_dir: str, rules: Rules = CORRECTED
) -> DataFrame:
    """Read the source table and apply ``clean_days``."""
    return _read_days(spark, data_dir, rules, only_french=False)


def read_french_days(
    spark: SparkSession, data_dir: str, rules: Rules = CORRECTED
) -> DataFrame:
    """Read and clean the source table, keeping only French station-days. Most of a worldwide archive is foreign."""
    return _read_days(spark, data_dir, rules, only_french=True)


def read_clean_months(
    spark: SparkSession, data_dir: str, rules: Rules = CORRECTED
) -> DataFrame:
    """Read and clean the source tables, then apply ``department_months``."""
    return department_months(
        read_french_days(spark, data_dir, rules),
        read_departments(spark, data_dir, rules),
    )


def tag_daily_weather(
    spark: SparkSession, data_dir: str, rules: Rules = CORRECTED
) -> DataFrame:
    """Return cleaned French station-days with their department, the input to all department-level analyses."""
    return assign_day_departments(
        read_french_days(spark, data_dir, rules),
        read_departments(spark, data_dir, rules),
    )


def country_monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-stage monthly summary for every country."""
    return aggregate_country_months(read_clean_days(spark, data_dir))
