"""Monthly weather aggregates from raw reports: duplicates and corrections are all included, and dates remain strings.

Aggregation runs in two stages, from daily reports to station months and then to department months, so that every
station has equal weight regardless of how many days it reports.
"""

from pyspark.sql import DataFrame, SparkSession

from fairweather.measures import (
    MISSING_SENTINELS,
    MEASURE_NAMES,
    MEASURES,
    MONTHLY_AGGREGATIONS,
    TEMPERATURES,
)
from fairweather.operators.aggregate import aggregate_by_spec
from fairweather.operators.columns import (
    add_period_key,
    build_area_label,
    cast_measures,
    filter_text,
    split_year_month,
    to_celsius,
)
from fairweather.plans.places import DepartmentLookup, read_departments
from fairweather.rules import ORIGINAL, Rules
from fairweather.sources.tables import read_table

STATION_MONTH_KEY = ["station", "latitude", "longitude", "year", "mo"]
DEPARTMENT_MONTH_KEY = ["departement", "depnum", "year", "mo"]


def filter_year_folders(reports: DataFrame, rules: Rules = ORIGINAL) -> DataFrame:
    """Filter reports to the configured ``folder_year`` range, regardless of observation date."""
    return reports.where(
        f"folder_year BETWEEN {rules.first_year} AND {rules.last_year}"
    )


def filter_domestic_reports(reports: DataFrame, rules: Rules = ORIGINAL) -> DataFrame:
    """Keep reports whose station name matches the country suffix, and add ``year`` and ``mo``."""
    domestic = filter_text(
        reports, "station_name", rules.country_suffix, rules.country_match
    )
    return split_year_month(domestic, "obs_date")


def summarise_stations(reports: DataFrame, rules: Rules = ORIGINAL) -> DataFrame:
    """Aggregate by ``STATION_MONTH_KEY``, comparing keys as strings and keeping source units. Supports streaming."""
    numeric_cols = [
        measure.name
        for measure in MEASURES
        if rules.numeric_extremes or not measure.is_extreme
    ]
    readings = cast_measures(
        filter_domestic_reports(reports, rules),
        numeric_cols,
        MISSING_SENTINELS if rules.mask_markers else None,
    )
    return aggregate_by_spec(readings, STATION_MONTH_KEY, MONTHLY_AGGREGATIONS)


def assign_station_month_departments(
    station_months: DataFrame, departments: DepartmentLookup
) -> DataFrame:
    """Add the department to each station month. Rows without numeric coordinates are kept but left unassigned."""
    with_coords = cast_measures(
        station_months.selectExpr("*", "latitude AS lat", "longitude AS lon"),
        ["lat", "lon"],
    )
    return departments.tag(with_coords).drop("lat", "lon")


def summarise_departments(tagged_station_months: DataFrame) -> DataFrame:
    """Roll up to ``DEPARTMENT_MONTH_KEY`` by reapplying each measure's aggregate, then convert to Celsius."""
    summary = aggregate_by_spec(
        tagged_station_months, DEPARTMENT_MONTH_KEY, MONTHLY_AGGREGATIONS
    )
    return to_celsius(cast_measures(summary, MEASURE_NAMES), TEMPERATURES)


def summarise_weather(
    reports: DataFrame, departments: DepartmentLookup, rules: Rules = ORIGINAL
) -> DataFrame:
    """Aggregate daily reports by department and month."""
    return summarise_departments(
        assign_station_month_departments(
            summarise_stations(reports, rules), departments
        )
    )


def read_reports(
    spark: SparkSession, data_dir: str, rules: Rules = ORIGINAL
) -> DataFrame:
    """Read the daily weather reports in the configured ``folder_year`` range."""
    return filter_year_folders(read_table(spark, data_dir, "daily_weather"), rules)


def french_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return French daily reports with numeric measures and Celsius temperatures, to trace aggregates to inputs."""
    reports = filter_domestic_reports(read_reports(spark, data_dir))
    readings = cast_measures(
        reports.select("report_id", "station", "year", "mo", *MEASURE_NAMES),
        MEASURE_NAMES,
    )
    return to_celsius(readings, TEMPERATURES)


def station_monthly_weather(
    spark: SparkSession, data_dir: str, rules: Rules = ORIGINAL
) -> DataFrame:
    """Aggregate French daily reports by station and month."""
    return summarise_stations(read_reports(spark, data_dir, rules), rules)


def department_monthly_weather(
    spark: SparkSession, data_dir: str, rules: Rules = ORIGINAL
) -> DataFrame:
    """Aggregate French daily reports by department and month."""
    return summarise_weather(
        read_reports(spark, data_dir, rules),
        read_departments(spark, data_dir, rules),
        rules,
    )


def label_monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly department weather with the area label and period key used by statistical tables."""
    return add_period_key(
        build_area_label(
            department_monthly_weather(spark, data_dir), "depnum", "departement"
        )
    )
