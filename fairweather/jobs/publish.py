"""Jobs that transform the source tables and publish the results.

Each job writes to ``<out_dir>/<job>`` and returns the result read back from storage. Rejected rows go to
``<out_dir>/quarantine/<job>``. If ``out_dir`` is omitted, the files last only as long as the Spark application.

Outputs are plain Parquet or CSV. For tables aggregated by department and month, a rerun overwrites the years it
covers. Tables that grow with the input require a new output folder.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.dates import year_of_month
from fairweather.jobs import files
from fairweather.jobs.concurrency import run_concurrently
from fairweather.operators.columns import derive_columns
from fairweather.operators.coordinates import validate_dms
from fairweather.plans import daily, delivery
from fairweather.plans.catalog import normalise_catalog
from fairweather.plans.daily import (
    DAY_VALUE_COLUMNS,
    STATION_DAY_KEY,
    clean_days,
    filter_invalid_reports,
    read_clean_months,
)
from fairweather.plans.extremes import cluster_heavy_rain_days, summarise_events
from fairweather.plans.hotels import department_hotel_nights, read_clean_nights
from fairweather.plans.monthly import department_monthly_weather
from fairweather.plans.places import department_centres
from fairweather.plans.series import build_revision_history
from fairweather.plans.tourism import read_clean_tourism
from fairweather.rules import CORRECTED, ORIGINAL, Rules
from fairweather.sources import headers
from fairweather.sources.csv_files import read_quoted_csv, write_csv, write_quoted_csv
from fairweather.sources.outputs import replace_years
from fairweather.sources.scratch import create_scratch_folder
from fairweather.sources.tables import read_table, table_bytes


def _publish_years(df: DataFrame, path: str, rules: Rules) -> DataFrame:
    with_year = derive_columns(df, year=year_of_month("ref_month"))
    replace_years(with_year, path, rules.years)
    table = df.sparkSession.read.schema(with_year.schema).parquet(path)
    return table.where(f"year BETWEEN {rules.first_year} AND {rules.last_year}").drop(
        "year"
    )


def _publish(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def daily_weather_clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = CORRECTED,
) -> DataFrame:
    """Publish one validated, typed row per station and day. Quarantine reports that lack a station or a valid date."""
    out_dir = out_dir or create_scratch_folder(spark)
    reports = read_table(spark, data_dir, "daily_weather")
    cleaned = clean_days(
        reports, rules, source_bytes=table_bytes(spark, data_dir, "daily_weather")
    )
    days = cleaned.selectExpr(
        *STATION_DAY_KEY, *DAY_VALUE_COLUMNS, "report_id", "year(obs_date) AS year"
    )
    published, _ = run_concurrently(
        spark,
        lambda: _publish(
            days, f"{out_dir}/daily_weather_clean", partition_by="year"
        ).drop("year"),
        lambda: _publish(
            filter_invalid_reports(reports, rules),
            f"{out_dir}/quarantine/daily_weather_clean",
        ),
    )
    return published


def monthly_weather_clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = CORRECTED,
) -> DataFrame:
    """Publish monthly weather per department, with sentinels masked, numeric min/max and deduplicated station days."""
    out_dir = out_dir or create_scratch_folder(spark)
    return _publish_years(
        read_clean_months(spark, data_dir, rules),
        f"{out_dir}/monthly_weather_clean",
        rules,
    )


def hotel_nights_clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = CORRECTED,
) -> DataFrame:
    """Publish hotel nights by department, residence and month, including December and alphanumeric department codes."""
    out_dir = out_dir or create_scratch_folder(spark)
    return _publish_years(
        read_clean_nights(spark, data_dir, rules),
        f"{out_dir}/hotel_nights_clean",
        rules,
    )


def weather_tourism_clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = CORRECTED,
) -> DataFrame:
    """Publish the cleaned main result: weather joined to hotel nights on exact name, with unknown nights left null."""
    out_dir = out_dir or create_scratch_folder(spark)
    return _publish_years(
        read_clean_tourism(spark, data_dir, rules),
        f"{out_dir}/weather_tourism_clean",
        rules,
    )


def weather_tourism(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = ORIGINAL,
) -> DataFrame:
    """Publish the main result as a CSV file, along with the intermediate monthly weather and hotel nights files."""
    out_dir = out_dir or create_scratch_folder(spark)

    def write_result(query: Callable, file_headers: dict[str, str], name: str) -> str:
        return files.write_output(
            query(spark, data_dir, rules), file_headers, f"{out_dir}/{name}"
        )

    weather_path, hotels_path = run_concurrently(
        spark,
        lambda: write_result(
            department_monthly_weather, headers.MONTHLY_WEATHER, "monthly_weather"
        ),
        lambda: write_result(
            department_hotel_nights, headers.HOTEL_NIGHTS, "hotel_nights"
        ),
    )
    result_path = files.weather_tourism(
        spark, weather_path, hotels_path, f"{out_dir}/weather_tourism", rules
    )
    return files.cast_numeric_columns(
        files.read_output(spark, result_path, headers.WEATHER_TOURISM)
    )


def heavy_rain_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish heavy rain events spanning stations, departments and days, with their duration, extent and peak.

    Also writes ``heavy_rain_days``, which lists each heavy rain day once with its event and department.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    heavy_days = _publish(
        cluster_heavy_rain_days(daily.tag_daily_weather(spark, data_dir)),
        f"{out_dir}/heavy_rain_days",
    )
    return _publish(summarise_events(heavy_days), f"{out_dir}/heavy_rain_events")


def convert_commune_coords(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export valid commune coordinates as CSV and quarantine the rest. Return both, distinguished by ``status``."""
    out_dir = out_dir or create_scratch_folder(spark)
    communes = validate_dms(read_table(spark, data_dir, "commune_coords"), "dms")
    valid = communes.where("status = 'ok'").drop("dms")
    write_quoted_csv(valid, f"{out_dir}/convert_commune_coords")
    exported = read_quoted_csv(spark, f"{out_dir}/convert_commune_coords", valid.schema)
    rejected = _publish(
        communes.where("status <> 'ok'"), f"{out_dir}/quarantine/convert_commune_coords"
    )
    return exported.unionByName(rejected.drop("dms"))


def read_weather_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = CORRECTED,
) -> DataFrame:
    """Publish a delivery's valid lines as a typed table. Quarantine invalid lines and rejected files with a reason."""
    out_dir = out_dir or create_scratch_folder(spark)
    validated = delivery.validate_lines(
        read_table(spark, data_dir, "weather_lines"), rules
    )
    published, _ = run_concurrently(
        spark,
        lambda: _publish(
            delivery.parse_valid_lines(validated), f"{out_dir}/read_weather_files"
        ),
        lambda: _publish(
            delivery.rejected_lines(validated),
            f"{out_dir}/quarantine/read_weather_files",
        ),
    )
    return published


def series_revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every version of each revised value with its validity period, so past results can be reproduced."""
    out_dir = out_dir or create_scratch_folder(spark)
    history = build_revision_history(read_table(spark, data_dir, "series_revisions"))
    return _publish(history, f"{out_dir}/series_revision_history")


def series_catalog_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the catalog with misspelt labels corrected and duplicates merged. Quarantine rows without an ID.

    The result is written both as a drop-in replacement for the ``series_catalog`` table and as the semicolon-delimited
    files that the ``hotel_nights`` job reads.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    catalog = read_table(spark, data_dir, "series_catalog")
    missing_id_rows = derive_columns(
        catalog.where("coalesce(idbank, '') = ''"), reason="'no_id'"
    )
    _publish(missing_id_rows, f"{out_dir}/quarantine/series_catalog_repair")
    centres = department_centres(spark, data_dir)
    repaired = _publish(
        normalise_catalog(catalog, centres), f"{out_dir}/series_catalog_repair"
    )
    with_source_headers = headers.to_headers(repaired, headers.SERIES_CATALOG)
    write_csv(
        with_source_headers,
        f"{out_dir}/series_catalog_repair.csv",
        ";",
        single_file=False,
    )
    return repaired
