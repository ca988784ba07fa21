"""The five CSV-to-CSV jobs.

An input is a file, a folder of files or an upstream job's output. A target is a path or a ``CsvOutput``; each job
returns its output folder. Columns that a job does not reference are passed through, unless it aggregates.
``options`` are forwarded to ``read_csv`` for the job's source files. A job does its independent work before reading
an upstream output, so resolving that path is allowed to block.
"""

from functools import partial
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.text import file_name
from fairweather.jobs.concurrency import run_concurrently
from fairweather.measures import MEASURE_NAMES
from fairweather.operators.aggregate import add_row_number
from fairweather.operators.columns import (
    add_period_key,
    derive_columns,
    drop_column_at,
    require_columns,
)
from fairweather.operators.coordinates import convert_dms
from fairweather.operators.months import month_column, list_months, unpivot_months
from fairweather.plans.hotels import (
    RESIDENCE_KEYS,
    HOTEL_NIGHTS,
    NIGHT_COLUMNS,
    filter_hotel_series,
    pivot_nights_by_month,
)
from fairweather.plans.monthly import summarise_weather
from fairweather.plans.places import DepartmentLookup
from fairweather.plans.stations import assign_station_departments
from fairweather.plans.tourism import add_nights
from fairweather.rules import ORIGINAL, Rules
from fairweather.sources import headers
from fairweather.sources.csv_files import (
    read_csv,
    read_written_csv,
    read_year_range,
    write_csv,
    write_quoted_csv,
    write_quoted_files,
)
from fairweather.sources.filesystem import FileSystem
from fairweather.sources.headers import from_headers, to_headers
from fairweather.sources.outputs import CsvOutput, replace_files

Target = str | CsvOutput
UpstreamPath = str | PathLike[str]

# The raw centres file stores its coordinates in the fourth field, regardless of the header name.
DMS_FIELD = 3

_LINEAGE_COLUMNS = {"_file": file_name("file"), "_record": "place"}


def _as_output(spark: SparkSession, target: Target, replace: bool = False) -> CsvOutput:
    return (
        target
        if isinstance(target, CsvOutput)
        else CsvOutput(spark, target, replace=replace)
    )


def write_output(df: DataFrame, file_headers: dict[str, str], target: Target) -> str:
    """Publish a DataFrame as a single comma-separated file, with columns renamed according to ``file_headers``."""
    return _as_output(df.sparkSession, target).publish(
        lambda path: write_csv(to_headers(df, file_headers), path)
    )


def read_output(
    spark: SparkSession,
    upstream: UpstreamPath,
    file_headers: dict[str, str],
    keep_empty: bool = True,
) -> DataFrame:
    """Read a job's output as strings, mapping its headers to the internal column names."""
    path = fspath(upstream)
    return from_headers(
        read_written_csv(spark, CsvOutput(spark, path).path, keep_empty),
        file_headers,
        path,
    )


def _cast_to_double(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast columns to double. Uses a plain cast, as very large and small values are written in scientific notation."""
    return derive_columns(
        df, **{name: f"try_cast({name} AS DOUBLE)" for name in columns}
    )


def cast_numeric_columns(df: DataFrame) -> DataFrame:
    """Cast the measure and nights columns of a job's output back to double."""
    numeric_columns = {
        *MEASURE_NAMES,
        *NIGHT_COLUMNS,
        *map(month_column, list_months(df)),
    }
    return _cast_to_double(df, [name for name in df.columns if name in numeric_columns])


def _read_departments(
    spark: SparkSession, path: UpstreamPath, rules: Rules
) -> DepartmentLookup:
    """Build the department lookup from the output of ``format_centroids``. Row order breaks ties."""
    centres = derive_columns(
        read_output(spark, path, headers.CENTRES),
        record_no="monotonically_increasing_id()",
    )
    return DepartmentLookup(_cast_to_double(centres, ["lat", "lon"]), rules)


def _read_raw_coordinates(
    spark: SparkSession, path: str, rules: Rules, added: int, **options: object
) -> DataFrame:
    """Read raw coordinate files and convert the fourth field to decimal degrees.

    ``added`` is the number of columns appended by ``options``. The free-text remarks can contain arbitrary lines, so
    ``line_breaks`` defaults to ``"trusted"``.
    """
    records = read_csv(spark, path, ";", skip=1, **{"line_breaks": "trusted"} | options)
    if len(records.columns) - added <= DMS_FIELD:
        raise ValueError(
            f"{path} lacks required columns: the position in field {DMS_FIELD + 1}"
        )
    names = tuple(headers.POSITION.values())
    return drop_column_at(
        convert_dms(records, records.columns[DMS_FIELD], rules.west_letters, names),
        DMS_FIELD,
    )


def format_centroids(
    spark: SparkSession,
    raw_centres: str,
    target: Target,
    rules: Rules = ORIGINAL,
    **options: object,
) -> str:
    """Convert the semicolon-separated department centres to decimal ``Lat`` and ``Long``. Overwrites the target."""
    centres = _read_raw_coordinates(
        spark, raw_centres, rules, added=1, keep_empty=True, order="_record", **options
    )
    require_columns(centres, headers.RAW_CENTRES.values(), raw_centres)
    return _as_output(spark, target, replace=True).publish(
        partial(write_quoted_csv, centres, order="_record")
    )


def format_coordinate_files(
    spark: SparkSession,
    folder: str,
    target: str,
    rules: Rules = ORIGINAL,
    **options: object,
) -> str:
    """Convert each raw coordinate file in a folder, of any size, to a comma-separated file with the same name.

    Drops only the second record of each file and preserves the order of the rest. Overwrites the target.
    """
    file_names = FileSystem(spark, folder).names(folder)
    if not file_names:
        raise FileNotFoundError(f"Missing input: {folder} is no folder with files")
    coordinates = _read_raw_coordinates(
        spark, folder, rules, added=2, extra=_LINEAGE_COLUMNS, **options
    )
    replace_files(
        spark,
        target,
        file_names,
        partial(write_quoted_files, coordinates, by="_file", order="_record"),
    )
    return target


def read_coordinate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``format_coordinate_files``, adding ``file_name`` and a 1-based ``record_pos`` per file."""
    records = read_csv(spark, folder, line_breaks="trusted", extra=_LINEAGE_COLUMNS)
    numbered_df = add_row_number(
        records, "_file", "_record", "record_pos"
    ).withColumnRenamed("_file", "file_name")
    return _cast_to_double(
        from_headers(numbered_df.drop("_record"), headers.POSITION, folder),
        list(headers.POSITION),
    )


def assign_stations(
    spark: SparkSession,
    stations: str,
    centres: UpstreamPath,
    target: Target,
    rules: Rules = ORIGINAL,
    single_file: bool = True,
    **options: object,
) -> str:
    """Filter the station list by country and add ``departement`` and ``depNum``. Fails if the target exists.

    This is the only output that scales with its input. If ``single_file`` is false, each task writes a part file.
    """
    records = read_csv(
        spark, stations, containing=rules.country, **{"keep_empty": True} | options
    )
    stations_df = from_headers(records, headers.STATIONS, stations)
    tagged_df = assign_station_departments(
        stations_df, _read_departments(spark, centres, rules), rules
    )
    if single_file:
        return write_output(tagged_df, headers.TAGGED_STATIONS, target)
    folder = _as_output(spark, target).folder
    write_csv(to_headers(tagged_df, headers.TAGGED_STATIONS), folder, single_file=False)
    return folder


def monthly_weather(
    spark: SparkSession,
    root: str,
    centres: UpstreamPath,
    target: Target,
    rules: Rules = ORIGINAL,
    **options: object,
) -> str:
    """Aggregate the daily files in ``<root>/<year>/`` by department and month. Fails if the target exists.

    Most lines in a global archive are for other countries. They are checked for corruption, but their fields are
    never parsed.
    """
    records = read_year_range(
        spark, root, rules.years, containing=rules.country_suffix, **options
    )
    reports = from_headers(records, headers.DAILY_WEATHER, root)
    monthly_df = summarise_weather(
        reports, _read_departments(spark, centres, rules), rules
    )
    return write_output(monthly_df, headers.MONTHLY_WEATHER, target)


def hotel_nights(
    spark: SparkSession,
    catalog: str,
    values: str,
    target: Target,
    rules: Rules = ORIGINAL,
    **options: object,
) -> str:
    """Sum nights by department and residence from the semicolon-separated series files. Fails if the target exists."""

    def read(
        path: str, file_headers: dict[str, str], containing: str = ""
    ) -> DataFrame:
        return from_headers(
            read_csv(spark, path, ";", containing=containing, **options),
            file_headers,
            path,
        )

    catalog_df, values_df = run_concurrently(
        spark,
        partial(read, catalog, headers.SERIES_CATALOG, containing=HOTEL_NIGHTS),
        partial(read, values, headers.SERIES_VALUES),
    )
    return write_output(
        pivot_nights_by_month(filter_hotel_series(catalog_df, rules), values_df, rules),
        headers.HOTEL_NIGHTS,
        target,
    )


def weather_tourism(
    spark: SparkSession,
    weather: UpstreamPath,
    hotels: UpstreamPath,
    target: Target,
    rules: Rules = ORIGINAL,
) -> str:
    """Join the output of ``hotel_nights`` to the output of ``monthly_weather``. Fails if the target exists."""
    weather_df, nights_df = run_concurrently(
        spark,
        lambda: add_period_key(read_output(spark, weather, headers.WEATHER_KEYS)),
        lambda: unpivot_months(
            read_output(spark, hotels, headers.HOTEL_NIGHTS), RESIDENCE_KEYS, "nights"
        ),
    )
    result = add_nights(weather_df, _cast_to_double(nights_df, ["nights"]), rules).drop(
        "ref_month"
    )
    return write_output(result, headers.WEATHER_KEYS | headers.NIGHTS, target)
