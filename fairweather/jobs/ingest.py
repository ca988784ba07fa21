"""Ingest the source files into the Parquet tables used by the analyses."""

import re
from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.expressions import literal, named_columns, quoted, row_hash
from fairweather.jobs.concurrency import run_concurrently
from fairweather.jobs.files import DMS_FIELD
from fairweather.jobs.runner import (
    CATALOG_FILE,
    CENTRES_FILE,
    STATIONS_FILE,
    VALUES_FILE,
)
from fairweather.operators.columns import derive_columns
from fairweather.operators.joins import join_summary
from fairweather.sources import headers
from fairweather.sources.csv_files import read_csv, read_lines, read_year_range
from fairweather.sources.csv_layouts import LineBreakMode
from fairweather.sources.filesystem import FileSystem
from fairweather.sources.headers import from_headers
from fairweather.sources.scratch import materialize, materialized

INCREMENTAL_TABLES = (
    "weather_stations",
    "daily_weather",
    "series_catalog",
    "series_values",
)
SOURCE_TABLES = ("department_coords", *INCREMENTAL_TABLES)

# Number of consecutive ids that share one old-to-new id map.
_IDS_PER_RANGE = 256


def read_source_table(
    spark: SparkSession,
    input_root: str,
    table: str,
    years: Iterable[int] | None = None,
    **options: str,
) -> DataFrame:
    """Read one of the ``SOURCE_TABLES`` from its files (all years by default). Passes ``options`` to ``read_csv``."""

    def read(
        name: str, sep: str, file_headers: dict[str, str], order: str | None = None
    ) -> DataFrame:
        return from_headers(
            read_csv(spark, f"{input_root}/{name}", sep, order=order, **options),
            file_headers,
            name,
        )

    match table:
        case "department_coords":
            centres = read(CENTRES_FILE, ";", headers.RAW_CENTRES, order="record_no")
            return centres.withColumnRenamed(centres.columns[DMS_FIELD], "dms")
        case "weather_stations":
            return read(STATIONS_FILE, ",", headers.STATIONS, order="entry_id")
        case "series_catalog":
            return read(CATALOG_FILE, ";", headers.SERIES_CATALOG).withColumnsRenamed(
                headers.SERIES_NOTES
            )
        case "series_values":
            return read(VALUES_FILE, ";", headers.SERIES_VALUES).withColumnsRenamed(
                headers.SERIES_NOTES
            )
    fs = FileSystem(spark, input_root)
    all_years = [
        int(name) for name in fs.names(input_root) if re.fullmatch(r"\d{4}", name)
    ]
    file_metadata = _receipt(fs.depth(input_root))
    reports = read_year_range(
        spark,
        input_root,
        years or all_years,
        extra=file_metadata,
        order="report_id",
        **options,
    )
    renamed_df = reports.toDF(*map(str.lower, reports.columns))
    return _unify_duplicate_ids(
        from_headers(renamed_df, headers.DAILY_WEATHER, input_root)
    )


def _receipt(root_depth: int) -> dict[str, str]:
    """Derive ``folder_year`` from the folder directly under the root, and ``received_at`` from the file's mtime."""
    path = "regexp_replace(file, '^[^/]*(//[^/]*)?/', '')"
    folder = f"split_part({path}, '/', {root_depth + 1})"
    return {
        "folder_year": f"int({folder})",
        "received_at": "CAST(modified AS TIMESTAMP_NTZ)",
    }


def _unify_duplicate_ids(reports: DataFrame) -> DataFrame:
    """Assign exact duplicates of a report their highest id, so they can be distinguished from corrections.

    Duplicates are detected by a 128-bit hash alone. Full rows are shuffled only if the id mapping is too large for
    Spark to broadcast. The join key is an id range, so heavily duplicated reports cannot cause skew.
    """
    data_columns = [name for name in reports.columns if name != "report_id"]
    hash_keys = ["high", "low"]
    hashed_df = reports.select(
        "report_id",
        *named_columns(high=row_hash(data_columns, 1), low=row_hash(data_columns, 2)),
    )
    id_range = f"report_id DIV {_IDS_PER_RANGE}"
    new_ids = "map_from_entries(collect_list(struct(report_id, shared)))"
    with materialized(reports.sparkSession, hashed_df) as digests:
        counts = digests.groupBy(*hash_keys).agg(
            *named_columns(shared="max(report_id)", copies="count(*)")
        )
        duplicates = join_summary(
            digests, materialize(counts.where("copies > 1")), hash_keys
        ).where("report_id < shared")
        id_mapping = materialize(
            duplicates.groupBy(*named_columns(_stretch=id_range)).agg(
                *named_columns(_new_ids=new_ids)
            )
        )
    joined_df = derive_columns(reports, _stretch=id_range).join(
        id_mapping, "_stretch", "left"
    )
    return joined_df.select(
        *map(quoted, data_columns),
        *named_columns(report_id="coalesce(_new_ids[report_id], report_id)"),
    )


def load_tables(
    spark: SparkSession,
    input_root: str,
    data_dir: str,
    years: Iterable[int] | None = None,
    delivery_root: str | None = None,
    tables: Iterable[str] = SOURCE_TABLES,
    line_breaks: LineBreakMode = "never",
) -> None:
    """Write the tables, and the raw lines of an optional later delivery, to ``data_dir``. Fails if any already exists.

    Malformed lines go to ``<data_dir>/quarantine/<table>`` without affecting other records. To ensure this, the
    ``INCREMENTAL_TABLES`` are parsed as one record per line, unless overridden by ``line_breaks``. Multiline remarks
    are always allowed in the centres file.
    """

    def load_table(table: str) -> None:
        line_break_mode = line_breaks if table in INCREMENTAL_TABLES else "trusted"
        options = {
            "quarantine": _quarantine_path(data_dir, table),
            "line_breaks": line_break_mode,
        }
        read_source_table(spark, input_root, table, years, **options).write.parquet(
            f"{data_dir}/{table}.parquet"
        )

    run_concurrently(spark, *(partial(load_table, table) for table in tables))
    if delivery_root:
        read_lines(spark, delivery_root).write.parquet(
            f"{data_dir}/weather_lines.parquet"
        )


def summarise_load(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = SOURCE_TABLES
) -> DataFrame:
    """Compute load statistics from the written tables, with one row per ``source`` and string ``field``.

    ``loaded`` and ``quarantined`` count the source's records and malformed lines. ``filled`` and ``characters`` are
    the field's non-null count and total length.
    """

    def summarise_table(table: str) -> DataFrame:
        df = spark.read.parquet(f"{data_dir}/{table}.parquet")
        fields = {
            literal(name): quoted(name)
            for name, dtype in df.dtypes
            if dtype == "string"
        }
        quarantined = spark.read.parquet(_quarantine_path(data_dir, table)).count()
        counts = (
            f"struct({name}, count({col}), coalesce(sum(length({col})), 0))"
            for name, col in fields.items()
        )
        totals = df.agg(
            *named_columns(loaded="count(*)", fields=f"array({', '.join(counts)})")
        )
        field_stats = totals.selectExpr(
            "loaded", "inline(fields) AS (field, filled, characters)"
        )
        return field_stats.selectExpr(
            f"'{table}' AS source",
            "field",
            "loaded",
            f"{quarantined}L AS quarantined",
            "filled",
            "characters",
        )

    return reduce(DataFrame.union, map(summarise_table, tables))


def _quarantine_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/quarantine/{table}"
