"""Schemas and readers for the Parquet source tables in a data folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fairweather.measures import MEASURE_NAMES
from fairweather.operators.columns import require_columns
from fairweather.sources.filesystem import FileSystem
from fairweather.sources.scans import (
    TASK_BYTES,
    get_conf_bytes,
    bind_to_session,
    bind_stream_to_session,
    clone_session,
)

# The short strings in these tables expand to about 15x their on-disk size when a task sorts or groups them.
MAX_TASK_BYTES = 32 << 20


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


# Columns required by the jobs. Tables may have additional columns.
TABLE_SCHEMAS = {
    "department_coords": {
        "record_no": "bigint",
        **_string_columns("dep_num", "departement", "dms"),
    },
    "commune_coords": {
        "record_no": "bigint",
        **_string_columns("commune_code", "commune", "dep_num", "dms"),
    },
    "weather_stations": {
        "entry_id": "bigint",
        **_string_columns("station", "country", "lat", "lon"),
    },
    "daily_weather": {
        "report_id": "bigint",
        "folder_year": "int",
        **_string_columns(
            "station",
            "obs_date",
            "latitude",
            "longitude",
            "station_name",
            *MEASURE_NAMES,
        ),
        "received_at": "timestamp_ntz",
    },
    "weather_lines": {"line_id": "bigint", **_string_columns("file_path", "line_text")},
    "series_catalog": _string_columns(
        "idbank", "periodicite", "indicateur", "zone_geo", "residence"
    ),
    "series_values": _string_columns("idbank"),
    "series_revisions": {
        "revision_id": "bigint",
        **_string_columns("idbank", "ref_month", "cell"),
        "published_at": "timestamp_ntz",
    },
}


def table_bytes(spark: SparkSession, data_dir: str, table: str) -> int:
    """Return a source table's on-disk size in bytes, or 0 if it does not exist."""
    path = f"{data_dir}/{table}.parquet"
    fs = FileSystem(spark, path)
    return fs.size(path) if fs.exists(path) else 0


def read_table(
    spark: SparkSession, data_dir: str, table: str, files: Iterable[str] | None = None
) -> DataFrame:
    """Read the file or folder ``<data_dir>/<table>.parquet``, or only the given ``files``, and validate its columns.

    Each task reads at most ``MAX_TASK_BYTES``, rounded to whole row groups, so its memory use is independent of
    table size.
    """
    path = f"{data_dir}/{table}.parquet"
    fs = FileSystem(spark, path)
    is_small = fs.exists(path) and fs.size(path) <= MAX_TASK_BYTES
    within_limit = is_small or get_conf_bytes(spark, TASK_BYTES) <= MAX_TASK_BYTES
    reader = (
        spark if within_limit else clone_session(spark, {TASK_BYTES: MAX_TASK_BYTES})
    ).read
    if files is None or not fs.names(path):
        df = reader.parquet(path)
    else:
        df = reader.option("basePath", path).parquet(*files)
    return require_columns(
        df if within_limit else bind_to_session(spark, df), TABLE_SCHEMAS[table], table
    )


def stream_table(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a source table from the Parquet files arriving in ``input_dir``.

    The per-task size limit of ``read_table`` applies regardless of how much data arrives.
    """
    within_limit = get_conf_bytes(spark, TASK_BYTES) <= MAX_TASK_BYTES
    session = (
        spark if within_limit else clone_session(spark, {TASK_BYTES: MAX_TASK_BYTES})
    )
    reader = session.readStream.schema(
        ", ".join(f"{name} {dtype}" for name, dtype in TABLE_SCHEMAS[table].items())
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream_df = reader.parquet(input_dir)
    return stream_df if within_limit else bind_stream_to_session(spark, stream_df)
