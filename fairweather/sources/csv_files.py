"""Read and write UTF-8 CSV files with headers. Fields are read as strings; padding, quotes and line breaks round-trip."""

import hashlib
from collections.abc import Collection, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fairweather.functions.expressions import literal, named_columns, quoted
from fairweather.functions.text import format_csv_line, file_name
from fairweather.operators.columns import derive_columns
from fairweather.sources.csv_layouts import LineBreakMode, CsvReadOptions
from fairweather.sources.csv_records import cell, read_records
from fairweather.sources.filesystem import FileSystem, ManagedFolder, without_wildcards
from fairweather.sources.scratch import materialize
from fairweather.sources.text_blocks import ROW_INDEX_IN_PARTITION, TextBlocks

CRLF = "\r\n"
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def require_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    """Return the paths, or raise an error listing those that are missing or that Spark would ignore as hidden."""
    if not paths:
        raise FileNotFoundError("Missing input: there is nothing to read")
    fs = FileSystem(spark, paths[0])
    missing = [path for path in paths if not fs.exists(path)]
    if missing:
        raise FileNotFoundError(f"Missing input: {', '.join(missing)}")
    if hidden := list(filter(fs.is_hidden_file, paths)):
        raise ValueError(
            f"Spark reads no file whose name begins with _ or a full stop: {', '.join(hidden)}"
        )
    return paths


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    sep: str = ",",
    keep_empty: bool = False,
    skip: int = 0,
    line_breaks: LineBreakMode = "checked",
    containing: str = "",
    quarantine: str | None = None,
    extra: Mapping[str, str] | None = None,
    order: str | None = None,
    nested: bool = False,
) -> DataFrame:
    """Read CSV files, matching columns by case-insensitive header name. Large files are split across tasks.

    The first record of each file is its header; a repeated header is treated as data. Columns missing from a file are
    null. Empty lines are skipped. There is no limit on a record's size or line count.

    A line is malformed if it has invalid encoding, or if it has invalid quoting or the wrong field count and is not
    part of a valid record. Every line of a file is malformed if its header has invalid encoding, invalid quoting or
    duplicate names. Unless ``quarantine`` is set, a malformed line fails the read, reporting its file and text.

    Args:
        keep_empty: Read quoted empty fields as empty strings, matching this module's writers. Otherwise all empty
            fields are null.
        skip: Number of records to skip after each file's header. They are skipped by position, even if they are empty,
            malformed or identical to the header.
        line_breaks: How to handle line breaks in fields. Two lines truncated inside quotes can look like one field
            containing the records between them. ``never`` treats them as malformed, ``trusted`` treats them as one
            record, and ``checked`` allows line breaks but fails on such an ambiguous field.
        containing: Substring prefilter. Records without it are validated, but neither parsed nor returned. Use it
            ahead of a filter that looks for the text in a specific column.
        quarantine: Parquet table for malformed lines, with columns ``file_path``, ``file_modified``, ``line_text``,
            ``reason`` and ``source_version``, which identifies the files and options of the read that first found them.
            Rereading an unchanged file adds no rows, regardless of which other files are read with it.
        extra: Columns to append, as SQL expressions over a record's ``file``, the file's ``modified`` time, and its
            ``place``, which increases monotonically within the file.
        order: Name of an ordering column to append last. It sorts records by file name, then by position in the file.
        nested: Whether to read subfolders recursively.
    """
    paths = require_paths(spark, [path] if isinstance(path, str) else path)
    read_options = CsvReadOptions(
        sep, keep_empty, skip, line_breaks, containing, allow_damage=bool(quarantine)
    )
    source, records_df, malformed_df = read_records(
        TextBlocks(spark, paths, nested), read_options
    )
    if quarantine:
        version = hashlib.sha256(
            repr((source.version, sep, skip, line_breaks)).encode()
        ).hexdigest()
        _write_partition_if_absent(
            malformed_df, quarantine, f"source_version=v{version[:16]}"
        )
    columns = [
        *((name, cell(index)) for index, name in enumerate(source.names)),
        *(extra or {}).items(),
    ]
    if order:
        records_df = _with_file_offsets(records_df, source.files)
        columns.append((order, "file_offset + place"))
    return records_df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in columns)
    )


def _write_partition_if_absent(df: DataFrame, table_path: str, partition: str) -> None:
    """Atomically write the rows not already in the table as a new partition. Do nothing if the partition exists."""
    spark = df.sparkSession
    fs = FileSystem(spark, table_path)
    existing_partitions = fs.names(table_path)
    if partition in existing_partitions:
        return
    if existing_partitions:
        existing_df = (
            spark.read.schema(df.schema)
            .parquet(without_wildcards(table_path))
            .select(*df.columns)
            .distinct()
        )
        df = df.join(existing_df, df.columns, "left_anti")
    with ManagedFolder(spark, table_path, hidden=True) as staging:
        df.write.parquet(f"{staging.path}/rows")
        fs.rename(f"{staging.path}/rows", f"{table_path}/{partition}")


def _with_file_offsets(records_df: DataFrame, files: list[str]) -> DataFrame:
    """Add a ``file_offset`` column that divides the non-negative bigint range evenly among the files."""
    if len(files) <= 1:
        return derive_columns(records_df, file_offset="0L")
    offsets = [index * (2**63 // len(files)) for index in range(len(files))]
    return records_df.join(
        records_df.sparkSession.createDataFrame(
            pa.table({"file": files, "file_offset": offsets})
        ),
        "file",
    )


def read_written_csv(
    spark: SparkSession, path: str, keep_empty: bool = True, **options: str
) -> DataFrame:
    """Read files written by this module. They are well-formed, so Spark's built-in reader handles them in one pass."""
    default_options = {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    if keep_empty:
        default_options["nullValue"] = "\0"
    require_paths(spark, [path])
    return spark.read.options(**default_options | options).csv(without_wildcards(path))


def year_folders(root: str, years: Iterable[int]) -> list[str]:
    return [f"{root}/{year}" for year in years]


def read_year_range(
    spark: SparkSession, root: str, years: Iterable[int], **options: object
) -> DataFrame:
    """Read each ``<root>/<year>/`` folder recursively with ``read_csv``, without listing files for other years."""
    return read_csv(spark, year_folders(root, years), nested=True, **options)


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the raw lines of ``<root>/<year>/<name>`` as ``line_id``, ``file_path`` and ``line_text``.

    ``line_id`` increases monotonically by file name, then by position in the file.
    """
    lines_df = spark.read.text(f"{root}/*/*").select(
        *named_columns(
            file_path=file_name("_metadata.file_path", parts=2),
            block="_metadata.file_block_start",
            place="monotonically_increasing_id()",
            line_text="value",
        )
    )
    sorted_df = lines_df.orderBy("file_path", "block", "place")
    return materialize(
        sorted_df.select(
            *named_columns(line_id="monotonically_increasing_id()"),
            "file_path",
            "line_text",
        )
    )


def write_csv(
    df: DataFrame, path: str, sep: str = ",", single_file: bool = True
) -> None:
    """Write CSV files with headers; fail if the folder exists. With ``single_file``, only the write runs in one task."""
    writer = (
        df.repartition(1).write.option("maxRecordsPerFile", 0)
        if single_file
        else df.write
    )
    writer.options(**WRITE_OPTIONS).csv(path, sep=sep)


def write_quoted_csv(df: DataFrame, path: str, order: str | None = None) -> None:
    """Write RFC 4180 files with headers to a new folder: minimal quoting, doubled inner quotes, CRLF line endings.

    With ``order``, write one file sorted by that column, omitting the column itself; otherwise write one file per task.
    Lines are formatted here because Spark's CSV writer would also convert line breaks inside fields to CRLF.
    """
    header_expr, record_expr = _header_and_record(
        [name for name in df.columns if name != order]
    )
    # A placeholder row ensures the header is written even for an empty DataFrame.
    placeholder_df = df.sparkSession.sql("SELECT NULL AS place, NULL AS line")
    lines_df = placeholder_df.union(
        df.select(
            *named_columns(place=quoted(order) if order else "0", line=record_expr)
        )
    )
    if order:
        lines_df = lines_df.repartition(1).sortWithinPartitions("place")
    output_df = lines_df.selectExpr(
        f"concat_ws({literal(CRLF)}, IF({ROW_INDEX_IN_PARTITION} = 0, {header_expr}, NULL), line)"
    )
    output_df.write.option("maxRecordsPerFile", 0).text(path, lineSep=CRLF)


def write_quoted_files(
    df: DataFrame, path: str, names: Collection[str], by: str, order: str
) -> dict[str, str]:
    """Write one file per name in parallel, partitioned by the ``by`` column and formatted like ``write_quoted_csv``.

    ``names`` lists the possible values of ``by``. Each file is sorted by ``order`` and omits both columns.
    Returns a mapping from each name to its file under ``path``.
    """
    spark = df.sparkSession
    header_expr, record_expr = _header_and_record(
        [name for name in df.columns if name not in (by, order)]
    )
    names_df = spark.createDataFrame(
        pa.table({"name": pa.array(list(names), pa.string())})
    )
    headers_df = names_df.select(
        *named_columns(file="md5(name)", place="NULL", line=header_expr)
    )
    lines_df = headers_df.union(
        df.select(
            *named_columns(
                file=f"md5({quoted(by)})", place=quoted(order), line=record_expr
            )
        )
    )
    sorted_df = (
        lines_df.repartition("file").sortWithinPartitions("file", "place").drop("place")
    )
    sorted_df.write.option("maxRecordsPerFile", 0).partitionBy("file").text(
        path, lineSep=CRLF
    )
    fs = FileSystem(spark, path)
    return {
        name: fs.only_file(f"{path}/file={hashlib.md5(name.encode()).hexdigest()}")
        for name in names
    }


def _header_and_record(columns: list[str]) -> tuple[str, str]:
    return format_csv_line(list(map(literal, columns))), format_csv_line(
        [f"CAST({quoted(name)} AS STRING)" for name in columns]
    )


def read_quoted_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of ``write_quoted_csv`` losslessly, as strings or cast to ``schema``."""
    raw_df = read_written_csv(spark, path, lineSep=CRLF)
    if schema is None:
        return raw_df
    return raw_df.select(
        *(F.col(quoted(field.name)).cast(field.dataType) for field in schema)
    )
