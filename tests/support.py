"""Shared test helpers for Spark sessions, test data and assertions."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairweather.session import build_session
from fairweather.sources.filesystem import FileSystem
from fairweather.sources.tables import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def local_session() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        # The C2 JIT costs more time than it saves on small data. Use vfork, as Hadoop forks for every file it creates.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        " -Djdk.lang.Process.launchMechanism=vfork",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_source_df(
    spark: SparkSession, table: str, rows: Iterable[dict], first_id: int = 1
) -> DataFrame:
    """Create a DataFrame with a source table's schema, defaulting its first column to sequential ids."""
    columns = TABLE_SCHEMAS[table]
    rows_with_id = (
        {next(iter(columns)): row_id} | row for row_id, row in enumerate(rows, first_id)
    )
    return create_df(
        spark,
        ", ".join(f"{name} {dtype}" for name, dtype in columns.items()),
        rows_with_id,
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def stop_before_commit(folder_name: str) -> Iterator[None]:
    """Simulate a crash between writing and committing to the given table, and assert that the block raises."""
    write_json = FileSystem.write_json

    def fail_on_commit(
        fs: FileSystem, path: str, content: object, replace: bool = False
    ) -> None:
        if f"/{folder_name}/" in path and content:
            raise OSError("made-up loss of the application")
        write_json(fs, path, content, replace)

    with mock.patch.object(FileSystem, "write_json", fail_on_commit), pytest.raises(
        Exception, match="made-up loss"
    ):
        yield


def bytes_read(spark: SparkSession) -> int:
    """Return the total bytes the local session has read from Hadoop file systems."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``df.explain`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, parameter: str, check: Callable
) -> Iterator[dict[object, Future]]:
    """Run ``check`` concurrently for each selected test parameter value, as one small query leaves most cores idle."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    values = [
        item.callspec.params[parameter]
        for item in selected_tests
        if parameter in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {value: pool.submit(check, value) for value in values}
        pool.shutdown(cancel_futures=True)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``input_dir``."""
    connection = duckdb.connect()
    for table in Path(input_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
    return connection


def query_duckdb(input_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(input_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_rows(rows: Iterable[Sequence], float_indices: set[int]) -> list[Sequence]:
    """Sort rows by non-float columns first, so floating-point error cannot misalign the comparison."""

    def sort_key(row: Sequence) -> tuple:
        exact_key = [
            (value is None, value)
            for i, value in enumerate(row)
            if i not in float_indices
        ]
        return exact_key, [
            (row[i] is None, round(row[i] or 0, 4)) for i in sorted(float_indices)
        ]

    return sorted(rows, key=sort_key)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_rows_equal(
    actual: DataFrame | Sequence[Sequence], expected: DataFrame | Sequence[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    float_indices = {
        i
        for row in (*actual, *expected)
        for i, value in enumerate(row)
        if isinstance(value, float)
    }
    for actual_row, expected_row in zip(
        _sort_rows(actual, float_indices), _sort_rows(expected, float_indices)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, input_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(input_dir) as connection:
        result = connection.execute(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in result.description
        ]
        expected = result.fetchall()
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    assert_rows_equal(df, expected)
