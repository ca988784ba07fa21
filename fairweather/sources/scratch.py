"""Materialize intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fairweather.sources.filesystem import FileSystem, ManagedFolder
from fairweather.sources.scans import (
    TASK_BYTES,
    get_conf_bytes,
    bind_to_session,
    clone_session,
)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application exits."""
    return ManagedFolder(spark, _shared_folder(spark)).path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new, empty folder that is deleted when the ``with`` block exits."""
    with ManagedFolder(spark, _shared_folder(spark)) as folder:
        yield folder.path


def _write_and_read(
    spark: SparkSession, df: DataFrame, folder: str, task_bytes: int | None = None
) -> DataFrame:
    path = f"{folder}/rows"
    df.write.parquet(path)
    if task_bytes and task_bytes < min(
        FileSystem(spark, path).size(path), get_conf_bytes(spark, TASK_BYTES)
    ):
        return bind_to_session(
            spark,
            clone_session(spark, {TASK_BYTES: task_bytes})
            .read.schema(df.schema)
            .parquet(path),
        )
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, task_bytes: int | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, giving Spark size statistics for join planning.

    If set, ``task_bytes`` caps how much of the stored data each task reads, rounded to whole row groups.
    """
    return _write_and_read(
        df.sparkSession, df, create_scratch_folder(df.sparkSession), task_bytes
    )


@contextmanager
def materialized(spark: SparkSession, df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up when the block exits. Use for recurring work in long-running applications."""
    with temporary_folder(spark) as folder:
        yield _write_and_read(spark, df, folder)


class IterationMaterializer:
    """Materializes one DataFrame per loop iteration, deleting the previous iteration's data after each write."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        previous_folder, self._folder = self._folder, ManagedFolder(
            spark, _shared_folder(spark)
        )
        materialized_df = _write_and_read(spark, df, self._folder.path)
        if previous_folder:
            previous_folder.remove()
        return materialized_df
