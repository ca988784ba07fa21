"""Base class for streaming jobs with a checkpoint, a result table and an idempotent micro-batch handler."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fairweather.functions.expressions import is_in
from fairweather.jobs.refresh import BUCKETS
from fairweather.operators.columns import derive_columns
from fairweather.sources.stored_table import StoredTable


class IncrementalTable(ABC):
    """A result table under ``folder`` that is updated by every micro-batch of a stream.

    On restart, Spark replays the unfinished batch. Every write is an idempotent partition overwrite, so replaying a
    batch that was already applied leaves the table unchanged, and no row is lost or counted twice.
    """

    # Name of the source table to stream.
    follows = "daily_weather"
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.result = StoredTable(spark, f"{folder}/result", "slice")

    @classmethod
    @abstractmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, folder: str, buckets: int = BUCKETS
    ) -> Self:
        """Create the job from its static source tables. ``buckets`` sets the buckets per month for a new store."""

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. The output is passed to ``apply`` in micro-batches."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables."""

    def read(self) -> DataFrame:
        """Read the result as of the last completed micro-batch."""
        return self.result.read().drop("slice")

    def replace_totals(
        self, totals_df: DataFrame, partition_expr: str, changed_partitions: list[str]
    ) -> None:
        """Replace the result rows whose ``partition_expr`` is in ``changed_partitions`` with ``totals_df``.

        Aggregates by department and month do not grow with the input, so the result is partitioned by year only.
        Values of ``partition_expr`` must start with the year.
        """
        years = {f"y{name[:4]}" for name in changed_partitions}
        result_df = derive_columns(
            totals_df, slice=f"concat('y', left({partition_expr}, 4))"
        )
        if self.result.version:
            result_df = result_df.unionByName(
                self.result.read(years).where(
                    f"NOT {is_in(partition_expr, changed_partitions)}"
                )
            )
        self.result.replace_compactly(result_df, years)

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query, resuming from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.apply)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()
