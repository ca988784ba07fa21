"""Compute each station's reporting sessions and outages from reports that may arrive out of order."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.expressions import named_columns
from fairweather.jobs.refresh import BUCKETS
from fairweather.operators.columns import derive_columns, derive_without_inlining
from fairweather.plans.daily import filter_dated_reports
from fairweather.streaming.maintained import IncrementalTable

# Target partition for compaction. No batch has this ID, so a replayed batch cannot overwrite it.
_COMPACTED_PARTITION = -1


def sessionize_reports(reports_df: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Group each station's dates into sessions, each with the length of the preceding outage.

    Consecutive dates in a session are at most ``max_gap_days`` apart. Also supports streaming input: the state is
    only the set of distinct dates per station, so it is bounded by the calendar however often reports are reissued.
    """
    station_dates_df = (
        filter_dated_reports(reports_df)
        .groupBy("station")
        .agg(*named_columns(dates="sort_array(collect_set(obs_date))"))
    )
    starts_expr = f"filter(sequence(0, size(dates) - 1), i -> i = 0 OR datediff(dates[i], get(dates, i - 1)) > {max_gap_days})"
    sessions_df = derive_without_inlining(
        station_dates_df, "starts", starts_expr
    ).selectExpr("*", "posexplode(starts) AS (stretch, start)")
    return derive_columns(
        sessions_df, stop="coalesce(get(starts, stretch + 1), size(dates))"
    ).select(
        "station",
        *named_columns(
            first_date="dates[start]",
            last_date="dates[stop - 1]",
            days="stop - start",
            outage_days="datediff(dates[start], get(dates, start - 1)) - 1",
        ),
    )


class OutageStream(IncrementalTable):
    """Maintains each station's reporting sessions and outages.

    A late report can merge two sessions, so each micro-batch writes all sessions of the affected stations to its own
    partition, and reads use the latest partition for each station. Partitions are compacted into one whenever their
    count reaches ``compaction_threshold``.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, compaction_threshold: int = 32
    ) -> None:
        super().__init__(spark, folder)
        self.gather_every = compaction_threshold

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, folder: str, buckets: int = BUCKETS
    ) -> Self:
        return cls(spark, folder)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return sessionize_reports(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.result.replace(derive_columns(batch_df, slice=f"{batch_id}L"), [batch_id])
        if len(self.result.slices) >= self.gather_every:
            self.result.replace(
                derive_columns(self.read(), slice=f"{_COMPACTED_PARTITION}L"),
                [*self.result.slices, _COMPACTED_PARTITION],
            )

    def read(self) -> DataFrame:
        ranked_df = derive_columns(
            self.result.read(),
            age="rank() OVER (PARTITION BY station ORDER BY slice DESC)",
        )
        return ranked_df.where("age = 1").drop("slice", "age")
