"""Department totals of hotel nights from a stream of revisions."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.expressions import named_columns
from fairweather.jobs.refresh import BUCKETS, resolve_bucket_count
from fairweather.operators.columns import derive_columns
from fairweather.plans.hotels import RESIDENCE_KEYS, filter_hotel_series
from fairweather.plans.series import (
    get_latest_observations,
    build_baseline_revisions,
    filter_valid_revisions,
)
from fairweather.rules import CORRECTED, Rules
from fairweather.sources.scratch import materialize, materialized
from fairweather.sources.stored_table import (
    StoredTable,
    month_bucket_expr,
    collect_partition_values,
)
from fairweather.sources.tables import read_table
from fairweather.streaming.maintained import IncrementalTable

_TOTAL_KEYS = [*RESIDENCE_KEYS, "ref_month"]


class HotelNightsStream(IncrementalTable):
    """Maintains hotel nights by department, residence and month, initialized from the wide table of series values.

    The latest observations are partitioned by month and by a hash bucket of department and residence. Each
    micro-batch upserts into the affected partitions and recomputes their totals. Unlike applying deltas, this does
    not accumulate rounding error or depend on arrival order.
    """

    follows = "series_revisions"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog_df: DataFrame,
        values: DataFrame,
        rules: Rules = CORRECTED,
        buckets: int = BUCKETS,
    ) -> None:
        super().__init__(spark, folder)
        labels_df = (
            filter_hotel_series(catalog_df, rules)
            .groupBy("idbank", *RESIDENCE_KEYS)
            .agg(*named_columns(copies="count(*)"))
        )
        self.labels = materialize(labels_df)
        self.figures = StoredTable(spark, f"{folder}/figures", "slice")
        self._slice = month_bucket_expr(
            "ref_month",
            ", ".join(RESIDENCE_KEYS),
            resolve_bucket_count(spark, folder, buckets),
        )
        if not self.result.version:
            self._take_in(build_baseline_revisions(values))

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, folder: str, buckets: int = BUCKETS
    ) -> Self:
        catalog_df, values_df = (
            read_table(spark, data_dir, table)
            for table in ("series_catalog", "series_values")
        )
        return cls(spark, folder, catalog_df, values_df, buckets=buckets)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._take_in(get_latest_observations(filter_valid_revisions(batch_df)))

    def _take_in(self, observations_df: DataFrame) -> None:
        with materialized(
            self.spark,
            derive_columns(
                observations_df.join(self.labels, "idbank"), slice=self._slice
            ),
        ) as updates_df:
            partitions = collect_partition_values(updates_df, "slice")
            combined_df = (
                updates_df.unionByName(self.figures.read(partitions))
                if self.figures.version
                else updates_df
            )
            self.figures.replace_compactly(
                get_latest_observations(combined_df, RESIDENCE_KEYS), partitions
            )
        self.replace_totals(
            _aggregate_totals(self.figures.read(partitions)), self._slice, partitions
        )


def _aggregate_totals(observations_df: DataFrame) -> DataFrame:
    non_null_df = observations_df.where("amount IS NOT NULL")
    return non_null_df.groupBy(*_TOTAL_KEYS).agg(
        *named_columns(nights="sum(amount * copies)", cells="sum(copies)")
    )
