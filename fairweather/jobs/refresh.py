"""Incremental refresh of cleaned monthly weather, without rereading reports that have already been ingested."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.dates import month_of
from fairweather.functions.expressions import named_columns, is_in
from fairweather.measures import MEASURE_NAMES, MONTHLY_AGGREGATIONS
from fairweather.operators.aggregate import (
    merge_partial_aggregates,
    partial_aggregate_by_spec,
)
from fairweather.operators.columns import derive_columns
from fairweather.plans.daily import (
    DAY_VALUE_COLUMNS,
    STATION_DAY_KEY,
    clean_days,
    aggregate_station_months,
    mask_foreign_readings,
)
from fairweather.plans.places import DepartmentLookup, read_departments
from fairweather.plans.tourism import DEPARTMENT_PERIOD_KEY
from fairweather.rules import CORRECTED, Rules
from fairweather.sources.filesystem import FileSystem, as_reader_path
from fairweather.sources.scratch import materialized, create_scratch_folder
from fairweather.sources.stored_table import (
    StoredTable,
    month_bucket_expr,
    collect_partition_values,
)
from fairweather.sources.tables import TABLE_SCHEMAS, read_table, table_bytes

FIRST_BUILD_UNTIL = datetime(2019, 1, 1)

# Number of station buckets per month. More buckets mean less data is rewritten for a few late reports.
BUCKETS = 2

# Late-arriving rows go to separate files. Partitions are compacted when their average file count exceeds this.
_FILES_PER_SLICE = 4

_DEPARTMENT_MONTH = ["departement", "depnum", "ref_month"]


def resolve_bucket_count(spark: SparkSession, folder: str, buckets: int) -> int:
    """Return the bucket count the store was created with, saving ``buckets`` as that count if the store is new."""
    fs = FileSystem(spark, folder)
    path = f"{folder}/_buckets.json"
    if not fs.exists(path):
        fs.write_json(path, buckets)
    return fs.read_json(path)


class IncrementalMonthlyAggregator:
    """Incrementally aggregate cleaned reports by department and month. Ingestion is idempotent and order-independent.

    The latest report for each station and day is stored, partitioned by month and station bucket (``slice``), along
    with each partition's partial aggregates per department. New reports trigger a full recomputation of the affected
    partitions only, so a superseded report no longer contributes to a min/max or to its former department.

    Args:
        counts: Additional aggregate expressions evaluated per station and month, then summed per department.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        departments: DepartmentLookup,
        rules: Rules,
        buckets: int,
        **counts: str,
    ) -> None:
        self.spark = spark
        self.departments = departments
        self.rules = rules
        self.buckets = resolve_bucket_count(spark, folder, buckets)
        self.counts = counts
        self.days = StoredTable(spark, f"{folder}/days", "slice")
        self.subtotals = StoredTable(spark, f"{folder}/subtotals", "bucket")

    def take_in(
        self, reports: DataFrame, source_bytes: int = 0
    ) -> tuple[DataFrame, list[str]]:
        """Ingest reports and return all department rows for the affected months, plus the list of those months.

        See ``clean_days`` for ``source_bytes``.
        """
        partition_cols = named_columns(
            slice=month_bucket_expr(month_of("obs_date"), "station", self.buckets)
        )
        days = clean_days(
            mask_foreign_readings(reports, self.rules),
            self.rules,
            source_bytes=source_bytes,
        )
        cleaned = days.select(
            *STATION_DAY_KEY,
            *DAY_VALUE_COLUMNS,
            "received_at",
            "report_id",
            *partition_cols,
        )
        with materialized(self.spark, cleaned) as new_days:
            slices = collect_partition_values(new_days, "slice")
            self._store_winners(new_days, slices)
        self._add_up(slices)
        months = sorted({name.partition("_")[0] for name in slices})
        subtotals = self.subtotals.read().where(is_in("ref_month", months))
        return (
            merge_partial_aggregates(
                subtotals,
                _DEPARTMENT_MONTH,
                self._sums("stations") | MONTHLY_AGGREGATIONS,
            ),
            months,
        )

    def _store_winners(self, new_days: DataFrame, slices: list[str]) -> None:
        """Upsert the latest report for each station and day, resolving conflicts on key and ordering columns only.

        Stored readings are not shuffled as long as Spark can broadcast the superseded keys.
        """
        existing_slices = sorted(set(slices).intersection(self.days.slices))
        if not existing_slices:
            return self.days.replace_compactly(new_days, slices)
        stored = self.days.read(existing_slices)
        order_key = "struct(received_at, report_id)"
        incoming = new_days.where(is_in("slice", existing_slices)).select(
            *STATION_DAY_KEY, *named_columns(new=order_key)
        )
        matched = incoming.hint("merge").join(
            stored.select(*STATION_DAY_KEY, *named_columns(old=order_key)),
            STATION_DAY_KEY,
        )
        with materialized(
            self.spark,
            matched.select(*STATION_DAY_KEY, *named_columns(superseded="new >= old")),
        ) as conflicts:
            retained = stored.join(
                conflicts.where("superseded"), STATION_DAY_KEY, "left_anti"
            )
            upserts = new_days.join(
                conflicts.where("NOT superseded"), STATION_DAY_KEY, "left_anti"
            )
            if len(stored.inputFiles()) > _FILES_PER_SLICE * len(existing_slices):
                self.days.replace_compactly(retained.unionByName(upserts), slices)
            else:
                self.days.replace(
                    retained.unionByName(upserts.hint("rebalance", "slice")), slices
                )

    def _sums(self, *extra_columns: str) -> dict[str, str]:
        return dict.fromkeys([*extra_columns, "days", *self.counts], "sum")

    def _add_up(self, slices: list[str]) -> None:
        """Recompute the partial aggregates of the given partitions.

        Each station belongs to exactly one bucket, so distinct station counts can be summed across buckets.
        """
        station_months = aggregate_station_months(
            self.days.read(slices), self.departments, **self.counts
        )
        with_slice = derive_columns(
            station_months,
            slice=month_bucket_expr("ref_month", "station", self.buckets),
        )
        subtotals = partial_aggregate_by_spec(
            derive_columns(with_slice, bucket="substring_index(slice, '_', -1)"),
            ["bucket", "slice", *_DEPARTMENT_MONTH],
            self._sums() | MONTHLY_AGGREGATIONS,
            stations="count(DISTINCT station)",
        )
        buckets = {name.partition("_")[2] for name in slices}
        if self.subtotals.version:
            subtotals = subtotals.unionByName(
                self.subtotals.read(buckets).where(f"NOT {is_in('slice', slices)}")
            )
        self.subtotals.replace_compactly(subtotals, buckets)


class MonthlyWeatherStore:
    """Cleaned monthly weather stored under ``folder``, initially loaded from reports received before ``cutoff``.

    The checkpoint lists the ingested source files with their sizes and modification times, so late-arriving reports
    are picked up regardless of ``received_at``. It is written last, and reprocessing a file is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        departments: DepartmentLookup,
        cutoff: datetime,
        rules: Rules = CORRECTED,
        buckets: int = BUCKETS,
    ) -> None:
        self.spark = spark
        self.months = StoredTable(spark, f"{folder}/department_months", "ref_month")
        self._is_early = f"received_at < TIMESTAMP_NTZ '{cutoff.isoformat()}'"
        self._first_keys = StoredTable(spark, f"{folder}/first_build", "is_new")
        self._files_read = StoredTable(spark, f"{folder}/files_read", "extent")
        late_days = f"count_if(NOT {self._is_early})"
        self.increments = IncrementalMonthlyAggregator(
            spark, folder, departments, rules, buckets, late_days=late_days
        )

    def build(self, data_dir: str) -> None:
        """Run the initial load from the ``daily_weather`` table, or complete an interrupted one."""
        if not self._files_read.version:
            source_files = self._source_files(data_dir)
            reports = read_table(self.spark, data_dir, "daily_weather").where(
                self._is_early
            )
            self._advance(reports, table_bytes(self.spark, data_dir, "daily_weather"))
            self._first_keys.replace(
                self.months.read().selectExpr(
                    *DEPARTMENT_PERIOD_KEY, "false AS is_new"
                ),
                ["false"],
            )
            self._files_read.replace(
                derive_columns(source_files, extent="'early'"), ["early"]
            )

    def refresh(self, data_dir: str) -> list[str]:
        """Ingest all unprocessed reports, regardless of their dates, and return the rewritten months."""
        self.build(data_dir)
        source_files = self._source_files(data_dir)
        file_status = source_files.join(
            self._files_read.read(), source_files.columns, "left"
        )
        by_extent = file_status.where("NOT extent <=> 'whole'").groupBy("extent")
        pending = by_extent.agg(
            *named_columns(paths="collect_list(path)", size="sum(length)")
        ).collect()
        batches = [
            self._unread_reports(data_dir, group.extent, group.paths)
            for group in pending
        ]
        if not batches:
            return []
        months = self._advance(
            reduce(DataFrame.union, batches), sum(group.size for group in pending)
        )
        self._files_read.replace(
            derive_columns(source_files, extent="'whole'"), ["early", "whole"]
        )
        return months

    def read(self) -> DataFrame:
        """Return the monthly aggregates.

        ``is_new`` flags rows absent from the initial load. ``late_days`` counts days received at or after the cutoff.
        """
        months = self.months.read().join(
            self._first_keys.read(), DEPARTMENT_PERIOD_KEY, "left"
        )
        return derive_columns(months, is_new="coalesce(is_new, true)").select(
            *_DEPARTMENT_MONTH,
            "stations",
            "days",
            *MEASURE_NAMES,
            "is_new",
            "late_days",
        )

    def _source_files(self, data_dir: str) -> DataFrame:
        """List the current source files. Call this before reading the table so no unread file is checkpointed."""
        files = self.spark.read.format("binaryFile").load(
            f"{data_dir}/daily_weather.parquet"
        )
        return files.selectExpr(
            "_metadata.file_path AS path", "length", "modificationTime"
        )

    def _unread_reports(
        self, data_dir: str, extent: str | None, paths: list[str]
    ) -> DataFrame:
        """Read unprocessed reports from the given files only.

        The collected path list is no larger than the listing that any reader of these files would need.
        """
        reports = read_table(
            self.spark, data_dir, "daily_weather", files=map(as_reader_path, paths)
        )
        return reports.where(
            f"NOT {self._is_early}" if extent == "early" else "true"
        ).select(*TABLE_SCHEMAS["daily_weather"])

    def _advance(self, reports: DataFrame, source_bytes: int) -> list[str]:
        aggregates, months = self.increments.take_in(reports, source_bytes)
        self.months.replace_compactly(aggregates, months)
        return months


def monthly_weather_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = FIRST_BUILD_UNTIL,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Refresh stored monthly weather with late-arriving and corrected reports, rewriting only the affected months."""
    folder = f"{out_dir or create_scratch_folder(spark)}/monthly_weather_refresh"
    store = MonthlyWeatherStore(
        spark,
        folder,
        read_departments(spark, data_dir, CORRECTED),
        cutoff,
        buckets=buckets,
    )
    store.refresh(data_dir)
    return store.read()
