"""Monthly aggregates from a stream of daily weather reports."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.dates import is_valid_month
from fairweather.functions.text import concat_with_separator
from fairweather.jobs.concurrency import run_concurrently
from fairweather.jobs.refresh import (
    BUCKETS,
    IncrementalMonthlyAggregator,
    resolve_bucket_count,
)
from fairweather.operators.columns import derive_columns
from fairweather.operators.joins import join_summary
from fairweather.plans import monthly
from fairweather.plans.daily import filter_invalid_reports
from fairweather.plans.hotels import read_clean_nights
from fairweather.plans.places import DepartmentLookup, read_departments
from fairweather.plans.tourism import add_nights
from fairweather.rules import CORRECTED, ORIGINAL, Rules
from fairweather.sources.filesystem import FileSystem
from fairweather.sources.scratch import materialize, materialized
from fairweather.sources.stored_table import (
    StoredTable,
    month_bucket_expr,
    collect_partition_values,
)
from fairweather.streaming.maintained import IncrementalTable


class MonthlyWeatherStream(IncrementalTable):
    """Monthly department aggregates over all reports, including duplicates and corrections.

    Spark's state store holds the running monthly station aggregates. They are also stored in a table partitioned by
    month and department bucket. Each batch upserts into the affected partitions and recomputes their department rows.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        departments: DepartmentLookup,
        rules: Rules = ORIGINAL,
        buckets: int = BUCKETS,
    ) -> None:
        super().__init__(spark, output_dir)
        self.departments = departments
        self.rules = rules
        self.station_months = StoredTable(
            spark, f"{output_dir}/station_months", "slice"
        )
        # Dates are not validated here, so map all malformed ones to a single month to bound the partition count.
        month_expr = f"IF({is_valid_month(concat_with_separator('year', 'mo'))}, {concat_with_separator('year', 'mo')}, 'none')"
        self._slice = month_bucket_expr(
            month_expr, "departement", resolve_bucket_count(spark, output_dir, buckets)
        )

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, output_dir: str, buckets: int = BUCKETS
    ) -> Self:
        return cls(
            spark, output_dir, read_departments(spark, data_dir), buckets=buckets
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return monthly.summarise_stations(
            monthly.filter_year_folders(stream_df, self.rules), self.rules
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(self.spark, batch_df) as updates_df:
            station_months_df = derive_columns(
                monthly.assign_station_month_departments(updates_df, self.departments),
                slice=self._slice,
            )
            partitions = collect_partition_values(station_months_df, "slice")
            join_keys = monthly.STATION_MONTH_KEY
            if self.station_months.version:
                existing_df = self.station_months.read(partitions)
                station_months_df = station_months_df.unionByName(
                    join_summary(
                        existing_df,
                        updates_df.select(*join_keys),
                        join_keys,
                        "left_anti",
                    )
                )
            self.station_months.replace_compactly(station_months_df, partitions)
        self.replace_totals(
            monthly.summarise_departments(self.station_months.read(partitions)),
            self._slice,
            partitions,
        )


class WeatherTourismStream(IncrementalTable):
    """Cleaned monthly department weather joined with hotel nights.

    Reports are deduplicated to the last one received per station and day. This state grows with the number of days,
    so it is kept in a table instead of the state store. Invalid reports go to the Parquet table
    ``<output_dir>/quarantine``.

    Args:
        nights: Hotel nights per department, residence and month. Materialized once, when the job is set up.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        departments: DepartmentLookup,
        nights: DataFrame,
        rules: Rules = CORRECTED,
        buckets: int = BUCKETS,
    ) -> None:
        super().__init__(spark, output_dir)
        self.nights = materialize(nights)
        self.rules = rules
        self.weather = IncrementalMonthlyAggregator(
            spark, output_dir, departments, rules, buckets
        )

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, output_dir: str, buckets: int = BUCKETS
    ) -> Self:
        departments = read_departments(spark, data_dir, CORRECTED)
        return cls(
            spark,
            output_dir,
            departments,
            read_clean_nights(spark, data_dir),
            buckets=buckets,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        (weather_df, months), _ = run_concurrently(
            self.spark,
            lambda: self.weather.take_in(batch_df),
            lambda: self._set_aside(batch_df, batch_id),
        )
        self.replace_totals(
            add_nights(weather_df, self.nights, self.rules), "ref_month", months
        )

    def _set_aside(self, batch_df: DataFrame, batch_id: int) -> None:
        quarantine_path = f"{self.folder}/quarantine/batch={batch_id}"
        if not FileSystem(self.spark, quarantine_path).exists(
            f"{quarantine_path}/_SUCCESS"
        ):
            filter_invalid_reports(batch_df, self.rules).write.parquet(
                quarantine_path, mode="append"
            )
