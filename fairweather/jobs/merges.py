"""Stored tables that accept incremental upserts. A merge rewrites only the affected year partitions.

Quarantined rows are partitioned by the target ``table_version``, so retrying an interrupted merge adds no duplicates.
"""

from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.dates import year_of_month
from fairweather.operators.columns import derive_columns
from fairweather.operators.joins import merge_rows
from fairweather.operators.months import list_months, years_spanned
from fairweather.plans import delivery, series
from fairweather.plans.daily import (
    DAY_VALUE_COLUMNS,
    STATION_DAY_KEY,
    clean_days,
    filter_invalid_reports,
)
from fairweather.rules import CORRECTED, Rules
from fairweather.sources.scratch import materialized, create_scratch_folder
from fairweather.sources.stored_table import StoredTable, collect_partition_values
from fairweather.sources.tables import read_table, table_bytes


def _set_aside(
    rejected_df: DataFrame, quarantine: StoredTable, target_table: StoredTable
) -> None:
    version = target_table.version + 1
    quarantine.replace(
        derive_columns(rejected_df, table_version=str(version)), [version]
    )


class DailyWeatherStore:
    """Cleaned daily weather stored under ``folder``, one row per station and day."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = CORRECTED
    ) -> None:
        self.spark = spark
        self.rules = rules
        self.days = StoredTable(spark, f"{folder}/days", "year")
        self.rejected_lines = StoredTable(
            spark, f"{folder}/quarantine/lines", "table_version"
        )
        self.invalid_changes = StoredTable(
            spark, f"{folder}/quarantine/changes", "table_version"
        )

    def build(self, reports: DataFrame, source_bytes: int = 0) -> None:
        """Clean the raw reports and write the daily table. See ``clean_days`` for ``source_bytes``."""
        cleaned = clean_days(reports, self.rules, source_bytes=source_bytes)
        days = derive_columns(self._as_stored(cleaned), outcome="'kept'")
        self.days.replace(days, self.rules.years)

    def merge(self, lines: DataFrame) -> None:
        """Upsert full rows from a delivery, using its last line for each station and day. Rows are never deleted."""
        validated = delivery.validate_lines(lines, self.rules)
        _set_aside(delivery.rejected_lines(validated), self.rejected_lines, self.days)
        with materialized(self.spark, delivery.parse_valid_lines(validated)) as reports:
            _set_aside(
                filter_invalid_reports(reports, self.rules),
                self.invalid_changes,
                self.days,
            )
            self._apply(reports)

    def read(self) -> DataFrame:
        """Return the daily rows with their outcome in the latest merge: kept, inserted, unchanged or updated."""
        outcome = f"IF(table_version = {self.days.version}, outcome, 'kept') AS outcome"
        return self.days.read().selectExpr(
            *STATION_DAY_KEY, *DAY_VALUE_COLUMNS, outcome
        )

    def _apply(self, reports: DataFrame) -> None:
        with materialized(
            self.spark, self._as_stored(clean_days(reports, self.rules, "line_id DESC"))
        ) as changes:
            years = collect_partition_values(changes, "year")
            self.days.replace(
                merge_rows(
                    self.days.read(years), changes, STATION_DAY_KEY, _with_merge_outcome
                ),
                years,
            )

    def _as_stored(self, days: DataFrame) -> DataFrame:
        metadata_columns = [
            "year(obs_date) AS year",
            f"{self.days.version + 1} AS table_version",
        ]
        return days.selectExpr(*STATION_DAY_KEY, *DAY_VALUE_COLUMNS, *metadata_columns)


def _with_merge_outcome(stored: DataFrame, changes: DataFrame) -> DataFrame:
    values = f"struct({', '.join(DAY_VALUE_COLUMNS)})"
    joined = changes.join(
        stored.selectExpr(*STATION_DAY_KEY, f"{values} AS before"),
        STATION_DAY_KEY,
        "left",
    )
    outcome = f"CASE WHEN before IS NULL THEN 'inserted' WHEN before = {values} THEN 'unchanged' ELSE 'updated' END"
    return derive_columns(joined, outcome=outcome).drop("before")


class SeriesValueStore:
    """Time series values stored under ``folder``, one row per series and month."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.figures = StoredTable(spark, f"{folder}/figures", "year")
        self.invalid_revisions = StoredTable(
            spark, f"{folder}/quarantine/revisions", "table_version"
        )

    def build(self, values: DataFrame) -> None:
        """Load the baseline values from the wide-format table."""
        self.figures.replace(
            _with_year(series.build_baseline_revisions(values)),
            years_spanned(list_months(values)),
        )

    def merge(self, revisions: DataFrame) -> None:
        """Apply updates, inserts and withdrawals. The merge is idempotent and independent of batch boundaries."""
        _set_aside(
            series.invalid_revisions(revisions), self.invalid_revisions, self.figures
        )
        with materialized(
            self.spark,
            _with_year(
                series.get_latest_observations(series.filter_valid_revisions(revisions))
            ),
        ) as changes:
            years = collect_partition_values(changes, "year")
            self.figures.replace(
                merge_rows(
                    self.figures.read(years),
                    changes,
                    series.OBSERVATION_KEY,
                    _upsert_latest_values,
                ),
                years,
            )

    def read(self) -> DataFrame:
        """Return the current values, each with the ID of the revision that set it, if any."""
        return (
            self.figures.read()
            .where("amount IS NOT NULL")
            .select(*series.OBSERVATION_KEY, "amount", "revision_id")
        )


def _with_year(df: DataFrame) -> DataFrame:
    return derive_columns(df, year=year_of_month("ref_month"))


def _upsert_latest_values(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return series.get_latest_observations(stored.unionByName(changes))


def open_daily_store(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DailyWeatherStore:
    """Open the daily weather store under ``out_dir``, building it from the source table if it does not exist."""
    store = DailyWeatherStore(spark, f"{out_dir}/daily_weather_upsert")
    if not store.days.version:
        store.build(
            read_table(spark, data_dir, "daily_weather"),
            table_bytes(spark, data_dir, "daily_weather"),
        )
    return store


def daily_weather_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a delivery of new and corrected records into the cleaned daily table, building it first if needed."""
    store = open_daily_store(spark, data_dir, out_dir or create_scratch_folder(spark))
    store.merge(read_table(spark, data_dir, "weather_lines"))
    return store.read()


def series_revision_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge revised, new and withdrawn values into the long-format series table, building it first if needed."""
    store = SeriesValueStore(
        spark, f"{out_dir or create_scratch_folder(spark)}/series_revision_merge"
    )
    if not store.figures.version:
        store.build(read_table(spark, data_dir, "series_values"))
    store.merge(read_table(spark, data_dir, "series_revisions"))
    return store.read()
