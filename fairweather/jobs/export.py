"""Export the stored daily table for external tools, which cannot distinguish its current files from superseded ones."""

from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.dates import month_of, lookup_month
from fairweather.functions.expressions import literal, named_columns, is_in
from fairweather.jobs.merges import DailyWeatherStore, open_daily_store
from fairweather.measures import MEASURE_NAMES
from fairweather.operators.columns import derive_columns
from fairweather.plans.daily import DAY_VALUE_COLUMNS, STATION_DAY_KEY
from fairweather.sources.exports import MONTH, ROWS_PER_FILE, MonthlyExport
from fairweather.sources.scratch import create_scratch_folder
from fairweather.sources.stored_table import PartitionValues
from fairweather.sources.tables import read_table

_MANIFEST_METRICS = {
    "days": "count(*)",
    "stations": "count(DISTINCT station)",
    "readings": " + ".join(f"count({name})" for name in MEASURE_NAMES),
    "temp_mean": "avg(temp_mean)",
}


class DailyWeatherExport:
    """Exports a store's current daily records as a ``MonthlyExport`` at ``path``."""

    def __init__(
        self, store: DailyWeatherStore, path: str, rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        self.store = store
        self.files = MonthlyExport(
            store.spark, path, rows_per_file, **_MANIFEST_METRICS
        )

    def update(self) -> list[str]:
        """Rewrite and return the months whose records changed. Years unaffected by any merge are not scanned."""
        versions = self.store.days.slice_versions
        return self.files.update(
            self._days(self.files.stale_years(versions)), versions, scattered=False
        )

    def count(self) -> DataFrame:
        """Recompute the manifest metrics from the exported files, as an external reader would see them."""
        return (
            self.files.read(self._days([]).schema)
            .groupBy(MONTH)
            .agg(*named_columns(**_MANIFEST_METRICS))
        )

    def _days(self, years: PartitionValues) -> DataFrame:
        """Read the daily records for ``years`` and add a month column.

        Each task reads from a single year, so a month spans only a few tasks without a shuffle.
        """
        int_years = sorted(map(int, years))
        month = (
            lookup_month("obs_date", range(int_years[0], int_years[-1] + 1))
            if int_years
            else month_of("obs_date")
        )
        return self.store.days.read_apart(years).select(
            *STATION_DAY_KEY, *DAY_VALUE_COLUMNS, *named_columns(**{MONTH: month})
        )


def daily_weather_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the stored daily table as plain Parquet, merge the delivery into the table, and refresh the export.

    Returns the metrics for each month, along with its row count before the merge and whether it was rewritten.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    store = open_daily_store(spark, data_dir, out_dir)
    export = DailyWeatherExport(store, f"{out_dir}/daily_weather_export")
    export.update()
    previous_counts = {
        month: metrics.get("days", 0)
        for month, metrics in export.files.manifest["months"].items()
    }
    store.merge(read_table(spark, data_dir, "weather_lines"))
    rewritten_months = export.update()
    days_by_month = f"map({', '.join(literal(part) for entry in previous_counts.items() for part in entry)})"
    previous_days = (
        f"coalesce(CAST({days_by_month} AS map<string, bigint>)[{MONTH}], 0)"
    )
    return derive_columns(
        export.count(),
        previous_days=previous_days,
        rewritten=is_in(MONTH, rewritten_months),
    )
