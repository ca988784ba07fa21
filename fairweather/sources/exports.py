"""Incrementally export a table to plain Parquet, partitioned by month, overwriting only the changed partitions."""

from collections.abc import Collection, Mapping
from functools import partial
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fairweather.functions.expressions import named_columns, is_in, row_hash
from fairweather.operators.columns import derive_columns
from fairweather.sources.filesystem import FileSystem, ManagedFolder

MONTH = "ref_month"
ROWS_PER_FILE = 1_000_000

_MANIFEST = "_manifest.json"


class MonthlyExport:
    """A single-writer export to ``ref_month=<yyyy-MM>/part-<n>.parquet`` under ``path``, for any Parquet reader.

    A hidden manifest stores each month's row count and checksum for change detection. A month is removed from the
    manifest before its files are modified and added back once they have been verified, so the next export redoes any
    interrupted work. Files keep their names and are overwritten in place; when a month needs fewer files than before,
    the extra ones are left with zero rows. Readers may see a mix of old and new data while a month is being replaced.

    Args:
        aggregates: Additional aggregates to store in the manifest, as SQL expressions over a month's rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rows_per_file: int = ROWS_PER_FILE,
        **aggregates: str,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.rows_per_file = rows_per_file
        self.figures = aggregates
        self._files = FileSystem(spark, path)

    @property
    def manifest(self) -> dict:
        """Per-month statistics (``months``) and the last exported version of each year (``versions``)."""
        if self._files.exists(f"{self.path}/{_MANIFEST}"):
            return self._files.read_json(f"{self.path}/{_MANIFEST}")
        if unexpected_names := self._files.names(self.path):
            raise FileExistsError(
                f"{self.path} holds {unexpected_names[0]}, but is no export"
            )
        return {"months": {}, "versions": {}}

    def update(
        self, rows: DataFrame, versions: Mapping[str, str], scattered: bool = True
    ) -> list[str]:
        """Sync the export with the table and return the months that were written.

        Args:
            rows: Source rows with a ``ref_month`` column, covering at least the ``stale_years``.
            versions: A version string for each year in the table, which changes whenever its rows may have changed.
            scattered: Whether to shuffle rows by month before writing. If false, each task writes the rows it holds.
        """
        old_manifest = self.manifest
        stale_years = self.stale_years(versions)
        expected = self._summarise(rows.where(is_in(f"left({MONTH}, 4)", stale_years)))
        existing_months = (
            name.partition("=")[2] for name in self._files.names(self.path)
        )
        changed_months = sorted(
            month
            for month in {*expected, *existing_months}
            if month[:4] in stale_years
            and old_manifest["months"].get(month, {}).get("content")
            != _get_content_signature(expected, month)
        )
        entries = {
            month: entry
            for month, entry in old_manifest["months"].items()
            if month not in changed_months
        }
        if changed_months:
            self._write_manifest(
                entries, old_manifest["versions"] | dict.fromkeys(stale_years, "")
            )
            changed_df = rows.where(is_in(MONTH, changed_months))
            self._replace(
                changed_df.hint("rebalance", MONTH) if scattered else changed_df,
                changed_months,
            )
            actual = self._summarise(
                self.read(rows.schema).where(is_in(MONTH, changed_months)),
                **self.figures,
            )
            if mismatched := [
                month
                for month in changed_months
                if _get_content_signature(actual, month)
                != _get_content_signature(expected, month)
            ]:
                raise OSError(
                    f"{mismatched[0]} does not read back from {self.path} as it was written"
                )
            entries |= {
                month: actual.get(
                    month, {"content": _get_content_signature(expected, month)}
                )
                for month in changed_months
            }
        if stale_years or not versions:
            self._write_manifest(entries, versions)
        return changed_months

    def stale_years(self, versions: Mapping[str, str]) -> list[str]:
        """Return the years added, removed or rewritten since the last export. Only these need to be read."""
        return sorted(
            {year for year, _ in self.manifest["versions"].items() ^ versions.items()}
        )

    def read(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path)

    def _summarise(self, rows: DataFrame, **aggregates: str) -> dict[str, dict]:
        """Collect one summary row per month, with its row count, checksum and any extra aggregates.

        The high and low 32 bits of the hashes are summed separately to avoid a per-row decimal cast.
        """
        hashed_df = derive_columns(
            rows, _hash=row_hash(sorted(set(rows.columns) - {MONTH}))
        )
        checksum_expr = f"CAST(sum(_hash >> 32) AS decimal(19)) * {2**32}BD + sum(_hash & {2**32 - 1})"
        signature_expr = f"concat(count(*), ' rows, checksum ', {checksum_expr})"
        summary_rows = (
            hashed_df.groupBy(MONTH)
            .agg(*named_columns(content=signature_expr, **aggregates))
            .collect()
        )
        return {
            row[MONTH]: {name: row[name] for name in ("content", *aggregates)}
            for row in summary_rows
        }

    def _replace(self, rows: DataFrame, months: Collection[str]) -> None:
        """Overwrite the given months, staging outside the export folder so even recursive readers never see staged files."""
        with ManagedFolder(self.spark, f"{self.path}/..", hidden=True) as staging:
            writer = rows.write.option("maxRecordsPerFile", self.rows_per_file)
            writer.parquet(f"{staging.path}/rows", partitionBy=MONTH)
            rows.drop(MONTH).limit(0).write.parquet(f"{staging.path}/none")
            empty_file = self._files.only_file(f"{staging.path}/none")
            for folder in (f"{MONTH}={month}" for month in months):
                staged_folder, get_target_path = (
                    f"{staging.path}/rows/{folder}",
                    partial(_part_file_path, f"{self.path}/{folder}"),
                )
                names = self._files.names(staged_folder)
                for index, name in enumerate(names):
                    self._files.put(f"{staged_folder}/{name}", get_target_path(index))
                for stale_file in takewhile(
                    self._files.exists, map(get_target_path, count(len(names)))
                ):
                    self._files.copy(empty_file, stale_file)

    def _write_manifest(
        self, months: Mapping[str, dict], versions: Mapping[str, str]
    ) -> None:
        manifest = {"months": dict(sorted(months.items())), "versions": dict(versions)}
        self._files.write_json(f"{self.path}/{_MANIFEST}", manifest, replace=True)


def _get_content_signature(summaries: Mapping[str, dict], month: str) -> str:
    return summaries[month]["content"] if month in summaries else "0 rows"


def _part_file_path(folder: str, number: int) -> str:
    return f"{folder}/part-{number:05d}.parquet"
