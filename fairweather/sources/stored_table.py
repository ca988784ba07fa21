"""Parquet tables with atomic multi-partition overwrites, used by merges and streaming jobs."""

import math
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fairweather.functions.expressions import named_columns
from fairweather.sources.filesystem import FileSystem, ManagedFolder

PartitionValues = Collection[str | int]

_WRITE_PREFIX = "write="
_MANIFEST = "_manifest.json"
_TASK_BYTES = 16 << 20


def collect_partition_values(df: DataFrame, partition_expr: str) -> list[str | int]:
    """Collect the distinct values of a year, month or bucket expression. The calendar or bucket count bounds them."""
    return sorted(row[0] for row in df.selectExpr(partition_expr).distinct().collect())


def month_bucket_expr(month_expr: str, bucket_key: str, num_buckets: int) -> str:
    """Build SQL for a partition value such as ``2015-06_b3``, so a late row rewrites only one bucket of one month."""
    return f"concat({month_expr}, '_b', pmod(xxhash64({bucket_key}), {num_buckets}))"


class StoredTable:
    """A versioned, single-writer table with one partition (slice) per value of the ``slice_by`` column.

    Each write goes to a new folder, ``_versions/write=<n>/``, and is committed by adding a manifest that maps each
    partition to the write containing it. A failure at any point therefore leaves either the old or the new version.
    The folders are hidden, so a plain Parquet read of ``path`` fails instead of mixing current and superseded rows.

    A partition written by this instance is deleted one write after it is superseded, so a DataFrame from ``read``
    stays valid across one write. Data from previous runs is never deleted; see ``unused_folders``.
    """

    def __init__(self, spark: SparkSession, path: str, partition_col: str) -> None:
        self.spark = spark
        self.path = path
        self.slice_by = partition_col
        self._root = f"{path}/_versions"
        self._files = FileSystem(spark, path)
        self._own_slices: dict[ManagedFolder, set[str]] = {}

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._manifest()["version"]

    @property
    def slices(self) -> list[str]:
        """The sorted values of the non-empty partitions."""
        return sorted(self._manifest()["slices"])

    @property
    def slice_versions(self) -> dict[str, str]:
        """A version ID for each partition: the name of its first file, which Spark makes unique per write."""
        return {
            name: self._files.names(f"{self._root}/{path}")[0]
            for name, path in self._manifest()["slices"].items()
        }

    def read(self, slices: PartitionValues | None = None) -> DataFrame:
        """Read the current version of the table, optionally restricted to the given partitions."""
        manifest = self._manifest()
        if not manifest["version"]:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        schema = StructType.fromJson(manifest["schema"])
        partition_paths = manifest["slices"]
        selected_partitions = (
            partition_paths
            if slices is None
            else partition_paths.keys() & map(str, slices)
        )
        if not selected_partitions:
            return (
                self.spark.range(0)
                .select(*named_columns(**dict.fromkeys(schema.names, "NULL")))
                .to(schema)
            )
        folders = (
            f"{self._root}/{partition_paths[name]}" for name in selected_partitions
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._root)
            .parquet(*folders)
            .to(schema)
        )

    def read_apart(self, slices: PartitionValues) -> DataFrame:
        """Like ``read``, but no task spans table partitions, and each partition's size limits its task count."""
        partition_paths = self._manifest()["slices"]

        def read_partition(name: str) -> DataFrame:
            num_tasks = math.ceil(
                self._files.size(f"{self._root}/{partition_paths[name]}") / _TASK_BYTES
            )
            # Spark would run a union of single-partition DataFrames as one task.
            return self.read([name]).coalesce(max(num_tasks, 2))

        return reduce(
            DataFrame.union,
            map(read_partition, sorted(partition_paths.keys() & map(str, slices))),
            self.read([]),
        )

    def replace(self, df: DataFrame, slices: PartitionValues) -> None:
        """Atomically overwrite the given partitions with ``df``. Those with no rows in ``df`` are emptied."""
        previous_manifest = self._manifest()
        target_partitions = set(map(str, slices))
        write_dir = f"{_WRITE_PREFIX}{max(self._write_numbers(), default=0) + 1}"
        folder = ManagedFolder(self.spark, self._root, name=write_dir)
        df.write.parquet(folder.path, mode="append", partitionBy=self.slice_by)
        written_paths = {
            name.partition("=")[2]: f"{write_dir}/{name}"
            for name in self._files.names(folder.path)
        }
        self._own_slices[folder] = set(written_paths.values())
        if not written_paths.keys() <= target_partitions:
            raise ValueError(
                f"Rows of {min(written_paths.keys() - target_partitions)} lie outside the slices being written"
            )
        partition_paths = {
            name: path
            for name, path in previous_manifest["slices"].items()
            if name not in target_partitions
        } | written_paths
        manifest = {
            "version": previous_manifest["version"] + 1,
            "schema": df.schema.toNullable().jsonValue(),
            "slices": partition_paths,
        }
        self._files.write_json(f"{folder.path}/{_MANIFEST}", manifest)
        self._remove_own_except(
            {*previous_manifest["slices"].values(), *partition_paths.values()}, folder
        )

    def replace_compactly(self, df: DataFrame, slices: PartitionValues) -> None:
        """Rebalance before ``replace``, so a small partition becomes one file and a large one is split across tasks."""
        self.replace(df.hint("rebalance", self.slice_by), slices)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted partition folders, which can be deleted once no reader or writer uses them."""
        write_dirs = (f"{_WRITE_PREFIX}{number}" for number in self._write_numbers())
        all_paths = {
            f"{write_dir}/{name}"
            for write_dir in write_dirs
            for name in self._files.names(f"{self._root}/{write_dir}")
        }
        return [
            f"{self._root}/{folder}"
            for folder in sorted(all_paths - set(self._manifest()["slices"].values()))
        ]

    def _write_numbers(self) -> list[int]:
        return sorted(
            int(name.removeprefix(_WRITE_PREFIX))
            for name in self._files.names(self._root)
        )

    def _manifest(self) -> dict:
        paths = (
            f"{self._root}/{_WRITE_PREFIX}{number}/{_MANIFEST}"
            for number in reversed(self._write_numbers())
        )
        return next(
            map(self._files.read_json, filter(self._files.exists, paths)),
            {"version": 0, "slices": {}},
        )

    def _remove_own_except(
        self, retained_paths: set[str], latest_folder: ManagedFolder
    ) -> None:
        for folder in self._own_slices.keys() - {latest_folder}:
            written_paths = self._own_slices[folder]
            if written_paths.isdisjoint(retained_paths):
                folder.remove()
                del self._own_slices[folder]
            elif stale_paths := written_paths - retained_paths:
                folder.remove_entries([path.partition("/")[2] for path in stale_paths])
                written_paths -= stale_paths
