"""Write results as plain folders of files that any reader can load from the output path.

Replaceable outputs use fixed file names, which a rerun overwrites. Nothing at the caller's path is ever deleted, so
unrelated files there are safe.
"""

from collections.abc import Callable, Collection, Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fairweather.sources.filesystem import FileSystem, ManagedFolder

CSV_FILE = "part-00000.csv"
PARQUET_FILE = "part-00000.parquet"


class CsvOutput:
    """A folder with a single CSV file and a hidden commit marker (``_receipt.json``) to detect incomplete writes.

    Args:
        made_from: A description of the inputs and settings, stored in the commit marker.
        replace: Whether ``publish`` may write to an existing folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        made_from: Any = None,
        replace: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.made_from = made_from
        self.replace = replace
        self._files = FileSystem(spark, folder)
        self._receipt_path = f"{folder}/_receipt.json"

    @property
    def path(self) -> str:
        """The output folder. Raises after an incomplete write; a folder with no marker is external and trusted."""
        if self._files.exists(self._receipt_path) and not self._receipt():
            raise FileNotFoundError(f"No write to {self.folder} has finished")
        return self.folder

    def is_current(self) -> bool:
        """Return whether the file matches a committed write with the same inputs and settings."""
        return (
            self._files.names(self.folder) == [CSV_FILE]
            and self._receipt() == self._due_receipt()
        )

    def publish(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` to write a single file to a new staging folder, then commit that file to the output."""
        if not self.replace and self._files.exists(self.folder):
            raise FileExistsError(f"The target {self.folder} exists")
        _require_no_unexpected_files(self._files, self.folder, CSV_FILE)
        self._files.write_json(self._receipt_path, None, replace=True)
        with ManagedFolder(self.spark, self.folder, hidden=True) as staging:
            write_fn(f"{staging.path}/rows")
            self._files.put(
                self._files.only_file(f"{staging.path}/rows"),
                f"{self.folder}/{CSV_FILE}",
            )
        self._files.write_json(self._receipt_path, self._due_receipt(), replace=True)
        return self.folder

    def _due_receipt(self) -> dict:
        return {
            "made_from": self.made_from,
            "bytes": self._files.size(f"{self.folder}/{CSV_FILE}"),
        }

    def _receipt(self) -> dict | None:
        try:
            return (
                self._files.read_json(self._receipt_path)
                if self._files.exists(self._receipt_path)
                else None
            )
        except ValueError:
            return None


def replace_files(
    spark: SparkSession,
    folder: str,
    names: Collection[str],
    write_fn: Callable[[str, list[str]], Mapping[str, str]],
) -> None:
    """Overwrite a folder with the named files. Files from previous runs that are not in ``names`` are emptied of rows.

    ``write_fn`` takes a new staging folder and all file names, including those from previous runs, and returns the
    staged path for each name. A hidden manifest tracks the files of previous runs; any other file raises an error
    instead of being overwritten.
    """
    fs = FileSystem(spark, folder)
    manifest_path = f"{folder}/_files.json"
    previous_names = fs.read_json(manifest_path) if fs.exists(manifest_path) else []
    _require_no_unexpected_files(fs, folder, *previous_names)
    all_names = sorted({*previous_names, *names})
    with ManagedFolder(spark, folder, hidden=True) as staging:
        staged_paths = write_fn(f"{staging.path}/rows", all_names)
        fs.write_json(manifest_path, all_names, replace=True)
        for name in all_names:
            fs.put(staged_paths[name], f"{folder}/{name}")


def replace_years(df: DataFrame, path: str, years: Iterable[int]) -> None:
    """Overwrite the given ``year`` partitions of a Parquet table, leaving other years unchanged.

    Each year is written as a single file in ``year=<yyyy>/``, even if it has no rows. This suits aggregates by
    department and month, whose size does not grow with the input.
    """
    spark = df.sparkSession
    folders = [f"year={year}" for year in years]
    fs = FileSystem(spark, path)
    for folder in folders:
        _require_no_unexpected_files(fs, f"{path}/{folder}", PARQUET_FILE)
    with ManagedFolder(spark, path, hidden=True) as staging:
        staged_path = f"{staging.path}/rows"
        df.repartition(len(folders), "year").write.option(
            "maxRecordsPerFile", 0
        ).parquet(staged_path, partitionBy="year")
        for folder in folders:
            if not fs.exists(f"{staged_path}/{folder}"):
                df.drop("year").limit(0).write.parquet(f"{staged_path}/{folder}")
            fs.put(
                fs.only_file(f"{staged_path}/{folder}"),
                f"{path}/{folder}/{PARQUET_FILE}",
            )


def _require_no_unexpected_files(
    fs: FileSystem, folder: str, *expected_names: str
) -> None:
    if unexpected := set(fs.names(folder)) - set(expected_names):
        raise FileExistsError(
            f"{folder} holds {min(unexpected)}, which a reader would take for part of the result"
        )
