"""Read text files in line-aligned blocks: as one string per block, as numbered lines, or first lines only."""

import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fairweather.functions.expressions import named_columns
from fairweather.sources.filesystem import FileSystem, without_wildcards
from fairweather.sources.scans import (
    OPEN_COST,
    TASK_BYTES,
    get_conf_bytes,
    bind_to_session,
    clone_session,
)

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
ROW_INDEX_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"

# A task holds several copies of a block in memory while splitting it.
MAX_BLOCK_BYTES = 32 << 20

_FILE_METADATA_COLUMNS = {
    "file": "_metadata.file_path",
    "modified": "_metadata.file_modification_time",
}


class TextBlocks:
    """Splits text files into blocks of ``block_bytes`` without a shuffle. Block boundaries are stable across reads.

    Every row has its ``file`` path, the file's ``modified`` time, and a position, ``place``. The position is the
    block's byte offset plus the line index within the block, so it starts at 0 and increases monotonically through
    the file. Only LF is treated as a line separator.

    Paths are literal, not globs. Subfolders are read only if ``nested`` is set.
    """

    def __init__(
        self, spark: SparkSession, paths: list[str], nested: bool = False
    ) -> None:
        self.spark = spark
        self.paths = list(map(without_wildcards, paths))
        self._nested = nested
        fs = FileSystem(spark, paths[0])
        total_bytes = sum(map(fs.size, paths))
        bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism + 1
        task_bytes = min(
            get_conf_bytes(spark, TASK_BYTES),
            max(get_conf_bytes(spark, OPEN_COST), bytes_per_core),
        )
        self.block_bytes = min(task_bytes, MAX_BLOCK_BYTES)
        self._blocks_per_task = task_bytes // self.block_bytes
        is_single_block = (
            len(paths) == 1
            and total_bytes <= self.block_bytes
            and not fs.names(paths[0])
        )
        self._session = (
            spark
            if is_single_block
            else _create_block_scan_session(spark, self.block_bytes)
        )

    def summarise_first_lines(self, **aggregates: str) -> dict:
        """Compute aggregates over the first line of each block, using the columns of ``lines``.

        The limit stops each task after one line, so only one buffer is read per block, regardless of block size.
        """
        observation = Observation()
        first_lines_df = self._lines(self.paths).where(
            f"place = block * {self.block_bytes}"
        )
        # Metrics are only observed if at least one task runs, so add a partition with a single all-null row.
        first_lines_df = first_lines_df.unionByName(
            self._session.range(1, numPartitions=1).select(), allowMissingColumns=True
        )
        first_lines_df.observe(observation, *named_columns(**aggregates)).limit(
            1
        ).write.format("noop").mode("append").save()
        return observation.get

    def lines(self, paths: list[str]) -> DataFrame:
        """Return one row per line of the given files, with its ``text``, ``block`` index and ``file_bytes``."""
        return bind_to_session(self.spark, self._lines(paths))

    def whole_files(self, paths: list[str]) -> DataFrame:
        """Return the full ``text`` of each single-block file, with the ``place`` of its second line."""
        files_df = self.spark.read.text(
            paths, wholetext=True, recursiveFileLookup=self._nested
        )
        small_files_df = files_df.where(f"_metadata.file_size <= {self.block_bytes}")
        return small_files_df.select(
            *named_columns(**_FILE_METADATA_COLUMNS, place="1L", text="value")
        )

    def blocks_of_files(self, paths: list[str]) -> DataFrame:
        """Return one row per block of each multi-block file, with the same columns as ``whole_files``.

        Each block starts with a metadata line, which in the first block replaces the file's own first line.

        The DataFrame API cannot collect a partition's rows into an array without a shuffle, so this calls ``glom``
        on the JVM RDD.
        """
        metadata_expr = (
            "concat_ws(' ', file, unix_micros(modified), greatest(place, 1))"
        )
        first_line_expr = (
            rf"concat_ws('\n', {metadata_expr}, IF(place > 0, text, NULL))"
        )
        lines_df = self._lines(paths, larger_than=self.block_bytes)
        # Decode as Latin-1 so that malformed bytes survive the round trip through Java strings.
        latin1_df = lines_df.selectExpr(
            f"decode(binary(IF(place = block * {self.block_bytes}, {first_line_expr}, text)), 'ISO-8859-1')"
        )
        jvm_session = self.spark._jsparkSession
        blocks_rdd = (
            getattr(latin1_df._jdf, "as")(jvm_session.implicits().newStringEncoder())
            .rdd()
            .glom()
        )
        blocks_df = DataFrame(
            jvm_session.createDataset(
                blocks_rdd, jvm_session.implicits().newStringArrayEncoder()
            ).toDF(),
            self.spark,
        )
        coalesced_df = blocks_df.coalesce(
            max(1, math.ceil(blocks_rdd.getNumPartitions() / self._blocks_per_task))
        )
        labelled_df = coalesced_df.where("size(value) > 0").selectExpr(
            r"split(value[0], '[ \n]', 4) AS label", "value"
        )
        metadata_cols = named_columns(
            file="label[0]",
            modified="timestamp_micros(bigint(label[1]))",
            place="bigint(label[2])",
        )
        text_df = labelled_df.select(
            *metadata_cols, *named_columns(text=r"array_join(value, '\n')")
        )
        return text_df.withColumns(
            {name: _from_latin_1(name) for name in ("file", "text")}
        )

    def _lines(self, paths: list[str], larger_than: int = 0) -> DataFrame:
        lines_df = self._session.read.text(
            paths, lineSep="\n", recursiveFileLookup=self._nested
        )
        filtered_df = lines_df.where(f"_metadata.file_size > {larger_than}")
        block_start = "_metadata.file_block_start"
        position_exprs = {
            "block": f"{block_start} DIV {self.block_bytes}",
            "place": f"{block_start} + {ROW_INDEX_IN_PARTITION}",
        }
        return filtered_df.select(
            *named_columns(
                **_FILE_METADATA_COLUMNS,
                **position_exprs,
                text="value",
                file_bytes="_metadata.file_size",
            )
        )


def _from_latin_1(column: str) -> Column:
    return F.encode(column, "ISO-8859-1").cast("string")


def _create_block_scan_session(spark: SparkSession, block_bytes: int) -> SparkSession:
    """Clone the session so that each scan partition holds at most one block. The caller's settings are unchanged."""
    return clone_session(spark, {TASK_BYTES: block_bytes, OPEN_COST: block_bytes})
