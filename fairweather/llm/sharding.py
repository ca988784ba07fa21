"""Split documents into contiguous shards of nearly equal size using a running total of document sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairweather.functions.expressions import named_columns
from fairweather.llm.rows import nest_row, running_totals, unnest_row
from fairweather.operators.columns import derive_columns
from fairweather.sources.scratch import materialize


def assign_shards(docs: DataFrame, shards: int, row_overhead: int = 16) -> DataFrame:
    """Add or replace the columns ``size``, ``shard`` (zero-based) and ``slot`` (zero-based position in the shard).

    Documents are ordered by ``doc_id``, and each one's size is the UTF-8 byte length of its text (0 if null) plus
    ``row_overhead``. The cumulative byte range is split evenly, and each document goes to the shard containing its
    midpoint. A shard's size therefore differs from the mean by less than the largest document, and a shard can only be
    empty if that document exceeds the mean shard size.

    Every row is assigned, including duplicates. Null ids sort first, and ties are broken by a hash of the text. Empty
    input returns no rows. The text is shuffled once, into the order required by ``write_shards``.
    """
    return _assign_shard_slots(_with_size(docs, shards, row_overhead), shards)


def plan_shards(docs: DataFrame, shards: int, row_overhead: int = 16) -> DataFrame:
    """Like ``assign_shards``, but drop ``text``. Sizes are computed during the scan, so the text is never shuffled."""
    sized = _with_size(docs, shards, row_overhead)
    return _assign_shard_slots(
        materialize(sized.withColumn("row", F.col("row").dropFields("text"))), shards
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new directory as ``shard=<n>/``, with each file sorted by ``slot``.

    The rows are already range-partitioned, so no shuffle is needed and a large shard is written by many tasks.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _with_size(docs: DataFrame, shards: int, row_overhead: int) -> DataFrame:
    if shards < 1 or row_overhead < 1:
        raise ValueError("shards and row_overhead must be positive")
    return nest_row(
        docs,
        size=f"bigint(coalesce(octet_length(text), 0)) + {row_overhead}",
        digest="xxhash64(text)",
    )


def _assign_shard_slots(sized: DataFrame, shards: int) -> DataFrame:
    totals = running_totals(sized, ["row.doc_id", "digest"], "size")
    doubled_midpoint = "(2 * CAST(amount_before AS decimal(20)) + size)"
    assigned = derive_columns(
        totals.rows,
        shard=f"int({doubled_midpoint} * {shards} DIV {2 * max(1, totals.amount)})",
    )
    shard_offsets = assigned.groupBy("shard").agg(
        *named_columns(first_row="min(rows_before)")
    )
    with_offsets = assigned.join(F.broadcast(shard_offsets), "shard")
    return unnest_row(
        with_offsets, size="size", shard="shard", slot="rows_before - first_row"
    )
