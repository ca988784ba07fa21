"""Block-partitioned search over a large table, with a bounded number of rows in memory per task."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from fairweather.functions.expressions import named_columns
from fairweather.operators.arrays import sort_table
from fairweather.operators.columns import derive_columns
from fairweather.sources.scratch import materialize

BLOCK_COLUMN = "_block"

# Callers partition their table into at most roughly this many blocks, which bounds the size of per-block broadcasts.
MAX_BLOCKS = 32_768

PROBES_PER_SHARD = 8_192
MEMBERS_PER_PIECE = 16_384

RouteFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
MatchFn = Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]


def top_k_per_row(rows: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` lowest scores for each row number. Ties are broken by input order."""
    order = np.lexsort((scores, rows))
    sorted_rows = rows[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_rows, sorted_rows) < count
    ]


def search_blocks(
    probes: DataFrame,
    members: DataFrame,
    probe_key: Sequence[str],
    member_order: Sequence[str],
    route: RouteFn,
    match: MatchFn,
    distance: str,
    omit: Sequence[str] = (),
) -> DataFrame:
    """Route each probe to its candidate blocks of members and return its best matches in each.

    Both sides are salted to handle skew: a block's members are split into pieces and its probes into shards. Each
    (shard, piece) pair is cogrouped separately and returns its own best matches, so the caller must rank the results.

    Args:
        members: Rows to search, with their block ID in ``BLOCK_COLUMN``. They are read twice.
        probe_key: Columns that uniquely identify a probe.
        member_order: Columns that uniquely identify a member. Members are sorted by them before ``match`` is called.
        route: Maps a batch of probes to row indices and the block IDs to route those rows to.
        match: Maps a table of probes and a block to the probe index, member index and distance of each match.
        distance: Name of the distance column, which follows the probe and member columns.
        omit: Columns to exclude from the output because only ``route`` and ``match`` need them.
    """
    probe_schema = probes.schema.toNullable()
    member_schema = members.schema.toNullable()
    probe_cols = [name for name in probes.columns if name not in omit]
    member_cols = [
        name
        for name in members.columns
        if name not in (BLOCK_COLUMN, *omit, *probe_cols)
    ]
    output_fields = [
        *(probe_schema[name] for name in probe_cols),
        *(member_schema[name] for name in member_cols),
    ]
    schema = StructType([*output_fields, StructField(distance, DoubleType())])
    arrow_schema = to_arrow_schema(schema)

    def route_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            probe_idx, block_ids = route(batch)
            yield batch.take(probe_idx).append_column(
                BLOCK_COLUMN, pa.array(block_ids, pa.int64())
            )

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return arrow_schema.empty_table()
        block = sort_table(block, member_order)
        probe_idx, member_idx, distances = match(shard, block)
        columns = [
            *shard.select(probe_cols).take(probe_idx).columns,
            *block.select(member_cols).take(member_idx).columns,
        ]
        return pa.table([*columns, pa.array(distances)], names=schema.names)

    routed = materialize(
        probes.mapInArrow(
            route_probes,
            StructType([*probe_schema, StructField(BLOCK_COLUMN, LongType())]),
        )
    )
    shard_counts = routed.groupBy(BLOCK_COLUMN).agg(
        *named_columns(_shards=f"ceil(count(*) / {PROBES_PER_SHARD})")
    )
    piece_counts = members.groupBy(BLOCK_COLUMN).agg(
        *named_columns(_pieces=f"ceil(count(*) / {MEMBERS_PER_PIECE})")
    )
    salt_counts = F.broadcast(shard_counts.join(piece_counts, BLOCK_COLUMN))

    def salt_and_group(
        df: DataFrame, key: Sequence[str], salt_col: str, replica_col: str
    ) -> GroupedData:
        salt = f"pmod(xxhash64({', '.join(key)}), {salt_col}s)"
        replicas = f"explode(sequence(0, {replica_col}s - 1))"
        salted = derive_columns(
            df.join(salt_counts, BLOCK_COLUMN),
            **{salt_col: salt, replica_col: replicas},
        ).drop("_shards", "_pieces")
        return salted.toDF(*salted.columns).groupBy(BLOCK_COLUMN, "_shard", "_piece")

    left = salt_and_group(routed, probe_key, "_shard", "_piece")
    right = salt_and_group(members, member_order, "_piece", "_shard")
    return left.cogroup(right).applyInArrow(search_cogroup, schema)
