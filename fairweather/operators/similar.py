"""Approximate nearest-neighbour search over vectors, using an inverted file (IVF) index.

Pivots are sampled from the input vectors, so dense regions get more of them. Each vector is assigned to the block of
its nearest pivot, and each query probes the blocks of its few nearest pivots. Distances are exact; only neighbours in
unprobed blocks can be missed.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairweather.operators.aggregate import top_per_key
from fairweather.operators.arrays import append_batch_columns, as_matrix, row_chunks
from fairweather.operators.blocks import (
    BLOCK_COLUMN,
    MAX_BLOCKS,
    top_k_per_row,
    search_blocks,
)
from fairweather.sources.scratch import materialize


def nearest_vectors(
    df: DataFrame, key: str, vector: str, count: int, block_rows: int = 2_048
) -> DataFrame:
    """Find each key's nearest other keys by Euclidean distance, returning ``peer_rank``, ``peer`` and ``distance``."""
    vectors = materialize(df.selectExpr(key, f"{vector} AS _vector"))
    # Among duplicate vectors, only the first ``count + 1`` can appear in a result.
    eligible = top_per_key(vectors, ["_vector"], key, count + 1).toDF(
        "peer", "_peer_vector"
    )
    num_blocks = min(MAX_BLOCKS, math.ceil(vectors.count() / block_rows))
    pivot_sample = eligible.orderBy(F.xxhash64("peer")).limit(num_blocks).toArrow()
    pivots = df.sparkSession.sparkContext.broadcast(
        as_matrix(pivot_sample, "_peer_vector") if num_blocks else None
    )
    # Each block has more adjacent blocks as the block count grows, so scale the probe count logarithmically.
    num_probes = min(
        len(pivot_sample), 2 + math.ceil(1.5 * math.log2(max(1, num_blocks)))
    )

    def assign_block(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            pa.array(_nearest_pivots(as_matrix(batch, "_peer_vector"), pivots.value, 1))
        ]

    def route_to_blocks(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return np.arange(len(batch)).repeat(num_probes), _nearest_pivots(
            as_matrix(batch, "_vector"), pivots.value, num_probes
        )

    indexed = materialize(
        append_batch_columns(eligible, assign_block, f"{BLOCK_COLUMN} bigint")
    )
    match = partial(_nearest_in_block, count=count + 1)
    candidates = search_blocks(
        vectors,
        indexed,
        [key],
        ["peer"],
        route_to_blocks,
        match,
        distance="distance",
        omit=["_vector", "_peer_vector"],
    )
    ranked = top_per_key(
        candidates.where(f"peer <> {key}"),
        [key],
        "distance, peer",
        count,
        rank="peer_rank",
    )
    return ranked.select(key, "peer_rank", "peer", "distance")


def _distance_scores(vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances, omitting the query's squared norm, which is constant within each row."""
    return (targets**2).sum(axis=1) - 2 * vectors @ targets.T


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    chunks = (
        _distance_scores(vectors[chunk], pivots)
        for chunk in row_chunks(len(vectors), len(pivots))
    )
    return np.concatenate(
        [np.argpartition(chunk, count - 1)[:, :count].flatten() for chunk in chunks]
    )


def _nearest_in_block(
    probes: pa.Table, block: pa.Table, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = as_matrix(probes, "_vector")
    peers = as_matrix(block, "_peer_vector")
    kth = min(count, len(peers)) - 1
    tolerance = 1e-14 * (peers**2).sum(axis=1).max()
    candidate_pairs = []
    for chunk in row_chunks(len(vectors), len(peers)):
        scores = _distance_scores(vectors[chunk], peers)
        threshold = np.partition(scores, kth)[:, [kth]] + tolerance
        candidate_pairs.append(np.argwhere(scores <= threshold) + [chunk.start, 0])
    rows, matches = np.concatenate(candidate_pairs).T
    distances = np.linalg.norm(vectors[rows] - peers[matches], axis=1)
    top_k = top_k_per_row(rows, distances, count)
    return rows[top_k], matches[top_k], distances[top_k]
