"""Exact top-k inner product search, using branch and bound over one ball tree per shard.

For a query q, the inner product with any point within radius r of a centre c is at most dot(q, c) + r|q|. See Ram and
Gray, "Maximum Inner-Product Search Using Cone Trees".
"""

import heapq
import math
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fairweather.functions.expressions import named_columns
from fairweather.llm.buffers import lengths_to_offsets
from fairweather.llm.regions import ShardBalls, safe_radius, shard_by_region
from fairweather.llm.vectors import (
    to_padded_matrix,
    top_k_per_query,
    count_and_width,
    get_valid_vectors,
)
from fairweather.operators.arrays import append_batch_columns, as_numpy, row_chunks
from fairweather.operators.columns import derive_columns
from fairweather.sources.scratch import IterationMaterializer, materialize, materialized

_MATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_LEAF_POINTS = 128
_WAVE_GROWTH = 8


def quantise(vectors: DataFrame, scale: int) -> DataFrame:
    """Apply ``get_valid_vectors`` and quantise each component x to the integer floor(scale * x)."""
    return derive_columns(
        get_valid_vectors(vectors),
        embedding=f"transform(embedding, x -> floor({scale} * double(x)))",
    )


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, shard_numbers: int = 1 << 20
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``embedding``, and are passed through ``get_valid_vectors``. A query
    never matches its own id, and matches all other vectors if there are fewer than k. Ties go to the smaller id.
    Shorter vectors are zero-padded, and scores are clamped to the bigint range.

    The result is empty if either input is empty. Other columns are ignored.

    Vectors are sharded by region (see ``regions``), with about ``shard_numbers`` components per shard. Each query
    probes the shards in descending order of upper bound, in waves of increasing size. Each wave uses the query's
    current k-th score as a threshold: it skips shards that cannot reach it and returns only better matches. Shards
    that no query probes are not shuffled, and a shard is replicated only if it receives more queries than it has
    vectors.
    """
    vectors_df = materialize(get_valid_vectors(vectors))
    queries_df = materialize(get_valid_vectors(queries))
    (vector_count, query_count), widths = zip(
        count_and_width(vectors_df), count_and_width(queries_df)
    )
    top_k_df = top_k_per_query(
        vectors.sparkSession.createDataFrame(_MATCH_SCHEMA.empty_table()), k
    )
    if not vector_count or not query_count:
        return top_k_df
    width = max(widths)
    block_rows = max(1, shard_numbers // width)
    vectors_df, balls = shard_by_region(
        vectors_df, width, math.ceil(vector_count / block_rows)
    )
    queries_df = queries_df.toDF("query_id", "embedding")

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(query_block) or not len(shard):
            return _MATCH_SCHEMA.empty_table()
        thresholds = (
            query_block["score"].fill_null(_LOWEST).to_numpy(),
            query_block["vec_id"].fill_null(_HIGHEST).to_numpy(),
        )
        top_k = TopKMatches(as_numpy(query_block, "query_id"), *thresholds, k)
        tree = Ball(as_numpy(shard, "vec_id"), to_padded_matrix(shard, width, np.int64))
        branch_and_bound(tree, to_padded_matrix(query_block, width, np.int64), top_k)
        return top_k.found()

    materializer = IterationMaterializer()
    end_rank = 0
    while end_rank < len(balls.starts):
        start_rank = end_rank
        end_rank = max(1, end_rank * _WAVE_GROWTH)
        thresholds_df = queries_df.join(
            top_k_df.where(f"rank = {k}"), "query_id", "left"
        )
        routes_df = append_batch_columns(
            thresholds_df,
            partial(_select_candidate_shards, balls, slice(start_rank, end_rank)),
            "shards array<int>",
        )
        with materialized(vectors.sparkSession, routes_df) as routed_df:
            probes_df = derive_columns(routed_df, shard="explode(shards)").drop(
                "shards"
            )
            block_counts_df = materialize(
                probes_df.groupBy("shard").agg(
                    *named_columns(blocks=f"int(ceil(count(*) / {block_rows}))")
                )
            )
            salted_df = derive_columns(
                probes_df.join(block_counts_df, "shard"),
                block="int(pmod(xxhash64(query_id), blocks))",
            )
            replicated_df = derive_columns(
                vectors_df.join(block_counts_df, "shard"),
                block="explode(sequence(0, blocks - 1))",
            )
            left, right = (
                df.toDF(*df.columns).groupBy("shard", "block")
                for df in (salted_df, replicated_df)
            )
            matches_df = left.cogroup(right).applyInArrow(
                search_shard, from_arrow_schema(_MATCH_SCHEMA)
            )
            top_k_df = materializer.store(
                top_k_per_query(matches_df.unionByName(top_k_df.drop("rank")), k)
            )
    return top_k_df


def _select_candidate_shards(
    balls: ShardBalls, ranks: slice, queries: pa.RecordBatch
) -> list[pa.ListArray]:
    """Rank the shards by upper bound for each query, and return those in ``ranks`` that can reach its k-th score."""
    points = to_padded_matrix(queries, balls.centres.shape[1])
    thresholds = queries["score"].fill_null(_LOWEST).to_numpy()
    shards = []
    counts = []
    for rows in row_chunks(len(points), len(balls.cells)):
        bounds = np.maximum(balls.bounds(points[rows]), _LOWEST)
        ranked_shards = np.argsort(-bounds, axis=1, kind="stable")[:, ranks]
        is_candidate = (
            np.take_along_axis(bounds, ranked_shards, axis=1) >= thresholds[rows, None]
        )
        shards.append(ranked_shards[is_candidate].astype(np.int32))
        counts.append(is_candidate.sum(axis=1))
    return [
        pa.ListArray.from_arrays(
            lengths_to_offsets(np.concatenate(counts)).astype(np.int32),
            np.concatenate(shards),
        )
    ]


class Ball:
    """A ball tree node, split lazily at the median of its projection onto the line between two distant points."""

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        self.ids, self.points = ids, points
        self.centre = points.mean(axis=0)
        self._offsets = points - self.centre
        self._distances = np.linalg.norm(self._offsets, axis=1)
        self.radius = safe_radius(self._distances.max(), self.centre)

    def halves(self) -> list["Ball"]:
        pivot_a = self._offsets[self._distances.argmax()]
        pivot_b = self._offsets[
            (self._distances**2 - 2 * self._offsets @ pivot_a).argmax()
        ]
        order = np.argsort(self._offsets @ (pivot_a - pivot_b))
        return [
            Ball(self.ids[rows], self.points[rows]) for rows in np.array_split(order, 2)
        ]


class TopKMatches:
    """The running top k matches per query, initialised to its threshold: the k-th match from other shards, if any."""

    def __init__(
        self,
        query_ids: np.ndarray,
        floor_scores: np.ndarray,
        floor_ids: np.ndarray,
        k: int,
    ) -> None:
        self._query_ids = query_ids
        self._floor_scores = floor_scores
        self._floor_ids = floor_ids
        self._k = k
        self.scores, self.ids = (
            np.repeat(floor[:, None], k, axis=1) for floor in (floor_scores, floor_ids)
        )
        self.compared = 0

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the top k from a matrix of scores between ``queries`` (row indices) and the vectors in ``ids``."""
        self.compared += scores.size
        kth_score = self.scores[queries, -1:]
        kth_id = self.ids[queries, -1:]
        is_better = (scores > kth_score) | (scores == kth_score) & (ids < kth_id)
        rows, columns = np.nonzero(is_better & (ids != self._query_ids[queries, None]))
        updated_queries = np.unique(queries[rows])
        query_indices = np.concatenate(
            [np.repeat(updated_queries, self._k), queries[rows]]
        )
        all_scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[rows, columns]]
        )
        all_ids = np.concatenate([self.ids[updated_queries].ravel(), ids[columns]])
        order = np.lexsort((all_ids, ~all_scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(self._k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )

    def found(self) -> pa.Table:
        is_new = (self.scores != self._floor_scores[:, None]) | (
            self.ids != self._floor_ids[:, None]
        )
        return pa.table(
            [
                self._query_ids[is_new.nonzero()[0]],
                self.ids[is_new],
                self.scores[is_new],
            ],
            schema=_MATCH_SCHEMA,
        )


def branch_and_bound(root: Ball, queries: np.ndarray, top_k: TopKMatches) -> None:
    """Traverse the tree best-first by upper bound, pruning queries whose k-th score a node cannot reach."""
    query_vectors = queries.astype(np.float64)
    norms = np.linalg.norm(query_vectors, axis=1)
    tiebreaker = count()

    def make_heap_entry(ball: Ball, rows: np.ndarray) -> tuple:
        bounds = query_vectors[rows] @ ball.centre + norms[rows] * ball.radius
        return -bounds.max(), next(tiebreaker), ball, rows, bounds

    heap = [make_heap_entry(root, np.arange(len(queries)))]
    while heap:
        *_, ball, rows, bounds = heapq.heappop(heap)
        rows = rows[np.maximum(bounds, _LOWEST) >= top_k.scores[rows, -1]]
        if len(rows) and len(ball.ids) <= _LEAF_POINTS:
            max_abs_score = norms[rows].max() * (
                np.linalg.norm(ball.centre) + ball.radius
            )
            top_k.offer(
                rows,
                ball.ids,
                _inner_products(queries[rows], ball.points, max_abs_score),
            )
        elif len(rows):
            for child in ball.halves():
                heapq.heappush(heap, make_heap_entry(child, rows))


def _inner_products(
    queries: np.ndarray, points: np.ndarray, max_abs_score: float
) -> np.ndarray:
    """Compute exact inner products, using doubles below 2^53 and arbitrary-precision Python integers otherwise."""
    if max_abs_score < 2**53:
        return (queries.astype(np.float64) @ points.T.astype(np.float64)).astype(
            np.int64
        )
    return np.clip(
        queries.astype(object) @ points.T.astype(object), _LOWEST, _HIGHEST
    ).astype(np.int64)
