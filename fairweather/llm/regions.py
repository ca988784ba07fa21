"""Spatial sharding of vectors. Each shard covers a few small regions, so a query can prune it without a scan.

Each vector is assigned to the Voronoi *cell* of its nearest centre. Cells are ordered to keep nearby ones together and
given consecutive index ranges sized by vector count. The full range is split into equal shards, so a large cell spans
many shards.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairweather.functions.expressions import named_columns
from fairweather.llm.buffers import lengths_to_offsets, segment_positions, run_starts
from fairweather.llm.rows import bounded_sample
from fairweather.llm.vectors import to_padded_matrix
from fairweather.operators.arrays import append_batch_columns, as_numpy, row_chunks
from fairweather.sources.scratch import materialize

# Centres are broadcast, so their total component count is capped. They are chosen from a sample four times as large.
_CENTRE_NUMBERS = 1 << 18
_MAX_CELLS = 4096
_CELLS_PER_SHARD = 16


@dataclass(frozen=True)
class ShardBalls:
    """Bounding balls of the cells. ``cells`` lists the cells overlapping each shard, from its offset in ``starts``."""

    centres: np.ndarray
    radii: np.ndarray
    cells: np.ndarray
    starts: np.ndarray

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return, per query and shard, an upper bound on the inner product with any vector in the shard."""
        cell_bounds = queries @ self.centres.T + np.outer(
            np.linalg.norm(queries, axis=1), self.radii
        )
        return np.maximum.reduceat(cell_bounds[:, self.cells], self.starts, axis=1)


def safe_radius(distance: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Pad the radius slightly so that floating-point error never causes a tie to be pruned."""
    return distance * (1 + 1e-9) + np.linalg.norm(centre, axis=-1) * 1e-9


def shard_by_region(
    vectors: DataFrame, dim: int, num_shards: int
) -> tuple[DataFrame, ShardBalls]:
    """Add ``shard`` to a non-empty vector table. Centres come from a sample, but the radii cover every vector."""
    max_centres = max(
        1, min(num_shards * _CELLS_PER_SHARD, _MAX_CELLS, _CENTRE_NUMBERS // dim)
    )
    centres = _farthest_point_centres(
        to_padded_matrix(
            bounded_sample(vectors, "vec_id", 4 * max_centres).toArrow(), dim
        ),
        max_centres,
    )

    def assign_cells(batch: pa.RecordBatch) -> list[np.ndarray]:
        points = to_padded_matrix(batch, dim)
        half_sq_norms = (centres**2).sum(axis=1) / 2
        chunks = row_chunks(len(points), len(centres))
        cells = np.concatenate(
            [
                (points[rows] @ centres.T - half_sq_norms).argmax(axis=1)
                for rows in chunks
            ]
        )
        return [cells, np.linalg.norm(points - centres[cells], axis=1)]

    assigned = materialize(
        append_batch_columns(vectors, assign_cells, "cell bigint, distance double")
    )
    cell_stats = (
        assigned.groupBy("cell")
        .agg(*named_columns(size="count(*)", radius="max(distance)"))
        .toArrow()
        .sort_by("cell")
    )
    offsets = lengths_to_offsets(as_numpy(cell_stats, "size"))
    used_centres = centres[as_numpy(cell_stats, "cell")]
    shard_size = -(-offsets[-1] // num_shards)
    cell_ranges = vectors.sparkSession.createDataFrame(
        cell_stats.append_column("start", [offsets[:-1]])
    )
    shard_expr = f"int((start + pmod(xxhash64(vec_id), size)) DIV {shard_size})"
    sharded = assigned.join(F.broadcast(cell_ranges), "cell").select(
        *vectors.columns, *named_columns(shard=shard_expr)
    )

    first_shards = offsets[:-1] // shard_size
    shards_per_cell = (offsets[1:] - 1) // shard_size - first_shards + 1
    cells = np.repeat(np.arange(len(cell_stats)), shards_per_cell)
    starts = run_starts(first_shards[cells] + segment_positions(shards_per_cell))
    return sharded, ShardBalls(
        used_centres,
        safe_radius(as_numpy(cell_stats, "radius"), used_centres),
        cells,
        starts,
    )


def _farthest_point_centres(points: np.ndarray, count: int) -> np.ndarray:
    """Select centres by farthest-point sampling, inserting each one right after its nearest existing centre."""
    centre_indices = [0]
    assignments = np.zeros(len(points), int)
    distances = np.linalg.norm(points - points[0], axis=1)
    while len(centre_indices) < count and distances.max() > 0:
        farthest = distances.argmax()
        centre_indices.insert(centre_indices.index(assignments[farthest]) + 1, farthest)
        new_distances = np.linalg.norm(points - points[farthest], axis=1)
        assignments[new_distances < distances], distances = farthest, np.minimum(
            distances, new_distances
        )
    return points[centre_indices]
