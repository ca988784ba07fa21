"""Exact nearest-site search when neither the points nor the sites fit on one machine.

Sites are sorted along a Z-order curve and split into tiles of equal row count, so dense areas get smaller tiles. Each
tile is summarised by its bounding box and a sample of its sites, called anchors. The anchors give an upper bound on
the distance to a point's k-th nearest site, so only tiles whose boxes come within that distance are searched,
typically just a few. No distance limit is needed and no true neighbour is pruned.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fairweather.functions.expressions import named_columns
from fairweather.functions.geo import EARTH_RADIUS_M, unit_vector, z_order
from fairweather.operators.aggregate import top_per_key
from fairweather.operators.arrays import as_matrix, as_numpy, row_chunks
from fairweather.operators.blocks import (
    BLOCK_COLUMN,
    MAX_BLOCKS,
    top_k_per_row,
    search_blocks,
)
from fairweather.operators.columns import derive_columns
from fairweather.operators.sphere import distances_m, unit_vectors
from fairweather.sources.scratch import materialize

_FAN_OUT = 4
_ANCHOR_COUNT = 32

# Distances are chord lengths on the unit sphere, so at most 2. Groups are spaced further apart than that on a fourth axis.
_DIAMETER = 2.0
_GROUP_SPACING = 4.0

# The bounding boxes (lower and upper corners) and anchors of one level of the tile pyramid.
PyramidLevel = tuple[np.ndarray, np.ndarray, np.ndarray]


def nearest_by_tiles(
    points: DataFrame,
    sites: DataFrame,
    point_key: Sequence[str],
    site_order: Sequence[str],
    count: int = 1,
    within: str | None = None,
    decimals: int = 3,
    tile_sites: int = 1_024,
) -> DataFrame:
    """Join each point to its nearest sites, adding ``distance_m`` and ``site_rank``.

    Args:
        points: Rows with non-null ``lat`` and ``lon``. Points with no matching site are dropped.
        sites: Rows with non-null ``site_lat`` and ``site_lon``. Other column names must not collide with those of the points.
        point_key: Columns that identify a point.
        site_order: Tie-breaker columns for equidistant sites.
        count: Number of nearest sites per point, if that many exist.
        within: An integer column in both tables, with values below 2^53. Points only match sites with the same value.
        decimals: Distances in metres are tied if they are equal when rounded to this many decimal places.
        tile_sites: Sites per tile, increased if it would produce too many tiles.
    """
    group_columns = [within] if within else []
    # Among sites with identical coordinates, only the first ``count`` can appear in a result.
    eligible = top_per_key(
        sites, [*group_columns, "site_lat", "site_lon"], ", ".join(site_order), count
    )
    z_ordered = derive_columns(
        eligible, _curve=z_order("site_lat", "site_lon")
    ).orderBy(*group_columns, "_curve")
    numbered = materialize(
        derive_columns(z_ordered, _row="monotonically_increasing_id()").drop("_curve")
    )
    tile_sites = max(tile_sites, math.ceil(numbered.count() / MAX_BLOCKS))
    tiled = derive_columns(numbered, **{BLOCK_COLUMN: f"_row DIV {tile_sites}"})

    index = points.sparkSession.sparkContext.broadcast(
        _build_tile_index(tiled, tile_sites, count, within)
    )
    slack = 2 * 10.0**-decimals / EARTH_RADIUS_M + 1e-12
    candidates = search_blocks(
        points,
        tiled.drop("_row"),
        point_key,
        site_order,
        route=lambda batch: _find_candidate_tiles(
            _to_search_vectors(batch, "lat", "lon", within), *index.value, count, slack
        ),
        match=partial(
            _nearest_in_tile, count=count, within=within, decimals=decimals, slack=slack
        ),
        distance="distance_m",
    )
    order = ", ".join([f"rint(distance_m * 1e{decimals})", *site_order])
    return top_per_key(candidates, point_key, order, count, rank="site_rank")


def _build_tile_index(
    tiled: DataFrame, tile_sites: int, count: int, within: str | None
) -> tuple[np.ndarray, list[PyramidLevel]]:
    """Return the tile IDs in curve order and their bounding-box pyramid, ordered from the root down to the tiles."""
    anchors_per_tile = max(_ANCHOR_COUNT, 2 * count)
    axes = [
        *unit_vector("site_lat", "site_lon"),
        f"double({within or 0}) * {_GROUP_SPACING}",
    ]
    summaries = tiled.groupBy(BLOCK_COLUMN).agg(
        *named_columns(
            low=f"array({', '.join(f'min({axis})' for axis in axes)})",
            high=f"array({', '.join(f'max({axis})' for axis in axes)})",
            anchors=f"flatten(collect_list(IF(_row % {math.ceil(tile_sites / anchors_per_tile)} = 0,"
            f" array({', '.join(axes)}), NULL)))",
        )
    )
    tiles = summaries.toArrow().sort_by(BLOCK_COLUMN)
    if not len(tiles):
        return np.empty(0, np.int64), []
    anchors = np.full((len(tiles), anchors_per_tile * 4), np.inf)
    for row, coordinates in zip(anchors, as_numpy(tiles, "anchors")):
        row[: len(coordinates)] = coordinates
    levels = [
        (
            as_matrix(tiles, "low"),
            as_matrix(tiles, "high"),
            anchors.reshape(-1, anchors_per_tile, 4),
        )
    ]
    while len(levels[0][0]) > 1:
        levels.insert(0, _coarsen_level(*levels[0]))
    return as_numpy(tiles, BLOCK_COLUMN), levels


def _coarsen_level(
    low: np.ndarray, high: np.ndarray, anchors: np.ndarray
) -> PyramidLevel:
    starts = np.arange(0, len(low), _FAN_OUT)
    padded = np.pad(
        anchors, [(0, -len(low) % _FAN_OUT), (0, 0), (0, 0)], constant_values=np.inf
    )
    downsampled = padded.reshape(len(starts), -1, 4)[:, ::_FAN_OUT]
    return (
        np.minimum.reduceat(low, starts),
        np.maximum.reduceat(high, starts),
        downsampled,
    )


def _to_search_vectors(
    rows: pa.Table | pa.RecordBatch, lat: str, lon: str, within: str | None
) -> np.ndarray:
    group_axis = (
        as_numpy(rows, within) * _GROUP_SPACING if within else np.zeros(len(rows))
    )
    return np.column_stack(
        [unit_vectors(as_numpy(rows, lat), as_numpy(rows, lon)), group_axis]
    )


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i", vectors, vectors))


def _find_candidate_tiles(
    points: np.ndarray,
    tile_ids: np.ndarray,
    levels: list[PyramidLevel],
    count: int,
    slack: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return point row indices paired with the IDs of the tiles that may contain their nearest sites."""
    search_radius = np.full(len(points), _DIAMETER)
    rows = np.arange(len(points) if levels else 0)
    nodes = np.zeros_like(rows)
    for low, high, anchors in levels:
        children = (nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
        in_bounds = children < len(low)
        rows = rows.repeat(_FAN_OUT)[in_bounds]
        nodes = children[in_bounds]
        box_distances = (
            _norms(points[rows] - points[rows].clip(low[nodes], high[nodes])) - slack
        )
        in_radius = box_distances <= search_radius[rows]
        anchor_distances = _norms(
            anchors[nodes[in_radius]] - points[rows[in_radius], None]
        )
        np.minimum.at(
            search_radius,
            rows[in_radius],
            np.partition(anchor_distances, count - 1)[:, count - 1],
        )
        in_radius = box_distances <= search_radius[rows]
        rows, nodes = rows[in_radius], nodes[in_radius]
    return rows, tile_ids[nodes]


def _nearest_in_tile(
    points: pa.Table,
    sites: pa.Table,
    count: int,
    within: str | None,
    decimals: int,
    slack: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select candidates with a matrix product, allowing for rounding error and ties, then rank by exact distance."""
    point_vectors = _to_search_vectors(points, "lat", "lon", within)
    site_vectors = _to_search_vectors(sites, "site_lat", "site_lon", within)
    kth = min(count, len(sites)) - 1
    candidate_pairs = []
    for chunk in row_chunks(len(point_vectors), len(site_vectors)):
        squared_distances = 2 - 2 * point_vectors[chunk, :3] @ site_vectors[:, :3].T
        if within:
            squared_distances[point_vectors[chunk, 3:] != site_vectors[:, 3]] = np.inf
        search_radius = (
            np.sqrt(np.partition(squared_distances, kth)[:, kth].clip(0, _DIAMETER**2))
            + slack
        )
        candidate_pairs.append(
            np.argwhere(squared_distances <= search_radius[:, None] ** 2 + 4e-15)
            + [chunk.start, 0]
        )
    rows, matches = np.concatenate(candidate_pairs).T
    distances = distances_m(
        as_numpy(points, "lat")[rows],
        as_numpy(points, "lon")[rows],
        as_numpy(sites, "site_lat")[matches],
        as_numpy(sites, "site_lon")[matches],
    )
    top_k = top_k_per_row(rows, np.rint(distances * 10.0**decimals), count)
    return rows[top_k], matches[top_k], distances[top_k]
