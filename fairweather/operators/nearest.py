"""Shuffle-free nearest-neighbour join between a table of any size and a small, broadcast set of sites."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairweather.functions.expressions import literal, named_columns
from fairweather.functions.geo import haversine_to_metres, haversine
from fairweather.operators.arrays import as_numpy, sort_table
from fairweather.operators.columns import derive_columns
from fairweather.operators.sphere import unit_vectors

# Bounds the broadcast size: the index has a fixed number of cells, each with at most this many sites.
MAX_SITES = 2_000
_GRID_SIDE = 32
_GRID_CELLS = _GRID_SIDE**2

# Spark interprets lambdas, so candidate lists up to this length (nearly all of them) are unrolled to use codegen.
_SHORTLIST_SIZE = 5


class _Grid(NamedTuple):
    south: float
    north: float
    west: float
    east: float

    def cell(self, lat: str, lon: str) -> str:
        """Build a SQL expression for a position's cell ID, which is null outside the grid."""
        row = f"(width_bucket({lat}, {literal(self.south)}, {literal(self.north)}, {_GRID_SIDE}) - 1)"
        column = f"(width_bucket({lon}, {literal(self.west)}, {literal(self.east)}, {_GRID_SIDE}) - 1)"
        return f"IF({row} NOT IN (-1, {_GRID_SIDE}) AND {column} NOT IN (-1, {_GRID_SIDE}), {row} * {_GRID_SIDE} + {column}, NULL)"

    def in_reach(self, sites: np.ndarray, count: int) -> np.ndarray:
        """Return a per-cell mask of the sites (unit vectors) that may be among the ``count`` nearest to a point in the cell."""
        cells = np.arange(_GRID_CELLS)
        height = (self.north - self.south) / _GRID_SIDE
        width = (self.east - self.west) / _GRID_SIDE
        centres = unit_vectors(
            self.south + (cells // _GRID_SIDE + 0.5) * height,
            self.west + (cells % _GRID_SIDE + 0.5) * width,
        )
        similarity = centres @ sites.T
        # Upper bound on how much the cosine similarity gap between two sites can differ from its value at the cell centre.
        margin = (
            np.radians(np.hypot(height, width))
            / 2
            * np.linalg.norm(sites[:, None] - sites, axis=2)
            + 1e-12
        )
        is_candidate = np.zeros(similarity.shape, bool)
        for top_site in np.argsort(-similarity).T[:count]:
            is_candidate |= (
                similarity[cells, top_site][:, None] - similarity <= margin[top_site]
            )
        return is_candidate


class NearestSites:
    """A spatial index of sites that can be reused across joins to any number of tables or batches.

    The index is broadcast as a fine grid around the sites and a coarse global grid, with a few candidate sites per cell.
    Distances are compared unrounded. More than ``MAX_SITES`` sites raise an error; use ``nearest_by_tiles`` instead.

    Args:
        sites: Rows with ``site_lat`` and ``site_lon``. Other column names must not collide with those of the points.
        order: Tie-breaker columns for equidistant sites.
        count: Number of nearest sites, and therefore output rows, per point.
    """

    def __init__(self, sites: DataFrame, order: Sequence[str], count: int = 1) -> None:
        site_table = (
            sites.where("site_lat IS NOT NULL AND site_lon IS NOT NULL")
            .limit(MAX_SITES + 1)
            .toArrow()
        )
        if len(site_table) > MAX_SITES:
            raise ValueError(f"More than {MAX_SITES} sites are too many to broadcast")
        self.count = count
        self.sites = sites.sparkSession.createDataFrame(site_table)
        local_grid = _Grid(
            *_robust_range(as_numpy(site_table, "site_lat")),
            *_robust_range(as_numpy(site_table, "site_lon")),
        )
        self._grids = [local_grid, _Grid(-90, 90, -180, 180)]
        candidates = _candidates_by_cell(
            sort_table(site_table, order), self._grids, count
        )
        self._cells = sites.sparkSession.createDataFrame(candidates)

    def join(
        self,
        points: DataFrame,
        position: tuple[str, str] = ("lat", "lon"),
        how: str = "left",
    ) -> DataFrame:
        """Join each point to its nearest sites, with no distance limit, adding ``distance_m`` and ``site_rank``.

        Points with no numeric ``position`` or no matching site are kept if ``how`` is ``left`` and dropped if ``inner``.
        """
        return self._choose(self._with_candidates(points, position, how), position)

    def _with_candidates(
        self, points: DataFrame, position: tuple[str, str], how: str
    ) -> DataFrame:
        grid_cells = [
            f"{grid.cell(*position)} + {grid_index * _GRID_CELLS}"
            for grid_index, grid in enumerate(self._grids)
        ]
        fallback_cell = f"IF({' + '.join(position)} IS NULL, NULL, {len(self._grids) * _GRID_CELLS})"
        cell = f"coalesce({', '.join(grid_cells)}, {fallback_cell})"
        joined = points.join(
            F.broadcast(self._cells), F.expr(f"{cell} = _cell"), "left"
        ).drop("_cell")
        # Filter a left join because an inner join would make Catalyst recompute each point's cell for a null check.
        return (
            joined.where("coalesce(size(_candidates), 0) > 0")
            if how == "inner"
            else joined
        )

    def _choose(self, candidates: DataFrame, position: tuple[str, str]) -> DataFrame:
        def haversine_expr(site: str) -> str:
            return haversine(*position, f"{site}.site_lat", f"{site}.site_lon")

        if self.count == 1:
            unrolled = f"array({', '.join(haversine_expr(f'get(_candidates, {i})') for i in range(_SHORTLIST_SIZE))})"
            interpreted = f"transform(_candidates, _each -> {haversine_expr('_each')})"
            scored = derive_columns(
                candidates,
                _all=f"IF(size(_candidates) <= {_SHORTLIST_SIZE}, {unrolled}, {interpreted})",
            )
            nearest = derive_columns(
                scored,
                _place="0",
                _index="int(array_position(_all, array_min(_all))) - 1",
            )
        else:
            ranked = f"sort_array(transform(_candidates, (_each, i) -> struct({haversine_expr('_each')}, i AS index)))"
            top_k = f"slice({ranked}.index, 1, {self.count})"
            nearest = candidates.selectExpr(
                "*", f"posexplode_outer({top_k}) AS (_place, _index)"
            )
        metrics = named_columns(
            distance_m=haversine_to_metres(haversine_expr("_site")),
            site_rank="IF(_site IS NULL, NULL, _place + 1)",
        )
        return (
            derive_columns(nearest, _site="get(_candidates, _index)")
            .select("*", "_site.*", *metrics)
            .drop("_candidates", "_all", "_place", "_index", "_site")
        )


def _robust_range(degrees: np.ndarray) -> tuple[float, float]:
    """Return the padded 5th to 95th percentile range, so that a few outliers do not widen it."""
    low, high = np.quantile(degrees, [0.05, 0.95]) if len(degrees) else (0, 0)
    margin = max((high - low) / 4, 0.1)
    return float(low - margin), float(high + margin)


def _candidates_by_cell(sites: pa.Table, grids: list[_Grid], count: int) -> pa.Table:
    """Return each grid cell's candidate sites in input order. A final fallback cell for off-grid points lists all sites."""
    vectors = unit_vectors(as_numpy(sites, "site_lat"), as_numpy(sites, "site_lon"))
    is_candidate = np.vstack(
        [*(grid.in_reach(vectors, count) for grid in grids), np.ones(len(sites), bool)]
    )
    offsets = np.append(0, is_candidate.sum(axis=1).cumsum()).astype(np.int32)
    records = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in sites.columns], sites.column_names
    )
    candidates = pa.ListArray.from_arrays(
        offsets, records.take(is_candidate.nonzero()[1])
    )
    return pa.table({"_cell": np.arange(len(is_candidate)), "_candidates": candidates})
