"""Single-linkage clustering of positions with a distance threshold."""

import itertools
import math
from collections.abc import Iterable

from pyspark.sql import DataFrame

from fairweather.functions.expressions import literal, named_columns
from fairweather.functions.geo import EARTH_RADIUS_M, unit_vector
from fairweather.operators.columns import derive_columns
from fairweather.operators.components import connected_components
from fairweather.operators.joins import join_summary
from fairweather.operators.tiles import nearest_by_tiles
from fairweather.sources.scratch import materialize

_CORNER_COLUMNS = ["_x", "_y", "_z"]
_CELL_KEY = ["_period", *_CORNER_COLUMNS]


def group_by_proximity(
    points: DataFrame,
    max_distance_m: float,
    output_column: str,
    period: str | None = None,
    decimals: int = 9,
) -> DataFrame:
    """Add a cluster ID shared by all points (``lat``, ``lon``) connected through edges of at most ``max_distance_m``.

    Points are bucketed into cubes whose diagonal is just under that distance. All points in a cube are connected, so
    dense areas need no pairwise comparison. Two cubes are connected if any point in one is within the threshold of its
    nearest neighbour in the other.

    Args:
        period: Optional integer SQL expression. If set, edges only connect points in the same or adjacent periods.
        decimals: Number of decimal places to which distances in metres are rounded.
    """
    cube_size = (
        2 * math.sin(max_distance_m / EARTH_RADIUS_M / 2) / math.sqrt(3) * (1 - 1e-6)
    )
    grid_coords = [
        f"{axis} / {literal(cube_size)}" for axis in unit_vector("lat", "lon")
    ]
    corners = {
        corner: f"floor({axis})" for corner, axis in zip(_CORNER_COLUMNS, grid_coords)
    }
    bucketed = derive_columns(points, _period=period or "0", **corners)
    cubes = materialize(
        derive_columns(
            bucketed.select(*_CELL_KEY).distinct(),
            _cube="monotonically_increasing_id()",
        )
    )
    with_cube_ids = materialize(join_summary(bucketed, cubes, _CELL_KEY))
    positions = with_cube_ids.select("lat", "lon", "_cube", *_CELL_KEY).distinct()

    neighbour_cubes = _find_neighbour_cubes(
        positions, grid_coords, radius=1 / cube_size, periods=2 if period else 1
    )
    probes = join_summary(neighbour_cubes, cubes, _CELL_KEY).drop(*_CELL_KEY)
    sites = positions.select("_cube", *named_columns(site_lat="lat", site_lon="lon"))
    nearest = nearest_by_tiles(
        probes,
        sites,
        ["lat", "lon", "_own", "_cube"],
        ["site_lat", "site_lon"],
        within="_cube",
        decimals=decimals,
    )
    edges = nearest.where(f"round(distance_m, {decimals}) <= {max_distance_m}")
    roots = connected_components(edges.select("_own", "_cube"))
    clustered = join_summary(
        with_cube_ids, roots.toDF("_cube", "_root"), ["_cube"], "left"
    )
    return derive_columns(clustered, **{output_column: "coalesce(_root, _cube)"}).drop(
        "_root", "_cube", *_CELL_KEY
    )


def _find_neighbour_cubes(
    positions: DataFrame, grid_coords: list[str], radius: float, periods: int
) -> DataFrame:
    """Return the corners of the other cubes that lie within one diagonal of each position and intersect the sphere.

    An edge spans at most two cubes per axis. Edges are undirected, so only one of each pair of opposite offsets is needed.
    """
    offsets = itertools.product(range(periods), *[range(-2, 3)] * 3)
    offset_arrays = ", ".join(
        f"array{offset}" for offset in offsets if offset > (0, 0, 0, 0)
    )
    corners = {
        corner: f"{corner} + _step[{axis}]" for axis, corner in enumerate(_CELL_KEY)
    }
    axis_distances = (
        f"greatest(0, {corner} - {axis}, {axis} - {corner} - 1)"
        for corner, axis in zip(_CORNER_COLUMNS, grid_coords)
    )
    diagonal = math.sqrt(3) + 0.001
    return (
        derive_columns(positions, _step=f"explode(array({offset_arrays}))")
        .select("lat", "lon", *named_columns(_own="_cube", **corners))
        .where(
            f"abs({_norm_expr(f'{corner} + 0.5D' for corner in _CORNER_COLUMNS)} - {radius}) <= {diagonal / 2}"
        )
        .where(f"{_norm_expr(axis_distances)} <= {diagonal}")
    )


def _norm_expr(vector: Iterable[str]) -> str:
    return f"sqrt({' + '.join(f'pow({axis}, 2)' for axis in vector)})"
