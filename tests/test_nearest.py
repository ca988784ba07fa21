"""Validate nearest-neighbour search and proximity grouping against brute-force pairwise distances."""

import numpy as np
import pytest

from fairweather import CORRECTED, ORIGINAL
from fairweather.functions.geo import EARTH_RADIUS_M
from fairweather.operators import blocks
from fairweather.operators.components import connected_components
from fairweather.operators.nearest import MAX_SITES, NearestSites
from fairweather.operators.proximity import group_by_proximity
from fairweather.operators.similar import nearest_vectors
from fairweather.operators.tiles import nearest_by_tiles
from fairweather.plans.places import DepartmentLookup
from fairweather.plans.stations import find_nearest_neighbours, find_nearest_stations
from tests.support import (
    assert_rows_equal,
    create_df,
    physical_plan,
    collect_rows,
    create_source_df,
)

POINTS_SCHEMA = "point int, lat double, lon double"
SITES_SCHEMA = "site int, site_lat double, site_lon double"
CENTRES_SCHEMA = (
    "record_no int, dep_num string, departement string, lat double, lon double"
)


def generate_skewed_positions(seed, count):
    """Generate coordinates: a third identical, the rest in a dense cluster, France, date line, Arctic and worldwide."""
    rng = np.random.default_rng(seed)
    group_size = count // 9
    return np.vstack(
        [
            np.tile([45.0, 2.0], (count - 6 * group_size, 1)),
            rng.normal([45, 2], 0.001, (group_size, 2)),
            rng.uniform([42, -4], [51, 8], (2 * group_size, 2)),
            (rng.uniform([-20, 179], [-15, 181], (group_size, 2)) + 180) % 360 - 180,
            rng.uniform([89, -180], [90, 180], (group_size, 2)),
            rng.uniform([-90, -180], [90, 180], (group_size, 2)),
        ]
    )


def metres_between(points, sites):
    """Return pairwise great-circle distances, using chords to stay independent of the library's haversine formula."""

    def to_unit_vectors(positions):
        lat, lon = np.radians(positions).T
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    a = to_unit_vectors(points)[:, None]
    b = to_unit_vectors(sites)
    return (
        2
        * EARTH_RADIUS_M
        * np.arctan2(np.linalg.norm(a - b, axis=2), np.linalg.norm(a + b, axis=2))
    )


def rank_by_distance(distances, count):
    order = np.argsort(distances.round(3), axis=1, kind="stable")[:, :count].tolist()
    ranked = (
        (point, rank, site)
        for point, sites in enumerate(order)
        for rank, site in enumerate(sites, 1)
    )
    return [row for row in ranked if np.isfinite(distances[row[0], row[2]])]


def create_indexed_df(spark, schema, *arrays):
    return create_df(
        spark, schema, zip(range(len(arrays[0])), *(array.tolist() for array in arrays))
    )


def assert_ranking(result, distances, count):
    rows = collect_rows(result.select("point", "site_rank", "site", "distance_m"))
    assert_rows_equal([row[:3] for row in rows], rank_by_distance(distances, count))
    assert [row[3] for row in rows] == pytest.approx(
        [distances[row[0], row[2]] for row in rows], abs=1e-5
    )


@pytest.mark.parametrize("count", [1, 5])
def test_tile_search_matches_brute_force(spark, monkeypatch, count):
    monkeypatch.setattr(blocks, "PROBES_PER_SHARD", 100)
    monkeypatch.setattr(blocks, "MEMBERS_PER_PIECE", 15)
    points = generate_skewed_positions(1, 900)
    sites = generate_skewed_positions(2, 1800)
    result = nearest_by_tiles(
        create_indexed_df(spark, POINTS_SCHEMA, *points.T),
        create_indexed_df(spark, SITES_SCHEMA, *sites.T),
        ["point"],
        ["site"],
        count,
        tile_sites=40,
    )
    assert_ranking(result, metres_between(points, sites), count)


def test_tile_search_stays_within_group_even_with_too_few_sites(spark):
    rng = np.random.default_rng(3)
    points = generate_skewed_positions(4, 300)
    sites = generate_skewed_positions(5, 600)
    point_groups = rng.integers(0, 6, 300)
    site_groups = np.append(rng.integers(0, 4, 598), [4, 4])
    result = nearest_by_tiles(
        create_indexed_df(
            spark, f"{POINTS_SCHEMA}, month int", *points.T, point_groups
        ),
        create_indexed_df(spark, f"{SITES_SCHEMA}, month int", *sites.T, site_groups),
        ["point"],
        ["site"],
        count=3,
        within="month",
        tile_sites=25,
    )
    assert_ranking(
        result,
        np.where(
            point_groups[:, None] == site_groups, metres_between(points, sites), np.inf
        ),
        3,
    )


@pytest.mark.parametrize("count", [1, 3])
def test_grid_search_matches_brute_force(spark, count):
    rng = np.random.default_rng(6)
    sites = np.vstack(
        [rng.uniform([42, -4], [51, 8], (97, 2)), [[15, -60], [45, 2], [45, 2]]]
    )
    points = np.vstack(
        [
            generate_skewed_positions(7, 300),
            rng.uniform([38, -9], [55, 13], (5000, 2)),
            [[-99.9, -999.9]],
        ]
    )
    nearest = NearestSites(
        create_indexed_df(spark, SITES_SCHEMA, *sites.T), ["site"], count
    )
    assert_ranking(
        nearest.join(create_indexed_df(spark, POINTS_SCHEMA, *points.T)),
        metres_between(points, sites),
        count,
    )


def test_ties_resolve_to_first_site_and_only_inner_join_drops_null_coordinates(spark):
    sites = create_df(spark, SITES_SCHEMA, [(2, 0, -1), (1, 0, 1), (0, None, 0)])
    points = create_df(spark, POINTS_SCHEMA, [(1, 0, 0), (1, 0, 0), (2, None, 0)])
    nearest = NearestSites(sites, ["site"])
    assert_rows_equal(
        nearest.join(points).select("point", "site"), [(1, 1), (1, 1), (2, None)]
    )
    assert_rows_equal(
        nearest.join(points, how="inner").select("point", "site"), [(1, 1), (1, 1)]
    )


@pytest.mark.parametrize("others", [0, 598])
def test_near_tie_result_is_independent_of_site_count(spark, others):
    # In double precision, 2.3 - 2.2 is slightly less than 2.2 - 2.1.
    sites = create_df(
        spark,
        SITES_SCHEMA,
        [(1, 45, 2.1), (2, 45, 2.3), *((3 + n, 48, n / 100) for n in range(others))],
    )
    assert (
        NearestSites(sites, ["site"])
        .join(create_df(spark, POINTS_SCHEMA, [(1, 45, 2.2)]))
        .first()
        .site
        == 2
    )


def test_raises_when_sites_exceed_broadcast_limit(spark):
    with pytest.raises(ValueError, match="too many to broadcast"):
        NearestSites(
            create_df(spark, SITES_SCHEMA, [(n, 0, 0) for n in range(MAX_SITES + 1)]),
            ["site"],
        )


def test_join_with_few_sites_avoids_shuffle(spark):
    nearest = NearestSites(create_df(spark, SITES_SCHEMA, [(1, 0, 1)]), ["site"])
    joined = nearest.join(spark.range(9).selectExpr("id / 2 AS lat", "0D AS lon"))
    assert "hashpartitioning" not in physical_plan(joined)


@pytest.mark.parametrize(("rules", "unknown"), [(ORIGINAL, ""), (CORRECTED, None)])
def test_empty_centres_table_preserves_all_places(spark, rules, unknown):
    departments = DepartmentLookup(create_df(spark, CENTRES_SCHEMA, []), rules)
    places = create_df(spark, POINTS_SCHEMA, [(1, 1, 1), (2, None, 1)])
    assert_rows_equal(
        departments.tag(places).drop("lat", "lon"),
        [(1, unknown, unknown), (2, None, unknown)],
    )
    assert_rows_equal(departments.tag(places, how="inner"), [])


def test_preserves_all_communes_when_no_station_is_valid(spark):
    communes = create_source_df(
        spark,
        "commune_coords",
        [{"commune_code": "c", "dms": "1° 0′ 0″ N, 1° 0′ 0″ E"}],
    )
    stations = create_source_df(
        spark, "weather_stations", [{"station": "s", "lat": "91", "lon": "0"}]
    )
    assert_rows_equal(
        find_nearest_stations(communes, stations), [(1, "c", None, None, None)]
    )
    assert_rows_equal(find_nearest_neighbours(stations), [])


def label_connected_components(adjacency):
    roots = np.arange(len(adjacency))
    while (
        roots != (updated := np.where(adjacency, roots, roots[:, None]).min(axis=1))
    ).any():
        roots = updated
    return roots.tolist()


@pytest.mark.parametrize("batch_edges", [10_000, 3])
def test_connected_components_handles_chain_and_star_graphs(spark, batch_edges):
    rng = np.random.default_rng(8)
    chain = rng.permutation(40).tolist()
    star_edges = [(99, node) for node in range(60, 100)]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        *rng.integers(100, 200, (60, 2)).tolist(),
    ]
    adjacency = np.eye(200, dtype=bool)
    adjacency[tuple(np.transpose(edges))] = True
    expected = [
        (node, root)
        for node, root in enumerate(label_connected_components(adjacency | adjacency.T))
        if node != root
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "a int, b int", edges), batch_edges),
        expected,
    )


def test_proximity_groups_match_brute_force(spark):
    rng = np.random.default_rng(9)
    positions = np.vstack(
        [
            generate_skewed_positions(10, 450),
            rng.uniform([-30, 60], [-29.96, 60.04], (550, 2)),
        ]
    )
    grouped = group_by_proximity(
        create_indexed_df(spark, POINTS_SCHEMA, *positions.T), 150, "site"
    )
    roots = grouped.selectExpr("point", "min(point) OVER (PARTITION BY site)")
    assert_rows_equal(
        roots,
        list(
            enumerate(
                label_connected_components(metres_between(positions, positions) <= 150)
            )
        ),
    )


def test_proximity_groups_across_periods_match_brute_force(spark):
    positions = generate_skewed_positions(13, 900)
    periods = np.random.default_rng(14).choice([-3, -2, -1, 0, 2, 3, 7], len(positions))
    points = create_indexed_df(
        spark, f"{POINTS_SCHEMA}, day bigint", *positions.T, periods
    )
    grouped = group_by_proximity(points, 100_000, "storm", period="day")
    adjacency = (metres_between(positions, positions) <= 100_000) & (
        abs(periods - periods[:, None]) <= 1
    )
    roots = grouped.selectExpr("point", "min(point) OVER (PARTITION BY storm)")
    assert_rows_equal(roots, list(enumerate(label_connected_components(adjacency))))


def test_nearest_vectors_has_high_recall_and_exact_distances(spark):
    vectors = np.vstack(
        [np.random.default_rng(11).normal(size=(2000, 8)), np.ones((1000, 8))]
    )
    result = nearest_vectors(
        create_indexed_df(spark, "id int, v array<double>", vectors),
        "id",
        "v",
        5,
        block_rows=100,
    )
    ids, ranks, peers, distances = (
        np.array(column).reshape(-1, 5) for column in zip(*sorted(collect_rows(result)))
    )
    kth_distances = np.array(
        [np.sort(np.linalg.norm(vectors - vector, axis=1))[[5]] for vector in vectors]
    )
    assert (
        (ids.T == np.arange(3000)).all()
        and (ranks == [1, 2, 3, 4, 5]).all()
        and (peers != ids).all()
    )
    assert (np.diff(distances) >= 0).all() and (np.diff(np.sort(peers)) > 0).all()
    np.testing.assert_allclose(
        distances, np.linalg.norm(vectors[ids] - vectors[peers], axis=2)
    )
    assert (distances <= kth_distances + 1e-12)[:2000].mean() > 0.95
    assert peers[2999].tolist() == [2000, 2001, 2002, 2003, 2004]


def test_nearest_vectors_maintains_recall_on_skewed_data_with_few_blocks_probed(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "MEMBERS_PER_PIECE", 100)
    rng = np.random.default_rng(12)
    vectors = np.vstack(
        [rng.normal(1 / 12, 1e-5, (5000, 12)), rng.dirichlet(np.ones(12), 1000)]
    )
    vectors /= vectors.sum(axis=1, keepdims=True)
    # block_rows=120 yields 50 blocks, of which each vector probes 11.
    result = nearest_vectors(
        create_indexed_df(spark, "id int, v array<double>", vectors),
        "id",
        "v",
        5,
        block_rows=120,
    )
    distances = np.reshape([row[-1] for row in sorted(collect_rows(result))], (6000, 5))
    kth_distances = np.array(
        [
            np.sort(np.linalg.norm(vectors - vector, axis=1))[[5]]
            for vector in vectors[::5]
        ]
    )
    assert (distances[::5] <= kth_distances * (1 + 1e-9)).mean() >= 0.9
