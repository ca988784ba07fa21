import math
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pytest

from fairweather.llm import ball_tree, curve_search
from fairweather.llm.ball_tree import (
    Ball,
    TopKMatches,
    branch_and_bound,
    quantise,
    top_inner_products,
)
from fairweather.llm.curve_search import nearest_by_cosine
from fairweather.llm.hilbert import Curves, hilbert_keys
from fairweather.llm.queries import approximate_neighbours, exact_top_scores
from fairweather.llm.queries_sql import TOP_INNER_PRODUCTS
from tests.llm.corpus import (
    NO_COALESCE_CONF,
    create_embeddings_df,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    collect_rows,
    session_settings,
)

INVALID_EMBEDDINGS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]


def brute_force(rows: list[tuple], step: int, k: int, score_fn) -> list[tuple]:
    results = []
    for query_id, query in (row for row in rows if row[0] % step == 0):
        ranked = sorted(
            (-score_fn(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def inner_product(a, b):
    return sum(x * y for x, y in zip(a, b))


def cosine(a, b):
    return inner_product(a, b) / math.hypot(*a) / math.hypot(*b)


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_exact_search_handles_ties_and_duplicates_across_shards(spark):
    points = np.random.default_rng(0).integers(-3, 4, (3000, 4))
    points[::3] = 3
    rows = list(enumerate(points.tolist(), -50))
    vectors_df = create_embeddings_df(spark, rows, "bigint")
    result_df = top_inner_products(
        vectors_df.where("vec_id % 8 = 0"), vectors_df, k=7, shard_numbers=1200
    )
    assert_rows_equal(result_df, brute_force(rows, 8, 7, inner_product))


def test_exact_search_handles_edge_cases(spark):
    valid_rows = [
        (0, [0.5, -0.001]),
        (1, [0.0, 0.0]),
        (2, [1.0]),
        (3, []),
        (4, [2.0**20 + 1 / 1024, 1.0, 1.0]),
    ]
    rows = [*valid_rows, *INVALID_EMBEDDINGS, valid_rows[0], (2, [5.0])]
    vectors_df = quantise(
        with_conflicting_columns(create_embeddings_df(spark, rows)), 1024
    )
    quantised = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df, k=10),
        brute_force(quantised, 1, 10, inner_product),
    )


def test_large_scores_are_exact_and_saturate_at_bigint_limits(spark):
    vectors_df = create_embeddings_df(
        spark,
        [(0, [2**31 + 1]), (1, [2**31 - 1]), (2, [2**40]), (3, [-(2**40)])],
        "bigint",
    )
    result_df = top_inner_products(vectors_df.where("vec_id = 0"), vectors_df, k=3)
    assert_rows_equal(
        result_df, [(0, 1, 2, 2**63 - 1), (0, 2, 1, 2**62 - 1), (0, 3, 3, -(2**63))]
    )


def test_branch_and_bound_prunes_more_with_higher_score_threshold():
    rng = np.random.default_rng(1)
    points = (
        (rng.normal(0, 1000, (40, 1, 16)) + rng.normal(0, 20, (40, 500, 16)))
        .reshape(-1, 16)
        .astype(int)
    )

    def count_comparisons(min_score: int) -> int:
        top_k = TopKMatches(
            np.full(40, -1), np.full(40, min_score), np.zeros(40, int), k=5
        )
        branch_and_bound(Ball(np.arange(len(points)), points), points[::500], top_k)
        return top_k.compared

    assert (
        count_comparisons(10**9)
        == 0
        < count_comparisons(2 * 10**7)
        < count_comparisons(-(2**63))
        < 40 * len(points) / 2
    )


def test_exact_search_prunes_most_shards_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(5)
    shard_visits = []
    original_materialized = ball_tree.materialized
    points = (
        (rng.normal(0, 1000, (1, 40, 16)) + rng.normal(0, 20, (100, 40, 16)))
        .reshape(-1, 16)
        .astype(int)
    )

    @contextmanager
    def spy_on_materialized(*args):
        with original_materialized(*args) as routed_df:
            shard_visits.append(routed_df.selectExpr("sum(size(shards))").first()[0])
            yield routed_df

    monkeypatch.setattr(ball_tree, "materialized", spy_on_materialized)
    rows = list(enumerate(points.tolist()))
    vectors_df = create_embeddings_df(spark, rows, "bigint")
    # These settings produce 40 shards and four query blocks.
    result_df = top_inner_products(
        vectors_df.where("vec_id % 11 = 0"), vectors_df, k=5, shard_numbers=1600
    )
    assert_rows_equal(result_df, brute_force(rows, 11, 5, inner_product))
    assert sum(shard_visits) < 0.15 * 40 * len(rows[::11])


def test_exact_search_matches_sql_on_sample_data(spark):
    assert_matches_sql(
        exact_top_scores(spark, data_dir("sf0.1")),
        data_dir("sf0.1"),
        TOP_INNER_PRODUCTS,
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 5), (3, 3), (7, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.indices([2**bits] * axes).reshape(axes, -1)
    keys = hilbert_keys(cells.astype(np.uint8), bits)
    assert sorted(keys) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(keys)])).sum(axis=0) == 1).all()


def test_approximate_search_handles_edge_cases(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [2.0, 4.0]),
        (2, [1.0, 2.0]),
        (3, [-1.0]),
        (4, [1e-200, 1e-200, 3e-200]),
    ]
    rows = [
        *valid_rows,
        *INVALID_EMBEDDINGS,
        (5, [0.0, -0.0]),
        (6, []),
        valid_rows[0],
        (3, [7.0]),
    ]
    vectors_df = with_conflicting_columns(create_embeddings_df(spark, rows))
    assert_rows_equal(
        nearest_by_cosine(vectors_df, vectors_df, k=5),
        brute_force(valid_rows, 1, 5, cosine),
    )


def test_narrow_windows_find_clustered_neighbours_and_break_ties_by_smallest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(curve_search, "_BATCH_QUERIES", 16)
    rng = np.random.default_rng(2)
    points = (
        rng.normal(0, 1, (200, 1, 24)) + rng.normal(0, 0.1, (200, 15, 24))
    ).reshape(-1, 24)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = create_embeddings_df(spark, rows)
    expected = brute_force(rows, 25, 5, cosine)
    with session_settings(spark, NO_COALESCE_CONF):
        actual = collect_rows(
            nearest_by_cosine(
                vectors_df.where("vec_id % 25 = 0"),
                vectors_df,
                k=5,
                curves=6,
                window=12,
            )
        )
    assert recall(actual, expected) >= 0.95
    assert_rows_equal(
        *([row for row in result if row[0] % 3 == 0] for result in (actual, expected))
    )


def test_multi_probe_finds_neighbours_across_hilbert_cell_boundaries():
    rng = np.random.default_rng(4)
    queries = rng.normal(0, 0.2, (5000, 24))
    neighbours = queries + rng.normal(0, 0.02, queries.shape)
    curve = Curves(queries[:500], count=1)
    [keys] = curve.keys(neighbours)

    def compute_recall(num_probes: int) -> float:
        probe_keys = np.vstack(
            [
                curve.keys(queries + step / 10)
                for step in curve.probe_directions(num_probes)
            ]
        )
        positions = np.searchsorted(np.sort(keys), probe_keys)
        return (np.abs(positions - keys.argsort().argsort()).min(axis=0) <= 10).mean()

    assert compute_recall(1) < 0.85 and compute_recall(17) > 0.95


def test_query_scans_only_blocks_overlapping_its_windows():
    page = pa.table(
        {
            "vec_id": range(640),
            "place": range(640),
            "embedding": [[1.0, n] for n in range(640)],
        }
    )
    query_batch = pa.table(
        {
            "vec_id": [-1, -2],
            "places": [[300, 600], [5000]],
            "embedding": [[1.0, 0.0]] * 2,
        }
    )
    result = curve_search._nearest_in_windows(
        query_batch, page, window=10, k=2, width=2
    )
    assert result.select(["query_id", "vec_id"]).to_pydict() == {
        "query_id": [-1, -1],
        "vec_id": [256, 257],
    }


def test_approximate_search_recall_on_random_vectors(spark):
    points = np.random.default_rng(3).normal(size=(20_000, 48))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    nearest_ids = np.argsort(-unit_vectors[::20] @ unit_vectors.T)[:, 1:6]
    vectors_df = create_embeddings_df(spark, enumerate(points.tolist()))
    actual = collect_rows(
        nearest_by_cosine(
            vectors_df.where("vec_id % 20 = 0"), vectors_df, k=5, sample_rows=100
        )
    )
    assert (
        recall(
            actual,
            [
                (20 * row, None, vec_id)
                for row, ids in enumerate(nearest_ids)
                for vec_id in ids
            ],
        )
        >= 0.9
    )


def test_approximate_search_recall_and_scores_on_sample_data(spark):
    rows = sample_rows("embeddings", "vec_id", "embedding", scale="sf0.1")
    actual = collect_rows(approximate_neighbours(spark, data_dir("sf0.1")))
    vectors_by_id = dict(rows)
    assert recall(actual, brute_force(rows, 50, 5, cosine)) >= 0.9
    assert all(
        abs(score - cosine(vectors_by_id[a], vectors_by_id[b])) < 1e-14
        for a, _, b, score in actual
    )


@pytest.mark.parametrize("search", [top_inner_products, nearest_by_cosine])
@pytest.mark.parametrize("rows", [[], [(0, [1])]])
def test_returns_empty_result_when_no_neighbours_exist(spark, search, rows):
    vectors_df = create_embeddings_df(spark, rows, "bigint")
    result_df = search(vectors_df, vectors_df, k=3)
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.count() == 0
    )
