"""Approximate nearest neighbour search by cosine similarity, using windows along several Hilbert curves.

Each curve requires a shuffle of all vectors, so the search uses few curves and probes several positions on each: the
query's own and those of nearby points. See Panigrahy, "Entropy Based Nearest Neighbor Search in High Dimensions".
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fairweather.functions.expressions import named_columns
from fairweather.llm.hilbert import Curves
from fairweather.llm.rows import bounded_sample, running_totals
from fairweather.llm.vectors import (
    to_padded_matrix,
    top_k_per_query,
    count_and_width,
    get_valid_vectors,
)
from fairweather.operators.arrays import as_numpy, rebatch_as_tables, row_chunks
from fairweather.operators.columns import derive_columns
from fairweather.operators.joins import join_summary
from fairweather.sources.scratch import materialize

_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)

# A task holds one page of a curve and one batch of queries. It splits the page into strips of consecutive rows and
# scores each strip against the queries whose windows overlap it.
_MAX_PAGE_ROWS = 8192
_MIN_STRIP_ROWS = 64
_BATCH_QUERIES = 4096
_MIN_WINDOW = 128


def nearest_by_cosine(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    recall: float = 0.95,
    curves: int = 3,
    probes: int = 17,
    window: int | None = None,
    sample_rows: int = 512,
) -> DataFrame:
    """Return each query's approximate top ``k`` by cosine, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``, and are passed through ``get_valid_vectors`` after zero vectors are
    dropped. A query never matches its own id, and matches all other vectors if there are fewer than k. Ties go to the
    smaller id. Shorter vectors are zero-padded. Other columns are ignored, and the result is empty if either input is.

    Every vector is ranked along each curve. A query's candidates are the strips within ``window`` positions of any of
    its probes. They are scored on the original vectors in double precision, then merged across curves.

    Args:
        recall: Target fraction of true neighbours that the windows must contain, measured on a sample of the queries.
        probes: Number of probe points per query: the query itself, plus points at the typical neighbour distance.
        window: Defaults to the smallest window that achieves ``recall`` against a brute-force search of the sample. It
            is small for clustered vectors, and a large fraction of the table for vectors with no structure.
        sample_rows: Maximum sample size, both for the vectors used to fit the curves and for the queries.
    """
    nonzero_expr = "exists(embedding, x -> x <> 0)"
    vectors_df, queries_df = (
        materialize(get_valid_vectors(df.where(nonzero_expr)))
        for df in (vectors, queries)
    )
    (vector_count, query_count), widths = zip(
        count_and_width(vectors_df), count_and_width(queries_df)
    )
    if not vector_count or not query_count:
        return top_k_per_query(
            vectors.sparkSession.createDataFrame(_MATCH_SCHEMA.empty_table()), k
        )
    width = max(widths)
    vector_sample, query_sample = (
        bounded_sample(df, "vec_id", sample_rows).toArrow()
        for df in (vectors_df, queries_df)
    )
    ground_truth_df = materialize(
        _brute_force_search(query_sample, vectors_df, k, width)
    )
    probe_radius = ground_truth_df.selectExpr(
        "sqrt(greatest(2 - 2 * median(score), 0))"
    ).first()[0]
    hilbert_curves = Curves(_unit_vectors(vector_sample, width), curves)
    positions_df = _compute_curve_positions(
        queries_df,
        vectors_df,
        vector_count,
        hilbert_curves,
        probe_radius * hilbert_curves.probe_directions(probes),
    )
    if window is None:
        window = max(
            _MIN_WINDOW, _min_window_for_recall(recall, ground_truth_df, positions_df)
        )
    return top_k_per_query(
        _search_windows(
            queries_df, vectors_df, positions_df, max(window, k + 1), k, width
        ),
        k,
    )


def _compute_curve_positions(
    queries_df: DataFrame,
    members: DataFrame,
    vector_count: int,
    curves: Curves,
    probe_offsets: np.ndarray,
) -> DataFrame:
    """Compute the position (``place``) of every indexed vector and query probe on each ``curve``.

    The position is the number of preceding indexed vectors. For equal keys, probes sort before indexed vectors, which
    are ordered by ascending id.
    """
    width = probe_offsets.shape[1]

    def compute_curve_keys(vectors: DataFrame, offsets: np.ndarray) -> DataFrame:
        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in rebatch_as_tables(batches, max(1, 4096 // len(offsets))):
                points = (_unit_vectors(rows, width)[:, None] + offsets).reshape(
                    -1, width
                )
                ids = np.repeat(as_numpy(rows, "vec_id"), len(offsets))
                for curve, keys in enumerate(curves.keys(points)):
                    yield pa.record_batch(
                        {"curve": np.full(len(ids), curve), "key": keys, "vec_id": ids}
                    )

        return vectors.mapInArrow(
            encode_partition, "curve bigint, key bigint, vec_id bigint"
        )

    vector_keys_df = compute_curve_keys(members, np.zeros((1, width)))
    probe_keys_df = compute_curve_keys(queries_df, probe_offsets)
    all_keys_df = derive_columns(vector_keys_df, member="1").unionByName(
        derive_columns(probe_keys_df, member="0")
    )
    ranked_df = running_totals(
        all_keys_df, ["curve", "key", "member", "vec_id"], "member"
    ).rows
    return ranked_df.select(
        "curve",
        "member",
        "vec_id",
        *named_columns(place=f"amount_before - curve * {vector_count}"),
    )


def _brute_force_search(
    query_sample: pa.Table, members: DataFrame, k: int, width: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in rebatch_as_tables(batches, _MAX_PAGE_ROWS):
            yield from _nearest_in_page(query_sample, page, k, width).to_batches()

    return top_k_per_query(
        members.mapInArrow(search_partition, from_arrow_schema(_MATCH_SCHEMA)), k
    )


def _min_window_for_recall(
    recall: float, ground_truth_df: DataFrame, places: DataFrame
) -> int:
    """Return the smallest window around the probes that achieves ``recall``. The sample bounds the broadcast size."""
    probes_df = places.where("member = 0").selectExpr(
        "vec_id AS query_id", "curve", "place AS query_place"
    )
    expected_df = probes_df.join(F.broadcast(ground_truth_df), "query_id")
    pairs_df = places.where("member = 1").join(
        F.broadcast(expected_df), ["vec_id", "curve"]
    )
    gaps_df = pairs_df.groupBy("query_id", "vec_id").agg(
        *named_columns(gap="min(abs(place - query_place))")
    )
    return gaps_df.selectExpr(f"coalesce(ceil(percentile(gap, {recall})), 0)").first()[
        0
    ]


def _search_windows(
    queries_df: DataFrame,
    members: DataFrame,
    places: DataFrame,
    window: int,
    k: int,
    width: int,
) -> DataFrame:
    """Return each query's top matches in every page that its windows overlap. Pages are replicated per query batch."""
    page_rows = min(4 * window, _MAX_PAGE_ROWS)
    page_keys = ["curve", "page"]
    pages_expr = f"sequence(greatest(place - {window}, 0) DIV {page_rows}, (place + {window}) DIV {page_rows})"
    probes_df = derive_columns(
        places.where("member = 0"), page=f"explode({pages_expr})"
    )
    query_pages_df = probes_df.groupBy("vec_id", *page_keys).agg(
        *named_columns(places="collect_set(place)")
    )
    batch_counts_df = query_pages_df.groupBy(*page_keys).agg(
        *named_columns(batches=f"ceil(count(places) / {_BATCH_QUERIES})")
    )
    salted_df = derive_columns(
        join_summary(query_pages_df, batch_counts_df, page_keys),
        batch="pmod(xxhash64(vec_id), batches)",
    )
    vector_pages_df = derive_columns(
        places.where("member = 1"), page=f"place DIV {page_rows}"
    ).drop("member")
    replicated_df = derive_columns(
        vector_pages_df.join(batch_counts_df, page_keys),
        batch="explode(sequence(0, batches - 1))",
    )

    def search_page(batch: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(batch) or not len(rows):
            return _MATCH_SCHEMA.empty_table()
        return _nearest_in_windows(batch, rows, window, k, width)

    cogroup_inputs = (
        salted_df.drop("batches").join(queries_df, "vec_id"),
        replicated_df.drop("batches").join(members, "vec_id"),
    )
    left, right = (
        df.toDF(*df.columns).groupBy(*page_keys, "batch") for df in cogroup_inputs
    )
    return (
        left.cogroup(right)
        .applyInArrow(search_page, from_arrow_schema(_MATCH_SCHEMA))
        .dropDuplicates(["query_id", "vec_id"])
    )


def _nearest_in_windows(
    batch: pa.Table, page: pa.Table, window: int, k: int, width: int
) -> pa.Table:
    """Return each query's top k matches from the page's strips within ``window`` of any of its probe positions."""
    query_indices = np.asarray(pc.list_parent_indices(batch["places"]))
    probe_positions = np.asarray(pc.list_flatten(batch["places"]))
    page = page.sort_by("place")
    strip_rows = max(window // 4, _MIN_STRIP_ROWS)
    results = [_MATCH_SCHEMA.empty_table()]
    for start in range(0, len(page), strip_rows):
        strip = page.slice(start, strip_rows)
        first_pos, last_pos = as_numpy(strip, "place")[[0, -1]]
        active_queries = np.unique(
            query_indices[
                (probe_positions >= first_pos - window)
                & (probe_positions <= last_pos + window)
            ]
        )
        if len(active_queries):
            results.append(
                _nearest_in_page(batch.take(active_queries), strip, k, width)
            )
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    ranked = pa.concat_tables(results).sort_by(sort_keys)
    query_ids = as_numpy(ranked, "query_id")
    return ranked.filter(
        np.arange(len(ranked)) - np.searchsorted(query_ids, query_ids) < k
    )


def _unit_vectors(rows: pa.Table, width: int) -> np.ndarray:
    vectors = to_padded_matrix(rows, width)
    # Rescale first to avoid overflow or underflow when squaring.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest_in_page(batch: pa.Table, page: pa.Table, k: int, width: int) -> pa.Table:
    """Return each query's top k matches in the page by cosine similarity.

    Rounding in a matrix product depends on position, so identical vectors are deduplicated into one matrix column and
    the selected pairs are rescored.
    """
    page = page.sort_by("vec_id")
    query_ids = as_numpy(batch, "vec_id")
    ids = as_numpy(page, "vec_id")
    queries = _unit_vectors(batch, width)
    vectors = _unit_vectors(page, width)
    _, unique_indices, inverse_indices = np.unique(
        vectors.view(f"S{8 * width}").ravel(), return_index=True, return_inverse=True
    )
    unique_vectors = vectors[unique_indices]
    results = []
    for chunk in row_chunks(len(batch), len(page)):
        rows = np.arange(len(batch))[chunk]
        cosines = (queries[rows] @ unique_vectors.T).take(inverse_indices, axis=1)
        cosines[query_ids[rows, None] == ids] = -np.inf
        for _ in range(k):
            nearest = np.arange(len(rows)), cosines.argmax(axis=1)
            scores = (queries[rows] * vectors[nearest[1]]).sum(axis=1)
            matches = pa.record_batch(
                [query_ids[rows], ids[nearest[1]], scores], schema=_MATCH_SCHEMA
            )
            results.append(matches.filter(cosines[nearest] > -np.inf))
            cosines[nearest] = -np.inf
    return pa.Table.from_batches(results, _MATCH_SCHEMA).combine_chunks()
