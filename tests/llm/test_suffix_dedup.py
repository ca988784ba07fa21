import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairweather.llm.buffers import lengths_to_offsets
from fairweather.llm.queries import repeated_passages
from fairweather.llm.suffix_dedup import remove_duplicate_spans, deduplicate_substrings
from fairweather.llm.suffix_merge import front_code, merge_runs
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, create_df, physical_plan


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    """Return each document's id, remaining bytes, and the start and stop offsets of its duplicate spans."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - width + 1):
            first_ids.setdefault(text[start : start + width], doc_id)
    results = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if doc_id is not None and first_ids[text[start : start + width]] < doc_id:
                duplicate_mask[start : start + width] = b"\1" * width
        spans = list(re.finditer(b"\1+", duplicate_mask))
        remaining = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                remaining,
                [span.start() for span in spans],
                [span.end() for span in spans],
            )
        )
    return results


def assert_matches_brute_force(docs_df, rows, width=50, **options):
    result_df = remove_duplicate_spans(docs_df, width, **options)
    assert_rows_equal(
        result_df.select("doc_id", "kept", "spans.start", "spans.stop"),
        brute_force(rows, width),
    )


def test_removes_only_spans_of_at_least_50_bytes_from_later_documents(spark):
    passage = "".join(map(chr, range(65, 115)))
    rows = [
        (5, f"12{passage}3"),
        (2, passage),
        (7, passage[:49] + "!"),
        (8, passage[:30]),
        (9, passage[30:]),
    ]
    result_df = remove_duplicate_spans(documents(spark, rows)).selectExpr(
        "doc_id", "string(kept)", "spans.start", "spans.stop"
    )
    assert_rows_equal(
        result_df,
        [(5, "123", [2], [52]), *((doc_id, text, [], []) for doc_id, text in rows[1:])],
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        *make_edge_case_documents(),
        (2000, "a" * 70 + "\0" * 60),
        (2001, "\0" * 55),
        (2002, generate_text(1100, 50_000)[9:] + "!"),
    ]
    assert_matches_brute_force(with_conflicting_columns(documents(spark, rows)), rows)


@pytest.mark.parametrize(
    ("width", "crowd"), [(8, 4096), (13, 3), (50, 1), (50, 4096), (300, 5)]
)
def test_deduplicates_overlapping_passages(spark, width, crowd):
    rng = random.Random(width)
    sources = [
        generate_text(1, 300),
        "".join(rng.choices("ab", k=2000)),
        "-" * 900,
        "abc" * 300,
    ]

    def sample_excerpt():
        source = rng.choice(sources)
        start = rng.randrange(500)
        return source[start : start + rng.randint(width // 2, 2 * width)]

    rows = [
        (
            rng.randrange(150),
            "".join(sample_excerpt() for _ in range(rng.randint(0, 6))),
        )
        for _ in range(200)
    ]
    assert_matches_brute_force(
        documents(spark, rows), rows, width, crowd=crowd, block_bytes=60 * width
    )


def test_deduplicates_line_shared_by_all_documents(spark):
    line = generate_text(0, 20)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 8)}\n{line}\n{generate_text(-doc_id - 9000, 8)}",
        )
        for doc_id in range(1, 600)
    ]
    assert_matches_brute_force(documents(spark, rows), rows, crowd=50)


def test_routes_messages_through_relays_when_block_count_is_high(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 12)} {generate_text(n % 40, 20)} {generate_text(-n, 6)}",
        )
        for n in range(1, 500)
    ]
    block_bytes = sum(len(text.encode()) for _, text in rows) // 600
    plan = physical_plan(
        remove_duplicate_spans(documents(spark, rows), block_bytes=block_bytes)
    )
    assert "relay" in plan and "relay" not in physical_plan(
        remove_duplicate_spans(documents(spark, rows))
    )
    assert_matches_brute_force(documents(spark, rows), rows, block_bytes=block_bytes)


def test_deduplicates_multi_megabyte_document_across_sorted_runs(spark):
    text = random.Random(1).randbytes(2_000_000).hex()
    result_df = remove_duplicate_spans(
        documents(spark, [(1, text), (2, f"<{text[:3_000_000]}|{text[3_000_000:]}>")])
    )
    expected = [(1, 4_000_000, [], []), (2, 3, [1, 3_000_002], [3_000_001, 4_000_002])]
    assert_rows_equal(
        result_df.selectExpr("doc_id", "length(kept)", "spans.start", "spans.stop"),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_and_null_input(spark, rows):
    assert_matches_brute_force(documents(spark, rows), rows)


def test_texts_are_shuffled_once(spark):
    result_df = remove_duplicate_spans(
        spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    )
    result_df.collect()
    final_plan = physical_plan(result_df, "simple").partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1


def test_respects_utf8_boundaries_and_drops_fully_duplicated_documents(spark):
    passage = generate_text(3, 30)
    texts = [f"é{passage}é", f"xĩ{passage}èy", passage, None, "", "untouched"]
    docs_df = create_df(
        spark,
        "doc_id bigint, text string, n_chars bigint",
        [(n, text, 99) for n, text in enumerate(texts)],
    )
    deduplicated_df = deduplicate_substrings(with_conflicting_columns(docs_df))
    assert deduplicated_df.dtypes == with_conflicting_columns(docs_df).dtypes
    expected = [
        (0, texts[0], 99),
        (1, "xy", 2),
        (3, None, 99),
        (4, "", 99),
        (5, "untouched", 99),
    ]
    assert_rows_equal(
        deduplicated_df,
        [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in expected],
    )


def test_sample_corpus_matches_brute_force(spark):
    rows = sample_rows("documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            sum(stops) - sum(starts),
            len(starts),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (_, text), (doc_id, remaining, starts, stops) in zip(
            rows, brute_force(rows, 50)
        )
    ]
    assert_rows_equal(repeated_passages(spark, data_dir("sf0.01")), expected)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=6), min_size=1, max_size=8),
        min_size=1,
        max_size=9,
    )
)
def test_merging_front_coded_runs_returns_sort_order_and_lcp_array(runs):
    texts = [text.encode() for run in runs for text in sorted(run)]
    padded = [text.ljust(6, b"\0") for text in texts]
    lengths = np.array(list(map(len, texts)), np.uint8)
    starts = lengths_to_offsets(list(map(len, runs)))[:-1]
    prefix_lengths, suffixes = front_code(
        np.frombuffer(b"".join(padded), np.uint8).reshape(-1, 6), lengths, starts
    )
    order, lcp = merge_runs(prefix_lengths, lengths, suffixes, starts, 6)
    merged = [padded[index] for index in order]
    assert sorted(order) == list(range(len(texts))) and merged == sorted(padded)
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]
