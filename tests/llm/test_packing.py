import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fairweather.llm.packing import (
    Capacity,
    assemble_sequences,
    best_fit,
    chunk_documents,
    pack_chunks,
)
from fairweather.llm.queries import packing_plan
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    sample_rows,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, create_df, collect_rows

WORD_BPE_FILE = "word_bpe_49k.json"


def reference_chunks(rows: list[tuple], chunk_size: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_BPE_FILE))
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(ids[start : start + chunk_size]),
                    ids[start : start + chunk_size].tobytes(),
                )
            )
    return chunks


def sequence_lengths(placements: list[tuple]) -> list[list[int]]:
    """Return the chunk lengths per sequence from (sequence, offset, length) rows, asserting that chunks are contiguous."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return list(sequences.values())


def test_best_fit_minimises_remaining_capacity():
    sequence_ids, offsets = best_fit(np.array([7, 6, 5, 4, 3, 2]), Capacity(tokens=10))
    assert (sequence_ids.tolist(), offsets.tolist()) == (
        [0, 1, 2, 1, 0, 2],
        [0, 0, 0, 6, 7, 5],
    )


def test_weights_select_among_feasible_sequences():
    lengths = np.array([15, 6, 6, 1])
    assert best_fit(lengths, Capacity(20, documents=3, weights=(1, 0, 0)))[
        0
    ].tolist() == [0, 1, 1, 0]
    assert best_fit(lengths, Capacity(20, documents=3, weights=(0, 1, 0)))[
        0
    ].tolist() == [0, 1, 1, 1]


def test_respects_all_capacity_limits():
    lengths = np.array(
        sorted(random.Random(0).choices(range(1, 101), k=500) + [1] * 900, reverse=True)
    )
    sequence_ids, offsets = best_fit(
        lengths, Capacity(tokens=100, documents=4, attention=0.4)
    )
    for chunk_lengths in sequence_lengths(list(zip(sequence_ids, offsets, lengths))):
        assert (
            sum(chunk_lengths) <= 100
            and len(chunk_lengths) <= 4
            and (sum(n * n for n in chunk_lengths) <= 4000 or len(chunk_lengths) == 1)
        )


def test_placement_matches_reference_best_fit_with_all_limits_binding(spark):
    capacity = Capacity(100, documents=4, attention=0.4, weights=(1, 0.37, 0.61))
    limits = (100, 4, 4000)
    lengths = random.Random(2).choices([*range(1, 64), *range(1, 12), 1, 1], k=400)
    sequences = []
    expected = []
    limit_violations = set()
    for doc_id, length in sorted(enumerate(lengths), key=lambda chunk: -chunk[1]):
        candidates = []
        for sequence_id, chunk_lengths in enumerate(sequences):
            used = (
                sum(chunk_lengths) + length,
                len(chunk_lengths) + 1,
                sum(n * n for n in chunk_lengths) + length**2,
            )
            remaining = [1 - amount / limit for amount, limit in zip(used, limits)]
            limit_violations.add(tuple(fraction < 0 for fraction in remaining))
            if min(remaining) >= 0:
                candidates.append(
                    (
                        sum(
                            weight * fraction**2
                            for weight, fraction in zip(capacity.weights, remaining)
                        ),
                        sequence_id,
                    )
                )
        _, sequence_id = min(candidates, default=(0, len(sequences)))
        sequences += [[]] * (not candidates)
        expected.append((doc_id, 0, length, sequence_id, sum(sequences[sequence_id])))
        sequences[sequence_id].append(length)
    assert limit_violations >= {
        (True, False, False),
        (False, True, False),
        (False, False, True),
    }
    chunks_df = create_df(
        spark, "doc_id bigint, piece int, length bigint", [row[:3] for row in expected]
    )
    assert_rows_equal(pack_chunks(chunks_df.repartition(3), capacity), expected)


def test_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="cannot fit"):
        best_fit(np.array([11]), Capacity(tokens=10))


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [
        *make_edge_case_documents(),
        (1, "a " * 63),
        (2, "a " * 64),
        (3, "a " * 127),
    ]
    chunks_df = chunk_documents(
        with_conflicting_columns(documents(spark, rows)),
        tokenizer_file(WORD_BPE_FILE),
        1,
        64,
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "'extra' AS offset", "'extra' AS row_id"),
        Capacity(64),
        500,
    )
    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    placements = collect_rows(
        packed_df.select("doc_id", "piece", "start", "length", "sequence_id", "offset")
    )
    unpacked = [
        (*chunk, length, sequences[sequence_id][4 * offset : 4 * (offset + length)])
        for *chunk, length, sequence_id, offset in placements
    ]
    assert_rows_equal(unpacked, reference_chunks(rows, 64))
    assert max(map(len, sequences.values())) == 4 * 64


def test_partitioning_does_not_change_the_sequences(spark):
    chunks_df = create_df(
        spark,
        "doc_id bigint, piece int, length bigint",
        [(n, 0, n * n % 41 + 1) for n in range(300)],
    )
    assert_rows_equal(
        *(
            pack_chunks(chunks_df.repartition(num_partitions), Capacity(50), 100)
            for num_partitions in (1, 5)
        )
    )


def test_empty_table(spark):
    assert (
        pack_chunks(
            chunk_documents(documents(spark, []), tokenizer_file(WORD_BPE_FILE), 1, 64),
            Capacity(64),
        ).count()
        == 0
    )


def test_sample_corpus_packs_into_minimum_sequence_count(spark):
    plan_df = packing_plan(spark, data_dir("sf0.01"))
    chunks = reference_chunks(sample_rows("documents", "doc_id", "text"), 4096)
    assert_rows_equal(
        plan_df.drop("sequence_id", "offset"),
        [(*chunk, zlib.crc32(ids)) for *chunk, ids in chunks],
    )
    token_counts = list(
        map(
            sum,
            sequence_lengths(
                collect_rows(plan_df.select("sequence_id", "offset", "length"))
            ),
        )
    )
    assert max(token_counts) <= 4096 and len(token_counts) == math.ceil(
        sum(token_counts) / 4096
    )
