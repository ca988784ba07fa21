import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from fairweather.llm.hamming import (
    ProbePlan,
    allocate_thresholds,
    choose_partition_count,
    find_close_pairs,
)
from fairweather.llm.queries import simhash_groups
from fairweather.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, create_df, collect_rows


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text: str | None, length: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + length]
        for start in range(max(1, len(words) - length + 1))
        if words
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def brute_force(
    rows: list[tuple], length: int = 3, max_distance: int = 2
) -> list[tuple]:
    fingerprints = [reference_fingerprint(text, length) for _, text in rows]
    groups = {value: {value} for value in fingerprints}
    for a, b in itertools.combinations(list(groups), 2):
        if hamming_distance(a, b) <= max_distance:
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    rows_with_id = [
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other in rows_with_id
                    if other in groups[value]
                ),
                default=None,
            ),
        )
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def make_near_duplicate_chain(count: int) -> list[tuple]:
    """Generate documents that each differ from the previous one by a single word."""
    words = generate_text(7, 900).split()
    return [
        (count - step, " ".join(["new"] * step + words[step:])) for step in range(count)
    ]


def create_fingerprints_df(spark, values):
    return create_df(
        spark, "fingerprint bigint", [(value,) for value in values]
    ).repartition(3)


@pytest.mark.parametrize(("length", "max_distance"), [(3, 2), (1, 0)])
def test_groups_edge_cases_and_near_duplicate_chains(spark, length, max_distance):
    rows = make_edge_case_documents() + make_near_duplicate_chain(30)
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)), length, max_distance
    )
    assert_rows_equal(groups_df, brute_force(rows, length, max_distance))


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text(1, 200)
    second_text = generate_text(2, 200)
    third_text = generate_text(3, 200)
    rows = [(4, text), (3, text), (3, text), (None, text), (9, f" {text}\n")]
    rows += [(4, second_text), (None, third_text), (7, ""), (6, None)]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    expected = [(3, text), (4, second_text), (None, third_text), (6, None)]
    assert_rows_equal(
        deduplicated_df,
        [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in expected],
    )


def test_fingerprints_multi_megabyte_text_without_truncation(spark):
    rows = [
        (1, generate_text(1, 1000) * 200 + generate_text(2, 1000) * 300),
        (2, generate_text(1, 1000)),
    ]
    assert_rows_equal(near_duplicate_groups(documents(spark, rows)), brute_force(rows))


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("max_distance", "partitions", "crowd"),
    [(2, None, None), (2, 2, 3), (3, 5, 20), (1, 1, 1)],
)
def test_finds_all_close_pairs_in_skewed_data(spark, max_distance, partitions, crowd):
    rng = random.Random(1)

    def flip_random_bits(value, bits, num_flips):
        return value ^ sum(1 << bit for bit in rng.sample(bits, num_flips))

    base_values = [rng.getrandbits(64) for _ in range(150)]
    values = [
        flip_random_bits(value, range(64), rng.randint(0, 3))
        for value in base_values * 3
    ]
    values += [
        flip_random_bits(2**64 - 1, [0, 9, 20, 31, 32, 45, 62, 63], rng.randint(0, 4))
        for _ in range(80)
    ]
    values = sorted(set(map(signed, values)))
    expected = {
        (b, a)
        for a, b in itertools.combinations(values, 2)
        if hamming_distance(a, b) <= max_distance
    }
    assert (
        set(
            collect_rows(
                find_close_pairs(
                    create_fingerprints_df(spark, values),
                    max_distance,
                    partitions,
                    crowd,
                )
            )
        )
        == expected
    )


def test_groups_correlated_bits_into_one_skipped_partition(spark):
    rng = random.Random(2)
    correlated_bits = rng.sample(range(64), 22)
    mask = sum(1 << bit for bit in correlated_bits)
    values = [
        signed(rng.getrandbits(64) & ~mask | rng.choice([0, mask])) for _ in range(5000)
    ]
    plan = ProbePlan.fit(create_fingerprints_df(spark, values), max_distance=2)
    assert sorted(plan.partitions[0]) == sorted(correlated_bits)
    thresholds = allocate_thresholds(plan.costs(np.array(values)))
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()


def test_threshold_allocation_minimises_cost():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    allocations = [
        units for units in itertools.product(range(5), repeat=3) if sum(units) == 4
    ]
    for query, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            allocations, key=lambda units: costs[range(3), units, query].sum()
        )


def test_partition_count_decreases_with_more_fingerprints():
    assert [choose_partition_count(count, 2) for count in (0, 1e6, 3e10)] == [3, 3, 2]


def test_sample_corpus_matches_brute_force(spark):
    expected = brute_force(sample_rows("documents", "doc_id", "text", scale="sf0.001"))
    groups_df = simhash_groups(spark, data_dir("sf0.001"))
    assert_rows_equal(
        groups_df,
        [
            (doc_id, f"{value % 2**64:016x}", group_id)
            for doc_id, value, group_id in expected
        ],
    )
