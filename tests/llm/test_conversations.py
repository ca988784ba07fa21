import random
from itertools import product
from unittest import mock

import pytest

from fairweather.llm import audits
from fairweather.llm.audits import EditCosts
from fairweather.llm.conversations import repair_conversations, transcript_digests
from fairweather.llm.queries import repaired_turns
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.llm.plain_versions import reference_repair, sha256
from tests.support import assert_rows_equal, data_dir, create_df, session_settings

# All chat turns here are synthetic test data.
ROLES = [
    *["user", "assistant"] * 4,
    "system",
    "system",
    "tool",
    "admin",
    "User",
    "",
    None,
]
TEXTS = [
    "Hello.",
    "Why?",
    "Stop! \t\n\x0b\x0c\r",
    "cut off",
    "é.\u00a0",
    "",
    " \n",
    "\u00a0",
    None,
    "a.\nb",
]


def table(spark, conversations: dict):
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    return create_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    ).repartition(3)


def random_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = [*TEXTS, *(f"Line {n}." for n in range(count + 10))]
    return [
        (
            rng.choice([None, *range(-2, count + 5)]),
            rng.choice(ROLES),
            rng.choice(texts),
        )
        for _ in range(count)
    ]


def test_repairs_match_hand_computed_results(spark):
    conversations = {
        1: [(0, "system", "Be brief."), (1, "user", "Hi?"), (2, "assistant", "Hi.")],
        2: [(0, "user", "One."), (3, "user", "Two")],
        3: [(0, "assistant", "Yes."), (0, "assistant", "Yes."), (1, "user", None)],
        4: [(None, "system", "Alone.")],
    }
    report_df, turns_df = repair_conversations(table(spark, conversations))
    expected_report = [
        (1, 0, 0, 0, 0, 0, 0, "KKK"),
        (2, 2, 0, 0, 1, 1, 6, "KR"),
        (3, 0, 1, 1, 0, 1, 11, "IKDD"),
    ]
    assert_rows_equal(report_df, [*expected_report, (4, 0, 0, 0, 0, 0, 4, "D")])
    expected_turns = [(2, 0, "user", "One.", "K"), (2, 1, "assistant", "Two", "R")]
    assert_rows_equal(
        turns_df.where("conv_id > 1"),
        [*expected_turns, (3, 0, "user", "", "I"), (3, 1, "assistant", "Yes.", "K")],
    )


@pytest.mark.parametrize("passage_turns", [1, 7, 1024])
def test_repairs_match_reference_for_any_passage_size(spark, passage_turns):
    long_text = generate_text(1, 1000) * 500
    conversations = {n: random_rows(n, 1 + n % 12) for n in range(100)} | {
        -1: random_rows(1000, 350),
        None: random_rows(1001, 20),
        2**63 - 1: [(None, "user", "Again.")] * 30,
        -2: [
            (0, "user", long_text + "."),
            (1, "user", long_text + "!"),
            (2, "user", long_text + "."),
        ],
    }
    turns_df = with_conflicting_columns(table(spark, conversations)).selectExpr(
        "*", "1 AS passage", "1 AS cost", "1 AS edit"
    )
    report_df, repaired_df = repair_conversations(turns_df, passage_turns=passage_turns)
    expected = {
        conv_id: reference_repair(rows) for conv_id, rows in conversations.items()
    }
    assert_rows_equal(
        report_df, [(conv_id, *metrics) for conv_id, (metrics, _) in expected.items()]
    )
    assert_rows_equal(
        repaired_df,
        [
            (conv_id, n, *turn)
            for conv_id, (_, turns) in expected.items()
            for n, turn in enumerate(turns)
        ],
    )


@pytest.mark.parametrize("modulus", [1, 2, 5, (1 << 61) - 1])
def test_ties_break_on_smallest_audit_despite_hash_collisions(modulus):
    rng = random.Random(modulus)
    roles = ["tool", "system", "user", "assistant"]
    patterns = [
        *product(range(4), repeat=4),
        *(rng.choices([0, 2, 2, 3, 6, 7], k=60) for _ in range(20)),
    ]
    with mock.patch.object(audits, "_MODULUS", modulus):
        for codes in patterns:
            [step] = audits.plan_repair(
                [audits.passage_steps.__wrapped__(bytes(codes), EditCosts(), True)],
                EditCosts(),
            )
            rows = [
                (n, roles[code % 4], f"{n}" if code >= 4 else f"{n}.")
                for n, code in enumerate(codes)
            ]
            assert (step.cost, step.audit) == reference_repair(rows)[0][-2:]


def test_custom_edit_costs_change_repair(spark):
    turns_df = table(spark, {1: [(0, "system", "Alone.")]})
    assert_rows_equal(
        repair_conversations(turns_df, EditCosts(insert=1)).report.select(
            "cost", "audit"
        ),
        [(2, "KII")],
    )


def test_digest_spans_arrow_batches(spark):
    conversations = {
        conv_id: [(n, "user", f"é {n}") for n in range(size)]
        for conv_id, size in [(None, 2), (1, 1), (2, 10)]
    }
    expected = [
        (conv_id, sha256("\n".join(f"user:{text}" for *_, text in rows)))
        for conv_id, rows in conversations.items()
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_rows_equal(transcript_digests(table(spark, conversations)), expected)


def test_empty_table_returns_no_rows(spark):
    report_df, turns_df = repair_conversations(table(spark, {}))
    assert report_df.isEmpty() and transcript_digests(turns_df).isEmpty()


def test_repaired_sample_conversations_alternate_roles(spark):
    report_df = repair_conversations(repaired_turns(spark, data_dir("sf0.01"))).report
    assert_rows_equal(
        report_df.selectExpr("count(*) > 0", "max(gaps)", "max(illegal)"),
        [(True, 0, 0)],
    )
