"""Repair conversations so that user and assistant turns strictly alternate after an optional system turn.

Turns are shuffled once, partitioned into passages of bounded length; almost every conversation fits in one passage.
Spark detects faults and encodes each turn as one byte. From these codes, ``audits`` computes the cost of a passage for
each possible start and end state, then selects the best combination for the whole conversation. A very long
conversation is therefore spread across many tasks, and only its edit codes are ever collected in one place.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from fairweather.functions.expressions import named_columns
from fairweather.llm import audits
from fairweather.llm.audits import EditCosts, EditStep
from fairweather.llm.buffers import to_byte_buffer
from fairweather.llm.rows import running_totals
from fairweather.operators.arrays import as_numpy
from fairweather.operators.columns import derive_columns
from fairweather.operators.joins import join_summary
from fairweather.sources.scratch import materialize

FAULTS = ("blank", "duplicate", "truncated")

_ORDER = ["turn", "role", "text"]
_SPACE = r" \t\n\u000B\u000C\r"
_STEPS_TYPE = pa.list_(
    pa.struct(
        zip(
            EditStep._fields,
            [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.string()],
        )
    )
)


class RepairResult(NamedTuple):
    """A ``report`` with one row per conversation, and the repaired ``turns``.

    The report has ``conv_id``, the count of turn numbers missing between the first and last (``gaps``), counts of each
    of the ``FAULTS`` and of ``illegal`` role transitions, and the ``cost`` and ``audit`` string of the edits. Each turn
    has ``conv_id``, ``turn`` (renumbered from 0), ``role``, ``text`` and the ``edit`` that produced it.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), passage_turns: int = 1024
) -> RepairResult:
    """Detect faults in rows of ``conv_id``, ``turn``, ``role`` and ``text``, and apply the minimum-cost edits.

    A turn gets the first fault that applies: blank if it is only whitespace, duplicate if an earlier turn has the same
    role and text, or truncated if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate turns must be deleted.
    Others may be kept, deleted or relabelled as user or assistant, and empty user or assistant turns may be inserted.
    Roles are identified by their first letter. Cost ties go to the repair with the smallest audit string.

    A null role or text is treated as a single space. Null turn numbers sort first, and ties are ordered by role and
    text, so a repeated row is a duplicate. Rows with a null ``conv_id`` form one conversation. Texts are compared in
    full regardless of length, other columns are ignored, and empty input produces no rows.

    Args:
        passage_turns: Maximum number of turns per passage. Does not affect the result.
    """
    if min(costs) < 0 or not costs.insert:
        raise ValueError(
            "No cost may be negative, and an insertion must cost something"
        )
    normalized_df = turns_df.select(
        "conv_id",
        *named_columns(
            turn="bigint(turn)", role="coalesce(role, ' ')", text="coalesce(text, ' ')"
        ),
    )
    gaps_expr = "coalesce(bigint(CAST(max(turn) AS decimal(20)) - min(turn) + 1 - count(DISTINCT turn)), 0)"
    sizes_df = materialize(
        normalized_df.groupBy("conv_id").agg(
            *named_columns(size="count(*)", gaps=gaps_expr)
        )
    )
    flagged_df = _with_faults(
        _partition_by_passage(
            normalized_df,
            sizes_df.where(f"size > {passage_turns}").select("conv_id"),
            passage_turns,
        )
    )
    plans_df = _choose_edits(flagged_df, costs)

    summary_cols = named_columns(
        cost="aggregate(steps, 0L, (sum, step) -> sum + step.cost)",
        audit="array_join(steps.audit, '')",
    )
    report_df = join_summary(plans_df, sizes_df, ["conv_id"]).select(
        "conv_id", "gaps", *FAULTS, "illegal", *summary_cols
    )
    return RepairResult(report_df, _apply_edits(flagged_df, plans_df))


def transcript_digests(turns_df: DataFrame) -> DataFrame:
    """Return each ``conv_id`` and the ``sha256`` of its repaired turns, as newline-separated ``role:text`` lines.

    A digest cannot be computed in parallel, so each conversation is hashed incrementally by a single task that holds
    at most one batch in memory.
    """
    schema = turns_df.select("conv_id", *named_columns(sha256="''")).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(hashes: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [
                [conv_id for conv_id, _ in hashes],
                [hasher.hexdigest() for _, hasher in hashes],
            ],
            arrow_schema,
        )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = []
        for batch in batches:
            (data, offsets), conv_starts = to_byte_buffer(
                batch["line"]
            ), np.flatnonzero(as_numpy(batch, "turn") == 0)
            continuation, *new_transcripts = (
                data[start:stop]
                for start, stop in pairwise([0, *offsets[conv_starts], len(data)])
            )
            if hashes:
                hashes[-1][1].update(continuation)
            hashes += zip(
                batch["conv_id"].take(conv_starts).to_pylist(),
                map(hashlib.sha256, new_transcripts),
            )
            yield to_record_batch(hashes[:-1])
            del hashes[:-1]
        yield to_record_batch(hashes)

    lines_df = turns_df.select(
        "conv_id",
        "turn",
        *named_columns(line=r"concat(IF(turn > 0, '\n', ''), role, ':', text)"),
    )
    return (
        lines_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn")
        .mapInArrow(hash_partition, schema)
    )


def _partition_by_passage(
    turns_df: DataFrame, long_ids_df: DataFrame, passage_turns: int
) -> DataFrame:
    """Repartition turns by ``passage``, flagging as ``seen`` those whose role and text occur in an earlier passage."""
    assigned_df = derive_columns(turns_df, number="0L", seen="false")
    if not long_ids_df.isEmpty():
        long_ids_df = materialize(long_ids_df)
        long_convs_df = derive_columns(
            join_summary(turns_df, long_ids_df, ["conv_id"], "left_semi"), one="1L"
        )
        ranked_df = derive_columns(
            running_totals(long_convs_df, ["conv_id", *_ORDER], "one").rows,
            number=f"rows_before DIV {passage_turns}",
            digest="unhex(sha2(text, 256))",
        )
        dedup_keys = ["conv_id", "role", "digest"]
        first_seen_df = ranked_df.groupBy(*dedup_keys).agg(
            *named_columns(first="min(number)")
        )
        split_df = derive_columns(
            join_summary(ranked_df, first_seen_df, dedup_keys), seen="first < number"
        )
        assigned_df = join_summary(
            assigned_df, long_ids_df, ["conv_id"], "left_anti"
        ).union(split_df.select(*assigned_df.columns))
    return assigned_df.select(
        *named_columns(passage="struct(conv_id, number)"), *_ORDER, "seen"
    ).repartition("passage")


def _with_faults(turns_df: DataFrame) -> DataFrame:
    """Add each turn's 1-based position in its passage (``place``) and its first matching ``fault``, if any."""
    numbered_df = derive_columns(
        turns_df,
        place=f"row_number() OVER (PARTITION BY passage ORDER BY {', '.join(_ORDER)})",
        ending=f"right(trim(TRAILING '{_SPACE}' FROM text), 1)",
    )
    fault = """CASE WHEN ending = '' THEN 'blank'
                    WHEN seen OR place > min(place) OVER (PARTITION BY passage, role, text) THEN 'duplicate'
                    WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END"""
    return derive_columns(numbered_df, fault=fault).drop("ending")


def _choose_edits(flagged_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Return one row per conversation with its fault counts, its ``passages`` and the ``steps`` that repair them."""

    @F.arrow_udf(from_arrow_type(_STEPS_TYPE))
    def get_candidate_steps(codes: pa.Array, is_first_passage: pa.Array) -> pa.Array:
        passages = zip(codes.to_pylist(), is_first_passage.to_pylist())
        return pa.array(
            [
                audits.passage_steps(bytes(turn_codes), costs, is_first)
                for turn_codes, is_first in passages
            ],
            _STEPS_TYPE,
        )

    @F.arrow_udf(from_arrow_type(_STEPS_TYPE))
    def plan_repairs(conversations: pa.Array) -> pa.Array:
        candidates = (
            [[EditStep(**step) for step in steps] for steps in passages]
            for passages in conversations.to_pylist()
        )
        return pa.array(
            [audits.plan_repair(passages, costs) for passages in candidates],
            _STEPS_TYPE,
        )

    role_expr = f"decode(initial, 's', {audits.SYSTEM}, 'u', {audits.USER}, 'a', {audits.ASSISTANT}, {audits.OTHER_ROLE})"
    fault_expr = f"CASE WHEN fault IS NULL THEN 0 WHEN fault = 'truncated' THEN {audits.TRUNCATED} ELSE {audits.UNUSABLE} END"
    encoded_df = derive_columns(
        derive_columns(flagged_df, initial="left(role, 1)"),
        code=f"tinyint({role_expr} + {fault_expr})",
    )
    count_exprs = {fault: f"count_if(fault = '{fault}')" for fault in FAULTS}
    codes_expr = "sort_array(collect_list(struct(place, code))).code"
    passages_df = encoded_df.groupBy("passage").agg(
        *named_columns(**count_exprs, codes=codes_expr)
    )
    candidates_df = passages_df.withColumn(
        "options", get_candidate_steps("codes", F.expr("passage.number = 0"))
    )

    sum_exprs = {fault: f"sum({fault})" for fault in FAULTS}
    parts_expr = "sort_array(collect_list(struct(passage, codes, options)))"
    conversations_df = candidates_df.groupBy("passage.conv_id").agg(
        *named_columns(**sum_exprs, parts=parts_expr)
    )
    roles_df = derive_columns(
        conversations_df,
        roles=f"transform(flatten(parts.codes), code -> code % {audits.TRUNCATED})",
    )
    valid_transitions = ", ".join(
        f"array{pair}" for pair in audits.VALID_ROLE_TRANSITIONS
    )
    illegal_expr = f"bigint(size(filter(roles, (role, n) -> n > 0 AND array(roles[n - 1], role) NOT IN ({valid_transitions}))))"
    steps_col = plan_repairs(F.expr("parts.options")).alias("steps")
    return roles_df.select(
        "conv_id",
        *FAULTS,
        *named_columns(illegal=illegal_expr, passages="parts.passage"),
        steps_col,
    )


def _apply_edits(flagged_df: DataFrame, plans_df: DataFrame) -> DataFrame:
    """Join each passage's edits to its turns and apply them, without reshuffling the turns.

    Every edit except a deletion produces one turn. The last turn is always the assistant's, so a turn's position
    determines its role.
    """
    steps_df = plans_df.selectExpr(
        "conv_id", "inline(arrays_zip(passages, steps)) AS (passage, step)"
    )
    turn_count_expr = "length(replace(step.audit, 'D'))"
    passage_edits_df = steps_df.select(
        "passage",
        *named_columns(
            edits="regexp_extract_all(step.audit, 'I*[DKR](?:I+$)?', 0)",
            earlier=f"sum({turn_count_expr}) OVER (PARTITION BY conv_id ORDER BY passage.number) - {turn_count_expr}",
            total=f"sum({turn_count_expr}) OVER (PARTITION BY conv_id)",
        ),
    )
    # Turns flagged as `seen` are always deleted. Referencing the column lets this branch reuse the planning shuffle.
    joined_df = derive_columns(
        flagged_df.join(passage_edits_df, "passage"), text="IF(seen, NULL, text)"
    )
    edited_df = derive_columns(joined_df, edits="replace(edits[place - 1], 'D')").where(
        "edits <> ''"
    )
    first_turn_expr = "earlier + sum(length(edits)) OVER (PARTITION BY passage ORDER BY place) - length(edits)"
    exploded_df = derive_columns(edited_df, first=first_turn_expr).selectExpr(
        "*", "posexplode(split(edits, '')) AS (offset, edit)"
    )
    role_expr = "CASE WHEN edit = 'K' THEN role WHEN (total - first - offset) % 2 = 0 THEN 'user' ELSE 'assistant' END"
    turn_cols = named_columns(
        turn="first + offset", role=role_expr, text="IF(edit = 'I', '', text)"
    )
    return exploded_df.select("passage.conv_id", *turn_cols, "edit")
