"""Reassemble multiline CSV records in files that are split into blocks.

Most lines are complete records and are not shuffled. The rest are *fragments*. Whether a fragment can continue the
previous line depends on the last open quote, which may be any number of blocks earlier. Each block is therefore
summarised by its last quote and its last definite record start, and a prefix scan over a file's summaries gives each
block's initial state. The fragments from one definite start to the next form a *segment*, usually a single record.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from fairweather.functions.expressions import named_columns
from fairweather.operators.columns import derive_columns
from fairweather.sources.csv_grammar import CsvGrammar

_BLOCK_KEYS = ["file", "block"]
_BLOCK_WINDOW = "OVER (PARTITION BY file, block ORDER BY place)"
_PRECEDING_BLOCKS_WINDOW = "OVER (PARTITION BY file ORDER BY block RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

# Sentinel indexes for the field a line leaves open: no open field, or an open field whose index is unknown.
_NONE, _ANY = -1, -2


class MultilineSegments(NamedTuple):
    """Reassembled segments (``file``, ``modified``, ``place``, ``text``) and ambiguous blocks (``file``, ``block``).

    A block is ambiguous if any of its lines that were treated as complete records may be inside a quoted field.
    """

    texts: DataFrame
    blocks_in_doubt: DataFrame


def gather_passages(
    lines: DataFrame, grammar: CsvGrammar, block_bytes: int
) -> MultilineSegments:
    """Group fragments into segments. ``lines`` comes from ``TextBlocks``, with ``text`` set only for fragments."""
    fragments_df = derive_columns(
        _with_quote_states(lines.where("text IS NOT NULL"), grammar),
        before=f"lag(quote) IGNORE NULLS {_BLOCK_WINDOW}",
        after_gap=f"place > coalesce(lag(place) {_BLOCK_WINDOW} + 1, block * {block_bytes})",
    )
    with_state_df = derive_columns(
        fragments_df.join(
            _compute_block_start_states(
                fragments_df, lines.where("text IS NULL"), grammar
            ),
            _BLOCK_KEYS,
        ),
        before="coalesce(before, quote_so_far)",
    )
    start_expr = f"IF(after_gap OR NOT {_can_continue_record(f'coalesce(before.field, {_NONE})', 'inside', grammar)}, place, NULL)"
    with_start_df = derive_columns(
        with_state_df,
        start=f"coalesce(max({start_expr}) {_BLOCK_WINDOW}, start_so_far)",
    )
    text_expr = r"array_join(sort_array(collect_list(struct(place, text))).text, '\n')"
    segments_df = with_start_df.groupBy("file", "modified", "start").agg(
        *named_columns(place="min(place)", text=text_expr)
    )
    can_continue = _can_continue_record("before.field", "inside", grammar)
    ambiguous_df = with_start_df.where(
        f"quote IS NOT NULL AND start > before.place AND {can_continue}"
    )
    return MultilineSegments(
        segments_df,
        ambiguous_df.selectExpr(
            "file", "explode(sequence(before.block, block)) AS block"
        ).distinct(),
    )


def _with_quote_states(fragments_df: DataFrame, grammar: CsvGrammar) -> DataFrame:
    """Add each line's end state, assuming it starts ``outside`` and ``inside`` quotes.

    ``quote`` is null if the line has no unescaped quotes.
    """
    states_df = derive_columns(
        fragments_df,
        outside=grammar.ending("text"),
        inside=grammar.ending("""concat('"', text)"""),
    )
    open_field = f"CASE WHEN inside.open THEN {_ANY} WHEN outside.open THEN outside.field ELSE {_NONE} END"
    quote_expr = f"IF(inside.open AND inside.field = 0, NULL, struct(place, block, {open_field} AS field))"
    return derive_columns(states_df, quote=quote_expr)


def _compute_block_start_states(
    fragments_df: DataFrame, complete_df: DataFrame, grammar: CsvGrammar
) -> DataFrame:
    """Find the last quote and last record start before each block, using a prefix scan over per-block summaries."""
    is_definite_start = f"after_gap OR NOT {_can_continue_record(f'coalesce(before.field, {_ANY})', 'inside', grammar)}"
    fragment_summary_df = fragments_df.groupBy(*_BLOCK_KEYS).agg(
        *named_columns(
            has_loose="true",
            first="min_by(struct(place, inside), quote.place)",
            last_quote="max(quote)",
            last_start=f"max(place) FILTER (WHERE {is_definite_start})",
        )
    )
    complete_summary_df = complete_df.groupBy(*_BLOCK_KEYS).agg(
        *named_columns(last_start="max(place) + 1")
    )
    combined_df = fragment_summary_df.unionByName(
        complete_summary_df, allowMissingColumns=True
    )
    summaries_df = derive_columns(
        combined_df, quote_so_far=f"max(last_quote) {_PRECEDING_BLOCKS_WINDOW}"
    )
    can_continue = _can_continue_record(
        f"coalesce(quote_so_far.field, {_NONE})", "first.inside", grammar
    )
    start_expr = f"greatest(last_start, IF({can_continue}, NULL, first.place))"
    states_df = derive_columns(
        summaries_df, start_so_far=f"max({start_expr}) {_PRECEDING_BLOCKS_WINDOW}"
    )
    return states_df.where("has_loose").select(
        *_BLOCK_KEYS, "quote_so_far", "start_so_far"
    )


def _can_continue_record(open_field: str, end_state: str, grammar: CsvGrammar) -> str:
    """Check whether a line starting inside ``open_field`` keeps the record's field count consistent with the header."""
    end_field = f"{open_field} + {end_state}.field"
    last_field = grammar.width - 1
    fits_width = f"{open_field} <> {_NONE} AND IF({end_state}.open, {end_field} <= {last_field}, {end_field} = {last_field})"
    return f"({end_state} IS NOT NULL AND ({open_field} = {_ANY} OR {fits_width}))"
