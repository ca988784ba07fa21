"""Parse CSV files with headers into records in a single parallel pass, inside the JVM and without data loss.

Spark's built-in reader can either split a file or allow multiline fields, and in multiline mode an unclosed quote
consumes the records after it. It also matches columns across files by position. This module therefore finds record
boundaries itself and passes Spark's parser only the valid records that match the prefilter.

Usually every block of a file starts at a record boundary. Each block is then read as one string and split into
records, including multiline ones, by a single regex, with no shuffle or materialization. Other files are read line by
line: single-line records are parsed and materialized immediately, and the remaining lines are reassembled into
segments and split by the same regex.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation

from fairweather.functions.expressions import literal, named_columns
from fairweather.operators.aggregate import top_per_key
from fairweather.operators.columns import derive_columns, derive_without_inlining
from fairweather.sources.csv_grammar import (
    INVALID_CHAR_MARKER,
    CsvGrammar,
    has_valid_encoding,
    strip_trailing_char,
)
from fairweather.sources.csv_layouts import (
    CsvLayout,
    CsvReadOptions,
    SourceMetadata,
    inspect_source,
)
from fairweather.sources.csv_multiline import gather_passages
from fairweather.sources.scratch import materialize
from fairweather.sources.text_blocks import TextBlocks

_LOCATION_COLUMNS = ["file", "modified", "place"]

# Maximum length of the offending text shown in an error message.
_MAX_ERROR_TEXT_CHARS = 300


class CsvParseResult(NamedTuple):
    """Source metadata, valid records (``file``, ``modified``, ``place`` and cell columns) and malformed lines."""

    source: SourceMetadata
    sound: DataFrame
    damaged: DataFrame


def cell(column: int) -> str:
    """Return the column name used in ``CsvParseResult.sound`` for the given column index."""
    return f"cell_{column}"


def read_records(blocks: TextBlocks, read_options: CsvReadOptions) -> CsvParseResult:
    """Parse the files into valid records and malformed lines.

    If ``allow_damage`` is set, the result is materialized eagerly so that both outputs share one pass.
    """
    source = inspect_source(blocks, read_options)

    # Row numbers are known only within the first block. Allow 4 bytes for a byte order mark and a line ending.
    skip_by_rank = read_options.skip > (
        1 if source.longest_header + 4 <= blocks.block_bytes else 0
    )

    materialized_dfs, pending_dfs = [], []
    for layout in source.layouts:
        reader = _LayoutReader(layout, read_options)
        is_split = layout.largest_file > blocks.block_bytes
        if not layout.whole_blocks or (is_split and skip_by_rank):
            parts = reader.sort_out(_skip_header(blocks, layout), blocks.block_bytes)
            pieces, *parsed_dfs = (
                _skip_first_rows(parts, read_options.skip, skip_by_rank)
                if layout.columns
                else parts
            )
            materialized_dfs += parsed_dfs
        else:
            text_dfs = (
                [blocks.whole_files(layout.paths)]
                if layout.smallest_file <= blocks.block_bytes
                else []
            )
            text_dfs += [blocks.blocks_of_files(layout.paths)] if is_split else []
            [pieces] = _skip_first_rows(
                [reader.cut(_union(text_dfs))], read_options.skip, by_rank=False
            )
        pending_dfs.append(reader.judge(pieces))

    validated_df = (
        materialize(_union(pending_dfs))
        if read_options.allow_damage
        else _union(pending_dfs)
    )
    malformed_df = validated_df.where("reason IS NOT NULL")
    return CsvParseResult(
        source,
        _union([validated_df, *materialized_dfs]).where("parsed"),
        malformed_df.select(
            *named_columns(
                file_path="file",
                file_modified="modified",
                line_text="make_valid_utf8(text)",
            ),
            "reason",
        ),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def _skip_header(blocks: TextBlocks, layout: CsvLayout) -> DataFrame:
    """Return the lines after the header, with ``place`` renumbered as if the header were a single line."""
    position_expr = f"IF(block = 0, place + 1 - {layout.header_lines}, place)"
    return derive_columns(blocks.lines(layout.paths), place=position_expr).where(
        "place > 0"
    )


def _skip_first_rows(
    parts: list[DataFrame], count: int, by_rank: bool
) -> list[DataFrame]:
    """Skip the first ``count`` rows of each file. When ranking, each task shuffles only its own top rows."""
    if not by_rank:
        return [part.where(f"place > {count}") for part in parts]
    positions_df = _union([part.select("file", "place") for part in parts])
    skipped_df = materialize(top_per_key(positions_df, ["file"], "place", count))
    return [part.join(skipped_df, ["file", "place"], "left_anti") for part in parts]


def _materialize_and_count(rows: DataFrame, condition: str) -> tuple[DataFrame, int]:
    observation = Observation()
    return (
        materialize(
            rows.observe(observation, *named_columns(rows=f"count_if({condition})"))
        ),
        observation.get["rows"],
    )


def _raise_error_expr(message_expr: str, hint: str = "") -> str:
    return f"raise_error(concat({message_expr}, ' in ', file, '{hint}: ', left(make_valid_utf8(text), {_MAX_ERROR_TEXT_CHARS})))"


class _LayoutReader:
    """Reader for files that share a layout.

    A *piece* is a candidate record: its ``text`` without the line ending, plus an ``is_record`` flag.
    """

    def __init__(self, layout: CsvLayout, read_options: CsvReadOptions) -> None:
        self.reading = read_options
        self.cells = [cell(column) for column in layout.columns]
        self.grammar = CsvGrammar(read_options.sep, len(self.cells))

    def cut(self, text_df: DataFrame) -> DataFrame:
        """Split each text into pieces, skipping its first line and numbering them from the text's ``place``."""
        pieces_expr = self.grammar.pieces(
            "text", line_breaks=self.reading.line_breaks != "never"
        )
        flagged_df = derive_columns(
            text_df.selectExpr(
                *_LOCATION_COLUMNS, f"posexplode({pieces_expr}) AS (number, text)"
            ),
            place="place + number",
            is_record=r"NOT endswith(text, '\n')",
            text=strip_trailing_char("text", r"\n"),
        )
        pieces = derive_columns(flagged_df, text=strip_trailing_char("text", r"\r"))
        if self.reading.line_breaks != "checked":
            return pieces
        hint = ". Set line_breaks to trusted if this is one record, or to never if its first line was cut short"
        error_expr = _raise_error_expr(
            "'A quoted field holds lines that are records themselves'", hint
        )
        return pieces.where(
            f"IF({self.grammar.swallows_a_record('text')}, {error_expr}, true)"
        )

    def sort_out(self, lines_df: DataFrame, block_bytes: int) -> list[DataFrame]:
        """Return the pieces built from the lines, followed by any single-line records already parsed and materialized."""
        if self.reading.line_breaks == "never" or not self.cells:
            return [self._single_lines(lines_df)]
        materialized_df, pieces, ambiguous_blocks_df = self._settle(
            derive_columns(lines_df, in_doubt="false"), block_bytes
        )
        if ambiguous_blocks_df is not None and not ambiguous_blocks_df.isEmpty():
            flagged_df = lines_df.join(
                derive_columns(ambiguous_blocks_df, in_doubt="true"),
                ["file", "block"],
                "left",
            )
            materialized_df, pieces, _ = self._settle(
                flagged_df.fillna(False, "in_doubt"), block_bytes
            )
        return [pieces, materialized_df.where("text IS NULL").drop("block")]

    def judge(self, pieces: DataFrame) -> DataFrame:
        """Validate and parse the pieces. Malformed ones keep their ``text`` and get a ``reason``, or fail the read."""
        validated_df = derive_without_inlining(
            pieces.where("text <> ''"),
            "reason",
            self.grammar.damage("text", "is_record"),
        )
        on_malformed = (
            "true"
            if self.reading.allow_damage
            else _raise_error_expr("'Damaged line (', reason, ')'")
        )
        parsed_df = self._parse(
            validated_df.where(
                f"IF(reason IS NULL, {self._is_wanted()}, {on_malformed})"
            ),
            "reason IS NULL",
        )
        return parsed_df.select(
            *_LOCATION_COLUMNS,
            *named_columns(text="IF(parsed, NULL, text)"),
            "reason",
            "parsed",
            "cells.*",
        )

    def _settle(
        self, lines_df: DataFrame, block_bytes: int
    ) -> tuple[DataFrame, DataFrame, DataFrame | None]:
        """Materialize all lines, parsing single-line records and reassembling the rest into pieces.

        This assumes that no apparent single-line record is inside a quoted field, which holds if all pieces are valid.
        Otherwise, the blocks where the assumption may not hold are also returned.
        """
        is_complete = f"is_record AND text <> '' AND NOT {self.grammar.can_close('text')} AND {has_valid_encoding('text')}"
        single_lines_df = self._single_lines(derive_columns(lines_df, line="text"))
        classified_df = derive_without_inlining(
            single_lines_df, "settled", f"NOT in_doubt AND {is_complete}"
        )
        parsed_df = self._parse(classified_df, f"settled AND {self._is_wanted()}")
        projected_df = parsed_df.select(
            *_LOCATION_COLUMNS,
            "block",
            *named_columns(text="IF(settled, NULL, line)"),
            "parsed",
            "cells.*",
        )
        materialized_df, fragment_count = _materialize_and_count(
            projected_df, "text IS NOT NULL"
        )
        if not fragment_count:
            return materialized_df, single_lines_df.where("false"), None
        segments = gather_passages(materialized_df, self.grammar, block_bytes)
        split_df = self.cut(
            derive_columns(segments.texts, text=r"concat('\n', text, '\n')")
        )
        pieces, malformed_count = _materialize_and_count(
            split_df, "NOT is_record AND text <> ''"
        )
        return (
            materialized_df,
            pieces,
            materialize(segments.blocks_in_doubt) if malformed_count else None,
        )

    def _single_lines(self, lines_df: DataFrame) -> DataFrame:
        stripped_df = derive_columns(lines_df, text=strip_trailing_char("text", r"\r"))
        return derive_columns(stripped_df, is_record=self.grammar.is_record("text"))

    def _parse(self, pieces: DataFrame, condition: str) -> DataFrame:
        """Parse the pieces matching ``condition`` into a ``cells`` struct, and add a ``parsed`` flag."""
        null_value = INVALID_CHAR_MARKER if self.reading.keep_empty else ""
        options = {
            "sep": self.reading.sep,
            "escape": '"',
            "charToEscapeQuoteEscaping": INVALID_CHAR_MARKER,
            "nullValue": null_value,
        }
        options_sql = ", ".join(
            literal(part) for option in options.items() for part in option
        )
        schema = ", ".join(f"{name} string" for name in self.cells or ["none"])
        cells_expr = (
            f"IF({condition}, from_csv(text, '{schema}', map({options_sql})), NULL)"
        )
        return derive_columns(
            derive_without_inlining(pieces, "cells", cells_expr),
            parsed="cells IS NOT NULL",
        )

    def _is_wanted(self) -> str:
        """Build the ``containing`` prefilter. Quotes may be doubled in raw text, so match only the parts between them."""
        return " AND ".join(
            f"contains(text, {literal(part)})"
            for part in self.reading.containing.split('"')
        )
