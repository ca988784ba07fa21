"""Inspect the first line of each block to find CSV headers and detect records that span block boundaries."""

import csv
import hashlib
from collections import defaultdict
from dataclasses import dataclass
from typing import Literal, NamedTuple, get_args

from fairweather.functions.expressions import named_columns
from fairweather.sources.csv_grammar import CsvGrammar
from fairweather.sources.filesystem import as_reader_path
from fairweather.sources.text_blocks import TextBlocks

LineBreakMode = Literal["never", "checked", "trusted"]
LINE_BREAK_MODES = get_args(LineBreakMode)

# A header with a quote still open after this many lines is treated as truncated.
MAX_HEADER_LINES = 1000

# Blocks of compressed files can decompress to any size.
_COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)


@dataclass(frozen=True)
class CsvReadOptions:
    """The ``read_csv`` options that control how lines are parsed, filtered and validated."""

    sep: str
    keep_empty: bool
    skip: int
    line_breaks: LineBreakMode
    containing: str
    allow_damage: bool

    def __post_init__(self) -> None:
        if self.line_breaks not in LINE_BREAK_MODES:
            raise ValueError(
                f"line_breaks must be one of {', '.join(LINE_BREAK_MODES)}, not {self.line_breaks!r}"
            )


class CsvLayout(NamedTuple):
    """A group of files with the same columns in the same order. ``columns`` indexes into ``SourceMetadata.names``.

    Records start after ``header_lines`` lines. Files without a valid header have no header lines and no columns.
    If ``whole_blocks`` is set, each block fits in memory and starts at a record boundary, so it can be read on its own.
    """

    columns: tuple[int, ...]
    header_lines: int
    whole_blocks: bool
    paths: list[str]
    smallest_file: int
    largest_file: int


class SourceMetadata(NamedTuple):
    """Input metadata, with column ``names`` in first-seen order and a ``version`` that changes when any file does."""

    names: list[str]
    layouts: list[CsvLayout]
    files: list[str]
    longest_header: int
    version: str


def inspect_source(blocks: TextBlocks, read_options: CsvReadOptions) -> SourceMetadata:
    """Parse the headers and group the files by layout.

    Each distinct header is collected once. The per-file metadata collected is little more than Spark's file listing.
    """
    ambiguous_width = (
        f"IF(place > 0, {CsvGrammar(read_options.sep).width_if_in_doubt('text')}, NULL)"
    )
    summary = blocks.summarise_first_lines(
        headers="collect_set(IF(place = 0, struct(xxhash64(text), text), NULL))",
        files="collect_set(IF(place = 0, struct(file, file_bytes, unix_micros(modified), xxhash64(text)), NULL))",
        doubts=f"collect_set(IF({ambiguous_width} IS NULL, NULL, struct(file, {ambiguous_width})))",
    )
    headers = dict(summary["headers"])
    files = sorted(map(tuple, summary["files"]))
    ambiguous_widths_by_file = defaultdict(set)
    for file, width in summary["doubts"]:
        ambiguous_widths_by_file[file].add(width)

    header_hash_by_file = {file: header_hash for file, *_, header_hash in files}
    incomplete_hashes = {
        header_hash
        for header_hash, line in headers.items()
        if not _fields(line, read_options.sep)
    }
    if files_to_scan := [
        file
        for file, header_hash in header_hash_by_file.items()
        if header_hash in incomplete_hashes
    ]:
        for header_hash, text, header_files in _scan_multiline_headers(
            blocks, files_to_scan, read_options
        ):
            headers[header_hash] = text
            header_hash_by_file |= dict.fromkeys(header_files, header_hash)

    # If a valid line were inside a field, the previous block would end in a malformed line and fail the read anyway.
    trust_valid_lines = (
        read_options.line_breaks == "checked" and not read_options.allow_damage
    )
    columns_by_name = {}
    columns_by_header = {}
    file_sizes_by_layout = defaultdict(dict)
    for file, size, *_ in files:
        header_hash = header_hash_by_file[file]
        if header_hash not in columns_by_header:
            names = _parse_column_names(headers[header_hash], read_options, file)
            columns_by_header[header_hash] = tuple(
                columns_by_name.setdefault(name.lower(), (len(columns_by_name), name))[
                    0
                ]
                for name in names
            )
        columns = columns_by_header[header_hash]
        trusted_widths = {len(columns)} if trust_valid_lines else set()
        header_lines = headers[header_hash].count("\n") + 1 if columns else 0
        whole_blocks = (
            header_lines == 1
            and ambiguous_widths_by_file[file] <= trusted_widths
            and not file.endswith(_COMPRESSED_EXTENSIONS)
        )
        file_sizes_by_layout[columns, header_lines, whole_blocks][file] = size

    layouts = []
    for layout_key, file_sizes in file_sizes_by_layout.items():
        paths = (
            blocks.paths
            if len(file_sizes_by_layout) == 1
            else list(map(as_reader_path, file_sizes))
        )
        layouts.append(
            CsvLayout(
                *layout_key, paths, min(file_sizes.values()), max(file_sizes.values())
            )
        )
    return SourceMetadata(
        names=[name for _, name in columns_by_name.values()],
        layouts=layouts or [CsvLayout((), 0, True, blocks.paths, 0, 0)],
        files=[file for file, *_ in files],
        longest_header=max(
            (len(header.encode()) for header in headers.values()), default=0
        ),
        version=hashlib.sha256(repr(files).encode()).hexdigest(),
    )


def _scan_multiline_headers(
    blocks: TextBlocks, files: list[str], read_options: CsvReadOptions
) -> list[tuple[int, str, list[str]]]:
    """Return the hash, text and files of each header that extends past the first line. Only ``files`` are scanned."""
    leading_lines_df = blocks.lines(list(map(as_reader_path, files))).where(
        f"block = 0 AND place < {MAX_HEADER_LINES}"
    )
    text_expr = r"array_join(sort_array(collect_list(struct(place, text))).text, '\n')"
    headers_df = leading_lines_df.groupBy("file").agg(
        *named_columns(
            text=CsvGrammar(read_options.sep).header(
                text_expr, read_options.line_breaks != "never"
            )
        )
    )
    return (
        headers_df.groupBy(*named_columns(header="xxhash64(text)"), "text")
        .agg(*named_columns(files="collect_list(file)"))
        .collect()
    )


def _fields(text: str, sep: str) -> list[str]:
    """Split a record into fields. Return an empty list if it is empty or has invalid quoting."""
    try:
        return next(csv.reader([text.strip("\r\n")], delimiter=sep, strict=True))
    except csv.Error:
        return []


def _parse_column_names(
    header: str, read_options: CsvReadOptions, file: str
) -> list[str]:
    """Parse a header into column names. An invalid header raises, or gives no names if ``allow_damage`` is set."""
    names = [
        name or f"_c{position}"
        for position, name in enumerate(_fields(header, read_options.sep))
    ]
    error = _find_header_error(header, names, read_options)
    if error and not read_options.allow_damage:
        raise ValueError(f"{error} in the header of {file}")
    return [] if error else names


def _find_header_error(
    header: str, names: list[str], read_options: CsvReadOptions
) -> str | None:
    if "\N{REPLACEMENT CHARACTER}" in header:
        return "There are bytes that are no UTF-8"
    if not names and header.strip("\r\n"):
        return "A quote or a carriage return is out of place"
    inner_lines = (line for name in names for line in name.split("\n")[1:-1])
    if read_options.line_breaks == "checked" and any(
        len(_fields(line, read_options.sep)) == len(names) for line in inner_lines
    ):
        return "A quoted name holds lines that are records themselves"
    seen = set()
    for name in names:
        if name.lower() in seen:
            return f"{name} stands twice"
        seen.add(name.lower())
    return None
