"""Tests that multiline CSV parsing matches a sequential read of each file, regardless of block boundaries."""

import csv
import io
import random
from contextlib import contextmanager
from unittest import mock

import pytest

from fairweather.functions.text import file_name
from fairweather.sources import csv_records, text_blocks
from fairweather.sources.csv_files import read_csv
from tests.support import physical_plan, collect_rows

# Synthetic lines: record starts, record ends, lines that could be either, complete records and malformed lines.
LINES = [
    '1,"a',
    'b"',
    '"',
    '1,"',
    '",2',
    '"a',
    'b",2',
    '","',
    "1,2",
    "1,2,3",
    "x",
    "",
    'x""y',
    '1,5" of rain',
    '"a"b"',
]

WHOLE_FILE_BLOCK_BYTES = 1 << 27


def patch_block_size(size: int):
    return mock.patch.object(text_blocks, "MAX_BLOCK_BYTES", size)


@contextmanager
def passages_gathered():
    """Capture the text segments returned by each `gather_passages` call, which are the only data shuffled."""
    original_gather = csv_records.gather_passages
    captured = []

    def gather_spy(*args):
        segments = original_gather(*args)
        captured.append(
            [text for [text] in collect_rows(segments.texts.select("text"))]
        )
        return segments

    with mock.patch.object(csv_records, "gather_passages", gather_spy):
        yield captured


def parse_sequentially(
    lines: list[str], num_fields: int
) -> tuple[list[tuple], list[str]]:
    """Return records and malformed lines, taking at each line the shortest span `csv.reader` parses as one record."""

    def parse_record(text: str) -> list[str] | None:
        try:
            records = list(
                csv.reader(io.StringIO(text + "\n", newline="\n"), strict=True)
            )
        except csv.Error:
            return None
        return records[0] if list(map(len, records)) == [num_fields] else None

    records, malformed_lines, start = [], [], 0
    while start < len(lines):
        candidates = (
            (stop, parse_record("\n".join(lines[start:stop])))
            for stop in range(start + 1, len(lines) + 1)
        )
        stop, record = next(
            ((stop, record) for stop, record in candidates if record), (start + 1, None)
        )
        if record:
            records.append(tuple(field or None for field in record))
        elif line := lines[start].removesuffix("\r"):
            malformed_lines.append(line)
        start = stop
    return records, malformed_lines


@pytest.mark.parametrize("block_bytes", [23, 64, WHOLE_FILE_BLOCK_BYTES])
@pytest.mark.parametrize("width", [1, 2, 3])
def test_results_are_independent_of_block_boundaries(
    spark, tmp_path, width, block_bytes
):
    rng = random.Random(width * block_bytes)
    records = []
    malformed_lines = []
    (tmp_path / "in").mkdir()
    for name in map("{:02d}".format, range(12)):
        line_suffix = rng.choice(["", "\r"])
        lines = [
            line + line_suffix
            for line in rng.choices(rng.sample(LINES, rng.randint(3, 8)), k=30)
        ]
        (tmp_path / "in" / name).write_bytes(
            "\n".join([",".join("ABC"[:width]) + line_suffix, *lines]).encode()
        )
        for expected, parsed in zip(
            (records, malformed_lines), parse_sequentially(lines, width)
        ):
            expected += [(row, name) for row in parsed]

    options = {
        "quarantine": f"{tmp_path}/aside",
        "extra": {"name": file_name("file")},
        "order": "place",
    }
    with patch_block_size(block_bytes):
        df = read_csv(spark, f"{tmp_path}/in", line_breaks="trusted", **options)
    assert [
        (row[:-2], row[-2]) for row in sorted(collect_rows(df), key=lambda row: row[-1])
    ] == records
    quarantine_df = spark.read.parquet(f"{tmp_path}/aside").selectExpr(
        "line_text", file_name("file_path")
    )
    assert sorted(collect_rows(quarantine_df)) == sorted(malformed_lines)


def test_multiline_record_within_block_avoids_shuffle_materialization_and_python_udfs(
    spark, tmp_path
):
    lines = ['1,"two\nlines"', *(f"{n},x" for n in range(2, 3000))]
    (tmp_path / "a.csv").write_text("\n".join(["A,B", *lines]))
    with patch_block_size(1000), mock.patch.object(
        csv_records, "materialize"
    ) as mock_materialize:
        df = read_csv(spark, f"{tmp_path}/a.csv")
    assert collect_rows(df.where("B <> 'x'")) == [
        ("1", "two\nlines")
    ] and df.count() == len(lines)
    assert not mock_materialize.called and not any(
        node in physical_plan(df) for node in ("Exchange", "Python", "Arrow")
    )


def test_only_records_spanning_blocks_are_shuffled(spark, tmp_path):
    record = '0,"' + "a long remark\n" * 200 + '"'
    lines = [f"{n},x" for n in range(1, 2000)]
    (tmp_path / "a.csv").write_text(
        "\n".join(["A,B", *lines[:500], record, *lines[500:]])
    )
    with patch_block_size(1000), passages_gathered() as shuffled_segments:
        assert read_csv(spark, f"{tmp_path}/a.csv").count() == 2000
    assert shuffled_segments == [[record]]


@pytest.mark.parametrize(
    "record", ['1,"a\nb\nc"', '1,"\nb\n"', '"\na\n","\nb\n"', "1;2;3"]
)
def test_file_without_single_line_records_is_not_collected_into_one_task(
    spark, tmp_path, record
):
    (tmp_path / "a.csv").write_text("\n".join(["A,B", *[record] * 1000]))
    with patch_block_size(1000), passages_gathered() as shuffled_segments:
        read_csv(spark, f"{tmp_path}/a.csv", quarantine=f"{tmp_path}/aside")
    assert shuffled_segments == [[record] * 1000]


@pytest.mark.parametrize("block_bytes", [1 << 18, WHOLE_FILE_BLOCK_BYTES])
def test_records_have_no_line_or_byte_limit(spark, tmp_path, block_bytes):
    long_field = "".join(f'line {n} says "{"x" * 300}"\n' for n in range(10_001))
    with (tmp_path / "a.csv").open("w", newline="") as file:
        csv.writer(file).writerows([["A", "B"], [1, long_field], [2, "short"]])
    with patch_block_size(block_bytes):
        df = read_csv(spark, f"{tmp_path}/a.csv", quarantine=f"{tmp_path}/aside")
    assert sorted(collect_rows(df)) == [("1", long_field), ("2", "short")]
    assert spark.read.parquet(f"{tmp_path}/aside").isEmpty()


@pytest.mark.parametrize("block_bytes", [10_000, WHOLE_FILE_BLOCK_BYTES])
def test_ambiguous_multiline_field_requires_explicit_line_breaks_mode(
    spark, tmp_path, block_bytes
):
    # The input is either one record of 10,002 lines, or 10,000 records between two deliberately truncated lines.
    inner_lines = [f"{n},x" for n in range(10_000)]
    (tmp_path / "a.csv").write_text(
        "\n".join(["A,B", 'first,"cut', *inner_lines, '"', "last,y"])
    )

    def read_rows(**options) -> list[tuple]:
        with patch_block_size(block_bytes):
            return sorted(collect_rows(read_csv(spark, f"{tmp_path}/a.csv", **options)))

    with pytest.raises(
        Exception, match="holds lines that are records themselves|Damaged line"
    ):
        read_rows()
    with pytest.raises(
        Exception, match="holds lines that are records themselves in .*a.csv"
    ):
        read_rows(quarantine=f"{tmp_path}/aside")
    assert read_rows(line_breaks="trusted") == [
        ("first", "\n".join(["cut", *inner_lines, ""])),
        ("last", "y"),
    ]
    assert len(read_rows(line_breaks="never", quarantine=f"{tmp_path}/aside")) == 10_001
    assert sorted(
        collect_rows(spark.read.parquet(f"{tmp_path}/aside").select("line_text"))
    ) == [('"',), ('first,"cut',)]
