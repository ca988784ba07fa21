"""Tests for CSV source file discovery and per-file header parsing."""

import pytest

from fairweather.functions.text import file_name
from fairweather.jobs.files import write_output
from fairweather.jobs.ingest import read_source_table
from fairweather.jobs.runner import YEAR_FOLDERS, Job, run_jobs
from fairweather.rules import Rules
from fairweather.sources.csv_files import read_csv, read_year_range
from tests.odd_rows import HEADER, make_weather_line
from tests.support import assert_rows_equal, collect_rows, session_settings

SMALL_BLOCKS_CONF = {"spark.sql.files.maxPartitionBytes": "1000"}

# Deliberately malformed headers and the expected error text for each.
BAD_HEADERS = {
    "cut.csv": (b'A,"B', "quote"),
    "latin.csv": ("A,Libellé".encode("latin-1"), "no UTF-8"),
    "twice.csv": (b"A,a", "a stands twice"),
    "greedy.csv": (b'A,"B\n5,6\n7,"', "records themselves"),
}


def write_files(root, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


@pytest.mark.parametrize(
    ("skip", "settings"), [(0, {}), (1, SMALL_BLOCKS_CONF), (3, SMALL_BLOCKS_CONF)]
)
def test_reads_multiline_header_after_blank_lines(spark, tmp_path, skip, settings):
    records = [(str(n), "two\nlines" if n % 50 == 0 else "x") for n in range(400)]
    body = "".join(f'{number},"{text}"\n' for number, text in records).encode()
    files = {"a.csv": b'\n\r\n"N\n","Say ""it"""\r\n' + body, "b.csv": b"\n\n"}
    with session_settings(spark, settings):
        df = read_csv(spark, write_files(tmp_path, files), skip=skip, order="place")
    assert df.columns == ["N\n", 'Say "it"', "place"]
    assert [
        row[:2] for row in sorted(collect_rows(df), key=lambda row: row[2])
    ] == records[skip:]


def test_single_line_mode_requires_single_line_header(spark, tmp_path):
    root = write_files(tmp_path, {"a.csv": b"\n\nB,A\n2,1\n", "b.csv": b"A,B\n3,4\n"})
    assert_rows_equal(
        read_csv(spark, root, line_breaks="never").select("A", "B"),
        [("1", "2"), ("3", "4")],
    )
    with pytest.raises(ValueError, match="quote.*c.csv"):
        read_csv(
            spark,
            write_files(tmp_path, {"c.csv": b'A,"B\n"\n5,6\n'}),
            line_breaks="never",
        )


@pytest.mark.parametrize("name", BAD_HEADERS)
def test_malformed_header_raises_with_reason_and_file_name(spark, tmp_path, name):
    header, reason = BAD_HEADERS[name]
    with pytest.raises(ValueError, match=f"{reason}.*{name}"):
        read_csv(spark, write_files(tmp_path, {name: header + b"\n3,4\n"}))


def test_malformed_header_quarantines_whole_file_without_affecting_others(
    spark, tmp_path
):
    malformed_files = {
        name: header + b"\nsub,header\n3,4" for name, (header, _) in BAD_HEADERS.items()
    }
    root = write_files(
        tmp_path / "in", malformed_files | {"sound.csv": b"A,B\nsub,header\n1,2\n"}
    )
    df = read_csv(spark, root, skip=1, quarantine=f"{tmp_path}/aside")
    assert df.columns == ["A", "B"]
    assert_rows_equal(df, [("1", "2")])
    quarantine_df = spark.read.parquet(f"{tmp_path}/aside").selectExpr(
        file_name("file_path"), "line_text", "reason"
    )
    lines_by_file = {
        name: content.decode(errors="replace").split("\n")
        for name, content in malformed_files.items()
    }
    assert_rows_equal(
        quarantine_df,
        [
            (name, line, "bad_header")
            for name in lines_by_file
            for line in lines_by_file[name]
        ],
    )


def test_nested_files_inherit_year_from_top_level_folder(spark, tmp_path):
    stations = {
        "2010/a.csv": "a",
        "2010/late/2011/b.csv": "b",
        "2011/01/c.csv": "c",
        "2011/_drafts/d.csv": "d",
    }
    files = {
        name: f"{HEADER}\n{make_weather_line(station)}\n".encode()
        for name, station in stations.items()
    }
    root = write_files(tmp_path / "1999", files)
    assert_rows_equal(
        read_year_range(spark, root, [2010]).select("STATION"), [("a",), ("b",)]
    )
    reports_df = read_source_table(spark, root, "daily_weather")
    assert_rows_equal(
        reports_df.select("station", "folder_year"),
        [("a", 2010), ("b", 2010), ("c", 2011)],
    )


def test_resumed_job_reruns_when_nested_file_changes(spark, tmp_path):
    def copy_reports(session, root, target, rules):
        return write_output(read_year_range(session, root, rules.years), {}, target)

    def is_reused(files: dict[str, bytes]) -> bool:
        root = write_files(tmp_path / "in", files)
        rules = Rules(first_year=2010, last_year=2010)
        job = Job("copy", copy_reports, sources=(YEAR_FOLDERS,))
        return run_jobs(spark, root, f"{tmp_path}/out", rules, resume=True, jobs=[job])[
            "copy"
        ].reused

    assert not is_reused({"2010/a.csv": b"A\n1\n", "2010/late/b.csv": b"A\n2\n"})
    assert is_reused({})
    assert not is_reused({"2010/late/b.csv": b"A\n20\n"})


def test_paths_are_not_globbed_and_hidden_file_paths_are_rejected(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "in[1]/a.csv": b"A\nmeant\n",
            "in1/a.csv": b"A\nother\n",
            "_a.csv": b"A\nhidden\n",
        },
    )
    assert_rows_equal(read_csv(spark, f"{tmp_path}/in[1]"), [("meant",)])
    with pytest.raises(ValueError, match="begins with _"):
        read_csv(spark, f"{tmp_path}/_a.csv")
