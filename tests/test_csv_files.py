"""Tests for the CSV readers and writers, checked against Python's csv module."""

import csv
import gzip
from itertools import product

import pytest

from fairweather.functions.text import file_name
from fairweather.sources import csv_files
from tests.support import (
    assert_rows_equal,
    bytes_read,
    create_df,
    physical_plan,
    collect_rows,
    session_settings,
)

# Synthetic field values covering CSV edge cases.
EDGE_CASE_VALUES = [
    'x "y", z',
    " padded ",
    "007",
    "a;b",
    "a\nb",
    "a\r\nb",
    "back\\",
    '\\"',
    "#é",
    "",
    None,
]

SMALL_BLOCKS_CONF = {"spark.sql.files.maxPartitionBytes": "1000"}


@pytest.fixture
def awkward(spark):
    return create_df(
        spark,
        "place int, `Nº. of it` string, copy string",
        [(-n, t, t) for n, t in enumerate(EDGE_CASE_VALUES)],
    )


def list_part_files(directory):
    return sorted(directory.glob("part-*"))


@pytest.mark.parametrize("sep", [",", ";", "|", "\t"])
def test_round_trip_preserves_strings(spark, tmp_path, awkward, sep):
    text_df = awkward.drop("place")
    path = str(tmp_path / "out")
    csv_files.write_csv(text_df, path, sep)
    assert len(list_part_files(tmp_path / "out")) == 1
    assert_rows_equal(csv_files.read_csv(spark, path, sep, keep_empty=True), text_df)
    assert_rows_equal(
        csv_files.read_csv(spark, path, sep),
        [(value or None,) * 2 for value in EDGE_CASE_VALUES],
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        csv_files.write_csv(text_df, path)


def test_quoted_file_is_ordered_and_minimally_quoted(tmp_path, awkward):
    csv_files.write_quoted_csv(awkward, str(tmp_path / "out"), order="place")
    [file] = list_part_files(tmp_path / "out")
    assert file.read_bytes().endswith(
        b'007,007\r\n padded , padded \r\n"x ""y"", z","x ""y"", z"\r\n'
    )
    with file.open(newline="", encoding="utf-8") as lines:
        assert list(csv.reader(lines)) == [
            ["Nº. of it", "copy"],
            *([value or ""] * 2 for value in reversed(EDGE_CASE_VALUES)),
        ]


@pytest.mark.parametrize("condition", ["true", "false"])
def test_quoted_part_files_have_headers_and_round_trip(
    spark, tmp_path, awkward, condition
):
    df = awkward.where(condition)
    csv_files.write_quoted_csv(df.repartition(3), str(tmp_path / "out"))
    assert all(
        file.read_text("utf-8").startswith("place,Nº. of it,copy\n")
        for file in list_part_files(tmp_path / "out")
    )
    assert_rows_equal(
        csv_files.read_quoted_csv(spark, str(tmp_path / "out"), df.schema), df
    )


def write_files(root, files):
    for name, text in files.items():
        (root / name).parent.mkdir(exist_ok=True)
        (root / name).write_text(text, "utf-8")
    return str(root)


def test_reads_only_requested_years(spark, tmp_path):
    root = write_files(
        tmp_path, {f"{year}/a.csv": f"A,B\n{year},x\n" for year in range(2009, 2014)}
    )
    assert_rows_equal(
        csv_files.read_year_range(spark, root, range(2010, 2012)),
        [("2010", "x"), ("2011", "x")],
    )
    with pytest.raises(FileNotFoundError, match=r"2014, .*2015"):
        csv_files.read_year_range(spark, root, range(2013, 2016))


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    root = write_files(
        tmp_path,
        {"a.csv": "A,B\r\n1,2\r\n\r\n", "b.csv": '"b",a,Text\n4,3,5', "empty.csv": ""},
    )
    df = csv_files.read_csv(spark, root)
    assert df.columns == ["A", "B", "Text"]
    assert_rows_equal(df, [("1", "2", None), ("3", "4", "5")])


def test_duplicate_column_name_in_header_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="a stands twice"):
        csv_files.read_csv(spark, write_files(tmp_path, {"a.csv": "A,a\n1,2\n"}))


@pytest.mark.parametrize("line_breaks", ["never", "checked", "trusted"])
def test_malformed_lines_raise_or_are_quarantined_without_losing_valid_rows(
    spark, tmp_path, line_breaks
):
    # Deliberately malformed lines: unclosed quote, too few fields, too many fields, and text after a closing quote.
    malformed_lines = {1: '1,"cut', 30: "30", 31: "31,x,y", 70: '70,"a"b', 98: '"98'}
    lines = [
        malformed_lines.get(n, f'{n},"x, y"' if n % 2 else f'{n},5" of rain')
        for n in range(100)
    ]
    root = write_files(tmp_path / "in", {"broken.csv": "\n".join(["A,B", *lines])})
    with pytest.raises(Exception, match=r"Damaged line \(\w+\) in .*broken.csv"):
        csv_files.read_csv(spark, root, line_breaks=line_breaks).where(
            "A = '0'"
        ).count()

    df = csv_files.read_csv(
        spark, root, line_breaks=line_breaks, quarantine=f"{tmp_path}/aside"
    )
    assert_rows_equal(
        df,
        [
            (str(n), "x, y" if n % 2 else '5" of rain')
            for n in range(100)
            if n not in malformed_lines
        ],
    )
    expected = [
        (text, "bad_quoting" if '"' in text else "wrong_field_count")
        for text in malformed_lines.values()
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/aside").where(
        "endswith(file_path, 'broken.csv')"
    )
    assert_rows_equal(quarantine_df.select("line_text", "reason"), expected)


def test_large_file_is_parsed_in_parallel_without_shuffle(spark, tmp_path):
    root = write_files(
        tmp_path, {"values.csv": "A;B\n" + "".join(f'{n};"x;y"\n' for n in range(3000))}
    )
    with session_settings(spark, SMALL_BLOCKS_CONF):
        df = csv_files.read_csv(spark, f"{root}/values.csv", ";")
        numbers, partition_ids = zip(
            *collect_rows(df.selectExpr("int(A)", "spark_partition_id()"))
        )
    assert sorted(numbers) == list(range(3000)) and len(set(partition_ids)) > 20
    assert "hashpartitioning" not in physical_plan(df)


def test_multiline_fields_are_preserved_across_splits_and_near_malformed_lines(
    spark, tmp_path
):
    # Synthetic fields whose lines look like complete records or the ends of other records.
    fields = [
        *filter(None, EDGE_CASE_VALUES),
        "a\n1,2,3\nb",
        "\n",
        ',\n\n"",',
        "long\n" * 500,
    ]
    records = [
        [str(n), fields[n % len(fields)], fields[n // len(fields)]]
        for n in range(len(fields) ** 2)
    ]
    with (tmp_path / "a.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([["N", "A", "B"], *records[:90]])
        file.write('0,"cut short\r\n')
        csv.writer(file).writerows(records[90:])
    options = {
        "line_breaks": "trusted",
        "quarantine": f"{tmp_path}/aside",
        "order": "place",
    }
    with session_settings(spark, SMALL_BLOCKS_CONF):
        df = csv_files.read_csv(spark, f"{tmp_path}/a.csv", **options)
    assert collect_rows(df.orderBy("place").drop("place")) == list(map(tuple, records))
    assert spark.read.parquet(f"{tmp_path}/aside").count() == 1


@pytest.mark.parametrize("settings", [{}, SMALL_BLOCKS_CONF])
@pytest.mark.parametrize("filler", ["é", '"é"'])
def test_invalid_utf8_lines_are_quarantined_in_file_with_multiline_record(
    spark, tmp_path, settings, filler
):
    # The last lines are deliberately malformed: they contain Latin-1 bytes or a Unicode noncharacter.
    valid_csv = 'A,B\n1,"x\ny"\n' + f"0,{filler}\n" * 500
    (tmp_path / "a é.csv").write_bytes(
        valid_csv.encode() + b"2,caf\xe9 noir\n2,caf\xe9\r\n" + "3,a\uffffb".encode()
    )
    with session_settings(spark, settings):
        df = csv_files.read_csv(
            spark, f"{tmp_path}/a é.csv", quarantine=f"{tmp_path}/aside"
        )
    assert_rows_equal(df, [("1", "x\ny"), *[("0", "é")] * 500])
    quarantine_df = spark.read.parquet(f"{tmp_path}/aside").selectExpr(
        file_name("file_path"), "reason"
    )
    assert_rows_equal(quarantine_df, [("a é.csv", "bad_encoding")] * 3)


@pytest.mark.parametrize("header", ["A", "A,B"])
def test_all_short_lines_match_python_csv_or_are_quarantined(spark, tmp_path, header):
    def parse_fields(line: str) -> list[str]:
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return []

    lines = [
        "".join(characters)
        for length in range(1, 7)
        for characters in product('", \\\0', repeat=length)
    ]
    root = write_files(tmp_path / "in", {"a.csv": "\n".join([header, *lines])})
    df = csv_files.read_csv(
        spark, root, line_breaks="never", quarantine=f"{tmp_path}/aside", order="line"
    )
    valid_records = {
        line: fields
        for line in lines
        if len(fields := parse_fields(line)) == len(parse_fields(header))
    }
    assert {
        lines[line_number - 1]: [value or "" for value in values]
        for *values, line_number in collect_rows(df)
    } == valid_records
    assert spark.read.parquet(f"{tmp_path}/aside").count() == len(lines) - len(
        valid_records
    )


@pytest.mark.parametrize("skip", [1, 2])
def test_skip_drops_subheader_of_each_file_and_preserves_order(spark, tmp_path, skip):
    files = {
        "1.csv": '\ufeffA;B\n"second\nheader";x\nz;0\nz;1\n',
        "2.csv": "B;A\nshort\n2;y\n3;y\n4;y\n",
    }
    df = csv_files.read_csv(
        spark, write_files(tmp_path, files), ";", skip=skip, order="place"
    )
    assert (
        "".join(row.B for row in df.orderBy("place").collect())
        == ["01234", "134"][skip - 1]
    )


@pytest.mark.parametrize("skip", [1, 3])
@pytest.mark.parametrize("line_breaks", ["checked", "trusted"])
@pytest.mark.parametrize("settings", [{}, SMALL_BLOCKS_CONF])
def test_skip_drops_records_by_position_regardless_of_content(
    spark, tmp_path, settings, line_breaks, skip
):
    # The second record is a repeated header, a data row, multiline, empty, or deliberately malformed.
    second_records = ["A;B", "0;x", '"two\nlines";x', "", 'cut;"short']
    data = [*((str(n), "x") for n in range(400)), ("A", "B")]
    files = {
        f"{n}.csv": "\n".join(["A;B", record, *map(";".join, data)])
        for n, record in enumerate(second_records)
    }
    options = {"skip": skip, "line_breaks": line_breaks, "order": "place"}
    with session_settings(spark, settings):
        df = csv_files.read_csv(spark, write_files(tmp_path, files), ";", **options)
    assert [
        row[:2] for row in sorted(collect_rows(df), key=lambda row: row[2])
    ] == data[skip - 1 :] * len(files)
    assert "hashpartitioning" not in physical_plan(df)


def test_reads_header_longer_than_block(spark, tmp_path):
    root = write_files(tmp_path, {"a.csv": f'A,{"B" * 2500}\n"sub",header\n1,2\n'})
    with session_settings(spark, SMALL_BLOCKS_CONF):
        assert_rows_equal(csv_files.read_csv(spark, root, skip=1), [("1", "2")])


@pytest.mark.parametrize("block_bytes", ["1m", "128m"])
@pytest.mark.parametrize("quarantine", [False, True])
def test_files_are_read_once(spark, tmp_path, block_bytes, quarantine):
    line = f'1,"{"x" * 200}, y"\n'
    files = {
        f"{year}/a.csv": header + line * 15_000
        for year, header in [(2010, "A,B\n"), (2011, "B,A\n")]
    }
    root = write_files(tmp_path, files)
    bytes_before = bytes_read(spark)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        df = csv_files.read_year_range(
            spark, root, [2010, 2011], quarantine=quarantine and f"{tmp_path}/aside"
        )
        assert df.where("A = '1'").count() == 15_000
    assert 1 <= (bytes_read(spark) - bytes_before) / sum(map(len, files.values())) < 1.2


def test_files_with_special_names_or_compression_use_their_own_headers(spark, tmp_path):
    root = write_files(
        tmp_path, {"a [1] {2}*+%41é.csv": "A,B\n1,2\n", "b.csv": "B,A\n4,3\n"}
    )
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b'B,A\n"6\n",5\nB,A\n'))
    assert_rows_equal(
        csv_files.read_csv(spark, root),
        [("1", "2"), ("3", "4"), ("5", "6\n"), ("A", "B")],
    )


def test_read_leaves_session_config_unchanged(spark, tmp_path):
    root = write_files(
        tmp_path, {f"{n}.csv": "A,B\n" + "1,x\n" * 1000 for n in range(2)}
    )
    with session_settings(spark, SMALL_BLOCKS_CONF):
        conf_before = spark.conf.getAll
        dfs = [
            csv_files.read_csv(spark, root, line_breaks=mode)
            for mode in ("never", "checked", "trusted")
        ]
        assert spark.conf.getAll == conf_before
    assert all(df.sparkSession is spark and df.count() == 2000 for df in dfs)


@pytest.mark.parametrize("line_breaks", ["checked", "trusted"])
def test_filtered_out_lines_are_validated_but_not_parsed(spark, tmp_path, line_breaks):
    lines = ["A,B", '1,"5"" in, FR"', '2,"FAR\nAWAY, FR"', *["3,elsewhere"] * 300]
    root = write_files(tmp_path, {"a.csv": "\n".join(lines)})

    def read_filtered(substring: str):
        with session_settings(spark, SMALL_BLOCKS_CONF):
            return csv_files.read_csv(
                spark, root, containing=substring, line_breaks=line_breaks
            )

    assert_rows_equal(read_filtered(", FR").select("A"), [("1",), ("2",)])
    assert_rows_equal(read_filtered('5" in').select("A"), [("1",)])
    if line_breaks == "checked":
        plan = physical_plan(read_filtered(", FR"))
        assert plan.index(", FR") < plan.index("from_csv")
    # Add a deliberately truncated line that does not match the filter.
    write_files(tmp_path, {"a.csv": "\n".join([*lines, '4,"MADRID'])})
    with pytest.raises(Exception, match="Damaged line"):
        read_filtered(", FR").count()


def test_malformed_line_is_quarantined_once_per_source_version(spark, tmp_path):
    def ingest_and_collect_quarantine() -> list[list[str]]:
        assert (
            csv_files.read_csv(
                spark, f"{tmp_path}/a.csv", ";", quarantine=f"{tmp_path}/aside"
            ).count()
            == 1
        )
        versions_df = (
            spark.read.parquet(f"{tmp_path}/aside")
            .groupBy("source_version")
            .agg({"line_text": "collect_list"})
        )
        return sorted(sorted(lines) for _, lines in collect_rows(versions_df))

    # Start with two deliberately malformed lines, then remove one.
    write_files(tmp_path, {"a.csv": 'A;B\n1;x\n2\n3;"cut\n'})
    assert (
        ingest_and_collect_quarantine()
        == ingest_and_collect_quarantine()
        == [["2", '3;"cut']]
    )
    write_files(tmp_path, {"a.csv": "A;B\n1;x\n2\n"})
    assert ingest_and_collect_quarantine() == [["2"], ["2", '3;"cut']]


def test_unchanged_file_is_not_requarantined_when_other_files_are_added_or_modified(
    spark, tmp_path
):
    def ingest_and_collect_quarantine(years: list[int], **options: str) -> list[str]:
        csv_files.read_year_range(
            spark, str(tmp_path), years, quarantine=f"{tmp_path}/aside", **options
        )
        return sorted(
            row.line_text for row in spark.read.parquet(f"{tmp_path}/aside").collect()
        )

    # The single-field lines are deliberately malformed. Identical lines are not deduplicated within or across files.
    write_files(
        tmp_path,
        {"2010/a.csv": "A,B\nshort\n1,x\nshort\n", "2011/a.csv": "A,B\nshort\n"},
    )
    assert ingest_and_collect_quarantine([2010]) == ["short"] * 2
    write_files(tmp_path, {"2010/b.csv": "A,B\nlate\n"})
    assert ingest_and_collect_quarantine([2010]) == ["late", *["short"] * 2]
    assert (
        ingest_and_collect_quarantine([2010, 2011])
        == ingest_and_collect_quarantine([2011], line_breaks="never")
        == ["late", *["short"] * 3]
    )
    write_files(tmp_path, {"2010/b.csv": "A,B\nlate,but mended\n"})
    assert ingest_and_collect_quarantine([2010, 2011]) == ["late", *["short"] * 3]


def test_source_without_records_returns_empty_dataframe(spark, tmp_path):
    assert (
        csv_files.read_csv(spark, write_files(tmp_path, {"a.csv": ""})).collect() == []
    )
    df = csv_files.read_csv(spark, write_files(tmp_path, {"a.csv": "A,B"}), skip=1)
    assert df.columns == ["A", "B"] and df.isEmpty()


def test_spark_job_count_does_not_scale_with_file_count(spark, tmp_path):
    def count_jobs(num_files: int) -> int:
        root = write_files(
            tmp_path / str(num_files),
            {f"{n}.csv": f"A,B\nsub,header\n{n},x\n" for n in range(num_files)},
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", root)
        assert csv_files.read_csv(spark, root, skip=1).count() == num_files
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(root))

    assert count_jobs(100) <= count_jobs(2) + 1


def test_lines_are_numbered_in_order_even_when_files_are_split(spark, tmp_path):
    files = {
        "2010/a +é.csv": ["head", "", "x"],
        "2011/b.csv": [f"line {n}" for n in range(500)],
    }
    root = write_files(
        tmp_path, {name: "\n".join(lines) for name, lines in files.items()}
    )
    with session_settings(spark, SMALL_BLOCKS_CONF):
        numbered_df = csv_files.read_lines(spark, root)
    expected = [(name, line) for name, lines in files.items() for line in lines]
    assert collect_rows(numbered_df.orderBy("line_id").drop("line_id")) == expected
