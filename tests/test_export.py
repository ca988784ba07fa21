"""Tests for the daily table export using non-Spark readers: incremental updates, failure recovery and idempotency."""

from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from fairweather.jobs.export import DailyWeatherExport, daily_weather_export
from fairweather.jobs.merges import DailyWeatherStore
from fairweather.sources.exports import MonthlyExport
from fairweather.sources.filesystem import FileSystem
from tests.odd_rows import HEADER, make_weather_line, report
from tests.support import assert_rows_equal, create_df, physical_plan, create_source_df
from tests.worked_examples import Example

STORED_REPORTS = [
    report("a"),
    report("b"),
    report("a", "2015-07-01"),
    report("a", "2011-01-01"),
]
DELIVERY = [
    {"file_path": "2015/a.csv", "line_text": text}
    for text in (
        HEADER,
        make_weather_line("b", temp="68"),
        make_weather_line("c", temp=""),
        make_weather_line("a", "2015-07-01"),
        make_weather_line("a", "2015-08-01"),
    )
]


def read_with_external_readers(path: Path, *columns: str) -> list[tuple]:
    arrow_rows = list(
        zip(*pq.read_table(path, columns=list(columns)).to_pydict().values())
    )
    with duckdb.connect() as connection:
        assert_rows_equal(
            connection.execute(
                f"SELECT {', '.join(columns)} FROM '{path}/**/*.parquet'"
            ).fetchall(),
            arrow_rows,
        )
    return arrow_rows


def snapshot_file_stats(path: Path, pattern: str = "**/*") -> dict[Path, tuple]:
    return {
        file: (file.stat().st_ino, file.stat().st_mtime_ns)
        for file in path.glob(pattern)
        if file.is_file()
    }


@pytest.fixture
def export(spark, tmp_path):
    store = DailyWeatherStore(spark, f"{tmp_path}/store")
    store.build(create_source_df(spark, "daily_weather", STORED_REPORTS))
    export = DailyWeatherExport(store, f"{tmp_path}/export", rows_per_file=1)
    assert export.update() == ["2011-01", "2015-06", "2015-07"]
    store.merge(create_source_df(spark, "weather_lines", DELIVERY))
    return export


def test_manifest_after_merge_matches_hand_computed_values(spark, tmp_path):
    data_dir = Example(
        None, [], daily_weather=STORED_REPORTS, weather_lines=DELIVERY
    ).write(tmp_path)
    assert_rows_equal(
        daily_weather_export(spark, data_dir),
        [
            ("2011-01", 1, 1, 11, 10.0, 1, False),
            ("2015-06", 3, 3, 32, 15.0, 2, True),
            ("2015-07", 1, 1, 11, 10.0, 1, False),
            ("2015-08", 1, 1, 11, 10.0, 0, True),
        ],
    )


def test_empty_table_has_empty_manifest(spark, tmp_path):
    assert daily_weather_export(spark, Example(None, []).write(tmp_path)).isEmpty()


def test_interrupted_export_resumes_without_rewriting_unchanged_months(
    tmp_path, export
):
    path = tmp_path / "export"
    original_put = FileSystem.put

    def fail_on_second_file(fs: FileSystem, source: str, target: str) -> None:
        if target.endswith("part-00001.parquet"):
            raise OSError("made-up loss of the application")
        original_put(fs, source, target)

    unchanged_stats = snapshot_file_stats(path, "*-0[17]/*")
    with mock.patch.object(FileSystem, "put", fail_on_second_file), pytest.raises(
        OSError, match="made-up loss"
    ):
        export.update()
    assert export.files.stale_years(export.store.days.slice_versions) == ["2015"]
    assert export.update() == ["2015-06", "2015-08"]
    current_df = export.store.read().drop("outcome")
    assert_rows_equal(read_with_external_readers(path, *current_df.columns), current_df)
    assert (
        snapshot_file_stats(path, "*-0[17]/*") == unchanged_stats
        and len(snapshot_file_stats(path, "*2015-06/*.parquet")) == 3
    )
    assert export.files.manifest["months"]["2015-06"]["days"] == 3

    final_stats = snapshot_file_stats(path)
    assert export.update() == [] and snapshot_file_stats(path) == final_stats


def test_update_detects_deleted_rows_deleted_months_and_swapped_nulls(spark, tmp_path):
    export = MonthlyExport(spark, f"{tmp_path}/export", rows_per_file=1)

    def update_and_verify(versions: dict[str, str], *rows: tuple) -> list[str]:
        changed_months = export.update(
            create_df(spark, "a int, b int, ref_month string", rows), versions
        )
        assert_rows_equal(
            read_with_external_readers(tmp_path / "export", "a", "b", "ref_month"), rows
        )
        return changed_months

    january_rows = [(n, n, "2015-01") for n in range(3)]
    february_row = (None, 1, "2015-02")
    update_and_verify(
        {"2015": "first", "2016": "first"},
        *january_rows,
        (1, None, "2015-02"),
        (1, 1, "2016-01"),
    )
    assert update_and_verify({"2015": "second"}, january_rows[2], february_row) == [
        "2015-01",
        "2015-02",
        "2016-01",
    ]
    assert update_and_verify({"2015": "third"}, january_rows[2], february_row) == []


def test_output_directory_with_unrelated_files_is_rejected(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not an export")
    with pytest.raises(FileExistsError, match="notes.txt"):
        MonthlyExport(spark, str(tmp_path)).update(
            create_df(spark, "a int, ref_month string", []), {}
        )


def test_daily_table_is_exported_without_shuffle(spark, export):
    plans = []
    write_spy = property(
        lambda df: plans.append(physical_plan(df)) or DataFrameWriter(df)
    )
    with mock.patch.object(type(spark.range(0)), "write", write_spy):
        assert export.update() == ["2015-06", "2015-08"]
    assert plans and not any("Exchange" in plan for plan in plans)


def test_checksum_is_exact_sum_of_row_hashes(spark, tmp_path):
    df = create_df(
        spark, "a int, ref_month string", [(n, "2015-01") for n in range(100)]
    )
    export = MonthlyExport(spark, f"{tmp_path}/export")
    export.update(df, {"2015": "first"})
    checksum = sum(row[0] for row in df.selectExpr("xxhash64(a, isnull(a))").collect())
    assert (
        export.manifest["months"]["2015-01"]["content"]
        == f"100 rows, checksum {checksum}"
    )
