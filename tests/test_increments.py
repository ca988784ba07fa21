"""Tests for the publish, merge and refresh jobs: reruns, failure recovery and quarantined records."""

from dataclasses import replace
from datetime import datetime
from unittest import mock

import pytest

from fairweather import CORRECTED, cli
from fairweather.jobs import files, publish
from fairweather.jobs.merges import DailyWeatherStore, SeriesValueStore
from fairweather.jobs.refresh import MonthlyWeatherStore
from fairweather.plans.climate import find_heat_waves, heat_waves
from fairweather.plans.daily import read_clean_months, assign_day_departments
from fairweather.plans.places import read_departments
from fairweather.plans.places_sql import COMMUNE_POSITIONS
from tests.odd_rows import HEADER, make_weather_line, report, make_revision
from tests.support import (
    assert_rows_equal,
    create_df,
    physical_plan,
    collect_rows,
    query_duckdb,
    stop_before_commit,
    create_source_df,
)
from tests.worked_examples import CENTRES, Example, label, write_rows

CUTOFF = datetime(2019, 1, 1)


def test_rerun_overwrites_only_years_in_range(spark, tmp_path):
    def run(dates, rules):
        data_dir = Example(
            None, [], daily_weather=[report(obs_date=day) for day in dates]
        ).write(tmp_path)
        publish.weather_tourism_clean(spark, data_dir, str(tmp_path), rules)
        return spark.read.parquet(f"{tmp_path}/weather_tourism_clean").select(
            "year", "ref_month"
        )

    assert run(["2017-01-01", "2018-01-01", "2019-01-01"], CORRECTED).count() == 3
    rerun_df = run(["2016-06-01", "2018-02-01"], replace(CORRECTED, first_year=2018))
    assert_rows_equal(rerun_df, [(2017, "2017-01"), (2018, "2018-02")])


def test_hotel_nights_reads_repaired_catalog(spark, tmp_path):
    catalog = [label("1", "01-SOUTH"), label("1"), label(None)]
    publish.series_catalog_repair(
        spark, Example(None, [], series_catalog=catalog).write(tmp_path), str(tmp_path)
    )
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine/series_catalog_repair").count() == 1
    )
    (tmp_path / "values.csv").write_text("idBank;2019-01\n1;5\n")
    january_rules = replace(CORRECTED, first_year=2019, last_month=1)
    paths = (
        f"{tmp_path}/{name}"
        for name in ("series_catalog_repair.csv", "values.csv", "out")
    )
    files.hotel_nights(spark, *paths, january_rules)
    assert_rows_equal(
        spark.read.csv(f"{tmp_path}/out", header=True), [("South", "Ensemble", "5.0")]
    )


def test_analyses_can_read_published_daily_weather(spark, small_tables, tmp_path):
    cli.main(["build", "daily_weather_clean", small_tables, str(tmp_path)])
    reasons = (
        spark.read.parquet(f"{tmp_path}/quarantine/daily_weather_clean")
        .select("reason")
        .distinct()
    )
    assert_rows_equal(reasons, [("no_station",), ("bad_date",), ("date_out_of_range",)])
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        publish.daily_weather_clean(spark, small_tables, str(tmp_path))

    daily_df = spark.read.parquet(f"{tmp_path}/daily_weather_clean")
    actual = collect_rows(
        find_heat_waves(
            assign_day_departments(
                daily_df, read_departments(spark, small_tables, CORRECTED)
            )
        )
    )
    assert actual
    assert_rows_equal(actual, heat_waves(spark, small_tables))


def test_communes_with_invalid_coordinates_are_quarantined_with_raw_text(
    spark, small_tables, tmp_path
):
    publish.convert_commune_coords(spark, small_tables, str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/convert_commune_coords")
    expected = f"""SELECT record_no, dms, status FROM ({COMMUNE_POSITIONS}) JOIN commune_coords USING (record_no)
                   WHERE status <> 'ok'"""
    assert_rows_equal(
        quarantined_df.select("record_no", "dms", "status"),
        query_duckdb(small_tables, expected),
    )


def test_delivery_merge_is_atomic(spark, tmp_path):
    def make_delivery(*texts):
        return create_source_df(
            spark,
            "weather_lines",
            [{"file_path": "2015/a.csv", "line_text": text} for text in texts],
        )

    def read_store():
        return store.read().select("station", "temp_mean", "outcome")

    store = DailyWeatherStore(spark, str(tmp_path))
    store.build(
        create_source_df(
            spark,
            "daily_weather",
            [report("a"), report("b"), report("c", "2011-01-01")],
        )
    )
    valid_lines = [
        make_weather_line("a"),
        make_weather_line("b", temp="1"),
        make_weather_line("b", temp=""),
        make_weather_line("d"),
    ]
    delivery_df = make_delivery(
        HEADER, *valid_lines, make_weather_line("e", "2015-6-1"), "cut"
    )
    with stop_before_commit("days"):
        store.merge(delivery_df)
    assert_rows_equal(read_store(), [(station, 10.0, "kept") for station in "abc"])

    store.merge(delivery_df)
    assert_rows_equal(
        read_store(),
        [
            ("a", 10, "unchanged"),
            ("b", None, "updated"),
            ("c", 10, "kept"),
            ("d", 10, "inserted"),
        ],
    )
    assert_rows_equal(
        store.rejected_lines.read().drop("line_id"),
        [("2015/a.csv", "cut", "wrong_field_count", 2)],
    )
    assert_rows_equal(
        store.invalid_changes.read().select("station", "reason"), [("e", "bad_date")]
    )

    store.merge(make_delivery(HEADER, make_weather_line("c", "2011-01-01")))
    assert_rows_equal(
        read_store(),
        [
            ("a", 10, "kept"),
            ("b", None, "kept"),
            ("c", 10, "unchanged"),
            ("d", 10, "kept"),
        ],
    )


def test_older_revision_does_not_overwrite_or_restore_value(spark, tmp_path):
    store = SeriesValueStore(spark, str(tmp_path))
    store.build(
        create_df(
            spark,
            "idbank string, m2015_06 string",
            [("a", "1"), ("b", "2"), ("c", "3")],
        )
    )
    newer = [
        make_revision("10", CUTOFF, "a"),
        make_revision("(s)", CUTOFF, "b"),
        make_revision("40", CUTOFF, "d", "2021-01"),
    ]
    older = [
        make_revision("99", datetime(2018, 1, 1), idbank) for idbank in ("a", "b", None)
    ]
    for revisions, first_id in ((newer, 1), (older, 4), (newer, 1)):
        store.merge(create_source_df(spark, "series_revisions", revisions, first_id))
        assert_rows_equal(
            store.read(),
            [
                ("a", "2015-06", 10, 1),
                ("c", "2015-06", 3, None),
                ("d", "2021-01", 40, 3),
            ],
        )
    assert_rows_equal(
        store.invalid_revisions.read().select("revision_id", "reason"), [(6, "no_id")]
    )


@pytest.fixture
def archive(tmp_path):
    (tmp_path / "data/daily_weather.parquet").mkdir(parents=True)
    return tmp_path / "data"


@pytest.fixture
def store(spark, tmp_path):
    departments = read_departments(spark, Example(None, []).write(tmp_path), CORRECTED)
    return MonthlyWeatherStore(spark, f"{tmp_path}/store", departments, CUTOFF)


def deliver(archive, file_number, *reports):
    write_rows(
        archive / f"daily_weather.parquet/file {file_number}.parquet",
        "daily_weather",
        reports,
        100 * file_number,
    )


@pytest.mark.parametrize("stopped_at", ["subtotals", "department_months"])
def test_interrupted_refresh_resumes_and_rewrites_only_affected_months(
    archive, store, stopped_at
):
    relocated_report = report("a", "2015-06-01", CUTOFF, latitude="50")
    deliver(
        archive,
        1,
        report("a", "2015-05-01"),
        report("a", "2015-06-01"),
        relocated_report,
    )
    store.build(str(archive))
    initial_rows = collect_rows(store.read())
    unaffected_files = store.months.read(["2015-05"]).inputFiles()
    with stop_before_commit(stopped_at):
        store.refresh(str(archive))
    assert_rows_equal(store.read(), initial_rows)

    deliver(archive, 2, report("b", "2015-07-01", datetime(2019, 2, 1)))
    assert store.refresh(str(archive)) == ["2015-06", "2015-07"]
    assert_rows_equal(
        store.read().select(
            "departement", "ref_month", "days", "prcp", "is_new", "late_days"
        ),
        [
            ("South", "2015-05", 1, 50, False, 0),
            ("North", "2015-06", 1, 50, True, 1),
            ("South", "2015-07", 1, 50, True, 1),
        ],
    )
    assert store.months.read(["2015-05"]).inputFiles() == unaffected_files
    assert store.refresh(str(archive)) == [] and store.months.version == 2


def test_refresh_includes_reports_regardless_of_arrival_order_or_timestamp(
    spark, archive, store
):
    def refresh_and_verify():
        months = store.refresh(str(archive))
        assert_rows_equal(
            store.read().drop("is_new", "late_days"),
            read_clean_months(spark, str(archive)),
        )
        return months

    write_rows(archive / "department_coords.parquet", "department_coords", CENTRES)
    now = datetime(2019, 6, 1)
    current_report = report("a", "2015-01-01", now)
    future_report = report("b", "2015-02-01", datetime(2999, 1, 1))
    deliver(archive, 1, current_report, future_report)
    assert refresh_and_verify() == ["2015-01", "2015-02"]
    deliver(
        archive,
        2,
        report("c", "2015-03-01", now),
        report("d", "2015-04-01", datetime(2015, 5, 1)),
    )
    assert refresh_and_verify() == ["2015-03", "2015-04"]
    deliver(
        archive,
        1,
        current_report,
        future_report,
        report("a", "2015-01-01", now, temp_mean="68"),
    )
    assert refresh_and_verify() == ["2015-01", "2015-02"]


def test_late_reports_are_merged_without_shuffling_stored_readings(spark, store):
    increments = store.increments
    increments.take_in(
        create_source_df(
            spark, "daily_weather", [report(station) for station in "abcd"]
        )
    )
    late_reports = [
        report("a", received_at=CUTOFF, prcp="1"),
        report("b", received_at=datetime(2015, 6, 2), prcp="2"),
        report("c", station_name="ODD, BE"),
        report("e", prcp="3"),
    ]
    plans = []
    original_replace = increments.days.replace
    with mock.patch.object(
        increments.days,
        "replace",
        lambda df, partitions: plans.append(physical_plan(df))
        or original_replace(df, partitions),
    ):
        totals, _ = increments.take_in(
            create_source_df(spark, "daily_weather", late_reports, first_id=10)
        )
    assert [plan.count("hashpartitioning") for plan in plans] == [1]
    assert_rows_equal(
        increments.days.read().select("station", "prcp"),
        list(zip("abcde", [1.0, 50.0, None, 50.0, 3.0])),
    )
    assert_rows_equal(totals.select("days", "prcp"), [(4, 104.0)])


def test_partition_file_count_stays_bounded_after_many_late_batches(spark, store):
    for day in range(1, 7):
        totals, _ = store.increments.take_in(
            create_source_df(
                spark, "daily_weather", [report("a", f"2015-06-0{day}")], day
            )
        )
    assert len(store.increments.days.read().inputFiles()) <= 5
    assert_rows_equal(totals.select("days"), [(6,)])
