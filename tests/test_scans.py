"""Check the physical plan properties that queries need in order to scale."""

import os
import re
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fairweather.plans.climate import heat_waves
from fairweather.plans.daily import tag_daily_weather
from fairweather.plans.delivery import validate_lines, parse_valid_lines
from fairweather.plans.extremes import peaks_over_threshold
from fairweather.plans.places import nearest_centroid_accuracy
from fairweather.plans.series import unpivot_series
from fairweather.plans.tourism import department_weather_tourism
from fairweather.sources.tables import read_table, stream_table
from tests.odd_rows import report
from tests.support import assert_rows_equal, create_df, physical_plan, session_settings
from tests.worked_examples import CENTRES, write_rows


def find_table_scans(plan, table):
    return [
        node
        for node in plan.split("\n\n")
        if re.search(rf"Location: .*{table}\.parquet", node)
    ]


def test_weather_tourism_scans_each_large_table_once_with_pushdown(spark, small_tables):
    plan = physical_plan(department_weather_tourism(spark, small_tables))
    [daily_scan] = find_table_scans(plan, "daily_weather")
    assert (
        "StringContains(station_name,, FR)" in daily_scan
        and "GreaterThanOrEqual(folder_year,2010)" in daily_scan
    )
    [series_scan] = find_table_scans(plan, "series_values")
    assert (
        "m2010_11" in series_scan
        and "m2010_12" not in series_scan
        and "libelle" not in series_scan
    )


def test_heat_waves_scan_prunes_unused_columns(spark, small_tables):
    [scan] = find_table_scans(
        physical_plan(heat_waves(spark, small_tables)), "daily_weather"
    )
    assert (
        "temp_max" in scan
        and "temp_mean" not in scan
        and "GreaterThanOrEqual(obs_date,2010-01-01)" in scan
    )


def test_daily_weather_is_partially_deduplicated_before_single_shuffle(
    spark, small_tables
):
    plan = physical_plan(tag_daily_weather(spark, small_tables))
    assert plan.count("hashpartitioning") == 1
    assert plan.index("row_number(), 1, Partial") < plan.index("hashpartitioning")


def delivered_reports(spark, data_dir):
    return parse_valid_lines(
        validate_lines(read_table(spark, data_dir, "weather_lines"))
    )


@pytest.mark.parametrize(
    "query",
    [tag_daily_weather, delivered_reports, nearest_centroid_accuracy, unpivot_series],
)
def test_codegen_method_size_stays_within_jit_limit(spark, small_tables, query):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = physical_plan(query(spark, small_tables), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) <= 8000


def test_peaks_over_threshold_applies_window_only_to_exceedances(spark):
    max_temps = [1, 9, 8, 2, 7, None, 6, 3, 3]
    rows = [
        ("a", date(2015, 6, day), value, 0, None)
        for day, value in enumerate(max_temps, 1)
    ]
    days = create_df(
        spark,
        "station string, obs_date date, temp_max double, prcp double, mxspd double",
        rows,
    )
    peaks = peaks_over_threshold(days, percent=50)
    assert physical_plan(peaks, "simple").count("Window [") == 1
    assert_rows_equal(
        peaks, [("a", "temp_max", 8, 3.0, peak) for peak in (9.0, 7.0, 6.0)]
    )


@pytest.fixture
def bulky_tables(tmp_path):
    """Write twelve single-report Parquet files, each padded with 9 MiB of random bytes."""
    write_rows(tmp_path / "department_coords.parquet", "department_coords", CENTRES)
    write_rows(tmp_path / "plain", "daily_weather", [report()])
    padded = pq.read_table(tmp_path / "plain").append_column(
        "padding", pa.array([os.urandom(9 << 20)])
    )
    (tmp_path / "daily_weather.parquet").mkdir()
    for file_index in range(12):
        pq.write_table(padded, tmp_path / f"daily_weather.parquet/{file_index}.parquet")
    return str(tmp_path)


@pytest.fixture
def one_core(spark):
    """Return a session that packs input partitions to their maximum size, as Spark does for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


def test_read_table_limits_input_partition_size(one_core, bulky_tables):
    original_conf = one_core.conf.getAll
    reports = read_table(one_core, bulky_tables, "daily_weather")
    rows_per_partition = (
        reports.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert_rows_equal(rows_per_partition.select("count"), [(2,)] * 6)
    assert reports.sparkSession is one_core and one_core.conf.getAll == original_conf
    assert (
        reports.schema
        == one_core.read.parquet(f"{bulky_tables}/daily_weather.parquet").schema
    )


def test_small_partitions_preserve_pushdown_and_partial_deduplication(
    one_core, bulky_tables
):
    days = tag_daily_weather(one_core, bulky_tables)
    assert (
        days._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .inputRDD()
        .getNumPartitions()
        == 6
    )
    plan = physical_plan(days)
    [scan] = find_table_scans(plan, "daily_weather")
    assert "GreaterThanOrEqual(obs_date,2010-01-01)" in scan and "padding" not in scan
    assert plan.index("row_number(), 1, Partial") < plan.index("hashpartitioning")
    assert_rows_equal(days.select("station", "departement"), [("odd", "South")])


def test_stream_table_limits_input_partition_size(one_core, bulky_tables):
    original_conf = one_core.conf.getAll
    stream = stream_table(
        one_core, f"{bulky_tables}/daily_weather.parquet", "daily_weather"
    )
    writer = stream.selectExpr("spark_partition_id() AS task").writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{bulky_tables}/tasks", checkpointLocation=f"{bulky_tables}/checkpoint"
    ).awaitTermination()
    assert_rows_equal(
        one_core.read.parquet(f"{bulky_tables}/tasks")
        .groupBy("task")
        .count()
        .select("count"),
        [(2,)] * 6,
    )
    assert stream.sparkSession is one_core and one_core.conf.getAll == original_conf
