"""Data skew tests on synthetic rows: a hot key must not force a fallback to the session's few shuffle partitions."""

import re
from datetime import datetime, timedelta
from functools import partial
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fairweather.jobs import merges, publish
from fairweather.models import rain
from fairweather.operators.aggregate import aggregate_by_spec
from fairweather.operators.spread import repartition_by_key
from fairweather.plans import daily, daily_sql, hotels, hotels_sql, tourism, tourism_sql
from fairweather.sources.stored_table import StoredTable
from tests.odd_rows import report
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    physical_plan,
    session_settings,
    query_duckdb,
)
from tests.test_large_archives import (
    NUM_PARTITIONS,
    as_large_archive,
    assert_published_from_repartitioned_days,
    is_repartitioned,
)
from tests.worked_examples import NORTH, SOUTH, Example, nights

MONTHS = [f"{year}-{month:02d}" for year in (2015, 2018) for month in range(5, 9)]


@pytest.fixture(scope="module")
def flooded(tmp_path_factory):
    """Write skewed tables where one station-month has most of the reports and one series most of the value rows."""
    regular_reports = [
        report(
            f"s{n}",
            f"{month}-{day}",
            temp_mean=str(40 + n + step**2),
            prcp=str(n % 2),
            slp=str(1020 - n % 2 * 20),
        )
        for n in range(20)
        for step, month in enumerate(MONTHS)
        for day in ("01", "02")
    ]
    hot_key_reports = [
        report(
            "s0",
            f"2015-06-0{1 + n % 3}",
            datetime(2015, 7, 2) + timedelta(minutes=n % 700),
            temp_mean=str(n % 91),
        )
        for n in range(3000)
    ]
    foreign_report = report(
        "s0", "2015-06-03", datetime(2016, 1, 1), station_name="ODD, BE"
    )
    monthly_values = [
        {month: 100 * n + step**3 for step, month in enumerate(MONTHS[n % 3 :])}
        for n in range(60)
    ]
    series = nights(
        *(
            (SOUTH if n % 4 < 3 else NORTH, "Ensemble", values)
            for n, values in enumerate(monthly_values)
        )
    )
    series["series_values"] += [series["series_values"][1]] * 300 + [
        series["series_values"][0] | {"idbank": None}
    ]
    series["series_catalog"] += [
        series["series_catalog"][1],
        series["series_catalog"][0] | {"idbank": None},
    ]
    tables = Example(
        None,
        [],
        daily_weather=[*regular_reports, *hot_key_reports, foreign_report],
        **series,
    )
    data_dir = tables.write(tmp_path_factory.mktemp("flooded"))
    path = f"{data_dir}/department_coords.parquet"
    centroids = pq.read_table(path)
    null_column = pa.nulls(len(centroids), pa.string())
    pq.write_table(
        centroids.append_column("commune", null_column).append_column(
            "remark", null_column
        ),
        path,
    )
    return data_dir


@pytest.mark.parametrize("flooding", ["0", "NULL"])
def test_hot_key_is_preaggregated_and_partition_count_scales_with_source_size(
    spark, flooding
):
    df = spark.range(100_000).selectExpr(
        f"IF(id < 50000, {flooding}, id DIV 2) AS key", "id AS amount"
    )
    sum_by_key = partial(aggregate_by_spec, keys=["key"], spec={"amount": "sum"})
    for size_mib, num_partitions in [(160, 10), (480, 30)]:
        repartitioned = repartition_by_key(df, ["key"], size_mib << 20, sum_by_key)
        row_counts = [
            count
            for _, count in repartitioned.selectExpr("spark_partition_id() AS t")
            .groupBy("t")
            .count()
            .collect()
        ]
        assert (
            len(row_counts) == num_partitions
            and sum(row_counts) == 50_001
            and max(row_counts) < 1.2 * 50_000 / num_partitions
        )
        assert_rows_equal(sum_by_key(repartitioned), sum_by_key(df))


def test_country_monthly_weather_repartitions_skewed_archive(spark, flooded):
    with as_large_archive(spark, flooded):
        monthly_df = daily.country_monthly_weather(spark, flooded)
    assert is_repartitioned(monthly_df)
    assert_matches_sql(monthly_df, flooded, daily_sql.COUNTRY_MONTHS)


def test_rain_model_trains_on_small_partitions_regardless_of_core_count(spark, flooded):
    single_core_session = spark.newSession()
    single_core_session.conf.set("spark.sql.files.minPartitionNum", "1")
    patcher = mock.patch.object(rain, "fit_rain_model", wraps=rain.fit_rain_model)
    with as_large_archive(spark, flooded), mock.patch.object(
        rain, "_FIT_TASK_BYTES", 8 << 10
    ), patcher as fit_spy:
        predictions = rain.rain_day_classifier(single_core_session, flooded)
    training_df = fit_spy.call_args.args[0]
    assert training_df.rdd.getNumPartitions() == NUM_PARTITIONS
    expected_sql = f"SELECT station, obs_date, prcp > 0 FROM ({daily_sql.CLEAN_DAYS}) WHERE year(obs_date) < 2018"
    assert_rows_equal(
        training_df.select("station", "obs_date", "rained"),
        query_duckdb(flooded, expected_sql),
    )
    assert_rows_equal(predictions, rain.rain_day_classifier(spark, flooded))


def get_repartition_keys(df):
    """Return the first key of each shuffle with an explicit partition count, in sorted order."""
    return sorted(
        re.findall(
            r"hashpartitioning\((\w+)#.*REPARTITION_BY_NUM", physical_plan(df, "simple")
        )
    )


def test_original_versus_clean_repartitions_daily_weather_and_series_values(
    spark, flooded
):
    with as_large_archive(spark, flooded):
        comparison = tourism.original_versus_clean(spark, flooded)
    assert get_repartition_keys(comparison) == ["idbank", "idbank", "station"]
    assert_matches_sql(comparison, flooded, tourism_sql.ORIGINAL_VERSUS_CLEAN)


def test_monthly_weather_clean_repartitions_skewed_archive(spark, flooded):
    assert_published_from_repartitioned_days(
        spark, flooded, publish.monthly_weather_clean, daily_sql.CLEAN_MONTHS
    )


def test_daily_weather_publish_and_store_repartition_skewed_archive(
    spark, flooded, tmp_path
):
    with as_large_archive(spark, flooded):
        with mock.patch.object(
            publish, "_publish", wraps=publish._publish
        ) as publish_spy:
            daily_df = publish.daily_weather_clean(spark, flooded)
        with mock.patch.object(
            StoredTable, "replace", autospec=True, side_effect=StoredTable.replace
        ) as replace_spy:
            store = merges.open_daily_store(spark, flooded, str(tmp_path))
    assert sorted(
        is_repartitioned(call.args[0]) for call in publish_spy.call_args_list
    ) == [False, True]
    assert is_repartitioned(replace_spy.call_args.args[1])
    assert_matches_sql(daily_df, flooded, daily_sql.CLEAN_DAYS)
    assert_rows_equal(store.read().drop("outcome"), daily_df.drop("report_id"))


@pytest.mark.parametrize(
    "query, keys, statement",
    [
        (
            tourism.weather_nights_correlation,
            ["idbank", "station"],
            tourism_sql.WEATHER_NIGHTS_CORRELATION,
        ),
        (hotels.department_hotel_nights, ["idbank"], hotels_sql.HOTEL_NIGHTS),
        (hotels.nights_by_indicator, ["idbank"], hotels_sql.NIGHTS_BY_INDICATOR),
    ],
    ids=["correlations", "by_residence", "by_indicator"],
)
def test_hotel_nights_queries_repartition_series_values(
    spark, flooded, query, keys, statement
):
    with as_large_archive(spark, flooded):
        result = query(spark, flooded)
    assert get_repartition_keys(result) == keys
    assert_matches_sql(result, flooded, statement)


def test_catalog_too_large_to_broadcast_is_copartitioned_with_series_values(
    spark, flooded
):
    patcher = mock.patch.object(publish, "replace_years", wraps=publish.replace_years)
    no_broadcast = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with as_large_archive(spark, flooded), no_broadcast, patcher as write_spy:
        published_df = publish.weather_tourism_clean(spark, flooded)
        plan = physical_plan(write_spy.call_args.args[0], "simple")
    value_partitions, catalog_partitions = map(
        int, re.findall(r"hashpartitioning\(idbank#\d+, (\d+)\)", plan)
    )
    assert value_partitions == catalog_partitions > NUM_PARTITIONS
    assert_matches_sql(published_df, flooded, tourism_sql.CLEAN_WEATHER_TOURISM)
