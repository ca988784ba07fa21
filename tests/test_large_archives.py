"""Test that shuffle partition counts scale with archive size, using a small archive with scaled-down thresholds."""

from contextlib import contextmanager
from unittest import mock

from fairweather.jobs import publish, refresh, refresh_sql
from fairweather.models import rain
from fairweather.operators import spread
from fairweather.operators.spread import repartition_by_key
from fairweather.plans import daily, daily_sql, tourism, tourism_sql
from fairweather.sources.tables import table_bytes
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    physical_plan,
    query_duckdb,
)

NUM_PARTITIONS = 20


@contextmanager
def as_large_archive(spark, tables):
    partition_bytes = table_bytes(spark, tables, "daily_weather") // NUM_PARTITIONS + 1
    with mock.patch.multiple(
        spread, SMALL_SOURCE_BYTES=0, SORT_TASK_BYTES=partition_bytes
    ):
        yield


def test_partition_count_scales_with_source_size(spark):
    df = spark.range(100_000).selectExpr("nullif(id % 5000, 0) AS key", "id")
    partition_counts = [
        repartition_by_key(df, ["key"], size_mib << 20).rdd.getNumPartitions()
        for size_mib in (160, 480)
    ]
    assert partition_counts == [10, 30]
    assert_rows_equal(repartition_by_key(df, ["key"], 160 << 20), df)


def test_repartition_skips_small_empty_and_skewed_sources(spark):
    df = spark.range(100_000).selectExpr("id AS even", "least(id, 50000) AS flooding")
    empty_df = df.where("id < 0")
    assert repartition_by_key(df, ["even"], 1 << 20) is df
    assert repartition_by_key(empty_df, ["even"], 160 << 20) is empty_df
    assert repartition_by_key(df, ["flooding"], 160 << 20) is df


def test_daily_weather_is_sorted_once_with_more_partitions_than_session_default(
    spark, tables
):
    with as_large_archive(spark, tables):
        daily_df = daily.tag_daily_weather(spark, tables)
    plan = physical_plan(daily_df, "simple")
    assert plan.count("hashpartitioning") == plan.count("Sort [") == 1
    assert daily_df.rdd.getNumPartitions() == NUM_PARTITIONS
    assert_matches_sql(daily_df, tables, daily_sql.DEPARTMENT_DAYS)


def test_station_month_is_sorted_and_aggregated_in_one_partition(spark, tables):
    with as_large_archive(spark, tables):
        daily_df = daily.read_clean_days(spark, tables)
        monthly_df = daily.country_monthly_weather(spark, tables)
    partition_ids = daily_df.selectExpr(
        "station", "trunc(obs_date, 'MM') AS month", "spark_partition_id() AS task"
    ).distinct()
    assert_rows_equal(
        partition_ids.groupBy("station", "month").count().selectExpr("max(count)"),
        [(1,)],
    )
    assert_matches_sql(monthly_df, tables, daily_sql.COUNTRY_MONTHS)


def is_repartitioned(df):
    return f", {NUM_PARTITIONS}), REPARTITION_BY_NUM" in physical_plan(df, "simple")


def test_rain_model_scores_expected_days_on_large_archive(spark, tables):
    with as_large_archive(spark, tables), mock.patch.object(
        rain, "materialize", wraps=rain.materialize
    ) as materialize_spy:
        predictions = rain.rain_day_classifier(spark, tables)
    assert is_repartitioned(materialize_spy.call_args.args[0])
    labels_sql = f"SELECT station, obs_date, prcp > 0 FROM ({daily_sql.CLEAN_DAYS})"
    expected = query_duckdb(
        tables, f"{labels_sql} WHERE prcp IS NULL OR year(obs_date) >= 2018"
    )
    assert_rows_equal(
        predictions.where("rain_probability BETWEEN 0 AND 1").drop("rain_probability"),
        expected,
    )


def test_initial_build_and_refresh_both_repartition_reports(spark, tables):
    patcher = mock.patch.object(refresh, "materialized", wraps=refresh.materialized)
    with as_large_archive(spark, tables), patcher as materialize_spy:
        monthly_df = refresh.monthly_weather_refresh(spark, tables)
    assert (
        sum(is_repartitioned(call.args[1]) for call in materialize_spy.call_args_list)
        == 2
    )
    assert_matches_sql(monthly_df, tables, refresh_sql.REFRESHED_MONTHS)


def assert_published_from_repartitioned_days(spark, tables, job, expected_sql):
    patcher = mock.patch.object(publish, "replace_years", wraps=publish.replace_years)
    with as_large_archive(spark, tables), patcher as write_spy:
        published_df = job(spark, tables)
    assert is_repartitioned(write_spy.call_args.args[0])
    assert_matches_sql(published_df, tables, expected_sql)


def test_monthly_weather_clean_repartitions_large_archive(spark, tables):
    assert_published_from_repartitioned_days(
        spark, tables, publish.monthly_weather_clean, daily_sql.CLEAN_MONTHS
    )


def test_original_versus_clean_repartitions_large_archive(spark, tables):
    with as_large_archive(spark, tables):
        comparison = tourism.original_versus_clean(spark, tables)
    assert is_repartitioned(comparison)
    assert_matches_sql(comparison, tables, tourism_sql.ORIGINAL_VERSUS_CLEAN)


def test_weather_nights_correlation_repartitions_large_archive(spark, tables):
    with as_large_archive(spark, tables):
        correlations = tourism.weather_nights_correlation(spark, tables)
    assert is_repartitioned(correlations)
    assert_matches_sql(correlations, tables, tourism_sql.WEATHER_NIGHTS_CORRELATION)


def test_weather_tourism_clean_repartitions_large_archive(spark, tables):
    assert_published_from_repartitioned_days(
        spark, tables, publish.weather_tourism_clean, tourism_sql.CLEAN_WEATHER_TOURISM
    )
