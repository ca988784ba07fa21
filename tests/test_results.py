"""Compare each exact query result with its reference SQL, using the sample tables plus edge-case rows."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from fairweather.jobs import (
    export,
    export_sql,
    merges,
    merges_sql,
    publish,
    refresh,
    refresh_sql,
)
from fairweather.plans import (
    catalog_sql,
    climate,
    climate_sql,
    daily,
    daily_sql,
    delivery,
    delivery_sql,
    extremes,
    extremes_sql,
    hotels,
    hotels_sql,
    monthly,
    monthly_sql,
    places,
    places_sql,
    quality,
    quality_sql,
    series,
    series_sql,
    stations,
    stations_sql,
    tourism,
    tourism_sql,
)
from tests.support import assert_matches_sql, physical_plan, side_by_side

SQL_BY_JOB = {
    places.department_centres: places_sql.DEPARTMENT_CENTRES,
    places.nearest_centroid_accuracy: places_sql.NEAREST_CENTROID_ACCURACY,
    stations.french_stations: stations_sql.FRENCH_STATIONS,
    stations.station_departments: stations_sql.STATION_DEPARTMENTS,
    stations.station_departments_by_commune: stations_sql.STATION_DEPARTMENTS_BY_COMMUNE,
    stations.station_centroid_distances: stations_sql.STATION_CENTROID_DISTANCES,
    stations.commune_nearest_station: stations_sql.COMMUNE_NEAREST_STATION,
    stations.station_neighbours: stations_sql.STATION_NEIGHBOURS,
    stations.colocated_station_groups: stations_sql.COLOCATED_STATION_GROUPS,
    monthly.french_daily_reports: monthly_sql.FRENCH_DAILY_REPORTS,
    monthly.station_monthly_weather: monthly_sql.STATION_MONTHLY_WEATHER,
    monthly.department_monthly_weather: monthly_sql.MONTHLY_WEATHER,
    monthly.label_monthly_weather: monthly_sql.LABELLED_MONTHLY_WEATHER,
    daily.tag_daily_weather: daily_sql.DEPARTMENT_DAYS,
    daily.country_monthly_weather: daily_sql.COUNTRY_MONTHS,
    delivery.weather_file_audit: delivery_sql.WEATHER_FILE_AUDIT,
    quality.measure_completeness: quality_sql.MEASURE_COMPLETENESS,
    quality.station_delivery_audit: quality_sql.STATION_DELIVERY_AUDIT,
    quality.station_position_history: quality_sql.STATION_POSITION_HISTORY,
    quality.station_list_reconcile: quality_sql.STATION_LIST_RECONCILE,
    quality.suspect_temperatures: quality_sql.SUSPECT_TEMPERATURES,
    climate.interpolate_department_temperature: climate_sql.DEPARTMENT_TEMPERATURES,
    climate.station_temperature_anomalies: climate_sql.STATION_TEMPERATURE_ANOMALIES,
    climate.department_warming_trends: climate_sql.DEPARTMENT_WARMING_TRENDS,
    climate.heat_waves: climate_sql.HEAT_WAVES,
    climate.monthly_weather_indicators: climate_sql.MONTHLY_WEATHER_INDICATORS,
    climate.fill_daily_temperature_gaps: climate_sql.FILLED_DAILY_TEMPERATURES,
    climate.rolling_station_weather: climate_sql.ROLLING_STATION_WEATHER,
    climate.department_weather_records: climate_sql.DEPARTMENT_WEATHER_RECORDS,
    series.unpivot_series: series_sql.LONG_FIGURES,
    series.series_seasonal_adjustment: series_sql.SEASONAL_ADJUSTMENT,
    series.series_join_audit: series_sql.SERIES_JOIN_AUDIT,
    hotels.hotel_series_catalog: hotels_sql.HOTEL_SERIES,
    hotels.department_hotel_nights: hotels_sql.HOTEL_NIGHTS,
    hotels.nights_by_indicator: hotels_sql.NIGHTS_BY_INDICATOR,
    hotels.nights_by_residence: hotels_sql.NIGHTS_BY_RESIDENCE,
    hotels.hotel_series_exclusions: hotels_sql.HOTEL_SERIES_EXCLUSIONS,
    hotels.residence_total_check: hotels_sql.RESIDENCE_TOTAL_CHECK,
    hotels.nights_year_over_year: hotels_sql.NIGHTS_YEAR_OVER_YEAR,
    hotels.nights_like_for_like: hotels_sql.NIGHTS_LIKE_FOR_LIKE,
    hotels.nights_yearly_ranking: hotels_sql.NIGHTS_YEARLY_RANKING,
    hotels.hotel_nights_vintages: hotels_sql.NIGHTS_BY_VINTAGE,
    tourism.department_weather_tourism: tourism_sql.WEATHER_TOURISM,
    tourism.corrected_weather_tourism: tourism_sql.CORRECTED_WEATHER_TOURISM,
    tourism.department_name_matches: tourism_sql.DEPARTMENT_NAME_MATCHES,
    tourism.original_versus_clean: tourism_sql.ORIGINAL_VERSUS_CLEAN,
    tourism.weather_tourism_coverage: tourism_sql.WEATHER_TOURISM_COVERAGE,
    tourism.weather_nights_correlation: tourism_sql.WEATHER_NIGHTS_CORRELATION,
    tourism.weather_nights_lag_response: tourism_sql.WEATHER_NIGHTS_LAG_RESPONSE,
    tourism.nights_by_temperature_band: tourism_sql.NIGHTS_BY_TEMPERATURE_BAND,
    publish.weather_tourism: tourism_sql.WEATHER_TOURISM,
    publish.daily_weather_clean: daily_sql.CLEAN_DAYS,
    publish.monthly_weather_clean: daily_sql.CLEAN_MONTHS,
    publish.hotel_nights_clean: hotels_sql.CLEAN_NIGHTS,
    publish.weather_tourism_clean: tourism_sql.CLEAN_WEATHER_TOURISM,
    publish.convert_commune_coords: places_sql.COMMUNE_POSITIONS,
    publish.read_weather_files: delivery_sql.DELIVERED_REPORTS,
    publish.series_revision_history: series_sql.REVISION_HISTORY,
    publish.series_catalog_repair: catalog_sql.REPAIRED_CATALOG,
    merges.daily_weather_upsert: merges_sql.MERGED_DAYS,
    export.daily_weather_export: export_sql.EXPORT_MANIFEST,
    publish.heavy_rain_events: extremes_sql.HEAVY_RAIN_EVENTS,
    extremes.weather_return_levels: extremes_sql.RETURN_LEVELS,
    merges.series_revision_merge: series_sql.REVISED_FIGURES,
    refresh.monthly_weather_refresh: refresh_sql.REFRESHED_MONTHS,
}


def assert_scalable_plan(df):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", physical_plan(df)
    )
    return df


@pytest.fixture(scope="module")
def checks(spark, tables, request):
    """Run the query checks concurrently, also validating the plan of every intermediate write."""

    def check_query(query):
        assert_matches_sql(
            assert_scalable_plan(query(spark, tables)), tables, SQL_BY_JOB[query]
        )

    checked_writer = property(lambda df: DataFrameWriter(assert_scalable_plan(df)))
    with mock.patch.object(type(spark.range(0)), "write", checked_writer):
        with side_by_side(request, "query", check_query) as futures:
            yield futures


@pytest.mark.parametrize("query", SQL_BY_JOB, ids=lambda query: query.__name__)
def test_result_matches_sql_without_cartesian_product(checks, query):
    checks[query].result()
