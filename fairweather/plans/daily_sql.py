"""DuckDB SQL reference queries for ``daily``."""

from fairweather.plans.monthly_sql import (
    NUMERIC_CASTS,
    CELSIUS_CONVERSIONS,
    MEASURES,
    SUMMARY_AGGREGATES,
    MARKERS_TO_NULL,
)
from fairweather.plans.places_sql import parse_number_sql, with_department_sql

REF_MONTH = "strftime(obs_date, '%Y-%m') AS ref_month"
NUMERIC_FIELDS = f"{parse_number_sql('latitude')} AS latitude, {parse_number_sql('longitude')} AS longitude, {NUMERIC_CASTS}"


def dated_reports_sql(reports_query: str) -> str:
    """Build a query for the rows of ``reports_query`` that have a station and a valid date."""
    return f"""
    SELECT * REPLACE (try_cast(obs_date AS DATE) AS obs_date) FROM ({reports_query})
    WHERE station <> '' AND regexp_full_match(obs_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND year(try_cast(obs_date AS DATE)) > 0"""


def clean_reports_sql(numeric_reports_query: str, precedence: str) -> str:
    """Build a query that cleans reports and deduplicates them to one typed row per station and day."""
    return f"""
    SELECT * REPLACE ({CELSIUS_CONVERSIONS}), coalesce(suffix(station_name, ', FR'), false) AS french,
           IF(placed, latitude, NULL) AS lat, IF(placed, longitude, NULL) AS lon
    FROM (
        SELECT * REPLACE ({MARKERS_TO_NULL}), latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AS placed
        FROM ({dated_reports_sql(numeric_reports_query)})
        WHERE year(obs_date) BETWEEN 2010 AND 2019
        QUALIFY row_number() OVER (PARTITION BY station, obs_date ORDER BY {precedence}) = 1)"""


def _area_months_sql(days_query: str, area_columns: str) -> str:
    return f"""
    SELECT {area_columns}, ref_month, count(DISTINCT station) AS stations, sum(days)::BIGINT AS days, {SUMMARY_AGGREGATES}
    FROM (SELECT {area_columns}, station, lat, lon, {REF_MONTH}, count(*) AS days, {SUMMARY_AGGREGATES} FROM ({days_query}) GROUP BY ALL)
    GROUP BY ALL"""


DEDUPLICATED_REPORTS = clean_reports_sql(
    f"SELECT * REPLACE ({NUMERIC_FIELDS}) FROM daily_weather",
    "received_at DESC, report_id DESC",
)

CLEAN_DAYS = f"SELECT station, obs_date, french, lat, lon, {MEASURES}, report_id FROM ({DEDUPLICATED_REPORTS})"

DEPARTMENT_DAYS = f"""
    SELECT station, obs_date, departement, depnum, lat, lon, {MEASURES}
    FROM ({with_department_sql(CLEAN_DAYS, "'O', 'W'")})
    WHERE french AND departement IS NOT NULL"""

CLEAN_MONTHS = _area_months_sql(DEPARTMENT_DAYS, "departement, depnum")

COUNTRY_MONTHS = _area_months_sql(
    f"""SELECT *, IF(right(station_name, 4) SIMILAR TO ', [A-Z][A-Z]', right(station_name, 2), NULL) AS country
        FROM ({DEDUPLICATED_REPORTS})""",
    "country",
)
