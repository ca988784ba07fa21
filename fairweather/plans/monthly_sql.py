"""DuckDB SQL reference queries for ``monthly``."""

from fairweather.plans.places_sql import (
    parse_number_sql,
    with_department_sql,
    with_filled_department_sql,
)

# Missing-value sentinel for each measure, in output column order.
MISSING_VALUE_MARKERS = {
    "temp_mean": 9999.9,
    "dewp": 9999.9,
    "slp": 9999.9,
    "visib": 999.9,
    "wdsp": 999.9,
    "sndp": 999.9,
    "prcp": 99.99,
    "temp_max": 9999.9,
    "gust": 999.9,
    "mxspd": 999.9,
    "temp_min": 9999.9,
}
MEASURES = ", ".join(MISSING_VALUE_MARKERS)
NUMERIC_CASTS = ", ".join(
    f"{parse_number_sql(name)} AS {name}" for name in MISSING_VALUE_MARKERS
)
MARKERS_TO_NULL = ", ".join(
    f"nullif({name}, {sentinel}::DOUBLE) AS {name}"
    for name, sentinel in MISSING_VALUE_MARKERS.items()
)
CELSIUS_CONVERSIONS = ", ".join(
    f"({name} - 32) * 5 / 9 AS {name}"
    for name in ("temp_mean", "dewp", "temp_max", "temp_min")
)
SUMMARY_AGGREGATES = """
    avg(temp_mean) AS temp_mean, avg(dewp) AS dewp, avg(slp) AS slp, avg(visib) AS visib, avg(wdsp) AS wdsp,
    avg(sndp) AS sndp, sum(prcp) AS prcp,
    max(temp_max) AS temp_max, max(gust) AS gust, max(mxspd) AS mxspd, min(temp_min) AS temp_min"""

_EXTREMES = ("temp_max", "gust", "mxspd", "temp_min")

_REPORTS = """
    SELECT *, string_split(obs_date, '-')[1] AS year, string_split(obs_date, '-')[2] AS mo
    FROM daily_weather
    WHERE folder_year BETWEEN 2010 AND 2019 AND contains(station_name, ', FR')"""

FRENCH_DAILY_REPORTS = f"""
    SELECT * REPLACE ({CELSIUS_CONVERSIONS}) FROM (SELECT report_id, station, year, mo, {NUMERIC_CASTS} FROM ({_REPORTS}))"""


def _station_months_sql(reports_query: str) -> str:
    return f"SELECT station, latitude, longitude, year, mo, {SUMMARY_AGGREGATES} FROM ({reports_query}) GROUP BY ALL"


def _with_coordinates_sql(station_months_query: str) -> str:
    return f"SELECT *, {parse_number_sql('latitude')} AS lat, {parse_number_sql('longitude')} AS lon FROM ({station_months_query})"


def _department_months_sql(tagged_query: str) -> str:
    return f"SELECT departement, depnum, year, mo, {SUMMARY_AGGREGATES} FROM ({tagged_query}) GROUP BY ALL"


STATION_MONTHLY_WEATHER = _station_months_sql(f"""
    SELECT * REPLACE ({", ".join(f"{parse_number_sql(name)} AS {name}" for name in MISSING_VALUE_MARKERS if name not in _EXTREMES)})
    FROM ({_REPORTS})""")

MONTHLY_WEATHER = f"""
    SELECT * REPLACE ({CELSIUS_CONVERSIONS})
    FROM (
        SELECT * REPLACE ({", ".join(f"{parse_number_sql(name)} AS {name}" for name in _EXTREMES)})
        FROM ({_department_months_sql(with_filled_department_sql(_with_coordinates_sql(STATION_MONTHLY_WEATHER)))}))"""

_CORRECTED_STATION_MONTHS = _station_months_sql(
    f"""
    SELECT * REPLACE ({MARKERS_TO_NULL})
    FROM (SELECT * REPLACE ({NUMERIC_CASTS}) FROM ({_REPORTS}) WHERE suffix(station_name, ', FR'))"""
)

CORRECTED_MONTHLY_WEATHER = f"""
    SELECT * REPLACE ({CELSIUS_CONVERSIONS})
    FROM ({_department_months_sql(with_department_sql(_with_coordinates_sql(_CORRECTED_STATION_MONTHS), "'O', 'W'"))})"""

LABELLED_MONTHLY_WEATHER = f"""
    SELECT *, depnum || '-' || departement AS area_label, year || '-' || mo AS ref_month FROM ({MONTHLY_WEATHER})"""
