"""Brute-force DuckDB SQL reference queries for ``extremes``."""

from fairweather.plans.daily_sql import CLEAN_DAYS, DEPARTMENT_DAYS
from fairweather.plans.places_sql import distance_m_sql

HEAVY_RAIN_EVENTS = f"""
    WITH RECURSIVE heavy AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY obs_date, station) AS id FROM ({DEPARTMENT_DAYS}) WHERE prcp >= 0.4),
    links AS MATERIALIZED (
        SELECT a.id AS near, b.id AS far FROM heavy a, heavy b
        WHERE b.obs_date BETWEEN a.obs_date - 1 AND a.obs_date + 1 AND round({distance_m_sql("a", "b")}, 3) <= 100000),
    reached(id, other) AS (SELECT id, id FROM heavy UNION SELECT id, far FROM reached JOIN links ON other = near)
    SELECT min(obs_date) AS first_date, arg_min(station, id) AS first_station, max(obs_date) AS last_date,
           count(*) AS station_days, count(DISTINCT station) AS stations, count(DISTINCT departement) AS departments,
           max(prcp) AS peak_prcp
    FROM heavy JOIN (SELECT id, min(other) AS event FROM reached GROUP BY id) USING (id)
    GROUP BY event"""


def _return_level_sql(years: int) -> str:
    expected_peaks = f"(365.25 * {years} * peaks / days)"
    return f"threshold + scale * IF(abs(shape) < 1e-8, ln({expected_peaks}), ({expected_peaks} ** shape - 1) / shape) AS level_{years}y"


RETURN_LEVELS = f"""
    WITH readings AS MATERIALIZED (
        FROM (SELECT station, obs_date, temp_max, prcp, mxspd FROM ({CLEAN_DAYS}))
        UNPIVOT (value FOR measure IN (temp_max, prcp, mxspd))),
    series AS (
        SELECT station, measure, count(*)::INTEGER AS days,
               list(value ORDER BY value)[(95 * count(*) + 99) // 100] AS threshold
        FROM readings GROUP BY ALL),
    high AS (
        SELECT *, lag(obs_date) OVER (PARTITION BY station, measure ORDER BY obs_date) AS high_before
        FROM readings JOIN series USING (station, measure) WHERE value > threshold),
    runs AS MATERIALIZED (
        SELECT station, measure, run, max(value - threshold) AS excess
        FROM (SELECT *, count_if(high_before IS DISTINCT FROM obs_date - 1)
                        OVER (PARTITION BY station, measure ORDER BY obs_date) AS run FROM high)
        GROUP BY ALL),
    fitted AS (
        SELECT station, measure, count(DISTINCT a.run)::INTEGER AS peaks, avg(a.excess) AS m,
               2 - m / nullif(avg(abs(a.excess - b.excess)) / 2, 0) AS shape, m * (1 - shape) AS scale
        FROM runs a JOIN runs b USING (station, measure) WHERE a.run <> b.run GROUP BY station, measure)
    SELECT station, measure, days, threshold, peaks, shape, scale, {_return_level_sql(10)}, {_return_level_sql(50)}
    FROM fitted JOIN series USING (station, measure) WHERE peaks >= 10"""
