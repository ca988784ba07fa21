"""DuckDB SQL reference queries for ``climate``."""

from fairweather.plans.daily_sql import CLEAN_DAYS, DEPARTMENT_DAYS, REF_MONTH
from fairweather.plans.places_sql import distance_m_sql, usable_centres_sql

DEPARTMENT_TEMPERATURES = f"""
    WITH measured AS (
        SELECT station, lat, lon, {REF_MONTH}, avg(temp_mean) AS t FROM ({CLEAN_DAYS})
        WHERE french AND lat IS NOT NULL AND temp_mean IS NOT NULL GROUP BY ALL),
    targets AS (SELECT DISTINCT ON (departement) * FROM ({usable_centres_sql("'O', 'W'")}) ORDER BY departement, record_no)
    SELECT departement, ref_month, sum(t / greatest(d, 1000) ** 2) / sum(1 / greatest(d, 1000) ** 2) AS temp_mean,
           count(*)::INT AS sources, min(d) AS nearest_m
    FROM (
        SELECT departement, ref_month, t, {distance_m_sql("c", "s")} AS d FROM targets c, measured s
        QUALIFY row_number() OVER (PARTITION BY departement, ref_month
                                   ORDER BY round(d, 3), station, s.lat, s.lon) <= 5)
    GROUP BY ALL"""

STATION_TEMPERATURE_ANOMALIES = f"""
    SELECT *, (count(*) OVER season)::INT AS years, avg(temp_mean) OVER season AS normal,
           IF(years > 1, temp_mean - normal, NULL) AS anomaly
    FROM (SELECT station, {REF_MONTH}, count(temp_mean)::INT AS days, avg(temp_mean) AS temp_mean
          FROM ({CLEAN_DAYS}) GROUP BY ALL)
    WHERE days >= 10
    WINDOW season AS (PARTITION BY station, ref_month[6:])"""

DEPARTMENT_WARMING_TRENDS = f"""
    SELECT departement, count(DISTINCT station) AS stations, sum(n)::BIGINT AS points,
           10 * sum(xy) / sum(xx) AS degrees_per_decade
    FROM (
        SELECT departement, station, season, count(*) AS n, regr_sxy(y, x) AS xy, regr_sxx(y, x) AS xx
        FROM (SELECT departement, station, month(obs_date) AS season, year(obs_date) AS x, avg(temp_mean) AS y
              FROM ({DEPARTMENT_DAYS}) GROUP BY ALL HAVING count(temp_mean) >= 10)
        GROUP BY ALL HAVING n > 1)
    GROUP BY ALL"""

HEAT_WAVES = f"""
    SELECT departement, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*)::INT AS days,
           max(high) AS peak_high, avg(high) AS mean_high
    FROM (
        SELECT *, count(*) FILTER (begins) OVER (PARTITION BY departement ORDER BY obs_date) AS wave
        FROM (
            SELECT departement, obs_date, avg(temp_max) AS high,
                   lag(obs_date) OVER (PARTITION BY departement ORDER BY obs_date) IS DISTINCT FROM obs_date - 1
                       AS begins
            FROM ({DEPARTMENT_DAYS}) GROUP BY departement, obs_date HAVING round(high, 6) >= 28))
    GROUP BY departement, wave HAVING count(*) >= 3"""

MONTHLY_WEATHER_INDICATORS = f"""
    SELECT departement, ref_month, avg(frost) AS frost_share, avg(hot) AS hot_share, avg(wet) AS wet_share,
           avg(rain) AS rain_mm_per_day
    FROM (
        SELECT departement, station, {REF_MONTH}, avg((temp_min < 0)::INT) AS frost, avg((temp_max >= 30)::INT) AS hot,
               avg((prcp >= 0.04::DOUBLE)::INT) AS wet, avg(prcp) * 25.4 AS rain
        FROM ({DEPARTMENT_DAYS}) GROUP BY ALL)
    GROUP BY ALL"""

FILLED_DAILY_TEMPERATURES = f"""
    WITH known AS (
        SELECT station, obs_date, temp_mean,
               lead(obs_date) OVER w - obs_date AS span, lead(temp_mean) OVER w AS following
        FROM ({CLEAN_DAYS}) WHERE temp_mean IS NOT NULL WINDOW w AS (PARTITION BY station ORDER BY obs_date))
    SELECT station, obs_date, temp_mean, false AS filled FROM known
    UNION ALL
    SELECT station, obs_date + n::INT, (temp_mean * (span - n) + following * n) / span, true
    FROM known, range(1, 8) steps(n) WHERE n < span AND span <= 8"""

ROLLING_STATION_WEATHER = f"""
    SELECT station, obs_date, avg(temp_mean) OVER short AS temp_7d, (count(temp_mean) OVER short)::INT AS temp_days,
           sum(prcp) OVER long AS prcp_30d, (count(prcp) OVER long)::INT AS prcp_days
    FROM ({CLEAN_DAYS})
    WINDOW short AS (PARTITION BY station ORDER BY obs_date RANGE INTERVAL 6 DAYS PRECEDING),
           long AS (PARTITION BY station ORDER BY obs_date RANGE INTERVAL 29 DAYS PRECEDING)"""

DEPARTMENT_WEATHER_RECORDS = f"""
    SELECT departement, measure,
           row_number() OVER (PARTITION BY departement, measure
                              ORDER BY reading * IF(measure = 'temp_min', -1, 1) DESC, obs_date, station
                             )::INT AS record_rank,
           station, obs_date, reading
    FROM ({DEPARTMENT_DAYS}) UNPIVOT (reading FOR measure IN (temp_max, temp_min, prcp, gust))
    QUALIFY record_rank <= 10"""

SORTED_READINGS = f"""
    SELECT departement, month(obs_date) AS calendar_month, measure, list(reading ORDER BY reading) AS readings
    FROM ({DEPARTMENT_DAYS}) UNPIVOT (reading FOR measure IN (temp_max, temp_min, prcp, wdsp))
    GROUP BY ALL"""
