"""DuckDB SQL equivalents of the ``quality`` plans."""

from fairweather.plans.daily_sql import CLEAN_DAYS, DEPARTMENT_DAYS, dated_reports_sql
from fairweather.plans.monthly_sql import MISSING_VALUE_MARKERS
from fairweather.plans.places_sql import distance_m_sql, parse_number_sql

MEASURE_COMPLETENESS = " UNION ALL ".join(f"""
    SELECT folder_year, '{name}' AS measure, count(*) - count(field) AS null_fields,
           count(field) - count(x) AS junk_fields, count(x) - count(good) AS marker_fields, count(good) AS good_fields,
           avg(x) AS raw_mean, avg(good) AS good_mean, min(good) AS good_min, max(good) AS good_max
    FROM (SELECT folder_year, {name} AS field, {parse_number_sql(name)} AS x, nullif(x, {marker}::DOUBLE) AS good
          FROM daily_weather)
    GROUP BY folder_year""" for name, marker in MISSING_VALUE_MARKERS.items())

STATION_DELIVERY_AUDIT = f"""
    SELECT station, sum(copies)::BIGINT AS stored_rows, count(*) AS reports, count(DISTINCT obs_date) AS days,
           median(delay)::DOUBLE AS median_lag, max(delay)::INT AS max_lag,
           count(*) FILTER (latest_before > obs_date) AS out_of_order
    FROM (
        SELECT station, obs_date, count(*) AS copies, received_at::DATE - obs_date AS delay,
               max(obs_date) OVER (PARTITION BY station ORDER BY received_at
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS latest_before
        FROM ({dated_reports_sql("FROM daily_weather")})
        GROUP BY station, obs_date, received_at, report_id)
    GROUP BY station"""

STATION_POSITION_HISTORY = f"""
    WITH stays AS (
        SELECT station, row_number() OVER (PARTITION BY station ORDER BY min(obs_date))::INT AS stay_no, lat, lon,
               min(obs_date) AS first_date, max(obs_date) AS last_date, count(*)::INT AS days
        FROM (
            SELECT *, row_number() OVER (PARTITION BY station ORDER BY obs_date)
                      - row_number() OVER (PARTITION BY station, lat, lon ORDER BY obs_date) AS elsewhere_before
            FROM ({CLEAN_DAYS}) WHERE lat IS NOT NULL)
        GROUP BY station, lat, lon, elsewhere_before)
    SELECT s.*, IF(s.stay_no = 1, NULL, {distance_m_sql("p", "s")}) AS moved_m
    FROM stays s LEFT JOIN stays p ON p.station = s.station AND p.stay_no = s.stay_no - 1"""

STATION_LIST_RECONCILE = """
    SELECT *, CASE WHEN listings = 0 THEN 'unlisted' WHEN stored_rows = 0 THEN 'silent'
                   WHEN listed_french <> named_french THEN 'country_conflict' ELSE 'ok' END AS status
    FROM (
        SELECT station, count(*) FILTER (listed) AS listings, count(*) FILTER (NOT listed) AS stored_rows,
               count(*) FILTER (listed AND french) > 0 AS listed_french,
               count(*) FILTER (NOT listed AND french) > 0 AS named_french
        FROM (SELECT station, true AS listed, country = 'FR' AS french FROM weather_stations
              UNION ALL SELECT station, false, contains(station_name, ', FR') FROM daily_weather)
        WHERE station <> ''
        GROUP BY station)"""

SUSPECT_TEMPERATURES = f"""
    SELECT station, obs_date, departement, temp_mean, peers, peer_median,
           coalesce(abs(temp_mean - peer_median) > 8.1, false) AS far_from_peers,
           coalesce(temp_mean > temp_max, false) OR coalesce(temp_mean < temp_min, false) AS outside_extremes
    FROM (
        SELECT *, count(*) OVER same AS peers, IF(peers >= 3, median(temp_mean) OVER same, NULL) AS peer_median
        FROM ({DEPARTMENT_DAYS}) WHERE temp_mean IS NOT NULL
        WINDOW same AS (PARTITION BY departement, obs_date))
    WHERE far_from_peers OR outside_extremes"""

EXACT_NETWORK_SIZE = """
    SELECT folder_year, count(*) AS stored_rows, count(DISTINCT station) AS stations,
           count(DISTINCT (station, obs_date)) AS station_days
    FROM daily_weather
    WHERE station IS NOT NULL AND obs_date IS NOT NULL
    GROUP BY ROLLUP (folder_year)"""
