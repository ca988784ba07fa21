"""Brute-force DuckDB SQL equivalents of the ``stations`` plans."""

from fairweather.plans.places_sql import (
    COMMUNE_POSITIONS,
    distance_m_sql,
    parse_number_sql,
    usable_centres_sql,
    with_department_sql,
    with_filled_department_sql,
)

FRENCH_STATIONS = "SELECT * FROM weather_stations WHERE country = 'FR'"

_POSITIONS = f"SELECT entry_id, station, {parse_number_sql('lat')} AS lat, {parse_number_sql('lon')} AS lon FROM weather_stations"
_LOCATED = f"SELECT * FROM ({_POSITIONS}) WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"

STATION_DEPARTMENTS = f"""
    SELECT s.*, departement, depnum
    FROM ({FRENCH_STATIONS}) s JOIN ({with_filled_department_sql(_POSITIONS)}) USING (entry_id)"""

STATION_DEPARTMENTS_BY_COMMUNE = f"""
    WITH voters AS (
        SELECT entry_id, dep_num, {distance_m_sql("s", "c")} AS d,
               row_number() OVER (PARTITION BY entry_id ORDER BY round(d, 3), record_no) AS place
        FROM ({_LOCATED}) s, ({COMMUNE_POSITIONS}) c
        WHERE status = 'ok' AND dep_num <> '' AND entry_id IN (SELECT entry_id FROM ({FRENCH_STATIONS}))
        QUALIFY place <= 5)
    SELECT DISTINCT ON (entry_id) entry_id, station, dep_num, count(*) AS votes, min(d) AS nearest_m,
           depnum AS centre_num, dep_num IS NOT DISTINCT FROM depnum AS agrees
    FROM voters JOIN ({with_department_sql(_LOCATED, "'O', 'W'")}) USING (entry_id)
    GROUP BY entry_id, station, dep_num, depnum
    ORDER BY entry_id, votes DESC, min(place)"""

STATION_CENTROID_DISTANCES = f"""
    WITH pairs AS (
        SELECT entry_id, departement, record_no, {distance_m_sql("s", "c")} AS d FROM ({_LOCATED}) s, ({usable_centres_sql()}) c),
    nearest AS (SELECT DISTINCT ON (entry_id) * FROM pairs ORDER BY entry_id, d, record_no),
    other AS (
        SELECT DISTINCT ON (entry_id) p.* FROM pairs p ANTI JOIN nearest USING (entry_id, departement)
        ORDER BY entry_id, d, record_no)
    SELECT entry_id, station, n.departement, n.d AS distance_m,
           o.departement AS second_departement, o.d AS second_distance_m
    FROM ({_LOCATED}) LEFT JOIN nearest n USING (entry_id) LEFT JOIN other o USING (entry_id)"""

COMMUNE_NEAREST_STATION = f"""
    SELECT DISTINCT ON (record_no) record_no, commune_code, entry_id, station,
           IF(entry_id IS NULL, NULL, {distance_m_sql("c", "s")}) AS distance_m
    FROM ({COMMUNE_POSITIONS}) c LEFT JOIN ({_LOCATED}) s ON true
    WHERE status = 'ok'
    ORDER BY record_no, round(distance_m, 3), entry_id"""

STATION_NEIGHBOURS = f"""
    WITH listed AS (
        SELECT DISTINCT ON (station) * FROM ({_LOCATED}) WHERE station <> '' ORDER BY station, entry_id DESC)
    SELECT station, row_number() OVER (PARTITION BY station ORDER BY round(d, 3), neighbour)::INT AS neighbour_rank,
           neighbour, d AS distance_m
    FROM (SELECT a.station, b.station AS neighbour, {distance_m_sql("a", "b")} AS d FROM listed a, listed b)
    WHERE station <> neighbour
    QUALIFY neighbour_rank <= 5"""

COLOCATED_STATION_GROUPS = f"""
    WITH RECURSIVE listed AS (SELECT * FROM ({_LOCATED}) WHERE NOT (lat = 0 AND lon = 0)),
    links AS MATERIALIZED (
        SELECT a.entry_id AS near, b.entry_id AS far FROM listed a, listed b
        WHERE b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01 AND {distance_m_sql("a", "b")} <= 150),
    reached(entry_id, other) AS (
        SELECT entry_id, entry_id FROM listed UNION SELECT entry_id, far FROM reached JOIN links ON other = near)
    SELECT entry_id, station, site_id, count(*) OVER site AS site_entries,
           count(DISTINCT station) OVER site AS site_stations
    FROM listed JOIN (SELECT entry_id, min(other) AS site_id FROM reached GROUP BY entry_id) USING (entry_id)
    WINDOW site AS (PARTITION BY site_id)"""
