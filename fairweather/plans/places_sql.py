"""Brute-force DuckDB SQL reference queries for ``places``, plus SQL fragments shared with the other queries."""


def parse_number_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *') THEN trim({expr})::DOUBLE END"


def distance_m_sql(a: str, b: str) -> str:
    """Build SQL for the haversine distance in metres between the ``lat`` and ``lon`` of two table aliases."""
    haversine = (
        f"least(1, abs(sin(radians({b}.lat - {a}.lat) / 2) ** 2"
        f" + cos(radians({a}.lat)) * cos(radians({b}.lat)) * sin(radians({b}.lon - {a}.lon) / 2) ** 2))"
    )
    return f"(2 * 6356752 * atan2(sqrt({haversine}), sqrt(1 - {haversine})))"


def _dms_parts_sql(lat_hemisphere_pattern: str, lon_hemisphere_pattern: str) -> str:
    dms_pattern = "([0-9]+[.]?[0-9]*|[.][0-9]+) " * 3
    return (
        "regexp_extract(regexp_replace(dms, '[°′″]', '', 'g'),"
        f" '^{dms_pattern}({lat_hemisphere_pattern})[,;] {dms_pattern}({lon_hemisphere_pattern})$',"
        " ['d1', 'm1', 's1', 'letter1', 'd2', 'm2', 's2', 'letter2'])"
    )


def _degrees_sql(axis: int) -> str:
    return f"(try_cast(p.d{axis} AS DOUBLE) + try_cast(p.m{axis} AS DOUBLE) / 60 + try_cast(p.s{axis} AS DOUBLE) / 3600)"


def with_degrees_sql(query: str, west_letters: str = "'O'") -> str:
    """Wrap ``query`` to replace ``dms`` with ``lat`` and ``lon``. ``west_letters`` mark a negative longitude."""
    return f"""
    SELECT * EXCLUDE (dms, p),
           round({_degrees_sql(1)} * IF(p.letter1 = 'N', 1, -1), 5) AS lat,
           round({_degrees_sql(2)} * IF(p.letter2 IN ({west_letters}), -1, 1), 5) AS lon
    FROM (SELECT *, {_dms_parts_sql("[[:alpha:]]", "[[:alpha:]]")} AS p FROM ({query}))"""


def formatted_centres_sql(west_letters: str = "'O'") -> str:
    return f"""
    SELECT record_no, dep_num, departement, commune, remark, lat, lon
    FROM ({with_degrees_sql("FROM department_coords", west_letters)})
    WHERE record_no > (SELECT min(record_no) FROM department_coords)"""


def usable_centres_sql(west_letters: str = "'O'") -> str:
    """Build a query for centres that have a name and coordinates, using the last code listed for each name."""
    return f"""
    SELECT record_no, departement, lat, lon,
           first_value(dep_num) OVER (PARTITION BY departement ORDER BY record_no DESC) AS depnum
    FROM ({formatted_centres_sql(west_letters)})
    QUALIFY departement <> '' AND lat IS NOT NULL"""


def with_department_sql(query: str, west_letters: str = "'O'") -> str:
    """Wrap ``query`` to add the name and code of the centre nearest its ``lat`` and ``lon``, or nulls if unmatched."""
    return f"""
    WITH places AS MATERIALIZED ({query}),
    nearest AS (
        SELECT p.lat, p.lon, c.departement, c.depnum
        FROM (SELECT DISTINCT lat, lon FROM places) p, ({usable_centres_sql(west_letters)}) c
        QUALIFY row_number() OVER (PARTITION BY p.lat, p.lon ORDER BY {distance_m_sql("p", "c")}, c.record_no) = 1)
    SELECT * FROM places LEFT JOIN nearest USING (lat, lon)"""


def with_filled_department_sql(query: str) -> str:
    """Apply ``with_department_sql`` under the original rules, filling unknown values with ``''``."""
    return f"""
    SELECT * REPLACE (IF(lat + lon IS NULL, NULL, coalesce(departement, '')) AS departement,
                      coalesce(depnum, '') AS depnum)
    FROM ({with_department_sql(query)})"""


DEPARTMENT_CENTRES = formatted_centres_sql()

COMMUNE_POSITIONS = f"""
    SELECT record_no, commune_code, commune, dep_num, remark,
           IF(status = 'ok', round({_degrees_sql(1)} * IF(p.letter1 = 'N', 1, -1), 5), NULL) AS lat,
           IF(status = 'ok', round({_degrees_sql(2)} * IF(p.letter2 = 'E', 1, -1), 5), NULL) AS lon,
           status
    FROM (
        SELECT *, CASE WHEN dms IS NULL OR dms = '' THEN 'missing'
                       WHEN p.d1 = '' THEN 'malformed'
                       WHEN list_max([p.m1, p.s1, p.m2, p.s2]::DOUBLE[]) >= 60 OR {_degrees_sql(1)} > 90 OR {_degrees_sql(2)} > 180
                       THEN 'out_of_range'
                       ELSE 'ok' END AS status
        FROM (SELECT *, {_dms_parts_sql("[NS]", "[EOW]")} AS p FROM commune_coords))"""

_KNOWN_COMMUNES = f"SELECT dep_num, lat, lon FROM ({COMMUNE_POSITIONS}) WHERE status = 'ok' AND dep_num IS NOT NULL"

NEAREST_CENTROID_ACCURACY = f"""
    SELECT dep_num, depnum AS assigned_num, count(*) AS places,
           count(*) / sum(count(*)) OVER (PARTITION BY dep_num) AS share, dep_num = depnum AS correct
    FROM ({with_filled_department_sql(_KNOWN_COMMUNES)})
    GROUP BY dep_num, depnum"""
