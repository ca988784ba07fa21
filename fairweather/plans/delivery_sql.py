"""DuckDB SQL reference queries for ``delivery``."""

from fairweather.plans.daily_sql import NUMERIC_FIELDS
from fairweather.plans.monthly_sql import MEASURES

# The required headers in canonical order, mapped to their column names.
_HEADERS = {
    "STATION": "station",
    "DATE": "obs_date",
    "LATITUDE": "latitude",
    "LONGITUDE": "longitude",
    "NAME": "station_name",
    "TEMP": "temp_mean",
    "DEWP": "dewp",
    "SLP": "slp",
    "VISIB": "visib",
    "WDSP": "wdsp",
    "MXSPD": "mxspd",
    "GUST": "gust",
    "MAX": "temp_max",
    "MIN": "temp_min",
    "PRCP": "prcp",
    "SNDP": "sndp",
}
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

_LINES = f"""
    WITH split AS (
        SELECT *, regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') AS well_quoted,
               [IF(f[1] = '"', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)]
                   AS fields
        FROM weather_lines),
    headers AS (
        SELECT file_path, line_id AS header_id, [upper(f) FOR f IN fields] AS names,
               [n FOR n IN names IF list_contains({list(_HEADERS)}, n)] AS required,
               CASE WHEN NOT regexp_matches(file_path, '^201[0-9]/') THEN 'out_of_range'
                    WHEN well_quoted AND list_sort(required) = {sorted(_HEADERS)} THEN 'accepted'
                    ELSE 'bad_header' END AS status
        FROM (SELECT DISTINCT ON (file_path) * FROM split ORDER BY file_path, line_id))
    SELECT *, line_id > header_id AND line_text <> '' AND well_quoted AND len(fields) = len(names) AS good
    FROM split JOIN headers USING (file_path)"""

DELIVERED_REPORTS = f"""
    SELECT line_id, file_path, station, obs_date, latitude, longitude, station_name, {MEASURES}
    FROM (
        SELECT * REPLACE ({NUMERIC_FIELDS})
        FROM (
            SELECT line_id, file_path,
                   {", ".join(f"nullif(fields[list_position(names, '{header}')], '') AS {column}" for header, column in _HEADERS.items())}
            FROM ({_LINES}) WHERE status = 'accepted' AND good))"""

WEATHER_FILE_AUDIT = f"""
    SELECT file_path, status, count(*) - 1 AS data_lines,
           IF(status = 'accepted', count(*) FILTER (good), NULL) AS good_lines,
           IF(status = 'accepted', count(*) FILTER (NOT good) - 1, NULL) AS bad_lines,
           IF(status = 'accepted', any_value(required) <> {list(_HEADERS)}, NULL) AS reordered
    FROM ({_LINES})
    GROUP BY file_path, status"""
