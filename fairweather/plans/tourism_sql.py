"""DuckDB SQL equivalents of the ``tourism`` plans."""

from fairweather.plans.daily_sql import CLEAN_MONTHS
from fairweather.plans.hotels_sql import (
    RESIDENCE_AGGREGATES,
    CLEAN_NIGHTS,
    ORIGINAL_NIGHTS,
    COALESCED_NIGHTS,
)
from fairweather.plans.monthly_sql import (
    CORRECTED_MONTHLY_WEATHER,
    MEASURES,
    MONTHLY_WEATHER,
)
from fairweather.plans.places_sql import DEPARTMENT_CENTRES

_NIGHT_COLUMNS = "nights_fr, nights_foreign, nights_all"
_HAS_VARIANCE = "count(x) >= 3 AND max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9"


def _join_nights_sql(weather_sql: str, nights_sql: str, condition: str) -> str:
    return f"SELECT w.*, {RESIDENCE_AGGREGATES} FROM ({weather_sql}) w LEFT JOIN ({nights_sql}) h ON {condition} GROUP BY ALL"


_NAME_JOIN_CONDITION = "contains(h.departement, w.departement)"
_PERIOD_JOIN_CONDITION = "h.ref_month = w.year || '-' || w.mo"

WEATHER_TOURISM = f"""
    SELECT * REPLACE ({COALESCED_NIGHTS})
    FROM ({_join_nights_sql(MONTHLY_WEATHER, ORIGINAL_NIGHTS, f"{_NAME_JOIN_CONDITION} AND {_PERIOD_JOIN_CONDITION}")})"""

CORRECTED_WEATHER_TOURISM = _join_nights_sql(
    CORRECTED_MONTHLY_WEATHER,
    CLEAN_NIGHTS,
    f"h.departement = w.departement AND {_PERIOD_JOIN_CONDITION}",
)

CLEAN_WEATHER_TOURISM = _join_nights_sql(
    CLEAN_MONTHS,
    CLEAN_NIGHTS,
    "h.departement = w.departement AND h.ref_month = w.ref_month",
)

DEPARTMENT_NAME_MATCHES = f"""
    SELECT w.departement AS weather_name, h.departement AS hotel_name,
           coalesce(w.departement = h.departement, false) AS same_name,
           coalesce(sum(nights) FILTER (residence = 'Ensemble'), 0) AS nights_all
    FROM (SELECT DISTINCT departement FROM ({MONTHLY_WEATHER}) WHERE departement IS NOT NULL) w
    LEFT JOIN ({ORIGINAL_NIGHTS}) h ON contains(h.departement, w.departement)
    GROUP BY ALL"""

ORIGINAL_VERSUS_CLEAN = f"""
    SELECT departement, ref_month, IF(a IS NULL, 'clean', IF(b IS NULL, 'original', 'both')) AS found_in,
           a[1] AS temp_original, b[1] AS temp_clean, a[14] AS nights_original, b[14] AS nights_clean,
           IF(a IS NULL OR b IS NULL, NULL,
              len([i FOR i IN range(1, 15)
                   IF (a[i] IS NULL) <> (b[i] IS NULL) OR abs(a[i] - b[i]) > 1e-6 * greatest(1, abs(a[i]), abs(b[i]))])
           )::INT AS changed_values
    FROM (SELECT departement, year || '-' || mo AS ref_month, [{MEASURES}, {_NIGHT_COLUMNS}] AS a FROM ({WEATHER_TOURISM})
          WHERE departement || year || mo IS NOT NULL)
    FULL JOIN (SELECT departement, ref_month, [{MEASURES}, {_NIGHT_COLUMNS}] AS b FROM ({CLEAN_WEATHER_TOURISM}))
    USING (departement, ref_month)"""

WEATHER_TOURISM_COVERAGE = f"""
    WITH nights AS ({CLEAN_NIGHTS}), known AS (SELECT departement FROM ({DEPARTMENT_CENTRES}) WHERE departement <> '')
    SELECT departement, ref_month, departement IN (FROM known) AS known_name, coalesce(w.stations, 0) AS stations,
           n.nights IS NOT NULL AS has_nights,
           CASE WHEN w.stations > 0 AND has_nights THEN 'both' WHEN w.stations > 0 THEN 'weather_only'
                WHEN has_nights THEN 'nights_only' ELSE 'neither' END AS status
    FROM (FROM known UNION SELECT departement FROM nights)
    CROSS JOIN (SELECT printf('%d-%02d', 2010 + i // 12, i % 12 + 1) AS ref_month FROM range(120) months(i))
    LEFT JOIN ({CLEAN_MONTHS}) w USING (departement, ref_month)
    LEFT JOIN (FROM nights WHERE residence = 'Ensemble') n USING (departement, ref_month)"""

WEATHER_NIGHTS_CORRELATION = f"""
    SELECT departement, measure, nights_column, count(x)::INT AS months,
           IF({_HAS_VARIANCE}, corr(y, x), NULL) AS correlation, IF({_HAS_VARIANCE}, regr_slope(y, x), NULL) AS slope
    FROM (
        SELECT *, reading + 0 * nights AS x, nights + 0 * reading AS y
        FROM (FROM ({CLEAN_WEATHER_TOURISM}) UNPIVOT INCLUDE NULLS (reading FOR measure IN ({MEASURES})))
        UNPIVOT INCLUDE NULLS (nights FOR nights_column IN ({_NIGHT_COLUMNS})))
    GROUP BY departement, measure, nights_column"""

WEATHER_NIGHTS_LAG_RESPONSE = f"""
    WITH warmth AS (
        SELECT departement, (ref_month || '-01')::DATE AS cause, temp_mean - avg(temp_mean) OVER season AS x
        FROM ({CLEAN_MONTHS}) WHERE temp_mean IS NOT NULL
        WINDOW season AS (PARTITION BY departement, ref_month[6:]) QUALIFY count(*) OVER season > 1),
    excess AS (
        SELECT departement, (ref_month || '-01')::DATE AS effect, nights / avg(nights) OVER usual - 1 AS y
        FROM ({CLEAN_NIGHTS}) WHERE residence = 'Ensemble'
        WINDOW usual AS (PARTITION BY departement, ref_month[6:])
        QUALIFY count(*) OVER usual > 1 AND avg(nights) OVER usual > 0)
    SELECT departement, date_diff('month', cause, effect)::INT AS lag_months, count(*)::INT AS pairs,
           IF({_HAS_VARIANCE}, corr(y, x), NULL) AS correlation
    FROM warmth JOIN excess USING (departement)
    WHERE lag_months BETWEEN 0 AND 3
    GROUP BY departement, lag_months"""

NIGHTS_BY_TEMPERATURE_BAND = f"""
    SELECT (5 * floor(round(temp_mean, 6) / 5))::INT AS band_from, count(*) AS months,
           count(DISTINCT departement) AS departments,
           sum(nights_fr) AS nights_fr, sum(nights_foreign) AS nights_foreign,
           avg(domestic) AS index_fr, avg(abroad) AS index_foreign
    FROM (
        SELECT *, nights_fr / nullif(avg(nights_fr) OVER (PARTITION BY departement), 0) AS domestic,
               nights_foreign / nullif(avg(nights_foreign) OVER (PARTITION BY departement), 0) AS abroad
        FROM ({CLEAN_WEATHER_TOURISM}) WHERE temp_mean + nights_fr + nights_foreign IS NOT NULL)
    GROUP BY band_from"""
