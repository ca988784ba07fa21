"""DuckDB SQL reference queries for ``hotels``."""

from fairweather.plans.series_sql import CELLS, LONG_FIGURES, VALID_REVISIONS

_ORIGINAL_MONTHS = [
    (year, month) for year in range(2010, 2020) for month in range(1, 12)
]
_CORSICA_PREDICATE = "parts[1] IN ('2A', '2B')"

RESIDENCE_AGGREGATES = """
    sum(nights) FILTER (residence = 'France') AS nights_fr,
    sum(nights) FILTER (residence = 'Étranger') AS nights_foreign,
    sum(nights) FILTER (residence = 'Ensemble') AS nights_all"""
COALESCED_NIGHTS = ", ".join(
    f"coalesce({name}, 0) AS {name}"
    for name in ("nights_fr", "nights_foreign", "nights_all")
)


def _series_sql(
    extra_code_predicate: str, columns: str = "residence, indicateur"
) -> str:
    return f"""
    SELECT idbank, array_to_string(parts[2:last_filled], ' - ') AS departement, {columns}
    FROM (
        SELECT *, list_max([i FOR i IN generate_series(1, len(parts)) IF parts[i] <> '']) AS last_filled
        FROM (SELECT *, string_split(zone_geo, ' - ') AS parts FROM series_catalog))
    WHERE periodicite = 'Mensuelle' AND contains(indicateur, 'Nombre de nuitées') AND last_filled > 1
      AND (regexp_full_match(parts[1], '[+-]?[0-9]+') AND try_cast(parts[1] AS INT) IS NOT NULL OR {extra_code_predicate})"""


def _sums(series_query: str, key: str, month_pattern: str) -> str:
    return f"""
    SELECT departement, {key}, ref_month, sum(amount) AS nights, count(amount) AS cells,
           count(*) - count(amount) AS missing_cells
    FROM ({series_query}) JOIN ({CELLS}) USING (idbank)
    WHERE ref_month SIMILAR TO '201.-{month_pattern}' GROUP BY ALL"""


def _pivot_months_sql(totals_query: str, key: str) -> str:
    month_exprs = (
        f"max(nights) FILTER (ref_month = '{y}-{m:02d}') AS m{y}_{m:02d}"
        for y, m in _ORIGINAL_MONTHS
    )
    return f"SELECT departement, {key}, {', '.join(month_exprs)} FROM ({totals_query}) GROUP BY ALL"


HOTEL_SERIES = _series_sql("false")
CLEAN_HOTEL_SERIES = _series_sql(_CORSICA_PREDICATE)

ORIGINAL_NIGHTS = _sums(HOTEL_SERIES, "residence", "(0.|10|11)")
HOTEL_NIGHTS = _pivot_months_sql(ORIGINAL_NIGHTS, "residence")
NIGHTS_BY_INDICATOR = _pivot_months_sql(
    _sums(HOTEL_SERIES, "indicateur", "(0.|10|11)"), "indicateur"
)

CLEAN_NIGHTS = (
    f"SELECT * FROM ({_sums(CLEAN_HOTEL_SERIES, 'residence', '..')}) WHERE cells > 0"
)
_KNOWN_RESIDENCE_NIGHTS = f"SELECT * FROM ({CLEAN_NIGHTS}) WHERE residence IN ('France', 'Étranger', 'Ensemble')"

NIGHTS_BY_RESIDENCE = f"""
    SELECT * REPLACE ({COALESCED_NIGHTS})
    FROM (SELECT departement, ref_month, {RESIDENCE_AGGREGATES} FROM ({ORIGINAL_NIGHTS}) GROUP BY ALL)"""

RESIDENCE_TOTAL_CHECK = f"""
    SELECT * EXCLUDE (lacking), nights_all - nights_fr - nights_foreign AS gap,
           CASE WHEN gap IS NULL THEN 'incomplete' WHEN abs(gap) <= 0.5 THEN 'ok'
                WHEN lacking THEN 'missing_cells' ELSE 'mismatch' END AS status
    FROM (SELECT departement, ref_month, {RESIDENCE_AGGREGATES}, bool_or(missing_cells > 0) AS lacking
          FROM ({_KNOWN_RESIDENCE_NIGHTS}) GROUP BY ALL)"""

NIGHTS_YEAR_OVER_YEAR = f"""
    WITH months AS (SELECT *, (ref_month || '-01')::DATE AS day FROM ({CLEAN_NIGHTS}))
    SELECT departement, residence, ref_month, nights, previous_nights,
           nights / nullif(previous_nights, 0) - 1 AS growth, nights_12m
    FROM (
        SELECT n.departement, n.residence, n.ref_month, n.nights,
               max(e.nights) FILTER (date_diff('month', e.day, n.day) = 12) AS previous_nights,
               IF(count(*) FILTER (date_diff('month', e.day, n.day) < 12) = 12,
                  sum(e.nights) FILTER (date_diff('month', e.day, n.day) < 12), NULL) AS nights_12m
        FROM months n JOIN months e
          ON e.departement = n.departement AND e.residence IS NOT DISTINCT FROM n.residence AND e.day <= n.day
        GROUP BY ALL)"""

NIGHTS_LIKE_FOR_LIKE = f"""
    WITH figures AS (FROM ({LONG_FIGURES}) WHERE amount IS NOT NULL AND ref_month LIKE '201%')
    SELECT departement, residence, f.ref_month, count(*) AS series, sum(f.amount) AS nights,
           sum(p.amount) AS previous_nights, nights / nullif(previous_nights, 0) - 1 AS growth
    FROM (SELECT DISTINCT idbank, departement, residence FROM ({CLEAN_HOTEL_SERIES}))
    JOIN figures f USING (idbank)
    JOIN figures p ON p.idbank = f.idbank AND p.ref_month = (f.ref_month[:4]::INT - 1) || f.ref_month[5:]
    GROUP BY departement, residence, f.ref_month"""

HOTEL_SERIES_EXCLUSIONS = f"""
    SELECT excluded_by, map(['periodicite', 'indicateur', 'zone_geo', 'residence'],
                            [periodicite, indicateur, zone_geo, residence])[excluded_by] AS wording,
           count(*) AS catalog_rows, min(idbank) AS example_idbank
    FROM (
        SELECT *, CASE WHEN periodicite IS DISTINCT FROM 'Mensuelle' THEN 'periodicite'
                       WHEN coalesce(indicateur, '') NOT LIKE '%Nombre de nuitées%' THEN 'indicateur'
                       WHEN coalesce(zone_geo, '') NOT IN (SELECT zone_geo FROM ({_series_sql(_CORSICA_PREDICATE, "zone_geo")}))
                       THEN 'zone_geo'
                       WHEN coalesce(residence, '') NOT IN ('France', 'Étranger', 'Ensemble') THEN 'residence'
                       WHEN idbank IS NULL THEN 'idbank' END AS excluded_by
        FROM series_catalog)
    WHERE excluded_by IS NOT NULL
    GROUP BY ALL"""

NIGHTS_YEARLY_RANKING = f"""
    WITH totals AS (
        SELECT departement, year, {RESIDENCE_AGGREGATES}
        FROM (SELECT *, ref_month[:4]::INT AS year FROM ({_KNOWN_RESIDENCE_NIGHTS})) GROUP BY CUBE (departement, year))
    SELECT *, nights_foreign / nullif(nights_fr + nights_foreign, 0) AS foreign_share,
           IF(departement IS NULL OR nights_all IS NULL, NULL,
              (SELECT 1 + count(o.departement) FROM totals o
               WHERE o.year IS NOT DISTINCT FROM t.year AND o.nights_all > t.nights_all))::INT AS nights_rank
    FROM totals t"""

NIGHTS_BY_VINTAGE = f"""
    WITH vintages AS (SELECT range::INT AS vintage FROM range(2009, 2021)),
    revised AS (
        SELECT DISTINCT ON (vintage, idbank, ref_month) *
        FROM vintages JOIN ({VALID_REVISIONS}) ON year(published_at) <= vintage
        ORDER BY vintage, idbank, ref_month, published_at DESC, revision_id DESC),
    figures AS (
        SELECT vintage, idbank, ref_month, IF(revision_id IS NULL, f.amount, r.amount) AS amount, revision_id
        FROM (FROM vintages, ({LONG_FIGURES})) f FULL JOIN revised r USING (vintage, idbank, ref_month)),
    totals AS (
        SELECT vintage, departement, residence, ref_month, sum(amount) AS nights, count(*) AS cells,
               count(revision_id) AS revised_cells
        FROM figures JOIN ({CLEAN_HOTEL_SERIES}) USING (idbank)
        WHERE amount IS NOT NULL AND try_cast(ref_month[:4] AS INT) <= vintage GROUP BY ALL)
    SELECT now.*, earlier.nights AS previous_nights
    FROM totals now LEFT JOIN totals earlier
      ON earlier.vintage = now.vintage - 1 AND earlier.departement = now.departement
     AND earlier.residence IS NOT DISTINCT FROM now.residence AND earlier.ref_month = now.ref_month"""
