"""DuckDB SQL equivalents of the ``series`` plans."""

from fairweather.plans.places_sql import parse_number_sql

CELLS = f"""
    SELECT idbank, replace(name[2:], '_', '-') AS ref_month, cell, {parse_number_sql("cell")} AS amount
    FROM series_values UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('^m[0-9]+_[0-9]+$')))"""

LONG_FIGURES = f"""
    SELECT idbank, ref_month, max(amount) AS amount,
           CASE WHEN count(amount) > 0 THEN 'number' WHEN bool_or(regexp_matches(cell, '[^ ]')) THEN 'flagged'
                ELSE 'empty' END AS cell_state
    FROM ({CELLS}) WHERE idbank IS NOT NULL GROUP BY idbank, ref_month"""

SEASONAL_ADJUSTMENT = f"""
    SELECT *, avg(amount / trend) FILTER (trend > 0) OVER (PARTITION BY idbank, ref_month[6:]) AS seasonal_factor,
           amount / nullif(seasonal_factor, 0) AS adjusted
    FROM (
        SELECT idbank, ref_month, amount,
               IF(count(amount) OVER wide = 13, (sum(amount) OVER wide + sum(amount) OVER narrow) / 24, NULL) AS trend
        FROM ({LONG_FIGURES})
        WINDOW wide AS (PARTITION BY idbank ORDER BY ref_month ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING),
               narrow AS (PARTITION BY idbank ORDER BY ref_month ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING))
    WHERE amount IS NOT NULL"""

SERIES_JOIN_AUDIT = """
    SELECT *, IF(idbank IS NULL, 0, catalog_rows * value_rows) AS joined_rows,
           CASE WHEN idbank IS NULL THEN 'null_id'
                WHEN catalog_rows = 0 AND ltrim(idbank, '0') IN (SELECT ltrim(idbank, '0') FROM series_catalog)
                THEN 'lost_zeros'
                WHEN catalog_rows = 0 THEN 'no_catalog' WHEN value_rows = 0 THEN 'no_values'
                WHEN catalog_rows * value_rows > 1 THEN 'multiplied' ELSE 'ok' END AS status
    FROM (
        SELECT idbank,
               (SELECT count(*) FROM series_catalog c WHERE c.idbank IS NOT DISTINCT FROM ids.idbank) AS catalog_rows,
               (SELECT count(*) FROM series_values v WHERE v.idbank IS NOT DISTINCT FROM ids.idbank) AS value_rows
        FROM (SELECT idbank FROM series_catalog UNION SELECT idbank FROM series_values) ids)"""

VALID_REVISIONS = f"""
    SELECT *, {parse_number_sql("cell")} AS amount FROM series_revisions
    WHERE idbank IS NOT NULL AND regexp_full_match(ref_month, '[0-9]{{4}}-(0[1-9]|1[012])')"""

REVISED_FIGURES = f"""
    SELECT * FROM (
        SELECT idbank, ref_month, IF(revision_id IS NULL, f.amount, r.amount) AS amount, revision_id
        FROM ({LONG_FIGURES}) f
        FULL JOIN (SELECT DISTINCT ON (idbank, ref_month) * FROM ({VALID_REVISIONS})
                   ORDER BY idbank, ref_month, published_at DESC, revision_id DESC) r USING (idbank, ref_month))
    WHERE amount IS NOT NULL"""

REVISION_HISTORY = f"""
    WITH published AS (
        SELECT DISTINCT ON (idbank, ref_month, published_at) * FROM ({VALID_REVISIONS})
        ORDER BY idbank, ref_month, published_at, revision_id DESC),
    changes AS (
        SELECT * FROM published WINDOW earlier AS (PARTITION BY idbank, ref_month ORDER BY published_at)
        QUALIFY row_number() OVER earlier = 1 OR amount IS DISTINCT FROM lag(amount) OVER earlier)
    SELECT idbank, ref_month, (row_number() OVER figure)::INT AS version_no, revision_id, amount,
           published_at AS valid_from, lead(published_at) OVER figure AS valid_to
    FROM changes WINDOW figure AS (PARTITION BY idbank, ref_month ORDER BY published_at)"""

SEASON_PROFILES = f"""
    SELECT idbank, list(mean / total ORDER BY season) AS profile
    FROM (
        SELECT idbank, ref_month[6:] AS season, avg(amount) AS mean,
               sum(avg(amount)) OVER (PARTITION BY idbank) AS total
        FROM ({LONG_FIGURES}) WHERE ref_month LIKE '201%' GROUP BY idbank, season)
    WHERE total > 0 GROUP BY idbank HAVING count(mean) = 12"""
