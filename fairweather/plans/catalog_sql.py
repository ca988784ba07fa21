"""DuckDB SQL implementation of catalog normalisation."""

from fairweather.plans.places_sql import DEPARTMENT_CENTRES


def _tokenise_sql(text: str) -> str:
    return f"[lower(word) FOR word IN regexp_extract_all(strip_accents({text}), '[A-Za-z0-9]+')]"


def _canonical_label_sql(column: str, *values: str) -> str:
    cases = " ".join(
        f"WHEN {_tokenise_sql(column)} = {_tokenise_sql(repr(value))} THEN {value!r}"
        for value in values
    )
    return f"CASE {cases} ELSE {column} END"


REPAIRED_CATALOG = f"""
    WITH labels AS (
        SELECT record_no, dep_num, dep_num || ' - ' || departement AS label, {_tokenise_sql("label")} AS wanted
        FROM ({DEPARTMENT_CENTRES}) WHERE len({_tokenise_sql("dep_num")}) > 0 AND len({_tokenise_sql("departement")}) > 0),
    zones AS (
        SELECT DISTINCT ON (zone_geo) zone_geo, label, dep_num
        FROM (SELECT DISTINCT zone_geo, {_tokenise_sql("zone_geo")} AS words FROM series_catalog), labels
        WHERE words[:len(wanted)] = wanted ORDER BY zone_geo, len(wanted) DESC, record_no DESC),
    mended AS (
        SELECT idbank, {_canonical_label_sql("c.periodicite", "Mensuelle", "Trimestrielle", "Annuelle")} AS periodicite, indicateur,
               coalesce(label, c.zone_geo) AS zone_geo,
               {_canonical_label_sql("c.residence", "France", "Étranger", "Ensemble")} AS residence, dep_num,
               [c.periodicite, c.zone_geo, c.residence] AS given
        FROM series_catalog c LEFT JOIN zones USING (zone_geo) WHERE idbank <> '')
    SELECT *, count(*) OVER (PARTITION BY idbank) > 1 AS conflict
    FROM (
        SELECT * EXCLUDE (given), count(*) AS source_rows,
               bool_or(given IS DISTINCT FROM [periodicite, zone_geo, residence]) AS repaired
        FROM mended GROUP BY ALL)"""
