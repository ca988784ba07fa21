"""Normalise series catalog labels so that spelling variants do not cause hotel nights to be dropped or double-counted."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from fairweather.functions.expressions import literal, named_columns
from fairweather.functions.text import extract_ascii_words
from fairweather.operators.aggregate import top_per_key
from fairweather.operators.columns import derive_columns
from fairweather.operators.joins import join_summary
from fairweather.plans.hotels import MONTHLY, RESIDENCES

# Canonical series frequency labels used in the catalog.
FREQUENCIES = (MONTHLY, "Trimestrielle", "Annuelle")

_LABEL_COLUMNS = ["periodicite", "indicateur", "zone_geo", "residence"]


def normalise_catalog(catalog: DataFrame, centres: DataFrame) -> DataFrame:
    """Normalise frequency, residence and department labels, then deduplicate by ID and labels.

    Labels are matched on their ``extract_ascii_words`` tokens. Unmatched labels are left unchanged, and rows without an
    ID are dropped. Adds the department's ``dep_num``, ``source_rows`` (the number of rows merged), ``repaired`` (whether
    any of them was changed) and ``conflict`` (whether the ID still has multiple rows).
    """
    series = catalog.where("idbank <> ''").select("idbank", *_LABEL_COLUMNS)
    joined = join_summary(
        series,
        _match_zone_departments(series.select("zone_geo").distinct(), centres),
        ["zone_geo"],
        "left",
    )
    labels_expr = f"array({', '.join(_LABEL_COLUMNS)})"
    normalised = derive_columns(
        joined,
        before=labels_expr,
        periodicite=_canonical_label_expr("periodicite", FREQUENCIES),
        residence=_canonical_label_expr("residence", RESIDENCES),
        zone_geo="coalesce(label, zone_geo)",
    )
    deduplicated = normalised.groupBy("idbank", *_LABEL_COLUMNS, "dep_num").agg(
        *named_columns(
            source_rows="count(*)", repaired=f"bool_or(before <> {labels_expr})"
        )
    )
    return join_summary(
        deduplicated,
        deduplicated.groupBy("idbank").agg(*named_columns(conflict="count(*) > 1")),
        ["idbank"],
    )


def _canonical_label_expr(column: str, values: Iterable[str]) -> str:
    cases = " ".join(
        f"WHEN {extract_ascii_words(value)} THEN {value}"
        for value in map(literal, values)
    )
    return f"CASE {extract_ascii_words(column)} {cases} ELSE {column} END"


def _match_zone_departments(zones: DataFrame, centres: DataFrame) -> DataFrame:
    """Match each ``zone_geo`` to a ``label`` and ``dep_num`` by longest token prefix, breaking ties by latest record."""
    valid_centres = centres.where(
        f"size({extract_ascii_words('dep_num')}) > 0 AND size({extract_ascii_words('departement')}) > 0"
    )
    labels = valid_centres.select(
        "record_no",
        "dep_num",
        *named_columns(label="concat(dep_num, ' - ', departement)"),
    )
    tokenised_labels = derive_columns(
        derive_columns(labels, wanted=extract_ascii_words("label")), opening="wanted[0]"
    )
    tokenised_zones = derive_columns(
        derive_columns(zones, words=extract_ascii_words("zone_geo")),
        opening="get(words, 0)",
    )
    prefix_matches = tokenised_zones.join(tokenised_labels, "opening").where(
        "slice(words, 1, size(wanted)) = wanted"
    )
    best_matches = top_per_key(
        prefix_matches, ["zone_geo"], "size(wanted) DESC, record_no DESC"
    )
    return best_matches.select("zone_geo", "label", "dep_num")
