"""Parsing of degrees-minutes-seconds (DMS) coordinates, such as ``44° 12′ 07″ N, 1° 31′ 40″ O``, and great-circle distances."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fairweather.functions.expressions import is_in, quoted
from fairweather.functions.geo import EARTH_RADIUS_M, haversine_to_metres, haversine
from fairweather.operators.columns import derive_columns, derive_without_inlining

# The degree, minute and second symbols, and the number of decimal places in converted coordinates.
_DMS_SYMBOLS = "°′″"
_DECIMALS = 5

_DMS_NUMBERS_PATTERN = r"(?:(?:\d++\.?\d*+|\.\d++) ){3}"
_LATITUDE, _LONGITUDE = 0, 4


def _add_dms_parts(
    df: DataFrame, column: str, lat_letter: str, lon_letter: str
) -> DataFrame:
    """Append ``_parts``: degrees, minutes, seconds and hemisphere for latitude then longitude, or null if malformed."""
    text = f"translate({quoted(column)}, '{_DMS_SYMBOLS}', '')"
    pattern = rf"\A{_DMS_NUMBERS_PATTERN}{lat_letter}[,;] {_DMS_NUMBERS_PATTERN}{lon_letter}\z"
    return derive_without_inlining(
        df,
        "_parts",
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN split({text}, '[,;]? ') END",
    )


def _degrees_expr(start: int) -> str:
    return f"(double(_parts[{start}]) + double(_parts[{start + 1}]) / 60 + double(_parts[{start + 2}]) / 3600)"


def _signed_degrees_exprs(west_letters: Sequence[str]) -> tuple[str, str]:
    is_north = f"_parts[{_LATITUDE + 3}] = 'N'"
    is_west = is_in(f"_parts[{_LONGITUDE + 3}]", west_letters)
    return (
        f"round({_degrees_expr(_LATITUDE)} * IF({is_north}, 1, -1), {_DECIMALS})",
        f"round({_degrees_expr(_LONGITUDE)} * IF({is_west}, -1, 1), {_DECIMALS})",
    )


def convert_dms(
    df: DataFrame,
    column: str,
    west_letters: Sequence[str] = ("O",),
    output_cols: tuple[str, str] = ("lat", "lon"),
) -> DataFrame:
    """Append decimal degrees without validating ranges. Any latitude letter other than ``N`` is treated as south."""
    parsed = _add_dms_parts(df, column, r"\p{L}", r"\p{L}")
    return derive_columns(
        parsed, **dict(zip(output_cols, _signed_degrees_exprs(west_letters)))
    ).drop("_parts")


def validate_dms(df: DataFrame, column: str) -> DataFrame:
    """Append ``lat``, ``lon`` (null if invalid) and ``status``: ``missing``, ``malformed``, ``out_of_range`` or ``ok``."""
    minutes_seconds = ", ".join(
        f"double(_parts[{start + offset}])"
        for start in (_LATITUDE, _LONGITUDE)
        for offset in (1, 2)
    )
    status_expr = f"""
        CASE WHEN coalesce({quoted(column)}, '') = '' THEN 'missing'
             WHEN _parts IS NULL THEN 'malformed'
             WHEN greatest({minutes_seconds}) >= 60 OR {_degrees_expr(_LATITUDE)} > 90 OR {_degrees_expr(_LONGITUDE)} > 180
             THEN 'out_of_range'
             ELSE 'ok' END"""
    lat, lon = (
        f"CASE WHEN _status = 'ok' THEN {expr} END"
        for expr in _signed_degrees_exprs(("O", "W"))
    )
    validated = derive_without_inlining(
        _add_dms_parts(df, column, "[NS]", "[EOW]"), "_status", status_expr
    )
    return derive_columns(validated, lat=lat, lon=lon, status="_status").drop(
        "_parts", "_status"
    )


def add_distance(
    df: DataFrame,
    start_cols: tuple[str, str],
    end_cols: tuple[str, str],
    output_col: str = "distance_m",
    radius: float = EARTH_RADIUS_M,
) -> DataFrame:
    """Append the great-circle distance between two pairs of latitude and longitude columns."""
    return derive_columns(
        df,
        **{
            output_col: haversine_to_metres(
                haversine(*map(quoted, (*start_cols, *end_cols))), radius
            )
        },
    )
