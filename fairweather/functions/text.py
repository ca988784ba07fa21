"""String expressions for area labels, file names and CSV lines."""

import unicodedata
from collections.abc import Sequence
from functools import cache

from fairweather.functions.expressions import literal, is_in

# Matches "<code> - <name>". The name may contain more separators, but trailing ones are excluded.
_AREA_LABEL = r"(?s)\A(.*?) - ((?> - |.)*?)(?: - )*+\z"

# Matches a field and its comma: fully quoted with inner quotes doubled, or with no quotes. Group 2 is the content.
_CSV_FIELD = r'("?+)((?<=")[^"]*+(?:""[^"]*+)*+|(?<!")[^",]*+)\1,'


def extract_area_name(label: str, alphanumeric_codes: Sequence[str] = ()) -> str:
    """Extract the name from a label such as ``01 - Ain``.

    Returns ``''`` unless the code is an integer or one of ``alphanumeric_codes``.
    """
    code, name = (
        f"regexp_extract({label}, r'{_AREA_LABEL}', {group})" for group in (1, 2)
    )
    is_integer = (
        rf"{code} RLIKE r'\A[+-]?\d+\z' AND try_cast({code} AS INT) IS NOT NULL"
    )
    return f"CASE WHEN {is_integer} OR {is_in(code, alphanumeric_codes)} THEN {name} ELSE '' END"


@cache
def _build_accent_map() -> dict[str, str]:
    """Map accented characters to their ASCII base letter, using canonical decomposition (NFD)."""
    bases = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, range(0x80, 0x3000))
    }
    return {
        letter: base
        for letter, base in bases.items()
        if base.isascii() and base.isalpha()
    }


def extract_ascii_words(text: str) -> str:
    """Strip accents, convert to lower case and extract the ASCII alphanumeric tokens."""
    accented, plain = (
        literal("".join(letters)) for letters in zip(*_build_accent_map().items())
    )
    unaccented_text = (
        rf"regexp_replace(translate({text}, {accented}, {plain}), r'\p{{M}}', '')"
    )
    return f"regexp_extract_all(lower({unaccented_text}), '[a-z0-9]+', 0)"


def concat_with_separator(first: str, second: str, separator: str = "-") -> str:
    """Join two strings verbatim with a separator; null if either is null. Used for area labels and period keys."""
    return f"concat({first}, {literal(separator)}, {second})"


def file_name(url: str, parts: int = 1) -> str:
    """Extract the last ``parts`` path segments of a Spark file URL, decoded to their file system names."""
    return f"url_decode(replace(substring_index({url}, '/', -{parts}), '+', '%2B'))"


def is_well_quoted(line: str) -> str:
    """Check that every field of a comma-separated line is either fully quoted or contains no quotes."""
    return rf"concat({line}, ',') RLIKE r'\A(?:{_CSV_FIELD})++\z'"


def split_csv_line(line: str) -> str:
    """Split a correctly quoted, comma-separated line into fields. Inner quotes remain escaped (doubled)."""
    return rf"regexp_extract_all(concat({line}, ','), r'\G{_CSV_FIELD}', 2)"


def unescape_quotes(field: str) -> str:
    """Unescape the doubled quotes in a field returned by ``split_csv_line``."""
    return f"""replace({field}, '""', '"')"""


def format_csv_line(values: Sequence[str]) -> str:
    """Format strings as a CSV line with minimal quoting. Empty strings are quoted to distinguish them from null."""
    fields = (
        rf"""IF({value} RLIKE r'[",\r\n]|\A\z', concat('"', replace({value}, '"', '""'), '"'), coalesce({value}, ''))"""
        for value in values
    )
    return f"concat_ws(',', {', '.join(fields)})"
