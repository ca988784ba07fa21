"""Numeric parsing and arithmetic expressions."""

from fairweather.functions.expressions import literal


def number(text: str) -> str:
    """Parse ASCII digits with an optional sign, decimal point and surrounding spaces as a double.

    A cast alone would also accept ``1e3``, ``5f`` and ``NaN``, so the characters are validated first.
    """
    return rf"CASE WHEN {text} RLIKE r'\A[0-9 .+-]++\z' THEN try_cast({text} AS DOUBLE) END"


def null_if_sentinel(value: str, sentinel: float) -> str:
    """Replace the missing-measurement sentinel with null."""
    return f"nullif({value}, {literal(sentinel)})"


def fahrenheit_to_celsius(fahrenheit: str) -> str:
    return f"(({fahrenheit}) - 32) * 5 / 9"


def guard_bivariate_stat(x: str, y: str, statistic: str) -> str:
    """Return a two-column aggregate, or null if there are fewer than three pairs or either column is constant."""
    return (
        f"CASE WHEN count({x}, {y}) >= 3 AND max({x}) - min({x}) >= 1e-9 AND max({y}) - min({y}) >= 1e-9 "
        f"THEN {statistic} END"
    )
