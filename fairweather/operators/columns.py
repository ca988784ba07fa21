"""Column validation, filtering and derivation. Columns that an operator does not reference pass through unchanged."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairweather.functions.dates import date_field
from fairweather.functions.expressions import literal, quoted
from fairweather.functions.numbers import (
    fahrenheit_to_celsius,
    number,
    null_if_sentinel,
)
from fairweather.functions.text import extract_area_name, concat_with_separator

_MATCH_TEMPLATES = {
    "exact": "{} = {}",
    "contains": "contains({}, {})",
    "suffix": "endswith({}, {})",
}


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` listing all missing columns. Case-insensitive, like Spark."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in columns if name.lower() not in existing_cols]
    if missing_cols:
        raise ValueError(f"{source} lacks required columns: {', '.join(missing_cols)}")
    return df


def filter_text(
    df: DataFrame, column: str, text: str, match: str = "exact"
) -> DataFrame:
    """Keep rows where ``column`` equals, contains or ends with ``text``. Case-sensitive; nulls never match."""
    return df.where(_MATCH_TEMPLATES[match].format(quoted(column), literal(text)))


def derive_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Append columns from SQL expressions. Existing columns with the same name are replaced and keep their position."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def derive_without_inlining(
    df: DataFrame, output_col: str, expression: str
) -> DataFrame:
    """Append an expensive column through a generator, which stops Catalyst from inlining it into downstream filters."""
    return df.selectExpr("*", f"explode(array({expression})) AS {quoted(output_col)}")


def drop_column_at(df: DataFrame, index: int) -> DataFrame:
    """Drop a column by its 0-based index."""
    return df.drop(df.columns[index])


def cast_measures(
    df: DataFrame, columns: Iterable[str], sentinels: Mapping[str, float] | None = None
) -> DataFrame:
    """Cast columns to double. Non-numeric strings and each column's missing-value sentinel become null."""
    dtypes = dict(df.dtypes)

    def cast_to_double(column: str) -> str:
        expr = (
            number(quoted(column))
            if dtypes[column] == "string"
            else f"CAST({quoted(column)} AS DOUBLE)"
        )
        return (
            null_if_sentinel(expr, sentinels[column])
            if sentinels and column in sentinels
            else expr
        )

    return derive_columns(df, **{column: cast_to_double(column) for column in columns})


def to_celsius(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert numeric columns from Fahrenheit to Celsius."""
    return derive_columns(
        df, **{column: fahrenheit_to_celsius(quoted(column)) for column in columns}
    )


def split_year_month(df: DataFrame, date_col: str) -> DataFrame:
    """Append ``year`` and ``mo`` as strings, taken from the first two fields of a string, date or timestamp column."""
    return derive_columns(
        df, year=date_field(quoted(date_col), 0), mo=date_field(quoted(date_col), 1)
    )


def add_period_key(
    df: DataFrame, year_col: str = "year", month_col: str = "mo"
) -> DataFrame:
    """Append ``ref_month``, the join key for statistical tables. Values are not zero-padded: ``1`` differs from ``01``."""
    return derive_columns(
        df, ref_month=concat_with_separator(quoted(year_col), quoted(month_col))
    )


def build_area_label(
    df: DataFrame, code_col: str, name_col: str, separator: str = "-"
) -> DataFrame:
    """Append ``area_label``, such as ``01-Ain``."""
    return derive_columns(
        df,
        area_label=concat_with_separator(quoted(code_col), quoted(name_col), separator),
    )


def parse_area_label(
    df: DataFrame, column: str, alphanumeric_codes: Sequence[str] = ()
) -> DataFrame:
    """Replace labels such as ``01 - Ain`` with the area name. Labels without a code, such as regions, become ``''``."""
    return derive_columns(
        df, **{column: extract_area_name(quoted(column), alphanumeric_codes)}
    )
