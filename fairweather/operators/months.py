"""Operators for wide tables with one column per month, e.g. ``m2018_07`` for July 2018."""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from fairweather.functions.expressions import literal, named_columns, quoted
from fairweather.functions.numbers import number
from fairweather.operators.aggregate import aggregate_by_spec
from fairweather.operators.columns import derive_columns, require_columns
from fairweather.operators.spread import repartition_by_key

# The January to December columns output by ``unpivot_to_years``, and their placeholder in ``cell_array_expr`` templates.
CELL_COLUMNS = [f"cell_{month}" for month in range(1, 13)]
CELL_PLACEHOLDER = "<cell>"

# A ``sum_month_columns`` task holds its data three times: as partial sums, as per-key sums, and sorted for the join.
_TIMES_HELD = 3


def month_column(month: str) -> str:
    return "m" + month.replace("-", "_")


def list_months(df: DataFrame) -> list[str]:
    """Return the months that the table has columns for, as ``yyyy-MM`` in chronological order."""
    matches = (re.fullmatch(r"m(\d{4})_(0[1-9]|1[0-2])", name) for name in df.columns)
    return sorted(f"{match[1]}-{match[2]}" for match in matches if match)


def years_spanned(months: Sequence[str]) -> range:
    """Return the range of years from the earliest month to the latest, inclusive."""
    if not months:
        raise ValueError("The table has no month columns")
    return range(int(min(months)[:4]), int(max(months)[:4]) + 1)


def _months_in_year(year: int) -> list[str]:
    return [f"{year}-{month:02d}" for month in range(1, 13)]


def select_month_columns(
    df: DataFrame, keys: Sequence[str], months: Sequence[str]
) -> DataFrame:
    """Select the keys and the given months, raising an error if a month column is missing."""
    columns = [month_column(month) for month in months]
    return require_columns(df, columns, "The table of monthly figures").selectExpr(
        *map(quoted, keys), *columns
    )


def unpivot_months(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Unpivot to one row per input row and month column, with ``ref_month`` and the raw value, including nulls."""
    map_entries = ", ".join(
        f"{literal(month)}, {month_column(month)}" for month in list_months(df)
    )
    return df.selectExpr(
        *map(quoted, keys),
        f"explode(map({map_entries})) AS (ref_month, {value_column})",
    )


def pivot_months(
    df: DataFrame, keys: Sequence[str], value_column: str, months: Sequence[str]
) -> DataFrame:
    """Pivot to one column per month, inverting ``unpivot_months``. Requires at most one row per key and month."""
    map_df = df.groupBy(*keys).agg(
        *named_columns(
            _cells=f"map_from_entries(collect_list(struct(ref_month, {value_column})))"
        )
    )
    month_fields = ", ".join(
        f"try_element_at(_cells, {literal(month)}) AS {month_column(month)}"
        for month in months
    )
    return map_df.selectExpr(
        *map(quoted, keys), f"struct({month_fields}) AS _months"
    ).select(*keys, "_months.*")


def unpivot_to_years(
    df: DataFrame, keys: Sequence[str], months: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and ``year``, with twelve string ``CELL_COLUMNS``, null outside ``months``.

    Prefer this layout for aggregation: unlike the wide format it is narrow enough for whole-stage code generation,
    and it has a twelfth as many rows as the long format.
    """
    require_columns(df, map(month_column, months), "The table of monthly figures")

    def year_struct_expr(year: int) -> str:
        sources = (
            month_column(month) if month in months else "NULL"
            for month in _months_in_year(year)
        )
        return f"struct({year} AS year, {', '.join(f'string({source}) AS {cell}' for source, cell in zip(sources, CELL_COLUMNS))})"

    return df.selectExpr(
        *map(quoted, keys),
        f"inline(array({', '.join(map(year_struct_expr, years_spanned(months)))}))",
    )


def cell_array_expr(template: str) -> str:
    """Build a SQL array by substituting each of ``CELL_COLUMNS`` for ``CELL_PLACEHOLDER`` in the template."""
    return f"array({', '.join(template.replace(CELL_PLACEHOLDER, cell) for cell in CELL_COLUMNS)})"


def explode_years(
    df: DataFrame, array_columns: Sequence[str], months: Sequence[str]
) -> DataFrame:
    """Explode the twelve-element arrays of each ``year`` row into one row per ``ref_month`` in ``months``."""
    other_columns = [
        name for name in df.columns if name not in ("year", *array_columns)
    ]
    years = years_spanned(months)
    month_literals = ", ".join(
        literal(month if month in months else None)
        for year in years
        for month in _months_in_year(year)
    )
    ref_month = f"array({month_literals})[(year - {years.start}) * 12 + _month]"
    return (
        df.selectExpr("*", "explode(sequence(0, 11)) AS _month")
        .select(
            *other_columns,
            *named_columns(
                ref_month=ref_month,
                **{name: f"{name}[_month]" for name in array_columns},
            ),
        )
        .where("ref_month IS NOT NULL")
    )


def sum_month_columns(
    values: DataFrame,
    labels: DataFrame,
    join_key: str,
    months: Sequence[str],
    source_bytes: int = 0,
) -> DataFrame:
    """Join values to labels on ``join_key`` and sum each month, grouped by the remaining label columns.

    Returns one row per label and ``ref_month``, with the ``total`` of the numeric cells (null if there are none), their
    count ``cells``, and ``missing_cells``. Duplicate keys multiply the results as in any inner join, but both sides are
    pre-aggregated to sums and counts, so the individual row pairs are never materialized.

    For large tables, ``source_bytes`` (the size of ``values`` on disk) sets the aggregation and join partition count.
    """
    group_columns = [name for name in labels.columns if name != join_key]
    label_counts = labels.groupBy(join_key, *group_columns).agg(
        *named_columns(_copies="count(*)")
    )
    sums, counts = (
        [f"_{kind}_{cell}" for cell in CELL_COLUMNS] for kind in ("sum", "count")
    )
    yearly = unpivot_to_years(
        values.where(f"{quoted(join_key)} IS NOT NULL"), [join_key], months
    )
    measures = derive_columns(
        yearly.select(
            join_key,
            "year",
            *named_columns(**dict(zip(sums, map(number, CELL_COLUMNS)))),
        ),
        **{
            count: f"bigint({amount} IS NOT NULL)"
            for count, amount in zip(counts, sums)
        },
        _rows="1L",
    )
    sum_by_key = partial(
        aggregate_by_spec,
        keys=[join_key, "year"],
        spec=dict.fromkeys([*sums, *counts, "_rows"], "sum"),
    )
    per_key = sum_by_key(
        repartition_by_key(measures, [join_key], source_bytes * _TIMES_HELD, sum_by_key)
    )

    def weighted_sums_expr(columns: Sequence[str]) -> str:
        return f"array({', '.join(f'sum({column} * _copies)' for column in columns)})"

    per_label = (
        per_key.join(label_counts, join_key)
        .groupBy(*group_columns, "year")
        .agg(
            *named_columns(
                total=weighted_sums_expr(sums),
                cells=weighted_sums_expr(counts),
                _pairs="sum(_rows * _copies)",
            )
        )
    )
    monthly = explode_years(per_label, ["total", "cells"], months)
    return monthly.selectExpr(
        *map(quoted, group_columns),
        "ref_month",
        "total",
        "cells",
        "_pairs - cells AS missing_cells",
    )
