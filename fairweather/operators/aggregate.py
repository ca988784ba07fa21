"""Aggregations by key. All of them reduce rows map-side before the shuffle, so a hot key does not overload a task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fairweather.functions.expressions import (
    column_list,
    literal,
    named_columns,
    quoted,
)
from fairweather.operators.columns import derive_columns


def aggregate_by_spec(
    df: DataFrame, keys: Sequence[str], spec: Mapping[str, str], **others: str
) -> DataFrame:
    """Aggregate each column in ``spec`` with its mapped function (``avg``, ``sum``, ``max``, ``min``) in one pass.

    Output columns keep their input names, so a spec can be reapplied at a coarser grain. ``others`` are additional
    SQL aggregate expressions, whose columns precede those of the spec.
    """
    agg_exprs = {
        column: f"{function}({quoted(column)})" for column, function in spec.items()
    }
    return df.groupBy(*keys).agg(*named_columns(**others, **agg_exprs))


def partial_aggregate_by_spec(
    df: DataFrame, keys: Sequence[str], spec: Mapping[str, str], **others: str
) -> DataFrame:
    """Like ``aggregate_by_spec``, but store each average as a sum and count so that partial aggregates can be merged."""
    avg_exprs = {
        name: f"struct(sum({name}) AS total, count({name}) AS n)"
        for name in spec
        if spec[name] == "avg"
    }
    return aggregate_by_spec(
        df,
        keys,
        {name: spec[name] for name in spec if name not in avg_exprs},
        **others,
        **avg_exprs,
    )


def merge_partial_aggregates(
    partials: DataFrame, keys: Sequence[str], spec: Mapping[str, str]
) -> DataFrame:
    """Merge ``partial_aggregate_by_spec`` results. Equivalent to running ``aggregate_by_spec`` on the original rows."""
    merge_exprs = {
        name: (
            f"try_divide(sum({name}.total), sum({name}.n))"
            if function == "avg"
            else f"{function}({name})"
        )
        for name, function in spec.items()
    }
    return partials.groupBy(*keys).agg(*named_columns(**merge_exprs))


def sum_by_category(
    df: DataFrame,
    keys: Sequence[str],
    category_col: str,
    value: str,
    names: Mapping[str, str],
    **others: str,
) -> DataFrame:
    """Pivot and sum in one pass. ``names`` maps each category to its output column, which is null if no rows match."""
    sum_exprs = {
        name: f"sum({quoted(value)}) FILTER (WHERE {quoted(category_col)} = {literal(label)})"
        for label, name in names.items()
    }
    return df.groupBy(*keys).agg(*named_columns(**sum_exprs, **others))


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    count: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the top ``count`` rows per key by an ``ORDER BY`` list, with a 1-based row number in ``rank`` if given.

    Spark applies the window group limit within each task before the shuffle.
    """
    rank_col = rank or "_place"
    ranked = derive_columns(
        df,
        **{
            rank_col: f"row_number() OVER (PARTITION BY {column_list(keys)} ORDER BY {order})"
        },
    )
    return ranked.where(f"{rank_col} <= {count}").drop("_place")


def add_row_number(
    df: DataFrame, key: str, order: str, output_col: str, stretch: int = 1 << 22
) -> DataFrame:
    """Append a 1-based row number per ``key``, sorted by the integer column ``order``, spreading each key across tasks.

    Rows are numbered within ``order`` buckets of width ``stretch``. Only the bucket counts are accumulated per key.
    """
    bucketed = derive_columns(
        df,
        _stretch=f"struct({quoted(key)} AS key, {quoted(order)} DIV {stretch} AS number)",
    )
    offset_expr = (
        "sum(count) OVER (PARTITION BY _stretch.key ORDER BY _stretch.number) - count"
    )
    offsets = (
        bucketed.groupBy("_stretch")
        .count()
        .select("_stretch", *named_columns(_before=offset_expr))
    )
    rank_expr = (
        f"_before + row_number() OVER (PARTITION BY _stretch ORDER BY {quoted(order)})"
    )
    return derive_columns(
        bucketed.join(offsets, "_stretch"), **{output_col: rank_expr}
    ).drop("_stretch", "_before")


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute ``n``, ``median`` and ``greatest`` per key from a histogram of the column's non-null values."""
    values = df.withColumnRenamed(column, "_value").where("_value IS NOT NULL")
    histogram = values.groupBy(*keys, "_value").agg(*named_columns(_rows="count(*)"))
    partition_by = f"PARTITION BY {column_list(keys)}"
    cumulative = derive_columns(
        histogram,
        _through=f"sum(_rows) OVER ({partition_by} ORDER BY _value)",
        _total=f"sum(_rows) OVER ({partition_by})",
    )
    lower, upper = (
        f"min(_value) FILTER (WHERE _through * 2 {op} _total)" for op in (">=", ">")
    )
    return cumulative.groupBy(*keys).agg(
        *named_columns(
            n="sum(_rows)",
            median=f"(double({lower}) + {upper}) / 2",
            greatest="max(_value)",
        )
    )
