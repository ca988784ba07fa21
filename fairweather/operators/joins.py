"""Join patterns with no built-in Spark equivalent, all implemented with equi-joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairweather.functions.expressions import Scalar, column_list, literal, quoted
from fairweather.operators.aggregate import aggregate_by_spec
from fairweather.operators.columns import derive_columns


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a summary with one row per key. The join is null-safe.

    Adaptive query execution splits a hot key only if both sides are shuffled for the join itself, which does not
    happen when the summary was just grouped by the same keys. Joining on a struct of the keys forces that shuffle.
    """
    join_key = f"struct({column_list(keys)})"
    keyed_summary = derive_columns(summary, _key=join_key).drop(*keys)
    return df.join(keyed_summary, F.expr(f"{join_key} = _key"), how).drop("_key")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    value_col: str,
    order: str,
    default: Scalar = None,
) -> DataFrame:
    """Append ``value_col`` from the last matching ``lookup`` row by ``order``. Preserves the row count."""
    last_value = F.max_by(quoted(value_col), quoted(order)).alias(value_col)
    joined = join_summary(
        df, lookup.dropna(subset=key).groupBy(key).agg(last_value), [key], "left"
    )
    return derive_columns(
        joined, **{value_col: f"coalesce({quoted(value_col)}, {literal(default)})"}
    )


def substring_join(
    patterns: DataFrame, texts: DataFrame, pattern_col: str, text_col: str
) -> DataFrame:
    """Return the distinct pairs where ``text_col`` contains ``pattern_col`` as a literal, case-sensitive substring.

    Each text is exploded into its substrings of every pattern length, which are then equi-joined to the patterns.
    The cost scales with the amount of text rather than the size of the cross join.
    """
    distinct_patterns = patterns.select(pattern_col).toDF("part").dropna().distinct()
    substrings = (
        texts.select(text_col)
        .toDF("whole")
        .distinct()
        .withColumn(
            "sizes", distinct_patterns.agg(F.collect_set(F.length("part"))).scalar()
        )
        .selectExpr("whole", "explode(sizes) AS size")
        .where("size <= length(whole)")
        .selectExpr("*", "explode(sequence(1, length(whole) - size + 1)) AS start")
        .selectExpr("substr(whole, start, size) AS part", "whole")
    )
    return (
        substrings.join(distinct_patterns, "part", "left_semi")
        .distinct()
        .toDF(pattern_col, text_col)
    )


def enrich_by_period(
    facts: DataFrame,
    metrics: DataFrame,
    name_col: str,
    period_col: str,
    name_mapping: DataFrame | None,
    default: float | None,
) -> DataFrame:
    """Left-join ``metrics`` to ``facts`` on name and period. Preserves the row count.

    ``metrics`` has one row per name and period. If ``name_mapping`` gives distinct (fact name, metrics name) pairs,
    each fact gets the sum over all names mapped to its own. Metrics are aggregated first, so facts never fan out.
    """
    metric_cols = [
        column for column in metrics.columns if column not in (name_col, period_col)
    ]
    if name_mapping is not None:
        mapped = metrics.withColumnRenamed(name_col, "_matched").join(
            name_mapping.toDF(name_col, "_matched"), "_matched"
        )
        metrics = aggregate_by_spec(
            mapped, [name_col, period_col], dict.fromkeys(metric_cols, "sum")
        )
    enriched = join_summary(
        facts,
        metrics.dropna(subset=[name_col, period_col]),
        [name_col, period_col],
        "left",
    )
    return enriched if default is None else enriched.fillna(default, metric_cols)


def merge_rows(
    target: DataFrame,
    changes: DataFrame,
    keys: list[str],
    resolve: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Merge ``changes`` into ``target`` by key: union the unmatched target rows with ``resolve(matched rows, changes)``.

    When the changes are small enough for Spark to broadcast their keys, the target table is never shuffled.
    """
    changed_keys = changes.select(*keys)
    resolved = resolve(target.join(changed_keys, keys, "left_semi"), changes)
    return target.join(changed_keys, keys, "left_anti").unionByName(resolved)
