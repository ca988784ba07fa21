"""Repartitioning that scales the partition count with the source size instead of using the session's fixed setting."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Target amount of source data, in bytes on disk, for each task to sort after the shuffle.
SORT_TASK_BYTES = 16 << 20

# Sources up to this size are too small to justify sampling for key skew.
SMALL_SOURCE_BYTES = 128 << 20

# Key skew is estimated from a row sample equivalent to this many bytes of the source.
_SAMPLE_BYTES = 4 << 20


def repartition_by_key(
    df: DataFrame,
    keys: Sequence[str],
    source_bytes: int,
    pre_aggregate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Hash-partition by ``keys``, using enough partitions that their size does not grow with the source.

    Spark only applies map-side aggregation before shuffles that it inserts itself. Skewed keys, which exceed one
    partition's share of a sample, therefore go through ``pre_aggregate`` first. This is the reduction that the caller
    applies next; it must preserve the columns and be safe to apply twice. If the source is small, or is skewed and
    ``pre_aggregate`` is not given, ``df`` is returned unchanged and the shuffle is left to Spark.
    """
    if source_bytes <= SMALL_SOURCE_BYTES:
        return df
    default_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(default_partitions, math.ceil(source_bytes / SORT_TASK_BYTES))
    key_hash = F.xxhash64(*keys)
    sample = df.select(key_hash.alias("key")).sample(
        min(1.0, _SAMPLE_BYTES / source_bytes), seed=0
    )
    # There cannot be more keys exceeding one partition's share than there are partitions.
    top_counts = dict(
        sample.rollup("key").count().orderBy(F.desc("count")).head(partitions + 1)
    )
    total = top_counts.pop(None, 0)
    skewed_keys = [
        key
        for key, count in top_counts.items()
        if count * (partitions if pre_aggregate else default_partitions) > total
    ]
    if not total or (skewed_keys and not pre_aggregate):
        return df
    if skewed_keys:
        is_skewed = key_hash.isin(skewed_keys)
        df = df.where(~is_skewed).unionByName(pre_aggregate(df.where(is_skewed)))
    return df.repartition(partitions, *keys)
