"""DataFrame helpers shared by several operators: column pass-through, sampling and running totals."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fairweather.functions.expressions import named_columns, quoted
from fairweather.llm.buffers import lengths_to_offsets
from fairweather.operators.arrays import as_numpy
from fairweather.operators.columns import derive_columns
from fairweather.sources.scratch import materialize


def nest_row(df: DataFrame, **temp_exprs: str) -> DataFrame:
    """Nest the input columns in a ``row`` struct so their names cannot collide with the ``temp_exprs`` columns."""
    return df.select(*named_columns(row="struct(*)", **temp_exprs))


def unnest_row(df: DataFrame, **result_exprs: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_exprs``, which replace columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_exprs
    ]
    return df.select(
        *(f"row.{quoted(name)}" for name in passthrough_cols),
        *named_columns(**result_exprs),
    )


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by hashing the unique column ``key_col``.

    A pre-filter keeps about twice that many rows, so the cost of the final selection does not grow with the task count.
    """
    hash_expr = f"pmod(xxhash64({key_col}, 'sample'), {1 << 62})"
    fraction = min(1.0, (2 * max_rows + 100) / max(1, df.count()))
    return (
        df.where(f"{hash_expr} < {int(fraction * (1 << 62))}")
        .orderBy(F.expr(hash_expr))
        .limit(max_rows)
    )


class RunningTotals(NamedTuple):
    rows: DataFrame
    row_count: int
    amount: int


def running_totals(
    df: DataFrame, order: Sequence[str], amount_col: str
) -> RunningTotals:
    """Add ``rows_before`` and ``amount_before``: the row count and sum of ``amount_col`` over all preceding rows.

    Rows are range-partitioned by the ``order`` expressions, and each partition computes local prefix sums. The result
    is materialized to pin the partitioning. Only one total per partition is collected and broadcast. Tied rows have no
    guaranteed order and are distributed across partitions by their input partition id.
    """

    def add_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = total = 0
        for batch in batches:
            prefix_sums = total + lengths_to_offsets(as_numpy(batch, amount_col))
            numbered = batch.append_column(
                "rows_before", pa.array(count + np.arange(len(batch)))
            )
            yield numbered.append_column("amount_before", pa.array(prefix_sums[:-1]))
            count, total = count + len(batch), prefix_sums[-1]

    sort_keys = [F.expr(key) for key in order]
    partitioned = df.withColumn("part", F.spark_partition_id()).repartitionByRange(
        *sort_keys, "part"
    )
    ordered = partitioned.sortWithinPartitions(*sort_keys).withColumn(
        "part", F.spark_partition_id()
    )
    schema = StructType(
        [
            *ordered.schema,
            *StructType.fromDDL("rows_before bigint, amount_before bigint"),
        ]
    )
    local_sums = materialize(ordered.mapInArrow(add_prefix_sums, schema))

    partition_totals = (
        local_sums.groupBy("part")
        .agg(*named_columns(rows="count(*)", amount=f"sum({amount_col})"))
        .toArrow()
        .sort_by("part")
    )
    row_offsets = lengths_to_offsets(as_numpy(partition_totals, "rows"))
    amount_offsets = lengths_to_offsets(as_numpy(partition_totals, "amount"))
    partition_offsets = pa.table(
        {
            "part": partition_totals["part"],
            "first_row": row_offsets[:-1],
            "first_amount": amount_offsets[:-1],
        }
    )
    global_sums = derive_columns(
        local_sums.join(
            F.broadcast(df.sparkSession.createDataFrame(partition_offsets)), "part"
        ),
        rows_before="first_row + rows_before",
        amount_before="first_amount + amount_before",
    )
    return RunningTotals(
        global_sums.drop(*partition_offsets.column_names),
        int(row_offsets[-1]),
        int(amount_offsets[-1]),
    )
