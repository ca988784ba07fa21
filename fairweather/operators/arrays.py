"""Conversions between Arrow batches and NumPy, for the few operations that built-in expressions do not cover."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_MAX_CHUNK_CELLS = 1 << 18


def as_numpy(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    return table.column(column).to_numpy(zero_copy_only=False)


def as_matrix(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    """Convert a column of equal-length double arrays to a matrix. Null elements become NaN."""
    return (
        pc.list_flatten(table.column(column))
        .to_numpy(zero_copy_only=False)
        .reshape(len(table), -1)
    )


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. Inverse of ``as_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def sort_table(table: pa.Table, columns: Sequence[str]) -> pa.Table:
    """Sort a table in Spark's default order: ascending, nulls first."""
    return table.sort_by(
        [(name, "ascending") for name in columns], null_placement="at_start"
    )


def row_chunks(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Split a matrix's rows into slices small enough to fit in the CPU cache."""
    chunk_size = max(1, _MAX_CHUNK_CELLS // max(1, num_columns))
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def rebatch_as_tables(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.Table]:
    """Regroup a partition's batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffer = None
    for batch in filter(len, batches):
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while len(buffer) >= batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer:
        yield buffer


def append_batch_columns(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Sequence[pa.Array]], ddl: str
) -> DataFrame:
    """Append the columns that ``batch_fn`` returns for each Arrow batch. ``ddl`` declares their schema."""
    schema = StructType([*df.schema, *StructType.fromDDL(ddl)]).toNullable()

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                [*batch.columns, *batch_fn(batch)], names=schema.names
            )

    return df.mapInArrow(append_columns, schema)


def sum_over_rows(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum fixed-shape arrays, such as normal equations, element-wise: first within each partition, then across partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(batch_fn, filter(len, batches)), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_sum[nonzero_indices]}
        )

    sums = (
        df.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[as_numpy(sums, "cell")] = as_numpy(sums, "sum(value)")
    return total
