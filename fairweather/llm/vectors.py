"""Shared helpers for embedding similarity search."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fairweather.functions.expressions import named_columns


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid embeddings and deduplicate by ``vec_id``, keeping the minimum ``embedding``.

    A row is invalid if its id or embedding is null, or if any component is null, infinite or NaN.
    """
    valid_df = df.where(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('inf'))"
    )
    return valid_df.groupBy(*named_columns(vec_id="bigint(vec_id)")).agg(
        *named_columns(embedding="min(embedding)")
    )


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and the maximum vector length (at least 1)."""
    return tuple(
        vectors.selectExpr("count(*)", "greatest(1, max(size(embedding)))").first()
    )


def to_padded_matrix(
    batch: pa.Table | pa.RecordBatch, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert the ``embedding`` column to a matrix, right-padding shorter vectors with zeros."""
    matrix = np.zeros((len(batch), width), dtype)
    lengths = np.asarray(pc.list_value_length(batch["embedding"]))
    matrix[np.arange(width) < lengths[:, None]] = np.asarray(
        pc.list_flatten(batch["embedding"])
    )
    return matrix


def top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring matches per query, ranked from 1 with ties broken by the smaller id.

    Each task keeps only its local top k before the shuffle.
    """
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return matches.selectExpr("query_id", rank_expr, "vec_id", "score").where(
        f"rank <= {k}"
    )
