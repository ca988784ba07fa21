"""Reader for the corpus tables, stored as Parquet under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from fairweather.operators.columns import require_columns

# Columns that the operators require. Extra columns are allowed.
REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "toxic"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` (a file or directory) and check that the required columns exist."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/{table}.parquet"),
        REQUIRED_COLUMNS[table],
        table,
    )
