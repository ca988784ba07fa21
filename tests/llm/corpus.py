"""Small test corpora. All texts here are synthetic."""

import os
import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import data_dir, create_df

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ser",
    "tu",
    "én",
    "straß",
    "on",
    "vi",
    "qua",
    "the",
    "ing",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c",
    "one",
    "One  TWO",
    "  padded, with\u00a0odd \u3000 spaces\u2028 and\x1c controls\x00 \n\n",
    "it's  they'll 'S a.b,c ... 3.14, 1,000 <|endoftext|> x<|endoftext|>. <|startoftext|>",
    "ΟΔΟΣ İstanbul e\u0301 \u0301 ▁marker 日本語のテキスト。 한글 \U0001f642\U0001f9ec \ufeff \ufffd",
    "a" * 3000,
    "ab" * 700,
]

# The operators' output and intermediate column names, added as extra input columns to test for name collisions.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "shard",
    "slot",
    "part",
    "block",
    "bucket",
    "digest",
    "fingerprint",
    "score",
    "rank",
    "kept",
    "spans",
    "ids",
    "length",
    "offset",
    "licence",
    "dice",
    "bigrams",
    "toxic",
    "rows_before",
    "query_id",
    "a.b c",
)

# Disable AQE partition coalescing so that a small table stays spread over many partitions.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return (id, text) rows with null, empty, unusual and long texts, duplicate rows, and null, duplicate and extreme ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (1100, generate_text(1100, 60_000)),
        *[(1101, generate_text(1101, 40))] * 3,
        (1102, generate_text(1102, 30)),
        (1102, generate_text(1103, 30)),
        (None, generate_text(1104, 30)),
        (None, generate_text(1101, 40)),
        (None, None),
        (-(2**63), generate_text(1105, 20)),
        (2**63 - 1, generate_text(1105, 20)),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows).repartition(3)


def create_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "double"
) -> DataFrame:
    return create_df(
        spark, f"vec_id bigint, embedding array<{element_type}>", rows
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def sample_rows(table_name: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
