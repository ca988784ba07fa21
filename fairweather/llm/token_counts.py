"""Token counts cached by content hash, so that each distinct text is encoded only once per tokenizer."""

import hashlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairweather.functions.expressions import named_columns
from fairweather.llm.encoders import get_encoder_class, broadcast_vocabulary
from fairweather.operators.columns import derive_columns
from fairweather.operators.joins import join_summary
from fairweather.sources.filesystem import FileSystem
from fairweather.sources.scratch import materialize, materialized


def tokenizer_version(path: str) -> str:
    """Hash the tokenizer file and its library version, the only inputs besides the text that affect a token count."""
    return hashlib.sha256(
        get_encoder_class(path).library.encode() + Path(path).read_bytes()
    ).hexdigest()


def count_tokens(
    docs: DataFrame, tokenizer_path: str, cache_dir: str, normalised: str = "text"
) -> DataFrame:
    """Return one row per input row, with ``doc_id`` and the ``n_bytes`` and ``n_tokens`` of its normalised text.

    Counts are cached by the SHA-256 of that text and the tokenizer version. Each distinct uncached text is encoded
    once, and its count is appended to the cache. Null text is treated as empty. Ids may be null or duplicated. Long
    texts are not truncated, other columns are ignored, and empty input returns no rows.

    Args:
        tokenizer_path: A ``tokenizers`` ``.json`` or ``sentencepiece`` ``.model`` file. No special tokens are added.
        cache_dir: An append-only Parquet table. Duplicate entries are harmless.
        normalised: SQL expression for the text to count, such as ``trim(text)``. Texts that normalise to the same
            value share a cache entry.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir}/tokenizer_version={tokenizer_version(tokenizer_path)}"
    texts = docs.select("doc_id", *named_columns(text=f"coalesce({normalised}, '')"))
    texts = derive_columns(texts, digest="unhex(sha2(text, 256))")
    digests = materialize(
        texts.select(
            "doc_id", "digest", *named_columns(n_bytes="bigint(octet_length(text))")
        )
    )

    unique_digests = digests.groupBy("digest").agg(*named_columns(doc_id="min(doc_id)"))
    with materialized(
        spark,
        unique_digests.join(
            _read_cached_counts(spark, cache_path), "digest", "left_anti"
        ),
    ) as misses:
        if not misses.isEmpty():
            _encode(_get_uncached_texts(misses, texts), tokenizer_path).write.mode(
                "append"
            ).parquet(cache_path)
    return join_summary(
        digests, _read_cached_counts(spark, cache_path), ["digest"]
    ).select("doc_id", "n_bytes", "n_tokens")


def _read_cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    paths = [cache_path] if FileSystem(spark, cache_path).exists(cache_path) else []
    return (
        spark.read.schema("digest binary, n_tokens bigint")
        .parquet(*paths)
        .dropDuplicates(["digest"])
    )


def _get_uncached_texts(misses: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one text per cache miss. The join key includes ``doc_id`` to avoid skew from duplicate texts."""
    join_key = named_columns(key="struct(digest, doc_id)")
    return (
        texts.select(*join_key, "text")
        .join(misses.select(*join_key), "key", "left_semi")
        .dropDuplicates(["key"])
    )


def _encode(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    get_encoder = broadcast_vocabulary(
        texts.sparkSession, get_encoder_class(tokenizer_path), tokenizer_path
    )

    @F.arrow_udf("bigint")
    def token_count(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [ids.value_lengths() for ids in get_encoder().encode(batch)]
        ).cast(pa.int64())

    return texts.select("key.digest", token_count("text").alias("n_tokens"))
