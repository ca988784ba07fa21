"""Queries that run each operator on its full input table in a data directory, using production settings."""

import os

from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.expressions import named_columns
from fairweather.llm.ball_tree import quantise, top_inner_products
from fairweather.llm.conversations import repair_conversations
from fairweather.llm.curve_search import nearest_by_cosine
from fairweather.llm.language_model import score_texts
from fairweather.llm.licences import scan_licences
from fairweather.llm.merkle import (
    Manifest,
    build_manifest,
    find_changed_documents,
    has_manifest,
    read_manifest,
    verify_documents,
    write_manifest,
)
from fairweather.llm.packing import Capacity, chunk_documents, pack_chunks
from fairweather.llm.sharding import plan_shards
from fairweather.llm.simhash import near_duplicate_groups
from fairweather.llm.suffix_dedup import remove_duplicate_spans
from fairweather.llm.tables import read_table
from fairweather.llm.token_counts import count_tokens
from fairweather.llm.toxicity import ToxicityModel, train_toxicity
from fairweather.llm.unigram import encode_and_verify
from fairweather.sources.scratch import create_scratch_folder

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_REPEAT_BYTES = 50
SEQUENCE_CAPACITY = Capacity(tokens=4096)

# Hold out 20% of the documents from training to evaluate the toxicity model.
_HELD_OUT = "(crc32(string(doc_id)) % 5 <=> 0)"


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        *named_columns(fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"),
        "component_id",
    )


def toxicity_model(
    spark: SparkSession, data_dir: str, prior: float | None = None
) -> ToxicityModel:
    """Train the toxicity model, excluding the held-out documents."""
    docs, labels = (
        read_table(spark, data_dir, table).where(f"NOT {_HELD_OUT}")
        for table in ("documents", "labels")
    )
    return train_toxicity(docs, labels, prior)


def toxicity_scores(
    spark: SparkSession, data_dir: str, prior: float | None = None
) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id",
        toxicity_model(spark, data_dir, prior).score(docs["text"]).alias("score"),
    )
    return scored.select(
        "doc_id",
        *named_columns(
            held_out=_HELD_OUT, score="score", predicted="int(score >= 0.5)"
        ),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, along with the best match."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 40 shards balanced by byte size, with each document's shard, slot and text checksum.

    ``grown_shard`` (the assignment after adding one shard) is left null, since adding a shard moves every boundary.
    """
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "crc32(coalesce(text, '')) text_crc32"
    )
    assignment_cols = named_columns(
        law="'bytes'", shard="shard", slot="slot", grown_shard="int(NULL)"
    )
    return plan_shards(docs, shards=40).select(
        "doc_id", "size", "text_crc32", *assignment_cols
    )


def exact_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 inner products for every 100th id, using embeddings quantised at scale 1024."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"), scale=1024)
    return top_inner_products(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag those over 1024 tokens. Uses an empty cache by default."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = _tokenizer("byte_bpe_50k.json", tokenizer_dir)
    counts = count_tokens(
        docs, tokenizer_path, cache_dir or create_scratch_folder(spark)
    )
    return counts.select("*", *named_columns(over_limit="n_tokens > 1024"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 approximate nearest neighbours by cosine similarity for every 50th id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_by_cosine(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether the ids decode to the original text."""
    model_path = _tokenizer("piece_bpe_32k.model", tokenizer_dir)
    encoded = encode_and_verify(read_table(spark, data_dir, "documents"), model_path)
    return encoded.select(
        "doc_id", "ids", *named_columns(n_tokens="size(ids)"), "round_trip"
    )


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document, append the end token (id 1), and split the ids into chunks that fit in a sequence."""
    return chunk_documents(
        docs,
        _tokenizer("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
        max_tokens=SEQUENCE_CAPACITY.tokens,
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the packed 4096-token sequences, with a checksum instead of its token ids."""
    chunks = build_training_chunks(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_chunks(
        chunks.select("*", *named_columns(ids_crc32="crc32(ids)")).drop("ids"),
        SEQUENCE_CAPACITY,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and spans each document duplicates from earlier ones, and hash the remaining text."""
    deduplicated = remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        MIN_REPEAT_BYTES,
    )
    size_expr = "bigint(coalesce(octet_length(text), 0))"
    removal_cols = named_columns(
        n_removed=f"{size_expr} - length(kept)", n_spans="bigint(size(spans))"
    )
    return deduplicated.select(
        "doc_id",
        *named_columns(n_bytes=size_expr),
        *removal_cols,
        *named_columns(kept_sha256="sha2(kept, 256)"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model (90% training split) and a unigram baseline."""
    held_out = "(crc32(string(doc_id)) % 10 <=> 0)"
    scores = score_texts(
        read_table(spark, data_dir, "documents"), training=f"NOT {held_out}"
    ).scores
    return scores.select(
        "doc_id", *named_columns(held_out=held_out), *scores.columns[1:]
    )


def repaired_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make user and assistant roles alternate."""
    return repair_conversations(read_table(spark, data_dir, "conversations")).turns


def document_proofs(
    spark: SparkSession,
    data_dir: str,
    manifest_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Return the Merkle root of all documents and an inclusion proof for each one."""
    docs = read_table(spark, data_dir, "documents")
    return verify_documents(docs, _manifest(docs, manifest_dir, root))


def document_changes(
    spark: SparkSession, data_dir: str, manifest_dir: str
) -> DataFrame:
    """Return the documents added, removed or modified since the manifest was written."""
    return find_changed_documents(
        read_table(spark, data_dir, "documents"), read_manifest(spark, manifest_dir)
    )


def _manifest(docs: DataFrame, manifest_dir: str | None, root: str | None) -> Manifest:
    """Load the manifest from ``manifest_dir``, first creating it from ``docs`` if missing and no ``root`` is given."""
    spark = docs.sparkSession
    if not manifest_dir:
        if root:
            raise ValueError("A root can only be checked against a stored manifest")
        return build_manifest(docs)
    if not root and not has_manifest(spark, manifest_dir):
        write_manifest(build_manifest(docs), manifest_dir)
    return read_manifest(spark, manifest_dir, root)


def _tokenizer(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
