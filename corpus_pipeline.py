"""Four-stage pipeline from raw documents to packed training sequences: ``python corpus_pipeline.py DATA OUT``.

Each stage consumes the output of the previous one. All but the last preserve their input columns, regardless of
name. Every stage accepts full texts of any length and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fairweather.llm import queries
from fairweather.llm.packing import pack_chunks
from fairweather.llm.simhash import drop_near_duplicates
from fairweather.llm.suffix_dedup import deduplicate_substrings
from fairweather.llm.tables import read_table
from fairweather.session import build_session
from fairweather.sources.scratch import IterationMaterializer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows get the same classification. No columns are added or modified.
    Empty input produces empty output.
    """
    return queries.toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each group.

    Texts with no words form a single group, as do identical rows. No columns are added or modified. Empty input
    produces empty output.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings that also occur in a document with a smaller id, and drop documents left empty as a result.

    Null and empty input texts are kept, as are rows with duplicate ids. Only ``text`` and ``n_chars`` are modified.
    Empty input produces empty output.
    """
    return deduplicate_substrings(docs, queries.MIN_REPEAT_BYTES)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks and assign each chunk a sequence and an offset.

    A null or empty text yields only its end token id, and duplicate rows are all packed. Other columns are dropped.
    Empty input produces empty output.
    """
    return pack_chunks(queries.build_training_chunks(docs), queries.SEQUENCE_CAPACITY)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_copies),
    ("suffix_array_dedup", cut_repeats),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    materializer = IterationMaterializer()
    for _, stage in STAGES:
        docs = materializer.store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack the documents of a data folder."
    )
    parser.add_argument("data_dir")
    parser.add_argument("out", help="a new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.out)
