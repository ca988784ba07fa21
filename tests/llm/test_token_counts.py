import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fairweather.llm import encoders
from fairweather.llm.__main__ import main
from fairweather.llm.queries import document_token_counts
from fairweather.llm.token_counts import count_tokens, tokenizer_version
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    sample_rows,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 \u180e  \u3000.,'!aZs1éßΣİ\u0301日한\U0001f642",
    "'ll",
    "<|endoftext|>",
]


@cache
def library(name: str):
    if name == PIECES:
        return SentencePieceProcessor(model_file=tokenizer_file(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name: str) -> encoders.Encoder:
    return encoders.get_encoder_class(name)(Path(tokenizer_file(name)).read_bytes())


def encode_texts(by: encoders.Encoder, texts: list[str]) -> list[list[int]]:
    return [
        ids
        for chunk in by.encode(pa.array(texts, pa.string()))
        for ids in chunk.to_pylist()
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.sampled_from(" \n."), max_size=30).map(
            "".join
        )
    )
)
def test_per_word_encoding_matches_whole_text_encoding(name, texts):
    assert encoder(name).cuts_texts
    assert encode_texts(encoder(name), texts) == list(map(library(name), texts))


def test_small_chunks_and_full_cache_do_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(encoders, "_PORTION_BYTES", 500)
    monkeypatch.setattr(encoders, "_MEMO_BYTES", 4000)
    monkeypatch.setattr(encoders, "_PAGE_BYTES", 1000)
    texts = [generate_text(seed, seed) for seed in range(90)]
    assert encode_texts(encoder(BYTES), texts) == list(map(library(BYTES), texts))


def test_context_dependent_tokenizer_encodes_without_splitting():
    config = json.loads(Path(tokenizer_file(BYTES)).read_bytes())
    config["normalizer"] = {"type": "Prepend", "prepend": "!"}
    assert encode_texts(
        encoders.JsonEncoder(json.dumps(config).encode()), ["a b."]
    ) == [library(BYTES)("!a b.")]


@pytest.mark.parametrize("name", [BYTES, PIECES])
def test_counts_tokens_in_edge_case_documents(spark, tmp_path, name):
    rows = make_edge_case_documents()
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)),
        tokenizer_file(name),
        str(tmp_path),
    )
    assert_rows_equal(
        counts_df,
        [
            (n, len((text or "").encode()), len(library(name)(text or "")))
            for n, text in rows
        ],
    )


def test_encodes_and_appends_only_distinct_cache_misses(spark, tmp_path):
    def get_counts_and_cache_size(texts, name=BYTES, **options):
        df = count_tokens(
            documents(spark, enumerate(texts)),
            tokenizer_file(name),
            str(tmp_path),
            **options,
        )
        return [
            row.n_tokens for row in df.orderBy("doc_id").collect()
        ], spark.read.parquet(str(tmp_path)).count()

    # Seed the cache with duplicate entries holding a fake count, to verify that cached values are reused.
    seed_df = spark.range(2).selectExpr(
        "unhex(sha2('known', 256)) AS digest", "777L AS n_tokens"
    )
    seed_df.write.parquet(
        f"{tmp_path}/tokenizer_version={tokenizer_version(tokenizer_file(BYTES))}"
    )
    assert get_counts_and_cache_size(["known", "a b", "a b", None, ""]) == (
        [777, 2, 2, 0, 0],
        4,
    )
    assert get_counts_and_cache_size([" known ", "a b"], normalised="trim(text)") == (
        [777, 2],
        4,
    )
    assert get_counts_and_cache_size(["known"], WORDS) == ([1], 5)


def test_cli_persists_cache_and_handles_multi_megabyte_text(spark, tmp_path):
    rows = [(1, generate_text(1, 1000) * 400), (2, "short")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [(n, len(library("byte_bpe_50k.json")(text))) for n, text in rows]
    for run in ("first", "second"):
        main(
            [
                "document_token_counts",
                str(tmp_path),
                f"{tmp_path}/{run}",
                "--cache-dir",
                f"{tmp_path}/cache",
            ]
        )
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/{run}").select("doc_id", "n_tokens"),
            expected,
        )
        assert spark.read.parquet(f"{tmp_path}/cache").count() == 2


def test_empty_table(spark, tmp_path):
    assert (
        count_tokens(documents(spark, []), tokenizer_file(BYTES), str(tmp_path)).count()
        == 0
    )


def test_sample_corpus_matches_reference_tokenizer(spark):
    rows = sample_rows("documents", "doc_id", "text", scale="sf0.001")
    counts = [(n, len(text.encode()), len(library(BYTES)(text))) for n, text in rows]
    assert_rows_equal(
        document_token_counts(spark, data_dir("sf0.001")),
        [(*row, row[2] > 1024) for row in counts],
    )
