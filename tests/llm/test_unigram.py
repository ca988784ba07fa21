import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from fairweather.llm.queries import piece_round_trip
from fairweather.llm.trie import DoubleArrayTrie
from fairweather.llm.unigram import (
    UnigramModel,
    Vocabulary,
    decode_ids,
    encode_and_verify,
    encode_texts,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    sample_rows,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    data_dir,
    create_df,
    physical_plan,
    collect_rows,
)

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# Piece types in a SentencePiece model file.
NORMAL, UNKNOWN, BYTE = 1, 2, 6


def build_unigram_model_bytes(
    scores: dict[str, float], byte_fallback: bool = True
) -> bytes:
    """Build a synthetic, whitespace-preserving unigram model in protobuf wire format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(encode_piece(text, score, NORMAL) for text, score in scores.items()),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)
    ]
    return (
        b"".join(pieces)
        + encode_field(2, bytes([0x98, 0x02, byte_fallback]))
        + encode_field(3, b"\x20\x00")
    )


def encoded(model: UnigramModel, texts: list[str]) -> list[list[int]]:
    return [
        ids
        for chunk in model.encode(pa.array(texts, pa.string()))
        for ids in chunk.to_pylist()
    ]


@settings(deadline=None, database=None)
@given(
    st.sets(
        st.binary(min_size=1, max_size=3) | st.text("ab", min_size=1).map(str.encode)
    ),
    st.binary(max_size=2),
)
def test_trie_prefix_search_matches_brute_force(keys, suffix):
    key_ids = {key: key_id for key_id, key in enumerate(keys)}
    trie = DoubleArrayTrie(key_ids)
    for text in (key + suffix for key in [b"", *keys]):
        expected = sorted(
            [0, 1 + len(key), key_ids[key]] for key in keys if text.startswith(key)
        )
        data = np.frombuffer(b"?" + text + b"ab", np.uint8)
        assert (
            trie.prefixes(data, np.array([1]), np.array([1 + len(text)])).T.tolist()
            == expected
        )


def test_chooses_optimal_segmentation_over_greedy_match():
    scores = {"▁": -1.0, "▁ab": -2.0, "▁a": -2.0, "bc": -1.0, "c": -5.0, "b": -5.0}
    assert encoded(
        UnigramModel(build_unigram_model_bytes(scores)), ["abc", "ab é"]
    ) == [[3, 4], [2, 1, 7 + 0xC3, 7 + 0xA9]]
    assert encoded(
        UnigramModel(build_unigram_model_bytes(scores, byte_fallback=False)), ["ab é"]
    ) == [[2, 1, 0]]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("▁abé.\n", min_size=1, max_size=4),
        st.integers(-20, -1),
        min_size=1,
        max_size=30,
    ),
    st.lists(st.text(" abé.\n日", max_size=20)),
    st.booleans(),
)
def test_token_ids_match_sentencepiece_including_ties(scores, texts, byte_fallback):
    model_bytes = build_unigram_model_bytes({"▁": -3} | scores, byte_fallback)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    assert encoded(UnigramModel(model_bytes), texts) == list(
        map(reference.encode, texts)
    )


def test_large_vocabulary_matches_sentencepiece_on_sample_corpus():
    piece_ids = Vocabulary(
        Path(tokenizer_file(SENTENCEPIECE_MODEL_FILE)).read_bytes()
    ).piece_ids
    model_bytes = build_unigram_model_bytes(
        {
            piece.decode().replace(" ", "▁"): -rank.bit_length()
            for piece, rank in piece_ids.items()
        }
    )
    texts = [text for (text,) in sample_rows("documents", "text", scale="sf0.001")]
    assert encoded(UnigramModel(model_bytes), texts) == SentencePieceProcessor(
        model_proto=model_bytes
    ).encode(texts)


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("rules", ["nmt_nfkc", "nmt_nfkc_cf"])
def test_encode_and_decode_with_normalisation_match_sentencepiece(rules, byte_fallback):
    vocab_entries = list(
        Vocabulary(
            Path(tokenizer_file(SENTENCEPIECE_MODEL_FILE)).read_bytes()
        ).piece_ids.items()
    )
    scores = {
        piece.decode().replace(" ", "▁"): -rank.bit_length()
        for piece, rank in vocab_entries
        if piece.isascii()
    }
    defaults = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": True,
    }
    normaliser = SentencePieceNormalizer(
        rule_name=rules, **defaults
    ).serialized_model_proto()
    model_bytes = build_unigram_model_bytes(scores, byte_fallback) + normaliser
    model = UnigramModel(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    texts = [
        text or ""
        for _, text in sample_rows("documents", "doc_id", "text", scale="sf0.001")
        + make_edge_case_documents()
    ]
    texts.append("  ﬁ ①\n\n日本 ")
    ids = encoded(model, texts)
    assert ids == reference.encode(texts) and reference.decode(ids[-1]).startswith(
        "fi 1 "
    )
    decoded = model.vocabulary.decode(pa.array(ids, pa.list_(pa.int32())))
    assert pa.chunked_array(decoded).to_pylist() == reference.decode(ids)


def test_sample_corpus_scores_match_reference_viterbi(spark):
    reference = SentencePieceProcessor(
        model_file=tokenizer_file(SENTENCEPIECE_MODEL_FILE)
    )
    special_token_checks = (
        reference.is_unknown,
        reference.is_control,
        reference.is_byte,
    )
    normal_ids = (
        n
        for n in range(len(reference))
        if not any(check(n) for check in special_token_checks)
    )
    scores = {reference.id_to_piece(n): reference.get_score(n) for n in normal_ids}
    unknown_score = min(scores.values()) - 10
    max_piece_len = max(map(len, scores))

    def compute_viterbi_score(text: str) -> float:
        best = [0.0]
        for stop in range(1, len(text) + 1):
            candidates = (
                best[n] + scores[text[n:stop]]
                for n in range(stop)[-max_piece_len:]
                if text[n:stop] in scores
            )
            best.append(max([best[-1] + unknown_score, *candidates]))
        return best[-1]

    def get_token_score(token_id: int) -> float:
        piece = reference.id_to_piece(token_id)
        return (
            unknown_score * (piece[3] not in "89AB")
            if reference.is_byte(token_id)
            else scores[piece]
        )

    actual = [
        (n, sum(map(get_token_score, ids), 0.0))
        for n, ids, *_ in collect_rows(piece_round_trip(spark, data_dir("sf0.001")))
    ]
    texts = sample_rows("documents", "doc_id", "text", scale="sf0.001")
    assert sorted(actual) == sorted(
        (n, compute_viterbi_score(reference.normalize(text))) for n, text in texts
    )


@pytest.mark.parametrize(
    "rows", [[*make_edge_case_documents(), (1, generate_text(1, 1000) * 500)], []]
)
def test_round_trips_edge_case_documents(spark, rows):
    model_path = tokenizer_file(SENTENCEPIECE_MODEL_FILE)
    decoded_df = decode_ids(
        encode_texts(with_conflicting_columns(documents(spark, rows)), model_path),
        model_path,
    )
    expected = [(doc_id, text or "", bool(text)) for doc_id, text in rows]
    assert_rows_equal(
        decoded_df.selectExpr("doc_id", "decoded", "size(ids) > 0"), expected
    )
    verified_df = encode_and_verify(
        with_conflicting_columns(documents(spark, rows)), model_path
    )
    assert_rows_equal(
        verified_df.select("doc_id", "ids", "round_trip"),
        decoded_df.selectExpr("doc_id", "ids", "true AS round_trip"),
    )


def test_verification_encodes_once_and_flags_lossy_round_trip(spark, tmp_path):
    (tmp_path / "tiny.model").write_bytes(
        build_unigram_model_bytes({"▁": -1.0, "a": -1.0}, byte_fallback=False)
    )
    verified_df = encode_and_verify(
        documents(spark, [(1, "a"), (2, "aé")]), str(tmp_path / "tiny.model")
    )
    assert physical_plan(verified_df, "simple").count("verified_ids") == 1
    assert_rows_equal(
        verified_df.drop("text"), [(1, [1, 2], True), (2, [1, 2, 0], False)]
    )


def test_decodes_special_and_invalid_ids(spark):
    # Synthetic inputs: control tokens around "▁t" and "in", out-of-range ids, and a truncated UTF-8 sequence.
    id_lists = [[1, 261, 262, 261, 2], None, [], [261, None, -5, 32000], [3 + 0xC3]]
    decoded_df = decode_ids(
        create_df(spark, "ids array<int>", [(ids,) for ids in id_lists]),
        tokenizer_file(SENTENCEPIECE_MODEL_FILE),
    )
    assert [text for _, text in collect_rows(decoded_df)] == [
        "tin t",
        "",
        "",
        "t ⁇  ⁇  ⁇ ",
        "\ufffd",
    ]


def test_sentencepiece_decodes_encoded_sample_corpus(spark):
    reference = SentencePieceProcessor(
        model_file=tokenizer_file(SENTENCEPIECE_MODEL_FILE)
    )
    rows = collect_rows(piece_round_trip(spark, data_dir("sf0.001")))
    assert all(
        n_tokens == len(ids) and round_trip for _, ids, n_tokens, round_trip in rows
    )
    texts = sample_rows("documents", "doc_id", "text", scale="sf0.001")
    assert_rows_equal(
        [(doc_id, reference.decode(ids)) for doc_id, ids, *_ in rows], texts
    )
