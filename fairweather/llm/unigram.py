"""SentencePiece encoding and decoding with the unigram model (Kudo, "Subword Regularization")."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairweather.llm.buffers import (
    to_byte_buffer,
    lengths_to_offsets,
    iter_chunk_slices,
    segment_positions,
)
from fairweather.llm.encoders import Encoder, broadcast_vocabulary
from fairweather.llm.trie import DoubleArrayTrie

# SentencePiece conventions: the whitespace marker, the decoded text of the unknown piece, and its score penalty
# relative to the lowest-scoring regular piece.
_MARKER = "▁"
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0

_PORTION_BYTES = 4 << 20
_CHUNK_IDS = 1 << 20
_CHUNK_CHARACTERS = 1 << 16


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``ids``, the segmentation of ``text`` with the highest sum of log scores.

    Texts are first normalised using the model's rules. Out-of-vocabulary characters fall back to their UTF-8 bytes; if
    the model has no byte pieces, a run of such characters becomes one unknown piece. With byte fallback and no
    normalisation, ``decode_ids`` restores every text exactly, even one that contains the whitespace marker. Ties
    between segmentations are broken in favour of the longer last piece.

    Null and empty texts produce no ids, and long texts are not truncated. Each row is encoded independently, including
    duplicates, so empty input returns no rows.
    """
    get_model = broadcast_vocabulary(docs.sparkSession, UnigramModel, model_path)

    @F.arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(get_model().encode(texts)))

    return docs.withColumn("ids", encode_batch(F.expr("string(text)")))


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from ``ids``.

    Whitespace markers become spaces, except for the one that the encoder prepends. Control pieces and null lists decode
    to the empty string. Null or out-of-range ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    get_vocabulary = broadcast_vocabulary(encoded.sparkSession, Vocabulary, model_path)

    @F.arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(get_vocabulary().decode(ids)))

    return encoded.withColumn("decoded", decode_batch("ids"))


def encode_and_verify(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode like ``encode_texts`` and add ``round_trip``, which is true if the ids decode to the original text.

    Null text is treated as empty. The ids are decoded in the worker that produced them, which avoids passing the ids
    and decoded text through Spark again.
    """
    get_model = broadcast_vocabulary(docs.sparkSession, UnigramModel, model_path)

    @F.arrow_udf("struct<ids: array<int>, round_trip: boolean>")
    def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
        ids = pa.concat_arrays(list(get_model().encode(texts)))
        decoded = pa.chunked_array(get_model().vocabulary.decode(ids), pa.string())
        matches_input = pc.equal(decoded, texts.fill_null("")).combine_chunks()
        return pa.StructArray.from_arrays([ids, matches_input], ["ids", "round_trip"])

    verified = encode_and_verify_batch(F.expr("string(text)"))
    return docs.withColumns(
        {"ids": verified["ids"], "round_trip": verified["round_trip"]}
    )


class Vocabulary:
    """The pieces of a SentencePiece model file, stored as their decoded bytes, and their log scores."""

    def __init__(self, content: bytes) -> None:
        self._model = model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.unknown_id = model.unk_id()
        self.prefix = b" " if model.normalize("a").startswith(_MARKER) else b""
        self.scores = [model.get_score(piece_id) for piece_id in range(len(model))]
        self.piece_ids: dict[bytes, int] = {}
        self.byte_ids: dict[int, int] = {}
        piece_bytes = [b""] * len(model)
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_unknown(piece_id):
                piece_bytes[piece_id] = _UNKNOWN_TEXT.encode()
            elif model.is_byte(piece_id):
                piece_bytes[piece_id] = bytes([int(piece.strip("<>"), 16)])
                self.byte_ids[piece_bytes[piece_id][0]] = piece_id
            elif not model.is_control(piece_id) and not model.is_unused(piece_id):
                piece_bytes[piece_id] = piece.replace(_MARKER, " ").encode()
                self.piece_ids[piece_bytes[piece_id]] = piece_id
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._can_keep_markers = bool(self.byte_ids) and 2 * _MARKER in model.normalize(
            "a  b"
        )

    def normalise(self, text: bytes) -> bytes:
        """Apply the model's normalisation rules and character map, using spaces in place of whitespace markers."""
        raw = text.decode(errors="replace")
        normalised = self._model.normalize(raw).replace(_MARKER, " ").encode()
        if (
            self._can_keep_markers
            and _MARKER in raw
            and normalised == self.prefix + raw.replace(_MARKER, " ").encode()
        ):
            return self.prefix + raw.encode()
        return normalised

    def decode(self, id_lists: pa.ListArray) -> Iterator[pa.StringArray]:
        """Decode each list of ids to text, yielding the results in chunks."""
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        for chunk in iter_chunk_slices(lengths_to_offsets(lengths), _CHUNK_IDS):
            ids = id_lists[chunk].flatten().fill_null(-1).to_numpy()
            valid_ids = np.where(
                (ids >= 0) & (ids < len(self._spellings)), ids, self.unknown_id
            )
            data, offsets = to_byte_buffer(self._spellings.take(valid_ids))
            texts = np.split(data, offsets[np.cumsum(lengths[chunk])[:-1]])
            yield pa.array(
                [
                    text.tobytes().removeprefix(self.prefix).decode(errors="replace")
                    for text in texts
                ]
            )


class UnigramModel(Encoder):
    """Finds the best segmentation of each word with the Viterbi algorithm, looking up pieces in a double-array trie."""

    def __init__(self, content: bytes) -> None:
        super().__init__()
        self.vocabulary = vocabulary = Vocabulary(content)
        self._trie = DoubleArrayTrie(vocabulary.piece_ids)
        self._byte_ids = np.array(
            [
                vocabulary.byte_ids.get(byte, vocabulary.unknown_id)
                for byte in range(256)
            ]
        )
        self._scores = np.array(vocabulary.scores)
        min_score = min(
            (self._scores[piece_id] for piece_id in vocabulary.piece_ids.values()),
            default=0.0,
        )
        self._scores[vocabulary.unknown_id] = min_score - _UNKNOWN_PENALTY
        self._breaks = np.zeros((256, 256), bool)
        self._breaks[:, list(b" \n.,")] = self._breaks[ord("\n")] = True
        for piece in vocabulary.piece_ids:
            self._breaks[list(piece[:-1]), list(piece[1:])] = False

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        texts = texts.cast(pa.binary()).fill_null(b"")
        for chunk in iter_chunk_slices(to_byte_buffer(texts)[1], _PORTION_BYTES):
            normalised = pa.array(
                map(self.vocabulary.normalise, texts[chunk].to_pylist()), pa.binary()
            )
            yield from map(self._merge_unknown_runs, super().encode(normalised))

    def _merge_unknown_runs(self, id_lists: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown ids. Runs can span words, so this is done after a text's ids are assembled."""
        if self.vocabulary.byte_ids:
            return id_lists
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        is_unknown = ids == self.vocabulary.unknown_id
        keep_mask = ~(is_unknown & np.roll(is_unknown, 1)) | (
            segment_positions(np.diff(offsets)) == 0
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets].astype(np.int32), ids[keep_mask]
        )

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        """Mark word boundaries whose byte pair occurs in no piece, since every segmentation must split there."""
        return self._breaks.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode words by recording each piece's id at its last byte, or one id per byte when using byte fallback."""
        data, offsets = to_byte_buffer(words)
        backpointers, best_ids = self._viterbi(data, offsets)
        ends = _piece_ends(backpointers, offsets)
        ids = np.full(len(data), -1, np.int32)
        ids[ends - 1] = best_ids[ends]
        if self.vocabulary.byte_ids:
            is_unknown = np.repeat(
                best_ids[ends] == self.vocabulary.unknown_id, ends - backpointers[ends]
            )
            ids[is_unknown] = self._byte_ids[data[is_unknown]]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(ids >= 0)[offsets].astype(np.int32), ids[ids >= 0]
        )

    def _viterbi(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each position, return the start and id of the last piece in the best segmentation of its word so far.

        Vectorised across words: each step evaluates all pieces that start at the same position within their word.
        """
        positions = segment_positions(np.diff(offsets))
        char_offsets = np.append(
            np.flatnonzero((data & 0xC0 != 0x80) | (positions == 0)), len(data)
        )
        char_order = np.argsort(positions[char_offsets[:-1]], kind="stable")
        best_scores, (backpointers, best_ids) = np.full(
            len(data) + 1, -np.inf
        ), np.zeros((2, len(data) + 1), np.int32)
        for chunk_start in range(0, len(char_order), _CHUNK_CHARACTERS):
            chunk = char_order[chunk_start : chunk_start + _CHUNK_CHARACTERS]
            pieces = self._pieces_at(
                data, offsets, char_offsets[chunk], char_offsets[chunk + 1]
            )
            for starts, ends, ids in np.hsplit(
                pieces, np.flatnonzero(np.diff(positions[pieces[0]])) + 1
            ):
                scores = self._scores[ids] + (
                    best_scores[starts] if positions[starts[0]] else 0
                )
                better = scores > best_scores[ends]
                ends = ends[better]
                best_scores[ends], backpointers[ends], best_ids[ends] = (
                    scores[better],
                    starts[better],
                    ids[better],
                )
        return backpointers, best_ids

    def _pieces_at(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the starts, ends and ids of the candidate pieces that begin at the given characters, in input order.

        A character with no single-character piece gets the unknown piece as a candidate.
        """
        matches = self._trie.prefixes(
            data, starts, offsets[np.searchsorted(offsets, starts, side="right")]
        )
        unmatched = np.delete(
            np.arange(len(starts)), matches[0, matches[1] == ends[matches[0]]]
        )
        pieces = np.hstack(
            [
                matches,
                [
                    unmatched,
                    ends[unmatched],
                    np.full(len(unmatched), self.vocabulary.unknown_id),
                ],
            ]
        )
        pieces = pieces.take(np.argsort(pieces[0], kind="stable"), axis=1)
        pieces[0] = starts[pieces[0]]
        return pieces


def _piece_ends(backpointers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Backtrack from the end of each word and return the end offsets of the pieces in its best segmentation."""
    is_end = np.zeros(len(backpointers), bool)
    word_starts = offsets[:-1]
    ends = offsets[1:]
    while (active := ends > word_starts).any():
        word_starts = word_starts[active]
        ends = ends[active]
        is_end[ends] = True
        ends = backpointers[ends]
    return np.flatnonzero(is_end)
