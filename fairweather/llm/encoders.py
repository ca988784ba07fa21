"""Tokenize text within a task, caching token ids so that each distinct word is encoded only once."""

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from fairweather.llm.buffers import to_binary_array, to_byte_buffer, iter_chunk_slices

ID_LISTS = pa.list_(pa.int32())

MAX_VOCABULARY_BYTES = 128 << 20
_PORTION_BYTES = 4 << 20
_CHUNK_WORDS = 4096
_MEMO_BYTES, _PAGE_BYTES = 48 << 20, 1 << 20
_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": ID_LISTS})


class Encoder(ABC):
    """Base encoder that splits text into words whose encoding is context-independent, and caches their token ids.

    Words repeat so often in natural text that this is many times faster than encoding the full text. The cache is
    cleared when it exceeds a fixed size.
    """

    def __init__(self) -> None:
        self._forget()

    @abstractmethod
    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over all bytes but the last, true where splitting after the byte preserves the token ids."""

    @abstractmethod
    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word."""

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text, in chunks of a few megabytes of input. Nulls are treated as empty."""
        for rows in iter_chunk_slices(to_byte_buffer(texts)[1], _PORTION_BYTES):
            data, offsets = to_byte_buffer(texts[rows])
            is_boundary = np.zeros(len(data) + 1, bool)
            is_boundary[1:-1] = self._word_ends(data)
            is_boundary[offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            words = to_binary_array(data, boundaries).dictionary_encode()
            ids = self._recall(words.dictionary).take(words.indices)
            yield pa.ListArray.from_arrays(
                ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
            )

    def _forget(self) -> None:
        self._memo = [pa.RecordBatch.from_pylist([], _CACHE_SCHEMA)]

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding and caching any misses."""
        if sum(page.nbytes for page in self._memo) > _MEMO_BYTES:
            self._forget()
        cache = pa.Table.from_batches(self._memo)
        # Build the hash table on the input words and probe it with the cache, since the smaller side is faster to hash.
        match_indices = pc.index_in(cache["word"], words)
        hit_indices = match_indices.drop_null().to_numpy()
        positions = np.full(len(words), -1)
        positions[hit_indices] = np.arange(len(hit_indices))
        new_words = words.filter(positions < 0)
        positions[positions < 0] = len(hit_indices) + np.arange(len(new_words))
        encoded = [
            self._encode_words(new_words.slice(start, _CHUNK_WORDS))
            for start in range(0, len(new_words), _CHUNK_WORDS)
        ]
        new_ids = pa.chunked_array(encoded, ID_LISTS).combine_chunks()
        self._remember(pa.record_batch([new_words, new_ids], _CACHE_SCHEMA))
        return pa.concat_arrays(
            [*cache["ids"].filter(match_indices.is_valid()).chunks, new_ids]
        ).take(positions)

    def _remember(self, entries: pa.RecordBatch) -> None:
        """Append entries to the cache. Only the last page is ever copied, which keeps memory overhead minimal."""
        if self._memo[-1].nbytes < _PAGE_BYTES:
            entries = pa.concat_batches([self._memo.pop(), entries])
        self._memo.append(entries)


# Tokenizer pipeline steps whose output is unaffected by splitting the text at JsonEncoder's word boundaries.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PLAIN_BYTES = {"type": "ByteLevel", "add_prefix_space": False}
_WORD_SPLITTERS = (
    _PLAIN_BYTES | {"use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


class JsonEncoder(Encoder):
    """Encoder for a ``tokenizers`` JSON file. It does not add special tokens, truncate or pad.

    Text is split only if that is known to be safe for every tokenizer step. Otherwise each text is treated as one word.
    """

    library = f"tokenizers {tokenizers.__version__}"

    def __init__(self, content: bytes) -> None:
        super().__init__()
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.cuts_texts = _supports_word_level_encoding(json.loads(content))

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        """Mark boundaries between a visible character and whitespace, or an ASCII letter and a period or comma."""
        is_visible = (data > 0x20) & (data < 0x7F)
        # Multi-byte UTF-8 characters with these lead bytes are never Unicode whitespace.
        is_visible[1:] |= ((data >= 0xC3) & (data <= 0xDF))[:-1]
        is_visible[2:] |= ((data == 0xE0) | (data >= 0xE4) & (data <= 0xEF))[:-2]
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_space = (data == ord(" ")) | (data == ord("\n"))
        is_punctuation = (data == ord(".")) | (data == ord(","))
        return (
            is_visible[:-1] & is_space[1:] | is_letter[:-1] & is_punctuation[1:]
        ) & self.cuts_texts

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            _decode_words(words), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], ID_LISTS)


def _decode_words(words: pa.BinaryArray) -> list[str]:
    return [word.decode(errors="replace") for word in words.to_pylist()]


def _supports_word_level_encoding(config: dict) -> bool:
    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return (
            config[stage].get(sequence_key, [config[stage]])
            if config.get(stage)
            else []
        )

    def matches_any(step: dict, *allowed_settings: dict) -> bool:
        return any(settings.items() <= step.items() for settings in allowed_settings)

    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        all(
            matches_any(step, *_LOCAL_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and matches_any(splitter, *_WORD_SPLITTERS)
        and all(matches_any(step, _PLAIN_BYTES) for step in remaining_steps)
        and not any(
            token["rstrip"] or set(token["content"]) & set(" \n.,")
            for token in config["added_tokens"]
        )
    )


class SentencePieceEncoder(Encoder):
    """Encoder for a ``sentencepiece`` model. It encodes each text whole and does not add BOS or EOS tokens."""

    library = f"sentencepiece {sentencepiece.__version__}"

    def __init__(self, content: bytes) -> None:
        super().__init__()
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        return np.zeros_like(data[1:], bool)

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        return pa.array(
            self._processor.encode(_decode_words(words), num_threads=1), ID_LISTS
        )


def get_encoder_class(path: str) -> type[JsonEncoder | SentencePieceEncoder]:
    """Return the encoder class for a tokenizer file, based on its extension."""
    if not path.endswith((".json", ".model")):
        raise ValueError(f"A tokenizer file must end in .json or .model: {path}")
    return JsonEncoder if path.endswith(".json") else SentencePieceEncoder


def broadcast_vocabulary[T](
    spark: SparkSession, load: Callable[[bytes], T], path: str
) -> Callable[[], T]:
    """Broadcast a vocabulary file and return a function that loads it lazily.

    The file is loaded once per Python worker, so an encoder's cache is reused across tasks.
    """
    content = Path(path).read_bytes()
    if len(content) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to send to every worker")
    broadcast = spark.sparkContext.broadcast({"content": content})

    def get_or_load() -> T:
        if "loaded" not in broadcast.value:
            broadcast.value["loaded"] = load(broadcast.value["content"])
        return broadcast.value["loaded"]

    return get_or_load
