"""Tokenize a block of documents within a task and hash the n-gram of each order ending at every token.

An n-gram is identified by a *key*: 61 hash bits plus a low bit that is set for unigrams. With n distinct n-grams, each
has a probability of n / 2^61 of colliding with another and sharing its count.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from fairweather.llm.buffers import lengths_to_offsets, run_starts
from fairweather.llm.byte_planes import BytePlaneCodec

# Document folds: scored only, also counted, or counted but held out while the weights are fitted.
SCORED, COUNTED, DELETED = range(3)

KEY_BITS, _FOLD_BITS = 62, 2

# Words never contain whitespace, so these sentinels cannot be real words.
_START, _END = (
    np.uint64(xxh3_64_intdigest(sentinel)) for sentinel in (b" start", b" end")
)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_OTHER_ODD = np.uint64(0xBF58476D1CE4E5B9)

_PARTS = {
    "folds": pa.uint8(),
    "lengths": pa.int64(),
    "words": pa.uint64(),
    "tokens": pa.int32(),
}
_CODECS = [
    BytePlaneCodec(pa.schema([field]), stepwise=("words",)) for field in _PARTS.items()
]


@dataclass(frozen=True)
class TokenBlock:
    """Dictionary-encoded documents: per-document folds and token counts, distinct word hashes, and token word ids."""

    folds: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, folds: np.ndarray) -> Self:
        """Lowercase ASCII letters, split on ASCII whitespace, and append one end token to each text."""
        split_texts = pc.ascii_split_whitespace(
            pc.ascii_lower(texts.cast(pa.large_binary()).view(pa.large_string()))
        )
        is_word = pc.greater(pc.binary_length(split_texts.values), 0)
        encoded = (
            split_texts.values.filter(is_word)
            .view(pa.large_binary())
            .dictionary_encode()
        )
        counts = np.bincount(
            pc.list_parent_indices(split_texts).filter(is_word).to_numpy(),
            minlength=len(texts),
        )
        words = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        tokens = np.insert(encoded.indices.to_numpy(), np.cumsum(counts), len(words))
        words = np.append(words, _END)
        # Sort by descending frequency, then by hash, so that both token ids and word hashes compress well.
        order = np.lexsort((words, -np.bincount(tokens)))
        return cls(
            folds.astype(np.uint8),
            counts + 1,
            words[order],
            np.argsort(order).astype(np.int32)[tokens],
        )

    @classmethod
    def unpack(cls, values: list[bytes]) -> Self:
        return cls(
            *(
                codec.unpack([value])[0].to_numpy()
                for codec, value in zip(_CODECS, values)
            )
        )

    def pack(self) -> list[bytes]:
        tables = (pa.table({name: getattr(self, name)}) for name in _PARTS)
        return [
            codec.pack(table, np.zeros(1, int))[0]
            for codec, table in zip(_CODECS, tables)
        ]

    @property
    def starts(self) -> np.ndarray:
        """The offset of each document's first token."""
        return lengths_to_offsets(self.lengths)[:-1]

    def keys(self, max_order: int) -> np.ndarray:
        """Return the key of the n-gram ending at each token, for orders 0 to ``max_order``.

        Order 0 is the empty n-gram, shared by all tokens. Each text is left-padded with start tokens as needed.
        """
        keys = np.zeros((max_order + 1, len(self.tokens)), np.uint64)
        keys[1] = self.words[self.tokens]
        for context_length, (context_hashes, hashes) in enumerate(
            pairwise(keys[1:]), 1
        ):
            hashes[1:] = context_hashes[:-1]
            hashes[self.starts] = _START + context_length
            hashes *= _ODD
            hashes += keys[1]
            hashes ^= hashes >> 32
            hashes *= _OTHER_ODD
        keys >>= 64 - KEY_BITS + 1
        keys <<= 1
        keys[1] |= 1
        return keys

    def count(self, max_order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct ``keys`` in ascending order, with their training counts and held-out fold counts."""
        tagged_keys = self.keys(max_order)
        tagged_keys <<= _FOLD_BITS
        tagged_keys |= np.repeat(self.folds, self.lengths)
        tagged_keys = tagged_keys.ravel()
        tagged_keys.sort()
        folds = tagged_keys.astype(np.uint8) & (1 << _FOLD_BITS) - 1
        tagged_keys >>= _FOLD_BITS
        starts = run_starts(tagged_keys)
        return tagged_keys[starts], *(
            _segment_sums(folds >= fold, starts) for fold in (COUNTED, DELETED)
        )

    def ranks(self, max_order: int) -> np.ndarray:
        """Return the dense rank of each of the ``keys``. Unigram keys are ranked once per distinct word."""
        keys = np.concatenate(
            [
                np.zeros(1, np.uint64),
                self._word_keys(),
                self.keys(max_order)[2:].ravel(),
            ]
        )
        unigram_ranks, ngram_ranks = np.split(dense_ranks(keys)[1:], [len(self.words)])
        return np.vstack(
            [
                np.zeros_like(self.tokens),
                unigram_ranks[self.tokens],
                ngram_ranks.reshape(-1, len(self.tokens)),
            ]
        )

    def _word_keys(self) -> np.ndarray:
        return self.words >> 64 - KEY_BITS | 1


def _segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    prefix_sums = np.zeros(len(values) + 1, np.int32)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[starts], append=prefix_sums[-1:])


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key.

    ``sort`` is several times faster than ``argsort``, so each key's high bits are sorted with its index packed into the
    low bits. The few runs left out of order are then re-sorted.
    """
    index_bits = keys.size.bit_length()
    tagged_keys = keys.ravel() >> index_bits
    tagged_keys <<= index_bits
    tagged_keys |= np.arange(keys.size, dtype=np.uint32)
    tagged_keys.sort()
    tagged_keys &= (1 << index_bits) - 1
    order = tagged_keys.view(np.int64)
    sorted_keys = keys.take(order)
    if len(inversions := np.flatnonzero(sorted_keys[1:] < sorted_keys[:-1])):
        prefixes = sorted_keys >> index_bits
        for bounds in np.searchsorted(
            prefixes,
            np.unique(prefixes[inversions])[:, None] + np.arange(2, dtype=np.uint64),
        ):
            run = slice(*bounds)
            order[run], sorted_keys[run] = order[run][
                np.argsort(sorted_keys[run])
            ], np.sort(sorted_keys[run])
    increments, ranks = np.zeros((2, len(order)), np.int32)
    increments[run_starts(sorted_keys)[1:]] = 1
    ranks[order] = np.cumsum(increments, out=increments)
    return ranks.reshape(keys.shape)


def context_counts(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Derive per-token context counts (orders 1 and up) from per-token n-gram counts (orders 0 and up).

    A context is the (n-1)-gram ending at the previous token. Start tokens have the same count as end tokens.
    """
    contexts = np.roll(counts[:-1], 1, axis=1)
    offsets = lengths_to_offsets(lengths)
    contexts[1:, offsets[:-1]] = counts[1, offsets[1:] - 1]
    return contexts
