"""Task-local document blocks, with suffix sampling that covers every window in a block.

A window is ``width`` consecutive bytes of one document. Its anchor (minimizer) is the position in its first half whose
next four bytes have the smallest hash. Identical windows have the same anchor offset, and about a dozen consecutive
windows share an anchor (Schleimer, Wilkerson and Aiken, "Winnowing"), so only suffixes at anchors need sorting.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from fairweather.llm.buffers import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    segment_positions,
)

# Scan windows in chunks that fit in the CPU cache and whose offsets fit in 16 bits.
_CHUNK_SIZE = 1 << 15
_GROUP_SUFFIXES = 750_000
_ODD_32 = np.uint32(0x9E3779B1)
_ODD_64 = np.uint64(0x9E3779B97F4A7C15)

MIN_WIDTH, MAX_WIDTH = 8, _CHUNK_SIZE


class Suffixes(NamedTuple):
    """Suffixes identified by ``start`` offset. Each covers the windows within ``[start - before, start + after)``."""

    start: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Suffixes":
        return Suffixes(*(field[rows] for field in self))


class Block:
    """Document texts concatenated into one buffer. Ids must be ascending; documents with a null id have no windows."""

    def __init__(
        self, doc_ids: pa.ChunkedArray, texts: pa.ChunkedArray, width: int
    ) -> None:
        data, self.offsets = to_byte_buffer(texts)
        self.width = width
        self.gram = width // 2
        self.reach = width - self.gram
        self.length_type = np.min_scalar_type(width)
        self._doc_ids = doc_ids.fill_null(0).to_numpy()
        self._has_id = doc_ids.is_valid().to_numpy()
        self._margin = width + 8
        self._padded = np.pad(data, self._margin)
        self._data = self._padded[self._margin :]

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def doc_ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self._doc_ids[self.rows_at(positions)]

    def read(self, starts: np.ndarray, count: int) -> np.ndarray:
        """Return a matrix with one row of ``count`` bytes per start offset."""
        return sliding_window_view(self._padded, count)[starts + self._margin]

    def hashes(self, starts: np.ndarray, count: int) -> np.ndarray:
        """Return a 64-bit hash of the ``count`` bytes at each start offset."""
        substrings = self.read(starts, -(-count // 8) * 8)
        substrings[:, count:] = 0
        hash_state = np.zeros(len(starts), np.uint64)
        for word in substrings.view("<u8").T:
            hash_state = (hash_state ^ word) * _ODD_64
            hash_state ^= hash_state >> 29
        return hash_state * _ODD_64

    def anchored_suffixes(self) -> Iterator[Suffixes]:
        """Yield bounded-size batches of suffixes, in window order, that cover each window exactly once."""
        lengths = np.diff(self.offsets)
        windows_per_doc = np.maximum(lengths - self.width + 1, 0) * self._has_id
        is_window_start = _alternating_mask(
            np.column_stack([windows_per_doc, lengths - windows_per_doc]).ravel()
        )
        batch, count = [], 0
        for chunk_start in range(0, len(is_window_start), _CHUNK_SIZE):
            batch.append(
                self._anchors(
                    chunk_start,
                    is_window_start[chunk_start : chunk_start + _CHUNK_SIZE],
                )
            )
            count += len(batch[-1].start)
            if count >= _GROUP_SUFFIXES or chunk_start + _CHUNK_SIZE >= len(
                is_window_start
            ):
                yield Suffixes(*map(np.concatenate, zip(*batch)))
                batch, count = [], 0

    def _anchors(self, chunk_start: int, is_window_start: np.ndarray) -> Suffixes:
        num_positions = len(is_window_start) + self.reach
        words = np.ndarray(num_positions, "<u4", self._data, chunk_start, strides=(1,))
        minimizers = words * _ODD_32 & np.uint32(0xFFFF0000) | np.arange(
            num_positions, dtype=np.uint32
        )
        while (remaining := len(minimizers) - len(is_window_start)) > 0:
            step = min(remaining, self.reach - remaining + 1)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        anchors = np.where(is_window_start, minimizers.view(np.int32) & 0xFFFF, -1)
        run_bounds = np.flatnonzero(
            np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        )
        is_valid_run = is_window_start[run_bounds[:-1]]
        first_windows = run_bounds[:-1][is_valid_run]
        last_windows = run_bounds[1:][is_valid_run] - 1
        starts = anchors[first_windows].astype(np.int64)
        before = starts - first_windows
        after = last_windows + self.width - starts
        return Suffixes(
            chunk_start + starts,
            before.astype(self.length_type),
            after.astype(self.length_type),
        )

    def window_counts(self, suffixes: Suffixes) -> np.ndarray:
        return suffixes.before.astype(np.int64) + suffixes.after - self.width + 1

    def one_per_window(
        self, suffixes: Suffixes, expand_mask: np.ndarray
    ) -> tuple[Suffixes, np.ndarray]:
        """Expand the selected suffixes into one per window start. Also return a mask of the expanded entries."""
        counts = np.where(expand_mask, self.window_counts(suffixes), 1)
        start, before, after, is_expanded = (
            np.repeat(field, counts) for field in (*suffixes, expand_mask)
        )
        start[is_expanded] += (segment_positions(counts) - before)[is_expanded]
        before[is_expanded], after[is_expanded] = 0, self.width
        return Suffixes(start, before, after), is_expanded

    def cut(
        self, starts: np.ndarray, stops: np.ndarray, align_to_utf8: bool
    ) -> tuple[pa.Array, pa.Array]:
        """Remove the given sorted byte ranges and return each document's remaining bytes and merged removed spans."""
        rows = self.rows_at(starts)
        for _ in range(3 if align_to_utf8 else 0):
            starts = starts - (
                (self._data[starts] & 0xC0 == 0x80) & (starts > self.offsets[rows])
            )
            stops = stops + (
                (self._data[stops] & 0xC0 == 0x80) & (stops < self.offsets[rows + 1])
            )
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > stops[:-1]) | (rows[1:] != rows[:-1])
        rows = rows[is_span_start]
        starts = starts[is_span_start]
        stops = stops[np.roll(is_span_start, -1)]

        size = self.offsets[-1]
        keep_mask = _alternating_mask(
            np.diff(np.column_stack([starts, stops]).ravel(), prepend=0, append=size)
        )
        span_offsets = np.searchsorted(rows, np.arange(len(self.offsets)))
        remaining_texts = to_binary_array(
            self._data[:size][keep_mask],
            self.offsets - lengths_to_offsets(stops - starts)[span_offsets],
        )
        spans = pa.StructArray.from_arrays(
            [starts - self.offsets[rows], stops - self.offsets[rows]], ["start", "stop"]
        )
        return remaining_texts, pa.ListArray.from_arrays(
            span_offsets.astype(np.int32), spans
        )


def _alternating_mask(run_lengths: np.ndarray) -> np.ndarray:
    """Build a boolean mask of alternating runs with the given lengths, starting with True."""
    return np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
