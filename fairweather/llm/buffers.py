"""Helpers for processing text within a task, as contiguous byte buffers with offsets or in bounded-size chunks."""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = re.compile(rb"\s|\Z")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return np.flatnonzero(is_first)


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return string or binary values as a contiguous byte buffer and its offsets. Nulls are treated as empty."""
    array = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split an array's raw bytes into binary values at ``offsets``, which index its first axis."""
    row_bytes = items.itemsize * int(np.prod(items.shape[1:]))
    data = np.ascontiguousarray(items).reshape(-1).view(np.uint8)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * row_bytes),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_chunk_slices(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield slices of items totalling about ``chunk_size``. A slice may exceed it by the length of its last item."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_size, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(offsets) - 1]))


def iter_blocks(
    batches: Iterator[pa.RecordBatch], column: str, block_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables, flushing once the text in ``column`` plus one byte per row reaches ``block_bytes``."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy() + 1)
        start = 0
        while start < len(batch):
            stop = min(
                len(batch),
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
            )
            pending.append(batch[start:stop])
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining_bytes = [], block_bytes
    if pending:
        yield pa.Table.from_batches(pending)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def iter_text_chunks(text: bytes, chunk_bytes: int = 1 << 18) -> Iterator[bytes]:
    """Yield chunks of about ``chunk_bytes`` that end before whitespace, to split long text into words incrementally."""
    start = 0
    while start < len(text):
        stop = _SPACE.search(text, start + chunk_bytes).start()
        yield text[start:stop]
        start = stop
