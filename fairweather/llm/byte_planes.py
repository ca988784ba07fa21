"""Compact binary serialization for tables of integer and binary columns.

A *byte plane* holds the same byte of every number in a column. All-zero planes are omitted, high-entropy planes (such
as the low bytes of hashes) are stored raw, and the remaining planes compress well.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fairweather.llm.buffers import to_binary_array, to_byte_buffer, lengths_to_offsets
from fairweather.operators.arrays import as_numpy

_SIZE = np.dtype("<u4")

# Treat a plane as incompressible noise if a sample of about a thousand bytes has more distinct values than this.
_NOISE_THRESHOLD = 245

# Minimum row count at which compressing each plane separately pays off. The frames are still decompressed in one call.
_SEPARATE_FRAME_THRESHOLD = 1024


@dataclass(frozen=True)
class BytePlaneCodec:
    """Codec for records without nulls. The ``stepwise`` columns, which ascend or rarely change, are delta-encoded.

    Each blob holds, in order: the row count, the decompressed payload size, bitmasks marking the raw and compressed
    planes, the raw planes, and the compressed payload. The payload holds the compressible planes, the base values of
    the delta-encoded columns, and the string data.
    """

    schema: pa.Schema
    stepwise: tuple[str, ...] = ()

    def pack(self, records: pa.Table, starts: np.ndarray) -> list[bytes]:
        """Split the records at the row indices in ``starts`` and encode each range as one blob."""
        planes, string_buffers, base_values = (
            [],
            [],
            [np.empty((len(starts), 0), np.uint8)],
        )
        for field, dtype in zip(self.schema, self._kinds()):
            if field.type == pa.binary():
                string_buffers.append(to_byte_buffer(records[field.name]))
                numbers = np.diff(string_buffers[-1][1]).astype(dtype)
            elif field.name in self.stepwise:
                values, numbers = as_numpy(records, field.name), np.empty(
                    len(records), dtype
                )
                np.subtract(values[1:], values[:-1], out=numbers[1:])
                numbers[starts] = 0
                base_values.append(_to_byte_matrix(values[starts]))
            else:
                numbers = as_numpy(records, field.name)
            used_bits = np.bitwise_or.reduce(numbers).tobytes()
            planes += [
                plane if plane_bits else plane[:0]
                for plane, plane_bits in zip(_to_byte_matrix(numbers).T, used_bits)
            ]
        cardinality = np.array(
            [len(set(plane[:: 1 + len(plane) // 1024].tobytes())) for plane in planes]
        )
        is_raw = cardinality > _NOISE_THRESHOLD
        is_compressed = (cardinality > 0) & (cardinality <= _NOISE_THRESHOLD)
        raw_planes, compressible_planes = (
            np.array([planes[i] for i in np.flatnonzero(mask)], np.uint8).reshape(
                mask.sum(), len(records)
            )
            for mask in (is_raw, is_compressed)
        )
        masks = np.packbits([is_raw, is_compressed])
        codec = pa.Codec("zstd")

        def encode_blob(start: int, stop: int, base_bytes: np.ndarray) -> bytes:
            string_data = (
                data[offsets[start] : offsets[stop]] for data, offsets in string_buffers
            )
            parts = [
                *compressible_planes[:, start:stop],
                b"".join([base_bytes.tobytes(), *string_data]),
            ]
            sizes = np.array([stop - start, sum(map(len, parts))], _SIZE)
            frames = map(
                codec.compress,
                (
                    parts
                    if stop - start >= _SEPARATE_FRAME_THRESHOLD
                    else [b"".join(parts)]
                ),
            )
            return b"".join(
                [sizes, masks, raw_planes[:, start:stop].tobytes(), *frames]
            )

        return list(
            map(
                encode_blob,
                starts.tolist(),
                [*starts[1:].tolist(), len(records)],
                np.hstack(base_values),
            )
        )

    def unpack(self, blobs: list[bytes]) -> pa.Table:
        """Decode the blobs into a single table, preserving their order."""
        dtypes, codec = self._kinds(), pa.Codec("zstd")
        plane_offsets = lengths_to_offsets(
            [dtype.itemsize for dtype in dtypes]
        ).tolist()
        sizes = np.frombuffer(b"".join(blob[:8] for blob in blobs), _SIZE).reshape(
            -1, 2
        )
        starts = lengths_to_offsets(sizes[:, 0])
        masks_end = 8 + math.ceil(2 * plane_offsets[-1] / 8)
        planes = np.zeros((plane_offsets[-1], starts[-1]), np.uint8)
        is_used = np.zeros(plane_offsets[-1], bool)
        tails = []
        for blob, start, (row_count, payload_size) in zip(
            blobs, starts.tolist(), sizes.tolist()
        ):
            content = np.frombuffer(blob, np.uint8)
            masks = (
                np.unpackbits(content[8:masks_end], count=2 * len(planes))
                .view(bool)
                .reshape(2, -1)
            )
            raw_size, compressible_size = (masks.sum(axis=1) * row_count).tolist()
            payload = np.frombuffer(
                codec.decompress(content[masks_end + raw_size :], payload_size),
                np.uint8,
            )
            planes[masks[0], start : start + row_count] = content[
                masks_end : masks_end + raw_size
            ].reshape(-1, row_count)
            planes[masks[1], start : start + row_count] = payload[
                :compressible_size
            ].reshape(-1, row_count)
            tails.append(payload[compressible_size:].tobytes())
            is_used |= masks[0] | masks[1]

        def consume_bytes(lengths: list[int]) -> bytes:
            consumed = b"".join(tail[:length] for tail, length in zip(tails, lengths))
            tails[:] = [tail[length:] for tail, length in zip(tails, lengths)]
            return consumed

        columns = {
            name: np.zeros(starts[-1], dtype)
            for name, dtype in zip(self.schema.names, dtypes)
        }
        for (name, numbers), plane_offset in zip(columns.items(), plane_offsets):
            for byte_index in np.flatnonzero(
                is_used[plane_offset : plane_offset + numbers.itemsize]
            ):
                _to_byte_matrix(numbers)[:, byte_index] = planes[
                    plane_offset + byte_index
                ]
            if name in self.stepwise:
                base_values = np.frombuffer(
                    consume_bytes([numbers.itemsize] * len(blobs)), numbers.dtype
                )
                last_values = base_values + np.add.reduceat(
                    numbers, starts[:-1], dtype=numbers.dtype
                )
                numbers[starts[:-1]] = base_values
                numbers[starts[1:-1]] -= last_values[:-1]
                np.cumsum(numbers, out=numbers)
        for name in (field.name for field in self.schema if field.type == pa.binary()):
            offsets = lengths_to_offsets(columns[name])
            columns[name] = to_binary_array(
                np.frombuffer(
                    consume_bytes(np.diff(offsets[starts]).tolist()), np.uint8
                ),
                offsets,
            )
        return pa.table(columns, self.schema)

    def _kinds(self) -> list[np.dtype]:
        """Return the dtype that each column's planes are built from. For strings, the planes encode the lengths."""
        return [
            (
                _SIZE
                if arrow_type == pa.binary()
                else np.dtype(arrow_type.to_pandas_dtype())
            )
            for arrow_type in self.schema.types
        ]


def _to_byte_matrix(numbers: np.ndarray) -> np.ndarray:
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize)
