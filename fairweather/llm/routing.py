"""Multi-hop shuffle that routes records to a large number of targets without one row per (task, target) pair.

Each task serialises its records into compressed payloads: one per target if there are few targets, otherwise one per
target range. A relay task unpacks the payloads for its range and repacks them into narrower ranges. Each relay stage
costs an extra shuffle of the records, but payloads stay large as the data grows.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairweather.llm.buffers import to_byte_buffer, iter_chunk_slices, run_starts
from fairweather.llm.byte_planes import BytePlaneCodec
from fairweather.operators.arrays import as_numpy

# Bytes of records a relay task buffers before packing them.
_RELAY_BYTES = 48 << 20


def min_hops(num_targets: int, fan_out: int) -> int:
    """Return the minimum number of hops such that no task needs more than ``fan_out`` payloads."""
    return next(hops for hops in range(1, 64) if fan_out**hops >= num_targets)


@dataclass(frozen=True)
class MultiHopShuffle:
    """Routes records in ``hops`` shuffles to the target id in their ``address`` column, which is below ``targets``.

    Record order is preserved per target within a single ``pack`` call.
    """

    packing: BytePlaneCodec
    address: str
    targets: int
    hops: int

    @property
    def parcels(self) -> str:
        """DDL schema of the table returned by ``pack``."""
        return f"{self.address} int, parcel binary"

    def pack(self, records: pa.Table, hop: int = 1) -> pa.Table:
        """Pack records into one payload per target range for the given hop."""
        range_ids = as_numpy(records, self.address) // self._span(hop)
        if (range_ids[1:] < range_ids[:-1]).any():
            order = np.argsort(range_ids, kind="stable")
            range_ids = range_ids[order]
            records = records.take(order)
        starts = run_starts(range_ids)
        payloads = pa.array(self.packing.pack(records, starts), pa.binary())
        return pa.table(
            {self.address: pa.array(range_ids[starts], pa.int32()), "parcel": payloads}
        )

    def open(self, payloads: pa.Table) -> pa.Table:
        return self.packing.unpack(payloads["parcel"].to_pylist())

    def pack_rows(self, records: DataFrame) -> DataFrame:
        """Apply ``pack`` to the rows of a DataFrame."""
        return records.mapInArrow(
            partial(self._repack, 1, lambda table: [table]), self.parcels
        )

    def deliver(self, payloads: DataFrame, num_partitions: int) -> DataFrame:
        """Return single-target payloads, partitioned so that grouping by ``address`` needs no further shuffle."""
        for hop in range(1, self.hops):
            relays_per_range = max(1, num_partitions * self._span(hop) // self.targets)
            relay_expr = f"int(({self.address} * {relays_per_range}L + spark_partition_id() % {relays_per_range}) % {num_partitions})"
            shuffled = (
                payloads.withColumn("relay", F.expr(relay_expr))
                .repartitionById(num_partitions, F.col("relay"))
                .drop("relay")
            )
            repack = partial(self._repack, hop + 1, self._open_in_turn)
            payloads = shuffled.sortWithinPartitions(self.address).mapInArrow(
                repack, self.parcels
            )
        return payloads.repartitionById(num_partitions, F.col(self.address))

    def _span(self, hop: int) -> int:
        """Return the number of targets covered by one payload at the given hop."""
        return math.ceil(self.targets ** (1 / self.hops)) ** (self.hops - hop)

    def _open_in_turn(self, payloads: pa.Table) -> Iterator[pa.Table]:
        offsets = to_byte_buffer(payloads["parcel"])[1]
        return (
            self.open(payloads[chunk]) for chunk in iter_chunk_slices(offsets, 1 << 20)
        )

    def _repack(
        self,
        hop: int,
        extract_records: Callable[[pa.Table], Iterable[pa.Table]],
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for records in extract_records(pa.table(batch)):
                buffer.append(records)
                buffered_bytes += records.nbytes
                if buffered_bytes >= _RELAY_BYTES:
                    yield from self.pack(pa.concat_tables(buffer), hop).to_batches()
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield from self.pack(pa.concat_tables(buffer), hop).to_batches()
