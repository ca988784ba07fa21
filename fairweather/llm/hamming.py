"""Find all pairs of 64-bit fingerprints within a given Hamming distance, using the general pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, such that the thresholds sum to d - m + 1.
Two fingerprints within distance d are then within the threshold in at least one partition. Any such allocation finds
all pairs, so each fingerprint uses the one with the lowest estimated cost. See Qin et al., "GPH: Similarity Search in
Hamming Space".
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fairweather.operators.arrays import as_numpy, row_chunks, sum_over_rows
from fairweather.sources.scratch import materialize

BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 16

_HISTOGRAM_BITS = 12
_PROBE_SCHEMA = "part int, signature bigint, query bigint"


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    num_partitions: int | None = None,
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Return all pairs of distinct ``fingerprint`` values within ``max_distance`` bits, with ``query`` > ``member``.

    The input is scanned several times. The output may contain duplicates: a pair can appear once per bit partition.

    Args:
        num_partitions: Number of bit partitions. Defaults to the lowest-cost count for the input size.
        max_bucket_size: Larger buckets are treated as skewed and skip pairwise comparison. Their probes enumerate and
            look up their few possible neighbours instead, so a large cluster of near duplicates takes linear time.
            Defaults to the estimated break-even size.
    """
    fingerprints = fingerprints.select("fingerprint")
    plan = ProbePlan.fit(fingerprints, max_distance, num_partitions)
    max_bucket_size = max_bucket_size or PROBE_COST * _ball_size(
        BITS - min(map(len, plan.partitions)), max_distance
    )
    join_keys = ["part", "signature"]

    signatures = ", ".join(f"fingerprint & {_mask(bits)}L" for bits in plan.partitions)
    index = fingerprints.selectExpr(
        f"posexplode(array({signatures})) AS (part, signature)", "fingerprint AS member"
    )
    hot_keys = materialize(
        index.groupBy(*join_keys)
        .count()
        .where(f"count > {max_bucket_size}")
        .select(*join_keys)
    )
    probes = fingerprints.mapInArrow(plan.probes, _PROBE_SCHEMA)

    candidates = probes.join(index.join(hot_keys, join_keys, "left_anti"), join_keys)
    regular_pairs = candidates.where(
        f"member < query AND bit_count(member ^ query) <= {max_distance}"
    )
    neighbours = probes.join(hot_keys, join_keys, "left_semi").mapInArrow(
        plan.partners, "query bigint, member bigint"
    )
    hot_key_pairs = neighbours.join(fingerprints.toDF("member"), "member", "left_semi")
    return regular_pairs.select("query", "member").unionByName(hot_key_pairs)


class ProbePlan:
    """Bit partitions, plus fingerprint histograms over small bit slices for estimating candidate counts."""

    def __init__(self, partitions: list[list[int]], max_distance: int) -> None:
        self.partitions = partitions
        self.max_distance = max_distance
        self._slices = [
            (part, bit_slice.tolist())
            for part, bits in enumerate(partitions)
            for bit_slice in np.array_split(
                bits, math.ceil(len(bits) / _HISTOGRAM_BITS)
            )
        ]
        self.histograms = np.zeros((len(self._slices), 1 << _HISTOGRAM_BITS))

    @classmethod
    def fit(
        cls,
        fingerprints: DataFrame,
        max_distance: int,
        num_partitions: int | None = None,
    ) -> "ProbePlan":
        moments = sum_over_rows(fingerprints, _bit_moments, (BITS + 1, BITS + 1))
        num_partitions = num_partitions or choose_partition_count(
            moments[BITS, BITS], max_distance
        )
        plan = cls(group_correlated_bits(moments, num_partitions), max_distance)
        plan.histograms = sum_over_rows(
            fingerprints, plan.count_values, plan.histograms.shape
        )
        return plan

    def count_values(self, batch: pa.RecordBatch) -> np.ndarray:
        values = as_numpy(batch, "fingerprint")
        counts = [
            np.bincount(_extract_bits(values, bits), minlength=1 << _HISTOGRAM_BITS)
            for _, bits in self._slices
        ]
        return np.stack(counts)

    def costs(self, queries: np.ndarray) -> np.ndarray:
        """Estimate costs, indexed by [partition, threshold + 1, query]. Assumes the bit slices are independent."""
        distances = range(self.max_distance + 1)
        total = max(1.0, self.histograms[0].sum())
        expected = np.zeros((len(self.partitions), len(distances), len(queries)))
        expected[:, 0] = total
        for (part, bits), histogram in zip(self._slices, self.histograms):
            values = _extract_bits(queries, bits)[:, None]
            probs = [
                histogram[values ^ _flip_masks(range(len(bits)), [d])].sum(axis=1)
                / total
                for d in distances
            ]
            previous = expected[part].copy()
            expected[part] = [
                sum(previous[d - k] * probs[k] for k in range(d + 1)) for d in distances
            ]
        probe_counts = np.array(
            [[_ball_size(len(bits), d) for d in distances] for bits in self.partitions]
        )
        return np.pad(
            expected.cumsum(axis=1) + PROBE_COST * probe_counts[:, :, None],
            [(0, 0), (1, 0), (0, 0)],
        )

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield all signatures within the allocated threshold for each fingerprint and partition."""
        for batch in batches:
            fingerprints = as_numpy(batch, "fingerprint")
            for part, thresholds in enumerate(
                allocate_thresholds(self.costs(fingerprints))
            ):
                bits = self.partitions[part]
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    flip_masks = _flip_masks(bits, range(threshold + 1))
                    for queries, masks in _iter_value_mask_pairs(
                        fingerprints[thresholds == threshold], flip_masks
                    ):
                        parts = np.full(len(queries), part, np.int32)
                        signatures = (queries ^ masks) & _mask(bits)
                        yield pa.record_batch(
                            {"part": parts, "signature": signatures, "query": queries}
                        )

    def partners(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield all values with each probe's signature that are below its query and within ``max_distance`` of it."""
        for batch in batches:
            parts, signatures, queries = (
                as_numpy(batch, name) for name in ("part", "signature", "query")
            )
            for part, bits in enumerate(self.partitions):
                nearest = queries & ~_mask(bits) | signatures
                dists = np.bitwise_count((nearest ^ queries).view(np.uint64))
                for d in np.unique(dists[parts == part]).tolist():
                    flip_masks = _flip_masks(
                        sorted(set(range(BITS)) - set(bits)),
                        range(self.max_distance - d + 1),
                    )
                    for rows, masks in _iter_value_mask_pairs(
                        np.flatnonzero((parts == part) & (dists == d)), flip_masks
                    ):
                        pairs = {
                            "query": queries[rows],
                            "member": nearest[rows] ^ masks,
                        }
                        yield pa.record_batch(pairs).filter(
                            pairs["member"] < pairs["query"]
                        )


def group_correlated_bits(moments: np.ndarray, count: int) -> list[list[int]]:
    """Split the bits into ``count`` partitions of nearly equal size, greedily adding the most correlated bit to each.

    This concentrates the skew from correlated bits in one partition, which a query can skip in favour of the others.
    """
    means = moments / max(1.0, moments[BITS, BITS])
    covariance = means[:BITS, :BITS] - np.outer(means[BITS, :BITS], means[BITS, :BITS])
    stddevs = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddevs, stddevs)) * (
        1 - np.eye(BITS)
    )
    unassigned, partitions = list(range(BITS)), []
    for remaining in range(count, 0, -1):
        bits: list[int] = []
        for _ in range(math.ceil(len(unassigned) / remaining)):
            bits.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, bits or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds that satisfy the pigeonhole constraint, indexed by [partition, query].

    ``costs`` is indexed by [partition, threshold + 1, query]. Dynamic programming, vectorised over the queries,
    allocates a budget of d + 1 units across the partitions. Each threshold is its partition's allocation minus one.
    """
    num_partitions, num_choices, num_queries = costs.shape
    min_costs, best_units = costs[0], np.zeros(costs.shape, np.int64)
    best_units[0] = np.arange(num_choices)[:, None]
    for part in range(1, num_partitions):
        options = [
            costs[part, : units + 1] + min_costs[units::-1]
            for units in range(num_choices)
        ]
        min_costs = np.array([option.min(axis=0) for option in options])
        best_units[part] = [option.argmin(axis=0) for option in options]
    units = np.zeros((num_partitions, num_queries), np.int64)
    remaining = np.full(num_queries, num_choices - 1)
    for part in reversed(range(num_partitions)):
        units[part] = best_units[part, remaining, np.arange(num_queries)]
        remaining -= units[part]
    return units - 1


def choose_partition_count(num_fingerprints: float, max_distance: int) -> int:
    """Return the lowest-cost number of bit partitions, assuming uniformly distributed fingerprints.

    Fewer, wider partitions need more probes but have smaller buckets.
    """

    def estimate_cost(count: int) -> float:
        width = BITS // count
        num_probes = sum(
            _ball_size(width, len(units) - 1)
            for units in np.array_split(range(max_distance + 1), count)
        )
        return num_probes * (PROBE_COST + num_fingerprints / 2**width)

    return min(range(1, min(max_distance + 1, BITS) + 1), key=estimate_cost)


def _bit_moments(batch: pa.RecordBatch) -> np.ndarray:
    """Return the co-occurrence matrix of set bits. An extra always-set bit provides the per-bit and total counts."""
    bits = np.ones((len(batch), BITS + 1))
    bits[:, :BITS] = as_numpy(batch, "fingerprint")[:, None] >> np.arange(BITS) & 1
    return bits.T @ bits


def _mask(bits: Sequence[int]) -> int:
    """Return the bitmask for ``bits`` as a signed 64-bit integer, matching the fingerprint type."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _flip_masks(bits: Sequence[int], counts: Sequence[int]) -> np.ndarray:
    """Return all masks that set exactly k of ``bits``, for each k in ``counts``."""
    return np.array(
        [_mask(subset) for count in counts for subset in combinations(bits, count)],
        np.int64,
    )


def _ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, count) for count in range(radius + 1))


def _extract_bits(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _iter_value_mask_pairs(
    values: np.ndarray, masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the Cartesian product of values and masks in chunks of bounded size."""
    for rows in row_chunks(len(values), len(masks)):
        yield np.repeat(values[rows], len(masks)), np.tile(masks, len(values[rows]))
