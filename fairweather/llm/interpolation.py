"""Deleted interpolation: mix n-gram estimates of different orders, with weights that depend on context frequency.

See Jelinek and Mercer, "Interpolated Estimation of Markov Source Parameters from Sparse Data".
"""

from collections.abc import Mapping

import numpy as np

MAX_ORDER = 5

# A token's bucket is order * OCTAVES + floor(log2(context count)), using the highest order with an observed context.
OCTAVES = 64

# Held-out tokens are grouped by their estimates, quantised on a log scale with _STEPS levels per power of two.
_STEPS, _CODE_BITS = 4, 9
_ZERO_CODE = (1 << _CODE_BITS) - 1

_TOLERANCE, _MAX_ROUNDS = 1e-7, 2000


def estimates_and_buckets(
    counts: np.ndarray, context_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood estimates, indexed by [order, token], and each token's bucket.

    The estimate for an unseen context is 0.
    """
    orders = np.count_nonzero(context_counts, axis=0)
    longest_counts = np.take_along_axis(
        context_counts, np.maximum(orders - 1, 0)[None], axis=0
    )[0]
    return (
        counts / np.maximum(context_counts, 1),
        orders * OCTAVES + np.frexp(np.maximum(longest_counts, 1))[1] - 1,
    )


def encode_events(estimates: np.ndarray) -> np.ndarray:
    """Pack each token's quantised estimates into one integer. Cardinality stays low regardless of the token count."""
    events = np.zeros(estimates.shape[1], np.int64)
    for row in estimates[::-1]:
        codes = np.rint(
            -_STEPS * np.log2(row, where=row > 0, out=np.zeros_like(row))
        ).astype(np.int64)
        events = events << _CODE_BITS | np.where(row > 0, codes, _ZERO_CODE)
    return events


def decode_events(events: np.ndarray, num_orders: int) -> np.ndarray:
    """Unpack the quantised estimates for the first ``num_orders`` orders."""
    codes = events >> _CODE_BITS * np.arange(num_orders)[:, None] & _ZERO_CODE
    return np.where(codes == _ZERO_CODE, 0, 2.0 ** (-codes / _STEPS))


def fit_mixture(probabilities: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights by expectation-maximisation.

    ``probabilities`` is indexed by [component, event], and ``token_counts`` holds each event's frequency. Add-one
    smoothing keeps every weight positive, so no text has zero probability.
    """
    weights = np.full(len(probabilities), 1 / len(probabilities))
    for _ in range(_MAX_ROUNDS):
        expected_counts = 1 + weights * (
            probabilities @ (token_counts / (weights @ probabilities))
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


def build_weight_table(fitted: Mapping[int, list[float]], order: int) -> np.ndarray:
    """Build a per-bucket lookup table of weights for the uniform distribution and each n-gram order.

    Buckets with no held-out tokens fall back to the nearest fitted bucket of the same order, or else to equal weights.
    """
    table = np.zeros(((order + 1) * OCTAVES, order + 1))
    for bucket, row in enumerate(table):
        n = bucket // OCTAVES
        candidates = sorted(other for other in fitted if other // OCTAVES == n)
        row[: n + 1] = (
            fitted[min(candidates, key=lambda other: abs(other - bucket))]
            if candidates
            else 1 / (n + 1)
        )
    return table
