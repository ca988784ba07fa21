"""Front coding for sorted runs of strings, and a k-way merge using a longest common prefix (LCP) loser tree.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting". All strings are treated as zero-padded to
the same width.
"""

from itertools import pairwise

import numpy as np

from fairweather.llm.buffers import lengths_to_offsets

_EXHAUSTED = -1


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the LCP length of each row of a byte matrix with the previous row, or 0 for the first row."""
    differs = np.ones((len(strings), strings.shape[1] + 1), bool)
    differs[1:, :-1] = strings[1:] != strings[:-1]
    return differs.argmax(axis=1)


def front_code(
    strings: np.ndarray, lengths: np.ndarray, run_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's LCP length with its predecessor in the run, and the concatenated remainders."""
    lcps = common_prefix_lengths(strings)
    lcps[run_starts] = 0
    columns = np.arange(strings.shape[1], dtype=lengths.dtype)
    lcps = lcps.astype(lengths.dtype)
    return lcps, strings[(columns >= lcps[:, None]) & (columns < lengths[:, None])]


def remainder_offsets(lcps: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of the remainders in the buffer produced by ``front_code``."""
    return lengths_to_offsets(lengths - np.minimum(lcps, lengths))


def merge_runs(
    lcps: np.ndarray,
    lengths: np.ndarray,
    remainders: np.ndarray,
    run_starts: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded runs, returning the string indices in sorted order and the corresponding LCP array.

    Each candidate tracks its LCP length with the last string emitted. The candidate with the longer LCP sorts first,
    so no string comparison is needed. Only on a tie are the bytes after that prefix compared. Front coding always
    retains those bytes, so the runs are merged without being decoded.
    """
    data = remainders.tobytes()
    spans = pairwise(remainder_offsets(lcps, lengths).tolist())
    paddings = (8 * (width - lengths.astype(np.int64))).tolist()
    # Store each remainder as an integer, so a mask strips a known prefix and a single XOR finds the first mismatch.
    values = [
        int.from_bytes(data[start:stop]) << padding
        for (start, stop), padding in zip(spans, paddings)
    ]
    suffix_masks = [
        (1 << 8 * (width - prefix_length)) - 1 for prefix_length in range(width + 1)
    ]
    next_lcps = np.append(lcps.astype(np.int64), _EXHAUSTED)
    next_lcps[run_starts] = _EXHAUSTED
    next_lcps = next_lcps[1:].tolist()

    num_runs = len(run_starts)
    parents = np.repeat(
        (num_runs + np.arange(num_runs)) // 2, np.diff(run_starts, append=len(lcps))
    ).tolist()
    losers = [None] * num_runs
    loser_lcps = [0] * num_runs

    def sift_up(candidate: int, lcp: int, node: int) -> tuple[int | None, int]:
        """Replay matches from ``node`` to the root and return the winner. An empty node stores the candidate instead."""
        while node:
            opponent = losers[node]
            opponent_lcp = loser_lcps[node]
            if opponent is None:
                losers[node] = candidate
                return None, 0
            if opponent_lcp > lcp:
                losers[node], loser_lcps[node], candidate, lcp = (
                    candidate,
                    lcp,
                    opponent,
                    opponent_lcp,
                )
            elif opponent_lcp == lcp != _EXHAUSTED:
                value = values[candidate] & suffix_masks[lcp]
                opponent_value = values[opponent] & suffix_masks[lcp]
                loser_lcps[node] = (
                    width - ((value ^ opponent_value).bit_length() + 7) // 8
                )
                if opponent_value < value:
                    losers[node], candidate = candidate, opponent
            node >>= 1
        return candidate, lcp

    winner, lcp = None, _EXHAUSTED
    for run_start in run_starts.tolist():
        winner, lcp = sift_up(run_start, 0, parents[run_start])
    order, merged_lcps = [], []
    while lcp != _EXHAUSTED:
        order.append(winner)
        merged_lcps.append(lcp)
        winner, lcp = sift_up(winner + 1, next_lcps[winner], parents[winner])
    return np.array(order, np.int64), np.array(merged_lcps, np.int64)
