"""A double-array trie (Aoe, "An Efficient Digital Search Algorithm by Using a Double-Array Structure")."""

from collections.abc import Mapping
from itertools import groupby

import numpy as np

_BYTES = 256


class DoubleArrayTrie:
    """Maps byte strings to integers. Node ``n`` has the child ``base[n] + byte`` if ``check`` holds ``n`` there."""

    def __init__(self, mapping: Mapping[bytes, int]) -> None:
        self._base = [0] * _BYTES
        self._check = [-1] * _BYTES
        self._numbers = [-1] * _BYTES
        # Reserve the first slots and leave them empty, so that leaf nodes can point at them.
        occupied = bytearray(b"\1" * _BYTES)
        stack = [(0, 0, sorted(mapping))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                self._numbers[node] = mapping[keys.pop(0)]
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, key=lambda key: key[depth])
            }
            if children:
                self._base[node] = self._free_base(occupied, list(children))
            for byte, child_keys in children.items():
                child = self._base[node] + byte
                self._check[child], occupied[child] = node, 1
                stack.append((child, depth + 1, child_keys))
        self._base, self._check, self._numbers = np.array(
            [self._base, self._check, self._numbers]
        )

    def _free_base(self, occupied: bytearray, labels: list[int]) -> int:
        """Find a base with a free slot for each of the sorted labels, growing the arrays as needed.

        A single label takes the first free slot. Multiple labels rarely fit there, so their search starts near the end.
        """
        if any(occupied[-2 * _BYTES :]):
            for array, fill_value in (
                (occupied, 0),
                (self._base, 0),
                (self._check, -1),
                (self._numbers, -1),
            ):
                array.extend([fill_value] * 2 * _BYTES)
        slot = occupied.find(0, 0 if len(labels) == 1 else -4 * _BYTES)
        while any(occupied[slot + label - labels[0]] for label in labels):
            slot = occupied.find(0, slot + 1)
        return slot - labels[0]

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Find all keys that are prefixes of each ``data[starts[i] : stops[i]]``.

        Returns the indices ``i``, end offsets and values of the matches, shortest match first.
        """
        rows = np.arange(len(starts))
        nodes = np.zeros_like(starts)
        positions = starts
        matches = [np.empty((3, 0), np.int64)]
        while (active := np.flatnonzero(positions < stops[rows])).size:
            children = self._base[nodes[active]] + data[positions[active]]
            exists = self._check[children] == nodes[active]
            rows = rows[active[exists]]
            nodes = children[exists]
            positions = positions[active[exists]] + 1
            values = self._numbers[nodes]
            matches.append(
                np.stack([rows, positions, values]).compress(values >= 0, axis=1)
            )
        return np.hstack(matches)
