"""A double-array trie (Aoe 1989) with vectorized prefix search from many start positions."""

from collections import deque
from dataclasses import dataclass
from itertools import groupby

import numpy as np

NO_VALUE = -1


@dataclass(frozen=True)
class DoubleArray:
    """A trie rooted at node 0, where byte ``b`` leads from node ``n`` to ``base[n] + b`` if ``check[base[n] + b] == n``."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, values: dict[bytes, int]) -> "DoubleArray":
        """Build a trie from a mapping of non-empty keys to values."""
        occupied, first_free = bytearray(b"\1" * 256), 256
        base, check, value = {}, {}, {}
        queue = deque([(0, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node], keys = values[keys[0]], keys[1:]
            branches = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not branches:
                continue
            if occupied.find(1, -512) >= 0:
                occupied.extend(bytes(1024))
            slot = first_free = occupied.find(0, first_free)
            min_byte = min(branches)
            while any(occupied[slot - min_byte + byte] for byte in branches):
                slot = occupied.find(0, slot + 1)
            base[node] = slot - min_byte
            for byte, group in branches.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                queue.append((child, depth + 1, group))

        def to_dense(entries: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        return cls(to_dense(base, 0), to_dense(check, -1), to_dense(value, NO_VALUE))

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Find the keys that match ``data`` at each start position, up to that position's maximum length.

        Element ``n`` of the result covers keys of ``n + 1`` bytes: the indexes of the matching starts and the keys' values.
        """
        matches = []
        active = np.arange(len(starts))
        node = np.zeros(len(starts), np.intp)
        while len(active):
            child = (self.base[node] + data[starts[active] + len(matches)]).astype(
                np.intp
            )
            valid = np.flatnonzero(self.check[child] == node)
            active, node = active[valid], child[valid]
            values = self.value[node]
            terminal = np.flatnonzero(values != NO_VALUE)
            matches.append((active[terminal], values[terminal]))
            remaining = np.flatnonzero(max_lengths[active] > len(matches))
            active, node = active[remaining], node[remaining]
        return matches
