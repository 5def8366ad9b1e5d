"""A double-array trie over byte strings (Aoe, IEEE TSE 1989), with vectorised prefix search from many offsets."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import groupby

import numpy as np

_ALPHABET_SIZE = 256


class DoubleArrayTrie:
    """A trie where the child of node s for byte b is `base[s] + b` if `check[base[s] + b] == s`. Node 0 is the root."""

    def __init__(self, entries: Mapping[bytes, int]):
        """Build the trie from `entries`, which maps non-empty keys to non-negative integers."""
        bases, parents, values = {}, {}, {}
        occupied = bytearray(b"\x01" * _ALPHABET_SIZE + bytes(2 * _ALPHABET_SIZE))
        # Last allocated slot by child count. The next node with as many children resumes its search there.
        search_from = dict.fromkeys(range(1, _ALPHABET_SIZE + 1), _ALPHABET_SIZE)
        stack = [(0, 0, sorted(entries))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                values[node], keys = entries[keys[0]], keys[1:]
            branches = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not branches:
                continue
            min_byte = min(branches)
            slot = occupied.index(0, search_from[len(branches)])
            while any(occupied[slot - min_byte + byte] for byte in branches):
                slot = occupied.index(0, slot + 1)
            search_from[len(branches)], bases[node] = slot, slot - min_byte
            occupied.extend(bytes(max(0, slot + 3 * _ALPHABET_SIZE - len(occupied))))
            for byte, group in branches.items():
                child = bases[node] + byte
                occupied[child], parents[child] = 1, node
                stack.append((child, depth + 1, group))

        def to_dense(values_by_index: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(values_by_index)] = list(values_by_index.values())
            return array

        self.base = to_dense(bases, 0)
        self.check = to_dense(parents, -1)
        self.value = to_dense(values, -1)

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and value of every key that is a prefix of any `data[start:end]`, shortest first."""
        match_starts = [starts[:0]]
        match_values = [self.value[:0]]
        nodes = np.zeros(len(starts), np.int32)
        is_active = starts < ends
        depth = 0
        while is_active.any():
            starts = starts[is_active]
            ends = ends[is_active]
            parents = nodes[is_active]
            nodes = self.base[parents] + data[starts + depth]
            depth += 1
            has_child = self.check[nodes] == parents
            is_match = has_child & (self.value[nodes] >= 0)
            match_starts.append(starts[is_match])
            match_values.append(self.value[nodes[is_match]])
            is_active = has_child & (starts + depth < ends)
        return np.concatenate(match_starts), np.concatenate(match_values)
