"""Positions of many 64-bit hashes in a fixed set, found with a few array operations."""

from __future__ import annotations

import numpy as np


class HashIndex:
    """Well spread hashes in ascending order, with a table from their leading bits to their places."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        bits = max(1, len(self.keys)).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        first = np.searchsorted((self.keys >> self.shift).astype(np.int64), np.arange(2**bits + 1))
        self.first = first.astype(np.int32)
        self.deepest = int(np.diff(first).max(initial=0))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each hash among ``keys``, -1 if absent."""
        bucket = (hashes >> self.shift).astype(np.int64)
        place, end = self.first[bucket], self.first[bucket + 1]
        out = np.full(len(hashes), -1, np.int32)
        rest = np.flatnonzero(place < end)
        for _ in range(self.deepest):
            if not len(rest):
                break
            at = place[rest]
            hit = self.keys[at] == hashes[rest]
            out[rest[hit]] = at[hit]
            rest = rest[~hit]
            place[rest] += 1
            rest = rest[place[rest] < end[rest]]
        return out
