"""A minimal perfect hash function over given numbers, in numpy.

Every key claims a place in a field twice as large as the number of keys. Keys
that are alone at their place stay there, the others go on to a smaller field.
A key's index is the number of taken places before its own, so n keys get the
indexes 0 to n - 1, at about four bits a key. The keys are kept in that order,
which tells a key that is not among them.
"""

from __future__ import annotations

import numpy as np


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well mixed bits of every key."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(31)


class PerfectHash:
    """Numbers the distinct ``keys`` from 0 on; ``keys`` then lists them by number."""

    def __init__(self, keys: np.ndarray):
        self.fields: list[tuple[np.ndarray, np.ndarray]] = []  # 64 places to a word, and the keys before each word
        left, placed, before = keys, [], 0
        while len(left):
            words = len(left) // 32 + 1
            at = self._places(left, len(self.fields), words)
            taken = np.bincount(at, minlength=64 * words) == 1
            field = np.packbits(taken, bitorder="little").view("<u8")
            counts = np.bitwise_count(field).astype(np.int64)
            self.fields.append((field, before + np.cumsum(counts) - counts))
            alone = taken[at]
            placed.append(left[alone][np.argsort(at[alone])])
            before += len(placed[-1])
            left = left[~alone]
        self.keys = np.concatenate([np.zeros(0, np.int64), *placed])

    @staticmethod
    def _places(keys: np.ndarray, number: int, words: int) -> np.ndarray:
        return (mixed(keys, number) % np.uint64(64 * words)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for one that has none."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for number, (field, before) in enumerate(self.fields):
            at = self._places(keys[left], number, len(field))
            word, bit = field[at >> 6], (at & 63).astype(np.uint64)
            taken = (word >> bit & np.uint64(1)) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[taken]] = before[at[taken] >> 6] + below[taken]
            left = left[~taken]
        there = found >= 0
        found[there] = np.where(self.keys[found[there]] == keys[there], found[there], -1)
        return found
