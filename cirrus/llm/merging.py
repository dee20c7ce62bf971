"""Byte-pair merges of many words at once, in numpy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

NEVER = 1 << 30

# Given the left and right parts of pairs: the rank of each merge (NEVER if there is none) and the merged part.
Lookup = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def merge_parts(parts: np.ndarray, sizes: np.ndarray, lookup: Lookup) -> tuple[np.ndarray, np.ndarray]:
    """Merge neighbouring parts inside each word until no pair of it can merge.

    ``parts`` holds the words' parts one after another, ``sizes`` (each at least
    1) how many each word has. In every step each word merges its pair of lowest
    rank, the leftmost of equals. Returns the parts left and their number per word.
    """
    n = len(parts)
    if not n:
        return parts, sizes
    parts = parts.copy()
    first = np.cumsum(sizes) - sizes
    following, previous = np.arange(1, n + 1), np.arange(-1, n - 1)
    following[first + sizes - 1] = n  # n and -1 stand for no neighbour
    previous[first] = -1
    order = np.full(n, NEVER * n)  # rank and place of the pair that starts at each part
    merged = np.zeros(n, parts.dtype)
    alive = np.ones(n, bool)

    def rate(at: np.ndarray) -> None:
        order[at] = NEVER * n
        at = at[following[at] < n]
        rank, merged[at] = lookup(parts[at], parts[following[at]])
        order[at] = rank * n + at

    rate(np.arange(n))
    while True:
        best = np.minimum.reduceat(order, first)
        at = best[best < NEVER * n] % n
        if not len(at):
            return parts[alive], np.add.reduceat(alive, first, dtype=np.int64)
        gone = following[at]
        parts[at] = merged[at]
        alive[gone] = False
        order[gone] = NEVER * n
        following[at] = following[gone]
        linked = at[following[at] < n]
        previous[following[linked]] = linked
        rate(at)
        rate(previous[at][previous[at] >= 0])
