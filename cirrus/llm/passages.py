"""Passages that texts repeat: what followed the same words elsewhere foretells a text's next bytes.

A text is cut where a hash of its last two words says so, so copies are cut
alike wherever they stand. The words before a cut are the passage's key; all
passages with one key vote on how it goes on.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

from cirrus.llm.texts import spans

# Words before a cut that are its key, and words from one cut to the next, on average.
KEY_WORDS, CUT_EVERY = 2, np.uint64(3)
# What speaks for a passage is told apart in these steps, and what speaks against it in four.
_STRENGTHS = 2 ** np.arange(1, 15)
KINDS = 4 * (len(_STRENGTHS) + 1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def cuts(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens before which a passage begins, and the keys there; from each token's hash and its text's number."""
    key = np.zeros(max(len(hashes) - KEY_WORDS, 0), np.uint64)
    for back in range(KEY_WORDS):
        key = (key ^ hashes[back : back + len(key)]) * _SPREAD
        key ^= key >> np.uint64(29)
    begins = np.flatnonzero((key % CUT_EVERY == 0) & (texts[: len(key)] == texts[KEY_WORDS:]))
    return begins + KEY_WORDS, key[begins] * _SPREAD


def _agreement(own: bytes, told: bytes) -> tuple[int, int]:
    """Bytes of ``own`` that ``told`` foretells before it ends or is wrong, and whether it is wrong then."""
    short = min(len(own), len(told))
    if own[:short] == told[:short]:
        return short, 0
    return int((np.frombuffer(own, np.uint8, short) != np.frombuffer(told, np.uint8, short)).argmax()), 1


def vote(keys: np.ndarray, passages: list[bytes], counts: np.ndarray) -> np.ndarray:
    """For each passage (said so, said otherwise, bytes foretold, wrong then) by the others with its key.

    ``counts`` tells how often training texts have the passage in its row. A row
    that counts has one occurrence less for itself.
    """
    out = np.zeros((len(keys), 4), np.int32)
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0][: len(keys)])
    ends = np.append(starts[1:], len(keys))
    for start, end in zip(starts.tolist(), ends.tolist()):
        if end - start == 1 and counts[order[start]] < 2:
            continue
        rows = order[start:end].tolist()
        votes: Counter[bytes] = Counter()
        for row in rows:
            votes[passages[row]] += int(counts[row])
        total = votes.total()
        if not total:
            continue
        leading = sorted(votes, key=lambda p: (-votes[p], p))[:2]
        for row in rows:
            own, less = passages[row], int(counts[row] > 0)
            said, told = max((votes[p] - (less if p == own else 0), p) for p in leading)
            if said > 0:
                out[row] = (said, total - less - said, *_agreement(own, told))
    return out


def foretold(votes: np.ndarray, first: np.ndarray, n: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens that passages foretell, whether they came, and the kind of each by how much speaks for it.

    Passages have a row in ``votes``, and ``n`` tokens from ``first`` on; ``begins`` has the start of every token, and the
    end of the last. Bytes that agreed so far, in this passage and in whole ones right before it, speak for it like votes.
    """
    said, otherwise, agreed, wrong = votes.T.astype(np.int64)
    starts, sizes = begins[first], begins[first + n] - begins[first]
    follows = np.zeros(len(first), bool)
    follows[1:] = (agreed == sizes)[:-1] & (first[1:] == (first + n)[:-1])
    before = np.cumsum(sizes) - sizes
    earlier = before - np.maximum.accumulate(np.where(follows, 0, before))
    token, row = spans(first, n), np.repeat(np.arange(len(first)), n)
    along, end = begins[token] - starts[row], begins[token + 1] - starts[row]
    told = (said[row] > 0) & (along <= agreed[row]) & ((end <= agreed[row]) | (wrong[row] > 0))
    token, row, along, end = token[told], row[told], along[told], end[told]
    speaks = np.searchsorted(_STRENGTHS, said[row] + earlier[row] + along, "right")
    against = np.searchsorted([1, 2, 4], otherwise[row], "right")
    return token, end <= agreed[row], speaks * 4 + against
