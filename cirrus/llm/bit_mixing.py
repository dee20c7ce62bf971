"""Bit predictors of the bytes of tokens, combined by online logistic mixing.

Every byte is predicted bit by bit. A predictor knows how often each byte
followed its context: the last one, two, three or five bytes, or all since the
token began. Contexts are hashed, and no context reaches into another token.
The log odds of the predictors are added with weights that a gate chooses by how
much each predictor has seen. The weights change while bits are read, and a last
table refines the mix by how often it was right.

A key holds a context in its upper 56 bits and the byte that follows in the
lower 8, so in sorted keys all bytes that begin with the same bits lie side by
side. What a predictor knows of a byte's 8 bits is 8 states, each made of two
levels: how often that bit came, and how often the other.
"""

from __future__ import annotations

import numpy as np

from cirrus.llm.texts import spans

# Last bytes that a predictor looks at; one more looks back to the start of the token.
ORDERS = (1, 2, 3, 5)
PREDICTORS = len(ORDERS) + 1
# Never part of UTF-8; stands before a token, and ends a text.
END = b"\xff"
# Counts that the levels stand for: all up to 16, then each a quarter more than the last.
LEVELS = np.rint(np.concatenate([np.arange(16), 16 * 1.25 ** np.arange(112)])).astype(np.int64)
_BETWEEN = (LEVELS[1:] + LEVELS[:-1] + 1) // 2

_CONTEXT = np.uint64((1 << 56) - 1)
_SPREAD, _BASE = np.uint64(0x9E3779B97F4A7C15), 0xD1342543DE82EF95
_SIGNS = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)

# Log odds of each state, and the group of states that share a weight: by how much was seen, and whether both bits were.
_CAME, _OTHER = np.repeat(LEVELS, len(LEVELS)), np.tile(LEVELS, len(LEVELS))
ODDS = np.log((_CAME + 0.2) / (_OTHER + 0.2)).astype(np.float32)
GROUP = np.searchsorted([1, 3, 8, 40], _CAME + _OTHER) + 5 * (np.minimum(_CAME, _OTHER) > 0)
GROUPS = 10

# The refining table has one entry for each half of a unit of log odds.
_STEPS = np.arange(0, 16.5, 0.5)
# Bits read between two changes of the weights, and how far a change goes.
_BLOCK, _RATE = 2048, 0.05


def keys_of(tokens: list[bytes]):
    """For each predictor the keys of all bytes of ``tokens``, one token after another."""
    pad = END * max(ORDERS)
    data = np.frombuffer(b"".join([part for token in tokens for part in (pad, token)]), np.uint8)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    starts = np.cumsum(lengths + len(pad)) - lengths
    at = spans(starts, lengths)
    following = data[at].astype(np.uint64)
    for number in range(PREDICTORS):
        if number < len(ORDERS):
            context = np.zeros(len(at), np.uint64)
            for back in range(1, ORDERS[number] + 1):
                context = context << np.uint64(8) | data[at - back]
        else:  # a sum of the bytes times powers, divided by the power at the token's start
            powers, back = np.full(len(data) + 1, _BASE, np.uint64), np.full(len(data) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
            powers[0] = back[0] = 1
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_SIGNS[data] * np.cumprod(powers)[:-1])])
            begin = np.repeat(starts, lengths)
            context = (sums[at] - sums[begin]) * np.cumprod(back)[begin] * _SPREAD >> np.uint64(16)
        # Multiplying by odd numbers and folding spread the contexts evenly and keep distinct ones apart.
        context |= np.uint64(number << 48)
        context = context * _SPREAD & _CONTEXT
        context ^= context >> np.uint64(28)
        yield (context * _SPREAD & _CONTEXT) << np.uint64(8) | following


def tally(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the sum of ``times`` of each, and the place there of every key."""
    distinct, place = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(distinct), np.int64)
    np.add.at(sums, place, times)
    return distinct, sums, place


def states_of(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The 8 states of each key, from the counts of all keys of its context; a key may stand there several times."""
    order = np.argsort(keys)
    ordered, n = keys[order], np.concatenate([[0], np.cumsum(counts[order], dtype=np.int64)])
    states = np.empty((len(keys), 8), np.uint16)
    for bits in range(9):
        known = ordered >> np.uint64(8 - bits)
        first = np.flatnonzero(np.concatenate([[True], known[1:] != known[:-1]]))
        ends = np.append(first[1:], len(keys))
        came = np.repeat(n[ends] - n[first], ends - first)
        if bits:
            states[:, bits - 1] = state(came, before - came)
        before = came
    out = np.empty_like(states)
    out[order] = states
    return out


def state(came: np.ndarray, other: np.ndarray) -> np.ndarray:
    levels = [np.searchsorted(_BETWEEN, c, "right") for c in (came, other)]
    return (levels[0] * len(LEVELS) + levels[1]).astype(np.uint16)


def one_less(states: np.ndarray) -> np.ndarray:
    """The states as they were before the bit that came was counted."""
    return state(np.maximum(_CAME[states] - 1, 0), _OTHER[states])


def gates(states: np.ndarray) -> np.ndarray:
    """The gates of all predictors' weights, from ``states`` (predictor, bit): what each saw, and what the last one saw."""
    return GROUP[states] + GROUPS * GROUP[states[-1]]


class Mixer:
    """Weights (input, gate) of log odds, and how often mixes of each strength were right and wrong."""

    def __init__(self, start: list[float], gates: int = GROUPS**2) -> None:
        self.weights = np.repeat(np.array(start)[:, None], gates, axis=1)
        sure = 1 / (1 + np.exp(-_STEPS))
        self.right, self.wrong = 20 * sure, 20 * (1 - sure)

    def numbers(self) -> list[float]:
        return np.concatenate([self.weights.ravel(), self.right, self.wrong]).tolist()

    def set(self, numbers: list[float]) -> Mixer:
        weights, self.right, self.wrong = np.split(np.array(numbers), [self.weights.size, self.weights.size + len(_STEPS)])
        self.weights = weights.reshape(self.weights.shape)
        return self

    def _mix(self, odds: np.ndarray, gates: np.ndarray) -> np.ndarray:
        return sum(own[gate] * o for own, gate, o in zip(self.weights, gates, odds))

    def read(self, odds: np.ndarray, gates: np.ndarray, times: np.ndarray) -> None:
        """Learn from bits in order: ``odds`` and ``gates`` (input, bit) speak for the bit that came, ``times`` weighs it."""
        inputs, width = self.weights.shape
        slopes = np.full(self.weights.size, 1e-6)
        for start in range(0, odds.shape[1], _BLOCK):
            own = slice(start, start + _BLOCK)
            mixed = self._mix(odds[:, own], gates[:, own])
            missed = times[own] / (1 + np.exp(np.clip(mixed, -30, 30)))
            places = gates[:, own] + width * np.arange(inputs)[:, None]
            slope = np.bincount(places.ravel(), (missed * odds[:, own]).ravel(), self.weights.size)
            slopes += slope**2
            self.weights += (_RATE * slope / np.sqrt(slopes)).reshape(self.weights.shape)
            step = np.minimum(np.rint(2 * np.abs(mixed)), len(_STEPS) - 1).astype(np.int64)
            self.right += np.bincount(step, times[own] * (mixed > 0), len(_STEPS))
            self.wrong += np.bincount(step, times[own] * (mixed < 0), len(_STEPS))

    def odds(self, odds: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """Log odds of the bits that came: the mean of the mix and of what became of mixes as strong."""
        mixed = self._mix(odds, gates)
        became = np.log((self.right + 0.01) / (self.wrong + 0.01))
        became[0] = 0  # so that the odds of a bit and of its opposite add up to nothing
        return (mixed + np.sign(mixed) * np.interp(np.abs(mixed), _STEPS, became)) / 2


def log10_p(odds: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, -odds) / -np.log(10)
