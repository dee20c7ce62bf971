"""Token counts of a byte-level BPE vocabulary without tokenizing most of the text.

Most pre-tokens are vocabulary entries that the merges build up to one single
token. Which entries these are is proved once, before the job, by merging every
entry. In the tasks such pre-tokens count as one token by a set lookup, and
only the others go through the merges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.llm.chunks import ChunkNumbers, tokenizer_path
from cirrus.llm.merging import NEVER, merge_parts
from cirrus.llm.texts import Numbering, documents, slices

# How the vocabulary's texts are cut before merging: contractions, letters, digits, other signs, white space.
PRE_TOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Chunks whose count a worker keeps; beyond that it starts again.
KEPT_CHUNKS = 600_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next free one from 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


@dataclass
class Merges:
    """Merges of a vocabulary: pairs of ids in ascending order with rank and merged id, and the ids of single bytes."""

    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    byte_ids: np.ndarray

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NEVER), self.merged[at]

    def counts(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each (not empty) word."""
        parts = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        return merge_parts(parts, np.fromiter(map(len, words), np.int64, len(words)), self.find)[1]


@dataclass
class Vocabulary:
    merges: Merges
    whole: frozenset[str]  # pre-tokens that are one token
    special: list[str]  # strings that are one token wherever they stand


def load_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file and prove which entries the merges leave whole."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    ids = spec["model"]["vocab"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
    order = np.argsort(keys)
    letters = byte_letters()
    merges = Merges(keys[order], order, np.array([ids[a + b] for a, b in pairs], np.int64)[order], np.array([ids[c] for c in letters], np.int64))
    value = {letter: b for b, letter in enumerate(letters)}
    entries = [bytes(map(value.__getitem__, entry)) for entry in ids if set(entry) <= value.keys()]
    whole = {entry.decode("utf-8", errors="replace") for entry, n in zip(entries, merges.counts(entries)) if n == 1}
    return Vocabulary(merges, frozenset(t for t in whole if "\ufffd" not in t), [t["content"] for t in spec.get("added_tokens", [])])


class ChunkCounts:
    """Token counts of distinct chunks, worked out once each."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pre_tokens = regex.compile(PRE_TOKEN)
        self.clear()

    def clear(self) -> None:
        self.chunks = ChunkNumbers(self.vocabulary.special)
        self.counts = np.zeros(0, np.int64)

    def of(self, texts: list[str]) -> np.ndarray:
        """Tokens of each whole text."""
        if len(self.counts) > KEPT_CHUNKS:
            self.clear()
        found, sizes = self.chunks.of(texts)
        self.counts = np.concatenate([self.counts, self._count(self.chunks.texts_from(len(self.counts)))])
        upto = np.r_[0, np.cumsum(self.counts[found])]
        ends = np.cumsum(sizes)
        return upto[ends] - upto[ends - sizes]

    def _count(self, chunks: list[str]) -> np.ndarray:
        whole = self.vocabulary.whole
        counts = np.zeros(len(chunks), np.int64)
        rest = Numbering()
        others, owners = [], []
        for i, chunk in enumerate(chunks):
            parts, special = self._without_special(chunk)
            found = [t for part in parts for t in self.pre_tokens.findall(part)]
            left = [rest[t] for t in found if t not in whole]
            counts[i] = special + len(found) - len(left)
            others += left
            owners += [i] * len(left)
        if others:
            merged = self.vocabulary.merges.counts([t.encode() for t in rest.names])
            np.add.at(counts, owners, merged[others])
        return counts

    def _without_special(self, text: str) -> tuple[list[str], int]:
        """What stands between the special strings, each of which is one token, and their number."""
        parts, count = [text], 0
        for special in self.vocabulary.special:
            if special in text:
                cut = [p.split(special) for p in parts]
                count += sum(len(c) - 1 for c in cut)
                parts = [p for c in cut for p in c]
        return parts, count


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole ``text``; both are 0 for NULL.

    Other columns are returned as they are; columns of those two names are replaced.
    """
    kept = docs.drop("n_bytes", "n_tokens")
    # A Python worker keeps the broadcast object, and with it the chunks it has met, from task to task.
    shared = docs.sparkSession.sparkContext.broadcast(ChunkCounts(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            size = pa.array([len(t.encode()) for t in texts], pa.int64())
            tokens = pa.array(counts.of(texts), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, size, tokens], names=[*batch.schema.names, "n_bytes", "n_tokens"])

    added = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    return kept.mapInArrow(count, T.StructType([*kept.schema.fields, *added]))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 512
) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    vocabulary = load_vocabulary(tokenizer or tokenizer_path("byte_bpe_50k.json"))
    counted = count_tokens(documents(spark, data_dir).select("doc_id", "text"), vocabulary)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
