"""Align the tokens of two vocabularies and count over the corpus which ids meet.

Where tokens of both end at the same byte, the text is cut into groups; every
pair of tokens inside a group is linked. The distinct id pairs of the corpus get
a minimal perfect hash function, so their document counts are dense vectors,
added up in a tree. A second pass aligns the documents again and looks up how
common each of their links is.

Both vocabularies end a token in front of a lone space, so texts are cut there,
and each distinct chunk of a few megabytes of text is aligned once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cirrus.llm.chunks import tokenizer_path
from cirrus.llm.perfect_hash import PerfectHash, mixed
from cirrus.llm.texts import documents, slices, spans, write_blocks
from cirrus.llm.token_counts import byte_letters
from cirrus.session import run_folder

# A space at which a text can be cut, and one that makes other cuts than at every space necessary (RE2).
_CUT = re.compile(r"(?<=[^ ]) (?=\S)")
_RUN = r"^ | $| [\s\v\x1c-\x1f\x85\p{Z}]"
# Bytes of text aligned at once: its tokens, pairs and groups take about eighty times as much memory.
SLICE_BYTES = 4 << 20
# How the byte-level vocabulary cuts texts before merging.
_PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters up to which tiktoken, which is faster, encodes a text in place of the tokenizers library.
SHORT_TEXT = 10_000
# Chunks that the vocabularies get as one text.
JOINED_CHUNKS = 256
# Pairs under one hash function, whose counts are sent to every worker at once.
SHARD_PAIRS = 1 << 22
# Pairs whose counts a task collects before it writes them down.
TASK_PAIRS = 1 << 22
# Vectors added up by one step of the tree, and the counts in a piece of a vector.
FAN_IN = 16
PIECE = 1 << 16

MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class Vocabularies:
    """Two vocabularies and the bytes that their tokens stand for."""

    def __init__(self, a: Tokenizer, b: SentencePieceProcessor):
        self.a, self.b = a, b
        value = {letter: n for n, letter in enumerate(byte_letters())}
        entries = a.get_vocab()
        spelled_a = [b""] * (max(entries.values()) + 1)
        for token, i in entries.items():
            spelled_a[i] = bytes(map(value.get, token)) if set(token) <= value.keys() else token.encode()
        spelled_b = [
            bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(b.get_piece_size())
        ]
        self.spelled = spelled_a, spelled_b
        special = {t.content for t in a.get_added_tokens_decoder().values()}
        self.ranks = {spelled_a[i]: i for token, i in entries.items() if token not in special}
        model = json.loads(a.to_str())["model"]
        merged = [entries["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        # Ids serve as ranks if later merges have larger ids than earlier ones, and single bytes the smallest.
        self.ranked = merged == sorted(merged) and max(i for s, i in self.ranks.items() if len(s) == 1) < merged[0]
        self.fast: tiktoken.Encoding | None = None
        self.lengths = tuple(np.array(list(map(len, s)), np.int64) for s in self.spelled)

    def _encode_a(self, texts: list[str]) -> Iterator[list[int]]:
        """Ids of A for each text; strings of special tokens are plain text."""
        if self.ranked and max(map(len, texts)) <= SHORT_TEXT:
            if self.fast is None:  # made in the worker, which cannot receive it
                self.fast = tiktoken.Encoding("vocabulary", pat_str=_PRE_TOKENS, mergeable_ranks=self.ranks, special_tokens={})
            return map(self.fast.encode_ordinary, texts)
        self.a.encode_special_tokens = True  # not kept when a worker receives the tokenizer
        return (e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False))

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids of both for a space and each text; none where one of them does not give the bytes back."""
        for at in range(0, len(texts), 64):  # what the libraries return is much larger than the ids
            part = texts[at : at + 64]
            for text, a, b in zip(part, self._encode_a([" " + t for t in part]), self.b.encode(part, num_threads=1)):
                want = b" " + text.encode()
                same = all(b"".join(map(s.__getitem__, ids)) == want for s, ids in zip(self.spelled, (a, b)))
                yield (a, b) if same else ([], [])


def _cut(texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct chunks of all texts, each without the space in front, their numbers text by text, and how many each text has."""
    runs = set(np.flatnonzero(pc.match_substring_regex(pa.array(texts, pa.large_string()), _RUN).to_numpy(zero_copy_only=False)).tolist())
    plain = [i for i, t in enumerate(texts) if t and i not in runs]
    others = {i: [c[k == 0 :] for k, c in enumerate(_CUT.split(" " + texts[i]))] for i in sorted(runs)}
    cut = pc.split_pattern(pa.array([texts[i] for i in plain], pa.large_string()), " ")
    counts = np.zeros(len(texts), np.int64)
    counts[plain] = cut.value_lengths().to_numpy()
    counts[list(others)] = list(map(len, others.values()))
    starts = np.cumsum(counts) - counts
    order = plain + list(others)
    pieces = pa.concat_arrays([cut.flatten(), pa.array([c for o in others.values() for c in o], pa.large_string())]).dictionary_encode()
    found = np.empty(len(pieces), np.int64)
    found[spans(starts[order], counts[order])] = pieces.indices.to_numpy()
    return pieces.dictionary, found, counts


def _joined(values: pa.Array, ends: np.ndarray, sign: str) -> pa.Array:
    """Neighbouring strings joined up to each of ``ends``."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), values), sign)


class Alignment:
    """The aligned chunks of some texts.

    ``found`` holds the chunk numbers of all texts, one after another, ``counts`` how
    many each has: none if a vocabulary does not give the text back. ``totals`` has
    a row per chunk: tokens of A, tokens of B, groups, links. ``keys`` lists the linked
    pairs (A id * 2^32 + B id) chunk by chunk, ``times`` how many links each entry
    stands for, ``sizes`` how many entries a chunk has.
    """

    def __init__(self, vocabularies: Vocabularies, texts: list[str]):
        chunks, self.found, self.counts = _cut(texts)
        names = chunks.to_pylist()
        # Chunks are encoded many at a time, but for those whose white space could join the next chunk's.
        alone = [n[:1].isspace() or n[-1:] == " " for n in names]
        batches = [[i] for i, single in enumerate(alone) if single]
        rest = [i for i, single in enumerate(alone) if not single]
        batches += [rest[i : i + JOINED_CHUNKS] for i in range(0, len(rest), JOINED_CHUNKS)]
        encoded = list(vocabularies.encode([" ".join([names[i] for i in b]) for b in batches]))
        broken = [b for b, (a, _) in zip(batches, encoded) if not a]
        if broken:
            batches, encoded = [b for b, (a, _) in zip(batches, encoded) if a], [e for e in encoded if e[0]]
            single = [[i] for b in broken for i in b]
            batches += single
            encoded += vocabularies.encode([names[i] for (i,) in single])
        order = np.array([i for b in batches for i in b], np.int64)
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        self.found = number[self.found]

        a, b = (np.fromiter(chain.from_iterable(e[side] for e in encoded), np.int64) for side in (0, 1))
        ends_a, ends_b = (np.cumsum(lengths[ids]) for lengths, ids in zip(vocabularies.lengths, (a, b)))
        size = pc.binary_length(chunks).to_numpy()[order] + 1
        lost = np.repeat([not e[0] for e in encoded], list(map(len, batches))) if len(order) else np.zeros(0, bool)
        ends = np.cumsum(np.where(lost, 0, size))
        owner = np.repeat(np.arange(len(texts)), self.counts)
        bad = np.bincount(owner[lost[self.found]], minlength=len(texts)) > 0
        self.found, self.counts = self.found[~bad[owner]], np.where(bad, 0, self.counts)

        # Bytes are counted through all chunks; each chunk's end is a cut.
        cuts = ends_a[np.isin(ends_a, ends_b, assume_unique=True)]
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        chunk = np.searchsorted(ends, cuts)  # the first of equal ends: a lost chunk has no cut
        n, groups = len(ends), len(cuts)
        many_a, many_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
        per_chunk = [np.bincount(chunk, w, minlength=n).astype(np.int64) for w in (many_a, many_b, np.ones(groups), many_a * many_b)]
        self.totals = np.stack(per_chunk, axis=1)

        # Equal ids of a group are one before they are paired, so long runs of one token stay small.
        (left, times_a), (right, times_b) = (_runs(np.sort(g << 32 | i)) for g, i in ((group_a, a), (group_b, b)))
        many = np.bincount(right >> 32, minlength=groups)
        wide = many[left >> 32]
        x, y = np.repeat(np.arange(len(left)), wide), spans((np.cumsum(many) - many)[left >> 32], wide)
        self.keys = (left[x] & 0xFFFFFFFF) << 32 | right[y] & 0xFFFFFFFF
        self.times = times_a[x] * times_b[y]
        self.sizes = np.bincount(chunk[left[x] >> 32], minlength=n)
        self._sides = (a, np.cumsum(many_a)), (b, np.cumsum(many_b)), np.cumsum(self.totals[:, 2])

    def sums(self, each: np.ndarray) -> np.ndarray:
        """Sum over each text of the rows of ``each``, which belong to chunks."""
        upto = np.r_[np.zeros((1, each.shape[1]), np.int64), np.cumsum(each[self.found], axis=0)]
        ends = np.cumsum(self.counts)
        return upto[ends] - upto[ends - self.counts]

    def written(self) -> pa.Array:
        """The groups of each text as A ids, a bar and B ids."""
        (a, ends_a), (b, ends_b), ends = self._sides
        sides = [_joined(pa.array(ids).cast(pa.string()), e, ",") for ids, e in ((a, ends_a), (b, ends_b))]
        chunks = _joined(pc.binary_join_element_wise(*sides, "|"), ends, ";")
        return _joined(chunks.take(pa.array(self.found)), np.cumsum(self.counts), ";")

    def text_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs and how many of the texts link each."""
        held = _runs(np.sort(np.repeat(np.arange(len(self.counts)), self.counts) << 32 | self.found))[0]
        keys, number = np.unique(self.keys, return_inverse=True)
        chunk = held & 0xFFFFFFFF
        at = spans((np.cumsum(self.sizes) - self.sizes)[chunk], self.sizes[chunk])
        once = _runs(np.sort(np.repeat(held >> 32, self.sizes[chunk]) << 32 | number[at]))[0]
        return keys, np.bincount(once & 0xFFFFFFFF, minlength=len(keys))


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array and how often each occurs."""
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)])
    return ordered[first], np.diff(first, append=len(ordered))


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, number = np.unique(keys, return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, number, counts)
    return keys, total


def _longs(values: np.ndarray) -> bytes:
    return values.astype("<i8").tobytes()


def count_pairs(docs: DataFrame, shared, path: str) -> DataFrame:
    """Align all texts; every task writes its distinct pairs and their document counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = counts = np.zeros(0, np.int64)
        for batch in slices(batches, size=SLICE_BYTES):
            more = Alignment(shared.value, [t or "" for t in batch.column("text").to_pylist()]).text_counts()
            keys, counts = _merged(np.concatenate([keys, more[0]]), np.concatenate([counts, more[1]]))
            if len(keys) >= TASK_PAIRS:
                yield pa.RecordBatch.from_pylist([{"keys": _longs(keys), "counts": _longs(counts)}])
                keys = counts = np.zeros(0, np.int64)
        if len(keys):
            yield pa.RecordBatch.from_pylist([{"keys": _longs(keys), "counts": _longs(counts)}])

    schema = "keys binary, counts binary"
    write_blocks(docs.select("text").mapInArrow(count, schema), path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def distinct_pairs(counted: DataFrame, path: str) -> DataFrame:
    """Every pair of the corpus once."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column("keys"):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(value.as_buffer(), "<i8"))], names=["pair"])

    counted.select("keys").mapInArrow(keys, "pair long").distinct().write.parquet(path)
    return counted.sparkSession.read.schema("pair long").parquet(path)


def _in_shard(keys: np.ndarray, shard: int, shards: int) -> np.ndarray:
    return mixed(keys, -1) % np.uint64(shards) == shard


def shard_hash(pairs: DataFrame, shard: int, shards: int) -> PerfectHash:
    """The hash function of one of ``shards`` parts of all pairs, which has about SHARD_PAIRS of them at most."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("pair").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([_longs(keys[_in_shard(keys, shard, shards)])], pa.binary())], names=["keys"])

    found = pairs.mapInArrow(own, "keys binary").collect()
    return PerfectHash(np.concatenate([np.zeros(0, np.int64), *[np.frombuffer(r["keys"], "<i8") for r in found]]))


def summed_counts(counted: DataFrame, index: PerfectHash) -> np.ndarray:
    """Document counts of all pairs of ``index``: each task fills a dense vector, and a tree adds the vectors up."""
    spark = counted.sparkSession
    shared = spark.sparkContext.broadcast(index)
    schema = "piece int, lot int, counts binary"

    def rows(lot: int, vector: np.ndarray, first: int = 0) -> Iterator[pa.RecordBatch]:
        for piece in range(0, len(vector), PIECE):
            data = [[first + piece // PIECE], [lot], [_longs(vector[piece : piece + PIECE])]]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(data, (pa.int32(), pa.int32(), pa.binary()))], names=["piece", "lot", "counts"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, vector = shared.value, None
        for batch in batches:
            for keys, counts in zip(batch.column("keys"), batch.column("counts")):
                if vector is None:
                    vector = np.zeros(len(index.keys), np.int64)
                at = index.find(np.frombuffer(keys.as_buffer(), "<i8"))
                vector[at[at >= 0]] += np.frombuffer(counts.as_buffer(), "<i8")[at >= 0]
        if vector is not None:
            yield from rows(TaskContext.get().partitionId(), vector)

    def add(group: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(v.as_buffer(), "<i8") for v in group.column("counts")], axis=0)
        return pa.Table.from_batches(rows(group.column("lot")[0].as_py() // FAN_IN, total, group.column("piece")[0].as_py()))

    vectors, lots = counted.mapInArrow(fill, schema), counted.rdd.getNumPartitions()
    while lots > 1:
        vectors = vectors.groupBy("piece", F.floor(F.col("lot") / FAN_IN)).applyInArrow(add, schema)
        lots = -(-lots // FAN_IN)
    found = sorted((r["piece"], r["counts"]) for r in vectors.collect())
    return np.concatenate([np.zeros(0, np.int64), *[np.frombuffer(c, "<i8") for _, c in found]])


@dataclass
class PairCounts:
    """Document counts of a shard's pairs, and the highest count that each A id has with any B id."""

    index: PerfectHash
    counts: np.ndarray
    best: np.ndarray

    def measure(self, found: Alignment) -> np.ndarray:
        """For every text its links whose count is the best of their A id, and the sum of all links' counts."""
        number = self.index.find(found.keys)
        count = np.append(self.counts, 0)[number]  # -1, no pair of this shard, reads the 0
        best = (count > 0) & (count == self.best[found.keys >> 32])
        upto = np.r_[np.zeros((1, 2), np.int64), np.cumsum(np.stack([found.times * best, found.times * count], axis=1), axis=0)]
        ends = np.cumsum(found.sizes)
        return found.sums(upto[ends] - upto[ends - found.sizes])


def align(docs: DataFrame, path: str, a: str, b: str) -> DataFrame:
    """``docs`` with the alignment of every whole ``text`` under two vocabulary files.

    Adds ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose
    pair is in as many documents as any pair of its A id), ``count_sum`` (documents
    that hold a link's pair, summed over links) and ``groups_sha256``. A text that is
    NULL or empty, or that a vocabulary does not give back, has zeros and ''. Other
    columns are returned as they are; columns of those names are replaced.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(a)
    shared = spark.sparkContext.broadcast(Vocabularies(tokenizer, SentencePieceProcessor(model_file=b)))
    counted = count_pairs(docs, shared, f"{path}/counted")
    pairs = distinct_pairs(counted, f"{path}/pairs")
    shards = -(-pairs.count() // SHARD_PAIRS) or 1
    # One number for each id of A; the pairs themselves are met one shard at a time.
    best = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
    ready = None
    for shard in range(shards):
        index = shard_hash(pairs, shard, shards)
        counts = summed_counts(counted, index)
        np.maximum.at(best, index.keys >> 32, counts)
        ready = index, counts
    kept = docs.drop(*MEASURES, "groups_sha256")
    added = [*[T.StructField(m, T.LongType()) for m in MEASURES], T.StructField("groups_sha256", T.StringType())]
    schema = T.StructType([*kept.schema.fields, *added])
    result = None
    for shard in range(shards):
        index, counts = ready if shards == 1 else (index := shard_hash(pairs, shard, shards), summed_counts(counted, index))
        looked = spark.sparkContext.broadcast(PairCounts(index, counts, best))
        result = (kept if result is None else result).mapInArrow(_measure(shared, looked, result is not None), schema)
        if shard < shards - 1:
            result.write.parquet(f"{path}/shard-{shard}")
            result = spark.read.schema(schema).parquet(f"{path}/shard-{shard}")
    return result


def _measure(shared, looked, again: bool):
    """The pass that measures texts by the pair counts of one shard; ``again`` adds to what other shards gave."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE_BYTES):
            found = Alignment(shared.value, [t or "" for t in batch.column("text").to_pylist()])
            sums = np.column_stack([found.sums(found.totals), looked.value.measure(found)])
            digests = [sha256(w.as_buffer()).hexdigest() if n else "" for w, n in zip(found.written(), found.counts.tolist())]
            columns = batch.columns
            if again:
                columns = columns[: -len(MEASURES) - 1]
                sums[:, 4:] += np.column_stack([batch.column(m).to_numpy() for m in MEASURES[4:]])
            names = batch.schema.names[: len(columns)]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, sums.T), pa.array(digests, pa.string())], names=[*names, *MEASURES, "groups_sha256"])

    return measure


def document_alignments(spark: SparkSession, data_dir: str, a: str | None = None, b: str | None = None) -> DataFrame:
    """How the byte-level and the piece vocabulary align on every document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    a, b = a or tokenizer_path("byte_bpe_50k.json"), b or tokenizer_path("piece_bpe_32k.model")
    return align(docs, run_folder(spark, "alignment"), a, b).drop("text")
