"""Token-id files compressed by pair replacement (Re-Pair), readable at any document.

Ids are written in blocks. A block has its own grammar: the most frequent pair
of symbols becomes a new symbol, again and again, until no pair is frequent.
Pairs inside the text chunks that the tokenizer keeps apart come first, counted
over the block's distinct chunks, each weighted by its occurrences. Then pairs
are replaced throughout each document, so words that come together and copied
passages become one symbol. With every rule the block stores how many ids it
expands to, so one document is found and decoded without expanding those before it.

A file is Parquet with one row per block, written by Spark, so lost tasks leave
no half-written files and any storage that Spark writes to can hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cirrus.llm.chunks import ChunkNumbers, tokenizer_path
from cirrus.llm.texts import documents, slices, spans, write_blocks
from cirrus.session import run_folder

# Symbols below this number are token ids, the others are rules: symbol FIRST_RULE + i is rule i.
FIRST_RULE = 1 << 24
# Chunks whose ids a worker keeps; beyond that it starts again.
KEPT_CHUNKS = 600_000
# Chunks that the tokenizer gets as one text.
JOINED_CHUNKS = 256
# Bytes of text in a block.
BLOCK_TEXT = 8 << 20
# Occurrences from which on a pair saves more than its rule takes: 4 bytes each, against 12.
FREQUENT = 4
_SPREAD = -0x61C8864680B583EB

BLOCK_SCHEMA = """
shard int, block int, first_token long, n_tokens long,
doc_ids binary, doc_tokens binary, doc_symbols binary, rules binary, lengths binary, symbols binary
"""


@dataclass
class Grammar:
    """Rules (left symbol, right symbol) and the number of ids that each expands to."""

    rules: np.ndarray
    lengths: np.ndarray

    def expansions(self) -> tuple[np.ndarray, np.ndarray]:
        """All rules' ids, one rule after another, and the start of each."""
        starts = np.cumsum(self.lengths) - self.lengths
        ids = np.zeros(int(self.lengths.sum()), np.uint32)
        order = np.argsort(self.lengths, kind="stable")
        # Both symbols of a rule expand to fewer ids than the rule, so shorter rules come first.
        for own in np.split(order, np.flatnonzero(np.diff(self.lengths[order])) + 1):
            to = starts[own]
            for symbols in self.rules[own].T:
                plain = symbols < FIRST_RULE
                ids[to[plain]] = symbols[plain]
                rules = symbols[~plain] - FIRST_RULE
                ids[spans(to[~plain], self.lengths[rules])] = ids[spans(starts[rules], self.lengths[rules])]
                to = to + 1
                to[~plain] += self.lengths[rules] - 1
        return ids, starts

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The token ids that ``symbols`` stand for."""
        ids, starts = self.expansions()
        rule = symbols >= FIRST_RULE
        index = np.where(rule, symbols.astype(np.int64) - FIRST_RULE, 0)
        # Plain ids are read from behind the rules' ids.
        source = np.where(rule, starts[index] if len(starts) else 0, len(ids) + np.arange(len(symbols)))
        length = np.where(rule, self.lengths[index] if len(starts) else 1, 1)
        return np.concatenate([ids, symbols.astype(np.uint32)])[spans(source, length)]


def compress(symbols: np.ndarray, sizes: np.ndarray, weights: np.ndarray | None = None, known: Grammar | None = None) -> tuple[Grammar, np.ndarray, np.ndarray]:
    """Replace pairs inside sequences, that occur ``weights`` times each, until no pair is frequent.

    ``symbols`` holds the sequences, of ``sizes``, one after another. Each round
    replaces every frequent pair where no pair that overlaps it is more frequent.
    Returns the grammar, which goes on from the ``known`` one, the shortened
    sequences and their sizes.
    """
    n = len(symbols)
    symbols = np.append(symbols, 0).astype(np.int64)
    ends = np.cumsum(sizes)
    # Symbols are linked, so a round looks only at the pairs that may still be frequent. Place n is behind all.
    behind, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
    last = ends[sizes > 0] - 1
    behind[last] = behind[n] = n
    before[np.append(0, last + 1)] = n
    times = None if weights is None else np.repeat(weights, sizes)
    rank = np.full(n + 1, n, np.int32)
    there, counted = np.ones(n, bool), np.ones(n, bool)
    rules, lengths = [known.rules] if known else [np.zeros((0, 2), np.int64)], known.lengths if known else np.zeros(0, np.int64)
    while True:
        at = np.flatnonzero(counted)
        at = at[behind[at] < n]
        keys = symbols[at] << 32 | symbols[behind[at]]
        if len(at) > 1 << 16:  # most pairs are rare, and so are all that share their hash
            hashes = (keys * _SPREAD >> 42) & (1 << 22) - 1
            often = np.bincount(hashes, None if times is None else times[at])[hashes] >= FREQUENT
            at, keys = at[often], keys[often]
        pairs, which = np.unique(keys, return_inverse=True)
        counts = np.bincount(which, None if times is None else times[at], len(pairs))
        order = np.empty(len(pairs), np.int32)
        order[np.argsort(-counts, kind="stable")] = np.arange(len(pairs))
        often = counts[which] >= FREQUENT
        at, which = at[often], which[often]
        if not len(at):
            break
        # A rare pair is not looked at again until one of its symbols changes.
        counted[:] = False
        counted[at] = True
        rank[at] = order[which]
        start = at[(rank[at] <= rank[before[at]]) & (rank[at] <= rank[behind[at]])]
        rank[at] = n
        # Neighbours among these are one pair again and again, as in "aaaa": every other one is replaced.
        number = np.arange(len(start))
        follows = np.append(False, behind[start[:-1]] == start[1:])
        start = start[(number - np.maximum.accumulate(np.where(follows, 0, number))) % 2 == 0]
        gone = behind[start]
        used, which = np.unique(symbols[start] << 32 | symbols[gone], return_inverse=True)
        made = np.stack([used >> 32, used & 0xFFFFFFFF], axis=1)
        symbols[start] = FIRST_RULE + len(lengths) + which
        rules.append(made)
        lengths = np.append(lengths, np.where(made < FIRST_RULE, 1, np.append(lengths, 1)[np.maximum(made - FIRST_RULE, -1)]).sum(axis=1))
        there[gone] = counted[gone] = False
        behind[start] = behind[gone]
        before[behind[start]] = start
        before[n] = n
        earlier = before[start]
        counted[start] = counted[earlier[earlier < n]] = True
    left = np.append(0, np.cumsum(there))
    return Grammar(np.concatenate(rules), lengths), symbols[:n][there], left[ends] - left[ends - sizes]


class ChunkIds:
    """Token ids of distinct chunks, asked from the tokenizer once each."""

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        self.tokenizer = tokenizer
        self.end_id = end_id
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        # The vocabulary writes every byte as one character.
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.clear()

    def clear(self) -> None:
        self.chunks = ChunkNumbers([t.content for t in self.tokenizer.get_added_tokens_decoder().values()])
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def number(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Chunk numbers of all texts, each text closed by the end id's chunk, and how many each text has."""
        if len(self.sizes) > KEPT_CHUNKS:
            self.clear()
        found, counts = self.chunks.of(texts, end=True)
        ids, sizes = self._encode(self.chunks.numbers.names[len(self.sizes) :], self.chunks.texts_from(len(self.sizes)))
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        return found, counts

    def _encode(self, names: list[str | None], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks, one after another, and how many each has.

        Chunks behind a space are tokenized many in one text, since no token
        spans them; the bytes that its tokens stand for tell where each ends.
        """
        alone = np.fromiter((n is None or n[:1] == " " for n in names), bool, len(names))
        single = [texts[i] for i in np.flatnonzero(alone)]
        got = [e.ids for e in self.tokenizer.encode_batch_fast(single, add_special_tokens=False)]
        got = [[self.end_id] if names[i] is None else ids for i, ids in zip(np.flatnonzero(alone), got)]
        behind = [texts[i] for i in np.flatnonzero(~alone)]
        joined = ["".join(behind[i : i + JOINED_CHUNKS]) for i in range(0, len(behind), JOINED_CHUNKS)]
        ids = [np.zeros(0, np.uint32)]
        for i in range(0, len(joined), 64):  # what the tokenizer returns is much larger than the ids
            ids += [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(joined[i : i + 64], add_special_tokens=False)]
        ids = np.concatenate(ids)
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(pc.binary_length(pa.array(behind, pa.string())).to_numpy()), side="right")
        sizes = np.zeros(len(names), np.int64)
        sizes[alone] = list(map(len, got))
        sizes[~alone] = np.diff(ends, prepend=0)
        starts = np.cumsum(sizes) - sizes
        out = np.empty(int(sizes.sum()), np.uint32)
        out[spans(starts[alone], sizes[alone])] = [i for ids_ in got for i in ids_]
        out[spans(starts[~alone], sizes[~alone])] = ids
        return out, sizes


def pack_block(doc_ids: np.ndarray, found: np.ndarray, counts: np.ndarray, chunks: ChunkIds) -> dict:
    """One block of documents, given the chunk numbers of each."""
    times = np.bincount(found)
    used = np.flatnonzero(times)
    which, times = (np.cumsum(times > 0) - 1)[found], times[used]
    starts = np.cumsum(chunks.sizes) - chunks.sizes
    sizes = chunks.sizes[used]
    grammar, symbols, shorter = compress(chunks.ids[spans(starts[used], sizes)], sizes, times)
    text = symbols[spans((np.cumsum(shorter) - shorter)[which], shorter[which])]
    first = np.cumsum(counts) - counts
    tokens = np.add.reduceat(sizes[which], first)
    grammar, text, doc_symbols = compress(text, np.add.reduceat(shorter[which], first), known=grammar)
    return {
        "n_tokens": int(tokens.sum()),
        "doc_ids": doc_ids.astype("<i8").tobytes(),
        "doc_tokens": tokens.astype("<i8").tobytes(),
        "doc_symbols": doc_symbols.astype("<i8").tobytes(),
        "rules": grammar.rules.astype("<u4").tobytes(),
        "lengths": grammar.lengths.astype("<u4").tobytes(),
        "symbols": text.astype("<u4").tobytes(),
    }


def unpack_block(block: dict) -> Iterator[tuple[int, int, np.ndarray]]:
    """(doc_id, ids before it in the block, its ids) of every document of a block."""
    grammar = Grammar(np.frombuffer(block["rules"], "<u4").reshape(-1, 2).astype(np.int64), np.frombuffer(block["lengths"], "<u4").astype(np.int64))
    ids = grammar.expand(np.frombuffer(block["symbols"], "<u4"))
    at = 0
    for doc_id, n in zip(np.frombuffer(block["doc_ids"], "<i8").tolist(), np.frombuffer(block["doc_tokens"], "<i8").tolist()):
        yield doc_id, at, ids[at : at + n]
        at += n


def read_document(block: dict, doc_id: int) -> np.ndarray:
    """The ids of one document, expanding only its own symbols."""
    at = int(np.flatnonzero(np.frombuffer(block["doc_ids"], "<i8") == doc_id)[0])
    ends = np.cumsum(np.frombuffer(block["doc_symbols"], "<i8"))
    symbols = np.frombuffer(block["symbols"], "<u4")[(ends[at - 1] if at else 0) : ends[at]]
    grammar = Grammar(np.frombuffer(block["rules"], "<u4").reshape(-1, 2).astype(np.int64), np.frombuffer(block["lengths"], "<u4").astype(np.int64))
    return grammar.expand(symbols)


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every whole ``text`` (NULL: empty), add ``end_id``, and write blocks in ascending ``doc_id`` order.

    Rows are dealt to shards by ranges of ``doc_id``. A document's special strings
    are encoded as the tokenizer does by default. Rows with a NULL ``doc_id`` are
    left out, since the files are found by id.
    """
    spark = docs.sparkSession
    # A Python worker keeps the broadcast object, and with it the chunks it has met, from task to task.
    shared = spark.sparkContext.broadcast(ChunkIds(Tokenizer.from_file(tokenizer), end_id))
    rows = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = shared.value
        shard, first = TaskContext.get().partitionId(), 0
        for number, batch in enumerate(slices(batches, size=BLOCK_TEXT)):
            found, counts = chunks.number([t or "" for t in batch.column("text").to_pylist()])
            block = pack_block(batch.column("doc_id").to_numpy(), found, counts, chunks)
            yield pa.RecordBatch.from_pylist([{"shard": shard, "block": number, "first_token": first, **block}], schema=layout)
            first += block["n_tokens"]

    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    layout = pa.schema([(n, kinds[k]) for n, k in (f.split() for f in BLOCK_SCHEMA.strip().split(","))])
    write_blocks(ordered.mapInArrow(encode, BLOCK_SCHEMA), path)


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Decode every document of the files: ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("total"))  # one row per shard
    before = F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select("shard", F.coalesce(before, F.lit(0)).alias("shard_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                found = [(d, block["first_token"] + at, len(ids), zlib.crc32(ids.astype("<u4"))) for d, at, ids in unpack_block(block)]
                columns = [pa.array(c, pa.int64()) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["shard"]] * len(found), pa.int32()), *columns], names=["shard", "doc_id", "at", "n_tokens", "ids_crc32"]
                )

    digests = blocks.mapInArrow(decode, "shard int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return digests.join(F.broadcast(starts), "shard").select("doc_id", (F.col("shard_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def document_id_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents to grammar files and describe each document as read back from them."""
    path = f"{run_folder(spark, 'token_ids')}/blocks"
    write_ids(documents(spark, data_dir), path, tokenizer or tokenizer_path("byte_bpe_50k.json"))
    return read_digests(spark, path)
