"""Exact duplicates through an extendible-hash index kept in shared files.

The index maps the 64-bit hash of a text to the texts that have it. Its
directory doubles until no bucket holds more keys than fit: only overfull
buckets split, so their depths differ. Every bucket has one owner task, which
chains the texts of equal hash, tells them apart by comparing their bytes, and
writes one entry for each distinct text. Documents then look up their entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm.texts import documents, slices
from cirrus.session import run_folder

# Distinct keys that one bucket may hold.
BUCKET_KEYS = 1_000

ENTRY_SCHEMA = "bucket int, key long, chain int, text_sha256 string, keep_id long, group_size long"


def grow_directory(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket of every hash prefix, given the number of keys per prefix of full depth (a power of two of them).

    The directory starts with one bucket. As long as a bucket is overfull, it
    splits by its next bit; a bucket at full depth stays as it is.
    """
    upto = np.concatenate([[0], np.cumsum(counts)])
    directory = np.zeros(len(counts), np.int32)
    todo, bucket = [(0, len(counts))], 0
    while todo:
        low, high = todo.pop()
        if upto[high] - upto[low] > capacity and high - low > 1:
            middle = (low + high) // 2
            todo += [(middle, high), (low, middle)]
        else:
            directory[low:high] = bucket
            bucket += 1
    return directory


def _directory(keys: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """The directory as (prefix, bucket) rows and the number of bits of a prefix."""
    distinct = keys.select("key").distinct()
    n = distinct.select(F.approx_count_distinct("key")).first()[0]
    # Four bits beyond an even spread let crowded buckets split further.
    bits = min(24, max(1, ceil(log2(max(1, n / capacity))) + 4))
    counts = np.zeros(1 << bits, np.int64)
    for prefix, found in distinct.groupBy(_prefix(bits)).count().collect():  # at most one row per directory slot
        counts[prefix] = found
    slots = [(i, int(b)) for i, b in enumerate(grow_directory(counts, capacity))]
    return keys.sparkSession.createDataFrame(slots, "prefix int, bucket int"), bits


def _prefix(bits: int):
    return F.shiftrightunsigned("key", 64 - bits).cast("int").alias("prefix")


def _merge_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies inside a slice become one row, so a text with very many copies stays small on its way to its owner."""
    for batch in slices(batches, size=32 << 20):
        groups: dict[str, list] = {}
        rows = zip(*[batch.column(c).to_pylist() for c in ("prefix", "key", "text", "doc_id")])
        for prefix, key, text, doc_id in rows:
            group = groups.setdefault(text, [prefix, key, text, doc_id, 0])
            if doc_id is not None and (group[3] is None or doc_id > group[3]):
                group[3] = doc_id
            group[4] += 1
        names, kinds = ["prefix", "key", "text", "keep_id", "n"], [pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*groups.values()), kinds)], names=names)


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of a bucket from its rows sorted by key; only the texts of one key are held at a time."""
    names = [f.split()[0] for f in ENTRY_SCHEMA.split(", ")]
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
    current, chain = None, []

    def entries() -> list[tuple]:
        return [(*current, i, hashlib.sha256(text).hexdigest(), keep, n) for i, (text, keep, n) in enumerate(chain)]

    for batch in slices(batches):
        done: list[tuple] = []
        for bucket, key, text, keep, n in zip(*[batch.column(c).to_pylist() for c in ("bucket", "key", "text", "keep_id", "n")]):
            if (bucket, key) != current:
                done += entries()
                current, chain = (bucket, key), []
            data = text.encode()
            for link in chain:
                if link[0] == data:
                    link[1] = keep if link[1] is None else link[1] if keep is None else max(link[1], keep)
                    link[2] += n
                    break
            else:
                chain.append([data, keep, n])
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)
    if chain:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*entries()), kinds)], names=names)


def build_index(docs: DataFrame, path: str, capacity: int = BUCKET_KEYS) -> DataFrame:
    """Write the index of ``docs`` (doc_id, text) to ``path`` and read it back: one entry for each distinct text."""
    keys = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    directory, bits = _directory(keys, capacity)
    merged = keys.select("doc_id", "text", "key", _prefix(bits)).mapInArrow(
        _merge_slice, "prefix int, key long, text string, keep_id long, n long"
    )
    # The directory has at most 2^24 slots of two numbers.
    owned = merged.join(F.broadcast(directory), "prefix").repartition("bucket").sortWithinPartitions("bucket", "key")
    owned.select("bucket", "key", "text", "keep_id", "n").mapInArrow(_chain, ENTRY_SCHEMA).write.parquet(path)
    return docs.sparkSession.read.schema(ENTRY_SCHEMA).parquet(path)


def exact_copies(docs: DataFrame, path: str, capacity: int = BUCKET_KEYS) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the largest ``doc_id`` stays; NULL counts as an
    empty text. A NULL ``doc_id`` is below all others; texts that only have such
    rows keep them all, with a NULL ``keep_id``. The index is written to ``path``.
    """
    index = build_index(docs, path, capacity).select("key", "text_sha256", "keep_id", "group_size")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256"))
    return rows.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, for every document."""
    return exact_copies(documents(spark, data_dir), f"{run_folder(spark, 'exact_copies')}/index")
