"""Helpers that the text operators share: reading documents, held-out folds, slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of text handled at once inside a task, so memory does not follow the number of rows in an Arrow batch.
SLICE_BYTES = 8 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def write_blocks(blocks: DataFrame, path: str) -> None:
    """Write rows that hold megabytes each, one page to a row.

    Parquet else looks at a page's size after a hundred rows, and holds them all until then.
    """
    every_row = {f"parquet.{part}.size.row.check.{end}": 1 for part in ("page", "block") for end in ("min", "max")}
    blocks.write.options(**every_row, **{"parquet.enable.dictionary": "false", "parquet.block.size": 32 << 20}).parquet(path)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id, written as text, leaves the remainder ``fold``; false for a NULL id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts hold about ``size`` bytes; a longer text stands alone."""
    for batch in batches:
        start = held = 0
        column = batch.column(text)
        for i, value in enumerate(column):
            n = len(value.as_buffer()) if value.is_valid else 0
            if i > start and held + n > size:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of all spans, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def pack(data: bytes) -> bytes:
    return pa.compress(data, "zstd", asbytes=True)


def unpack(packed: bytes, size: int) -> bytes:
    return pa.decompress(packed, size, "zstd", asbytes=True)


def pack_numbers(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte by byte, so that small ones take little."""
    return pack(numbers.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack_numbers(packed: bytes, n: int) -> np.ndarray:
    parts = np.frombuffer(unpack(packed, 8 * n), np.uint8).reshape(8, n)
    return np.ascontiguousarray(parts.T).view(np.uint64).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Ascending keys as their differences."""
    return pack_numbers(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes, n: int) -> np.ndarray:
    return np.cumsum(unpack_numbers(packed, n), dtype=np.uint64)


class Numbering(dict):
    """Numbers strings in the order in which they are first looked up; ``names`` lists them."""

    def __init__(self) -> None:
        super().__init__()
        self.names: list[str] = []

    def of_distinct(self, names: list[str]) -> np.ndarray:
        """The numbers of ``names``, none of which occurs twice."""
        found = list(map(self.get, names))
        fresh = [i for i, number in enumerate(found) if number is None]
        added = [names[i] for i in fresh]
        numbers = range(len(self.names), len(self.names) + len(added))
        self.update(zip(added, numbers))
        self.names += added
        for i, number in zip(fresh, numbers):
            found[i] = number
        return np.array(found, np.int64)

    def __missing__(self, name: str) -> int:
        number = len(self.names)
        self.names.append(name)
        self[name] = number
        return number
