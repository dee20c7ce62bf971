"""Exact top-k search by inner product, one term of the query at a time.

A block of candidates is kept as postings: for every vector component (term)
the candidates that have it and their weights. Each query adds the postings of
its own terms, times their weights, into an array with a score for every
candidate of the block. The best of each block meet in a last selection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cirrus.llm.texts import write_blocks
from cirrus.session import run_folder

# Vectors in a block.
BLOCK_ROWS = 8192

BLOCK_SCHEMA = "n int, ids binary, rows binary, terms binary, weights binary"


def quantize(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, weights): every component times ``scale``, rounded down.

    Rows without id or vector, and vectors with a NULL or non-finite component, are left out.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    weights = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    return vectors.filter(F.col("vec_id").isNotNull() & x.isNotNull() & finite).select(F.col("vec_id").cast("long"), weights.alias("weights"))


def pack(vectors: DataFrame, path: str, rows: int = BLOCK_ROWS) -> DataFrame:
    """Write blocks of at most ``rows`` vectors to ``path`` as sparse entries (row, term, weight) and read them back."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                column = part.column("weights")
                sizes = np.diff(column.offsets.to_numpy())
                weights = column.flatten().to_numpy()
                row = np.repeat(np.arange(len(sizes)), sizes)
                term = np.arange(len(weights)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                there = weights != 0
                data = [part.column("vec_id").to_numpy().astype("<i8"), *(a[there].astype("<i8") for a in (row, term, weights))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.num_rows], pa.int32()), *[pa.array([a.tobytes()], pa.binary()) for a in data]],
                    names=["n", "ids", "rows", "terms", "weights"],
                )

    write_blocks(vectors.mapInArrow(blocks, BLOCK_SCHEMA), path)
    return vectors.sparkSession.read.schema(BLOCK_SCHEMA).parquet(path)


def _postings(rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n: int) -> dict[int, tuple]:
    """For each term the candidates that have it (all of them: a slice) and their weights."""
    order = np.argsort(terms, kind="stable")
    rows, terms, weights = rows[order], terms[order], weights[order]
    found, starts = np.unique(terms, return_index=True)
    ends = np.append(starts[1:], len(terms))
    return {int(t): (slice(None) if b - a == n else rows[a:b], weights[a:b]) for t, a, b in zip(found, starts, ends)}


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal scores by ascending id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        ties = np.flatnonzero(scores == least)
        ties = ties[np.argsort(ids[ties], kind="stable")[: k - len(above)]]
        return np.concatenate([above, ties])
    return np.arange(len(scores))


def search(queries: DataFrame, candidates: DataFrame, path: str, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` candidates of highest inner product for every query, but not the query's own id.

    Both sides have (vec_id, weights); components that one vector lacks count as
    0. Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; equal scores
    rank by ``vec_id``. Every block of queries meets every block of candidates.
    """
    asked = pack(queries, f"{path}/queries", block_rows).select(*[F.col(c).alias(f"q_{c}") for c in ("ids", "rows", "terms", "weights")])
    held = pack(candidates, f"{path}/candidates", block_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                n = batch.column("n")[i].as_py()
                read = {c: np.frombuffer(batch.column(c)[i].as_py(), "<i8") for c in batch.schema.names if c != "n"}
                postings = _postings(read["rows"], read["terms"], read["weights"], n)
                ids, found = read["ids"], []
                ends = np.searchsorted(read["q_rows"], np.arange(len(read["q_ids"])), side="right")
                start = 0
                for query, end in zip(read["q_ids"].tolist(), ends.tolist()):
                    scores = np.zeros(n, np.int64)
                    for term, weight in zip(read["q_terms"][start:end].tolist(), read["q_weights"][start:end]):
                        if term in postings:
                            at, weights = postings[term]
                            scores[at] += weights * weight
                    start = end
                    other = np.flatnonzero(ids != query)
                    top = other[best(scores[other], ids[other], k)]
                    found.append((np.full(len(top), query), ids[top], scores[top]))
                columns = [np.concatenate(c) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    found = held.crossJoin(asked).mapInArrow(score, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = quantize(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return search(vectors.filter(F.col("vec_id") % 100 == 0), vectors, run_folder(spark, "vector_search"))
