"""Mix sources to target weights by fitting a word budget exactly.

Every source gets a budget in words. Whole copies of the source cover most of
it. For the rest, documents are counted by length: an even share of each length
is taken, and bounded-knapsack dynamic programming over the lengths closes the
remaining gap. Which documents of a length are taken is drawn by a seed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cirrus.llm.texts import documents
from cirrus.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"


def share_budget(sizes: np.ndarray, weights: np.ndarray, budget: float, most: float) -> np.ndarray:
    """Divide ``budget`` by weight; no source gets over ``most`` times its size, and what it leaves goes to the others."""
    caps = most * sizes.astype(float)
    targets = np.zeros(len(sizes))
    open_ = np.ones(len(sizes), bool)
    while open_.any():
        left = budget - targets[~open_].sum()
        targets[open_] = left * weights[open_] / weights[open_].sum()
        above = open_ & (targets > caps)
        if not above.any():
            break
        targets[above] = caps[above]
        open_ &= ~above
    return targets


def close_gap(lengths: np.ndarray, counts: np.ndarray, gap: int) -> np.ndarray:
    """How many documents of each length (at most ``counts``) come nearest below a sum of ``gap`` words.

    Bit s of a stage's number tells whether the lengths seen so far can sum to
    s; the choice is read back from the stages.
    """
    taken = np.zeros(len(lengths), np.int64)
    reach, stages = 1, []
    mask = (1 << (gap + 1)) - 1
    for i in np.flatnonzero((lengths > 0) & (lengths <= gap) & (counts > 0)):
        many = min(int(counts[i]), gap // int(lengths[i]))
        step = 1
        while many and not reach >> gap & 1:
            step = min(step, many)
            stages.append((i, step, reach))
            reach |= (reach << (int(lengths[i]) * step)) & mask
            many -= step
            step *= 2
        if reach >> gap & 1:
            break
    total = reach.bit_length() - 1
    for i, step, before in reversed(stages):
        if not before >> total & 1:
            taken[i] += step
            total -= int(lengths[i]) * step
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0) -> np.ndarray:
    """How many documents of each length to take so that their words sum to ``budget``, or nearly so."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.floor(counts * (budget / total)).astype(np.int64)
    gap = budget - int((lengths * taken).sum())
    # One more document of lengths in random order, but for the last few, whose sum can still be chosen.
    order = np.random.default_rng(seed).permutation(np.flatnonzero((counts > taken) & (lengths > 0)))
    order = order[np.cumsum(lengths[order]) <= gap - 8 * total // int(counts.sum())]
    taken[order] += 1
    return taken + close_gap(lengths, counts - taken, gap - int(lengths[order].sum()))


def mix_sources(
    docs: DataFrame, path: str, cycle: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 0
) -> DataFrame:
    """How often the mix takes every document of ``docs`` (doc_id, source, text).

    Sources in code point order, NULL last, weigh as ``cycle`` says, again and
    again; together they get ``share`` times all words, each at most ``most``
    times its own. Returns ``doc_id``, ``source``, ``size`` (words; NULL text:
    0), ``source_size``, ``target``, ``copies`` and ``taken`` (words). Documents
    without words are taken 0 times. Sizes and lengths are kept under ``path``.
    The result depends on ids and texts only, not on how rows are partitioned.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs.select("doc_id", "source", size.alias("size")).write.parquet(f"{path}/sizes")
    sizes = spark.read.parquet(f"{path}/sizes")

    # One row per source reaches the driver.
    totals = sizes.groupBy("source").agg(F.sum("size").alias("n")).orderBy(F.asc_nulls_last("source")).collect()
    words = np.array([r["n"] for r in totals], np.int64)
    weights = np.resize(np.array(cycle, float), len(totals))
    targets = share_budget(words, weights, share * words.sum(), most)
    sources = spark.createDataFrame(
        [(i, r["source"], int(n), float(t)) for i, (r, n, t) in enumerate(zip(totals, words, targets))],
        "number int, source string, source_size long, target double",
    )
    rows = sizes.alias("d").join(F.broadcast(sources).alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    rows = rows.select("doc_id", "d.source", "size", "number", "source_size", "target")

    def plan(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size")
        own, target = int(lengths["source_size"].iloc[0]), float(lengths["target"].iloc[0])
        whole = min(int(target // own), most) if own else 0
        rest = round(target - whole * own) if whole < most else 0
        extra = fit_budget(lengths["size"].to_numpy(), lengths["n"].to_numpy(), rest, seed + int(lengths["number"].iloc[0]))
        return pd.DataFrame({"number": lengths["number"], "size": lengths["size"], "n": lengths["n"], "whole": whole, "extra": extra})

    counts = rows.groupBy("number", "size", "source_size", "target").agg(F.count("*").alias("n"))
    counts.groupBy("number").applyInPandas(plan, "number int, size long, n long, whole int, extra long").write.parquet(f"{path}/lengths")
    lengths = spark.read.parquet(f"{path}/lengths")

    # A length may have very many documents: they are dealt into about sqrt(n) parts, and only within the part
    # where the draw ends does it have to look at single documents.
    draw = F.xxhash64("doc_id", F.lit(seed))
    dealt = rows.join(lengths, ["number", "size"]).withColumn("draw", draw)
    dealt = dealt.withColumn("part", F.pmod("draw", F.ceil(F.sqrt("n")).cast("long")))
    group = ["number", "size", "part"]
    before = F.sum("in_part").over(Window.partitionBy("number", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = dealt.groupBy(*group).agg(F.count("*").alias("in_part")).withColumn("before", F.coalesce(before, F.lit(0)))
    place = F.row_number().over(Window.partitionBy(*group).orderBy("draw", "doc_id"))
    placed = dealt.withColumn("place", place).join(parts, group)
    copies = F.when(F.col("size") > 0, F.col("whole") + (F.col("before") + F.col("place") <= F.col("extra")).cast("int")).otherwise(0)
    return placed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources takes of every document."""
    mixed = mix_sources(documents(spark, data_dir), run_folder(spark, "source_mix"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
