"""Upsert semantics: fold staged batches into the stored rows in load order.

A batch row replaces every stored row with its key (city_id, forecast_timestamp),
copying all columns as staged, NULLs included; keys not stored are inserted;
nothing is deleted and rows with NULL keys never match. Batches apply in
``load_order``; within a batch one row per key survives (latest load time,
then the row that sorts last). A column a batch does not carry at all keeps
the value of the latest earlier source that had it.

Applying several batches is computed in one pass: all sources are unioned with
their order, partitioned by key and ranked, so the table is rewritten once for
all of them instead of once per batch. A key holds at most one row per source
(plus stored repeats), so no key partition can grow with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions import utc_date
from cirrus.operators.dedupe import null_key_rows, without_null_keys
from cirrus.schemas import KEY_COLUMNS, OPTIONAL_COLUMNS, PARTITION_COLUMN, TABLE_COLUMNS


def presence_columns(optional: Sequence[str] = OPTIONAL_COLUMNS) -> list[str]:
    return [f"has_{c}" for c in optional]


def with_all_present(df: DataFrame, optional: Sequence[str] = OPTIONAL_COLUMNS) -> DataFrame:
    """Mark every optional column as carried (staged batches carry all columns)."""
    out = df
    for c in presence_columns(optional):
        if c not in df.columns:
            out = out.withColumn(c, F.lit(True))
    return out


def fold_state(
    current: DataFrame,
    batches: DataFrame,
    optional: Sequence[str] = OPTIONAL_COLUMNS,
    deal: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The rows of the fold with what it keeps.

    Returns the table columns (optional columns already carried over for the
    rows that win), ``load_order`` (0 for stored rows), ``_first`` (the first
    source holding the key), ``_keep`` (the row is in the resulting table) and
    ``_grown`` (by how many rows its batch lets the key grow: the first batch
    turns all stored copies, or none, into one row).
    Stored rows that are replaced are left out.

    Stored rows of keys no batch touches stay as they are, copies included; of
    a touched key's stored copies the one that the dedupe rule keeps counts.
    Rows with a NULL key pass by. Stored and staged rows meet in one exchange;
    ``deal`` (given all rows with their UTC day, and the stored ones) may
    partition them by day and city for it.
    """
    cols = list(TABLE_COLUMNS)
    flags = presence_columns(optional)
    staged = without_null_keys(with_all_present(batches, optional)).select(
        *cols, F.col("load_order").cast("int").alias("load_order"), *[F.coalesce(F.col(f), F.lit(True)).alias(f) for f in flags]
    )
    unkeyed = null_key_rows(current).select(*cols, F.lit(0).alias("load_order"), F.lit(0).alias("_first"), F.lit(True).alias("_keep"), F.lit(0).alias("_grown"))
    keyed = without_null_keys(current).select(*cols)
    union = keyed.select(*cols, F.lit(0).alias("load_order"), *[F.lit(True).alias(f) for f in flags]).unionByName(staged)
    # The day follows from the key; named among the keys, it lets rows stay where they were dealt by day.
    union = union.withColumn(PARTITION_COLUMN, utc_date(F.col("forecast_timestamp")))
    if deal is not None:
        union = deal(union, keyed)
    by_key = Window.partitionBy(PARTITION_COLUMN, *KEY_COLUMNS)
    ranked = by_key.orderBy("load_order", "load_timestamp", *cols)
    u = union.withColumn("_rn", F.row_number().over(ranked))
    # Ordering columns first, then every per-key aggregate in one projection, so they share one window pass.
    u = u.select(*[F.when(F.col(f), F.col("_rn")).alias(f"_o_{c}") for c, f in zip(optional, flags)], *u.columns)
    u = u.select(
        *u.columns,
        F.max("_rn").over(by_key).alias("_last_rn"),
        F.min("load_order").over(by_key).alias("_first"),
        F.max("load_order").over(by_key).alias("_last"),
        F.min(F.when(F.col("load_order") > 0, F.col("load_order"))).over(by_key).alias("_first_staged"),
        F.count(F.when(F.col("load_order") == 0, 1)).over(by_key).alias("_copies"),
        *[F.max_by(F.col(c), F.col(f"_o_{c}")).over(by_key).alias(f"_v_{c}") for c in optional],
    )
    winner = (F.col("_rn") == F.col("_last_rn")) & (F.col("_last") > 0)
    out = [F.when(winner, F.col(f"_v_{c}")).otherwise(F.col(c)).alias(c) if c in optional else F.col(c) for c in cols]
    grown = F.when(F.col("load_order") == F.col("_first_staged"), 1 - F.col("_copies")).otherwise(0).cast("int")
    folded = u.select(*out, "load_order", "_first", (winner | (F.col("_last") == 0)).alias("_keep"), grown.alias("_grown"))
    return unkeyed.unionByName(folded.filter(F.col("_keep") | (F.col("load_order") > 0)))


def fold_batches(current: DataFrame, batches: DataFrame, optional: Sequence[str] = OPTIONAL_COLUMNS) -> DataFrame:
    """The table after applying ``batches`` (table columns, ``load_order`` >= 1, ``has_*`` flags) to ``current``."""
    return fold_state(current, batches, optional).filter(F.col("_keep")).select(*TABLE_COLUMNS)


def counts_from_state(state: DataFrame, batches: DataFrame, order: DataFrame) -> DataFrame:
    """Per-batch counts read off a saved fold state: NULL-key rows, staged keys, updates, inserts, and rows that the table grew by."""
    keys = state.filter(F.col("load_order") > 0).select("load_order", *KEY_COLUMNS, "_first", "_grown").distinct()
    counts = keys.groupBy("load_order").agg(
        F.count(F.lit(1)).alias("staged"),
        F.sum(F.when(F.col("_first") < F.col("load_order"), 1).otherwise(0)).alias("updated"),
        F.sum("_grown").alias("grown"),
    )
    nulls = null_key_rows(batches).groupBy(F.col("load_order").cast("int").alias("load_order")).agg(
        F.count(F.lit(1)).alias("null_keys")
    )
    out = order.select("batch_id", F.col("load_order").cast("int")).join(counts, "load_order", "left").join(
        nulls, "load_order", "left"
    )
    return out.select(
        "batch_id",
        "load_order",
        F.coalesce("null_keys", F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce("staged", F.lit(0)).cast("long").alias("staged"),
        F.coalesce("updated", F.lit(0)).cast("long").alias("updated"),
        (F.coalesce("staged", F.lit(0)) - F.coalesce("updated", F.lit(0))).cast("long").alias("inserted"),
        F.coalesce("grown", F.lit(0)).cast("long").alias("grown"),
    )


def merge_counts(current: DataFrame, batches: DataFrame, order: DataFrame) -> DataFrame:
    """Per applied batch: rows with NULL keys, distinct staged keys, and how many update or insert.

    A staged key updates when the stored table or an earlier batch already holds it.
    ``order`` lists every applied batch as (batch_id, load_order).
    """
    nulls = null_key_rows(batches).groupBy("batch_id").agg(F.count(F.lit(1)).alias("null_keys"))
    batch_keys = without_null_keys(batches).select("batch_id", "load_order", *KEY_COLUMNS).distinct()
    stored_keys = (
        without_null_keys(current)
        .select(*KEY_COLUMNS)
        .distinct()
        .select(F.lit(None).cast("string").alias("batch_id"), F.lit(0).alias("load_order"), *KEY_COLUMNS)
    )
    keys = batch_keys.unionByName(stored_keys)
    keys = keys.withColumn("_first", F.min("load_order").over(Window.partitionBy(*KEY_COLUMNS)))
    counts = (
        keys.filter(F.col("load_order") > 0)
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("staged"),
            F.sum(F.when(F.col("_first") < F.col("load_order"), 1).otherwise(0)).alias("updated"),
        )
    )
    out = order.select("batch_id", F.col("load_order").cast("int")).join(counts, "batch_id", "left").join(nulls, "batch_id", "left")
    return out.select(
        "batch_id",
        "load_order",
        F.coalesce("null_keys", F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce("staged", F.lit(0)).cast("long").alias("staged"),
        F.coalesce("updated", F.lit(0)).cast("long").alias("updated"),
        (F.coalesce("staged", F.lit(0)) - F.coalesce("updated", F.lit(0))).cast("long").alias("inserted"),
    )


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB dialect)
# Staged batches of the manifest applied to ``forecasts`` in load order.

_COLS = ", ".join(TABLE_COLUMNS)
_LAST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in TABLE_COLUMNS)

_APPLIED_BATCHES = """
WITH runs AS (SELECT batch_id, max(load_timestamp) AS lt FROM run_manifest GROUP BY batch_id),
ord AS (
  SELECT batch_id, CAST(row_number() OVER (ORDER BY lt, batch_id) AS INTEGER) AS load_order
  FROM runs WHERE batch_id IN (SELECT batch_id FROM forecast_updates)),
src AS (SELECT u.*, o.load_order FROM forecast_updates u JOIN ord o ON u.batch_id = o.batch_id)
"""

MERGE_UPSERT_SQL = _APPLIED_BATCHES + f"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city_id, forecast_timestamp
                               ORDER BY load_order DESC, load_timestamp DESC NULLS LAST, {_LAST_FIRST}) AS rn
  FROM src WHERE city_id IS NOT NULL AND forecast_timestamp IS NOT NULL),
winners AS (SELECT {_COLS} FROM ranked WHERE rn = 1)
SELECT {_COLS} FROM forecasts f
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.city_id = f.city_id AND w.forecast_timestamp = f.forecast_timestamp)
UNION ALL
SELECT {_COLS} FROM winners
"""

MERGE_COUNTS_SQL = _APPLIED_BATCHES + """
, keys AS (
  SELECT DISTINCT city_id, forecast_timestamp, 0 AS load_order FROM forecasts
  WHERE city_id IS NOT NULL AND forecast_timestamp IS NOT NULL
  UNION ALL
  SELECT DISTINCT city_id, forecast_timestamp, load_order FROM src
  WHERE city_id IS NOT NULL AND forecast_timestamp IS NOT NULL),
first_seen AS (SELECT city_id, forecast_timestamp, min(load_order) AS fo FROM keys GROUP BY 1, 2),
per_batch AS (
  SELECT k.load_order, count(*) AS staged, sum(CASE WHEN f.fo < k.load_order THEN 1 ELSE 0 END) AS updated
  FROM keys k JOIN first_seen f ON k.city_id = f.city_id AND k.forecast_timestamp = f.forecast_timestamp
  WHERE k.load_order > 0 GROUP BY 1),
nulls AS (
  SELECT load_order, count(*) AS null_keys FROM src
  WHERE city_id IS NULL OR forecast_timestamp IS NULL GROUP BY 1)
SELECT o.batch_id, o.load_order, CAST(coalesce(n.null_keys, 0) AS BIGINT) AS null_keys,
       CAST(coalesce(p.staged, 0) AS BIGINT) AS staged, CAST(coalesce(p.updated, 0) AS BIGINT) AS updated,
       CAST(coalesce(p.staged, 0) - coalesce(p.updated, 0) AS BIGINT) AS inserted
FROM ord o LEFT JOIN per_batch p ON o.load_order = p.load_order LEFT JOIN nulls n ON o.load_order = n.load_order
"""
