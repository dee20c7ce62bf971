"""The ETL run: landed responses -> clean 19-column batches -> staging -> upsert.

``transform`` goes from the landing rows to the enriched batch rows. The
flattened items are written once to the run's folder (when one is given), so
each body is parsed once; the outlier statistics and the daily metrics are
aggregations over the items joined back, never unbounded windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.functions import redact_appid
from cirrus.operators.cleaning import drop_missing_temperature, sigma_filter
from cirrus.operators.daily import enrich_daily_metrics
from cirrus.operators.dedupe import latest_per_key, without_null_keys
from cirrus.plans.table import ForecastTable, UpsertReport, configure_writes
from cirrus.schemas import OPTIONAL_COLUMNS, TABLE_COLUMNS
from cirrus.sources import landing as L

# Outlier and daily groups of the standard transform: per batch and city name.
NAME_GROUPS = ("batch_id", "city_name")
# The same rules keyed by city id, so cities sharing a name never share statistics.
ID_GROUPS = ("batch_id", "city_id")

BATCH_COLUMNS = ["batch_id", *TABLE_COLUMNS]


def manifest_times(manifest: DataFrame) -> DataFrame:
    """One load instant per batch; repeated manifest rows are copies."""
    return manifest.groupBy("batch_id").agg(F.max("load_timestamp").alias("load_timestamp"))


def load_order(manifest: DataFrame, batch_ids: DataFrame | None = None) -> DataFrame:
    """Applied batches with their 1-based position: ascending load time, ties by batch id.

    The manifest has one row per run, so ranking it in one window is bounded by
    the number of runs, never by the number of cities or rows.
    """
    runs = manifest.groupBy("batch_id").agg(F.max("load_timestamp").alias("load_timestamp"), F.max("path").alias("path"))
    if batch_ids is not None:
        runs = runs.join(batch_ids.select("batch_id").distinct(), "batch_id", "left_semi")
    w = Window.orderBy("load_timestamp", "batch_id")
    return runs.withColumn("load_order", F.row_number().over(w).cast("int"))


def decode_once(landing: DataFrame, decoded_dir: str) -> DataFrame:
    """Decode the landing rows once into ``decoded_dir`` (items, rejects, flags) and read them back.

    The outlier statistics, the daily metrics, the quarantine and the audit
    counts all read this table, so each body is parsed once and later passes
    read only the columns they need.
    """
    spark = landing.sparkSession
    configure_writes(spark)
    decoded = L.decoded_rows(landing)
    decoded.write.mode("overwrite").parquet(decoded_dir)
    return spark.read.schema(decoded.schema).parquet(decoded_dir)


def flat_items(landing: DataFrame, items_dir: str | None = None) -> DataFrame:
    """Flattened items of accepted responses; decoded once under ``items_dir`` when given."""
    if items_dir is None:
        return L.flatten_items(landing)
    return L.items_of(decode_once(landing, items_dir))


def transform(
    landing: DataFrame, manifest: DataFrame, group_cols: Sequence[str] = NAME_GROUPS, items_dir: str | None = None
) -> DataFrame:
    """Accepted responses -> clean forecast rows with daily metrics, one batch per run.

    Drops rows without temperature, applies the inclusive three-sigma rule per
    ``group_cols``, stamps the batch's manifest load time and attaches the
    daily metrics of the batch, group and UTC day.
    """
    return _transform_items(flat_items(landing, items_dir), manifest, group_cols)


def _transform_items(flat: DataFrame, manifest: DataFrame, group_cols: Sequence[str] = NAME_GROUPS) -> DataFrame:
    items = drop_missing_temperature(flat)
    kept = sigma_filter(items, group_cols)
    stamped = kept.join(manifest_times(manifest), "batch_id", "left")
    rows = stamped.select(
        "batch_id",
        *[F.col(c) if c in stamped.columns else F.lit(None).cast("double").alias(c) for c in TABLE_COLUMNS],
    )
    return enrich_daily_metrics(rows, group_cols).select(*BATCH_COLUMNS)


def quarantine(landing: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """Rejected landing rows with their reason; error texts carry no service key."""
    rows = L.landing_rows_of(decoded if decoded is not None else L.decoded_rows(landing))
    return rows.filter(~F.col("accepted")).select(
        "batch_id",
        "requested_city_id",
        "status",
        "attempts",
        "fetched_at",
        "reason",
        redact_appid(F.col("error")).alias("error"),
        "body",
        "body_hash",
        "body_length",
    )


def write_staging(batch_rows: DataFrame, staging_dir: str) -> DataFrame:
    """Write each run's rows to its own staging set (``batch_id=<run>``) and read them back.

    Only the runs present are overwritten; other runs' staging sets stay.
    """
    spark = batch_rows.sparkSession
    configure_writes(spark)
    (
        batch_rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(staging_dir)
    )
    written = T.StructType([f for f in batch_rows.schema.fields if f.name != "batch_id"] + [batch_rows.schema["batch_id"]])
    return spark.read.schema(written).parquet(staging_dir).select(*batch_rows.columns)


def run_field_presence(runs: DataFrame, items: DataFrame) -> DataFrame:
    """Per run, whether some item carries each optional field.

    A field with a non-NULL value in a run's items is present. Only runs where
    some field never has a value are checked for the bare key (a JSON null or a
    non-numeric value is still a present field), which takes a second parse of
    just those runs' bodies.
    """
    flags = [f"has_{c}" for c in OPTIONAL_COLUMNS]
    seen = items.groupBy("batch_id").agg(*[F.max(F.col(c).isNotNull()).alias(f) for c, f in zip(OPTIONAL_COLUMNS, flags)])
    all_seen = F.lit(True)
    for f in flags:
        all_seen = all_seen & F.col(f)
    unsure = [r[0] for r in seen.filter(~all_seen).select("batch_id").collect()]
    if not unsure:
        return seen
    keys = L.field_presence(runs.filter(F.col("batch_id").isin(unsure)))
    joined = seen.join(keys.select("batch_id", *[F.col(f).alias(f"_k_{f}") for f in flags]), "batch_id", "left")
    return joined.select("batch_id", *[(F.col(f) | F.coalesce(F.col(f"_k_{f}"), F.lit(False))).alias(f) for f in flags])


def stage_batches(batch_rows: DataFrame) -> DataFrame:
    """Staged rows of one or many runs: NULL keys dropped, one row per (batch, key).

    Within a run the newest load wins, then the row that sorts last comparing
    the columns in table order with NULL lowest.
    """
    keyed = without_null_keys(batch_rows)
    return latest_per_key(keyed.select(*BATCH_COLUMNS), keys=("batch_id", "city_id", "forecast_timestamp"))


def stage_runs(landing: DataFrame | None, updates: DataFrame | None, order: DataFrame, work_dir: str) -> DataFrame:
    """Stage the runs of ``order`` (batch_id, load_order, path), each under its own folder, and read them back.

    Landing runs are transformed from their responses (fields no item carries are
    absent: their ``has_*`` flag is false); staging runs use their staged rows as given.
    """
    landing_ids = order.filter(F.col("path").startswith("landing/")).select("batch_id")
    staging_ids = order.filter(F.col("path").startswith("staging/")).select("batch_id")
    flag_cols = [f"has_{c}" for c in OPTIONAL_COLUMNS]
    rows, flags = [], []
    if landing is not None:
        runs = landing.join(landing_ids, "batch_id", "left_semi")
        decoded = decode_once(runs, f"{work_dir}/decoded")
        items = L.items_of(decoded)
        quarantine(runs, decoded).write.mode("overwrite").parquet(f"{work_dir}/quarantine")
        rows.append(_transform_items(items, order.select("batch_id", "load_timestamp")))
        flags.append(run_field_presence(runs, items))
    if updates is not None:
        rows.append(updates.join(staging_ids, "batch_id", "left_semi").select(*BATCH_COLUMNS))
        flags.append(staging_ids.select("batch_id", *[F.lit(True).alias(c) for c in flag_cols]))
    all_rows, all_flags = rows[0], flags[0]
    for r, f in zip(rows[1:], flags[1:]):
        all_rows, all_flags = all_rows.unionByName(r), all_flags.unionByName(f)
    staged = write_staging(stage_batches(all_rows), f"{work_dir}/staging")
    # One row per run on the other side of both joins.
    return staged.join(F.broadcast(all_flags), "batch_id", "left").join(F.broadcast(order.select("batch_id", "load_order")), "batch_id")


def apply_runs(
    spark: SparkSession,
    table: ForecastTable,
    landing: DataFrame | None,
    updates: DataFrame | None,
    order: DataFrame,
    work_dir: str,
) -> UpsertReport:
    """Stage the runs of ``order`` and apply them to ``table`` in that order, in one rewrite."""
    batches = stage_runs(landing, updates, order, work_dir)
    return table.upsert(batches, order.select("batch_id", "load_order"), work_dir)


AUDIT_SCHEMA = """load_timestamp timestamp, outcome string, extracted long, transformed long, staged long, updated long,
inserted long, table_rows long, batch_id string"""


def read_audit(spark: SparkSession, audit_dir: str) -> DataFrame:
    """The audit rows of all runs loaded with ``audit_dir``; none before the first."""
    try:
        rows = spark.read.schema(AUDIT_SCHEMA).parquet(audit_dir)
    except AnalysisException:
        rows = spark.createDataFrame([], AUDIT_SCHEMA)
    return rows.select("batch_id", *[c for c in rows.columns if c != "batch_id"])


def load_run(
    spark: SparkSession, table: ForecastTable, landing: DataFrame, manifest: DataFrame, batch_id: str, work_dir: str, audit_dir: str
) -> None:
    """Load one landed run into the lasting ``table`` and keep its audit row under ``audit_dir``, as ``load_runs`` does."""
    load_runs(spark, table, landing, manifest, [batch_id], work_dir, audit_dir)


def load_runs(
    spark: SparkSession, table: ForecastTable, landing: DataFrame, manifest: DataFrame, batch_ids: Sequence[str], work_dir: str, audit_dir: str
) -> None:
    """Load landed runs into the lasting ``table`` in load order and keep an audit row for each under ``audit_dir``.

    Table and audit rows are those of one load after another, but the runs'
    replies are read once, and the days that their rows touch are rewritten once
    for all of them. Loading a run again replaces its audit row. ``work_dir`` must be new.
    """
    runs = landing.filter(F.col("batch_id").isin(list(batch_ids)))
    decoded = decode_once(runs, f"{work_dir}/decoded")
    items = L.items_of(decoded)
    quarantine(runs, decoded).write.parquet(f"{work_dir}/quarantine")
    transformed = _transform_items(items, manifest)
    transformed.write.parquet(f"{work_dir}/transformed")
    transformed = spark.read.schema(transformed.schema).parquet(f"{work_dir}/transformed")
    staged = write_staging(stage_batches(transformed), f"{work_dir}/staging")
    order = load_order(manifest.filter(F.col("batch_id").isin(list(batch_ids)))).select("batch_id", "load_timestamp", "load_order")
    # One row per run on the other side of both joins.
    batches = staged.join(F.broadcast(run_field_presence(runs, items)), "batch_id", "left")
    batches = batches.join(F.broadcast(order.select("batch_id", "load_order")), "batch_id", "left").fillna(1, ["load_order"])
    report = table.upsert(batches, order.select("batch_id", "load_order"), work_dir)

    rows = table.read().count()
    later = Window.orderBy(F.col("load_order").desc()).rowsBetween(Window.unboundedPreceding, -1)  # one row per run
    counts = order.join(report.counts.drop("load_order"), "batch_id", "left")
    for name, counted in (("extracted", items), ("transformed", transformed)):
        counts = counts.join(counted.groupBy("batch_id").agg(F.count("*").alias(name)), "batch_id", "left")
    counts = counts.fillna(0)
    outcome = F.when(F.col("extracted") == 0, "no_data").when(F.col("staged") == 0, "nothing_staged").otherwise("loaded")
    audit = counts.select(
        "load_timestamp", outcome.alias("outcome"), *[F.col(c).cast("long") for c in ("extracted", "transformed", "staged", "updated", "inserted")],
        (F.lit(rows) - F.coalesce(F.sum("grown").over(later), F.lit(0))).cast("long").alias("table_rows"), "batch_id",
    )
    audit.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(audit_dir)


def run_counts(
    landing: DataFrame,
    manifest: DataFrame,
    stored: DataFrame,
    decoded_dir: str | None = None,
    decoded: DataFrame | None = None,
) -> DataFrame:
    """Audit counts per landed run, from distinct landing rows to staged inserts and updates.

    ``malformed`` counts 200 responses whose body had a syntax or type error
    (flagged by the parser), accepted or not. Pass the run's decoded rows (or a
    folder to decode into) to read the bodies once.
    """
    from cirrus.schemas import KEY_COLUMNS

    if decoded is None:
        decoded = decode_once(landing, decoded_dir) if decoded_dir else L.decoded_rows(landing)
    per_run = L.landing_rows_of(decoded).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("landing_rows"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(F.col("malformed"), 1)).alias("malformed"),
    )
    flat = L.items_of(decoded)
    items = flat.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("items"), F.count("temperature_celsius").alias("with_temperature")
    )
    rows = _transform_items(flat, manifest)
    after = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("after_outliers"))
    stored_keys = without_null_keys(stored).select(*KEY_COLUMNS).distinct().withColumn("_stored", F.lit(1))
    staged = stage_batches(rows).select("batch_id", *KEY_COLUMNS).join(stored_keys, list(KEY_COLUMNS), "left")
    staged_counts = staged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("staged"), F.count("_stored").alias("updated")
    )
    out = per_run.join(items, "batch_id", "left").join(after, "batch_id", "left").join(staged_counts, "batch_id", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return out.select(
        "batch_id",
        z("landing_rows"),
        z("accepted"),
        z("items"),
        z("with_temperature"),
        z("after_outliers"),
        z("staged"),
        (F.coalesce(F.col("staged"), F.lit(0)) - F.coalesce(F.col("updated"), F.lit(0))).cast("long").alias("inserted"),
        z("updated"),
        z("malformed"),
    )
