"""Streaming jobs over a dataset folder, run to completion with an available-now trigger.

``incremental_refresh`` folds each completed run of the manifest into the
stored table. ``landing_item_stream`` decodes landing rows as they arrive.
``fetch_outcome_stream`` keeps running outcome counts per run.
``high_humidity_alert_stream`` emits staged humid rows.

No watermark is set: forecast instants lie in the future and are revised, and
late landing rows must still count, so event-time eviction would drop valid
data. The de-duplication state is one small key per landing row or per run.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.functions import is_humid, redact_appid
from cirrus.plans import etl
from cirrus.plans.table import ForecastTable, configure_writes
from cirrus.session import run_folder
from cirrus.sources import landing as L
from cirrus.sources.tables import read_stream, read_table

LANDING_STREAM_COLUMNS = [
    "batch_id", "requested_city_id", "item_index", "city_id", "city_name",
    "forecast_timestamp", "temperature_celsius", "humidity",
]


def _exists(spark: SparkSession, path: str, schema) -> bool:
    try:
        spark.read.schema(schema).parquet(path)
        return True
    except AnalysisException:
        return False


def refresh_table(
    spark: SparkSession,
    data_dir: str,
    table: ForecastTable,
    work_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Run the manifest stream: every distinct run is applied once, the table ending as if in load order.

    Landing runs are transformed from their responses; staging runs use their
    staged rows. A small log of applied runs (one row per run) is kept beside
    the table. When a run arrives that loaded earlier than runs already applied,
    it is folded together with those later runs, in load order; re-applying a
    run writes the rows it already wrote, so the result equals load-order
    application whatever the micro-batch boundaries. Replaying a micro-batch
    after a failure applies the same runs again, which changes nothing.
    """
    runs = read_stream(spark, data_dir, "run_manifest", max_files_per_trigger).dropDuplicates(["batch_id"])
    log_path = f"{work_dir}/applied_runs"

    def apply(micro: DataFrame, epoch_id: int) -> None:
        new = micro.groupBy("batch_id").agg(F.max("load_timestamp").alias("load_timestamp"), F.max("path").alias("path"))
        # The micro-batch is evaluated once; everything below reads the written list of runs.
        new.write.mode("overwrite").parquet(f"{work_dir}/epoch-{epoch_id}/runs")
        new = spark.read.schema(new.schema).parquet(f"{work_dir}/epoch-{epoch_id}/runs")
        first = new.agg(F.min(F.struct("load_timestamp", "batch_id")).alias("m")).first()["m"]
        if first is None:
            return
        todo = new
        if _exists(spark, log_path, new.schema):
            applied = spark.read.schema(new.schema).parquet(log_path).select(*new.columns)
            t0, b0 = F.lit(first["load_timestamp"]), F.lit(first["batch_id"])
            later = applied.filter(
                (F.col("load_timestamp") > t0) | ((F.col("load_timestamp") == t0) & (F.col("batch_id") > b0))
            )
            todo = new.unionByName(later).dropDuplicates(["batch_id"])
        # Files are listed now, so rows that landed after the stream's start count; the run ids reach the scans.
        ids = F.col("batch_id").isin([r["batch_id"] for r in todo.select("batch_id").collect()])
        landing = read_table(spark, data_dir, "fetch_landing").filter(ids)
        updates = read_table(spark, data_dir, "forecast_updates").filter(ids)
        etl.apply_runs(spark, table, landing, updates, etl.load_order(todo), f"{work_dir}/epoch-{epoch_id}")
        new.write.mode("overwrite").parquet(f"{log_path}/epoch={epoch_id}")

    writer = runs.writeStream.foreachBatch(apply).option("checkpointLocation", f"{work_dir}/checkpoint")
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    return query


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after folding in every run of the manifest stream."""
    work = run_folder(spark, "incremental_refresh")
    table = ForecastTable(spark, f"{work}/forecasts")
    table.overwrite(read_table(spark, data_dir, "forecasts"))
    refresh_table(spark, data_dir, table, work)
    return table.read()


def decode_landing_stream(
    spark: SparkSession, data_dir: str, sink_dir: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
):
    """Decode landing rows as they arrive into flat items; rejected rows go to quarantine.

    Identical landing rows are recognised by their small row key across the
    whole stream, so each is decoded once.
    """
    configure_writes(spark)
    stream = L.with_row_key(read_stream(spark, data_dir, "fetch_landing", max_files_per_trigger))
    unique = stream.dropDuplicates(list(L.LANDING_KEY))

    def write(micro: DataFrame, epoch_id: int) -> None:
        # Each micro-batch is decoded once; its items and rejects are read from the decoded rows.
        decoded = etl.decode_once(micro, f"{sink_dir}/decoded/epoch={epoch_id}")
        L.items_of(decoded).write.mode("overwrite").parquet(f"{sink_dir}/items/epoch={epoch_id}")
        rejected = L.landing_rows_of(decoded).filter(~F.col("accepted")).select(
            "batch_id", "requested_city_id", "status", "attempts", "fetched_at", "reason",
            redact_appid(F.col("error")).alias("error"),
        )
        rejected.write.mode("overwrite").parquet(f"{sink_dir}/quarantine/epoch={epoch_id}")

    query = (
        unique.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{sink_dir}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
    return query


def landing_item_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = run_folder(spark, "landing_item_stream")
    decode_landing_stream(spark, data_dir, sink)
    return spark.read.parquet(f"{sink}/items").select(*LANDING_STREAM_COLUMNS)


def outcome_counts_stream(
    spark: SparkSession, data_dir: str, sink_dir: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
):
    """Running counts of fetch outcomes per run; the complete counts replace the sink each micro-batch."""
    stream = L.with_row_key(read_stream(spark, data_dir, "fetch_landing", max_files_per_trigger))
    unique = L.decode(stream.dropDuplicates(list(L.LANDING_KEY)))
    counts = unique.groupBy("batch_id", L.outcome_column(F.col("status"), F.col("accepted")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n")
    )

    def write(micro: DataFrame, epoch_id: int) -> None:
        micro.write.mode("overwrite").parquet(f"{sink_dir}/counts")

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{sink_dir}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
    return query


def fetch_outcome_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = run_folder(spark, "fetch_outcome_stream")
    outcome_counts_stream(spark, data_dir, sink)
    return spark.read.parquet(f"{sink}/counts").select("batch_id", "outcome", F.col("n").cast("long"))


def humid_alert_stream(
    spark: SparkSession, data_dir: str, sink_dir: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
):
    """Append staged rows above 90% humidity to a Parquet sink as batches arrive."""
    configure_writes(spark)
    stream = read_stream(spark, data_dir, "forecast_updates", max_files_per_trigger)
    alerts = stream.filter(is_humid(F.col("humidity"))).select(
        "batch_id", "city_id", "city_name", "forecast_timestamp", "humidity"
    )
    query = (
        alerts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{sink_dir}/alerts")
        .option("checkpointLocation", f"{sink_dir}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
    return query


def high_humidity_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = run_folder(spark, "high_humidity_alert_stream")
    humid_alert_stream(spark, data_dir, sink)
    return spark.read.parquet(f"{sink}/alerts")


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB dialect)

HIGH_HUMIDITY_ALERTS_SQL = """
SELECT batch_id, city_id, city_name, forecast_timestamp, humidity FROM forecast_updates
WHERE humidity > 90 AND CAST(humidity AS VARCHAR) NOT IN ('nan', '-nan')
"""
