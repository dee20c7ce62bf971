"""Tell for each run, as its workers land replies, when every city was dealt with or time ran out.

A micro-batch is reduced to the earliest reply per run and city and written under
its own number. A minimum does not depend on order or repetition, so any
division of the stream, order of arrival or restart gives the same rows, and no
state has to be kept in memory or timed out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.plans.table import configure_writes
from cirrus.session import run_folder
from cirrus.sources.tables import read_stream, read_table

# Hours from a run's first reply to the next run.
HOURS_TO_NEXT_RUN = 3
SETTLED_SCHEMA = "run_id string, city_id long, settled_at timestamp"


def settled_cities(landing: DataFrame) -> DataFrame:
    """When each city was first dealt with in a run, whatever the outcome; the workers of a run share its id."""
    run_id = F.regexp_replace("batch_id", r"-w[0-9]+$", "")
    rows = landing.select(run_id.alias("run_id"), F.col("requested_city_id").alias("city_id"), "fetched_at")
    return rows.groupBy("run_id", "city_id").agg(F.min("fetched_at").alias("settled_at"))


def run_completeness(settled: DataFrame, registry: DataFrame, hours: int = HOURS_TO_NEXT_RUN) -> DataFrame:
    """One row per run: complete if every registry city was settled within ``hours`` of the first reply."""
    cities = registry.select("city_id").filter("city_id IS NOT NULL").distinct()
    first = settled.join(cities, "city_id", "left_semi").groupBy("run_id", "city_id").agg(F.min("settled_at").alias("settled_at"))
    started = first.groupBy("run_id").agg(F.min("settled_at").alias("started_at"))
    deadline = F.col("started_at") + F.make_dt_interval(hours=F.lit(hours))
    in_time = F.col("settled_at") <= deadline
    counted = first.join(started, "run_id").groupBy("run_id", "started_at").agg(
        F.count(F.when(in_time, 1)).alias("n_settled"), F.count(F.when(~in_time, 1)).alias("n_late"), F.max("settled_at").alias("last")
    )
    # The number of cities is one row, joined to one row per run.
    counted = counted.crossJoin(F.broadcast(cities.agg(F.count(F.lit(1)).alias("n_expected"))))
    complete = F.col("n_settled") == F.col("n_expected")
    return counted.select(
        "run_id", "started_at", F.when(complete, F.col("last")).otherwise(deadline).alias("released_at"), complete.alias("complete"),
        "n_expected", "n_settled", "n_late",
    )


def settle_stream(spark: SparkSession, data_dir: str, sink_dir: str, trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Write the settled cities of newly landed replies to ``sink_dir`` as they arrive."""
    configure_writes(spark)

    def write(micro: DataFrame, epoch_id: int) -> None:
        settled_cities(micro).write.mode("overwrite").parquet(f"{sink_dir}/settled/epoch={epoch_id}")

    stream = read_stream(spark, data_dir, "fetch_landing", max_files_per_trigger).select("batch_id", "requested_city_id", "fetched_at")
    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{sink_dir}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
    return query


def read_completeness(spark: SparkSession, data_dir: str, sink_dir: str) -> DataFrame:
    """What the replies landed so far tell about each run."""
    settled = spark.read.schema(SETTLED_SCHEMA).parquet(f"{sink_dir}/settled")
    return run_completeness(settled, read_table(spark, data_dir, "city_registry"))


def run_completeness_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = run_folder(spark, "run_completeness")
    settle_stream(spark, data_dir, sink)
    return read_completeness(spark, data_dir, sink)
