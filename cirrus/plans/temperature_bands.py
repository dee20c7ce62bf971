"""Temperature percentiles per country over trailing days, answered from stored daily summaries.

A summary holds, for one city and day, the number of temperatures and a quantile
sketch of them. Sketches merge, so any group of cities over any span of days is
answered from the summaries without reading a forecast again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.functions import nan_to_null, utc_date
from cirrus.plans.table import configure_writes
from cirrus.schemas import PARTITION_COLUMN

# Values that a quantile sketch keeps: ranks are off by about 0.3% of all values; groups of fewer are exact.
SKETCH_SIZE = 1000
# Two to this power counters estimate distinct cities with a standard error of 1.6%.
CITY_SKETCH_BITS = 12
PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

SUMMARY_SCHEMA = f"city_id long, n_rows long, temperatures binary, {PARTITION_COLUMN} date"


class TemperatureSummaries:
    """Daily summaries per city stored at ``path``, partitioned by day; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def refresh(self, stored: DataFrame) -> None:
        """Summarise the days that ``stored`` rows lie in; other days stay. Rows without instant or temperature do not count."""
        configure_writes(self.spark)
        day = utc_date(F.col("forecast_timestamp")).alias(PARTITION_COLUMN)
        rows = stored.select("city_id", nan_to_null(F.col("temperature_celsius")).alias("t"), day).dropna(subset=["t", PARTITION_COLUMN])
        summaries = rows.groupBy("city_id", PARTITION_COLUMN).agg(
            F.count(F.lit(1)).alias("n_rows"), F.kll_sketch_agg_double("t", F.lit(SKETCH_SIZE)).alias("temperatures")
        )
        summaries.repartition(PARTITION_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            PARTITION_COLUMN
        ).parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(SUMMARY_SCHEMA).parquet(self.path)


def country_bands(summaries: DataFrame, cities: DataFrame, days: int = 7) -> DataFrame:
    """Percentiles per country and day over that day and the ``days`` - 1 before it, for days on which the country has rows.

    ``cities`` gives the ``country`` of each ``city_id``; cities without one form a group of their own.
    """
    placed = summaries.join(cities.select("city_id", "country"), "city_id", "left")
    by_day = placed.groupBy("country", PARTITION_COLUMN).agg(
        F.sum("n_rows").alias("n_rows"),
        F.kll_merge_agg_double("temperatures", F.lit(SKETCH_SIZE)).alias("temperatures"),
        F.hll_sketch_agg("city_id", F.lit(CITY_SKETCH_BITS)).alias("cities"),
    )
    # A day's summary enters the windows that end on it or up to ``days`` - 1 days later.
    ends = F.explode(F.sequence(PARTITION_COLUMN, F.date_add(PARTITION_COLUMN, days - 1))).alias("end")
    windows = by_day.select("*", ends).withColumn("own", F.col("end") == F.col(PARTITION_COLUMN))
    merged = windows.groupBy("country", "end").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("approx_cities"),
        F.kll_merge_agg_double("temperatures", F.lit(SKETCH_SIZE)).alias("temperatures"),
        F.max("own").alias("own"),
    )
    bands = [F.kll_sketch_get_quantile_double("temperatures", F.lit(q)).alias(name) for name, q in PERCENTILES.items()]
    return merged.filter("own").select("country", F.col("end").alias(PARTITION_COLUMN), "n_rows", "approx_cities", *bands)
