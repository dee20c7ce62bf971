"""Daily figures per city, kept current while runs are loaded.

The figures are a table of their own, partitioned by UTC forecast day like the
forecasts. After a load only the days that it touched are read and worked out
again, so reports over the figures never read the forecasts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.functions import is_humid, nan_to_null
from cirrus.plans.table import ForecastTable, configure_writes
from cirrus.schemas import PARTITION_COLUMN

FIGURES_SCHEMA = """city_id long, city_name string, n_rows long, min_temp_celsius double, max_temp_celsius double, avg_temp_celsius double,
n_humid long, last_load timestamp, forecast_date date"""
FIGURES_COLUMNS = [
    "city_id", "city_name", "forecast_date", "n_rows", "min_temp_celsius", "max_temp_celsius", "avg_temp_celsius", "n_humid", "last_load",
]


def daily_figures(rows: DataFrame) -> DataFrame:
    """Figures per city id, exact name and day of stored ``rows`` with their ``forecast_date``; rows without a key are left out."""
    temperature = nan_to_null(F.col("temperature_celsius"))
    keyed = rows.filter(F.col("city_id").isNotNull() & F.col(PARTITION_COLUMN).isNotNull())
    return keyed.groupBy("city_id", "city_name", PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(temperature).alias("min_temp_celsius"),
        F.max(temperature).alias("max_temp_celsius"),
        F.avg(temperature).alias("avg_temp_celsius"),
        F.count(F.when(is_humid(F.col("humidity")), 1)).alias("n_humid"),
        F.max("load_timestamp").alias("last_load"),
    )


class DailyFigures:
    """The figures stored at ``path`` for one forecast table; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def refresh(self, table: ForecastTable, days: Sequence[int] | None = None) -> None:
        """Work the figures out again for ``days``, counted from 1970-01-01 (as an upsert reports them), or for all."""
        configure_writes(self.spark)
        rows = table.read_with_days()
        if days is not None:
            if not days:
                return
            rows = rows.filter(F.unix_date(PARTITION_COLUMN).isin(list(days)))
        figures = daily_figures(rows).repartition(PARTITION_COLUMN)  # one row per city and day
        figures.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION_COLUMN).parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(FIGURES_SCHEMA).parquet(self.path).select(*FIGURES_COLUMNS)
