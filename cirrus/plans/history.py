"""Every revision of every forecast, kept while runs overwrite the stored table.

The history is a table partitioned by UTC forecast day. A key's last revision
holds the values that the stored table has now, so a later run needs no more
than the last revisions on the days it brings: rows that differ become new
revisions, and only those days are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.functions import nan_to_null, utc_date
from cirrus.operators.dedupe import latest_per_key, without_null_keys
from cirrus.operators.merge import with_all_present
from cirrus.plans.table import by_day_and_city, configure_writes, in_order
from cirrus.schemas import KEY_COLUMNS, OPTIONAL_COLUMNS, PARTITION_COLUMN, TABLE_SCHEMA

# A forecast is revised when one of these changes.
VALUE_COLUMNS = (
    "temperature_celsius", "feels_like_celsius", "humidity", "temp_min_kelvin", "temp_max_kelvin", "wind_speed", "wind_deg",
    "probability_precipitation", "weather_main", "weather_description", "weather_icon",
)

HISTORY_SCHEMA = T.StructType(
    [
        *[TABLE_SCHEMA[c] for c in KEY_COLUMNS],
        T.StructField("revision", T.IntegerType(), True, {"comment": "Number of the revision, from 1"}),
        T.StructField("valid_from", T.TimestampType(), True, {"comment": "Load instant of the run that brought it"}),
        T.StructField("valid_to", T.TimestampType(), True, {"comment": "valid_from of the next revision, NULL for the last"}),
        *[TABLE_SCHEMA[c] for c in ("city_name", *VALUE_COLUMNS)],
    ]
)
HISTORY_COLUMNS = HISTORY_SCHEMA.names


def revise(last: DataFrame, batches: DataFrame) -> DataFrame:
    """The ``last`` revisions of some keys and those that staged ``batches`` add to them or begin.

    A batch row that lacks a whole column (``has_*`` is false) keeps the value that
    the key had. Windows run per key, over one row for each run that brings it.
    All rows are dealt by day and city once, and stay so.
    """
    staged = without_null_keys(with_all_present(batches)).select(
        *KEY_COLUMNS, F.col("load_order").cast("int").alias("load_order"), F.lit(0).alias("revision"), F.col("load_timestamp").alias("valid_from"),
        "city_name", *VALUE_COLUMNS, *[F.coalesce(F.col(f"has_{c}"), F.lit(True)).alias(f"has_{c}") for c in OPTIONAL_COLUMNS],
    )
    before = with_all_present(last.drop("valid_to").withColumn("load_order", F.lit(0)))
    # The day follows from the key; named among the keys, it lets rows stay where they were dealt by day.
    union = by_day_and_city(before.unionByName(staged).withColumn(PARTITION_COLUMN, utc_date(F.col("forecast_timestamp"))), last)
    by_load = Window.partitionBy(PARTITION_COLUMN, *KEY_COLUMNS).orderBy("load_order")
    so_far = by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def held(c: str):
        """The column as the table holds it after the row's run; inside a struct a NULL is a value too."""
        return F.last(F.when(F.col(f"has_{c}"), F.struct(c)), ignorenulls=True).over(so_far)[c].alias(c) if c in OPTIONAL_COLUMNS else F.col(c)

    states = union.select(PARTITION_COLUMN, *KEY_COLUMNS, "load_order", "revision", "valid_from", "city_name", *[held(c) for c in VALUE_COLUMNS])
    values = F.struct(*VALUE_COLUMNS)
    changed = (F.row_number().over(by_load) == 1) | ~values.eqNullSafe(F.lag(values).over(by_load))
    revisions = states.withColumn("changed", changed).filter("changed")
    return revisions.select(
        *KEY_COLUMNS,
        (F.first("revision").over(so_far) + F.row_number().over(by_load) - F.when(F.first("load_order").over(so_far) == 0, 1).otherwise(0))
        .cast("int").alias("revision"),
        "valid_from",
        F.lead("valid_from").over(by_load).alias("valid_to"),
        "city_name",
        *VALUE_COLUMNS,
    )


class ForecastHistory:
    """The history stored at ``path``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def start(self, stored: DataFrame) -> None:
        """Begin with the rows of the stored table, the first revision of each key."""
        configure_writes(self.spark)
        dealt = by_day_and_city(without_null_keys(stored).withColumn(PARTITION_COLUMN, utc_date(F.col("forecast_timestamp"))))
        first = latest_per_key(dealt, keys=(PARTITION_COLUMN, *KEY_COLUMNS)).select(
            *KEY_COLUMNS, F.lit(1).alias("revision"), F.col("load_timestamp").alias("valid_from"),
            F.lit(None).cast("timestamp").alias("valid_to"), "city_name", *VALUE_COLUMNS,
        )
        self._publish(first)

    def read(self) -> DataFrame:
        return self._stored().select(*HISTORY_COLUMNS)

    def extend(self, batches: DataFrame, work_dir: str) -> None:
        """Add what staged ``batches`` (table columns, ``load_order``, optional ``has_*``) change, loaded in that order.

        The renewed days are saved under ``work_dir`` first; after a failure they can be published again.
        """
        configure_writes(self.spark)
        keyed = without_null_keys(batches)
        days = [r[0] for r in keyed.select(F.unix_date(utc_date(F.col("forecast_timestamp")))).distinct().collect()]
        if not days:
            return
        held = self._stored().filter(F.unix_date(PARTITION_COLUMN).isin(days)).select(*HISTORY_COLUMNS)
        revised = revise(held.filter("valid_to IS NULL"), keyed)
        held.filter("valid_to IS NOT NULL").unionByName(revised).write.parquet(f"{work_dir}/history")
        self._publish(self.spark.read.schema(HISTORY_SCHEMA).parquet(f"{work_dir}/history"))

    def _stored(self) -> DataFrame:
        days = T.StructField(PARTITION_COLUMN, T.DateType())
        return self.spark.read.schema(T.StructType([*HISTORY_SCHEMA.fields, days])).parquet(self.path)

    def _publish(self, rows: DataFrame) -> None:
        """Replace the days that ``rows``, dealt by day and city, hold; other days keep their files."""
        by_day = in_order(rows.withColumn(PARTITION_COLUMN, utc_date(F.col("forecast_timestamp"))))
        by_day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION_COLUMN).parquet(self.path)


def accuracy_by_lead(history: DataFrame, until) -> DataFrame:
    """Earlier forecasts of each instant up to ``until`` against the last one issued before it, by whole hours ahead.

    Only revisions that began before their instant and have a temperature count.
    """
    temperature = nan_to_null(F.col("temperature_celsius"))
    issued = history.filter((F.col("valid_from") < F.col("forecast_timestamp")) & (F.col("forecast_timestamp") <= until) & temperature.isNotNull())
    final = F.max_by(F.struct("revision", "temperature_celsius", "weather_main"), "revision").over(Window.partitionBy(*KEY_COLUMNS))
    earlier = issued.withColumn("final", final).filter(F.col("revision") < F.col("final.revision"))
    seconds = F.unix_micros("forecast_timestamp") - F.unix_micros("valid_from")
    off = F.col("temperature_celsius") - F.col("final.temperature_celsius")
    return earlier.groupBy(F.floor(seconds / F.lit(3_600_000_000)).cast("long").alias("lead_hours")).agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        F.avg(off).alias("temp_bias"),
        F.avg(F.abs(off)).alias("temp_mae"),
        F.sqrt(F.avg(off * off)).alias("temp_rmse"),
        F.avg((F.col("weather_main") == F.col("final.weather_main")).cast("double")).alias("condition_hit_share"),
    )
