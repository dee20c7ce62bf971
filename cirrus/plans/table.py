"""The stored forecast table: Parquet partitioned by UTC forecast day, sorted by city within a day.

Upserts read only the days the staged rows touch (partition pruning), fold the
batches into those days, save the merged days under the run's own folder and
then publish them with dynamic partition overwrite, which replaces exactly the
days present in the merged rows. Other days keep their files. Publishing
assumes one writer at a time; after a failure the saved merged days can be
published again, which gives the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.functions import utc_date
from cirrus.operators.merge import counts_from_state, fold_state, merge_counts, with_all_present
from cirrus.schemas import PARTITION_COLUMN, TABLE_COLUMNS, TABLE_SCHEMA
from cirrus.session import ensure_utc

STORED_SCHEMA = T.StructType(
    TABLE_SCHEMA.fields
    + [T.StructField(PARTITION_COLUMN, T.DateType(), True, {"comment": "UTC day of forecast_timestamp"})]
)


def configure_writes(spark: SparkSession) -> None:
    """UTC days and microsecond timestamps in the written files."""
    ensure_utc(spark)
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def with_partition(df: DataFrame, extra: list[str] | tuple = ()) -> DataFrame:
    """The 19 columns with their descriptions (kept in every written file), ``extra`` columns and the UTC day."""
    described = [F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in TABLE_SCHEMA.fields]
    day = utc_date(F.col("forecast_timestamp")).alias(PARTITION_COLUMN, metadata=STORED_SCHEMA[PARTITION_COLUMN].metadata)
    return df.select(*described, *extra, day)


def by_day_and_city(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Range-partition by (day, city).

    Range partitioning splits a large day over several tasks and packs small
    days together, so files follow the data, not a fixed count. It samples its
    input first, so it is applied to materialised rows (a scan), never to an
    expensive plan such as a merge. There are at least as many tasks as the
    ``scan`` that most rows come from has splits, so their count grows with the data.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        n = max(n, (df if scan is None else scan).rdd.getNumPartitions())
    except Exception:
        pass
    return df.repartitionByRange(n, PARTITION_COLUMN, "city_id")


def in_order(df: DataFrame) -> DataFrame:
    """Sort by day, then city, inside each partition, ready for a day-partitioned write."""
    return df.sortWithinPartitions(PARTITION_COLUMN, "city_id", "forecast_timestamp")


def laid_out(df: DataFrame) -> DataFrame:
    """Range-partition materialised rows by (day, city) and sort them within."""
    return in_order(by_day_and_city(df))


@dataclass
class UpsertReport:
    """What one upsert did: per-batch counts and the days it rewrote, counted from 1970-01-01."""

    counts: DataFrame
    days: list
    merged_path: str | None


class ForecastTable:
    """A forecast table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        try:
            self.spark.read.schema(STORED_SCHEMA).parquet(self.path)
            return True
        except AnalysisException:
            return False

    def create_if_absent(self) -> None:
        """Create an empty table with the 19 described columns unless one exists."""
        if not self.exists():
            configure_writes(self.spark)
            empty = self.spark.createDataFrame([], STORED_SCHEMA).coalesce(1)
            empty.write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(self.path)

    def register(self, name: str) -> None:
        """Name the table in the session catalog, with its column descriptions, over its folder."""
        self.create_if_absent()
        cols = ", ".join(
            f"{f.name} {f.dataType.simpleString()} COMMENT '{f.metadata['comment']}'" for f in STORED_SCHEMA.fields
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet PARTITIONED BY ({PARTITION_COLUMN}) "
            f"LOCATION '{self.path}'"
        )
        self.spark.sql(f"MSCK REPAIR TABLE {name}")

    def read(self) -> DataFrame:
        """All stored rows, 19 columns in table order."""
        return self.read_with_days().select(*TABLE_COLUMNS)

    def read_with_days(self) -> DataFrame:
        ensure_utc(self.spark)
        return self.spark.read.schema(STORED_SCHEMA).parquet(self.path)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the whole table by ``rows`` (all rows kept, NULL days in their own partition)."""
        configure_writes(self.spark)
        laid_out(with_partition(rows)).write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(self.path)

    def upsert(self, batches: DataFrame, order: DataFrame, work_dir: str) -> UpsertReport:
        """Apply staged ``batches`` (table columns plus ``batch_id``, ``load_order`` and optional ``has_*``).

        ``order`` lists the applied batches as (batch_id, load_order). Only the
        days the batches touch are read and rewritten. Write failures raise.
        """
        configure_writes(self.spark)
        self.create_if_absent()
        batches = with_all_present(batches)
        days = [
            r["day"]
            for r in batches.filter(F.col("forecast_timestamp").isNotNull() & F.col("city_id").isNotNull())
            .select(F.unix_date(utc_date(F.col("forecast_timestamp"))).alias("day"))
            .distinct()
            .collect()
        ]
        current_days = self.read_with_days().filter(F.unix_date(PARTITION_COLUMN).isin(days)).select(*TABLE_COLUMNS)
        work = work_dir.rstrip("/")
        counts_path = f"{work}/merge_counts"
        if not days:
            merge_counts(current_days, batches, order).withColumn("grown", F.lit(0).cast("long")).write.mode("overwrite").parquet(counts_path)
            return UpsertReport(counts=self.spark.read.parquet(counts_path), days=[], merged_path=None)
        # The fold state (every source row with what the fold keeps) is saved once; the counts and the
        # published days are both read from it, and it can be published again after a failure.
        state_path = f"{work}/merged"
        # Rows are dealt by day and city before the fold, so neither it nor publishing exchanges them again.
        state = fold_state(current_days, batches, deal=by_day_and_city)
        extra = ["load_order", "_first", "_keep", "_grown"]
        with_partition(state, extra).write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(state_path)
        saved = self.spark.read.parquet(state_path)
        counts_from_state(saved, batches, order).write.mode("overwrite").parquet(counts_path)
        self.publish(state_path)
        return UpsertReport(counts=self.spark.read.parquet(counts_path), days=days, merged_path=state_path)

    def publish(self, merged_path: str) -> None:
        """Replace the days present under ``merged_path`` by its kept rows; other days keep their files."""
        saved = self.spark.read.parquet(merged_path)
        rows = saved.select(*TABLE_COLUMNS, PARTITION_COLUMN)
        if "_keep" in saved.columns:  # saved by an upsert, dealt by day and city already
            rows = in_order(saved.filter(F.col("_keep")).select(*rows.columns))
        else:
            rows = laid_out(rows)
        (
            rows
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION_COLUMN)
            .parquet(self.path)
        )

    def day_files(self) -> DataFrame:
        """Rows, data files and their bytes per stored day; reads no column of the rows."""
        files = self.read_with_days().groupBy(PARTITION_COLUMN, "_metadata.file_path", "_metadata.file_size").agg(F.count("*").alias("n"))
        return files.groupBy(PARTITION_COLUMN).agg(
            F.sum("n").alias("n_rows"), F.count("*").alias("n_files"), F.sum("file_size").alias("n_bytes")
        )

    def compact(self, work_dir: str, file_bytes: int = 128 << 20) -> None:
        """Rewrite the days that have more files than their bytes fill, so that none has more than it needs.

        A day's cities are dealt out to its files. Other days keep their files.
        The rows are saved under ``work_dir`` first; after a failure they can be
        published from ``packed`` there.
        """
        configure_writes(self.spark)
        day = F.coalesce(F.unix_date(PARTITION_COLUMN), F.lit(-(1 << 31)))  # a number for rows without a day, too
        needed = F.ceil(F.col("n_bytes") / file_bytes).cast("int")
        found = self.day_files().filter(F.col("n_files") > needed).select(day.alias("day"), needed.alias("files")).collect()
        if not found:
            return
        saved = f"{work_dir.rstrip('/')}/packed"
        chosen = self.read_with_days().filter(day.isin([r["day"] for r in found]))
        chosen.write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(saved)
        files = self.spark.createDataFrame(found, "day int, files int")  # a row per day of the calendar
        rows = self.spark.read.schema(STORED_SCHEMA).parquet(saved).withColumn("day", day).join(F.broadcast(files), "day")
        dealt = rows.repartition(sum(r["files"] for r in found), "day", F.pmod(F.xxhash64("city_id"), "files"))
        (
            dealt.select(*TABLE_COLUMNS, PARTITION_COLUMN)
            .sortWithinPartitions(PARTITION_COLUMN, "city_id", "forecast_timestamp")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION_COLUMN)
            .parquet(self.path)
        )


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB dialect)

PARTITIONED_WRITE_SQL = """
SELECT CAST(timezone('UTC', forecast_timestamp) AS DATE) AS forecast_date, count(*) AS n_rows,
       count(DISTINCT city_id) AS n_cities
FROM forecasts GROUP BY 1
"""
