"""Reports over the stored table and the staged batches.

Each report is a grouped aggregation (map-side partial aggregation first), so
a city, name or day holding a large share of the rows is combined before the
shuffle. Per-group rankings run on aggregated rows only, and top-n per group
uses a window rank filter, which Spark limits per partition before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions import is_humid, nan_to_null, utc_date
from cirrus.schemas import KEY_COLUMNS, TABLE_COLUMNS


def _timed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("forecast_timestamp").isNotNull()).withColumn(
        "forecast_date", utc_date(F.col("forecast_timestamp"))
    )


def city_freshness(stored: DataFrame) -> DataFrame:
    return stored.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("forecast_timestamp").alias("first_forecast"),
        F.max("forecast_timestamp").alias("last_forecast"),
        F.max("load_timestamp").alias("last_load"),
        F.countDistinct("city_name").alias("n_names"),
    )


def city_day_summary(stored: DataFrame) -> DataFrame:
    return _timed(stored).groupBy("city_id", "city_name", "forecast_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("temperature_celsius").alias("min_temp_celsius"),
        F.max("temperature_celsius").alias("max_temp_celsius"),
        F.avg("temperature_celsius").alias("avg_temp_celsius"),
        F.avg(nan_to_null(F.col("humidity"))).alias("avg_humidity"),
        F.max(nan_to_null(F.col("probability_precipitation"))).alias("max_pop"),
    )


def daily_top_ranges(stored: DataFrame, k: int = 3) -> DataFrame:
    """Per UTC day, the k (city_id, city_name) groups with the widest temperature range."""
    ranges = _timed(stored).groupBy("forecast_date", "city_id", "city_name").agg(
        (F.max("temperature_celsius") - F.min("temperature_celsius")).alias("temp_range")
    )
    w = Window.partitionBy("forecast_date").orderBy(
        F.col("temp_range").desc_nulls_last(), F.col("city_id").asc_nulls_last(), F.col("city_name").asc_nulls_last()
    )
    ranked = ranges.withColumn("rank_in_day", F.row_number().over(w)).filter(F.col("rank_in_day") <= k)
    return ranked.select("forecast_date", F.col("rank_in_day").cast("int"), "city_id", "city_name", "temp_range")


def high_humidity_daily_counts(stored: DataFrame, threshold: float = 90.0) -> DataFrame:
    return (
        _timed(stored)
        .filter(is_humid(F.col("humidity"), threshold))
        .groupBy("city_id", "city_name", "forecast_date")
        .agg(F.count(F.lit(1)).alias("n_slots"), F.max("humidity").alias("max_humidity"))
    )


def weather_condition_counts(stored: DataFrame) -> DataFrame:
    counts = stored.groupBy("city_id", "weather_main").agg(F.count(F.lit(1)).alias("n_rows"))
    city_total = F.sum("n_rows").over(Window.partitionBy("city_id"))
    return counts.withColumn("share", F.col("n_rows") / city_total)


def city_name_collisions(stored: DataFrame) -> DataFrame:
    return (
        stored.groupBy("city_name")
        .agg(F.countDistinct("city_id").alias("n_ids"), F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_ids") >= 2)
    )


def duplicate_key_audit(stored: DataFrame) -> DataFrame:
    """Keys stored more than once: rows, distinct full rows (NULL = NULL, NaN = NaN), newest load.

    Repeated keys are found from the key columns alone; only their rows are
    grouped by every column, so the full rows of the table are never shuffled.
    """
    keyed = stored.filter(F.col("city_id").isNotNull() & F.col("forecast_timestamp").isNotNull())
    repeated = (
        keyed.groupBy(*KEY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("load_timestamp").alias("max_load_timestamp"))
        .filter(F.col("n_rows") >= 2)
    )
    rows = keyed.join(repeated.select(*KEY_COLUMNS), list(KEY_COLUMNS), "left_semi")
    distinct = rows.select(*TABLE_COLUMNS).distinct().groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    return repeated.join(distinct, list(KEY_COLUMNS)).select(
        *KEY_COLUMNS, "n_rows", "n_distinct_rows", "max_load_timestamp"
    )


def null_key_audit(stored: DataFrame) -> DataFrame:
    return (
        stored.filter(F.col("forecast_timestamp").isNull())
        .groupBy("city_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("load_timestamp").alias("n_loads"))
    )


def stored_metric_drift(stored: DataFrame) -> DataFrame:
    """Disagreement of the stored daily mean within a day and against the recomputed mean.

    The largest |stored - recomputed| over a group is reached at the group's
    largest or smallest stored value, so one aggregation suffices.
    """
    stored_avg = nan_to_null(F.col("daily_avg_temp_celsius"))
    agg = _timed(stored).groupBy("city_id", "city_name", "forecast_date").agg(
        F.avg("temperature_celsius").alias("recomputed_avg"),
        F.countDistinct(stored_avg).alias("n_stored_values"),
        F.max(stored_avg).alias("_hi"),
        F.min(stored_avg).alias("_lo"),
    )
    diff = F.greatest(F.col("_hi") - F.col("recomputed_avg"), F.col("recomputed_avg") - F.col("_lo"))
    return agg.withColumn("max_abs_diff", F.when(F.col("_hi").isNotNull(), diff)).drop("_hi", "_lo")


def unit_consistency_check(stored: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    expected = F.col("temperature_celsius") * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)
    bad = F.abs(F.col("temperature_fahrenheit") - expected) > F.lit(tolerance) * F.greatest(
        F.lit(1.0), F.abs(F.col("temperature_fahrenheit"))
    )
    return stored.filter(bad).select(
        "city_id", "city_name", "forecast_timestamp", "temperature_celsius", "temperature_fahrenheit",
        expected.alias("expected_fahrenheit"),
    )


def unrefreshed_future_rows(stored: DataFrame) -> DataFrame:
    """Future rows a city's latest load did not rewrite, with their age in hours."""
    last = stored.groupBy("city_id").agg(F.max("load_timestamp").alias("last_load"))
    joined = stored.select("city_id", "forecast_timestamp", "load_timestamp").join(last, "city_id")
    stale = joined.filter(
        (F.col("forecast_timestamp") > F.col("last_load")) & (F.col("load_timestamp") < F.col("last_load"))
    )
    age = (F.unix_micros(F.col("last_load")) - F.unix_micros(F.col("load_timestamp"))) / F.lit(3.6e9)
    return stale.select("city_id", "forecast_timestamp", "load_timestamp", "last_load", age.alias("age_hours"))


def forecast_lead_profile(stored: DataFrame) -> DataFrame:
    lead = F.floor(
        (F.unix_micros(F.col("forecast_timestamp")) - F.unix_micros(F.col("load_timestamp"))) / F.lit(3.6e9)
    ).cast("long")
    return (
        stored.filter(F.col("forecast_timestamp").isNotNull())
        .withColumn("lead_hours", lead)
        .groupBy("lead_hours")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("city_id").alias("n_cities"),
            F.avg("temperature_celsius").alias("avg_temp_celsius"),
        )
    )


def approx_temp_quantiles(stored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 95th percentile per city; rank error at most n / accuracy."""
    q = F.percentile_approx("temperature_celsius", [0.25, 0.5, 0.75, 0.95], accuracy)
    return stored.groupBy("city_id").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        "city_id",
        "n_rows",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        F.col("_q")[3].alias("p95"),
    )


def approx_cities_per_day(stored: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct cities per UTC day by HyperLogLog++; relative standard deviation ``rsd``."""
    return _timed(stored).groupBy("forecast_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("city_id", rsd).alias("approx_cities")
    )


def high_humidity_periods(stored: DataFrame, threshold: float = 90.0, step_hours: int = 3) -> DataFrame:
    """Maximal runs of humid forecast slots per city whose consecutive instants are ``step_hours`` apart.

    Rows are first combined to one row per (city, instant), so the ordered
    window per city holds at most one row per instant of its history.
    """
    h = nan_to_null(F.col("humidity"))
    keys = (
        stored.filter(F.col("forecast_timestamp").isNotNull())
        .groupBy("city_id", "forecast_timestamp")
        .agg(F.max(is_humid(F.col("humidity"), threshold)).alias("_humid"), F.max(h).alias("_max_h"))
        .filter(F.col("_humid"))
    )
    w = Window.partitionBy("city_id").orderBy("forecast_timestamp")
    gap = F.unix_micros(F.col("forecast_timestamp")) - F.unix_micros(F.lag("forecast_timestamp").over(w))
    starts = keys.withColumn("_start", F.when(gap == F.lit(step_hours * 3600 * 1_000_000), 0).otherwise(1))
    periods = starts.withColumn("_period", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return periods.groupBy("city_id", "_period").agg(
        F.min("forecast_timestamp").alias("period_start"),
        F.max("forecast_timestamp").alias("period_end"),
        F.count(F.lit(1)).alias("n_slots"),
        F.max("_max_h").alias("max_humidity"),
    ).drop("_period")


def forecast_revisions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Per staged batch, how its temperatures differ from stored rows of the same key, over every pair.

    Pairs are never emitted: each side is first collapsed to (key, temperature,
    multiplicity), combined map-side, so many copies of one key shrink to a few
    distinct values; the joined distinct values are weighted by the product of
    their multiplicities.
    """
    t = F.col("temperature_celsius")
    s = (
        stored.filter(F.col("city_id").isNotNull() & F.col("forecast_timestamp").isNotNull())
        .groupBy(*KEY_COLUMNS, t.alias("_stored"))
        .agg(F.count(F.lit(1)).alias("_ns"))
    )
    u = updates.groupBy("batch_id", *KEY_COLUMNS, t.alias("_staged")).agg(F.count(F.lit(1)).alias("_nu"))
    change = F.col("_staged") - F.col("_stored")
    weight = F.col("_nu") * F.col("_ns")
    valued = F.when(change.isNotNull(), weight)
    pairs = u.join(s, list(KEY_COLUMNS)).groupBy("batch_id").agg(
        F.sum(weight).alias("n_pairs"),
        (F.sum(change * weight) / F.sum(valued)).alias("mean_change"),
        (F.sum(F.abs(change) * weight) / F.sum(valued)).alias("mean_abs_change"),
        F.max(F.abs(change)).alias("max_abs_change"),
    )
    batches = updates.select("batch_id").distinct()
    return batches.join(pairs, "batch_id", "left").select(
        "batch_id",
        F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
        "mean_change",
        "mean_abs_change",
        "max_abs_change",
    )



def humidity_trend_drift(stored: DataFrame) -> DataFrame:
    """Stored humidity trend against the trend recomputed from stored rows, per city id and UTC day.

    The stored trend was computed by the run that last wrote each row, so rows
    of one day can carry different values; the recomputed trend uses every
    stored row of the day (mean humidity at UTC 12h minus at 0h, NaN skipped).
    """
    from cirrus.functions import utc_hour

    h = nan_to_null(F.col("humidity"))
    hour = utc_hour(F.col("forecast_timestamp"))
    stored_trend = nan_to_null(F.col("humidity_trend"))
    agg = _timed(stored).groupBy("city_id", "forecast_date").agg(
        (F.avg(F.when(hour == 12, h)) - F.avg(F.when(hour == 0, h))).alias("recomputed_trend"),
        F.countDistinct(stored_trend).alias("n_stored_values"),
        F.max(stored_trend).alias("_hi"),
        F.min(stored_trend).alias("_lo"),
    )
    diff = F.greatest(F.col("_hi") - F.col("recomputed_trend"), F.col("recomputed_trend") - F.col("_lo"))
    return agg.withColumn(
        "max_abs_diff", F.when(F.col("_hi").isNotNull() & F.col("recomputed_trend").isNotNull(), diff)
    ).drop("_hi", "_lo")


def forecast_slot_gaps(stored: DataFrame, step_hours: int = 3) -> DataFrame:
    """Per city, how many forecast slots are missing between its first and last stored instant.

    Forecasts come every ``step_hours`` hours; a city skipped by some runs shows
    missing slots. Instants off the grid count as present but not expected.
    """
    step = step_hours * 3600 * 1_000_000
    us = F.unix_micros(F.col("forecast_timestamp"))
    agg = stored.filter(F.col("forecast_timestamp").isNotNull()).groupBy("city_id").agg(
        F.min("forecast_timestamp").alias("first_forecast"),
        F.max("forecast_timestamp").alias("last_forecast"),
        F.countDistinct(F.when(us % F.lit(step) == 0, F.col("forecast_timestamp"))).alias("n_slots_present"),
    )
    first = F.unix_micros("first_forecast")
    last = F.unix_micros("last_forecast")
    expected = F.floor(last / F.lit(step)) - F.ceil(first / F.lit(step)) + F.lit(1)
    return agg.withColumn("n_slots_expected", expected.cast("long")).withColumn(
        "n_slots_missing", (F.col("n_slots_expected") - F.col("n_slots_present")).cast("long")
    ).select("city_id", "first_forecast", "last_forecast", "n_slots_expected", "n_slots_present", "n_slots_missing")

# ---------------------------------------------------------------- the same results stated in SQL (DuckDB dialect)
# Independent statements of what the reports return, over tables registered
# under their names. Days and hours are taken in UTC.

_DAY = "CAST(timezone('UTC', forecast_timestamp) AS DATE)"

CITY_FRESHNESS_SQL = """
SELECT city_id, count(*) AS n_rows, min(forecast_timestamp) AS first_forecast,
       max(forecast_timestamp) AS last_forecast, max(load_timestamp) AS last_load,
       count(DISTINCT city_name) AS n_names
FROM forecasts GROUP BY city_id
"""

CITY_DAY_SUMMARY_SQL = f"""
SELECT city_id, city_name, {_DAY} AS forecast_date, count(*) AS n_rows,
       min(temperature_celsius) AS min_temp_celsius, max(temperature_celsius) AS max_temp_celsius,
       avg(temperature_celsius) AS avg_temp_celsius,
       avg(CASE WHEN CAST(humidity AS VARCHAR) NOT IN ('nan', '-nan') THEN humidity END) AS avg_humidity,
       max(CASE WHEN CAST(probability_precipitation AS VARCHAR) NOT IN ('nan', '-nan') THEN probability_precipitation END) AS max_pop
FROM forecasts WHERE forecast_timestamp IS NOT NULL GROUP BY 1, 2, 3
"""

DAILY_TOP3_RANGE_SQL = f"""
WITH r AS (
  SELECT {_DAY} AS forecast_date, city_id, city_name,
         max(temperature_celsius) - min(temperature_celsius) AS temp_range
  FROM forecasts WHERE forecast_timestamp IS NOT NULL GROUP BY 1, 2, 3),
k AS (
  SELECT *, row_number() OVER (PARTITION BY forecast_date
        ORDER BY temp_range DESC NULLS LAST, city_id NULLS LAST, city_name NULLS LAST) AS rank_in_day FROM r)
SELECT forecast_date, CAST(rank_in_day AS INTEGER) AS rank_in_day, city_id, city_name, temp_range
FROM k WHERE rank_in_day <= 3
"""

HIGH_HUMIDITY_DAILY_COUNTS_SQL = f"""
SELECT city_id, city_name, {_DAY} AS forecast_date, count(*) AS n_slots, max(humidity) AS max_humidity
FROM forecasts
WHERE forecast_timestamp IS NOT NULL AND humidity > 90 AND CAST(humidity AS VARCHAR) NOT IN ('nan', '-nan')
GROUP BY 1, 2, 3
"""

WEATHER_CONDITION_COUNTS_SQL = """
WITH c AS (SELECT city_id, weather_main, count(*) AS n_rows FROM forecasts GROUP BY 1, 2)
SELECT city_id, weather_main, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY city_id) AS share FROM c
"""

CITY_NAME_COLLISIONS_SQL = """
SELECT city_name, count(DISTINCT city_id) AS n_ids, count(*) AS n_rows
FROM forecasts GROUP BY city_name HAVING count(DISTINCT city_id) >= 2
"""

DUPLICATE_KEY_AUDIT_SQL = """
SELECT city_id, forecast_timestamp, sum(n) AS n_rows, count(*) AS n_distinct_rows,
       max(load_timestamp) AS max_load_timestamp
FROM (SELECT city_id, city_name, forecast_timestamp, temperature_celsius, temperature_fahrenheit,
             feels_like_celsius, humidity, temp_min_kelvin, temp_max_kelvin, wind_speed, wind_deg,
             probability_precipitation, weather_main, weather_description, weather_icon, load_timestamp,
             daily_avg_temp_celsius, humidity_trend, daily_avg_feels_like_celsius, count(*) AS n
      FROM forecasts WHERE city_id IS NOT NULL AND forecast_timestamp IS NOT NULL GROUP BY ALL) g
GROUP BY city_id, forecast_timestamp HAVING sum(n) >= 2
"""

NULL_KEY_AUDIT_SQL = """
SELECT city_id, count(*) AS n_rows, count(DISTINCT load_timestamp) AS n_loads
FROM forecasts WHERE forecast_timestamp IS NULL GROUP BY city_id
"""

STORED_METRIC_DRIFT_SQL = f"""
WITH g AS (
  SELECT city_id, city_name, {_DAY} AS forecast_date, temperature_celsius,
         CASE WHEN CAST(daily_avg_temp_celsius AS VARCHAR) NOT IN ('nan', '-nan') THEN daily_avg_temp_celsius END AS stored_avg
  FROM forecasts WHERE forecast_timestamp IS NOT NULL),
r AS (SELECT *, avg(temperature_celsius) OVER (PARTITION BY city_id, city_name, forecast_date) AS recomputed_avg FROM g)
SELECT city_id, city_name, forecast_date, any_value(recomputed_avg) AS recomputed_avg,
       count(DISTINCT stored_avg) AS n_stored_values, max(abs(stored_avg - recomputed_avg)) AS max_abs_diff
FROM r GROUP BY 1, 2, 3
"""

UNIT_CONSISTENCY_CHECK_SQL = """
SELECT city_id, city_name, forecast_timestamp, temperature_celsius, temperature_fahrenheit,
       temperature_celsius * 9.0 / 5.0 + 32.0 AS expected_fahrenheit
FROM forecasts
WHERE abs(temperature_fahrenheit - (temperature_celsius * 9.0 / 5.0 + 32.0))
      > 1e-9 * greatest(1.0, abs(temperature_fahrenheit))
"""

UNREFRESHED_FUTURE_ROWS_SQL = """
WITH l AS (SELECT city_id, max(load_timestamp) AS last_load FROM forecasts GROUP BY city_id)
SELECT f.city_id, f.forecast_timestamp, f.load_timestamp, l.last_load,
       (epoch_us(l.last_load) - epoch_us(f.load_timestamp)) / 3600000000.0 AS age_hours
FROM forecasts f JOIN l ON f.city_id = l.city_id
WHERE f.forecast_timestamp > l.last_load AND f.load_timestamp < l.last_load
"""

FORECAST_LEAD_PROFILE_SQL = """
SELECT CAST(floor((epoch_us(forecast_timestamp) - epoch_us(load_timestamp)) / 3600000000.0) AS BIGINT) AS lead_hours,
       count(*) AS n_rows, count(DISTINCT city_id) AS n_cities, avg(temperature_celsius) AS avg_temp_celsius
FROM forecasts WHERE forecast_timestamp IS NOT NULL GROUP BY 1
"""

HIGH_HUMIDITY_PERIODS_SQL = """
WITH k AS (
  SELECT city_id, forecast_timestamp,
         max(CASE WHEN CAST(humidity AS VARCHAR) NOT IN ('nan', '-nan') THEN humidity END) AS max_h,
         bool_or(humidity > 90 AND CAST(humidity AS VARCHAR) NOT IN ('nan', '-nan')) AS humid
  FROM forecasts WHERE forecast_timestamp IS NOT NULL GROUP BY 1, 2),
h AS (
  SELECT *, CASE WHEN epoch_us(forecast_timestamp)
                      - lag(epoch_us(forecast_timestamp)) OVER (PARTITION BY city_id ORDER BY forecast_timestamp)
                      = 10800000000 THEN 0 ELSE 1 END AS is_start
  FROM k WHERE humid),
p AS (SELECT *, sum(is_start) OVER (PARTITION BY city_id ORDER BY forecast_timestamp
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pid FROM h)
SELECT city_id, min(forecast_timestamp) AS period_start, max(forecast_timestamp) AS period_end,
       count(*) AS n_slots, max(max_h) AS max_humidity
FROM p GROUP BY city_id, pid
"""

FORECAST_REVISIONS_SQL = """
WITH pairs AS (
  SELECT u.batch_id, u.temperature_celsius - f.temperature_celsius AS d
  FROM forecast_updates u JOIN forecasts f
    ON u.city_id = f.city_id AND u.forecast_timestamp = f.forecast_timestamp),
b AS (SELECT DISTINCT batch_id FROM forecast_updates)
SELECT b.batch_id, count(p.d) AS n_pairs, avg(p.d) AS mean_change, avg(abs(p.d)) AS mean_abs_change,
       max(abs(p.d)) AS max_abs_change
FROM b LEFT JOIN pairs p ON b.batch_id = p.batch_id GROUP BY b.batch_id
"""

HUMIDITY_TREND_DRIFT_SQL = f"""
WITH g AS (
  SELECT city_id, {_DAY} AS forecast_date, hour(timezone('UTC', forecast_timestamp)) AS h,
         CASE WHEN CAST(humidity AS VARCHAR) NOT IN ('nan', '-nan') THEN humidity END AS hum,
         CASE WHEN CAST(humidity_trend AS VARCHAR) NOT IN ('nan', '-nan') THEN humidity_trend END AS st
  FROM forecasts WHERE forecast_timestamp IS NOT NULL),
a AS (
  SELECT city_id, forecast_date,
         avg(CASE WHEN h = 12 THEN hum END) - avg(CASE WHEN h = 0 THEN hum END) AS recomputed_trend,
         count(DISTINCT st) AS n_stored_values, max(st) AS hi, min(st) AS lo
  FROM g GROUP BY 1, 2)
SELECT city_id, forecast_date, recomputed_trend, n_stored_values,
       CASE WHEN hi IS NOT NULL AND recomputed_trend IS NOT NULL
            THEN greatest(hi - recomputed_trend, recomputed_trend - lo) END AS max_abs_diff
FROM a
"""

FORECAST_SLOT_GAPS_SQL = """
WITH a AS (
  SELECT city_id, min(forecast_timestamp) AS first_forecast, max(forecast_timestamp) AS last_forecast,
         count(DISTINCT CASE WHEN epoch_us(forecast_timestamp) % 10800000000 = 0 THEN forecast_timestamp END)
           AS n_slots_present
  FROM forecasts WHERE forecast_timestamp IS NOT NULL GROUP BY city_id)
SELECT city_id, first_forecast, last_forecast,
       CAST(floor(epoch_us(last_forecast) / 10800000000.0) - ceil(epoch_us(first_forecast) / 10800000000.0) + 1 AS BIGINT)
         AS n_slots_expected,
       n_slots_present,
       CAST(floor(epoch_us(last_forecast) / 10800000000.0) - ceil(epoch_us(first_forecast) / 10800000000.0) + 1
            - n_slots_present AS BIGINT) AS n_slots_missing
FROM a
"""
