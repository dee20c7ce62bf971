"""The three insight views and their bounded or id-keyed variants.

Time filters have a lower bound only (all future forecasts count) unless an
explicit upper bound is given. When the input carries the table's
``forecast_date`` partition column, the same bound is also stated on it so the
scan reads only days on or after the cutoff day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions import is_humid, utc_date
from cirrus.operators.windows import moving_mean
from cirrus.schemas import PARTITION_COLUMN

# Names under which the three insight views are published.
VIEW_NAMES = ("daily_avg_temperature_view", "temp_variation_24h_view", "high_humidity_view")

# Look-back of the trend view, rows of its moving average, look-back of the range view, size of its top list.
TREND_LOOKBACK = dt.timedelta(days=7)
TREND_ROWS = 7
RANGE_LOOKBACK = dt.timedelta(hours=24)
TOP_K = 3


def as_of_column(as_of: dt.datetime | str | None) -> Column:
    """The instant the views look back from: a given timestamp or, by default, the current time."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else F.lit(as_of)


def since(df: DataFrame, cutoff: Column, until: Column | None = None) -> DataFrame:
    """Rows with forecast_timestamp >= cutoff (and < until); prunes day partitions when present."""
    cond = F.col("forecast_timestamp") >= cutoff
    if until is not None:
        cond = cond & (F.col("forecast_timestamp") < until)
    if PARTITION_COLUMN in df.columns:
        cond = cond & (F.col(PARTITION_COLUMN) >= F.to_date(cutoff))
        if until is not None:
            cond = cond & (F.col(PARTITION_COLUMN) <= F.to_date(until))
    return df.filter(cond)


def daily_avg_by_city(df: DataFrame) -> DataFrame:
    """Mean temperature per (city_id, city_name, UTC day); every stored row counts."""
    return (
        df.filter(F.col("forecast_timestamp").isNotNull())
        .withColumn("forecast_date", utc_date(F.col("forecast_timestamp")))
        .groupBy("city_id", "city_name", "forecast_date")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("temperature_celsius").alias("avg_temp_celsius"))
    )


def moving_trend(
    daily: DataFrame,
    partition: str,
    order: list[str],
    rows: int = TREND_ROWS,
    name: str = "trend_7",
    long_history: bool = False,
) -> DataFrame:
    """Mean of the current and up to ``rows - 1`` preceding daily means (rows, not calendar days).

    After a look-back filter a name's sequence is bounded (days in the window
    times the ids sharing the name), so one window per name is used. Over the
    whole history (``long_history``) the sequence of a widely shared name grows
    with time, so each day of it is windowed on its own and the preceding days'
    last means are carried in (``operators.windows.moving_mean``).
    """
    if long_history and len(order) > 1:
        return moving_mean(daily, [partition], order[0], order[1:], "avg_temp_celsius", rows, name)
    w = Window.partitionBy(partition).orderBy(*order).rowsBetween(-(rows - 1), 0)
    return daily.withColumn(name, F.avg("avg_temp_celsius").over(w))


def daily_avg_temperature(stored: DataFrame, as_of=None, lookback: dt.timedelta = TREND_LOOKBACK, rows: int = TREND_ROWS) -> DataFrame:
    """Daily mean per city id and name from the cutoff on, with a moving mean per city name."""
    cutoff = as_of_column(as_of) - F.lit(lookback)
    daily = daily_avg_by_city(since(stored, cutoff))
    trend = moving_trend(daily, "city_name", ["forecast_date", "city_id"], rows, "trend_last_7_days")
    return trend.select("city_name", "forecast_date", "avg_temp_celsius", "trend_last_7_days").orderBy(
        F.col("city_name").asc_nulls_first(), F.col("forecast_date").desc_nulls_last()
    )


def daily_avg_temperature_by_id(stored: DataFrame, as_of=None, lookback: dt.timedelta = TREND_LOOKBACK, rows: int = TREND_ROWS) -> DataFrame:
    """The trend view keyed by city id; the name shown is the smallest of the id's names that day."""
    cutoff = as_of_column(as_of) - F.lit(lookback)
    daily = (
        since(stored, cutoff)
        .withColumn("forecast_date", utc_date(F.col("forecast_timestamp")))
        .groupBy("city_id", "forecast_date")
        .agg(F.min("city_name").alias("city_name"), F.avg("temperature_celsius").alias("avg_temp_celsius"))
    )
    trend = moving_trend(daily, "city_id", ["forecast_date"], rows, "trend_last_7_days")
    return trend.select("city_id", "city_name", "forecast_date", "avg_temp_celsius", "trend_last_7_days").orderBy(
        F.col("city_id").asc_nulls_first(), F.col("forecast_date").desc_nulls_last()
    )


def temp_ranges(df: DataFrame) -> DataFrame:
    return df.groupBy("city_id", "city_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("temperature_celsius").alias("min_temp_celsius"),
        F.max("temperature_celsius").alias("max_temp_celsius"),
    ).withColumn("temp_range", F.col("max_temp_celsius") - F.col("min_temp_celsius"))


def _widest_first(range_col: str = "temp_range") -> list[Column]:
    return [F.col(range_col).desc_nulls_last(), F.col("city_id").asc_nulls_last(), F.col("city_name").asc_nulls_last()]


def temp_variation(stored: DataFrame, as_of=None, lookback: dt.timedelta = RANGE_LOOKBACK, k: int = TOP_K) -> DataFrame:
    """The k cities (id, name) with the widest temperature range from the cutoff on; a top-k, not a sort."""
    cutoff = as_of_column(as_of) - F.lit(lookback)
    ranges = temp_ranges(since(stored, cutoff))
    top = ranges.orderBy(*_widest_first()).limit(k)
    return top.select("city_name", F.col("temp_range").alias("temp_variation_24h"))


def temp_variation_window(stored: DataFrame, start, end, k: int = TOP_K) -> DataFrame:
    """The k widest ranges within [start, end), ranked 1..k."""
    ranges = temp_ranges(since(stored, as_of_column(start), as_of_column(end)))
    top = ranges.orderBy(*_widest_first()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_widest_first())).cast("int"))
    return ranked.select("rank", "city_id", "city_name", "temp_range", "n_rows")


def high_humidity(stored: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Every stored instant with humidity strictly above the threshold, oldest first."""
    return (
        stored.filter(is_humid(F.col("humidity"), threshold))
        .select("city_name", "forecast_timestamp", "humidity")
        .orderBy(
            F.col("forecast_timestamp").asc_nulls_first(),
            F.col("city_name").asc_nulls_first(),
            F.col("humidity").asc_nulls_first(),
        )
    )


def publish(name: str, view: DataFrame) -> DataFrame:
    """Make ``view`` known to the session under ``name`` and return it."""
    view.createOrReplaceTempView(name)
    return view


def register_views(stored: DataFrame, as_of=None, prefix: str = "") -> list[str]:
    """Publish the three views as temporary views over ``stored``; returns their names."""
    views = {
        "daily_avg_temperature_view": daily_avg_temperature(stored, as_of),
        "temp_variation_24h_view": temp_variation(stored, as_of),
        "high_humidity_view": high_humidity(stored),
    }
    names = []
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB dialect)
# ``{as_of}`` is a timestamp expression; the views' default is the current time.

_DAY = "CAST(timezone('UTC', forecast_timestamp) AS DATE)"

DAILY_AVG_BY_CITY_SQL = f"""
SELECT city_id, city_name, {_DAY} AS forecast_date, count(*) AS n_rows, avg(temperature_celsius) AS avg_temp_celsius
FROM forecasts WHERE forecast_timestamp IS NOT NULL GROUP BY 1, 2, 3
"""

DAILY_TREND_ALL_DAYS_SQL = f"""
SELECT city_id, city_name, forecast_date, avg_temp_celsius,
       avg(avg_temp_celsius) OVER (PARTITION BY city_name ORDER BY forecast_date, city_id
                                   ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trend_7
FROM ({DAILY_AVG_BY_CITY_SQL}) d
"""

CITY_TEMP_RANGE_SQL = """
SELECT city_id, city_name, count(*) AS n_rows, min(temperature_celsius) AS min_temp_celsius,
       max(temperature_celsius) AS max_temp_celsius, max(temperature_celsius) - min(temperature_celsius) AS temp_range
FROM forecasts GROUP BY city_id, city_name
"""

HIGH_HUMIDITY_SQL = """
SELECT city_name, forecast_timestamp, humidity FROM forecasts
WHERE humidity > 90 AND CAST(humidity AS VARCHAR) NOT IN ('nan', '-nan')
ORDER BY forecast_timestamp NULLS FIRST, city_name NULLS FIRST, humidity NULLS FIRST
"""

DAILY_AVG_TEMPERATURE_SQL = f"""
WITH d AS (
  SELECT city_id, city_name, {_DAY} AS forecast_date, avg(temperature_celsius) AS avg_temp_celsius
  FROM forecasts WHERE forecast_timestamp >= {{as_of}} - INTERVAL 7 DAY GROUP BY 1, 2, 3)
SELECT city_name, forecast_date, avg_temp_celsius,
       avg(avg_temp_celsius) OVER (PARTITION BY city_name ORDER BY forecast_date, city_id
                                   ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trend_last_7_days
FROM d ORDER BY city_name, forecast_date DESC
"""

DAILY_AVG_TEMPERATURE_BY_ID_SQL = f"""
WITH d AS (
  SELECT city_id, min(city_name) AS city_name, {_DAY} AS forecast_date, avg(temperature_celsius) AS avg_temp_celsius
  FROM forecasts WHERE forecast_timestamp >= {{as_of}} - INTERVAL 7 DAY GROUP BY city_id, 3)
SELECT city_id, city_name, forecast_date, avg_temp_celsius,
       avg(avg_temp_celsius) OVER (PARTITION BY city_id ORDER BY forecast_date
                                   ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trend_last_7_days
FROM d ORDER BY city_id, forecast_date DESC
"""

TEMP_VARIATION_SQL = """
SELECT city_name, max(temperature_celsius) - min(temperature_celsius) AS temp_variation_24h
FROM forecasts WHERE forecast_timestamp >= {as_of} - INTERVAL 24 HOUR
GROUP BY city_id, city_name
ORDER BY temp_variation_24h DESC NULLS LAST, city_id, city_name LIMIT 3
"""

TEMP_VARIATION_WINDOW_SQL = """
WITH r AS (
  SELECT city_id, city_name, max(temperature_celsius) - min(temperature_celsius) AS temp_range, count(*) AS n_rows
  FROM forecasts
  WHERE forecast_timestamp >= {start} AND forecast_timestamp < {end}
  GROUP BY city_id, city_name)
SELECT CAST(row_number() OVER (ORDER BY temp_range DESC NULLS LAST, city_id, city_name) AS INTEGER) AS rank,
       city_id, city_name, temp_range, n_rows
FROM r ORDER BY rank LIMIT {k}
"""

# The bounded view over the 24 hours after the last recorded load.
TEMP_VARIATION_AFTER_LAST_LOAD_SQL = TEMP_VARIATION_WINDOW_SQL.format(
    start="(SELECT max(load_timestamp) FROM run_manifest)",
    end="(SELECT max(load_timestamp) FROM run_manifest) + INTERVAL 24 HOUR",
    k=3,
)
