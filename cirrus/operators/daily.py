"""Daily metrics per batch, city and UTC day.

The daily mean temperature, the daily mean feels-like temperature and the
humidity trend (mean humidity at UTC noon minus mean at UTC midnight) come
from one aggregation with map-side partial aggregation, joined back to the
rows. Rows without a forecast instant have no day and get NULL metrics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions import nan_to_null, utc_date, utc_hour

# UTC hours whose humidity difference is the humidity trend (later minus earlier).
TREND_HOURS = (0, 12)


def daily_means(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rows with a forecast instant, grouped by ``group_cols`` and UTC day."""
    return (
        df.filter(F.col("forecast_timestamp").isNotNull())
        .withColumn("forecast_date", utc_date(F.col("forecast_timestamp")))
        .groupBy(*group_cols, "forecast_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("temperature_celsius").alias("daily_avg_temp_celsius"),
            F.avg("feels_like_celsius").alias("daily_avg_feels_like_celsius"),
        )
    )


def humidity_trend(df: DataFrame, group_cols: Sequence[str], hours: tuple[int, int] = TREND_HOURS) -> DataFrame:
    """Mean humidity at the later hour minus the earlier hour, per group and UTC day.

    Only rows at the two hours (minutes ignored) take part; NaN counts as missing.
    """
    early, late = hours
    h = nan_to_null(F.col("humidity"))
    hour = utc_hour(F.col("forecast_timestamp"))
    return (
        df.filter(hour.isin(early, late))
        .withColumn("forecast_date", utc_date(F.col("forecast_timestamp")))
        .groupBy(*group_cols, "forecast_date")
        .agg(
            F.avg(F.when(hour == early, h)).alias(f"humidity_{early:02d}"),
            F.avg(F.when(hour == late, h)).alias(f"humidity_{late:02d}"),
        )
        .withColumn("humidity_trend", F.col(f"humidity_{late:02d}") - F.col(f"humidity_{early:02d}"))
    )


def day_metrics(df: DataFrame, group_cols: Sequence[str], hours: tuple[int, int] = TREND_HOURS) -> DataFrame:
    """All three metrics of each group and day in a single aggregation."""
    early, late = hours
    h = nan_to_null(F.col("humidity"))
    hour = utc_hour(F.col("forecast_timestamp"))
    return (
        df.filter(F.col("forecast_timestamp").isNotNull())
        .withColumn("forecast_date", utc_date(F.col("forecast_timestamp")))
        .groupBy(*group_cols, "forecast_date")
        .agg(
            F.avg("temperature_celsius").alias("daily_avg_temp_celsius"),
            F.avg("feels_like_celsius").alias("daily_avg_feels_like_celsius"),
            (F.avg(F.when(hour == late, h)) - F.avg(F.when(hour == early, h))).alias("humidity_trend"),
        )
    )


def enrich_daily_metrics(df: DataFrame, group_cols: Sequence[str], hours: tuple[int, int] = TREND_HOURS) -> DataFrame:
    """Replace the three metric columns of every row by its group-day values; other columns unchanged.

    A group's days are joined as one map, so rows that the outlier rule has
    dealt by group already are not exchanged again.
    """
    metric_cols = ["daily_avg_temp_celsius", "humidity_trend", "daily_avg_feels_like_celsius"]
    by_day = F.collect_list(F.struct("forecast_date", F.struct(*metric_cols)))
    days = day_metrics(df, group_cols, hours).groupBy(*group_cols).agg(F.map_from_entries(by_day).alias("_days"))
    base = df.drop(*[c for c in metric_cols if c in df.columns])
    found = base.join(days, on=list(group_cols), how="left")
    of_day = F.try_element_at("_days", utc_date(F.col("forecast_timestamp")))
    out = found.select(*base.columns, of_day.alias("_day")).select(*base.columns, "_day.*")
    order = list(df.columns) if all(c in df.columns for c in metric_cols) else list(df.columns) + metric_cols
    return out.select(*order)


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB dialect)

_DAY = "CAST(timezone('UTC', forecast_timestamp) AS DATE)"
_HOUR = "hour(timezone('UTC', forecast_timestamp))"
_HUM = "CASE WHEN CAST(humidity AS VARCHAR) NOT IN ('nan', '-nan') THEN humidity END"

DAILY_CITY_MEANS_SQL = f"""
SELECT batch_id, city_name, {_DAY} AS forecast_date, count(*) AS n_rows,
       avg(temperature_celsius) AS daily_avg_temp_celsius, avg(feels_like_celsius) AS daily_avg_feels_like_celsius
FROM forecast_updates WHERE forecast_timestamp IS NOT NULL GROUP BY 1, 2, 3
"""

HUMIDITY_TREND_SQL = f"""
SELECT batch_id, city_name, {_DAY} AS forecast_date,
       avg(CASE WHEN {_HOUR} = 0 THEN {_HUM} END) AS humidity_00,
       avg(CASE WHEN {_HOUR} = 12 THEN {_HUM} END) AS humidity_12,
       avg(CASE WHEN {_HOUR} = 12 THEN {_HUM} END) - avg(CASE WHEN {_HOUR} = 0 THEN {_HUM} END) AS humidity_trend
FROM forecast_updates WHERE {_HOUR} IN (0, 12) GROUP BY 1, 2, 3
"""

HUMIDITY_TREND_STORED_SQL = f"""
SELECT city_id, {_DAY} AS forecast_date,
       avg(CASE WHEN {_HOUR} = 0 THEN {_HUM} END) AS humidity_00,
       avg(CASE WHEN {_HOUR} = 12 THEN {_HUM} END) AS humidity_12,
       avg(CASE WHEN {_HOUR} = 12 THEN {_HUM} END) - avg(CASE WHEN {_HOUR} = 0 THEN {_HUM} END) AS humidity_trend
FROM forecasts WHERE {_HOUR} IN (0, 12) GROUP BY 1, 2
"""

ENRICH_DAILY_METRICS_SQL = f"""
WITH m AS (
  SELECT batch_id, city_name, {_DAY} AS d,
         avg(temperature_celsius) AS t, avg(feels_like_celsius) AS fl,
         avg(CASE WHEN {_HOUR} = 12 THEN {_HUM} END) - avg(CASE WHEN {_HOUR} = 0 THEN {_HUM} END) AS ht
  FROM forecast_updates WHERE forecast_timestamp IS NOT NULL GROUP BY 1, 2, 3)
SELECT u.batch_id, u.city_id, u.city_name, u.forecast_timestamp, u.temperature_celsius, u.temperature_fahrenheit,
       u.feels_like_celsius, u.humidity, u.temp_min_kelvin, u.temp_max_kelvin, u.wind_speed, u.wind_deg,
       u.probability_precipitation, u.weather_main, u.weather_description, u.weather_icon, u.load_timestamp,
       m.t AS daily_avg_temp_celsius, m.ht AS humidity_trend, m.fl AS daily_avg_feels_like_celsius
FROM forecast_updates u LEFT JOIN m
  ON u.batch_id = m.batch_id AND u.city_name = m.city_name AND CAST(timezone('UTC', u.forecast_timestamp) AS DATE) = m.d
"""
