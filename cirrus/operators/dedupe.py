"""One row per key: the newest load wins, then the row that sorts last.

Implemented as a grouped maximum of a struct, which Spark compares field by
field with NULL lowest and NaN highest. The aggregation combines map-side, so
heavily repeated keys shrink before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.schemas import KEY_COLUMNS


def without_null_keys(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def null_key_rows(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return df.filter(cond)


def latest_per_key(
    df: DataFrame, keys: Sequence[str] = KEY_COLUMNS, first: Sequence[str] = ("load_timestamp",)
) -> DataFrame:
    """Keep one row per key: largest ``first`` columns, then the row that sorts last on all columns in order."""
    # Rows of a group agree in the keys, and those that tie in the first columns too: the struct holds each column once.
    compared = [*first, *[c for c in df.columns if c not in (*keys, *first)]]
    best = df.groupBy(*keys).agg(F.max(F.struct(*compared)).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB dialect)

_ALL = (
    "city_id, city_name, forecast_timestamp, temperature_celsius, temperature_fahrenheit, feels_like_celsius, "
    "humidity, temp_min_kelvin, temp_max_kelvin, wind_speed, wind_deg, probability_precipitation, weather_main, "
    "weather_description, weather_icon, load_timestamp, daily_avg_temp_celsius, humidity_trend, "
    "daily_avg_feels_like_celsius"
)

DEDUPE_FORECASTS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (
      PARTITION BY city_id, forecast_timestamp
      ORDER BY load_timestamp DESC NULLS LAST, {", ".join(c + " DESC NULLS LAST" for c in _ALL.split(", "))}) AS rn
  FROM forecasts WHERE city_id IS NOT NULL AND forecast_timestamp IS NOT NULL)
SELECT {_ALL} FROM r WHERE rn = 1
"""
