"""Cleaning: missing temperatures, the three-sigma outlier rule and optional gap filling.

Group statistics are computed with one aggregation (partial aggregation runs
map-side, so a city that holds a large share of the rows never lands whole in
one task) and joined back on the group key. The statistics side has one row
per group; adaptive execution broadcasts it when its measured size allows and
falls back to a shuffle join, with skew splitting, when it does not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.functions import celsius_to_fahrenheit
from cirrus.operators.windows import mean_of, preceding_values

# Width of the outlier band, in sample standard deviations.
SIGMA_WIDTH = 3.0

STAT_COLUMNS = ("n_rows", "mean_temp_celsius", "stddev_temp_celsius")


def drop_missing_temperature(df: DataFrame, column: str = "temperature_celsius") -> DataFrame:
    return df.filter(F.col(column).isNotNull())


def group_stats(df: DataFrame, group_cols: Sequence[str], column: str = "temperature_celsius") -> DataFrame:
    """Row count, mean and sample standard deviation (n - 1) per group; NULL deviation for one row."""
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(column).alias("mean_temp_celsius"),
        F.stddev_samp(column).alias("stddev_temp_celsius"),
    )


def _within_band(column: str, width: float):
    m, s, t = F.col("mean_temp_celsius"), F.col("stddev_temp_celsius"), F.col(column)
    return (s == 0) | ((t >= m - F.lit(width) * s) & (t <= m + F.lit(width) * s))


def with_group_stats(df: DataFrame, group_cols: Sequence[str], column: str = "temperature_celsius") -> DataFrame:
    return df.join(group_stats(df, group_cols, column), on=list(group_cols), how="inner")


def sigma_filter(
    df: DataFrame, group_cols: Sequence[str], column: str = "temperature_celsius", width: float = SIGMA_WIDTH
) -> DataFrame:
    """Keep rows within mean +/- width * sample deviation of their group, inclusive.

    A group whose deviation is 0 keeps every row; a one-row group (deviation
    undefined) keeps none. Rows with a NULL group key have no group and drop.
    """
    stats = group_stats(df, group_cols, column).drop("n_rows")
    kept = df.join(stats, on=list(group_cols), how="inner").filter(F.coalesce(_within_band(column, width), F.lit(False)))
    return kept.select(*df.columns)


def sigma_outliers(
    df: DataFrame, group_cols: Sequence[str], column: str = "temperature_celsius", width: float = SIGMA_WIDTH
) -> DataFrame:
    """Rows the sigma rule removes, with their group's mean, deviation and z-score."""
    joined = with_group_stats(df, group_cols, column)
    removed = joined.filter(~F.coalesce(_within_band(column, width), F.lit(False)))
    z = (F.col(column) - F.col("mean_temp_celsius")) / F.col("stddev_temp_celsius")
    return removed.withColumn("z", F.when(F.col("stddev_temp_celsius") != 0, z))


def moving_avg_impute(
    df: DataFrame,
    group_cols: Sequence[str],
    slot_col: str = "forecast_timestamp",
    within_slot: Sequence[str] = ("requested_city_id", "item_index"),
    column: str = "temperature_celsius",
    preceding: int = 3,
) -> DataFrame:
    """Fill a missing value with the mean of the non-NULL values among the ``preceding`` rows before it.

    Rows of a group are ordered by ``slot_col`` (NULL first), then ``within_slot``.
    Each slot (group and instant) is windowed on its own (see ``operators.windows``),
    so a group holding a large share of the rows is spread over its slots instead
    of one task. Fahrenheit is recomputed from a filled value; ``imputed`` marks
    filled rows.
    """
    rows = preceding_values(df, group_cols, slot_col, within_slot, column, preceding)
    out = rows.withColumn("_fill", F.when(F.col(column).isNull(), mean_of(F.col("_prev_vals"))))
    out = out.withColumn("imputed", F.col("_fill").isNotNull())
    out = out.withColumn(column, F.coalesce(F.col(column), F.col("_fill")))
    if "temperature_fahrenheit" in df.columns and column == "temperature_celsius":
        out = out.withColumn(
            "temperature_fahrenheit",
            F.when(F.col("imputed"), celsius_to_fahrenheit(F.col(column))).otherwise(F.col("temperature_fahrenheit")),
        )
    return out.select(*df.columns, "imputed")


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB dialect)
# Statistics per staged batch and exact city name, over ``forecast_updates``.

CITY_TEMP_STATS_SQL = """
SELECT batch_id, city_name, count(*) AS n_rows, avg(temperature_celsius) AS mean_temp_celsius,
       stddev_samp(temperature_celsius) AS stddev_temp_celsius
FROM forecast_updates GROUP BY batch_id, city_name
"""

_WITH_STATS = """
WITH s AS (
  SELECT u.*, avg(temperature_celsius) OVER (PARTITION BY batch_id, city_name) AS m,
         stddev_samp(temperature_celsius) OVER (PARTITION BY batch_id, city_name) AS sd
  FROM forecast_updates u),
k AS (SELECT *, coalesce(sd = 0 OR (temperature_celsius >= m - 3 * sd AND temperature_celsius <= m + 3 * sd), false) AS kept
      FROM s)
"""

SIGMA_OUTLIER_FILTER_SQL = _WITH_STATS + """
SELECT batch_id, city_id, city_name, forecast_timestamp, temperature_celsius, temperature_fahrenheit,
       feels_like_celsius, humidity, temp_min_kelvin, temp_max_kelvin, wind_speed, wind_deg,
       probability_precipitation, weather_main, weather_description, weather_icon, load_timestamp,
       daily_avg_temp_celsius, humidity_trend, daily_avg_feels_like_celsius
FROM k WHERE kept
"""

SIGMA_OUTLIERS_SQL = _WITH_STATS + """
SELECT batch_id, city_id, city_name, forecast_timestamp, temperature_celsius, m AS mean_temp_celsius,
       sd AS stddev_temp_celsius, (temperature_celsius - m) / sd AS z
FROM k WHERE NOT kept
"""
