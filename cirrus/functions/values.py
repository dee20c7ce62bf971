"""Value hygiene: missing numbers and secret redaction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Threshold above which a forecast instant counts as humid, in percent.
HUMID_THRESHOLD = 90.0


def nan_to_null(c: Column) -> Column:
    """NaN is a value to Spark (it compares above everything); treat it as missing."""
    return F.when(~F.isnan(c), c)


def finite(c: Column) -> Column:
    """NaN and infinities carry no measurement and would spoil every mean they enter; they become NULL."""
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)


def is_humid(humidity: Column, threshold: float = HUMID_THRESHOLD) -> Column:
    """Strictly above the threshold; NaN is not humid and NULL gives NULL (false in a filter).

    Kept as a plain comparison so the bound reaches the Parquet scan as a pushed filter.
    """
    return (humidity > F.lit(threshold)) & ~F.isnan(humidity)


def redact_appid(text: Column) -> Column:
    """Replace the value of every ``appid`` query parameter by ``***``."""
    return F.regexp_replace(text, r"appid=[^& ]*", "appid=***")
