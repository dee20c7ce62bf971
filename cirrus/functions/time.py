"""UTC calendar helpers. The session time zone is UTC, so these are UTC days and hours."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_to_timestamp(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def utc_hour(ts: Column) -> Column:
    return F.hour(ts)
