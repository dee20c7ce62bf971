"""Unit conversions as native column expressions (no UDFs)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset between Kelvin and degrees Celsius.
KELVIN_OFFSET = 273.15


def kelvin_to_celsius(kelvin: Column) -> Column:
    return kelvin - F.lit(KELVIN_OFFSET)


def kelvin_to_fahrenheit(kelvin: Column) -> Column:
    """(K - 273.15) * 9 / 5 + 32, in that order; multiplying by 1.8 can round differently."""
    return (kelvin - F.lit(KELVIN_OFFSET)) * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)


def celsius_to_fahrenheit(celsius: Column) -> Column:
    return celsius * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)
