"""Column expressions shared by the operators: units, UTC calendar, value hygiene."""

from cirrus.functions.units import celsius_to_fahrenheit, kelvin_to_celsius, kelvin_to_fahrenheit
from cirrus.functions.time import epoch_to_timestamp, utc_date, utc_hour
from cirrus.functions.values import finite, is_humid, nan_to_null, redact_appid

__all__ = [
    "celsius_to_fahrenheit",
    "kelvin_to_celsius",
    "kelvin_to_fahrenheit",
    "epoch_to_timestamp",
    "utc_date",
    "utc_hour",
    "finite",
    "is_humid",
    "nan_to_null",
    "redact_appid",
]
