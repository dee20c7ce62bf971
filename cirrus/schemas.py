"""Declared schemas of the landed data, the decoded response and the stored table.

Nothing is inferred: every reader and writer applies one of these so that a
missing field becomes NULL instead of changing the shape of a batch.
"""

from pyspark.sql import types as T

# Key of the stored table: one logical row per city and forecast instant.
KEY_COLUMNS = ("city_id", "forecast_timestamp")

# The stored forecast table, in table order, with a description per column.
TABLE_FIELDS = [
    ("city_id", T.LongType(), "City id from the response"),
    ("city_name", T.StringType(), "City name from the response"),
    ("forecast_timestamp", T.TimestampType(), "Forecast instant (UTC), a multiple of 3 hours"),
    ("temperature_celsius", T.DoubleType(), "Temperature in degrees Celsius"),
    ("temperature_fahrenheit", T.DoubleType(), "Temperature in degrees Fahrenheit"),
    ("feels_like_celsius", T.DoubleType(), "Feels-like temperature in degrees Celsius"),
    ("humidity", T.DoubleType(), "Relative humidity in percent"),
    ("temp_min_kelvin", T.DoubleType(), "Minimum temperature in Kelvin, unconverted"),
    ("temp_max_kelvin", T.DoubleType(), "Maximum temperature in Kelvin, unconverted"),
    ("wind_speed", T.DoubleType(), "Wind speed in m/s"),
    ("wind_deg", T.DoubleType(), "Wind direction in degrees"),
    ("probability_precipitation", T.DoubleType(), "Probability of precipitation, 0 to 1"),
    ("weather_main", T.StringType(), "Main condition of the first weather entry"),
    ("weather_description", T.StringType(), "Description of the first weather entry"),
    ("weather_icon", T.StringType(), "Icon code of the first weather entry"),
    ("load_timestamp", T.TimestampType(), "Load instant of the run that last wrote the row"),
    ("daily_avg_temp_celsius", T.DoubleType(), "Daily mean temperature, computed by that run"),
    ("humidity_trend", T.DoubleType(), "Humidity at 12h minus 00h of the day, by that run"),
    ("daily_avg_feels_like_celsius", T.DoubleType(), "Daily mean feels-like temperature, by that run"),
]

TABLE_COLUMNS = [name for name, _, _ in TABLE_FIELDS]

TABLE_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True, {"comment": text}) for name, dtype, text in TABLE_FIELDS]
)

# Columns a response may lack entirely; a batch without them leaves stored values alone.
OPTIONAL_COLUMNS = (
    "temp_min_kelvin",
    "temp_max_kelvin",
    "wind_speed",
    "wind_deg",
    "probability_precipitation",
)

# Metric columns computed per batch, city and day.

# Partition column of the stored table.
PARTITION_COLUMN = "forecast_date"

UPDATES_SCHEMA = T.StructType([T.StructField("batch_id", T.StringType(), True)] + TABLE_SCHEMA.fields)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType(), True),
        T.StructField("requested_city_id", T.LongType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("attempts", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)

# What a service replied, request by request; replies to one city came in the order of their ids.
REPLIES_SCHEMA = T.StructType(
    [
        T.StructField("reply_id", T.LongType(), True),
        T.StructField("requested_city_id", T.LongType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType(), True),
        T.StructField("load_timestamp", T.TimestampType(), True),
        T.StructField("path", T.StringType(), True),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("city_label", T.StringType(), True),
        T.StructField("city_id", T.LongType(), True),
        T.StructField("country_code", T.StringType(), True),
    ]
)

# Forecast item as the service sends it; only the fields the jobs use.
ITEM_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.LongType(), True),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", T.DoubleType(), True),
                    T.StructField("feels_like", T.DoubleType(), True),
                    T.StructField("humidity", T.DoubleType(), True),
                    T.StructField("temp_min", T.DoubleType(), True),
                    T.StructField("temp_max", T.DoubleType(), True),
                ]
            ),
            True,
        ),
        T.StructField(
            "weather",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("main", T.StringType(), True),
                        T.StructField("description", T.StringType(), True),
                        T.StructField("icon", T.StringType(), True),
                    ]
                )
            ),
            True,
        ),
        T.StructField(
            "wind",
            T.StructType(
                [T.StructField("speed", T.DoubleType(), True), T.StructField("deg", T.DoubleType(), True)]
            ),
            True,
        ),
        T.StructField("pop", T.DoubleType(), True),
    ]
)

# Envelope of one response. The city is read as text first: any JSON value shows that it is there.
ENVELOPE_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType(), True), T.StructField("list", T.ArrayType(ITEM_SCHEMA), True)]
)
CITY_SCHEMA = T.StructType([T.StructField("id", T.LongType(), True), T.StructField("name", T.StringType(), True)])

# A body is parsed as the only value of an outer object, so text behind it makes the whole invalid.
BODY_SCHEMA = T.StructType(
    [T.StructField("body", ENVELOPE_SCHEMA, True), T.StructField("_corrupt_record", T.StringType(), True)]
)

# Key-presence view of the items: the top level of each item and its nested
# objects as maps, used to tell an absent field from a JSON null.
ITEM_KEYS_SCHEMA = T.StructType([T.StructField("list", T.ArrayType(T.MapType(T.StringType(), T.StringType())), True)])
