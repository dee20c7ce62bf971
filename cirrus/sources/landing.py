"""Decode landed forecast responses.

Every fetch lands one row with the raw body. Decoding is a projection with a
declared schema (``from_json``), so it runs map-side and never infers. Landing
rows may be re-landed verbatim; identical rows count once. Duplicates are
recognised by a compact row key (the small columns plus a hash and length of
the body), so de-duplication shuffles small keys or flat items, not bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus import schemas
from cirrus.functions import epoch_to_timestamp, finite, kelvin_to_celsius, kelvin_to_fahrenheit, redact_appid

# Largest distance from 1970 in seconds that a timestamp in microseconds can hold.
_MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000

# Columns that identify a landing row. The body enters through its hash and length, the error text, which may hold the
# service key, through its hash; the ``error`` beside them is redacted.
LANDING_KEY = (
    "batch_id", "requested_city_id", "status", "attempts", "error", "error_hash", "fetched_at", "body_hash", "body_length",
)

FLAT_ITEM_COLUMNS = [
    "batch_id",
    "requested_city_id",
    "item_index",
    "city_id",
    "city_name",
    "forecast_timestamp",
    "temperature_celsius",
    "temperature_fahrenheit",
    "feels_like_celsius",
    "humidity",
    "temp_min_kelvin",
    "temp_max_kelvin",
    "wind_speed",
    "wind_deg",
    "probability_precipitation",
    "weather_main",
    "weather_description",
    "weather_icon",
]


def with_row_key(landing: DataFrame) -> DataFrame:
    """Add hashes that let identical rows share a small key, and take the service key out of ``error``."""
    if "error_hash" in landing.columns:
        return landing
    return landing.withColumns(
        {
            "body_hash": F.xxhash64("body"),
            "body_length": F.length("body"),
            "error_hash": F.xxhash64("error"),
            "error": redact_appid(F.col("error")),
        }
    )


def distinct_landing(landing: DataFrame) -> DataFrame:
    """The keys of all landing rows, identical rows counted once; bodies are hashed, not moved."""
    return with_row_key(landing).select(*LANDING_KEY).distinct()


def decode(landing: DataFrame) -> DataFrame:
    """Parse each body under the declared schema and classify it.

    Adds ``r`` (``city`` with its ``id``, ``name`` and ``json``, ``list`` and ``malformed``), ``parsed`` (the body is one
    JSON object and nothing else), ``reason`` (first failing check, or 'ok') and
    ``accepted``. NaN tokens are accepted as numbers; a mistyped field becomes
    NULL while its siblings survive, and so does a city id or name of another type.
    """
    parsed_struct = F.from_json(
        F.concat(F.lit('{"body":'), F.col("body"), F.lit("}")),
        schemas.BODY_SCHEMA,
        {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE", "allowSingleQuotes": "false"},
    )
    # Exploding a one-element array keeps the parsed struct as a column of its own,
    # so the optimizer cannot copy the parse into every field reference: each body
    # is parsed once, whatever number of fields the later steps read.
    df = landing.select("*", F.explode(F.array(parsed_struct)).alias("p"))
    city_text = F.col("p.body.city")
    city = F.from_json(city_text, schemas.CITY_SCHEMA)
    name = F.when(city_text.rlike(r'"name"\s*:\s*"'), city["name"])  # a number is no name

    def missing(key: str) -> Column:
        return F.get_json_object(city_text, f"$.{key}").isNull()

    r = F.struct(
        F.struct(city["id"].alias("id"), name.alias("name"), city_text.alias("json")).alias("city"),
        F.col("p.body.list").alias("list"),
        F.col("p._corrupt_record").isNotNull().alias("malformed"),
    )
    parsed = F.col("p.body").isNotNull()
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
        .when(~parsed, F.lit("invalid_json"))
        .when(city_text.isNull(), F.lit("no_city"))
        .when(F.col("p.body.list").isNull(), F.lit("no_list"))
        .when(city["id"].isNull() & missing("id"), F.lit("no_city_id"))
        .when(name.isNull() & missing("name"), F.lit("no_city_name"))
        .otherwise(F.lit("ok"))
    )
    return df.select(*landing.columns, r.alias("r"), parsed.alias("parsed"), reason.alias("reason")).withColumn(
        "accepted", F.col("reason") == F.lit("ok")
    )


def validation(landing: DataFrame) -> DataFrame:
    """One row per distinct landing row: accepted or rejected with one reason."""
    decoded = decode(with_row_key(landing))
    return decoded.select(
        *LANDING_KEY, "parsed", "reason", "accepted", F.col("r.city.id").alias("response_city_id")
    ).distinct()


def outcome_column(status: Column, accepted: Column) -> Column:
    """Outcome of a fetch: ok, rejected, client_error, server_error, no_reply or other."""
    return (
        F.when(accepted, F.lit("ok"))
        .when(status == 200, F.lit("rejected"))
        .when(status.between(400, 499), F.lit("client_error"))
        .when(status.between(500, 599), F.lit("server_error"))
        .when(status.isNull(), F.lit("no_reply"))
        .otherwise(F.lit("other"))
    )


def envelope(landing: DataFrame) -> DataFrame:
    """Envelope of each distinct landed 200 response: response city, item count, parsed flag."""
    decoded = decode(with_row_key(landing.filter(F.col("status") == 200)))
    return decoded.select(
        *LANDING_KEY,
        "parsed",
        F.col("r.city.id").alias("response_city_id"),
        F.col("r.city.name").alias("response_city_name"),
        F.size(F.col("r.list")).alias("item_count"),
    ).distinct().withColumn(
        "item_count", F.when(F.col("item_count") >= 0, F.col("item_count"))
    )


def _accepted_items(landing: DataFrame) -> DataFrame:
    decoded = decode(with_row_key(landing)).filter(F.col("accepted"))
    return decoded.select(
        *LANDING_KEY,
        F.col("r.city.id").alias("city_id"),
        F.col("r.city.name").alias("city_name"),
        F.posexplode(F.col("r.list")).alias("item_index", "item"),
    )


def _in_timestamp_range(seconds: Column) -> Column:
    return F.when(seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)


def exploded_items(landing: DataFrame) -> DataFrame:
    """One row per list element of each distinct accepted response, with its epoch ``dt``."""
    items = _accepted_items(landing).select(
        *LANDING_KEY, "item_index", "city_id", "city_name", F.col("item.dt").alias("dt")
    )
    # Identical landing rows yield identical items, so a distinct over all columns de-duplicates them.
    return items.distinct().select("batch_id", "requested_city_id", "item_index", "city_id", "city_name", "dt")


def flat_item_columns(items: DataFrame) -> DataFrame:
    """Project exploded items (``item`` struct plus response city) to typed, converted columns."""
    first_weather = F.get(F.col("item.weather"), 0)
    temp = finite(F.col("item.main.temp"))
    passthrough = [c for c in items.columns if c not in ("item", "city_id", "city_name", "item_index")]
    return items.select(
        *passthrough,
        "item_index",
        "city_id",
        "city_name",
        epoch_to_timestamp(_in_timestamp_range(F.col("item.dt"))).alias("forecast_timestamp"),
        kelvin_to_celsius(temp).alias("temperature_celsius"),
        kelvin_to_fahrenheit(temp).alias("temperature_fahrenheit"),
        kelvin_to_celsius(finite(F.col("item.main.feels_like"))).alias("feels_like_celsius"),
        finite(F.col("item.main.humidity")).alias("humidity"),
        finite(F.col("item.main.temp_min")).alias("temp_min_kelvin"),
        finite(F.col("item.main.temp_max")).alias("temp_max_kelvin"),
        finite(F.col("item.wind.speed")).alias("wind_speed"),
        finite(F.col("item.wind.deg")).alias("wind_deg"),
        finite(F.col("item.pop")).alias("probability_precipitation"),
        first_weather["main"].alias("weather_main"),
        first_weather["description"].alias("weather_description"),
        first_weather["icon"].alias("weather_icon"),
    )


def flatten_items(landing: DataFrame) -> DataFrame:
    """Typed, renamed and unit-converted columns for every item of accepted responses.

    Nothing is dropped here. A value that is absent, null, NaN, infinite or not a
    JSON number is NULL. The weather fields come from the first weather entry.
    """
    items = flat_item_columns(_accepted_items(landing))
    # Identical landing rows yield identical items, so a distinct over all columns de-duplicates them.
    return items.distinct().select(*FLAT_ITEM_COLUMNS)


def decoded_rows(landing: DataFrame) -> DataFrame:
    """Every distinct landing row decoded in one pass.

    One row per item of each accepted response (``item_index`` set) and one
    row per rejected or item-less response (``item_index`` NULL), with the
    landing key, ``reason``, ``accepted``, ``malformed`` (a 200 body with a
    syntax or type error) and, for rejected rows only, the raw ``body``.
    Items, quarantine and audit counts are all read from this one table.
    """
    d = decode(with_row_key(landing))
    exploded = d.select(
        *LANDING_KEY,
        "reason",
        "accepted",
        ((F.col("status") == 200) & F.col("r.malformed")).alias("malformed"),
        F.when(~F.col("accepted"), F.col("body")).alias("body"),
        F.col("r.city.id").alias("city_id"),
        F.col("r.city.name").alias("city_name"),
        F.posexplode_outer(F.when(F.col("accepted"), F.col("r.list"))).alias("item_index", "item"),
    )
    # Identical landing rows yield identical decoded rows, so a distinct over all columns de-duplicates them.
    return flat_item_columns(exploded).distinct()


def items_of(decoded: DataFrame) -> DataFrame:
    """The flattened items of accepted responses from ``decoded_rows``."""
    return decoded.filter(F.col("accepted") & F.col("item_index").isNotNull()).select(*FLAT_ITEM_COLUMNS)


def landing_rows_of(decoded: DataFrame) -> DataFrame:
    """One row per distinct landing row from ``decoded_rows``."""
    return decoded.filter(F.col("item_index").isNull() | (F.col("item_index") == 0))


def field_presence(landing: DataFrame) -> DataFrame:
    """Per batch, whether any item of an accepted response carries each optional field.

    A field that no item of a batch carries is absent from the batch, and the
    upsert then leaves stored values of that column alone. Key presence (not a
    non-NULL value) decides, so the items are read as maps of their keys.
    """
    decoded = decode(landing).filter(F.col("accepted"))
    keys = F.from_json(F.col("body"), schemas.ITEM_KEYS_SCHEMA)["list"]

    def nested_has(obj: str, key: str) -> Column:
        return F.exists(
            keys,
            lambda item: F.coalesce(
                F.map_contains_key(F.from_json(item[obj], "MAP<STRING,STRING>"), F.lit(key)), F.lit(False)
            ),
        )

    flags = {
        "temp_min_kelvin": nested_has("main", "temp_min"),
        "temp_max_kelvin": nested_has("main", "temp_max"),
        "wind_speed": nested_has("wind", "speed"),
        "wind_deg": nested_has("wind", "deg"),
        "probability_precipitation": F.exists(
            keys, lambda item: F.coalesce(F.map_contains_key(item, F.lit("pop")), F.lit(False))
        ),
    }
    per_body = decoded.select("batch_id", *[F.coalesce(v, F.lit(False)).alias(f"has_{k}") for k, v in flags.items()])
    return per_body.groupBy("batch_id").agg(*[F.max(f"has_{k}").alias(f"has_{k}") for k in flags])


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB dialect)
# Landing reports that need no JSON decoding.

REDACT_FETCH_ERRORS_SQL = """
SELECT batch_id, requested_city_id, status, regexp_replace(error, 'appid=[^& ]*', 'appid=***', 'g') AS error_redacted
FROM (SELECT DISTINCT * FROM fetch_landing) d WHERE error IS NOT NULL
"""

LATE_LANDING_ROWS_SQL = """
WITH m AS (SELECT batch_id, max(load_timestamp) AS load_timestamp FROM run_manifest GROUP BY batch_id)
SELECT d.batch_id, d.requested_city_id, d.status, d.fetched_at, m.load_timestamp,
       CAST(floor((epoch_us(d.fetched_at) - epoch_us(m.load_timestamp)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM (SELECT DISTINCT * FROM fetch_landing) d JOIN m ON d.batch_id = m.batch_id
WHERE d.fetched_at > m.load_timestamp
"""

FETCH_TARGETS_SQL = """
SELECT city_id, min(city_label) AS city_label, count(*) AS n_labels FROM city_registry GROUP BY city_id
"""
