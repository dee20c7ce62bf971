"""Cities as the service answers for them, and the requested ids and registry labels that lead to each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.sources import landing as L

PLACE_SCHEMA = "name string, country string, population long, timezone long, coord string"
COORD_SCHEMA = "lat double, lon double"


def _text(json: Column, key: str, value: Column) -> Column:
    """``value`` if the JSON object holds a string under ``key``."""
    return F.when(json.rlike(rf'"{key}"\s*:\s*"'), value)


def city_dimension(landing: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per city id of accepted responses whose id is a JSON integer.

    The place data come from the newest response (equal times: the body that sorts
    last); what it lacks or holds in another type is NULL. ``requested_ids`` were
    answered with this city, ``labels`` are the registry's for these ids.
    """
    accepted = L.decode(landing).filter("accepted AND r.city.id IS NOT NULL")
    answered = accepted.select(F.col("r.city.id").alias("city_id"), "requested_city_id", "fetched_at", "body", F.col("r.city.json").alias("json"))
    # Bodies are compared as bytes, which is the order of their code points.
    newest = answered.groupBy("city_id").agg(F.max(F.struct("fetched_at", "body", "json")).alias("newest"))
    place = newest.select("city_id", F.col("newest.json").alias("json"), F.from_json("newest.json", PLACE_SCHEMA).alias("p"))
    coord = F.from_json("p.coord", COORD_SCHEMA)

    pairs = answered.select("city_id", "requested_city_id").distinct()
    requested = pairs.groupBy("city_id").agg(F.array_sort(F.collect_set("requested_city_id")).alias("requested_ids"))
    labels = pairs.join(registry.select(F.col("city_id").alias("requested_city_id"), "city_label"), "requested_city_id")
    labels = labels.groupBy("city_id").agg(F.array_sort(F.collect_set("city_label")).alias("labels"))
    known = registry.select("city_id").distinct().withColumn("known", F.lit(True))
    return place.join(requested, "city_id").join(labels, "city_id", "left").join(known, "city_id", "left").select(
        "city_id",
        _text(F.col("json"), "name", F.col("p.name")).alias("city_name"),
        _text(F.col("json"), "country", F.col("p.country")).alias("country"),
        coord["lat"].alias("latitude"),
        coord["lon"].alias("longitude"),
        F.col("p.population").alias("population"),
        F.col("p.timezone").alias("utc_offset_seconds"),
        "requested_ids",
        F.coalesce("labels", F.array().cast("array<string>")).alias("labels"),
        F.coalesce("known", F.lit(False)).alias("registered"),
    )
