"""Decoding and validation of landed responses, on small rows built here (bodies are made up for the test)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from cirrus.schemas import LANDING_SCHEMA
from cirrus.sources import landing as L

T0 = dt.datetime(2026, 4, 13, 6, 0, 5)


def item(dt_s, temp=293.15, humidity=80, **extra):
    d = {"dt": dt_s, "main": {"temp": temp, "feels_like": temp + 1, "humidity": humidity,
                              "temp_min": temp - 1, "temp_max": temp + 1},
         "weather": [{"main": "Rain", "description": "chuva leve", "icon": "10n"}],
         "wind": {"speed": 2.5, "deg": 120}, "pop": 0.8}
    d.update(extra)
    return d


def body(city_id=1, name="Vila A", items=()):
    return json.dumps({"cod": "200", "city": {"id": city_id, "name": name}, "list": list(items)})


def landing_df(spark, rows):
    full = [(r[0], r[1], r[2], 1, r[3], r[4] if len(r) > 4 else None, T0) for r in rows]
    return spark.createDataFrame(full, LANDING_SCHEMA)


def reasons(spark, rows):
    v = L.validation(landing_df(spark, rows)).select("requested_city_id", "reason", "accepted").collect()
    return {r.requested_city_id: (r.reason, r.accepted) for r in v}


def test_each_rejection_reason(spark):
    # Replies, truncated bodies and the key in the error text are made up for the test.
    rows = [
        ("b", 1, 404, '{"cod":"404","message":"city not found"}', "404 for url ?appid=SECRET"),
        ("b", 2, None, None, "timeout"),
        ("b", 3, 200, None),
        ("b", 4, 200, '{"city":{"id":4,"name":"X"},"list":[{"dt":1'),
        ("b", 5, 200, "[1, 2]"),
        ("b", 6, 200, '{"list":[]}'),
        ("b", 7, 200, '{"city":{"id":7,"name":"X"},"list":null}'),
        ("b", 8, 200, '{"city":{"name":"X"},"list":[]}'),
        ("b", 9, 200, '{"city":{"id":9},"list":[]}'),
        ("b", 10, 200, '{"city":{"id":10,"name":"X"},"list":[]}'),
        ("b", 11, 200, '{"city":{"id":11,"name":"X"},"list":[{"dt":1,"main":{"temp":NaN,"humidity":"55"}}]}'),
        ("b", 12, 503, None),
    ]
    got = reasons(spark, rows)
    assert got == {
        1: ("status", False), 2: ("status", False), 3: ("invalid_json", False), 4: ("invalid_json", False),
        5: ("invalid_json", False), 6: ("no_city", False), 7: ("no_list", False), 8: ("no_city_id", False),
        9: ("no_city_name", False), 10: ("ok", True), 11: ("ok", True), 12: ("status", False),
    }


def test_identical_rows_count_once(spark):
    b = body(items=[item(1776070800)])
    df = landing_df(spark, [("b", 1, 200, b), ("b", 1, 200, b), ("b", 2, 200, b)])
    assert L.validation(df).count() == 2
    assert L.flatten_items(df).count() == 2
    assert L.exploded_items(df).count() == 2


def test_flatten_converts_and_nulls_bad_values(spark):
    items = [
        item(1706140800, temp=293.15, humidity=91),
        {"dt": 1706151600, "main": {"temp": 295.15, "feels_like": 296.15, "humidity": "90"}, "weather": []},
        {"dt": "x", "main": {"temp": None, "feels_like": 350.0, "humidity": 99}, "weather": [{"main": "Clear"}]},
    ]
    raw = body(3448439, "São Paulo ", items).replace('"humidity": 99', '"humidity": NaN')
    rows = {r.item_index: r for r in L.flatten_items(landing_df(spark, [("b", 9, 200, raw)])).collect()}
    a, b, c = rows[0], rows[1], rows[2]
    assert a.city_id == 3448439 and a.city_name == "São Paulo "
    assert a.forecast_timestamp == dt.datetime(2024, 1, 25, 0, 0)
    assert abs(a.temperature_celsius - 20.0) < 1e-9 and abs(a.temperature_fahrenheit - 68.0) < 1e-9
    assert abs(a.feels_like_celsius - 21.0) < 1e-9 and a.humidity == 91.0
    assert (a.weather_main, a.weather_description, a.weather_icon) == ("Rain", "chuva leve", "10n")
    assert (a.wind_speed, a.wind_deg, a.probability_precipitation) == (2.5, 120.0, 0.8)
    assert b.humidity is None and b.weather_main is None and b.wind_speed is None
    assert abs(b.temperature_fahrenheit - 71.6) < 1e-9
    assert c.forecast_timestamp is None and c.temperature_celsius is None and c.humidity is None
    assert c.weather_main == "Clear" and c.weather_icon is None


def test_empty_list_yields_no_items(spark):
    df = landing_df(spark, [("b", 1, 200, body(items=[]))])
    assert L.flatten_items(df).count() == 0
    assert L.validation(df).first().accepted


def test_field_presence_tells_absent_from_null(spark):
    no_wind = {"dt": 1, "main": {"temp": 290.0, "humidity": 50, "temp_min": 289.0, "temp_max": 291.0}, "weather": []}
    null_wind = dict(no_wind, wind={"speed": None, "deg": None}, pop=None)
    df = landing_df(spark, [("a", 1, 200, body(items=[no_wind])), ("n", 1, 200, body(items=[null_wind]))])
    flags = {r.batch_id: r for r in L.field_presence(df).collect()}
    assert not flags["a"].has_wind_speed and not flags["a"].has_probability_precipitation
    assert flags["a"].has_temp_min_kelvin
    assert flags["n"].has_wind_speed and flags["n"].has_wind_deg and flags["n"].has_probability_precipitation


def test_outcomes(spark):
    rows = [("b", 1, 200, body(items=[])), ("b", 2, 200, "{"), ("b", 3, 429, None), ("b", 4, 503, None),
            ("b", 5, None, None), ("b", 6, 302, None)]
    d = L.decode(landing_df(spark, rows))
    got = {r.requested_city_id: r.o for r in d.select("requested_city_id", L.outcome_column(F.col("status"), F.col("accepted")).alias("o")).collect()}
    assert got == {1: "ok", 2: "rejected", 3: "client_error", 4: "server_error", 5: "no_reply", 6: "other"}


def test_run_presence_checks_keys_only_where_values_are_missing(spark):
    from cirrus.plans import etl

    no_wind = {"dt": 1, "main": {"temp": 290.0, "humidity": 50, "temp_min": 289.0, "temp_max": 291.0}, "weather": []}
    null_wind = dict(no_wind, wind={"speed": None, "deg": None}, pop=None)
    full = dict(no_wind, wind={"speed": 1.0, "deg": 2.0}, pop=0.1)
    df = landing_df(spark, [("a", 1, 200, body(items=[no_wind])), ("n", 1, 200, body(items=[null_wind])),
                            ("f", 1, 200, body(items=[full]))])
    flags = {r.batch_id: r for r in etl.run_field_presence(df, L.flatten_items(df)).collect()}
    assert not flags["a"].has_wind_speed and not flags["a"].has_probability_precipitation
    assert flags["n"].has_wind_speed and flags["n"].has_probability_precipitation
    assert flags["f"].has_wind_deg and flags["f"].has_temp_max_kelvin
