"""The landing transform and its cleaning rules, on rows built here (values are made up for the test)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from cirrus.operators.cleaning import moving_avg_impute, sigma_filter, sigma_outliers
from cirrus.plans import etl
from cirrus.schemas import LANDING_SCHEMA, MANIFEST_SCHEMA

LOAD = dt.datetime(2024, 1, 25, 0, 0)


def _landing(spark, bodies, batch="b1"):
    rows = [(batch, i, 200, 1, b, None, LOAD) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def _manifest(spark, batch="b1"):
    return spark.createDataFrame([(batch, LOAD, f"landing/batch_id={batch}/")], MANIFEST_SCHEMA)


def test_sample_response(spark):
    doc = {"city": {"id": 3448439, "name": "São Paulo"}, "list": [
        {"dt": 1706140800, "main": {"temp": 293.15, "feels_like": 294.15, "humidity": 91, "temp_min": 292.0, "temp_max": 294.0},
         "weather": [{"main": "Rain", "description": "chuva leve", "icon": "10n"}, {"main": "Mist", "description": "névoa", "icon": "50n"}],
         "wind": {"speed": 2.5, "deg": 120}, "pop": 0.8},
        {"dt": 1706151600, "main": {"temp": 295.15, "feels_like": 296.15, "humidity": 90}, "weather": []},
        {"dt": 1706162400, "main": {"temp": None, "feels_like": 350.0, "humidity": 99}, "weather": []},
        {"dt": 1706184000, "main": {"temp": 300.15, "feels_like": 301.15, "humidity": 70}, "weather": [{"main": "Clear"}]},
    ]}
    out = etl.transform(_landing(spark, [json.dumps(doc)]), _manifest(spark)).orderBy("forecast_timestamp").collect()
    assert [r.forecast_timestamp.hour for r in out] == [0, 3, 12]
    assert [round(r.temperature_celsius, 9) for r in out] == [20, 22, 27]
    assert [round(r.temperature_fahrenheit, 9) for r in out] == [68, 71.6, 80.6]
    assert [r.weather_main for r in out] == ["Rain", None, "Clear"]
    assert [r.weather_icon for r in out] == ["10n", None, None]
    for r in out:
        assert abs(r.daily_avg_temp_celsius - 23) < 1e-9
        assert abs(r.daily_avg_feels_like_celsius - 24) < 1e-9
        assert abs(r.humidity_trend + 21) < 1e-9
        assert r.load_timestamp == LOAD and r.batch_id == "b1"


def _temps(spark, groups):
    rows = [("b", name, i, t) for name, temps in groups.items() for i, t in enumerate(temps)]
    return spark.createDataFrame(rows, "batch_id string, city_name string, i int, temperature_celsius double")


def test_three_sigma_rule(spark):
    df = _temps(spark, {"ten": [20.0] * 10 + [100.0], "nine": [20.0] * 9 + [100.0], "one": [5.0], "flat": [0.1] * 3})
    kept = sigma_filter(df, ["batch_id", "city_name"])
    counts = {r.city_name: r["count"] for r in kept.groupBy("city_name").count().collect()}
    assert counts == {"ten": 10, "nine": 10, "flat": 3}
    out = {r.city_name: r for r in sigma_outliers(df, ["batch_id", "city_name"]).collect()}
    assert set(out) == {"ten", "one"}
    assert abs(out["ten"].z - 3.0151134457776365) < 1e-9
    assert out["one"].stddev_temp_celsius is None and out["one"].z is None


def test_null_names_have_no_group(spark):
    df = spark.createDataFrame([("b", None, 1, 1.0), ("b", None, 2, 2.0)], "batch_id string, city_name string, i int, temperature_celsius double")
    assert sigma_filter(df, ["batch_id", "city_name"]).count() == 0


def test_trend_uses_hours_without_minutes_and_missing_hour_gives_null(spark):
    base = 1706140800
    doc = {"city": {"id": 1, "name": "A"}, "list": [
        {"dt": base, "main": {"temp": 290.0, "feels_like": 290.0, "humidity": 80}},
        {"dt": base + 12 * 3600, "main": {"temp": 290.0, "feels_like": 290.0, "humidity": 50}},
        {"dt": base + 12 * 3600 + 1800, "main": {"temp": 290.0, "feels_like": 290.0, "humidity": 70}},
        {"dt": base + 86400 + 3 * 3600, "main": {"temp": 290.0, "feels_like": 290.0, "humidity": 70}},
        {"main": {"temp": 290.0, "feels_like": 290.0, "humidity": 70}},
    ]}
    out = etl.transform(_landing(spark, [json.dumps(doc)]), _manifest(spark)).collect()
    by_day = {(r.forecast_timestamp.date() if r.forecast_timestamp else None): r.humidity_trend for r in out}
    assert by_day[dt.date(2024, 1, 25)] == -20.0
    assert by_day[dt.date(2024, 1, 26)] is None
    no_time = [r for r in out if r.forecast_timestamp is None]
    assert len(no_time) == 1 and no_time[0].daily_avg_temp_celsius is None


def test_moving_average_imputation(spark):
    rows = [("b", "A", 1, i, dt.datetime(2024, 1, 1, 3 * i), t) for i, t in enumerate([10.0, 20.0, 30.0, None])]
    df = spark.createDataFrame(
        rows,
        "batch_id string, city_name string, requested_city_id long, item_index int, forecast_timestamp timestamp, temperature_celsius double",
    )
    df = df.withColumn("temperature_fahrenheit", F.col("temperature_celsius") * 9 / 5 + 32)
    out = moving_avg_impute(df, ["batch_id", "city_name"]).orderBy("item_index").collect()
    assert [r.temperature_celsius for r in out] == [10.0, 20.0, 30.0, 20.0]
    assert [r.imputed for r in out] == [False, False, False, True]
    assert abs(out[3].temperature_fahrenheit - 68.0) < 1e-9


def test_imputation_across_crowded_and_sparse_slots(spark):
    # Two cities share a name; slots hold one or two rows; NULL instants sort first.
    t = [dt.datetime(2024, 1, 1, h) for h in (0, 3, 6)]
    rows = [
        ("b", "A", 2, 0, None, 5.0), ("b", "A", 1, 0, t[0], 10.0), ("b", "A", 2, 1, t[0], None),
        ("b", "A", 1, 1, t[1], None), ("b", "A", 1, 2, t[2], 40.0), ("b", "A", 2, 2, t[2], None), ("b", "A", 3, 0, t[2], None),
    ]
    df = spark.createDataFrame(
        rows,
        "batch_id string, city_name string, requested_city_id long, item_index int, forecast_timestamp timestamp, temperature_celsius double",
    )
    got = {(r.requested_city_id, r.item_index): (r.temperature_celsius, r.imputed) for r in moving_avg_impute(df, ["batch_id", "city_name"]).collect()}
    assert got[(2, 1)] == (7.5, True)  # mean of 5 and 10
    assert got[(1, 1)] == (7.5, True)  # preceding rows 5, 10, NULL
    assert got[(2, 2)] == (40.0, True)  # preceding rows NULL, NULL, 40
    assert got[(3, 0)] == (40.0, True)  # preceding NULL, 40, NULL


def test_results_do_not_depend_on_input_partitioning(spark, sf001):
    from cirrus.sources.tables import read_table
    from tests.compare import assert_same_rows

    landing = read_table(spark, sf001, "fetch_landing")
    manifest = read_table(spark, sf001, "run_manifest")
    one = etl.transform(landing.coalesce(1), manifest)
    many = etl.transform(landing.repartition(7), manifest)
    assert_same_rows([tuple(r) for r in one.collect()], [tuple(r) for r in many.collect()], one.columns)


def test_trend_is_over_rows_not_calendar_days(spark):
    from cirrus.operators.views import moving_trend

    days = [dt.date(2024, 1, d) for d in range(1, 9)]
    rows = [(1, "A", d, float(10 * (i + 1))) for i, d in enumerate(days)]
    rows += [(2, "B", dt.date(2024, 1, 1), 10.0), (2, "B", dt.date(2024, 1, 2), 20.0), (2, "B", dt.date(2024, 1, 20), 60.0)]
    # Two ids share the name C: one sequence ordered by day, then id.
    rows += [(4, "C", dt.date(2024, 1, 1), 30.0), (3, "C", dt.date(2024, 1, 1), 10.0), (3, "C", dt.date(2024, 1, 2), 20.0)]
    df = spark.createDataFrame(rows, "city_id long, city_name string, forecast_date date, avg_temp_celsius double")
    for long_history in (False, True):
        out = moving_trend(df, "city_name", ["forecast_date", "city_id"], 7, "trend", long_history)
        got = {(r.city_name, r.forecast_date, r.city_id): r.trend for r in out.collect()}
        _check_trends(got, days)


def _check_trends(got, days):
    assert [got[("A", d, 1)] for d in days] == [10, 15, 20, 25, 30, 35, 40, 50]
    assert [got[("B", d, 2)] for d in (dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 20))] == [10, 15, 30]
    assert got[("C", dt.date(2024, 1, 1), 3)] == 10 and got[("C", dt.date(2024, 1, 1), 4)] == 20
    assert got[("C", dt.date(2024, 1, 2), 3)] == 20
