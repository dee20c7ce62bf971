"""Hand-computed edge cases of the views, staging and the name-keyed statistics (values made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from cirrus.operators import views
from cirrus.operators.daily import enrich_daily_metrics
from cirrus.plans import etl
from cirrus.schemas import TABLE_COLUMNS, TABLE_SCHEMA, UPDATES_SCHEMA

AS_OF = dt.datetime(2024, 1, 25, 0, 0)


def _rows(spark, specs):
    """specs: (city_id, name, timestamp, temperature, humidity)."""
    out = []
    for cid, name, ts, t, h in specs:
        v = dict.fromkeys(TABLE_COLUMNS)
        v.update(city_id=cid, city_name=name, forecast_timestamp=ts, temperature_celsius=t,
                 temperature_fahrenheit=t * 9 / 5 + 32, humidity=h, load_timestamp=AS_OF)
        out.append(tuple(v[c] for c in TABLE_COLUMNS))
    return spark.createDataFrame(out, TABLE_SCHEMA)


def test_two_ids_one_name_share_run_metrics_but_not_view_rows(spark):
    t = dt.datetime(2024, 1, 25, 3)
    df = _rows(spark, [(1, "X", t, 10.0, 50.0), (1, "X", t, 10.0, 50.0), (2, "X", t, 30.0, 50.0), (2, "X", t, 30.0, 50.0)])
    enriched = enrich_daily_metrics(df.withColumn("batch_id", F.lit("b")), ["batch_id", "city_name"]).collect()
    assert {r.daily_avg_temp_celsius for r in enriched} == {20.0}
    view = views.daily_avg_temperature(df, AS_OF).collect()
    assert sorted(r.avg_temp_celsius for r in view) == [10.0, 30.0]


def test_lookback_has_a_lower_bound_only(spark):
    cutoff = AS_OF - dt.timedelta(days=7)
    df = _rows(spark, [
        (1, "A", cutoff, 10.0, 50.0),
        (1, "A", cutoff - dt.timedelta(seconds=1), 99.0, 50.0),
        (1, "A", AS_OF + dt.timedelta(days=4), 20.0, 50.0),
    ])
    got = {r.forecast_date: r.avg_temp_celsius for r in views.daily_avg_temperature(df, AS_OF).collect()}
    assert got == {cutoff.date(): 10.0, (AS_OF + dt.timedelta(days=4)).date(): 20.0}
    got = views.temp_variation(_rows(spark, [(1, "A", AS_OF - dt.timedelta(hours=24), 1.0, 1.0),
                                             (1, "A", AS_OF + dt.timedelta(days=4), 5.0, 1.0)]), AS_OF).collect()
    assert [r.temp_variation_24h for r in got] == [4.0]


def test_top_three_ties_go_to_lower_ids(spark):
    t = AS_OF + dt.timedelta(hours=3)
    specs = []
    for cid in (7, 3, 9, 5):
        specs += [(cid, f"C{cid}", t, 10.0, 1.0), (cid, f"C{cid}", t + dt.timedelta(hours=3), 15.0, 1.0)]
    got = views.temp_variation(_rows(spark, specs), AS_OF).collect()
    assert [r.city_name for r in got] == ["C3", "C5", "C7"]
    ranked = views.temp_variation_window(_rows(spark, specs), AS_OF, AS_OF + dt.timedelta(days=1), 2).collect()
    assert [(r.rank, r.city_id) for r in ranked] == [(1, 3), (2, 5)]


def test_humidity_boundary_values(spark):
    t = AS_OF
    df = _rows(spark, [(1, "A", t, 1.0, 90.0), (2, "B", t, 1.0, 90.1), (3, "C", t, 1.0, None), (4, "D", t, 1.0, float("nan"))])
    assert [r.humidity for r in views.high_humidity(df).collect()] == [90.1]


def test_two_runs_staged_before_either_merges_keep_their_own_rows(spark, tmp_path):
    staging = str(tmp_path / "staging")
    a = _rows(spark, [(1, "A", AS_OF, 1.0, 1.0)]).withColumn("batch_id", F.lit("run-a"))
    b = _rows(spark, [(2, "B", AS_OF, 2.0, 1.0)]).withColumn("batch_id", F.lit("run-b"))
    etl.write_staging(a.select(*[f.name for f in UPDATES_SCHEMA.fields]), staging)
    back = etl.write_staging(b.select(*[f.name for f in UPDATES_SCHEMA.fields]), staging)
    got = {r.batch_id: r.city_id for r in back.collect()}
    assert got == {"run-a": 1, "run-b": 2}
