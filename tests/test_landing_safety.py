"""Malformed replies, the service key, far-off times, late runs and repeated loads. All bodies are made up for the tests."""

import datetime as dt
import glob
import json

import pytest

from cirrus import schemas
from cirrus.plans import etl
from cirrus.plans.table import ForecastTable
from cirrus.session import checkpoint_root
from cirrus.sources import landing as L
from cirrus.sources.tables import read_table
from cirrus.streaming import jobs as streams

AT = dt.datetime(2026, 4, 13, 6)
KEY = "0123456789abcdef"  # made up


def _body(temp=300.0, dt_=1776060000, **city):
    item = {"dt": dt_, "main": {"temp": temp, "humidity": 50}}
    return json.dumps({"cod": "200", "list": [item], "city": {"id": 7, "name": "Testville"} | city})


def _landing(spark, bodies, batch="run-1", error=None):
    rows = [(batch, i, 200, 1, b, error, AT) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.LANDING_SCHEMA)


@pytest.mark.parametrize(
    "body, reason",
    [
        (_body(), "ok"),
        (" " + _body() + "\n", "ok"),
        (_body() + " trailing", "invalid_json"),
        (_body() + _body(), "invalid_json"),
        (_body().replace('"', "'"), "invalid_json"),
        ("[]", "invalid_json"),
        ("null", "invalid_json"),
        ('{"list": []}', "no_city"),
        ('{"city": 5, "list": []}', "no_city_id"),
        ('{"city": {"id": 7, "name": 123}, "list": []}', "ok"),
        ('{"city": {"id": 7, "name": "x"}}', "no_list"),
    ],
)
def test_reason_of_a_body(spark, body, reason):
    assert L.validation(_landing(spark, [body])).first()["reason"] == reason


def test_infinity_is_missing_and_spares_its_group(spark):
    manifest = spark.createDataFrame([("run-1", AT, "landing/run-1")], schemas.MANIFEST_SCHEMA)
    bodies = [_body(temp=t, dt_=1776060000 + 10800 * i) for i, t in enumerate([300.0, 301.0, "Infinity", 302.0])]
    assert etl.transform(_landing(spark, bodies), manifest).count() == 3


def test_a_time_in_milliseconds_keeps_its_instant(spark):
    items = L.flatten_items(_landing(spark, [_body(dt_=1776060000000), _body(dt_=2**62)]))
    seconds = items.selectExpr("unix_seconds(forecast_timestamp) s").collect()
    assert {r["s"] for r in seconds} == {1776060000000, None}


def test_no_written_file_holds_the_service_key(spark, tmp_path):
    rows = _landing(spark, [None, _body()], error=f"failed: https://example.org/forecast?id=1&appid={KEY}")
    decoded = etl.decode_once(rows, str(tmp_path / "decoded"))
    etl.quarantine(rows, decoded).write.parquet(str(tmp_path / "quarantine"))
    (tmp_path / "in").mkdir()
    rows.write.parquet(str(tmp_path / "in/fetch_landing.parquet"))
    streams.decode_landing_stream(spark, str(tmp_path / "in"), str(tmp_path / "sink"))
    streams.outcome_counts_stream(spark, str(tmp_path / "in"), str(tmp_path / "counts"))
    written = [p for p in glob.glob(f"{tmp_path}/**/*.parquet", recursive=True) if "/in/" not in p]
    assert len(written) > 3
    for path in written:
        assert KEY not in str(spark.read.parquet(path).collect())
    for store in glob.glob(f"{tmp_path}/*/checkpoint", recursive=True):
        for path in glob.glob(f"{store}/state/**/*.delta", recursive=True):
            data = spark.read.format("statestore").load(store).collect() if path else []
            assert KEY not in str(data)


def test_a_run_landed_after_the_start_of_the_stream_is_loaded(spark, tmp_path, sf001):
    data = tmp_path / "data"
    landing, manifest = read_table(spark, sf001, "fetch_landing"), read_table(spark, sf001, "run_manifest")
    first, second = "fc-20260413T0600Z-w00", "fc-20260413T0900Z-w00"

    def land(batch):
        landing.filter(landing.batch_id == batch).write.mode("append").parquet(f"{data}/fetch_landing.parquet")
        manifest.filter(manifest.batch_id == batch).write.mode("append").parquet(f"{data}/run_manifest.parquet")

    read_table(spark, sf001, "forecast_updates").limit(0).write.parquet(f"{data}/forecast_updates.parquet")
    land(first)
    table = ForecastTable(spark, str(tmp_path / "table"))
    upsert, loads = table.upsert, []

    def land_more(*args):  # the second run lands while the first is being loaded
        if not loads:
            land(second)
        loads.append(1)
        return upsert(*args)

    table.upsert = land_more
    streams.refresh_table(spark, str(data), table, str(tmp_path / "work"))
    streams.refresh_table(spark, str(data), table, str(tmp_path / "work"))
    assert {r[0] for r in table.read().select("load_timestamp").distinct().collect()} == {
        r["load_timestamp"] for r in manifest.collect() if r["batch_id"] in (first, second)
    }


def test_loading_runs_in_turn_and_again(spark, tmp_path):
    manifest = spark.createDataFrame(
        [(f"run-{i}", AT + dt.timedelta(hours=3 * i), "landing/") for i in (1, 2, 3)], schemas.MANIFEST_SCHEMA
    )
    day = 86400
    landing = _landing(spark, [_body(300.0), _body(301.0, 1776060000 + day)]).unionByName(
        _landing(spark, [_body(310.0, 1776060000 + day), _body(311.0, 1776070800 + day)], "run-2")
    )
    table = ForecastTable(spark, str(tmp_path / "table"))
    for n, run in enumerate(["run-1", "run-2", "run-3", "run-2"]):
        if run == "run-2":
            untouched = sorted(glob.glob(f"{tmp_path}/table/forecast_date=2026-04-13/*.parquet"))
        etl.load_run(spark, table, landing, manifest, run, str(tmp_path / f"work-{n}"), str(tmp_path / "audit"))
        assert run != "run-2" or untouched == sorted(glob.glob(f"{tmp_path}/table/forecast_date=2026-04-13/*.parquet"))
    audit = {r["batch_id"]: r for r in etl.read_audit(spark, str(tmp_path / "audit")).collect()}
    assert [(audit[f"run-{i}"]["outcome"], audit[f"run-{i}"]["table_rows"]) for i in (1, 2, 3)] == [("loaded", 2), ("loaded", 3), ("no_data", 3)]
    assert sorted(round(r[0], 2) for r in table.read().select("temperature_celsius").collect()) == [26.85, 36.85, 37.85]


def test_loading_runs_at_once_reads_and_rewrites_once(spark, tmp_path):
    manifest = spark.createDataFrame(
        [(f"run-{i}", AT + dt.timedelta(hours=3 * i), "landing/") for i in (1, 2, 3, 4)], schemas.MANIFEST_SCHEMA
    )
    day = 86400
    landing = _landing(spark, [_body(300.0), _body(301.0, 1776060000 + day)])
    for run, bodies in (("run-2", [_body(310.0, 1776060000 + day), _body(311.0, 1776070800 + day)]), ("run-4", [_body(305.0)])):
        landing = landing.unionByName(_landing(spark, bodies, run))
    found = []
    for name, loads in (("turns", [["run-1"], ["run-2"], ["run-3"], ["run-4"]]), ("once", [["run-4", "run-2", "run-1", "run-3"]])):
        table = ForecastTable(spark, str(tmp_path / name / "table"))
        etl.load_run(spark, table, landing, manifest, "run-1", str(tmp_path / name / "first"), str(tmp_path / name / "audit"))
        table.overwrite(spark.createDataFrame(table.read().collect() * 2, table.read().schema))  # every stored row twice
        upsert, rewrites = table.upsert, []
        table.upsert = lambda *args: rewrites.append(1) or upsert(*args)
        for n, runs in enumerate(loads):
            etl.load_runs(spark, table, landing, manifest, runs, str(tmp_path / name / f"work-{n}"), str(tmp_path / name / "audit"))
        assert len(rewrites) == len(loads)
        found.append([sorted(map(str, rows.collect())) for rows in (table.read(), etl.read_audit(spark, str(tmp_path / name / "audit")))])
    assert found[0] == found[1]
    assert ["table_rows=2" in row for row in found[0][1]] == [True, False, False, False]


def test_a_cluster_without_shared_folder_is_refused():
    class Session:
        class conf:  # the settings of a session on a cluster
            get = staticmethod(lambda key, default=None: {"spark.master": "local-cluster[2,1,1024]"}.get(key, default))

    with pytest.raises(ValueError):
        checkpoint_root(Session)
