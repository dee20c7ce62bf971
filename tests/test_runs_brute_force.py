"""Whole runs (etl_run, rebuild) against the plain-Python transform folded batch by batch."""

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cirrus.plans import jobs
from cirrus.schemas import OPTIONAL_COLUMNS
from tests.compare import assert_same_rows
from tests.test_landing_brute_force import _distinct_landing, classify
from tests.test_merge import brute_force
from tests.test_transform_brute_force import brute_force_transform

_PATHS = {
    "temp_min_kelvin": ("main", "temp_min"),
    "temp_max_kelvin": ("main", "temp_max"),
    "wind_speed": ("wind", "speed"),
    "wind_deg": ("wind", "deg"),
    "probability_precipitation": ("pop",),
}


def presence(data_dir):
    """Per batch, the optional columns some item of an accepted response carries as a key."""
    out = {}
    for r in _distinct_landing(data_dir):
        reason, doc = classify(r)
        if reason != "ok":
            continue
        have = out.setdefault(r["batch_id"], set())
        for it in doc["list"]:
            if not isinstance(it, dict):
                continue
            for col, path in _PATHS.items():
                node = it
                for p in path[:-1]:
                    node = node.get(p) if isinstance(node, dict) else None
                if isinstance(node, dict) and path[-1] in node:
                    have.add(col)
    return out


def _runs_in_load_order(data_dir):
    manifest = pq.read_table(os.path.join(data_dir, "run_manifest.parquet")).to_pylist()
    load = {}
    for m in manifest:
        load[m["batch_id"]] = max(load.get(m["batch_id"], m["load_timestamp"]), m["load_timestamp"])
    return sorted(load, key=lambda b: (load[b], b))


def _dir(data_root, name):
    d = os.path.join(data_root, name)
    return d if os.path.isdir(d) else os.path.join(os.path.dirname(data_root.rstrip("/")), name)


def _batches(data_dir, batch_ids):
    rows = brute_force_transform(data_dir)
    flags = presence(data_dir)
    return [([r[1:] for r in rows if r[0] == b], flags.get(b, set())) for b in batch_ids]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rebuild(spark, data_root, dataset):
    data_dir = _dir(data_root, dataset)
    landed = {r["batch_id"] for r in _distinct_landing(data_dir)}
    order = [b for b in _runs_in_load_order(data_dir) if b in landed]
    exp = brute_force([], _batches(data_dir, order))
    got = jobs.rebuild_forecasts_from_landing(spark, data_dir)
    assert_same_rows([tuple(r) for r in got.collect()], exp, got.columns)


def test_etl_run_for_each_landed_run(spark, data_root):
    data_dir = _dir(data_root, "sf0.01")
    stored = [
        tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r.values())
        for r in pq.read_table(os.path.join(data_dir, "forecasts.parquet")).to_pylist()
    ]
    flags = presence(data_dir)
    missing = [b for b, f in flags.items() if set(OPTIONAL_COLUMNS) - f]
    assert missing, "some run lacks an optional field entirely"
    for b in sorted(flags)[:1] + missing[:1]:
        exp = brute_force(stored, _batches(data_dir, [b]))
        got = jobs.etl_run(spark, data_dir, b)
        assert_same_rows([tuple(r) for r in got.collect()], exp, got.columns)


def _stored_rows(data_dir):
    return [
        tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r.values())
        for r in pq.read_table(os.path.join(data_dir, "forecasts.parquet")).to_pylist()
    ]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_incremental_refresh(spark, data_root, dataset):
    """Every manifest run once, in load order: landing runs transformed, staging runs as staged."""
    data_dir = _dir(data_root, dataset)
    manifest = pq.read_table(os.path.join(data_dir, "run_manifest.parquet")).to_pylist()
    paths = {m["batch_id"]: m["path"] for m in manifest}
    transformed = brute_force_transform(data_dir)
    flags = presence(data_dir)
    updates = [
        tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r.values())
        for r in pq.read_table(os.path.join(data_dir, "forecast_updates.parquet")).to_pylist()
    ]
    batches = []
    for b in _runs_in_load_order(data_dir):
        if paths[b].startswith("landing/"):
            batches.append(([r[1:] for r in transformed if r[0] == b], flags.get(b, set())))
        elif paths[b].startswith("staging/"):
            batches.append(([r[1:] for r in updates if r[0] == b], set(OPTIONAL_COLUMNS)))
    exp = brute_force(_stored_rows(data_dir), batches)
    got = jobs.incremental_refresh(spark, data_dir)
    assert_same_rows([tuple(r) for r in got.collect()], exp, got.columns)


def test_stage_batch_for_a_landed_run(spark, data_root):
    data_dir = _dir(data_root, "sf0.01")
    b = sorted(presence(data_dir))[0]
    rows = [r[1:] for r in brute_force_transform(data_dir) if r[0] == b]
    exp = brute_force([], [(rows, set(OPTIONAL_COLUMNS))])
    got = jobs.stage_batch(spark, data_dir, b)
    assert_same_rows([tuple(r) for r in got.collect()], exp, got.columns)


def test_default_run_is_the_last_one_with_responses(spark, data_root):
    data_dir = _dir(data_root, "sf0.01")
    landed = set(pq.read_table(os.path.join(data_dir, "fetch_landing.parquet"), columns=["batch_id"]).column(0).to_pylist())
    last = [b for b in _runs_in_load_order(data_dir) if b in landed][-1]
    rows = [r[1:] for r in brute_force_transform(data_dir) if r[0] == last]
    assert rows
    staged = jobs.stage_batch(spark, data_dir)
    assert_same_rows([tuple(r) for r in staged.collect()], brute_force([], [(rows, set(OPTIONAL_COLUMNS))]), staged.columns)
    table = jobs.etl_run(spark, data_dir)
    exp = brute_force(_stored_rows(data_dir), _batches(data_dir, [last]))
    assert_same_rows([tuple(r) for r in table.collect()], exp, table.columns)


def test_moving_average_imputation(spark, data_root):
    data_dir = _dir(data_root, "odd")
    flat = jobs.flatten_forecast_items(spark, data_dir).select(
        "batch_id", "requested_city_id", "item_index", "city_id", "city_name", "forecast_timestamp",
        "temperature_celsius", "temperature_fahrenheit").collect()
    groups = {}
    for r in flat:
        groups.setdefault((r.batch_id, r.city_name), []).append(r)
    exp = []
    for rows in groups.values():
        rows.sort(key=lambda r: (r.forecast_timestamp is not None, r.forecast_timestamp or dt.datetime.min,
                                 r.requested_city_id, r.item_index))
        for i, r in enumerate(rows):
            t, f, imputed = r.temperature_celsius, r.temperature_fahrenheit, False
            if t is None:
                prev = [p.temperature_celsius for p in rows[max(0, i - 3):i] if p.temperature_celsius is not None]
                if prev:
                    t, imputed = sum(prev) / len(prev), True
                    f = t * 9 / 5 + 32
            exp.append((r.batch_id, r.requested_city_id, r.item_index, r.city_id, r.city_name, r.forecast_timestamp, t, f, imputed))
    got = jobs.moving_avg_impute(spark, data_dir)
    assert any(e[-1] for e in exp)
    assert_same_rows([tuple(r) for r in got.collect()], exp, got.columns)


def test_approximate_reports_within_bounds(spark, data_root):
    data_dir = _dir(data_root, "sf0.01")
    stored = pq.read_table(os.path.join(data_dir, "forecasts.parquet")).to_pylist()
    by_city, by_day = {}, {}
    for r in stored:
        by_city.setdefault(r["city_id"], []).append(r["temperature_celsius"])
        if r["forecast_timestamp"] is not None:
            by_day.setdefault(r["forecast_timestamp"].astimezone(dt.timezone.utc).date(), set()).add(r["city_id"])
    for r in jobs.approx_temp_quantiles(spark, data_dir).collect():
        vals = sorted(by_city[r.city_id])
        n = len(vals)
        assert r.n_rows == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
    for r in jobs.approx_cities_per_day(spark, data_dir).collect():
        exact = len(by_day[r.forecast_date])
        assert abs(r.approx_cities - exact) <= 0.05 * exact


def _flat_items(data_dir):
    """Every item of accepted responses as (batch, requested id, index, temperature °C, humidity)."""
    from tests.test_transform_brute_force import _get, _num

    out = []
    for r in _distinct_landing(data_dir):
        reason, doc = classify(r)
        if reason != "ok":
            continue
        for i, it in enumerate(doc["list"]):
            it = it if isinstance(it, dict) else {}
            k = _num(_get(it, "main", "temp"))
            out.append((r["batch_id"], r["requested_city_id"], i, None if k is None else k - 273.15, _num(_get(it, "main", "humidity"))))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_flatten_and_run_counts(spark, data_root, dataset):
    data_dir = _dir(data_root, dataset)
    flat = _flat_items(data_dir)
    got = jobs.flatten_forecast_items(spark, data_dir).select(
        "batch_id", "requested_city_id", "item_index", "temperature_celsius", "humidity")
    assert_same_rows([tuple(r) for r in got.collect()], flat, got.columns)

    rows = brute_force_transform(data_dir)
    stored_keys = {(r[0], r[2]) for r in _stored_rows(data_dir) if r[0] is not None and r[2] is not None}
    exp = {}
    for r in _distinct_landing(data_dir):
        e = exp.setdefault(r["batch_id"], Counter())
        e["landing_rows"] += 1
        e["accepted"] += classify(r)[0] == "ok"
    for b, _, _, t, _ in flat:
        exp[b]["items"] += 1
        exp[b]["with_temperature"] += t is not None
    staged = {}
    for r in rows:
        exp[r[0]]["after_outliers"] += 1
        if r[1] is not None and r[3] is not None:
            staged.setdefault(r[0], set()).add((r[1], r[3]))
    for b, keys in staged.items():
        exp[b]["staged"] = len(keys)
        exp[b]["updated"] = len(keys & stored_keys)
        exp[b]["inserted"] = len(keys - stored_keys)
    cols = ["landing_rows", "accepted", "items", "with_temperature", "after_outliers", "staged", "inserted", "updated"]
    want = [(b, *[c[k] for k in cols]) for b, c in exp.items()]
    got = jobs.run_row_counts(spark, data_dir)
    assert_same_rows([tuple(r) for r in got.collect()], want, got.columns)
