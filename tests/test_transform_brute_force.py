"""The landing transform against a plain-Python version of its rules, on the sf0.01 and odd datasets."""

import datetime as dt
import json
import math
import os
import statistics
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cirrus.plans import jobs
from cirrus.schemas import TABLE_COLUMNS
from tests.compare import assert_same_rows


def _num(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    v = float(v)
    return None if math.isnan(v) else v


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def _str(v):
    return v if isinstance(v, str) else None


def brute_force_transform(data_dir, group="city_name"):
    landing = pq.read_table(os.path.join(data_dir, "fetch_landing.parquet")).to_pylist()
    manifest = pq.read_table(os.path.join(data_dir, "run_manifest.parquet")).to_pylist()
    load = {}
    for m in manifest:
        load[m["batch_id"]] = max(load.get(m["batch_id"], m["load_timestamp"]), m["load_timestamp"])
    seen, rows = set(), []
    for r in landing:
        key = tuple((k, r[k]) for k in sorted(r))
        if key in seen:
            continue
        seen.add(key)
        if r["status"] != 200 or r["body"] is None:
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("city"), dict) or not isinstance(doc.get("list"), list):
            continue
        cid, name = doc["city"].get("id"), doc["city"].get("name")
        if isinstance(cid, bool) or not isinstance(cid, int) or not isinstance(name, str):
            continue
        for it in doc["list"]:
            it = it if isinstance(it, dict) else {}
            ts = it.get("dt")
            ts = dt.datetime.fromtimestamp(ts, dt.timezone.utc).replace(tzinfo=None) if isinstance(ts, int) and not isinstance(ts, bool) else None
            k = _num(_get(it, "main", "temp"))
            w = it.get("weather")
            w0 = w[0] if isinstance(w, list) and w and isinstance(w[0], dict) else {}
            fl = _num(_get(it, "main", "feels_like"))
            rows.append({
                "batch_id": r["batch_id"], "city_id": cid, "city_name": name, "forecast_timestamp": ts,
                "temperature_celsius": None if k is None else k - 273.15,
                "temperature_fahrenheit": None if k is None else (k - 273.15) * 9 / 5 + 32,
                "feels_like_celsius": None if fl is None else fl - 273.15,
                "humidity": _num(_get(it, "main", "humidity")),
                "temp_min_kelvin": _num(_get(it, "main", "temp_min")), "temp_max_kelvin": _num(_get(it, "main", "temp_max")),
                "wind_speed": _num(_get(it, "wind", "speed")), "wind_deg": _num(_get(it, "wind", "deg")),
                "probability_precipitation": _num(it.get("pop")),
                "weather_main": _str(w0.get("main")), "weather_description": _str(w0.get("description")),
                "weather_icon": _str(w0.get("icon")), "load_timestamp": load.get(r["batch_id"]),
            })
    rows = [r for r in rows if r["temperature_celsius"] is not None]
    groups = defaultdict(list)
    for r in rows:
        groups[(r["batch_id"], r[group])].append(r["temperature_celsius"])
    kept = []
    for r in rows:
        vals = groups[(r["batch_id"], r[group])]
        if len(vals) < 2:
            continue
        m, s = statistics.fmean(vals), statistics.stdev(vals)
        if s == 0 or (m - 3 * s <= r["temperature_celsius"] <= m + 3 * s):
            kept.append(r)
    day = defaultdict(list)
    for r in kept:
        if r["forecast_timestamp"] is not None:
            day[(r["batch_id"], r[group], r["forecast_timestamp"].date())].append(r)
    out = []
    for r in kept:
        r = dict(r)
        g = day.get((r["batch_id"], r[group], r["forecast_timestamp"].date())) if r["forecast_timestamp"] else None
        if g:
            r["daily_avg_temp_celsius"] = statistics.fmean(x["temperature_celsius"] for x in g)
            fls = [x["feels_like_celsius"] for x in g if x["feels_like_celsius"] is not None]
            r["daily_avg_feels_like_celsius"] = statistics.fmean(fls) if fls else None
            h0 = [x["humidity"] for x in g if x["forecast_timestamp"].hour == 0 and x["humidity"] is not None]
            h12 = [x["humidity"] for x in g if x["forecast_timestamp"].hour == 12 and x["humidity"] is not None]
            r["humidity_trend"] = statistics.fmean(h12) - statistics.fmean(h0) if h0 and h12 else None
        else:
            r["daily_avg_temp_celsius"] = r["daily_avg_feels_like_celsius"] = r["humidity_trend"] = None
        out.append(tuple(r[c] for c in ["batch_id", *TABLE_COLUMNS]))
    return out


def _dir(data_root, name):
    d = os.path.join(data_root, name)
    return d if os.path.isdir(d) else os.path.join(os.path.dirname(data_root.rstrip("/")), name)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_transform_matches_brute_force(spark, data_root, dataset):
    data_dir = _dir(data_root, dataset)
    got = jobs.transform_forecasts(spark, data_dir)
    assert_same_rows([tuple(r) for r in got.collect()], brute_force_transform(data_dir), got.columns)


def test_transform_by_id_matches_brute_force(spark, data_root):
    data_dir = _dir(data_root, "sf0.01")
    got = jobs.transform_forecasts_by_id(spark, data_dir)
    assert_same_rows([tuple(r) for r in got.collect()], brute_force_transform(data_dir, "city_id"), got.columns)
