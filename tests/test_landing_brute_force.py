"""Landing reports against plain-Python versions of their rules, on the sf0.01 and odd datasets."""

import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from cirrus.plans import jobs
from tests.compare import assert_same_rows


def _dir(data_root, name):
    d = os.path.join(data_root, name)
    return d if os.path.isdir(d) else os.path.join(os.path.dirname(data_root.rstrip("/")), name)


def _distinct_landing(data_dir):
    seen, out = set(), []
    for r in pq.read_table(os.path.join(data_dir, "fetch_landing.parquet")).to_pylist():
        key = tuple(r[k] for k in sorted(r))
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def _decode(body):
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def classify(r):
    doc = _decode(r["body"])
    if r["status"] != 200:
        return "status", doc
    if doc is None:
        return "invalid_json", doc
    city = doc.get("city") if isinstance(doc.get("city"), dict) else None
    if city is None:
        return "no_city", doc
    if not isinstance(doc.get("list"), list):
        return "no_list", doc
    if city.get("id") is None:
        return "no_city_id", doc
    if city.get("name") is None:
        return "no_city_name", doc
    return "ok", doc


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return _dir(data_root, request.param)


def test_response_validation(spark, data_dir):
    exp = []
    for r in _distinct_landing(data_dir):
        reason, _ = classify(r)
        exp.append((r["batch_id"], r["requested_city_id"], r["status"], r["fetched_at"], reason == "ok", reason))
    got = jobs.response_validation(spark, data_dir)
    assert_same_rows([tuple(x) for x in got.collect()], exp, got.columns)


def test_fetch_outcomes_and_decode(spark, data_dir):
    outcomes, decoded = [], []
    for r in _distinct_landing(data_dir):
        reason, doc = classify(r)
        s = r["status"]
        o = ("ok" if reason == "ok" else "rejected" if s == 200 else "client_error" if s is not None and 400 <= s <= 499
             else "server_error" if s is not None and 500 <= s <= 599 else "no_reply" if s is None else "other")
        outcomes.append((r["batch_id"], r["requested_city_id"], s, r["attempts"], o))
        if s == 200:
            city = doc.get("city") if doc and isinstance(doc.get("city"), dict) else {}
            lst = doc.get("list") if doc else None
            name = city.get("name")
            decoded.append((r["batch_id"], r["requested_city_id"], doc is not None, _int(city.get("id")),
                            name if isinstance(name, str) else None, len(lst) if isinstance(lst, list) else None))
    got = jobs.fetch_outcomes(spark, data_dir)
    assert_same_rows([tuple(x) for x in got.collect()], outcomes, got.columns)
    got = jobs.forecast_json_decode(spark, data_dir)
    assert_same_rows([tuple(x) for x in got.collect()], decoded, got.columns)


def test_items_redirects_and_coverage(spark, data_dir):
    items, pairs = [], Counter()
    attempted, accepted, runs = defaultdict(set), defaultdict(set), set()
    for r in _distinct_landing(data_dir):
        runs.add(r["batch_id"])
        attempted[r["requested_city_id"]].add(r["batch_id"])
        reason, doc = classify(r)
        if reason != "ok":
            continue
        accepted[r["requested_city_id"]].add(r["batch_id"])
        cid = doc["city"]["id"]
        if cid != r["requested_city_id"]:
            pairs[(r["requested_city_id"], cid)] += 1
        for i, it in enumerate(doc["list"]):
            dt_s = _int(it.get("dt")) if isinstance(it, dict) else None
            items.append((r["batch_id"], r["requested_city_id"], i, cid, doc["city"]["name"], dt_s))
    got = jobs.explode_items(spark, data_dir)
    assert_same_rows([tuple(x) for x in got.collect()], items, got.columns)

    registry = pq.read_table(os.path.join(data_dir, "city_registry.parquet")).to_pylist()
    labels = defaultdict(set)
    for g in registry:
        labels[g["city_id"]].add(g["city_label"])
    exp = [(a, b, n, sorted(labels.get(a, ()))) for (a, b), n in pairs.items()]
    got = jobs.id_redirects(spark, data_dir)
    assert_same_rows([tuple(x) for x in got.collect()], exp, got.columns)

    exp = [(c, len(runs), len(attempted.get(c, ())), len(accepted.get(c, ()))) for c in labels]
    got = jobs.registry_fetch_coverage(spark, data_dir)
    assert_same_rows([tuple(x) for x in got.collect()], exp, got.columns)


def test_run_counts_add_up(spark, data_dir):
    counts = {r.batch_id: r for r in jobs.run_row_counts(spark, data_dir).collect()}
    per_run = Counter(r["batch_id"] for r in _distinct_landing(data_dir))
    assert {b: c.landing_rows for b, c in counts.items()} == dict(per_run)
    transformed = Counter(r.batch_id for r in jobs.transform_forecasts(spark, data_dir).collect())
    for b, c in counts.items():
        assert c.after_outliers == transformed.get(b, 0)
        assert c.inserted + c.updated == c.staged <= c.after_outliers <= c.with_temperature <= c.items
