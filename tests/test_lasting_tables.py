"""Fetches from recorded replies and the tables kept beside the forecasts, against plain-Python versions of their rules."""

import bisect
import datetime as dt
import json
import math
import os
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cirrus.operators.cities import city_dimension
from cirrus.plans import etl, jobs
from cirrus.plans.daily_figures import DailyFigures
from cirrus.plans.history import VALUE_COLUMNS, ForecastHistory
from cirrus.plans.table import ForecastTable
from cirrus.schemas import LANDING_SCHEMA, OPTIONAL_COLUMNS, REGISTRY_SCHEMA, TABLE_COLUMNS
from cirrus.sources import landing as L
from cirrus.sources.fetch import replay_forecasts
from cirrus.sources.tables import read_table
from cirrus.streaming import completeness
from tests.compare import assert_same_rows
from tests.test_landing_brute_force import _decode, _dir, _distinct_landing, _int, classify
from tests.test_merge import brute_force
from tests.test_runs_brute_force import _runs_in_load_order, _stored_rows, presence
from tests.test_transform_brute_force import brute_force_transform

NOW = dt.datetime(2026, 4, 17, 6, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return _dir(data_root, request.param)


def _rows(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def _fetch(replies):
    """Status, attempts and body of a fetch that gets ``replies`` one after another."""
    for attempt in range(3):
        status, body = (replies[attempt]["status"], replies[attempt]["body"]) if attempt < len(replies) else (None, None)
        if (status is not None and 400 <= status < 500) or (status == 200 and _decode(body) is not None):
            break
    return status, attempt + 1, None if status is None else body


def test_replayed_fetch(spark, data_dir):
    told = defaultdict(list)
    for r in sorted(_rows(data_dir, "recorded_replies"), key=lambda r: r["reply_id"]):
        told[r["requested_city_id"]].append(r)
    cities = {r["city_id"] for r in _rows(data_dir, "city_registry")}
    got = jobs.forecast_fetch(spark, data_dir, "run").collect()
    assert_same_rows([(r.requested_city_id, r.status, r.attempts, r.body) for r in got], [(c, *_fetch(told[c])) for c in cities], ["id", "status", "attempts", "body"])
    for r in got:
        assert r.batch_id == "run" and (r.error is None) == (r.outcome in ("ok", "rejected") and _decode(r.body) is not None)
        assert not re.search(r"appid=(?!\*\*\*)", r.error or "")


def test_replay_of_made_up_replies(spark):
    # Made-up replies: the key in the error text is invented.
    good, error = '{"city":{"id":1,"name":"A"},"list":[]}', "503 Server Error for url: https://f.invalid/?id=1&appid=secret&lang=x"
    replies = [(9, 1, 200, good, None), (2, 1, 503, None, error), (3, 2, 404, "{}", error), (4, 2, 200, good, None), (5, 3, 200, "<html>", None),
               (6, 4, 503, None, error), (7, 4, 503, None, error), (8, 4, 503, None, error), (10, 4, 200, good, None), (11, 6, 200, good, None)]
    replies = spark.createDataFrame(replies, "reply_id long, requested_city_id long, status int, body string, error string")
    targets = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (5,), (None,)], "city_id long")
    got = {r.requested_city_id: r for r in replay_forecasts(targets, replies, "b", NOW).collect()}
    assert {c: (r.status, r.attempts) for c, r in got.items()} == {1: (200, 2), 2: (404, 1), 3: (None, 3), 4: (503, 3), 5: (None, 3)}
    assert got[4].error == error.replace("secret", "***") and got[1].error is None and "no reply" in got[5].error


def test_fetch_and_load(spark, data_root, tmp_path):
    data_dir = _dir(data_root, "sf0.01")
    got = jobs.fetch_and_load(spark, data_dir, NOW)
    landed = jobs.forecast_fetch(spark, data_dir, "fc-20260417T0601Z").drop("outcome").toPandas()
    pq.write_table(pa.Table.from_pandas(landed, preserve_index=False), tmp_path / "fetch_landing.parquet")
    manifest = {"batch_id": ["fc-20260417T0601Z"], "load_timestamp": [NOW], "path": ["landing/x"]}
    pq.write_table(pa.table(manifest), tmp_path / "run_manifest.parquet")
    rows = [r[1:] for r in brute_force_transform(str(tmp_path))]
    want = brute_force(_stored_rows(data_dir), [(rows, presence(str(tmp_path))["fc-20260417T0601Z"])])
    assert rows
    assert_same_rows([tuple(r) for r in got.collect()], want, got.columns)


def _batches(data_dir):
    """Every manifest run in load order: its rows and the optional columns it has."""
    paths = {m["batch_id"]: m["path"] for m in _rows(data_dir, "run_manifest")}
    transformed, flags, staged = brute_force_transform(data_dir), presence(data_dir), defaultdict(list)
    for r in _rows(data_dir, "forecast_updates"):
        staged[r["batch_id"]].append(tuple(_plain(v) for v in r.values())[1:])
    for b in _runs_in_load_order(data_dir):
        if paths[b].startswith("landing/"):
            yield [tuple(map(_plain, r[1:])) for r in transformed if r[0] == b], flags.get(b, set())
        else:
            yield staged[b], set(OPTIONAL_COLUMNS)


def _plain(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) else v


def _history(data_dir):
    """Compare the whole table before and after every run."""
    keyed = [r for r in _stored_rows(data_dir) if r[0] is not None and r[2] is not None]
    state = brute_force([], [(keyed, set(OPTIONAL_COLUMNS))])
    history = defaultdict(list)

    def look(state):
        for r in state:
            row = dict(zip(TABLE_COLUMNS, r))
            values = tuple("NaN" if isinstance(row[c], float) and math.isnan(row[c]) else row[c] for c in VALUE_COLUMNS)
            seen = history[row["city_id"], row["forecast_timestamp"]]
            if not seen or seen[-1][2] != values:
                seen.append((row["load_timestamp"], row["city_name"], values))

    look(state)
    for batch in _batches(data_dir):
        state = brute_force(state, [batch])
        look(state)
    for key, seen in history.items():
        for i, (since, name, values) in enumerate(seen):
            yield (*key, i + 1, since, seen[i + 1][0] if i + 1 < len(seen) else None, name, *values)


def test_history_and_accuracy(spark, data_dir):
    want = list(_history(data_dir))
    got = jobs.forecast_history(spark, data_dir)
    assert_same_rows([tuple(r) for r in got.collect()], want, got.columns)

    until = max(_plain(m["load_timestamp"]) for m in _rows(data_dir, "run_manifest"))
    issued, leads = defaultdict(list), defaultdict(list)
    for r in want:
        if r[3] < r[1] <= until and r[6] is not None and r[6] != "NaN":
            issued[r[:2]].append((r[3], r[6], r[14]))
    for (_, instant), revisions in issued.items():
        for since, temperature, weather in revisions[:-1]:
            hit = None if weather is None or revisions[-1][2] is None else weather == revisions[-1][2]
            leads[(instant - since) // dt.timedelta(hours=1)].append((temperature - revisions[-1][1], hit))
    want = []
    for lead, pairs in leads.items():
        off, hits = [o for o, _ in pairs], [h for _, h in pairs if h is not None]
        n = len(off)
        want.append((lead, n, sum(off) / n, sum(map(abs, off)) / n, math.sqrt(sum(o * o for o in off) / n), sum(hits) / len(hits) if hits else None))
    got = jobs.forecast_accuracy(spark, data_dir)
    assert_same_rows([tuple(r) for r in got.collect()], want, got.columns)


def test_runs_in_turn_give_the_same_history_and_figures(spark, data_root, tmp_path):
    data_dir = _dir(data_root, "odd")
    landing, updates, order = jobs._all_runs(spark, data_dir)
    history, table = ForecastHistory(spark, f"{tmp_path}/history"), ForecastTable(spark, f"{tmp_path}/forecasts")
    figures = DailyFigures(spark, f"{tmp_path}/figures")
    history.start(read_table(spark, data_dir, "forecasts"))
    table.overwrite(read_table(spark, data_dir, "forecasts"))
    figures.refresh(table)
    last = order.count()
    for part, some in enumerate([F.col("load_order") <= last // 2, F.col("load_order") > last // 2]):
        batches = etl.stage_runs(landing, updates, order.filter(some), f"{tmp_path}/{part}")
        history.extend(batches, f"{tmp_path}/{part}")
        figures.refresh(table, table.upsert(batches, order.filter(some).select("batch_id", "load_order"), f"{tmp_path}/{part}").days)
    for got, want in ((history.read(), jobs.forecast_history(spark, data_dir)), (figures.read(), jobs.city_day_refresh(spark, data_dir))):
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], got.columns)


def test_daily_figures_equal_those_of_the_whole_table(spark, data_dir):
    groups = defaultdict(list)
    for r in brute_force(_stored_rows(data_dir), list(_batches(data_dir))):
        row = dict(zip(TABLE_COLUMNS, r))
        if row["city_id"] is not None and row["forecast_timestamp"] is not None:
            groups[row["city_id"], row["city_name"], row["forecast_timestamp"].date()].append(row)
    want = []
    for key, rows in groups.items():
        t = [r["temperature_celsius"] for r in rows if r["temperature_celsius"] is not None and not math.isnan(r["temperature_celsius"])]
        humid = sum(r["humidity"] is not None and r["humidity"] > 90 for r in rows)
        loads = [r["load_timestamp"] for r in rows if r["load_timestamp"] is not None]
        want.append((*key, len(rows), min(t, default=None), max(t, default=None), sum(t) / len(t) if t else None, humid, max(loads, default=None)))
    got = jobs.city_day_refresh(spark, data_dir)
    assert_same_rows([tuple(r) for r in got.collect()], want, got.columns)


def test_country_bands(spark, data_dir):
    country = {r.city_id: r.country for r in jobs.city_dimension(spark, data_dir).collect()}
    days = defaultdict(list)
    for r in _stored_rows(data_dir):
        if r[2] is not None and r[3] is not None and not math.isnan(r[3]):
            days[country.get(r[0]), r[2].date()].append((r[3], r[0]))
    got = jobs.country_temp_bands(spark, data_dir).collect()
    assert sorted((str(r.country), r.forecast_date) for r in got) == sorted((str(c), d) for c, d in days)
    for r in got:
        rows = [x for back in range(7) for x in days.get((r.country, r.forecast_date - dt.timedelta(days=back)), ())]
        values, n = sorted(t for t, _ in rows), len(rows)
        assert r.n_rows == n and abs(r.approx_cities - len({c for _, c in rows})) <= 0.05 * len({c for _, c in rows})
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            assert v in values
            low, high, target = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v), math.ceil(q * n)
            assert low - 0.01 * n <= target <= high + 0.01 * n


def test_city_dimension(spark, data_dir):
    newest, requested, labels = {}, defaultdict(set), defaultdict(set)
    registry = _rows(data_dir, "city_registry")
    for r in _distinct_landing(data_dir):
        reason, doc = classify(r)
        if reason == "ok" and _int(doc["city"]["id"]) is not None:
            city = doc["city"]["id"]
            requested[city].add(r["requested_city_id"])
            newest[city] = max(newest.get(city, (r["fetched_at"], "")), (r["fetched_at"], r["body"]))
    for r in registry:
        labels[r["city_id"]].add(r["city_label"])

    def typed(value, kind):
        return float(value) if kind is float and type(value) in (int, float) else value if type(value) is kind else None

    want = []
    for city, (_, body) in newest.items():
        place = json.loads(body)["city"]
        coord = place.get("coord") if isinstance(place.get("coord"), dict) else {}
        want.append((city, typed(place.get("name"), str), typed(place.get("country"), str), typed(coord.get("lat"), float), typed(coord.get("lon"), float),
                     typed(place.get("population"), int), typed(place.get("timezone"), int), sorted(requested[city]),
                     sorted({x for c in requested[city] for x in labels.get(c, ())}), city in labels))
    got = jobs.city_dimension(spark, data_dir)
    assert_same_rows([tuple(r) for r in got.collect()], want, got.columns)


@pytest.mark.parametrize("city, reason, answered", [
    ('{"id":"5","name":"A"}', "ok", None), ('{"id":5.5,"name":"A"}', "ok", None), ('{"id":true,"name":"A"}', "ok", None),
    ('{"id":{},"name":"A"}', "ok", None), ('{"id":5,"name":7}', "ok", 5), ('{"id":5,"name":["A"]}', "ok", 5), ('{"id":5,"name":""}', "ok", 5),
    ('{"id":null,"name":"A"}', "no_city_id", None), ('{"name":"A"}', "no_city_id", None), ('{"id":5,"name":null}', "no_city_name", None),
    ('{"id":5}', "no_city_name", None), ("null", "no_city", None),
])
def test_a_mistyped_city_is_accepted(spark, city, reason, answered):
    body = f'{{"list":[{{"dt":0,"main":{{"temp":NaN}}}}],"city":{city}}}'
    landing = spark.createDataFrame([("b", 5, 200, 1, body, None, NOW)], LANDING_SCHEMA)
    (row,) = L.validation(landing).collect()
    assert (row.reason, row.response_city_id) == (reason, answered if reason == "ok" else row.response_city_id)
    cities = city_dimension(landing, spark.createDataFrame([], REGISTRY_SCHEMA)).collect()
    assert [(r.city_id, r.labels, r.registered) for r in cities] == ([(5, [], False)] if answered else [])


def test_run_completeness(spark, data_dir, tmp_path):
    cities = {r["city_id"] for r in _rows(data_dir, "city_registry")}
    runs = defaultdict(dict)
    for r in _rows(data_dir, "fetch_landing"):
        if r["requested_city_id"] in cities:
            run = runs[re.sub(r"-w\d+$", "", r["batch_id"])]
            run[r["requested_city_id"]] = min(run.get(r["requested_city_id"], r["fetched_at"]), r["fetched_at"])
    want = []
    for run_id, settled in runs.items():
        start = min(settled.values())
        deadline = start + dt.timedelta(hours=3)
        late = sum(t > deadline for t in settled.values())
        complete = len(settled) - late == len(cities)
        want.append((run_id, start, max(settled.values()) if complete else deadline, complete, len(cities), len(settled) - late, late))
    got = jobs.run_completeness_stream(spark, data_dir)
    assert_same_rows([tuple(r) for r in got.collect()], want, got.columns)

    # The same rows in several files, read by streams that start again, some rows twice.
    landing, folder = read_table(spark, data_dir, "fetch_landing"), f"{tmp_path}/fetch_landing.parquet"
    read_table(spark, data_dir, "city_registry").write.parquet(f"{tmp_path}/city_registry.parquet")
    for seed in (1, 2):
        landing.orderBy(F.rand(seed)).repartition(3).write.mode("append").parquet(folder)
        completeness.settle_stream(spark, str(tmp_path), f"{tmp_path}/sink", max_files_per_trigger=1)
    again = completeness.read_completeness(spark, str(tmp_path), f"{tmp_path}/sink")
    assert_same_rows([tuple(r) for r in again.collect()], want, again.columns)
