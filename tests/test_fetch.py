"""The fetch job with an injected transport and sleep; no network is used."""

from cirrus.sources import fetch

# A made-up service key for the test.
KEY = "k3y-for-tests"
URL = "https://forecast.invalid/data/2.5/forecast"


def scripted(replies):
    calls = []

    def transport(url, params, timeout):
        calls.append(params["id"])
        reply = replies[params["id"]].pop(0)
        if isinstance(reply, Exception):
            raise reply
        return reply

    return transport, calls


def test_retries_then_success():
    sleeps = []
    transport, calls = scripted({1: [(500, None), (503, None), (200, '{"city":{"id":1},"list":[]}')]})
    got = fetch.fetch_city(1, KEY, URL, transport, sleeps.append)
    assert got["status"] == 200 and got["attempts"] == 3 and sleeps == [2, 4] and got["error"] is None


def test_timeouts_and_client_errors():
    sleeps = []
    transport, _ = scripted({1: [fetch.FetchTimeout("t")] * 3, 2: [(429, None)]})
    a = fetch.fetch_city(1, KEY, URL, transport, sleeps.append)
    assert a["status"] is None and a["attempts"] == 3 and sleeps == [2, 4]
    b = fetch.fetch_city(2, KEY, URL, transport, sleeps.append)
    assert b["status"] == 429 and b["attempts"] == 1
    assert KEY not in b["error"] and "appid=***" in b["error"]


def test_distributed_fetch_lands_one_row_per_city(spark):
    replies = {i: [(200, f'{{"city":{{"id":{i},"name":"C"}},"list":[]}}')] for i in range(1, 6)}
    replies[3] = [(404, '{"cod":"404"}')]

    def transport(url, params, timeout):
        return replies[params["id"]][0]

    targets = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5)], "city_id long")
    rows = fetch.fetch_forecasts(targets, "run-1", KEY, URL, transport, lambda s: None, partitions=2).collect()
    assert sorted(r.requested_city_id for r in rows) == [1, 2, 3, 4, 5]
    bad = [r for r in rows if r.requested_city_id == 3][0]
    assert bad.status == 404 and KEY not in (bad.error or "")


def test_replays_hold_few_replies_at_once(spark):
    n = 2 * fetch.REPLAYED_CITIES + 3
    cities = spark.range(n).toDF("city_id").coalesce(1)
    replies = spark.range(n).selectExpr("id requested_city_id", "id reply_id", "200 status", "concat('{\"id\":', id, '}') body", "'' error")
    rows = fetch.replay_forecasts(cities, replies, "run-1").collect()
    assert sorted((r.requested_city_id, r.status, r.attempts, r.body) for r in rows) == [(i, 200, 1, f'{{"id":{i}}}') for i in range(n)]
