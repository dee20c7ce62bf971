"""Fetch one forecast document per city and land the raw reply with its outcome.

The fetch is the only step with a side effect, so it lands its rows once and
everything downstream reads the landing table. Cities are spread over
``partitions`` tasks; each task fetches its cities one after another with one
connection pool, which bounds the request rate to ``partitions`` concurrent
requests. A city gets up to three attempts: timeouts, 5xx replies, request
errors and unparseable bodies are retried after 2 and 4 seconds; any 4xx ends
the city's attempts at once. The service key never reaches a row: error texts
are redacted before they are landed.

The replies can also come from a table of recorded ones. Both ways go through
``fetch_city``, so a replayed run lands what the live run would have landed.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.schemas import LANDING_SCHEMA

# Request settings of the forecast service: language of descriptions and per-request timeout in seconds.
LANGUAGE = "pt_br"
TIMEOUT_SECONDS = 15
# Attempts per city and the pauses between them, in seconds.
MAX_ATTEMPTS = 3
BACKOFF_SECONDS = (2, 4)

# Cities whose recorded replies a task holds as Python objects at once.
REPLAYED_CITIES = 64

_LANDING_TYPES = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "timestamp": pa.timestamp("us", "UTC")}
_LANDING_LAYOUT = pa.schema([(f.name, _LANDING_TYPES[f.dataType.simpleString()]) for f in LANDING_SCHEMA])
_APPID = re.compile(r"appid=[^& ]*")

Transport = Callable[[str, dict, float], tuple]


class FetchTimeout(Exception):
    """The service did not answer in time."""


def redact(text: str | None, secret: str | None = None) -> str | None:
    if text is None:
        return None
    out = _APPID.sub("appid=***", text)
    if secret:
        out = out.replace(secret, "***")
    return out


def urllib_transport(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """Plain HTTP GET; returns (status, body). Raises FetchTimeout on a timeout."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", errors="replace") if e.fp else None
        return e.code, body
    except TimeoutError as e:
        raise FetchTimeout(str(e)) from e


def _is_json_object(body: str | None) -> bool:
    try:
        return isinstance(json.loads(body), dict) if body is not None else False
    except ValueError:
        return False


def fetch_city(
    city_id: int,
    api_key: str,
    base_url: str,
    transport: Transport,
    sleep: Callable[[float], None] = time.sleep,
    max_attempts: int = MAX_ATTEMPTS,
    backoff: tuple = BACKOFF_SECONDS,
) -> dict:
    """Fetch one city with retries; returns the landing fields of the last attempt."""
    params = {"id": int(city_id), "appid": api_key, "lang": LANGUAGE}
    status = body = error = None
    attempts = 0
    for attempt in range(max_attempts):
        attempts = attempt + 1
        try:
            status, body = transport(base_url, params, TIMEOUT_SECONDS)
            error = None
        except FetchTimeout as e:
            status, body, error = None, None, f"timeout: {e}"
        except Exception as e:
            status, body, error = None, None, f"{type(e).__name__}: {e}"
        if status is not None and 400 <= status < 500:
            error = f"{status} Client Error for url: {base_url}?{urllib.parse.urlencode(params)}"
            break
        if status == 200 and _is_json_object(body):
            break
        if status is not None and status != 200:
            error = f"{status} Server Error for url: {base_url}?{urllib.parse.urlencode(params)}"
        elif status == 200:
            error = "invalid JSON body"
        if attempt < max_attempts - 1:
            sleep(backoff[min(attempt, len(backoff) - 1)])
    return {"status": status, "attempts": attempts, "body": body, "error": redact(error, api_key)}


def _landing_frame(rows: list[dict], batch_id: str, fetched_at: dt.datetime | None) -> pd.DataFrame:
    """Landing rows of fetched cities; ``fetched_at`` is the current time unless given."""
    for row in rows:
        row.update(batch_id=batch_id, fetched_at=fetched_at or dt.datetime.now(dt.timezone.utc))
    out = pd.DataFrame(rows, columns=[f.name for f in LANDING_SCHEMA.fields])
    return out.astype({"status": "Int32", "attempts": "Int32", "requested_city_id": "int64"})


def fetch_forecasts(
    targets: DataFrame,
    batch_id: str,
    api_key: str,
    base_url: str,
    transport: Transport = urllib_transport,
    sleep: Callable[[float], None] = time.sleep,
    partitions: int = 8,
) -> DataFrame:
    """Landing rows for the distinct ``city_id`` values of ``targets``, one fetch per city.

    The returned DataFrame must be written once (it calls the service when
    evaluated); read the written landing table afterwards.
    """
    cities = targets.select(F.col("city_id").cast("long")).distinct().repartition(partitions, "city_id")

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for city_id in pdf["city_id"].tolist():
                got = fetch_city(city_id, api_key, base_url, transport, sleep)
                yield _landing_frame([{"requested_city_id": city_id, **got}], batch_id, None)

    return cities.mapInPandas(fetch_partition, LANDING_SCHEMA)


def replay_forecasts(
    targets: DataFrame, replies: DataFrame, batch_id: str, fetched_at: dt.datetime | None = None, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Landing rows for the distinct ``city_id`` values of ``targets``, answered from recorded ``replies``.

    The requests for a city get its replies in the order of ``reply_id``. A request
    beyond the last recorded reply gets none, like one that timed out. Replies to
    cities that are not asked for are left alone.
    """
    cities = targets.select(F.col("city_id").cast("long").alias("requested_city_id")).filter("requested_city_id IS NOT NULL").distinct()
    # No city is asked more than ``max_attempts`` times, so later replies need not move.
    order = F.row_number().over(Window.partitionBy("requested_city_id").orderBy("reply_id"))
    first = replies.select("requested_city_id", "reply_id", "status", "body", "error").withColumn("n", order).filter(F.col("n") <= max_attempts)
    told = first.groupBy("requested_city_id").agg(F.array_sort(F.collect_list(F.struct("n", "status", "body", "error"))).alias("replies"))

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Few replies at a time become Python objects, since a batch can hold thousands of long ones.
        for few in (batch.slice(at, REPLAYED_CITIES) for batch in batches for at in range(0, batch.num_rows, REPLAYED_CITIES)):
            rows = []
            for asked in few.to_pylist():
                city_id, recorded = asked["requested_city_id"], asked["replies"] or []
                left = iter(recorded)

                def transport(url: str, params: dict, timeout: float) -> tuple[int, str | None]:
                    reply = next(left, None)
                    if reply is None or reply["status"] is None:
                        raise FetchTimeout("no reply")
                    return reply["status"], reply["body"]

                got = fetch_city(city_id, "", "", transport, lambda seconds: None, max_attempts)
                last = recorded[got["attempts"] - 1]["error"] if got["attempts"] <= len(recorded) else None
                if got["error"] is not None and last:
                    got["error"] = redact(last)
                rows.append({"requested_city_id": city_id, **got, "batch_id": batch_id, "fetched_at": fetched_at or dt.datetime.now(dt.timezone.utc)})
            yield pa.RecordBatch.from_pylist(rows, schema=_LANDING_LAYOUT)

    return cities.join(told, "requested_city_id", "left").select("requested_city_id", "replies").mapInArrow(replay, LANDING_SCHEMA)
