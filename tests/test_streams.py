"""Streams: restart from the checkpoint, each row once, and the refresh equals batch-by-batch runs."""

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cirrus.plans import etl
from cirrus.plans.table import ForecastTable
from cirrus.sources.tables import read_table
from cirrus.streaming import jobs as streams
from tests.compare import assert_same_rows


def _split_copy(src_dir, dst_dir, name, parts):
    """Copy one table of a dataset as ``parts`` separate files, so a stream sees several arrivals."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    os.makedirs(os.path.join(dst_dir, f"{name}.parquet"), exist_ok=True)
    n = table.num_rows
    step = max(1, -(-n // parts))
    files = []
    for i in range(0, n, step):
        path = os.path.join(dst_dir, f"{name}.parquet", f"part-{i:06d}.parquet")
        files.append((path, table.slice(i, step)))
    return files


def _dataset(tmp_path, src_dir):
    dst = tmp_path / "data"
    dst.mkdir()
    for name in ("fetch_landing", "forecast_updates", "forecasts", "city_registry", "run_manifest"):
        shutil.copy(os.path.join(src_dir, f"{name}.parquet"), dst / f"{name}.parquet")
    return str(dst)


def test_landing_stream_restart_neither_loses_nor_repeats(spark, sf001, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    files = _split_copy(sf001, str(data), "fetch_landing", 3)
    sink = str(tmp_path / "sink")
    pq.write_table(files[0][1], files[0][0])
    streams.decode_landing_stream(spark, str(data), sink)
    for path, t in files[1:]:
        pq.write_table(t, path)
    pq.write_table(files[0][1], files[0][0].replace("part-", "again-"))  # the same rows landed a second time
    streams.decode_landing_stream(spark, str(data), sink)
    got = spark.read.parquet(f"{sink}/items")
    from cirrus.plans import jobs

    expected = jobs.flatten_forecast_items(spark, sf001)
    cols = ["batch_id", "requested_city_id", "item_index", "temperature_celsius"]
    assert got.count() == expected.count()
    assert got.select(*cols).exceptAll(expected.select(*cols)).count() == 0


def test_outcome_counts_survive_restart(spark, sf001, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    files = _split_copy(sf001, str(data), "fetch_landing", 2)
    sink = str(tmp_path / "sink")
    pq.write_table(files[0][1], files[0][0])
    streams.outcome_counts_stream(spark, str(data), sink)
    pq.write_table(files[1][1], files[1][0])
    streams.outcome_counts_stream(spark, str(data), sink)
    got = {(r.batch_id, r.outcome): r.n for r in spark.read.parquet(f"{sink}/counts").collect()}
    from cirrus.plans import jobs

    exp = jobs.fetch_outcomes(spark, sf001).groupBy("batch_id", "outcome").count().collect()
    assert got == {(r.batch_id, r.outcome): r["count"] for r in exp}


def test_refresh_equals_runs_applied_one_by_one(spark, sf001, tmp_path):
    data = _dataset(tmp_path, sf001)
    stream_table = ForecastTable(spark, str(tmp_path / "stream" / "forecasts"))
    stream_table.overwrite(read_table(spark, data, "forecasts"))
    streams.refresh_table(spark, data, stream_table, str(tmp_path / "stream"), max_files_per_trigger=1)

    seq = ForecastTable(spark, str(tmp_path / "seq" / "forecasts"))
    seq.overwrite(read_table(spark, data, "forecasts"))
    landing = read_table(spark, data, "fetch_landing")
    updates = read_table(spark, data, "forecast_updates")
    order = etl.load_order(read_table(spark, data, "run_manifest")).orderBy("load_order").collect()
    for i, run in enumerate(order):
        one = spark.createDataFrame([(run.batch_id, run.load_timestamp, run.path, 1)], "batch_id string, load_timestamp timestamp, path string, load_order int")
        etl.apply_runs(spark, seq, landing, updates, one, str(tmp_path / "seq" / f"run{i}"))
    a = stream_table.read()
    b = seq.read()
    # Means over many rows may differ in the last digits with the summation order.
    assert_same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()], a.columns)

    # Re-running the stream from its checkpoint applies nothing new.
    before = stream_table.read().agg(F.sum("temperature_celsius")).first()[0]
    streams.refresh_table(spark, data, stream_table, str(tmp_path / "stream"))
    assert stream_table.read().agg(F.sum("temperature_celsius")).first()[0] == before


def test_refresh_is_independent_of_arrival_order(spark, sf001, tmp_path):
    """Runs arriving latest-loaded first, one per micro-batch, end in the same table as load order."""
    import time

    data = tmp_path / "data"
    data.mkdir()
    for name in ("fetch_landing", "forecast_updates", "forecasts", "city_registry"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), data / f"{name}.parquet")
    manifest = pq.read_table(os.path.join(sf001, "run_manifest.parquet"))
    folder = data / "run_manifest.parquet"
    folder.mkdir()
    rows = sorted(manifest.to_pylist(), key=lambda r: (r["load_timestamp"], r["batch_id"]), reverse=True)
    for i, r in enumerate(rows):
        pq.write_table(manifest.slice(manifest.to_pylist().index(r), 1), str(folder / f"part-{i:03d}.parquet"))
        time.sleep(0.05)
    table = ForecastTable(spark, str(tmp_path / "stream" / "forecasts"))
    table.overwrite(read_table(spark, str(data), "forecasts"))
    streams.refresh_table(spark, str(data), table, str(tmp_path / "stream"), max_files_per_trigger=1)
    from cirrus.plans import jobs

    expected = jobs.incremental_refresh(spark, sf001)
    got = table.read()
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], got.columns)
