"""Upsert semantics against a brute-force, batch-by-batch version written in plain Python."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from cirrus.operators.merge import fold_batches, merge_counts
from cirrus.plans.table import ForecastTable, with_partition
from cirrus.schemas import OPTIONAL_COLUMNS, TABLE_COLUMNS, TABLE_SCHEMA

T = dt.datetime(2026, 4, 13)


def row(city, hours, temp, load_h=0, wind=1.0, name="A"):
    ts = None if hours is None else T + dt.timedelta(hours=hours)
    vals = dict.fromkeys(TABLE_COLUMNS)
    vals.update(city_id=city, city_name=name, forecast_timestamp=ts, temperature_celsius=temp,
                temperature_fahrenheit=temp * 9 / 5 + 32, wind_speed=wind, load_timestamp=T + dt.timedelta(hours=load_h))
    return tuple(vals[c] for c in TABLE_COLUMNS)


def _sortkey(r):
    return tuple((v is None, str(v)) for v in r)


def _rank(values):
    """Column-by-column order of the upsert tie-break: NULL lowest, NaN highest, others by value."""
    out = []
    for v in values:
        if v is None:
            out.append((0, 0))
        elif isinstance(v, float) and math.isnan(v):
            out.append((2, 0))
        else:
            out.append((1, v))
    return tuple(out)


def brute_force(current, batches):
    """Apply batches one at a time: dedupe each batch, replace matched keys, keep absent columns."""
    table = [dict(zip(TABLE_COLUMNS, r)) for r in current]
    for rows, present in batches:
        keyed = [dict(zip(TABLE_COLUMNS, r)) for r in rows if r[0] is not None and r[2] is not None]
        best = {}
        for r in keyed:
            k = (r["city_id"], r["forecast_timestamp"])
            rank = _rank([r["load_timestamp"]] + [r[c] for c in TABLE_COLUMNS])
            if k not in best or rank > best[k][0]:
                best[k] = (rank, r)
        out = []
        for r in table:
            k = (r["city_id"], r["forecast_timestamp"])
            if r["city_id"] is not None and r["forecast_timestamp"] is not None and k in best:
                continue
            out.append(r)
        for k, (_, r) in best.items():
            new = dict(r)
            old = [t for t in table if (t["city_id"], t["forecast_timestamp"]) == k]
            if old:
                prev = max(old, key=lambda t: _rank([t["load_timestamp"]] + [t[c] for c in TABLE_COLUMNS]))
            for c in OPTIONAL_COLUMNS:
                if c not in present:
                    new[c] = prev[c] if old else None
            out.append(new)
        table = out
    return sorted((tuple(r[c] for c in TABLE_COLUMNS) for r in table), key=_sortkey)


def spark_fold(spark, current, batches):
    cur = spark.createDataFrame(current, TABLE_SCHEMA)
    parts = []
    for i, (rows, present) in enumerate(batches, start=1):
        df = spark.createDataFrame(rows, TABLE_SCHEMA).withColumn("batch_id", F.lit(f"b{i}")).withColumn("load_order", F.lit(i))
        for c in OPTIONAL_COLUMNS:
            df = df.withColumn(f"has_{c}", F.lit(c in present))
        parts.append(df)
    all_b = parts[0]
    for p in parts[1:]:
        all_b = all_b.unionByName(p)
    return cur, all_b


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, abs_tol=1e-12) or (math.isnan(u) and math.isnan(v))
            else:
                assert u == v, (x, y)


def test_hand_cases(spark):
    current = [row(1, 0, 10.0, wind=3.0), row(1, 0, 11.0, wind=4.0, load_h=-1), row(2, None, 5.0), row(3, 3, 7.0)]
    b1 = ([row(1, 0, 20.0, load_h=1, wind=None), row(4, 0, 1.0, load_h=1), row(4, 0, 2.0, load_h=2), row(None, 3, 9.0)], set(OPTIONAL_COLUMNS))
    b2 = ([row(1, 0, 30.0, load_h=3, wind=None), row(5, 6, 8.0, load_h=3, wind=None)], set(OPTIONAL_COLUMNS) - {"wind_speed"})
    cur, batches = spark_fold(spark, current, [b1, b2])
    got = sorted((tuple(r) for r in fold_batches(cur, batches).collect()), key=_sortkey)
    _same(got, brute_force(current, [b1, b2]))
    by_key = {(r[0], r[2]): r for r in got}
    k1 = by_key[(1, T)]
    assert k1[3] == 30.0 and k1[TABLE_COLUMNS.index("wind_speed")] is None  # NULL from b1 kept since b2 lacks wind
    assert by_key[(4, T)][3] == 2.0  # newest load of the batch wins
    assert by_key[(5, T + dt.timedelta(hours=6))][TABLE_COLUMNS.index("wind_speed")] is None
    assert (2, None) in by_key and (3, T + dt.timedelta(hours=3)) in by_key
    counts = {r.batch_id: r for r in merge_counts(cur, batches, batches.select("batch_id", "load_order").distinct()).collect()}
    assert (counts["b1"].null_keys, counts["b1"].staged, counts["b1"].updated, counts["b1"].inserted) == (1, 2, 1, 1)
    assert (counts["b2"].staged, counts["b2"].updated, counts["b2"].inserted) == (2, 1, 1)


def test_random_against_brute_force(spark):
    rng = random.Random(7)
    for trial in range(3):
        current = [row(rng.randint(1, 4), rng.choice([0, 3, 6, None]), float(rng.randint(0, 9)), load_h=rng.randint(-3, 0),
                       wind=rng.choice([None, 1.0, 2.0])) for _ in range(25)]
        batches = []
        for b in range(3):
            rows = [row(rng.choice([1, 2, 3, 4, None]), rng.choice([0, 3, 6, 9]), float(rng.randint(0, 9)), load_h=b + 1,
                        wind=rng.choice([None, 5.0, float("nan")])) for _ in range(8)]
            present = set(OPTIONAL_COLUMNS) if rng.random() < 0.5 else set(OPTIONAL_COLUMNS) - {"wind_speed", "wind_deg"}
            batches.append((rows, present))
        cur, all_b = spark_fold(spark, current, batches)
        got = sorted((tuple(r) for r in fold_batches(cur, all_b).collect()), key=_sortkey)
        _same(got, brute_force(current, batches))


def test_table_upsert_rewrites_only_touched_days(spark, tmp_path):
    current = [row(1, h, 10.0) for h in (0, 24, 48)] + [row(2, None, 1.0)]
    table = ForecastTable(spark, str(tmp_path / "t"))
    table.overwrite(spark.createDataFrame(current, TABLE_SCHEMA))
    day_dirs = {p.name: sorted(f.name for f in p.iterdir()) for p in (tmp_path / "t").iterdir() if p.is_dir()}
    batch = spark.createDataFrame([row(1, 24, 99.0, load_h=5)], TABLE_SCHEMA).withColumn("batch_id", F.lit("b1")).withColumn("load_order", F.lit(1))
    order = spark.createDataFrame([("b1", 1)], "batch_id string, load_order int")
    report = table.upsert(batch, order, str(tmp_path / "work"))
    after = {p.name: sorted(f.name for f in p.iterdir()) for p in (tmp_path / "t").iterdir() if p.is_dir()}
    assert report.days == [(dt.date(2026, 4, 14) - dt.date(1970, 1, 1)).days]
    for d in ("forecast_date=2026-04-13", "forecast_date=2026-04-15", "forecast_date=__HIVE_DEFAULT_PARTITION__"):
        assert after[d] == day_dirs[d]
    assert after["forecast_date=2026-04-14"] != day_dirs["forecast_date=2026-04-14"]
    temps = sorted(r.temperature_celsius for r in table.read().collect())
    assert temps == [1.0, 10.0, 10.0, 99.0]
    c = report.counts.first()
    assert (c.staged, c.updated, c.inserted) == (1, 1, 0)
    # Applying the same batch again changes nothing.
    table.upsert(batch, order, str(tmp_path / "work2"))
    assert sorted(r.temperature_celsius for r in table.read().collect()) == temps


def test_compaction_packs_only_days_with_too_many_files(spark, tmp_path):
    table = ForecastTable(spark, str(tmp_path / "t"))
    rows = [row(city, h, 10.0 + city) for city in range(12) for h in (0, 3, None)]
    table.overwrite(spark.createDataFrame([*rows[:3], row(1, 48, 5.0)], TABLE_SCHEMA).coalesce(1))
    for part in (rows[3:20], rows[20:]):  # made-up small files, as upserts leave them
        with_partition(spark.createDataFrame(part, TABLE_SCHEMA)).coalesce(2).write.mode("append").partitionBy("forecast_date").parquet(table.path)
    before, single = sorted(table.read().collect(), key=str), list((tmp_path / "t" / "forecast_date=2026-04-15").iterdir())

    table.compact(str(tmp_path / "work"))
    assert sorted(table.read().collect(), key=str) == before
    assert {r["n_files"] for r in table.day_files().collect()} == {1}
    assert sorted(single) == sorted((tmp_path / "t" / "forecast_date=2026-04-15").iterdir())
    packed = sorted((tmp_path / "t").rglob("*.parquet"))
    table.compact(str(tmp_path / "again"))
    assert sorted((tmp_path / "t").rglob("*.parquet")) == packed


def test_empty_batch_leaves_table_untouched(spark, tmp_path):
    table = ForecastTable(spark, str(tmp_path / "t"))
    table.overwrite(spark.createDataFrame([row(1, 0, 10.0)], TABLE_SCHEMA))
    empty = spark.createDataFrame([], TABLE_SCHEMA).withColumn("batch_id", F.lit("b")).withColumn("load_order", F.lit(1))
    report = table.upsert(empty, spark.createDataFrame([("b", 1)], "batch_id string, load_order int"), str(tmp_path / "w"))
    assert report.days == [] and table.read().count() == 1


def test_created_table_has_described_columns(spark, tmp_path):
    table = ForecastTable(spark, str(tmp_path / "new"))
    assert not table.exists()
    table.create_if_absent()
    assert table.exists() and table.read().count() == 0
    table.overwrite(spark.createDataFrame([row(1, 0, 10.0)], TABLE_SCHEMA).select(*TABLE_COLUMNS))
    stored = spark.read.parquet(str(tmp_path / "new")).schema
    assert [f.name for f in stored.fields][:19] == TABLE_COLUMNS
    assert all(f.metadata.get("comment") for f in stored.fields[:19])
    table.register("described_forecasts")
    desc = {r.col_name: r.comment for r in spark.sql("DESCRIBE TABLE described_forecasts").collect()}
    assert desc["wind_speed"] == "Wind speed in m/s"
    assert spark.table("described_forecasts").count() == 1


def test_write_failure_reaches_the_caller(spark, tmp_path):
    import pytest

    blocker = tmp_path / "not-a-folder"
    blocker.write_text("a file where the table should be")
    table = ForecastTable(spark, str(blocker / "forecasts"))
    with pytest.raises(Exception):
        table.overwrite(spark.createDataFrame([row(1, 0, 10.0)], TABLE_SCHEMA))


def test_partitioned_write_round_trip(spark, sf001, tmp_path):
    from cirrus.sources.tables import read_table

    stored = read_table(spark, sf001, "forecasts")
    table = ForecastTable(spark, str(tmp_path / "t"))
    table.overwrite(stored)
    back = table.read()
    assert back.count() == stored.count()
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0
    days = sorted(p.name for p in (tmp_path / "t").iterdir() if p.is_dir())
    assert "forecast_date=__HIVE_DEFAULT_PARTITION__" in days and len(days) > 20
    files = list((tmp_path / "t" / days[0]).glob("*.parquet"))
    import pyarrow.parquet as pq

    ts_type = pq.read_schema(files[0]).field("forecast_timestamp").type
    assert str(ts_type).startswith("timestamp[us")
    ids = pq.read_table(files[0]).column("city_id").to_pylist()
    assert ids == sorted(ids)
