"""Physical plans: pruning reaches the scan, bodies are parsed once, no Python runs in the transform."""

import os

from pyspark.sql import functions as F

from cirrus.operators import audits, views
from cirrus.plans import etl, jobs
from cirrus.plans.table import ForecastTable
from cirrus.sources import landing as L
from cirrus.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_views_prune_day_partitions_and_columns(spark, sf001, tmp_path):
    table = ForecastTable(spark, str(tmp_path / "t"))
    table.overwrite(read_table(spark, sf001, "forecasts"))
    plan = _plan(views.daily_avg_temperature(table.read_with_days(), "2026-04-13 18:00:00"))
    assert "PartitionFilters: [isnotnull(forecast_date" in plan and "forecast_date#" in plan
    assert "GreaterThanOrEqual(forecast_timestamp" in plan
    assert "ReadSchema: struct<city_id:bigint,city_name:string,forecast_timestamp:timestamp,temperature_celsius:double>" in plan
    plan = _plan(views.temp_variation(table.read_with_days(), "2026-04-13 18:00:00"))
    assert "PartitionFilters: [isnotnull(forecast_date" in plan and "TakeOrderedAndProject" in plan


def test_published_view_reads_only_days_from_the_cutoff_on(spark, sf001):
    plan = _plan(jobs.daily_avg_temperature_view(spark, sf001, "2026-04-13 18:00:00"))
    assert "PartitionFilters: [isnotnull(forecast_date" in plan and "(forecast_date#" in plan.split("PartitionFilters")[1].split("\n")[0]


def test_each_body_is_parsed_once(spark, sf001):
    landing = read_table(spark, sf001, "fetch_landing")
    assert _plan(L.flatten_items(landing)).count('concat({"body":') == 1
    assert _plan(L.validation(landing)).count('concat({"body":') == 1
    assert _plan(L.decoded_rows(landing)).count('concat({"body":') == 1


def test_top_ranges_limit_before_the_shuffle(spark, sf001):
    plan = _plan(audits.daily_top_ranges(read_table(spark, sf001, "forecasts")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_transform_has_no_python_and_aggregates_partially(spark, sf001):
    rows = etl.transform(read_table(spark, sf001, "fetch_landing"), read_table(spark, sf001, "run_manifest"))
    plan = _plan(rows)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
    assert "partial_avg" in plan and "partial_stddev_samp" in plan


def test_views_read_only_needed_columns_from_flat_files(spark, sf001):
    plan = _plan(views.high_humidity(read_table(spark, sf001, "forecasts")))
    assert "PushedFilters: [IsNotNull(humidity), GreaterThan(humidity,90.0)]" in plan
    assert "ReadSchema: struct<city_name:string,forecast_timestamp:timestamp,humidity:double>" in plan


def test_stored_rows_are_exchanged_once_by_upsert_and_history(spark, tmp_path):
    from cirrus.operators.merge import fold_state
    from cirrus.plans.history import HISTORY_SCHEMA, revise
    from cirrus.plans.table import by_day_and_city
    from cirrus.schemas import TABLE_SCHEMA, UPDATES_SCHEMA

    for name, schema in (("stored", TABLE_SCHEMA), ("last", HISTORY_SCHEMA), ("staged", UPDATES_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}")
    stored, last, staged = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("stored", "last", "staged"))
    staged = staged.withColumn("load_order", F.lit(1))
    for rows in (fold_state(stored, staged, deal=by_day_and_city), revise(last, staged)):
        plan = _plan(rows)
        assert plan.count("Exchange ") == plan.count("Exchange rangepartitioning") == 1, plan


def test_rows_dealt_by_group_get_their_daily_metrics_there(spark, tmp_path):
    from cirrus.operators.cleaning import sigma_filter
    from cirrus.operators.daily import enrich_daily_metrics
    from cirrus.schemas import UPDATES_SCHEMA

    spark.createDataFrame([], UPDATES_SCHEMA).write.parquet(f"{tmp_path}/staged")
    groups = ["batch_id", "city_name"]
    kept = sigma_filter(spark.read.parquet(f"{tmp_path}/staged").hint("merge"), groups)
    found = _plan(enrich_daily_metrics(kept, groups))
    # The rows and the outlier statistics, for the result and for the metrics.
    assert found.count("Exchange hashpartitioning(batch_id") <= 4 and "forecast_date" not in "".join(
        line for line in found.splitlines() if "Exchange" in line
    ), found
