"""Runnable jobs over a dataset folder.

Each job takes a Spark session and the folder holding the dataset's tables
(``<name>.parquet``) and returns a DataFrame. Jobs that write (staging sets,
the day-partitioned table, quarantine and audit tables) write under a new
folder below the session's checkpoint directory and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.operators import audits, cities, cleaning, daily, views
from cirrus.operators.dedupe import latest_per_key, null_key_rows, without_null_keys
from cirrus.operators.merge import merge_counts as fold_counts
from cirrus.plans import etl
from cirrus.plans.daily_figures import DailyFigures
from cirrus.plans.history import ForecastHistory, accuracy_by_lead
from cirrus.plans.table import ForecastTable, configure_writes, with_partition
from cirrus.plans.temperature_bands import TemperatureSummaries, country_bands
from cirrus.schemas import KEY_COLUMNS, LANDING_SCHEMA, MANIFEST_SCHEMA, TABLE_COLUMNS, UPDATES_SCHEMA
from cirrus.session import run_folder
from cirrus.sources import landing as L
from cirrus.sources.fetch import replay_forecasts
from cirrus.sources.tables import read_table, table_path
from cirrus.streaming import completeness
from cirrus.streaming import jobs as streams

STAT_GROUPS = ("batch_id", "city_name")


def _stored(spark, data_dir):
    return read_table(spark, data_dir, "forecasts")


def _updates(spark, data_dir):
    return read_table(spark, data_dir, "forecast_updates")


def _landing(spark, data_dir):
    return read_table(spark, data_dir, "fetch_landing")


def _manifest(spark, data_dir):
    return read_table(spark, data_dir, "run_manifest")


# ---------------------------------------------------------------- landing

def fetch_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct city ids to request, with the number of labels and the smallest label."""
    reg = read_table(spark, data_dir, "city_registry")
    return reg.groupBy("city_id").agg(F.min("city_label").alias("city_label"), F.count(F.lit(1)).alias("n_labels"))


def _land_replay(spark, data_dir, batch_id, fetched_at, work) -> DataFrame:
    """Fetch every registry city from the recorded replies and land the rows once."""
    configure_writes(spark)
    registry, replies = read_table(spark, data_dir, "city_registry"), read_table(spark, data_dir, "recorded_replies")
    replay_forecasts(registry, replies, batch_id, fetched_at).write.parquet(f"{work}/landing")
    return spark.read.schema(LANDING_SCHEMA).parquet(f"{work}/landing")


def forecast_fetch(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """One landing row per registry city with its outcome, fetched with retries from the recorded replies of the service.

    The batch is named after the current time unless ``batch_id`` is given.
    """
    now = dt.datetime.now(dt.timezone.utc)
    landed = _land_replay(spark, data_dir, batch_id or f"{now:fc-%Y%m%dT%H%MZ}", now, run_folder(spark, "forecast_fetch"))
    outcome = L.outcome_column(F.col("status"), F.col("accepted")).alias("outcome")
    return L.decode(landed).select(*LANDING_SCHEMA.names, outcome)


def city_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per city that the service answers for: newest place data, requested ids and registry labels that lead to it."""
    return cities.city_dimension(_landing(spark, data_dir), read_table(spark, data_dir, "city_registry"))


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct landing row accepted or rejected with one reason; rejects go to quarantine."""
    landing = _landing(spark, data_dir)
    work = run_folder(spark, "response_validation")
    decoded = etl.decode_once(landing, f"{work}/decoded")
    etl.quarantine(landing, decoded).write.mode("overwrite").parquet(f"{work}/quarantine")
    return L.landing_rows_of(decoded).select("batch_id", "requested_city_id", "status", "fetched_at", "accepted", "reason")


def forecast_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope of each distinct 200 response: parsed flag, response city and item count."""
    env = L.envelope(_landing(spark, data_dir))
    return env.select(
        "batch_id", "requested_city_id", "parsed", "response_city_id", "response_city_name",
        F.col("item_count").cast("int"),
    )


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch outcome per distinct landing row: ok, rejected, client/server error, no reply, other."""
    v = L.validation(_landing(spark, data_dir))
    return v.select(
        "batch_id", "requested_city_id", "status", "attempts",
        L.outcome_column(F.col("status"), F.col("accepted")).alias("outcome"),
    )


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of each accepted response, tagged with the response's city."""
    return L.exploded_items(_landing(spark, data_dir))


def flatten_forecast_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of accepted responses, typed and converted, nothing dropped."""
    return L.flatten_items(_landing(spark, data_dir))


def redact_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error texts of failed fetches without the service key."""
    d = L.distinct_landing(_landing(spark, data_dir)).filter(F.col("error").isNotNull())
    return d.select("batch_id", "requested_city_id", "status", F.col("error").alias("error_redacted"))


def id_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested ids answered with another city id, with the registry labels of the requested id."""
    v = L.validation(_landing(spark, data_dir)).filter(F.col("accepted"))
    pairs = (
        v.filter(F.col("response_city_id") != F.col("requested_city_id"))
        .groupBy("requested_city_id", "response_city_id")
        .agg(F.count(F.lit(1)).alias("n_responses"))
    )
    labels = (
        read_table(spark, data_dir, "city_registry")
        .groupBy("city_id")
        .agg(F.array_sort(F.collect_set("city_label")).alias("labels"))
        .withColumnRenamed("city_id", "requested_city_id")
    )
    out = pairs.join(labels, "requested_city_id", "left")
    return out.select(
        "requested_city_id", "response_city_id", "n_responses",
        F.coalesce(F.col("labels"), F.array().cast("array<string>")).alias("labels"),
    )


def late_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows fetched after their run was recorded as loaded."""
    d = L.distinct_landing(_landing(spark, data_dir))
    m = etl.manifest_times(_manifest(spark, data_dir))
    late = d.join(m, "batch_id").filter(F.col("fetched_at") > F.col("load_timestamp"))
    lag = F.floor((F.unix_micros("fetched_at") - F.unix_micros("load_timestamp")) / F.lit(1_000_000)).cast("long")
    return late.select("batch_id", "requested_city_id", "status", "fetched_at", "load_timestamp", lag.alias("lag_seconds"))


def registry_fetch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registry city: runs overall, runs that attempted it and runs that delivered it."""
    landing = _landing(spark, data_dir)
    v = L.validation(landing)
    per_city = v.groupBy("requested_city_id").agg(
        F.countDistinct("batch_id").alias("n_attempted"),
        F.countDistinct(F.when(F.col("accepted"), F.col("batch_id"))).alias("n_accepted"),
    )
    n_runs = landing.agg(F.countDistinct("batch_id")).first()[0]
    cities = read_table(spark, data_dir, "city_registry").select("city_id").distinct()
    out = cities.join(per_city.withColumnRenamed("requested_city_id", "city_id"), "city_id", "left")
    return out.select(
        "city_id",
        F.lit(n_runs).cast("long").alias("n_runs"),
        F.coalesce("n_attempted", F.lit(0)).cast("long").alias("n_attempted"),
        F.coalesce("n_accepted", F.lit(0)).cast("long").alias("n_accepted"),
    )


def moving_avg_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened items with a missing temperature filled from up to three preceding temperatures."""
    items = L.flatten_items(_landing(spark, data_dir)).select(
        "batch_id", "requested_city_id", "item_index", "city_id", "city_name", "forecast_timestamp",
        "temperature_celsius", "temperature_fahrenheit",
    )
    return cleaning.moving_avg_impute(items, STAT_GROUPS)


# ---------------------------------------------------------------- transform and load

def transform_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean 19-column forecast rows with daily metrics, one batch per run (groups by city name)."""
    landing = _landing(spark, data_dir)
    work = run_folder(spark, "transform")
    decoded = etl.decode_once(landing, f"{work}/decoded")
    etl.quarantine(landing, decoded).write.mode("overwrite").parquet(f"{work}/quarantine")
    return etl._transform_items(L.items_of(decoded), _manifest(spark, data_dir), etl.NAME_GROUPS)


def transform_forecasts_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same transform with outlier and daily groups keyed by city id."""
    work = run_folder(spark, "transform_by_id")
    return etl.transform(_landing(spark, data_dir), _manifest(spark, data_dir), etl.ID_GROUPS, items_dir=f"{work}/items")


def _latest_landing_batch(spark, data_dir) -> str | None:
    """The run loaded last among those with landed responses; a run during an outage has none."""
    m = _manifest(spark, data_dir).join(_landing(spark, data_dir).select("batch_id"), "batch_id", "left_semi")
    row = m.orderBy(F.col("load_timestamp").desc(), F.col("batch_id").desc()).select("batch_id").first()
    return row[0] if row else None


def stage_batch(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """One run's transformed rows staged under its own folder: NULL keys dropped, keys unique.

    The run defaults to the one loaded last among those with landed responses.
    """
    batch_id = batch_id or _latest_landing_batch(spark, data_dir)
    landing = _landing(spark, data_dir).filter(F.col("batch_id") == F.lit(batch_id))
    work = run_folder(spark, "stage_batch")
    rows = etl.transform(landing, _manifest(spark, data_dir), items_dir=f"{work}/items")
    staged = etl.stage_batches(rows)
    written = etl.write_staging(staged, f"{work}/staging")
    written.groupBy("batch_id").agg(F.count("*").alias("staged")).write.parquet(f"{work}/audit")
    return written.select(*TABLE_COLUMNS)


def _adopt_table(spark, data_dir, job) -> tuple[ForecastTable, str]:
    """Lay the given stored rows out as a day-partitioned table in a new folder."""
    work = run_folder(spark, job)
    table = ForecastTable(spark, f"{work}/forecasts")
    table.overwrite(_stored(spark, data_dir))
    return table, work


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the staged batches of the manifest in load order; return the whole table."""
    updates = _updates(spark, data_dir)
    order = etl.load_order(_manifest(spark, data_dir), updates).withColumn("path", F.lit("staging/"))
    table, work = _adopt_table(spark, data_dir, "merge_upsert")
    etl.apply_runs(spark, table, None, updates, order, work)
    return table.read()


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys each staged batch updates, inserts and rejects, batches applied in load order."""
    updates = _updates(spark, data_dir)
    order = etl.load_order(_manifest(spark, data_dir), updates)
    batches = updates.join(order.select("batch_id", "load_order"), "batch_id")
    return fold_counts(_stored(spark, data_dir), batches, order.select("batch_id", "load_order")).select(
        "batch_id", "load_order", "null_keys", "staged", "updated", "inserted"
    )


def etl_run(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """One run: decode, transform, stage and upsert its landed responses; return the table.

    The run defaults to the one loaded last among those with landed responses.
    Rejected responses are quarantined, the run's audit counts are written, and
    a run without rows leaves the table as it was.
    """
    batch_id = batch_id or _latest_landing_batch(spark, data_dir)
    table, work = _adopt_table(spark, data_dir, "etl_run")
    etl.load_run(spark, table, _landing(spark, data_dir), _manifest(spark, data_dir), batch_id, f"{work}/run", f"{work}/audit")
    return table.read()


def scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed run of the manifest loaded in load order into one lasting table; one audit row per run."""
    landing, manifest = _landing(spark, data_dir), _manifest(spark, data_dir)
    table, work = _adopt_table(spark, data_dir, "scheduled_run")
    runs = [r["batch_id"] for r in manifest.filter(F.col("path").startswith("landing/")).select("batch_id").distinct().collect()]
    etl.load_runs(spark, table, landing, manifest, runs, f"{work}/runs", f"{work}/audit")
    return etl.read_audit(spark, f"{work}/audit")


def fetch_and_load(spark: SparkSession, data_dir: str, load_timestamp: dt.datetime | None = None) -> DataFrame:
    """A complete run: fetch every registry city, land the replies, transform and upsert them; return the table.

    The service's part is played by its recorded replies. ``load_timestamp``, by
    default the current time, is the one instant of the whole run.
    """
    now = load_timestamp or dt.datetime.now(dt.timezone.utc)
    batch_id = f"{now:fc-%Y%m%dT%H%MZ}"
    table, work = _adopt_table(spark, data_dir, "fetch_and_load")
    landed = _land_replay(spark, data_dir, batch_id, now, work)
    manifest = spark.createDataFrame([(batch_id, now, f"landing/{batch_id}")], MANIFEST_SCHEMA)
    etl.load_run(spark, table, landed, manifest, batch_id, f"{work}/run", f"{work}/audit")
    return table.read()


def _all_runs(spark, data_dir) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Landed responses, staged batches and the load order of the manifest's runs."""
    return _landing(spark, data_dir), _updates(spark, data_dir), etl.load_order(_manifest(spark, data_dir))


def forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision of every stored forecast through all runs of the manifest, with the time that it stood."""
    work = run_folder(spark, "forecast_history")
    history = ForecastHistory(spark, f"{work}/history")
    history.start(_stored(spark, data_dir))
    history.extend(etl.stage_runs(*_all_runs(spark, data_dir), f"{work}/runs"), f"{work}/runs")
    return history.read()


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far earlier forecasts were from the last one before their instant, by whole hours ahead."""
    latest = _manifest(spark, data_dir).agg(F.max("load_timestamp")).first()[0]
    return accuracy_by_lead(forecast_history(spark, data_dir), F.lit(latest))


def city_day_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """A lasting table of daily figures per city after all runs of the manifest were loaded, renewed only on the days they touched."""
    table, work = _adopt_table(spark, data_dir, "city_day_refresh")
    figures = DailyFigures(spark, f"{work}/figures")
    figures.refresh(table)
    figures.refresh(table, etl.apply_runs(spark, table, *_all_runs(spark, data_dir), f"{work}/runs").days)
    return figures.read()


def country_temp_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature percentiles per country over every trailing week, from lasting daily summaries per city."""
    summaries = TemperatureSummaries(spark, f"{run_folder(spark, 'country_temp_bands')}/summaries")
    summaries.refresh(_stored(spark, data_dir))
    return country_bands(summaries.read(), city_dimension(spark, data_dir))


def rebuild_forecasts_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every landed run in load order into a new, empty table."""
    landing = _landing(spark, data_dir)
    order = etl.load_order(_manifest(spark, data_dir), landing).withColumn("path", F.lit("landing/"))
    work = run_folder(spark, "rebuild")
    table = ForecastTable(spark, f"{work}/forecasts")
    table.create_if_absent()
    etl.apply_runs(spark, table, landing, None, order, work)
    return table.read()


def run_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit counts per landed run, from landing rows to what the upsert would insert or update."""
    work = run_folder(spark, "run_row_counts")
    counts = etl.run_counts(
        _landing(spark, data_dir), _manifest(spark, data_dir), _stored(spark, data_dir), decoded_dir=f"{work}/decoded"
    )
    configure_writes(spark)
    counts.write.partitionBy("batch_id").parquet(f"{work}/audit")
    return spark.read.schema(counts.schema).parquet(f"{work}/audit").select(*counts.columns).drop("malformed")


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored rows as a day-partitioned table; report rows and cities per day."""
    table, _ = _adopt_table(spark, data_dir, "partitioned_write")
    return table.read_with_days().groupBy("forecast_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("city_id").alias("n_cities")
    )


def day_file_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batches, then pack the small files this leaves; report files per day before and after."""
    updates = _updates(spark, data_dir)
    order = etl.load_order(_manifest(spark, data_dir), updates).withColumn("path", F.lit("staging/"))
    table, work = _adopt_table(spark, data_dir, "day_file_compaction")
    etl.apply_runs(spark, table, None, updates, order, work)
    table.day_files().write.parquet(f"{work}/files_before")
    table.compact(f"{work}/compaction")
    before = spark.read.parquet(f"{work}/files_before").select(F.col("forecast_date").alias("day"), F.col("n_files").alias("files_before"))
    after = table.day_files().withColumnRenamed("n_files", "files_after")
    return after.join(before, F.col("forecast_date").eqNullSafe(F.col("day"))).select("forecast_date", "n_rows", "files_before", "files_after")


def dedupe_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the table to one row per key, rewriting only the days that held repeated keys.

    Rows without a key go to a quarantine table; the repaired table does not hold them.
    """
    work = run_folder(spark, "dedupe_forecasts")
    stored = _stored(spark, data_dir)
    configure_writes(spark)
    null_key_rows(stored).select(*TABLE_COLUMNS).write.parquet(f"{work}/quarantine")
    table = ForecastTable(spark, f"{work}/forecasts")
    table.overwrite(without_null_keys(stored))
    keyed = table.read_with_days()
    repeated_days = [
        r[0]
        for r in keyed.groupBy("forecast_date", *KEY_COLUMNS).count().filter(F.col("count") > 1)
        .select("forecast_date").distinct().collect()
    ]
    if repeated_days:
        fixed = latest_per_key(keyed.filter(F.col("forecast_date").isin(repeated_days)).select(*TABLE_COLUMNS))
        fixed_path = f"{work}/deduped"
        with_partition(fixed).write.mode("overwrite").partitionBy("forecast_date").parquet(fixed_path)
        table.publish(fixed_path)
    return table.read()


# ---------------------------------------------------------------- views

# Tables laid out for the views, by session, dataset folder and the time its stored rows last changed.
_BY_DAY: dict[tuple, ForecastTable] = {}


def _by_day(spark, data_dir) -> DataFrame:
    """The stored rows as a day-partitioned table with their ``forecast_date``, laid out once per session."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, "forecasts"))
    status = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(path)
    key = (spark.sparkContext.applicationId, str(path), status.getModificationTime(), status.getLen())
    if key not in _BY_DAY:
        _BY_DAY[key] = _adopt_table(spark, data_dir, "views")[0]
    return _BY_DAY[key].read_with_days()


def daily_avg_temperature_view(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Daily mean temperature per city from seven days before ``as_of`` (default now), with its seven-row moving mean per city name; newest day first within each name."""
    return views.publish("daily_avg_temperature_view", views.daily_avg_temperature(_by_day(spark, data_dir), as_of))


def temp_variation_24h_view(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The three (city id, name) groups with the widest temperature range from 24 hours before ``as_of`` (default now) on."""
    return views.publish("temp_variation_24h_view", views.temp_variation(_by_day(spark, data_dir), as_of))


def high_humidity_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored forecast instant above 90% humidity, oldest first."""
    return views.publish("high_humidity_view", views.high_humidity(_by_day(spark, data_dir)))


def daily_avg_temperature_by_id(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The daily trend view keyed by city id, so cities sharing a name keep separate trends."""
    return views.daily_avg_temperature_by_id(_by_day(spark, data_dir), as_of)


def temp_variation_window(spark: SparkSession, data_dir: str, since=None, until=None, k: int = views.TOP_K) -> DataFrame:
    """Top-k ranges within [since, until); by default the 24 hours after the last recorded load."""
    if since is None:
        since = _manifest(spark, data_dir).agg(F.max("load_timestamp")).first()[0]
    if until is None:
        until = since + dt.timedelta(hours=24)
    return views.temp_variation_window(_by_day(spark, data_dir), since, until, k)


def register_views(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Publish the three views over the dataset's stored table; report each view's row count."""
    names = views.register_views(_by_day(spark, data_dir), as_of)
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("view_name"), "n_rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- stored-table reports

def stored_daily_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperature per city id, name and UTC day over every stored row, no cutoff."""
    return views.daily_avg_by_city(_stored(spark, data_dir)).select(
        "city_id", "city_name", "forecast_date", "n_rows", "avg_temp_celsius"
    )


def daily_trend_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row moving mean of the stored daily means per city name over the whole history."""
    d = views.daily_avg_by_city(_stored(spark, data_dir))
    return views.moving_trend(d, "city_name", ["forecast_date", "city_id"], long_history=True).select(
        "city_id", "city_name", "forecast_date", "avg_temp_celsius", "trend_7"
    )


def city_temp_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest, highest and range of stored temperature per city id and name."""
    return views.temp_ranges(_stored(spark, data_dir)).select(
        "city_id", "city_name", "n_rows", "min_temp_celsius", "max_temp_celsius", "temp_range"
    )


def daily_top3_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the three cities with the widest temperature range that day."""
    return audits.daily_top_ranges(_stored(spark, data_dir), 3)


def high_humidity_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and UTC day, how many stored instants exceed 90% humidity and the highest value."""
    return audits.high_humidity_daily_counts(_stored(spark, data_dir))


def city_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per city and UTC day: temperature extremes and mean, mean humidity, highest precipitation chance."""
    return audits.city_day_summary(_stored(spark, data_dir))


def weather_condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each main weather condition is forecast per city, and its share of the city's rows."""
    return audits.weather_condition_counts(_stored(spark, data_dir))


def city_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names carried by more than one city id, since name-keyed statistics merge such cities."""
    return audits.city_name_collisions(_stored(spark, data_dir))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys stored more than once, with how many distinct rows they hold and their newest load."""
    return audits.duplicate_key_audit(_stored(spark, data_dir))


def null_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows without a forecast instant per city; they never match an upsert and pile up."""
    return audits.null_key_audit(_stored(spark, data_dir))


def stored_metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the per-run stored daily mean disagrees within a day and with the mean recomputed from stored rows."""
    return audits.stored_metric_drift(_stored(spark, data_dir))


def city_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: stored rows, forecast horizon covered and last load."""
    return audits.city_freshness(_stored(spark, data_dir))


def unit_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose Fahrenheit value does not match their Celsius value."""
    return audits.unit_consistency_check(_stored(spark, data_dir))


def unrefreshed_future_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future rows the city's latest load did not rewrite, with their age in hours."""
    return audits.unrefreshed_future_rows(_stored(spark, data_dir))


def forecast_lead_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows by whole hours between load and forecast instant."""
    return audits.forecast_lead_profile(_stored(spark, data_dir))


def approx_temp_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate temperature quartiles and 95th percentile per city (rank error at most 0.01% of n)."""
    return audits.approx_temp_quantiles(_stored(spark, data_dir))


def approx_cities_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct cities with stored forecasts per UTC day (HyperLogLog++, 1% deviation)."""
    return audits.approx_cities_per_day(_stored(spark, data_dir))


def high_humidity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive humid three-hour slots per city."""
    return audits.high_humidity_periods(_stored(spark, data_dir))


def humidity_trend_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-run humidity trend against the trend recomputed from all stored rows of the day."""
    return audits.humidity_trend_drift(_stored(spark, data_dir))


def forecast_slot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing three-hour forecast slots per city between its first and last stored instant."""
    return audits.forecast_slot_gaps(_stored(spark, data_dir))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged batch, how its temperatures would revise the stored ones for the same keys."""
    return audits.forecast_revisions(_stored(spark, data_dir), _updates(spark, data_dir))


# ---------------------------------------------------------------- staged-batch statistics

def city_temp_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of temperature per staged batch and city name: the outlier rule's statistics."""
    return cleaning.group_stats(_updates(spark, data_dir), STAT_GROUPS)


def sigma_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows within three sample deviations of their batch and city-name mean."""
    return cleaning.sigma_filter(_updates(spark, data_dir), STAT_GROUPS)


def sigma_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows the three-sigma rule removes, with their group's statistics and z-score."""
    return cleaning.sigma_outliers(_updates(spark, data_dir), STAT_GROUPS).select(
        "batch_id", "city_id", "city_name", "forecast_timestamp", "temperature_celsius",
        "mean_temp_celsius", "stddev_temp_celsius", "z",
    )


def daily_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperature and feels-like temperature per staged batch, city name and UTC day."""
    return daily.daily_means(_updates(spark, data_dir), STAT_GROUPS)


def humidity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noon minus midnight humidity per staged batch, city name and UTC day."""
    return daily.humidity_trend(_updates(spark, data_dir), STAT_GROUPS)


def enrich_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged row with its batch, city-name and day metrics recomputed."""
    return daily.enrich_daily_metrics(_updates(spark, data_dir), STAT_GROUPS).select(*[f.name for f in UPDATES_SCHEMA.fields])


def humidity_trend_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noon minus midnight humidity per city id and UTC day, recomputed from stored rows."""
    return daily.humidity_trend(_stored(spark, data_dir), ("city_id",))


# ---------------------------------------------------------------- streams

def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after the manifest stream folds in every completed run, in load order."""
    return streams.incremental_refresh(spark, data_dir)


def run_completeness_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each run had dealt with every registry city, or that its time ran out, from replies read as a stream."""
    return completeness.run_completeness_stream(spark, data_dir)


def landing_item_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses decoded into flat items as they arrive, each landing row once."""
    return streams.landing_item_stream(spark, data_dir)


def high_humidity_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows above 90% humidity, emitted as batches arrive."""
    return streams.high_humidity_alert_stream(spark, data_dir)


def fetch_outcome_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of fetch outcomes per run as landing rows arrive."""
    return streams.fetch_outcome_stream(spark, data_dir)
