"""Each report agrees with an independent SQL statement of it, run by DuckDB over the same tables."""

import pytest

from cirrus.operators import audits, cleaning, daily, dedupe, merge, views
from cirrus.plans import jobs, table
from cirrus.streaming import jobs as stream_jobs
from cirrus.sources import landing
from tests.compare import check

CASES = {
    "city_freshness": (jobs.city_freshness, audits.CITY_FRESHNESS_SQL),
    "city_day_summary": (jobs.city_day_summary, audits.CITY_DAY_SUMMARY_SQL),
    "daily_top3_range": (jobs.daily_top3_range, audits.DAILY_TOP3_RANGE_SQL),
    "high_humidity_daily_counts": (jobs.high_humidity_daily_counts, audits.HIGH_HUMIDITY_DAILY_COUNTS_SQL),
    "weather_condition_counts": (jobs.weather_condition_counts, audits.WEATHER_CONDITION_COUNTS_SQL),
    "city_name_collisions": (jobs.city_name_collisions, audits.CITY_NAME_COLLISIONS_SQL),
    "duplicate_key_audit": (jobs.duplicate_key_audit, audits.DUPLICATE_KEY_AUDIT_SQL),
    "null_key_audit": (jobs.null_key_audit, audits.NULL_KEY_AUDIT_SQL),
    "stored_metric_drift": (jobs.stored_metric_drift, audits.STORED_METRIC_DRIFT_SQL),
    "unit_consistency_check": (jobs.unit_consistency_check, audits.UNIT_CONSISTENCY_CHECK_SQL),
    "unrefreshed_future_rows": (jobs.unrefreshed_future_rows, audits.UNREFRESHED_FUTURE_ROWS_SQL),
    "forecast_lead_profile": (jobs.forecast_lead_profile, audits.FORECAST_LEAD_PROFILE_SQL),
    "high_humidity_periods": (jobs.high_humidity_periods, audits.HIGH_HUMIDITY_PERIODS_SQL),
    "forecast_revisions": (jobs.forecast_revisions, audits.FORECAST_REVISIONS_SQL),
    "stored_daily_avg": (jobs.stored_daily_avg, views.DAILY_AVG_BY_CITY_SQL),
    "daily_trend_all_days": (jobs.daily_trend_all_days, views.DAILY_TREND_ALL_DAYS_SQL),
    "city_temp_range": (jobs.city_temp_range, views.CITY_TEMP_RANGE_SQL),
    "high_humidity_view": (jobs.high_humidity_view, views.HIGH_HUMIDITY_SQL),
    "temp_variation_window": (jobs.temp_variation_window, views.TEMP_VARIATION_AFTER_LAST_LOAD_SQL),
    "city_temp_stats": (jobs.city_temp_stats, cleaning.CITY_TEMP_STATS_SQL),
    "sigma_outlier_filter": (jobs.sigma_outlier_filter, cleaning.SIGMA_OUTLIER_FILTER_SQL),
    "sigma_outliers": (jobs.sigma_outliers, cleaning.SIGMA_OUTLIERS_SQL),
    "daily_city_means": (jobs.daily_city_means, daily.DAILY_CITY_MEANS_SQL),
    "humidity_trend": (jobs.humidity_trend, daily.HUMIDITY_TREND_SQL),
    "humidity_trend_stored": (jobs.humidity_trend_stored, daily.HUMIDITY_TREND_STORED_SQL),
    "enrich_daily_metrics": (jobs.enrich_daily_metrics, daily.ENRICH_DAILY_METRICS_SQL),
    "merge_upsert": (jobs.merge_upsert, merge.MERGE_UPSERT_SQL),
    "merge_counts": (jobs.merge_counts, merge.MERGE_COUNTS_SQL),
    "redact_fetch_errors": (jobs.redact_fetch_errors, landing.REDACT_FETCH_ERRORS_SQL),
    "late_landing_rows": (jobs.late_landing_rows, landing.LATE_LANDING_ROWS_SQL),
    "fetch_targets": (jobs.fetch_targets, landing.FETCH_TARGETS_SQL),
    "dedupe_forecasts": (jobs.dedupe_forecasts, dedupe.DEDUPE_FORECASTS_SQL),
    "humidity_trend_drift": (jobs.humidity_trend_drift, audits.HUMIDITY_TREND_DRIFT_SQL),
    "forecast_slot_gaps": (jobs.forecast_slot_gaps, audits.FORECAST_SLOT_GAPS_SQL),
    "partitioned_write": (jobs.partitioned_write, table.PARTITIONED_WRITE_SQL),
    "high_humidity_alert_stream": (jobs.high_humidity_alert_stream, stream_jobs.HIGH_HUMIDITY_ALERTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, dataset):
    import os

    data_dir = os.path.join(data_root, dataset) if os.path.isdir(os.path.join(data_root, dataset)) else os.path.join(
        os.path.dirname(data_root.rstrip("/")), dataset
    )
    job, sql = CASES[name]
    check(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("as_of", ["2026-04-13 06:00:00", "2026-04-15 00:00:00"])
def test_views_at_fixed_instant(spark, sf001, as_of):
    lit = f"TIMESTAMPTZ '{as_of}+00'"
    check(jobs.daily_avg_temperature_view(spark, sf001, as_of), views.DAILY_AVG_TEMPERATURE_SQL.format(as_of=lit), sf001)
    check(jobs.temp_variation_24h_view(spark, sf001, as_of), views.TEMP_VARIATION_SQL.format(as_of=lit), sf001)
    check(
        jobs.daily_avg_temperature_by_id(spark, sf001, as_of),
        views.DAILY_AVG_TEMPERATURE_BY_ID_SQL.format(as_of=lit),
        sf001,
    )
