"""Queries compared with their reference SQL run by DuckDB over the same tables."""

import os
from collections import Counter

import duckdb
import pytest

from tickforge.plans import archive, bars, deployment, history, reconcile, resume, series, sync, ticks

TABLES = ["markets", "archive_ticks", "remote_ticks", "local_ticks", "stored_bars", "bar_history", "day_requests"]

CASES = [
    ("archive_scan", archive.archive_scan, archive.ARCHIVE_SCAN_SQL),
    ("archive_key_check", archive.archive_key_check, archive.ARCHIVE_KEY_CHECK_SQL),
    ("bootstrap_report", archive.bootstrap_report, archive.BOOTSTRAP_REPORT_SQL),
    ("archive_bootstrap", archive.archive_bootstrap, archive.ARCHIVE_BOOTSTRAP_SQL),
    ("archive_bars", archive.archive_bars, archive.ARCHIVE_BARS_SQL),
    ("has_ticks", ticks.has_ticks, ticks.HAS_TICKS_SQL),
    ("local_wall_clock", ticks.local_wall_clock, ticks.LOCAL_WALL_CLOCK_SQL),
    ("period_buckets", ticks.period_buckets, ticks.PERIOD_BUCKETS_SQL),
    ("first_last_price", ticks.first_last_price, ticks.FIRST_LAST_PRICE_SQL),
    ("tick_inventory", ticks.tick_inventory, ticks.TICK_INVENTORY_SQL),
    ("last_tick_per_market", ticks.last_tick_per_market, ticks.LAST_TICK_PER_MARKET_SQL),
    ("day_bounds", ticks.day_bounds, ticks.DAY_BOUNDS_SQL),
    ("ohlc_bars", bars.ohlc_bars, bars.OHLC_BARS_SQL),
    ("ohlc_daily", bars.ohlc_daily, bars.OHLC_DAILY_SQL),
    ("bar_upsert", bars.bar_upsert, bars.BAR_UPSERT_SQL),
    ("bar_refresh", bars.bar_refresh, bars.BAR_REFRESH_SQL),
    ("pluggable_aggregation", bars.pluggable_aggregation, bars.BAR_REFRESH_SQL),
    ("bar_rebuild_diff", bars.bar_rebuild_diff, bars.BAR_REBUILD_DIFF_SQL),
    ("bar_table_validation", bars.bar_table_validation, bars.BAR_TABLE_VALIDATION_SQL),
    ("price_conflicts", reconcile.price_conflicts, reconcile.PRICE_CONFLICTS_SQL),
    ("remote_local_reconcile", reconcile.remote_local_reconcile, reconcile.REMOTE_LOCAL_RECONCILE_SQL),
    ("changed_day_reconcile", reconcile.changed_day_reconcile, reconcile.REMOTE_LOCAL_RECONCILE_SQL),
    ("migration_report", reconcile.migration_report, reconcile.MIGRATION_REPORT_SQL),
    ("tick_migration", reconcile.tick_migration, reconcile.TICK_MIGRATION_SQL),
    ("bar_history_import", history.bar_history_import, history.BAR_HISTORY_IMPORT_SQL),
    ("bar_history_rejects", history.bar_history_rejects, history.BAR_HISTORY_REJECTS_SQL),
    ("history_then_refresh", history.history_then_refresh, history.HISTORY_THEN_REFRESH_SQL),
    ("ohlc_backfill", deployment.ohlc_backfill_from_history_and_ticks, deployment.OHLC_BACKFILL_SQL),
    ("expand_day_requests", sync.expand_day_requests, sync.EXPAND_DAY_REQUESTS_SQL),
    ("day_request_errors", sync.day_request_errors, sync.DAY_REQUEST_ERRORS_SQL),
    ("filter_ranges", sync.filter_ranges, sync.FILTER_RANGES_SQL),
    ("request_tick_counts", sync.request_tick_counts, sync.REQUEST_TICK_COUNTS_SQL),
    ("day_sync", sync.day_sync, sync.DAY_SYNC_SQL),
    ("sync_report", sync.sync_report, sync.SYNC_REPORT_SQL),
    ("sync_touched_days", sync.sync_touched_days, sync.SYNC_TOUCHED_DAYS_SQL),
    ("sync_then_refresh", sync.sync_then_refresh, sync.SYNC_THEN_REFRESH_SQL),
    ("hourly_price_series", series.hourly_price_series, series.HOURLY_PRICE_SERIES_SQL),
    ("chart_history", series.chart_history, series.CHART_HISTORY_SQL),
    ("outage_repair", series.outage_repair, series.OUTAGE_REPAIR_SQL),
    ("archive_release", series.archive_release, series.ARCHIVE_RELEASE_SQL),
    ("resumed_days", lambda spark, folder: resume.resumable_day_sync(spark, folder).drop("finished_in"), resume.SYNCED_DAYS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, tables, name, job, sql):
    folder, con = tables
    ours = Counter(tuple(r) for r in job(spark, folder).collect())
    ref = Counter(tuple(r) for r in con.execute(sql).fetchall())
    assert ours == ref
