"""The live ingest over small landed message files built by the test."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import D
from tickforge.plans.bars import refresh_bars
from tickforge.schemas import FEED_MESSAGES
from tickforge.sources.stores import BarStore, TickStore
from tickforge.sources.tables import work_path
from tickforge.streaming.ingest import LiveIngest, read_feed_stream, start_ingest
from tickforge.streaming.startup import start_up

# Made-up feed batches for the test: (time_raw, price text), one landed file per batch.
BATCHES = [
    [(1704128400000, "110.50")],
    [(1704128400000, "999.00"), (1704171599999, "105.00")],
    [(1730611800000, "150.00")],
    [(1704085200000, "101.00")],
]


def _land(spark, batches, bad_every=0):
    root = work_path(spark, "landing")
    seq = 0
    stamp = time.time() - 1000
    for i, batch in enumerate(batches):
        rows = []
        for t, p in batch:
            seq += 1
            rows.append((seq, dt.datetime(2024, 1, 1), "BTC",
                         '{"type":"value","id":"BTC","time":%d,"value":"%s"}' % (t, p)))
            if bad_every:
                seq += 1
                rows.append((seq, dt.datetime(2024, 1, 1), "BTC", "{broken"))
        folder = f"{root}/batch={i:03d}"
        spark.createDataFrame(rows, FEED_MESSAGES).coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (stamp + i, stamp + i))
    return root


def _markets(spark):
    return spark.createDataFrame([("BTC", "btc_ticks", True)], "market_id string, table_name string, run_aggregation boolean")


def _run(spark, handler, landing, checkpoint):
    stream = read_feed_stream(spark, landing, max_files_per_trigger=1).drop("batch")
    query = start_ingest(stream, handler, checkpoint, {"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def test_bar_open_stays_frozen_across_batches(spark):
    landing = _land(spark, BATCHES)
    ticks = TickStore(spark, work_path(spark, "ticks"))
    bars = BarStore(spark, work_path(spark, "bars"))
    handler = LiveIngest(spark, ticks, work_path(spark, "quarantine"), markets=_markets(spark), bars=bars,
                         refresh_every=0, pending_path=work_path(spark, "pending"))
    _run(spark, handler, landing, work_path(spark, "checkpoint"))
    stored = {r["time_raw"]: r["price"] for r in ticks.read().collect()}
    assert stored == {1704128400000: D("110.50"), 1704171599999: D("105.00"),
                      1730611800000: D("150.00"), 1704085200000: D("101.00")}
    day = bars.read().filter((F.col("period_type") == "DAILY") & (F.col("period_date") == dt.date(2024, 1, 1)))
    assert [tuple(r)[3:] for r in day.collect()] == [(D("110.50"), D("110.50"), D("101.00"), D("105.00"))]


def test_restart_after_a_failed_batch_writes_nothing_twice(spark):
    landing = _land(spark, BATCHES, bad_every=1)
    ticks = TickStore(spark, work_path(spark, "ticks"), keep_seq=True)
    quarantine = work_path(spark, "quarantine")
    checkpoint = work_path(spark, "checkpoint")
    handler = LiveIngest(spark, ticks, quarantine)

    def failing(batch, epoch_id):
        handler(batch, epoch_id)
        if epoch_id == 1:
            raise RuntimeError("made-up failure after the batch wrote its rows")

    try:
        _run(spark, failing, landing, checkpoint)
    except Exception:
        pass
    _run(spark, handler, landing, checkpoint)
    rows = ticks.appended(with_extra=True).collect()
    assert sorted((r["time_raw"], r["seq"]) for r in rows) == [
        (1704085200000, 9), (1704128400000, 1), (1704171599999, 5), (1730611800000, 7)]
    rejects = spark.read.parquet(quarantine).collect()
    assert sorted(r["seq"] for r in rejects) == [2, 4, 6, 8, 10]


def test_new_checkpoint_still_refreshes_every_touched_bar(spark):
    ticks = TickStore(spark, work_path(spark, "ticks"))
    bars = BarStore(spark, work_path(spark, "bars"))
    quarantine, pending = work_path(spark, "quarantine"), work_path(spark, "pending")
    for batches in (BATCHES[:2], BATCHES[2:]):
        handler = LiveIngest(spark, ticks, quarantine, markets=_markets(spark), bars=bars, refresh_every=None,
                             pending_path=pending)
        _run(spark, handler, _land(spark, batches), work_path(spark, "checkpoint"))
        handler.refresh()
    days = bars.read().filter(F.col("period_type") == "DAILY").select("period_date").collect()
    assert sorted(r[0] for r in days) == [dt.date(2024, 1, 1), dt.date(2024, 11, 3)]


def test_live_aggregation_follows_the_settings(spark):
    markets = _markets(spark).withColumn("aggregation_function", F.lit("twice"))
    ticks, bars = TickStore(spark, work_path(spark, "ticks")), BarStore(spark, work_path(spark, "bars"))
    settings = dict(markets=markets, bars=bars, refresh_every=None, pending_path=work_path(spark, "pending"), by_setting=True)
    with pytest.raises(ValueError, match="twice"):
        LiveIngest(spark, ticks, work_path(spark, "quarantine"), **settings)

    def twice(ticks, stored, markets):
        return refresh_bars(ticks.withColumn("price", (F.col("price") * 2).cast("decimal(18,2)")), stored, markets)

    handler = LiveIngest(spark, ticks, work_path(spark, "quarantine"), aggregations={"twice": twice}, **settings)
    _run(spark, handler, _land(spark, BATCHES[:1]), work_path(spark, "checkpoint"))
    handler.refresh()
    assert {r["open"] for r in bars.read().collect()} == {D("221.00")}


def test_start_up_goes_live_when_an_archive_is_broken(spark):
    archive = work_path(spark, "archive")
    spark.range(3).write.parquet(archive)  # made up for the test: an archive without tick columns
    markets = _markets(spark).withColumn("archive_path", F.lit(archive))
    ticks, bars = TickStore(spark, work_path(spark, "ticks")), BarStore(spark, work_path(spark, "bars"))
    handler = LiveIngest(spark, ticks, work_path(spark, "quarantine"), markets=markets, bars=bars, refresh_every=0,
                         pending_path=work_path(spark, "pending"))
    stream = read_feed_stream(spark, _land(spark, BATCHES), max_files_per_trigger=1).drop("batch")
    with pytest.warns(UserWarning, match="not loaded"):
        query, report = start_up(handler, stream, work_path(spark, "checkpoint"), trigger={"availableNow": True})
    query.awaitTermination()
    assert [tuple(r) for r in report.collect()] == [("BTC", "failed", 0)]
    assert ticks.read().count() == 4
    assert bars.read().filter(F.col("period_type") == "DAILY").count() == 2
