import datetime as dt
import re

from pyspark.sql import functions as F

from tests.conftest import D, EDGE_TICKS, ticks_df
from tickforge.operators import merge
from tickforge.operators.bars import ohlc
from tickforge.operators.merge import insert_if_absent, upsert_bars
from tickforge.plans.bars import refresh_bars, refresh_periods, refresh_touched, touched_periods
from tickforge.plans.feed import duplicate_tick_conflicts

BARS_SCHEMA = ("market_id string, period_type string, period_date date, open decimal(18,2), "
               "high decimal(18,2), low decimal(18,2), close decimal(18,2)")


def bars_df(spark, rows):
    return spark.createDataFrame(
        [("BTC", "DAILY", dt.date.fromisoformat(d), D(o), D(h), D(lo), D(c)) for d, o, h, lo, c in rows],
        BARS_SCHEMA,
    )


def test_first_write_wins_and_stored_ticks_never_change(spark):
    stored = ticks_df(spark, [(1, "10.00")])
    incoming = spark.createDataFrame(
        [(1, "BTC", 1, D("99.00")), (2, "BTC", 2, D("21.00")), (3, "BTC", 2, D("20.00")),
         (4, "BTC", 3, None), (5, "BTC", 3, D("30.00"))],
        "seq long, market_id string, time_raw bigint, price decimal(18,2)",
    )
    new = insert_if_absent(stored, incoming).collect()
    assert sorted((r["time_raw"], r["price"], r["seq"]) for r in new) == [(2, D("21.00"), 2), (3, None, 4)]
    after = stored.unionByName(insert_if_absent(stored, incoming).select("market_id", "time_raw", "price"))
    assert insert_if_absent(after, incoming).count() == 0


def test_upsert_keeps_open_and_replaces_the_rest(spark):
    fresh = ohlc(ticks_df(spark, EDGE_TICKS[:6]), ("DAILY",))
    stored = bars_df(spark, [
        ("2023-12-30", "90", "92", "89", "91"),
        ("2024-01-01", "200", "210", "80", "205"),
        ("2024-01-31", None, "1", "1", "1"),
    ])
    got = {r["period_date"].isoformat(): (r["open"], r["high"], r["low"], r["close"])
           for r in upsert_bars(stored, fresh).collect()}
    assert got == {
        "2023-12-30": (D("90"), D("92"), D("89"), D("91")),
        "2023-12-31": (D("100"), D("100"), D("100"), D("100")),
        "2024-01-01": (D("200"), D("110.50"), D("95.25"), D("105")),
        "2024-01-31": (None, D("120"), D("120"), D("120")),
    }


def test_refresh_is_idempotent(spark):
    ticks = ticks_df(spark, EDGE_TICKS)
    stored = bars_df(spark, [("2024-01-01", "200", "210", "80", "205")])
    once = refresh_bars(ticks, stored)
    twice = refresh_bars(ticks, once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_incremental_refresh_equals_full_refresh_of_touched_periods(spark):
    base = ticks_df(spark, EDGE_TICKS[:8])
    late = ticks_df(spark, EDGE_TICKS[8:])
    stored = refresh_bars(base, bars_df(spark, []))
    all_ticks = base.unionByName(late)
    incremental = refresh_periods(all_ticks, stored, touched_periods(late))
    full = refresh_bars(all_ticks, stored)
    assert sorted(map(tuple, incremental.collect())) == sorted(map(tuple, full.collect()))


def test_touched_refresh_covers_the_first_hours_of_year_one(spark):
    from tickforge.sources.stores import BarStore, TickStore
    from tickforge.sources.tables import work_path

    first = ticks_df(spark, [(-62135596800000, "1.00"), (-62135596799999, "3.00")])
    ticks = TickStore(spark, work_path(spark, "ticks"), base=ticks_df(spark, EDGE_TICKS))
    ticks.append(first)
    bars = BarStore(spark, work_path(spark, "bars"))
    refresh_touched(ticks, bars, touched_periods(first))
    # Dates before year 1 have no Python value, so the bars are compared as text.
    got = bars.read().selectExpr("period_type", "string(open)", "string(high)", "string(low)", "string(close)").collect()
    assert sorted(map(tuple, got)) == [(p, "1.00", "3.00", "1.00", "3.00") for p in ("DAILY", "MONTHLY", "WEEKLY")]


def test_store_reads_only_the_months_asked_for(spark):
    from tests.test_plans import plan_text
    from tickforge.sources.stores import TickStore, months_of
    from tickforge.sources.tables import work_path

    ticks = TickStore(spark, work_path(spark, "ticks"))
    ticks.append(ticks_df(spark, EDGE_TICKS))
    incoming = ticks_df(spark, [(-62135596800000, "1.00"), (1710054000000, "2.00")])
    assert months_of(incoming) == [101, 202403]
    found = ticks.read(months_of(incoming))
    assert sorted(r["time_raw"] for r in found.collect()) == [1710053999999, 1710054000000]
    assert re.search(r"PushedFilters: \[In\(month, \[101,202403\]\)", plan_text(found))


def test_unknown_aggregation_name_fails(spark):
    import pytest
    from tickforge.plans.bars import refresh_by_settings
    markets = spark.createDataFrame([("BTC", True, "no_such_refresh")],
                                    "market_id string, run_aggregation boolean, aggregation_function string")
    with pytest.raises(ValueError):
        refresh_by_settings(ticks_df(spark, EDGE_TICKS), bars_df(spark, []), markets)


def test_failed_bar_write_leaves_the_previous_table(spark):
    import pytest
    from pyspark.sql import functions as F

    from tickforge.sources.stores import BarStore
    from tickforge.sources.tables import work_path

    store = BarStore(spark, work_path(spark, "bars"))
    good = ohlc(ticks_df(spark, EDGE_TICKS))
    store.replace(good)
    before = sorted(map(tuple, store.read().collect()))
    # A made-up failure while the next snapshot is being written.
    failing = good.withColumn("open", F.when(F.col("high").isNotNull(), F.raise_error(F.lit("made-up failure")))
                              .otherwise(F.col("open")).cast("decimal(18,2)"))
    with pytest.raises(Exception):
        store.replace(failing)
    assert sorted(map(tuple, store.read().collect())) == before
    store.replace(good)
    assert sorted(map(tuple, store.read().collect())) == before


def test_failed_tick_append_adds_nothing(spark):
    import pytest
    from pyspark.sql import functions as F

    from tickforge.sources.stores import TickStore
    from tickforge.sources.tables import work_path

    store = TickStore(spark, work_path(spark, "ticks"), base=ticks_df(spark, EDGE_TICKS[:3]))
    incoming = ticks_df(spark, EDGE_TICKS[3:])
    # A made-up failure in one row while the append job runs.
    failing = incoming.withColumn("price", F.when(F.col("time_raw") == EDGE_TICKS[5][0],
                                                  F.raise_error(F.lit("made-up failure")))
                                  .otherwise(F.col("price")).cast("decimal(18,2)"))
    with pytest.raises(Exception):
        store.append(failing)
    assert store.read().count() == 3
    store.append(incoming)
    assert store.read().count() == len(EDGE_TICKS)


def rows_by_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_conflicts_of_a_large_feed_are_found_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge, "TASK_ROWS", 100)
    # Made up for the test: each key is sent twice, with another price.
    message = """concat('{"type":"value","id":"BTC","time":', 1700000000000 + id div 2, ',"value":"', id, '"}')"""
    feed = spark.range(4000).selectExpr(
        "id AS seq", "timestamp'2024-01-01' AS received_at", "'BTC' AS subscription", f"{message} AS message")
    feed.write.parquet(str(tmp_path / "feed_messages.parquet"))
    found = rows_by_task(duplicate_tick_conflicts(spark, str(tmp_path)))
    assert sum(found) == 2000 and max(found) <= 100


def test_many_ticks_are_inserted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(merge, "TASK_ROWS", 100)
    market = "if(id % 8 < 4, 'BTC', 'ETH') AS market_id"
    stored = spark.range(0, 4000, 4).selectExpr(market, "id AS time_raw", "0.00BD AS price")
    incoming = spark.range(4000).selectExpr("id AS seq", market, "id AS time_raw", "1.00BD AS price")
    found = rows_by_task(insert_if_absent(stored, incoming, rows=5000))
    assert sum(found) == 3000 and max(found) <= 100
