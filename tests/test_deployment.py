"""A deployment set up from files that these tests make up."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import D, EDGE_TICKS, ticks_df
from tickforge.operators.bars import ohlc
from tickforge.plans.deployment import fresh_start
from tickforge.sources.archive import ArchiveSchemaError, read_archives
from tickforge.sources.stores import BarStore, TickStore
from tickforge.sources.tables import work_path

HISTORY = "date,open,high,low,close\n2023-12-30,90,92,89,91\n2024-01-01,1,2,0.5,1.5\n\n"


def bars_of(store):
    return sorted(map(tuple, store.read().collect()), key=str)


def test_files_become_ticks_and_bars_once(spark, tmp_path):
    folder = tmp_path / "a b+c%20"  # characters that paths escape
    folder.mkdir()
    good = ticks_df(spark, EDGE_TICKS).select(F.lit("x").alias("flags"), F.col("price").cast("double").alias("price"), "time_raw")
    good.write.parquet(str(folder / "good.parquet"))
    good.unionByName(good).select("time_raw", "price").write.parquet(str(folder / "twice.parquet"))
    for market in ("BTC", "OLD"):
        (tmp_path / market).mkdir()
        (tmp_path / market / "daily.csv").write_text(HISTORY)
    names = {"BTC": "good.parquet", "ETH": "good.parquet", "BAD": "twice.parquet", "GONE": "none.parquet", "OLD": None}
    rows = [(m, m != "ETH", None, name and str(folder / name)) for m, name in names.items() if m != "ETH"]
    markets = spark.createDataFrame(rows, "market_id string, run_aggregation boolean, aggregation_function string, archive_path string")
    ticks, bars = TickStore(spark, work_path(spark, "ticks")), BarStore(spark, work_path(spark, "bars"))
    folders = {m: str(tmp_path / m) for m in ("BTC", "OLD", "BAD")}
    with pytest.warns(UserWarning, match="none.parquet"):
        report = fresh_start(ticks, bars, markets, folders)
    assert {r["market_id"]: (r["status"], r["rows_loaded"]) for r in report.collect()} == {
        "BTC": ("loaded", 13), "BAD": ("invalid", 0), "GONE": ("no_archive", 0), "OLD": ("no_archive", 0)}
    first = bars_of(bars)
    by_key = {r[:3]: r[3:] for r in first}
    fresh = {tuple(r)[:3]: tuple(r)[3:] for r in ohlc(ticks_df(spark, EDGE_TICKS)).collect()}
    (day,) = [k for k in fresh if k[1] == "DAILY" and k[2].isoformat() == "2024-01-01"]
    assert by_key[day] == (D("1"), *fresh[day][1:])  # a history bar keeps its open
    assert all(by_key[k] == v for k, v in fresh.items() if k != day)
    assert len(first) == len(fresh) + 3  # one more day of BTC, two of OLD
    with pytest.warns(UserWarning, match="none.parquet"):
        fresh_start(ticks, bars, markets, folders)
    assert bars_of(bars) == first and ticks.read().count() == 13


def test_the_plan_does_not_grow_with_the_markets(spark, tmp_path):
    path = str(tmp_path / "ticks.parquet")
    ticks_df(spark, EDGE_TICKS).select("time_raw", "price").write.parquet(path)
    copies = {}
    for k in range(12):
        os.symlink(path, tmp_path / f"m{k}.parquet")
        copies[f"M{k}"] = str(tmp_path / f"m{k}.parquet")
    read = read_archives(spark, copies)
    assert read._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    assert {(r[0], r[1]) for r in read.groupBy("market_id").count().collect()} == {(m, 13) for m in copies}


def test_an_archive_without_a_needed_column_is_an_error(spark, tmp_path):
    ticks_df(spark, EDGE_TICKS).select("time_raw").write.parquet(str(tmp_path / "a.parquet"))
    with pytest.raises(ArchiveSchemaError, match="price"):
        read_archives(spark, {"BTC": str(tmp_path / "a.parquet")})
