"""Upkeep of the stores: merged files, the same rows, also when it is cut off."""

from pathlib import Path

import pytest

from tests.conftest import EDGE_TICKS, ticks_df
from tickforge.operators.bars import ohlc
from tickforge.sources.stores import BarStore, Commits, TickStore
from tickforge.sources.tables import work_path


def local_files(path):
    return [p for p in Path(path.removeprefix("file:")).rglob("*.parquet")]


def rows(df):
    return sorted(map(tuple, df.collect()))


def filled(spark, **kwargs):
    store = TickStore(spark, work_path(spark, "ticks"), base=ticks_df(spark, [(9, "1")], market="ETH"), **kwargs)
    for k, tick in enumerate(EDGE_TICKS):
        store.append(ticks_df(spark, [tick], market="007" if k % 2 else "BTC"))
    return store


def test_merged_writes_hold_the_same_ticks(spark):
    store = filled(spark)
    before, files, running = rows(store.read()), len(local_files(store.path)), store.read()
    assert store.upkeep(grace=3600) == len(EDGE_TICKS)
    assert rows(store.read()) == before == rows(running)  # a reader from before still finds its files
    assert len(store.replaced_writes()) == len(EDGE_TICKS)
    assert store.upkeep(grace=0) == 0 and rows(store.read()) == before
    assert len(local_files(store.path)) < files and store.replaced_writes() == []
    left = local_files(store.path)
    assert store.upkeep(grace=0) == 0 and local_files(store.path) == left
    store.append(ticks_df(spark, [(5, None)]))
    assert store.upkeep(grace=0) == 2 and rows(store.read()) == sorted([*before, ("BTC", 5, None)])
    assert rows(store.read(months=[202401])) == [r for r in before if 1704067200000 <= r[1] < 1706745600000]


@pytest.mark.parametrize("broken", ["add", "remove_replaced"])
def test_an_upkeep_that_is_cut_off_shows_every_tick_once(spark, monkeypatch, broken):
    store = filled(spark)
    before = rows(store.read())

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Commits, broken, stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            store.upkeep(grace=0)
    assert rows(store.read()) == before
    store.upkeep(grace=0)
    assert rows(store.read()) == before and len(store.commits.current()) == 1


def test_files_of_earlier_jobs_stay_but_no_longer_count(spark):
    earlier = filled(spark)
    before, files = rows(earlier.read()), local_files(earlier.path + "/ticks")
    store = TickStore(spark, earlier.path, base=earlier.base)
    for tick in [(6, "1.00"), (7, "2.00")]:
        assert store.upkeep(grace=0) > 0
        store.append(ticks_df(spark, [tick]))
        before.append(("BTC", tick[0], ticks_df(spark, [tick]).first()["price"]))
        assert rows(store.read()) == sorted(before)
    store.upkeep(grace=0)
    assert rows(store.read()) == sorted(before) and set(files) <= set(local_files(store.path + "/ticks"))
    assert len(store.replaced_writes()) == len(EDGE_TICKS)


def test_superseded_bar_snapshots_go(spark):
    bars = BarStore(spark, work_path(spark, "bars"))
    for count in (3, 7, len(EDGE_TICKS)):
        bars.replace(ohlc(ticks_df(spark, EDGE_TICKS[:count])))
    before, files = bars.read().collect(), len(local_files(bars.path))
    assert bars.upkeep() == 0 and bars.upkeep(grace=0) == 2 and bars.upkeep(grace=0) == 0
    assert bars.read().collect() == before and len(local_files(bars.path)) < files
    assert BarStore(spark, bars.path).latest_version() == 3 and bars.replace(bars.read()) == 4
