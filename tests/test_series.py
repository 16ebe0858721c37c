"""Series, stretches, releases and the resumable sync, on ticks made up for these tests."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import EDGE_TICKS, D, ticks_df
from tickforge.functions.clock import local_day
from tickforge.operators.bars import ohlc
from tickforge.operators.series import chart_ticks, hourly_prices, missing_stretches
from tickforge.operators.volatility import STATISTICS, volatility
from tickforge.plans.bars import refresh_volatility, touched_periods
from tickforge.plans.resume import ResumableSync
from tickforge.plans.series import ArchiveReleases, known_ticks, repair_outages
from tickforge.sources.export import read_export
from tickforge.sources.stores import TickStore
from tickforge.sources.tables import work_path

HOUR = 3_600_000


def bag(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_hourly_prices_have_no_gap_and_end_together(spark):
    ticks = ticks_df(spark, [(-HOUR - 1, "5"), (1, "1"), (HOUR, "2"), (HOUR + 1, None)]).union(
        ticks_df(spark, [(3 * HOUR + 5, "-7")], "LATE"))
    assert bag(hourly_prices(ticks)) == sorted(
        [("BTC", -HOUR, D("5.00"), 1), ("BTC", 0, D("5.00"), HOUR + 1),
         *[("BTC", k * HOUR, D("2.00"), (k - 1) * HOUR) for k in (1, 2, 3)]], key=str)
    assert hourly_prices(ticks_df(spark, [(5, None)])).count() == 0


def test_chart_ticks_keep_every_bar_and_are_final(spark):
    rng = random.Random(2)
    rows = [(1704085200000 + t, rng.choice([None, "-1", "0", "2.50", "9999999999999999.99"])) for t in rng.sample(range(4 * 86_400_000), 300)]
    for ticks in (ticks_df(spark, rows), ticks_df(spark, EDGE_TICKS)):
        kept = chart_ticks(ticks)
        assert bag(ohlc(kept)) == bag(ohlc(ticks))
        assert bag(chart_ticks(kept)) == bag(kept)
        assert kept.groupBy(local_day("time_raw")).count().agg(F.max("count")).first()[0] <= 4


def test_stretches_cross_slices_and_are_filled_once(spark):
    rng = random.Random(3)
    times = rng.sample(range(0, 9000), 120)
    local, missing = sorted(times[:30]), sorted(times[30:])
    expected = defaultdict(list)
    for t in missing:
        expected[max((x for x in local if x < t), default=None), min((x for x in local if x > t), default=None)].append(t)
    expected = sorted([("BTC", min(v), max(v), len(v), *k) for k, v in expected.items()], key=str)
    stored, lacking = ticks_df(spark, [(t, None) for t in local]), ticks_df(spark, [(t, "1") for t in missing])
    for slice_ms in (100, 2500, HOUR):
        assert bag(missing_stretches(stored, lacking, slice_ms)) == expected
    store = TickStore(spark, work_path(spark, "ticks"), base=stored)
    assert bag(repair_outages(store, lacking.union(stored))) == expected
    assert repair_outages(store, lacking).count() == 0 and store.read().count() == 120


def test_the_next_release_starts_from_the_last_one(spark):
    local, remote = ticks_df(spark, [(1, None), (2, "2")]), ticks_df(spark, [(1, "9"), (3, None)])
    archived = ticks_df(spark, [(3, "9"), (4, None), (4, "5"), (4, "4"), (None, "1")])
    releases = ArchiveReleases(spark, work_path(spark, "releases"))
    assert releases.current() is None
    first = read_export(spark, releases.publish(known_ticks(local, remote, archived)))
    assert bag(first) == bag(ticks_df(spark, [(1, None), (2, "2"), (3, None), (4, "4")]))
    second = releases.publish(known_ticks(local, remote, first))
    assert releases.current() == second and bag(read_export(spark, second)) == bag(first)


class _Failing(TickStore):
    """Stops once after a write, as if the job had been killed before it could note the days as done."""

    writes = 0

    def append(self, ticks):
        super().append(ticks)
        self.writes += 1
        if self.writes == 2:
            raise RuntimeError("made-up failure")


def test_a_sync_cut_off_after_a_write_goes_on_without_doubling_ticks(spark):
    source = ticks_df(spark, EDGE_TICKS)
    store = _Failing(spark, work_path(spark, "ticks"), base=ticks_df(spark, EDGE_TICKS[3:5]))
    ranges, path = spark.createDataFrame([(0, 2**42)], "start_ms bigint, end_ms bigint"), work_path(spark, "sync")
    with pytest.raises(RuntimeError, match="made-up"):
        ResumableSync(store, source, ranges, path, days_at_once=2).run()
    days = source.select(local_day("time_raw")).distinct().count()
    assert ResumableSync(store, source, ranges, path, days_at_once=2).run() == days - 2
    record = ResumableSync(store, source, ranges, path).record()
    assert bag(store.read()) == bag(source)
    assert record.agg(F.sum("fetched"), F.sum("inserted")).first()[:] == (len(EDGE_TICKS), len(EDGE_TICKS) - 2)
    before = bag(record)
    assert [r[3] for r in record.orderBy("day").collect()] == [1, 1] + [2] * (days - 2)
    assert ResumableSync(store, source, ranges, path).run() == 0 and bag(record) == before


def test_volatility_equals_a_plain_walk_over_the_ticks(spark):
    rng = random.Random(5)
    rows = [(1704085200000 + t, rng.choice([None, "0", "2.50", "3", "70.25"])) for t in rng.sample(range(40 * 86_400_000), 200)]
    ticks = ticks_df(spark, rows)
    periods = touched_periods(ticks).select("period_type", "period_date").distinct().collect()
    days = {r[0]: r[1] for r in ticks.select("time_raw", local_day("time_raw")).collect()}
    expected = {}
    for kind, start in periods:
        def begin(day):
            return {"DAILY": day, "WEEKLY": day.fromordinal(day.toordinal() - day.weekday()), "MONTHLY": day.replace(day=1)}[kind]
        own = sorted((t, float(p)) for t, p in rows if p not in (None, "0") and begin(days[t]) == start)
        if own:
            steps = list(zip(own, own[1:]))
            area = sum(a[1] * (b[0] - a[0]) for a, b in steps)
            expected[kind, start] = (len(own), area / (own[-1][0] - own[0][0]) if steps else own[0][1],
                                     math.sqrt(sum(math.log(b[1] / a[1]) ** 2 for a, b in steps)))
    whole = {(r[1], r[2]): tuple(r)[3:] for r in volatility(ticks).collect()}
    assert whole.keys() == expected.keys()
    assert all(whole[k] == pytest.approx(expected[k], rel=1e-9, abs=1e-12) for k in expected)
    # Half of the ticks first, then the periods that the others touch.
    early, late = ticks_df(spark, rows[:190]), ticks_df(spark, rows[190:])
    merged = refresh_volatility(ticks, volatility(early), touched_periods(late))
    assert {(r[1], r[2]): r[3] for r in merged.collect()} == {k: v[0] for k, v in whole.items()}
    assert merged.columns == spark.createDataFrame([], STATISTICS).columns
