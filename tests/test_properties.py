"""Properties over generated ticks: bars equal a plain-Python rebuild, merges are idempotent."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import brute
from tickforge.operators.bars import ohlc
from tickforge.operators.ranges import filter_ranges
from tickforge.plans.reconcile import migrate
from tickforge.plans.sync import sync_days
from tickforge.sources.stores import TickStore
from tickforge.sources.tables import work_path

# Instants around the 2024 New York clock changes and a year end.
ANCHORS = [1704085200000, 1710054000000, 1730611800000]
HOUR = 3_600_000

tick = st.tuples(
    st.sampled_from(["A-IX", "B-IX", "7"]),
    st.sampled_from(ANCHORS).flatmap(lambda a: st.integers(a - 30 * HOUR, a + 30 * HOUR)),
    st.one_of(st.none(), st.decimals(min_value=-1000, max_value=100000, places=2, allow_nan=False)),
)
ticks_st = st.lists(tick, min_size=1, max_size=40, unique_by=lambda t: (t[0], t[1]))

SCHEMA = "market_id string, time_raw bigint, price decimal(18,2)"
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(ticks_st)
def test_bars_equal_a_plain_rebuild(spark, rows):
    got = {(r["market_id"], r["period_type"], r["period_date"]): (r["open"], r["high"], r["low"], r["close"])
           for r in ohlc(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert got == brute.bars(rows)


@SLOW
@given(ticks_st, ticks_st)
def test_sync_and_migration_are_idempotent(spark, stored_rows, source_rows):
    stored = spark.createDataFrame(stored_rows, SCHEMA)
    source = spark.createDataFrame(source_rows, SCHEMA)
    everything = spark.createDataFrame([(min(ANCHORS) - 40 * HOUR, max(ANCHORS) + 40 * HOUR)],
                                       "start_ms long, end_ms long")
    store = TickStore(spark, work_path(spark, "ticks"), base=stored)
    sync_days(store, source, everything)
    first = sorted(map(tuple, store.read().collect()))
    again = sync_days(store, source, everything)
    assert again.filter("NOT present").count() == 0
    assert migrate(store, source).count() == 0
    assert sorted(map(tuple, store.read().collect())) == first
    keys = {(m, t) for m, t, _ in stored_rows}
    expected = sorted(stored_rows + [r for r in source_rows if (r[0], r[1]) not in keys],
                      key=lambda r: (r[0], r[1]))
    assert sorted(first, key=lambda r: (r[0], r[1])) == [(m, t, None if p is None else Decimal(p))
                                                           for m, t, p in expected]


@SLOW
@given(ticks_st, st.lists(st.tuples(st.integers(-40, 40), st.integers(0, 30)), min_size=1, max_size=6))
def test_range_filter_keeps_each_tick_once(spark, rows, spans):
    base = ANCHORS[0]
    ranges = [(base + a * HOUR, base + (a + n) * HOUR) for a, n in spans]
    df = filter_ranges(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(ranges, "start_ms long, end_ms long"))
    got = sorted((r["market_id"], r["time_raw"]) for r in df.collect())
    assert got == sorted((m, t) for m, t, _ in rows if any(s <= t < e for s, e in ranges))


day_text = st.one_of(
    st.sampled_from(["today", "TODAY", "ToDay", "", "yesterday", "2024-02-30", "2023-02-29", "2024-13-01",
                     "01/02/2024", "2024-05-06T10:00", "02024-1-1"]),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(2023, 2025), st.integers(1, 12), st.integers(1, 31)),
    st.builds(lambda y, m, d: f"{y}-{m:02d}-{d:02d}", st.integers(2023, 2025), st.integers(1, 12), st.integers(1, 28)),
)
space = st.sampled_from(["", " ", "\t", " ", "　", "  "])
part = st.one_of(
    st.builds(lambda a, s1, s2: s1 + a + s2, day_text, space, space),
    st.builds(lambda a, b, s1, s2, s3: s1 + a + s2 + ":" + s3 + b, day_text, day_text, space, space, space),
    st.builds(lambda a, b, c: f"{a}:{b}:{c}", day_text, day_text, day_text),
)
spec_st = st.one_of(st.none(), st.lists(part, min_size=1, max_size=4).map(",".join))


@SLOW
@given(st.lists(spec_st, min_size=1, max_size=8))
def test_day_requests_match_a_plain_parser(spark, specs):
    import datetime as dt

    from pyspark.sql import functions as F

    from tickforge.operators import ranges as rg

    today = dt.date(2024, 3, 10)
    reqs = spark.createDataFrame(list(enumerate(specs)), "request_id long, spec string")
    got_parts = {(r["request_id"], r["part_no"]): (r["start_ms"], r["end_ms"])
                 for r in rg.expand_day_requests(reqs, today=F.lit(today)).collect()}
    got_errors = {r["request_id"]: r["error"] for r in rg.day_request_errors(reqs, today=F.lit(today)).collect()}
    parts, errors = {}, {}
    for i, spec in enumerate(specs):
        err, ps = brute.expand(spec, today)
        if err:
            errors[i] = err
        for n, (_, _, s, e) in enumerate(ps, 1):
            parts[(i, n)] = (s, e)
    assert got_errors == errors
    assert got_parts == parts
