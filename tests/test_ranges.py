import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import EDGE_TICKS, ticks_df
from tickforge.operators import ranges as rg
from tickforge.plans.sync import ticks_per_request

# (spec, ranges, edge ticks kept) with today fixed at 2024-01-01.
CASES = [
    ("2024-01-01", [(1704085200000, 1704171600000)], 4),
    ("2024-1-1", [(1704085200000, 1704171600000)], 4),
    ("TODAY", [(1704085200000, 1704171600000)], 4),
    ("today:2024-01-31", [(1704085200000, 1706763600000)], 5),
    ("2024-01-01, ,2024-01-01:2024-01-31", [(1704085200000, 1704171600000), (1704085200000, 1706763600000)], 5),
    ("2024-03-10", [(1710046800000, 1710129600000)], 2),
    ("2024-11-03", [(1730606400000, 1730696400000)], 3),
    ("2024-01-02:2024-01-01", [(1704171600000, 1704171600000)], 0),
    (" 2024-01-01\t", [(1704085200000, 1704171600000)], 4),
    (None, [(1704085200000, 1704171600000)], 4),
    ("", [(1704085200000, 1704171600000)], 4),
]
ERRORS = [
    ("2024-01-03:2024-01-01", "start_after_end"),
    ("2024-02-30", "bad_date"),
    ("01/02/2024", "bad_date"),
    (",", "no_dates"),
    (" , ", "no_dates"),
    ("2024-05-06:2024-05-07:2024-05-08", "bad_date"),
    ("2024-1-1:", "bad_date"),
    ("2024-05-06T10:00", "bad_date"),
    ("2024-13-01, 2025-02-18:2025-02-17", "bad_date"),
    ("2025-02-18:2025-02-16, 2024-13-01", "start_after_end"),
    ("yesterday", "bad_date"),
]


def requests_df(spark, specs):
    return spark.createDataFrame([(i, s) for i, s in enumerate(specs)], "request_id long, spec string")


def today():
    return F.lit(dt.date(2024, 1, 1))


def test_day_requests_expand_to_half_open_new_york_ranges(spark):
    reqs = requests_df(spark, [c[0] for c in CASES])
    got = {}
    for r in rg.expand_day_requests(reqs, today=today()).collect():
        got.setdefault(r["request_id"], []).append((r["part_no"], r["start_ms"], r["end_ms"]))
    for i, (_, expected, _) in enumerate(CASES):
        assert [(s, e) for _, s, e in sorted(got[i])] == expected, CASES[i][0]
        assert [p for p, _, _ in sorted(got[i])] == list(range(1, len(expected) + 1))


def test_bad_requests_report_the_first_failing_part(spark):
    reqs = requests_df(spark, [e[0] for e in ERRORS])
    got = {r["request_id"]: r["error"] for r in rg.day_request_errors(reqs, today=today()).collect()}
    assert got == {i: e for i, (_, e) in enumerate(ERRORS)}
    assert rg.expand_day_requests(reqs, today=today()).count() == 0


@pytest.mark.parametrize("spec_index", range(len(CASES)))
def test_filter_ranges_keeps_each_tick_once(spark, spec_index):
    spec, expected, kept = CASES[spec_index]
    ranges = rg.expand_day_requests(requests_df(spark, [spec]), today=today())
    assert rg.filter_ranges(ticks_df(spark, EDGE_TICKS), ranges).count() == kept


def test_many_overlapping_ranges_keep_each_tick_once(spark):
    specs = [c[0] for c in CASES] + [f"2024-01-{d:02d}" for d in range(1, 29)] + ["2023-12-31:2024-11-30"]
    ranges = rg.expand_day_requests(requests_df(spark, specs), today=today())
    kept = sorted(r["time_raw"] for r in rg.filter_ranges(ticks_df(spark, EDGE_TICKS), ranges).collect())
    assert kept == sorted(t for t, _ in EDGE_TICKS)


def test_a_request_over_all_years_stays_a_few_rows(spark):
    reqs = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 17, 0), "0001-01-01:9999-12-30, 2024-01-01:2024-01-31"),
         (2, dt.datetime(2024, 1, 1, 17, 0), "2025-01-01:2030-01-01"),
         (3, dt.datetime(2024, 1, 1, 17, 0), "2024-01-01:2024-01-31, 2024-01-01, 2024-01-31:2024-02-01")],
        "request_id long, requested_at timestamp, spec string",
    )
    spans = rg.disjoint_days(rg.expand_day_parts(rg.resolve_day_requests(reqs)))
    assert spans.count() == 4
    got = {r["request_id"]: r["ticks"] for r in ticks_per_request(ticks_df(spark, EDGE_TICKS), reqs).collect()}
    assert got == {1: len(EDGE_TICKS), 2: 0, 3: 7}


def test_day_bounds_cover_23_24_and_25_hour_days(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 3, 10),), (dt.date(2024, 11, 3),)], "day date")
    got = {r["day"].isoformat(): (r["start_ms"], r["end_ms"], r["hours"]) for r in rg.with_day_bounds(days).collect()}
    assert got == {
        "2024-01-01": (1704085200000, 1704171600000, 24),
        "2024-03-10": (1710046800000, 1710129600000, 23),
        "2024-11-03": (1730606400000, 1730696400000, 25),
    }


def test_ticks_per_request_counts_each_tick_once(spark):
    reqs = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 1, 17, 0), s) for i, s in enumerate(c[0] for c in CASES)],
        "request_id long, requested_at timestamp, spec string",
    )
    got = {r["request_id"]: r["ticks"] for r in ticks_per_request(ticks_df(spark, EDGE_TICKS), reqs).collect()}
    assert got == {i: c[2] for i, c in enumerate(CASES)}


def test_ranges_years_apart_do_not_read_the_years_between(spark, monkeypatch):
    day = 86_400_000
    starts = [k * 400 * day for k in range(9)]
    ranges = spark.createDataFrame([(s + 5, s + day + 5) for s in starts] + [(starts[0], starts[0] + 20 * day)], "start_ms long, end_ms long")
    times = sorted({s + d for s in starts for d in (0, 4, 5, day, day + 4, day + 5, 19 * day, 20 * day)})
    kept = [t for t in times if any(s + 5 <= t < s + day + 5 for s in starts) or t < 20 * day]
    for most in (64, 2):
        monkeypatch.setattr(rg, "_MOST_SPANS", most)
        spans = rg._spans(rg._bucketed(rg.merge_ranges(ranges)))
        assert len(spans) == min(most, len(starts)) and spans[0][0] == 0 and spans[-1][1] == starts[-1] + day + 5
        found = rg.filter_ranges(ticks_df(spark, [(t, "1") for t in times]), ranges)
        assert sorted(r["time_raw"] for r in found.collect()) == kept
