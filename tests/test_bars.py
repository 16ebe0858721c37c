import datetime as dt

import pytest

from tests.conftest import D, EDGE_TICKS, ticks_df
from tickforge.operators.bars import first_last_price, ohlc, with_local_time, with_periods

EXPECTED_BARS = {
    ("DAILY", "2023-12-31"): ("100.00", "100.00", "100.00", "100.00"),
    ("DAILY", "2024-01-01"): ("101.00", "110.50", "95.25", "105.00"),
    ("DAILY", "2024-01-31"): ("120.00", "120.00", "120.00", "120.00"),
    ("DAILY", "2024-02-01"): (None, "130.00", "130.00", "130.00"),
    ("DAILY", "2024-03-10"): ("140.00", "141.00", "140.00", "141.00"),
    ("DAILY", "2024-11-03"): ("151.00", "152.00", "150.00", "152.00"),
    ("WEEKLY", "2023-12-25"): ("100.00", "100.00", "100.00", "100.00"),
    ("WEEKLY", "2024-01-01"): ("101.00", "110.50", "95.25", "105.00"),
    ("WEEKLY", "2024-01-29"): ("120.00", "130.00", "120.00", "130.00"),
    ("WEEKLY", "2024-03-04"): ("140.00", "141.00", "140.00", "141.00"),
    ("WEEKLY", "2024-10-28"): ("151.00", "152.00", "150.00", "152.00"),
    ("MONTHLY", "2023-12-01"): ("100.00", "100.00", "100.00", "100.00"),
    ("MONTHLY", "2024-01-01"): ("101.00", "120.00", "95.25", "120.00"),
    ("MONTHLY", "2024-02-01"): (None, "130.00", "130.00", "130.00"),
    ("MONTHLY", "2024-03-01"): ("140.00", "141.00", "140.00", "141.00"),
    ("MONTHLY", "2024-11-01"): ("151.00", "152.00", "150.00", "152.00"),
}


def as_map(rows):
    return {
        (r["period_type"], r["period_date"].isoformat()): (r["open"], r["high"], r["low"], r["close"]) for r in rows
    }


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_bars_follow_new_york_wall_clock_in_any_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = ohlc(ticks_df(spark, EDGE_TICKS)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = {k: tuple(D(x) for x in v) for k, v in EXPECTED_BARS.items()}
    assert as_map(rows) == expected


def test_wall_clock_keeps_milliseconds_and_daylight_time(spark):
    rows = with_local_time(ticks_df(spark, EDGE_TICKS)).collect()
    got = {r["time_raw"]: r["time_est"] for r in rows}
    assert got[1704085199999] == dt.datetime(2023, 12, 31, 23, 59, 59, 999000)
    assert got[1710054000000] == dt.datetime(2024, 3, 10, 3, 0, 0)
    assert got[1730614500000] == dt.datetime(2024, 11, 3, 1, 15, 0)
    assert got[1730611800000] == got[1730615400000] == dt.datetime(2024, 11, 3, 1, 30, 0)


def test_periods_use_local_day_monday_week_and_month(spark):
    rows = {r["time_raw"]: r for r in with_periods(ticks_df(spark, EDGE_TICKS)).collect()}
    late = rows[1704171599999]
    assert late["day"] == dt.date(2024, 1, 1)
    spanning = rows[1706810400000]
    assert spanning["week"] == dt.date(2024, 1, 29)
    assert spanning["month"] == dt.date(2024, 2, 1)


def test_first_and_last_tick_by_wall_clock_then_time(spark):
    rows = first_last_price(ticks_df(spark, EDGE_TICKS)).collect()
    autumn = [r for r in rows if r["day"] == dt.date(2024, 11, 3)][0]
    # 01:15 EST is a later instant than 01:30 EDT but an earlier wall clock.
    assert autumn["first_time_raw"] == 1730614500000
    assert autumn["first_price"] == D("151.00")
    # Wall-clock tie at 01:30: the later instant is last.
    assert autumn["last_time_raw"] == 1730615400000


def test_all_null_prices_give_null_bar_values(spark):
    rows = ohlc(ticks_df(spark, [(1704128400000, None), (1704128400001, None)]), ("DAILY",)).collect()
    assert [(r["open"], r["high"], r["low"], r["close"]) for r in rows] == [(None, None, None, None)]


def test_unknown_period_type_is_rejected(spark):
    with pytest.raises(ValueError):
        ohlc(ticks_df(spark, EDGE_TICKS), ("HOURLY",))


def test_daily_bars_in_another_zone(spark):
    rows = ohlc(ticks_df(spark, [(1704171599999, "105.00")]), ("DAILY",), tz="UTC").collect()
    assert rows[0]["period_date"] == dt.date(2024, 1, 2)
