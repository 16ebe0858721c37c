"""Jobs on tables of a few rows, with results worked out by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.conftest import D
from tickforge.plans import archive, bars, feed, history, reconcile, ticks

TEN = 1704207600000  # Tuesday 2024-01-02, 10:00 in New York
DAY = 86_400_000
TICKS = "market_id string, time_raw bigint, price decimal(18,2)"
BARS = ("market_id string, period_type string, period_date date, open decimal(18,2), high decimal(18,2), "
        "low decimal(18,2), close decimal(18,2)")
TUESDAY, MONDAY, FIRST = date(2024, 1, 2), date(2024, 1, 1), date(2024, 1, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")

    write("markets", [("A", True, "a.parquet"), ("B", False, "b.parquet"), ("C", True, None)],
          "market_id string, run_aggregation boolean, archive_path string")
    write("local_ticks", [("A", TEN, D("5.00")), ("A", TEN + 1, None), ("A", TEN + DAY, D("7.00")), ("B", TEN, D("1.00"))], TICKS)
    write("remote_ticks", [("A", TEN, D("5.00")), ("A", TEN + 1, D("6.00")), ("A", TEN + DAY, D("7.01")), ("C", TEN, D("2.00"))], TICKS)
    write("stored_bars", [
        ("A", "DAILY", TUESDAY, D("5.00"), D("5.00"), D("5.00"), None),
        ("A", "WEEKLY", MONDAY, D("4.00"), D("7.00"), D("5.00"), D("7.00")),
        ("A", "WEEKLY", TUESDAY, D("1.00"), D("1.00"), D("1.00"), D("1.00")),
        ("A", "HOURLY", TUESDAY, D("1.00"), D("1.00"), D("1.00"), D("1.00")),
        ("C", "DAILY", TUESDAY, D("1.00"), D("1.00"), D("2.00"), D("1.00")),
    ], BARS)
    write("archive_ticks", [
        (5.005, TEN, "A"), (4.0, TEN + 5, "A"), (1.0, TEN, "B"), (2.0, TEN, "B"), (3.0, None, "B"), (9.0, TEN, "C"),
    ], "price double, time_raw bigint, market_id string")
    write("bar_history", [
        ("A", "daily.csv", 1, "date", "open", "high", "low", "close"),
        ("A", "daily.csv", 2, "2024-01-02", "9", "9", "9", "9"),
        ("A", "daily.csv", 3, "2023-12-29", "8", "8.5", "7.5", "8.1"),
    ], "market_id string, source_file string, line_no int, date string, open string, high string, low string, close string")
    return str(path)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_which_markets_hold_ticks(spark, folder):
    assert rows(ticks.has_ticks(spark, folder)) == [("A", True), ("B", True), ("C", False)]


def test_inventory_counts_ticks_null_prices_and_days(spark, folder):
    assert rows(ticks.tick_inventory(spark, folder)) == [("A", 3, 1, TEN, TEN + DAY, 2), ("B", 1, 0, TEN, TEN, 1)]


def test_last_tick_has_its_new_york_time(spark, folder):
    assert rows(ticks.last_tick_per_market(spark, folder)) == [
        ("A", TEN + DAY, Decimal("7.00"), datetime(2024, 1, 3, 10)), ("B", TEN, Decimal("1.00"), datetime(2024, 1, 2, 10))]


def test_price_conflicts_tell_null_from_a_price(spark, folder):
    assert rows(reconcile.price_conflicts(spark, folder)) == [
        ("A", TEN + 1, Decimal("6.00"), None), ("A", TEN + DAY, Decimal("7.01"), Decimal("7.00"))]


def test_archive_keys_are_counted_for_markets_with_an_archive(spark, folder):
    assert rows(archive.archive_key_check(spark, folder)) == [("A", 2, 0, 0, True), ("B", 3, 1, 1, False)]


def test_archive_bars_skip_invalid_archives(spark, folder):
    values = (Decimal("5.01"), Decimal("5.01"), Decimal("4.00"), Decimal("4.00"))
    assert rows(archive.archive_bars(spark, folder)) == [
        ("A", "DAILY", TUESDAY, *values), ("A", "MONTHLY", FIRST, *values), ("A", "WEEKLY", MONDAY, *values)]


def test_rebuild_diff_lists_missing_and_different_bars(spark, folder):
    found = {(r["period_type"], r["period_date"]): (r["missing"], r["stored_open"], r["open"], r["close"])
             for r in bars.bar_rebuild_diff(spark, folder).collect()}
    assert found == {
        ("DAILY", date(2024, 1, 3)): (True, None, Decimal("7.00"), Decimal("7.00")),
        ("WEEKLY", MONDAY): (False, Decimal("4.00"), Decimal("5.00"), Decimal("7.00")),
        ("MONTHLY", FIRST): (True, None, Decimal("5.00"), Decimal("7.00")),
    }


def test_bar_table_problems(spark, folder):
    assert rows(bars.bar_table_validation(spark, folder)) == [
        ("A", "HOURLY", TUESDAY, "bad_type"), ("A", "WEEKLY", TUESDAY, "misaligned"), ("C", "DAILY", TUESDAY, "inverted")]


def test_refresh_after_a_history_import(spark, folder):
    found = {(r["market_id"], r["period_type"], r["period_date"]): tuple(r)[3:]
             for r in history.history_then_refresh(spark, folder).collect()}
    assert found["A", "DAILY", date(2023, 12, 29)] == (Decimal("8.00"), Decimal("8.50"), Decimal("7.50"), Decimal("8.10"))
    assert found["A", "DAILY", TUESDAY] == (Decimal("5.00"), Decimal("5.00"), Decimal("5.00"), None)
    assert found["A", "WEEKLY", MONDAY] == (Decimal("4.00"), Decimal("7.00"), Decimal("5.00"), Decimal("7.00"))
    assert found["A", "MONTHLY", FIRST][0] == Decimal("5.00") and len(found) == 8


def test_bars_stand_as_each_batch_left_them(spark):
    sent = spark.createDataFrame(
        [("A", TEN + 5, D("5.00"), 1), ("A", TEN, D("9.00"), 2), ("A", TEN + 9, None, 3)], f"{TICKS}, batch int")
    stored = spark.createDataFrame([("A", "WEEKLY", MONDAY, None, None, None, None)], BARS)
    found = {(r["period_type"], r["batch"]): (r["open"], r["high"], r["low"], r["close"])
             for r in feed.bars_by_batch(sent, stored).collect()}
    five, nine = Decimal("5.00"), Decimal("9.00")
    for period, first in (("DAILY", five), ("WEEKLY", None), ("MONTHLY", five)):
        assert [found[period, n] for n in (1, 2, 3)] == [
            (first, five, five, five), (first, nine, five, five), (first, nine, five, None)]
