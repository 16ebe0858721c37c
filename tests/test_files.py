import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import D, EDGE_TICKS, ticks_df
from tickforge.operators.history import history_bars, history_rejects
from tickforge.plans.archive import INVALID, LOADED, NO_ARCHIVE, SKIPPED_NOT_EMPTY, InvalidArchiveError, bootstrap
from tickforge.plans.history import import_history
from tickforge.sources.archive import ArchiveSchemaError, conform_archive
from tickforge.sources.export import export_ticks, read_export, with_positions
from tickforge.sources.stores import BarStore, TickStore
from tickforge.sources.tables import work_path


def archive_df(spark, market, rows):
    # Archive columns in archive order, with extra columns that carry no tick data.
    return spark.createDataFrame(
        [(float(p) if p is not None else None, t, market, 1.0, "x") for t, p in rows],
        "price double, time_raw bigint, market_id string, qty double, flags string",
    )


def markets_df(spark, ids):
    return spark.createDataFrame([(m, f"archives/{m}.parquet") for m in ids], "market_id string, archive_path string")


def test_archive_prices_round_half_away_from_zero(spark):
    arc = archive_df(spark, "BTC", [(1, "1.005"), (2, "-2.675"), (3, None), (4, "2.675")])
    got = {r["time_raw"]: r["price"] for r in conform_archive(arc).collect()}
    assert got == {1: D("1.01"), 2: D("-2.68"), 3: None, 4: D("2.68")}


def test_missing_archive_file_is_skipped_with_a_warning(spark):
    from tickforge.sources.archive import read_archive
    with pytest.warns(UserWarning):
        assert read_archive(spark, work_path(spark, "no-such-archive"), "BTC") is None
    path = work_path(spark, "archive")
    archive_df(spark, "ignored", EDGE_TICKS).drop("market_id").write.parquet(path)
    assert read_archive(spark, path, "BTC").filter(F.col("market_id") == "BTC").count() == 13


def test_archive_without_price_column_fails(spark):
    with pytest.raises(ArchiveSchemaError):
        conform_archive(archive_df(spark, "BTC", [(1, "1")]).drop("price"))


def test_bootstrap_loads_empty_valid_markets_all_or_nothing(spark):
    arc = (archive_df(spark, "BTC", EDGE_TICKS)
           .unionByName(archive_df(spark, "ETH", [(1, "5"), (2, "6")]))
           .unionByName(archive_df(spark, "BAD", [(1, "5"), (1, "6"), (2, "7")]))
           .unionByName(archive_df(spark, "NUL", [(None, "5"), (2, "7")])))
    markets = markets_df(spark, ["BTC", "ETH", "BAD", "NUL", "NONE"])
    store = TickStore(spark, work_path(spark, "ticks"), base=ticks_df(spark, [(9, "1")], market="ETH"))
    with pytest.raises(InvalidArchiveError, match="BAD, NUL") as invalid:
        bootstrap(store, arc, markets)
    report = {r["market_id"]: (r["status"], r["rows_loaded"]) for r in invalid.value.report.collect()}
    assert report == {"BTC": (LOADED, 13), "ETH": (SKIPPED_NOT_EMPTY, 0), "BAD": (INVALID, 0),
                      "NUL": (INVALID, 0), "NONE": (NO_ARCHIVE, 0)}
    by_market = {r["market_id"]: r["count"] for r in store.read().groupBy("market_id").count().collect()}
    assert by_market == {"BTC": 13, "ETH": 1}
    with pytest.raises(InvalidArchiveError) as invalid:
        bootstrap(store, arc, markets)
    again = {r["market_id"]: r["status"] for r in invalid.value.report.collect()}
    assert again["BTC"] == SKIPPED_NOT_EMPTY
    assert store.read().count() == 14


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_export_round_trip_keeps_rows_order_and_nulls(spark, fmt):
    ticks = ticks_df(spark, EDGE_TICKS).unionByName(ticks_df(spark, [(5, "1.10"), (3, None)], market="ETH"))
    path = work_path(spark, "export")
    export_ticks(ticks, path, fmt)
    export_ticks(ticks, path, fmt)  # replaces the earlier export
    back = with_positions(read_export(spark, path, fmt)).collect()
    assert sorted((r["market_id"], r["time_raw"], r["price"]) for r in back) == sorted(map(tuple, ticks.collect()))
    btc = sorted((r["position"], r["time_raw"]) for r in back if r["market_id"] == "BTC")
    assert [p for p, _ in btc] == list(range(1, 14))
    assert [t for _, t in btc] == sorted(t for t, _ in EDGE_TICKS)


def test_unknown_export_format_is_rejected(spark):
    with pytest.raises(ValueError):
        export_ticks(ticks_df(spark, EDGE_TICKS), work_path(spark, "export"), "xlsx")


def history_df(spark, rows):
    return spark.createDataFrame(rows, "market_id string, source_file string, line_no int, date string, "
                                       "open string, high string, low string, close string")


HISTORY = [
    ("BTC", "daily.csv", 1, "date", "open", "high", "low", "close"),
    ("BTC", "daily.csv", 2, "2023-12-30", "90", "92", "89", "91"),
    ("BTC", "daily.csv", 3, " 2023-12-29 ", "1.005", "", None, "n/a"),
    ("BTC", "daily.csv", 4, "12/28/2023", "1", "1", "1", "1"),
    ("BTC", "daily.csv", 5, "2023-12-30", "95", "95", "95", "95"),
    ("BTC", "daily.csv", 6, "2023-12-27", "1", "", "", "1"),
    ("BTC", "daily.csv", 7, "", None, None, None, None),
    ("BTC", "weekly.csv", 1, "date", "open", "high", "low", "close"),
    ("BTC", "weekly.csv", 2, "2023-12-18", "80", "95", "79", "88"),
    ("BTC", "monthly.csv", 1, "date", "open", "high", "low", "close"),
    ("BTC", "monthly.csv", 2, "2023-11-01", "70", "85", "65", "78"),
]


def test_history_lines_become_bars_or_rejects(spark):
    lines = history_df(spark, HISTORY)
    bars = {(r["period_type"], r["period_date"].isoformat()): (r["open"], r["high"], r["low"], r["close"])
            for r in history_bars(lines).collect()}
    assert bars == {
        ("DAILY", "2023-12-30"): (D("90"), D("92"), D("89"), D("91")),
        ("DAILY", "2023-12-27"): (D("1"), None, None, D("1")),
        ("WEEKLY", "2023-12-18"): (D("80"), D("95"), D("79"), D("88")),
        ("MONTHLY", "2023-11-01"): (D("70"), D("85"), D("65"), D("78")),
    }
    rejects = {(r["source_file"], r["line_no"]): r["reason"] for r in history_rejects(lines).collect()}
    assert rejects == {("daily.csv", 3): "bad_price", ("daily.csv", 4): "bad_date", ("daily.csv", 5): "repeated"}


def test_history_import_keeps_stored_bars_and_is_idempotent(spark):
    lines = history_df(spark, HISTORY)
    stored = spark.createDataFrame(
        [("BTC", "DAILY", dt.date(2023, 12, 30), D("1"), D("2"), D("0.5"), D("1.5"))],
        "market_id string, period_type string, period_date date, open decimal(18,2), high decimal(18,2), "
        "low decimal(18,2), close decimal(18,2)")
    store = BarStore(spark, work_path(spark, "bars"), initial=stored)
    store.replace(import_history(store.read(), lines))
    first = sorted(map(tuple, store.read().collect()))
    store.replace(import_history(store.read(), lines))
    assert sorted(map(tuple, store.read().collect())) == first
    kept = [r for r in first if r[1] == "DAILY" and r[2] == dt.date(2023, 12, 30)]
    assert kept == [("BTC", "DAILY", dt.date(2023, 12, 30), D("1"), D("2"), D("0.5"), D("1.5"))]
    assert len(first) == 4


def test_history_files_read_as_numbered_lines(spark, tmp_path):
    from tickforge.operators.history import read_history_files
    folder = tmp_path / "BTC"
    folder.mkdir()
    (folder / "daily.csv").write_text("date,open,high,low,close\n2023-12-30,90,92,89,91\n2023-12-29,1,2,0.5,1.5\n")
    (folder / "weekly.csv").write_text("date,open,high,low,close\n2023-12-18,80,95,79,88\n")
    (folder / "monthly.csv").write_text("date,open,high,low,close\n2023-11-01,70,85,65,78\n\n")
    lines = read_history_files(spark, {"BTC": str(folder)})
    got = sorted((r["source_file"], r["line_no"], r["date"]) for r in lines.collect())
    assert got == [("daily.csv", 1, "date"), ("daily.csv", 2, "2023-12-30"), ("daily.csv", 3, "2023-12-29"),
                   ("monthly.csv", 1, "date"), ("monthly.csv", 2, "2023-11-01"),
                   ("weekly.csv", 1, "date"), ("weekly.csv", 2, "2023-12-18")]
    assert {r["period_type"] for r in history_bars(lines).collect()} == {"DAILY", "WEEKLY", "MONTHLY"}


def test_bootstrap_raises_for_invalid_archives_after_loading_valid_ones(spark):
    arc = archive_df(spark, "BTC", EDGE_TICKS).unionByName(archive_df(spark, "BAD", [(1, "5"), (1, "6")]))
    store = TickStore(spark, work_path(spark, "ticks"))
    with pytest.raises(InvalidArchiveError, match="BAD"):
        bootstrap(store, arc, markets_df(spark, ["BTC", "BAD"]))
    assert {r["market_id"] for r in store.read().collect()} == {"BTC"}
