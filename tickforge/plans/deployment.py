"""Setting up a deployment from files, and one bar table over all known history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators.bars import ohlc
from tickforge.operators.history import history_bars, read_history_files
from tickforge.operators.merge import absent_keys
from tickforge.plans.archive import (
    ARCHIVE_KEY_CHECK_SQL,
    ARCHIVE_SCAN_SQL,
    InvalidArchiveError,
    bootstrap,
    configured_archives,
    scan_archives,
)
from tickforge.plans.bars import bars_sql, full_refresh
from tickforge.plans.history import HISTORY_BARS_SQL, import_history
from tickforge.schemas import BAR_COLUMNS, TICK_COLUMNS
from tickforge.settings import BAR_KEY
from tickforge.sources.archive import archive_key_counts
from tickforge.sources.stores import BarStore, TickStore
from tickforge.sources.tables import materialize, read_table, work_path


def fresh_start(ticks: TickStore, bars: BarStore, markets: DataFrame, history_folders: dict[str, str]) -> DataFrame:
    """Load archives and bar history from their files, then refresh the bars; return each market's load status.

    ``markets.archive_path`` names the archives, ``history_folders`` the folder of each market's
    history files.  Markets with an invalid archive stay empty and do not stop the others; an
    archive without time_raw or price is an error.  Ticks and bars that are there already win,
    so a second run changes nothing.
    """
    try:
        report = bootstrap(ticks, configured_archives(ticks.spark, markets), markets)
    except InvalidArchiveError as invalid:
        report = invalid.report
    bars.replace(import_history(bars.read(), read_history_files(ticks.spark, history_folders)))
    full_refresh(bars, ticks.read(), markets)
    return report


def backfilled_bars(ticks: DataFrame, history_lines: DataFrame) -> DataFrame:
    """Bars from ticks, and history bars for the periods that have none; the two are never combined."""
    from_ticks = materialize(ohlc(ticks), "tick_bars")
    from_history = history_bars(history_lines).select(*BAR_COLUMNS)
    return from_ticks.unionByName(from_history.join(from_ticks.select(*BAR_KEY), list(BAR_KEY), "left_anti"))


def ohlc_backfill_from_history_and_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bar table from stored ticks, valid archives and, where neither has ticks, the bar history."""
    stored = read_table(spark, tables_dir, "local_ticks").select(*TICK_COLUMNS)
    scan = scan_archives(read_table(spark, tables_dir, "archive_ticks"), read_table(spark, tables_dir, "markets"))
    valid = archive_key_counts(scan).filter(F.col("valid")).select("market_id")
    archived = absent_keys(scan.join(valid, "market_id", "left_semi"), stored).select(*TICK_COLUMNS)
    store = BarStore(spark, work_path(spark, "bars"))
    store.replace(backfilled_bars(stored.unionByName(archived), read_table(spark, tables_dir, "bar_history")))
    return store.read()


# Reference SQL (DuckDB).
OHLC_BACKFILL_SQL = f"""
WITH b AS ({bars_sql(f"""
  SELECT market_id, time_raw, price FROM local_ticks
  UNION ALL
  SELECT market_id, time_raw, price FROM ({ARCHIVE_SCAN_SQL}) a
  WHERE market_id IN (SELECT market_id FROM ({ARCHIVE_KEY_CHECK_SQL}) WHERE valid)
    AND NOT EXISTS (SELECT 1 FROM local_ticks t WHERE t.market_id = a.market_id AND t.time_raw = a.time_raw)""")}),
h AS ({HISTORY_BARS_SQL})
SELECT * FROM b
UNION ALL
SELECT * FROM h WHERE NOT EXISTS (
  SELECT 1 FROM b WHERE b.market_id = h.market_id AND b.period_type = h.period_type AND b.period_date = h.period_date)
"""
