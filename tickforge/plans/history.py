"""Preloading bars from history files."""

from pyspark.sql import DataFrame, SparkSession

from tickforge.operators.history import history_bars, history_rejects
from tickforge.plans.bars import bars_sql, upsert_sql, refresh_bars
from tickforge.schemas import BAR_COLUMNS
from tickforge.settings import BAR_KEY
from tickforge.sources.stores import BarStore
from tickforge.sources.tables import read_table, work_path


def import_history(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored bars plus history bars whose key is not stored (stored bars win).
    Importing the same lines again changes nothing."""
    bars = history_bars(lines)
    new = bars.join(stored.select(*BAR_KEY), list(BAR_KEY), "left_anti")
    return stored.select(*BAR_COLUMNS).unionByName(new.select(*BAR_COLUMNS))


def _imported_store(spark, tables_dir):
    store = BarStore(spark, work_path(spark, "bars"), initial=read_table(spark, tables_dir, "stored_bars"))
    store.replace(import_history(store.read(), read_table(spark, tables_dir, "bar_history")))
    return store


def bar_history_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar table after preloading the history files."""
    return _imported_store(spark, tables_dir).read()


def bar_history_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History lines the import cannot use, with the reason."""
    return history_rejects(read_table(spark, tables_dir, "bar_history"))


def history_then_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the history, then run the full bar refresh from the stored ticks."""
    store = _imported_store(spark, tables_dir)
    store.replace(refresh_bars(read_table(spark, tables_dir, "local_ticks"), store.read(),
                               read_table(spark, tables_dir, "markets")))
    return store.read()


# Reference SQL (DuckDB) for the history import: lines typed one by one, the
# first good line per market, file and date kept, stored bars winning.
_TYPED_HISTORY_SQL = r"""
WITH l AS (
  SELECT *, regexp_replace(date, '^\s+|\s+$', '', 'g') AS d,
         CASE source_file WHEN 'daily.csv' THEN 'DAILY' WHEN 'weekly.csv' THEN 'WEEKLY'
                          WHEN 'monthly.csv' THEN 'MONTHLY' END AS period_type
  FROM bar_history
), t AS (
  SELECT market_id, source_file, line_no, period_type,
         CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(d AS DATE) END AS period_date,
         open, high, low, close
  FROM l
  WHERE date IS NOT NULL AND date <> 'date' AND d <> '' AND period_type IS NOT NULL
), p AS (
  SELECT *,
         CASE WHEN period_date IS NULL THEN 'bad_date'
              WHEN NOT (coalesce(open, '') = '' OR (regexp_full_match(open, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                                                    AND TRY_CAST(open AS DECIMAL(18,2)) IS NOT NULL))
                OR NOT (coalesce(high, '') = '' OR (regexp_full_match(high, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                                                    AND TRY_CAST(high AS DECIMAL(18,2)) IS NOT NULL))
                OR NOT (coalesce(low, '') = '' OR (regexp_full_match(low, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                                                   AND TRY_CAST(low AS DECIMAL(18,2)) IS NOT NULL))
                OR NOT (coalesce(close, '') = '' OR (regexp_full_match(close, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                                                     AND TRY_CAST(close AS DECIMAL(18,2)) IS NOT NULL))
              THEN 'bad_price' END AS problem
  FROM t
), r AS (
  SELECT *, CASE WHEN problem IS NOT NULL THEN problem
                 WHEN row_number() OVER (PARTITION BY market_id, source_file, period_date,
                                         problem IS NULL ORDER BY line_no) > 1 THEN 'repeated' END AS reason
  FROM p
)
"""

BAR_HISTORY_REJECTS_SQL = _TYPED_HISTORY_SQL + """
SELECT market_id, source_file, line_no, reason FROM r WHERE reason IS NOT NULL
"""

HISTORY_BARS_SQL = _TYPED_HISTORY_SQL + """
SELECT market_id, period_type, period_date,
       TRY_CAST(nullif(open, '') AS DECIMAL(18,2)) AS open, TRY_CAST(nullif(high, '') AS DECIMAL(18,2)) AS high,
       TRY_CAST(nullif(low, '') AS DECIMAL(18,2)) AS low, TRY_CAST(nullif(close, '') AS DECIMAL(18,2)) AS close
FROM r WHERE reason IS NULL
"""

BAR_HISTORY_IMPORT_SQL = f"""
WITH h AS ({HISTORY_BARS_SQL})
SELECT market_id, period_type, period_date, open, high, low, close FROM stored_bars
UNION ALL
SELECT * FROM h WHERE NOT EXISTS (
  SELECT 1 FROM stored_bars s
  WHERE s.market_id = h.market_id AND s.period_type = h.period_type AND s.period_date = h.period_date)
"""

HISTORY_THEN_REFRESH_SQL = upsert_sql(
    bars_sql("SELECT * FROM local_ticks WHERE market_id IN (SELECT market_id FROM markets WHERE run_aggregation)"),
    stored=f"({BAR_HISTORY_IMPORT_SQL})",
)
