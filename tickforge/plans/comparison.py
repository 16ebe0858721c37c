"""Markets compared with each other: cross rates and correlated returns."""

from pyspark.sql import DataFrame, SparkSession

from tickforge.operators.bars import ohlc
from tickforge.operators.rates import correlations, cross_rates, weekly_returns
from tickforge.plans.bars import OHLC_WEEKLY_SQL, bars_sql
from tickforge.sources.tables import read_table

BASE_MARKET = "KSTR-IX"


def cross_rate_bars(spark: SparkSession, tables_dir: str, base_market: str = BASE_MARKET) -> DataFrame:
    """Daily, weekly and monthly bars of every other market, priced in the base market."""
    return ohlc(cross_rates(read_table(spark, tables_dir, "local_ticks"), base_market))


def return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the weekly returns of each pair of markets correlate."""
    return correlations(weekly_returns(read_table(spark, tables_dir, "local_ticks")))


# Reference SQL (DuckDB): the base price by an as-of join over all ticks at once.
CROSS_RATE_BARS_SQL = bars_sql(f"""
  SELECT t.market_id, t.time_raw, CAST(t.price AS DOUBLE) / CAST(b.price AS DOUBLE) AS price
  FROM (SELECT * FROM local_ticks WHERE price > 0 AND market_id <> '{BASE_MARKET}') t
  ASOF JOIN (SELECT * FROM local_ticks WHERE price > 0 AND market_id = '{BASE_MARKET}') b ON t.time_raw >= b.time_raw
""")

RETURN_CORRELATION_SQL = f"""
WITH w AS (SELECT market_id, period_date, CAST(close AS DOUBLE) AS close FROM ({OHLC_WEEKLY_SQL}) WHERE close > 0),
r AS (SELECT w.market_id, w.period_date, w.close / p.close - 1 AS x
      FROM w JOIN w p ON p.market_id = w.market_id AND p.period_date = w.period_date - 7)
SELECT a.market_id AS market_a, b.market_id AS market_b, count(*) AS weeks,
       CASE WHEN max(a.x) - min(a.x) > 1e-12 AND max(b.x) - min(b.x) > 1e-12 THEN corr(a.x, b.x) END AS correlation
FROM r a JOIN r b ON a.period_date = b.period_date AND a.market_id < b.market_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""
