"""Per-tick views and per-market accounting of the tick store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.clock import wall_clock
from tickforge.operators.bars import first_last_price as _first_last_price
from tickforge.operators.bars import with_local_time, with_periods
from tickforge.operators.ranges import with_day_bounds
from tickforge.settings import NEW_YORK
from tickforge.sources.tables import read_table


def _ticks(spark, tables_dir):
    return read_table(spark, tables_dir, "local_ticks")


def local_wall_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored tick with its New York wall-clock time (milliseconds kept)."""
    return with_local_time(_ticks(spark, tables_dir).select("market_id", "time_raw"))


def period_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored tick with its New York day, Monday week and month."""
    return with_periods(_ticks(spark, tables_dir).select("market_id", "time_raw"))


def first_last_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last tick (by wall clock, ties by time) of each market's New York day."""
    return _first_last_price(_ticks(spark, tables_dir))


def inventory(ticks: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Per market: ticks, NULL prices, first and last time_raw, distinct local days.

    Counted per (market, day) first, then per market, so the distinct day count
    needs no second distinct aggregate over all ticks.
    """
    per_day = with_periods(ticks.select("market_id", "time_raw", "price"), tz).groupBy("market_id", "day").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(F.col("price").isNull()).alias("null_prices"),
        F.min("time_raw").alias("first_time_raw"),
        F.max("time_raw").alias("last_time_raw"),
    )
    return per_day.groupBy("market_id").agg(
        F.sum("ticks").cast("long").alias("ticks"),
        F.sum("null_prices").cast("long").alias("null_prices"),
        F.min("first_time_raw").alias("first_time_raw"),
        F.max("last_time_raw").alias("last_time_raw"),
        F.count(F.lit(1)).alias("days"),
    )


def tick_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row accounting per market of the tick store."""
    return inventory(_ticks(spark, tables_dir))


def latest_ticks(ticks: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """The tick with the greatest time_raw of each market, with its wall clock."""
    last = ticks.groupBy("market_id").agg(
        F.max("time_raw").alias("time_raw"),
        F.max_by("price", "time_raw").alias("price"),
    )
    return last.withColumn("time_est", wall_clock("time_raw", tz))


def last_tick_per_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stored tick of each market."""
    return latest_ticks(_ticks(spark, tables_dir))


def markets_with_ticks(markets: DataFrame, ticks: DataFrame) -> DataFrame:
    """Each configured market and whether the tick store holds any of its ticks.

    Only the market_id column of the ticks is read, and it is reduced to its
    distinct values map-side before the (small) join with the markets table.
    In the tick store market_id is the partition folder, so no column data is
    read at all; per-market probes with a limit of one row were measured
    slower, as each probe is a separate stage.
    """
    present = ticks.select("market_id").distinct().withColumn("has_ticks", F.lit(True))
    return markets.select("market_id").join(present, "market_id", "left").select(
        "market_id", F.coalesce(F.col("has_ticks"), F.lit(False)).alias("has_ticks")
    )


def has_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each configured market, whether the tick store holds any tick."""
    return markets_with_ticks(read_table(spark, tables_dir, "markets"), _ticks(spark, tables_dir))


def day_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-open epoch-millisecond bounds of every New York day holding a stored tick."""
    days = with_periods(_ticks(spark, tables_dir).select("time_raw")).select("day").distinct()
    return with_day_bounds(days, "day")


# Reference SQL (DuckDB) for the per-tick views and accounting.
_NY_CLOCK = "timezone('America/New_York', timezone('UTC', epoch_ms(time_raw)))"

LOCAL_WALL_CLOCK_SQL = f"SELECT market_id, time_raw, {_NY_CLOCK} AS time_est FROM local_ticks"

PERIOD_BUCKETS_SQL = f"""
SELECT market_id, time_raw, CAST({_NY_CLOCK} AS DATE) AS day,
       CAST(date_trunc('week', {_NY_CLOCK}) AS DATE) AS week,
       CAST(date_trunc('month', {_NY_CLOCK}) AS DATE) AS month
FROM local_ticks
"""

FIRST_LAST_PRICE_SQL = f"""
SELECT market_id, CAST({_NY_CLOCK} AS DATE) AS day,
       (array_agg(time_raw ORDER BY {_NY_CLOCK}, time_raw))[1] AS first_time_raw,
       (array_agg(price ORDER BY {_NY_CLOCK}, time_raw))[1] AS first_price,
       (array_agg(time_raw ORDER BY {_NY_CLOCK} DESC, time_raw DESC))[1] AS last_time_raw,
       (array_agg(price ORDER BY {_NY_CLOCK} DESC, time_raw DESC))[1] AS last_price
FROM local_ticks GROUP BY 1, 2
"""

TICK_INVENTORY_SQL = f"""
SELECT market_id, count(*) AS ticks, count(*) FILTER (WHERE price IS NULL) AS null_prices,
       min(time_raw) AS first_time_raw, max(time_raw) AS last_time_raw,
       count(DISTINCT CAST({_NY_CLOCK} AS DATE)) AS days
FROM local_ticks GROUP BY market_id
"""

LAST_TICK_PER_MARKET_SQL = f"""
SELECT market_id, time_raw, price, {_NY_CLOCK} AS time_est
FROM local_ticks
QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY time_raw DESC) = 1
"""

HAS_TICKS_SQL = """
SELECT m.market_id, EXISTS (SELECT 1 FROM local_ticks t WHERE t.market_id = m.market_id) AS has_ticks
FROM markets m
"""

DAY_BOUNDS_SQL = f"""
WITH d AS (SELECT DISTINCT CAST({_NY_CLOCK} AS DATE) AS day FROM local_ticks),
b AS (
  SELECT day,
         epoch_ms(timezone('America/New_York', CAST(day AS TIMESTAMP))) AS start_ms,
         epoch_ms(timezone('America/New_York', CAST(day + 1 AS TIMESTAMP))) AS end_ms
  FROM d)
SELECT day, start_ms, end_ms, CAST((end_ms - start_ms) / 3600000 AS INTEGER) AS hours FROM b
"""
