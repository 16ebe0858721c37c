"""Bar rebuilds and refreshes.

A refresh recomputes bars from ticks and upserts them into the bar table:
new bars are inserted, existing bars keep their open and take high, low and
close.  The full refresh reads all ticks of the aggregated markets; the
incremental one reads only the ticks of the periods new ticks fall in.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.clock import day_start_ms, local_day, month_start, week_start
from tickforge.operators.bars import ohlc
from tickforge.operators.merge import upsert_bars
from tickforge.operators.volatility import volatility
from tickforge.settings import BAR_KEY, DAILY, MONTHLY, NEW_YORK, PERIOD_TYPES, STANDARD_REFRESH, WEEKLY
from tickforge.sources.stores import BarStore, TickStore, months_of
from tickforge.sources.tables import materialize, read_table, work_path


def aggregated_markets(markets: DataFrame) -> DataFrame:
    """market_id of markets whose bars are kept (run_aggregation true)."""
    return markets.filter(F.col("run_aggregation")).select("market_id")


def only_markets(ticks: DataFrame, market_ids: DataFrame) -> DataFrame:
    """Ticks of the listed markets.  The markets table is a small configuration
    table, so Spark broadcasts it by its file size."""
    return ticks.join(market_ids.distinct(), "market_id", "left_semi")


def rebuild_bars(ticks: DataFrame, markets: DataFrame = None, tz: str = NEW_YORK) -> DataFrame:
    """Bars of all period types from ticks, for aggregated markets when ``markets`` is given."""
    if markets is not None:
        ticks = only_markets(ticks, aggregated_markets(markets))
    return ohlc(ticks, PERIOD_TYPES, tz)


def refresh_bars(ticks: DataFrame, stored: DataFrame, markets: DataFrame = None, tz: str = NEW_YORK) -> DataFrame:
    """Full refresh: rebuild from all ticks and upsert into the stored bars."""
    return upsert_bars(stored, rebuild_bars(ticks, markets, tz))


def touched_periods(ticks: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Distinct (market_id, period_type, period_date) holding any of the ticks."""
    days = ticks.select("market_id", local_day("time_raw", tz).alias("day")).distinct()
    periods = F.array(
        F.struct(F.lit(DAILY).alias("period_type"), F.col("day").alias("period_date")),
        F.struct(F.lit(WEEKLY).alias("period_type"), week_start("day").alias("period_date")),
        F.struct(F.lit(MONTHLY).alias("period_type"), month_start("day").alias("period_date")),
    )
    return days.select("market_id", F.inline(periods)).distinct()


def _period_end(tz: str):
    """Epoch milliseconds at which a period ends."""
    after = (
        F.when(F.col("period_type") == MONTHLY, F.add_months("period_date", 1))
        .when(F.col("period_type") == WEEKLY, F.date_add("period_date", 7))
        .otherwise(F.date_add("period_date", 1))
    )
    return day_start_ms(after, tz)


def ticks_of_periods(ticks: DataFrame, periods: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """The ticks of all months that the given periods of their market touch."""
    last_day = F.when(F.col("period_type") == WEEKLY, F.date_add("period_date", 6)).otherwise(F.col("period_date"))
    months = periods.select(
        "market_id", F.explode(F.array(month_start("period_date"), month_start(last_day))).alias("month")).distinct()
    keyed = ticks.withColumn("month", month_start(local_day("time_raw", tz)))
    return keyed.join(months, ["market_id", "month"], "left_semi").drop("month")


def refresh_periods(ticks: DataFrame, stored: DataFrame, periods: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Incremental refresh: recompute only the given periods from all their ticks
    and upsert them; every other stored bar stays exactly as it is.

    Ticks are first limited to the touched months of their market, by a semi join.
    """
    periods = periods.select(*BAR_KEY).distinct()
    fresh = ohlc(ticks_of_periods(ticks, periods, tz), PERIOD_TYPES, tz)
    return upsert_bars(stored, fresh.join(periods, list(BAR_KEY), "left_semi"))


def refresh_volatility(ticks: DataFrame, stored: DataFrame, periods: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """The table of average prices and volatilities with the given periods computed anew from all their ticks."""
    periods = periods.select(*BAR_KEY).distinct()
    fresh = volatility(ticks_of_periods(ticks, periods, tz), tz).join(periods, list(BAR_KEY), "left_semi")
    return stored.join(periods, list(BAR_KEY), "left_anti").unionByName(fresh)


# What the live job can keep up to date, by name.  Each takes (ticks, stored table, touched periods, zone).
PERIOD_AGGREGATIONS = {STANDARD_REFRESH: refresh_periods, "volatility": refresh_volatility}


def refresh_touched(ticks: TickStore, bars: BarStore, periods: DataFrame, tz: str = NEW_YORK, refresh=refresh_periods) -> int:
    """Refresh the given periods as one new snapshot of the bars (or of what ``refresh`` computes),
    reading only the months of the tick store that these periods lie in."""
    periods = materialize(periods, "periods")
    bounds = periods.select(F.explode(F.array(day_start_ms("period_date", tz), _period_end(tz) - 1)).alias("time_raw"))
    return bars.replace(refresh(ticks.read(months_of(bounds)), bars.read(), periods, tz))


def _ohlc_job(spark, tables_dir, period_type):
    return ohlc(read_table(spark, tables_dir, "local_ticks"), (period_type,))


def ohlc_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars per market on New York dates."""
    return _ohlc_job(spark, tables_dir, DAILY)


def ohlc_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly bars per market, weeks starting on Monday in New York."""
    return _ohlc_job(spark, tables_dir, WEEKLY)


def ohlc_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly bars per market on New York calendar months."""
    return _ohlc_job(spark, tables_dir, MONTHLY)


def ohlc_daily_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars with days, wall clocks and ordering taken in UTC."""
    return ohlc(read_table(spark, tables_dir, "local_ticks"), (DAILY,), tz="UTC")


def ohlc_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All bars of every market, rebuilt from the stored ticks into an empty bar table."""
    store = BarStore(spark, work_path(spark, "bars"))
    store.replace(ohlc(read_table(spark, tables_dir, "local_ticks"), PERIOD_TYPES))
    return store.read()


# Reference SQL (DuckDB) for the rebuilt bars: each period computed straight
# from the ticks with ordered array_agg, independent of the daily roll-up above.
OHLC_BARS_SQL = """
WITH t AS (
  SELECT market_id, time_raw, price,
         timezone('America/New_York', timezone('UTC', epoch_ms(time_raw))) AS time_est
  FROM local_ticks
), p AS (
  SELECT market_id, time_raw, price, time_est, 'DAILY' AS period_type, CAST(time_est AS DATE) AS period_date FROM t
  UNION ALL
  SELECT market_id, time_raw, price, time_est, 'WEEKLY', CAST(date_trunc('week', time_est) AS DATE) FROM t
  UNION ALL
  SELECT market_id, time_raw, price, time_est, 'MONTHLY', CAST(date_trunc('month', time_est) AS DATE) FROM t
)
SELECT market_id, period_type, period_date,
       (array_agg(price ORDER BY time_est, time_raw))[1] AS open,
       max(price) AS high, min(price) AS low,
       (array_agg(price ORDER BY time_est DESC, time_raw DESC))[1] AS close
FROM p
GROUP BY market_id, period_type, period_date
"""

OHLC_DAILY_SQL = f"SELECT * FROM ({OHLC_BARS_SQL}) WHERE period_type = 'DAILY'"
OHLC_WEEKLY_SQL = f"SELECT * FROM ({OHLC_BARS_SQL}) WHERE period_type = 'WEEKLY'"
OHLC_MONTHLY_SQL = f"SELECT * FROM ({OHLC_BARS_SQL}) WHERE period_type = 'MONTHLY'"


def bar_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars rebuilt from the remote ticks of aggregated markets, upserted into the stored bars."""
    markets = read_table(spark, tables_dir, "markets")
    store = BarStore(spark, work_path(spark, "bars"), initial=read_table(spark, tables_dir, "stored_bars"))
    fresh = rebuild_bars(read_table(spark, tables_dir, "remote_ticks"), markets)
    store.replace(upsert_bars(store.read(), fresh))
    return store.read()


def full_refresh(store: BarStore, ticks: DataFrame, markets: DataFrame, tz: str = NEW_YORK) -> int:
    """Refresh every bar of the aggregated markets from all ticks, as one new snapshot."""
    return store.replace(refresh_bars(ticks, store.read(), markets, tz))


def bar_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar table after a full refresh from the stored ticks."""
    store = BarStore(spark, work_path(spark, "bars"), initial=read_table(spark, tables_dir, "stored_bars"))
    full_refresh(store, read_table(spark, tables_dir, "local_ticks"), read_table(spark, tables_dir, "markets"))
    return store.read()


def _standard_refresh(ticks: DataFrame, stored: DataFrame, markets: DataFrame) -> DataFrame:
    return refresh_bars(ticks, stored, markets)


# Bar refreshes a market can name in markets.aggregation_function; NULL means
# the standard one.
AGGREGATIONS = {STANDARD_REFRESH: _standard_refresh}


def resolve_aggregation(name, aggregations: dict = None):
    """The refresh function a market's settings name; an unknown name is an error."""
    known = AGGREGATIONS | (aggregations or {})
    key = STANDARD_REFRESH if name is None else name
    if key not in known:
        raise ValueError(f"unknown aggregation function: {name!r}")
    return known[key]


def named_aggregations(markets: DataFrame, aggregations: dict = None) -> dict:
    """The refresh functions that the aggregated markets name, by name."""
    names = markets.filter(F.col("run_aggregation")).select("aggregation_function").distinct().collect()
    return {STANDARD_REFRESH if r[0] is None else r[0]: resolve_aggregation(r[0], aggregations) for r in names}


def refresh_by_settings(ticks: DataFrame, stored: DataFrame, markets: DataFrame, aggregations: dict = None) -> DataFrame:
    """Run, per aggregated market, the refresh its settings name.

    Markets are grouped by the named function (a handful of names), and each
    function runs once over the ticks of its markets; the results are merged
    into one new bar table.  ``aggregations`` adds functions by name.
    """
    aggregated = markets.filter(F.col("run_aggregation"))
    result = stored
    for name, fn in sorted(named_aggregations(markets, aggregations).items()):
        chosen = aggregated.filter(F.coalesce(F.col("aggregation_function"), F.lit(STANDARD_REFRESH)) == name)
        result = fn(ticks, result, chosen)
    return result


def pluggable_aggregation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar table after each aggregated market's named refresh."""
    store = BarStore(spark, work_path(spark, "bars"), initial=read_table(spark, tables_dir, "stored_bars"))
    store.replace(refresh_by_settings(read_table(spark, tables_dir, "local_ticks"), store.read(),
                                      read_table(spark, tables_dir, "markets")))
    return store.read()


def rebuild_diff(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Rebuilt bars whose stored bar is missing or differs (NULL equals only NULL)."""
    values = ("open", "high", "low", "close")
    s = stored.select(*BAR_KEY, *[F.col(c).alias("stored_" + c) for c in values], F.lit(True).alias("_stored"))
    joined = rebuilt.select(*BAR_KEY, *values).join(s, list(BAR_KEY), "left")
    missing = F.col("_stored").isNull()
    differs = None
    for c in values:
        d = ~F.col(c).eqNullSafe(F.col("stored_" + c))
        differs = d if differs is None else (differs | d)
    return joined.filter(missing | differs).select(
        *BAR_KEY, missing.alias("missing"), *["stored_" + c for c in values], *values
    )


def bar_rebuild_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars that differ from a rebuild from the stored ticks."""
    rebuilt = rebuild_bars(read_table(spark, tables_dir, "local_ticks"), read_table(spark, tables_dir, "markets"))
    return rebuild_diff(read_table(spark, tables_dir, "stored_bars"), rebuilt)


def bar_key_problems(bars: DataFrame) -> DataFrame:
    """Bars breaking a rule, with the first broken one: bad_type, misaligned, inverted."""
    ptype = F.col("period_type")
    date = F.col("period_date")
    problem = (
        F.when(~F.coalesce(ptype.isin(*PERIOD_TYPES), F.lit(False)), F.lit("bad_type"))
        .when((ptype == WEEKLY) & (week_start(date) != date), F.lit("misaligned"))
        .when((ptype == MONTHLY) & (month_start(date) != date), F.lit("misaligned"))
        .when(F.col("high").isNotNull() & F.col("low").isNotNull() & (F.col("low") > F.col("high")),
              F.lit("inverted"))
    )
    return bars.select(*BAR_KEY, problem.alias("problem")).filter(F.col("problem").isNotNull())


def bar_table_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars with an unknown period type, a misaligned period date, or low above high."""
    return bar_key_problems(read_table(spark, tables_dir, "stored_bars"))


def bars_sql(ticks_sql: str) -> str:
    """Reference bars over the ticks a query names."""
    return OHLC_BARS_SQL.replace("FROM local_ticks", f"FROM ({ticks_sql})")


def upsert_sql(fresh_sql: str, stored: str = "stored_bars") -> str:
    return f"""
WITH f AS ({fresh_sql})
SELECT coalesce(s.market_id, f.market_id) AS market_id, coalesce(s.period_type, f.period_type) AS period_type,
       coalesce(s.period_date, f.period_date) AS period_date,
       CASE WHEN s.market_id IS NOT NULL THEN s.open ELSE f.open END AS open,
       CASE WHEN f.market_id IS NOT NULL THEN f.high ELSE s.high END AS high,
       CASE WHEN f.market_id IS NOT NULL THEN f.low ELSE s.low END AS low,
       CASE WHEN f.market_id IS NOT NULL THEN f.close ELSE s.close END AS close
FROM {stored} s FULL OUTER JOIN f
  ON s.market_id = f.market_id AND s.period_type = f.period_type AND s.period_date = f.period_date
"""


_AGGREGATED = "market_id IN (SELECT market_id FROM markets WHERE run_aggregation)"

BAR_UPSERT_SQL = upsert_sql(bars_sql(f"SELECT * FROM remote_ticks WHERE {_AGGREGATED}"))
BAR_REFRESH_SQL = upsert_sql(bars_sql(f"SELECT * FROM local_ticks WHERE {_AGGREGATED}"))

BAR_REBUILD_DIFF_SQL = f"""
WITH r AS ({bars_sql(f"SELECT * FROM local_ticks WHERE {_AGGREGATED}")})
SELECT r.market_id, r.period_type, r.period_date, s.market_id IS NULL AS missing,
       s.open AS stored_open, s.high AS stored_high, s.low AS stored_low, s.close AS stored_close,
       r.open, r.high, r.low, r.close
FROM r LEFT JOIN stored_bars s
  ON s.market_id = r.market_id AND s.period_type = r.period_type AND s.period_date = r.period_date
WHERE s.market_id IS NULL OR s.open IS DISTINCT FROM r.open OR s.high IS DISTINCT FROM r.high
   OR s.low IS DISTINCT FROM r.low OR s.close IS DISTINCT FROM r.close
"""

BAR_TABLE_VALIDATION_SQL = """
SELECT market_id, period_type, period_date,
       CASE WHEN period_type NOT IN ('DAILY', 'WEEKLY', 'MONTHLY') THEN 'bad_type'
            WHEN period_type = 'WEEKLY' AND isodow(period_date) <> 1 THEN 'misaligned'
            WHEN period_type = 'MONTHLY' AND day(period_date) <> 1 THEN 'misaligned'
            WHEN high IS NOT NULL AND low IS NOT NULL AND low > high THEN 'inverted' END AS problem
FROM stored_bars
WHERE problem IS NOT NULL
"""
