"""Prices of one market in terms of another, and how markets move together."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.operators.bars import ohlc
from tickforge.settings import WEEKLY

DAY_MS = 86_400_000
SLICE_MS = 900_000

# Returns of a market that lie this close together count as constant.
CONSTANT_RETURNS = 1e-12


def cross_rates(ticks: DataFrame, base_market: str, slice_ms: int = SLICE_MS) -> DataFrame:
    """``market_id, time_raw, price``: each tick of another market divided by the base market's latest price.

    The base tick at or before a tick counts, however old it is.  Prices that are NULL, zero
    or negative are left out on both sides, and so are ticks before the first base tick.
    Ticks meet the base ticks of their own slice of time only; what was in force before the
    slice comes along as one more row, so a busy market is spread over all its slices.
    """
    usable = ticks.where("price > 0").select(
        "market_id", "time_raw", F.col("price").cast("double").alias("price"),
        F.floor(F.col("time_raw") / slice_ms).cast("long").alias("slice"))
    is_base = F.col("market_id") == base_market
    base = usable.where(is_base)
    others = usable.where(~is_base)
    # The last base price of each slice, then of all slices before: first inside a day, then over the days.
    day = F.floor(F.col("slice") * slice_ms / DAY_MS).cast("long")
    closes = base.groupBy("slice").agg(F.max_by("price", "time_raw").alias("close"))
    wanted = others.select("slice").distinct().join(closes, "slice", "full").withColumn("day", day)
    before = Window.partitionBy("day").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    in_day = wanted.select("day", "slice", F.last("close", ignorenulls=True).over(before).alias("in_day"))
    days = wanted.groupBy("day").agg(F.max_by("close", F.when(F.col("close").isNotNull(), F.col("slice"))).alias("close"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", F.last("close", ignorenulls=True).over(earlier).alias("before_day"))
    carried = in_day.join(days, "day").select("slice", F.coalesce("in_day", "before_day").alias("base_price"))

    nothing = F.lit(None)
    rows = (
        others.select("slice", "time_raw", F.lit(2).alias("turn"), "market_id", "price", nothing.cast("double").alias("base_price"))
        .unionByName(base.select("slice", "time_raw", F.lit(1).alias("turn"), nothing.cast("string").alias("market_id"),
                                 nothing.cast("double").alias("price"), F.col("price").alias("base_price")))
        .unionByName(carried.where("base_price is not null").select(
            "slice", (F.col("slice") * slice_ms).alias("time_raw"), F.lit(0).alias("turn"),
            nothing.cast("string").alias("market_id"), nothing.cast("double").alias("price"), "base_price"))
    )
    so_far = Window.partitionBy("slice").orderBy("time_raw", "turn").rowsBetween(Window.unboundedPreceding, 0)
    priced = rows.withColumn("base_price", F.last("base_price", ignorenulls=True).over(so_far))
    return priced.where("turn = 2 and base_price is not null").select(
        "market_id", "time_raw", (F.col("price") / F.col("base_price")).alias("price"))


def weekly_returns(ticks: DataFrame) -> DataFrame:
    """``market_id, week, change``: close over the close of the calendar week before, less 1, where both are above 0."""
    closes = ohlc(ticks, (WEEKLY,)).where("close > 0").select(
        "market_id", F.col("period_date").alias("week"), F.col("close").cast("double").alias("close"))
    in_order = Window.partitionBy("market_id").orderBy("week")
    last = closes.select("market_id", "week", "close", F.lag("week").over(in_order).alias("last_week"),
                         F.lag("close").over(in_order).alias("last_close"))
    return last.where(F.date_add("last_week", 7) == F.col("week")).select(
        "market_id", "week", (F.col("close") / F.col("last_close") - 1).alias("change"))


def correlations(returns: DataFrame, least_weeks: int = 3) -> DataFrame:
    """``market_a, market_b, weeks, correlation`` of each pair of markets with enough common weeks.

    Spark merges the sums of variance and covariance across partitions in centred form, so
    nearly constant returns lose no digits.  The correlation is NULL where one side's returns are constant.  Pairs
    only form inside a week, which has one row for each market.
    """
    a = returns.select("week", F.col("market_id").alias("market_a"), F.col("change").alias("a"))
    b = returns.select("week", F.col("market_id").alias("market_b"), F.col("change").alias("b"))
    pairs = a.join(b, "week").where("market_a < market_b").groupBy("market_a", "market_b").agg(
        F.count("*").alias("weeks"),
        F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")).alias("r"),
        F.least(F.max("a") - F.min("a"), F.max("b") - F.min("b")).alias("spread"))
    bounded = F.greatest(F.least("r", F.lit(1.0)), F.lit(-1.0))
    return pairs.where(F.col("weeks") >= least_weeks).select(
        "market_a", "market_b", "weeks", F.when(F.col("spread") > CONSTANT_RETURNS, bounded).alias("correlation"))
