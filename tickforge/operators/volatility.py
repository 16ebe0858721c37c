"""Average price and volatility of each market's days, weeks and months.

Statistics of neighbouring stretches of ticks can be merged: each keeps its first and last tick
beside its sums, and the step from one stretch to the next is added when they are joined.
Ticks are put in order inside an hour only; days, weeks and months are merged from hours.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.clock import local_day, month_start, week_start
from tickforge.settings import DAILY, MONTHLY, NEW_YORK, WEEKLY

HOUR_MS = 3_600_000
STATISTICS = "market_id string, period_type string, period_date date, ticks bigint, average_price double, volatility double"


def _steps(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add what lies between each row and the one before it: ``gap_area`` (price by time) and ``gap_square``."""
    in_order = Window.partitionBy(*keys).orderBy("first_time")
    before = F.lag("last_price").over(in_order)
    return rows.select(
        "*", (before * (F.col("first_time") - F.lag("last_time").over(in_order))).alias("gap_area"),
        F.pow(F.ln("first_price") - F.ln(before), F.lit(2)).alias("gap_square"))


def _merged(rows: DataFrame, keys: list[str]) -> DataFrame:
    return _steps(rows, keys).groupBy(*keys).agg(
        F.sum("ticks").alias("ticks"),
        F.min("first_time").alias("first_time"), F.min_by("first_price", "first_time").alias("first_price"),
        F.max("last_time").alias("last_time"), F.max_by("last_price", "first_time").alias("last_price"),
        F.sum(F.col("area") + F.coalesce("gap_area", F.lit(0.0))).alias("area"),
        F.sum(F.col("square") + F.coalesce("gap_square", F.lit(0.0))).alias("square"))


def volatility(ticks: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """``market_id, period_type, period_date, ticks, average_price, volatility`` (see ``STATISTICS``).

    Only prices above 0 count.  The average weighs each price by the time until the next tick of
    the period; the volatility is the root of the summed squares of logarithmic price changes.
    """
    price = F.col("price").cast("double")
    single = ticks.where("price > 0").select(
        "market_id", local_day("time_raw", tz).alias("day"), F.floor(F.col("time_raw") / HOUR_MS).alias("hour"),
        F.lit(1).alias("ticks"), F.col("time_raw").alias("first_time"), price.alias("first_price"),
        F.col("time_raw").alias("last_time"), price.alias("last_price"), F.lit(0.0).alias("area"), F.lit(0.0).alias("square"))
    hours = _merged(single, ["market_id", "day", "hour"])
    starts = {DAILY: F.col("day"), WEEKLY: week_start("day"), MONTHLY: month_start("day")}
    periods = F.array(*[F.struct(F.lit(name).alias("period_type"), start.alias("period_date")) for name, start in starts.items()])
    whole = _merged(hours.select("*", F.inline(periods)), ["market_id", "period_type", "period_date"])
    average = F.try_divide("area", F.col("last_time") - F.col("first_time"))
    return whole.select("market_id", "period_type", "period_date", "ticks",
                        F.coalesce(average, "first_price").alias("average_price"), F.sqrt("square").alias("volatility"))
