"""Open/high/low/close bars from ticks.

Open and close are the prices of the first and last tick of a period by local
wall clock (ties by ``time_raw``), NULL prices included; high and low skip NULL
prices.  Periods are local days, Monday-based weeks and calendar months.

Plan: one hash aggregate per (market, local day) with ``min_by``/``max_by`` on
a single BIGINT order key (partial aggregation before the shuffle), then every
daily row is stacked into its day, week and month and aggregated again.  The
second aggregate reads one row per market-day, so the tick table is scanned
and shuffled once however many period types are asked for.  Months are rolled
up from days, never from weeks (a week can span two months).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions.clock import local_day, month_start, wall_clock, wall_order_key, week_start
from tickforge.settings import DAILY, MONTHLY, NEW_YORK, PERIOD_TYPES, WEEKLY
from tickforge.schemas import BAR_COLUMNS


def with_local_time(ticks: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Add ``time_est``: the local wall clock of ``time_raw``."""
    return ticks.withColumn("time_est", wall_clock("time_raw", tz))


def with_periods(ticks: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Add the local ``day``, its Monday ``week`` and its ``month``."""
    day = local_day("time_raw", tz)
    return (
        ticks.withColumn("day", day)
        .withColumn("week", week_start("day"))
        .withColumn("month", month_start("day"))
    )


def daily_parts(ticks: DataFrame, tz: str = NEW_YORK, extra_keys=()) -> DataFrame:
    """Per (market_id, day, *extra_keys): first/last order keys and ticks, open,
    high, low and close.  The building block of every bar."""
    keyed = ticks.select(
        "market_id",
        *extra_keys,
        "time_raw",
        "price",
        local_day("time_raw", tz).alias("day"),
        wall_order_key("time_raw", tz).alias("order_key"),
    )
    return keyed.groupBy("market_id", "day", *extra_keys).agg(
        F.min("order_key").alias("first_key"),
        F.min_by("time_raw", "order_key").alias("first_time_raw"),
        F.min_by("price", "order_key").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max("order_key").alias("last_key"),
        F.max_by("time_raw", "order_key").alias("last_time_raw"),
        F.max_by("price", "order_key").alias("close"),
    )


def first_last_price(ticks: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """First and last tick of each market's local day, and their prices."""
    return daily_parts(ticks, tz).select(
        "market_id",
        "day",
        "first_time_raw",
        F.col("open").alias("first_price"),
        "last_time_raw",
        F.col("close").alias("last_price"),
    )


def _period_rows(parts: DataFrame, period_types, extra_keys=()) -> DataFrame:
    """Stack each daily row into one row per requested period type."""
    starts = {
        DAILY: F.col("day"),
        WEEKLY: week_start("day"),
        MONTHLY: month_start("day"),
    }
    periods = F.array(
        *[
            F.struct(F.lit(p).alias("period_type"), starts[p].alias("period_date"))
            for p in period_types
        ]
    )
    return parts.select(
        "market_id", *extra_keys, F.inline(periods), "first_key", "open", "high", "low", "last_key", "close"
    )


def roll_up(parts: DataFrame, period_types=PERIOD_TYPES, extra_keys=()) -> DataFrame:
    """Aggregate daily parts into bars of the given period types, keeping the
    order keys so that results can be rolled up or compared further."""
    rows = _period_rows(parts, period_types, extra_keys)
    return rows.groupBy("market_id", "period_type", "period_date", *extra_keys).agg(
        F.min("first_key").alias("first_key"),
        F.min_by("open", "first_key").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("last_key").alias("last_key"),
        F.max_by("close", "last_key").alias("close"),
    )


def ohlc(ticks: DataFrame, period_types=PERIOD_TYPES, tz: str = NEW_YORK) -> DataFrame:
    """Bars of the given period types from ticks (market_id, time_raw, price).

    One row per (market_id, period_type, period_date) holding at least one tick.
    """
    period_types = tuple(period_types)
    unknown = set(period_types) - set(PERIOD_TYPES)
    if unknown:
        raise ValueError(f"unknown period types: {sorted(unknown)}")
    parts = daily_parts(ticks, tz)
    if period_types == (DAILY,):
        bars = parts.select(
            "market_id",
            F.lit(DAILY).alias("period_type"),
            F.col("day").alias("period_date"),
            "open",
            "high",
            "low",
            "close",
        )
    else:
        bars = roll_up(parts, period_types)
    return bars.select(*BAR_COLUMNS)
