"""Tick series made even, made small, and searched for gaps."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.clock import local_day, wall_order_key
from tickforge.schemas import TICK_COLUMNS
from tickforge.settings import NEW_YORK
from tickforge.sources.tables import materialize

HOUR_MS = 3_600_000


def hourly_prices(ticks: DataFrame) -> DataFrame:
    """``market_id, time_raw, price, age_ms``: each market's latest price at every full UTC hour.

    NULL prices are skipped.  A series starts with the market's first full hour and all end with
    the last full hour that any market has reached.  Ticks are first reduced to one a market
    and hour, so only those rows meet in a window by market.
    """
    hour = F.col("time_raw") + F.pmod(-F.col("time_raw"), F.lit(HOUR_MS))  # the first full hour that sees the tick
    latest = materialize(ticks.where("price is not null").groupBy("market_id", hour.alias("hour")).agg(
        F.max("time_raw").alias("seen"), F.max_by("price", "time_raw").alias("price")), "hours")
    last_tick = latest.agg(F.max("seen")).first()[0]
    end = F.lit(0 if last_tick is None else last_tick // HOUR_MS * HOUR_MS).cast("long")
    following = F.lead("hour").over(Window.partitionBy("market_id").orderBy("hour")) - HOUR_MS
    spans = latest.withColumn("until", F.least(F.coalesce(following, end), end)).where("hour <= until")
    return spans.select(
        "market_id", F.explode(F.sequence("hour", "until", F.lit(HOUR_MS).cast("long"))).alias("time_raw"), "price", "seen"
    ).select("market_id", "time_raw", "price", (F.col("time_raw") - F.col("seen")).alias("age_ms"))


def chart_ticks(ticks: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """The first, last, highest and lowest tick of each market and local day, each once.

    Daily, weekly and monthly bars over the result equal those over all ticks.  Of equal
    prices the earliest tick counts; a NULL price can only be first or last.
    """
    # Price and time in one decimal, so that the ticks are combined by hashing before they are shuffled.
    # A cent weighs more than any time of a calendar with four-digit years.
    scaled = F.col("price") * F.lit(Decimal(10**17))
    time = F.col("time_raw").cast("decimal(19,0)")
    order = wall_order_key("time_raw", tz)
    days = ticks.groupBy("market_id", local_day("time_raw", tz).alias("day")).agg(
        F.min_by("time_raw", order).alias("first_time"), F.min_by("price", order).alias("first"),
        F.max_by("time_raw", order).alias("last_time"), F.max_by("price", order).alias("last"),
        F.max_by("time_raw", scaled - time).alias("high_time"), F.max("price").alias("high"),
        F.min_by("time_raw", scaled + time).alias("low_time"), F.min("price").alias("low"))
    kept = F.array(*[F.struct(F.col(f"{name}_time").alias("time_raw"), F.col(name).alias("price"))
                     for name in ("first", "last", "high", "low")])
    return days.select("market_id", F.inline(F.array_distinct(kept))).where("time_raw is not null").select(*TICK_COLUMNS)


def missing_stretches(stored: DataFrame, missing: DataFrame, slice_ms: int = HOUR_MS) -> DataFrame:
    """Runs of ``missing`` ticks of a market with no stored tick between them.

    Columns: market_id, first_time_raw, last_time_raw, ticks, local_before, local_after (the
    nearest stored ticks, NULL where there is none).  Ticks are only put in order inside
    their slice of time, and only where it misses some.  The nearest stored ticks outside the
    slice are found among one row for each market and slice.
    """
    at = F.floor(F.col("time_raw") / slice_ms).cast("long").alias("slice")
    nothing = F.lit(None).cast("long")
    rows = stored.select("market_id", at, "time_raw", F.col("time_raw").alias("stored")).unionByName(
        missing.select("market_id", at, "time_raw", nothing.alias("stored")))
    slices = rows.groupBy("market_id", "slice").agg(
        F.min("stored").alias("first"), F.max("stored").alias("last"), F.count_if(F.col("stored").isNull()).alias("missing"))
    in_order = Window.partitionBy("market_id").orderBy("slice")
    around = slices.select(
        "market_id", "slice", "missing",
        F.last("last", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("before_slice"),
        F.first("first", ignorenulls=True).over(in_order.rowsBetween(1, Window.unboundedFollowing)).alias("after_slice"),
    ).where("missing > 0").drop("missing")
    inside = Window.partitionBy("market_id", "slice").orderBy("time_raw")
    # The next stored tick is the last one seen when going backwards, which needs no frame of its own for each row.
    backwards = Window.partitionBy("market_id", "slice").orderBy(F.desc("time_raw"))
    placed = rows.join(around, ["market_id", "slice"]).select(
        "market_id", "time_raw", "stored",
        F.coalesce(F.last("stored", ignorenulls=True).over(inside), "before_slice").alias("local_before"),
        F.coalesce(F.last("stored", ignorenulls=True).over(backwards), "after_slice").alias("local_after"))
    return placed.where("stored is null").groupBy("market_id", "local_before", "local_after").agg(
        F.min("time_raw").alias("first_time_raw"), F.max("time_raw").alias("last_time_raw"), F.count("*").alias("ticks")
    ).select("market_id", "first_time_raw", "last_time_raw", "ticks", "local_before", "local_after")
