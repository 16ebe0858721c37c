"""Feed messages: decode, select, type, and classify.

Every message ends in exactly one outcome:

* ``bad_json``  not exactly one strict JSON object
* ``filtered``  a valid object that is not a value message of the subscribed market
* ``bad_time``  a selected message whose time is not an integer instant (years 1-9999)
* ``bad_price`` a selected message whose value is not a storable decimal number
* ``accepted``  a tick: (market_id, time_raw, price), price NULL when value is absent

A bad message never fails the job: every check is a ``try_cast`` or a pattern.
"""

from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions.clock import in_time_range
from tickforge.functions.json_fields import decode_json_fields
from tickforge.functions.numbers import price_from_text, time_from_text
from tickforge.settings import BAD_JSON, BAD_PRICE, BAD_TIME

ACCEPTED = "accepted"
FILTERED = "filtered"


def spread_for_python(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-bound Python work.

    A source with fewer splits than the cluster has cores (a small micro-batch)
    would run the decoder in a few tasks.  Of a larger one the number of splits says
    little: all rows of a Parquet row group come from one of them.  So its rows are
    dealt evenly, by hash, as that takes no sort.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except (PySparkAttributeError, PySparkNotImplementedError):
        # Sessions without RDD access (Spark Connect) keep the source's splits.
        return df
    if splits < cores:
        return df.repartition(cores)
    return df.hint("rebalance", *df.columns)


def decode_messages(feed: DataFrame, message_col: str = "message") -> DataFrame:
    """Add ``valid``, ``type``, ``id``, ``time`` and ``value`` decoded from the
    message text (all NULL for an invalid message)."""
    decoded = decode_json_fields(message_col)
    return spread_for_python(feed).withColumn("_decoded", decoded).select(
        "*",
        F.col("_decoded.valid").alias("valid"),
        F.col("_decoded.type").alias("type"),
        F.col("_decoded.id").alias("id"),
        F.col("_decoded.time").alias("time"),
        F.col("_decoded.value").alias("value"),
    ).drop("_decoded")


def is_selected(subscription_col: str = "subscription"):
    """Value messages of the subscribed market; comparison is exact."""
    match = F.col("valid") & (F.col("type") == F.lit("value")) & (F.col("id") == F.col(subscription_col))
    return F.coalesce(match, F.lit(False))


def select_value_messages(decoded: DataFrame, subscription_col: str = "subscription") -> DataFrame:
    """Decoded value messages whose id equals the connection's subscription."""
    return decoded.filter(is_selected(subscription_col)).select(
        "seq", F.col("id").alias("market_id"), "time", "value"
    )


def with_tick_fields(selected: DataFrame) -> DataFrame:
    """Add ``time_raw``, ``price`` and ``reject`` (NULL, bad_time or bad_price).

    Time is checked first: an integer written as digits (JSON integer or
    string), within 64 bits and years 1 to 9999.  A NULL value keeps the row
    with a NULL price; any other value must be a decimal number that, rounded
    half away from zero to two decimals, stays below 10^16.
    """
    time_raw = time_from_text("time")
    price = price_from_text("value")
    time_ok = time_raw.isNotNull() & in_time_range(time_raw)
    price_ok = F.col("value").isNull() | price.isNotNull()
    reject = F.when(~time_ok, F.lit(BAD_TIME)).when(~price_ok, F.lit(BAD_PRICE))
    return selected.select(
        "*",
        F.when(time_ok, time_raw).alias("time_raw"),
        F.when(time_ok & price_ok, price).alias("price"),
        reject.alias("reject"),
    )


def conform_ticks(selected: DataFrame) -> DataFrame:
    """Typed ticks of selected value messages; rows that cannot be stored are dropped."""
    typed = with_tick_fields(selected)
    return typed.filter(F.col("reject").isNull()).select("seq", "market_id", "time_raw", "price")


def classify_feed(feed: DataFrame) -> DataFrame:
    """Every feed message with its outcome and, when accepted, its tick.

    Input columns: seq, subscription, message (others are kept).  Adds
    ``outcome`` and ``market_id``, ``time_raw``, ``price`` (NULL unless accepted).
    The JSON decoder runs once per message; the rest is built-in expressions.
    """
    decoded = decode_messages(feed)
    selected = is_selected()
    typed = with_tick_fields(decoded.withColumn("market_id", F.when(selected, F.col("id"))))
    outcome = (
        F.when(~F.col("valid"), F.lit(BAD_JSON))
        .when(~selected, F.lit(FILTERED))
        .when(F.col("reject").isNotNull(), F.col("reject"))
        .otherwise(F.lit(ACCEPTED))
    )
    accepted = outcome == F.lit(ACCEPTED)
    return typed.select(
        *[c for c in feed.columns],
        outcome.alias("outcome"),
        F.when(accepted, F.col("market_id")).alias("market_id"),
        F.when(accepted, F.col("time_raw")).alias("time_raw"),
        F.when(accepted, F.col("price")).alias("price"),
    )


def accepted_ticks(classified: DataFrame) -> DataFrame:
    """Accepted ticks of a classified feed: seq, market_id, time_raw, price (+ other feed columns)."""
    return classified.filter(F.col("outcome") == F.lit(ACCEPTED)).drop("outcome")


def rejected_messages(classified: DataFrame) -> DataFrame:
    """Rejected messages: seq, subscription, reason, message (unchanged)."""
    return classified.filter(F.col("outcome").isin(BAD_JSON, BAD_TIME, BAD_PRICE)).select(
        "seq", "subscription", F.col("outcome").alias("reason"), "message"
    )
