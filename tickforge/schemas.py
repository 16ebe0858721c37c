"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 2)

TICKS = T.StructType(
    [
        T.StructField("market_id", T.StringType(), False),
        T.StructField("time_raw", T.LongType(), False),
        T.StructField("price", PRICE, True),
    ]
)

BARS = T.StructType(
    [
        T.StructField("market_id", T.StringType(), False),
        T.StructField("period_type", T.StringType(), False),
        T.StructField("period_date", T.DateType(), False),
        T.StructField("open", PRICE, True),
        T.StructField("high", PRICE, True),
        T.StructField("low", PRICE, True),
        T.StructField("close", PRICE, True),
    ]
)

FEED_MESSAGES = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("subscription", T.StringType(), False),
        T.StructField("message", T.StringType(), False),
    ]
)

REJECTS = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("subscription", T.StringType(), True),
        T.StructField("reason", T.StringType(), False),
        T.StructField("message", T.StringType(), True),
    ]
)

TICK_COLUMNS = [f.name for f in TICKS.fields]
BAR_COLUMNS = [f.name for f in BARS.fields]
