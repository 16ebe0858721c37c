"""Jobs over the landed feed: decoding, rejects, first writes and bar upkeep."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.functions.clock import local_day
from tickforge.operators import messages as msg
from tickforge.operators.bars import daily_parts, roll_up
from tickforge.operators.merge import absent_keys, dealt_by_key, insert_if_absent as _insert_if_absent, upsert_bars
from tickforge.plans.bars import aggregated_markets, only_markets, refresh_touched, touched_periods as _touched
from tickforge.schemas import TICK_COLUMNS
from tickforge.settings import BAD_JSON, BAD_PRICE, BAD_TIME, BAR_KEY, NEW_YORK, PERIOD_TYPES
from tickforge.sources.stores import BarStore, TickStore, months_of
from tickforge.sources.tables import materialize, read_table, work_path


def _feed(spark, tables_dir):
    return read_table(spark, tables_dir, "feed_messages")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed message decoded into type, id, time and value, with ``valid``."""
    decoded = msg.decode_messages(_feed(spark, tables_dir).select("seq", "subscription", "message"))
    return decoded.select("seq", "subscription", "valid", "type", "id", "time", "value")


def select_value_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded value messages of the subscribed market."""
    decoded = msg.decode_messages(_feed(spark, tables_dir).select("seq", "subscription", "message"))
    return msg.select_value_messages(decoded)


def classified(spark: SparkSession, tables_dir: str, keep_message: bool = False) -> DataFrame:
    """Every feed message with its outcome and tick fields (see ``operators.messages``);
    the raw text is dropped unless ``keep_message``, so later shuffles stay narrow."""
    feed = _feed(spark, tables_dir)
    cols = ["seq", "received_at", "subscription", "message"]
    out = msg.classify_feed(feed.select(*cols))
    return out if keep_message else out.drop("message")


def conform_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ticks of the selected value messages (seq, market_id, time_raw, price)."""
    return msg.accepted_ticks(classified(spark, tables_dir)).select("seq", "market_id", "time_raw", "price")


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that cannot become a tick, with its reason, written to a quarantine table."""
    rejects = msg.rejected_messages(classified(spark, tables_dir, keep_message=True))
    path = work_path(spark, "quarantine")
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def new_feed_ticks(spark: SparkSession, tables_dir: str, stored: DataFrame = None, carry=()) -> DataFrame:
    """insert_if_absent over the whole feed: first write per key, keys not yet stored."""
    if stored is None:
        stored = read_table(spark, tables_dir, "local_ticks")
    incoming = msg.accepted_ticks(classified(spark, tables_dir))
    return _insert_if_absent(stored, incoming, carry=carry)


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed ticks to append (first write wins, stored ticks never change); appended
    to a tick store over local_ticks.  Returns the appended rows with their seq."""
    store = TickStore(spark, work_path(spark, "ticks"), base=read_table(spark, tables_dir, "local_ticks"),
                      keep_seq=True)
    accepted = materialize(msg.accepted_ticks(classified(spark, tables_dir)).select(
        "seq", "market_id", "time_raw", "price"))
    store.append(_insert_if_absent(store.read(months_of(accepted)), accepted))
    return store.appended(with_extra=True).select("market_id", "time_raw", "price", "seq")


def price_disagreements(incoming: DataFrame) -> DataFrame:
    """Tick keys sent more than once with prices not all equal (NULL is one more
    value), with the count of messages, of distinct prices, and the kept first write."""
    per_key = incoming.groupBy("market_id", "time_raw").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.count_distinct("price") + F.max(F.col("price").isNull().cast("int"))).cast("long").alias("prices"),
        F.min("seq").alias("kept_seq"),
        F.min_by("price", "seq").alias("kept_price"),
    )
    return per_key.filter((F.col("messages") > 1) & (F.col("prices") > 1))


def duplicate_tick_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick keys the feed sent more than once with disagreeing prices."""
    accepted = msg.accepted_ticks(classified(spark, tables_dir)).select("seq", "market_id", "time_raw", "price")
    return price_disagreements(dealt_by_key(accepted, _feed(spark, tables_dir).count()))


def touched_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly periods holding accepted feed ticks of aggregated markets."""
    accepted = msg.accepted_ticks(classified(spark, tables_dir))
    accepted = only_markets(accepted, aggregated_markets(read_table(spark, tables_dir, "markets")))
    return _touched(accepted)


def incremental_bar_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the feed's new ticks, then refresh only the bars of touched periods."""
    markets = read_table(spark, tables_dir, "markets")
    store = TickStore(spark, work_path(spark, "ticks"), base=read_table(spark, tables_dir, "local_ticks"))
    bars = BarStore(spark, work_path(spark, "bars"), initial=read_table(spark, tables_dir, "stored_bars"))
    accepted = materialize(msg.accepted_ticks(classified(spark, tables_dir)).select(
        "seq", "market_id", "time_raw", "price"))
    touched = _touched(only_markets(accepted, aggregated_markets(markets)))
    store.append(_insert_if_absent(store.read(months_of(accepted)), accepted))
    refresh_touched(store, bars, touched)
    return bars.read()


def feed_quality(classified_feed: DataFrame, new_ticks: DataFrame) -> DataFrame:
    """Per subscription: messages, accepted, new, filtered and rejects by reason."""
    by_outcome = classified_feed.groupBy("subscription").agg(
        F.count(F.lit(1)).alias("messages"),
        *[
            F.count_if(F.col("outcome") == F.lit(o)).alias(name)
            for name, o in (
                ("accepted", msg.ACCEPTED),
                ("filtered", msg.FILTERED),
                ("bad_json", BAD_JSON),
                ("bad_time", BAD_TIME),
                ("bad_price", BAD_PRICE),
            )
        ],
    )
    # An accepted message's market is its subscription, so the winning message
    # of a new tick key was sent on the connection of the key's market.
    new = new_ticks.groupBy(F.col("market_id").alias("subscription")).agg(F.count(F.lit(1)).alias("new"))
    joined = by_outcome.join(new, "subscription", "left")
    return joined.select(
        "subscription",
        "messages",
        "accepted",
        F.coalesce(F.col("new"), F.lit(0)).cast("long").alias("new"),
        "filtered",
        "bad_json",
        "bad_time",
        "bad_price",
    )


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscribed market, feed messages counted by outcome."""
    cls = materialize(classified(spark, tables_dir))
    new = _insert_if_absent(read_table(spark, tables_dir, "local_ticks"), msg.accepted_ticks(cls))
    return feed_quality(cls, new)


def first_written_by_batch(stored_ticks: DataFrame, accepted: DataFrame, batch_col: str = "batch") -> DataFrame:
    """The ticks that replaying ``accepted`` in batches appends, each with its batch.

    The earliest batch that holds a key writes it, with its price of lowest ``seq``.
    """
    per_batch = accepted.groupBy("market_id", "time_raw", batch_col).agg(F.min_by("price", "seq").alias("price"))
    firsts = per_batch.groupBy("market_id", "time_raw").agg(
        F.min_by("price", batch_col).alias("price"), F.min(batch_col).alias(batch_col))
    return absent_keys(firsts, stored_ticks)


def bars_by_batch(ticks: DataFrame, stored_bars: DataFrame, batch_col: str = "batch", tz: str = NEW_YORK) -> DataFrame:
    """Each bar as it stands after each batch that changes it.

    A refresh after a batch sees all ticks up to it, so high, low and close run on from
    batch to batch.  A stored bar keeps its open; a new bar keeps the open that its first
    batch gave it.  One running aggregate therefore gives every refresh at once.
    """
    per_batch = roll_up(daily_parts(ticks, tz, extra_keys=(batch_col,)), PERIOD_TYPES, extra_keys=(batch_col,))
    so_far = Window.partitionBy(*BAR_KEY).orderBy(batch_col)
    states = per_batch.select(
        *BAR_KEY,
        batch_col,
        F.first("open").over(so_far).alias("open"),
        F.max("high").over(so_far).alias("high"),
        F.min("low").over(so_far).alias("low"),
        F.max_by("close", "last_key").over(so_far).alias("close"),
    )
    kept = stored_bars.select(*BAR_KEY, F.struct("open").alias("_kept"))
    first_open = F.when(F.col("_kept").isNotNull(), F.col("_kept.open")).otherwise(F.col("open"))
    return states.join(kept, list(BAR_KEY), "left").withColumn("open", first_open).drop("_kept")


def batched_bar_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar table live operation yields when the feed is replayed in daily
    batches (UTC date of arrival), each batch appending ticks then refreshing bars.

    The ticks of all batches are appended, then the bars are written as they stand
    after each batch, and the last state of each becomes the bar table.
    """
    accepted = materialize(msg.accepted_ticks(classified(spark, tables_dir)).select(
        "seq", "market_id", "time_raw", "price", local_day(F.unix_millis("received_at"), "UTC").alias("batch")))
    stored = read_table(spark, tables_dir, "local_ticks")
    store = TickStore(spark, work_path(spark, "ticks"), base=stored)
    bars = BarStore(spark, work_path(spark, "bars"), initial=read_table(spark, tables_dir, "stored_bars"))
    first_batch = accepted.agg(F.min("batch")).first()[0]
    if first_batch is None:
        return bars.read()
    new = materialize(first_written_by_batch(stored, accepted), "new_ticks")
    store.append(new)
    # Stored ticks are there from the first refresh on.
    ticks = stored.select(*TICK_COLUMNS).withColumn("batch", F.lit(first_batch)).unionByName(new)
    ticks = only_markets(ticks, aggregated_markets(read_table(spark, tables_dir, "markets")))
    states = materialize(bars_by_batch(ticks, bars.read()), "bars_by_batch")
    values = F.struct("open", "high", "low", "close")
    last = states.groupBy(*BAR_KEY).agg(F.max_by(values, "batch").alias("last")).select(*BAR_KEY, "last.*")
    bars.replace(upsert_bars(bars.read(), last))
    return bars.read()
