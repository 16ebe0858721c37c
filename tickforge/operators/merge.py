"""Key-based merges: first write wins for ticks, upsert for bars.

Parquet has no MERGE, and the tick store is insert-only, so "insert if
absent" is an anti join of the incoming keys against the stored keys followed
by an append.  Bars are rewritten whole (see ``sources.stores.BarStore``), so an
upsert is a full outer join of stored and fresh bars on the bar key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.schemas import BAR_COLUMNS
from tickforge.settings import BAR_KEY, TICK_KEY

# Ticks of one task where many are compared by key.
TASK_ROWS = 500_000


def dealt_by_key(ticks: DataFrame, rows: int) -> DataFrame:
    """Deal ticks by key so that no task holds many more than ``TASK_ROWS`` of ``rows`` in all.

    Spark merges shuffled partitions up to a size in bytes.  Ticks take few bytes there and many in
    sorts and hash tables, so the memory of a task would grow with the table up to that size.  Tables that fit
    one task are left as they are.
    """
    if rows <= TASK_ROWS:
        return ticks
    least = int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ticks.repartition(max(least, -(-rows // TASK_ROWS)), *TICK_KEY)


def first_writes(incoming: DataFrame, order_col: str = "seq", carry=()) -> DataFrame:
    """One row per tick key: the row with the lowest ``order_col`` wins, with its
    price even when NULL.  Columns: market_id, time_raw, price, ``order_col`` and
    the ``carry`` columns of the winning row.

    ``dropDuplicates`` would keep an arbitrary row; ``min_by`` on a BIGINT keeps
    the hash aggregate and combines map-side before the shuffle.
    """
    return incoming.groupBy(*TICK_KEY).agg(
        F.min_by("price", order_col).alias("price"),
        F.min(order_col).alias(order_col),
        *[F.min_by(c, order_col).alias(c) for c in carry],
    )


def absent_keys(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming rows whose tick key is not in ``stored`` (compared exactly)."""
    return incoming.join(stored.select(*TICK_KEY), list(TICK_KEY), "left_anti")


def insert_if_absent(stored: DataFrame, incoming: DataFrame, order_col: str = "seq", carry=(),
                     rows: int = 0) -> DataFrame:
    """Ticks to append: first write per key among ``incoming``, for keys not stored.

    Stored ticks are never changed, whatever their price.  Appending the result
    and running again yields no rows.  ``stored`` may leave out months without incoming ticks.
    ``rows``, the number of ticks in both where it is known, bounds the ticks of a task.
    """
    stored, incoming = dealt_by_key(stored, rows), dealt_by_key(incoming, rows)
    return absent_keys(first_writes(incoming, order_col, carry), stored)


def upsert_bars(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge fresh bars into stored bars on (market_id, period_type, period_date).

    New keys are inserted as fresh.  Existing keys keep their stored open, even
    NULL, and take high, low and close from the fresh bar, even NULL: values are
    replaced, never combined.  Keys only stored stay unchanged; none is deleted.
    Presence flags, not ``coalesce``, tell a stored NULL from a missing bar.
    """
    s = stored.select(*BAR_COLUMNS).withColumn("_stored", F.lit(True))
    f = fresh.select(*BAR_COLUMNS).withColumn("_fresh", F.lit(True))
    s = s.select(*BAR_KEY, *[F.col(c).alias("s_" + c) for c in ("open", "high", "low", "close")], "_stored")
    f = f.select(*BAR_KEY, *[F.col(c).alias("f_" + c) for c in ("open", "high", "low", "close")], "_fresh")
    joined = s.join(f, list(BAR_KEY), "full")
    in_stored = F.coalesce(F.col("_stored"), F.lit(False))
    in_fresh = F.coalesce(F.col("_fresh"), F.lit(False))
    return joined.select(
        *BAR_KEY,
        F.when(in_stored, F.col("s_open")).otherwise(F.col("f_open")).alias("open"),
        *[
            F.when(in_fresh, F.col("f_" + c)).otherwise(F.col("s_" + c)).alias(c)
            for c in ("high", "low", "close")
        ],
    )
