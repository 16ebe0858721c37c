"""Comparing the remote and local tick stores, and the bulk migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.clock import local_day
from tickforge.schemas import TICK_COLUMNS
from tickforge.settings import NEW_YORK, TICK_KEY
from tickforge.sources.stores import TickStore
from tickforge.sources.tables import materialize, read_table, work_path


def _stores(spark, tables_dir):
    return read_table(spark, tables_dir, "remote_ticks"), read_table(spark, tables_dir, "local_ticks")


def compare_stores(remote: DataFrame, local: DataFrame) -> DataFrame:
    """Full outer join of both stores on the tick key, with presence flags and
    ``conflict`` (both present, prices differ, NULL equal only to NULL)."""
    r = remote.select(*TICK_KEY, F.col("price").alias("remote_price"), F.lit(True).alias("in_remote"))
    loc = local.select(*TICK_KEY, F.col("price").alias("local_price"), F.lit(True).alias("in_local"))
    joined = r.join(loc, list(TICK_KEY), "full")
    in_remote = F.coalesce(F.col("in_remote"), F.lit(False))
    in_local = F.coalesce(F.col("in_local"), F.lit(False))
    return joined.select(
        *TICK_KEY,
        "remote_price",
        "local_price",
        in_remote.alias("in_remote"),
        in_local.alias("in_local"),
        (in_remote & in_local & ~F.col("remote_price").eqNullSafe(F.col("local_price"))).alias("conflict"),
    )


def price_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick keys held by both stores with different prices."""
    remote, local = _stores(spark, tables_dir)
    r = remote.select(*TICK_KEY, F.col("price").alias("remote_price"))
    loc = local.select(*TICK_KEY, F.col("price").alias("local_price"))
    both = r.join(loc, list(TICK_KEY))
    return both.filter(~F.col("remote_price").eqNullSafe(F.col("local_price")))


def reconcile_days(remote: DataFrame, local: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Per market and local day: ticks on each side, missing and extra keys, price conflicts."""
    cmp = compare_stores(remote, local).withColumn("day", local_day("time_raw", tz))
    return cmp.groupBy("market_id", "day").agg(
        F.count_if(F.col("in_remote")).alias("remote_ticks"),
        F.count_if(F.col("in_local")).alias("local_ticks"),
        F.count_if(F.col("in_remote") & ~F.col("in_local")).alias("missing_local"),
        F.count_if(F.col("in_local") & ~F.col("in_remote")).alias("extra_local"),
        F.count_if(F.col("conflict")).alias("price_conflicts"),
    )


def day_fingerprints(ticks: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """``market_id, day, ticks, print``: the count of each market's day and a digest of its ticks in any order.

    Two exclusive-or sums of 64-bit hashes; they combine before the shuffle, so only one row
    for each market and day is sent.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(salt), "time_raw", "price")) for salt in (1, 2)]
    return ticks.groupBy("market_id", local_day("time_raw", tz).alias("day")).agg(
        F.count("*").alias("ticks"), F.struct(*hashes).alias("print"))


def reconcile_changed_days(remote: DataFrame, local: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """The result of ``reconcile_days`` for stores that mostly agree: ticks are only joined for days whose
    fingerprints differ.  Keys must be unique on each side."""
    r, loc = (day_fingerprints(t, tz).toDF("market_id", "day", f"{side}_ticks", f"{side}_print")
              for t, side in ((remote, "remote"), (local, "local")))
    days = materialize(r.join(loc, ["market_id", "day"], "full"), "fingerprints")
    differs = F.coalesce(F.col("remote_print") != F.col("local_print"), F.lit(False))
    changed = days.filter(differs).select("market_id", "day")

    def of_changed_days(ticks: DataFrame) -> DataFrame:
        return ticks.withColumn("day", local_day("time_raw", tz)).join(changed, ["market_id", "day"], "left_semi")

    none = F.lit(0).cast("long")
    on_remote, on_local = F.coalesce("remote_ticks", none), F.coalesce("local_ticks", none)
    settled = days.filter(~differs).select(
        "market_id", "day", on_remote.alias("remote_ticks"), on_local.alias("local_ticks"),
        F.when(F.col("local_ticks").isNull(), on_remote).otherwise(none).alias("missing_local"),
        F.when(F.col("remote_ticks").isNull(), on_local).otherwise(none).alias("extra_local"), none.alias("price_conflicts"))
    return settled.unionByName(reconcile_days(of_changed_days(remote), of_changed_days(local), tz))


def changed_day_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stores compared per market and day, joining only the days that differ."""
    return reconcile_changed_days(*_stores(spark, tables_dir))


def remote_local_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remote and local stores compared per market and New York day."""
    return reconcile_days(*_stores(spark, tables_dir))


def migration_counts(remote: DataFrame, local: DataFrame) -> DataFrame:
    """Per remote market: fetched, inserted (key absent locally) and conflicts."""
    r = remote.select(*TICK_KEY, F.col("price").alias("remote_price"))
    loc = local.select(*TICK_KEY, F.col("price").alias("local_price"), F.lit(True).alias("in_local"))
    joined = r.join(loc, list(TICK_KEY), "left")
    return joined.groupBy("market_id").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(F.col("in_local").isNull()).alias("inserted"),
        F.count_if(F.col("in_local").isNotNull() & ~F.col("remote_price").eqNullSafe(F.col("local_price"))).alias(
            "conflicts"),
    )


def migration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market, what a bulk migration fetches, inserts and leaves in conflict."""
    return migration_counts(*_stores(spark, tables_dir))


def migrate(store: TickStore, source: DataFrame) -> DataFrame:
    """Append every source tick whose key the store lacks; stored ticks win.
    Running it again adds nothing.  Returns the appended ticks."""
    new = materialize(source.select(*TICK_COLUMNS).join(store.read().select(*TICK_KEY), list(TICK_KEY), "left_anti"))
    store.append(new)
    return new


def tick_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The local tick table after a bulk copy of every remote tick."""
    remote, local = _stores(spark, tables_dir)
    store = TickStore(spark, work_path(spark, "ticks"), base=local)
    migrate(store, remote)
    return store.read()


# Reference SQL (DuckDB).
_NY_DAY = "CAST(timezone('America/New_York', timezone('UTC', epoch_ms(time_raw))) AS DATE)"

PRICE_CONFLICTS_SQL = """
SELECT r.market_id, r.time_raw, r.price AS remote_price, l.price AS local_price
FROM remote_ticks r JOIN local_ticks l ON r.market_id = l.market_id AND r.time_raw = l.time_raw
WHERE r.price IS DISTINCT FROM l.price
"""

REMOTE_LOCAL_RECONCILE_SQL = f"""
WITH j AS (
  SELECT coalesce(r.market_id, l.market_id) AS market_id, coalesce(r.time_raw, l.time_raw) AS time_raw,
         r.market_id IS NOT NULL AS in_r, l.market_id IS NOT NULL AS in_l, r.price AS rp, l.price AS lp
  FROM remote_ticks r FULL OUTER JOIN local_ticks l ON r.market_id = l.market_id AND r.time_raw = l.time_raw)
SELECT market_id, {_NY_DAY} AS day,
       count(*) FILTER (WHERE in_r) AS remote_ticks, count(*) FILTER (WHERE in_l) AS local_ticks,
       count(*) FILTER (WHERE in_r AND NOT in_l) AS missing_local,
       count(*) FILTER (WHERE in_l AND NOT in_r) AS extra_local,
       count(*) FILTER (WHERE in_r AND in_l AND rp IS DISTINCT FROM lp) AS price_conflicts
FROM j GROUP BY 1, 2
"""

MIGRATION_REPORT_SQL = """
SELECT r.market_id, count(*) AS fetched, count(*) FILTER (WHERE l.market_id IS NULL) AS inserted,
       count(*) FILTER (WHERE l.market_id IS NOT NULL AND r.price IS DISTINCT FROM l.price) AS conflicts
FROM remote_ticks r LEFT JOIN local_ticks l ON r.market_id = l.market_id AND r.time_raw = l.time_raw
GROUP BY r.market_id
"""

TICK_MIGRATION_SQL = """
SELECT market_id, time_raw, price FROM local_ticks
UNION ALL
SELECT r.market_id, r.time_raw, r.price FROM remote_ticks r
WHERE NOT EXISTS (SELECT 1 FROM local_ticks l WHERE l.market_id = r.market_id AND l.time_raw = r.time_raw)
"""
