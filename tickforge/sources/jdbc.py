"""Tick tables in a relational database, read and written through JDBC.

Reads are split by ``time_raw`` into disjoint slices, one query (and one task)
each, and restricted to the requested ranges in the database's WHERE clause.
Overlapping ranges are merged first: overlapping JDBC predicates would read
the same rows twice.  Writes append only keys the table lacks, in batches,
and name only market_id, time_raw and price, so columns the database derives
(a local wall-clock column, for instance) are left to it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators.ranges import merge_ranges
from tickforge.schemas import PRICE, TICK_COLUMNS
from tickforge.settings import TICK_KEY
from tickforge.sources.tables import materialize


def slice_predicates(merged, splits: int, column: str = "time_raw"):
    """At most ``splits`` disjoint WHERE predicates that cover the merged ranges,
    each an OR of bounds over about the same length of time."""
    share = max(1, -(-sum(end - start for start, end in merged) // splits))
    slices, room = [[]], share
    for start, end in merged:
        while start < end:
            if not room:
                slices.append([])
                room = share
            stop = min(end, start + room)
            slices[-1].append(f"({column} >= {start} AND {column} < {stop})")
            room -= stop - start
            start = stop
    return [" OR ".join(terms) for terms in slices if terms]


def _typed(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("market_id").cast("string").alias("market_id"),
        F.col("time_raw").cast("bigint").alias("time_raw"),
        F.col("price").cast(PRICE).alias("price"),
    )


def read_ticks_jdbc(spark: SparkSession, url: str, table: str, ranges: DataFrame = None, splits: int = 8,
                    properties: dict = None, fetchsize: int = 20_000) -> DataFrame:
    """Ticks (market_id, time_raw, price) of a database table, optionally only
    inside the given half-open ranges, read in parallel slices of time_raw."""
    props = {"fetchsize": str(fetchsize), **(properties or {})}
    if ranges is None:
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
        for k, v in props.items():
            reader = reader.option(k, v)
        bounds = (
            spark.read.format("jdbc").option("url", url)
            .option("query", f"SELECT MIN(time_raw) AS lo, MAX(time_raw) AS hi FROM {table}")
            .options(**(properties or {})).load().first()
        )
        if bounds[0] is None:
            return _typed(reader.load())
        df = (
            reader.option("partitionColumn", "time_raw")
            .option("lowerBound", int(bounds[0]))
            .option("upperBound", int(bounds[1]) + 1)
            .option("numPartitions", splits)
            .load()
        )
        return _typed(df)
    merged = sorted(tuple(r) for r in merge_ranges(ranges).collect())
    if not merged:
        return spark.createDataFrame([], "market_id string, time_raw bigint, price decimal(18,2)")
    return _typed(spark.read.jdbc(url, table, predicates=slice_predicates(merged, splits), properties=props))


def append_new_ticks_jdbc(ticks: DataFrame, url: str, table: str, batchsize: int = 20_000,
                          properties: dict = None, ranges: DataFrame = None) -> DataFrame:
    """Append the ticks whose key the database table lacks, in JDBC batches.

    The table is read only inside ``ranges`` (or the ticks' own time span) to
    find the keys it holds.  Returns the appended ticks (materialized before
    the write, so the result does not change once they land).
    """
    spark = ticks.sparkSession
    if ranges is None:
        bounds = ticks.agg(F.min("time_raw").alias("start_ms"), (F.max("time_raw") + 1).alias("end_ms"))
        ranges = bounds.filter(F.col("start_ms").isNotNull())
    stored = read_ticks_jdbc(spark, url, table, ranges, properties=properties)
    new = ticks.select(*TICK_COLUMNS).join(stored.select(*TICK_KEY), list(TICK_KEY), "left_anti")
    new = materialize(new)
    props = {"batchsize": str(batchsize), **(properties or {})}
    new.write.jdbc(url, table, mode="append", properties=props)
    return new
