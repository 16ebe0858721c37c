"""Tick exports: each market's (time_raw, price) as Parquet or gzip CSV, in time order.

An export is one folder per market (``market_id=<id>``) holding part files in
ascending ``time_raw``: the rows are range-partitioned by (market_id,
time_raw) and sorted within each task, so the part files of a market, read in
name order, are in time order.  No single task has to hold a whole market,
however large.  Prices stay exact decimals; NULL prices stay NULL (an empty
CSV field).  Writing replaces any earlier export at the same path.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.schemas import PRICE
from tickforge.sources.tables import materialize

FORMATS = ("parquet", "csv")


def _check_format(fmt: str) -> str:
    if fmt not in FORMATS:
        raise ValueError(f"unknown export format {fmt!r}; expected one of {FORMATS}")
    return fmt


def export_ticks(ticks: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write each market's ticks (time_raw, price) under ``path/market_id=<id>``."""
    _check_format(fmt)
    ordered = (
        ticks.select("market_id", "time_raw", "price")
        .repartitionByRange("market_id", "time_raw")
        .sortWithinPartitions("market_id", "time_raw")
    )
    writer = ordered.write.mode("overwrite").partitionBy("market_id")
    if fmt == "parquet":
        writer.parquet(path)
    else:
        writer.option("header", True).option("compression", "gzip").option("nullValue", "").option(
            "emptyValue", "").csv(path)


def read_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an export back as (market_id, time_raw, price) with exact decimals."""
    _check_format(fmt)
    if fmt == "parquet":
        df = spark.read.schema("time_raw bigint, price decimal(18,2), market_id string").parquet(path)
    else:
        df = (
            spark.read.schema("time_raw bigint, price string, market_id string")
            .option("header", True)
            .csv(path)
        )
        df = df.withColumn("price", F.when(F.col("price") != F.lit(""), F.col("price").try_cast(PRICE)))
    return df.select("market_id", "time_raw", "price")


def with_positions(ticks: DataFrame) -> DataFrame:
    """Add ``position``: the 1-based rank of each tick by time_raw within its market.

    Rows are range-partitioned by (market_id, time_raw), which splits a large
    market (or a busy minute) over many tasks by sampled boundaries.  Each
    task's rows per market are counted, a running sum over those counts (one
    row per task and market) gives each slice's offset, and rows are numbered
    inside their slice.  The sliced rows are checkpointed so that both branches
    see the same slices (a second range exchange could sample other bounds).
    """
    ranged = materialize(
        ticks.repartitionByRange("market_id", "time_raw").withColumn("_slice", F.spark_partition_id()))
    counts = ranged.groupBy("market_id", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("market_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    inner = Window.partitionBy("market_id", "_slice").orderBy("time_raw")
    numbered = ranged.withColumn("_row", F.row_number().over(inner))
    return numbered.join(offsets, ["market_id", "_slice"]).select(
        "market_id",
        (F.col("_offset") + F.col("_row")).cast("long").alias("position"),
        "time_raw",
        "price",
    )
