"""Tick archives: historical (time_raw, price) files, one archive per market."""

import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.numbers import price_from_double
from tickforge.schemas import TICKS
from tickforge.sources.files import data_files, listed_file, scanned_file
from tickforge.sources.stores import read_parquet_or_none


class ArchiveSchemaError(ValueError):
    """An archive lacks the time_raw or price column."""


REQUIRED = ("time_raw", "price")


def conform_archive(archive: DataFrame, market_col: str = "market_id") -> DataFrame:
    """Keep market_id, time_raw and price, whatever other columns the archive has
    and in whatever order; the price is rounded half away from zero to two decimals.

    Rows with a NULL or repeated time_raw are kept here; the load checks keys.
    """
    missing = [c for c in REQUIRED if c not in archive.columns]
    if missing:
        raise ArchiveSchemaError(f"archive lacks column(s): {', '.join(missing)}")
    return archive.select(
        F.col(market_col).cast("string").alias("market_id"),
        F.col("time_raw").cast("bigint").alias("time_raw"),
        price_from_double("price").alias("price"),
    )


def archive_key_counts(scan: DataFrame) -> DataFrame:
    """Per market: rows, NULL keys, repeated keys and ``valid``.

    Counted per (market, time_raw) first: the repeats of a key are its rows
    minus one, and the NULL group counts the NULL keys.  Exact repeats count
    like conflicting ones.
    """
    per_key = scan.groupBy("market_id", "time_raw").agg(F.count(F.lit(1)).alias("n"))
    null_key = F.col("time_raw").isNull()
    per_market = per_key.groupBy("market_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(null_key, F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce(F.sum(F.when(~null_key, F.col("n") - 1)), F.lit(0)).cast("long").alias("repeated_keys"),
    )
    return per_market.withColumn("valid", (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0))


def read_archive(spark: SparkSession, path: str, market_id: str):
    """One market's archive file as (market_id, time_raw, price).

    A missing file is skipped with a warning (None is returned); a file
    without time_raw or price is an error.
    """
    df = read_parquet_or_none(spark, path)
    if df is None:
        warnings.warn(f"archive {path} not found; market {market_id} is not loaded", stacklevel=2)
        return None
    return conform_archive(df.withColumn("market_id", F.lit(market_id)))


def read_archives(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The archives of many markets as one table of (market_id, time_raw, price).

    ``paths`` maps a market to its file or folder.  Files whose columns have the same types are read
    by one scan and mapped to their markets by path, so the plan does not grow with the markets.
    Missing archives are skipped with a warning; one without time_raw or price is an error.
    """
    layouts: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for market, path in paths.items():
        files = data_files(spark, path)
        if not files:
            warnings.warn(f"archive {path} not found; market {market} is not loaded", stacklevel=2)
            continue
        types = dict(spark.read.parquet(files[0]).dtypes)
        missing = [c for c in REQUIRED if c not in types]
        if missing:
            raise ArchiveSchemaError(f"archive {path} lacks column(s): {', '.join(missing)}")
        layouts.setdefault((types["time_raw"], types["price"]), []).extend((file, market) for file in files)
    found = []
    for (time_type, price_type), files in layouts.items():
        schema = f"time_raw {time_type}, price {price_type}"
        rows = spark.read.schema(schema).parquet(*[file for file, _ in files]).withColumn("file", scanned_file())
        markets = spark.createDataFrame(files, "file string, market_id string").withColumn("file", listed_file("file"))
        found.append(conform_archive(rows.join(markets, "file")))
    return reduce(DataFrame.unionByName, found, spark.createDataFrame([], TICKS))
