"""Listing data files, in any file system that Spark reads."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The file at ``path``, or all data files in that folder and below; empty if there is nothing."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(location):
        return []
    found, listed = [], files.listFiles(location, True)
    while listed.hasNext():
        file = listed.next().getPath()
        if not file.getName().startswith(("_", ".")):
            found.append(file.toString())
    return sorted(found)


def _one_slash(path: Column) -> Column:
    return F.regexp_replace(path, "^([a-z0-9]+):/+", "$1:/")


def listed_file(path) -> Column:
    """The key of a file as ``data_files`` lists it."""
    return _one_slash(F.col(path))


def scanned_file() -> Column:
    """The same key for the file that a row was read from, whose path Spark gives with escapes."""
    return _one_slash(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))))
