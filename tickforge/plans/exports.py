"""Exporting the tick store."""

from pyspark.sql import DataFrame, SparkSession

from tickforge.sources.export import export_ticks, read_export, with_positions
from tickforge.sources.tables import read_table, work_path


def export_and_read_back(spark: SparkSession, ticks: DataFrame, fmt: str) -> DataFrame:
    path = work_path(spark, f"export-{fmt}")
    export_ticks(ticks, path, fmt)
    return with_positions(read_export(spark, path, fmt))


def export_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each market's stored ticks exported as Parquet and read back with positions."""
    return export_and_read_back(spark, read_table(spark, tables_dir, "local_ticks"), "parquet")


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each market's stored ticks exported as gzip CSV and read back with positions."""
    return export_and_read_back(spark, read_table(spark, tables_dir, "local_ticks"), "csv")
