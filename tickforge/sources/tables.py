"""Named Parquet tables and the working folders jobs write into."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job state: ``spark.checkpoint.dir``.

    Jobs write checkpoints, scratch tables and stream progress under it, so it
    must be reachable from every executor (HDFS, object store, NFS).  When it is
    unset and Spark runs in local mode, a fresh local folder is created and set;
    on a cluster an unset folder is an error rather than a silent local path.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    configured = context.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = context.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tickforge-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/tickforge/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage by writing the frame as a Parquet table in the shared folder
    and reading it back.

    Used where one computed frame feeds several branches of a job (so it is
    computed once) or must not change once rows are appended elsewhere.  One
    write job computes the frame once (an RDD checkpoint would compute it a
    second time to save it), and a lost executor loses nothing.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
