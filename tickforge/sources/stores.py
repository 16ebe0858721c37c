"""The tick store and the bar store.

Ticks are insert-only: a store is an optional read-only base table plus Parquet
files appended under its own path, partitioned by ``market_id`` (or by the
market's table name when routing) and sorted by ``time_raw`` inside each file.  A
column holds each tick's UTC month.  Lookups of keys name their months, which skips the
row groups of all others: one very old tick adds one month to what is read.

Bars are small (one row per market and period) and updated in place, which
Parquet cannot do.  The bar store therefore writes every new state as a whole
new snapshot folder ``version=<n>``.

Every write, of ticks or of bars, goes to a folder of its own and is recorded in
the store's ``commits`` table once it has ended.  Readers take recorded folders only,
so a write shows all at once or not at all, even if the driver dies while it runs.

A record can also name writes that its own write replaces.  Upkeep uses this: it merges
small writes into one, and a single record swaps them.  Replaced folders are removed after a time of
grace for running readers, by the store object that wrote them; those of earlier jobs are left to
whoever manages the storage (``replaced_writes`` names them).
"""

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.functions.clock import utc_clock
from tickforge.schemas import BARS, TICK_COLUMNS, TICKS


def read_parquet_or_none(spark: SparkSession, path: str, schema=None):
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


class Commits:
    """The recorded writes of a store, and the removal of replaced ones that this object made."""

    def __init__(self, spark: SparkSession, path: str, folder: str):
        self.spark = spark
        self.path = f"{path}/commits"
        self.folder = folder
        self._made = {}

    def _files(self, path: str):
        location = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return location.getFileSystem(self.spark._jsc.hadoopConfiguration()), location

    def size(self, name: str) -> int:
        """Bytes of a write."""
        files, location = self._files(self.folder + name)
        return files.getContentSummary(location).getLength()

    def _recorded(self) -> tuple[set[str], set[str]]:
        found = read_parquet_or_none(self.spark, self.path, "replaces array<string>, record string")
        rows = [] if found is None else found.select("record", "replaces").collect()
        return {r["record"] for r in rows}, {name for r in rows for name in r["replaces"]}

    def current(self) -> list[str]:
        """The writes that hold the store's rows."""
        recorded, replaced = self._recorded()
        return sorted(recorded - replaced)

    def replaced(self) -> list[str]:
        """Recorded writes that others have replaced, as long as their records exist."""
        recorded, replaced = self._recorded()
        return sorted(recorded & replaced)

    def add(self, name: str, replaces: list[str] = ()) -> None:
        """Record a finished write; from then on it shows instead of those that it replaces."""
        record = self.spark.createDataFrame([(list(replaces),)], "replaces array<string>")
        record.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/record={name}")
        self._made[name] = None
        for old in replaces:
            if old in self._made:
                self._made[old] = time.monotonic()

    def remove_replaced(self, grace: float) -> int:
        """Remove writes made by this object that were replaced at least ``grace`` seconds ago."""
        due = [name for name, since in self._made.items() if since is not None and time.monotonic() - since >= grace]
        for name in due:
            for path in (self.folder + name, f"{self.path}/record={name}"):
                files, location = self._files(path)
                files.delete(location, True)
            del self._made[name]
        return len(due)


def tick_month(time_raw):
    """The UTC month of an instant as a number like 202403."""
    clock = utc_clock(time_raw)
    return F.year(clock) * 100 + F.month(clock)


def months_of(ticks: DataFrame) -> list[int]:
    """The distinct UTC months of ``time_raw``: a list bounded by the calendar."""
    return sorted(r[0] for r in ticks.select(tick_month("time_raw")).distinct().collect())


# Writes below this size are merged; files of replaced writes stay this long for running readers.
SMALL_BYTES = 1 << 30
GRACE_SECONDS = 3600.0


class TickStore:
    """An insert-only tick table: ``base`` (read-only, may be None) plus appends."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame = None, partition_by=("market_id",),
                 keep_seq: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base
        self.partition_by = tuple(partition_by)
        self.keep_seq = keep_seq
        self.commits = Commits(spark, self.path, f"{self.path}/ticks/write=")

    def _schema(self):
        # Partition values are read with a declared type: a market id that
        # looks like a number must stay a string.
        schema = T.StructType(list(TICKS.fields))
        if self.keep_seq:
            schema = schema.add("seq", T.LongType())
        for name in self.partition_by:
            if name not in TICK_COLUMNS:
                schema = schema.add(name, T.StringType())
        return schema

    def _written(self, writes: list[str]) -> DataFrame:
        own = [T.StructField("month", T.IntegerType()), T.StructField("write", T.StringType())]
        schema = T.StructType([*self._schema().fields, *own])
        if not writes:
            return self.spark.createDataFrame([], schema).drop("write")
        # Only the named folders are listed, so others may come and go meanwhile.
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/ticks")
        return reader.parquet(*[self.commits.folder + name for name in writes]).drop("write")

    def appended(self, with_extra: bool = False, months: list[int] = None) -> DataFrame:
        """Rows appended under this store's own path (empty when none).

        ``with_extra`` keeps the feed sequence number (when kept) and routing columns.
        """
        df = self._written(self.commits.current())
        if months is not None:
            df = df.filter(F.col("month").isin(months))
        df = df.drop("month")
        return df if with_extra else df.select(*TICK_COLUMNS)

    def read(self, months: list[int] = None) -> DataFrame:
        """All ticks, or those of the given UTC months: the base table and every committed append."""
        appended = self.appended(months=months)
        if self.base is None:
            return appended
        base = self.base.select(*TICK_COLUMNS)
        if months is not None:
            base = base.filter(tick_month("time_raw").isin(months))
        return base.unionByName(appended)

    def append(self, ticks: DataFrame) -> None:
        """Append ticks (market_id, time_raw, price) in one write job.

        Callers guarantee the keys are new (see ``operators.merge``); the store
        does not check keys, so one writer per store is assumed.
        """
        self._write(ticks)

    def _write(self, ticks: DataFrame, replaces: list[str] = ()) -> None:
        extra = [c for c in self.partition_by if c not in TICK_COLUMNS]
        if self.keep_seq:
            extra = ["seq"] + extra
        out = ticks.select(*TICK_COLUMNS, *extra, tick_month("time_raw").alias("month"))
        # Rebalance by the partition columns: each task writes few folders, and
        # adaptive execution splits a market holding a large share of the rows
        # over several tasks and merges small ones, with no sampling pass.
        write = uuid.uuid4().hex
        (
            out.hint("rebalance", *self.partition_by)
            .sortWithinPartitions(*self.partition_by, "time_raw")
            .write.partitionBy(*self.partition_by)
            .parquet(self.commits.folder + write)
        )
        self.commits.add(write, replaces)

    def replaced_writes(self) -> list[str]:
        """Writes that no longer count and whose files are still there."""
        return self.commits.replaced()

    def upkeep(self, small_bytes: int = SMALL_BYTES, grace: float = GRACE_SECONDS) -> int:
        """Merge all writes smaller than ``small_bytes`` into one; return how many it replaced.

        Large writes are left alone, so the work follows what came in since the last upkeep and
        not the whole store.  Readers see the old writes or the merged one, never both, and
        a merge that is cut off leaves the old ones in place.  Appends may go on meanwhile.
        """
        small = [name for name in self.commits.current() if self.commits.size(name) < small_bytes]
        if len(small) > 1:
            # Earlier replacements are named again, as the record that names them may be removed first.
            self._write(self._written(small), replaces=[*small, *self.commits.replaced()])
        self.commits.remove_replaced(grace)
        return len(small) if len(small) > 1 else 0


class BarStore:
    """A bar table kept as whole snapshots; ``initial`` is the state before any write.

    Another ``schema`` with the key of bars keeps other statistics of the same periods.
    """

    def __init__(self, spark: SparkSession, path: str, initial: DataFrame = None, schema: T.StructType | str = BARS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.initial = initial
        self.empty = spark.createDataFrame([], schema)
        self.commits = Commits(spark, self.path, f"{self.path}/version=")

    def latest_version(self):
        return max(map(int, self.commits.current()), default=None)  # the latest is never replaced

    def read(self) -> DataFrame:
        version = self.latest_version()
        if version is None:
            if self.initial is not None:
                return self.initial.select(*self.empty.columns)
            return self.empty
        return self.spark.read.parquet(f"{self.path}/version={version}").select(*self.empty.columns)

    def replace(self, bars: DataFrame) -> int:
        """Write ``bars`` as the next snapshot and return its version number.

        Readers see it once it is recorded, after all its files are written.  ``bars`` may be computed
        from ``read()``: the new snapshot goes to a different folder.
        """
        version = (self.latest_version() or 0) + 1
        (
            bars.select(*self.empty.columns)
            .sortWithinPartitions("market_id", "period_type", "period_date")
            .write.mode("overwrite")
            .parquet(f"{self.path}/version={version}")
        )
        self.commits.add(str(version), self.commits.current())
        return version

    def upkeep(self, grace: float = GRACE_SECONDS) -> int:
        """Remove superseded snapshots that this object wrote; return how many."""
        return self.commits.remove_replaced(grace)
