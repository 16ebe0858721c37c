"""A day sync that can be cut off at any point and started again.

The first run writes down, before it copies anything, which days there are to copy and how many of
their ticks the store lacks.  Days are then copied a few at a time and recorded once their
ticks are stored.  A later run goes on with the days without a record.  If a run was cut off
between the two steps, the next one finds the ticks of these days stored and adds none twice.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.clock import local_day
from tickforge.operators import ranges as rg
from tickforge.operators.merge import absent_keys
from tickforge.plans.sync import DAY_SYNC_SQL, chosen_with_presence, requested_ranges
from tickforge.schemas import TICK_COLUMNS
from tickforge.settings import NEW_YORK
from tickforge.sources.stores import Commits, TickStore, read_parquet_or_none
from tickforge.sources.tables import read_table, work_path


class ResumableSync:
    """Copies the ticks of ``ranges`` from ``source`` into ``store``, with its progress kept under ``path``.

    ``days_at_once`` local days are copied in one write; they are what a run that is cut off does again.
    """

    def __init__(self, store: TickStore, source: DataFrame, ranges: DataFrame, path: str,
                 days_at_once: int = 92, tz: str = NEW_YORK):
        self.store = store
        self.source = source
        self.ranges = ranges
        self.path = path.rstrip("/")
        self.days_at_once = days_at_once
        self.tz = tz
        self.spark = source.sparkSession
        self._plans = Commits(self.spark, f"{self.path}/plan", f"{self.path}/plan/write=")

    def _plan(self) -> DataFrame:
        """``day, fetched, inserted`` as the first run found them."""
        if not self._plans.current():
            chosen = chosen_with_presence(self.source, self.store.read(), self.ranges)
            days = chosen.groupBy(local_day("time_raw", self.tz).alias("day")).agg(
                F.count("*").alias("fetched"), F.count_if(~F.col("present")).alias("inserted"))
            days.write.mode("overwrite").parquet(self._plans.folder + "1")
            self._plans.add("1")
        return self.spark.read.parquet(self._plans.folder + "1")

    def _finished(self) -> DataFrame:
        schema = "day date, finished_in int"
        found = read_parquet_or_none(self.spark, f"{self.path}/finished", schema)
        return self.spark.createDataFrame([], schema) if found is None else found

    def _begin(self) -> int:
        """The number of this run."""
        runs = read_parquet_or_none(self.spark, f"{self.path}/runs", "run int")
        run = 1 + (0 if runs is None else runs.agg(F.max("run")).first()[0] or 0)
        self.spark.createDataFrame([(run,)], "run int").coalesce(1).write.mode("append").parquet(f"{self.path}/runs")
        return run

    def _copy(self, wanted: DataFrame, days: list[dt.date]) -> None:
        day = local_day("time_raw", self.tz)
        # UTC days around the local ones bound what is read of both stores.
        first, last = days[0] - dt.timedelta(days=1), days[-1] + dt.timedelta(days=2)
        bounds = [int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp() * 1000) for d in (first, last)]
        near = wanted.where(F.col("time_raw").between(*bounds)).where(day.isin(days))
        months = sorted({(d + dt.timedelta(days=k)).year * 100 + (d + dt.timedelta(days=k)).month for d in days for k in (-1, 0, 1)})
        self.store.append(absent_keys(near, self.store.read(months)))

    def run(self, most_days: int = None) -> int:
        """Copy the unfinished days, or the first ``most_days`` of them; return how many.

        Any failure is raised, with the days finished before it on record.
        """
        unfinished = self._plan().join(self._finished(), "day", "left_anti").select("day").orderBy("day")
        days = [r["day"] for r in unfinished.collect()][:most_days]
        if not days:
            return 0
        run = self._begin()
        wanted = rg.filter_ranges(self.source.select(*TICK_COLUMNS), self.ranges)
        for start in range(0, len(days), self.days_at_once):
            group = days[start : start + self.days_at_once]
            self._copy(wanted, group)
            done = self.spark.createDataFrame([(day, run) for day in group], "day date, finished_in int")
            done.coalesce(1).write.mode("append").parquet(f"{self.path}/finished")
        return len(days)

    def record(self) -> DataFrame:
        """``day, fetched, inserted, finished_in`` of each finished day."""
        return self._plan().join(self._finished(), "day").select("day", "fetched", "inserted", "finished_in")


def resumable_day_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record of a sync of the requested days in two runs, the first of which ends after half of them."""
    store = TickStore(spark, work_path(spark, "ticks"), base=read_table(spark, tables_dir, "local_ticks"))
    source, ranges = read_table(spark, tables_dir, "remote_ticks"), requested_ranges(spark, tables_dir)
    path = work_path(spark, "sync")
    first = ResumableSync(store, source, ranges, path)
    first.run(most_days=(first._plan().count() + 1) // 2)
    second = ResumableSync(store, source, ranges, path)
    second.run()
    return second.record()


# Reference SQL (DuckDB): the days of a sync in one go.
SYNCED_DAYS_SQL = DAY_SYNC_SQL[: DAY_SYNC_SQL.index("SELECT market_id, time_raw, price FROM local_ticks\n")] + """
SELECT CAST(timezone('America/New_York', timezone('UTC', epoch_ms(time_raw))) AS DATE) AS day, count(*) AS fetched,
       count(*) FILTER (WHERE NOT present) AS inserted
FROM c GROUP BY 1
"""
