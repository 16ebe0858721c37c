"""Tick histories for charts and models, the repair of outages, and releases of the tick archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators.merge import absent_keys
from tickforge.operators.series import chart_ticks, hourly_prices, missing_stretches
from tickforge.plans.archive import ARCHIVE_SCAN_SQL, scan_archives
from tickforge.schemas import TICK_COLUMNS
from tickforge.settings import TICK_KEY
from tickforge.sources.export import export_ticks, read_export
from tickforge.sources.stores import Commits, TickStore
from tickforge.sources.tables import materialize, read_table, work_path


def hourly_price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest price of every market at each full UTC hour, and how old it is."""
    return hourly_prices(read_table(spark, tables_dir, "local_ticks"))


def chart_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The few ticks a day that leave every bar as it is, written by market in time order and read back."""
    path = work_path(spark, "charts")
    export_ticks(chart_ticks(read_table(spark, tables_dir, "local_ticks")), path)
    return read_export(spark, path)


def repair_outages(store: TickStore, source: DataFrame) -> DataFrame:
    """Append the ticks of ``source`` whose key the store lacks; return the stretches that they fill."""
    stored = store.read()
    missing = materialize(absent_keys(source.select(*TICK_COLUMNS), stored), "missing")
    stretches = materialize(missing_stretches(stored, missing), "stretches")
    store.append(missing)
    return stretches


def outage_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches of ticks that only the remote store held, after the local one has received them."""
    store = TickStore(spark, work_path(spark, "ticks"), base=read_table(spark, tables_dir, "local_ticks"))
    return repair_outages(store, read_table(spark, tables_dir, "remote_ticks"))


def known_ticks(local: DataFrame, remote: DataFrame, archived: DataFrame) -> DataFrame:
    """Every tick key once.  The local price counts before the remote one, and that before the archive's
    lowest, even where the first of them is NULL.  Archive rows without a time are left out."""
    sources = {"local": local, "remote": remote, "archived": archived.where("time_raw is not null")}
    rows = None
    for name, ticks in sources.items():
        part = ticks.select(*TICK_COLUMNS, F.lit(name).alias("source"))
        rows = part if rows is None else rows.unionByName(part)
    held = {name: F.col("source") == name for name in sources}
    merged = rows.groupBy(*TICK_KEY).agg(
        *[F.max(own).alias(f"in_{name}") for name, own in held.items()],
        *[F.min(F.when(own, F.col("price"))).alias(name) for name, own in held.items()])
    price = F.when(F.col("in_local"), F.col("local")).when(F.col("in_remote"), F.col("remote")).otherwise(F.col("archived"))
    return merged.select(*TICK_KEY, price.alias("price"))


class ArchiveReleases:
    """Tick archives, one folder per market in time order; a new release takes the place of the last one at once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.commits = Commits(spark, self.path, f"{self.path}/release=")

    def current(self) -> str | None:
        """The folder that holds the archives (``market_id=<id>``), None before the first release."""
        names = self.commits.current()
        return self.commits.folder + max(names, key=int) if names else None

    def publish(self, ticks: DataFrame) -> str:
        """Write a release; readers see the earlier one until all files are there."""
        earlier = self.commits.current()
        name = str(max(map(int, earlier), default=0) + 1)
        export_ticks(ticks, self.commits.folder + name)
        self.commits.add(name, earlier)
        return self.commits.folder + name


def archive_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archives of the next release: all ticks of both stores and of the earlier archives, read back."""
    archived = scan_archives(read_table(spark, tables_dir, "archive_ticks"), read_table(spark, tables_dir, "markets"))
    ticks = known_ticks(read_table(spark, tables_dir, "local_ticks"), read_table(spark, tables_dir, "remote_ticks"), archived)
    return read_export(spark, ArchiveReleases(spark, work_path(spark, "archives")).publish(ticks))


# Reference SQL (DuckDB): each result by joins over whole histories.
HOURLY_PRICE_SERIES_SQL = """
WITH t AS (SELECT * FROM local_ticks WHERE price IS NOT NULL),
m AS (SELECT market_id, CAST(ceil(min(time_raw) / 3600000.0) AS BIGINT) AS a FROM t GROUP BY 1),
h AS (SELECT market_id, unnest(range(a, (SELECT CAST(floor(max(time_raw) / 3600000.0) AS BIGINT) FROM t) + 1)) * 3600000 AS hour FROM m)
SELECT h.market_id, h.hour AS time_raw, t.price, h.hour - t.time_raw AS age_ms
FROM h ASOF JOIN t ON h.market_id = t.market_id AND h.hour >= t.time_raw
"""

CHART_HISTORY_SQL = """
WITH t AS (SELECT *, timezone('America/New_York', timezone('UTC', epoch_ms(time_raw))) AS clock FROM local_ticks),
r AS (
  SELECT *, row_number() OVER (d ORDER BY clock, time_raw) AS first, row_number() OVER (d ORDER BY clock DESC, time_raw DESC) AS last,
         row_number() OVER (d ORDER BY price DESC NULLS LAST, time_raw) AS high,
         row_number() OVER (d ORDER BY price NULLS LAST, time_raw) AS low
  FROM t WINDOW d AS (PARTITION BY market_id, CAST(clock AS DATE))
)
SELECT market_id, time_raw, price FROM r WHERE first = 1 OR last = 1 OR (price IS NOT NULL AND (high = 1 OR low = 1))
"""

OUTAGE_REPAIR_SQL = """
WITH m AS (SELECT market_id, time_raw FROM remote_ticks r WHERE NOT EXISTS (
  SELECT 1 FROM local_ticks l WHERE l.market_id = r.market_id AND l.time_raw = r.time_raw)),
n AS (SELECT m.*, (SELECT max(time_raw) FROM local_ticks l WHERE l.market_id = m.market_id AND l.time_raw < m.time_raw) AS local_before,
             (SELECT min(time_raw) FROM local_ticks l WHERE l.market_id = m.market_id AND l.time_raw > m.time_raw) AS local_after FROM m)
SELECT market_id, min(time_raw) AS first_time_raw, max(time_raw) AS last_time_raw, count(*) AS ticks, local_before, local_after
FROM n GROUP BY market_id, local_before, local_after
"""

ARCHIVE_RELEASE_SQL = f"""
WITH a AS (
  SELECT market_id, time_raw, min(price) AS price FROM ({ARCHIVE_SCAN_SQL}) WHERE time_raw IS NOT NULL GROUP BY 1, 2
), r AS (SELECT * FROM remote_ticks r ANTI JOIN local_ticks l ON l.market_id = r.market_id AND l.time_raw = r.time_raw)
SELECT market_id, time_raw, price FROM local_ticks
UNION ALL SELECT market_id, time_raw, price FROM r
UNION ALL SELECT a.* FROM a ANTI JOIN (SELECT market_id, time_raw FROM local_ticks UNION SELECT market_id, time_raw FROM remote_ticks) k
  ON k.market_id = a.market_id AND k.time_raw = a.time_raw
"""
