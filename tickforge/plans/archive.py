"""Archive loads: validate keys, then load each empty market all or nothing.

Start-up runs ``bootstrap``: a market is loaded only when it has an archive,
the tick store holds none of its ticks, and its archive keys are unique and
non-NULL.  All loaded markets are appended in one write job, so a failure
leaves no partial rows; a market that fails validation adds nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators.bars import ohlc
from tickforge.plans.ticks import markets_with_ticks
from tickforge.schemas import TICK_COLUMNS
from tickforge.settings import PERIOD_TYPES
from tickforge.sources.archive import archive_key_counts, conform_archive, read_archives
from tickforge.sources.stores import TickStore
from tickforge.sources.tables import materialize, read_table, work_path

NO_ARCHIVE = "no_archive"
SKIPPED_NOT_EMPTY = "skipped_not_empty"
INVALID = "invalid"
LOADED = "loaded"


class InvalidArchiveError(RuntimeError):
    """Archives with NULL or repeated keys; raised after the valid markets load.

    ``report`` holds the status of every market.
    """

    def __init__(self, markets: list[str], report: DataFrame):
        super().__init__(f"archives with NULL or repeated keys: {', '.join(markets)}")
        self.report = report


def scan_archives(archive_ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """Archive rows of markets that have an archive (markets.archive_path set)."""
    with_archive = markets.filter(F.col("archive_path").isNotNull()).select("market_id")
    return conform_archive(archive_ticks).join(with_archive, "market_id", "left_semi")


def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive ticks typed as (market_id, time_raw, price)."""
    return scan_archives(read_table(spark, tables_dir, "archive_ticks"), read_table(spark, tables_dir, "markets"))


def archive_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market: archive rows, NULL times and repeated times."""
    return archive_key_counts(archive_scan(spark, tables_dir))


def load_plan(markets: DataFrame, scan: DataFrame, stored: DataFrame) -> DataFrame:
    """Per market: status (no_archive, skipped_not_empty, invalid, loaded) and rows to load.

    Keys are counted for archives of empty markets only; of the others just the market ids are read.
    """
    present = materialize(markets_with_ticks(markets, stored), "present")
    empty = present.filter(~F.col("has_ticks")).select("market_id")
    checks = archive_key_counts(scan.join(empty, "market_id", "left_semi"))
    archived = scan.select("market_id").distinct().withColumn("archived", F.lit(True))
    plan = (
        markets.select("market_id", "archive_path")
        .join(present, "market_id", "left")
        .join(archived, "market_id", "left")
        .join(checks, "market_id", "left")
    )
    status = (
        F.when(F.col("archive_path").isNull() | F.col("archived").isNull(), F.lit(NO_ARCHIVE))
        .when(F.col("has_ticks"), F.lit(SKIPPED_NOT_EMPTY))
        .when(~F.col("valid"), F.lit(INVALID))
        .otherwise(F.lit(LOADED))
    )
    return plan.select(
        "market_id",
        status.alias("status"),
        F.when(status == F.lit(LOADED), F.col("rows")).otherwise(F.lit(0)).cast("long").alias("rows_loaded"),
    )


def bootstrap(store: TickStore, archive_ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """Load every empty market's valid archive into the store; return the report.

    The report is computed and materialized before any write, then the loaded
    markets' rows are appended in one job.  After that an ``InvalidArchiveError`` names
    the markets whose archive is invalid, if there are any.
    """
    scan = scan_archives(archive_ticks, markets)
    report = materialize(load_plan(markets, scan, store.read()))
    loaded = report.filter(F.col("status") == LOADED).select("market_id")
    rows = scan.join(loaded, "market_id", "left_semi").select(*TICK_COLUMNS)
    store.append(rows)
    invalid = [r["market_id"] for r in report.filter(F.col("status") == INVALID).select("market_id").collect()]
    if invalid:
        raise InvalidArchiveError(sorted(invalid), report)
    return report


def configured_archives(spark: SparkSession, markets: DataFrame) -> DataFrame:
    """The archive files that ``markets.archive_path`` names, as one table; missing files are skipped."""
    named = markets.filter(F.col("archive_path").isNotNull()).select("market_id", "archive_path").collect()
    return read_archives(spark, dict(map(tuple, named)))


def _bootstrapped(spark, tables_dir):
    store = TickStore(spark, work_path(spark, "ticks"), base=read_table(spark, tables_dir, "local_ticks"))
    try:
        report = bootstrap(store, read_table(spark, tables_dir, "archive_ticks"), read_table(spark, tables_dir, "markets"))
    except InvalidArchiveError as invalid:
        report = invalid.report
    return store, report


def archive_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tick table after loading archives into markets that had no ticks."""
    store, _ = _bootstrapped(spark, tables_dir)
    return store.read()


def bootstrap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market: whether the archive load ran, was skipped or failed, and rows loaded."""
    _, report = _bootstrapped(spark, tables_dir)
    return report


def archive_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical bars built straight from the valid archives."""
    scan = archive_scan(spark, tables_dir)
    valid = archive_key_counts(scan).filter(F.col("valid")).select("market_id")
    return ohlc(scan.join(valid, "market_id", "left_semi"), PERIOD_TYPES)


# Reference SQL (DuckDB).  Archive prices are rounded through their shortest
# decimal text, as the loader does.
ARCHIVE_SCAN_SQL = """
SELECT a.market_id, a.time_raw, CAST(CAST(a.price AS VARCHAR) AS DECIMAL(18,2)) AS price
FROM archive_ticks a
WHERE a.market_id IN (SELECT market_id FROM markets WHERE archive_path IS NOT NULL)
"""

ARCHIVE_KEY_CHECK_SQL = f"""
WITH s AS ({ARCHIVE_SCAN_SQL})
SELECT market_id, count(*) AS rows,
       count(*) FILTER (WHERE time_raw IS NULL) AS null_keys,
       count(time_raw) - count(DISTINCT time_raw) AS repeated_keys,
       count(*) FILTER (WHERE time_raw IS NULL) = 0 AND count(time_raw) = count(DISTINCT time_raw) AS valid
FROM s GROUP BY market_id
"""

BOOTSTRAP_REPORT_SQL = f"""
WITH k AS ({ARCHIVE_KEY_CHECK_SQL}),
r AS (
  SELECT m.market_id,
         CASE WHEN m.archive_path IS NULL OR k.rows IS NULL THEN 'no_archive'
              WHEN EXISTS (SELECT 1 FROM local_ticks t WHERE t.market_id = m.market_id) THEN 'skipped_not_empty'
              WHEN NOT k.valid THEN 'invalid'
              ELSE 'loaded' END AS status,
         k.rows
  FROM markets m LEFT JOIN k ON k.market_id = m.market_id)
SELECT market_id, status, CASE WHEN status = 'loaded' THEN rows ELSE 0 END AS rows_loaded FROM r
"""

ARCHIVE_BOOTSTRAP_SQL = f"""
WITH s AS ({ARCHIVE_SCAN_SQL}), r AS ({BOOTSTRAP_REPORT_SQL})
SELECT market_id, time_raw, price FROM local_ticks
UNION ALL
SELECT market_id, time_raw, price FROM s WHERE market_id IN (SELECT market_id FROM r WHERE status = 'loaded')
"""

ARCHIVE_BARS_SQL = f"""
WITH s AS ({ARCHIVE_SCAN_SQL}), k AS ({ARCHIVE_KEY_CHECK_SQL}),
t AS (
  SELECT market_id, time_raw, price,
         timezone('America/New_York', timezone('UTC', epoch_ms(time_raw))) AS time_est
  FROM s WHERE market_id IN (SELECT market_id FROM k WHERE valid)
), p AS (
  SELECT *, 'DAILY' AS period_type, CAST(time_est AS DATE) AS period_date FROM t
  UNION ALL SELECT *, 'WEEKLY', CAST(date_trunc('week', time_est) AS DATE) FROM t
  UNION ALL SELECT *, 'MONTHLY', CAST(date_trunc('month', time_est) AS DATE) FROM t
)
SELECT market_id, period_type, period_date,
       (array_agg(price ORDER BY time_est, time_raw))[1] AS open, max(price) AS high, min(price) AS low,
       (array_agg(price ORDER BY time_est DESC, time_raw DESC))[1] AS close
FROM p GROUP BY market_id, period_type, period_date
"""
