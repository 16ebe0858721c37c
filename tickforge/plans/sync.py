"""Day requests and the day sync from the remote tick store to the local one.

A sync reads the requested days from both stores (range filters that reach
the scans), adds the remote ticks whose key is not stored locally, and never
changes a stored tick.  It reports fetched and inserted counts and returns the
local days it added ticks to, whose bars then need a refresh.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.operators import ranges as rg
from tickforge.plans.bars import (
    aggregated_markets,
    bars_sql,
    only_markets,
    refresh_touched,
    touched_periods,
    upsert_sql,
)
from tickforge.schemas import TICK_COLUMNS
from tickforge.settings import NEW_YORK, TICK_KEY
from tickforge.functions.clock import local_day
from tickforge.sources.stores import BarStore, TickStore
from tickforge.sources.tables import materialize, read_table, work_path


def _requests(spark, tables_dir):
    return read_table(spark, tables_dir, "day_requests")


def expand_day_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-open New York millisecond ranges of every resolvable day request part."""
    return rg.expand_day_requests(_requests(spark, tables_dir))


def day_request_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day requests that cannot be resolved, with the first failing part's reason."""
    return rg.day_request_errors(_requests(spark, tables_dir))


def requested_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rg.expand_day_requests(_requests(spark, tables_dir)).select("start_ms", "end_ms")


def filter_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remote ticks inside any requested range, each once."""
    remote = read_table(spark, tables_dir, "remote_ticks")
    return rg.filter_ranges(remote, requested_ranges(spark, tables_dir)).select(*TICK_COLUMNS)


def ticks_per_request(ticks: DataFrame, requests: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Per resolvable request, the ticks inside at least one of its ranges.

    Request ranges are whole local days, so a request's ticks are those of its days.  The
    ticks are counted once per local day and summed up over the calendar; a span of days
    then holds the total at its last day less the total before its first, however long
    it is.
    """
    resolved = rg.resolve_day_requests(requests, tz=tz)
    good = resolved.filter(F.col("error").isNull()).select("request_id")
    per_day = materialize(ticks.groupBy(F.unix_date(local_day("time_raw", tz)).cast("long").alias("day")).count())
    first, last = per_day.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return good.withColumn("ticks", F.lit(0).cast("long"))
    calendar = ticks.sparkSession.range(first - 1, last + 1).withColumnRenamed("id", "day")
    running = F.sum(F.coalesce("count", F.lit(0))).over(Window.orderBy("day"))
    totals = materialize(calendar.join(per_day, "day", "left").select("day", running.alias("total")))

    def end(day, sign):
        inside = F.greatest(F.least(F.unix_date(day).cast("long"), F.lit(last)), F.lit(first - 1))
        return F.struct(inside.alias("day"), F.lit(sign).alias("sign"))

    spans = rg.disjoint_days(rg.expand_day_parts(resolved))
    ends = spans.select("request_id", F.inline(F.array(end("last_day", 1), end(F.date_sub("first_day", 1), -1))))
    counted = ends.join(totals, "day").groupBy("request_id").agg(F.sum(F.col("sign") * F.col("total")).alias("ticks"))
    return good.join(counted, "request_id", "left").select(
        "request_id", F.coalesce(F.col("ticks"), F.lit(0)).cast("long").alias("ticks")
    )


def request_tick_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remote ticks selected by each resolvable day request."""
    return ticks_per_request(read_table(spark, tables_dir, "remote_ticks"), _requests(spark, tables_dir))


def chosen_with_presence(source: DataFrame, target: DataFrame, ranges: DataFrame) -> DataFrame:
    """Source ticks in the ranges, each flagged ``present`` when its key is already in target.

    Both sides are range-filtered before the join, so only the requested days
    are read and shuffled.
    """
    chosen = rg.filter_ranges(source.select(*TICK_COLUMNS), ranges)
    stored = rg.filter_ranges(target.select(*TICK_KEY), ranges).withColumn("present", F.lit(True))
    return chosen.join(stored, list(TICK_KEY), "left").withColumn(
        "present", F.coalesce(F.col("present"), F.lit(False))
    )


def sync_days(store: TickStore, source: DataFrame, ranges: DataFrame) -> DataFrame:
    """Append the source ticks of the ranges whose key the store lacks.

    Returns the chosen ticks with their ``present`` flag as they were before the
    append (materialized, so the result does not change once the rows land).
    """
    chosen = materialize(chosen_with_presence(source, store.read(), ranges))
    store.append(chosen.filter(~F.col("present")))
    return chosen


def _synced(spark, tables_dir):
    store = TickStore(spark, work_path(spark, "ticks"), base=read_table(spark, tables_dir, "local_ticks"))
    chosen = sync_days(store, read_table(spark, tables_dir, "remote_ticks"), requested_ranges(spark, tables_dir))
    return store, chosen


def day_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The local tick table after copying the requested days from the remote store."""
    store, _ = _synced(spark, tables_dir)
    return store.read()


def sync_counts(chosen: DataFrame) -> DataFrame:
    """Per market: fetched, inserted and already_present of a sync."""
    return chosen.groupBy("market_id").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(~F.col("present")).alias("inserted"),
        F.count_if(F.col("present")).alias("already_present"),
    )


def sync_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market, ticks a day sync fetched and actually inserted."""
    _, chosen = _synced(spark, tables_dir)
    return sync_counts(chosen)


def added_days(chosen: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Distinct (market_id, local day) that a sync added ticks to."""
    added = chosen.filter(~F.col("present"))
    return added.select("market_id", local_day("time_raw", tz).alias("day")).distinct()


def sync_touched_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New York days per market that a day sync added ticks to."""
    _, chosen = _synced(spark, tables_dir)
    return added_days(chosen)


def sync_then_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync the requested days, then refresh the bars of periods that received ticks."""
    store, chosen = _synced(spark, tables_dir)
    markets = read_table(spark, tables_dir, "markets")
    added = only_markets(chosen.filter(~F.col("present")), aggregated_markets(markets))
    bars = BarStore(spark, work_path(spark, "bars"), initial=read_table(spark, tables_dir, "stored_bars"))
    refresh_touched(store, bars, touched_periods(added))
    return bars.read()


# Reference SQL (DuckDB) for day requests and the day sync.
_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_DAY_MS = "epoch_ms(timezone('America/New_York', CAST({d} AS TIMESTAMP)))"

_PARTS_SQL = rf"""
WITH r AS (
  SELECT request_id, CAST(timezone('America/New_York', requested_at) AS DATE) AS today,
         CASE WHEN spec IS NULL OR spec = '' THEN 'today' ELSE spec END AS s
  FROM day_requests
), l AS (
  SELECT request_id, today,
         list_filter(list_transform(string_split(s, ','),
                                    lambda x: regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')),
                     lambda x: x <> '') AS ps
  FROM r
), p AS (
  SELECT request_id, today, unnest(ps) AS part, unnest(range(1, len(ps) + 1)) AS part_no FROM l
), s AS (
  SELECT request_id, today, part_no,
         CASE WHEN strpos(part, ':') > 0
              THEN regexp_replace(substr(part, 1, strpos(part, ':') - 1), '^{_WS}+|{_WS}+$', '', 'g')
              ELSE part END AS a,
         CASE WHEN strpos(part, ':') > 0
              THEN regexp_replace(substr(part, strpos(part, ':') + 1), '^{_WS}+|{_WS}+$', '', 'g')
              ELSE part END AS b
  FROM p
), d AS (
  SELECT request_id, part_no,
         CASE WHEN lower(a) = 'today' THEN today
              WHEN regexp_full_match(a, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN TRY_CAST(a AS DATE) END AS first_day,
         CASE WHEN lower(b) = 'today' THEN today
              WHEN regexp_full_match(b, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN TRY_CAST(b AS DATE) END AS last_day
  FROM s
), m AS (
  SELECT request_id, part_no, first_day, last_day,
         {_DAY_MS.format(d="first_day")} AS start_ms,
         {_DAY_MS.format(d="last_day + 1")} AS end_ms
  FROM d
), e AS (
  SELECT *, CASE WHEN first_day IS NULL OR last_day IS NULL THEN 'bad_date'
                 WHEN start_ms > end_ms THEN 'start_after_end' END AS error
  FROM m
), q AS (
  SELECT l.request_id,
         CASE WHEN len(l.ps) = 0 THEN 'no_dates'
              ELSE (SELECT error FROM e WHERE e.request_id = l.request_id AND error IS NOT NULL
                    ORDER BY part_no LIMIT 1) END AS error
  FROM l
), good AS (
  SELECT e.request_id, e.part_no, e.first_day, e.last_day, e.start_ms, e.end_ms
  FROM e JOIN q ON q.request_id = e.request_id WHERE q.error IS NULL
)
"""

EXPAND_DAY_REQUESTS_SQL = _PARTS_SQL + "SELECT request_id, CAST(part_no AS INTEGER) AS part_no, start_ms, end_ms FROM good"

DAY_REQUEST_ERRORS_SQL = _PARTS_SQL + "SELECT request_id, error FROM q WHERE error IS NOT NULL"

FILTER_RANGES_SQL = _PARTS_SQL + """
SELECT t.market_id, t.time_raw, t.price FROM remote_ticks t
WHERE EXISTS (SELECT 1 FROM good g WHERE g.start_ms <= t.time_raw AND t.time_raw < g.end_ms)
"""

REQUEST_TICK_COUNTS_SQL = _PARTS_SQL + """
SELECT q.request_id,
       (SELECT count(*) FROM remote_ticks t
        WHERE EXISTS (SELECT 1 FROM good g WHERE g.request_id = q.request_id
                      AND g.start_ms <= t.time_raw AND t.time_raw < g.end_ms)) AS ticks
FROM q WHERE q.error IS NULL
"""

_CHOSEN_SQL = FILTER_RANGES_SQL.replace(
    "SELECT t.market_id, t.time_raw, t.price FROM remote_ticks t",
    "SELECT t.market_id, t.time_raw, t.price, EXISTS (SELECT 1 FROM local_ticks l WHERE l.market_id = t.market_id "
    "AND l.time_raw = t.time_raw) AS present FROM remote_ticks t")

DAY_SYNC_SQL = f"""
WITH c AS ({_CHOSEN_SQL})
SELECT market_id, time_raw, price FROM local_ticks
UNION ALL
SELECT market_id, time_raw, price FROM c WHERE NOT present
"""

SYNC_REPORT_SQL = f"""
WITH c AS ({_CHOSEN_SQL})
SELECT market_id, count(*) AS fetched, count(*) FILTER (WHERE NOT present) AS inserted,
       count(*) FILTER (WHERE present) AS already_present
FROM c GROUP BY market_id
"""

SYNC_TOUCHED_DAYS_SQL = f"""
WITH c AS ({_CHOSEN_SQL})
SELECT DISTINCT market_id, CAST(timezone('America/New_York', timezone('UTC', epoch_ms(time_raw))) AS DATE) AS day
FROM c WHERE NOT present
"""

_NY_DAY = "CAST(timezone('America/New_York', timezone('UTC', epoch_ms(time_raw))) AS DATE)"

SYNC_THEN_REFRESH_SQL = upsert_sql(f"""
SELECT b.* FROM ({bars_sql(DAY_SYNC_SQL)}) b
JOIN (
  SELECT DISTINCT market_id, 'DAILY' AS period_type, day AS period_date FROM a
  UNION SELECT DISTINCT market_id, 'WEEKLY', CAST(date_trunc('week', day) AS DATE) FROM a
  UNION SELECT DISTINCT market_id, 'MONTHLY', CAST(date_trunc('month', day) AS DATE) FROM a
) p ON p.market_id = b.market_id AND p.period_type = b.period_type AND p.period_date = b.period_date
""".replace("FROM a", f"""FROM (SELECT market_id, {_NY_DAY} AS day FROM ({_CHOSEN_SQL}) c
     WHERE NOT present AND market_id IN (SELECT market_id FROM markets WHERE run_aggregation)) a"""))
