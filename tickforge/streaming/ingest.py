"""The live ingest: landed feed messages to ticks, rejects and fresh bars.

``readStream`` over landed message files, then ``foreachBatch``: each
micro-batch is classified (decode, select, type), its rejects go to a
quarantine table, its first-written new ticks are appended to the tick store,
and, when due, the bars of aggregated markets are refreshed.

State lives in the tables, not in streaming state: deduplication is an anti
join against the tick store (no watermark, so a tick however late is still
stored once, and keys loaded by other jobs are seen too), and rejects are
written only for sequence numbers not yet quarantined.  A micro-batch that
fails after writing ticks is replayed from the checkpoint and writes nothing
twice.  Touched periods are recorded before the anti join, so a replayed batch
that finds its ticks already stored still refreshes their bars.  Records are numbered
by the table that holds them, so a job with a new checkpoint carries on from there.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators import messages as msg
from tickforge.operators.merge import insert_if_absent
from tickforge.plans.bars import (
    PERIOD_AGGREGATIONS,
    aggregated_markets,
    named_aggregations,
    only_markets,
    refresh_by_settings,
    refresh_touched,
    touched_periods,
)
from tickforge.schemas import FEED_MESSAGES, REJECTS
from tickforge.settings import BAD_JSON, BAD_PRICE, BAD_TIME, STANDARD_REFRESH
from tickforge.sources.stores import GRACE_SECONDS, BarStore, TickStore, read_parquet_or_none, tick_month


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int = None) -> DataFrame:
    """Landed feed message files (seq, received_at, subscription, message) as a stream.

    The schema is declared, never inferred.  Files are taken in landing order.
    """
    reader = spark.readStream.schema(FEED_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class LiveIngest:
    """``foreachBatch`` handler of the live ingest.

    ``markets`` supplies routing (``route`` by table_name) and which markets keep
    bars (run_aggregation).  ``refresh_every`` is the minimum number of seconds
    between bar refreshes (0 refreshes after every micro-batch; None never).  A
    refresh recomputes the touched periods and upserts them.  With ``by_setting`` it
    runs the aggregation that each market's settings name over all its ticks instead;
    ``aggregations`` adds functions by name, and an unknown name is an error at once.
    ``keep`` names what ``bars`` holds, one of ``PERIOD_AGGREGATIONS``: bars, or other statistics of the same periods.
    Every ``upkeep_every`` micro-batches (None: never) the small files of both stores are merged
    and superseded bar snapshots removed, after ``grace`` seconds for running readers.
    """

    def __init__(self, spark: SparkSession, ticks: TickStore, quarantine_path: str, markets: DataFrame = None,
                 bars: BarStore = None, refresh_every: float = 60.0, pending_path: str = None,
                 route: bool = False, by_setting: bool = False, aggregations: dict = None,
                 upkeep_every: int = None, grace: float = GRACE_SECONDS, keep: str = STANDARD_REFRESH):
        self.spark = spark
        self.ticks = ticks
        self.quarantine_path = quarantine_path.rstrip("/")
        self.markets = markets
        self.bars = bars
        self.refresh_every = refresh_every
        self.pending_path = pending_path
        self.route = route
        self.by_setting = by_setting
        self.aggregations = aggregations
        self.upkeep_every = upkeep_every
        self.grace = grace
        self.keep = PERIOD_AGGREGATIONS[keep]
        self._last_refresh = None
        self._refreshed_through = None
        self._record = None
        self._refreshed_path = None if pending_path is None else pending_path.rstrip("/") + "-refreshed"
        if bars is not None and (markets is None or pending_path is None):
            raise ValueError("bar refresh needs markets and a pending_path")
        if route and markets is None:
            raise ValueError("routing needs markets")
        if by_setting:
            named_aggregations(markets, aggregations)

    def _quarantine(self, rejects: DataFrame, lo, hi) -> None:
        """Append rejects whose seq is not quarantined yet.  Only the batch's seq
        span [lo, hi] of the quarantine is read (literal bounds reach the scan)."""
        done = read_parquet_or_none(self.spark, self.quarantine_path, REJECTS)
        if done is not None:
            if lo is None:
                return
            done = done.filter(F.col("seq").between(lo, hi))
            rejects = rejects.join(done.select("seq"), "seq", "left_anti")
        rejects.sortWithinPartitions("seq").write.mode("append").parquet(self.quarantine_path)

    def _resume(self) -> None:
        """Find the last record of touched periods and the last one refreshed, once per job."""
        if self._record is None:
            last = []
            for path in (self.pending_path, self._refreshed_path):
                records = read_parquet_or_none(self.spark, path)
                last.append(0 if records is None else records.agg(F.max("record")).first()[0] or 0)
            self._record, self._refreshed_through = max(last), last[1]

    def _record_touched(self, accepted: DataFrame) -> None:
        self._resume()
        self._record += 1
        kept = only_markets(accepted, aggregated_markets(self.markets))
        touched = touched_periods(kept).withColumn("record", F.lit(self._record).cast("long"))
        touched.write.mode("append").parquet(self.pending_path)

    def _refresh_due(self) -> bool:
        if self.refresh_every is None:
            return False
        now = time.monotonic()
        return self._last_refresh is None or now - self._last_refresh >= self.refresh_every

    def refresh(self) -> None:
        """Recompute the bars of the periods touched since the last refresh, as one new snapshot.

        The last refreshed record is kept next to the pending periods, so a
        restarted job resumes from it; periods of a refresh that failed before
        its record was written are refreshed again, which is harmless: a
        refresh over the same ticks gives the same bars.
        """
        self._resume()
        pending = read_parquet_or_none(self.spark, self.pending_path)
        if self.by_setting:
            self.bars.replace(refresh_by_settings(self.ticks.read(), self.bars.read(), self.markets, self.aggregations))
        elif pending is not None:
            pending = pending.filter(F.col("record") > F.lit(self._refreshed_through))
            periods = pending.select("market_id", "period_type", "period_date").distinct()
            refresh_touched(self.ticks, self.bars, periods, refresh=self.keep)
        self._last_refresh = time.monotonic()
        self.spark.createDataFrame([(self._record,)], "record long").write.mode("append").parquet(self._refreshed_path)
        self._refreshed_through = self._record

    def upkeep(self) -> None:
        """Merge small tick writes and remove superseded bar snapshots; no row changes."""
        self.ticks.upkeep(grace=self.grace)
        if self.bars is not None:
            self.bars.upkeep(grace=self.grace)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        classified = msg.classify_feed(batch).persist()
        try:
            # One small job gives the rejects' seq span for the quarantine check
            # and the accepted ticks' number and months for the store.
            rejected = F.col("outcome").isin(BAD_JSON, BAD_TIME, BAD_PRICE)
            span = classified.agg(
                F.min(F.when(rejected, F.col("seq"))).alias("seq_lo"),
                F.max(F.when(rejected, F.col("seq"))).alias("seq_hi"),
                F.count_if(F.col("outcome") == msg.ACCEPTED).alias("accepted"),
                F.collect_set(F.when(F.col("outcome") == msg.ACCEPTED, tick_month("time_raw"))).alias("months"),
            ).first()
            self._quarantine(msg.rejected_messages(classified), span["seq_lo"], span["seq_hi"])
            accepted = msg.accepted_ticks(classified).select("seq", "market_id", "time_raw", "price")
            if self.bars is not None:
                self._record_touched(accepted)
            stored = self.ticks.read(span["months"])
            new = insert_if_absent(stored, accepted, rows=span["accepted"] + stored.count())
            if self.route:
                new = new.join(self.markets.select("market_id", "table_name"), "market_id")
            self.ticks.append(new)
            if self.bars is not None and self._refresh_due():
                self.refresh()
            if self.upkeep_every and (epoch_id + 1) % self.upkeep_every == 0:
                self.upkeep()
        finally:
            classified.unpersist()


def start_ingest(messages: DataFrame, handler: LiveIngest, checkpoint: str, trigger: dict = None):
    """Start the streaming query; progress is kept in ``checkpoint``."""
    writer = messages.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "60 seconds"}))
    return writer.start()
