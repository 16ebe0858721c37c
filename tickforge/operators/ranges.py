"""Day bounds, day requests and time-range filters.

A day request names local days: ``today`` (any case), a date ``YYYY-M-D``, a
range ``A:B`` (both days included), or a comma list of these.  Each part
becomes a half-open epoch-millisecond range ``[midnight of A, midnight after B)``.
Requests are expanded row by row with array functions, so no shuffle is needed
and a bad request never fails the others.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.clock import calendar_date, day_end_ms, day_start_ms, local_day
from tickforge.functions.text import strip_space
from tickforge.settings import NEW_YORK
from tickforge.sources.tables import materialize

NO_DATES = "no_dates"
BAD_DATE = "bad_date"
START_AFTER_END = "start_after_end"

_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_RANGE_TEXT = r"(?s)^([^:]*):(.*)$"

# Milliseconds per bucket of the range join; the gap that starts a new span for the scan, and how many spans it gets.
_BUCKET_MS = 86_400_000
_GAP_DAYS = 31
_MOST_SPANS = 64


def with_day_bounds(df: DataFrame, day_col: str = "day", tz: str = NEW_YORK) -> DataFrame:
    """Add ``start_ms``, ``end_ms`` (local midnights) and ``hours`` (23, 24 or 25)."""
    start = day_start_ms(day_col, tz)
    end = day_end_ms(day_col, tz)
    return df.withColumn("start_ms", start).withColumn("end_ms", end).withColumn(
        "hours", ((F.col("end_ms") - F.col("start_ms")) / F.lit(3_600_000)).cast("int")
    )


def _parse_day(text: Column, today: Column) -> Column:
    """A date from ``today`` (any case) or ``YYYY-M-D``; NULL when neither."""
    return F.when(F.lower(text) == F.lit("today"), today).when(
        text.rlike(_DATE_TEXT), calendar_date(text)
    )


def _part(text: Column, today: Column, tz: str) -> Column:
    """One non-empty part as a struct: first_day, last_day, start_ms, end_ms, error."""
    has_colon = text.contains(":")
    a_text = F.when(has_colon, strip_space(F.regexp_extract(text, _RANGE_TEXT, 1))).otherwise(text)
    b_text = F.when(has_colon, strip_space(F.regexp_extract(text, _RANGE_TEXT, 2))).otherwise(text)
    first = _parse_day(a_text, today)
    last = _parse_day(b_text, today)
    start = day_start_ms(first, tz)
    end = day_end_ms(last, tz)
    error = (
        F.when(first.isNull() | last.isNull(), F.lit(BAD_DATE))
        .when(start > end, F.lit(START_AFTER_END))
    )
    return F.struct(
        first.alias("first_day"),
        last.alias("last_day"),
        start.alias("start_ms"),
        end.alias("end_ms"),
        error.alias("error"),
    )


def resolve_day_requests(requests: DataFrame, spec_col: str = "spec", today: Column = None,
                         tz: str = NEW_YORK) -> DataFrame:
    """Add ``parts`` (array of part structs, in order) and ``error`` per request.

    ``today`` defaults to the local date of ``requested_at``.  A NULL or empty
    spec means today.  Parts are split on commas and stripped of Unicode white
    space; empty parts are dropped and none left is ``no_dates``.  The first
    failing part decides the error: ``bad_date`` or ``start_after_end`` (a
    range ending one day before it starts is empty, not an error).
    """
    if today is None:
        today = local_day(F.unix_millis(F.col("requested_at")), tz)
    spec = F.col(spec_col)
    spec = F.when(spec.isNull() | (spec == F.lit("")), F.lit("today")).otherwise(spec)
    texts = F.filter(F.transform(F.split(spec, ","), strip_space), lambda t: t != F.lit(""))
    parts = F.transform(texts, lambda t: _part(t, today, tz))
    first_error = F.try_element_at(F.filter(parts, lambda p: p["error"].isNotNull()), F.lit(1))["error"]
    error = F.when(F.size(parts) == 0, F.lit(NO_DATES)).otherwise(first_error)
    return requests.withColumn("parts", parts).withColumn("error", error)


def expand_day_parts(resolved: DataFrame) -> DataFrame:
    """One row per part of each good request: request_id, part_no (1-based),
    first_day, last_day, start_ms, end_ms.  Repeats and overlaps are kept."""
    good = resolved.filter(F.col("error").isNull())
    return good.select("request_id", F.posexplode("parts").alias("pos", "part")).select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("part_no"),
        "part.first_day",
        "part.last_day",
        "part.start_ms",
        "part.end_ms",
    )


def expand_day_requests(requests: DataFrame, tz: str = NEW_YORK, today: Column = None) -> DataFrame:
    """Half-open millisecond ranges of every resolvable request part."""
    parts = expand_day_parts(resolve_day_requests(requests, today=today, tz=tz))
    return parts.select("request_id", "part_no", "start_ms", "end_ms")


def day_request_errors(requests: DataFrame, tz: str = NEW_YORK, today: Column = None) -> DataFrame:
    """Requests that cannot be resolved, with the reason."""
    resolved = resolve_day_requests(requests, today=today, tz=tz)
    return resolved.filter(F.col("error").isNotNull()).select("request_id", "error")


def disjoint_days(parts: DataFrame) -> DataFrame:
    """The days of each request as disjoint spans: request_id, first_day, last_day (both included).

    A part starts after the last day that the request's earlier parts reach, so each day
    counts once however many parts name it, and a long span stays one row.
    """
    earlier = Window.partitionBy("request_id").orderBy("first_day", "part_no").rowsBetween(Window.unboundedPreceding, -1)
    start = F.greatest("first_day", F.date_add(F.max("last_day").over(earlier), 1))
    return parts.select("request_id", start.alias("first_day"), "last_day").filter("first_day <= last_day")


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """The union of half-open ranges as disjoint ``start_ms, end_ms`` rows.

    Each start counts one up and each end one down; the union lasts while the running sum
    is above zero.  Bounds are summed before they are put in time order, so ranges of whole
    days bring at most one row per calendar day to that step.
    """
    bounds = F.array(
        F.struct(F.col("start_ms").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("end_ms").alias("at"), F.lit(-1).alias("step")),
    )
    steps = ranges.filter("start_ms < end_ms").select(F.inline(bounds)).groupBy("at").agg(F.sum("step").alias("step"))
    in_time = Window.orderBy("at")
    inside = steps.select("at", (F.sum("step").over(in_time) > 0).alias("inside"))
    edges = inside.withColumn("before", F.lag("inside", 1, False).over(in_time)).filter("inside <> before")
    spans = edges.select("inside", F.col("at").alias("start_ms"), F.lead("at").over(in_time).alias("end_ms"))
    return spans.filter("inside").drop("inside")


def _bucketed(intervals: DataFrame) -> DataFrame:
    lo_bucket = F.floor(F.col("start_ms") / F.lit(_BUCKET_MS)).cast("long")
    hi_bucket = F.floor((F.col("end_ms") - F.lit(1)) / F.lit(_BUCKET_MS)).cast("long")
    return intervals.select("start_ms", "end_ms", F.explode(F.sequence(lo_bucket, hi_bucket)).alias("bucket"))


def _spans(bucketed: DataFrame) -> list[tuple[int, int]]:
    """Start and end of each run of days without a gap of over a month, in order; neighbours are joined if there
    are more than ``_MOST_SPANS``."""
    days = bucketed.groupBy("bucket").agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"))
    in_order = Window.orderBy("bucket")
    apart = F.coalesce(F.col("bucket") - F.lag("bucket").over(in_order) > _GAP_DAYS, F.lit(True))
    runs = days.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(in_order))
    found = runs.groupBy("run").agg(F.min("start_ms"), F.max("end_ms")).orderBy("run").collect()
    size = -(-len(found) // _MOST_SPANS) or 1
    return [(found[k][1], max(r[2] for r in found[k : k + size])) for k in range(0, len(found), size)]


def filter_ranges(ticks: DataFrame, ranges: DataFrame, time_col: str = "time_raw") -> DataFrame:
    """Ticks whose time lies in at least one half-open range ``[start_ms, end_ms)``,
    each tick once however many ranges overlap it.

    The ranges are merged into disjoint intervals, cut into UTC days and written as a
    table, so that Spark knows its size when it plans the semi join.  Their spans, apart where
    over a month lies between, become literal bounds, which reach the scan of the ticks: ranges
    years apart do not read the years between.
    """
    t = F.col(time_col)
    wanted = materialize(_bucketed(merge_ranges(ranges)), "ranges")
    spans = _spans(wanted)
    if not spans:
        return ticks.limit(0)
    within = reduce(Column.__or__, [(t >= F.lit(start)) & (t < F.lit(end)) for start, end in spans])
    keyed = ticks.filter(within).withColumn(
        "_bucket", F.floor(t / F.lit(_BUCKET_MS)).cast("long"))
    inside = (keyed["_bucket"] == wanted["bucket"]) & (t >= wanted["start_ms"]) & (t < wanted["end_ms"])
    return keyed.join(wanted, inside, "left_semi").drop("_bucket")
