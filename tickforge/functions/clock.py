"""Epoch milliseconds, wall clocks and calendar periods.

Every expression here is independent of ``spark.sql.session.timeZone``: instants
are handled as zone-less timestamps measured from the UTC epoch, and zones are
applied with ``convert_timezone``, which takes explicit zone names.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickforge.settings import NEW_YORK

def _epoch() -> Column:
    """The UTC epoch as a zone-less timestamp."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")

# Instants the tick store accepts: years 1 to 9999 in UTC, in epoch milliseconds.
MIN_TIME_RAW = -62135596800000
MAX_TIME_RAW = 253402300799999

# Wall-clock order keys pack ``wall_ms * 4096 + offset minutes + 2048``; every
# UTC offset in use lies within +-2048 minutes.
_OFFSET_SLOTS = 4096
_OFFSET_BIAS = 2048


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def utc_clock(time_raw) -> Column:
    """The UTC wall clock of an epoch-millisecond instant, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MILLISECOND", _col(time_raw), _epoch())


def wall_clock(time_raw, tz: str = NEW_YORK) -> Column:
    """Local wall-clock time (milliseconds kept) of an epoch-millisecond instant.

    In a repeated autumn hour two instants an hour apart show the same wall
    clock; wall clocks inside a skipped spring hour never occur.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_clock(time_raw))


def clock_ms(ts) -> Column:
    """Milliseconds of a zone-less timestamp since 1970-01-01 00:00:00."""
    return F.timestamp_diff("MILLISECOND", _epoch(), _col(ts))


def wall_order_key(time_raw, tz: str = NEW_YORK) -> Column:
    """A BIGINT that sorts ticks by local wall clock, then by instant.

    Open and close are chosen by wall clock, so in the repeated autumn hour a
    later instant can sort first.  Two instants with the same wall clock differ
    in UTC offset, and the later instant has the larger ``time_raw - wall_ms``,
    so adding that offset (in minutes) below the wall clock breaks ties by
    ``time_raw``.  A single long keeps ``min_by``/``max_by`` on the fixed-width
    hash aggregate path (a struct key would force a sort aggregate).
    """
    t = _col(time_raw)
    wall_ms = clock_ms(wall_clock(t, tz))
    offset_min = F.floor((t - wall_ms) / F.lit(60000)).cast("long")
    return wall_ms * F.lit(_OFFSET_SLOTS) + offset_min + F.lit(_OFFSET_BIAS)


def local_day(time_raw, tz: str = NEW_YORK) -> Column:
    """The local calendar date of an instant."""
    return wall_clock(time_raw, tz).cast("date")


def week_start(day) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(day), "week")


def month_start(day) -> Column:
    """The first day of a date's month."""
    return F.trunc(_col(day), "month")


def day_start_ms(day, tz: str = NEW_YORK) -> Column:
    """Epoch milliseconds of local midnight at the start of a date.

    A date's local day lasts until the next date's midnight: 23, 24 or 25 hours.
    """
    midnight = _col(day).cast("timestamp_ntz")
    return clock_ms(F.convert_timezone(F.lit(tz), F.lit("UTC"), midnight))


def day_end_ms(day, tz: str = NEW_YORK) -> Column:
    """Epoch milliseconds of the next date's local midnight (exclusive end)."""
    return day_start_ms(F.date_add(_col(day), 1), tz)


def in_time_range(time_raw) -> Column:
    """True when an epoch-millisecond value lies in years 1 to 9999 (UTC)."""
    t = _col(time_raw)
    return t.between(F.lit(MIN_TIME_RAW), F.lit(MAX_TIME_RAW))


def calendar_date(text: Column) -> Column:
    """The date written as ``YYYY-M-D``; NULL for impossible dates and for year 0, which no calendar has."""
    day = F.try_to_date(text, "yyyy-M-d")
    return F.when(F.year(day) >= 1, day)
