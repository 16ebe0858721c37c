"""Plain-Python versions of the feed and day-request rules, row by row, used
to check the Spark jobs on small tables."""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from zoneinfo import ZoneInfo

NY = ZoneInfo("America/New_York")
UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def wall(time_raw, zone=NY):
    return (EPOCH + dt.timedelta(milliseconds=time_raw)).astimezone(zone).replace(tzinfo=None)


def local_date(time_raw, zone=NY):
    return wall(time_raw, zone).date()


def periods_of(day):
    return [("DAILY", day), ("WEEKLY", day - dt.timedelta(days=day.weekday())), ("MONTHLY", day.replace(day=1))]


class _Num(str):
    pass


def _no_constants(name):
    raise ValueError(name)


def decode(message):
    if message is None:
        return None
    try:
        obj = json.loads(message, parse_int=_Num, parse_float=_Num, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return str(v)
    return "nested"


def outcome(subscription, message):
    """(outcome, time_raw, price) of one feed message."""
    obj = decode(message)
    if obj is None:
        return "bad_json", None, None
    if _text(obj.get("type")) != "value" or _text(obj.get("id")) != subscription:
        return "filtered", None, None
    t = _text(obj.get("time"))
    if t is None or not re.fullmatch(r"-?[0-9]+", t):
        return "bad_time", None, None
    t = int(t)
    if not (-62135596800000 <= t <= 253402300799999):
        return "bad_time", None, None
    v = _text(obj.get("value"))
    if v is None:
        return "accepted", t, None
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", v):
        return "bad_price", None, None
    try:
        p = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return "bad_price", None, None
    if abs(p) >= Decimal(10) ** 16:
        return "bad_price", None, None
    return "accepted", t, p


def first_writes(accepted):
    """accepted: list of (seq, market, time_raw, price) -> {(market, time_raw): (seq, price)}."""
    best = {}
    for seq, m, t, p in accepted:
        if (m, t) not in best or seq < best[(m, t)][0]:
            best[(m, t)] = (seq, p)
    return best


def bars(ticks, zone=NY):
    """ticks: iterable of (market, time_raw, price) -> {(market, type, date): (o, h, l, c)}."""
    groups = {}
    for m, t, p in ticks:
        w = wall(t, zone)
        for ptype, pdate in periods_of(w.date()):
            groups.setdefault((m, ptype, pdate), []).append(((w, t), p))
    out = {}
    for key, rows in groups.items():
        rows.sort(key=lambda r: r[0])
        prices = [p for _, p in rows if p is not None]
        out[key] = (rows[0][1], max(prices) if prices else None, min(prices) if prices else None, rows[-1][1])
    return out


def upsert(stored, fresh):
    out = dict(stored)
    for key, (o, h, lo, c) in fresh.items():
        if key in stored:
            out[key] = (stored[key][0], h, lo, c)
        else:
            out[key] = (o, h, lo, c)
    return out


_WS = "".join(chr(c) for c in [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def _day(text, today):
    if text.lower() == "today":
        return today
    if not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    y, m, d = (int(x) for x in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def day_start(day):
    return int((dt.datetime(day.year, day.month, day.day, tzinfo=NY) - EPOCH) / dt.timedelta(milliseconds=1))


def expand(spec, today):
    """(error, [(first_day, last_day, start_ms, end_ms)]) of one day request."""
    if spec is None or spec == "":
        spec = "today"
    parts = [p.strip(_WS) for p in spec.split(",")]
    parts = [p for p in parts if p]
    if not parts:
        return "no_dates", []
    out = []
    for p in parts:
        if ":" in p:
            a, b = p.split(":", 1)
            a, b = a.strip(_WS), b.strip(_WS)
        else:
            a = b = p
        first, last = _day(a, today), _day(b, today)
        if first is None or last is None:
            return "bad_date", []
        start, end = day_start(first), day_start(last + dt.timedelta(days=1))
        if start > end:
            return "start_after_end", []
        out.append((first, last, start, end))
    return None, out
