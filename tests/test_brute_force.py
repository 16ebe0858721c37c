"""Spark jobs checked against plain-Python versions of the same rules."""

import os
from collections import Counter

import pandas as pd
import pytest

from tests import brute
from tickforge.plans import feed, sync


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _read(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _feed_outcomes(folder):
    msgs = _read(folder, "feed_messages")
    rows = []
    for seq, sub, message, received in zip(msgs.seq, msgs.subscription, msgs.message, msgs.received_at):
        out, t, p = brute.outcome(sub, message)
        rows.append((int(seq), sub, out, t, p, received))
    return rows


def _local(folder):
    loc = _read(folder, "local_ticks")
    return {(m, int(t)): (None if pd.isna(p) else p) for m, t, p in zip(loc.market_id, loc.time_raw, loc.price)}


def test_conform_ticks(spark, folder):
    expected = Counter((s, sub, t, p) for s, sub, o, t, p, _ in _feed_outcomes(folder) if o == "accepted")
    got = Counter((r["seq"], r["market_id"], r["time_raw"], r["price"])
                  for r in feed.conform_ticks(spark, folder).collect())
    assert got == expected


def test_feed_rejects(spark, folder):
    expected = {s: o for s, _, o, _, _, _ in _feed_outcomes(folder) if o.startswith("bad_")}
    got = {r["seq"]: r["reason"] for r in feed.feed_rejects(spark, folder).collect()}
    assert got == expected


def test_insert_if_absent_and_quality_report(spark, folder):
    rows = _feed_outcomes(folder)
    local = _local(folder)
    firsts = brute.first_writes([(s, sub, t, p) for s, sub, o, t, p, _ in rows if o == "accepted"])
    new = {k: v for k, v in firsts.items() if k not in local}
    got = {(r["market_id"], r["time_raw"]): (r["seq"], r["price"]) for r in feed.insert_if_absent(spark, folder).collect()}
    assert got == new
    seq_sub = {s: sub for s, sub, *_ in rows}
    report = {r["subscription"]: tuple(r)[1:] for r in feed.feed_quality_report(spark, folder).collect()}
    for sub in set(seq_sub.values()):
        mine = [o for s, su, o, *_ in rows if su == sub]
        n_new = sum(1 for seq, _ in new.values() if seq_sub[seq] == sub)
        assert report[sub] == (len(mine), mine.count("accepted"), n_new, mine.count("filtered"),
                               mine.count("bad_json"), mine.count("bad_time"), mine.count("bad_price"))


def test_duplicate_tick_conflicts(spark, folder):
    groups = {}
    for s, sub, o, t, p, _ in _feed_outcomes(folder):
        if o == "accepted":
            groups.setdefault((sub, t), []).append((s, p))
    expected = {}
    for key, msgs in groups.items():
        prices = {p for _, p in msgs}
        if len(msgs) > 1 and len(prices) > 1:
            seq, price = min(msgs, key=lambda x: x[0])
            expected[key] = (len(msgs), len(prices), seq, price)
    got = {(r["market_id"], r["time_raw"]): (r["messages"], r["prices"], r["kept_seq"], r["kept_price"])
           for r in feed.duplicate_tick_conflicts(spark, folder).collect()}
    assert got == expected


def _stored_bars(folder):
    sb = _read(folder, "stored_bars")
    out = {}
    for r in sb.itertuples():
        vals = tuple(None if pd.isna(x) else x for x in (r.open, r.high, r.low, r.close))
        out[(r.market_id, r.period_type, r.period_date)] = vals
    return out


def test_batched_bar_history_matches_a_batch_by_batch_replay(spark, folder):
    rows = _feed_outcomes(folder)
    markets = _read(folder, "markets")
    aggregated = set(markets[markets.run_aggregation.fillna(False)].market_id)
    ticks = dict(_local(folder))
    stored = _stored_bars(folder)
    batches = {}
    for s, sub, o, t, p, received in rows:
        if o == "accepted":
            batches.setdefault(pd.Timestamp(received).tz_convert("UTC").date(), []).append((s, sub, t, p))
    for day in sorted(batches):
        for key, (_, price) in brute.first_writes(batches[day]).items():
            ticks.setdefault(key, price)
        fresh = brute.bars((m, t, p) for (m, t), p in ticks.items() if m in aggregated)
        stored = brute.upsert(stored, fresh)
    got = {(r["market_id"], r["period_type"], r["period_date"]): (r["open"], r["high"], r["low"], r["close"])
           for r in feed.batched_bar_history(spark, folder).collect()}
    assert got == stored


def test_touched_periods(spark, folder):
    markets = _read(folder, "markets")
    aggregated = set(markets[markets.run_aggregation.fillna(False)].market_id)
    expected = set()
    for s, sub, o, t, p, _ in _feed_outcomes(folder):
        if o == "accepted" and sub in aggregated:
            for ptype, pdate in brute.periods_of(brute.local_date(t)):
                expected.add((sub, ptype, pdate))
    got = {(r["market_id"], r["period_type"], r["period_date"]) for r in feed.touched_periods(spark, folder).collect()}
    assert got == expected


def _requests(folder):
    req = _read(folder, "day_requests")
    out = []
    for rid, at, spec in zip(req.request_id, req.requested_at, req.spec):
        today = pd.Timestamp(at).tz_convert("America/New_York").date()
        out.append((int(rid), brute.expand(None if spec is None else spec, today)))
    return out


def test_day_requests(spark, folder):
    expanded = _requests(folder)
    errors = {rid: err for rid, (err, _) in expanded if err}
    parts = {(rid, i + 1): (s, e) for rid, (err, ps) in expanded if not err for i, (_, _, s, e) in enumerate(ps)}
    got_parts = {(r["request_id"], r["part_no"]): (r["start_ms"], r["end_ms"])
                 for r in sync.expand_day_requests(spark, folder).collect()}
    got_errors = {r["request_id"]: r["error"] for r in sync.day_request_errors(spark, folder).collect()}
    assert got_errors == errors
    assert got_parts == parts


def test_filter_ranges_and_request_counts(spark, folder):
    expanded = _requests(folder)
    remote = _read(folder, "remote_ticks")
    times = [(m, int(t)) for m, t in zip(remote.market_id, remote.time_raw)]
    ranges = [(s, e) for _, (err, ps) in expanded if not err for _, _, s, e in ps]
    inside = {k for k in times if any(s <= k[1] < e for s, e in ranges)}
    got = Counter((r["market_id"], r["time_raw"]) for r in sync.filter_ranges(spark, folder).collect())
    assert got == Counter(inside)
    counts = {rid: sum(1 for _, t in times if any(s <= t < e for _, _, s, e in ps))
              for rid, (err, ps) in expanded if not err}
    got_counts = {r["request_id"]: r["ticks"] for r in sync.request_tick_counts(spark, folder).collect()}
    assert got_counts == counts


def _chosen(folder):
    expanded = _requests(folder)
    remote = _read(folder, "remote_ticks")
    ranges = [(s, e) for _, (err, ps) in expanded if not err for _, _, s, e in ps]
    return {(m, int(t)): (None if pd.isna(p) else p) for m, t, p in zip(remote.market_id, remote.time_raw, remote.price)
            if any(s <= int(t) < e for s, e in ranges)}


def test_day_sync_and_reports(spark, folder):
    local = _local(folder)
    chosen = _chosen(folder)
    added = {k: v for k, v in chosen.items() if k not in local}
    got = {(r["market_id"], r["time_raw"]): r["price"] for r in sync.day_sync(spark, folder).collect()}
    assert got == {**local, **added}
    report = {r["market_id"]: (r["fetched"], r["inserted"], r["already_present"])
              for r in sync.sync_report(spark, folder).collect()}
    expected = {}
    for (m, _) in chosen:
        f, i, a = expected.get(m, (0, 0, 0))
        new = (m, _) in added
        expected[m] = (f + 1, i + int(new), a + int(not new))
    assert report == expected
    days = {(r["market_id"], r["day"]) for r in sync.sync_touched_days(spark, folder).collect()}
    assert days == {(m, brute.local_date(t)) for m, t in added}


def test_sync_then_refresh(spark, folder):
    local = _local(folder)
    added = {k: v for k, v in _chosen(folder).items() if k not in local}
    ticks = {**local, **added}
    markets = _read(folder, "markets")
    aggregated = set(markets[markets.run_aggregation.fillna(False)].market_id)
    touched = {(m, pt, pd_) for (m, t) in added if m in aggregated for pt, pd_ in brute.periods_of(brute.local_date(t))}
    fresh = {k: v for k, v in brute.bars((m, t, p) for (m, t), p in ticks.items()).items() if k in touched}
    expected = brute.upsert(_stored_bars(folder), fresh)
    got = {(r["market_id"], r["period_type"], r["period_date"]): (r["open"], r["high"], r["low"], r["close"])
           for r in sync.sync_then_refresh(spark, folder).collect()}
    assert got == expected


def test_incremental_bar_refresh(spark, folder):
    rows = _feed_outcomes(folder)
    local = _local(folder)
    firsts = brute.first_writes([(s, sub, t, p) for s, sub, o, t, p, _ in rows if o == "accepted"])
    ticks = dict(local)
    for k, (_, p) in firsts.items():
        ticks.setdefault(k, p)
    markets = _read(folder, "markets")
    aggregated = set(markets[markets.run_aggregation.fillna(False)].market_id)
    touched = {(sub, pt, pd_) for s, sub, o, t, p, _ in rows if o == "accepted" and sub in aggregated
               for pt, pd_ in brute.periods_of(brute.local_date(t))}
    fresh = {k: v for k, v in brute.bars((m, t, p) for (m, t), p in ticks.items()).items() if k in touched}
    expected = brute.upsert(_stored_bars(folder), fresh)
    got = {(r["market_id"], r["period_type"], r["period_date"]): (r["open"], r["high"], r["low"], r["close"])
           for r in feed.incremental_bar_refresh(spark, folder).collect()}
    assert got == expected


def _history_expected(folder):
    lines = _read(folder, "bar_history")
    files = {"daily.csv": "DAILY", "weekly.csv": "WEEKLY", "monthly.csv": "MONTHLY"}
    good, rejects = {}, {}
    for r in sorted(lines.itertuples(), key=lambda r: (r.market_id, r.source_file, r.line_no)):
        if r.source_file not in files or r.date is None or r.date == "date" or r.date.strip(brute._WS) == "":
            continue
        key = (r.market_id, r.source_file, r.line_no)
        day = brute._day(r.date.strip(brute._WS), None) if r.date.strip(brute._WS).lower() != "today" else None
        if day is None:
            rejects[key] = "bad_date"
            continue
        prices = []
        bad = False
        for v in (r.open, r.high, r.low, r.close):
            if v is None or v == "":
                prices.append(None)
                continue
            out, _, p = brute.outcome("M", '{"type":"value","id":"M","time":1,"value":"%s"}' % v)
            if out != "accepted":
                bad = True
            prices.append(p)
        if bad:
            rejects[key] = "bad_price"
            continue
        bar_key = (r.market_id, files[r.source_file], day)
        if bar_key in good:
            rejects[key] = "repeated"
            continue
        good[bar_key] = tuple(prices)
    return good, rejects


def test_bar_history_import_and_rejects(spark, folder):
    from tickforge.plans import history
    good, rejects = _history_expected(folder)
    got = {(r["market_id"], r["source_file"], r["line_no"]): r["reason"]
           for r in history.bar_history_rejects(spark, folder).collect()}
    assert got == rejects
    stored = _stored_bars(folder)
    expected = {**{k: v for k, v in good.items() if k not in stored}, **stored}
    got_bars = {(r["market_id"], r["period_type"], r["period_date"]): (r["open"], r["high"], r["low"], r["close"])
                for r in history.bar_history_import(spark, folder).collect()}
    assert got_bars == expected


def test_exports_read_back_in_time_order(spark, folder):
    from tickforge.plans import exports
    local = _local(folder)
    for job in (exports.export_parquet, exports.export_csv):
        got = job(spark, folder).collect()
        assert {(r["market_id"], r["time_raw"]): r["price"] for r in got} == local
        for m in {k[0] for k in local}:
            mine = sorted((r["position"], r["time_raw"]) for r in got if r["market_id"] == m)
            assert [p for p, _ in mine] == list(range(1, len(mine) + 1))
            assert [t for _, t in mine] == sorted(t for mm, t in local if mm == m)


def test_decode_and_select_messages(spark, folder):
    msgs = _read(folder, "feed_messages")
    expected, selected = {}, {}
    for seq, sub, message in zip(msgs.seq, msgs.subscription, msgs.message):
        obj = brute.decode(message)
        if obj is None:
            expected[int(seq)] = (sub, False, None, None, None, None)
            continue
        fields = tuple(None if obj.get(k) is None else (str(obj[k]) if isinstance(obj[k], str) else "x")
                       for k in ("type", "id", "time", "value"))
        expected[int(seq)] = (sub, True) + fields
        if fields[0] == "value" and fields[1] == sub:
            selected[int(seq)] = (fields[1], fields[2], fields[3])
    got = {}
    for r in feed.decode_messages(spark, folder).collect():
        fields = tuple(r[k] for k in ("type", "id", "time", "value"))
        want = expected[r["seq"]][2:]
        # Nested values are compared only for presence; their text form is checked in test_messages.
        fields = tuple("x" if w == "x" and f is not None else f for f, w in zip(fields, want))
        got[r["seq"]] = (r["subscription"], r["valid"]) + fields
    assert got == expected
    got_sel = {r["seq"]: (r["market_id"], r["time"], r["value"])
               for r in feed.select_value_messages(spark, folder).collect()}
    assert got_sel == selected
