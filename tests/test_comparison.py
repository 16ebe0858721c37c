"""Cross rates and correlated returns against plain versions, on ticks made up for these tests."""

import bisect
import datetime as dt
import math
import os
import random
from collections import defaultdict

import duckdb
import pytest

from tests.conftest import D
from tickforge.operators.rates import correlations, cross_rates, weekly_returns
from tickforge.plans import comparison

TICKS = "market_id string, time_raw bigint, price decimal(18,2)"
DAY = 86_400_000


def test_rates_take_the_latest_base_price_across_slices_and_days(spark):
    rng = random.Random(8)
    times = rng.sample(range(-5 * DAY, 40 * DAY, 7), 400) + [0, 900_000, 3 * DAY, 3 * DAY + 1]
    rows = [(m, t, D(rng.choice([None, "0", "-3", "7.25", "8.50", "0.01"]))) for t in times for m in ("BASE", "A", "B") if rng.random() < 0.5]
    rows = [r for r in rows if not (r[0] == "BASE" and 5 * DAY < r[1] < 9 * DAY)]  # days without a base tick
    base = sorted((t, float(p)) for m, t, p in rows if m == "BASE" and p and p > 0)
    expected = []
    for m, t, p in rows:
        at = bisect.bisect_right(base, (t, math.inf))
        if m != "BASE" and p and p > 0 and at:
            expected.append((m, t, float(p) / base[at - 1][1]))
    for slice_ms in (900_000, 7 * DAY // 3, 1000):
        found = cross_rates(spark.createDataFrame(rows, TICKS), "BASE", slice_ms)
        assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert cross_rates(spark.createDataFrame(rows, TICKS), "NONE").count() == 0


def weekly(closes, market="A"):
    monday = dt.datetime(2024, 1, 1, 17, tzinfo=dt.timezone.utc)
    return [(market, int((monday + dt.timedelta(weeks=k)).timestamp() * 1000), D(c)) for k, c in enumerate(closes) if c != ""]


def test_correlations_of_constant_missing_and_large_prices(spark):
    falling = ["1000000000000000.00", "999999999999000.00", "1000000000000500.00", "999999999998000.00", "1000000000000100.00"]
    rows = (weekly(["100", "110", "99", "120", "118"]) + weekly(["10", "11", "9.9", "12", "11.8"], "B") + weekly(["1", "2", "4", "8", "16"], "C")
            + weekly(falling, "D") + weekly(["5", "6", "", "7", "8"], "E") + weekly(["5", None, "6", "7", "0"], "F"))
    found = {(r["market_a"], r["market_b"]): (r["weeks"], r["correlation"]) for r in
             correlations(weekly_returns(spark.createDataFrame(rows, TICKS))).collect()}
    assert set(found) == {(a, b) for a in "ABCD" for b in "ABCD" if a < b}
    assert found["A", "B"] == (4, pytest.approx(1, abs=1e-12)) and found["A", "C"] == (4, None)

    def changes(closes):
        return [float(b) / float(a) - 1 for a, b in zip(closes, closes[1:])]

    x, y = changes(["100", "110", "99", "120", "118"]), changes(falling)
    x, y = [v - sum(x) / 4 for v in x], [v - sum(y) / 4 for v in y]
    plain = sum(a * b for a, b in zip(x, y)) / math.sqrt(sum(a * a for a in x) * sum(b * b for b in y))
    assert found["A", "D"] == (4, pytest.approx(plain, rel=1e-9))


@pytest.mark.parametrize("job, sql, keys", [(comparison.cross_rate_bars, comparison.CROSS_RATE_BARS_SQL, 3),
                                            (comparison.return_correlation, comparison.RETURN_CORRELATION_SQL, 3)])
def test_comparisons_match_reference_sql(spark, data_root, job, sql, keys):
    folder = os.path.join(data_root, "odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW local_ticks AS SELECT * FROM read_parquet('{folder}/local_ticks.parquet')")
    plain = {r[:keys]: r[keys:] for r in con.execute(sql).fetchall()}
    found = defaultdict(list)
    for r in job(spark, folder).collect():
        found[tuple(r)[:keys]].append(tuple(r)[keys:])
    assert found.keys() == plain.keys() and len(plain) > 100
    for key, (values,) in found.items():
        assert values == pytest.approx(plain[key], rel=1e-9, abs=1e-12), key
