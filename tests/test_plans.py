"""Physical plans: filters reach the scan, bars use hash aggregates, no Python on the bar path."""

import contextlib
import io
import os
import re

import pytest

from tickforge.operators.bars import ohlc
from tickforge.operators.ranges import filter_ranges


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def ticks(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "local_ticks.parquet"))


def test_bar_rebuild_scans_ticks_once_with_hash_aggregates(ticks):
    plan = plan_text(ohlc(ticks))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1
    assert "HashAggregate" in plan
    assert "SortAggregate" not in plan
    assert "ObjectHashAggregate" not in plan
    assert "EvalPython" not in plan
    assert "ReadSchema: struct<market_id:string,time_raw:bigint,price:decimal(18,2)>" in plan


def test_range_filter_reaches_the_scan(spark, ticks):
    ranges = spark.createDataFrame([(1709269200000, 1709355600000), (1709355600000, 1709442000000)],
                                   "start_ms long, end_ms long")
    plan = plan_text(filter_ranges(ticks, ranges))
    assert "PushedFilters: [IsNotNull(time_raw), GreaterThanOrEqual(time_raw,1709269200000), " \
           "LessThan(time_raw,1709442000000)]" in plan
