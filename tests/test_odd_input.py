"""Messages, dates and store folders that must not stop or mislead a job (all made up here)."""

from pyspark.sql import functions as F

from tests.conftest import D, ticks_df
from tickforge.functions.clock import calendar_date
from tickforge.functions.json_fields import decode_one
from tickforge.functions.numbers import is_decimal_text, price_from_text, time_from_text
from tickforge.sources.stores import BarStore, TickStore
from tickforge.sources.tables import work_path


def test_extreme_exponents_give_a_price_or_null(spark):
    cases = {"1e-999999999": "0.00", "0e999999999": "0.00", "1e999999999": None, "-1e99999999999999999999": None,
             "1e-99999999999999999999": "0.00", "0.005": "0.01", "0.0049": "0.00", "-1.005": "-1.01", "12e2": "1200.00",
             "9999999999999999.99": "9999999999999999.99", "9999999999999999.999": None, "0.00012e5": "12.00",
             "000123.4": "123.40", "1.5\n": None, "abc": None}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", price_from_text("t").alias("p")).collect()
    assert {r["t"]: r["p"] for r in rows} == {k: D(v) for k, v in cases.items()}


def test_a_final_newline_is_no_number(spark):
    df = spark.createDataFrame([("1725\n",)], "t string").select(time_from_text("t"), is_decimal_text("t"))
    assert tuple(df.first()) == (None, False)


def test_nested_values_are_written_at_any_depth():
    deep = "[" * 700 + '{"a":1.00,"b":["x",null]}' + "]" * 700
    assert decode_one('{"value": ' + deep + "}")[4] == deep


def test_year_zero_is_no_date(spark):
    df = spark.createDataFrame([("0000-01-01",), ("0001-01-01",), ("2024-02-30",)], "t string")
    assert [r[0] is None for r in df.select(calendar_date(F.col("t"))).collect()] == [True, False, True]


def test_readers_ignore_writes_that_never_ended(spark):
    ticks, bars = TickStore(spark, work_path(spark, "ticks")), BarStore(spark, work_path(spark, "bars"))
    good = ticks_df(spark, [(1704085200000, "1.00")])
    ticks.append(good)
    good.drop("market_id").write.parquet(f"{ticks.path}/ticks/write=unfinished/market_id=BTC")
    assert ticks.read().count() == 1
    bar = spark.sql("select 'BTC' market_id, date'2024-01-01' period_date, 'DAILY' period_type, "
                    "1.00bd open, 1.00bd high, 1.00bd low, 1.00bd close")
    bar = bar.select("market_id", "period_date", "period_type", *(F.col(c).cast("decimal(18,2)") for c in ("open", "high", "low", "close")))
    bars.replace(bar)
    bar.limit(0).write.parquet(f"{bars.path}/version=2")
    assert bars.read().count() == 1
