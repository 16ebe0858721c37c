from pyspark.sql import functions as F

from tests.conftest import D
from tickforge.functions.json_fields import decode_one
from tickforge.operators.messages import classify_feed, decode_messages

# Made-up feed messages for the test, subscribed to BTC.
FEED = [
    (1, '{"type":"value","id":"BTC","time":1,"value":"1.005"}', "accepted", 1, "1.01"),
    (2, '{"type":"value","id":"BTC","time":"2","value":2.675,"x":0}', "accepted", 2, "2.68"),
    (3, '{"type":"value","id":"BTC","time":3}', "accepted", 3, None),
    (4, '{"type":"value","id":"BTC","time":4,"value":"-1.005"}', "accepted", 4, "-1.01"),
    (5, '{"type":"value","id":"ETH","time":5,"value":"1"}', "filtered", None, None),
    (6, '{"type":"subscribe","id":"BTC"}', "filtered", None, None),
    (7, '{"type":"value","id":"BTC","value":"1"}', "bad_time", None, None),
    (8, '{"type":"value","id":"BTC","time":6,"value":"abc"}', "bad_price", None, None),
    (9, '{"type":"value","id":"BTC","time":7,"value":"1e16"}', "bad_price", None, None),
    (10, "{bad", "bad_json", None, None),
    (11, "[1]", "bad_json", None, None),
    (12, "{'type':'value','id':'BTC','time':8,'value':'1'}", "bad_json", None, None),
    (13, '{"type":"value","id":"BTC","time":9,"value":"1"}}', "bad_json", None, None),
    (14, '{"type":"value","id":"BTC","time":10.5,"value":"1"}', "bad_time", None, None),
    (15, '{"type":"value","id":"BTC","time":99999999999999999999,"value":"1"}', "bad_time", None, None),
    (16, '{"type":"value","id":"BTC","time":11,"value":"NaN"}', "bad_price", None, None),
    (17, '{"type":"value","id":"BTC","time":12,"value":null}', "accepted", 12, None),
    (18, '{"type":"value","id":"BTC ","time":13,"value":"1"}', "filtered", None, None),
    (19, '{"type":"Value","id":"BTC","time":14,"value":"1"}', "filtered", None, None),
    (20, "null", "bad_json", None, None),
    (21, "", "bad_json", None, None),
    (22, '{"type":"value","id":"BTC","time":15,"value":"1,234.50"}', "bad_price", None, None),
    (23, '{"type":"value","id":"BTC","time":16,"value":" 1.5"}', "bad_price", None, None),
    (24, '{"time":17,"value":1.00,"id":"BTC","type":"value","note":{"value":9}}', "accepted", 17, "1.00"),
    (25, '{"type":"value","id":"BTC\\ud800","time":18,"value":"1"}', "filtered", None, None),
    (26, '{"type":"value","id":"BTC","time":19,"value":"2","note":"\\udfff"}', "accepted", 19, "2.00"),
    (27, '{"type":"value","id":"BTC","time":-62135596800001,"value":"1"}', "bad_time", None, None),
    (28, '{"type":"value","id":"BTC","time":253402300799999,"value":"-9999999999999999.994"}', "accepted",
     253402300799999, "-9999999999999999.99"),
]


def test_feed_outcomes_and_ticks(spark):
    feed = spark.createDataFrame([(s, "BTC", m) for s, m, *_ in FEED], "seq long, subscription string, message string")
    got = {r["seq"]: r for r in classify_feed(feed).collect()}
    for seq, _, outcome, time_raw, price in FEED:
        row = got[seq]
        assert row["outcome"] == outcome, seq
        assert row["time_raw"] == time_raw, seq
        assert row["price"] == D(price), seq


def test_decoder_keeps_number_literals_and_is_strict():
    assert decode_one('{"value": 1.00, "time": 1725.25}') == (True, None, None, "1725.25", "1.00")
    assert decode_one(' {"type":"x"} \n')[0] is True
    assert decode_one('{"type":"x"} y')[0] is False
    assert decode_one('{"type":"x"}}')[0] is False
    assert decode_one('{"value":NaN}')[0] is False
    assert decode_one('"value"')[0] is False
    assert decode_one('{"id":"K\\u00e9 ID"}') == (True, None, "Ké ID", None, None)
    assert decode_one('{"id":"a\\ud800b"}') == (True, None, "a\ufffdb", None, None)
    assert decode_one('{"id":"\\ud83d\\ude00"}') == (True, None, "\U0001F600", None, None)
    assert decode_one("[" * 100000 + "]" * 100000)[0] is False


def test_messages_of_one_row_group_are_spread_before_decoding(spark, tmp_path):
    path = str(tmp_path / "feed")
    text = F.format_string('{"type":"value","id":"BTC","time":%d,"value":"1.5"}', F.col("id"))  # made up for the test
    spark.range(20_000).select(F.col("id").alias("seq"), text.alias("message")).coalesce(1).write.parquet(path)
    settings = {"spark.sql.files.maxPartitionBytes": "1k", "spark.sql.files.openCostInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        decoded = decode_messages(spark.read.parquet(path)).where("valid")
        rows = [r["count"] for r in decoded.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(rows) == 20_000 and max(rows) < 10_000
