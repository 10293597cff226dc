"""Click payload decoding rules, on payloads made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlane.functions.clicks import decode_payloads
from feedlane.operators import clicks as ops
from feedlane.plans import clicks as plans
from tests.conftest import data_dir, duck

CASES = [
    ('{"emid":"E1","clikCount":"3"}', "E1", 3),
    ('{"emid":"E1","clikCount":3}', "E1", 3),
    ('{"emid":"E1","clikCount":"+5"}', "E1", 5),
    ('{"emid":"E1","clikCount":"-4"}', "E1", -4),
    ('{"emid":" E1","clikCount":"1","extra":{"a":[1]}}', " E1", 1),
    ('{"emid":"Ｅ1","clikCount":"2147483647"}', "Ｅ1", 2147483647),
    ('{"emid":"E1","clikCount":"2147483648"}', None, None),
    ('{"emid":"E1","clikCount":" 5"}', None, None),
    ('{"emid":"E1","clikCount":"5 "}', None, None),
    ('{"emid":"E1","clikCount":"5.0"}', None, None),
    ('{"emid":"E1","clikCount":5.0}', None, None),
    ('{"emid":"E1","clikCount":""}', None, None),
    ('{"emid":"E1","clikCount":true}', None, None),
    ('{"emid":"E1","clikCount":null}', None, None),
    ('{"emid":"E1"}', None, None),
    ('{"emid":"E1","clikCount":"5\\n"}', None, None),
    ('{"emid":"E1","clikCount":"5"} junk', None, None),
    ('{"emid":"E1","clikCount":"5"}]', None, None),
    ('{"emid":"E1","clikCount":"5"},"end"', None, None),
    ('{"emid":"E1","clikCount":"3"},"end"]', None, None),
    ('{"emid":"E1","clikCount":"3"},"end"] junk', None, None),
    ('{"emid":"E1","clikCount":"5"}{"emid":"E2","clikCount":"6"}', None, None),
    (' {"emid":"E1","clikCount":"5"} \n', "E1", 5),
    ('{"Emid":"E1","clikCount":"1"}', None, None),
    ('{"emid":7,"clikCount":"1"}', None, None),
    ('{"emid":null,"clikCount":"1"}', None, None),
    ('{"emid":"E1","clikCount":"1"', None, None),
    ('[{"emid":"E1","clikCount":"1"}]', None, None),
    (None, None, None),
]


def test_decode_rules(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(CASES)], "id int, value string")
    got = {r["id"]: r for r in decode_payloads(df).collect()}
    for i, (value, emid, count) in enumerate(CASES):
        row = got[i]
        assert (row["emid"], row["clik_count"]) == (emid, count), value
        assert (row["reason"] is None) == (emid is not None), value


def test_decode_and_rejects_partition_the_log(spark):
    path = data_dir("odd")
    messages = spark.read.parquet(f"{path}/click_messages.parquet")
    valid = ops.valid_clicks(messages).select("topic", "partition", "offset")
    rejected = ops.click_rejects(messages)
    assert rejected.where(F.col("reason").isNull()).count() == 0
    distinct = messages.select("topic", "partition", "offset").distinct().count()
    assert valid.count() + rejected.count() == distinct
    assert valid.join(rejected, ["topic", "partition", "offset"]).count() == 0
    want = duck(path).sql(plans.CLICK_REJECTS_SQL).fetchall()
    assert sorted((r[0], r[1], r[2]) for r in want) == sorted(
        (r["topic"], r["partition"], r["offset"]) for r in rejected.collect()
    )


def test_last_running_total_is_the_member_total(spark):
    path = data_dir("sf0.001")
    messages = spark.read.parquet(f"{path}/click_messages.parquet")
    order = F.struct("timestamp", "topic", "partition", "offset")
    running = ops.running_totals(messages).join(
        messages.select("topic", "partition", "offset", "timestamp").distinct(), ["topic", "partition", "offset"]
    )
    last = {r["emid"]: r["t"] for r in running.groupBy("emid").agg(F.max_by("running_total", order).alias("t")).collect()}
    totals = {r["emid"]: r["total"] for r in ops.click_totals(messages).collect()}
    assert last == totals


def test_time_chunks_do_not_change_running_totals(spark):
    messages = spark.read.parquet(f"{data_dir('odd')}/click_messages.parquet")
    by_minute, by_month = (sorted(map(tuple, ops.running_totals(messages, unit).collect())) for unit in ("minute", "month"))
    assert by_minute == by_month


def test_member_count_within_five_percent(spark):
    path = data_dir("sf0.01")
    approx = {r["topic"]: r["approx_members"] for r in plans.member_count_approx(spark, path).collect()}
    exact = dict(duck(path).sql(f"SELECT topic, COUNT(DISTINCT emid) FROM ({plans.VALID_CLICKS_SQL}) GROUP BY 1").fetchall())
    assert approx.keys() == exact.keys()
    for topic, n in exact.items():
        assert abs(approx[topic] - n) <= 0.05 * n


def test_hours_do_not_depend_on_the_time_zone(spark):
    messages = spark.read.parquet(f"{data_dir('odd')}/click_messages.parquet")
    hourly = ops.hourly_traffic(messages).withColumn("hour", F.unix_seconds("hour"))
    want = sorted(map(tuple, hourly.collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        assert sorted(map(tuple, hourly.collect())) == want
        assert sorted(map(tuple, ops.hourly_traffic(messages).withColumn("hour", F.unix_seconds("hour")).collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert all(r[1] % 3600 == 0 for r in want)


def test_plain_payloads_are_not_parsed(spark, monkeypatch):
    """The usual payload is decoded without the JSON parser, and as the parser decodes it."""
    from feedlane.functions import clicks

    counts = ["5", "-0", "+000000009", "999999999", "2147483647", "2147483648", "1.0", "", " 1", "x"]
    # Made-up payloads; a leading space sends the same payload to the parser.
    payloads = [f'{{"emid":"{emid}","clikCount":"{count}"}}' for emid in ("E1", "", "é", "a b", r"aA") for count in counts]
    df = spark.createDataFrame([(i, space + p) for i, p in enumerate(payloads) for space in ("", " ")], "id int, value string")
    rows = clicks.decode_payloads(df).select("id", "emid", "clik_count", "reason")
    assert rows.distinct().count() == len(payloads)

    monkeypatch.setattr(clicks, "parse_list", lambda text: F.lit(None).cast("variant"))
    usual = df.where("id = 0 and value not like ' %'")
    assert clicks.decode_payloads(usual).select("emid", "clik_count", "reason").collect() == [("E1", 5, None)]
