"""The click-total stream: restarts, replayed batches and seeds, on a log landed in parts."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedlane.operators.clicks import click_totals, valid_clicks
from feedlane.session import work_dir
from feedlane.streaming.click_totals import ClickStreamPaths, run_to_end, start_totals, stop_after_batches
from feedlane.streaming.kv_store import read_store, write_batch
from tests.conftest import data_dir


def _land(spark, log, landing, parts, of=4):
    part = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(of))
    for i in parts:
        log.where(part == i).write.mode("append").parquet(landing)


def _store_totals(spark, store):
    return {r["key"]: int(r["value"]) for r in read_store(spark, store).collect()}


def test_restart_neither_loses_nor_repeats(spark):
    log = spark.read.parquet(os.path.join(data_dir("odd"), "click_messages.parquet"))
    want = {r["emid"]: r["total"] for r in click_totals(log).collect()}
    work = work_dir(spark, "test-restart")
    paths = ClickStreamPaths(
        source=f"{work}/landing", store=f"{work}/store", checkpoint=f"{work}/ck",
        rejects=f"{work}/rejects", ledger=f"{work}/ledger",
    )
    _land(spark, log, paths.source, range(0, 2))
    first = start_totals(spark, paths, trigger={"processingTime": "1 second"}, max_files_per_trigger=1)
    assert stop_after_batches(first, 1) >= 1
    _land(spark, log, paths.source, range(2, 4))
    run_to_end(spark, paths, max_files_per_trigger=3)
    assert _store_totals(spark, paths.store) == want
    ledger = spark.read.parquet(paths.ledger)
    distinct = log.select("topic", "partition", "offset").distinct().count()
    assert ledger.agg(F.sum("message_count")).first()[0] == distinct
    rejected = spark.read.parquet(paths.rejects)
    assert rejected.select("topic", "partition", "offset").distinct().count() == rejected.count()


def test_own_source_and_sink_survive_a_failed_batch(spark):
    log = spark.read.parquet(os.path.join(data_dir("odd"), "click_messages.parquet"))
    want = {r["emid"]: r["total"] for r in click_totals(log).collect()}
    work = work_dir(spark, "test-sink")
    _land(spark, log, f"{work}/landing", range(4))
    paths = ClickStreamPaths(source="", store=f"{work}/store", checkpoint=f"{work}/ck", ledger=f"{work}/ledger")
    sent, calls = {}, []

    def sink(changed, batch_id):
        calls.append(batch_id)
        if len(calls) == 2:
            raise RuntimeError("the outside store is down")
        sent.update((r["key"], int(r["value"])) for r in changed.collect())

    def run():
        messages = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/landing")
        start_totals(spark, paths, messages=messages, sink=sink).awaitTermination()

    with pytest.raises(StreamingQueryException):
        run()
    run()
    assert calls[1] == calls[2] and sent == _store_totals(spark, paths.store) == want


def test_replayed_batch_leaves_store_unchanged(spark):
    work = work_dir(spark, "test-kv")
    updates = spark.createDataFrame([("a", "1"), ("b", "2")], "key string, value string")
    write_batch(updates, f"{work}/store", 0)
    write_batch(spark.createDataFrame([("a", "5")], "key string, value string"), f"{work}/store", 1)
    before = _store_totals(spark, f"{work}/store")
    write_batch(spark.createDataFrame([("a", "5")], "key string, value string"), f"{work}/store", 1)
    assert _store_totals(spark, f"{work}/store") == before == {"a": 5, "b": 2}


def test_seed_totals_above_32_bits(spark):
    work = work_dir(spark, "test-seed")
    # Made-up seed snapshot and click messages.
    spark.createDataFrame([("E1", "3000000000"), ("E2", "x12"), ("E3", "-7")], "emid string, total string").write.parquet(
        f"{work}/seed"
    )
    spark.createDataFrame(
        [("t", 0, 1, "E1", '{"emid":"E1","clikCount":"2147483647"}'), ("t", 0, 1, "E1", '{"emid":"E1","clikCount":"2147483647"}'),
         ("t", 0, 2, "E2", '{"emid":"E2","clikCount":"4"}')],
        "topic string, partition int, offset bigint, key string, value string",
    ).withColumn("timestamp", F.current_timestamp()).write.parquet(f"{work}/log")
    paths = ClickStreamPaths(source=f"{work}/log", store=f"{work}/store", checkpoint=f"{work}/ck", seed=f"{work}/seed")
    run_to_end(spark, paths)
    assert _store_totals(spark, paths.store) == {"E1": 3000000000 + 2147483647, "E2": 4, "E3": -7}


def test_stream_ledger_counts_each_position_once(spark):
    from feedlane.plans.clicks import click_stream_ledger

    path = data_dir("odd")
    ledger = click_stream_ledger(spark, path)
    log = spark.read.parquet(os.path.join(path, "click_messages.parquet"))
    assert ledger.agg(F.sum("message_count")).first()[0] == log.select("topic", "partition", "offset").distinct().count()
    per_partition = ledger.groupBy("topic", "partition").agg(F.min("from_offset").alias("lo"), F.max("until_offset").alias("hi"))
    bounds = log.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), (F.max("offset") + 1).alias("hi"))
    assert per_partition.exceptAll(bounds).count() == 0 and bounds.exceptAll(per_partition).count() == 0


def test_subscription_is_the_same_as_a_stream(spark):
    from feedlane.plans.offsets import topic_subscribe, topic_subscribe_stream

    path = data_dir("odd")
    batch = sorted(map(tuple, topic_subscribe(spark, path).collect()), key=str)
    stream = sorted(map(tuple, topic_subscribe_stream(spark, path).collect()), key=str)
    assert batch == stream


def test_stream_quarantine_equals_batch_rejects(spark):
    from feedlane.plans.clicks import click_rejects, click_stream_rejects

    path = data_dir("odd")
    stream = sorted((r["topic"], r["partition"], r["offset"], r["value"]) for r in click_stream_rejects(spark, path).collect())
    batch = sorted((r["topic"], r["partition"], r["offset"], r["value"]) for r in click_rejects(spark, path).collect())
    assert stream == batch


def test_compacted_store_reads_the_same(spark):
    from feedlane.streaming.kv_store import compact

    work = work_dir(spark, "test-compact")
    store = f"{work}/store"
    schema = "key string, value string"
    write_batch(spark.createDataFrame([("a", "1"), ("b", "2")], schema), store, 0)
    write_batch(spark.createDataFrame([("a", "3")], schema), store, 1)
    before = _store_totals(spark, store)
    compact(spark, store, 1)
    assert _store_totals(spark, store) == before == {"a": 3, "b": 2}
    write_batch(spark.createDataFrame([("b", "7"), ("c", "1")], schema), store, 2)
    assert _store_totals(spark, store) == {"a": 3, "b": 7, "c": 1}
    compact(spark, store, 2)
    write_batch(spark.createDataFrame([("b", "7"), ("c", "1")], schema), store, 2)
    assert _store_totals(spark, store) == {"a": 3, "b": 7, "c": 1}


def test_running_totals_and_changes_across_batches(spark, monkeypatch):
    """A log in nine batches, one of which fails and is replayed, with a compaction every two."""
    monkeypatch.setattr("feedlane.streaming.click_totals.COMPACT_EVERY", 2)
    log = spark.read.parquet(os.path.join(data_dir("odd"), "click_messages.parquet"))
    work = work_dir(spark, "test-running")
    _land(spark, log.repartition(1), f"{work}/landing", range(9), of=9)
    paths = ClickStreamPaths(source=f"{work}/landing", store=f"{work}/store", checkpoint=f"{work}/ck", running=f"{work}/running")
    calls = []

    def sink(changed, batch_id):
        changed.write.mode("overwrite").parquet(f"{work}/changes/batch_id={batch_id}")
        calls.append(batch_id)
        if len(calls) == 4:
            raise RuntimeError("stopped after the table was written")

    with pytest.raises(StreamingQueryException):
        run_to_end(spark, paths, 1, sink)
    run_to_end(spark, paths, 1, sink)
    assert calls == [0, 1, 2, 3, 3, 4, 5, 6, 7, 8]

    clicks = {(r["topic"], r["partition"], r["offset"]): r for r in valid_clicks(log, "timestamp").collect()}
    running = spark.read.parquet(paths.running).collect()
    assert len(running) == len(clicks)
    totals, added = {}, {}
    place = lambda r: (r["topic"], r["partition"], r["offset"])
    for r in sorted(running, key=lambda r: (r["batch_id"], clicks[place(r)]["timestamp"], r["topic"].encode(), *place(r)[1:])):
        click = clicks[place(r)]
        assert (r["emid"], r["clik_count"]) == (click["emid"], click["clik_count"])
        totals[r["emid"]] = totals.get(r["emid"], 0) + r["clik_count"]
        assert r["running_total"] == totals[r["emid"]]
        key = (r["batch_id"], r["emid"])
        added[key] = (added.get(key, (0, 0))[0] + r["clik_count"], totals[r["emid"]])
    changes = spark.read.parquet(f"{work}/changes").collect()
    assert {(r["batch_id"], r["key"]): (r["added"], int(r["value"])) for r in changes} == added
    assert len(changes) == len(added)
    assert _store_totals(spark, paths.store) == totals == {r["emid"]: r["total"] for r in click_totals(log).collect()}
    assert len(os.listdir(f"{work}/store/_snapshots")) == 4
