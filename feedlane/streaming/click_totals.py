"""The click-total stream: all-time click total per member, updated every micro-batch.

One streaming query reads the message log, decodes each payload and drops log positions that
it has seen before. Then each micro-batch, in this order,

1. saves the offset ledger of what it read (topic, partition, from/until offset, count),
2. quarantines its undecodable messages with a reason,
3. adds its clicks to the members' earlier totals and writes the changed totals to the
   key-value store (:mod:`feedlane.streaming.kv_store`),
4. writes a row for each message with the member's total so far, if asked to,
5. hands the changed totals to a sink function, if there is one.

Earlier totals are those that earlier batches stored. A batch that is replayed after a
failure therefore starts from the same totals and rewrites the same folders, wherever it
stopped before. The store is compacted every :data:`COMPACT_EVERY` batches, so a batch reads
one snapshot and few folders, however many batches came before.

The de-duplication state holds one key per distinct log position. Set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider to keep it off the heap.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlane.functions.clicks import decode_payloads
from feedlane.operators.clicks import POSITION, running_sums
from feedlane.operators.offsets import batch_ledger
from feedlane.sources.tables import stream_table
from feedlane.streaming.kv_store import compact, read_store, write_batch

SEED_TEXT = r"^-?[0-9]+\z"
COMPACT_EVERY = 20
#: Takes the changed totals of a micro-batch and its id.
Sink = Callable[[DataFrame, int], None]
CHANGES_SCHEMA = "key string, value string, added bigint"


@dataclass
class ClickStreamPaths:
    """Where the stream reads from and writes to; all but the first three can be left out."""

    source: str
    store: str
    checkpoint: str
    rejects: str | None = None
    ledger: str | None = None
    seed: str | None = None
    running: str | None = None


def parse_seed(seed: DataFrame) -> DataFrame:
    """Seed totals as ``(emid, amount bigint)``; text that is not a 64-bit integer counts as 0."""
    amount = F.when(F.col("total").rlike(SEED_TEXT), F.col("total").try_cast("bigint"))
    return seed.select("emid", F.coalesce(amount, F.lit(0).cast("bigint")).alias("amount"))


def start_totals(
    spark: SparkSession,
    paths: ClickStreamPaths,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    messages: DataFrame | None = None,
    sink: Sink | None = None,
) -> StreamingQuery:
    """Start the stream. ``trigger`` is passed to ``DataStreamWriter.trigger``.

    ``messages`` is any streaming DataFrame with the columns topic, partition, offset, value
    and timestamp, such as a Kafka source; by default, the Parquet files in ``paths.source``.
    ``sink`` gets the changed totals of each batch (key, value, and what the batch added) and
    the batch id. After a failure it gets the same rows under the same id again.

    ``paths.running`` gets one row per valid message: position, emid, clik_count and
    ``running_total``, the member's total after it. Messages count in the batch where they
    first arrive, and within a batch by timestamp, then position.
    """
    if messages is None:
        messages = stream_table(spark, paths.source, "click_messages", max_files_per_trigger)
    kept = [*POSITION, "timestamp"] if paths.running else POSITION
    read = decode_payloads(messages.select(*kept, "value"))
    # Of a valid message, only what it says goes on, not its payload.
    payload = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    read = read.select(*kept, payload, "reason", "emid", F.col("clik_count").cast("bigint").alias("amount"), F.lit(False).alias("seeded"))
    read = read.dropDuplicates(POSITION)
    if paths.seed:
        seed = parse_seed(stream_table(spark, paths.seed, "click_seed")).withColumn("seeded", F.lit(True))
        read = read.unionByName(seed, allowMissingColumns=True)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            logged = batch.where(~F.col("seeded"))
            if paths.ledger:
                batch_ledger(logged).write.mode("overwrite").parquet(f"{paths.ledger.rstrip('/')}/batch_id={batch_id}")
            if paths.rejects:
                rejects = logged.where(F.col("reason").isNotNull()).select(*POSITION, "value", "reason")
                rejects.write.mode("overwrite").parquet(f"{paths.rejects.rstrip('/')}/batch_id={batch_id}")
            if batch_id and batch_id % COMPACT_EVERY == 0:
                compact(batch.sparkSession, paths.store, batch_id - 1)
            write_batch(_new_totals(batch, paths.store, batch_id), paths.store, batch_id)
            changed = batch.sparkSession.read.schema(CHANGES_SCHEMA).parquet(f"{paths.store.rstrip('/')}/batch_id={batch_id}")
            if paths.running:
                clicks = logged.where(F.col("reason").isNull()).withColumn("clik_count", F.col("amount").cast("int"))
                earlier = changed.select(F.col("key").alias("emid"), (F.col("value").cast("bigint") - F.col("added")).alias("earlier"))
                running_sums(clicks, earlier=earlier).write.mode("overwrite").parquet(f"{paths.running.rstrip('/')}/batch_id={batch_id}")
        finally:
            batch.unpersist()
        if sink:
            sink(changed, batch_id)

    return (
        read.writeStream.outputMode("append")
        .foreachBatch(process)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _new_totals(batch: DataFrame, store: str, batch_id: int) -> DataFrame:
    """Totals (key, value, added) of the members in this batch, on top of what earlier batches stored."""
    totals = batch.where(F.col("reason").isNull()).groupBy(F.col("emid").alias("key")).agg(F.sum("amount").alias("added"))
    if batch_id == 0:
        return totals.select("key", F.col("added").alias("value"), "added")
    earlier = read_store(batch.sparkSession, store, before=batch_id).withColumnRenamed("value", "earlier")
    value = F.col("added") + F.coalesce(F.col("earlier").cast("bigint"), F.lit(0))
    return totals.join(earlier, "key", "left").select("key", value.alias("value"), "added")


def run_to_end(spark: SparkSession, paths: ClickStreamPaths, max_files_per_trigger: int | None = None, sink: Sink | None = None) -> None:
    """Process everything available now, in as many micro-batches as the limits give, then stop."""
    query = start_totals(spark, paths, None, max_files_per_trigger, sink=sink)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stop_after_batches(query: StreamingQuery, batches: int = 1, timeout_s: float = 600.0) -> int:
    """Wait until ``query`` has completed ``batches`` micro-batches that read data, then stop it.

    The stop may interrupt a batch in progress; that batch is not committed and is
    replayed, from the same checkpoint, by the next run. Returns the number of completed
    batches seen.
    """
    import time

    deadline = time.monotonic() + timeout_s
    done = 0
    while time.monotonic() < deadline:
        done = sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0)
        if done >= batches or not query.isActive:
            break
        time.sleep(0.2)
    query.stop()
    if query.exception() is not None:
        raise query.exception()
    return done
