"""Batch operators over a click message log.

A message log has the columns of a Kafka topic dump: ``topic, partition, offset, key,
value, timestamp``. A log position ``(topic, partition, offset)`` names one message; a
redelivered message is an exact copy of its first delivery, so every operator here counts
each position once.

Scale notes. De-duplicating positions is a shuffle on the position, which spreads evenly
whatever the member skew. Per-member totals then aggregate partially on the map side before
their shuffle, so a member holding a third of all clicks costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlane.functions.clicks import decode_payloads

POSITION = ["topic", "partition", "offset"]


def decode_messages(messages: DataFrame, *extra: str) -> DataFrame:
    """Every message with its decode result: position, ``extra`` columns, emid, clik_count, reason."""
    columns = list(dict.fromkeys([*POSITION, *extra, "value"]))
    decoded = decode_payloads(messages.select(*columns))
    return decoded.select(*POSITION, *extra, "emid", "clik_count", "reason")


def valid_clicks(messages: DataFrame, *extra: str) -> DataFrame:
    """Valid messages, one row per log position: position, ``extra`` columns, emid, clik_count.

    A redelivered message is an exact copy, so its decoded row is identical to the
    original's and a hash ``distinct`` over the narrow decoded columns drops it.
    """
    return decode_messages(messages, *extra).where(F.col("reason").isNull()).drop("reason").distinct()


def click_rejects(messages: DataFrame) -> DataFrame:
    """Messages that fail decoding, one row per log position, with the stored value and a reason."""
    decoded = decode_messages(messages, "value").where(F.col("reason").isNotNull())
    return decoded.select(*POSITION, "value", "reason").distinct()


def sum_clicks(clicks: DataFrame, amount: str = "clik_count") -> DataFrame:
    """64-bit total of ``amount`` per emid."""
    return clicks.groupBy("emid").agg(F.sum(F.col(amount).cast("bigint")).alias("total"))


def click_totals(messages: DataFrame) -> DataFrame:
    """All-time click total per member: ``emid, total`` over valid messages, each position once."""
    return sum_clicks(valid_clicks(messages))


def top_members(totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` members with the largest totals: ``rank, emid, total``.

    Ties rank by emid in binary order. ``orderBy(...).limit(n)`` plans as a top-k
    (``TakeOrderedAndProject``): each task keeps its best ``n`` rows, so nothing is sorted
    globally and only ``n`` rows per task reach the final merge.
    """
    order = [F.col("total").desc(), F.col("emid").asc()]
    best = totals.orderBy(*order).limit(n)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "emid", "total"
    )


def approx_members_per_topic(messages: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct members per topic among valid messages (HyperLogLog++).

    Repeated deliveries cannot change a distinct count, so no position de-duplication is
    needed: each task ships one sketch per topic to the final merge.
    """
    decoded = decode_messages(messages).where(F.col("reason").isNull())
    return decoded.groupBy("topic").agg(
        F.approx_count_distinct("emid", relative_sd).cast("double").alias("approx_members")
    )


def running_totals(messages: DataFrame, chunk: str = "minute") -> DataFrame:
    """For every valid message, the member's total up to and including it (see :func:`running_sums`)."""
    return running_sums(valid_clicks(messages, "timestamp"), chunk)


def running_sums(clicks: DataFrame, chunk: str = "minute", earlier: DataFrame | None = None) -> DataFrame:
    """For every click, the member's ``running_total`` up to and including it.

    ``clicks`` has each log position once, with emid, clik_count and timestamp; ``earlier``
    has the total (emid, earlier) that a member's clicks start from, 0 by default.

    Clicks of a member are ordered by ``timestamp, topic, partition, offset``. The
    prefix sum runs in two levels so that a hot member never lands in one task:

    1. each member's rows are cut by the ``chunk`` of time (a unit of ``date_trunc``) that
       they fall into; a chunk sum per ``(emid, chunk)`` aggregates partially on the map
       side;
    2. a window over the small chunk-sum table gives each chunk the total of all earlier
       chunks of its member;
    3. a window partitioned by ``(emid, chunk)`` gives the running sum inside the chunk,
       and the carried total from step 2 is added by a join on the same key, which reuses
       the window's partitioning.
    """
    clicks = clicks.withColumn("_chunk", F.date_trunc(chunk, F.col("timestamp")))
    order = ["timestamp", "topic", "partition", "offset"]

    chunk_sums = clicks.groupBy("emid", "_chunk").agg(F.sum(F.col("clik_count").cast("bigint")).alias("_sum"))
    carried = chunk_sums.select(
        "emid",
        "_chunk",
        F.coalesce(
            F.sum("_sum").over(
                Window.partitionBy("emid").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0).cast("bigint"),
        ).alias("_carry"),
    )
    if earlier is not None:
        carried = carried.join(earlier, "emid", "left").withColumn("_carry", F.col("_carry") + F.coalesce("earlier", F.lit(0)))
    within = clicks.withColumn(
        "_run",
        F.sum(F.col("clik_count").cast("bigint")).over(
            Window.partitionBy("emid", "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    return within.join(carried, ["emid", "_chunk"]).select(
        *POSITION, "emid", "clik_count", (F.col("_run") + F.col("_carry")).alias("running_total")
    )


def hourly_traffic(messages: DataFrame) -> DataFrame:
    """Per topic and UTC hour of the timestamp: messages, rejected, clicks and distinct members.

    Each log position counts once. ``members`` is exact: clicks are first summed up per
    member, which combines on the map side, so a busy topic or member gives each task few
    rows, and the sums per hour then count these rows instead of collecting members. The hour
    is cut in seconds since 1970, so the session's time zone doesn't matter.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_micros("timestamp") / 3_600_000_000) * 3600)
    decoded = decode_messages(messages, "timestamp").distinct().withColumn("hour", hour)
    members = decoded.groupBy("topic", "hour", "emid").agg(F.count("*").alias("n"), F.sum(F.col("clik_count").cast("bigint")).alias("clicks"))
    rejected = F.sum(F.when(F.col("emid").isNull(), F.col("n")).otherwise(0))
    return members.groupBy("topic", "hour").agg(
        F.sum("n").alias("messages"), rejected.alias("rejected"), F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"), F.count("emid").alias("members")
    )


def sessions(messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each member: ``emid, started, ended, messages, clicks, topics``.

    A valid message belongs to the session of the member's previous one, by timestamp, if it
    follows by less than ``gap_minutes``. Messages of one minute always share a session, so they
    are summed up first; a busy member then has at most one row a minute to put in order.
    """
    minute = F.floor(F.unix_micros("timestamp") / 60_000_000)
    minutes = valid_clicks(messages, "timestamp").groupBy("emid", minute.alias("minute")).agg(
        F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), F.count("*").alias("messages"),
        F.sum(F.col("clik_count").cast("bigint")).alias("clicks"), F.collect_set("topic").alias("topics"),
    )
    member = Window.partitionBy("emid").orderBy("minute")
    pause = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(member))
    visits = minutes.withColumn("opens", F.coalesce(pause >= gap_minutes * 60_000_000, F.lit(True)).cast("int"))
    visits = visits.withColumn("visit", F.sum("opens").over(member))
    return visits.groupBy("emid", "visit").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("messages").alias("messages"),
        F.sum("clicks").alias("clicks"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("topics")))).alias("topics"),
    ).drop("visit")


def member_activity(messages: DataFrame) -> DataFrame:
    """How busy each member is: ``emid, messages, active_days, last_day``.

    Days are UTC days of the timestamps, numbered from 1970 on. Messages are counted per
    member and day first.
    """
    day = F.floor(F.unix_micros("timestamp") / 86_400_000_000)
    days = valid_clicks(messages, "timestamp").groupBy("emid", day.alias("day")).agg(F.count("*").alias("n"))
    return days.groupBy("emid").agg(F.sum("n").alias("messages"), F.count("*").alias("active_days"), F.max("day").alias("last_day"))
