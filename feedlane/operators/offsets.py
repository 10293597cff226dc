"""Log positions: offset ledgers, start-position resolution, consumer lag and replays.

Per-partition results have one row per topic partition, a number that is fixed by the
topics' configuration rather than by the data volume. That is the bound that lets the
small sides below be broadcast: the start-position table has at most one row per
requested topic partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION = ["topic", "partition", "offset"]
TOPIC_PARTITION = ["topic", "partition"]
#: Messages that one task compares with each other, about.
MESSAGES_PER_TASK = 500_000


def distinct_positions(messages: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """One row per log position (redelivered copies dropped), with ``columns`` kept.

    A redelivered message is an exact copy, so a batch uses a hash ``distinct`` over the
    selected columns. Its messages are dealt out by position first, to more tasks for a
    longer log, so the memory of a task doesn't grow with the log. A stream keys its
    de-duplication state on the position alone, which keeps the state small.
    """
    selected = messages.select(*POSITION, *columns)
    if messages.isStreaming:
        return selected.dropDuplicates(POSITION)
    parts = max(messages.sparkSession.sparkContext.defaultParallelism, -(-messages.count() // MESSAGES_PER_TASK))
    return selected.repartition(parts, *POSITION).distinct()


def batch_ledger(batch: DataFrame) -> DataFrame:
    """Ledger of a batch whose positions are already distinct."""
    return batch.groupBy(*TOPIC_PARTITION).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count("*").alias("message_count"),
    )


def offset_ledger(messages: DataFrame) -> DataFrame:
    """Where reading began and ended in each topic partition, treating ``messages`` as one read.

    ``from_offset`` is the smallest offset, ``until_offset`` the largest plus one and
    ``message_count`` the number of distinct offsets. Positions are de-duplicated by a
    shuffle on the whole position first, so a busy partition is spread over many tasks;
    the per-partition aggregate then combines partially on the map side.
    """
    return batch_ledger(distinct_positions(messages))


def log_ends(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """``topic, partition, end_offset`` (largest offset + 1) for partitions of ``topics``."""
    return (
        messages.where(F.col("topic").isin(list(topics)))
        .groupBy(*TOPIC_PARTITION)
        .agg((F.max("offset") + 1).alias("end_offset"))
    )


def latest_marks(marks: DataFrame, group: str, topics: Sequence[str]) -> DataFrame:
    """The group's latest saved start position per topic partition.

    Latest means greatest ``saved_at``, ties broken by the larger ``from_offset``; repeated
    marks change nothing.
    """
    return (
        marks.where((F.col("group_id") == group) & F.col("topic").isin(list(topics)))
        .groupBy(*TOPIC_PARTITION)
        .agg(F.max_by("from_offset", F.struct("saved_at", "from_offset")).alias("saved_offset"))
    )


def resolve_offsets(messages: DataFrame, marks: DataFrame, group: str, topics: Sequence[str]) -> DataFrame:
    """Start offset per partition of ``topics`` present in the log.

    ``start_offset`` is the group's latest saved position (``source = 'saved'``), else the
    end of the log (``source = 'end'``). Also returns ``end_offset``.
    """
    saved = latest_marks(marks, group, topics)
    return (
        log_ends(messages, topics)
        .join(F.broadcast(saved), TOPIC_PARTITION, "left")
        .select(
            *TOPIC_PARTITION,
            F.coalesce("saved_offset", "end_offset").alias("start_offset"),
            F.when(F.col("saved_offset").isNotNull(), F.lit("saved")).otherwise(F.lit("end")).alias("source"),
            "end_offset",
        )
    )


def consumer_lag(messages: DataFrame, marks: DataFrame, group: str, topics: Sequence[str]) -> DataFrame:
    """How far the group's saved position trails the end of each partition, in offsets."""
    return resolve_offsets(messages, marks, group, topics).select(
        *TOPIC_PARTITION,
        "start_offset",
        "end_offset",
        (F.col("end_offset") - F.col("start_offset")).alias("lag"),
    )


def consumer_lag_all_groups(messages: DataFrame, marks: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Lag of every consumer group in ``marks`` behind the end of each partition of ``topics``.

    A group without a saved position in a partition starts at its end: ``source`` is then
    'end' and the lag 0. Groups and topic partitions are few, whatever the size of the log.
    """
    saved = (
        marks.where(F.col("topic").isin(list(topics)))
        .groupBy("group_id", *TOPIC_PARTITION)
        .agg(F.max_by("from_offset", F.struct("saved_at", "from_offset")).alias("saved_offset"))
    )
    # One list of groups per partition row, then one row per group.
    groups = marks.agg(F.collect_set("group_id").alias("groups"))
    each = log_ends(messages, topics).join(F.broadcast(groups), how="left").withColumn("group_id", F.explode("groups"))
    start = F.coalesce("saved_offset", "end_offset")
    return each.join(saved, ["group_id", *TOPIC_PARTITION], "left").select(
        "group_id",
        *TOPIC_PARTITION,
        start.alias("start_offset"),
        "end_offset",
        (F.col("end_offset") - start).alias("lag"),
        F.when(F.col("saved_offset").isNotNull(), F.lit("saved")).otherwise(F.lit("end")).alias("source"),
    )


def replay_from(messages: DataFrame, starts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Messages at or after their partition's ``start_offset``, one row per position.

    ``starts`` holds one row per topic partition. These few rows become a literal filter, so
    the scan can skip all row groups that lie before the start positions.
    """
    bounds = starts.select(*TOPIC_PARTITION, "start_offset").collect()
    after = F.lit(False)
    for b in bounds:
        after = after | ((F.col("topic") == b["topic"]) & (F.col("partition") == b["partition"]) & (F.col("offset") >= b["start_offset"]))
    least = min((b["start_offset"] for b in bounds), default=0)
    return distinct_positions(messages.where((F.col("offset") >= least) & after), columns)


def subscribe(messages: DataFrame, topics: Sequence[str], columns: Sequence[str] = ("key", "value")) -> DataFrame:
    """Records of ``topics`` from the earliest offset, one row per position (batch or stream)."""
    return distinct_positions(messages.where(F.col("topic").isin(list(topics))), columns)
