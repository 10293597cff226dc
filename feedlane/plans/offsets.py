"""Message-log jobs: offset ledger, start positions, consumer lag, replays and subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlane.operators import offsets as ops
from feedlane.session import work_dir
from feedlane.sources.tables import read_table, stream_table, table_path

CLICK_TOPICS = ("coupon_click", "shop_click", "banner_click")
TOTALS_GROUP = "click_totals"
SUBSCRIBED_TOPICS = ("coupon_click", "shop_click")

# Ledger of the whole log read as one batch.
OFFSET_LEDGER_SQL = """
SELECT topic, "partition", MIN("offset") AS from_offset, MAX("offset") + 1 AS until_offset,
       COUNT(DISTINCT "offset") AS message_count
FROM click_messages GROUP BY topic, "partition"
"""

# Start position per partition of the click topics for the click_totals group.
OFFSET_RESOLVE_SQL = """
WITH ends AS (
  SELECT topic, "partition", MAX("offset") + 1 AS end_offset FROM click_messages
  WHERE topic IN ('coupon_click', 'shop_click', 'banner_click') GROUP BY 1, 2
), marks AS (
  SELECT topic, "partition", arg_max(from_offset, (saved_at, from_offset)) AS saved_offset
  FROM offset_marks WHERE group_id = 'click_totals'
    AND topic IN ('coupon_click', 'shop_click', 'banner_click') GROUP BY 1, 2
)
SELECT e.topic, e."partition", COALESCE(m.saved_offset, e.end_offset) AS start_offset,
       CASE WHEN m.saved_offset IS NULL THEN 'end' ELSE 'saved' END AS source
FROM ends e LEFT JOIN marks m USING (topic, "partition")
"""

# Lag between the saved start position and the log end.
CONSUMER_LAG_SQL = f"""
WITH r AS ({OFFSET_RESOLVE_SQL}),
ends AS (SELECT topic, "partition", MAX("offset") + 1 AS end_offset FROM click_messages GROUP BY 1, 2)
SELECT r.topic, r."partition", r.start_offset, ends.end_offset, ends.end_offset - r.start_offset AS lag
FROM r JOIN ends USING (topic, "partition")
"""

# Lag of every group; a group without a saved position starts at the end.
CONSUMER_LAG_ALL_GROUPS_SQL = """
WITH ends AS (
  SELECT topic, "partition", MAX("offset") + 1 AS end_offset FROM click_messages
  WHERE topic IN ('coupon_click', 'shop_click', 'banner_click') GROUP BY 1, 2
), marks AS (
  SELECT group_id, topic, "partition", arg_max(from_offset, (saved_at, from_offset)) AS saved_offset
  FROM offset_marks GROUP BY 1, 2, 3
), g AS (SELECT DISTINCT group_id FROM offset_marks)
SELECT g.group_id, e.topic, e."partition", COALESCE(m.saved_offset, e.end_offset) AS start_offset, e.end_offset,
       e.end_offset - COALESCE(m.saved_offset, e.end_offset) AS lag,
       CASE WHEN m.saved_offset IS NULL THEN 'end' ELSE 'saved' END AS source
FROM g CROSS JOIN ends e LEFT JOIN marks m ON m.group_id = g.group_id AND m.topic = e.topic AND m."partition" = e."partition"
"""

# Replay from the resolved start positions, start inclusive.
MESSAGE_SCAN_SQL = f"""
WITH r AS ({OFFSET_RESOLVE_SQL})
SELECT DISTINCT m.topic, m."partition", m."offset", m.key, m.value, m."timestamp"
FROM click_messages m JOIN r ON m.topic = r.topic AND m."partition" = r."partition"
WHERE m."offset" >= r.start_offset
"""

# Subscription to two topics from the beginning.
TOPIC_SUBSCRIBE_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value FROM click_messages
WHERE topic IN ('coupon_click', 'shop_click')
"""


def offset_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger of the whole log as one read; saved to a ledger table before it is returned."""
    path = work_dir(spark, "offset-ledger")
    ops.offset_ledger(read_table(spark, data_dir, "click_messages")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def offset_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start offset and its source per partition of the click topics for group ``click_totals``."""
    resolved = ops.resolve_offsets(
        read_table(spark, data_dir, "click_messages"),
        read_table(spark, data_dir, "offset_marks"),
        TOTALS_GROUP,
        CLICK_TOPICS,
    )
    return resolved.select("topic", "partition", "start_offset", "source")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag of the ``click_totals`` group behind the end of each click-topic partition."""
    return ops.consumer_lag(
        read_table(spark, data_dir, "click_messages"),
        read_table(spark, data_dir, "offset_marks"),
        TOTALS_GROUP,
        CLICK_TOPICS,
    )


def consumer_lag_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag of every consumer group behind the end of each click-topic partition."""
    return ops.consumer_lag_all_groups(read_table(spark, data_dir, "click_messages"), read_table(spark, data_dir, "offset_marks"), CLICK_TOPICS)


def message_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay of the click topics from the group's saved start positions."""
    messages = read_table(spark, data_dir, "click_messages")
    starts = ops.resolve_offsets(messages, read_table(spark, data_dir, "offset_marks"), TOTALS_GROUP, CLICK_TOPICS)
    return ops.replay_from(messages, starts, ["key", "value", "timestamp"])


def topic_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of two topics from the earliest offset, one per log position."""
    return ops.subscribe(read_table(spark, data_dir, "click_messages"), SUBSCRIBED_TOPICS)


def topic_subscribe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same subscription consumed as a stream (de-duplicated in state), collected to a table."""
    path = work_dir(spark, "subscription")
    stream = ops.subscribe(stream_table(spark, table_path(data_dir, "click_messages"), "click_messages"), SUBSCRIBED_TOPICS)
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{path}/data")
        .option("checkpointLocation", f"{path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("topic string, partition int, offset bigint, key string, value string").parquet(f"{path}/data")
