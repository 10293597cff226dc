"""Click-stream jobs: decoding, quarantine, totals (batch and streaming), rankings, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.operators import clicks as ops
from feedlane.operators.models import nearest_centre, standardised, train_kmeans
from feedlane.session import work_dir
from feedlane.sources.tables import read_table, table_path
from feedlane.streaming.click_totals import ClickStreamPaths, Sink, run_to_end
from feedlane.streaming.kv_store import read_store

OUTPUT_TOPIC = "click_totals_out"
# Files in a micro-batch: a backfill of a long log runs in many batches of bounded size.
FILES_PER_BATCH = 1000

# Valid click messages, one row per log position (DuckDB).
VALID_CLICKS_SQL = """
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM click_messages
), t AS (
  SELECT *,
    CASE WHEN try(json_valid(value)) THEN json_type(value) END AS doc_type,
    CASE WHEN try(json_valid(value)) THEN json_type(value, '$.emid') END AS emid_type,
    CASE WHEN try(json_valid(value)) THEN json_type(value, '$.clikCount') END AS count_type
  FROM m
), c AS (
  SELECT *,
    CASE WHEN doc_type = 'OBJECT' AND emid_type = 'VARCHAR'
              AND count_type IN ('VARCHAR', 'BIGINT', 'UBIGINT')
         THEN json_extract_string(value, '$.clikCount') END AS count_text
  FROM t
)
SELECT topic, "partition", "offset", "timestamp",
       json_extract_string(value, '$.emid') AS emid,
       CAST(count_text AS INTEGER) AS clik_count
FROM c
WHERE regexp_full_match(count_text, '[+-]?[0-9]+') AND TRY_CAST(count_text AS INTEGER) IS NOT NULL
"""

# Decoded valid messages.
CLICK_DECODE_SQL = f"""
SELECT topic, "partition", "offset", emid, clik_count FROM ({VALID_CLICKS_SQL})
"""

# Per-member all-time totals.
CLICK_TOTALS_SQL = f"""
SELECT emid, CAST(SUM(clik_count) AS BIGINT) AS total FROM ({VALID_CLICKS_SQL}) GROUP BY emid
"""

# Key-value store contents after the stream: totals as decimal text.
KV_SINK_SQL = f"""
SELECT emid AS key, CAST(total AS VARCHAR) AS value FROM ({CLICK_TOTALS_SQL})
"""

# Totals started from the seed snapshot.
CLICK_TOTALS_SEEDED_SQL = f"""
WITH seed AS (
  SELECT emid,
         COALESCE(CASE WHEN regexp_full_match(total, '-?[0-9]+') THEN TRY_CAST(total AS BIGINT) END, 0) AS amount
  FROM click_seed
), clicks AS (
  SELECT emid, CAST(clik_count AS BIGINT) AS amount FROM ({VALID_CLICKS_SQL})
)
SELECT emid, CAST(SUM(amount) AS BIGINT) AS total
FROM (SELECT * FROM seed UNION ALL SELECT * FROM clicks)
GROUP BY emid
"""

# Messages that fail decoding, each with the first rule it breaks (same rule order as the decoder).
CLICK_REJECTS_SQL = """
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM click_messages
), t AS (
  SELECT *, try(json_valid(value)) AS ok,
    CASE WHEN try(json_valid(value)) THEN json_type(value) END AS doc_type,
    CASE WHEN try(json_valid(value)) THEN json_type(value, '$.emid') END AS emid_type,
    CASE WHEN try(json_valid(value)) THEN json_type(value, '$.clikCount') END AS count_type
  FROM m
), c AS (
  SELECT *,
    CASE WHEN count_type IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN json_extract_string(value, '$.clikCount') END AS count_text
  FROM t
), r AS (
  SELECT topic, "partition", "offset", value,
    CASE WHEN value IS NULL THEN 'null value'
         WHEN NOT ok THEN 'not valid JSON'
         WHEN doc_type <> 'OBJECT' THEN 'not a JSON object'
         WHEN emid_type IS NULL OR emid_type = 'NULL' THEN 'emid missing or null'
         WHEN emid_type <> 'VARCHAR' THEN 'emid not a string'
         WHEN count_type IS NULL OR count_type = 'NULL' THEN 'clikCount missing or null'
         WHEN count_text IS NULL THEN 'clikCount not a string or integer'
         WHEN NOT regexp_full_match(count_text, '[+-]?[0-9]+') THEN 'clikCount not sign and digits'
         WHEN TRY_CAST(count_text AS INTEGER) IS NULL THEN 'clikCount outside 32-bit range'
    END AS reason
  FROM c
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

# The stream's quarantine holds each rejected position once, so it equals the batch rejects.
CLICK_STREAM_REJECTS_SQL = CLICK_REJECTS_SQL

# The stream reads a single dataset in one micro-batch (id 0), so its ledger is the whole-log ledger.
CLICK_STREAM_LEDGER_SQL = """
SELECT CAST(0 AS BIGINT) AS batch_id, topic, "partition", MIN("offset") AS from_offset,
       MAX("offset") + 1 AS until_offset, COUNT(DISTINCT "offset") AS message_count
FROM click_messages GROUP BY topic, "partition"
"""

# Like the ledger's, these rows are those of a log that arrives in one micro-batch.
CLICK_TOTAL_CHANGES_SQL = f"""
SELECT CAST(0 AS BIGINT) AS batch_id, emid, total AS added, total FROM ({CLICK_TOTALS_SQL})
"""

# Messages, rejects, clicks and members per topic and UTC hour.
CLICK_HOURLY_SQL = f"""
SELECT m.topic, date_trunc('hour', m."timestamp") AS hour, COUNT(*) AS messages,
       COUNT(*) - COUNT(v.emid) AS rejected, CAST(COALESCE(SUM(v.clik_count), 0) AS BIGINT) AS clicks,
       COUNT(DISTINCT v.emid) AS members
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM click_messages) m
LEFT JOIN ({VALID_CLICKS_SQL}) v USING (topic, "partition", "offset")
GROUP BY 1, 2
"""

# Visits that end after 30 minutes without a message.
CLICK_SESSIONS_SQL = f"""
WITH m AS (
  SELECT *, COALESCE("timestamp" - LAG("timestamp") OVER (PARTITION BY emid ORDER BY "timestamp") >= INTERVAL 30 MINUTE, true) AS opens
  FROM ({VALID_CLICKS_SQL})
), s AS (SELECT *, SUM(CAST(opens AS INTEGER)) OVER (PARTITION BY emid ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS visit FROM m)
SELECT emid, MIN("timestamp") AS started, MAX("timestamp") AS ended, COUNT(*) AS messages, CAST(SUM(clik_count) AS BIGINT) AS clicks,
       list_sort(list_distinct(list(topic))) AS topics
FROM s GROUP BY emid, visit
"""

# Ten largest totals, ties by emid.
HOT_MEMBERS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total DESC, emid) AS INTEGER) AS rank, emid, total
FROM ({CLICK_TOTALS_SQL})
ORDER BY total DESC, emid
LIMIT 10
"""

# Running total per member in (timestamp, topic, partition, offset) order.
RUNNING_TOTAL_PER_EVENT_SQL = f"""
SELECT topic, "partition", "offset", emid, clik_count,
       CAST(SUM(clik_count) OVER (PARTITION BY emid ORDER BY "timestamp", topic, "partition", "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM ({VALID_CLICKS_SQL})
"""

RUNNING_TOTAL_PER_EVENT_STREAM_SQL = f"""
SELECT *, CAST(0 AS BIGINT) AS batch_id FROM ({RUNNING_TOTAL_PER_EVENT_SQL})
"""

# Published records: one keyed JSON message per member.
MESSAGE_PUBLISH_SQL = f"""
SELECT '{OUTPUT_TOPIC}' AS topic, emid AS key,
       json_object('emid', emid, 'total', total)::VARCHAR AS value
FROM ({CLICK_TOTALS_SQL})
"""


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_messages")


def click_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid click messages decoded to ``topic, partition, offset, emid, clik_count``."""
    return ops.valid_clicks(_messages(spark, data_dir))


def click_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable click messages with a reason, written to a quarantine table and read back."""
    path = work_dir(spark, "click-rejects")
    ops.click_rejects(_messages(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _run_stream_paths(
    spark: SparkSession, data_dir: str, seeded: bool = False, running: bool = False, sink: Sink | None = None
) -> ClickStreamPaths:
    work = work_dir(spark, "click-stream")
    paths = ClickStreamPaths(
        source=table_path(data_dir, "click_messages"),
        store=f"{work}/store",
        checkpoint=f"{work}/checkpoint",
        rejects=f"{work}/rejects",
        ledger=f"{work}/ledger",
        seed=table_path(data_dir, "click_seed") if seeded else None,
        running=f"{work}/running" if running else None,
    )
    run_to_end(spark, paths, FILES_PER_BATCH, sink)
    return paths


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the stream wrote to one folder for each micro-batch, with its ``batch_id``."""
    return spark.read.schema(f"{schema}, batch_id bigint").option("basePath", path).parquet(path)


def _run_stream(spark: SparkSession, data_dir: str, seeded: bool = False) -> str:
    return _run_stream_paths(spark, data_dir, seeded).store


def click_stream_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset ledger saved by the stream before each micro-batch is processed.

    One row per micro-batch and topic partition: where that batch's reading began
    (``from_offset``), ended (``until_offset``, exclusive) and how many distinct messages
    it held. Redelivered messages seen in an earlier batch are not counted again.
    """
    paths = _run_stream_paths(spark, data_dir)
    ledger = _read_batches(spark, paths.ledger, "topic string, partition int, from_offset bigint, until_offset bigint, message_count bigint")
    return ledger.select("batch_id", "topic", "partition", "from_offset", "until_offset", "message_count")


def kv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-value store contents after the click-total stream has read the whole log."""
    return read_store(spark, _run_stream(spark, data_dir))


def click_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming click totals per member, read back from the key-value store as ``emid, total``."""
    store = read_store(spark, _run_stream(spark, data_dir))
    return store.select(F.col("key").alias("emid"), F.col("value").cast("bigint").alias("total"))


def click_totals_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming click totals that start from the seed snapshot; seed-only members included."""
    store = read_store(spark, _run_stream(spark, data_dir, seeded=True))
    return store.select(F.col("key").alias("emid"), F.col("value").cast("bigint").alias("total"))


def click_stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table written by the stream: each undecodable log position once, with a reason."""
    paths = _run_stream_paths(spark, data_dir)
    rejects = _read_batches(spark, paths.rejects, "topic string, partition int, offset bigint, value string, reason string")
    return rejects.select("topic", "partition", "offset", "value", "reason")


def hot_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten members with the highest all-time totals."""
    return ops.top_members(ops.click_totals(_messages(spark, data_dir)), 10)


def member_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct members per topic (HyperLogLog++, 1% relative standard deviation)."""
    return ops.approx_members_per_topic(_messages(spark, data_dir), 0.01)


def running_total_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid message with its member's running total."""
    return ops.running_totals(_messages(spark, data_dir))


def running_total_per_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid message with its member's total so far, written while the log streams in."""
    paths = _run_stream_paths(spark, data_dir, running=True)
    return _read_batches(spark, paths.running, "topic string, partition int, offset bigint, emid string, clik_count int, running_total bigint")


def click_total_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a member's total: what a micro-batch added, and the total after it.

    The stream's sink is a table with one folder per batch, so a batch that is handed over
    again replaces its rows.
    """
    table = work_dir(spark, "total-changes")

    def keep(changed: DataFrame, batch_id: int) -> None:
        rows = changed.select(F.col("key").alias("emid"), "added", F.col("value").cast("bigint").alias("total"))
        rows.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    _run_stream_paths(spark, data_dir, sink=keep)
    return _read_batches(spark, table, "emid string, added bigint, total bigint").select("batch_id", "emid", "added", "total")


def click_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, rejects, clicks and distinct members of each topic and hour."""
    return ops.hourly_traffic(_messages(spark, data_dir))


def click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each member over all topics; a visit ends after 30 minutes without a message."""
    return ops.sessions(_messages(spark, data_dir))


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three groups of members by how often, on how many days and how recently they clicked.

    k-means runs over the scaled logarithms of the three numbers; its centres are saved.
    """
    path = work_dir(spark, "member-activity")
    ops.member_activity(_messages(spark, data_dir)).write.mode("overwrite").parquet(path)
    members = spark.read.parquet(path)
    today = members.agg(F.max("last_day")).first()[0]
    members = members.withColumn("idle_days", (F.lit(today) - F.col("last_day")).cast("int")).drop("last_day")
    logs = {"_messages": F.log("messages"), "_days": F.log("active_days"), "_idle": F.log1p("idle_days")}
    points = standardised(members.withColumns(logs), list(logs))
    centres = train_kmeans(points)
    table = spark.createDataFrame(list(enumerate(centres)), "segment int, center array<double>")
    table.write.mode("overwrite").parquet(work_dir(spark, "segment-centres"))
    if not centres:
        return members.withColumn("segment", F.lit(0))
    return nearest_centre(points, centres).select("emid", "messages", "active_days", "idle_days", F.col("cluster").alias("segment"))


def message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each member's total as a keyed JSON record to the output topic folder; read it back."""
    from feedlane.operators.publish import publish_records, total_records

    path = work_dir(spark, "published")
    publish_records(total_records(ops.click_totals(_messages(spark, data_dir)), OUTPUT_TOPIC), path, "json")
    return spark.read.schema("topic string, key string, value string").json(path)
