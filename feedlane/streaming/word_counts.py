"""The word-count stream: in how many of each day's texts a word occurs, updated every micro-batch.

The counts are the state of the streaming query, so its checkpoint holds them together with the
position they belong to. Each micro-batch writes the counts it changed to the key-value store
(:mod:`feedlane.streaming.kv_store`), from where they can be read at any time. A batch that is
replayed after a failure starts from the same counts and rewrites the same folder.

A text belongs to the UTC day of its own time, however late it arrives. The state therefore has
no watermark and holds one number for each day and word; the RocksDB provider keeps it off the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlane.functions.text import tokenize
from feedlane.streaming.kv_store import compact, read_store, write_batch

COMPACT_EVERY = 20


def daily_counts(texts: DataFrame, text: str, time: str) -> DataFrame:
    """``day, word, docs``: how many of a day's texts contain the word, each text counting once.

    The empty word stands for the text itself: its count is the number of that day's texts,
    those without words included. Rows without a text or a time are left out.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))
    words = F.array_union(tokenize(F.col(text)), F.array(F.lit("")))
    given = texts.where(F.col(text).isNotNull() & F.col(time).isNotNull())
    return given.select(day.alias("day"), F.explode(words).alias("word")).groupBy("day", "word").agg(F.count("*").alias("docs"))


def start_word_counts(
    texts: DataFrame, text: str, time: str, store: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Count the words of the streaming DataFrame ``texts``, whose columns ``text`` and ``time`` are read.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; by default the stream reads what is
    there and stops.
    """

    def process(changed: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % COMPACT_EVERY == 0:
            compact(changed.sparkSession, store, batch_id - 1)
        write_batch(changed.select(F.concat_ws(" ", "day", "word").alias("key"), F.col("docs").alias("value")), store, batch_id)

    return (
        daily_counts(texts, text, time)
        .writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_word_counts(spark: SparkSession, store: str) -> DataFrame:
    """The counts so far, as :func:`daily_counts` gives them. Words have no spaces, so the first one ends the day."""
    day, word = F.substring_index("key", " ", 1), F.substring_index("key", " ", -1)
    return read_store(spark, store).select(day.cast("date").alias("day"), word.alias("word"), F.col("value").cast("bigint").alias("docs"))
