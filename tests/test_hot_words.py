"""Daily word counts as a stream, and the words that rise most, against counts by hand."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import UTC, datetime
from fractions import Fraction

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedlane.operators.features import rising_words, tokenized
from feedlane.session import work_dir
from feedlane.streaming import word_counts
from tests.conftest import data_dir


def _by_hand(texts, most):
    """Ranked rows from ``(day, tokens)`` pairs, with rises as exact fractions."""
    days = defaultdict(list)
    for day, tokens in texts:
        days[day].append(set(tokens) - {""})
    rows, before, earlier = [], 0, Counter()
    for day in sorted(days):
        docs = Counter(word for words in days[day] for word in words)
        rise = {w: Fraction(n, len(days[day])) - (Fraction(earlier[w], before) if before else 0) for w, n in docs.items()}
        earlier += docs
        best = sorted((w for w in rise if rise[w] > 0), key=lambda w: (-rise[w], w.encode()))[:most]
        rows += [(day, i, w, docs[w], earlier[w], round(float(rise[w]), 12)) for i, w in enumerate(best, 1)]
        before += len(days[day])
    return rows


def _rows(ranked):
    return sorted((r["day"], r["rank"], r["word"], r["docs"], r["total"], round(r["rise"], 12)) for r in ranked.collect())


def test_counts_survive_late_texts_a_failed_batch_and_a_restart(spark, monkeypatch):
    """Texts arrive in six batches out of order; the third fails after it was written and is replayed."""
    monkeypatch.setattr(word_counts, "COMPACT_EVERY", 2)
    coupons = spark.read.parquet(os.path.join(data_dir("odd"), "crawl_coupons.parquet"))
    work = work_dir(spark, "test-hot-words")
    for part in range(6):
        coupons.where(F.pmod(F.xxhash64("_id"), F.lit(6)) == part).coalesce(1).write.mode("append").parquet(f"{work}/landing")
    write, calls = word_counts.write_batch, []

    def failing_write(rows, store, batch_id):
        write(rows, store, batch_id)
        calls.append(batch_id)
        if len(calls) == 3:
            raise RuntimeError("stopped after the counts were written")

    monkeypatch.setattr(word_counts, "write_batch", failing_write)

    def run():
        texts = spark.readStream.schema(coupons.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/landing")
        word_counts.start_word_counts(texts, "description", "crawledAt", f"{work}/store", f"{work}/checkpoint").awaitTermination()

    with pytest.raises(StreamingQueryException):
        run()
    run()
    assert calls[:4] == [0, 1, 2, 2] and len(calls) >= 7
    tokens = {r["_id"]: r["tokens"] for r in tokenized(coupons, "_id", "description").collect()}
    seconds = coupons.select("_id", F.unix_seconds("crawledAt").alias("at")).collect()
    texts = [(datetime.fromtimestamp(r["at"], UTC).date(), tokens[r["_id"]]) for r in seconds if tokens[r["_id"]] is not None]
    want = _by_hand(texts, 10)
    assert want and _rows(rising_words(word_counts.read_word_counts(spark, f"{work}/store"), 10)) == want


def test_ties_days_without_words_and_no_texts(spark):
    """Made-up texts: equal rises, a word that falls, a day of empty texts, texts without a time."""
    rows = [
        ("2026-03-01 23:59:59.999999", "B a"), ("2026-03-01 00:00:00", "a A  é"), ("2026-03-02 00:00:00", " "), ("2026-03-02 05:00:00", ""),
        ("2026-03-03 00:00:00", "b c z"), ("2026-03-03 10:00:00", "a c é"), ("2026-03-03 11:00:00", None), (None, "c"),
    ]
    texts = spark.createDataFrame(rows, "at string, text string").withColumn("at", F.col("at").cast("timestamp"))
    pairs = [(datetime.fromisoformat(at).date(), text.lower().split(" ")) for at, text in rows if at and text is not None]
    got = _rows(rising_words(word_counts.daily_counts(texts, "text", "at"), 3))
    assert got == _by_hand(pairs, 3)
    assert [r[2] for r in got] == ["a", "b", "é", "c", "z", "b"]
    assert _rows(rising_words(word_counts.daily_counts(texts.limit(0), "text", "at"), 3)) == []
