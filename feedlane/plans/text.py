"""Coupon-description text features: tokens, hashed term frequencies, IDF and TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlane.operators import features as ops
from feedlane.plans.clicks import FILES_PER_BATCH
from feedlane.session import work_dir
from feedlane.sources.tables import read_table, stream_table, table_path
from feedlane.streaming.word_counts import read_word_counts, start_word_counts

NUM_BUCKETS = 20

# Lower-cased tokens split at single ASCII white-space characters, trailing empties dropped.
TOKENIZE_SQL = """
SELECT _id,
  CASE WHEN description IS NULL THEN NULL
       WHEN length(description) > 0
            AND regexp_replace(lower(description), '[ \\t\\n\\x0B\\f\\r]+$', '') = '' THEN []::VARCHAR[]
       ELSE regexp_split_to_array(regexp_replace(lower(description), '[ \\t\\n\\x0B\\f\\r]+$', ''),
                                  '[ \\t\\n\\x0B\\f\\r]')
  END AS tokens
FROM crawl_coupons
"""


# Document frequency and IDF of every distinct token.
IDF_BY_TERM_SQL = f"""
WITH t AS ({TOKENIZE_SQL}), d AS (SELECT * FROM t WHERE tokens IS NOT NULL),
n AS (SELECT COUNT(*) AS n FROM d),
terms AS (SELECT UNNEST(list_distinct(tokens)) AS term FROM d)
SELECT term, COUNT(*) AS doc_freq, ln((ANY_VALUE(n.n) + 1) / (COUNT(*) + 1)) AS idf
FROM terms, n GROUP BY term
"""


# Each description's five words of greatest TF-IDF weight.
COUPON_KEYWORDS_SQL = f"""
WITH words AS (
  SELECT _id, word, COUNT(*) AS tf FROM (SELECT _id, UNNEST(tokens) AS word FROM ({TOKENIZE_SQL})) WHERE word <> '' GROUP BY ALL
), weighed AS (
  SELECT _id, word, tf, tf * ln(((SELECT COUNT(description) FROM crawl_coupons) + 1) / (COUNT(*) OVER (PARTITION BY word) + 1)) AS weight FROM words
)
SELECT _id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS rank, word, tf, weight FROM weighed
WINDOW w AS (PARTITION BY _id ORDER BY round(weight, 9) DESC, word)
QUALIFY ROW_NUMBER() OVER w <= 5
"""


# Each day's ten words whose share of the texts rises most over that of all earlier days.
HOT_WORDS_SQL = f"""
WITH texts AS (
  SELECT CAST("crawledAt" AS DATE) AS day, tokens FROM ({TOKENIZE_SQL}) JOIN crawl_coupons USING (_id) WHERE tokens IS NOT NULL
), days AS (
  SELECT day, COUNT(*) AS texts,
         greatest(SUM(COUNT(*)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS before
  FROM texts GROUP BY day
), words AS (
  SELECT day, word, COUNT(*) AS docs FROM (SELECT day, UNNEST(list_distinct(tokens)) AS word FROM texts) WHERE word <> '' GROUP BY ALL
), totals AS (
  SELECT *, SUM(docs) OVER (PARTITION BY word ORDER BY day) AS total FROM words
), risen AS (
  SELECT *, docs * before - (total - docs) * texts AS gain FROM totals JOIN days USING (day)
)
SELECT day, CAST(ROW_NUMBER() OVER w AS INTEGER) AS rank, word, docs, CAST(total AS BIGINT) AS total,
       docs / texts - (total - docs) / before AS rise
FROM risen WHERE gain > 0
WINDOW w AS (PARTITION BY day ORDER BY gain DESC, word)
QUALIFY ROW_NUMBER() OVER w <= 10
"""


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.tokenized(read_table(spark, data_dir, "crawl_coupons"), "_id", "description")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each coupon description."""
    return _tokens(spark, data_dir)


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of each description in 20 hashed buckets."""
    return ops.term_frequencies(_tokens(spark, data_dir), "_id", NUM_BUCKETS)


def idf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and IDF weight of each of the 20 buckets."""
    return ops.inverse_document_frequency(_tokens(spark, data_dir), NUM_BUCKETS)


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-count TF-IDF of each description over 20 buckets."""
    tokens = _tokens(spark, data_dir)
    return ops.tfidf(
        ops.term_frequencies(tokens, "_id", NUM_BUCKETS), ops.inverse_document_frequency(tokens, NUM_BUCKETS), "_id"
    )


def idf_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and IDF weight of every distinct description token."""
    return ops.term_document_frequency(_tokens(spark, data_dir))


def coupon_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most telling words of each coupon description."""
    return ops.keywords(_tokens(spark, data_dir), "_id", 5)


def hot_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words whose use rises most each day, counted while the coupon texts stream in."""
    work = work_dir(spark, "hot-words")
    texts = stream_table(spark, table_path(data_dir, "crawl_coupons"), "crawl_coupons", FILES_PER_BATCH)
    start_word_counts(texts, "description", "crawledAt", f"{work}/store", f"{work}/checkpoint").awaitTermination()
    return ops.rising_words(read_word_counts(spark, f"{work}/store"), 10)
