"""Text features (tokens, hashed term frequencies, IDF, TF-IDF), assembly and splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlane.functions.text import bucket, tokenize


def tokenized(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key, tokens`` per document; null text gives null tokens."""
    return docs.select(key, tokenize(F.col(text)).alias("tokens"))


def term_frequencies(tokens: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """``key, bucket, tf`` per document and bucket holding at least one token.

    Documents are rows, so the explode stays inside a task and the ``groupBy`` combines
    on the map side to at most ``num_buckets`` rows per document before its shuffle.
    """
    terms = tokens.where(F.col("tokens").isNotNull()).select(key, F.explode("tokens").alias("term"))
    return (
        terms.groupBy(key, bucket(F.col("term"), num_buckets).alias("bucket"))
        .agg(F.count("*").cast("double").alias("tf"))
        .select(key, F.col("bucket").cast("int"), "tf")
    )


def inverse_document_frequency(tokens: DataFrame, num_buckets: int) -> DataFrame:
    """``bucket, doc_freq, idf`` for every bucket ``0..num_buckets-1``.

    ``N`` counts documents with non-null text (a text with no tokens still counts);
    ``doc_freq`` counts documents with a token in the bucket; ``idf = ln((N+1)/(df+1))``.
    Everything comes from one global aggregate over the documents -- each document
    contributes its set of buckets -- so there is no join and no per-term shuffle.
    """
    docs = tokens.where(F.col("tokens").isNotNull()).select(
        F.array_distinct(F.transform("tokens", lambda t: bucket(t, num_buckets))).alias("b")
    )
    counts = docs.agg(
        F.count("*").alias("n"),
        F.array(*[F.count_if(F.array_contains("b", F.lit(i))) for i in range(num_buckets)]).alias("df"),
    )
    return counts.select(F.posexplode("df").alias("bucket", "doc_freq"), "n").select(
        F.col("bucket").cast("int"),
        F.col("doc_freq").cast("bigint"),
        F.log((F.col("n") + 1).cast("double") / (F.col("doc_freq") + 1).cast("double")).alias("idf"),
    )


def term_document_frequency(tokens: DataFrame) -> DataFrame:
    """``term, doc_freq, idf`` for every distinct token, over documents with non-null text.

    Each document contributes its distinct tokens once; the per-term count combines on
    the map side, so a term found in nearly every document costs one partial row per
    task. The document count ``N`` is a single number computed first.
    """
    docs = tokens.where(F.col("tokens").isNotNull())
    n = docs.count()
    terms = docs.select(F.explode(F.array_distinct("tokens")).alias("term"))
    return terms.groupBy("term").agg(F.count("*").alias("doc_freq")).select(
        "term",
        "doc_freq",
        F.log(F.lit(float(n + 1)) / (F.col("doc_freq") + 1).cast("double")).alias("idf"),
    )


def tfidf(tf: DataFrame, idf: DataFrame, key: str) -> DataFrame:
    """``key, bucket, tfidf = tf * idf``, not normalised.

    The IDF side has exactly one row per bucket, a size fixed by the bucket count, so it
    is broadcast.
    """
    return tf.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        key, "bucket", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def keywords(tokens: DataFrame, key: str, most: int, frequent: float = 0.01) -> DataFrame:
    """The ``most`` words of greatest TF-IDF weight in each document: ``key, rank, word, tf, weight``.

    ``weight = tf * ln((N + 1) / (df + 1))`` over the N documents with non-null tokens; words
    are compared exactly and empty tokens left out. Weights that are equal when rounded to 9
    decimals rank by word in binary order.

    Words in more than a share ``frequent`` of all documents are few, at most ``1 / frequent``
    times the average number of words in a document. They are broadcast, so that none of them
    brings its documents into one task; the others join by word.
    """
    docs = tokens.where(F.col("tokens").isNotNull())
    n = docs.count()
    words = docs.select(key, F.explode("tokens").alias("word")).where("word <> ''").groupBy(key, "word").agg(F.count("*").alias("tf"))
    df = words.groupBy("word").agg(F.count("*").alias("df"))
    common = F.broadcast(df.where(F.col("df") > frequent * n))
    rest = words.join(common, "word", "left_anti").join(df.where(F.col("df") <= frequent * n), "word")
    weight = F.col("tf") * F.log(F.lit(float(n + 1)) / (F.col("df") + 1).cast("double"))
    weighed = words.join(common, "word").unionByName(rest).select(key, "word", "tf", weight.alias("weight"))
    best = Window.partitionBy(key).orderBy(F.round("weight", 9).desc(), "word")
    return weighed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(key, "rank", "word", "tf", "weight")


def rising_words(counts: DataFrame, most: int) -> DataFrame:
    """The ``most`` words whose use rises most on each day: ``day, rank, word, docs, total, rise``.

    ``counts`` has ``day, word, docs``, once for each day and word, with the number of the day's
    texts under the empty word. ``total`` adds the counts of that and all earlier days. ``rise`` is
    the share of the day's texts with the word, minus that share among all earlier texts (0 if
    there are none). Only rises above 0 are listed; equal ones rank by word in binary order.

    A day's shares have the same two denominators, so rises are compared by their numerators,
    which are whole numbers. The table of days has one row a day and is broadcast.
    """
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = counts.where("word = ''").select("day", F.col("docs").alias("texts"))
    days = days.withColumn("before", F.greatest(F.sum("texts").over(so_far), F.lit(1)))
    words = counts.where("word <> ''").withColumn("total", F.sum("docs").over(Window.partitionBy("word").orderBy("day")))
    whole = {c: F.col(c).cast("decimal(18,0)") for c in ("docs", "total", "texts", "before")}
    gain = whole["docs"] * whole["before"] - (F.col("total") - F.col("docs")).cast("decimal(18,0)") * whole["texts"]
    rise = F.col("docs") / F.col("texts") - (F.col("total") - F.col("docs")) / F.col("before")
    risen = words.join(F.broadcast(days), "day").withColumns({"gain": gain, "rise": rise}).where("gain > 0")
    best = Window.partitionBy("day").orderBy(F.desc("gain"), "word")
    return risen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("day", "rank", "word", "docs", "total", "rise")


def assemble(features: Sequence[str]) -> Column:
    """``array<double>`` of the feature columns, in order."""
    return F.array(*[F.col(c).cast("double") for c in features])


def all_present(features: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return cond


def unit_hash(key: Column, seed: int) -> Column:
    """A uniform number in ``[0, 1)`` from the seed and a row key.

    It is the first 32 bits of ``md5("<seed>:<key>")``, so a row's draw depends only on the
    seed and its key -- never on partitioning, row order or other rows.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(float(2**32))


def split_label(key: Column, weights: Sequence[float], names: Sequence[str], seed: int) -> Column:
    """Name of the split a row falls in, for weights that are normalised to sum to 1."""
    total = float(sum(weights))
    u = unit_hash(key, seed)
    bound, expr = 0.0, None
    for w, name in zip(weights[:-1], names[:-1], strict=True):
        bound += w / total
        expr = (F.when(u < F.lit(bound), F.lit(name)) if expr is None else expr.when(u < F.lit(bound), F.lit(name)))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)
