"""A training corpus from raw documents: filter, de-duplicate, decontaminate and pack.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before it kept. All
but the last return the columns of ``documents``, whatever further columns these have.
:func:`run` writes the result of each stage to the session's shared work folder and reads it
again for the next one.

Ids must be unique and not null. Repeated texts are copies, of which the one with the smallest
id stays. Very long texts are treated as a whole. No documents give no result and no error.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.llm.components import staged
from feedlane.llm.decontamination import decontaminate
from feedlane.llm.language import UNDETERMINED, fit_language_model, predict_language
from feedlane.llm.near_duplicates import near_duplicates
from feedlane.llm.packing import pack
from feedlane.llm.repeated_passages import remove_repeated_words
from feedlane.sources.tables import read_table

#: Texts of the languages learnt from share nearly all their character n-grams with these; a
#: text that shares less than half is in another language.
LEAST_FAMILIAR = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters, null and empty ones too, and texts of no language that labelled rows have.

    Without any labelled row nothing is known of languages, and all texts with a letter stay.
    """
    labelled = docs.filter("lang is not null and text is not null")
    if labelled.isEmpty():
        return docs.filter(F.col("text").rlike("\\p{L}"))
    guessed = predict_language(docs.select("text", F.struct(*docs.columns).alias("document")), fit_language_model(docs))
    return guessed.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("familiar") >= LEAST_FAMILIAR)).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates (five-word shingles, 80% alike).

    Texts without words are nobody's copy and stay.
    """
    kept = near_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of more than 50 words that occur elsewhere; documents with nothing left go.

    Documents that lose nothing stay as they are, null and empty ones too.
    """
    changed = remove_repeated_words(docs, words=51).filter("n_removed > 0").select("doc_id", F.col("kept").cast("string").alias("kept"))
    cut = docs.join(changed, "doc_id", "left").filter(F.col("kept").isNull() | F.col("kept").rlike("\\S")).withColumn("text", F.coalesce("kept", "text"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up 5% of the words or more.

    Texts without words hold none and stay.
    """
    bad = decontaminate(docs, read_table(spark, sf_dir, "benchmark")).filter("contaminated").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences of 2048 tokens; a text without tokens is its end token alone."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", drop_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
