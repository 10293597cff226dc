"""The operators over whole tables of a data folder, as jobs ``job(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.llm.chat import format_conversations, read_back
from feedlane.llm.decontamination import decontaminate
from feedlane.llm.language import fit_language_model, fold, predict_language
from feedlane.llm.licences import scan_licences
from feedlane.llm.line_rules import apply_quality_rules
from feedlane.llm.merkle import fold_proof, merkle_manifest, row_digest
from feedlane.llm.near_duplicates import near_duplicates
from feedlane.llm.near_vectors import near_vectors
from feedlane.llm.packing import pack
from feedlane.llm.periodic_runs import periodic_runs
from feedlane.llm.quality_model import fit_quality_model, score_quality
from feedlane.llm.repeated_passages import remove_repeats
from feedlane.llm.token_counts import count_tokens
from feedlane.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, like texts together."""
    return pack(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from labels outside the held-out fold."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", (fold("doc_id", 5) == 0).alias("held_out"))
    model = fit_quality_model(documents.filter("not held_out"), labels=read_table(spark, data_dir, "labels"))
    return score_quality(documents, model).select("doc_id", "held_out", "score", "predicted")


def text_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from documents outside the held-out fold."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", (fold("doc_id", 3) == 1).alias("held_out"))
    model = fit_language_model(documents.filter("not held_out"))
    return predict_language(documents, model).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80% alike."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=2)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold 13-word passages of benchmark items, with a digest of these items."""
    found = decontaminate(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), "contaminated")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What formatted conversations say when they are read back from their token ids."""
    tokenizer = _tokenizer("byte_bpe_50k.json")
    return read_back(format_conversations(conversations, tokenizer), tokenizer)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences in every document, as the whole text or as a statement on its own line."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document and whether it is kept after line cleaning."""
    judged = apply_quality_rules(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere.

    ``text`` is what is left as text; a character that was cut in two reads as U+FFFD.
    """
    rest = remove_repeats(read_table(spark, data_dir, "documents"))
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)


def run_digests(documents: DataFrame) -> DataFrame:
    """Periodic word runs of every document: their number, the longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs(documents)
    order = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"]))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.array_max(order).alias("longest"), lines.alias("lines"), "collapsed")
    start, length, period = -F.col("longest.col2"), F.col("longest.length"), -F.col("longest.col3")
    return found.select(
        "doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine similarity is 0.98 or more."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def verified_manifest(documents: DataFrame) -> DataFrame:
    """A Merkle manifest of ``documents``, and whether the copy of each text in ``copied_text`` still leads to its root."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = documents.select("doc_id", "source", row_digest(*fields, "text").alias("leaf"), row_digest(*fields, "copied_text").alias("copied_leaf"))
    manifest = merkle_manifest(leaves, "leaf").withColumn("folded_root", fold_proof(F.col("copied_leaf"), F.col("proof"), F.col("path")))
    return manifest.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
