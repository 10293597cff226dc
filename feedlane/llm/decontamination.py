"""Benchmark decontamination: find benchmark passages inside documents, exactly.

Every benchmark window of consecutive words must occur whole, so a document that lacks the
window's rarest word cannot hold it. That word is the only one that has to be joined; the
few places where it occurs are then compared word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.llm.components import staged
from feedlane.llm.texts import NOT_ALNUM, lower_words, text_slices

_TABLE = lower_words(NOT_ALNUM)
Window = tuple[bytes, ...]


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(_TABLE).split()


def item_windows(items: Iterable[tuple], width: int) -> dict[Window, set]:
    """Each window of ``width`` consecutive item words with the items that hold it.

    An item with fewer words is one window; an item without words has none.
    """
    out: dict[Window, set] = defaultdict(set)
    for item, text in items:
        words = words_of((text or "").encode())
        for i in range(max(len(words) - width, 0) + 1 if words else 0):
            out[tuple(words[i : i + width])].add(item)
    return dict(out)


def document_frequencies(df: DataFrame, text: str, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """In how many documents each word of ``vocabulary`` occurs; bounded by that vocabulary."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for _, texts in text_slices(batches, text):
            for t in texts:
                found.update(shared.value.intersection(words_of(t)))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    rows = df.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(r["word"]): r["n"] for r in rows}


def prefix_index(windows: Iterable[Window], frequency: dict[bytes, int]) -> dict[bytes, list[tuple[int, int]]]:
    """For each window's rarest word, the (place in the window, window length) pairs to verify.

    A window with a word that no document has is left out.
    """
    index: dict[bytes, set] = defaultdict(set)
    for window in windows:
        if all(w in frequency for w in window):
            place = min(range(len(window)), key=lambda i: (frequency[window[i]], window[i]))
            index[window[place]].add((place, len(window)))
    return {word: sorted(places) for word, places in index.items()}


def find_windows(words: list[bytes], index: dict[bytes, list[tuple[int, int]]], windows: dict[Window, set]) -> tuple[list[list[int]], set]:
    """Merged word ranges [from, to) that benchmark windows cover, and the items they belong to."""
    rare, spans, items = index.keys() & words, [], set()
    for i in (i for i, w in enumerate(words) if w in rare) if rare else ():
        for place, length in index[words[i]]:
            start = i - place
            if start >= 0 and start + length <= len(words) and (found := windows.get(tuple(words[start : start + length]))):
                spans.append((start, start + length))
                items |= found
    return merge_spans(spans), items


def merge_spans(spans: Iterable[Iterable[int]]) -> list[list[int]]:
    """The union of ranges as disjoint ranges in order."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def decontaminate(
    df: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", width: int = 13, percent: int = 5, block_bytes: int = 8 << 20
) -> DataFrame:
    """Mark the words of each document that lie in any occurrence of a benchmark window.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (marked words),
    ``items`` (ids with occurring windows), ``spans`` (marked word ranges, end excluded) and
    ``contaminated`` (some word is marked, and marked words are ``percent`` % or more).

    The benchmark is taken in blocks of about ``block_bytes`` characters, each held against
    all documents. The driver and each task hold one block's windows at a time, whatever the
    benchmark's size. Frequencies that choose the rarest words count all documents.

    A null or empty text has no words. Items without id, text or words are ignored; an empty
    benchmark marks nothing, and no documents give no rows. Ids of documents must be unique.
    Other columns are ignored.
    """
    id_type, item_type = df.schema[doc_id].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString()
    documents = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.lit(None).cast(item_type).alias("item"))
    schema = f"doc_id {id_type}, n_words long, spans array<array<int>>, items array<{item_type}>"
    known = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).dropna()
    blocks = (known.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes + 1
    parts = []
    for block in range(blocks):
        windows = item_windows(known.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect(), width)
        frequency = document_frequencies(documents, "text", frozenset(w for window in windows for w in window)) if windows else {}
        shared = df.sparkSession.sparkContext.broadcast((prefix_index(windows, frequency), windows))
        marked = documents.mapInArrow(_marker(shared), schema)
        if blocks > 1:
            marked = staged(marked.filter(F.size("spans") > 0) if block else marked, "marks")
            shared.unpersist()
        parts.append(marked)
    found = parts[0] if blocks == 1 else _merged(parts)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    found = found.select("doc_id", "n_words", hit.alias("n_hit"), "items", "spans")
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))


def _merged(parts: list[DataFrame]) -> DataFrame:
    """The marks of all blocks; the first part has a row for each document."""

    def merge(column: pa.Array) -> pa.Array:
        return pa.array([merge_spans(spans) for spans in column.to_pylist()], column.type)

    rows = reduce(DataFrame.unionByName, parts).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")
    )
    return rows.withColumn("spans", F.arrow_udf(merge, "array<array<int>>")("spans"))


def _marker(shared):
    """Finds the windows of one block in texts."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, windows = shared.value
        for batch, texts in text_slices(batches, "text"):
            words = [words_of(t) for t in texts]
            spans, items = zip(*(find_windows(w, index, windows) for w in words), strict=True)
            owners = pa.array(map(sorted, items), pa.list_(batch["item"].type))
            columns = [batch["doc_id"], pa.array(map(len, words), pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int32()))), owners]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "spans", "items"])

    return mark
