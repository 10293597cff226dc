"""Exact removal of repeated passages with suffix arrays over content-defined shards.

A passage counts as repeated when its ``length`` bytes also start anywhere else in the
corpus. Texts are cut into segments by the least hash inside each stretch of that length,
so equal stretches always meet in the same shard, whatever surrounds them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlane.llm.components import staged
from feedlane.llm.suffix_array import repeated_starts
from feedlane.llm.texts import SPACES, mix, row_starts, text_slices, word_hashes

#: Bytes under one hash, and words where words are compared. A longer hash is shared by fewer unrelated passages.
GRAM, WORD_GRAM = 128, 16

#: A word: what stands between white space, and each kana or ideograph by itself.
WORD = re.compile(rb"[\xe3-\xe9][\x80-\xbf]{2}|(?:[^%s\xe3-\xe9]|[\xe3-\xe9](?![\x80-\xbf]{2}))+" % SPACES)
_IDEOGRAPH = re.compile(rb"[\xe3-\xe9][\x80-\xbf]{2}")
_TABLE = bytes(32 if b in SPACES else b for b in range(256))

Span = tuple[int, int]
#: Turns texts into the items that are compared, such as their bytes or hashes of their words.
Encoder = Callable[[list[bytes]], list[np.ndarray]]


def as_bytes(texts: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(t, np.uint8) for t in texts]


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` items (a power of two) from each position on; the end is padded with zeros."""
    value, width = np.concatenate([data, np.zeros(gram, data.dtype)]).astype(np.uint64) + np.uint64(1), 1
    while width < gram:
        value = value[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + (value[width:] ^ (value[width:] >> np.uint64(29)))
        width *= 2
    return mix(value)[: len(data)]


def cut_segments(texts: list[np.ndarray], length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Segments of all texts: text number, first position, last start, and shard key.

    Each position with ``length`` items left belongs to one segment: neighbours whose
    stretches have the same least gram. The segment reaches ``length`` items past its last
    start. The key is that gram's hash, so it depends on the stretch alone.
    """
    data = np.concatenate(texts)
    ends = np.cumsum([len(t) for t in texts])
    of = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    place = np.uint64((1 << max(len(data), 1).bit_length()) - 1)
    hashes = gram_hashes(data, gram)
    least, width, window = (hashes & ~place) | np.arange(len(data), dtype=np.uint64), 1, length - gram + 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least, np.concatenate([least[step:], np.full(min(step, len(least)), np.iinfo(np.uint64).max)]))
        width += step
    starts = np.flatnonzero(np.arange(len(data)) + length <= ends[of]) if len(data) else np.zeros(0, np.int64)
    anchor = (least[starts] & place).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (of[starts[1:]] != of[starts[:-1]])
    heads = np.flatnonzero(new)
    last = starts[np.append(heads[1:], len(starts)) - 1] if len(heads) else heads
    text = of[starts[heads]]
    begin = (ends - [len(t) for t in texts])[text] if len(heads) else heads
    return text, starts[heads] - begin, last - begin, hashes[anchor[heads]].view(np.int64)


def segments(df: DataFrame, length: int, encode: Encoder, gram: int) -> DataFrame:
    """One row per segment of each text, with a digest of its items instead of them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text", 1 << 20):
            items = encode(texts)
            text, first, last, key = cut_segments(items, length, gram)
            digest = np.array([xxhash.xxh3_64_intdigest(items[t][a : b + length]) for t, a, b in zip(text, first, last, strict=True)], np.uint64).view(np.int64)
            arrays = [batch.column(0).take(pa.array(text)), *map(pa.array, (first.astype(np.int32), last.astype(np.int32), key, digest))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "first", "last", "shard", "digest"])

    return df.mapInArrow(cut, f"doc_id {df.schema['doc_id'].dataType.simpleString()}, first int, last int, shard long, digest long")


def _with_bytes(df: DataFrame, wanted: DataFrame, length: int, encode: Encoder) -> DataFrame:
    """The bytes of wanted segments (doc_id, first, last, shard, digest, kinds), read from their texts."""
    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "shard", "digest", "kinds")).alias("cuts"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text", 1 << 20):
            rows = [(c["shard"], c["digest"], t[c["first"] : c["last"] + length].tobytes(), c["kinds"]) for t, cuts in zip(encode(texts), batch.column(1).to_pylist(), strict=True) for c in cuts]
            columns = zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary(), pa.int64()), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in columns], ["shard", "digest", "part", "kinds"])

    return df.join(lists, "doc_id").select("text", "cuts").mapInArrow(read, "shard long, digest long, part binary, kinds long")


def _sort_shards(parts: DataFrame, length: int, item: int, block: int) -> DataFrame:
    """Ranges of repeated starts in each distinct segment, found by suffix arrays.

    Segments come ordered by shard key, and whole shards are gathered up to about
    ``block`` bytes for each array. Items have ``item`` bytes; equal bytes that start inside
    an item are no equal items.
    """

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0

        def found() -> pa.RecordBatch:
            out = []
            for (shard, digest, _), starts in zip(rows, repeated_starts([r[2] for r in rows], length * item), strict=True):
                starts = starts[starts % item == 0] // item
                for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else ():
                    out.append((shard, digest, int(run[0]), int(run[-1])))
            columns = zip(*out, strict=True) if out else [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)], ["shard", "digest", "a", "b"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= block and row[0] != rows[-1][0]:
                    yield found()
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield found()

    ordered = parts.repartition("shard").sortWithinPartitions("shard", "digest")
    return ordered.mapInArrow(sort, "shard long, digest long, a int, b int")


def _match_strings(parts: DataFrame, length: int, item: int) -> DataFrame:
    """The same ranges as :func:`_sort_shards`, for shards too large for one array.

    At the edge of a passage that very many texts share, each text has a segment of its own
    in one shard. Here every string of ``length`` items in such segments is a row, and its
    hash is counted, so no task holds a shard. Equal strings lie equally far from the
    shard's gram, so none occurs twice in one segment.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                some = batch.slice(i, 1000)
                strings = [[xxhash.xxh3_64_intdigest(p[a : a + length * item]) for a in range(0, len(p) - length * item + 1, item)] for p in some.column(2).to_pylist()]
                of = pa.array(np.repeat(np.arange(len(some)), [len(s) for s in strings]))
                start = np.concatenate([np.arange(len(s), dtype=np.int32) for s in strings])
                hashes = np.concatenate([np.array(s, np.uint64) for s in strings]).view(np.int64)
                yield pa.RecordBatch.from_arrays([some.column(0).take(of), some.column(1).take(of), pa.array(start), pa.array(hashes)], ["shard", "digest", "start", "string"])

    strings = staged(parts.mapInArrow(split, "shard long, digest long, start int, string long"), "strings")
    again = strings.groupBy("shard", "string").agg(F.count("*").alias("n")).filter("n > 1")
    found = strings.join(again, ["shard", "string"], "left_semi")
    place = F.row_number().over(Window.partitionBy("shard", "digest").orderBy("start"))
    runs = found.withColumn("run", F.col("start") - place).groupBy("shard", "digest", "run")
    return runs.agg(F.min("start").alias("a"), F.max("start").alias("b")).drop("run")


def remove_repeats(df: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 400, block: int = 2 << 20) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers.

    Returns one row per text: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept`` (the remaining bytes joined, as binary). A string is repeated
    when it also starts anywhere else, in the same text too; overlaps count, and no match
    crosses from one text into another. All strings are judged on the input.

    Equal segments become one before any sorting, so copies cost no more than a count, and
    only segments that share a gram of 128 bytes with a different one are sorted. A segment
    has less than ``2 * length`` bytes; where more of them than fit into ``block`` bytes
    share a gram, their strings are matched by hashes instead, with the same result.

    Null and empty texts have no bytes. Ids must be unique and not null. Other columns are
    ignored. An empty table gives an empty result.
    """
    texts = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return _cut_out(texts, repeated_spans(texts, length, 1, block, as_bytes, GRAM))


def remove_repeated_words(df: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 51, block: int = 2 << 20) -> DataFrame:
    """Remove every passage of ``words`` words or more that also starts anywhere else.

    Returns the columns of :func:`remove_repeats`, and judges texts as it does, but by
    :data:`WORD` and not by byte: how long the words are and which white space parts them
    doesn't count, and only whole words go. ``words`` is 16 at least.
    """
    texts = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return _cut_out(texts, repeated_spans(texts, words, 8, block, _words_as_numbers, WORD_GRAM), _word_spans)


def _words_as_numbers(texts: list[bytes]) -> list[np.ndarray]:
    """A hash of each word of each text."""
    hashes, counts = word_hashes([_IDEOGRAPH.sub(rb" \g<0> ", t) for t in texts], _TABLE)
    ends = row_starts(counts)
    return [hashes[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _word_spans(text: bytes, spans: list[Span]) -> list[Span]:
    """Where the words lie in ``text`` that the spans cover."""
    places = [m.span() for m in WORD.finditer(text)] if spans else []
    return [(places[a][0], places[b - 1][1]) for a, b in spans]


def repeated_spans(texts: DataFrame, length: int, item: int, block: int, encode: Encoder, gram: int) -> DataFrame:
    """The ranges (``spans``) of each ``doc_id`` that repeated strings of ``length`` items cover; they can overlap.

    ``encode`` turns texts into items of ``item`` bytes, in which ranges are counted.
    """
    cut = staged(segments(texts, length, encode, gram), "segments")
    distinct = cut.groupBy("shard", "digest").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("one"))
    shards = distinct.groupBy("shard").agg(F.sum("n").alias("all"), F.count("*").alias("kinds")).filter("all > 1")
    known = staged(distinct.join(shards, "shard").select("shard", "digest", "n", "kinds", "one.*"), "repeated-segments")
    # A segment with copies is repeated from end to end; the others need their shard's order.
    copies = known.filter("n > 1").select("shard", "digest", F.lit(0).alias("a"), (F.col("last") - F.col("first")).alias("b"))
    several = known.filter("kinds > 1").select("doc_id", "first", "last", "shard", "digest", "kinds")
    parts = staged(_with_bytes(texts, several, length, encode), "segment-bytes")
    crowded = F.col("kinds") * 2 * length * item > block
    matched = _match_strings(parts.filter(crowded), length, item).unionByName(_sort_shards(parts.filter(~crowded).drop("kinds"), length, item, block))
    single = known.filter("n = 1").select("shard", "digest")
    runs = staged(copies.unionByName(matched.join(single, ["shard", "digest"], "left_semi")), "repeated-runs")
    spans = cut.join(runs, ["shard", "digest"]).select("doc_id", (F.col("first") + F.col("a")).alias("a"), (F.col("first") + F.col("b") + length).alias("b"))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("a", "b")).alias("spans"))


def _cut_out(texts: DataFrame, spans: DataFrame, places: Callable[[bytes, list[Span]], list[Span]] = lambda _, spans: spans) -> DataFrame:
    """Texts without their spans, which ``places`` turns into byte ranges of the text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in text_slices(batches, "text"):
            rows = []
            for t, found in zip(values, batch.column(2).to_pylist(), strict=True):
                kept, at, n = [], 0, 0
                for a, b in sorted(places(t, [(s["a"], s["b"]) for s in found or ()])):
                    if a > at or not n:
                        kept.append(t[at:a])
                        n += 1
                    at = max(at, b)
                kept.append(t[at:])
                rest = b"".join(kept)
                rows.append((len(t), len(t) - len(rest), n, rest))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, "doc_id", "left").mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
