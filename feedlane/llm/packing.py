"""Packing: fill training sequences with pieces of documents that read alike.

Each shard of documents has an inverted index with BM25 weights. A seed document opens a
sequence, and its best unused neighbours fill the rest of the window.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.llm.components import staged
from feedlane.llm.texts import mix, text_slices
from feedlane.llm.token_pieces import Units

_PIECES = "doc_id {0}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Units:
    return Units(definition)


def _distinct(ids: bytes) -> np.ndarray:
    """The different token ids of a text in ascending order; for short texts sorting is faster than ``np.unique``."""
    values = np.sort(np.frombuffer(ids, "<u4"))
    return values[np.append(True, values[1:] != values[:-1])]


def tokenize(df: DataFrame, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of each whole text, ended by ``end_id``, as little-endian 32-bit numbers.

    ``place`` is made of four minima over hashes of a text's distinct ids: texts with much
    vocabulary in common are likely to have equal or close places.
    """
    definition, id_type = Path(tokenizer_file).read_text(encoding="utf-8"), df.schema[doc_id].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()
    seeds = np.arange(1, 5, dtype=np.uint64)[:, None] << np.uint64(40)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch, texts in text_slices(batches, text):
            rows = [ids + end for ids in encoder([t.decode() for t in texts])]
            terms = [_distinct(row).astype(np.uint64) for row in rows]
            least = np.array([(mix(t + seeds) >> np.uint64(49)).min(axis=1) for t in terms]).astype(np.int64)
            place = least @ (1 << np.array([45, 30, 15, 0]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary()), pa.array(place)], ["doc_id", "ids", "place"])

    columns = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias(text))
    return columns.mapInArrow(encode, f"doc_id {id_type}, ids binary, place long")


def document_frequencies(tokens: DataFrame) -> tuple[int, np.ndarray]:
    """The number of documents, and of those that hold each token id.

    Each task returns one row per id at most, so what reaches the driver is bounded by the
    tokenizer's vocabulary.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                seen = _distinct(ids.as_py())
                if seen[-1] >= len(total):
                    total = np.concatenate([total, np.zeros(int(seen[-1]) + 1 - len(total), np.int64)])
                total[seen] += 1
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "n"])

    rows = tokens.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(int(rows["term"].max()) + 1 if len(rows) else 1, np.int64)
    out[rows["term"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return int(out.max()), out  # every document holds the end id


class Shard:
    """An inverted index over some documents; hands out unused neighbours by BM25 score."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, query_terms: int, k1: float = 1.2, b: float = 0.75):
        terms, counts = zip(*(np.unique(d, return_counts=True) for d in docs), strict=True)
        sizes = np.array([len(d) for d in docs])
        of, term, count = np.repeat(np.arange(len(docs)), [len(t) for t in terms]), np.concatenate(terms), np.concatenate(counts)
        weight = idf[term] * count * (k1 + 1) / (count + k1 * (1 - b + b * sizes[of] / sizes.mean()))
        order = np.argsort(term, kind="stable")
        self.of, self.weight = of[order], weight[order].astype(np.float32)
        self.first = np.searchsorted(term[order], np.arange(len(idf) + 1))
        best = np.lexsort((-weight, of))
        starts = np.searchsorted(of, np.arange(len(docs) + 1))
        self.query = [term[best[s : min(s + query_terms, e)]] for s, e in zip(starts[:-1], starts[1:], strict=True)]
        self.used = np.zeros(len(docs), bool)

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents, best first; each one counts as used once it is taken."""
        score = np.zeros(len(self.used), np.float32)
        for t in self.query[seed]:
            part = slice(self.first[t], self.first[t + 1])
            score[self.of[part]] += self.weight[part]
        score[self.used] = -1
        while score[i := int(score.argmax())] >= 0:
            score[i], self.used[i] = -1, True
            yield i


def fill_windows(docs: list[np.ndarray], idf: np.ndarray, window: int, query_terms: int, last: bool) -> tuple[list[tuple], list[tuple]]:
    """Pack documents into windows: (sequence, document, start, length, offset) of each piece.

    A seed is followed by its neighbours until the window is full. What the window cuts off
    its last neighbour is the next seed. Also returns the pieces of a window that could not
    be filled; with ``last`` it is cut at powers of two, which need no padding, and there
    are none.
    """
    shard, pieces, sequence, room, rest = Shard(docs, idf, query_terms), [], 0, window, None
    opened: list[tuple] = []
    seeds = iter(range(len(docs)))
    near: Iterator[int] = iter(())
    while True:
        if rest is None:
            i = next(near, None)
            if i is None:
                i = next((s for s in seeds if not shard.used[s]), None)
                if i is None:
                    break
                shard.used[i] = True
            if room == window:
                near = shard.neighbours(i)
            start = 0
        else:
            i, start = rest
            near = shard.neighbours(i)
        length = min(room, len(docs[i]) - start)
        opened.append((i, start, length, window - room))
        room -= length
        rest = (i, start + length) if start + length < len(docs[i]) else None
        if not room:
            pieces += [(sequence, *p) for p in opened]
            opened, room, sequence = [], window, sequence + 1
    if not last:
        return pieces, opened
    offset = 0
    while opened:
        i, start, length, _ = opened.pop(0)
        if not offset:
            size = 1 << (length + sum(p[2] for p in opened)).bit_length() - 1
        cut = min(length, size - offset)
        pieces.append((sequence, i, start, cut, offset))
        if cut < length:
            opened.insert(0, (i, start + cut, length - cut, 0))
        offset += cut
        if offset == size:
            offset, sequence = 0, sequence + 1
    return pieces, []


def pack(
    df: DataFrame, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text", window: int = 2048, shard_tokens: int = 1_000_000, query_terms: int = 24
) -> DataFrame:
    """Pack all texts into sequences of at most ``window`` tokens, with like texts together.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``doc_tokens``
    (with the end id), ``sequence_id`` and ``offset`` in that sequence. Every id of every
    document lies in exactly one piece.

    Whole windows of long documents are sequences of their own. The ends of all documents
    are ordered by common vocabulary and indexed in shards of about ``shard_tokens`` ids,
    so memory doesn't grow with the data. Inverse document frequencies count all documents.
    A query takes a seed's ``query_terms`` heaviest terms; any document can still be found
    when nothing scores.

    A null or empty text is its end id alone. Repeated rows are packed each. Other columns
    are ignored. An empty table gives an empty result.
    """
    tokens = staged(tokenize(df, tokenizer_file, end_id, doc_id, text), "tokens")
    id_type = tokens.schema["doc_id"].dataType.simpleString()
    total, found = document_frequencies(tokens)
    idf = np.log(1 + (total - found + 0.5) / (found + 0.5)).astype(np.float32)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, ids in enumerate(batch.column(1)):
                data = memoryview(ids.as_py())
                rows += [(i, s, zlib.crc32(data[4 * s : 4 * (s + window)]), len(data) // 4) for s in range(0, len(data) // 4 - window + 1, window)]
            of, start, crc, size = np.array(rows, np.int64).reshape(-1, 4).T
            flat = [start, np.full(len(of), window), crc, size, np.zeros(len(of), np.int64), np.zeros(len(of), np.int64)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of)), *map(pa.array, flat)], names)

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []  # id, first position, its ids, size of its document
        waiting = 0

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal sequence, rows, waiting
            pieces, opened = fill_windows([r[2] for r in rows], idf, window, query_terms, last)
            out = [(rows[i][0], rows[i][1] + s, n, zlib.crc32(rows[i][2][s : s + n].tobytes()), rows[i][3], sequence + q, at) for q, i, s, n, at in pieces]
            sequence += max((p[0] for p in pieces), default=-1) + 1
            rows = [(rows[i][0], rows[i][1] + s, rows[i][2][s : s + n], rows[i][3]) for i, s, n, _ in opened]
            waiting = sum(len(r[2]) for r in rows)
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], kind), *(pa.array([r[k] for r in out], pa.int64()) for k in range(1, 7))], names)

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for key, start, ids, size in zip(*(c.to_pylist() for c in batch.columns[:4]), strict=True):
                rows.append((key, start, np.frombuffer(ids, "<u4"), size))
                waiting += len(ids) // 4
                if waiting >= shard_tokens:
                    yield packed(False)
        if rows:
            yield packed(True)

    size = F.octet_length("ids") / 4
    cut = (size - size % window).cast("int")
    ends = tokens.select("doc_id", cut.cast("long").alias("start"), F.expr(f"substring(ids, 4 * {window} * (octet_length(ids) div {4 * window}) + 1)").alias("ids"), size.cast("long").alias("size"), "place")
    ends = ends.filter(F.octet_length("ids") > 0).repartitionByRange("place", "doc_id", "start").sortWithinPartitions("place", "doc_id", "start")
    filled = ends.mapInArrow(rest, _PIECES.format(id_type)).withColumn("sequence_id", F.col("sequence_id") * 2 + 1)
    alone = tokens.select("doc_id", "ids").filter(F.octet_length("ids") >= 4 * window).mapInArrow(whole, _PIECES.format(id_type))
    return alone.withColumn("sequence_id", F.monotonically_increasing_id() * 2).unionByName(filled)
