"""Periodic runs in texts: stretches that repeat one sequence of words over and over.

Every run has a Lyndon root under one of two opposite word orders. The first phase of
Baier's suffix sorting gives the longest Lyndon word from each position; common extensions
to both sides turn these words into runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.llm.texts import SPACES, mix, row_starts, text_slices, word_hashes

_STEP = np.uint64(0x9E3779B97F4A7C15)
_TABLE = bytes(32 if b in SPACES else b for b in range(256))
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repeated_stretches(words: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end positions of the stretches that can hold runs of ``least`` words or more.

    Each word of such a run lies in a sequence of ``least / 2`` words that the run holds
    again one period further on or back. So only stretches covered by sequences found twice
    in their text matter, and a run lies in one of them as a whole.
    """
    width = (least + 1) // 2
    of = np.repeat(np.arange(len(counts)), counts)
    if len(words) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    key = of[: len(words) - width + 1].astype(np.uint64)
    for k in range(width):
        key = mix(key * _STEP + words[k : len(words) - width + 1 + k])
    inside = np.flatnonzero(of[: len(key)] == of[width - 1 :])
    _, which, times = np.unique(key[inside], return_inverse=True, return_counts=True)
    again = inside[times[which] > 1]
    change = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + width, minlength=len(words) + 1)
    covered = np.cumsum(change)[:-1] > 0
    edge = np.diff(of, prepend=-1) != 0  # a stretch ends with its text
    first = covered & (edge | ~np.concatenate([[False], covered[:-1]]))
    last = covered & np.concatenate([edge[1:] | ~covered[1:], [True]])
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word from each position; 0 where the rank is 0.

    Ranks run from 0 to their maximum without gaps. Rank 0 parts words from each other and
    stands first. Suffixes begin in groups of equal rank. The highest group is settled
    first: its members extend the nearest lower suffixes to their left, which move to new
    groups just above their old ones, higher the more members they take up.
    """
    group, size, top = list(ranks), [1] * (max(ranks) + 1), max(ranks)
    members: list[list[int]] = [[] for _ in size]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    below, above = list(range(-1, top)), list(range(1, top + 2))
    left = list(range(len(ranks)))  # leads to the nearest position that is not settled
    lengths, now = [0] * len(ranks), top
    while now > 0:
        length, found = size[now], [i for i in members[now] if group[i] == now]
        for i in found:
            left[i] = i - 1
            lengths[i] = length
        taken: dict[int, int] = {}
        for i in found:
            at = i - 1
            while left[at] != at:
                left[at] = at = left[left[at]]
            left[i] = at
            if group[at]:
                taken[at] = taken.get(at, 0) + 1
        new: dict[tuple[int, int], int] = {}
        for at, times in sorted(taken.items(), key=lambda x: -x[1]) if len(taken) > 1 else taken.items():
            old = group[at]
            into = new.get((times, old))
            if into is None:
                into = new[times, old] = len(size)
                size.append(size[old] + times * length)
                members.append([])
                below.append(old)
                above.append(above[old])
                below[above[old]] = into
                above[old] = into
            group[at] = into
            members[into].append(at)
        members[now] = []
        now = below[now]
    return lengths


def block_names(values: np.ndarray, longest: int) -> list[np.ndarray]:
    """For k = 0, 1, ...: numbers that are equal where the next 2**k values are equal."""
    names = [np.unique(values, return_inverse=True)[1].astype(np.int64)]
    while 1 << len(names) <= longest:
        half, last = 1 << (len(names) - 1), names[-1]
        after = np.concatenate([last[half:] + 1, np.zeros(min(half, len(last)), np.int64)])
        names.append(np.unique(last * (len(last) + 2) + after, return_inverse=True)[1].astype(np.int64))
    return names


def common_extensions(names: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many values are equal from ``a`` and ``b`` (a < b) on, and how many before them."""
    forth, back, size = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64), len(names[0])
    for k in range(len(names) - 1, -1, -1):
        at = np.minimum(b + forth, size - 1)
        forth += (names[k][a + forth] == names[k][at]) * (b + forth < size) << k
        at = a - back - (1 << k)
        back += (names[k][np.maximum(at, 0)] == names[k][np.maximum(b - back - (1 << k), 0)]) * (at >= 0) << k
    return forth, back


def find_runs(words: np.ndarray, counts: np.ndarray, least: int = 12) -> np.ndarray:
    """All runs in texts given by the numbers of their words: rows of start, length, period.

    A run has at least ``least`` words and two periods. Starts count from the first word of
    the first text; rows are ordered by start, then period.
    """
    first, end = repeated_stretches(words, counts, least)
    if not len(first):
        return np.zeros((0, 3), np.int64)
    # The stretches one after another, with a mark before each and at the end.
    sizes = end - first
    marks = row_starts(sizes + 1)
    size = int(marks[-1]) + 1
    source = np.arange(size) - np.repeat(marks, np.append(sizes + 1, 1)) - 1 + np.repeat(np.append(first, 0), np.append(sizes + 1, 1))
    is_word = np.ones(size, bool)
    is_word[marks] = False
    ranks = np.zeros(size, np.int64)
    ranks[is_word] = np.unique(words[source[is_word]], return_inverse=True)[1] + 1
    own = ranks.copy()
    own[marks] = -np.arange(1, len(marks) + 1)  # no two marks are equal
    names = block_names(own, int(sizes.max()))
    found = []
    for order in (ranks, np.where(is_word, ranks.max() + 1 - ranks, 0)):
        period = np.array(lyndon_lengths(order.tolist()))
        at = np.flatnonzero(is_word & (np.arange(size) + period < size))
        period = period[at]
        forth, back = common_extensions(names, at, at + period)
        length = forth + back + period
        good = length >= np.maximum(least, 2 * period)
        found.append(np.stack([source[at] - back, period, length], axis=1)[good])
    return np.unique(np.concatenate(found), axis=0)[:, [0, 2, 1]]


def periodic_runs(df: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 12) -> DataFrame:
    """Find periodic runs of words in each text, and collapse each to its first period.

    Returns one row per text: ``doc_id``, ``n_words``, ``runs`` (start, length and period in
    words, by start, then period) and ``collapsed`` (the words that no run repeats, joined by
    one space). Words are runs without ASCII white space and count as equal when their bytes
    are. A run has ``least`` words and two periods at least, and is as long as it can be
    with its smallest period. Runs can overlap.

    Whole texts are searched, in time that grows almost in proportion to their length. Null,
    empty and blank texts have no words, no runs and an empty collapsed text. Repeated rows
    give repeated rows; other columns are ignored. An empty table gives an empty result.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text", 1 << 20):
            words, counts = word_hashes(texts, _TABLE)
            runs, starts = find_runs(words, counts, least), row_starts(counts)
            of = np.searchsorted(starts, runs[:, 0], "right") - 1
            dropped = np.cumsum(np.bincount(runs[:, 0] + runs[:, 2], minlength=len(words) + 1) - np.bincount(runs[:, 0] + runs[:, 1], minlength=len(words) + 1)) > 0
            collapsed, some = [], set(of.tolist())
            for i, value in enumerate(texts):
                kept = value.split()
                if i in some:
                    kept = [w for w, gone in zip(kept, dropped[starts[i] : starts[i + 1]].tolist(), strict=True) if not gone]
                collapsed.append(b" ".join(kept))
            columns = [runs[:, 0] - starts[of], runs[:, 1], runs[:, 2]]
            ends = np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)
            listed = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUN)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), listed, pa.array(collapsed, pa.binary()).cast(pa.string(), safe=False)], ["doc_id", "n_words", "runs", "collapsed"])

    kind = df.schema[doc_id].dataType.simpleString()
    texts = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return texts.mapInArrow(search, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
