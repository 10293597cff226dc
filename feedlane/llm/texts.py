"""Texts as bytes and words as 64-bit numbers, computed for whole Arrow batches at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACES = b" \t\n\x0b\x0c\r"
#: Everything in ASCII that is neither a letter nor a digit.
NOT_ALNUM = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def lower_words(separators: bytes) -> bytes:
    """A table for ``bytes.translate``: A-Z to lower case and every separator to a space."""
    table = bytearray(range(256))
    for b in range(ord("A"), ord("Z") + 1):
        table[b] = b + 32
    for b in separators:
        table[b] = 32
    return bytes(table)


def text_slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = 2 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into runs of rows with about ``limit`` bytes of text (one row at least).

    Yields each run with its texts as UTF-8 bytes; a null text is empty.
    """
    for batch in batches:
        column = batch[text]
        first, size, texts = 0, 0, []
        values = (v.as_py() for a in range(0, len(column), 256) for v in column.slice(a, 256).cast(pa.large_binary()))
        for i, value in enumerate(values):
            data = value or b""
            if texts and size + len(data) > limit:
                yield batch.slice(first, i - first), texts
                first, size, texts = i, 0, []
            texts.append(data)
            size += len(data)
        if texts:
            yield batch.slice(first), texts
    pa.default_memory_pool().release_unused()  # a worker goes on to other tasks


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(1 << bits, _BASE), np.full(1 << bits, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits; a one-to-one mapping."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes], table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of all texts in order, and the number of words of each text.

    ``table`` comes from :func:`lower_words`. A word's hash depends on its bytes alone.
    """
    data = np.frombuffer(b" " + b" ".join(t.translate(table) for t in texts) + b" ", np.uint8)
    solid = data != 32
    edges = np.flatnonzero(solid[1:] != solid[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    stops = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, stops, "right"), prepend=0) if len(texts) else np.zeros(0, np.int64)
    out = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), 1 << 14):  # few words at once, whose bytes fit into the processor's cache
        a, b = starts[i : i + (1 << 14)], ends[i : i + (1 << 14)]
        part = data[a[0] : b[-1]].astype(np.uint64) + np.uint64(1)
        up, down = _powers(max(16, int(len(part)).bit_length()))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * up[: len(part)])])
        out[i : i + (1 << 14)] = (total[b - a[0]] - total[a - a[0]]) * down[a - a[0]]
    return mix(out), counts


def row_starts(counts: np.ndarray) -> np.ndarray:
    """Where each row's items begin in the concatenation, with the total at the end."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def free_name(df: DataFrame, name: str) -> str:
    """A name for a working column that no column of ``df`` has, however its letters are cased."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
