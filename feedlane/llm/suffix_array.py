"""Suffix arrays by induced sorting, and permuted common prefixes, in numpy.

Order is exact for the first ``depth`` bytes of every suffix; suffixes that agree on these
stand together in any order.
"""

from __future__ import annotations

import numpy as np

#: Ends a text inside a concatenation; neither this byte nor 0xFF occurs in UTF-8.
SEPARATOR = 0xFE


def smaller_suffixes(data: np.ndarray) -> np.ndarray:
    """For each suffix, whether it is smaller than the one that starts a byte later."""
    step = np.diff(data.astype(np.int16), append=-1)  # the end counts as the least byte
    at = np.where(step != 0, np.arange(len(data)), len(data) - 1)
    return step[np.minimum.accumulate(at[::-1])[::-1]] > 0


def _rank(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of rows, compared by the first key, then the second, and so on."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for k in keys:
        new[1:] |= k[order[1:]] != k[order[:-1]]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def _sort_names(names: np.ndarray, covered: int, depth: int) -> np.ndarray:
    """Ranks of the suffixes of a string of names; pairs of names are named recursively."""
    if covered >= depth or names.max() + 1 == len(names):
        return names
    span = covered // 2  # each name stands for two bytes at least
    after = np.concatenate([names[span:] + 1, np.zeros(min(span, len(names)), np.int64)])
    return _sort_names(_rank(names, after), covered * 2, depth)


def sort_leftmost(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """The leftmost-smaller positions ``starts``, ordered by the suffixes that begin there."""
    ends = np.append(starts[1:], len(data) - 1)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    names, active, offset = np.zeros(len(starts), np.int64), np.arange(len(starts)), 0
    while len(active) and offset < depth:
        # Eight bytes of each substring as one number. What follows a substring's end is set
        # to 0xFF: at that place a substring that goes on falls, so it is the smaller one.
        # Nothing follows the last substring, which makes it the smallest.
        filler = np.where(active == len(starts) - 1, 0, 0xFF)
        key = np.zeros(len(active), np.uint64)
        at, end = starts[active] + offset, ends[active]
        for k in range(8):
            key = key << np.uint64(8) | np.where(at + k <= end, padded[np.minimum(at + k, len(data))], filler).astype(np.uint64)
        full = np.full(len(starts), np.iinfo(np.uint64).max)
        full[-1] = 0
        full[active] = key
        names = _rank(names, full)
        active, offset = active[at + 8 <= end], offset + 8
    return starts[np.argsort(_sort_names(names, 2, depth), kind="stable")]


def _push(data: np.ndarray, found: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append positions to the buckets of their bytes, in the given order."""
    values = data[found]
    order = np.argsort(values, kind="stable")
    found, values = found[order], values[order]
    cuts = np.flatnonzero(np.diff(values)) + 1
    for part in np.split(found, cuts):
        if len(part):
            buckets[data[part[0]]].append(part)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``data`` in order, by induced sorting.

    Only leftmost-smaller suffixes are sorted themselves. One pass from the least byte on
    places every larger suffix behind the one it leads to, one pass back places the
    smaller ones. Each pass handles a bucket of equal first bytes at a time.
    """
    smaller = smaller_suffixes(data)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    seeds: list[list[np.ndarray]] = [[] for _ in range(256)]
    if len(leftmost):
        _push(data, sort_leftmost(data, leftmost, depth), seeds)

    def spread(buckets: list[list[np.ndarray]], byte: int, others: list[np.ndarray], small: bool) -> None:
        """Place what stands before the members of one bucket; ``others`` come after them."""
        done = 0
        while True:
            while done < len(buckets[byte]):
                batch = buckets[byte][done:]
                done = len(buckets[byte])
                before = np.concatenate(batch) - 1
                before = before[before >= 0]
                _push(data, before[smaller[before] == small], buckets)
            if not others:
                return
            before = np.concatenate(others) - 1
            before, others = before[before >= 0], []
            _push(data, before[smaller[before] == small], buckets)

    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger[data[-1]].append(np.array([len(data) - 1]))
    for byte in range(256):
        spread(larger, byte, seeds[byte], False)
    small: list[list[np.ndarray]] = [[] for _ in range(256)]
    for byte in range(255, -1, -1):
        spread(small, byte, [p[::-1] for p in larger[byte][::-1]], True)
    return np.concatenate([p for byte in range(256) for p in larger[byte] + [q[::-1] for q in small[byte][::-1]]])


def permuted_common_prefixes(data: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the suffix before it in ``order`` and how many bytes they share.

    When neighbours begin with the same byte and are neighbours again one byte later, the
    later pair shares one byte less. So only the first pair of each such chain is compared,
    8 bytes at a time.
    """
    size = len(data)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    first = np.ones(size, bool)
    first[1:] = (before[1:] != before[:-1] + 1) | (before[:-1] < 0) | (data[:-1] != data[before[:-1]])
    heads = np.flatnonzero(first)
    padded = np.concatenate([data, np.full(8, 0xFF, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    shared, active = np.zeros(len(heads), np.int64), np.flatnonzero(before[heads] >= 0)
    while len(active):
        a, b = heads[active] + shared[active], before[heads[active]] + shared[active]
        inside = np.maximum(a, b) < size
        same = words[np.minimum(a, size)] == words[np.minimum(b, size)]
        run = np.where(same.all(axis=1), 8, same.argmin(axis=1))
        run = np.where(inside, np.minimum(run, size - np.maximum(a, b)), 0)
        shared[active] += run
        active = active[run == 8]
    chain = np.cumsum(first) - 1
    return before, np.maximum(shared[chain] - (np.arange(size) - heads[chain]), 0)


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """The positions in each text whose next ``length`` bytes also start anywhere else."""
    data = np.frombuffer(b"".join(t + bytes([SEPARATOR]) for t in texts), np.uint8)
    before, shared = permuted_common_prefixes(data, suffix_array(data, length))
    found = np.flatnonzero(shared >= length)
    marked = np.zeros(len(data), bool)
    marked[found] = marked[before[found]] = True
    out, at = [], 0
    for t in texts:
        out.append(np.flatnonzero(marked[at : at + max(len(t) - length + 1, 0)]))
        at += len(t) + 1
    return out
