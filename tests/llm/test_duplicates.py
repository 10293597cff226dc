"""Near-duplicates, repeated passages and benchmark overlap against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from corpus_pipeline import drop_repeated_passages
from feedlane.llm.components import connected_components
from feedlane.llm.decontamination import decontaminate, words_of
from feedlane.llm.near_duplicates import near_duplicates, super_min_hash
from feedlane.llm.repeated_passages import WORD, remove_repeated_words, remove_repeats
from feedlane.llm.suffix_array import permuted_common_prefixes, repeated_starts, suffix_array
from tests.llm.conftest import prose


def test_components(spark):
    edges = [(1, 2), (2, 3), (5, 4), (9, 9), (3, 1), (7, 5), (None, 3)] + [(100 + i, 101 + i) for i in range(40)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 7: 4, 9: 9} | {100 + i: 100 for i in range(41)}


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    items = rng.integers(0, 2**63, 300).astype(np.uint64)
    pair = np.concatenate([items[:200], items[100:]])
    a, b, none = super_min_hash(pair, np.array([200, 200, 0]), 512)
    assert abs((a == b).mean() - 1 / 3) < 0.08
    assert (none == np.iinfo(np.uint32).max).all()


def test_near_duplicates_equal_all_pairs(documents, empty):
    for width in (2, 5):
        sets = {}
        for r in documents.collect():
            words = bytes(b + 32 if 65 <= b <= 90 else b for b in (r["text"] or "").encode()).split()
            n = min(width, len(words))
            sets[r["doc_id"]] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()
        group = {i: i for i in sets}
        for _ in sets:
            for i, a in sets.items():
                for j, b in sets.items():
                    if a and 100 * len(a & b) >= 80 * len(a | b):
                        group[i] = group[j] = min(group[i], group[j])
        got = near_duplicates(documents, width=width, block_items=400).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
        assert len(set(group.values())) < len(group) - 3
    assert near_duplicates(empty).count() == 0


def test_suffix_arrays_equal_sorting():
    rng = random.Random(1)
    for _ in range(300):
        letters = rng.choice([b"ab", b"abc", b"a", b"abcdefgh"])
        text = bytes(rng.choice(letters) for _ in range(rng.randint(1, 60)))
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data, 1000)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        before, shared = permuted_common_prefixes(data, order)
        for a, b in zip(order[1:], order[:-1], strict=True):
            n = next((k for k in range(len(text)) if max(a, b) + k >= len(text) or text[a + k] != text[b + k]), len(text))
            assert before[a] == b and shared[a] == n
        texts, length = [text[i : i + 20] for i in range(0, len(text), 20)], rng.randint(2, 9)
        seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
        assert [r.tolist() for r in repeated_starts(texts, length)] == [[i for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1] for t in texts]


def test_repeats_equal_counting_all_strings(documents, empty):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in documents.collect()}
    seen = Counter(t[i : i + 400] for t in texts.values() for i in range(len(t) - 399))
    for block in (1, 5000, 1 << 20):  # all strings hashed, some arrays, arrays alone
        got = {r["doc_id"]: r for r in remove_repeats(documents, block=block).collect()}
        assert set(got) == set(texts)
        for key, t in texts.items():
            gone = bytearray(len(t))
            for i in range(len(t) - 399):
                if seen[t[i : i + 400]] > 1:
                    gone[i : i + 400] = b"\1" * 400
            row = got[key]
            assert (row["n_bytes"], row["n_removed"]) == (len(t), sum(gone))
            assert bytes(row["kept"]) == bytes(b for b, g in zip(t, gone, strict=True) if not g)
            assert row["n_spans"] == (b"\0" + gone).count(b"\0\1")
        assert sum(r["n_removed"] > 0 for r in got.values()) > 5
    assert remove_repeats(empty).count() == 0


def test_repeated_words_equal_counting_all_windows(documents, empty):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in documents.collect()}
    words = {key: WORD.findall(t) for key, t in texts.items()}
    seen = Counter(tuple(w[i : i + 51]) for w in words.values() for i in range(len(w) - 50))
    for block in (1, 1 << 20):
        got = {r["doc_id"]: r for r in remove_repeated_words(documents, block=block).collect()}
        assert set(got) == set(texts)
        for key, w in words.items():
            gone = {i + k for i in range(len(w) - 50) if seen[tuple(w[i : i + 51])] > 1 for k in range(51)}
            assert WORD.findall(bytes(got[key]["kept"])) == [x for i, x in enumerate(w) if i not in gone]
            assert got[key]["n_removed"] == len(texts[key]) - len(got[key]["kept"])
        assert sum(r["n_removed"] > 0 for r in got.values()) > 5
    assert remove_repeated_words(empty).count() == 0


def test_pipeline_cuts_passages_of_more_than_50_words(spark):
    # Made-up words; both passages are shorter than 400 bytes.
    long, short = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("é", 51), ("b", 50)))
    rest = [prose(80, 900 + i).strip() for i in range(4)]
    rows = [(0, f"{rest[0]}\n{long}\n{rest[1]}"), (1, f"{rest[2]} {long}"), (2, f"{rest[3]}\n{short}"), (3, short), (4, long + "\n"), (5, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    got = {r["doc_id"]: r["text"] for r in drop_repeated_passages(spark, docs, "").collect()}
    assert got == {0: f"{rest[0]}\n\n{rest[1]}", 1: rest[2] + " ", 2: rows[2][1], 3: short, 5: None}


def test_decontamination_equals_brute_force(spark, documents, empty):
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    long = next(t for t in texts.values() if t and len(t) > 9000).split()
    items = [(1, " ".join(long[100:130])), (2, "Two, words"), (3, None), (4, "!?"), (None, "word"), (5, "never seen here " * 9), (1, " ".join(long[100:130])), (6, " ".join(long[120:150]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = words_of((text or "").encode())
        if item is not None and words:
            for i in range(max(len(words) - 13, 0) + 1):
                windows.setdefault(tuple(words[i : i + 13]), set()).add(item)
    for block_bytes in (1, 1 << 20):
        for r in decontaminate(documents, benchmark, block_bytes=block_bytes).collect():
            words, hit, found = words_of((texts[r["doc_id"]] or "").encode()), set(), set()
            for window, owners in windows.items():
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i : i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        found |= owners
            assert (r["n_words"], r["n_hit"], set(r["items"])) == (len(words), len(hit), found)
            assert r["contaminated"] == (bool(hit) and 20 * len(hit) >= len(words))
    assert decontaminate(documents, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert decontaminate(empty, benchmark).count() == 0
