"""Periodic runs and Merkle manifests against plain definitions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlane.llm.merkle import fold_proof, merkle_manifest, row_digest
from feedlane.llm.periodic_runs import find_runs, lyndon_lengths, periodic_runs


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    found, size = [], len(words)
    for period in range(1, size // 2 + 1):
        start = 0
        while start + period < size:
            end = start
            while end + period < size and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start : start + length]
            if length >= max(least, 2 * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_lengths_equal_comparing_suffixes():
    rng = random.Random(5)
    for _ in range(500):
        word = [rng.randint(1, rng.choice([1, 2, 4])) for _ in range(rng.randint(1, 40))]
        ranks = [sorted(set(word)).index(x) + 1 for x in word]
        want = [next((j for j in range(i + 1, len(word)) if word[j:] < word[i:]), len(word)) - i for i in range(len(word))]
        assert lyndon_lengths([0, *ranks, 0])[1:-1] == want


def test_runs_equal_trying_every_period():
    rng = random.Random(6)
    for _ in range(400):
        least, texts = rng.choice([2, 3, 5, 12]), []
        for _ in range(rng.randint(1, 4)):
            base = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 30))]
            texts.append(base + base[: rng.randint(0, len(base))] * rng.randint(0, 4) + base[:3])
        starts = np.cumsum([0, *map(len, texts)])
        want = [(a + at, length, period) for at, t in zip(starts, texts) for a, length, period in plain_runs(t, least)]
        got = find_runs(np.array(sum(texts, []), np.uint64), np.array([len(t) for t in texts]), least)
        assert [tuple(r) for r in got.tolist()] == want


def test_periodic_runs_of_texts(spark, documents, empty):
    words = "one two  three\tfour five ".split(" ")
    rows = [(1000, "start " + " ".join(words) * 5 + " end", "z"), (1001, "ha " * 30_000, "z"), (1001, "ha " * 30_000, "z"), (1002, "a b " * 6 + "b a " * 6, None)]
    made = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    table = documents.select("doc_id", "text", F.lit("x").alias("runs")).unionByName(made)
    texts = {r["doc_id"]: r["text"] for r in table.collect()}
    got = periodic_runs(table).collect()
    assert len(got) == table.count()
    for r in got:
        found = (texts[r["doc_id"]] or "").encode().split()
        want = plain_runs(found, 12) if r["doc_id"] != 1001 else [(0, 30_000, 1)]
        drop = {i for a, length, period in want for i in range(a + period, a + length)}
        assert [tuple(x) for x in r["runs"]] == want
        assert r["n_words"] == len(found)
        assert r["collapsed"].encode() == b" ".join(w for i, w in enumerate(found) if i not in drop)
    assert periodic_runs(empty).count() == 0


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a tree and the siblings of each leaf on the way to it."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            proofs[leaf] += [nodes[j] for j in range(i - i % 16, min(i - i % 16 + 16, len(nodes))) if j != i]
        nodes, at = [hashlib.sha256("".join(nodes[i : i + 16]).encode()).hexdigest() for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "": 17, "é": 1, "Z": 700, "z": 256}, {f"s{i}": 1 + i % 3 for i in range(300)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(1000 * k + i, source, None if i % 7 == 0 else f"Text {i} é") for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    leaves = table.withColumn("digest", row_digest("doc_id", "source", "text")).withColumn("other", F.sha2("digest", 256))
    got = merkle_manifest(leaves).withColumn("again", fold_proof(F.col("digest"), F.col("proof"), F.col("path")))
    got = got.withColumn("wrong", fold_proof(F.col("other"), F.col("proof"), F.col("path"))).collect()
    by_source: dict = {}
    for doc_id, source, text in sorted(rows):
        parts = [f"{len(v.encode())}:{v}" if v is not None else "-" for v in (str(doc_id), source, text)]
        by_source.setdefault(source, []).append((doc_id, hashlib.sha256("".join(parts).encode()).hexdigest()))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([d for _, d in by_source[s]]) for s in names]
    root, last = plain_tree([t[0] for t in trees])
    want = {i: (d, subroot, root, "".join(p + rest)) for s, (subroot, proofs), rest in zip(names, trees, last) for (i, d), p in zip(by_source[s], proofs)}
    assert {r["doc_id"]: (r["digest"], r["subroot"], r["root"], r["proof"].decode()) for r in got} == want
    assert len(got) == len(rows)
    assert all(r["again"] == r["root"] != r["wrong"] for r in got)


def test_manifest_of_nothing(spark):
    assert merkle_manifest(spark.createDataFrame([], "doc_id long, source string, digest string")).count() == 0
