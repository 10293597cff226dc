"""Tokens and hashed buckets, checked against a plain-Python hash and brute force."""

from __future__ import annotations

import math
import struct
from collections import Counter

from pyspark.sql import functions as F

from feedlane.functions.text import bucket, tokenize
from feedlane.plans import text as plans
from tests.conftest import data_dir


def legacy_murmur3(data: bytes, seed: int = 42) -> int:
    """32-bit Murmur3 where each trailing byte is sign-extended and mixed as its own block."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def mix(h, k):
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        return (h * 5 + 0xE6546B64) & mask

    h = seed
    full = len(data) - len(data) % 4
    for i in range(0, full, 4):
        h = mix(h, struct.unpack("<I", data[i : i + 4])[0])
    for b in data[full:]:
        h = mix(h, (b - 256 if b > 127 else b) & mask)
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def py_tokens(text):
    if text is None:
        return None
    low = text.lower()
    trimmed = low.rstrip(" \t\n\x0b\f\r")
    if text and not trimmed:
        return []
    out, cur = [], ""
    for ch in trimmed:
        if ch in " \t\n\x0b\f\r":
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    return out


def test_bucket_check_values(spark):
    expected = {"hi": 0, "love": 0, "满减": 0, "i": 9, "java": 7, "信用卡": 2, "": 12}
    df = spark.createDataFrame([(t,) for t in expected], "t string")
    got = {r["t"]: r["b"] for r in df.select("t", bucket(F.col("t"), 20).alias("b")).collect()}
    assert got == expected
    for term, b in expected.items():
        assert legacy_murmur3(term.encode()) % 20 == b


def test_tokenizer_edge_cases(spark):
    cases = ["A  b ", " a", "", " ", "a b", "X\tY\nZ\r\n", "ΣΑΣ end", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "i int, t string")
    got = {r["i"]: r["tokens"] for r in df.select("i", tokenize(F.col("t")).alias("tokens")).collect()}
    assert got[0] == ["a", "", "b"]
    assert got[1] == ["", "a"]
    assert got[2] == [""]
    assert got[3] == []
    assert got[4] == ["a b"]
    assert got[7] is None
    for i, t in enumerate(cases):
        assert got[i] == py_tokens(t)


def test_tf_idf_against_brute_force(spark):
    path = data_dir("odd")
    rows = spark.read.parquet(f"{path}/crawl_coupons.parquet").select("_id", "description").collect()
    docs = {r["_id"]: py_tokens(r["description"]) for r in rows if r["description"] is not None}
    tf = {}
    for doc, toks in docs.items():
        for b, n in Counter(legacy_murmur3(t.encode()) % 20 for t in toks).items():
            tf[(doc, b)] = float(n)
    got_tf = {(r["_id"], r["bucket"]): r["tf"] for r in plans.hashing_tf(spark, path).collect()}
    assert got_tf == tf
    n = len(docs)
    df = Counter(b for (_, b) in tf)
    idf = {b: math.log((n + 1) / (df.get(b, 0) + 1)) for b in range(20)}
    got_idf = {r["bucket"]: (r["doc_freq"], r["idf"]) for r in plans.idf_fit(spark, path).collect()}
    assert sorted(got_idf) == list(range(20))
    for b in range(20):
        assert got_idf[b][0] == df.get(b, 0)
        assert math.isclose(got_idf[b][1], idf[b], rel_tol=1e-12)
    got = {(r["_id"], r["bucket"]): r["tfidf"] for r in plans.tfidf(spark, path).collect()}
    assert got.keys() == tf.keys()
    for key, v in tf.items():
        assert math.isclose(got[key], v * idf[key[1]], rel_tol=1e-12, abs_tol=1e-15)
