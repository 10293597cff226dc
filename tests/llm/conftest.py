"""Small made-up tables for the corpus operators."""

from __future__ import annotations

import os
import random

import pytest

from tests.conftest import spark


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(words: int, seed: int) -> str:
    """Made-up text of short syllable words in lines."""
    rng = random.Random(seed)
    text = ["".join(rng.choice(["ba", "lo", "ti", "re", "nu", "é"]) for _ in range(rng.randint(1, 4))) for _ in range(words)]
    return " ".join(w + (".\n" if rng.random() < 0.05 else "") for w in text)


@pytest.fixture(scope="session")
def documents(spark):
    """Texts with copies, near copies, shared passages, odd white space, nulls and extra columns."""
    base, passage = prose(300, 1), prose(90, 2)
    words = base.split(" ")
    texts = [
        None, "", "  \t ", "word", "two words", "Two WORDS", "\n\n", "a  b \x1c c\x85 d", "<|endoftext|> x <|endoftext|>", "aaaa" * 400,
        base, base, base.upper(), " ".join(words[:290]), " ".join(words[20:]), " ".join([*words[:150], "new", *words[150:]]),
        prose(40, 3) + passage + prose(50, 4), prose(400, 5) + passage, passage, prose(5000, 6), "日本語 テキスト。", "😀 " * 300,
    ] + [prose(60 + i, 100 + i) for i in range(20)]
    rows = [(i * 3, t, "x", i, b"y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, component int, buckets binary").repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")
