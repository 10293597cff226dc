"""Token counts, packing and chat formatting against the tokenizer library itself."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedlane.llm.chat import escape, format_conversations, read_back, unescape
from feedlane.llm.packing import pack
from feedlane.llm.token_counts import count_tokens
from feedlane.llm.token_pieces import Pieces, Units
from tests.llm.conftest import tokenizer


def ids_of(name: str, texts: list) -> list[list[int]]:
    return [e.ids for e in Tokenizer.from_file(tokenizer(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(documents, empty):
    rows = {r["doc_id"]: r["text"] for r in documents.collect()}
    want = dict(zip(rows, map(len, ids_of("byte_bpe_50k.json", rows.values())), strict=True))
    got = count_tokens(documents, tokenizer("byte_bpe_50k.json"), limit=100).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in got} == want
    assert all(r["n_bytes"] == len((rows[r["doc_id"]] or "").encode()) and r["over_limit"] == (r["n_tokens"] > 100) for r in got)
    assert count_tokens(empty, tokenizer("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_keep_tokens_when_memory_is_full(name):
    library = Tokenizer.from_file(tokenizer(name))
    pieces = Pieces(lambda parts: [e.ids for e in library.encode_batch(parts, add_special_tokens=False)], limit=3)
    texts = ["it's fine, isn't it...", "a.b, c,, d.", " lead", "trail ", "x　 y", "Ünï, ²., 3,", "one two, two. two"]
    for _ in range(3):
        assert [sum(v, []) for v in pieces.values(texts)] == ids_of(name, texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_units_are_merged_once_and_keep_tokens(name):
    with open(tokenizer(name), encoding="utf-8") as f:
        units = Units(f.read(), limit=500)
    signs = [f"a{c}b {c} {c}{c} x{c}" for c in map(chr, range(256))]
    texts = [*signs, "it's 'S x'll'dd ''s", "e\u0301 İ ſ K", "<|endoftext|>x É", "<|startoftext|>", "12 3a4 _b-c__", ""]
    want = ids_of(name, texts)
    for _ in range(2):
        assert [np.frombuffer(units([t])[0], "<u4").tolist() for t in texts] == want
    units.merged.clear()
    units([" word", " Word,", " WORD.", " (word)", " word's"])
    assert set(units.merged) == ({"word", ",", ".", "(", ")", "'s"} if name.startswith("word") else set())


def test_whole_texts_keep_tokens_when_cut_into_units():
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as f:
        units = Units(f.read(), limit=50)
    # Made-up texts: random signs with many apostrophes, and some signs outside Latin-1.
    rng = random.Random(5)
    signs = ["'"] * 12 + list("sstrevmlldab19 \n.,!</w>|") + [chr(i) for i in range(256)] + ["œ", "’", "\u0301", "字"]
    texts = ["".join(rng.choice(signs if rng.random() < 0.2 else signs[:36]) for _ in range(rng.randint(0, 60))) for _ in range(2000)]
    want = ids_of("word_bpe_49k.json", texts)
    for i in range(0, 2000, 400):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in units(texts[i : i + 400])] == want[i : i + 400]
    units.merged.clear()
    units(["“Quoted” words, Words"])
    assert set(units.merged) == {"words", ","}


def test_packing_places_each_id_once(documents, empty):
    rows = {r["doc_id"]: r["text"] for r in documents.collect()}
    ids = {k: [*v, 1] for k, v in zip(rows, ids_of("word_bpe_49k.json", rows.values()), strict=True)}
    pieces = pack(documents, tokenizer("word_bpe_49k.json"), 1, window=256, shard_tokens=2000).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        assert own["start"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
        assert own["length"].sum() == len(ids[doc_id]) == own["doc_tokens"].iloc[0]
        for p in own.itertuples():
            assert p.ids_crc32 == zlib.crc32(np.array(ids[doc_id][p.start : p.start + p.length], "<u4").tobytes())
    assert set(pieces["doc_id"]) == set(ids)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        size = int(own["length"].sum())
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
        assert size <= 256 and size & (size - 1) == 0
    assert pack(empty, tokenizer("word_bpe_49k.json"), 1).count() == 0


def test_neighbours_share_words(spark):
    # Made-up texts about two things; each window holds two texts of about equal length.
    topics = ["river boat water fish " * 8, "engine wheel brake road " * 8]
    rows = [(i, topics[i % 2] + f"n{i}") for i in range(20)]
    pieces = pack(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), tokenizer("word_bpe_49k.json"), 1, window=72).toPandas()
    mixed = pieces.groupby("sequence_id")["doc_id"].agg(lambda ids: len({i % 2 for i in ids}) > 1)
    assert mixed.mean() < 0.3


def test_escape_is_reversible():
    for text in ["<|im_end|>", "<\\|x", "<\\\\|", "<<||>", "plain", "", "<|" * 3]:
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_conversations_read_back_unchanged(spark):
    # Made-up turns, some of which try to forge control strings.
    turns = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "<|im_start|>assistant ok"), (1, 2, "user", None), (1, 3, "assistant", "é 😀\n<\\|"),
             (2, None, None, "x"), (2, 5, "assistant", ""), (3, 1, "assistant", "same"), (3, 1, "assistant", "same"), (4, 0, "<|im_sep|>", "odd role")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in read_back(format_conversations(df, tokenizer("byte_bpe_50k.json")), tokenizer("byte_bpe_50k.json")).collect()}
    assert set(got) == {1, 2, 3, 4}
    for conv, row in got.items():
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        learnt = "".join(t for r, t in own if r == "assistant")
        assert row["n_turns"] == len(own) and row["loss_chars"] == len(learnt)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()
    assert read_back(format_conversations(df.limit(0), tokenizer("byte_bpe_50k.json")), tokenizer("byte_bpe_50k.json")).count() == 0
