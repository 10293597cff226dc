"""Token counts of whole texts, mostly without running the tokenizer's merges."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlane.llm.texts import text_slices
from feedlane.llm.token_pieces import Pieces, load_tokenizer


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary strings that encode alone as exactly their own token.

    A string in the vocabulary isn't enough: merges may never reach it. So each string is
    encoded once, and only those that give back one token are kept.
    """
    ids = sorted(tokenizer.get_vocab().values())
    strings = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s for i, s, e in zip(ids, strings, encoded, strict=True) if e.ids == [i]]


@lru_cache(maxsize=2)
def _counter(definition: str, words: frozenset[str]) -> Pieces:
    tokenizer = load_tokenizer(definition)

    def merge(pieces: list[str]) -> list[int]:
        return [len(e.ids) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    return Pieces(merge, dict.fromkeys(words, 1))


def count_tokens(df: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", limit: int = 1024) -> DataFrame:
    """Count the tokens of each whole text as the tokenizer in ``tokenizer_file`` gives them.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens). No begin, end or other special tokens are added; special strings
    inside a text count as the tokenizer's default treats them. Words that are proven to be
    whole tokens are counted by lookup, and only the rest is merged.

    A null or empty text has no bytes and no tokens. Repeated rows are counted each; other
    columns are ignored, whatever their names.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    words = frozenset(s[1:] for s in whole_tokens(load_tokenizer(definition)) if s[:1] == " " and s[1:].strip() == s[1:] != "")
    id_type = df.schema[doc_id].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition, words)
        for batch, texts in text_slices(batches, text):
            counts = [sum(row) for row in counter.values([t.decode() for t in texts])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    columns = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias(text))
    return columns.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
