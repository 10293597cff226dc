"""Chat formatting on token level: reserved ids mark the turns, text can never forge them."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlane.llm.texts import text_slices
from feedlane.llm.token_pieces import load_tokenizer

#: Strings of the reserved ids, in the order of these ids, which follow the vocabulary.
CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")


def escape(text: str) -> str:
    """Put a backslash into each ``<|``, so no control string is left; reversible."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_conversations(df: DataFrame, tokenizer_file: str, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learn: str = "assistant") -> DataFrame:
    """Token ids and loss masks of all turns, ready to be joined in order.

    Returns one row per turn: ``conv_id``, ``position`` (from 0), ``start`` (ids of the
    conversation before this turn), ``input_ids`` and ``loss_mask``. A turn is start id,
    role, separator id, text, end id. Role and text are escaped and encoded apart, so ids
    never merge across their borders. The mask is 1 on the text of ``learn`` turns alone.

    Turns are ordered by ``turn``, then role and text; nulls come first and repeated rows
    all count. A null role or text is empty. Other columns are ignored. The tokenizer must
    restore any text from its ids, as byte-level ones do.
    """
    definition, id_type = Path(tokenizer_file).read_text(encoding="utf-8"), df.schema[conv_id].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition)
        first = tokenizer.get_vocab_size()
        for batch, texts in text_slices(batches, "text"):
            roles = [r or "" for r in batch.column(2).to_pylist()]
            parts = [escape(p) for pair in zip(roles, map(bytes.decode, texts), strict=True) for p in pair]
            encoded = [e.ids for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
            rows = [[first, *a, first + 1, *b, first + 2] for a, b in zip(encoded[::2], encoded[1::2], strict=True)]
            # +1 where a learnt text begins and -1 where it ends: the prefix sum is the mask.
            ends = np.cumsum([0, *map(len, rows)])
            step = np.zeros(ends[-1] + 1, np.int8)
            learnt = np.array([r == learn for r in roles])
            np.add.at(step, (ends[:-1] + [len(a) + 2 for a in encoded[::2]])[learnt], 1)
            np.add.at(step, (ends[1:] - 1)[learnt], -1)
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rows), pa.int32()))
            mask = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.cumsum(step, dtype=np.int8)[:-1]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), ids, mask, pa.array(roles), batch.column(3)], ["conv_id", "turn", "input_ids", "loss_mask", "role", "text"])

    turns = df.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    turn_type = turns.schema["turn"].dataType.simpleString()
    encoded = turns.mapInArrow(encode, f"conv_id {id_type}, turn {turn_type}, input_ids array<int>, loss_mask array<tinyint>, role string, text string")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.sum(F.size("input_ids")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return encoded.select("conv_id", (F.row_number().over(order) - 1).cast("long").alias("position"), F.coalesce(before, F.lit(0)).alias("start"), "input_ids", "loss_mask")


def read_back(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode formatted conversations and summarise what they say, one row per conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line end, text, line end of
    each turn), ``loss_chars`` and ``loss_sha256`` (all text under the mask) and
    ``formatted_chars`` (with control strings and escapes). Turns are read one after
    another, so a conversation of any length takes no more memory than a batch.
    """
    definition, id_type = Path(tokenizer_file).read_text(encoding="utf-8"), formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition)
        first, now = tokenizer.get_vocab_size(), None
        out: list[tuple] = []
        for batch in batches:
            kind = batch.column(0).type
            for conv, ids, mask in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                ids, mask = np.array(ids.values), np.array(mask.values, bool)
                if now is None or conv != now[0]:
                    out += [now] if now else []
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                start, middle, end = np.flatnonzero(ids >= first)
                role, text, learnt = tokenizer.decode_batch([ids[start + 1 : middle].tolist(), ids[middle + 1 : end].tolist(), ids[mask].tolist()], skip_special_tokens=False)
                now[1] += 1
                now[2].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                now[3] += len(unescape(learnt))
                now[4].update(unescape(learnt).encode())
                now[5] += len(role) + len(text) + sum(map(len, CONTROLS))
            if out:
                yield _summary(out, kind, names)
                out = []
        if now:
            yield _summary([now], kind, names)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "input_ids", "loss_mask")
    return ordered.mapInArrow(read, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _summary(rows: list[list], kind: pa.DataType, names: list[str]) -> pa.RecordBatch:
    columns = [[r[k].hexdigest() if k in (2, 4) else r[k] for r in rows] for k in range(6)]
    types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
