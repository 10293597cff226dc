"""Exact tokenizer output from remembered pieces of text.

A text may be cut before every single space between two solid characters without changing
its tokens: byte-level and word-level pre-tokenizers always start a new unit there. Most
of the pieces are words seen before, so a worker encodes each distinct piece once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import ChainMap
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

_CUT = re.compile(r"(?<=\S)(?= \S)")
#: Words, digits and runs of other signs, as word-level tokenizers with byte-pair merges cut them.
_UNITS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: What such tokenizers append to the last token of a unit.
_END = "</w>"
_BLANK, _LETTER, _NUMBER, _OTHER = range(4)
_SPACES, _NUMBERS = "\t\n\v\f\r \x85\xa0", "0123456789²³¹¼½¾"
#: For each Latin-1 sign its kind, and its lower case with every white space as a space.
_KIND = np.array([_BLANK if c in _SPACES else _NUMBER if c in _NUMBERS else _LETTER if c.isalpha() else _OTHER for c in map(chr, range(256))], np.uint8)
_LOWER = "".join(" " if c in _SPACES else c.lower() for c in map(chr, range(256))).encode("latin-1")


@lru_cache(maxsize=4)
def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition; one copy per Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
    return Tokenizer.from_str(definition)


def _cuts_words(definition: str) -> bool:
    """Whether a tokenizer lower-cases texts and cuts them into ``_UNITS``, each of which it merges by itself."""
    parts = json.loads(definition)
    normal, cuts = (parts["normalizer"] or {}).get("normalizers"), (parts["pre_tokenizer"] or {}).get("pretokenizers")
    spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    levels = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
    split = {"type": "Split", "pattern": {"Regex": _UNITS}, "behavior": "Removed", "invert": True}
    if normal != [{"type": "NFC"}, spaces, {"type": "Lowercase"}] or cuts != [split, levels] or any(t["normalized"] for t in parts["added_tokens"]):
        return False
    return all(sign + _END in parts["model"]["vocab"] for sign in ByteLevel.alphabet())


def _part_units(texts: list[bytes]) -> list[str]:
    """Latin-1 texts in lower case with a space between any two of their ``_UNITS``."""
    data = np.frombuffer(b"\n".join(t.translate(_LOWER) for t in texts) + b"\n\n\n", np.uint8)
    kind = _KIND[data]
    # Whether a unit ends at a sign and the next one follows at once.
    cut = ((kind[1:] != kind[:-1]) | (kind[1:] == _NUMBER)) & (kind[1:] != _BLANK) & (kind[:-1] != _BLANK)
    quotes = np.flatnonzero(data[:-3] == ord("'"))
    quotes = quotes[(kind[quotes - 1] != _OTHER) | (quotes == 0)]
    after, second = data[quotes + 1], data[quotes + 2]
    one = np.isin(after, list(b"stmd"))
    two = (np.isin(after, list(b"rv")) & (second == ord("e"))) | ((after == ord("l")) & (second == ord("l")))
    cut[quotes[one | two]] = False
    for ends in (quotes[one] + 1, quotes[two] + 2):
        cut[ends] = (kind[ends] != _BLANK) & (kind[ends + 1] != _BLANK)
    places = np.flatnonzero(cut) + 1
    out = np.full(len(data) + len(places), ord(" "), np.uint8)
    solid = np.ones(len(out), bool)
    solid[places + np.arange(len(places))] = False
    out[solid] = data
    return out.tobytes().decode("latin-1").split("\n")[: len(texts)]


class Units:
    """Token ids of whole texts, as bytes of 32-bit numbers, put together from units that are merged once each.

    A text of Latin-1 signs has no combining marks and is cut where the tokenizer cuts it, so
    its ids are those of its units in a row. Other texts are cut into pieces first, most of
    which are Latin-1 again. Texts of a tokenizer that cuts otherwise are put together from
    pieces. At ``limit`` remembered units all are forgotten, which bounds the memory.
    """

    def __init__(self, definition: str, limit: int = 1 << 19):
        self.tokenizer, self.cuts_words, self.limit = load_tokenizer(definition), _cuts_words(definition), limit
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
        self.pieces = Pieces(lambda pieces: self._by_units(pieces, self._whole))
        self.merged: dict[str, bytes] = {}
        if self.cuts_words:
            self.merger = Tokenizer(self.tokenizer.model)
            self.merger.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
            vocabulary = self.tokenizer.get_vocab()
            self.last = np.zeros(max(vocabulary.values()) + 1, bool)
            self.last[[i for token, i in vocabulary.items() if token.endswith(_END)]] = True

    def _whole(self, pieces: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _merge(self, units: list[str]) -> None:
        """Learn the ids of units, many in one run of the tokenizer's merges; the last id of each unit is marked as an end."""
        lines = [" ".join(units[i : i + 100]) for i in range(0, len(units), 100)]
        ids = array("I", chain.from_iterable(e.ids for e in self.merger.encode_batch_fast(lines, add_special_tokens=False)))
        data, ends = ids.tobytes(), (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
        self.merged.update(zip(units, map(data.__getitem__, map(slice, [0, *ends], ends)), strict=True))

    def _latin(self, text: str) -> bytes | None:
        try:
            return None if self.special.search(text) else text.encode("latin-1")
        except UnicodeEncodeError:
            return None

    def _by_units(self, texts: list[str], encode: Callable[[list[str]], Iterable[bytes]]) -> list[bytes]:
        """The ids of texts from their units; ``encode`` makes those of texts that can't be cut."""
        if not self.cuts_words:
            return list(encode(texts))
        latin = [self._latin(t) for t in texts]
        if len(self.merged) > self.limit:
            self.merged.clear()
        rows = [t.split(" ") for t in _part_units([t for t in latin if t is not None])]
        self._merge(list(set().union(*rows).difference(self.merged, [""])))
        units = iter([b"".join(map(self.merged.get, row, repeat(b""))) for row in rows])  # nothing stands between two spaces
        others = iter(encode([t for t, known in zip(texts, latin, strict=True) if known is None]))
        return [next(others if known is None else units) for known in latin]

    def __call__(self, texts: list[str]) -> list[bytes]:
        return self._by_units(texts, lambda others: map(b"".join, self.pieces.values(others)))


class Pieces:
    """Values of pieces, such as ids or counts, made by ``encode`` once and then looked up.

    ``known`` maps pieces that follow a space, without that space, to values known ahead.
    At ``limit`` remembered pieces the rest is forgotten, which bounds the memory.
    """

    def __init__(self, encode: Callable[[list[str]], list], known: dict | None = None, limit: int = 1 << 18):
        self.encode, self.known, self.limit = encode, known or {}, limit
        self.memory = dict(self.known)

    def _learn(self, pieces: set[str]) -> None:
        new = list(pieces)
        self.memory.update(zip(new, self.encode([" " + p for p in new]), strict=True))

    def values(self, texts: list[str]) -> list[list]:
        """The values of all pieces of each text, in order."""
        if len(self.memory) > self.limit:
            self.memory = dict(self.known)
        rows = [t.split(" ") for t in texts]
        new = set().union(*(r[1:] for r in rows)).difference(self.memory)
        odd = {p for p in new if not p or p.strip() != p}
        rest: set[str] = set()
        for i, row in enumerate(rows):
            # Runs of white space stay in one piece with the words around them. Such pieces
            # are never remembered, so each text that has one is found here again.
            if row[0][-1:].strip() == "" or (odd and not odd.isdisjoint(row)):
                first, *others = _CUT.split(texts[i])
                rows[i] = [first, *(p[1:] for p in others)]
                rest.update(rows[i][1:])
        spaced = [p for p in rest if not _solid(p)]
        self._learn((new - odd) | rest.difference(self.memory, spaced))
        heads = self.encode([r[0] for r in rows])
        found = ChainMap(self.memory, dict(zip(spaced, self.encode([" " + p for p in spaced]), strict=True))) if spaced else self.memory
        return [[head, *map(found.__getitem__, row[1:])] for head, row in zip(heads, rows, strict=True)]


def _solid(piece: str) -> bool:
    return piece != "" and not piece[0].isspace() and not piece[-1].isspace()
