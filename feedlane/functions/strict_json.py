"""JSON text that must be exactly one value.

Spark's parser stops after the first complete value and ignores what follows. Here the text
becomes the first element of a list that a marker closes: text after the value, or a second
value, moves or removes the marker. The marker is the text's own digest, which no text can
bring along.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _marker(text: Column) -> Column:
    return F.md5(text.cast("binary"))


def parse_list(text: Column) -> Column:
    """A VARIANT list whose first element (path ``$[0]``) is the value in ``text``; null if it doesn't parse."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), _marker(text), F.lit('"]')))


def is_single(parsed: Column, text: Column) -> Column:
    """Whether :func:`parse_list` found one value in ``text`` and nothing after it; false for null."""
    second = F.try_variant_get(parsed, "$[1]", "string") == _marker(text)
    return F.coalesce(second & F.variant_get(parsed, "$[2]", "variant").isNull(), F.lit(False))


def parse_single(text: Column) -> Column:
    """The one JSON value in ``text`` as VARIANT; null for anything else."""
    parsed = parse_list(text)
    return F.when(is_single(parsed, text), F.variant_get(parsed, "$[0]", "variant"))
