"""Typed records from JSON text, URL-encoded JSON and untyped text maps.

Typed extraction parses the JSON once into a VARIANT and checks each field's JSON type
before converting it, so a quoted number never becomes an integer, a number never becomes
a string and a fraction never becomes an integer. Field names match exactly. Text that is
not valid JSON, or not an object, gives null fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlane.functions.strict_json import is_single, parse_list, parse_single

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
STRING_LIST_TYPES = ("ARRAY<STRING>", "ARRAY<VOID>")
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# Strict JSON for the text-map reader: no single quotes, no NaN/Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_type(parsed: Column, path: str) -> Column:
    """JSON type name of the value at ``path`` ('STRING', 'BIGINT', 'ARRAY<STRING>', ...), null if absent."""
    return F.schema_of_variant(F.variant_get(parsed, path, "variant"))


def string_field(parsed: Column, path: str) -> Column:
    return F.when(json_type(parsed, path) == "STRING", F.variant_get(parsed, path, "string"))


def int_field(parsed: Column, path: str) -> Column:
    """A JSON integer (no fraction, no exponent) that fits 32 bits; otherwise null."""
    return F.when(json_type(parsed, path).isin(*INTEGER_TYPES), F.try_variant_get(parsed, path, "int"))


def bool_field(parsed: Column, path: str) -> Column:
    return F.when(json_type(parsed, path) == "BOOLEAN", F.variant_get(parsed, path, "boolean"))


def string_list_field(parsed: Column, path: str) -> Column:
    """A JSON list whose elements are strings (or null); an empty list stays empty."""
    return F.when(json_type(parsed, path).isin(*STRING_LIST_TYPES), F.variant_get(parsed, path, "array<string>"))


def shop_attributes(text: Column) -> Column:
    """``struct(tags array<string>, rank int, open boolean)`` from shop attribute JSON."""
    parsed = parse_single(text)
    return F.struct(
        string_list_field(parsed, "$.tags").alias("tags"),
        int_field(parsed, "$.rank").alias("rank"),
        bool_field(parsed, "$.open").alias("open"),
    )


def tracking_params(encoded: Column) -> Column:
    """``struct(ch string, pos int, tags array<string>)`` from URL-encoded tracking JSON.

    The text is URL-decoded as UTF-8 (``%XX`` is a byte, ``+`` a space); a bad or cut
    escape makes the decoded text null. Text that was never encoded decodes to itself.
    """
    parsed = parse_single(F.try_url_decode(encoded))
    return F.struct(
        string_field(parsed, "$.ch").alias("ch"),
        int_field(parsed, "$.pos").alias("pos"),
        string_list_field(parsed, "$.tags").alias("tags"),
    )


def text_map(text: Column) -> Column:
    """Top-level JSON fields as ``map<string,string>``: strings unquoted, other values as written."""
    return F.when(is_single(parse_list(text), text), F.from_json(text, "map<string,string>", STRICT_JSON))


def int_from_text(text: Column) -> Column:
    """Text of an optional sign and digits as a 32-bit integer; anything else null."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("int"))


def bool_from_text(text: Column) -> Column:
    """True or false for the exact texts 'true' and 'false'; anything else null."""
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def shop_attributes_from_map(text: Column) -> Column:
    """``struct(rank int, open boolean)`` read through an untyped text map, converting quoted numbers."""
    fields = text_map(text)
    return F.struct(
        int_from_text(fields["rank"]).alias("rank"),
        bool_from_text(fields["open"]).alias("open"),
    )
