"""Decoding of click message payloads.

A click payload is a JSON object such as ``{"emid":"E0000000123","clikCount":"3"}``
(field names spelled exactly so). A message is valid when:

* ``value`` is one JSON object with nothing after it (duplicate field names make it invalid);
* its field ``emid`` (exact name) is a JSON string, kept exactly as written;
* its field ``clikCount`` is a JSON string or a JSON integer whose text is an optional
  ``+``/``-`` followed by decimal digits and fits a signed 32-bit integer. White space,
  decimals (``"5.0"`` or ``5.0``), empty text and overflow are invalid.

Extra fields are ignored. The JSON is parsed once into a VARIANT, so the JSON type of each
field is known exactly (a number is never mistaken for a string). The decode runs as
three stacked projections -- parse, extract, classify -- so that the parse and each
extraction are computed once per row; a single nested ``CASE`` would re-evaluate the
parse in every branch, since Spark does not share subexpressions across conditional
branches. The result leaves through a one-row generator (``inline``): a later filter on
``reason`` then stays after the decode instead of being pushed below it, where it would
be rewritten into the full decode expression and parse every payload again.

Most producers write the two fields as strings and nothing else. A regular expression
proves that such a payload is valid, and it is split at its quotes; only the others are
parsed. Both ways give the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.functions.strict_json import is_single, parse_list

INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
#: The two fields alone, an emid of ASCII letters and digits, and a count that always fits 32 bits.
PLAIN_PAYLOAD = r'^\{"emid":"\w*+","clikCount":"[+-]?\d{1,9}+"\}\z'


def decode_payloads(df: DataFrame, value: str = "value") -> DataFrame:
    """``df`` with ``emid string, clik_count int, reason string`` appended.

    ``reason`` is null for a valid message; otherwise it names the first failed rule and
    ``emid``/``clik_count`` are null.
    """
    keep = [F.col(c) for c in df.columns]
    known = df.select(*keep, F.coalesce(F.col(value).rlike(PLAIN_PAYLOAD), F.lit(False)).alias("_plain"))
    parsed = known.select(*keep, "_plain", F.when(~F.col("_plain"), F.col(value)).alias("_other"))
    parsed = parsed.select(*keep, "_plain", "_other", parse_list(F.col("_other")).alias("_pj"))
    pj, other = F.col("_pj"), F.col("_other")
    fields = parsed.select(
        *keep,
        "_plain",
        other.isNull().alias("_null"),
        (~is_single(pj, other)).alias("_bad"),
        other.rlike(r"^[ \t\n\r]*\{").alias("_obj"),
        F.schema_of_variant(F.variant_get(pj, "$[0].emid", "variant")).alias("_et"),
        F.schema_of_variant(F.variant_get(pj, "$[0].clikCount", "variant")).alias("_ct"),
        F.variant_get(pj, "$[0].emid", "string").alias("_emid"),
        F.variant_get(pj, "$[0].clikCount", "string").alias("_ctext"),
    )
    et, ct = F.col("_et"), F.col("_ct")
    text = F.when(ct.isin("STRING", *INTEGER_VARIANT_TYPES), F.col("_ctext"))
    digits = text.rlike(SIGNED_DIGITS)
    count = F.when(digits, text.try_cast("int"))
    checked = fields.select(*keep, "_plain", "_emid", text.alias("_text"), digits.alias("_digits"), count.alias("_count"), "_null", "_bad", "_obj", "_et", "_ct")
    reason = (
        F.when(F.col("_plain"), F.lit(None))
        .when(F.col("_null"), F.lit("null value"))
        .when(F.col("_bad"), F.lit("not valid JSON"))
        .when(~F.col("_obj"), F.lit("not a JSON object"))
        .when(F.col("_et").isNull() | (F.col("_et") == "VOID"), F.lit("emid missing or null"))
        .when(F.col("_et") != "STRING", F.lit("emid not a string"))
        .when(F.col("_ct").isNull() | (F.col("_ct") == "VOID"), F.lit("clikCount missing or null"))
        .when(F.col("_text").isNull(), F.lit("clikCount not a string or integer"))
        .when(~F.col("_digits"), F.lit("clikCount not sign and digits"))
        .when(F.col("_count").isNull(), F.lit("clikCount outside 32-bit range"))
    )
    quoted = lambda i: F.substring_index(F.substring_index(value, '"', i), '"', -1)
    emid = F.when(F.col("_plain"), quoted(4)).otherwise(F.col("_emid"))
    count = F.when(F.col("_plain"), quoted(8).cast("int")).otherwise(F.col("_count"))
    classified = checked.select(*keep, emid.alias("_emid"), count.alias("_count"), reason.alias("reason"))
    valid = F.col("reason").isNull()
    result = F.struct(
        F.when(valid, F.col("_emid")).alias("emid"),
        F.when(valid, F.col("_count")).alias("clik_count"),
        F.col("reason").alias("reason"),
    )
    return classified.select(*keep, F.inline(F.array(result)))
