"""Text tokens and hashed term buckets.

Tokenizing lower-cases the text (full Unicode case mapping) and splits it at every single
ASCII white-space character (space, tab, line feed, vertical tab, form feed, carriage
return). Runs of separators leave empty tokens between them; empty tokens at the end are
dropped, leading and inner ones kept; empty text gives one empty token and text made only
of separators gives none. No-break space is not a separator. Examples:
``'A  b '`` -> ``['a', '', 'b']``, ``' a'`` -> ``['', 'a']``, ``' '`` -> ``[]``.

A term's bucket is the non-negative remainder of Spark's ``hash`` (32-bit Murmur3, seed
42, over the UTF-8 bytes, trailing bytes mixed one by one) modulo the bucket count; these
are the buckets of the classic RDD-based HashingTF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "[ \\t\\n\\x0B\\f\\r]"


def tokenize(text: Column) -> Column:
    """Lower-cased tokens of ``text``; null for null text."""
    trimmed = F.regexp_replace(F.lower(text), SEPARATOR + "+\\z", "")
    return (
        F.when(text.isNull(), F.lit(None))
        .when((F.length(text) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, SEPARATOR, -1))
    )


def bucket(term: Column, num_buckets: int) -> Column:
    """Hashed bucket of a term in ``[0, num_buckets)``."""
    return F.pmod(F.hash(term), F.lit(num_buckets))
