"""Quality rules: clean a text line by line, then judge what is left. Built-in functions only."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlane.llm.texts import free_name

#: Phrases of page furniture; a line with one of them is dropped.
BOILERPLATE = (
    "accept all cookies", "all rights reserved", "back to top", "click here", "cookie policy", "enable javascript", "log in to", "lorem ipsum",
    "privacy policy", "read more", "sign up for", "subscribe to", "terms of service", "terms of use", "use of cookies",
)
#: Page furniture stands in short lines; a longer line that holds such a phrase is prose.
FURNITURE_CHARS = 200
SYMBOLS = "#*$%&|<>"
#: Characters that end a sentence, or close a quotation or bracket after its end.
ENDS = ".!?…。！？:;\"'”’»)]"
_SPACE = "[ \\t\\n\\x0B\\f\\r]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _symbols(text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))


def _any(tests: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a | b, tests)


def repeated_words(words: Column, width: int = 5) -> Column:
    """How many words lie in ``width``-word windows that occur more than once in the array.

    Windows are compared as 64-bit hashes. Sorting puts equal windows side by side, so the
    work grows with n log n, and texts without repeats skip it.
    """
    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - width), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(width))))

    def covered(starts: Column) -> Column:
        # Each window adds the words up to the next repeated window, at most its own.
        return F.aggregate(F.transform(starts, lambda s, k: F.least(F.lit(width), F.coalesce(F.get(starts, k + 1) - s, F.lit(width)))), F.lit(0).cast("long"), lambda a, n: a + n)

    def starts(found: Column) -> Column:
        pairs = F.sort_array(F.transform(found, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def same(p: Column, x: Column, k: Column) -> Column:
            return F.coalesce(F.get(p, k).getField("w") == x.getField("w"), F.lit(False))

        return _let(pairs, lambda p: F.sort_array(F.transform(F.filter(p, lambda x, k: same(p, x, k - 1) | same(p, x, k + 1)), lambda x: x.getField("i"))))

    count = _let(_let(F.transform(words, lambda w: F.xxhash64(w)), windows), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _let(starts(w), covered)).otherwise(F.lit(0).cast("long")))
    return F.when(F.size(words) >= width, count).otherwise(F.lit(0).cast("long"))


def good_line(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules.

    - Punctuation: it ends like a sentence, and at most one character in 20 is a symbol of
      ``#*$%&|<>``. Lines of fewer than four words, such as headings, need no sentence end.
    - Navigation: fewer than three separators (``|``, ``>``, ``»``) stand between blanks.
    - Boilerplate: none of the known phrases in a line of up to 200 characters; not shouted, which means that no word in
      upper case is followed by exclamation marks.
    """
    few_words = ~line.rlike("\\S\\s+\\S+\\s+\\S+\\s+\\S")
    ended = _any(F.rtrim(line).endswith(c) for c in ENDS) | few_words
    # Cheap searches come first; the patterns run on the few lines that need them.
    symbols = line.rlike(f"[{SYMBOLS}]") & (_symbols(line) * 20 > F.length(line))
    menu = _any(line.contains(f" {c} ") for c in "|>»") & line.rlike("(?: [|>»](?= ).*?){3}")
    shouted = line.contains("!!") & line.rlike("\\p{Lu}[.,]?!!")
    furniture = (F.length(line) <= FURNITURE_CHARS) & _let(F.lower(line), lambda low: _any(low.contains(phrase) for phrase in BOILERPLATE))
    return ended & ~symbols & ~menu & ~shouted & ~furniture


def apply_quality_rules(df: DataFrame, text: str = "text", least_words: int = 10, most_repeated: int = 20, most_lost: int = 50) -> DataFrame:
    """Adds the cleaned text and the verdict of the rules to each row.

    New columns: ``clean_text`` (the lines that pass :func:`good_line`), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (see :func:`repeated_words`), ``base_failed`` (fewer than
    ``least_words`` words, or more than ``most_repeated`` % of them repeated) and ``kept``
    (not failed, and at most ``most_lost`` % of the characters lost with bad lines).

    A null text counts as empty, which fails. Columns of these names are replaced, all
    others stay. An empty table gives an empty result.
    """
    words_name, lines_name = free_name(df, "words"), free_name(df, "lines")
    all_words, all_lines = F.col(words_name), F.col(lines_name)
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(value, "\n")
    rows = df.withColumn(words_name, F.array_remove(F.split(value, _SPACE), ""))
    rows = rows.withColumn(lines_name, F.filter(lines, lambda x: x.rlike("[^ \\t\\n\\x0B\\f\\r]")))
    rows = rows.withColumn("clean_text", F.array_join(F.filter(all_lines, good_line), "\n"))
    rows = rows.withColumns({
        "n_words": F.size(all_words).cast("long"),
        "word_chars": F.length(F.array_join(all_words, "")).cast("long"),
        "n_symbols": _symbols(value).cast("long"),
        "n_dup_lines": (F.size(all_lines) - F.size(F.array_distinct(all_lines))).cast("long"),
        "n_repeat_words": repeated_words(all_words),
    })
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    left = F.length(F.regexp_replace("clean_text", _SPACE, ""))
    rows = rows.withColumn("base_failed", failed)
    return rows.withColumn("kept", ~F.col("base_failed") & (100 * left >= (100 - most_lost) * F.col("word_chars"))).drop(words_name, lines_name)
