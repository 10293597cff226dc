"""Licence scans: find known licence texts by digests of a canonical form. Built-in functions only."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Short licence texts and notices by SPDX identifier; longer ones are files in ``licence_texts``.
KNOWN = (
    ("MIT", _MIT),
    ("MIT", "MIT License\n" + _MIT),
    ("ISC", _ISC),
    ("ISC", "ISC License\n" + _ISC),
    ("MIT", "Released under the MIT License."),
    ("ISC", "Released under the ISC License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "Licensed under the GNU Affero General Public License, version 3."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
)

#: Spellings with one meaning, as (pattern, canonical form), applied in this order to text
#: in lower case whose punctuation has become single spaces.
EQUIVALENT = (
    ("\\b(?:licence|licences|licenses)\\b", "license"),
    ("\\b(?:licenced|released|distributed|published|available|provided) under\\b", "licensed under"),
    ("^ ?(?:this|the) (?:work|text|document|file|software|program|library|project) is ", ""),
    ("\\bcreative commons\\b", "cc"),
    ("\\battribution\\b", "by"),
    ("\\bnon ?commercial\\b", "nc"),
    ("\\bshare ?alike\\b", "sa"),
    ("\\bno ?deriv(?:ative)?s?\\b", "nd"),
    ("\\b(?:version|v) ?(?=[0-9])", ""),
    ("\\blicense (?=[0-9])", ""),
    ("\\b([0-9]) 0\\b", "$1"),
    ("\\bsub license\\b", "sublicense"),
    ("\\b(?:the|a|an|international)(?: |$)", ""),
)

#: What differs between copies of one software licence: a title before the first words, the
#: numbers of conditions, the names of owners, and addresses. Applied after :data:`EQUIVALENT`.
VARIABLE = (
    ("\\bhttps\\b", "http"),
    ("^ ?(?:(?:new|simplified|modified|revised|zero|[023]) (?:clause )?)*(?:mit|isc|bsd) (?:(?:zero|[023]) clause )?license (?:(?:mit|isc|bsd) )?(?=permission |redistribution )", ""),
    ("\\b[1-4a-d] (?=redistributions |neither )", ""),
    ("\\bneither names? of .{1,200}? nor names of (?:its |their |any |other )*contributors\\b", "neither owner nor contributors"),
    ("\\bsoftware is provided by .{1,200}? as is\\b", "software is provided as is"),
    ("\\bin no event shall .{1,200}? be liable\\b", "in no event shall owner be liable"),
    ("\\b(?:51 franklin st|59 temple pl|675 mass ave).{1,50}? usa\\b", "fsf"),
)

#: Equivalent spellings count in statements with one of these words; all others are plain prose.
STATING = ("licen", " under ", "software")

#: What a digest is of.
WHOLE, LINE, PARAGRAPH = range(3)

#: Lines that state a copyright ("Copyright (c) 2020 ...") or reserve all rights.
COPYRIGHT = "(?m)^ ?(?:(?:c )?copyright (?:c |[0-9]|yyyy).*|all rights reserved ?)$"


def _plain(text: Column) -> Column:
    """Words in lower case and line ends, without copyright lines."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}\n]+", " "), COPYRIGHT, "")


def _joined(plain: Column) -> Column:
    return F.regexp_replace(plain, "[ \n]+", " ")


def _unified(text: Column) -> Column:
    """One spelling for all that mean the same."""

    def replaced(value: Column, pairs: tuple) -> Column:
        return reduce(lambda value, pair: F.regexp_replace(value, *map(F.lit, pair)), pairs, value)

    same = F.array(replaced(text, EQUIVALENT))
    return F.trim(F.get(F.transform(same, lambda x: F.when(x.contains("software"), replaced(x, VARIABLE)).otherwise(x)), F.lit(0)))


def _statement(text: Column) -> Column:
    """The canonical form of a line or paragraph."""
    stated = reduce(lambda p, word: p | text.contains(word), STATING[1:], text.contains(STATING[0]))
    return F.when(stated, _unified(text)).otherwise(F.trim(text))


def _digest_of(kind: int) -> Callable[[Column], Column]:
    return lambda text: F.struct(F.lit(kind).alias("kind"), F.md5(text).alias("digest"))


def _digests(text: Column) -> Column:
    """Digests (kind, digest) of the whole text and of each of its lines and wrapped paragraphs, in canonical form.

    That form is equal for all spellings of one licence: case, punctuation, white space and
    the places of line ends don't count, equivalent spellings become one, and copyright
    lines are left out.
    """

    def both(plain: Column) -> Column:
        paragraphs = F.filter(F.split(plain, "\n(?: ?\n)+"), lambda p: p.rlike("[^ \n] ?\n ?[^ \n]"))
        parts = [F.array_remove(F.transform(x, _statement), "") for x in (F.split(plain, "\n"), F.transform(paragraphs, _joined))]
        return F.concat(*(F.transform(x, _digest_of(kind)) for kind, x in enumerate((F.array(_unified(_joined(plain))), *parts))))

    # The array around the plain text lets both uses share one computation.
    return F.get(F.transform(F.array(_plain(text)), both), F.lit(0))


def scan_licences(df: DataFrame, licences: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find known licences in texts: as the whole text, or as a statement that is a line or paragraph of its own.

    Returns one row per text: ``doc_id``, ``text_licence`` (the licence that the whole text
    is, else null), ``licences`` (sorted names of all licences found) and ``n_statements``
    (lines that are a known statement and, unless the whole text is a licence, such wrapped paragraphs).

    ``licences`` has columns ``licence`` and ``text``; by default it is :func:`known_licences`. A null
    or empty text has no licence. Ids must be unique; other columns are ignored.
    """
    if licences is None:
        licences = known_licences(df.sparkSession)
    plain = _joined(_plain(F.col("text")))
    known = licences.select("licence", F.explode(F.array(F.md5(_unified(plain)), F.md5(_statement(plain)))).alias("digest")).filter("licence is not null and digest is not null")
    known = known.groupBy("digest").agg(F.min("licence").alias("licence"))
    texts = df.select(F.col(doc_id).alias("doc_id"), F.inline(_digests(F.coalesce(F.col(text), F.lit("")))))
    whole, kind = F.max(F.when(F.col("kind") == WHOLE, F.col("licence"))), F.col("kind")
    found = texts.join(known, "digest").groupBy("doc_id").agg(
        whole.alias("text_licence"),
        F.array_sort(F.collect_set("licence")).alias("licences"),
        (F.count_if(kind == LINE) + F.when(whole.isNull(), F.count_if(kind == PARAGRAPH)).otherwise(0)).alias("n_statements"),
    )
    every = df.select(F.col(doc_id).alias("doc_id")).join(found, "doc_id", "left")
    return every.withColumns({"licences": F.coalesce("licences", F.array().cast("array<string>")), "n_statements": F.coalesce("n_statements", F.lit(0))})


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in licence texts, notices and file headers as a table (licence, text).

    Long licences end with advice on their use, which copies often leave out; they count
    with it and without.
    """
    rows = list(KNOWN)
    for file in files("feedlane.llm").joinpath("licence_texts").iterdir():
        licence, text = file.name.removesuffix(".txt").split("~")[0], file.read_text("utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        rows += [(licence, t) for t in {text, terms, terms + end}]
    return spark.createDataFrame(rows, "licence string, text string")
