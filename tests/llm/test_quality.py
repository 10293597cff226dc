"""Rules, licences and the two text models."""

from __future__ import annotations

import os
import re
import textwrap
from collections import Counter
from importlib.resources import files

import pytest

from feedlane.llm.language import UNDETERMINED, fit_language_model, predict_language
from feedlane.llm.licences import KNOWN, scan_licences
from feedlane.llm.line_rules import apply_quality_rules
from feedlane.llm.queries import text_language, text_quality
from feedlane.llm.quality_model import fit_quality_model, score_quality
from tests.llm.conftest import prose


def test_rule_counts_equal_plain_python(documents, empty):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for r in apply_quality_rules(documents).collect():
        text = r["text"] or ""
        words, lines = word.findall(text), [x for x in text.split("\n") if word.search(x)]
        seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert apply_quality_rules(empty).count() == 0


def test_bad_lines_go_and_ruined_texts_are_rejected(spark):
    good = "This made-up line is an ordinary sentence about nothing in particular.\n"
    rows = [(1, good * 1 + "Another plain sentence follows the first one here.\nHome | About | News | Contact us.\nAccept all cookies to go on.", True),
            (2, "Home | About | News | Contact | Jobs | Help | Terms and more.\n" + "BUY!! NOW!! CHEAP!! THINGS!! HERE!! TODAY!! ONLY!!", False), (3, None, False)]
    got = {r["id"]: r for r in apply_quality_rules(spark.createDataFrame(rows, "id int, text string, want boolean")).collect()}
    assert all(r["kept"] == r["want"] for r in got.values())
    assert got[1]["clean_text"].count("\n") == 1 and got[2]["clean_text"] == ""


def test_licence_spellings(spark, empty):
    mit = KNOWN[0][1]
    rows = [(1, "MIT License\n\nCopyright (c) 2020 Somebody\n\n" + mit.lower()), (2, "Text.\nThis text is distributed under the Creative Commons Attribution-NonCommercial licence, version 4.0\nMore."),
            (3, None), (4, "license"), (5, "Released under the MIT license!\nLicensed under the Apache Licence 2.0")]
    got = {r["doc_id"]: (r["text_licence"], r["licences"], r["n_statements"]) for r in scan_licences(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {1: ("MIT", ["MIT"], 0), 2: (None, ["CC-BY-NC-4.0"], 1), 3: (None, [], 0), 4: (None, [], 0), 5: (None, ["Apache-2.0", "MIT"], 2)}
    assert scan_licences(empty).count() == 0


def test_wrapped_licences_are_found(spark):
    full = {name: text for name, text in KNOWN if len(text) > 500}
    rows = [(f"{name} {width}", "Copyright (c) 2020 Somebody\nAll rights reserved.\n\n" + "\n\n".join(textwrap.fill(p, width) for p in text.split("\n")))
            for name, text in full.items() for width in range(60, 81)]
    got = {r["doc_id"]: r["text_licence"] for r in scan_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert got == {key: key.split(" ")[0] for key, _ in rows}


def test_own_licence_tables(spark):
    own = spark.createDataFrame([("X", "Do with the thing what you like.")], "licence string, text string")
    rows = [(1, "Some text.\nDo with the thing what you like!"), (2, "Do with the\nthing what you like"), (3, "Do with it what you like")]
    got = {r["doc_id"]: (r["text_licence"], r["n_statements"]) for r in scan_licences(spark.createDataFrame(rows, "doc_id int, text string"), own).collect()}
    assert got == {1: (None, 1), 2: ("X", 0), 3: (None, 0)}


def test_full_texts_and_file_headers_are_known(spark):
    folder = files("feedlane.llm").joinpath("licence_texts")
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir()}
    rows = [(name, "Copyright 2021 Somebody\n\n" + re.sub("[ \n]+", " ", text)) for name, text in texts.items() if "opyright (" not in text and "opyright [" not in text]
    rows += [(name + "~copy", text.upper()) for name, text in texts.items()]
    rows.append(("Apache-2.0~short", texts["Apache-2.0"].split("END OF TERMS")[0]))
    rows.append(("BSD-3-Clause~named", texts["BSD-3-Clause"].replace("BSD 3-Clause License", "").replace("the copyright holder nor", "Some Company nor").replace("1. ", "* ")))
    got = {r["doc_id"]: r["text_licence"] for r in scan_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert got == {key: key.split("~")[0] for key, _ in rows}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= set(got.values())
    # Made-up source files that begin with the usual comments.
    code = [(name, "".join(f"# {line}\n" for line in ("Copyright 2021 Somebody\n\n" + texts[name + "~header"]).split("\n")) + "\nimport os\n") for name in ("Apache-2.0", "MPL-2.0", "GPL-3.0-or-later", "LGPL-2.1-or-later")]
    found = scan_licences(spark.createDataFrame(code, "doc_id string, text string")).collect()
    assert all((r["text_licence"], r["licences"], r["n_statements"]) == (None, [r["doc_id"]], 1) for r in found)


def test_language_accuracy_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = text_language(spark, folder).filter("held_out").join(truth, "doc_id").filter("lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.98 * len(rows)


def test_language_of_texts_without_letters(spark, documents, empty):
    model = fit_language_model(spark.createDataFrame([(1, "ab cd", "x"), (2, "éü öä", "y"), (3, None, "x"), (4, "q", None)], "doc_id int, text string, lang string"))
    got = {r["text"]: r for r in predict_language(documents, model).collect()}
    assert all(got[t]["lang_pred"] == UNDETERMINED and got[t]["score"] == 0 for t in (None, "", "  \t ", "\n\n"))
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert predict_language(empty, model).count() == 0
    with pytest.raises(ValueError):
        fit_language_model(spark.createDataFrame([], "doc_id int, text string, lang string"))


def test_quality_ranks_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = text_quality(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.97 * len(rows)


def test_quality_of_odd_texts(spark, documents, empty):
    rows = [(1, prose(50 + i, i)) for i in range(20)] + [(0, "$$$ !!! " * (5 + i)) for i in range(20)] + [(None, "x"), (1, None)]
    model = fit_quality_model(spark.createDataFrame(rows, "quality int, text string"))
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in score_quality(documents, model).collect())
    assert score_quality(empty, model).count() == 0
    with pytest.raises(ValueError):
        fit_quality_model(spark.createDataFrame([(1, "x")], "quality int, text string"))


def test_callers_columns_stay(spark):
    names = ["_words", "_lines", "_x", "_guess", "words", "lines", "features", "guess"]
    rows = spark.createDataFrame([(1, "ab cd", "xx", *range(8)), (0, "éü", "yy", *range(8))], f"quality int, text string, lang string, {', '.join(f'{n} int' for n in names)}")
    model, languages = fit_quality_model(rows), fit_language_model(rows, key="text")
    for out in (apply_quality_rules(rows), score_quality(rows, model), predict_language(rows, languages)):
        assert all([r[n] for n in names] == list(range(8)) for r in out.collect())
        assert out.columns[: len(rows.columns)] == rows.columns
