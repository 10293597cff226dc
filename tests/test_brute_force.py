"""Jobs without a SQL answer, checked against plain-Python versions on the dirty tables."""

from __future__ import annotations

import json
import math
import re
from urllib.parse import unquote_to_bytes

import numpy as np
from pyspark.sql import functions as F

from feedlane.functions.scoring import SURVEY_FEATURES
from feedlane.operators.features import unit_hash
from feedlane.plans import clicks, documents, feeds, models, survey
from tests.conftest import data_dir
from tests.test_models import newton_logistic

INT32 = (-(2**31), 2**31 - 1)


class _Invalid(Exception):
    pass


def strict_json(text):
    """Parse strict JSON: no NaN/Infinity, no duplicate names; None when invalid."""
    if text is None:
        return None

    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise _Invalid
        return dict(items)

    def constant(_):
        raise _Invalid

    try:
        return json.loads(text, object_pairs_hook=pairs, parse_constant=constant)
    except (ValueError, _Invalid):
        return None


def as_int32(value):
    if isinstance(value, bool) or not isinstance(value, int):
        return None
    return value if INT32[0] <= value <= INT32[1] else None


def string_list(value):
    if isinstance(value, list) and all(v is None or isinstance(v, str) for v in value):
        return value
    return None


def test_published_records_parse_to_totals(spark):
    path = data_dir("odd")
    records = clicks.message_publish(spark, path).collect()
    totals = {r["emid"]: r["total"] for r in clicks.click_totals(spark, path).collect()}
    assert len(records) == len(totals)
    for r in records:
        body = json.loads(r["value"])
        assert r["topic"] == "click_totals_out" and set(body) == {"emid", "total"}
        assert body["emid"] == r["key"] and body["total"] == totals[r["key"]]


def test_shop_attribute_records(spark):
    path = data_dir("odd")
    docs = {r["seq"]: r["extra_json"] for r in spark.read.parquet(f"{path}/shop_docs.parquet").collect()}
    typed = {r["seq"]: r for r in documents.json_to_struct(spark, path).collect()}
    mapped = {r["seq"]: r for r in documents.map_to_struct(spark, path).collect()}
    assert typed.keys() == docs.keys() == mapped.keys()
    for seq, text in docs.items():
        obj = strict_json(text)
        obj = obj if isinstance(obj, dict) else {}
        want = (string_list(obj.get("tags")), as_int32(obj.get("rank")), obj.get("open") if isinstance(obj.get("open"), bool) else None)
        assert (typed[seq]["tags"], typed[seq]["rank"], typed[seq]["open"]) == want, text
        rank_text = obj.get("rank")
        if isinstance(rank_text, bool):
            rank_text = "true" if rank_text else "false"
        elif not isinstance(rank_text, (str, int)):
            rank_text = None
        rank = None
        if rank_text is not None and re.fullmatch(r"[+-]?[0-9]+", str(rank_text)):
            rank = as_int32(int(str(rank_text)))
        open_value = obj.get("open")
        open_text = {True: "true", False: "false"}.get(open_value) if isinstance(open_value, bool) else open_value
        assert (mapped[seq]["rank"], mapped[seq]["open"]) == (rank, {"true": True, "false": False}.get(open_text)), text


def url_decode(text):
    if text is None or re.search(r"%(?![0-9A-Fa-f]{2})", text):
        return None
    return unquote_to_bytes(text.replace("+", " ")).decode("utf-8", errors="replace")


def test_tracking_params_of_crawled_coupons(spark):
    path = data_dir("odd")
    raw = {r["_id"]: r["trackParam"] for r in spark.read.parquet(f"{path}/crawl_coupons.parquet").collect()}
    got = {r["_id"]: r for r in feeds.url_json_to_struct(spark, path).collect()}
    assert got.keys() == raw.keys()
    for key, text in raw.items():
        obj = strict_json(url_decode(text))
        obj = obj if isinstance(obj, dict) else {}
        ch = obj.get("ch") if isinstance(obj.get("ch"), str) else None
        want = (ch, as_int32(obj.get("pos")), string_list(obj.get("tags")))
        assert (got[key]["ch"], got[key]["pos"], got[key]["tags"]) == want, text


DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def parse_line(line):
    if not line.strip() or line.strip().startswith("#"):
        return "skip", None
    tokens = re.split(r"[ \t]+", line.strip())
    if not re.fullmatch(DECIMAL, tokens[0]):
        return "bad", None
    indices, values = [], []
    for tok in tokens[1:]:
        parts = tok.split(":")
        if len(parts) != 2 or not parts[0] or not parts[1]:
            return "bad", None
        if not re.fullmatch(r"[0-9]+", parts[0]) or int(parts[0]) < 1 or int(parts[0]) > INT32[1]:
            return "bad", None
        if not re.fullmatch(DECIMAL, parts[1]):
            return "bad", None
        indices.append(int(parts[0]))
        values.append(float(parts[1]))
    if any(b <= a for a, b in zip(indices, indices[1:])):
        return "bad", None
    return "ok", (float(tokens[0]), indices, values)


def test_sparse_lines_against_python_parser(spark):
    path = data_dir("odd")
    lines = spark.read.parquet(f"{path}/svm_points.parquet").collect()
    points = {r["point_id"]: r for r in models.libsvm_scan(spark, path).collect()}
    rejects = {r["point_id"] for r in models.libsvm_rejects(spark, path).collect()}
    for row in lines:
        kind, parsed = parse_line(row["line"])
        assert (row["point_id"] in points, row["point_id"] in rejects) == (kind == "ok", kind == "bad"), row["line"]
        if parsed:
            got = points[row["point_id"]]
            assert (got["label"], got["indices"], got["values"]) == parsed


def test_held_out_logistic_matches_numpy(spark):
    path = data_dir("sf0.01")
    survey_rows = spark.read.parquet(f"{path}/survey_answers.parquet")
    split = {r["respondent_id"]: r["split"] for r in survey.train_test_split(spark, path).collect()}
    rows = [r for r in survey_rows.collect() if all(r[c] is not None for c in SURVEY_FEATURES)]
    train = [r for r in rows if split[r["respondent_id"]] == "train" and r["affairs"] in (0.0, 1.0)]
    w = newton_logistic(np.array([[r[c] for c in SURVEY_FEATURES] for r in train]), np.array([r["affairs"] for r in train]))
    got = {r["respondent_id"]: r for r in survey.logistic_train_evaluate(spark, path).collect()}
    test_ids = {r["respondent_id"] for r in rows if split[r["respondent_id"]] == "test"}
    assert set(got) == test_ids
    for r in rows:
        if r["respondent_id"] in got:
            p = 1 / (1 + math.exp(-(w[0] + sum(w[i + 1] * r[c] for i, c in enumerate(SURVEY_FEATURES)))))
            assert math.isclose(got[r["respondent_id"]]["probability"], p, rel_tol=1e-3)


def test_unit_hash_is_uniform_enough(spark):
    draws = [r[0] for r in spark.range(0, 50000).select(unit_hash(F.col("id"), 1)).collect()]
    counts = np.histogram(draws, bins=10, range=(0, 1))[0]
    assert all(abs(c - 5000) < 300 for c in counts)
