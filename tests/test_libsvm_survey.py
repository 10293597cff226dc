"""Sparse-line parsing, fixed-weight scoring and reproducible splits."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from feedlane.functions.scoring import SURVEY_INTERCEPT, SURVEY_WEIGHTS, linear_score, probability, register_logistic_function
from feedlane.operators.features import split_label
from feedlane.plans import survey
from feedlane.sources.libsvm import labelled_points, parse_lines, rejected_lines
from tests.conftest import data_dir

LINES = [
    (1, "1 1:0.5 3:-2", "ok"),
    (2, "+1\t2:1.0   4:.5  ", "ok"),
    (3, "-1", "ok"),
    (4, "1.0 1:1e5", "bad"),
    (5, "x 1:1", "bad"),
    (6, "1 0:1", "bad"),
    (7, "1 3:1 2:1", "bad"),
    (8, "1 2:1 2:2", "bad"),
    (9, "1 2:abc", "bad"),
    (10, "1 2", "bad"),
    (11, "", "skip"),
    (12, "   \t ", "skip"),
    (13, "  # comment", "skip"),
    (14, "0 1:2.5\r", "ok"),
]


def test_lines_partition_into_points_rejects_and_skips(spark):
    df = spark.createDataFrame([(i, "f", line) for i, line, _ in LINES], "point_id bigint, file_name string, line string")
    points = {r["point_id"]: r for r in labelled_points(df).collect()}
    rejects = {r["point_id"]: r["reason"] for r in rejected_lines(df).collect()}
    skipped = {r["point_id"] for r in parse_lines(df).where("_p.skipped").collect()}
    for i, _, kind in LINES:
        assert (i in points, i in rejects, i in skipped) == (kind == "ok", kind == "bad", kind == "skip"), i
    assert points[2]["label"] == 1.0 and points[2]["indices"] == [2, 4] and points[2]["values"] == [1.0, 0.5]
    assert points[3]["indices"] == [] and points[3]["values"] == []
    assert all(reason for reason in rejects.values())


def test_logistic_check_value(spark):
    x = [1, 57, 15, 1, 2, 14, 7, 2]
    df = spark.createDataFrame([tuple(float(v) for v in x)], ", ".join(f"x{i} double" for i in range(8)))
    z = linear_score([F.col(f"x{i}") for i in range(8)], SURVEY_WEIGHTS, SURVEY_INTERCEPT)
    row = df.select(z.alias("z"), probability(z).alias("p1")).first()
    assert math.isclose(row["z"], 0.042836099, abs_tol=1e-9)
    assert math.isclose(row["p1"], 0.510707388, abs_tol=1e-9)


def test_sql_function_needs_eight_non_null_values(spark):
    name = register_logistic_function(spark)
    got = spark.sql(
        f"SELECT {name}(array(1D,57D,15D,1D,2D,14D,7D,2D)) a, {name}(array(1D,2D)) b, "
        f"{name}(array(1D,57D,15D,1D,2D,14D,7D,CAST(NULL AS DOUBLE))) c, {name}(CAST(NULL AS ARRAY<DOUBLE>)) d"
    ).first()
    assert math.isclose(got["a"], 0.510707388, abs_tol=1e-9)
    assert got["b"] is None and got["c"] is None and got["d"] is None


def test_split_depends_only_on_seed_and_key(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "respondent_id")
    one = ids.select("respondent_id", split_label(F.col("respondent_id"), (0.9, 0.1), ("train", "test"), 12345).alias("s"))
    other = ids.repartition(7).orderBy(F.rand(3)).select(
        "respondent_id", split_label(F.col("respondent_id"), (0.9, 0.1), ("train", "test"), 12345).alias("s")
    )
    assert one.exceptAll(other).count() == 0
    share = one.where("s = 'train'").count() / 20000
    assert abs(share - 0.9) <= 0.01
    reseeded = ids.select("respondent_id", split_label(F.col("respondent_id"), (0.9, 0.1), ("train", "test"), 7).alias("s"))
    assert one.exceptAll(reseeded).count() > 0


def test_train_test_split_covers_every_row(spark):
    path = data_dir("sf0.01")
    split = survey.train_test_split(spark, path)
    assert split.count() == spark.read.parquet(f"{path}/survey_answers.parquet").count()
    assert {r["split"] for r in split.select("split").distinct().collect()} == {"train", "test"}
