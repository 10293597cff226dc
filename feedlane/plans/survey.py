"""Survey jobs: feature assembly, reproducible splits, fixed-weight scoring and logistic regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.functions.scoring import (
    SURVEY_FEATURES,
    SURVEY_INTERCEPT,
    SURVEY_WEIGHTS,
    linear_score,
    probability,
    register_logistic_function,
)
from feedlane.operators import features as fops
from feedlane.operators import models as mops
from feedlane.sources.tables import read_table

SPLIT_SEED = 12345
SPLIT_WEIGHTS = (0.9, 0.1)
SPLIT_NAMES = ("train", "test")


def _z_sql() -> str:
    terms = " + ".join(f"{c} * {w!r}" for c, w in zip(SURVEY_FEATURES, SURVEY_WEIGHTS, strict=True))
    return f"({SURVEY_INTERCEPT!r} + {terms})"


VECTOR_ASSEMBLE_SQL = f"""
SELECT respondent_id, affairs AS label, [{", ".join(SURVEY_FEATURES)}]::DOUBLE[] AS features
FROM survey_answers WHERE {" AND ".join(f"{c} IS NOT NULL" for c in SURVEY_FEATURES)}
"""

# Split by the first 32 bits of md5('12345:<respondent_id>'), below 0.9 is train.
TRAIN_TEST_SPLIT_SQL = f"""
SELECT respondent_id,
  CASE WHEN CAST(('0x' || substr(md5('{SPLIT_SEED}:' || CAST(respondent_id AS VARCHAR)), 1, 8)) AS BIGINT)
            / 4294967296.0 < 0.9 THEN 'train' ELSE 'test' END AS split
FROM survey_answers
"""

LOGISTIC_SCORE_SQL = f"""
SELECT respondent_id, z, 1 / (1 + exp(-z)) AS p1, 1 - 1 / (1 + exp(-z)) AS p0
FROM (SELECT respondent_id, {_z_sql()} AS z FROM survey_answers)
"""

LOGISTIC_SCORE_SQL_SQL = f"""
SELECT respondent_id, 1 / (1 + exp(-{_z_sql()})) AS p1 FROM survey_answers
"""

ERROR_RATE_SQL = f"""
WITH s AS (
  SELECT affairs, CASE WHEN 1 / (1 + exp(-{_z_sql()})) > 0.5 THEN 1 ELSE 0 END AS prediction,
         1 / (1 + exp(-{_z_sql()})) AS p1
  FROM survey_answers
)
SELECT COUNT(*) AS rows, CAST(COUNT(*) FILTER (WHERE prediction <> affairs) AS BIGINT) AS errors,
       CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE COUNT(*) FILTER (WHERE prediction <> affairs) / COUNT(*) END AS error_rate
FROM s WHERE p1 IS NOT NULL AND affairs IS NOT NULL
"""


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_answers")


def _features():
    return [F.col(c) for c in SURVEY_FEATURES]


def vector_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents with all eight answers: ``respondent_id, label, features``."""
    survey = _survey(spark, data_dir)
    return survey.where(fops.all_present(SURVEY_FEATURES)).select(
        "respondent_id", F.col("affairs").alias("label"), fops.assemble(SURVEY_FEATURES).alias("features")
    )


def split_column() -> F.Column:
    return fops.split_label(F.col("respondent_id"), SPLIT_WEIGHTS, SPLIT_NAMES, SPLIT_SEED)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each respondent's split, 90% train and 10% test, from seed 12345 and the id alone."""
    return _survey(spark, data_dir).select("respondent_id", split_column().alias("split"))


def logistic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-weight logistic score of every respondent: ``z, p1, p0``."""
    z = linear_score(_features(), SURVEY_WEIGHTS, SURVEY_INTERCEPT)
    scored = _survey(spark, data_dir).select("respondent_id", z.alias("z"))
    return scored.select("respondent_id", "z", probability(F.col("z")).alias("p1")).withColumn(
        "p0", F.lit(1.0) - F.col("p1")
    )


def logistic_score_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score through the registered SQL function, on each respondent's list of non-null answers."""
    name = register_logistic_function(spark)
    answers = F.filter(F.array(*[F.col(c).cast("double") for c in SURVEY_FEATURES]), lambda v: v.isNotNull())
    return _survey(spark, data_dir).select("respondent_id", F.call_function(name, answers).alias("p1"))


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of respondents whose fixed-weight prediction (p1 > 0.5) differs from the label."""
    p1 = probability(linear_score(_features(), SURVEY_WEIGHTS, SURVEY_INTERCEPT))
    scored = _survey(spark, data_dir).select("affairs", p1.alias("p1"))
    rows = scored.where(F.col("p1").isNotNull() & F.col("affairs").isNotNull()).select(
        F.col("affairs").alias("label"), F.when(F.col("p1") > 0.5, 1.0).otherwise(0.0).alias("prediction")
    )
    return mops.error_rate(rows)


def _training_rows(survey: DataFrame) -> DataFrame:
    return survey.where(fops.all_present(SURVEY_FEATURES) & F.col("affairs").isin(0.0, 1.0)).select(
        "respondent_id",
        F.col("affairs").alias("label"),
        fops.assemble(SURVEY_FEATURES).alias("features_array"),
    )


def _report(model) -> None:
    summary = model.summary
    print(f"logistic regression: {summary.totalIterations} iterations, objective {summary.objectiveHistory[-1]:.6f}")
    print(f"  intercept {model.intercept:.6f}")
    for name, w in zip(SURVEY_FEATURES, model.coefficients.toArray(), strict=True):
        print(f"  {name} {w:.6f}")


def _coefficient_rows(spark: SparkSession, model) -> DataFrame:
    terms = [("intercept", float(model.intercept))]
    terms += [(name, float(w)) for name, w in zip(SURVEY_FEATURES, model.coefficients.toArray(), strict=True)]
    return spark.createDataFrame(terms, "term string, coefficient double")


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood logistic regression of the label on the eight answers: one row per term."""
    train = mops.with_vector(_training_rows(_survey(spark, data_dir)))
    model = mops.train_logistic(train)
    _report(model)
    return _coefficient_rows(spark, model)


def logistic_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 90/10 (seed 12345), fit on train, print the model and score the test rows."""
    survey = _survey(spark, data_dir).withColumn("split", split_column())
    rows = mops.with_vector(_training_rows(survey.where(F.col("split") == "train")))
    model = mops.train_logistic(rows)
    _report(model)
    test = survey.where((F.col("split") == "test") & fops.all_present(SURVEY_FEATURES)).select(
        "respondent_id", F.col("affairs").alias("label"), fops.assemble(SURVEY_FEATURES).alias("features_array")
    )
    scored = model.transform(mops.with_vector(test)).select(
        "respondent_id", "label", mops.class_probability().alias("probability")
    )
    return scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
