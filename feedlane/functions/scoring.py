"""Fixed-weight logistic scoring, as a column expression and as a SQL function."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SURVEY_FEATURES = (
    "gender", "age", "yearsmarried", "children", "religiousness", "education", "occupation", "rating",
)
# Fitted weights of the survey model, in SURVEY_FEATURES order, and its intercept.
SURVEY_WEIGHTS = (
    0.308688148697453, -0.04150802586369178, 0.08771801000466706, 0.6896853841812993,
    -0.3425440049065515, 0.008629892776596084, 0.0458687806620022, -0.46268114569065383,
)
SURVEY_INTERCEPT = 1.263200227888706


def linear_score(features: Sequence[Column], weights: Sequence[float], intercept: float) -> Column:
    """``z = b + sum(w_i * x_i)``; null when any feature is null."""
    z = F.lit(float(intercept))
    for x, w in zip(features, weights, strict=True):
        z = z + x.cast("double") * F.lit(float(w))
    return z


def probability(z: Column) -> Column:
    """``P(label = 1) = 1 / (1 + exp(-z))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def register_logistic_function(
    spark: SparkSession,
    name: str = "logistic_p1",
    weights: Sequence[float] = SURVEY_WEIGHTS,
    intercept: float = SURVEY_INTERCEPT,
) -> str:
    """Register ``name(x ARRAY<DOUBLE>) -> DOUBLE`` as a temporary SQL function.

    It returns ``1 / (1 + exp(-(b + w.x)))`` when ``x`` has exactly ``len(weights)``
    elements and none is null, else null. It is a SQL function (not a Python UDF), so it
    is inlined into the plan and compiled with the rest of the query.
    """
    terms = " + ".join(f"x[{i}] * CAST({float(w)!r} AS DOUBLE)" for i, w in enumerate(weights))
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(x ARRAY<DOUBLE>) RETURNS DOUBLE
        RETURN CASE WHEN x IS NOT NULL AND size(x) = {len(weights)} AND NOT exists(x, v -> v IS NULL)
                    THEN 1.0D / (1.0D + exp(-(CAST({float(intercept)!r} AS DOUBLE) + {terms}))) END
        """
    )
    return name
