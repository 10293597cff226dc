"""Text quality by regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlane.llm.texts import free_name, text_slices


def _bytes(chars: str) -> np.ndarray:
    return np.array([chr(b) in chars for b in range(256)])


#: Kinds of ASCII characters whose share of a text is a feature.
KINDS = {
    "symbols": _bytes("#*$%&|<>{}[]=_~^\\@+"),
    "marks": _bytes("!?"),
    "digits": _bytes("0123456789"),
    "stops": _bytes(".,;:"),
    "capitals": _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
}
N_FEATURES = 4 + len(KINDS)


def text_features(texts: list[bytes]) -> np.ndarray:
    """Transformed statistics of whole texts, about bell-shaped within ordinary prose.

    One row per text: logarithms of its words and its mean word length, the variety of its
    words, log-odds of repeated lines and of each kind of character.
    """
    counts = np.zeros((len(texts), 5 + len(KINDS)))
    kinds = np.array([*KINDS.values()], float).T
    for i, t in enumerate(texts):
        words, lines = t.split(), [x for x in t.split(b"\n") if x.strip()]
        counts[i, :5] = len(t), len(words), len(set(words)), len(lines), len(set(lines))
        counts[i, 5:] = np.bincount(np.frombuffer(t, np.uint8), minlength=256) @ kinds
    size, words, distinct, lines, distinct_lines = counts.T[:5]

    def odds(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log((part + 1) / (whole - part + 20))

    # Distinct words grow slower than a text: compare with the square root of its words.
    own = [np.log1p(words), np.log((size + 5) / (words + 1)), np.log((distinct + 1) / np.sqrt(words + 1)), odds(lines - distinct_lines, lines)]
    return np.column_stack(own + [odds(part, size) for part in counts.T[5:]])


def _features(text: Column) -> Column:
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            rows = [text_features(texts) for _, texts in text_slices([pa.RecordBatch.from_arrays([column], ["t"])], "t")]
            flat = np.concatenate(rows) if rows else np.zeros((0, N_FEATURES))
            yield pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * N_FEATURES, flat.reshape(-1))

    return F.arrow_udf(compute, "array<double>")(text)


@dataclass
class QualityModel:
    """Class means, inverse Cholesky factors of the class covariances, and log priors."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, x: Column) -> Column:
        """Probability of class 1 for an array column of features.

        Each class has log density -|L^-1 (x - mean)|^2 / 2 plus a constant.
        """

        def density(k: int) -> Column:
            rows = []
            for i, row in enumerate(self.factors[k]):
                rows.append(reduce(lambda a, b: a + b, [(x[j] - float(self.means[k][j])) * float(row[j]) for j in range(i + 1)]))
            return float(self.offsets[k]) - reduce(lambda a, b: a + b, [r * r for r in rows]) / 2

        return 1 / (1 + F.exp(F.least(F.lit(700.0), density(0) - density(1))))


def fit_quality_model(df: DataFrame, text: str = "text", label: str = "quality", shrinkage: float = 0.1, pooling: float = 0.1, labels: DataFrame | None = None, key: str = "doc_id") -> QualityModel:
    """Fit both classes on all labelled rows (label 0 or 1; others are left out).

    Each class covariance is drawn towards the pooled one by ``pooling`` and towards its own
    diagonal by ``shrinkage``, so small or uniform classes stay invertible. Spark sums counts,
    features and their products; only these sums reach the driver. A ``ValueError`` is
    raised when a class has no row. Labels in a table of their own, ``labels``, are joined by
    ``key`` to the features, so no text is shuffled.
    """
    if labels is None:
        rows = df.filter(F.col(label).isin(0, 1)).select(F.col(label).alias("_y"), _features(F.col(text)).alias("_x"))
    else:
        known = labels.filter(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).alias("_y"))
        rows = df.select(F.col(key).alias("_key"), _features(F.col(text)).alias("_x")).join(known, "_key")
    rows = rows.withColumn("_y", F.col("_y").cast("int"))
    size, x = N_FEATURES, F.col("_x")
    sums = [F.sum(x[i]).alias(f"s{i}") for i in range(size)] + [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(size) for j in range(i + 1)]
    found = {r["_y"]: r for r in rows.groupBy("_y").agg(F.count("*").alias("n"), *sums).collect()}
    if set(found) != {0, 1}:
        raise ValueError("both classes need labelled rows")
    n = np.array([found[k]["n"] for k in (0, 1)], float)
    means = np.array([[found[k][f"s{i}"] for i in range(size)] for k in (0, 1)]) / n[:, None]
    products = np.array([[[found[k][f"p{max(i, j)}_{min(i, j)}"] for j in range(size)] for i in range(size)] for k in (0, 1)])
    own = products / n[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.tensordot(n / n.sum(), own, 1)
    factors, offsets = [], []
    for k in (0, 1):
        cov = (1 - pooling) * own[k] + pooling * pooled
        cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + 1e-3 * np.eye(size)
        lower = np.linalg.cholesky(cov)
        factors.append(np.linalg.inv(lower))
        offsets.append(np.log(n[k] / n.sum()) - np.log(np.diag(lower)).sum())
    return QualityModel(means, np.array(factors), np.array(offsets))


def score_quality(df: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Adds ``score`` (0 to 1, higher: good quality likelier) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts are scored as texts without words. Other columns stay; columns
    named ``score`` or ``predicted`` are replaced. An empty table gives an empty result.
    """
    own = free_name(df, "features")
    rows = df.withColumn(own, _features(F.col(text))).withColumn("score", model.score(F.col(own))).drop(own)
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
