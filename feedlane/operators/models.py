"""Model training and scoring on ``pyspark.ml``: trees, forests, boosting, k-means, logistic regression.

Training runs on Spark's distributed learners: tree learners aggregate split statistics
per partition and merge them with ``treeAggregate``; k-means and logistic regression do
one distributed pass per iteration. Only model parameters (split thresholds, centres,
coefficients) come back to the driver. Training input is cached for the iterations and
released afterwards.

Ensembles do not reproduce the classic RDD learners number for number: Spark ML's forest
averages the trees' class probabilities instead of taking a majority vote, and its
gradient-boosted trees (first-order, unregularised) stand in for second-order,
regularised boosting libraries that do the same task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEED = 12345


def with_vector(df: DataFrame, array_col: str = "features_array", out: str = "features") -> DataFrame:
    """Add a ML vector column built from an ``array<double>`` column."""
    return df.withColumn(out, array_to_vector(F.col(array_col)))


#: Training rows in a partition. A forest's samples depend on the partitions, so their number
#: follows from the number of rows alone.
ROWS_PER_PARTITION = 250_000
LEAST_PARTITIONS = 8


def _fit(estimator, train: DataFrame, order: str | None = None):
    """Fit on cached ``label, features`` rows.

    With ``order``, a unique column, the rows are dealt out and sorted by it: the model
    then depends on the rows alone, not on how the input was split.
    """
    columns = [c for c in ("label", "features") if c in train.columns]
    if order:
        parts = max(LEAST_PARTITIONS, train.count() // ROWS_PER_PARTITION)
        train = train.repartition(parts, order).sortWithinPartitions(order)
    train = train.select(*columns).persist()
    try:
        return estimator.fit(train)
    finally:
        train.unpersist()


def train_decision_tree(train: DataFrame, max_depth: int = 5, max_bins: int = 32, seed: int = SEED):
    """Gini decision tree on ``label, features`` (classes from the label values)."""
    return _fit(DecisionTreeClassifier(impurity="gini", maxDepth=max_depth, maxBins=max_bins, seed=seed), train)


def train_forest(
    train: DataFrame, num_trees: int = 3, max_depth: int = 4, max_bins: int = 32, seed: int = SEED, order: str = "point_id"
) -> RandomForestClassificationModel:
    """Random forest: gini, square-root feature subsets per split, fixed seed."""
    forest = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        seed=seed,
    )
    return _fit(forest, train, order)


def train_boosted(train: DataFrame, rounds: int = 4, max_depth: int = 3, step: float = 0.1, seed: int = SEED, leaf_col: str = ""):
    """Gradient-boosted trees with logistic loss for a 0/1 label.

    With ``leaf_col``, the model also names the leaf of each tree that a row falls into.
    """
    return _fit(GBTClassifier(maxIter=rounds, maxDepth=max_depth, stepSize=step, lossType="logistic", seed=seed, leafCol=leaf_col), train)


def train_logistic(train: DataFrame, max_iter: int = 500, tol: float = 1e-10, penalty: float = 0.0):
    """Maximum-likelihood binary logistic regression with an intercept; ``penalty`` shrinks squared weights."""
    return _fit(LogisticRegression(regParam=penalty, elasticNetParam=0.0, maxIter=max_iter, tol=tol, fitIntercept=True), train)


def _first_centres(points: np.ndarray, k: int, starts: int, seed: int) -> np.ndarray:
    """``starts`` sets of ``k`` centres, drawn from ``points`` with a chance that grows with the distance to those drawn before."""
    rng = np.random.default_rng(seed)
    sets = np.empty((starts, k, points.shape[1]))
    for one in sets:
        away = np.ones(len(points))
        for c in range(k):
            one[c] = points[rng.choice(len(points), p=away / away.sum() if away.any() else None)]
            away = np.minimum(away if c else np.inf, ((points - one[c]) ** 2).sum(axis=1))
    return sets


def train_kmeans(
    points: DataFrame, k: int = 3, max_iter: int = 10, seed: int = SEED, starts: int = 10, sample: int = 2000, features: str = "features_array"
) -> list[list[float]]:
    """The centres of the best of ``starts`` k-means runs, in ascending order.

    One run alone can end in a poor local optimum. All runs go on together: each pass over
    the points sums them up by every run's nearest centres, and only these sums reach the
    driver. First centres come from at most ``sample`` points. No points give no centres.
    """
    points = points.select(features).persist()
    try:
        drawn = points.orderBy(F.xxhash64(features, F.lit(seed))).limit(sample).collect()
        if not drawn:
            return []
        centres = _first_centres(np.array([r[0] for r in drawn]), k, starts, seed)
        for last in (*[False] * max_iter, True):
            sums, costs = _sum_by_centre(points, centres)
            size = sums[:, :, -1:]
            moved = np.where(size > 0, sums[:, :, :-1] / np.maximum(size, 1), centres)
            if last or np.allclose(moved, centres, rtol=0, atol=1e-12):
                break
            centres = moved
    finally:
        points.unpersist()
    return sorted(centres[costs.argmin()].tolist())


def _sum_by_centre(points: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set of centres: sum and number of the points nearest to each centre, and the sum of squared distances."""
    starts, k, width = centres.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, costs = np.zeros((starts, k, width + 1)), np.zeros(starts)
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), width)
            for s in range(starts):
                away = ((x[:, None, :] - centres[s]) ** 2).sum(axis=2)
                near = np.eye(k)[away.argmin(axis=1)]
                sums[s] += near.T @ np.column_stack([x, np.ones(len(x))])
                costs[s] += away.min(axis=1).sum()
        yield pa.RecordBatch.from_arrays([pa.array([np.append(sums.ravel(), costs)], pa.list_(pa.float64()))], ["sums"])

    parts = points.mapInArrow(add, "sums array<double>").select(F.posexplode("sums"))
    total = np.array([r[1] for r in parts.groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()])
    return total[:-starts].reshape(starts, k, width + 1), total[-starts:]


def standardised(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Adds ``features_array``: the columns with mean 0 and standard deviation 1; 0 where a column is constant."""
    sums = df.agg(*[f(c).alias(f"{name}_{i}") for i, c in enumerate(columns) for name, f in (("mean", F.mean), ("sd", F.stddev_pop))]).first()
    scaled = [
        (F.col(c) - F.lit(sums[f"mean_{i}"])) / F.lit(sums[f"sd_{i}"]) if sums[f"sd_{i}"] else F.lit(0.0) for i, c in enumerate(columns)
    ]
    return df.withColumn("features_array", F.array(*scaled))


def leaf_features(scored: DataFrame, trees: int, leaves: int, leaf_col: str = "leaves") -> DataFrame:
    """Adds ``features``: a 0/1 column for each leaf of each tree, from a vector of leaf numbers.

    ``leaf_col`` becomes an ``array<int>`` with one leaf number per tree.
    """
    numbers = F.transform(vector_to_array(F.col(leaf_col)), lambda leaf: leaf.cast("int"))
    hits = F.flatten(F.transform(leaf_col, lambda leaf: F.transform(F.sequence(F.lit(0), F.lit(leaves - 1)), lambda i: (i == leaf).cast("double"))))
    return scored.withColumn(leaf_col, numbers).withColumn("features", array_to_vector(hits))


def area_under_roc(scored: DataFrame, score: str = "score", label: str = "label") -> float:
    """The chance that a row of class 1 scores higher than one of class 0; equal scores count half."""
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0).evaluate(scored)


def class_probability(probability_col: str = "probability", cls: int = 1):
    """Probability of class ``cls`` from a ML probability vector."""
    return F.get(vector_to_array(F.col(probability_col)), cls)


def nearest_centre(points: DataFrame, centres: Sequence[Sequence[float]], features: str = "features_array") -> DataFrame:
    """Adds ``cluster`` (nearest centre, ties to the lowest index) and ``distance`` (Euclidean).

    The centres are a handful of numbers, inlined into the expression as literals.
    """
    squared = []
    for centre in centres:
        terms = [(F.get(F.col(features), i) - F.lit(float(c))) ** 2 for i, c in enumerate(centre)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        squared.append(total)
    best = F.least(*squared) if len(squared) > 1 else squared[0]
    cluster = F.lit(len(centres) - 1)
    for i in reversed(range(len(centres) - 1)):
        cluster = F.when(squared[i] == best, F.lit(i)).otherwise(cluster)
    return points.withColumn("cluster", cluster.cast("int")).withColumn("distance", F.sqrt(best))


def error_rate(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``rows, errors, error_rate`` (null when there are no rows), in one pass."""
    return scored.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col(label) != F.col(prediction)).alias("errors"),
    ).select("rows", "errors", F.try_divide(F.col("errors").cast("double"), F.col("rows")).alias("error_rate"))


def forest_nodes(spark: SparkSession, saved_path: str) -> DataFrame:
    """Nodes of a saved forest as a table.

    Reads the forest's saved node data (one row per node: tree, node id, children, split,
    prediction) and derives each node's parent from its parent's child pointers. Columns:
    ``tree_id, node_id, parent_id, is_leaf, feature, threshold, prediction``; a node with
    value ``<= threshold`` goes left.
    """
    data = spark.read.parquet(f"{saved_path.rstrip('/')}/data")
    nodes = data.select(
        F.col("treeID").cast("int").alias("tree_id"),
        F.col("nodeData.id").cast("int").alias("node_id"),
        F.col("nodeData.leftChild").cast("int").alias("left"),
        F.col("nodeData.rightChild").cast("int").alias("right"),
        F.col("nodeData.split.featureIndex").cast("int").alias("split_feature"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("split_threshold"),
        F.col("nodeData.prediction").alias("prediction"),
    )
    links = nodes.where(F.col("left") >= 0).select(
        "tree_id", F.col("node_id").alias("parent_id"), F.explode(F.array("left", "right")).alias("node_id")
    )
    is_leaf = F.col("left") < 0
    return nodes.join(links, ["tree_id", "node_id"], "left").select(
        "tree_id",
        "node_id",
        "parent_id",
        is_leaf.alias("is_leaf"),
        F.when(~is_leaf, F.col("split_feature")).alias("feature"),
        F.when(~is_leaf, F.col("split_threshold")).alias("threshold"),
        "prediction",
    )
