"""Model jobs on the sparse-feature point files: trees, forests, boosting and k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.operators import models as mops
from feedlane.operators.features import split_label
from feedlane.session import work_dir
from feedlane.sources.libsvm import dense_features, write_points
from feedlane.sources.tables import read_table

TWO_CLASS, TWO_CLASS_FEATURES = "two_class.svm", 12
FIVE_CLASS, FIVE_CLASS_FEATURES = "five_class.svm", 6
SPLIT_SEED = 2024
HOLD_OUT = (0.7, 0.3)

LIBSVM_REJECTS_COLUMNS = ["point_id", "file_name", "line", "reason"]

# Valid sparse-feature lines: decimal label, then index:value tokens with rising indices >= 1.
LIBSVM_SCAN_SQL = r"""
WITH l AS (
  SELECT point_id, file_name, regexp_replace(line, '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g') AS t
  FROM svm_points
), s AS (
  SELECT point_id, file_name, regexp_split_to_array(t, '[ \t]+') AS tok
  FROM l WHERE t <> '' AND NOT starts_with(t, '#')
), f AS (
  SELECT point_id, file_name, tok[1] AS label_text, tok[2:] AS feats FROM s
), c AS (
  SELECT point_id, file_name, label_text,
         list_transform(feats, lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx,
         list_transform(feats, lambda x: CAST(split_part(x, ':', 2) AS VARCHAR)) AS vals_text,
         list_bool_and(list_transform(feats, lambda x: regexp_full_match(x, '[0-9]+:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))
           AS tokens_ok
  FROM f
)
SELECT point_id, file_name, CAST(label_text AS DOUBLE) AS label, idx AS indices,
       list_transform(vals_text, lambda v: CAST(v AS DOUBLE)) AS "values"
FROM c
WHERE regexp_full_match(label_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  AND (len(idx) = 0 OR (tokens_ok
       AND list_bool_and(list_transform(idx, lambda i: i IS NOT NULL AND i >= 1))
       AND list_bool_and(list_transform(range(1, len(idx)), lambda k: idx[k + 1] > idx[k])) IS NOT FALSE))
"""


# Rejected sparse-feature lines, each with the first rule it breaks (same order as the parser).
LIBSVM_REJECTS_SQL = r"""
WITH l AS (
  SELECT point_id, file_name, line, regexp_replace(line, '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g') AS t
  FROM svm_points
), s AS (
  SELECT point_id, file_name, line, regexp_split_to_array(t, '[ \t]+') AS tok
  FROM l WHERE t <> '' AND NOT starts_with(t, '#')
), f AS (
  SELECT point_id, file_name, line, tok[1] AS label_text, tok[2:] AS feats FROM s
), c AS (
  SELECT *,
    list_transform(feats, lambda x: TRY_CAST(regexp_extract(x, '^([^:]*):', 1) AS INTEGER)) AS idx,
    list_bool_and(list_transform(feats, lambda x: regexp_full_match(x, '[^:]+:[^:]+'))) IS NOT FALSE AS well_formed,
    list_bool_and(list_transform(feats, lambda x: regexp_full_match(regexp_extract(x, '^([^:]*):', 1), '[0-9]+')))
      IS NOT FALSE AS index_digits,
    list_bool_and(list_transform(feats, lambda x: regexp_full_match(regexp_extract(x, ':(.*)$', 1),
      '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) IS NOT FALSE AS value_ok
  FROM f
), r AS (
  SELECT point_id, file_name, line,
    CASE WHEN NOT regexp_full_match(label_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'label is not a decimal number'
         WHEN NOT well_formed THEN 'token is not index:value'
         WHEN NOT (index_digits AND list_bool_and(list_transform(idx, lambda i: i IS NOT NULL AND i >= 1)) IS NOT FALSE)
           THEN 'index is not an integer of at least 1'
         WHEN NOT value_ok THEN 'value is not a decimal number'
         WHEN list_bool_and(list_transform(range(1, len(idx)), lambda k: idx[k + 1] > idx[k])) = false
           THEN 'indices do not rise strictly'
    END AS reason
  FROM c
)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "svm_points")


def libsvm_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sparse-feature lines as ``point_id, file_name, label, indices, values``; malformed ones go to a quarantine."""
    return write_points(_lines(spark, data_dir), work_dir(spark, "points"))[0]


def libsvm_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed lines with the first rule they break, quarantined to their own table."""
    return write_points(_lines(spark, data_dir), work_dir(spark, "points"))[1]


def points(spark: SparkSession, data_dir: str, file_name: str, num_features: int) -> DataFrame:
    """Valid points of one file: ``point_id, label, features_array, features`` (dense, absent = 0).

    Malformed lines stand beside them in the written table.
    """
    parsed, _ = write_points(_lines(spark, data_dir).where(F.col("file_name") == file_name), work_dir(spark, "points"))
    dense = parsed.select("point_id", "label", dense_features(F.col("indices"), F.col("values"), num_features).alias("features_array"))
    return mops.with_vector(dense)


def _split(df: DataFrame) -> DataFrame:
    return df.withColumn("split", split_label(F.col("point_id"), HOLD_OUT, ("train", "test"), SPLIT_SEED))


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini tree (depth 5, 32 bins) trained on all five-class points; each point's predicted class."""
    data = points(spark, data_dir, FIVE_CLASS, FIVE_CLASS_FEATURES)
    model = mops.train_decision_tree(data)
    return model.transform(data).select("point_id", "label", "prediction")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest of 3 gini trees (depth 4) trained on all two-class points; each point's prediction."""
    data = points(spark, data_dir, TWO_CLASS, TWO_CLASS_FEATURES)
    model = mops.train_forest(data)
    return model.transform(data).select("point_id", "label", "prediction")


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (4 rounds, depth 3, step 0.1, logistic loss): probability and prediction per point."""
    data = points(spark, data_dir, TWO_CLASS, TWO_CLASS_FEATURES)
    model = mops.train_boosted(data)
    scored = model.transform(data).select("point_id", "label", mops.class_probability().alias("probability"))
    return scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))


def _kmeans(spark: SparkSession, data_dir: str):
    data = points(spark, data_dir, FIVE_CLASS, FIVE_CLASS_FEATURES)
    return data, mops.train_kmeans(data)


def kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """k = 3 centres of the five-class points and the number of points nearest to each."""
    data, centres = _kmeans(spark, data_dir)
    sizes = mops.nearest_centre(data, centres).groupBy("cluster").agg(F.count("*").alias("size"))
    table = spark.createDataFrame([(i, c) for i, c in enumerate(centres)], "cluster int, center array<double>")
    return table.join(sizes, "cluster", "left").select(
        "cluster", "center", F.coalesce("size", F.lit(0).cast("bigint")).alias("size")
    )


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each five-class point's nearest k-means centre and its distance."""
    data, centres = _kmeans(spark, data_dir)
    return mops.nearest_centre(data, centres).select("point_id", "cluster", "distance")


def _held_out_forest(spark: SparkSession, data_dir: str):
    data = _split(points(spark, data_dir, TWO_CLASS, TWO_CLASS_FEATURES))
    model = mops.train_forest(data.where(F.col("split") == "train"))
    return data, model


def model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out two-class points scored by a forest trained on the other 70%."""
    data, model = _held_out_forest(spark, data_dir)
    return model.transform(data.where(F.col("split") == "test")).select("point_id", "label", "prediction")


def _saved_forest(spark: SparkSession, data_dir: str):
    data = points(spark, data_dir, TWO_CLASS, TWO_CLASS_FEATURES)
    model = mops.train_forest(data)
    path = work_dir(spark, "forest")
    model.write().overwrite().save(path)
    return data, model, path


def model_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained forest's nodes as a table; the model description is printed too."""
    _, model, path = _saved_forest(spark, data_dir)
    print(model.toDebugString)
    return mops.forest_nodes(spark, path)


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of a forest before saving and after loading it back from its folder."""
    from pyspark.ml.classification import RandomForestClassificationModel

    data, model, path = _saved_forest(spark, data_dir)
    loaded = RandomForestClassificationModel.load(path)
    loaded.setPredictionCol("prediction_after").setRawPredictionCol("raw_after").setProbabilityCol("probability_after")
    before = model.transform(data).withColumnRenamed("prediction", "prediction_before")
    both = loaded.transform(before.drop("rawPrediction", "probability"))
    return both.select("point_id", "prediction_before", "prediction_after")


def _evaluate(test_scored: DataFrame, train_rows: int) -> DataFrame:
    result = mops.error_rate(test_scored).select(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.col("rows").alias("test_rows"),
        F.col("error_rate").alias("test_error"),
    )
    return result


def _train_evaluate(spark, data_dir, file_name, num_features, train, describe=False, save=False, by_probability=False):
    data = _split(points(spark, data_dir, file_name, num_features)).persist()
    try:
        training = data.where(F.col("split") == "train")
        model = train(training)
        scored = model.transform(data.where(F.col("split") == "test"))
        if by_probability:
            scored = scored.withColumn("prediction", F.when(mops.class_probability() > 0.5, 1.0).otherwise(0.0))
        result = _evaluate(scored.select("label", "prediction"), training.count()).collect()
    finally:
        data.unpersist()
    row = result[0]
    print(f"{file_name}: {row['train_rows']} train rows, {row['test_rows']} test rows, held-out error {row['test_error']}")
    if describe:
        print(model.toDebugString)
    if save:
        path = work_dir(spark, "forest")
        model.write().overwrite().save(path)
        type(model).load(path)
    return spark.createDataFrame([tuple(row)], "train_rows bigint, test_rows bigint, test_error double")


def forest_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole forest job: parse (quarantining bad lines), split 70/30, train, score, report, save and reload."""
    return _train_evaluate(spark, data_dir, TWO_CLASS, TWO_CLASS_FEATURES, mops.train_forest, describe=True, save=True)


def tree_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole decision-tree job on the five-class points: split 70/30, train, report held-out error."""
    return _train_evaluate(spark, data_dir, FIVE_CLASS, FIVE_CLASS_FEATURES, mops.train_decision_tree)


def boosted_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole boosting job: split 70/30, train on the 70% only, report held-out error."""
    return _train_evaluate(spark, data_dir, TWO_CLASS, TWO_CLASS_FEATURES, mops.train_boosted, by_probability=True)


def boosted_feature_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees as a feature builder: a logistic model on the leaves that a point falls into.

    Both models learn from the same 70%. The light penalty only keeps weights finite where a
    leaf holds one class alone.
    """
    rounds, depth = 4, 3
    data = _split(points(spark, data_dir, TWO_CLASS, TWO_CLASS_FEATURES))
    trees = mops.train_boosted(data.where(F.col("split") == "train"), rounds, depth, leaf_col="leaves")
    leaves = mops.leaf_features(trees.transform(data).select("point_id", "label", "split", "leaves"), rounds, 2**depth)
    model = mops.train_logistic(leaves.where(F.col("split") == "train"), penalty=1e-6)
    scored = model.transform(leaves.where(F.col("split") == "test"))
    scored = scored.select("point_id", "label", "leaves", mops.class_probability().alias("probability"))
    return scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))


LEARNERS = {
    "boosted": mops.train_boosted,
    "forest": mops.train_forest,
    "logistic": mops.train_logistic,
    "tree": mops.train_decision_tree,
}


def model_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four classifiers trained on one 70% and compared on the other 30%; the best by ROC area is saved."""
    data = _split(points(spark, data_dir, TWO_CLASS, TWO_CLASS_FEATURES)).persist()
    try:
        train, test = (data.where(F.col("split") == part) for part in ("train", "test"))
        train_rows, rows, models = train.count(), [], {}
        for name, learn in LEARNERS.items():
            models[name] = learn(train)
            scored = models[name].transform(test).select("label", mops.class_probability().alias("score")).persist()
            error = mops.error_rate(scored.withColumn("prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))).first()
            rows.append((name, train_rows, error["rows"], error["error_rate"], mops.area_under_roc(scored)))
            scored.unpersist()
    finally:
        data.unpersist()
    best = max(rows, key=lambda r: r[4])[0]  # of equal ones, the first by name
    models[best].write().overwrite().save(work_dir(spark, "best-model"))
    return spark.createDataFrame(
        [(*r, r[0] == best) for r in rows],
        "model string, train_rows bigint, test_rows bigint, test_error double, auc double, chosen boolean",
    )
