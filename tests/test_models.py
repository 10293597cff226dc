"""Model jobs against their laws: NumPy optimum, k-means costs, error bounds, tree shapes."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors

from feedlane.operators import models as mops
from feedlane.operators.clicks import click_totals
from feedlane.plans import clicks, models, survey
from feedlane.functions.scoring import SURVEY_FEATURES
from tests.conftest import data_dir

FOLDER = "sf0.01"


def newton_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (y - p)
        hess = x.T @ (x * (p * (1 - p))[:, None])
        step = np.linalg.solve(hess, grad)
        w += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def test_logistic_fit_is_the_ml_optimum(spark):
    path = data_dir(FOLDER)
    rows = spark.read.parquet(f"{path}/survey_answers.parquet").dropna(subset=list(SURVEY_FEATURES)).collect()
    rows = [r for r in rows if r["affairs"] in (0.0, 1.0)]
    x = np.array([[r[c] for c in SURVEY_FEATURES] for r in rows])
    y = np.array([r["affairs"] for r in rows])
    want = dict(zip(["intercept", *SURVEY_FEATURES], newton_logistic(x, y), strict=True))
    got = {r["term"]: r["coefficient"] for r in survey.logistic_fit(spark, path).collect()}
    for term, w in want.items():
        assert abs(got[term] - w) <= max(1e-3 * abs(w), 1e-4), term


def test_logistic_train_evaluate_predictions_agree(spark):
    scored = survey.logistic_train_evaluate(spark, data_dir(FOLDER)).collect()
    assert scored
    for r in scored:
        assert 0 <= r["probability"] <= 1
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)


def _cost(points: np.ndarray, centres: np.ndarray) -> float:
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return float(d.min(axis=1).sum())


def test_models_do_not_depend_on_the_input_partitions(spark):
    data = models.points(spark, data_dir(FOLDER), models.TWO_CLASS, models.TWO_CLASS_FEATURES)
    forests = [mops.train_forest(data.repartition(n)).toDebugString.split("\n", 1)[1] for n in (1, 7)]
    assert forests[0] == forests[1]


def test_kmeans_cost_and_assignment(spark):
    path = data_dir(FOLDER)
    data = models.points(spark, path, models.FIVE_CLASS, models.FIVE_CLASS_FEATURES)
    collected = data.select("point_id", "features_array").collect()
    ids = [r["point_id"] for r in collected]
    pts = np.array([r["features_array"] for r in collected])
    result = models.kmeans(spark, path).orderBy("cluster").collect()
    centres = np.array([r["center"] for r in result])
    assert len(result) == 3 and sum(r["size"] for r in result) == len(pts)
    best = min(_cost(pts, np.array(KMeans(k=3, maxIter=10, seed=s).fit(data).clusterCenters())) for s in range(10))
    assert _cost(pts, centres) <= 1.1 * best
    assign = {r["point_id"]: r for r in models.kmeans_assign(spark, path).collect()}
    d = np.sqrt(((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
    assert len(assign) == len(pts)
    for i, point_id in enumerate(ids):
        row = assign[point_id]
        assert row["cluster"] == int(np.argmin(d[i]))
        assert abs(row["distance"] - d[i].min()) < 1e-9
    counts = np.bincount([r["cluster"] for r in assign.values()], minlength=3)
    assert list(counts) == [r["size"] for r in result]


def test_trees_meet_their_error_bounds(spark):
    path = data_dir(FOLDER)
    tree = models.decision_tree(spark, path).collect()
    assert sum(r["label"] != r["prediction"] for r in tree) / len(tree) <= 0.1
    forest = models.random_forest(spark, path).collect()
    labels = [r["label"] for r in forest]
    majority = max(labels.count(0.0), labels.count(1.0)) / len(labels)
    assert sum(r["label"] != r["prediction"] for r in forest) / len(forest) < 1 - majority
    again = models.random_forest(spark, path).collect()
    assert sorted(map(tuple, forest)) == sorted(map(tuple, again))
    boosted = models.boosted_trees(spark, path).collect()
    assert all(r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0) for r in boosted)
    assert sum(r["label"] != r["prediction"] for r in boosted) / len(boosted) <= 0.1


def test_forest_description_and_reload(spark):
    path = data_dir(FOLDER)
    nodes = models.model_describe(spark, path).collect()
    for tree in {r["tree_id"] for r in nodes}:
        rows = [r for r in nodes if r["tree_id"] == tree]
        assert sum(r["parent_id"] is None for r in rows) == 1
        children = {}
        for r in rows:
            if r["parent_id"] is not None:
                children.setdefault(r["parent_id"], []).append(r["node_id"])
        for r in rows:
            assert len(children.get(r["node_id"], [])) == (0 if r["is_leaf"] else 2)
            assert (r["feature"] is None) == r["is_leaf"]
        depth = {r["node_id"]: 0 for r in rows if r["parent_id"] is None}
        pending = [r for r in rows if r["parent_id"] is not None]
        while pending:
            rest = []
            for r in pending:
                if r["parent_id"] in depth:
                    depth[r["node_id"]] = depth[r["parent_id"]] + 1
                else:
                    rest.append(r)
            pending = rest
        assert max(depth.values()) <= 4
    reloaded = models.model_save_load(spark, path).collect()
    assert reloaded and all(r["prediction_before"] == r["prediction_after"] for r in reloaded)


def test_held_out_jobs(spark):
    path = data_dir(FOLDER)
    valid = models.libsvm_scan(spark, path)
    n_two = valid.where("file_name = 'two_class.svm'").count()
    n_five = valid.where("file_name = 'five_class.svm'").count()
    forest = models.forest_train_evaluate(spark, path).first()
    assert forest["train_rows"] + forest["test_rows"] == n_two
    assert forest["test_error"] < 0.25
    tree = models.tree_train_evaluate(spark, path).first()
    assert tree["train_rows"] + tree["test_rows"] == n_five and tree["test_error"] <= 0.1
    boosted = models.boosted_train_evaluate(spark, path).first()
    assert boosted["train_rows"] + boosted["test_rows"] == n_two and boosted["test_error"] <= 0.1
    held = models.model_predict(spark, path)
    assert held.count() == forest["test_rows"]


def test_kmeans_of_odd_points(spark):
    few = spark.createDataFrame([([1.0, 2.0],)] * 4 + [([5.0, 2.0],)], "features_array array<double>")
    assert {tuple(c) for c in mops.train_kmeans(few)} == {(1.0, 2.0), (5.0, 2.0)}
    assert mops.train_kmeans(few.limit(0)) == []


def test_leaves_as_features(spark):
    path = data_dir(FOLDER)
    scored = models.boosted_feature_train_evaluate(spark, path).collect()
    held = {r["point_id"]: r["label"] for r in models.model_predict(spark, path).collect()}
    assert {r["point_id"]: r["label"] for r in scored} == held
    by_leaves = {}
    for r in scored:
        assert len(r["leaves"]) == 4 and r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)
        by_leaves.setdefault(tuple(r["leaves"]), []).append(r["probability"])
    assert all(len({leaves[t] for leaves in by_leaves}) in range(2, 9) for t in range(4))
    assert all(max(p) - min(p) < 1e-9 for p in by_leaves.values())
    assert sum(r["label"] != r["prediction"] for r in scored) / len(scored) <= 0.1


def test_roc_area_with_ties(spark):
    rng = np.random.default_rng(4)
    label, score = rng.integers(0, 2, 400).astype(float), rng.integers(0, 12, 400) / 12
    pairs = [(a > b) + (a == b) / 2 for a in score[label == 1] for b in score[label == 0]]
    table = spark.createDataFrame(list(zip(label.tolist(), score.tolist())), "label double, score double")
    assert abs(mops.area_under_roc(table) - np.mean(pairs)) < 1e-9


def test_model_selection(spark):
    path = data_dir(FOLDER)
    rows = models.model_select(spark, path).collect()
    assert [r["model"] for r in rows] == ["boosted", "forest", "logistic", "tree"]
    total = models.libsvm_scan(spark, path).where("file_name = 'two_class.svm'").count()
    assert {r["train_rows"] + r["test_rows"] for r in rows} == {total} and len({r["test_rows"] for r in rows}) == 1
    assert [r["chosen"] for r in rows].index(True) == int(np.argmax([r["auc"] for r in rows]))
    assert min(r["auc"] for r in rows) >= 0.7 and max(r["auc"] for r in rows) >= 0.9


def test_member_segments(spark):
    rows = clicks.member_segments(spark, data_dir("sf0.001")).collect()
    totals = click_totals(spark.read.parquet(f"{data_dir('sf0.001')}/click_messages.parquet"))
    assert sorted(r["emid"] for r in rows) == sorted(r["emid"] for r in totals.collect())
    logs = np.array([(np.log(r["messages"]), np.log(r["active_days"]), np.log1p(r["idle_days"])) for r in rows])
    points = (logs - logs.mean(axis=0)) / np.where(logs.std(axis=0) > 0, logs.std(axis=0), 1)
    segment = np.array([r["segment"] for r in rows])
    cost = sum(((points[segment == s] - points[segment == s].mean(axis=0)) ** 2).sum() for s in range(3))
    table = spark.createDataFrame([(Vectors.dense(p),) for p in points.tolist()], ["features"])
    best = min(_cost(points, np.array(KMeans(k=3, maxIter=10, seed=s).fit(table).clusterCenters())) for s in range(5))
    assert min(r["idle_days"] for r in rows) == 0 and cost <= 1.1 * best
