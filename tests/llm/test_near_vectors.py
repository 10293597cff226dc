"""Near-duplicate embeddings against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from feedlane.llm.near_vectors import near_vectors


def all_pairs(rows: list[tuple], least: float) -> dict:
    good = {i: (label, np.array(v, float)) for i, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all() and any(v)}
    linked = {
        i: {j for j, (other, b) in good.items() if other == label and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= least}
        for i, (label, a) in good.items()
    }
    group = {i: i for i, *_ in rows}
    for _ in range(30):
        group = {i: min(group[j] for j in linked.get(i, set()) | {i}) for i in group}
    return {i: (max(len(linked.get(i, set())) - 1, 0), group[i], group[i] == i) for i in group}


@pytest.mark.parametrize("sizes", [{}, {"cell_rows": 40, "block_rows": 30}, {"cell_rows": 10, "most_pivots": 8, "block_rows": 7}])
def test_groups_equal_all_pairs(spark, sizes):
    rng, rows = np.random.default_rng(2), []
    centres = rng.normal(size=(3, 12))
    for noise, centre, n in ((0.02, 0, 90), (0.12, 1, 60), (0.3, 2, 60), (3, 0, 120)):  # dense, looser, chained and apart
        rows += [(centres[centre] + rng.normal(size=12) * noise).tolist() for _ in range(n)]
    rows += [rows[5]] * 20 + [[2 * x for x in rows[5]]] + [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1.0, 0.0], [2.0, 0.0], [1e300] * 12]
    rows = [(3 * i, v, None if i % 50 == 7 else f"l/{i % 4 // 3}") for i, v in enumerate(rows)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string").repartition(3)
    want = all_pairs([r for r in rows if r[1] != [1e300] * 12], 0.98) | {rows[-1][0]: (0, rows[-1][0], True)}
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vectors(table, **sizes).collect()}
    assert got == want
    assert max(n for n, *_ in want.values()) > 50


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_vectors(empty).count() == 0
