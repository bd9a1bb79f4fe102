"""Hard negatives against a comparison of all rows, over several blocks of anchors and rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from custlens.llm import hard_negatives


def brute_force(rows, positives=5, negatives=10):
    rows = [(i, label, np.floor(256 * np.array(v, float))) for i, label, v in rows]
    found = []
    for a, (anchor, label, x) in enumerate(rows):
        if anchor % 10:
            continue
        scored = sorted((-int(x @ v), i, lab) for b, (i, lab, v) in enumerate(rows) if b != a and len(v) == len(x))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [(i, -s) for s, i, lab in scored if lab != label and 30 * -score <= 100 * -s <= 90 * -score]
            found += [(anchor, positive, n + 1, i, -score, s) for n, (i, s) in enumerate(inside[:negatives])]
    return sorted(found)


def random_rows(cone: float, n: int = 700):
    rnd = np.random.default_rng(5)
    vectors = rnd.standard_normal((n, 12)) * (1 - cone) + cone * np.ones(12)
    vectors[::9] = vectors[3]
    return [(i, int(rnd.integers(4)), [float(x) for x in np.float32(v)]) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("cone", [0.0, 0.8])
def test_equals_a_comparison_of_all_rows(spark, monkeypatch, cone):
    monkeypatch.setattr(hard_negatives, "BLOCK", 40)
    rows = random_rows(cone)
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, rank string")
    got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_odd_rows(spark):
    inf, nan = float("inf"), float("nan")
    usable = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.5, 0.0]), (3, 2, [0.5, 1.0]), (10, 3, [1.0, 1.0]), (20, 1, [1.0]), (21, 1, [0.5]), (30, 1, [])]
    unusable = [(4, None, [1.0, 0.0]), (5, 1, None), (6, 2, [None, 1.0]), (7, 2, [inf, 1.0]), (8, 2, [nan, 1.0]), (None, 2, [0.5, 0.0]), (40, 1, [nan, 0.0])]
    vectors = spark.createDataFrame(usable + unusable, "vec_id long, label int, embedding array<float>")
    anchor = F.col("vec_id") % 10 == 0
    got = hard_negatives.hard_negatives(vectors, anchor)
    assert sorted(map(tuple, got.collect())) == brute_force(usable)
    assert hard_negatives.hard_negatives(vectors.limit(0), anchor).count() == 0


def test_bounds_spare_most_scores():
    """Where vectors lie in tight groups, most rows are passed over without a score."""
    rnd = np.random.default_rng(2)
    centres = rnd.standard_normal((20, 32)) * 1000
    anchors, rows = (np.round(centres[rnd.integers(20, size=n)] + rnd.standard_normal((n, 32)) * 10) for n in (200, 2000))
    order, parent, edge = hard_negatives.spanning_tree(anchors)
    place = np.argsort(order)
    tree = pd.DataFrame({"vector": list(anchors[order]), "parent": np.where(parent < 0, -1, place[parent])[order], "edge": edge[order]})
    scored = 0
    for at, chosen, scores in hard_negatives.tree_scores(tree, rows, lambda _, low, high: hard_negatives.reaching_best(np.arange(2000), low, high, 10)):
        exact = rows @ anchors[order[at]]
        assert sorted(scores)[-10:] == sorted(exact)[-10:]
        scored += len(chosen)
    assert scored < 0.3 * 200 * 2000
