"""Near-duplicate vectors are found also where many vectors point one way."""

import numpy as np
import pytest

from custlens.llm import embedding_dedup


@pytest.mark.parametrize("crowded", [0.0, 0.33, 0.9])
def test_links_of_pairs_in_a_cone(spark, monkeypatch, crowded):
    monkeypatch.setattr(embedding_dedup, "NEIGHBOURS", 16)
    rnd = np.random.default_rng(1)
    n, size, pairs = 3000, 48, 300

    def unit(x):
        return x / np.linalg.norm(x, axis=-1, keepdims=True)

    vectors, cone = unit(rnd.standard_normal((n, size))), unit(rnd.standard_normal(size))
    inside = rnd.random(n) < crowded
    vectors[inside] = unit(0.5 * vectors[inside] + cone)
    aside = rnd.standard_normal((pairs, size))
    aside = unit(aside - (aside * vectors[:pairs]).sum(axis=1, keepdims=True) * vectors[:pairs])
    partners = 0.92 * vectors[:pairs] + np.sqrt(1 - 0.92**2) * aside
    every = np.concatenate([vectors, partners])
    near = every @ every.T >= 0.9
    np.fill_diagonal(near, False)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(every)]
    found = {r["vec_id"]: r for r in embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert sum(r["n_links"] for r in found.values()) >= 0.95 * near.sum()
    assert all(found[i]["n_links"] <= near[i].sum() for i in range(len(every)))
