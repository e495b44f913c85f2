"""Vector groups against all pairs, with blocks small enough to be split."""

import numpy as np
import pytest

from ledgerline.llm import embeddings
from tests.llm.brute import components


@pytest.mark.parametrize("block", [40, 4096])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    made = np.random.default_rng(5)
    centres = made.normal(size=(12, 16))
    vectors = [(centres[0 if k % 3 else made.integers(12)] + made.choice([0, 0.1, 0.3]) * made.normal(size=16)).astype(np.float32) for k in range(240)]
    unit = np.array(vectors, float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    roots = components(range(240), zip(*np.nonzero(near)))
    expected = {k: (int(near[k].sum()), roots[k]) for k in range(240)}
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    expected |= {300 + k: (0, 300 + k) for k in range(len(odd))}
    rows = [*enumerate(v.tolist() for v in vectors), *((300 + k, v) for k, v in enumerate(odd))]
    found = embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == expected


def test_empty_table(spark):
    assert embeddings.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
