import math

import numpy as np
import pytest

from vectorlens.operators import clustering, pairs


@pytest.fixture(scope="module")
def grouped(spark):
    """1,500 vectors in 12 loose groups, a third of all rows copies of one of them."""
    rng = np.random.default_rng(6)
    x = rng.normal(size=(12, 16))[rng.integers(0, 12, 1000)] + rng.normal(size=(1000, 16)) * rng.choice([0.05, 0.2, 0.5], (1000, 1))
    x = np.concatenate([x, np.repeat(x[:1] * 2, 500, axis=0)]).astype(np.float32)
    rows = [(i * 7, "AB"[i % 2], v.tolist()) for i, v in enumerate(x)]
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1)[:, None]
    return spark.createDataFrame(rows, "id long, label string, vec array<float>").repartition(4), np.round(1 - unit @ unit.T, 12)


@pytest.mark.parametrize("most", [0.001, 0.02, 0.15, 1.2, 2.5])
def test_pairs_equal_brute_force(grouped, most):
    frame, distance = grouped
    if most > 1:
        frame, distance = frame.where("id < 7 * 300"), distance[:300, :300]
    want = {(int(i) * 7, int(j) * 7) for i, j in zip(*np.nonzero(np.triu(distance < most, 1)), strict=True)}
    got = pairs.pairs_within(frame, most, dim=16, blocks=20).select("id1", "id2", "distance").collect()
    assert len(got) == len(want) and {(r.id1, r.id2) for r in got} == want
    assert all(r.distance == pytest.approx(distance[r.id1 // 7, r.id2 // 7], abs=1e-11) for r in got[:2000])


@pytest.mark.parametrize("k", [30, 200_000])
def test_closest_pairs_equal_brute_force(grouped, k):
    frame, distance = grouped
    frame, distance = frame.where("id < 7 * 600"), distance[:600, :600]
    i, j = np.triu_indices(600, 1)
    order = np.lexsort((j, i, distance[i, j]))[:k]
    got = pairs.top_similar_pairs(frame, k, dim=16, blocks=12).select("id1", "id2").collect()
    want = [(int(a) * 7, int(b) * 7) for a, b in zip(i[order], j[order], strict=True)]
    assert len(got) == len(want) and (k > 30 or [tuple(r) for r in got] == want)


def test_groups_of_copies_stay_linear(grouped):
    frame, distance = grouped
    links = clustering.duplicate_links(frame, 0.001, dim=16)
    assert links.count() < 40 * len(distance)
    groups = clustering.connected_components(links.selectExpr("id AS a", "root AS b"))
    assert groups.groupBy("lab").count().agg({"count": "max"}).first()[0] >= 501
