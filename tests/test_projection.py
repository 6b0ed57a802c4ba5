import numpy as np
import pytest

from vectorlens.operators import projection
from vectorlens.plans import common
from vectorlens.plans import projection as jobs


def _matrix(spark, data_dir):
    rows = common.vectors(common.tickets(spark, data_dir), require_label=False, payload=()).select("id", "vec").collect()
    return [r["id"] for r in rows], np.array([r["vec"] for r in rows], dtype=np.float64)


def _reference(x, k):
    c = x - x.mean(axis=0)
    cov = c.T @ c / (len(x) - 1)
    w, v = np.linalg.eigh(cov)
    order = np.argsort(w)[::-1][:k]
    comps = v[:, order].T
    for i in range(k):
        j = np.argmax(np.abs(comps[i]))
        if comps[i, j] < 0:
            comps[i] = -comps[i]
    return w[order], np.trace(cov), comps, c


def test_variance_explained_matches_numpy(spark, data_dir):
    ids, x = _matrix(spark, data_dir)
    w, tr, _, _ = _reference(x, 10)
    got = jobs.pca_variance_explained(spark, data_dir).orderBy("component").collect()
    assert [r["component"] for r in got] == list(range(1, 11))
    assert np.allclose([r["variance"] for r in got], w, rtol=1e-6, atol=1e-9)
    assert np.allclose([r["share"] for r in got], w / tr, atol=1e-9)


def test_projection_matches_numpy(spark, data_dir):
    ids, x = _matrix(spark, data_dir)
    w, _, comps, c = _reference(x, 3)
    exp = c @ comps[:2].T
    got = {r["ticket_id"]: (r["pc1"], r["pc2"]) for r in jobs.pca_project(spark, data_dir).collect()}
    assert set(got) == set(ids)
    pc1 = np.array([got[i][0] for i in ids])
    assert np.allclose(pc1, exp[:, 0], atol=1e-6)
    if (w[1] - w[2]) / w[1] > 1e-6:
        pc2 = np.array([got[i][1] for i in ids])
        assert np.allclose(pc2, exp[:, 1], atol=1e-6)


def test_distinct_eigenvalues_on_hand_data(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((200, 4)) * np.array([5.0, 3.0, 1.0, 0.5])
    df = spark.createDataFrame([(i, None, [float(v) for v in row]) for i, row in enumerate(x)], "id long, label string, vec array<float>")
    model = projection.fit(df, 2, dim=4)
    got = {r["id"]: (r["pc1"], r["pc2"]) for r in projection.project(df, model, dim=4).collect()}
    xf = x.astype(np.float32).astype(np.float64)
    w, _, comps, c = _reference(xf, 2)
    exp = c @ comps.T
    assert np.allclose([got[i][0] for i in range(200)], exp[:, 0], atol=1e-6)
    assert np.allclose([got[i][1] for i in range(200)], exp[:, 1], atol=1e-6)


def test_single_row_lies_in_the_origin(spark):
    df = spark.createDataFrame([(1, "A", [1.0, 2.0, 3.0])], "id long, label string, vec array<float>")
    row = projection.project(df, projection.fit(df, 2, dim=3, least=1), dim=3).first()
    assert (row.pc1, row.pc2) == (0.0, 0.0)
    with pytest.raises(ValueError):
        projection.fit(df, 2, dim=3)


def test_map_writes_every_usable_ticket(spark, data_dir, scratch_dir):
    got = jobs.corpus_map(spark, data_dir, scratch_dir)
    want = jobs.pca_project(spark, data_dir)
    assert spark.read.parquet(f"{scratch_dir}/points").count() == want.count() > 0
    near = lambda df: sorted((r.ticket_id, r.department, round(r.pc1, 6), round(abs(r.pc2), 6)) for r in df.collect())
    assert near(got) == near(want)


def test_empty_input_is_an_error(spark):
    df = spark.createDataFrame([], "id long, label string, vec array<float>")
    with pytest.raises(ValueError):
        projection.fit(df, 2, dim=4)
