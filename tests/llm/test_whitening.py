import numpy as np
import pytest

from vectorlens.llm import queries, whitening


def expected(vectors, scale, count):
    """Plain double-precision result: distinct vectors' mean, covariance and whitened components."""
    x = np.floor(np.array(vectors, np.float64) * scale).astype(np.int64)
    own = np.unique(x, axis=0)
    n, total = len(own), own.sum(axis=0)
    away = own - total / n
    value, axes = np.linalg.eigh(away.T @ away / n)
    value, axes = value[::-1][:count], axes[:, ::-1][:, :count]
    white = (x - total / n) @ axes / np.sqrt(value)
    return n, ((n * x - total) ** 2).sum(axis=1), white, value / np.var(own, axis=0).sum()


def test_components_equal_plain_linear_algebra(spark):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(300, 6)) * [4, 3, 2, 1, 0.6, 0.3]).astype(np.float32)
    good = np.concatenate([good, good[:40]])  # repeated vectors count once
    rows = [(i, v.tolist(), "x", None) for i, v in enumerate(good)]
    rows += [(900, None, "", 1), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], "", 1), (902, [float("nan")] * 6, "", 1), (903, [float("-inf")] + [0.0] * 5, "", 1)]
    rows += [(904, [], "", 1), (905, [1.0], "", 1), (None, good[0].tolist(), "", 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string, whitened int")
    found, model = whitening.whiten(frame, components=4)
    got = whitening.components(found, model).collect()
    n, deviation, white, share = expected(good, 64, 4)
    assert len(got) == 4 * (len(good) + 1) and {r.n for r in got} == {n}
    assert {r.identity_error for r in got} == {model.identity_error} and model.identity_error < 1e-10
    sign = {}
    for r in sorted(got, key=lambda r: (r.component, r.id is None, r.id)):
        i, k = r.id or 0, r.component - 1
        assert r.deviation == deviation[i] and r.explained == pytest.approx(share[k], rel=1e-9)
        assert r.whitened * sign.setdefault(k, np.sign(r.whitened * white[i, k])) == pytest.approx(white[i, k], abs=1e-8)


@pytest.mark.parametrize(
    "values", [[9, 4, 1, 0], [5, 5, 5, 3, 3 + 1e-9, 1, 1e-3, 0], [2, 2, 2], [0, 0], [7], [*range(1, 61)], [*(4 + 1e-6 * k for k in range(10)), 1, 0.5]]
)
def test_eigenvectors_of_close_and_equal_eigenvalues(values):
    values = np.sort(np.array(values, np.float64))[::-1]
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.eigenvectors(matrix)
    size = max(values[0], 1)
    assert np.abs(found - values).max() < 1e-13 * size
    assert np.abs(matrix @ axes - axes * found).max() < 1e-13 * size
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-14


def test_equal_and_missing_vectors_have_no_components(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found, model = whitening.whiten(frame)
    assert [(r.deviation, r.whitened) for r in found.collect()] == [(0, []), (0, [])]
    assert whitening.components(found, model).count() == 0
    found, model = whitening.whiten(frame.limit(0))
    assert model is None and whitening.components(found, model).count() == 0


def test_every_embedding_gets_sixteen_components(spark, data_dir):
    got = queries.whitened_embeddings(spark, data_dir).toPandas()
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").orderBy("vec_id").toPandas()
    n, deviation, white, share = expected(table["embedding"].tolist(), 64, 16)
    wide = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.abs(wide) - np.abs(white)).max() < 1e-8
    first = got[got["component"] == 1].sort_values("vec_id")
    assert first["deviation"].tolist() == deviation.tolist() and set(got["n"]) == {n}
    assert np.allclose(got.groupby("component")["explained"].first(), share, rtol=1e-9)
