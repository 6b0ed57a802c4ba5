import math

import pytest
from pyspark.sql import functions as F

from vectorlens.functions import vectors as V


def _df(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [3.0, 4.0]),
        (3, [0.0, 0.0]),
        (4, [1.0, None]),
        (5, [float("nan"), 1.0]),
        (6, [1.0, 2.0, 3.0]),
        (7, None),
        (8, [float("inf"), 0.0]),
        (9, [-0.0, 0.0]),
    ]
    return spark.createDataFrame(rows, "id long, v array<float>")


def test_usable_and_problems(spark):
    got = {r["id"]: (r["u"], r["p"]) for r in _df(spark).select(
        "id", V.is_usable("v", 2).alias("u"), V.vector_problem("v", 2).alias("p")).collect()}
    assert got == {
        1: (True, None), 2: (True, None), 3: (False, "zero_vector"), 4: (False, "null_element"),
        5: (False, "non_finite"), 6: (False, "wrong_dimension"), 7: (False, None), 8: (False, "non_finite"),
        9: (False, "zero_vector"),
    }


def test_cosine_distance_is_scale_free_and_symmetric(spark):
    df = spark.createDataFrame([([1.0, 0.0], [2.0, 0.0]), ([1.0, 0.0], [-3.0, 0.0]), ([1.0, 1.0], [0.0, 5.0])], "a array<float>, b array<float>")
    got = [(round(r["ab"], 12), round(r["ba"], 12)) for r in df.select(
        V.cosine_distance("a", "b").alias("ab"), V.cosine_distance("b", "a").alias("ba")).collect()]
    assert got == [(0.0, 0.0), (2.0, 2.0), (round(1 - 1 / math.sqrt(2), 12),) * 2]


def test_l2_normalize_keeps_length_and_zero(spark):
    out = {r["id"]: r["v"] for r in V.l2_normalize(_df(spark).where(F.col("v").isNotNull()), "v").collect()}
    assert out[2] == pytest.approx([0.6, 0.8])
    assert out[3] == [0.0, 0.0]
    assert out[4] is None and out[5] is None and out[8] is None
    assert len(out[6]) == 3


def test_to_vector_checks_length(spark):
    ok = spark.createDataFrame([([1.0, 2.0],), (None,)], "v array<double>")
    assert [r[0] for r in ok.select(V.to_vector("v", 2)).collect()] == [[1.0, 2.0], None]
    bad = spark.createDataFrame([([1.0, 2.0, 3.0],)], "v array<double>")
    with pytest.raises(Exception):
        bad.select(V.to_vector("v", 2)).collect()
