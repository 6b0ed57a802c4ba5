import os

import numpy as np

from tests.conftest import duck


def test_approx_quantiles_within_one_percent_of_exact_rank(spark, data_dir):
    import math

    from vectorlens.plans import anomaly, common

    exact = {}
    for dep, d in duck(data_dir).execute(
        "WITH" + common.SQL_USABLE + "," + common.SQL_CENTROIDS + "," + common.SQL_OWN_DISTANCE
        + " SELECT department, dist FROM own"
    ).fetchall():
        exact.setdefault(dep, []).append(d)
    got = {r["department"]: r for r in anomaly.approx_distance_quantiles(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for dep, values in exact.items():
        values.sort()
        n = len(values)
        assert got[dep]["tickets"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[dep][col]
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks, (dep, col)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (dep, col, ranks, target)
