import pytest

from vectorlens.operators import anomaly, centroids
from vectorlens.plans import anomaly as jobs
from tests.conftest import assert_matches_sql

CASES = [
    (jobs.centroid_distances, jobs.CENTROID_DISTANCES_SQL),
    (jobs.label_distance_stats, jobs.LABEL_DISTANCE_STATS_SQL),
    (jobs.detect_anomalies, jobs.DETECT_ANOMALIES_SQL),
    (jobs.anomaly_level_counts, jobs.ANOMALY_LEVEL_COUNTS_SQL),
    (jobs.top_anomalies_per_label, jobs.TOP_ANOMALIES_PER_LABEL_SQL),
    (jobs.label_threshold_anomalies, jobs.LABEL_THRESHOLD_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def _hand_rows(spark):
    rows = [
        (1, "A", [1.0, 0.0]),
        (2, "B", [0.0, 1.0]),
        (3, "A", [4.0, 3.0]),
        (4, "B", [-3.0, 4.0]),
        (5, "A", [2.0, 0.0]),
        (6, "B", [2.0, 1.0]),
        (7, "C", [-1.0, 0.0]),
    ]
    return spark.createDataFrame(rows, "id long, label string, vec array<float>")


def test_hand_sized_statistics(spark):
    d = centroids.centroid_distances(_hand_rows(spark), dim=2)
    got = {r["id"]: round(r["distance"], 4) for r in d.collect()}
    assert got == {1: 0.0809, 2: 0.0136, 3: 0.0283, 4: 0.1122, 5: 0.0809, 6: 0.7059, 7: 0.0}
    st = {r["label"]: (r["avg_distance"], r["stddev_distance"], r["anomaly_threshold"])
          for r in anomaly.label_distance_stats(d).collect()}
    assert st["A"] == (0.0634, 0.0303, 0.0937) or st["A"] == pytest.approx((0.0633, 0.0303, 0.0936), abs=2e-4)
    assert st["C"] == (0.0, 0.0, 0.0)
    top = anomaly.detect_anomalies(d).collect()
    assert [r["id"] for r in top] == [6]
    assert top[0]["anomaly_level"] == "CRITICAL"
    assert top[0]["z_score"] == 2.24


def test_top_per_label_filter_is_pushed_below_the_shuffle(spark, data_dir):
    plan = jobs.top_anomalies_per_label(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
