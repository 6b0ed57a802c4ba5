import numpy as np
import pytest
from pyspark.sql import functions as F

from vectorlens.plans import anomaly
from vectorlens.plans import audit as jobs
from tests.conftest import assert_matches_sql

CASES = [
    (jobs.label_centroids, jobs.LABEL_CENTROIDS_SQL),
    (jobs.centroid_distance_matrix, jobs.CENTROID_DISTANCE_MATRIX_SQL),
    (jobs.nearest_centroid, jobs.NEAREST_CENTROID_SQL),
    (jobs.classify_rows, jobs.CLASSIFY_ROWS_SQL),
    (jobs.classification_accuracy, jobs.CLASSIFICATION_ACCURACY_SQL),
    (jobs.top_misclassified, jobs.TOP_MISCLASSIFIED_SQL),
    (jobs.corpus_overview, jobs.CORPUS_OVERVIEW_SQL),
    (jobs.seeded_clusters, jobs.SEEDED_CLUSTERS_SQL),
    (jobs.cluster_summary, jobs.CLUSTER_SUMMARY_SQL),
    (jobs.label_cluster_matrix, jobs.LABEL_CLUSTER_MATRIX_SQL),
    (jobs.label_silhouette, jobs.LABEL_SILHOUETTE_SQL),
    (jobs.silhouette_by_ticket, jobs.SILHOUETTE_BY_TICKET_SQL),
    (jobs.centroid_drift_weekly, jobs.CENTROID_DRIFT_WEEKLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_incremental_update_equals_full_recompute(spark, data_dir, scratch_dir):
    merged = jobs.centroid_incremental_update(spark, data_dir, out_dir=scratch_dir)
    assert_matches_sql(merged, jobs.LABEL_CENTROIDS_SQL, data_dir)


def test_closest_never_farther_than_own(spark, data_dir):
    from vectorlens.operators import centroids
    from vectorlens.plans import common

    v = common.vectors(common.tickets(spark, data_dir))
    c = centroids.label_centroids(v)
    d = centroids.nearest_reference(centroids.centroid_distances(v, c, keep_vec=True), c)
    assert d.where(F.col("closest_distance") > F.col("distance") + 1e-12).count() == 0


def _unit(rows):
    m = np.array([r["vec"] for r in rows], dtype=np.float64)
    return m / np.linalg.norm(m, axis=1)[:, None]


def test_kmeans_is_a_fixed_point(spark, data_dir):
    from vectorlens.plans import common

    got = jobs.kmeans_clusters(spark, data_dir, k=26)
    v = common.vectors(common.tickets(spark, data_dir), require_label=False).select("id", "vec").collect()
    ids = [r["id"] for r in v]
    x = _unit(v)
    assign = {r["ticket_id"]: (r["cluster"], r["distance"]) for r in got.collect()}
    assert set(assign) == set(ids)
    lab = np.array([assign[i][0] for i in ids])
    assert set(lab) == set(range(26))
    centres = np.array([x[lab == c].mean(axis=0) for c in range(26)])
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    d = 1 - x @ centres.T
    best = d.min(axis=1)
    own = d[np.arange(len(ids)), lab]
    assert np.all(own <= best + 1e-6)
    assert np.allclose(own, [assign[i][1] for i in ids], atol=1e-5)


def test_seeded_kmeans_is_stable(spark, data_dir):
    from vectorlens.plans import common

    got = jobs.seeded_kmeans(spark, data_dir).collect()
    v = common.vectors(common.tickets(spark, data_dir), require_label=False).select("id", "vec").collect()
    raw = {r["id"]: np.array(r["vec"], dtype=np.float64) for r in v}
    members = {}
    for r in got:
        members.setdefault(r["cluster"], []).append(r["ticket_id"])
    names = sorted(members)
    centres = np.array([np.mean([raw[i] for i in members[n]], axis=0) for n in names])
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    for r in got:
        x = raw[r["ticket_id"]] / np.linalg.norm(raw[r["ticket_id"]])
        d = 1 - centres @ x
        assert d[names.index(r["cluster"])] <= d.min() + 1e-9


def test_centroid_audit_matches_sql(spark, data_dir, scratch_dir):
    assert_matches_sql(jobs.centroid_audit(spark, data_dir, out_dir=scratch_dir), jobs.CENTROID_AUDIT_SQL, data_dir)


def test_dashboard_refresh_matches_sql(spark, odd_dir, scratch_dir):
    assert_matches_sql(jobs.dashboard_refresh(spark, odd_dir, out_dir=scratch_dir), jobs.DASHBOARD_REFRESH_SQL, odd_dir)


def test_silhouette_needs_two_labels(spark):
    from vectorlens.operators import clustering

    df = spark.createDataFrame([(1, "A", [1.0, 0.0]), (2, "A", [0.0, 1.0])], "id long, label string, vec array<float>")
    with pytest.raises(ValueError):
        clustering.label_silhouette(df, dim=2)


def test_silhouette_hand_values_match_brute_force(spark):
    from vectorlens.operators import clustering

    rows = [(1, "A", [1.0, 0.0]), (2, "B", [0.0, 1.0]), (3, "A", [4.0, 3.0]), (4, "B", [-3.0, 4.0]),
            (5, "A", [2.0, 0.0]), (6, "B", [2.0, 1.0]), (7, "C", [-1.0, 0.0])]
    df = spark.createDataFrame(rows, "id long, label string, vec array<float>")
    got = {r["label"]: r["silhouette"] for r in clustering.label_silhouette(df, dim=2).collect()}
    x = {i: np.array(v) / np.linalg.norm(v) for i, _, v in rows}
    lab = {i: l for i, l, _ in rows}
    per = {}
    for i in x:
        own = [j for j in x if j != i and lab[j] == lab[i]]
        if not own:
            s = 0.0
        else:
            a = np.mean([1 - x[i] @ x[j] for j in own])
            b = min(np.mean([1 - x[i] @ x[j] for j in x if lab[j] == l]) for l in set(lab.values()) if l != lab[i])
            s = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
        per.setdefault(lab[i], []).append(s)
    assert got == {l: round(float(np.mean(v)), 4) for l, v in per.items()}


@pytest.mark.parametrize("block_bytes", [1 << 20, 16], ids=["one block", "a block per label"])
def test_ticket_silhouettes_match_brute_force(spark, block_bytes):
    from vectorlens.operators import clustering

    # Row 7 is alone in C; row 9 has no label and gets no silhouette.
    rows = [(1, "A", [1.0, 0.0]), (2, "B", [0.0, 1.0]), (3, "A", [4.0, 3.0]), (4, "B", [-3.0, 4.0]),
            (5, "A", [2.0, 0.0]), (6, "B", [2.0, 1.0]), (7, "C", [-1.0, 0.0]), (9, None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "id long, label string, vec array<float>")
    got = {r["id"]: r for r in clustering.ticket_silhouettes(df, dim=2, block_bytes=block_bytes).collect()}
    kept = [r for r in rows if r[1] is not None]
    x = {i: np.array(v) / np.linalg.norm(v) for i, _, v in kept}
    lab = {i: l for i, l, _ in kept}
    assert set(got) == set(x)
    for i in x:
        own = [j for j in x if j != i and lab[j] == lab[i]]
        means = {l: np.mean([1 - x[i] @ x[j] for j in x if lab[j] == l]) for l in sorted(set(lab.values())) if l != lab[i]}
        nb = min(means, key=lambda l: (round(means[l], 12), l))
        r = got[i]
        assert r["nearest_other"] == nb
        assert abs(r["other_distance"] - means[nb]) < 1e-9
        if not own:
            assert r["own_distance"] is None and r["s"] == 0.0
        else:
            a = np.mean([1 - x[i] @ x[j] for j in own])
            assert abs(r["own_distance"] - a) < 1e-9
            b = means[nb]
            assert abs(r["s"] - (b - a) / max(a, b)) < 1e-9


def test_ticket_silhouette_tie_goes_to_first_label(spark):
    from vectorlens.operators import clustering

    rows = [(1, "A", [1.0, 0.0]), (2, "A", [1.0, 0.1]), (3, "B", [0.0, 1.0]), (4, "C", [0.0, -1.0]), (5, "B", [0.0, 2.0])]
    df = spark.createDataFrame(rows, "id long, label string, vec array<float>")
    got = {r["id"]: r["nearest_other"] for r in clustering.ticket_silhouettes(df, dim=2).collect()}
    # Row 1 is orthogonal to every B and C row: both means are exactly 1.
    assert got[1] == "B"


def test_over_budget_reference_tables_use_joins_with_same_results(spark, data_dir, monkeypatch):
    from vectorlens.operators import centroids
    from vectorlens.plans import common

    v = common.vectors(common.tickets(spark, data_dir))
    c = centroids.label_centroids(v).cache()

    def rows(df, cols):
        return sorted((r["id"],) + tuple(round(r[x], 9) if isinstance(r[x], float) else r[x] for x in cols) for r in df.collect())

    own = rows(centroids.centroid_distances(v, c), ["label", "distance"])
    near = rows(centroids.nearest_reference(v, c), ["closest", "closest_distance"])
    # A budget below one centroid row sends both searches down their join paths.
    monkeypatch.setattr(centroids, "BROADCAST_BYTES", 1)
    assert centroids._collect_references(c, "label", "centroid", 384) is None
    assert rows(centroids.centroid_distances(v, c), ["label", "distance"]) == own
    assert rows(centroids.nearest_reference(v, c), ["closest", "closest_distance"]) == near


@pytest.mark.parametrize("job", [anomaly.label_distance_stats, jobs.classification_accuracy, jobs.cluster_summary])
def test_plans_do_not_read_texts_they_do_not_use(spark, data_dir, job, capsys):
    job(spark, data_dir).explain("formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema")]
    assert scans and not any("description" in line for line in scans)
