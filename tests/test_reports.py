"""The tables that report jobs write beside the one they return."""

from tests.conftest import assert_matches_sql
from vectorlens.plans import audit, tickets


def test_dashboard_takes_no_vectors_back_from_python(spark, data_dir, scratch_dir, monkeypatch):
    returned, real = [], audit.centroids.nearest_reference

    def nearest(*args, **options):
        found = real(*args, **options)
        returned.extend(found.columns)
        return found

    monkeypatch.setattr(audit.centroids, "nearest_reference", nearest)
    assert_matches_sql(audit.dashboard_refresh(spark, data_dir, out_dir=scratch_dir), audit.DASHBOARD_REFRESH_SQL, data_dir)
    assert "closest" in returned and "vec" not in returned


def test_built_table_embeds_every_new_ticket_with_a_text(spark, odd_dir, scratch_dir):
    got = tickets.build_ticket_table(spark, odd_dir, out_dir=scratch_dir)
    new = got.where("intake_id is not null")
    assert new.count() > 0
    assert new.where("(embedding is null) <> (description is null) or size(embedding) <> 384").count() == 0
    assert got.where("intake_id is null").count() == spark.read.parquet(f"{odd_dir}/tickets.parquet").count()
    assert spark.read.parquet(f"{scratch_dir}/vectorized_rows").first()[0] == got.where("embedding is not null").count()


def test_own_and_closest_centroid_come_from_one_pass_over_the_vectors(spark, data_dir):
    from vectorlens.operators import centroids
    from vectorlens.plans import common, review

    v = common.vectors(common.tickets(spark, data_dir), payload=())
    scored = review._scored(v)
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    cents = centroids.label_centroids(v)
    want = {r.id: r.distance for r in centroids.centroid_distances(v, cents).collect()}
    closest = {r.id: (r.closest, r.closest_distance) for r in centroids.nearest_reference(v, cents).collect()}
    got = scored.collect()
    assert len(got) == len(want) and all(abs(r.distance - want[r.id]) < 1e-11 for r in got)
    assert all(r.closest == closest[r.id][0] and abs(r.closest_distance - closest[r.id][1]) < 1e-11 for r in got)
