import numpy as np
import pytest
from pyspark.sql import functions as F

from vectorlens.functions import embedding as emb
from vectorlens.plans import tickets as jobs
from vectorlens.sources.tables import read_named
from tests.conftest import assert_matches_sql, duck

CASES = [
    (jobs.count_vectorized, jobs.COUNT_VECTORIZED_SQL),
    (jobs.count_by_label, jobs.COUNT_BY_LABEL_SQL),
    (jobs.embedding_coverage_by_label, jobs.EMBEDDING_COVERAGE_BY_LABEL_SQL),
    (jobs.vector_validation, jobs.VECTOR_VALIDATION_SQL),
    (jobs.vector_quality_report, jobs.VECTOR_QUALITY_REPORT_SQL),
    (jobs.severity_consistency_check, jobs.SEVERITY_CONSISTENCY_CHECK_SQL),
    (jobs.l2_normalize_vectors, jobs.L2_NORMALIZE_VECTORS_SQL),
    (jobs.base_text_duplicates, jobs.BASE_TEXT_DUPLICATES_SQL),
    (jobs.intake_dedupe, jobs.INTAKE_DEDUPE_SQL),
    (jobs.intake_validation, jobs.INTAKE_VALIDATION_SQL),
    (jobs.mean_pool_tokens, jobs.MEAN_POOL_TOKENS_SQL),
    (jobs.enrich_and_embed_new, jobs.ENRICH_AND_EMBED_NEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_append_tickets_keeps_rows_and_assigns_fresh_ids(spark, data_dir, scratch_dir):
    out = jobs.append_tickets(spark, data_dir, out_dir=scratch_dir)
    con = duck(data_dir)
    n_tickets, max_id = con.execute("SELECT count(*), max(ticket_id) FROM tickets").fetchone()
    n_events = con.execute("SELECT count(DISTINCT intake_id) FROM ticket_intake").fetchone()[0]
    rejected = len(con.execute(jobs.INTAKE_VALIDATION_SQL).fetchall())
    assert out.count() == n_tickets + n_events - rejected
    assert out.select("ticket_id").distinct().count() == out.count()
    new = out.where(F.col("intake_id").isNotNull())
    assert new.where(F.col("embedding").isNotNull()).count() == 0
    given = {r[0]: r[1] for r in con.execute(
        "SELECT DISTINCT intake_id, ticket_id FROM ticket_intake WHERE ticket_id IS NOT NULL").fetchall()}
    for r in new.collect():
        if r["intake_id"] in given:
            assert r["ticket_id"] == given[r["intake_id"]]
        else:
            assert r["ticket_id"] > max_id


def test_enrich_twice_appends_72_rows(spark, data_dir, scratch_dir):
    from vectorlens.operators import intake

    t = spark.read.parquet(f"{data_dir}/tickets.parquet")
    books = read_named(spark, data_dir, "phrasebooks")
    once = t.select(*jobs.TICKET_COLUMNS).unionByName(intake.enrich_rows(t, books, seed=1))
    twice = once.unionByName(intake.enrich_rows(once, books, seed=2))
    new = twice.where(F.col("ticket_id") > t.agg(F.max("ticket_id")).first()[0]).orderBy("ticket_id").collect()
    assert len(new) == 72
    assert len({r["ticket_id"] for r in new}) == 72
    assert [r["department"] for r in new[:36]] == ["ENGINEERING"] * 18 + ["SECURITY"] * 18
    assert all(r["description"].endswith("]") and "[EnrichID: " in r["description"] for r in new)
    assert all(r["embedding"] is None for r in new)


def test_generate_demo_tickets(spark, data_dir, scratch_dir):
    books = read_named(spark, data_dir, "phrasebooks")
    out = jobs.generate_demo_tickets(spark, books, scratch_dir)
    rows = out.collect()
    assert sorted(r["ticket_id"] for r in rows) == list(range(1, 123))
    per = {}
    for r in rows:
        per[r["department"]] = per.get(r["department"], 0) + 1
    assert per == {"ADMINISTRATION": 17, "ENGINEERING": 53, "SECURITY": 52}
    assert all(len(r["embedding"]) == 384 for r in rows)
    pilot = [r for r in rows if r["ticket_id"] <= 50]
    assert all("[LogID: " in r["description"] for r in pilot)


def test_embed_missing_only_touches_null_vectors_and_is_idempotent(spark, data_dir, scratch_dir):
    before = {r["ticket_id"]: r["embedding"] for r in spark.read.parquet(f"{data_dir}/tickets.parquet").collect()}
    once = jobs.embed_missing_rows(spark.read.parquet(f"{data_dir}/tickets.parquet"))
    once.write.parquet(f"{scratch_dir}/once")
    once = spark.read.parquet(f"{scratch_dir}/once")
    twice = {r["ticket_id"]: r["embedding"] for r in jobs.embed_missing_rows(once).collect()}
    got = {r["ticket_id"]: r for r in once.collect()}
    for tid, vec in before.items():
        if vec is not None:
            assert got[tid]["embedding"] == vec
        elif got[tid]["description"] is None:
            assert got[tid]["embedding"] is None
        else:
            assert len(got[tid]["embedding"]) == 384
        assert twice[tid] == got[tid]["embedding"]


def test_hashing_embedder_is_deterministic_and_unit(spark):
    # Made-up ticket texts for the test.
    rows = [(1, "Coolant pump failed in ring B"), (2, "coolant PUMP failed in ring b!"), (3, None), (4, "")]
    df = spark.createDataFrame(rows, "id long, text string").repartition(3)
    got = {r["id"]: r["embedding"] for r in emb.embed_text(df, "text").collect()}
    assert got[1] == got[2]
    assert abs(np.linalg.norm(got[1]) - 1) < 1e-6
    assert got[3] is None
    assert not any(got[4])


def test_tokenize_pads_and_frames(spark, data_dir):
    t = jobs.tokenize_descriptions(spark, data_dir).collect()
    for r in t:
        assert len(r["input_ids"]) == len(r["attention_mask"]) == len(r["token_type_ids"]) == 128
        n = sum(r["attention_mask"])
        assert r["input_ids"][0] == emb.CLS_ID and r["input_ids"][n - 1] == emb.SEP_ID
        assert all(i == 0 for i in r["input_ids"][n:])


def test_encode_then_pool_ignores_padding(spark):
    ids = [101, 2000, 3000, 102] + [0] * 124
    mask = [1, 1, 1, 1] + [0] * 124
    df = spark.createDataFrame([(1, ids, mask, [0] * 128)], "ticket_id long, input_ids array<long>, attention_mask array<long>, token_type_ids array<long>")
    enc = emb.LookupEncoder(dim=8)
    states = emb.encode_tokens(df, enc)
    pooled = emb.mean_pool(states).collect()[0]["embedding"]
    table = enc.table()
    exp = table[[101, 2000, 3000, 102]].astype(np.float64).mean(axis=0)
    exp /= np.linalg.norm(exp)
    assert np.allclose(pooled, exp, atol=1e-6)


def test_pool_hand_values(spark):
    df = spark.createDataFrame(
        [(1, [1, 1, 0], [[1.0, 2.0], [5.0, 6.0], [9.0, 9.0]]), (2, [0, 0, 0], [[1.0, 1.0], [1.0, 1.0], [1.0, 1.0]])],
        "ticket_id long, attention_mask array<long>, token_embeddings array<array<float>>",
    )
    got = {r["ticket_id"]: r["embedding"] for r in emb.mean_pool(df).collect()}
    assert np.allclose(got[1], [0.6, 0.8])
    assert list(got[2]) == [0.0, 0.0]


def test_every_ticket_is_embedded_anew(spark, odd_dir, scratch_dir):
    got = jobs.embed_all(spark, odd_dir, scratch_dir)
    old = spark.read.parquet(f"{odd_dir}/tickets.parquet")
    assert sorted(map(str, got.drop("embedding").collect())) == sorted(map(str, old.select(got.drop("embedding").columns).collect()))
    vectors = {}
    for r in got.select("description", "embedding").collect():
        assert (r.embedding is None) == (r.description is None)
        if r.embedding is not None:
            assert len(r.embedding) == 384 and round(sum(x * x for x in r.embedding), 5) in (0, 1)
            assert vectors.setdefault(r.description, r.embedding) == r.embedding
