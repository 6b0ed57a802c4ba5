"""Corrections and reviews of the ticket table, against SQL and against rows made up for the tests."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from vectorlens.functions.vectors import register_sql_functions
from vectorlens.plans import corrections, review, search
from vectorlens.sources.tables import DEPARTMENTS_SCHEMA, TICKETS_SCHEMA

CASES = [
    (corrections.relabel_tickets, corrections.RELABEL_TICKETS_SQL),
    (corrections.missed_duplicates, corrections.MISSED_DUPLICATES_SQL),
    (review.anomaly_review_list, review.ANOMALY_REVIEW_LIST_SQL),
    (review.department_vocabulary, review.DEPARTMENT_VOCABULARY_SQL),
    (search.answer_contexts, search.ANSWER_CONTEXTS_SQL),
]


@pytest.mark.parametrize("odd", [False, True], ids=["clean", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, odd_dir, job, sql, odd):
    folder = odd_dir if odd else data_dir
    assert_matches_sql(job(spark, folder), sql, folder)


def _vec(angle: float, size: int = 384, scale: float = 1.0) -> list:
    return [float(scale * np.cos(angle)), float(scale * np.sin(angle))] + [0.0] * (size - 2)


def _tables(spark, folder: str, rows: list) -> str:
    """A folder with made-up tickets (department, description, vector), numbered from 1."""
    day = datetime.datetime(2026, 1, 1)
    tickets = [(i, "LOW", dep, text, vec, day - datetime.timedelta(days=i)) for i, (dep, text, vec) in enumerate(rows, 1)]
    spark.createDataFrame(tickets, TICKETS_SCHEMA).write.parquet(f"{folder}/tickets.parquet")
    names = [("SUPPORT", "LOW", "ops", True), ("BILLING", "LOW", "ops", False)]
    spark.createDataFrame(names, DEPARTMENTS_SCHEMA).write.parquet(f"{folder}/departments.parquet")
    return folder


class Model:
    """Gives every text the same ``dim`` values."""

    def __init__(self, dim: int):
        self.dim = dim

    def column(self, text):
        return F.when(F.col(text).isNotNull(), F.array_repeat(F.lit(0.5).cast("float"), self.dim))


def test_repair_embeds_only_what_has_no_sound_vector(spark, scratch_dir):
    rows = [("A", "x", _vec(1, scale=3)), ("A", "x", None), (None, None, None), ("A", None, [1.0]), ("A", "y", _vec(1, 768)),
            ("A", "y", [float("nan")] * 384), ("A", "", [0.0] * 384)]
    folder = _tables(spark, scratch_dir, rows)
    got = corrections.repair_vectors(spark, folder, embedder=Model(384)).orderBy("ticket_id").collect()
    assert [r["vector_state"] for r in got] == ["kept", "embedded", "no_text", "no_text", "repaired", "repaired", "repaired"]
    assert got[0]["embedding"] == spark.read.parquet(f"{folder}/tickets.parquet").where("ticket_id = 1").first()["embedding"]
    assert got[2]["embedding"] is None and got[3]["embedding"] is None
    assert all(r["embedding"] == [0.5] * 384 for r in (got[1], *got[4:]))


def test_repair_writes_nothing_when_the_model_has_another_length(spark, scratch_dir):
    folder = _tables(spark, scratch_dir, [("A", "x", None)])
    with pytest.raises(Exception, match="expected 384 finite values, got 768"):
        corrections.repair_vectors(spark, folder, out_dir=f"{folder}/out", embedder=Model(768))
    with pytest.raises(Exception):
        spark.read.parquet(f"{folder}/out/tickets")


def test_relabel_cases_and_written_tables(spark, scratch_dir):
    rows = [("SUPPORT", "a", _vec(0.0)), (" support", "b", _vec(0.1)), ("BILLING", "c", _vec(1.5)), ("BILLING", "d", _vec(1.5)),
            ("BILLING", "e", _vec(0.0)), (None, "f", _vec(1.4)), ("support ", "g", None), ("OTHER", "h", None), (None, None, None)]
    folder = _tables(spark, scratch_dir, rows)
    got = corrections.relabel_tickets(spark, folder, out_dir=f"{folder}/out").orderBy("ticket_id").collect()
    assert [(r["new_department"], r["change"]) for r in got] == [
        ("SUPPORT", "NONE"), ("SUPPORT", "SPELLING"), ("BILLING", "NONE"), ("BILLING", "NONE"), ("SUPPORT", "MOVED"),
        ("BILLING", "LABELLED"), ("SUPPORT", "SPELLING"), ("OTHER", "NONE"), (None, "NONE")]
    assert {r[0] for r in spark.read.parquet(f"{folder}/out/changed_labels").collect()} == {2, 5, 6, 7}
    assert spark.read.schema(TICKETS_SCHEMA).parquet(f"{folder}/out/tickets").where("department = 'SUPPORT'").count() == 4


def test_consolidation_follows_chains_and_counts_every_ticket(spark, scratch_dir):
    # 0.15 radians apart is a distance of 0.011; 0.3 radians is 0.045.
    rows = [("A", "a", _vec(0.0)), ("B", "b", _vec(0.3)), ("A", "c", _vec(0.15)), ("A", "d", _vec(1.0)), ("A", "d", None), ("A", "d", None)]
    folder = _tables(spark, scratch_dir, rows)
    got = corrections.consolidate_duplicates(spark, folder, out_dir=f"{folder}/out").orderBy("ticket_id").collect()
    assert [(r["ticket_id"], r["description"], r["occurrences"]) for r in got] == [(1, "a", 3), (4, "d", 1), (5, "d", 1), (6, "d", 1)]
    assert got[0]["first_opened_at"] < got[0]["last_opened_at"] == datetime.datetime(2025, 12, 31)
    cases = {r["ticket_id"]: r["case_id"] for r in spark.read.parquet(f"{folder}/out/cases").collect()}
    assert cases == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6}
    assert "embedding" in spark.read.parquet(f"{folder}/out/tickets").columns


def test_missed_duplicates_expands_copies_of_both_vectors(spark, scratch_dir):
    rows = [("A", "Same  text", _vec(0.0)), ("A", "same text [LogID: 1]", _vec(1.0)), ("A", "same text", _vec(0.0, scale=1.0)),
            ("A", "SAME text [logid: 2]", _vec(1.0)), ("A", "other", _vec(2.0)), ("A", None, _vec(2.0))]
    got = corrections.missed_duplicates(spark, _tables(spark, scratch_dir, rows)).collect()
    assert {(r["id1"], r["id2"]) for r in got} == {(1, 2), (1, 4), (2, 3), (3, 4)} and len(got) == 4


def test_sql_text_can_call_the_cosine_distance(spark):
    register_sql_functions(spark)
    df = spark.createDataFrame([([1.0, 0.0], [3.0, 3.0]), ([1.0, 0.0], [0.0, 0.0])], "a array<float>, b array<float>")
    got = [r[0] for r in df.selectExpr("cosine_distance(a, b)").collect()]
    assert abs(got[0] - (1 - 0.5**0.5)) < 1e-9 and got[1] is None


def test_enrichment_impact_judges_the_pilot_alone(spark, scratch_dir):
    rows = [("A", "a", _vec(0.0)), ("A", None, _vec(0.2)), ("B", "b", _vec(1.0)), ("A", "a [enrichid: X]", _vec(1.2)),
            ("C", "c [EnrichID: Y]", _vec(2.0)), (None, "n", _vec(2.0))]
    got = {r["department"]: r for r in review.enrichment_impact(spark, _tables(spark, scratch_dir, rows)).collect()}
    assert (got["A"]["pilot_tickets"], got["A"]["all_tickets"], got["A"]["pilot_correct"], got["A"]["all_correct"]) == (2, 3, 2, 2)
    assert got["A"]["pilot_avg_distance"] == round(1 - np.cos(0.1), 4) < got["A"]["all_avg_distance"]
    assert (got["C"]["pilot_tickets"], got["C"]["pilot_avg_distance"], got["C"]["pilot_correct"]) == (0, None, 0)


def test_model_comparison_keeps_stored_figures_and_writes_new_vectors_apart(spark, scratch_dir):
    rows = [("A", "pump broken", _vec(0.0)), ("A", "pump leaks", _vec(0.1)), ("B", "invoice wrong", _vec(0.05)), ("B", "!!", _vec(1.0)),
            ("B", "  ", _vec(1.0)), (None, "pump", _vec(1.0))]
    folder = _tables(spark, scratch_dir, rows)
    got = {r["department"]: r for r in review.model_comparison(spark, folder, out_dir=f"{folder}/out").collect()}
    assert {d: (r["tickets"], r["stored_correct"], r["new_correct"]) for d, r in got.items()} == {"A": (2, 2, 2), "B": (2, 1, 1)}
    assert spark.read.parquet(f"{folder}/out/new_vectors").count() == 4
