"""Every stage of the corpus pipeline on texts made up for these tests, odd rows included."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
# Two columns that stages need, then names that the operators use themselves.
SCHEMA = "doc_id long, text string, id long, score string, match int, kept string, component_id int, digest string, file string, size int"
PASSAGE = " ".join(f"question{n}" for n in range(20))


def text(seed: int, size: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice([f"w{n}" for n in range(3000)], size))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables in which odd doc_ids from 1000 on hold good texts and even ones shouting."""
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(n, text(n) if n % 2 else text(n).upper().replace(" ", "!! ")) for n in range(1000, 1300)]
    rows += [(5001, text(1001)), (5003, text(1003) + "  "), (5005, text(7) + " " + PASSAGE), (5007, None), (None, text(9)), (None, None)]
    make(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(n, n % 2) for n in range(1000, 1200)] + [(None, 1), (1201, None)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None), (None, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def make(spark, rows):
    return spark.createDataFrame([(i, t, 7, "old", 1, None, 0, "d", "f", 3) for i, t in rows], SCHEMA)


def kept(spark, tables, stage, rows):
    docs = make(spark, rows)
    found = STAGES[stage](spark, docs, tables)
    assert found.schema.simpleString() == docs.schema.simpleString()
    out = found.collect()
    assert all(tuple(r)[2:] == (7, "old", 1, None, 0, "d", "f", 3) for r in out)
    return sorted(((r.doc_id, r.text) for r in out), key=repr)


def test_quality_keeps_good_texts(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = STAGES["quality"](spark, docs, tables)
    assert found.columns == docs.columns
    ids = {r.doc_id for r in found.where("doc_id between 1200 and 1299").collect()}  # none of these had a label
    assert len(ids & set(range(1201, 1300, 2))) >= 45 and len(ids & set(range(1200, 1300, 2))) <= 5


def test_one_of_equal_texts_stays(spark, tables):
    long = "long " * 200_000
    rows = [(3, "a b"), (1, "a \n b"), (2, "c"), (4, None), (5, ""), (6, long), (7, long), (None, "a b"), (8, "own"), (8, "c")]
    # Document 8 has a text of its own beside a copy, so it stays whole.
    want = [(1, "a \n b"), (2, "c"), (4, None), (6, long), (None, "a b"), (8, "own"), (8, "c")]
    assert kept(spark, tables, "exact_dedup", rows) == sorted(want, key=repr)


def test_one_of_near_texts_stays(spark, tables):
    base = text(1, 4000)
    rows = [(9, base), (4, base + " end"), (5, text(2)), (6, None), (7, " "), (None, base), (8, text(3)), (8, base)]
    want = [(4, base + " end"), (5, text(2)), (6, None), (None, base), (8, text(3)), (8, base)]
    assert kept(spark, tables, "near_dedup", rows) == sorted(want, key=repr)


def test_documents_with_benchmark_passages_go(spark, tables):
    rows = [(1, f"{text(1)} {PASSAGE} {text(2)}"), (2, PASSAGE + " " + text(3, 1000)), (3, text(4)), (4, None), (5, ""), (None, PASSAGE.upper()), (3, text(4))]
    assert kept(spark, tables, "decontamination", rows) == sorted([rows[1], *rows[2:5], rows[6]], key=repr)


@pytest.mark.parametrize("stage", STAGES)
def test_stages_take_empty_tables(spark, tables, stage):
    assert STAGES[stage](spark, make(spark, []), tables).count() == 0


def test_pipeline_packs_what_all_stages_keep(spark, tables):
    found = corpus_pipeline.run(spark, tables).cache()
    ids = {r.doc_id for r in found.select("doc_id").distinct().collect()}
    assert len(ids & set(range(1001, 1300, 2))) >= 140 and not ids & {5001, 5003, 5005}
    whole = found.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("tokens")).where("doc_id is not null")
    assert whole.where("n != tokens").isEmpty()
