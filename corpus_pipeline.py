"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), where ``docs`` is what the stage before it
kept, and returns the documents it keeps with all their columns; the last returns the
place of every document in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlens.llm import decontaminate, exact_stream, quality, queries, simhash
from vectorlens.llm.tables import stored
from vectorlens.sources.tables import table_path


def _without(docs: DataFrame, found: DataFrame, copy: Column) -> DataFrame:
    """``docs`` without the documents of which every row in ``found`` is a ``copy``.

    Rows that repeat a doc_id are one document: it stays whole while any of its texts
    is its own.  Rows without a doc_id stay.
    """
    gone = found.groupBy(F.col("id").alias("doc_id")).agg(F.bool_and(copy).alias("gone")).where("gone")
    return docs.join(gone.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def _new_column(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to be new in ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score is at least 0.7; a text without words is scored like any other."""
    score = _new_column(docs, "score")
    model = queries.quality_model(spark, docs, data_dir)
    return quality.score(docs, model, into=score).where(F.col(score) >= 0.7).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The smallest doc_id of every group of equal texts; null texts count as empty."""
    return _without(docs, exact_stream.exact_duplicates(docs), ~F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The smallest doc_id of every group of texts linked by their SimHash fingerprints."""
    found = simhash.near_duplicates(docs, shingle=3, max_bits=2)
    return _without(docs, found, F.col("id") != F.col("component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which under a twentieth are benchmark passages; those without words stay."""
    match = _new_column(docs, "match")
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = decontaminate.find_contamination(docs, benchmark, window=13, into=match)
    return found.where(~decontaminate.contaminated(0.05, match)).drop(match)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return queries.packed(docs)


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
