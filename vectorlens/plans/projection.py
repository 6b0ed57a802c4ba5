"""Corpus map jobs: principal components of the embedded tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlens.operators import projection
from vectorlens.plans import common
from vectorlens.sources.tables import job_dir


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.vectors(common.tickets(spark, data_dir), require_label=False, payload=())


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable ticket projected on the first two principal components."""
    rows = _rows(spark, data_dir)
    model = projection.fit(rows, 2, least=1)
    p = projection.project(rows, model)
    return p.select(F.col("id").alias("ticket_id"), F.col("label").alias("department"), "pc1", "pc2")


def pca_variance_explained(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Variance and share of the first ten principal components."""
    rows = _rows(spark, data_dir)
    return projection.variance_table(rows, projection.fit(rows, k))


def corpus_map(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The two-component corpus map, written as the chart's points; fails on empty input."""
    out = out_dir or job_dir(spark, "corpus_map")
    pca_project(spark, data_dir).write.mode("overwrite").parquet(f"{out}/points")
    return spark.read.parquet(f"{out}/points")
