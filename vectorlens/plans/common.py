"""Shared steps of the ticket jobs: load the tables and select usable vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlens.functions.vectors import DEFAULT_DIM, is_usable
from vectorlens.sources.tables import read_named

PAYLOAD = ("severity", "description", "opened_at")


def tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "tickets")


def vectors(t: DataFrame, require_label: bool = True, payload=PAYLOAD, dim: int = DEFAULT_DIM) -> DataFrame:
    """Usable rows in the analytics shape ``id, label, vec`` plus payload columns.

    Usable: a vector of exactly ``dim`` non-NULL finite values, not all zero.
    With ``require_label`` rows without a department are left out as well.
    """
    cond = is_usable("embedding", dim)
    if require_label:
        cond = F.col("department").isNotNull() & cond
    return t.where(cond).select(
        F.col("ticket_id").alias("id"),
        F.col("department").alias("label"),
        F.col("embedding").alias("vec"),
        *payload,
    )


# DuckDB fragments used by the reference SQL of the jobs: usable rows and
# per-department centroids, with vectors cast to double first.
SQL_USABLE_ANY = """
usable_any AS (
  SELECT ticket_id, department, severity, description, opened_at,
         CAST(embedding AS DOUBLE[]) AS v
  FROM tickets
  WHERE embedding IS NOT NULL AND len(embedding) = 384
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
    AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
)"""

SQL_USABLE = (
    SQL_USABLE_ANY
    + """,
usable AS (SELECT * FROM usable_any WHERE department IS NOT NULL)"""
)

SQL_CENTROIDS = """
centroid_parts AS (
  SELECT department, pos, avg(v[pos]) AS m
  FROM usable, range(1, 385) AS r(pos)
  GROUP BY department, pos
),
centroids AS (
  SELECT department, list(m ORDER BY pos) AS c FROM centroid_parts GROUP BY department
)"""


def sql_cosine(a: str, b: str) -> str:
    return f"(1 - list_inner_product({a}, {b}) / (sqrt(list_inner_product({a}, {a})) * sqrt(list_inner_product({b}, {b}))))"


SQL_OWN_DISTANCE = (
    """
own AS (
  SELECT u.*, """
    + sql_cosine("u.v", "c.c")
    + """ AS dist
  FROM usable u JOIN centroids c USING (department)
)"""
)

SQL_NEAREST = (
    """
all_d AS (
  SELECT u.ticket_id, u.department, u.description, c.department AS cdep, """
    + sql_cosine("u.v", "c.c")
    + """ AS dist
  FROM usable u CROSS JOIN centroids c
),
nearest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY dist, cdep) AS rn FROM all_d
  ) WHERE rn = 1
)"""
)
