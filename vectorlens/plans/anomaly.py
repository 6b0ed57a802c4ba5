"""Anomaly jobs over the ticket table: which tickets are unusual for their department."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlens.operators import anomaly, centroids
from vectorlens.plans import common
from vectorlens.sources.tables import checkpointed, job_dir


def _distances(spark: SparkSession, data_dir: str, payload=common.PAYLOAD) -> DataFrame:
    v = common.vectors(common.tickets(spark, data_dir), payload=payload)
    return centroids.centroid_distances(v)


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each usable ticket to its own department's centroid, 4 places."""
    d = _distances(spark, data_dir)
    return d.select(
        F.col("id").alias("ticket_id"),
        F.col("label").alias("department"),
        "severity",
        "description",
        F.round("distance", 4).alias("distance"),
    )


CENTROID_DISTANCES_SQL = (
    "WITH"
    + common.SQL_USABLE
    + ","
    + common.SQL_CENTROIDS
    + ","
    + common.SQL_OWN_DISTANCE
    + """
SELECT ticket_id, department, severity, description, round(dist, 4) AS distance FROM own"""
)


def _stats_out(stats: DataFrame) -> DataFrame:
    return stats.select(
        F.col("label").alias("department"),
        "ticket_count",
        "avg_distance",
        "stddev_distance",
        "anomaly_threshold",
    ).orderBy("department")


def label_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: usable tickets, mean and deviation of distance, threshold."""
    return _stats_out(anomaly.label_distance_stats(_distances(spark, data_dir, payload=())))


LABEL_DISTANCE_STATS_SQL = (
    "WITH"
    + common.SQL_USABLE
    + ","
    + common.SQL_CENTROIDS
    + ","
    + common.SQL_OWN_DISTANCE
    + """
SELECT department, count(*)::BIGINT AS ticket_count,
       round(avg(dist), 4) AS avg_distance,
       round(coalesce(stddev_samp(dist), 0), 4) AS stddev_distance,
       round(avg(dist), 4) + round(coalesce(stddev_samp(dist), 0), 4) AS anomaly_threshold
FROM own GROUP BY department"""
)


def _anomaly_out(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("id").alias("ticket_id"),
        F.col("label").alias("department"),
        "severity",
        "description",
        F.col("d").alias("distance"),
        "avg_global",
        "anomaly_level",
        "z_score",
    )


def detect_anomalies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The 20 tickets farthest above the global mean distance, graded by deviations."""
    # Kept without vectors: the mean and the tickets above it come from one pass of scoring.
    scored = checkpointed(_distances(spark, data_dir, payload=("severity", "description")))
    return _anomaly_out(anomaly.detect_anomalies(scored, k=k))


SQL_GRADED = (
    "WITH"
    + common.SQL_USABLE
    + ","
    + common.SQL_CENTROIDS
    + ","
    + common.SQL_OWN_DISTANCE
    + """,
r AS (SELECT *, round(dist, 4) AS d FROM own),
g AS (SELECT avg(d) AS mu, stddev_samp(d) AS sigma FROM r),
graded AS (
  SELECT r.ticket_id, r.department, r.severity, r.description, r.d AS distance, g.mu AS avg_global,
         CASE WHEN r.d > g.mu + 1.5 * g.sigma THEN 'CRITICAL'
              WHEN r.d > g.mu + 1.0 * g.sigma THEN 'MODERATE' ELSE 'MINOR' END AS anomaly_level,
         CASE WHEN g.sigma IS NULL OR g.sigma = 0 THEN NULL
              ELSE round((r.d - g.mu) / g.sigma, 2) END AS z_score
  FROM r, g WHERE r.d > g.mu
)"""
)

DETECT_ANOMALIES_SQL = SQL_GRADED + """
SELECT * FROM graded ORDER BY distance DESC, ticket_id LIMIT 20"""


def anomaly_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Above-mean tickets per anomaly level, without a top-k cut."""
    return anomaly.anomaly_level_counts(checkpointed(_distances(spark, data_dir, payload=())))


ANOMALY_LEVEL_COUNTS_SQL = SQL_GRADED + """
SELECT anomaly_level, count(*)::BIGINT AS n FROM graded GROUP BY anomaly_level"""


def _top_per_label_out(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("label").alias("department"),
        F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("ticket_id"),
        "description",
        F.round("distance", 4).alias("distance"),
    ).orderBy("department", "rank")


def top_anomalies_per_label(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five tickets farthest from their own centroid within each department."""
    return _top_per_label_out(anomaly.top_anomalies_per_label(_distances(spark, data_dir), k))


TOP_ANOMALIES_PER_LABEL_SQL = (
    "WITH"
    + common.SQL_USABLE
    + ","
    + common.SQL_CENTROIDS
    + ","
    + common.SQL_OWN_DISTANCE
    + """,
ranked AS (
  SELECT department, CAST(row_number() OVER (PARTITION BY department ORDER BY dist DESC, ticket_id) AS INTEGER) AS rank,
         ticket_id, description, round(dist, 4) AS distance
  FROM own
)
SELECT * FROM ranked WHERE rank <= 5"""
)


def label_threshold_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets beyond their own department's mean + one deviation."""
    out = anomaly.label_threshold_anomalies(_distances(spark, data_dir))
    return out.select(
        F.col("id").alias("ticket_id"),
        F.col("label").alias("department"),
        F.round("distance", 4).alias("distance"),
        "anomaly_threshold",
        "excess",
    )


LABEL_THRESHOLD_ANOMALIES_SQL = (
    "WITH"
    + common.SQL_USABLE
    + ","
    + common.SQL_CENTROIDS
    + ","
    + common.SQL_OWN_DISTANCE
    + """,
st AS (
  SELECT department, round(avg(dist), 4) + round(coalesce(stddev_samp(dist), 0), 4) AS thr
  FROM own GROUP BY department
)
SELECT o.ticket_id, o.department, round(o.dist, 4) AS distance, st.thr AS anomaly_threshold,
       round(round(o.dist, 4) - st.thr, 4) AS excess
FROM own o JOIN st USING (department)
WHERE round(o.dist, 4) > st.thr"""
)


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of own-centroid distance per department."""
    q = anomaly.approx_distance_quantiles(_distances(spark, data_dir, payload=()))
    return q.select(
        F.col("label").alias("department"),
        F.col("tickets").cast("long"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    ).orderBy("department")


def anomaly_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The anomaly script end to end.

    Writes per-department statistics and the top five per department under
    ``out_dir`` and returns the global top 20.  Distances are computed once and
    kept as a written table, so the three outputs share one scan and one
    centroid pass and a lost executor recomputes from that table.
    """
    out = out_dir or job_dir(spark, "anomaly_report")
    d = _distances(spark, data_dir)
    d.write.mode("overwrite").parquet(f"{out}/distances")
    d = spark.read.parquet(f"{out}/distances")
    _stats_out(anomaly.label_distance_stats(d)).write.mode("overwrite").parquet(f"{out}/label_distance_stats")
    _top_per_label_out(anomaly.top_anomalies_per_label(d, 5)).write.mode("overwrite").parquet(
        f"{out}/top_anomalies_per_label"
    )
    top = _anomaly_out(anomaly.detect_anomalies(d, k=20))
    top.write.mode("overwrite").parquet(f"{out}/detect_anomalies")
    return spark.read.parquet(f"{out}/detect_anomalies")


ANOMALY_REPORT_SQL = DETECT_ANOMALIES_SQL
