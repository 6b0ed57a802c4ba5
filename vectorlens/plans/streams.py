"""Streaming jobs run over the tables: the feed, the ticket table and search requests.

Each function starts its stream with an available-now trigger (process what is
there, then stop), waits for it and returns the job's result as a batch
DataFrame.  Passing the same ``out_dir`` again resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlens.operators import anomaly, centroids
from vectorlens.plans import common
from vectorlens.sources.tables import INTAKE_SCHEMA, SEARCH_REQUESTS_SCHEMA, TICKETS_SCHEMA, job_dir, table_path
from vectorlens.streaming import jobs
from vectorlens.streaming.runner import read_batches, run_available, stream_table

CUTOFF = "2026-12-01 00:00:00"


def _stream(spark: SparkSession, data_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, table_path(data_dir, name), schema, max_files)


def intake_volume_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Hourly incoming tickets per department from the feed stream."""
    out = out_dir or job_dir(spark, "intake_volume_stream")
    events = stream_table(spark, source, INTAKE_SCHEMA) if source else _stream(spark, data_dir, "ticket_intake", INTAKE_SCHEMA)
    run_available(jobs.start_intake_volume(events, out))
    return jobs.read_intake_volume(spark, out)


INTAKE_VOLUME_STREAM_SQL = """
WITH e AS (SELECT DISTINCT * FROM ticket_intake WHERE received_at <= opened_at + INTERVAL 2 HOUR)
SELECT date_trunc('hour', opened_at) AS window_start,
       CASE WHEN upper(trim(department)) IS NULL OR upper(trim(department)) = '' THEN 'UNKNOWN'
            ELSE upper(trim(department)) END AS department,
       count(*)::BIGINT AS tickets
FROM e GROUP BY 1, 2"""


def _reference(spark: SparkSession, data_dir: str, cutoff: str) -> DataFrame:
    v = common.vectors(common.tickets(spark, data_dir)).where(F.col("opened_at") < F.lit(cutoff).cast("timestamp_ntz"))
    cents = centroids.label_centroids(v).cache()
    stats = anomaly.label_distance_stats(centroids.centroid_distances(v, cents))
    return cents.join(stats.select("label", "anomaly_threshold"), "label").select("label", "centroid", "anomaly_threshold")


def anomaly_alert_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: str = CUTOFF) -> DataFrame:
    """Alerts for tickets opened since the cutoff that lie beyond their department's threshold.

    The reference centroids and thresholds come from tickets opened before the
    cutoff; they are computed once, written, and kept fixed for the stream, also
    when it is started again with the same ``out_dir``.
    """
    out = out_dir or job_dir(spark, "anomaly_alert_stream")
    _reference(spark, data_dir, cutoff).write.mode("ignore").parquet(f"{out}/reference")
    reference = spark.read.parquet(f"{out}/reference")
    stream = _stream(spark, data_dir, "tickets", TICKETS_SCHEMA).where(F.col("opened_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    run_available(jobs.start_anomaly_alerts(stream, reference, out))
    return spark.read.schema(jobs.ALERT_SCHEMA).parquet(f"{out}/alerts")


def similar_burst_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Pairs of very similar same-department tickets opened within ten minutes of each other."""
    out = out_dir or job_dir(spark, "similar_burst_alerts")
    run_available(jobs.start_similar_bursts(_stream(spark, data_dir, "tickets", TICKETS_SCHEMA, max_files), out))
    return read_batches(spark, f"{out}/alerts", jobs.BURST_SCHEMA).drop("batch_id")


SIMILAR_BURST_ALERTS_SQL = (
    "WITH" + common.SQL_USABLE + """,
p AS (
  SELECT a.ticket_id AS id1, b.ticket_id AS id2, a.department, a.opened_at AS opened_1, b.opened_at AS opened_2,
         """ + common.sql_cosine("a.v", "b.v") + """ AS d
  FROM usable a JOIN usable b ON a.department = b.department AND a.ticket_id < b.ticket_id
   AND b.opened_at BETWEEN a.opened_at - INTERVAL 10 MINUTE AND a.opened_at + INTERVAL 10 MINUTE
)
SELECT id1, id2, department, opened_1, opened_2, round(d, 4) AS distance FROM p WHERE d < 0.15"""
)


def search_request_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Answers to search requests as they arrive, one result set per request."""
    out = out_dir or job_dir(spark, "search_request_stream")
    requests = (
        stream_table(spark, source, SEARCH_REQUESTS_SCHEMA) if source
        else _stream(spark, data_dir, "search_requests", SEARCH_REQUESTS_SCHEMA)
    )
    run_available(jobs.start_search_answers(requests, common.tickets(spark, data_dir), out))
    return read_batches(spark, f"{out}/results", jobs.SEARCH_SCHEMA).drop("batch_id")


def embed_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None, embedder=None
) -> DataFrame:
    """Feed events embedded and appended as they arrive, without loss or duplicates across restarts."""
    out = out_dir or job_dir(spark, "embed_stream")
    events = stream_table(spark, source, INTAKE_SCHEMA) if source else _stream(spark, data_dir, "ticket_intake", INTAKE_SCHEMA)
    run_available(jobs.start_embed_stream(events, common.tickets(spark, data_dir), out, embedder))
    return read_batches(spark, f"{out}/tickets", jobs.EMBEDDED_SCHEMA).drop("batch_id")


ANOMALY_ALERT_STREAM_SQL = (
    "WITH" + common.SQL_USABLE + """,
ref AS (SELECT * FROM usable WHERE opened_at < TIMESTAMP '2026-12-01 00:00:00'),
ref_parts AS (SELECT department, pos, avg(v[pos]) AS m FROM ref, range(1, 385) r(pos) GROUP BY 1, 2),
ref_c AS (SELECT department, list(m ORDER BY pos) AS c FROM ref_parts GROUP BY 1),
ref_d AS (SELECT r.department, """ + common.sql_cosine("r.v", "c.c") + """ AS d FROM ref r JOIN ref_c c USING (department)),
thr AS (SELECT department, round(avg(d), 4) + round(coalesce(stddev_samp(d), 0), 4) AS t FROM ref_d GROUP BY 1),
s AS (
  SELECT u.ticket_id, u.department, round(""" + common.sql_cosine("u.v", "c.c") + """, 4) AS distance, thr.t AS anomaly_threshold
  FROM usable u JOIN ref_c c USING (department) JOIN thr USING (department)
  WHERE u.opened_at >= TIMESTAMP '2026-12-01 00:00:00'
)
SELECT * FROM s WHERE distance > anomaly_threshold"""
)
