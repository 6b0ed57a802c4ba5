"""Rows that are unusual for their label: distance to the own label's centroid.

Inputs are frames of usable, labelled vectors with columns ``id``, ``label``,
``vec`` and any payload; ``distances`` frames add an unrounded ``distance``
(see :func:`vectorlens.operators.centroids.centroid_distances`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorlens.operators.centroids import broadcast_if_small

LEVELS = ("CRITICAL", "MODERATE", "MINOR")


def label_distance_stats(distances: DataFrame, sigmas: float = 1.0) -> DataFrame:
    """Per label: count, mean and sample deviation (0 for one row) and threshold.

    The mean and deviation are rounded to 4 places first and the threshold is
    the sum of the rounded values.
    """
    agg = distances.groupBy("label").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.avg("distance").alias("avg_d"),
        F.stddev_samp("distance").alias("sd"),
    )
    avg_r = F.round("avg_d", 4)
    sd_r = F.round(F.coalesce(F.col("sd"), F.lit(0.0)), 4)
    return agg.select(
        F.col("label"),
        F.col("ticket_count").cast("long"),
        avg_r.alias("avg_distance"),
        sd_r.alias("stddev_distance"),
        (avg_r + F.lit(sigmas) * sd_r).alias("anomaly_threshold"),
    )


def graded_anomalies(distances: DataFrame, moderate: float = 1.0, critical: float = 1.5) -> DataFrame:
    """Rows above the global mean of rounded distances, graded by global deviations.

    Adds ``d`` (distance rounded to 4 places), ``avg_global`` (unrounded mean of
    ``d``), ``anomaly_level`` and ``z_score``.  The global statistics are a
    one-row aggregate broadcast to every partition.
    """
    rounded = distances.withColumn("d", F.round("distance", 4))
    stats = rounded.agg(F.avg("d").alias("mu"), F.stddev_samp("d").alias("sigma"))
    j = rounded.crossJoin(F.broadcast(stats)).where(F.col("d") > F.col("mu"))
    level = (
        F.when(F.col("d") > F.col("mu") + F.lit(critical) * F.col("sigma"), "CRITICAL")
        .when(F.col("d") > F.col("mu") + F.lit(moderate) * F.col("sigma"), "MODERATE")
        .otherwise("MINOR")
    )
    z = F.when((F.col("sigma").isNull()) | (F.col("sigma") == 0), F.lit(None).cast("double")).otherwise(
        F.round((F.col("d") - F.col("mu")) / F.col("sigma"), 2)
    )
    return j.withColumn("anomaly_level", level).withColumn("z_score", z).withColumnRenamed("mu", "avg_global")


def detect_anomalies(distances: DataFrame, moderate: float = 1.0, critical: float = 1.5, k: int | None = 20) -> DataFrame:
    """The k rows farthest above the global mean, ties by smaller id (top-k without a full sort)."""
    g = graded_anomalies(distances, moderate, critical)
    if k is None:
        return g.orderBy(F.desc("d"), "id")
    return g.orderBy(F.desc("d"), "id").limit(k)


def anomaly_level_counts(distances: DataFrame, moderate: float = 1.0, critical: float = 1.5) -> DataFrame:
    """Rows per anomaly level over all above-mean rows (no top-k cut)."""
    return (
        graded_anomalies(distances, moderate, critical)
        .groupBy("anomaly_level")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
        .orderBy("anomaly_level")
    )


def top_anomalies_per_label(distances: DataFrame, k: int = 5) -> DataFrame:
    """The k farthest rows of each label, ranked on the unrounded distance, ties by id.

    The rank filter is pushed below the shuffle (a per-partition group limit), so
    a label holding most of the rows still sends only k rows per partition.
    """
    w = Window.partitionBy("label").orderBy(F.desc("distance"), F.asc("id"))
    return distances.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def label_threshold_anomalies(distances: DataFrame, stats: DataFrame | None = None, sigmas: float = 1.0) -> DataFrame:
    """Rows whose rounded distance exceeds their own label's mean + sigmas x deviation."""
    st = stats if stats is not None else label_distance_stats(distances, sigmas)
    st = broadcast_if_small(st.select("label", "anomaly_threshold"))
    d = F.round("distance", 4)
    return (
        distances.join(st, "label")
        .where(d > F.col("anomaly_threshold"))
        .withColumn("excess", F.round(d - F.col("anomaly_threshold"), 4))
    )


def approx_distance_quantiles(distances: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate per-label quantiles of the distance with a mergeable sketch.

    ``percentile_approx`` returns an actual distance whose rank is within
    1/accuracy of the exact one; its partial sketches merge without a sort.
    """
    q = F.percentile_approx("distance", list(quantiles), accuracy)
    return distances.groupBy("label").agg(F.count(F.lit(1)).alias("tickets"), q.alias("q"))
