"""Jobs for people who review labels: what is unusual, and what separates the departments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorlens.functions import embedding as emb
from vectorlens.functions.vectors import DEFAULT_DIM, is_usable
from vectorlens.operators import centroids, search
from vectorlens.plans import common
from vectorlens.plans.tickets import TAG_PATTERN
from vectorlens.sources.tables import checkpointed, job_dir


def _scored(v: DataFrame) -> DataFrame:
    """``id, label`` with the distances to the own and to the closest centroid, computed once."""
    cents = checkpointed(centroids.label_centroids(v))
    return centroids.nearest_reference(v.select("id", "label", "vec"), cents, keep_vec=False, own_distance="distance")


def anomaly_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticket unusually far from its department, with its likeliest other home.

    Unusual means above the mean distance by more than one standard deviation.  The
    closest department hints at a wrong label; a distant nearest ticket at a unique case.
    """
    t = common.tickets(spark, data_dir)
    scored = checkpointed(_scored(common.vectors(t, payload=())).withColumn("d", F.round("distance", 4)))
    spread = scored.agg(F.avg("d").alias("mu"), F.stddev_samp("d").alias("sigma"))
    odd = scored.crossJoin(F.broadcast(spread)).where("d > mu + sigma")
    odd = checkpointed(odd.join(t.select(F.col("ticket_id").alias("id"), "description", F.col("embedding").alias("vec")), "id"))
    any_label = F.lit(None).cast("string")
    # Two results each, as a ticket finds itself too.
    queries = odd.select(F.col("id").alias("qid"), "vec", F.lit(2).cast("long").alias("k"), any_label.alias("filter_key"))
    refs = common.vectors(t, require_label=False, payload=()).select(F.col("id").alias("rid"), "vec", any_label.alias("label_key"))
    found = search.knn_search(queries, refs).where("rid <> qid")
    nearest = found.groupBy(F.col("qid").alias("id")).agg(F.min(F.struct("rank", "rid", "distance")).alias("n"))
    return odd.join(nearest, "id", "left").select(
        F.col("id").alias("ticket_id"),
        F.col("label").alias("department"),
        "description",
        F.col("d").alias("distance"),
        F.when(F.expr("d > mu + 1.5 * sigma"), "CRITICAL").otherwise("MODERATE").alias("anomaly_level"),
        F.col("closest").alias("closest_department"),
        F.round("closest_distance", 4).alias("closest_distance"),
        F.col("n.rid").alias("nearest_ticket_id"),
        F.round("n.distance", 4).alias("nearest_distance"),
    )


ANOMALY_REVIEW_LIST_SQL = (
    "WITH" + common.SQL_USABLE + "," + common.SQL_CENTROIDS + "," + common.SQL_OWN_DISTANCE + "," + common.SQL_NEAREST + """,
s AS (SELECT avg(round(dist, 4)) AS mu, stddev_samp(round(dist, 4)) AS sigma FROM own),
odd AS (SELECT own.*, round(dist, 4) AS d, mu, sigma FROM own, s WHERE round(dist, 4) > mu + sigma),
other AS (
  SELECT o.ticket_id, u.ticket_id AS other_id, round(""" + common.sql_cosine("o.v", "u.v") + """, 12) AS other_d
  FROM odd o JOIN usable_any u ON o.ticket_id <> u.ticket_id
  QUALIFY row_number() OVER (PARTITION BY o.ticket_id ORDER BY other_d, other_id) = 1
)
SELECT o.ticket_id, o.department, o.description, o.d AS distance,
       CASE WHEN o.d > mu + 1.5 * sigma THEN 'CRITICAL' ELSE 'MODERATE' END AS anomaly_level,
       n.cdep AS closest_department, round(n.dist, 4) AS closest_distance,
       other_id AS nearest_ticket_id, round(other_d, 4) AS nearest_distance
FROM odd o JOIN nearest n USING (ticket_id) LEFT JOIN other USING (ticket_id)"""
)


def department_separation(v: DataFrame) -> DataFrame:
    """Per label: ``tickets``, how many are closest to their own centroid, mean distance to it."""
    return _scored(v).groupBy("label").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("closest") == F.col("label")).alias("correct"),
        F.round(F.avg("distance"), 4).alias("avg_distance"),
    )


def enrichment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the enrichment tickets changed each department's spread and separation.

    Judges the tickets without an enrichment tag alone, then all tickets together.
    """
    t = common.tickets(spark, data_dir)
    enriched = F.coalesce(F.col("description").rlike(r"(?i)\[EnrichID: [^\]]*\]"), F.lit(False))
    pilot = department_separation(common.vectors(t.where(~enriched), payload=()))
    every = department_separation(common.vectors(t, payload=()))
    pilot = pilot.select("label", *[F.col(c).alias(f"pilot_{c}") for c in ("tickets", "avg_distance", "correct")])
    return every.join(pilot, "label", "left").select(
        F.col("label").alias("department"),
        F.coalesce("pilot_tickets", F.lit(0)).alias("pilot_tickets"),
        F.col("tickets").alias("all_tickets"),
        "pilot_avg_distance",
        F.col("avg_distance").alias("all_avg_distance"),
        F.coalesce("pilot_correct", F.lit(0)).alias("pilot_correct"),
        F.col("correct").alias("all_correct"),
    )


def model_comparison(spark: SparkSession, data_dir: str, embedder=None, out_dir: str | None = None) -> DataFrame:
    """How well another text model's vectors separate the departments, next to the stored ones.

    The new vectors are written apart; the stored ones stay.  Texts to which the new
    model gives an all-zero vector count as tickets but are never correct.
    """
    out = out_dir or job_dir(spark, "model_comparison")
    t = common.tickets(spark, data_dir)
    t = t.where(F.col("department").isNotNull() & F.col("description").rlike(r"\S") & is_usable("embedding"))
    new = emb.embed_text(t.select("ticket_id", "department", "description"), "description", embedder, dim=DEFAULT_DIM)
    new.drop("description").write.mode("overwrite").parquet(f"{out}/new_vectors")
    stored = department_separation(common.vectors(t, payload=()))
    other = department_separation(common.vectors(spark.read.parquet(f"{out}/new_vectors"), payload=()))
    other = other.select("label", F.col("correct").alias("new_correct"), F.col("avg_distance").alias("new_avg_distance"))
    return stored.join(other, "label", "left").select(
        F.col("label").alias("department"),
        "tickets",
        F.col("correct").alias("stored_correct"),
        F.coalesce("new_correct", F.lit(0)).alias("new_correct"),
        F.col("avg_distance").alias("stored_avg_distance"),
        "new_avg_distance",
    )


def department_vocabulary(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that most set each department's tickets apart from all others.

    A word's weight is the share of the department's tickets that contain it less the
    share of all other tickets that do.  Spellings of a department are taken together.
    """
    text = F.lower(F.regexp_replace("description", TAG_PATTERN, " "))
    words = F.array_distinct(F.filter(F.split(text, r"[^\p{L}\p{Nd}]+"), lambda w: w != ""))
    t = common.tickets(spark, data_dir).select(F.upper(F.trim("department")).alias("department"), words.alias("words"))
    t = t.where(F.col("department").isNotNull() & (F.size("words") > 0))
    sizes = t.groupBy("department").agg(F.count(F.lit(1)).alias("n"))
    total = sizes.agg(F.sum("n").alias("total"))
    counts = t.select("department", F.explode("words").alias("word")).groupBy("department", "word").agg(F.count(F.lit(1)).alias("c"))
    everywhere = F.sum("c").over(Window.partitionBy("word")) - F.col("c")
    j = counts.withColumn("other_c", everywhere).join(centroids.broadcast_if_small(sizes), "department").crossJoin(F.broadcast(total))
    j = j.withColumn("other_n", F.col("total") - F.col("n"))
    # c / n - other_c / other_n, times n * other_n, which is the same for all words of a department.
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    weight = F.when(F.col("other_n") == 0, whole("c")).otherwise(whole("c") * whole("other_n") - whole("other_c") * whole("n"))
    w = Window.partitionBy("department").orderBy(F.desc("weight"), "word")
    ranked = j.withColumn("weight", weight).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "department",
        "rank",
        "word",
        (F.col("c") / F.col("n")).alias("share"),
        F.coalesce(F.try_divide("other_c", "other_n"), F.lit(0.0)).alias("other_share"),
    )


DEPARTMENT_VOCABULARY_SQL = r"""
WITH x AS (
  SELECT ticket_id, upper(trim(department)) AS department,
         unnest(list_distinct(regexp_extract_all(
           lower(regexp_replace(description, '\[(LogID|EnrichID): [^\]]*\]', ' ', 'gi')), '[\p{L}\p{Nd}]+'))) AS word
  FROM tickets WHERE department IS NOT NULL
),
n AS (SELECT department, count(DISTINCT ticket_id)::HUGEINT AS n FROM x GROUP BY 1),
c AS (SELECT department, word, count(*)::HUGEINT AS c FROM x GROUP BY 1, 2),
o AS (
  SELECT department, word, c, n, sum(c) OVER (PARTITION BY word) - c AS oc, (SELECT sum(n) FROM n) - n AS rest
  FROM c JOIN n USING (department)
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY department
    ORDER BY CASE WHEN rest = 0 THEN c ELSE c * rest - oc * n END DESC, word) AS rank FROM o
)
SELECT department, rank::INTEGER AS rank, word, c / n AS share, CASE WHEN rest = 0 THEN 0.0 ELSE oc / rest END AS other_share
FROM r WHERE rank <= 10"""
