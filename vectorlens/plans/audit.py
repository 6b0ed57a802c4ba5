"""Label audit jobs: department centroids, nearest-centroid classification, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlens.functions.vectors import DEFAULT_DIM
from vectorlens.operators import anomaly, centroids, clustering
from vectorlens.plans import common
from vectorlens.sources.tables import checkpointed, job_dir

CUTOFF = "2026-12-01 00:00:00"


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.vectors(common.tickets(spark, data_dir))


def _centroids(v: DataFrame) -> DataFrame:
    return centroids.label_centroids(v).cache()


def label_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean vector (double, not renormalized) and usable-ticket count per department."""
    c = centroids.label_centroids(_labelled(spark, data_dir))
    return c.select(F.col("label").alias("department"), "ticket_count", "centroid").orderBy("department")


LABEL_CENTROIDS_SQL = (
    "WITH" + common.SQL_USABLE + "," + common.SQL_CENTROIDS + """
SELECT department, (SELECT count(*) FROM usable u WHERE u.department = c.department)::BIGINT AS ticket_count,
       c AS centroid
FROM centroids c"""
)


def centroid_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine distance between every pair of department centroids, diagonal included."""
    c = centroids.label_centroids(_labelled(spark, data_dir))
    return centroids.centroid_distance_matrix(c)


CENTROID_DISTANCE_MATRIX_SQL = (
    "WITH" + common.SQL_USABLE + "," + common.SQL_CENTROIDS + """
SELECT a.department AS label_1, b.department AS label_2,
       round(""" + common.sql_cosine("a.c", "b.c") + """, 4) + 0.0 AS cosine_distance
FROM centroids a JOIN centroids b ON a.department <= b.department"""
)


def _nearest(spark: SparkSession, data_dir: str, require_label: bool, payload=common.PAYLOAD) -> DataFrame:
    t = common.tickets(spark, data_dir)
    seeds = _centroids(common.vectors(t))
    rows = common.vectors(t, require_label=require_label, payload=payload)
    return centroids.nearest_reference(rows, seeds, keep_vec=False)


def nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closest department centroid of every usable ticket, NULL department included."""
    n = _nearest(spark, data_dir, require_label=False)
    return n.select(
        F.col("id").alias("ticket_id"),
        F.col("label").alias("department"),
        F.col("closest").alias("closest_centroid"),
        F.round("closest_distance", 4).alias("distance"),
    )


NEAREST_CENTROID_SQL = (
    "WITH"
    + common.SQL_USABLE_ANY
    + """,
usable AS (SELECT * FROM usable_any WHERE department IS NOT NULL),"""
    + common.SQL_CENTROIDS
    + """,
all_d AS (
  SELECT u.ticket_id, u.department, c.department AS cdep, """
    + common.sql_cosine("u.v", "c.c")
    + """ AS dist
  FROM usable_any u CROSS JOIN centroids c
)
SELECT ticket_id, department, cdep AS closest_centroid, round(dist, 4) AS distance FROM (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY dist, cdep) AS rn FROM all_d
) WHERE rn = 1"""
)


def _classified(spark: SparkSession, data_dir: str, payload=common.PAYLOAD) -> DataFrame:
    return centroids.classify_rows(_nearest(spark, data_dir, require_label=True, payload=payload))


def _classified_out(c: DataFrame) -> DataFrame:
    return c.select(
        F.col("id").alias("ticket_id"),
        F.col("label").alias("actual_label"),
        F.col("closest").alias("closest_centroid"),
        "description",
        F.round("closest_distance", 4).alias("distance_to_closest"),
        "classification_status",
    ).orderBy(
        F.when(F.col("classification_status") == "Misclassified", 0).otherwise(1),
        F.desc("distance_to_closest"),
        "ticket_id",
    )


def classify_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct or Misclassified per usable ticket, misclassified first, farthest first."""
    return _classified_out(_classified(spark, data_dir))


SQL_CLASSIFIED = (
    "WITH" + common.SQL_USABLE + "," + common.SQL_CENTROIDS + "," + common.SQL_NEAREST + """,
classified AS (
  SELECT ticket_id, department AS actual_label, cdep AS closest_centroid, description, dist,
         CASE WHEN cdep = department THEN 'Correct' ELSE 'Misclassified' END AS classification_status
  FROM nearest
)"""
)

CLASSIFY_ROWS_SQL = SQL_CLASSIFIED + """
SELECT ticket_id, actual_label, closest_centroid, description, round(dist, 4) AS distance_to_closest,
       classification_status
FROM classified"""


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-centroid accuracy per department."""
    return centroids.classification_accuracy(_classified(spark, data_dir, payload=()))


CLASSIFICATION_ACCURACY_SQL = SQL_CLASSIFIED + """
SELECT actual_label AS department, count(*)::BIGINT AS total_tickets,
       count(*) FILTER (WHERE classification_status = 'Correct')::BIGINT AS correctly_classified,
       count(*) FILTER (WHERE classification_status <> 'Correct')::BIGINT AS misclassified,
       round(100.0 * count(*) FILTER (WHERE classification_status = 'Correct') / count(*), 1) AS accuracy_pct,
       round(avg(dist), 4) AS avg_distance_to_closest
FROM classified GROUP BY actual_label"""


def top_misclassified(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k misclassified tickets farthest from their closest centroid."""
    c = _classified(spark, data_dir).where(F.col("classification_status") == "Misclassified")
    return (
        c.orderBy(F.desc("closest_distance"), "id")
        .limit(k)
        .select(
            F.col("id").alias("ticket_id"),
            F.col("label").alias("actual_label"),
            F.col("closest").alias("closest_centroid"),
            "description",
            F.round("closest_distance", 4).alias("distance_to_closest"),
        )
    )


TOP_MISCLASSIFIED_SQL = SQL_CLASSIFIED + """
SELECT ticket_id, actual_label, closest_centroid, description, round(dist, 4) AS distance_to_closest
FROM classified WHERE classification_status = 'Misclassified'
ORDER BY dist DESC, ticket_id LIMIT 5"""


def _overview(v: DataFrame, cents: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    d = centroids.centroid_distances(v, cents, keep_vec=True)
    n = centroids.nearest_reference(d, cents, keep_vec=False).withColumn("own_d", F.round("distance", 4))
    n = checkpointed(n.select("label", "closest", "own_d"))  # every row is scored once, for the mean and the counts
    mu = n.agg(F.avg("own_d").alias("mu"))
    j = n.crossJoin(F.broadcast(mu))
    agg = j.agg(
        F.count(F.lit(1)).alias("embedded_rows"),
        F.count_distinct("label").alias("distinct_labels"),
        F.count_if(F.col("own_d") > F.col("mu")).alias("above"),
        F.count_if(F.col("closest") == F.col("label")).alias("correct"),
    )
    pct = lambda c: F.round(F.try_divide(F.lit(100.0) * F.col(c), F.col("embedded_rows")), 1)
    return agg.select(
        F.col("embedded_rows").cast("long"),
        F.col("distinct_labels").cast("long"),
        F.lit(dim).cast("int").alias("dimension"),
        F.col("above").cast("long").alias("above_mean_rows"),
        pct("above").alias("above_mean_pct"),
        F.col("correct").cast("long").alias("correct_rows"),
        (F.col("embedded_rows") - F.col("correct")).cast("long").alias("misclassified_rows"),
        F.round(F.try_divide(F.lit(100.0) * (F.col("embedded_rows") - F.col("correct")), F.col("embedded_rows")), 1).alias(
            "misclassified_pct"
        ),
    )


def corpus_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row: usable rows, departments, dimension, above-mean and misclassified counts."""
    v = common.vectors(common.tickets(spark, data_dir), payload=())
    return _overview(v, _centroids(v))


CORPUS_OVERVIEW_SQL = (
    "WITH" + common.SQL_USABLE + "," + common.SQL_CENTROIDS + "," + common.SQL_OWN_DISTANCE + "," + common.SQL_NEAREST + """,
o AS (SELECT ticket_id, round(dist, 4) AS own_d FROM own),
mu AS (SELECT avg(own_d) AS mu FROM o),
t AS (
  SELECT count(*) AS n, count(DISTINCT department) AS labels,
         (SELECT count(*) FROM o, mu WHERE own_d > mu.mu) AS above,
         count(*) FILTER (WHERE cdep = department) AS correct
  FROM nearest
)
SELECT n::BIGINT AS embedded_rows, labels::BIGINT AS distinct_labels, 384 AS dimension,
       above::BIGINT AS above_mean_rows, round(100.0 * above / n, 1) AS above_mean_pct,
       correct::BIGINT AS correct_rows, (n - correct)::BIGINT AS misclassified_rows,
       round(100.0 * (n - correct) / n, 1) AS misclassified_pct
FROM t"""
)


# -- department-seeded clusters ---------------------------------------------------------------


def _seeded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = common.tickets(spark, data_dir)
    seeds = _centroids(common.vectors(t))
    rows = common.vectors(t, require_label=False, payload=())
    return centroids.nearest_reference(rows, seeds, keep_vec=False), seeds


def seeded_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable ticket assigned to the nearest department mean, one pass."""
    a, _ = _seeded(spark, data_dir)
    return a.select(
        F.col("id").alias("ticket_id"),
        F.col("label").alias("department"),
        F.col("closest").alias("cluster"),
        F.round("closest_distance", 4).alias("distance"),
    )


SEEDED_CLUSTERS_SQL = NEAREST_CENTROID_SQL.replace("cdep AS closest_centroid", "cdep AS cluster")


def _cluster_summary(assigned: DataFrame, seeds: DataFrame) -> DataFrame:
    sizes = assigned.groupBy(F.col("closest").alias("cluster")).agg(
        F.count(F.lit(1)).alias("size"), F.mode("label", True).alias("dominant_label")
    )
    total = assigned.agg(F.count(F.lit(1)).alias("total"))
    names = seeds.select(F.col("label").alias("cluster"))
    return (
        names.join(sizes, "cluster", "left")
        .crossJoin(F.broadcast(total))
        .select(
            "cluster",
            F.coalesce("size", F.lit(0)).cast("long").alias("size"),
            F.round(F.try_divide(F.lit(100.0) * F.coalesce("size", F.lit(0)), F.col("total")), 1).alias("share_pct"),
            "dominant_label",
        )
        .orderBy("cluster")
    )


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, share and dominant department of each seeded cluster, empty ones included."""
    a, seeds = _seeded(spark, data_dir)
    return _cluster_summary(a, seeds)


CLUSTER_SUMMARY_SQL = (
    "WITH"
    + common.SQL_USABLE_ANY
    + """,
usable AS (SELECT * FROM usable_any WHERE department IS NOT NULL),"""
    + common.SQL_CENTROIDS
    + """,
all_d AS (
  SELECT u.ticket_id, u.department, c.department AS cdep, """
    + common.sql_cosine("u.v", "c.c")
    + """ AS dist
  FROM usable_any u CROSS JOIN centroids c
),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY dist, cdep) AS rn FROM all_d) WHERE rn = 1),
counts AS (SELECT cdep, department, count(*) AS c FROM a WHERE department IS NOT NULL GROUP BY cdep, department),
dom AS (SELECT cdep, department FROM (
  SELECT *, row_number() OVER (PARTITION BY cdep ORDER BY c DESC, department) AS r FROM counts) WHERE r = 1),
sizes AS (SELECT cdep, count(*) AS size FROM a GROUP BY cdep)
SELECT c.department AS cluster, coalesce(s.size, 0)::BIGINT AS size,
       round(100.0 * coalesce(s.size, 0) / (SELECT count(*) FROM a), 1) AS share_pct,
       d.department AS dominant_label
FROM centroids c LEFT JOIN sizes s ON s.cdep = c.department LEFT JOIN dom d ON d.cdep = c.department"""
)


def _label_cluster_matrix(assigned: DataFrame, seeds: DataFrame) -> DataFrame:
    names = [r["label"] for r in seeds.select("label").orderBy("label").collect()]
    counts = (
        assigned.where(F.col("label").isNotNull())
        .groupBy("label", F.col("closest").alias("cluster"))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    grid = seeds.select("label", F.explode(F.array(*[F.lit(n) for n in names])).alias("cluster"))
    return (
        grid.join(counts, ["label", "cluster"], "left")
        .select(
            F.col("label").alias("department"),
            "cluster",
            F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"),
        )
        .orderBy("department", "cluster")
    )


def label_cluster_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per (department, seeded cluster), zero counts included."""
    a, seeds = _seeded(spark, data_dir)
    return _label_cluster_matrix(a, seeds)


LABEL_CLUSTER_MATRIX_SQL = (
    "WITH" + common.SQL_USABLE + "," + common.SQL_CENTROIDS + "," + common.SQL_NEAREST + """,
grid AS (SELECT a.department, b.department AS cluster FROM centroids a, centroids b),
counts AS (SELECT department, cdep AS cluster, count(*) AS c FROM nearest GROUP BY 1, 2)
SELECT g.department, g.cluster, coalesce(c.c, 0)::BIGINT AS tickets
FROM grid g LEFT JOIN counts c USING (department, cluster)"""
)


def seeded_kmeans(spark: SparkSession, data_dir: str, max_passes: int = 20) -> DataFrame:
    """Department-seeded clusters refined by reassignment until no ticket moves."""
    t = common.tickets(spark, data_dir)
    rows = common.vectors(t, require_label=False, payload=())
    final = clustering.seeded_kmeans(rows, centroids.label_centroids(common.vectors(t, payload=())), max_passes)
    return centroids.nearest_reference(rows, final, keep_vec=False).select(
        F.col("id").alias("ticket_id"),
        F.col("label").alias("department"),
        F.col("closest").alias("cluster"),
        F.round("closest_distance", 4).alias("distance"),
    )


def kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 26, dim: int = DEFAULT_DIM) -> DataFrame:
    """26 clusters of the unit vectors under cosine distance, without departments."""
    rows = common.vectors(common.tickets(spark, data_dir), require_label=False, payload=()).cache()
    centres = clustering.spherical_kmeans(rows, k, dim=dim)
    a = clustering.assign_to_centres(rows, centres, list(range(k)), dim, "int")
    return a.select(F.col("id").alias("ticket_id"), F.col("cluster").cast("int"), "distance")


def label_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cosine silhouette of each department's usable tickets."""
    s = clustering.label_silhouette(_labelled(spark, data_dir))
    return s.select(F.col("label").alias("department"), F.col("tickets").cast("long"), "silhouette").orderBy("department")


LABEL_SILHOUETTE_SQL = (
    "WITH" + common.SQL_USABLE + """,
p AS (
  SELECT a.ticket_id, a.department AS da, b.department AS db, """ + common.sql_cosine("a.v", "b.v") + """ AS d
  FROM usable a JOIN usable b ON a.ticket_id <> b.ticket_id
),
per AS (SELECT ticket_id, da, db, avg(d) AS m FROM p GROUP BY 1, 2, 3),
ab AS (
  SELECT u.ticket_id, u.department,
         (SELECT m FROM per WHERE per.ticket_id = u.ticket_id AND db = u.department) AS a,
         (SELECT min(m) FROM per WHERE per.ticket_id = u.ticket_id AND db <> u.department) AS b
  FROM usable u
),
s AS (
  SELECT department, CASE WHEN a IS NULL OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s
  FROM ab
)
SELECT department, count(*)::BIGINT AS tickets, round(avg(s), 4) AS silhouette FROM s GROUP BY department"""
)


def silhouette_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of every usable, labelled ticket, to list the worst-separated tickets.

    Next to the silhouette it reports the ticket's mean distance to the rest of
    its department and the other department it sits closest to on average, so a
    negative value says which department the ticket resembles more.
    """
    s = clustering.ticket_silhouettes(_labelled(spark, data_dir))
    return s.select(
        F.col("id").alias("ticket_id"),
        F.col("label").alias("department"),
        F.round("own_distance", 4).alias("own_mean_distance"),
        F.col("nearest_other").alias("nearest_other_department"),
        F.round("other_distance", 4).alias("other_mean_distance"),
        F.round("s", 4).alias("silhouette"),
    )


SILHOUETTE_BY_TICKET_SQL = (
    "WITH" + common.SQL_USABLE + """,
p AS (
  SELECT a.ticket_id, b.department AS db, """ + common.sql_cosine("a.v", "b.v") + """ AS d
  FROM usable a JOIN usable b ON a.ticket_id <> b.ticket_id
),
per AS (SELECT ticket_id, db, round(avg(d), 12) AS m FROM p GROUP BY 1, 2),
ab AS (
  SELECT u.ticket_id, u.department,
         (SELECT m FROM per WHERE per.ticket_id = u.ticket_id AND db = u.department) AS a,
         (SELECT db FROM per WHERE per.ticket_id = u.ticket_id AND db <> u.department ORDER BY m, db LIMIT 1) AS nb,
         (SELECT min(m) FROM per WHERE per.ticket_id = u.ticket_id AND db <> u.department) AS b
  FROM usable u
)
SELECT ticket_id, department, round(a, 4) AS own_mean_distance, nb AS nearest_other_department,
       round(b, 4) AS other_mean_distance,
       round(CASE WHEN a IS NULL OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END, 4) AS silhouette
FROM ab"""
)


# -- centroid maintenance -------------------------------------------------------------------------


def centroid_incremental_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Merge a batch of new tickets into stored per-department sums and counts.

    The stored state (sums and counts of tickets opened before ``cutoff``) is
    written first; the batch's sums are then upserted for the departments it
    touches only, and the merged state and centroid table are written.
    """
    out = out_dir or job_dir(spark, "centroid_incremental_update")
    v = _labelled(spark, data_dir)
    before = v.where(F.col("opened_at") < F.lit(cutoff).cast("timestamp_ntz"))
    batch = v.where(F.col("opened_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    centroids.vector_sums(before, "label").write.mode("overwrite").parquet(f"{out}/state")
    stored = spark.read.parquet(f"{out}/state")
    merged = merge_vector_sums(stored, centroids.vector_sums(batch, "label"))
    merged.write.mode("overwrite").parquet(f"{out}/state_merged")
    state = spark.read.parquet(f"{out}/state_merged")
    cents = state.select(
        F.col("label").alias("department"),
        F.col("n").cast("long").alias("ticket_count"),
        F.transform("vec_sum", lambda x: x / F.col("n")).alias("centroid"),
    )
    cents.write.mode("overwrite").parquet(f"{out}/centroids")
    return spark.read.parquet(f"{out}/centroids")


def merge_vector_sums(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert batch sums into stored sums: touched labels add up, others stay as stored."""
    b = batch.select("label", F.col("n").alias("bn"), F.col("vec_sum").alias("bs"))
    touched = b.join(stored, "label", "left").select(
        "label",
        (F.coalesce("n", F.lit(0)) + F.col("bn")).alias("n"),
        F.when(F.col("vec_sum").isNull(), F.col("bs"))
        .otherwise(F.zip_with("vec_sum", "bs", lambda x, y: x + y))
        .alias("vec_sum"),
    )
    untouched = stored.join(b.select("label"), "label", "left_anti").select("label", "n", "vec_sum")
    return untouched.unionByName(touched)


CENTROID_INCREMENTAL_UPDATE_SQL = LABEL_CENTROIDS_SQL


def centroid_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine distance between each department's weekly mean and its previous week's."""
    from pyspark.sql import Window

    from vectorlens.functions.vectors import cosine_distance

    v = _labelled(spark, data_dir).withColumn("week_start", F.to_date(F.date_trunc("week", "opened_at")))
    sums = centroids.vector_sums(v.withColumn("lw", F.struct("label", "week_start")), "lw")
    means = sums.select(
        F.col("lw.label").alias("label"),
        F.col("lw.week_start").alias("week_start"),
        F.col("n").alias("tickets"),
        F.transform("vec_sum", lambda x: x / F.col("n")).alias("m"),
    )
    w = Window.partitionBy("label").orderBy("week_start")
    prev = F.lag("m").over(w)
    return means.select(
        F.col("label").alias("department"),
        "week_start",
        F.col("tickets").cast("long"),
        F.round(cosine_distance(F.col("m"), prev), 4).alias("drift"),
    ).orderBy("department", "week_start")


CENTROID_DRIFT_WEEKLY_SQL = (
    "WITH" + common.SQL_USABLE + """,
wk AS (SELECT *, CAST(date_trunc('week', opened_at) AS DATE) AS week_start FROM usable),
parts AS (SELECT department, week_start, pos, avg(v[pos]) AS m FROM wk, range(1, 385) r(pos) GROUP BY 1, 2, 3),
means AS (SELECT department, week_start, list(m ORDER BY pos) AS c FROM parts GROUP BY 1, 2),
cnt AS (SELECT department, week_start, count(*) AS tickets FROM wk GROUP BY 1, 2),
lagged AS (
  SELECT m.department, m.week_start, m.c, lag(m.c) OVER (PARTITION BY m.department ORDER BY m.week_start) AS p
  FROM means m
)
SELECT l.department, l.week_start, c.tickets::BIGINT AS tickets,
       CASE WHEN p IS NULL THEN NULL ELSE round(""" + common.sql_cosine("l.c", "l.p") + """, 4) END AS drift
FROM lagged l JOIN cnt c USING (department, week_start)"""
)


def department_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted department and confidence for every usable ticket.

    Trains on labelled tickets whose id is not a multiple of five, saves the
    fitted model and a one-row test-accuracy report under ``out_dir``.
    """
    from vectorlens.operators import classifier

    out = out_dir or job_dir(spark, "department_classifier")
    rows = common.vectors(common.tickets(spark, data_dir), require_label=False, payload=()).cache()
    pred, report = classifier.train_and_predict(rows, F.pmod(F.col("id"), F.lit(5)) == 0, f"{out}/model")
    spark.createDataFrame([report]).write.mode("overwrite").parquet(f"{out}/report")
    pred.select(
        F.col("id").alias("ticket_id"), F.col("label").alias("department"), "predicted", "confidence"
    ).write.mode("overwrite").parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def centroid_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The label audit end to end: centroids, their distance matrix, per-row classes, accuracy.

    The centroid table is written first and every later step reads it, so the
    centroids are computed once (per-department means, never the global mean).
    """
    out = out_dir or job_dir(spark, "centroid_audit")
    v = _labelled(spark, data_dir)
    centroids.label_centroids(v).write.mode("overwrite").parquet(f"{out}/label_centroids")
    cents = spark.read.parquet(f"{out}/label_centroids")
    centroids.centroid_distance_matrix(cents).write.mode("overwrite").parquet(f"{out}/centroid_distance_matrix")
    # Written once with the unrounded distance; the list for readers and the accuracy both come from it.
    classified = centroids.classify_rows(centroids.nearest_reference(v, cents, keep_vec=False))
    classified.write.mode("overwrite").parquet(f"{out}/distances")
    classified = spark.read.parquet(f"{out}/distances")
    _classified_out(classified).write.mode("overwrite").parquet(f"{out}/classify_rows")
    centroids.classification_accuracy(classified).write.mode("overwrite").parquet(f"{out}/classification_accuracy")
    return spark.read.parquet(f"{out}/classification_accuracy")


CENTROID_AUDIT_SQL = CLASSIFICATION_ACCURACY_SQL


def dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute the dashboard: the overview row plus the tables behind its charts.

    Writes anomaly level counts, the top misclassified tickets, the seeded
    cluster summary, the department x cluster counts and rows per department,
    all from one centroid table; returns the overview row.
    """
    out = out_dir or job_dir(spark, "dashboard_refresh")
    t = common.tickets(spark, data_dir)
    v = common.vectors(t)
    centroids.label_centroids(v).write.mode("overwrite").parquet(f"{out}/label_centroids")
    cents = spark.read.parquet(f"{out}/label_centroids")
    anomaly.anomaly_level_counts(centroids.centroid_distances(v.select("id", "label", "vec"), cents)).write.mode("overwrite").parquet(
        f"{out}/anomaly_level_counts"
    )
    classified = centroids.classify_rows(centroids.nearest_reference(v.drop("severity", "opened_at"), cents, keep_vec=False))
    (
        classified.where(F.col("classification_status") == "Misclassified")
        .orderBy(F.desc("closest_distance"), "id")
        .limit(5)
        .select(
            F.col("id").alias("ticket_id"),
            F.col("label").alias("actual_label"),
            F.col("closest").alias("closest_centroid"),
            "description",
            F.round("closest_distance", 4).alias("distance_to_closest"),
        )
        .write.mode("overwrite")
        .parquet(f"{out}/top_misclassified")
    )
    assigned = centroids.nearest_reference(common.vectors(t, require_label=False, payload=()), cents, keep_vec=False)
    _cluster_summary(assigned, cents).write.mode("overwrite").parquet(f"{out}/cluster_summary")
    _label_cluster_matrix(assigned, cents).write.mode("overwrite").parquet(f"{out}/label_cluster_matrix")
    t.groupBy("department").agg(F.count(F.lit(1)).cast("long").alias("cnt")).write.mode("overwrite").parquet(
        f"{out}/count_by_label"
    )
    _overview(v.select("id", "label", "vec"), cents).write.mode("overwrite").parquet(f"{out}/corpus_overview")
    return spark.read.parquet(f"{out}/corpus_overview")


DASHBOARD_REFRESH_SQL = CORPUS_OVERVIEW_SQL
