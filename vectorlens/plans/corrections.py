"""Jobs that correct the ticket table: repair vectors, unify labels, merge duplicates.

Each writes a new snapshot of the table and leaves the one it read untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlens.functions import embedding as emb
from vectorlens.functions.vectors import DEFAULT_DIM, is_usable, register_sql_functions
from vectorlens.operators import centroids, clustering, pairs
from vectorlens.operators.centroids import broadcast_if_small
from vectorlens.operators.joins import spread_join
from vectorlens.plans import common
from vectorlens.plans.tickets import TICKET_COLUMNS, base_text
from vectorlens.sources.tables import checkpointed, job_dir, read_named


def repair_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None, embedder=None) -> DataFrame:
    """Embed the tickets whose vector is missing or broken; sound vectors stay bit for bit.

    ``vector_state`` says what was done: kept, embedded (there was no vector), repaired
    (it was unusable) or no_text (nothing to embed, so no vector).  A model that returns
    vectors of another length fails the job before the snapshot exists.
    """
    out = out_dir or job_dir(spark, "repair_vectors")
    state = (
        F.when(is_usable("embedding"), "kept")
        .when(F.col("description").isNull(), "no_text")
        .when(F.col("embedding").isNull(), "embedded")
        .otherwise("repaired")
    )
    t = common.tickets(spark, data_dir).select(*TICKET_COLUMNS).withColumn("vector_state", state)
    to_embed = F.col("vector_state").isin("embedded", "repaired")
    done = t.where(~to_embed).withColumn("embedding", F.when(F.col("vector_state") == "kept", F.col("embedding")))
    new = emb.embed_text(t.where(to_embed), "description", embedder, dim=DEFAULT_DIM)
    done.unionByName(new).write.mode("overwrite").parquet(f"{out}/tickets")
    return spark.read.parquet(f"{out}/tickets")


def relabel_tickets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unify department spellings, move misfiled tickets and label unlabelled ones.

    A ticket with a usable vector goes to the department whose centroid is closest; the
    others get the official spelling of their department, if it is known.  Writes the
    corrected table, which keeps the stored name in ``previous_department``, and the
    list of changes for review.
    """
    out = out_dir or job_dir(spark, "relabel_tickets")
    names = read_named(spark, data_dir, "departments").select(F.col("department").alias("official")).dropna().distinct()
    t = common.tickets(spark, data_dir).select(*TICKET_COLUMNS)
    t = t.join(broadcast_if_small(names), F.upper(F.trim("department")) == F.col("official"), "left")
    usable = is_usable("embedding")
    v = t.where(usable).withColumnsRenamed({"ticket_id": "id", "embedding": "vec"}).withColumn("label", F.col("official"))
    cents = checkpointed(centroids.label_centroids(v))
    near = centroids.nearest_reference(v, cents).withColumnsRenamed({"id": "ticket_id", "vec": "embedding"})
    rest = t.where(~F.coalesce(usable, F.lit(False))).withColumn("closest", F.lit(None).cast("string"))
    new = F.coalesce("closest", "official", "department")
    change = (
        F.when(new.eqNullSafe(F.col("department")), "NONE")
        .when(F.col("official").isNull(), "LABELLED")
        .when(new == F.col("official"), "SPELLING")
        .otherwise("MOVED")
    )
    labelled = near.select(*rest.columns).unionByName(rest)
    labelled.select(
        "ticket_id", "severity", new.alias("department"), "description", "embedding", "opened_at",
        F.col("department").alias("previous_department"), change.alias("change"),
    ).write.mode("overwrite").parquet(f"{out}/tickets")
    result = spark.read.parquet(f"{out}/tickets").select(
        "ticket_id", F.col("previous_department").alias("department"), F.col("department").alias("new_department"), "change"
    )
    result.where("change <> 'NONE'").write.mode("overwrite").parquet(f"{out}/changed_labels")
    return result


RELABEL_TICKETS_SQL = (
    "WITH" + common.SQL_USABLE_ANY + """,
named AS (
  SELECT t.ticket_id, t.department AS stored, d.department AS official
  FROM tickets t LEFT JOIN (SELECT DISTINCT department FROM departments) d ON upper(trim(t.department)) = d.department
),
usable AS (
  SELECT n.official AS department, u.v FROM usable_any u JOIN named n USING (ticket_id) WHERE n.official IS NOT NULL
),""" + common.SQL_CENTROIDS + """,
nearest AS (
  SELECT u.ticket_id, c.department AS closest
  FROM usable_any u CROSS JOIN centroids c
  QUALIFY row_number() OVER (PARTITION BY u.ticket_id ORDER BY round(""" + common.sql_cosine("u.v", "c.c") + """, 12), c.department) = 1
),
chosen AS (
  SELECT n.*, coalesce(closest, official, stored) AS new_department FROM named n LEFT JOIN nearest USING (ticket_id)
)
SELECT ticket_id, stored AS department, new_department,
       CASE WHEN new_department IS NOT DISTINCT FROM stored THEN 'NONE' WHEN official IS NULL THEN 'LABELLED'
            WHEN new_department = official THEN 'SPELLING' ELSE 'MOVED' END AS change
FROM chosen"""
)


def consolidate_duplicates(
    spark: SparkSession, data_dir: str, duplicate: float = 0.02, out_dir: str | None = None
) -> DataFrame:
    """One row per case: tickets linked by vector distances below ``duplicate``, directly or in a chain.

    The case keeps its smallest ticket_id and that ticket's columns, and says how many
    tickets it stands for and when the first and last of them were opened.  Writes the
    consolidated table and the case of every ticket.
    """
    out = out_dir or job_dir(spark, "consolidate_duplicates")
    t = common.tickets(spark, data_dir).select(*TICKET_COLUMNS)
    v = common.vectors(t, require_label=False, payload=()).select("id", "vec")
    links = clustering.duplicate_links(v, duplicate).select(F.col("id").alias("a"), F.col("root").alias("b"))
    linked = clustering.connected_components(links).select(F.col("node").alias("ticket_id"), F.col("lab").alias("case_id"))
    cases = t.select("ticket_id", "opened_at").join(linked, "ticket_id", "left")
    cases.withColumn("case_id", F.coalesce("case_id", "ticket_id")).write.mode("overwrite").parquet(f"{out}/cases")
    merged = (
        spark.read.parquet(f"{out}/cases")
        .groupBy(F.col("case_id").alias("ticket_id"))
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.min("opened_at").alias("first_opened_at"),
            F.max("opened_at").alias("last_opened_at"),
        )
    )
    t.join(merged, "ticket_id").write.mode("overwrite").parquet(f"{out}/tickets")
    return spark.read.parquet(f"{out}/tickets").drop("embedding", "opened_at")


def missed_duplicates(spark: SparkSession, data_dir: str, duplicate: float = 0.02) -> DataFrame:
    """Pairs of tickets with the same text whose vectors are ``duplicate`` or more apart.

    Tags, case and spacing of the texts are ignored.  Copies with one vector are
    compared once, so a text copied many times costs no pairs of its copies.  Also
    lets SQL text of this session call ``cosine_distance``, to look into single pairs.
    """
    register_sql_functions(spark)
    t = common.tickets(spark, data_dir).withColumn("_text", base_text(F.col("description"))).where("_text <> ''")
    v = common.vectors(t, require_label=False, payload=(F.sha2("_text", 256).alias("same"),)).drop("label")
    distinct = checkpointed(v.groupBy("same", "vec").agg(F.min("id").alias("id")))
    far = checkpointed(pairs.pairs_beyond(distinct, ["same"], duplicate))
    ends = far.select(F.explode(F.array("id1", "id2")).alias("id")).distinct()
    vectors = distinct.join(ends, "id").select("same", "vec", F.col("id").alias("first_id"))
    copies = spread_join(v, vectors, ["same", "vec"], by="id").select("id", "first_id")
    left = spread_join(copies.withColumnRenamed("first_id", "id1"), far, ["id1"], by="id").select(F.col("id").alias("a"), "id2", "distance")
    both = spread_join(left, copies.select(F.col("first_id").alias("id2"), F.col("id").alias("b")), ["id2"], by="a")
    return both.select(F.least("a", "b").alias("id1"), F.greatest("a", "b").alias("id2"), F.round("distance", 4).alias("distance"))


MISSED_DUPLICATES_SQL = (
    "WITH" + common.SQL_USABLE_ANY + r""",
b AS (
  SELECT ticket_id, v, lower(trim(regexp_replace(regexp_replace(
           description, '\[(LogID|EnrichID): [^\]]*\]', '', 'gi'), '\s+', ' ', 'g'))) AS txt
  FROM usable_any
),
p AS (
  SELECT a.ticket_id AS id1, b.ticket_id AS id2, round(""" + common.sql_cosine("a.v", "b.v") + """, 12) AS d
  FROM b a JOIN b ON a.txt = b.txt AND a.txt <> '' AND a.ticket_id < b.ticket_id
)
SELECT id1, id2, round(d, 4) AS distance FROM p WHERE d >= 0.02"""
)
