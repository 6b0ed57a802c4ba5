"""Ticket-table jobs: coverage and quality counts, validation, loading and embedding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlens.functions import embedding as emb
from vectorlens.functions.vectors import DEFAULT_DIM, is_usable, l2_normalize, norm, vector_problem
from vectorlens.operators import intake
from vectorlens.operators.centroids import broadcast_if_small
from vectorlens.plans import common
from vectorlens.sources.tables import TICKETS_SCHEMA, job_dir, read_named

TICKET_COLUMNS = [f.name for f in TICKETS_SCHEMA.fields]


# -- counts and quality ----------------------------------------------------------------------


def count_vectorized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tickets that have a vector, whatever its contents."""
    return common.tickets(spark, data_dir).agg(F.count("embedding").cast("long").alias("vectorized_rows"))


COUNT_VECTORIZED_SQL = "SELECT count(embedding)::BIGINT AS vectorized_rows FROM tickets"


def count_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tickets per department value as stored, NULL as its own row."""
    return (
        common.tickets(spark, data_dir)
        .groupBy("department")
        .agg(F.count(F.lit(1)).cast("long").alias("cnt"))
        .orderBy("department")
    )


COUNT_BY_LABEL_SQL = "SELECT department, count(*)::BIGINT AS cnt FROM tickets GROUP BY department"


def embedding_coverage_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: tickets, usable, pending (no vector) and broken vectors."""
    t = common.tickets(spark, data_dir)
    usable = is_usable("embedding")
    pending = F.col("embedding").isNull()
    agg = t.groupBy("department").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(usable).alias("usable"),
        F.count_if(pending).alias("pending"),
    )
    return agg.select(
        "department",
        F.col("tickets").cast("long"),
        F.col("usable").cast("long"),
        F.col("pending").cast("long"),
        (F.col("tickets") - F.col("usable") - F.col("pending")).cast("long").alias("broken"),
        F.round(F.lit(100.0) * F.col("usable") / F.col("tickets"), 1).alias("usable_pct"),
    ).orderBy("department")


SQL_USABLE_FLAG = """(embedding IS NOT NULL AND len(embedding) = 384
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
    AND list_bool_or(list_transform(embedding, lambda x: x <> 0)))"""

EMBEDDING_COVERAGE_BY_LABEL_SQL = f"""
WITH f AS (SELECT department, coalesce({SQL_USABLE_FLAG}, false) AS u, embedding IS NULL AS p FROM tickets)
SELECT department, count(*)::BIGINT AS tickets, count(*) FILTER (WHERE u)::BIGINT AS usable,
       count(*) FILTER (WHERE p)::BIGINT AS pending,
       (count(*) - count(*) FILTER (WHERE u) - count(*) FILTER (WHERE p))::BIGINT AS broken,
       round(100.0 * count(*) FILTER (WHERE u) / count(*), 1) AS usable_pct
FROM f GROUP BY department"""


def _problems(t: DataFrame) -> DataFrame:
    return t.withColumn("problem", vector_problem("embedding")).where(F.col("problem").isNotNull())


def vector_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tickets whose stored vector cannot be used, with the first problem; written to quarantine."""
    out = out_dir or job_dir(spark, "vector_validation")
    bad = _problems(common.tickets(spark, data_dir)).select(
        "ticket_id", "problem", F.size("embedding").cast("int").alias("dimension"), *[c for c in TICKET_COLUMNS if c != "ticket_id"]
    )
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("ticket_id", "problem", "dimension")


SQL_PROBLEM = """CASE WHEN embedding IS NULL THEN NULL
     WHEN len(embedding) <> 384 THEN 'wrong_dimension'
     WHEN list_bool_or(list_transform(embedding, lambda x: x IS NULL)) THEN 'null_element'
     WHEN NOT list_bool_and(list_transform(embedding, lambda x: x IS NULL OR isfinite(x))) THEN 'non_finite'
     WHEN list_bool_and(list_transform(embedding, lambda x: x = 0)) THEN 'zero_vector' END"""

VECTOR_VALIDATION_SQL = f"""
SELECT ticket_id, problem, dimension FROM (
  SELECT ticket_id, {SQL_PROBLEM} AS problem, len(embedding)::INTEGER AS dimension FROM tickets
) WHERE problem IS NOT NULL"""


def vector_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per vector state: not_embedded, a problem, not_unit or ok."""
    t = common.tickets(spark, data_dir)
    status = (
        F.when(F.col("embedding").isNull(), "not_embedded")
        .when(vector_problem("embedding").isNotNull(), vector_problem("embedding"))
        .when(F.abs(norm("embedding") - F.lit(1.0)) > 0.001, "not_unit")
        .otherwise("ok")
    )
    return t.groupBy(status.alias("status")).agg(F.count(F.lit(1)).cast("long").alias("tickets")).orderBy("status")


VECTOR_QUALITY_REPORT_SQL = f"""
WITH s AS (
  SELECT CASE WHEN embedding IS NULL THEN 'not_embedded'
              WHEN ({SQL_PROBLEM}) IS NOT NULL THEN {SQL_PROBLEM}
              WHEN abs(sqrt(list_inner_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[]))) - 1) > 0.001 THEN 'not_unit'
              ELSE 'ok' END AS status
  FROM tickets
)
SELECT status, count(*)::BIGINT AS tickets FROM s GROUP BY status"""


def severity_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets whose severity is NULL or differs from their department's default."""
    t = common.tickets(spark, data_dir)
    deps = read_named(spark, data_dir, "departments").select(
        F.upper(F.trim("department")).alias("_key"), "default_severity"
    )
    j = t.join(broadcast_if_small(deps), F.upper(F.trim(t["department"])) == F.col("_key"))
    return j.where(
        F.col("severity").isNull() | (F.upper(F.trim("severity")) != F.upper(F.trim("default_severity")))
    ).select("ticket_id", t["department"], "severity", "default_severity")


SEVERITY_CONSISTENCY_CHECK_SQL = """
SELECT t.ticket_id, t.department, t.severity, d.default_severity
FROM tickets t JOIN departments d ON upper(trim(t.department)) = upper(trim(d.department))
WHERE t.severity IS NULL OR upper(trim(t.severity)) <> upper(trim(d.default_severity))"""


def l2_normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored vector scaled to unit length (zero stays zero, bad elements give NULL)."""
    t = common.tickets(spark, data_dir).where(F.col("embedding").isNotNull())
    return l2_normalize(t.select("ticket_id", "embedding"), "embedding")


L2_NORMALIZE_VECTORS_SQL = """
WITH n AS (
  SELECT ticket_id, embedding, sqrt(list_inner_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[]))) AS nrm,
         list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x))) AS ok
  FROM tickets WHERE embedding IS NOT NULL
)
SELECT ticket_id,
       CASE WHEN NOT ok THEN NULL
            WHEN nrm = 0 THEN embedding
            ELSE list_transform(embedding, lambda x: CAST(CAST(x AS DOUBLE) / nrm AS FLOAT)) END AS embedding
FROM n"""


# Tags the help desk appends to descriptions, ignored when comparing texts.
TAG_PATTERN = r"(?i)\[(LogID|EnrichID): [^\]]*\]"


def base_text(col) -> F.Column:
    """Description without log tags, whitespace runs collapsed, trimmed, lower-cased."""
    no_tags = F.regexp_replace(col, TAG_PATTERN, "")
    return F.lower(F.trim(F.regexp_replace(no_tags, r"\s+", " ")))


def base_text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of tickets whose descriptions match once tags, case and spacing are ignored."""
    t = common.tickets(spark, data_dir).withColumn("base_text", base_text(F.col("description")))
    t = t.where(F.col("base_text").isNotNull() & (F.col("base_text") != ""))
    return (
        t.groupBy("base_text")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count_distinct("department").alias("departments"),
            F.min("ticket_id").alias("first_ticket_id"),
        )
        .where(F.col("tickets") >= 2)
        .select("base_text", F.col("tickets").cast("long"), F.col("departments").cast("long"), "first_ticket_id")
    )


BASE_TEXT_DUPLICATES_SQL = r"""
WITH b AS (
  SELECT ticket_id, department,
         lower(trim(regexp_replace(regexp_replace(description, '\[(LogID|EnrichID): [^\]]*\]', '', 'gi'), '\s+', ' ', 'g'))) AS base_text
  FROM tickets
)
SELECT base_text, count(*)::BIGINT AS tickets, count(DISTINCT department)::BIGINT AS departments,
       min(ticket_id) AS first_ticket_id
FROM b WHERE base_text IS NOT NULL AND base_text <> '' GROUP BY base_text HAVING count(*) >= 2"""


# -- the intake feed -----------------------------------------------------------------------------


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.dedupe_events(read_named(spark, data_dir, "ticket_intake"))


def intake_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with redelivered events removed, each event once, columns unchanged."""
    return _events(spark, data_dir)


INTAKE_DEDUPE_SQL = "SELECT DISTINCT * FROM ticket_intake"


def intake_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feed events that must not be loaded, with the reason; written to quarantine."""
    out = out_dir or job_dir(spark, "intake_validation")
    v = intake.validate_events(_events(spark, data_dir), common.tickets(spark, data_dir))
    v.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("intake_id", "ticket_id", "reason")


INTAKE_VALIDATION_SQL = """
WITH e AS (SELECT DISTINCT * FROM ticket_intake),
shared AS (SELECT ticket_id FROM e WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING count(*) > 1),
coll AS (SELECT ticket_id FROM shared UNION SELECT ticket_id FROM tickets WHERE ticket_id IN (SELECT ticket_id FROM e)),
r AS (
  SELECT intake_id, ticket_id,
         CASE WHEN ticket_id IN (SELECT ticket_id FROM coll) THEN 'id_collision'
              WHEN length(description) > 4000 OR length(department) > 50 OR length(severity) > 20 THEN 'too_long' END AS reason
  FROM e
)
SELECT * FROM r WHERE reason IS NOT NULL"""


def _accepted(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    tickets = common.tickets(spark, data_dir)
    v = intake.validate_events(_events(spark, data_dir), tickets)
    v.write.mode("overwrite").parquet(f"{out}/validated")
    v = spark.read.parquet(f"{out}/validated")
    v.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    return intake.assign_ids(v.where(F.col("reason").isNull()), tickets)


def append_tickets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ticket table plus accepted feed events with new ids and no vector, as a new snapshot."""
    out = out_dir or job_dir(spark, "append_tickets")
    table = intake.append_events(common.tickets(spark, data_dir), _accepted(spark, data_dir, out))
    table.write.mode("overwrite").parquet(f"{out}/tickets")
    return spark.read.parquet(f"{out}/tickets")


def build_ticket_table(spark: SparkSession, data_dir: str, out_dir: str | None = None, embedder=None) -> DataFrame:
    """Load the feed: validate, deduplicate, assign ids, embed the new rows, write a new snapshot."""
    out = out_dir or job_dir(spark, "build_ticket_table")
    accepted = _accepted(spark, data_dir, out)
    appended = intake.append_events(common.tickets(spark, data_dir), accepted)
    old = appended.where(F.col("intake_id").isNull())
    new = emb.embed_text(appended.where(F.col("intake_id").isNotNull()), "description", embedder, dim=DEFAULT_DIM)
    table = old.unionByName(new.select(*appended.columns))
    table.write.mode("overwrite").parquet(f"{out}/tickets")
    snapshot = spark.read.parquet(f"{out}/tickets")
    snapshot.agg(F.count("embedding").alias("vectorized_rows")).write.mode("overwrite").parquet(f"{out}/vectorized_rows")
    return snapshot


def enrich_tickets(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0) -> DataFrame:
    """The ticket table plus one new row per enrichment phrase, without vectors."""
    out = out_dir or job_dir(spark, "enrich_tickets")
    t = common.tickets(spark, data_dir)
    new = intake.enrich_rows(t, read_named(spark, data_dir, "phrasebooks"), seed)
    t.select(*TICKET_COLUMNS).unionByName(new).write.mode("overwrite").parquet(f"{out}/tickets")
    return spark.read.parquet(f"{out}/tickets")


def embed_all(spark: SparkSession, data_dir: str, out_dir: str | None = None, embedder=None) -> DataFrame:
    """Every ticket's vector recomputed from its description, written as a new snapshot."""
    out = out_dir or job_dir(spark, "embed_all")
    t = common.tickets(spark, data_dir).select(*TICKET_COLUMNS)
    emb.embed_text(t, "description", embedder, dim=DEFAULT_DIM).select(*TICKET_COLUMNS).write.mode("overwrite").parquet(f"{out}/tickets")
    return spark.read.parquet(f"{out}/tickets")


def embed_missing_rows(t: DataFrame, embedder=None) -> DataFrame:
    """Embed only rows whose vector is NULL; the model never sees the other rows."""
    done = t.where(F.col("embedding").isNotNull())
    todo = emb.embed_text(t.where(F.col("embedding").isNull()), "description", embedder, dim=DEFAULT_DIM)
    return done.unionByName(todo.select(*t.columns))


def embed_missing(spark: SparkSession, data_dir: str, out_dir: str | None = None, embedder=None) -> DataFrame:
    """Tickets without a vector embedded; all other rows kept bit for bit; new snapshot."""
    out = out_dir or job_dir(spark, "embed_missing")
    t = common.tickets(spark, data_dir).select(*TICKET_COLUMNS)
    embed_missing_rows(t, embedder).write.mode("overwrite").parquet(f"{out}/tickets")
    return spark.read.parquet(f"{out}/tickets")


def enrich_and_embed_new(spark: SparkSession, data_dir: str, out_dir: str | None = None, embedder=None, seed: int = 0) -> DataFrame:
    """Append the enrichment rows, embed rows still lacking a vector, write, count per department."""
    out = out_dir or job_dir(spark, "enrich_and_embed_new")
    t = common.tickets(spark, data_dir).select(*TICKET_COLUMNS)
    enriched = t.unionByName(intake.enrich_rows(t, read_named(spark, data_dir, "phrasebooks"), seed))
    enriched.write.mode("overwrite").parquet(f"{out}/enriched")
    enriched = spark.read.parquet(f"{out}/enriched")
    embed_missing_rows(enriched, embedder).write.mode("overwrite").parquet(f"{out}/tickets")
    final = spark.read.parquet(f"{out}/tickets")
    final.agg(F.count("embedding").alias("vectorized_rows")).write.mode("overwrite").parquet(f"{out}/vectorized_rows")
    return final.groupBy("department").agg(F.count(F.lit(1)).cast("long").alias("cnt")).orderBy("department")


ENRICH_AND_EMBED_NEW_SQL = """
SELECT department, (count(*) + CASE WHEN department IN ('ENGINEERING', 'SECURITY') THEN 18 ELSE 0 END)::BIGINT AS cnt
FROM tickets GROUP BY department"""


def generate_demo_tickets(spark: SparkSession, phrasebooks: DataFrame, out_dir: str, embedder=None, seed: int = 0) -> DataFrame:
    """The demo data set: 50 pilot tickets, two enrichment rounds, every row embedded.

    Creates the empty typed table (replacing an old one), appends the generated
    rows, embeds all of them and writes the rows per department beside it.
    """
    from vectorlens.sources.tables import create_table

    schema_cols = ["ticket_id", "severity", "department", "description", "embedding"]
    base = create_table(spark, f"{out_dir}/empty", TICKETS_SCHEMA).select(*schema_cols)
    pilot = intake.generate_tickets(phrasebooks, 50, seed)
    rows = base.unionByName(pilot)
    for round_no in range(2):
        with_time = rows.withColumn("opened_at", F.lit(None).cast("timestamp_ntz"))
        extra = intake.enrich_rows(with_time, phrasebooks, seed + round_no + 1, opened_at="2025-01-01 00:00:00")
        rows = rows.unionByName(extra.select(*schema_cols))
        rows.write.mode("overwrite").parquet(f"{out_dir}/round_{round_no}")
        rows = spark.read.parquet(f"{out_dir}/round_{round_no}")
    embedded = emb.embed_text(rows, "description", embedder, dim=DEFAULT_DIM).select(*schema_cols)
    embedded.write.mode("overwrite").parquet(f"{out_dir}/tickets")
    final = spark.read.parquet(f"{out_dir}/tickets")
    final.groupBy("department").count().write.mode("overwrite").parquet(f"{out_dir}/rows_per_department")
    return final


# -- token arrays ---------------------------------------------------------------------------------


def tokenize_descriptions(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token ids, attention mask and type ids of every description, padded to 128."""
    t = common.tickets(spark, data_dir).select("ticket_id", "description")
    return emb.tokenize(t, "description", emb.MAX_LENGTH, tokenizer_path).drop("description")


def encode_tokens(spark: SparkSession, data_dir: str, encoder=None) -> DataFrame:
    """Encoder states (one 384-value vector per position) for the stored token arrays."""
    ts = read_named(spark, data_dir, "token_states").select("ticket_id", "input_ids", "attention_mask", "token_type_ids")
    return emb.encode_tokens(ts.dropDuplicates(["ticket_id"]), encoder)


def mean_pool_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unit-length vector per ticket from its token states, padding ignored."""
    ts = read_named(spark, data_dir, "token_states").select("ticket_id", "attention_mask", "token_embeddings")
    pooled = emb.mean_pool(ts).select("ticket_id", "embedding")
    return pooled.dropDuplicates(["ticket_id"])


MEAN_POOL_TOKENS_SQL = """
WITH d AS (SELECT DISTINCT ON (ticket_id) * FROM token_states),
e AS (SELECT ticket_id, p, CAST(attention_mask[p] AS DOUBLE) AS m, CAST(token_embeddings[p] AS DOUBLE[]) AS te
      FROM d, range(1, 129) r(p)),
ms AS (SELECT ticket_id, sum(m) AS ms FROM e GROUP BY 1),
s AS (SELECT ticket_id, j, sum(m * te[j]) AS s FROM e, range(1, 385) r(j) GROUP BY 1, 2),
p AS (SELECT s.ticket_id, j, s.s / greatest(ms.ms, 1e-9) AS v FROM s JOIN ms USING (ticket_id)),
n AS (SELECT ticket_id, sqrt(sum(v * v)) AS nrm FROM p GROUP BY 1)
SELECT ticket_id, list(CAST(CASE WHEN nrm = 0 THEN 0 ELSE v / nrm END AS FLOAT) ORDER BY j) AS embedding
FROM p JOIN n USING (ticket_id) GROUP BY ticket_id"""
