"""Similar-ticket search: the k nearest tickets for each search request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlens.functions.vectors import is_usable
from vectorlens.operators import search
from vectorlens.operators.joins import spread_join
from vectorlens.plans import common
from vectorlens.plans.tickets import base_text
from vectorlens.sources.tables import checkpointed, read_named

DEFAULT_K = 5


def search_queries(requests: DataFrame) -> DataFrame:
    """Requests that can be answered: a usable vector and k >= 1 (NULL k means 5)."""
    k = F.coalesce(F.col("k"), F.lit(DEFAULT_K)).cast("long")
    return requests.where(is_usable("query_embedding")).select(
        F.col("request_id").alias("qid"),
        F.col("query_embedding").alias("vec"),
        k.alias("k"),
        F.upper(F.trim(F.col("department_filter"))).alias("filter_key"),
    ).where(F.col("k") >= 1)


def search_refs(tickets: DataFrame, *columns) -> DataFrame:
    """Usable tickets with their department normalized for filter matching."""
    return tickets.where(is_usable("embedding")).select(
        F.col("ticket_id").alias("rid"),
        F.col("embedding").alias("vec"),
        F.upper(F.trim(F.col("department"))).alias("label_key"),
        *columns,
    )


def _searches(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct searches (``qid, vec, filter_key, k``) and the ``gid`` of each request's search.

    Identical requests (a popular text can be a large share of all requests) are
    collapsed to the one with the smallest id.  The search has the largest k of its
    requests, and each request keeps its own first k results, which are the same
    rows a separate search would return.
    """
    # Joins need a filter that is never NULL: "=" before every filter, nothing for none.
    q = search_queries(requests).withColumn("_f", F.coalesce(F.concat(F.lit("="), "filter_key"), F.lit("")))
    groups = checkpointed(q.groupBy("vec", "_f").agg(F.min("qid").alias("gid"), F.max("k").alias("k_max"), F.first("filter_key").alias("filter_key")))
    members = spread_join(q.drop("filter_key"), groups.select("vec", "_f", "gid"), ["vec", "_f"], by="qid").select("qid", "k", "gid")
    return groups.select(F.col("gid").alias("qid"), "vec", F.col("k_max").alias("k"), "filter_key"), members


def answer(requests: DataFrame, tickets: DataFrame) -> DataFrame:
    """Top-k tickets per request, searching each distinct (vector, filter) once."""
    searches, members = _searches(requests)
    found = search.knn_search(searches, search_refs(tickets)).select(F.col("qid").alias("gid"), "rank", "rid", "distance")
    r = spread_join(members, found, ["gid"], by="qid").where(F.col("rank") <= F.col("k"))
    return r.select(
        F.col("qid").alias("request_id"),
        "rank",
        F.col("rid").alias("ticket_id"),
        F.round("distance", 4).alias("distance"),
    )


def answer_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search request, the texts of its k closest tickets, each text once, closest first.

    Texts that differ only in tags, case or spacing are the same text; the closest
    ticket that has it speaks for it.  The context joins the texts by empty lines.
    """
    requests = read_named(spark, data_dir, "search_requests")
    t = common.tickets(spark, data_dir).withColumn("_text", base_text(F.col("description"))).where("_text <> ''")
    searches, members = _searches(requests)
    found = checkpointed(search.knn_search(searches, search_refs(t, F.sha2("_text", 256).alias("same"))))
    # The texts of the few tickets that were found; one of them may answer many searches.
    texts = t.select(F.col("ticket_id").alias("rid"), "description").join(found.select("rid").distinct(), "rid", "left_semi")
    hits = spread_join(found, texts, ["rid"], by="qid")
    ranked = hits.groupBy(F.col("qid").alias("gid")).agg(F.array_sort(F.collect_list(F.struct("rank", "rid", "description"))).alias("hits"))
    own = spread_join(members, ranked, ["gid"], by="qid").withColumn("hits", F.slice("hits", F.lit(1), F.col("k").cast("int")))
    return own.join(requests.select(F.col("request_id").alias("qid"), "query_text"), "qid").select(
        F.col("qid").alias("request_id"),
        "query_text",
        F.col("hits.rid").alias("ticket_ids"),
        F.array_join("hits.description", "\n\n").alias("context"),
    )


ANSWER_CONTEXTS_SQL = (
    "WITH" + common.SQL_USABLE_ANY + r""",
refs AS (
  SELECT *, lower(trim(regexp_replace(regexp_replace(
           description, '\[(LogID|EnrichID): [^\]]*\]', '', 'gi'), '\s+', ' ', 'g'))) AS txt
  FROM usable_any
),
q AS (
  SELECT request_id, query_text, CAST(query_embedding AS DOUBLE[]) AS v, coalesce(k, 5) AS k, upper(trim(department_filter)) AS f
  FROM search_requests
  WHERE query_embedding IS NOT NULL AND len(query_embedding) = 384 AND coalesce(k, 5) >= 1
    AND list_bool_and(list_transform(query_embedding, lambda x: x IS NOT NULL AND isfinite(x)))
    AND list_bool_or(list_transform(query_embedding, lambda x: x <> 0))
),
d AS (
  SELECT request_id, query_text, k, ticket_id, description, txt, round(""" + common.sql_cosine("q.v", "r.v") + """, 12) AS dist
  FROM q JOIN refs r ON r.txt <> '' AND (q.f IS NULL OR q.f = upper(trim(r.department)))
),
once AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY request_id, txt ORDER BY dist, ticket_id) = 1),
best AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY dist, ticket_id) AS rank FROM once)
SELECT request_id, query_text, list(ticket_id ORDER BY rank) AS ticket_ids,
       string_agg(description, chr(10) || chr(10) ORDER BY rank) AS context
FROM best WHERE rank <= k GROUP BY request_id, query_text"""
)


def similar_ticket_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search request, the k most similar usable tickets, optionally within a department."""
    return answer(read_named(spark, data_dir, "search_requests"), common.tickets(spark, data_dir))


SIMILAR_TICKET_SEARCH_SQL = (
    "WITH" + common.SQL_USABLE_ANY + """,
q AS (
  SELECT request_id, CAST(query_embedding AS DOUBLE[]) AS v, coalesce(k, 5) AS k,
         upper(trim(department_filter)) AS f
  FROM search_requests
  WHERE query_embedding IS NOT NULL AND len(query_embedding) = 384
    AND list_bool_and(list_transform(query_embedding, lambda x: x IS NOT NULL AND isfinite(x)))
    AND list_bool_or(list_transform(query_embedding, lambda x: x <> 0))
    AND coalesce(k, 5) >= 1
),
d AS (
  SELECT q.request_id, q.k, u.ticket_id, round(""" + common.sql_cosine("q.v", "u.v") + """, 12) AS dist
  FROM q JOIN usable_any u ON q.f IS NULL OR q.f = upper(trim(u.department))
),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY dist, ticket_id) AS rank FROM d)
SELECT request_id, rank::INTEGER AS rank, ticket_id, round(dist, 4) AS distance FROM r WHERE rank <= k"""
)
