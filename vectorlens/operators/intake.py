"""Loading new tickets: deduplicate the feed, validate it, assign ids, append rows.

Ids are assigned without a global sort or a single-task window: a new id is the
current maximum plus an offset derived from the event's own unique intake id,
so the assignment is deterministic (a recomputed partition gets the same ids),
unique and above every existing id.  Ids may have gaps, as the table's always had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlens.sources.tables import TICKETS_SCHEMA

# Longest values the ticket table accepts, in characters.
MAX_DESCRIPTION, MAX_DEPARTMENT, MAX_SEVERITY = 4000, 50, 20

ID_COLLISION = "id_collision"
TOO_LONG = "too_long"

# Characters of the random tags appended to generated descriptions.
TAG_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"


def dedupe_events(intake: DataFrame) -> DataFrame:
    """One row per intake_id; redelivered copies are identical, so any copy will do."""
    return intake.dropDuplicates(["intake_id"])


def validate_events(events: DataFrame, tickets: DataFrame, first_wins: bool = False) -> DataFrame:
    """Add ``reason``: id_collision, too_long, or NULL for an event that may be loaded.

    A given ticket_id collides when it already exists in ``tickets`` or when
    another distinct event gives the same id: all such events are rejected, or with
    ``first_wins`` all but the one received first that may be loaded.
    """
    too_long = F.coalesce(
        (F.length("description") > MAX_DESCRIPTION) | (F.length("department") > MAX_DEPARTMENT) | (F.length("severity") > MAX_SEVERITY), F.lit(False)
    )
    given = events.where(F.col("ticket_id").isNotNull())
    shared = given.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.when(~too_long, F.struct("received_at", "intake_id"))).getField("intake_id").alias("_first") if first_wins else F.lit(None).cast("long").alias("_first"),
    )
    shared = shared.where(F.col("_n") > 1).select("ticket_id", "_first")
    existing = tickets.select("ticket_id").join(given.select("ticket_id").distinct(), "ticket_id", "left_semi")
    taken = shared.unionByName(existing.withColumn("_first", F.lit(None).cast("long"))).groupBy("ticket_id")
    # The id is free for one event only if no ticket has it.
    colliding = taken.agg(F.when(F.count("*") == F.count("_first"), F.max("_first")).alias("_first"), F.lit(True).alias("_collides"))
    colliding = colliding.withColumn("_spread", F.lit(0))
    # Most events have no ticket_id: they match nothing and are dealt out by their own id.
    spread = F.when(F.col("ticket_id").isNull(), F.xxhash64("intake_id")).otherwise(0)
    j = events.withColumn("_spread", spread).join(colliding, ["ticket_id", "_spread"], "left").drop("_spread")
    reason = (
        F.when(F.col("_collides") & ~F.col("_first").eqNullSafe(F.col("intake_id")), F.lit(ID_COLLISION))
        .when(too_long, F.lit(TOO_LONG))
        .otherwise(F.lit(None).cast("string"))
    )
    return j.withColumn("reason", reason).drop("_collides", "_first")


def assign_ids(accepted: DataFrame, tickets: DataFrame) -> DataFrame:
    """Keep given ticket ids; give the others ids above every existing and given id."""
    top = tickets.agg(F.max("ticket_id").alias("m1")).crossJoin(
        accepted.agg(F.max("ticket_id").alias("m2"), F.min(F.when(F.col("ticket_id").isNull(), F.col("intake_id"))).alias("lo"))
    )
    base = F.greatest(F.coalesce("m1", F.lit(0)), F.coalesce("m2", F.lit(0)))
    return (
        accepted.crossJoin(F.broadcast(top))
        .withColumn("ticket_id", F.coalesce(F.col("ticket_id"), base + F.lit(1) + F.col("intake_id") - F.col("lo")))
        .drop("m1", "m2", "lo")
    )


def append_events(tickets: DataFrame, accepted: DataFrame) -> DataFrame:
    """Existing rows (intake_id NULL) plus accepted events as new rows without a vector."""
    old = tickets.select(*[f.name for f in TICKETS_SCHEMA.fields]).withColumn("intake_id", F.lit(None).cast("long"))
    new = accepted.select(
        "ticket_id",
        "severity",
        "department",
        "description",
        F.lit(None).cast("array<float>").alias("embedding"),
        "opened_at",
        "intake_id",
    )
    return old.unionByName(new)


def random_tag(seed, key: F.Column, length: int) -> F.Column:
    """``length`` upper-case letters or digits derived from a seed and a row key."""
    chars = [
        F.substring(F.lit(TAG_ALPHABET), (F.pmod(F.xxhash64(F.lit(seed), key, F.lit(i)), F.lit(36)) + 1).cast("int"), 1)
        for i in range(length)
    ]
    return F.concat(*chars)


def enrich_rows(tickets: DataFrame, phrasebooks: DataFrame, seed: int = 0, opened_at=None) -> DataFrame:
    """One new ticket per enrichment phrase: ENGINEERING's book, then SECURITY's.

    New ids follow the current maximum in book and phrase order; descriptions
    end with `` [EnrichID: XXXXX]``; vectors are NULL.
    """
    order = {"ENGINEERING": 0, "SECURITY": 1}
    books = phrasebooks.where((F.col("book") == "enrich") & F.col("department").isin(list(order)))
    book_rank = F.when(F.col("department") == "ENGINEERING", 0).otherwise(1)
    rows = books.select(
        "department",
        "severity",
        book_rank.alias("_b"),
        F.posexplode("phrases").alias("_p", "phrase"),
    )
    per_book = books.agg(F.max(F.size("phrases")).alias("_w"))
    top = tickets.agg(F.coalesce(F.max("ticket_id"), F.lit(0)).alias("_m"))
    ts = F.lit(opened_at).cast("timestamp_ntz") if opened_at is not None else F.localtimestamp()
    new = (
        rows.crossJoin(F.broadcast(per_book))
        .crossJoin(F.broadcast(top))
        .withColumn("ticket_id", F.col("_m") + F.lit(1) + F.col("_b") * F.col("_w") + F.col("_p"))
    )
    return new.select(
        "ticket_id",
        "severity",
        "department",
        F.concat(F.col("phrase"), F.lit(" [EnrichID: "), random_tag(seed, F.col("ticket_id"), 5), F.lit("]")).alias(
            "description"
        ),
        F.lit(None).cast("array<float>").alias("embedding"),
        ts.alias("opened_at"),
    )


def generate_tickets(phrasebooks: DataFrame, n: int = 50, seed: int = 0) -> DataFrame:
    """Demo tickets 1..n: ``i mod 3`` picks SECURITY, ENGINEERING or ADMINISTRATION.

    Each description is one of the label's pilot phrases picked by a seeded hash,
    followed by `` [LogID: XXXX]``.
    """
    spark = phrasebooks.sparkSession
    pick = {0: "SECURITY", 1: "ENGINEERING", 2: "ADMINISTRATION"}
    pilot = phrasebooks.where((F.col("book") == "pilot") & F.col("department").isin(list(pick.values())))
    ids = spark.range(1, n + 1).select(F.col("id").alias("ticket_id"))
    label = F.when(F.pmod("ticket_id", F.lit(3)) == 0, "SECURITY").when(F.pmod("ticket_id", F.lit(3)) == 1, "ENGINEERING").otherwise(
        "ADMINISTRATION"
    )
    j = ids.withColumn("department", label).join(F.broadcast(pilot.select("department", "severity", "phrases")), "department")
    choice = (F.pmod(F.xxhash64(F.lit(seed), F.col("ticket_id"), F.lit("phrase")), F.size("phrases")) + 1).cast("int")
    return j.select(
        "ticket_id",
        "severity",
        "department",
        F.concat(F.element_at("phrases", choice), F.lit(" [LogID: "), random_tag(seed, F.col("ticket_id"), 4), F.lit("]")).alias(
            "description"
        ),
        F.lit(None).cast("array<float>").alias("embedding"),
    )
