"""Streaming jobs over the ticket feed, the ticket table and search requests.

Each ``start_*`` function takes a streaming DataFrame (and static tables),
starts the query with its checkpoint under ``out`` and returns it; each
``read_*`` function reads the job's final result back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vectorlens.functions import embedding as emb
from vectorlens.functions.vectors import DEFAULT_DIM, cosine_distance, is_usable
from vectorlens.operators import intake
from vectorlens.operators.centroids import broadcast_if_small
from vectorlens.streaming.runner import batch_writer, latest_per_key, read_batches


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


# -- hourly intake volume -----------------------------------------------------------------------


def department_key(col) -> F.Column:
    """Trimmed, upper-cased department; NULL or empty becomes UNKNOWN."""
    d = F.upper(F.trim(col))
    return F.when(d.isNull() | (d == ""), F.lit("UNKNOWN")).otherwise(d)


def start_intake_volume(events: DataFrame, out: str, late_after: str = "2 hours", once: bool = True) -> StreamingQuery:
    """Hourly events per department, redeliveries counted once, events over ``late_after`` late dropped.

    The watermark (``late_after`` on opened_at) bounds both the deduplication
    state and the window state; updated counts are written per micro-batch and
    the latest count per window wins when reading.
    """
    on_time = events.where(F.col("received_at") <= F.col("opened_at") + F.expr(f"INTERVAL {late_after}"))
    # Watermarks need an instant.  Reading the wall clock as UTC keeps its hours
    # whole and in order whatever the session's time zone.
    timed = on_time.withColumn("_t", F.concat(F.col("opened_at").cast("string"), F.lit("+00:00")).cast("timestamp"))
    deduped = timed.withWatermark("_t", late_after).dropDuplicatesWithinWatermark(["intake_id"])
    counts = deduped.groupBy(F.window("_t", "1 hour").alias("w"), department_key(F.col("department")).alias("department")).agg(
        F.count(F.lit(1)).alias("tickets")
    )
    start = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, unix_seconds(w.start) div 3600, 0, 0)")
    rows = counts.select(start.alias("window_start"), "department", F.col("tickets").cast("long"))
    w = rows.writeStream.outputMode("update").option("checkpointLocation", f"{out}/checkpoint").foreachBatch(
        batch_writer(f"{out}/counts")
    )
    return _trigger(w, once).start()


VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("department", T.StringType()),
        T.StructField("tickets", T.LongType()),
    ]
)


def read_intake_volume(spark, out: str) -> DataFrame:
    return latest_per_key(read_batches(spark, f"{out}/counts", VOLUME_SCHEMA), ["window_start", "department"])


# -- anomaly alerts --------------------------------------------------------------------------


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("ticket_id", T.LongType()),
        T.StructField("department", T.StringType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("anomaly_threshold", T.DoubleType()),
    ]
)


def start_anomaly_alerts(tickets: DataFrame, reference: DataFrame, out: str, once: bool = True) -> StreamingQuery:
    """Alert on streamed tickets farther from their department centroid than its threshold.

    ``reference`` (label, centroid, anomaly_threshold) is computed once from a
    fixed reference set and joined as a small static table.
    """
    usable = tickets.where(F.col("department").isNotNull() & is_usable("embedding"))
    j = usable.join(broadcast_if_small(reference, 384 * 8 + 128), usable["department"] == reference["label"])
    d = F.round(cosine_distance(F.col("embedding"), F.col("centroid")), 4)
    alerts = j.select("ticket_id", "department", d.alias("distance"), "anomaly_threshold").where(
        F.col("distance") > F.col("anomaly_threshold")
    )
    w = alerts.writeStream.format("parquet").option("checkpointLocation", f"{out}/checkpoint").outputMode("append")
    return _trigger(w, once).start(f"{out}/alerts")


# -- bursts of similar tickets -----------------------------------------------------------------------------


BURST_SCHEMA = T.StructType(
    [
        T.StructField("id1", T.LongType()),
        T.StructField("id2", T.LongType()),
        T.StructField("department", T.StringType()),
        T.StructField("opened_1", T.TimestampNTZType()),
        T.StructField("opened_2", T.TimestampNTZType()),
        T.StructField("distance", T.DoubleType()),
    ]
)


def start_similar_bursts(
    tickets: DataFrame, out: str, window_minutes: int = 10, threshold: float = 0.15, once: bool = True
) -> StreamingQuery:
    """Pairs of very similar same-department tickets opened within ``window_minutes``.

    Usable tickets are kept under ``out/seen`` by the day they were opened.  Each
    micro-batch is compared with itself and with what earlier batches stored for the
    days around its own, so a ticket registered months late still meets its
    neighbours, and no state grows in memory.  A replayed batch sees the same
    history and replaces its own output, so every alert is written once.
    """
    seen_schema = T.StructType(
        [
            T.StructField("ticket_id", T.LongType()),
            T.StructField("department", T.StringType()),
            T.StructField("opened_at", T.TimestampNTZType()),
            T.StructField("embedding", T.ArrayType(T.FloatType())),
            T.StructField("day", T.DateType()),
        ]
    )
    # Minutes of the wall clock, free of the session's time zone.
    minutes = F.datediff("day", F.lit("1970-01-01").cast("date")) * 1440 + F.hour("opened_at") * 60 + F.minute("opened_at")
    bucket = F.floor(minutes / window_minutes)

    def side(rows: DataFrame, n: int) -> DataFrame:
        return rows.select(
            F.col("ticket_id").alias(f"id{n}"), "department", F.col("opened_at").alias(f"opened_{n}"), F.col("embedding").alias(f"v{n}"), "bucket", f"new{n}"
        )

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.where(F.col("department").isNotNull() & is_usable("embedding"))
        fresh = fresh.withColumn("day", F.to_date("opened_at")).select(*seen_schema.names)
        path = f"{out}/seen/batch_id={batch_id}"
        fresh.write.mode("overwrite").partitionBy("day").parquet(path)
        days = fresh.select(F.explode(F.array(*(F.date_add("day", n) for n in (-1, 0, 1)))).alias("day")).distinct()
        known = read_batches(spark, f"{out}/seen", seen_schema).where(F.col("batch_id") <= batch_id)
        known = known.join(F.broadcast(days), "day", "left_semi")  # as many rows as there are days
        known = known.withColumn("bucket", bucket).withColumn("new", F.col("batch_id") == batch_id)
        a = side(known.withColumnRenamed("new", "new1"), 1).withColumn("bucket", F.explode(F.array(*(F.col("bucket") + n for n in (-1, 0, 1)))))
        b = side(known.withColumnRenamed("new", "new2"), 2)
        span = F.expr(f"INTERVAL {window_minutes} MINUTES")
        near = F.col("opened_2").between(F.col("opened_1") - span, F.col("opened_1") + span)
        pairs = a.join(b, ["department", "bucket"]).where((F.col("id1") < F.col("id2")) & (F.col("new1") | F.col("new2")) & near)
        pairs = pairs.withColumn("distance", cosine_distance(F.col("v1"), F.col("v2"))).where(F.col("distance") < threshold)
        alerts = pairs.withColumn("distance", F.round("distance", 4)).select(*BURST_SCHEMA.names)
        batch_writer(f"{out}/alerts")(alerts, batch_id)

    w = tickets.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(handle)
    return _trigger(w, once).start()


# -- search requests ---------------------------------------------------------------------------------------


def start_search_answers(requests: DataFrame, tickets: DataFrame, out: str, once: bool = True) -> StreamingQuery:
    """Answer each micro-batch of search requests against the ticket table, once per request."""
    from vectorlens.plans.search import answer

    write = batch_writer(f"{out}/results")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write(answer(batch, tickets), batch_id)

    w = requests.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(handle)
    return _trigger(w, once).start()


SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("ticket_id", T.LongType()),
        T.StructField("distance", T.DoubleType()),
    ]
)


# -- embedding new tickets ---------------------------------------------------------------------------


EMBEDDED_SCHEMA = T.StructType(
    [
        T.StructField("intake_id", T.LongType()),
        T.StructField("ticket_id", T.LongType()),
        T.StructField("severity", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("opened_at", T.TimestampNTZType()),
    ]
)


QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("intake_id", T.LongType()), T.StructField("ticket_id", T.LongType()), T.StructField("reason", T.StringType())]
)


def start_embed_stream(events: DataFrame, tickets: DataFrame, out: str, embedder=None, once: bool = True) -> StreamingQuery:
    """Validate, deduplicate, number and embed feed events as they arrive.

    Each micro-batch is checked against the ticket table and against every row
    accepted by earlier batches (read from the sink, excluding the batch being
    written, so a replayed batch sees the same history).  Of several events that give
    one new ticket_id, the first to arrive gets it, in one batch or in many.  Rejected events go to
    ``out/quarantine``; accepted rows are appended under ``out/tickets``.
    """
    ticket_ids = tickets.select("ticket_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = read_batches(spark, f"{out}/tickets", EMBEDDED_SCHEMA, before=batch_id)
        rejected = read_batches(spark, f"{out}/quarantine", QUARANTINE_SCHEMA, before=batch_id)
        seen = earlier.select("intake_id").unionByName(rejected.select("intake_id"))
        fresh = intake.dedupe_events(batch).join(seen, "intake_id", "left_anti")
        known = ticket_ids.unionByName(earlier.select("ticket_id"))
        checked = intake.validate_events(fresh, known, first_wins=True)
        checked = checked.cache()
        checked.where(F.col("reason").isNotNull()).select(*[f.name for f in QUARANTINE_SCHEMA.fields]).write.mode(
            "overwrite"
        ).parquet(f"{out}/quarantine/batch_id={batch_id}")
        accepted = intake.assign_ids(checked.where(F.col("reason").isNull()).drop("reason"), known)
        rows = emb.embed_text(accepted, "description", embedder, dim=DEFAULT_DIM)
        rows.select(*[f.name for f in EMBEDDED_SCHEMA.fields]).write.mode("overwrite").parquet(
            f"{out}/tickets/batch_id={batch_id}"
        )
        checked.unpersist()

    w = events.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(handle)
    return _trigger(w, once).start()
