"""Exact deduplication with keyed streaming state that never expires.

The stream's state lives on disk (RocksDB) and holds, for each text digest, the
smallest id seen, the file that holds that row's content, and the number of rows.
Run it again with the same state folder to add new rows to what it knows.
Every group it reports is then checked byte by byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vectorlens.llm.tables import join_groups, shared_path, stored, written

_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Else every partition's store reserves megabytes on disk that small ones never fill.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Close the stores after each batch, and share one bounded cache until then.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}


def normalised(text: Column) -> Column:
    """White space runs become one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def update_state(digests: DataFrame, state_dir: str) -> DataFrame:
    """Fold a stream of ``digest``, ``id``, ``file`` into the state; returns the whole state.

    One row per digest: ``digest``, ``first`` (smallest id and its file), ``size``.
    """
    spark = digests.sparkSession
    before = {name: spark.conf.get(name, None) for name in _SETTINGS}
    for name, value in _SETTINGS.items():
        spark.conf.set(name, value)
    try:
        # Structs order by id first; null ids sort last so that a real id stays.
        first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "file"))
        query = (
            digests.groupBy("digest")
            .agg(first.alias("first"), F.count("*").alias("size"))
            .writeStream.outputMode("update")
            .format("noop")
            .option("checkpointLocation", state_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        state = spark.read.format("statestore").load(state_dir)
        return state.select("key.digest", F.col("value.min").alias("first"), F.col("value.count").alias("size"))
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Column | None = None
) -> DataFrame:
    """For every row: ``id``, ``digest``, ``keep_id``, ``keep_file``, ``size`` and ``kept``.

    Rows are copies when their texts are the same after white space runs become
    one space; a null text is empty.  The smallest id of each group stays.  Rows
    without an id stay only if no copy has one.  Rows that repeat an id belong to
    one document and stay or go together.  ``digest`` may replace SHA-256 of the
    column ``content``; different texts that share a digest are told apart.
    """
    spark = docs.sparkSession
    content = normalised(F.col(text_col)).alias("content")
    digest = F.sha2("content", 256) if digest is None else digest
    file = F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file")
    rows = docs.select(F.col(id_col).alias("id"), content, file).withColumn("digest", digest)
    path = written(rows.select("id", "digest", "file"), "digests")
    seen = spark.read.schema(rows.drop("content").schema).parquet(path)
    if seen.isEmpty():
        found = seen.select("id", "digest", F.col("id").alias("keep_id"), F.col("file").alias("keep_file"), F.lit(1).cast("long").alias("size"))
        return found.withColumn("kept", F.lit(True))
    stream = spark.readStream.schema(seen.schema).parquet(path)
    groups = stored(update_state(stream, shared_path(spark, "digest-state")), "digest-groups")
    found = join_groups(seen.drop("file"), groups, "digest", "size").select(
        "id", "digest", F.col("first.id").alias("keep_id"), F.col("first.file").alias("keep_file"), "size"
    )

    # Check the bytes of all rows whose digest was seen before.  Keyed by digest
    # and id, the copies of one text spread over all tasks.
    again = found.where("size > 1").select(F.col("id").alias("again_id"), F.col("digest").alias("again_digest")).distinct()
    members = rows.join(again, (F.col("digest") == F.col("again_digest")) & F.col("id").eqNullSafe(F.col("again_id")))
    unequal = members.groupBy("digest").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low != high")
    unequal = stored(unequal.select("digest"), "unequal")
    kept = F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    if unequal.isEmpty():
        return found.select("*", kept)
    same = Window.partitionBy("digest", "content")
    split = rows.join(unequal, "digest").select(
        "id", "digest", F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "file")).over(same).alias("first"), F.count("*").over(same).alias("size")
    )
    split = split.select("id", "digest", F.col("first.id").alias("keep_id"), F.col("first.file").alias("keep_file"), "size")
    return found.join(unequal, "digest", "left_anti").unionByName(split).select("*", kept)
