"""Stream sources, exactly-once sinks and a runner for the streaming jobs.

Sources are file streams with a declared schema.  Two sink patterns give
exactly-once results across restarts:

* the file sink in append mode, whose commit log is kept in the checkpoint;
* ``foreachBatch`` writing each micro-batch to its own ``batch_id=N`` folder
  with overwrite, so a batch replayed after a crash replaces its own partial
  output instead of adding to it.  The batch's content is fixed by the offset
  log, so a replay writes exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery


def stream_table(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over the Parquet table at ``path``, whether one file or a folder of parts.

    Spark streams a single file only through a pattern, so the last letter is
    written as one; both kinds of table match it.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_available(query: StreamingQuery) -> None:
    """Wait until the stream has processed everything available, then stop."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def batch_writer(out: str):
    """foreachBatch function writing batch N to ``out/batch_id=N``, replacing a replay's output."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, out: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows written by :func:`batch_writer`, optionally only from batches before ``before``.

    ``schema`` describes the rows (without ``batch_id``); it is used when no
    batch has been written yet.
    """
    try:
        df = spark.read.parquet(out)
    except AnalysisException:
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("batch_id", T.IntegerType())]))
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def latest_per_key(df: DataFrame, key: list) -> DataFrame:
    """For update-mode outputs: the row of the last batch that wrote each key."""
    w = Window.partitionBy(*key).orderBy(F.desc("batch_id"))
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")
