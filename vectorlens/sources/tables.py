"""Table schemas, readers and snapshot writers.

Tables are Parquet.  A ticket table is never updated in place: every job that
changes it writes a new snapshot folder and leaves the one it read untouched.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TICKETS_SCHEMA = T.StructType(
    [
        T.StructField("ticket_id", T.LongType(), False),
        T.StructField("severity", T.StringType(), True),
        T.StructField("department", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("embedding", T.ArrayType(T.FloatType()), True),
        T.StructField("opened_at", T.TimestampNTZType(), True),
    ]
)

INTAKE_SCHEMA = T.StructType(
    [
        T.StructField("intake_id", T.LongType(), False),
        T.StructField("ticket_id", T.LongType(), True),
        T.StructField("opened_at", T.TimestampNTZType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
        T.StructField("source", T.StringType(), True),
        T.StructField("severity", T.StringType(), True),
        T.StructField("department", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
    ]
)

TOKEN_STATES_SCHEMA = T.StructType(
    [
        T.StructField("ticket_id", T.LongType(), False),
        T.StructField("input_ids", T.ArrayType(T.LongType()), True),
        T.StructField("attention_mask", T.ArrayType(T.LongType()), True),
        T.StructField("token_type_ids", T.ArrayType(T.LongType()), True),
        T.StructField("token_embeddings", T.ArrayType(T.ArrayType(T.FloatType())), True),
    ]
)

SEARCH_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("asked_at", T.TimestampNTZType(), True),
        T.StructField("query_text", T.StringType(), True),
        T.StructField("query_embedding", T.ArrayType(T.FloatType()), True),
        T.StructField("k", T.IntegerType(), True),
        T.StructField("department_filter", T.StringType(), True),
    ]
)

DEPARTMENTS_SCHEMA = T.StructType(
    [
        T.StructField("department", T.StringType(), False),
        T.StructField("default_severity", T.StringType(), True),
        T.StructField("division", T.StringType(), True),
        T.StructField("active", T.BooleanType(), True),
    ]
)

PHRASEBOOKS_SCHEMA = T.StructType(
    [
        T.StructField("book_id", T.LongType(), False),
        T.StructField("book", T.StringType(), True),
        T.StructField("department", T.StringType(), True),
        T.StructField("severity", T.StringType(), True),
        T.StructField("phrases", T.ArrayType(T.StringType()), True),
    ]
)

SCHEMAS = {
    "tickets": TICKETS_SCHEMA,
    "ticket_intake": INTAKE_SCHEMA,
    "token_states": TOKEN_STATES_SCHEMA,
    "search_requests": SEARCH_REQUESTS_SCHEMA,
    "departments": DEPARTMENTS_SCHEMA,
    "phrasebooks": PHRASEBOOKS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a Parquet table, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder of ``<name>.parquet`` tables."""
    return read_table(spark, table_path(data_dir, name), SCHEMAS.get(name))


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Replace whatever is at ``path`` with an empty table of ``schema``."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from the session: the context's checkpoint folder, else
    ``spark.checkpoint.dir``.  Without either this is an error, since any other
    folder might exist on one machine only.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir() or d


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, which must be configured."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "vectorlens-jobs", job, uuid.uuid4().hex)


def write_snapshot(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a new Parquet snapshot and return a reader over it."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
