"""Intermediate tables in the cluster's shared folder, and joins that hot keys cannot slow."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlens.sources.tables import shared_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under the folder that all executors share."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> str:
    """Write ``df`` as a Parquet table in the shared folder; returns its path.

    The shuffle files of the work behind it are dropped once it is written.
    """
    path = shared_path(df.sparkSession, name)
    with _shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as read back from a written table: a lost executor never repeats the work before it."""
    return df.sparkSession.read.schema(df.schema).parquet(written(df, name))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, parts: int = 1000) -> DataFrame:
    """Left join ``rows`` with ``groups``, which has one row per key and the key's row count in ``size``.

    Keys that hold over 1/``parts`` of all rows are fewer than ``parts``, so they
    are broadcast and their rows stay where they are; all other keys are small
    enough to shuffle.  Both inputs are read twice: pass stored tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.col(size) > F.lit(total / parts)
    few = F.broadcast(groups.where(hot))
    rest = rows.join(few.select(key), key, "left_anti").join(groups.where(~hot), key, "left")
    return rows.join(few, key).unionByName(rest)
