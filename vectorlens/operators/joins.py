"""Joins on keys of which one may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(rows: DataFrame, small: DataFrame, keys: list[str], by: str, ways: int = 16) -> DataFrame:
    """Inner join on ``keys`` that deals every key's ``rows`` out over ``ways`` tasks.

    ``by`` is a column with many values in ``rows``.  ``small`` is repeated ``ways``
    times, so it should be the side with few rows per key.
    """
    dealt = rows.withColumn("_way", F.pmod(F.xxhash64(by), F.lit(ways)))
    copies = small.withColumn("_way", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ways - 1).cast("long"))))
    return dealt.join(copies, [*keys, "_way"]).drop("_way")
