"""Near-duplicate texts by SimHash fingerprints within a few differing bits.

Fingerprints are compared through their segment popcounts: the numbers of one
bits in 32 two-bit segments are a point in a grid, and the Manhattan distance of
two points never exceeds the Hamming distance of the fingerprints.  Points within
distance d agree on all but d of d + 3 groups of segments, so joining on every
choice of three groups finds them all; the bits are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorlens.llm.tables import join_groups, stored
from vectorlens.llm.text import blocks
from vectorlens.operators.clustering import connected_components

SEED = 42
EVEN = 0x5555555555555555


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased.  A bit is one if it is one in over half of the shingles'
    XXH64 hashes, repeats included; fewer words than ``shingle`` are one shingle.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    spans = zip(*(found[i:] for i in range(shingle)), strict=False) if len(found) > shingle else [found]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in map(b" ".join, spans)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (long) of every row; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            marks = [fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(marks, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def embedding(mark: Column) -> Column:
    """Popcounts of the 32 two-bit segments, each written as that many low ones.

    Written so, the Manhattan distance of two points is the number of differing bits.
    """
    either = mark.bitwiseOR(F.shiftrightunsigned(mark, 1)).bitwiseAND(F.lit(EVEN))
    both = mark.bitwiseAND(F.shiftrightunsigned(mark, 1)).bitwiseAND(F.lit(EVEN))
    return either.bitwiseOR(F.shiftleft(both, 1))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def links(marks: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a`` > ``b`` of nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``marks`` has one row per distinct fingerprint: ``node`` and ``fingerprint``.
    """
    groups = max_bits + 3
    segments = [sum(3 << (2 * s) for s in range(g, 32, groups)) for g in range(groups)]
    masks = [_signed(sum(c)) for c in combinations(segments, 3)]
    cells = marks.withColumn("point", embedding(F.col("fingerprint"))).withColumn(
        "cell", F.explode(F.array(*(F.struct(F.lit(i).alias("no"), F.col("point").bitwiseAND(F.lit(m)).alias("at")) for i, m in enumerate(masks))))
    )
    left = cells.select("cell", F.col("node").alias("a"), F.col("fingerprint").alias("x"), F.col("point").alias("p"))
    right = cells.select("cell", F.col("node").alias("b"), F.col("fingerprint").alias("y"), F.col("point").alias("q"))
    near = (
        (F.col("a") > F.col("b"))
        & (F.bit_count(F.col("p").bitwiseXOR(F.col("q"))) <= max_bits)
        & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_bits)
    )
    same = left["cell"] == right["cell"]
    return left.join(right, same & near).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """Each row's ``id``, ``fingerprint`` and ``component_id``, the smallest id reachable over links.

    Rows without words share the fingerprint 0 and are linked like any other.
    Equal fingerprints are one node, so a group of copies costs one comparison.
    A null id keeps its fingerprint and gets the component of its text, which is
    null only if nothing in it has an id.  An empty table gives no rows.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    marks = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("node"), F.count("*").alias("size")), "marks")
    # A fingerprint held only by rows without an id takes part in no link.
    found = connected_components(links(marks.where("node is not null"), max_bits))
    groups = marks.join(found.withColumnRenamed("lab", "root"), "node", "left").select(
        "fingerprint", "size", F.coalesce("root", "node").alias("component_id")
    )
    return join_groups(rows, stored(groups, "components"), "fingerprint", "size").select("id", "fingerprint", "component_id")
