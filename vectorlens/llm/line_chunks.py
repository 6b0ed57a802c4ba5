"""Blocks of lines that repeat across documents, found by their pairs of neighbouring lines.

A block of two or more lines repeats if and only if all its pairs do.  A pair starts
at every line, so a repeated block is met whole, whatever its length and wherever it
stands in each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlens.llm.tables import join_groups, stored
from vectorlens.llm.text import blocks


def pairs(lines: list[bytes]) -> Iterator[tuple[int, bytes, bytes]]:
    """First line, digest and text of every two neighbouring lines; two blank ones are mere spacing."""
    for at, (one, two) in enumerate(zip(lines, lines[1:], strict=False)):
        if one.strip() or two.strip():
            text = one + b"\n" + two
            yield at, hashlib.blake2b(text, digest_size=16).digest(), text


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without blocks of two or more lines that stand elsewhere first.

    Returns ``id``, ``text``, ``n_lines`` and ``n_removed`` for every row.  Of equal
    pairs of lines, the one in the smallest id, and there the earliest, is the first;
    every line that goes still stands in an earlier place.  Pairs are matched by digest
    and then compared byte by byte.  A null text has no lines and gives an empty text;
    blank lines count.  Rows without an id stay as they are and remove nothing; a pair
    that repeats only in rows of one id stays in its first place.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            out = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                lines = text.encode().split(b"\n") if text else []
                out += [(key, doc, at) for at, key, _ in pairs(lines)]
            key, doc, at = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(key, pa.binary()), pa.array(doc, pa.int64()), pa.array(at, pa.int32())], ["key", "id", "at"])

    seen = stored(rows.where("id is not null").mapInArrow(keys, "key binary, id long, at int"), "line-pairs")
    groups = seen.groupBy("key").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("size"))
    groups = stored(groups.where("size > 1"), "repeated-pairs")
    found = join_groups(seen, groups, "key", "size").where("size is not null").select("id", "key", "at", (F.struct("id", "at") != F.col("first")).alias("drop"))
    found = stored(found, "pair-places")

    while True:
        places = found.groupBy("id").agg(F.collect_set(F.struct("at", "key", "drop")).alias("places"))  # at most the text's lines
        result = stored(_cut(rows.join(places, "id", "left").select("id", "text", "places")), "cut-lines")
        texts = result.select(F.explode("checks").alias("check")).groupBy("check.key").agg(F.min("check.text").alias("low"), F.max("check.text").alias("high"))
        wrong = stored(texts.where("low != high").select("key"), "unequal-pairs")
        if wrong.isEmpty():
            return result.drop("checks")
        found = stored(found.join(wrong, "key", "left_anti"), "pair-places")


def _cut(rows: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            out = []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist(), strict=True):
                lines = text.encode().split(b"\n") if text else []
                known = {(p["at"], p["key"]): p["drop"] for p in places or ()}
                gone, checks = set(), []
                for at, key, pair in pairs(lines) if known else ():
                    drop = known.get((at, key))
                    if drop is not None:
                        checks.append({"key": key, "text": pair})
                    shares = lines[at - 1 : at] == lines[at : at + 1] == lines[at + 1 : at + 2] and known.get((at - 1, key)) is False
                    if drop and not shares:  # a line with the first pair
                        gone |= {at, at + 1}
                kept = [line for at, line in enumerate(lines) if at not in gone]
                out.append((b"\n".join(kept).decode(), len(lines), len(gone), checks))
            text, n, removed, checks = zip(*out, strict=True)
            columns = [batch.column("id"), pa.array(text, pa.string()), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(checks, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text", "n_lines", "n_removed", "checks"])

    kinds = pa.list_(pa.struct([("key", pa.binary()), ("text", pa.binary())]))
    return rows.mapInArrow(run, "id long, text string, n_lines long, n_removed long, checks array<struct<key:binary,text:binary>>")
