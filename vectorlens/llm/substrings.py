"""Passages repeated across documents, removed word for word.

Runs of ``window`` words are the edges of a de Bruijn graph whose nodes are runs of
one word less.  Each repeated edge is labelled with its first source, the smallest
document and position where it stands.  Joining every occurrence with that label and
merging neighbours whose labels are neighbours too compacts repeated paths to spans
with source coordinates, at which the words are then compared.

Only edges that can repeat are built.  Each window is filed under the smallest hash
among its five-word runs, so equal windows are filed alike; windows filed under a run
that one text alone has cannot repeat, and that leaves few to shuffle.  Whole copies
of a text are settled first, so that they make no window look shared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorlens.llm.tables import join_groups, stored
from vectorlens.llm.text import Words, blocks, range_hashes, words

RUN = 5


def windows(found: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every window of one text, its anchor (smallest run hash) and the words' hashes."""
    word = found.hashes()
    start = found.windows(window)
    run = min(RUN, window)
    at = np.arange(max(len(word) - run + 1, 0))
    value = range_hashes(word, at, at + run)
    low, width, count = value, 1, window - run + 1
    while width < count:  # smallest of twice as many neighbours each time
        step = min(width, count - width)
        low = np.minimum(low[: len(low) - step], low[step:])
        width += step
    return start, low[start] if len(start) else np.zeros(0, np.uint64), word


def anchors(docs: DataFrame, window: int) -> DataFrame:
    """The distinct anchors of every text: ``anchor`` and the text's ``mark``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            found = words(batch.column("text"))
            start, anchor, _ = windows(found, window)
            row = np.searchsorted(found.first, start, "right") - 1
            order = np.lexsort((anchor, row))
            row, anchor = row[order], anchor[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (anchor[1:] != anchor[:-1])
            marks = batch.column("mark").take(pa.array(row[new]))
            yield pa.RecordBatch.from_arrays([pa.array(anchor[new].view(np.int64)), marks], ["anchor", "mark"])

    return docs.select("mark", "text").mapInArrow(run, "anchor long, mark long")


def edges(docs: DataFrame, window: int) -> DataFrame:
    """Windows filed under one of the row's ``anchors``: hash ``edge``, ``id``, ``mark`` and first word ``at``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            found = words(batch.column("text"))
            start, anchor, word = windows(found, window)
            bounds = np.searchsorted(start, found.first)
            lists = batch.column("anchors")
            keep = np.zeros(len(start), bool)
            for r in range(batch.num_rows):
                keep[bounds[r] : bounds[r + 1]] = np.isin(anchor[bounds[r] : bounds[r + 1]], lists[r].values.to_numpy().view(np.uint64))
            start = start[keep]
            row = np.searchsorted(found.first, start, "right") - 1
            edge = range_hashes(word, start, start + window).view(np.int64)
            at = (start - found.first[row]).astype(np.int32)
            own = [batch.column(c).take(pa.array(row)) for c in ("id", "mark")]
            yield pa.RecordBatch.from_arrays([pa.array(edge), *own, pa.array(at)], ["edge", "id", "mark", "at"])

    return docs.mapInArrow(run, "edge long, id long, mark long, at int")


def texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first document of every distinct text, and the documents that are whole copies of one (``id``, ``mark``)."""
    own = stored(docs.select("id", F.struct("mark", F.xxhash64("text", F.lit(1)).alias("b"), F.length("text").alias("size")).alias("key")), "text-marks")
    first = stored(own.groupBy("key").agg(F.min("id").alias("low"), F.count("*").alias("size")), "first-texts")
    copies = join_groups(own, first, "key", "size").where("low < id").select("id", "key.mark").distinct()
    return first.select(F.col("low").alias("id"), "key.mark"), copies


def repeated_spans(docs: DataFrame, firsts: DataFrame, window: int) -> DataFrame:
    """Runs of windows that also stand in a smaller document.

    ``id``, ``mark``, ``at`` and ``length`` (in words) of each span, and where its words
    stand first: ``source``, ``source_mark`` and ``source_at``.  ``docs`` has ``id``,
    ``mark`` and ``text``; only ``firsts`` among them are compared.
    """
    filed = stored(anchors(docs, window), "anchors")
    shared = filed.groupBy("anchor").agg(F.min("mark").alias("low"), F.max("mark").alias("high"), F.count("*").alias("size"))
    shared = stored(shared.where("low < high").select("anchor", "size"), "shared-anchors")
    own = join_groups(filed, shared, "anchor", "size").where("size is not null")
    own = own.groupBy("mark").agg(F.collect_set("anchor").alias("anchors"))  # as many as the text's words at most
    own = own.join(firsts, "mark")
    found = stored(edges(docs.join(own, ["id", "mark"]), window), "edges")

    first = found.groupBy("edge").agg(F.min(F.struct("id", "mark", "at")).alias("first"), F.max("id").alias("high"), F.count("*").alias("size"))
    first = stored(first.where("first.id < high").select("edge", "first", "size"), "repeated-edges")
    path = join_groups(found, first, "edge", "size").where("first.id < id")
    source = F.col("first.id").alias("source"), F.col("first.mark").alias("source_mark")
    path = path.select("id", "mark", "at", *source, (F.col("first.at") - F.col("at")).alias("shift"))
    line = ["id", "mark", "source", "source_mark", "shift"]
    nth = F.dense_rank().over(Window.partitionBy(line).orderBy("at"))  # repeated rows have their windows twice
    path = path.withColumn("run", F.col("at") - nth).groupBy(*line, "run")
    spans = path.agg(F.min("at").alias("at"), (F.max("at") - F.min("at") + window).alias("length"))
    return spans.select("id", "mark", "at", "length", "source", "source_mark", (F.col("at") + F.col("shift")).alias("source_at"))


PLACE = ["source", "source_mark", "source_at", "length"]


def cut(docs: DataFrame, spans: DataFrame, copies: DataFrame, window: int) -> DataFrame:
    """Every text without its spans, and digests of the spans' words here and at their sources; ``copies`` lose all words."""
    place = F.struct(*PLACE)
    here = spans.select("id", "mark", F.struct("at", "length", place.alias("place"), F.lit(True).alias("copy")).alias("span"))
    sources = spans.select(PLACE).distinct().select(
        F.col("source").alias("id"),
        F.col("source_mark").alias("mark"),
        F.struct(F.col("source_at").alias("at"), "length", place.alias("place"), F.lit(False).alias("copy")).alias("span"),
    )
    roles = here.unionByName(sources).unionByName(copies.withColumn("span", F.lit(None).cast(here.schema["span"].dataType)))
    roles = roles.groupBy("id", "mark").agg(F.collect_list("span").alias("spans"), F.bool_or(F.isnull("span")).alias("whole"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            rows = []
            for text, own, whole in zip(*(batch.column(c).to_pylist() for c in ("text", "spans", "whole")), strict=True):
                found = (text or "").encode().split()
                checks, keep = [], None
                if whole and len(found) >= window:
                    keep = np.zeros(len(found), bool)
                for span in own or ():
                    a, b = span["at"], span["at"] + span["length"]
                    checks.append(span["place"] | {"digest": hashlib.blake2b(b" ".join(found[a:b]), digest_size=16).digest()})
                    if span["copy"]:
                        keep = np.ones(len(found), bool) if keep is None else keep
                        keep[a:b] = False
                kept = found if keep is None else [found[i] for i in np.flatnonzero(keep)]
                rows.append((b" ".join(kept).decode(), len(found), len(found) - len(kept), checks))
            text, n, removed, checks = zip(*rows, strict=True)
            columns = [batch.column("id"), pa.array(text, pa.string()), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(checks, digests)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text", "n_words", "n_removed", "checks"])

    digests = pa.list_(pa.struct([("source", pa.int64()), ("source_mark", pa.int64()), ("source_at", pa.int32()), ("length", pa.int32()), ("digest", pa.binary())]))
    schema = "id long, text string, n_words long, n_removed long, checks array<struct<source:long,source_mark:long,source_at:int,length:int,digest:binary>>"
    return docs.join(roles, ["id", "mark"], "left").select("id", "text", "spans", "whole").mapInArrow(run, schema)


def remove_repeated(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the words of windows that also start in a document with a smaller id.

    Returns ``id``, ``text`` (the kept words joined by one space), ``n_words`` and
    ``n_removed`` for every row.  Words are what ASCII white space separates, and
    windows are judged on the texts as given.  Null, empty and shorter texts have no
    window and keep their words.  A row without an id loses nothing and removes
    nothing; rows that repeat an id take nothing from each other, but each of their texts
    counts for greater ids.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("text"))
    known = rows.where("id is not null")
    firsts, copies = texts(known)
    copies = stored(copies, "whole-copies")
    spans = stored(repeated_spans(known, firsts, window), "repeated-spans")
    while True:
        result = stored(cut(rows, spans, copies, window), "cut-texts")
        words_at = result.select(F.explode("checks").alias("check")).select("check.*").groupBy(PLACE)
        wrong = words_at.agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low != high")
        wrong = stored(wrong.select(PLACE), "unequal-spans")
        if wrong.isEmpty():
            return result.drop("checks")
        spans = stored(spans.join(wrong, PLACE, "left_anti"), "repeated-spans")  # their hashes met by chance
