"""Phrases that keep together, counted on a dictionary of text chunks.

Prefix-free parsing cuts every text where a hash of three neighbouring words says so.
Equal passages are thus cut alike wherever they stand, and a corpus becomes a
dictionary of distinct chunks with how often each occurs.  Neighbouring chunks share
those three words, so every phrase of up to four lies whole in a chunk; it counts where
it starts before the shared words, so once.  Phrases are then counted inside distinct
chunks only, weighted by the chunks' frequencies.

A phrase is at most as frequent as its parts.  Longer phrases are therefore built from
parts that may be frequent alone; a bit table of bounded size remembers those, and a
phrase it lets through by mistake is still counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorlens.llm.tables import join_groups, stored
from vectorlens.llm.text import Words, blocks, mix, range_hashes, words

LONGEST = 4  # words in a phrase
EVERY = 32  # words between two cuts, on average
BITS = 1 << 27

_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_WORD = (~_BREAK & ~np.isin(np.arange(256), [0x20, 0x09])).astype(np.uint8)


def slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts ``data[start:end]``, which may overlap."""
    size = end - start
    bounds = np.concatenate([[0], np.cumsum(size)])
    out = data[np.repeat(start - bounds[:-1], size) + np.arange(bounds[-1])]
    return pa.Array.from_buffers(pa.large_string(), len(size), [None, pa.py_buffer(bounds), pa.py_buffer(out)]).cast(pa.string())


def summed(value: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value stands first in its order, and the sum of its weights."""
    order = np.argsort(value)
    value = value[order]
    new = np.flatnonzero(np.concatenate([value[:1] == value[:1], value[1:] != value[:-1]]))
    return order[new], np.add.reduceat(weight[order], new) if len(new) else weight[:0]


def spelled(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with one space between them, or a line feed where a piece ends, and each word's place there."""
    breaks = np.concatenate([[0], np.cumsum(_BREAK[found.data])])
    last = np.ones(len(found.start), bool)
    last[:-1] = breaks[found.start[1:]] > breaks[found.end[:-1]]
    last[found.first[1:][np.diff(found.first) > 0] - 1] = True
    size = found.end - found.start + 1
    end = np.cumsum(size)
    start = end - size
    data = np.append(found.data, np.uint8(0))[np.repeat(found.start - start, size) + np.arange(end[-1] if len(end) else 0)]
    data[end - 1] = np.where(last, 0x0A, 0x20)
    return data, start, end - 1


def chunks(docs: DataFrame) -> DataFrame:
    """The distinct chunks of all texts: ``lang``, ``chunk`` and ``times``; a text's last chunk ends in a line feed."""
    shared = LONGEST - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            found = words(batch.column("text"), _WORD, lower=True)
            if not len(found.start):
                continue
            data, start, end = spelled(found)
            word, row = range_hashes(data, start, end), found.rows()
            at = found.windows(shared)
            cut = at[range_hashes(word, at, at + shared) % np.uint64(EVERY) == 0]
            filled = np.flatnonzero(np.diff(found.first))
            first = np.concatenate([found.first[filled], cut])  # first words of chunks
            last = np.concatenate([found.first[filled + 1] - 1, cut + shared - 1])
            first, last = np.sort(first, kind="stable"), np.sort(last, kind="stable")
            ends = last == found.first[row[last] + 1] - 1
            ends[:-1] &= row[first[1:]] != row[last[:-1]]
            a, b = start[first], end[last] + ends
            lang = batch.column("lang").dictionary_encode()
            code = lang.indices.to_numpy()[row[first]]
            one, times = summed(range_hashes(data, a, b) ^ mix(code.astype(np.uint64)), np.ones(len(a), np.int64))
            yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(code[one])), slices(data, a[one], b[one]), pa.array(times)], names)

    names = ["lang", "chunk", "times"]
    found = docs.mapInArrow(run, "lang string, chunk string, times long")
    return found.groupBy("lang", "chunk").agg(F.sum("times").alias("times"))


def phrases(dictionary: DataFrame, size: int, parts: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``phrase`` and how often it occurs (``f``), for phrases of ``size`` words.

    With the bit table ``parts``, only phrases whose two parts of one word less are in it.
    """
    known = None if parts is None else dictionary.sparkSession.sparkContext.broadcast(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "chunk"):
            text = batch.column("chunk")
            found = words(text, _WORD)
            count = np.diff(found.first)
            closed = _ends(text)
            left = np.repeat(found.first[1:], count) - np.arange(len(found.start))  # words from each to the chunk's end
            ok = (left >= size) & ((left >= LONGEST) | np.repeat(closed, count))
            at = np.flatnonzero(ok)
            if size > 1:
                breaks = np.concatenate([[0], np.cumsum(found.data == 0x0A)])
                at = at[breaks[found.start[at]] == breaks[found.end[at + size - 1]]]
            if known is not None:
                for shift in (0, 1):
                    value = range_hashes(found.data, found.start[at + shift], found.end[at + shift + size - 2])
                    at = at[_has(known.value, value)]
            row = np.searchsorted(found.first, at, "right") - 1
            lang = batch.column("lang").dictionary_encode()
            code = lang.indices.to_numpy()[row]
            a, b = found.start[at], found.end[at + size - 1]
            one, times = summed(range_hashes(found.data, a, b) ^ mix(code.astype(np.uint64)), batch.column("times").to_numpy()[row])
            yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(code[one])), slices(found.data, a[one], b[one]), pa.array(times)], names)

    names = ["lang", "phrase", "f"]
    return dictionary.mapInArrow(run, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _ends(text: pa.Array) -> np.ndarray:
    """Which chunks end their text."""
    bounds = np.frombuffer(text.buffers()[1], np.int32)[text.offset :][: len(text) + 1]
    return np.frombuffer(text.buffers()[2], np.uint8)[bounds[1:] - 1] == 0x0A


def _has(table: np.ndarray, value: np.ndarray) -> np.ndarray:
    at = value % np.uint64(BITS)
    return table[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1) == 1


def bit_table(found: DataFrame) -> np.ndarray:
    """A bit for the hash of every ``phrase``; its size does not depend on how many there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("phrase")
            bounds = np.frombuffer(text.buffers()[1], np.int32)[text.offset :][: len(text) + 1].astype(np.int64)
            data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
            at = range_hashes(data[bounds[0] : bounds[-1]], bounds[:-1] - bounds[0], bounds[1:] - bounds[0]) % np.uint64(BITS)
            bits = np.uint64(1) << (at & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array(bits.view(np.int64))], ["at", "bits"])

    rows = found.select("phrase").mapInArrow(run, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(BITS // 64, np.uint64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def scored(found: DataFrame) -> DataFrame:
    """Phrases of several words with their weakest cut: ``lang``, ``phrase``, ``a``, ``l``, ``r`` and ``score``.

    Cutting a phrase of frequency a into parts of frequencies l and r scores
    floor(2000000 a / (l + r)).  ``found`` has every frequent phrase and word with its ``f``.
    """
    count = F.size(F.split("phrase", " "))
    cuts = found.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), count - 1)).alias("k"))
    first = F.expr("substring_index(phrase, ' ', k)")
    sides = F.array(F.struct(F.lit(0).alias("side"), first.alias("text")), F.struct(F.lit(1).alias("side"), F.expr("substring(phrase, length(substring_index(phrase, ' ', k)) + 2)").alias("text")))
    sides = cuts.select("*", F.explode(sides).alias("part")).select("lang", "phrase", "a", "k", "part.side", F.struct("lang", "part.text").alias("part"))
    sides = stored(sides, "phrase-parts")
    # A common word is part of many phrases.
    sizes = sides.groupBy("part").agg(F.count("*").alias("size"))
    sizes = stored(sizes.join(found.select(F.struct("lang", F.col("phrase").alias("text")).alias("part"), "f"), "part"), "part-counts")
    parts = join_groups(sides, sizes, "part", "size").groupBy("lang", "phrase", "a", "k")
    parts = parts.agg(F.max(F.when(F.col("side") == 0, F.col("f"))).alias("l"), F.max(F.when(F.col("side") == 1, F.col("f"))).alias("r"))
    score = F.expr("(2000000BD * cast(a AS decimal(20, 0))) div (cast(l AS decimal(20, 0)) + r)")
    best = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def contained(found: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and the largest frequency (``most``) of a longer phrase in ``found`` that contains it."""
    inner = """flatten(transform(sequence(2, size(split(phrase, ' ')) - 1), n ->
        transform(sequence(1, size(split(phrase, ' ')) - n + 1), i -> array_join(slice(split(phrase, ' '), i, n), ' '))))"""
    longer = found.where(F.size(F.split("phrase", " ")) > 2)
    return longer.select("lang", F.explode(F.expr(inner)).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("most"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of every language by how much their parts keep together.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``.  Letters A-Z are lower-cased, and no phrase crosses a
    punctuation mark or line end.  Phrases found fewer than ``least`` times do not count;
    one that mostly (four times in five) stands inside a longer frequent one is left to it.
    A null language is ``und``; null and empty texts have no words, and repeated
    rows count each time.
    """
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    dictionary = stored(chunks(rows), "chunks")
    single = stored(phrases(dictionary, 1), "words")
    total = single.groupBy("lang").agg(F.sum("f").alias("n"))
    levels = [single.where(F.col("f") >= least)]
    for size in range(2, LONGEST + 1):
        levels.append(stored(phrases(dictionary, size, bit_table(levels[-1])).where(F.col("f") >= least), "phrases"))
    several = levels[1].unionByName(levels[2]).unionByName(levels[3])
    best = scored(levels[0].unionByName(several)).join(contained(several), ["lang", "phrase"], "left")
    best = best.where("most is null or 100BD * most < 80BD * a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
