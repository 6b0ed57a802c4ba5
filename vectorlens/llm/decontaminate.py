"""Benchmark passages in training documents, found with suffix arrays.

Each task sorts the suffixes of its documents, a few hundred thousand words at a
time, by their first words and binary-searches every suffix of every benchmark
item in that array.  What is found is extended to the longest verbatim match.
The benchmark is read in blocks of bounded size, each broadcast to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorlens.llm.text import ALPHANUMERIC, blocks, words

MATCH = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.IntegerType()))),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("longest", T.IntegerType()),
        T.StructField("longest_item", T.StringType()),
        T.StructField("longest_at", T.IntegerType()),
    ]
)
_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.list_(pa.int32()))),
        ("items", pa.list_(pa.string())),
        ("longest", pa.int32()),
        ("longest_item", pa.string()),
        ("longest_at", pa.int32()),
    ]
)


@dataclass
class Suffixes:
    """Word hashes of benchmark items, a zero after each item, and the windows to find."""

    word: np.ndarray
    start: np.ndarray  # of each window
    size: np.ndarray
    item: list[str | None]  # by window


def suffixes(ids: list[str | None], texts: list[str | None], window: int) -> Suffixes:
    found = words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
    rows = found.rows()
    word = np.insert(found.hashes() | np.uint64(1), found.first[1:], np.uint64(0))
    count = np.diff(found.first)
    left = found.first[1:][rows] - np.arange(len(rows))
    size = np.minimum(window, count[rows])
    ok = left >= size
    return Suffixes(word, (np.arange(len(rows)) + rows)[ok], size[ok], [ids[r] for r in rows[ok]])


def suffix_array(token: np.ndarray, depth: int) -> np.ndarray:
    """Positions in ``token`` (small numbers) in the order of the ``depth`` tokens from each on."""
    rank, known = token.astype(np.int64), 1
    while True:
        base = int(rank.max(initial=0)) + 1
        parts = 3 if base**3 <= 1 << 63 else 2  # ranks that fit into one key
        padded = np.concatenate([rank, np.zeros((parts - 1) * known, np.int64)])
        key = rank
        for part in range(1, parts):
            key = key * base + padded[part * known :][: len(rank)]
        order = np.argsort(key)
        known *= parts
        if known >= depth:
            return order
        key = key[order]
        rank[order] = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))


def _narrow(token, order, low, high, at, target, after):
    """In each range of the array, the first place whose token ``at`` further on is not before the target."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        value = token[order[middle] + at]
        up = value <= target[open_] if after else value < target[open_]
        low[open_[up]] = middle[up] + 1
        high[open_[~up]] = middle[~up]
    return low


def occurrences(token: np.ndarray, order: np.ndarray, tests: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Window numbers and positions of every place where a window ``tests[start:start + size]`` stands in ``token``."""
    live = np.flatnonzero(tests[start] > 0)
    low, high = np.zeros(len(live), np.int64), np.full(len(live), len(order), np.int64)
    window, place = [], []
    at = 0
    while live.size:
        target = tests[start[live] + at]
        low, high = _narrow(token, order, low, high, at, target, False), _narrow(token, order, low, high, at, target, True)
        at += 1
        done = (size[live] == at) & (low < high)
        count = (high - low)[done]
        window.append(np.repeat(live[done], count))
        place.append(order[np.repeat(low[done] - np.cumsum(count) + count, count) + np.arange(count.sum())])
        more = (size[live] > at) & (low < high)
        live, low, high = live[more], low[more], high[more]
    return np.concatenate([np.zeros(0, np.int64), *window]), np.concatenate([np.zeros(0, np.int64), *place])


def matches(text: pa.Array, test: Suffixes) -> list[dict]:
    """What each text shares with the benchmark items."""
    found = words(text, ALPHANUMERIC, lower=True)
    first, rows = found.first, found.rows()
    out = [{"n_words": int(n), "spans": [], "items": [], "longest": 0, "longest_item": None, "longest_at": None} for n in np.diff(first)]
    if not len(rows) or not len(test.start):
        return out
    known, token = np.unique(found.hashes() | np.uint64(1), return_inverse=True)
    at = np.minimum(np.searchsorted(known, test.word), len(known) - 1)
    tests = np.where(known[at] == test.word, at + 1, -1)
    tests[test.word == 0] = -1
    depth = int(test.size.max())
    token = np.concatenate([np.insert(token + 1, first[1:], 0), np.zeros(depth, np.int64)])
    order = suffix_array(token, depth)
    window, place = occurrences(token, order[order < len(token) - depth], tests, test.start, test.size)
    if not window.size:
        return out
    row = np.searchsorted(first + np.arange(len(first)), place, "right") - 1
    length, going = test.size[window].copy(), np.arange(len(window))
    while going.size:
        there, here = place[going] + length[going], test.start[window[going]] + length[going]
        inside = (there < len(token)) & (here < len(tests))
        going, there, here = going[inside], there[inside], here[inside]
        going = going[token[there] == tests[here]]
        length[going] += 1
    for r in np.unique(row):
        own = np.flatnonzero(row == r)
        begin = place[own] - first[r] - r
        best = own[np.lexsort((begin, -length[own]))[0]]
        out[r] |= {
            "spans": union(np.stack([begin, begin + test.size[window[own]]], 1).tolist()),
            "items": sorted({test.item[w] for w in window[own]} - {None}),
            "longest": int(length[best]),
            "longest_item": test.item[window[best]],
            "longest_at": int(place[best] - first[r] - r),
        }
    return out


def union(spans: list[list[int]]) -> list[list[int]]:
    """The same places as sorted spans that neither touch nor overlap."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, size: int) -> Iterator[tuple[list, list]]:
    """Ids and texts of all items, in blocks of about ``size`` characters."""
    ids: list[str | None] = []
    texts: list[str] = []
    held = 0
    rows = benchmark.select(F.col(id_col).cast("string"), text_col).where(F.col(text_col).isNotNull())
    for item, text in rows.toLocalIterator():
        ids.append(item)
        texts.append(text)
        held += len(text)
        if held >= size:
            yield ids, texts
            ids, texts, held = [], [], 0
    yield ids, texts


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    keep: list[str] | None = None,
    block_chars: int = 16_000_000,
    into: str = "match",
) -> DataFrame:
    """``docs`` (or its columns ``keep``) with a column ``into`` that tells what each text shares with the benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z folded.
    A window is ``window`` consecutive words of an item, or all of a shorter one.
    It holds the text's ``n_words``, the ``spans`` of its words inside any
    occurrence of a window, the ``items`` these come from, and the length, item and
    first word of the ``longest`` verbatim match.  Null and empty texts and items
    have no words and match nothing.  A column that is already named
    ``into`` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != into]
    found = docs.select(*{*keep, text_col}).withColumn(into, F.lit(None).cast(MATCH))
    for ids, texts in benchmark_blocks(benchmark, item_id_col, item_text_col, block_chars):
        test = docs.sparkSession.sparkContext.broadcast(suffixes(ids, texts, window))

        def run(batches: Iterator[pa.RecordBatch], test=test) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches, text_col, 3 << 20):
                new = matches(batch.column(text_col), test.value)
                at = batch.schema.get_field_index(into)
                for row, old in enumerate(batch.column(at).to_pylist()):
                    if old and old["spans"]:
                        new[row] = merged(old, new[row])
                yield batch.set_column(at, into, pa.array(new, _ARROW))

        found = found.mapInArrow(run, found.schema)
    return found.select(*keep, into)


def merged(a: dict, b: dict) -> dict:
    """One result of two blocks of the benchmark."""
    best = max(a, b, key=lambda x: (x["longest"], -(x["longest_at"] or 0)))
    return best | {"spans": union(a["spans"] + b["spans"]), "items": sorted({*a["items"], *b["items"]})}


def hit_words(match: str = "match") -> Column:
    """Number of a document's words inside the spans of its match."""
    return F.aggregate(f"{match}.spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])


def contaminated(share: float = 0.05, match: str = "match") -> Column:
    """True if at least ``share`` of a document's words, and one at least, lie inside benchmark windows."""
    return (hit_words(match) > 0) & (hit_words(match) * round(1 / share) >= F.col(f"{match}.n_words"))
