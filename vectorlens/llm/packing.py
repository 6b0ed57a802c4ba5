"""Documents as token sequences of a fixed length, packed with next to no padding.

Texts are cut into pieces of at most one sequence.  How many pieces there are of
each length is a table of at most ``capacity`` rows, and that is all the plan needs:
for the longest piece left, subset-sum dynamic programming over bit sets finds the
multiset of other lengths that fills its sequence closest to capacity, and that
pattern is used as often as the counts allow.  The plan then stays the same size
however many documents there are, and pieces look up their places by their length
and their number among pieces of that length.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorlens.llm.tables import stored
from vectorlens.llm.text import LOWER, blocks, range_hashes, words

NUMBERED = 2_000  # pieces that one task numbers together
SIGNS = b"!#$%&*+,-./:;=?@_"
_SIGN = np.isin(np.arange(256), list(SIGNS))
_PLAIN = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)])
# Signs of special tokens, and the bytes that begin combining marks: such words keep their case.
_EXACT = np.isin(np.arange(256), [ord("<"), 0xCC, 0xCD])


class WordTokens:
    """Token ids of words, remembered in arrays.

    For byte-level tokenizers that fold case and never join what white space or a
    change between letters and other signs separates.  After ``size`` words only those
    of the latest texts stay known.
    """

    def __init__(self, path: str, size: int = 1 << 21):
        from tokenizers import Tokenizer

        self.tokenizer, self.size = Tokenizer.from_file(path), size
        self.model = self.tokenizer.model
        # Byte-level models write the bytes that do not print as characters from 256 on.
        printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        other = (b for b in range(256) if b not in printed)
        self.signs = dict(zip(printed, printed, strict=True)) | {b: 256 + n for n, b in enumerate(other)}
        self.ids = np.zeros(0, np.uint32)
        # Per known word, in the order of its hash: hash, first and last eight bytes, bytes, place in ids, tokens.
        self.known = np.zeros((6, 0), np.uint64)

    def look_up(self, data: np.ndarray, value: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the tokens of each word ``data[start:end]`` begin in ``ids``, and how many there are; ``value`` is sorted."""
        if self.known.shape[1] > self.size:
            self.ids, self.known = np.zeros(0, np.uint32), np.zeros((6, 0), np.uint64)
        raw = data.tobytes() + bytes(8)
        eight = np.ndarray(len(data) + 1, "<u8", raw, strides=(1,))
        size = end - start
        mask = np.append(~np.uint64(0) >> np.arange(64, 0, -8, dtype=np.uint64), ~np.uint64(0))
        mask[0] = 0
        ends = eight[start] & mask[np.minimum(size, 8)], eight[np.maximum(start, end - 8)] & mask[np.minimum(size, 8)]
        own = np.stack([value, *ends, size.astype(np.uint64), np.zeros_like(value), np.zeros_like(value)])
        at = np.searchsorted(self.known[0], value)
        held = np.flatnonzero(at < self.known.shape[1])
        held = held[(self.known[:4, at[held]] == own[:4, held]).all(axis=0)]
        own[4:, held] = self.known[4:, at[held]]
        new = np.ones(len(value), bool)
        new[held] = False
        if new.any():
            ids = [self.encode(raw[a:b]) for a, b in zip(start[new].tolist(), end[new].tolist(), strict=True)]
            count = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            own[4:, new] = len(self.ids) + np.cumsum(count) - count, count
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), np.uint32)])
            self.known = np.insert(self.known, at[new], own[:, new], axis=1)
        return own[4].astype(np.int64), own[5].astype(np.int64)

    def encode(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():  # ASCII letters
            return array("I", [t.id for t in self.model.tokenize(word.decode())]).tobytes()
        core = word.rstrip(SIGNS)
        if core and len(core) < len(word) and b"<|" not in word and core.decode()[-1].isalnum():
            return self.encode(core) + self.encode(word[len(core) :])
        text = word.decode()
        low = text.lower()
        if low.isalpha() and text.isalpha() and "\u03a3" not in text and is_normalized("NFC", text):
            # One run of letters: what the model sees is its bytes.
            ids = [t.id for t in self.model.tokenize(low.encode().decode("latin-1").translate(self.signs))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()


_loaded: dict[str, WordTokens] = {}


def token_ids(text: pa.Array, known: WordTokens) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in one array, and where each text begins in it.

    Every distinct word is looked up once; a null text has no tokens.
    """
    found = words(text)
    data, start, end, first = LOWER[found.data], found.start, found.end, found.first
    whole = np.zeros(len(start), bool)
    whole[np.searchsorted(start, np.flatnonzero(_EXACT[data]), "right") - 1] = True
    for a, b in zip(start[whole], end[whole], strict=True):
        data[a:b] = found.data[a:b]
    # Up to eight signs that end a word are a word of their own.
    core, signs = end.copy(), np.flatnonzero(_SIGN[data[end - 1]] & ~whole)
    for _ in range(8):
        core[signs] -= 1
        signs = signs[core[signs] > start[signs]]
        signs = signs[_SIGN[data[core[signs] - 1]]]
    split = np.flatnonzero((core > start) & (core < end))
    split = split[_PLAIN[data[core[split] - 1]]]
    first = first + np.searchsorted(split, first)
    start, end = np.insert(start, split + 1, core[split]), np.insert(end, split, core[split])

    value = range_hashes(data, start, end)
    order = np.argsort(value)
    value = value[order]
    new = np.concatenate([value[:1] == value[:1], value[1:] != value[:-1]])
    at, word = order[new], np.empty(len(order), np.int64)
    word[order] = np.cumsum(new) - 1
    begin, size = known.look_up(data, value[new], start[at], end[at])
    count = size[word]
    bounds = np.concatenate([[0], np.cumsum(count)])
    return known.ids[np.repeat(begin[word] - bounds[:-1], count) + np.arange(bounds[-1])], bounds[first]


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every text and ``end_id``, cut every ``capacity`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens before it), ``length``, ``ids``
    (little-endian 32-bit numbers) and ``doc_tokens``.  A null or empty text is the
    end token alone.  ``tokenizer`` is a file that executors can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer not in _loaded:
            _loaded[tokenizer] = WordTokens(tokenizer)
        for batch in blocks(batches, "text"):
            ids, first = token_ids(batch.column("text"), _loaded[tokenizer])
            ids = np.insert(ids, first[1:], end_id).astype("<u4")
            first = first + np.arange(len(first))
            total = np.diff(first)
            pieces = -(-total // capacity)
            row = np.repeat(np.arange(len(total)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            bounds = np.append(first[row] + start, len(ids)) * 4
            data = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
            columns = [batch.column("id").take(pa.array(row)), start, np.diff(bounds) // 4, data.cast(pa.binary()), total[row]]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    names = ["doc_id", "start", "length", "ids", "doc_tokens"]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, start long, length long, ids binary, doc_tokens long")


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths, with how many of each, whose sum is the largest up to ``room``.

    Bit s of a set says that the sum s can be made.  Each count is split into
    powers of two, so each set follows from the last by one shift; the sets are kept
    to read the choice back from the last one.
    """
    sums, steps, full = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room and counts[n] > 0), reverse=True):
        left, many = min(counts[length], room // length), 1
        while left and not sums >> room & 1:
            take = min(many, left)
            steps.append((length, take, sums))
            sums |= sums << (length * take) & full
            left, many = left - take, many * 2
    total = sums.bit_length() - 1
    chosen: dict[int, int] = {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """How the pieces fill sequences: rows (length, first, last, each, sequence, offset).

    Pieces ``first`` to ``last`` of that length go, ``each`` at a time, to the
    sequences from ``sequence`` on, at ``offset``.
    """
    left, used, rows, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        pattern = best_fill(left, capacity - longest)
        left[longest] += 1
        pattern[longest] = pattern.get(longest, 0) + 1
        times = min(left[n] // k for n, k in pattern.items())
        offset = 0
        for length, each in sorted(pattern.items(), reverse=True):
            rows.append((length, used[length], used[length] + times * each - 1, each, sequence, offset))
            used[length] += times * each
            left[length] -= times * each
            if not left[length]:
                del left[length]
            offset += length * each
        sequence += times
    return rows


def place_pieces(pieces: DataFrame, capacity: int = 2048, plan: Callable[[dict[int, int], int], list] = plan) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in sequences of ``capacity`` tokens.

    Needs ``length`` (1 to ``capacity``); other columns stay.  Each sequence is filled
    from 0 without gaps.  Earlier columns of these names are replaced.  ``plan`` gets the number of pieces of every length and says how
    they fill sequences, in rows like those of ``plan`` above.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    totals = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    if not totals:
        return pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    # Number the pieces of each length: a common length is dealt over as many tasks as it needs.
    parts = pieces.sparkSession.createDataFrame([(n, -(-k // NUMBERED)) for n, k in totals.items()], "length long, parts long")
    own = [f"c{i}" for i in range(len(pieces.columns))]
    dealt = pieces.toDF(*own).withColumn("length", F.col(own[pieces.columns.index("length")]).cast("long")).join(F.broadcast(parts), "length")
    dealt = dealt.withColumn("mark", F.xxhash64(*own)).withColumn("part", F.pmod("mark", "parts"))
    sizes = dealt.groupBy("length", "part").count()
    before = sizes.select("length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("mark", *own)) - 1
    ranked = dealt.withColumn("number", number).join(before, ["length", "part"])
    ranked = ranked.select(*own, "length", (F.col("number") + F.col("before")).alias("number"))

    rows = np.array(sorted(plan(totals, capacity)), np.int64)
    table = pieces.sparkSession.sparkContext.broadcast(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, _, each, sequence, begin = table.value.T
        top = int(table.value[:, 2].max()) + 1
        for batch in batches:
            size, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            at = np.searchsorted(length * top + first, size * top + number, "right") - 1
            nth = number - first[at]
            places = [pa.array(sequence[at] + nth // each[at]), pa.array(begin[at] + nth % each[at] * size)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *places], names)

    names = [*pieces.columns, "sequence_id", "offset"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(run, f"{schema}, sequence_id long, offset long")
