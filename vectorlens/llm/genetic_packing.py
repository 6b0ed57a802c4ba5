"""Fewest training sequences for whole documents, found by a grouping genetic algorithm.

How well documents pack depends only on how many there are of each length, a table of
at most ``capacity`` rows.  A packing is therefore a table too: patterns of lengths that
fill a sequence, and how often each is used.  Several islands of packings evolve on
Spark from documents placed in disturbed orders.  A child takes over whole well-filled
sequences from one parent, drops those sequences of the other that hold documents used
twice by now, and places the documents this displaces where they fit best.  After every
epoch each island sends its best packings to the next one.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlens.llm.packing import place_pieces
from vectorlens.llm.tables import stored

Pattern = tuple[tuple[int, int], ...]  # lengths in one sequence, longest first, with how many of each
Packing = dict[Pattern, int]  # how many sequences are filled by each pattern


def fill(pattern: Pattern) -> int:
    return sum(length * n for length, n in pattern)


def best_fit(bins: Packing, free: list[tuple[int, int]], capacity: int) -> Packing:
    """``bins`` with the ``free`` documents (length and number), each put where the least room is left.

    Equal documents are placed together: they fill one sequence after the other.
    """
    bins = dict(bins)
    open_: dict[int, list[Pattern]] = {}
    for pattern in bins:
        open_.setdefault(capacity - fill(pattern), []).append(pattern)
    rooms = sorted(open_)

    def put(pattern: Pattern, times: int, room: int) -> None:
        if pattern in bins:
            bins[pattern] += times
            return
        bins[pattern] = times
        if room not in open_:
            open_[room] = []
            insort(rooms, room)
        open_[room].append(pattern)

    for length, left in free:
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):  # new sequences
                room, old, held, times = capacity, (), {}, -(-left // (capacity // length))
            else:
                room = rooms[at]
                old = open_[room][-1]
                held, times = dict(old), bins[old]
            each = min(room // length, left)
            times = min(times, left // each)
            if old:
                bins[old] -= times
                if not bins[old]:
                    del bins[old]
                    open_[room].pop()
                    if not open_[room]:
                        del open_[room], rooms[at]
            held[length] = held.get(length, 0) + each
            put(tuple(sorted(held.items(), reverse=True)), times, room - each * length)
            left -= each * times
    return bins


def crossed(mother: Packing, father: Packing, rng: np.random.Generator, capacity: int) -> Packing:
    """``mother`` with some of ``father``'s best-filled sequences instead of those that share documents with them."""
    best = sorted(father, key=fill, reverse=True)
    best = best[: max(1, int(len(best) * rng.uniform(0.2, 0.9)))]
    share = rng.uniform(0.1, 0.9)
    chosen = {p: father[p] for p in best if rng.random() < share} or {best[0]: father[best[0]]}
    twice: dict[int, int] = {}
    for pattern, times in chosen.items():
        for length, n in pattern:
            twice[length] = twice.get(length, 0) + n * times
    return _replaced(mother, chosen, twice, capacity)


def mutated(packing: Packing, rng: np.random.Generator, capacity: int) -> Packing:
    """``packing`` with its worst-filled sequences and a few others taken apart and their documents placed anew."""
    patterns = sorted(packing, key=fill)
    worst = patterns[: int(rng.integers(1, max(2, len(patterns) // 10)))]
    picked = {*worst, *(patterns[i] for i in rng.integers(0, len(patterns), len(worst)))}
    bins, free = dict(packing), {}
    for pattern in picked:
        times = bins.pop(pattern)
        for length, n in pattern:
            free[length] = free.get(length, 0) + n * times
    return best_fit(bins, disturbed(free, rng, rng.uniform(0, 0.3)), capacity)


def disturbed(counts: dict[int, int], rng: np.random.Generator, by: float) -> list[tuple[int, int]]:
    """Documents from the longest to the shortest, each moved back as if up to the share ``by`` shorter."""
    order = sorted(counts, reverse=True)
    seen = np.array(order) * (1 - by * rng.random(len(order)))
    return [(order[i], counts[order[i]]) for i in np.argsort(-seen, kind="stable")]


def _replaced(bins: Packing, chosen: Packing, twice: dict[int, int], capacity: int) -> Packing:
    """``bins`` and ``chosen`` together without the documents that both hold; worst-filled sequences go first."""
    kept, free = dict(bins), {}
    for pattern in sorted(bins, key=fill):
        gone = min(bins[pattern], max(-(-twice.get(length, 0) // n) for length, n in pattern))
        if gone <= 0:
            continue
        kept[pattern] -= gone
        if not kept[pattern]:
            del kept[pattern]
        for length, n in pattern:
            spent = min(twice.get(length, 0), n * gone)
            if spent:
                twice[length] -= spent
            if n * gone > spent:
                free[length] = free.get(length, 0) + n * gone - spent
    for pattern, times in chosen.items():
        kept[pattern] = kept.get(pattern, 0) + times
    return best_fit(kept, sorted(free.items(), reverse=True), capacity)


def fitness(packing: Packing) -> tuple[int, float]:
    """Fewer sequences are better; of equally many, those with the room left in as few as possible."""
    return sum(packing.values()), -float(sum(times * fill(pattern) ** 2 for pattern, times in packing.items()))


def fewest(counts: dict[int, int], capacity: int) -> int:
    """No packing has fewer sequences than this.

    Documents longer than ``capacity - k`` share a sequence with none of ``k`` or more,
    and no two over half of it share one; what room the latter leave can only take the rest.
    """
    length = np.array(sorted(counts), np.int64)
    count = np.array([counts[n] for n in length.tolist()], object)
    many = np.concatenate([[0], np.cumsum(count)])
    tokens = np.concatenate([[0], np.cumsum(count * length)])

    def upto(x: int) -> int:
        return int(np.searchsorted(length, x, "right"))

    half, all_ = upto(capacity // 2), len(length)
    most = 0
    for k in [0, *length[:half].tolist()]:
        long, low = upto(capacity - k), upto(k - 1)
        alone, big = many[all_] - many[long], many[long] - many[half]
        room = capacity * big - (tokens[long] - tokens[half])
        most = max(most, alone + big + max(0, -(-(tokens[half] - tokens[low] - room) // capacity)))
    return int(most)


def evolve(
    population: list[Packing], counts: dict[int, int], capacity: int, size: int, births: int, rng: np.random.Generator
) -> list[Packing]:
    """The ``size`` best packings after ``births`` children.

    A new population places the longest documents first, in orders that are disturbed more and more.
    """
    while len(population) < size:
        population.append(best_fit({}, disturbed(counts, rng, len(population) / size), capacity))
    population.sort(key=fitness)
    for _ in range(births):
        a, b = np.sort(rng.integers(0, size, (2, 2)), axis=1)[:, 0]  # the better of two, twice
        child = crossed(population[a], population[b], rng, capacity) if a != b and rng.random() < 0.5 else mutated(population[a], rng, capacity)
        if fitness(child) < fitness(population[-1]) and child not in population:
            population[-1] = child
            population.sort(key=fitness)
    return population


def _text(packing: Packing) -> str:
    return json.dumps([[times, pattern] for pattern, times in packing.items()])


def _packing(text: str) -> Packing:
    return {tuple(map(tuple, pattern)): times for times, pattern in json.loads(text)}


def pack_lengths(
    spark: SparkSession, counts: dict[int, int], capacity: int, islands: int = 6, size: int = 6, births: int = 24, epochs: int = 8, seed: int = 0
) -> Packing:
    """The best packing of ``counts`` documents of each length after at most ``epochs`` epochs.

    It ends early when no packing can have fewer sequences.  The same arguments give the
    same packing, also when a lost task runs again.
    """
    least = fewest(counts, capacity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for island, epoch, elites in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rng = np.random.default_rng([seed, island, epoch])
                found = evolve([_packing(e) for e in elites], counts, capacity, size, births, rng)
                columns = [[island] * size, list(range(size)), [fitness(p)[0] for p in found], [fitness(p)[1] for p in found], list(map(_text, found))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    names, kinds = ["island", "rank", "sequences", "rest", "packing"], [pa.int32(), pa.int32(), pa.int64(), pa.float64(), pa.string()]
    state = spark.range(islands, numPartitions=islands).select(F.col("id").cast("int").alias("island"), F.lit(0).alias("epoch"), F.array().cast("array<string>").alias("elites"))
    for epoch in range(1, epochs + 1):
        state = stored(state.mapInArrow(run, "island int, rank int, sequences long, rest double, packing string"), "islands")
        best = state.orderBy("sequences", "rest", "island").first()
        if best["sequences"] == least:
            break
        # The two best of every island replace the two worst of the next.
        guests = state.where("rank < 2").withColumn("island", (F.col("island") + 1) % islands)
        next_ = state.where(F.col("rank") < size - 2).unionByName(guests).repartition(islands, "island")
        state = next_.groupBy("island").agg(F.lit(epoch).alias("epoch"), F.array_sort(F.collect_list("packing")).alias("elites"))
    return _packing(best["packing"])


def rows(packing: Packing) -> list[tuple[int, int, int, int, int, int]]:
    """The packing as rows (length, first, last, each, sequence, offset).

    Pieces ``first`` to ``last`` of that length go, ``each`` at a time, to the
    sequences from ``sequence`` on, at ``offset``.
    """
    used: dict[int, int] = {}
    out, sequence = [], 0
    for pattern, times in packing.items():
        offset = 0
        for length, each in pattern:
            first = used.get(length, 0)
            used[length] = first + times * each
            out.append((length, first, used[length] - 1, each, sequence, offset))
            offset += length * each
        sequence += times
    return out


def pack_pieces(pieces: DataFrame, capacity: int = 4096, **settings: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences of ``capacity`` tokens as evolution finds.

    Needs ``length`` (1 to ``capacity``); other columns stay, repeated rows are pieces of
    their own, and an empty table gives no rows.  ``settings`` go to ``pack_lengths``.
    """
    return place_pieces(pieces, capacity, lambda counts, room: rows(pack_lengths(pieces.sparkSession, counts, room, **settings)))
