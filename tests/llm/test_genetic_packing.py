import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from vectorlens.llm import genetic_packing as genetic
from vectorlens.llm import queries

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def lengths(packing):
    found = Counter()
    for pattern, times in packing.items():
        assert times > 0
        for length, n in pattern:
            found[length] += n * times
    return found


def smallest(items, capacity):
    """Fewest sequences by trying every place for every document."""
    best = len(items)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(items):
            best = len(rooms)
            return
        for room in {*rooms, capacity}:
            if room >= items[at]:
                left = list(rooms)
                if room in left:
                    left.remove(room)
                place(at + 1, sorted([*left, room - items[at]]))

    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(6))
def test_evolution_finds_the_fewest_sequences(seed):
    rng = np.random.default_rng(seed)
    items = sorted(rng.integers(1, 11, 10).tolist(), reverse=True)
    want = smallest(items, 10)
    found = genetic.evolve([], Counter(items), 10, 6, 60, rng)
    assert lengths(found[0]) == Counter(items) and all(genetic.fill(p) <= 10 for p in found[0])
    assert genetic.fitness(found[0])[0] == want and genetic.fewest(Counter(items), 10) <= want


def test_crossover_keeps_every_document_once():
    rng = np.random.default_rng(2)
    counts = Counter(rng.integers(300, 1700, 2000).tolist()) + Counter({4096: 5, 1: 3})
    mother, father = genetic.evolve([], counts, 4096, 2, 0, rng)
    for _ in range(20):
        mother = genetic.crossed(mother, father, rng, 4096)
        assert lengths(mother) == counts and max(map(genetic.fill, mother)) <= 4096
        father = genetic.mutated(father, rng, 4096)
        assert lengths(father) == counts and max(map(genetic.fill, father)) <= 4096


def test_islands_improve_on_placing_the_longest_first(spark):
    counts = Counter(np.random.default_rng(1).integers(1200, 2600, 1000).tolist())
    plain = genetic.best_fit({}, sorted(counts.items(), reverse=True), 4096)
    found = genetic.pack_lengths(spark, counts, 4096, islands=4, epochs=4)
    assert lengths(found) == counts
    assert genetic.fewest(counts, 4096) <= genetic.fitness(found)[0] < genetic.fitness(plain)[0]
    assert found == genetic.pack_lengths(spark, counts, 4096, islands=4, epochs=4)


def test_repeated_rows_and_other_columns_keep_their_places_apart(spark):
    rows = [(None, 3, "a", ""), (None, 3, "a", ""), (1, 4, None, ""), (1, 4, None, ""), (2, 7, "", "")] * 3
    found = genetic.pack_pieces(spark.createDataFrame(rows, "number long, length long, part string, offset string"), 7).collect()
    assert sorted((r.number is None, r.length) for r in found) == sorted((n is None, size) for n, size, *_ in rows)
    taken = [(r.sequence_id, r.offset + i) for r in found for i in range(r.length)]
    assert len(taken) == len(set(taken)) == 7 * len({r.sequence_id for r in found}) == 63
    assert genetic.pack_pieces(spark.createDataFrame([], "length long")).count() == 0


@pytest.mark.parametrize("job, capacity", [(queries.fewest_sequences, 4096), (queries.packed_sequences, 2048)])
@pytest.mark.parametrize("table", ["data_dir", "odd_dir"])
def test_jobs_place_every_token_once(spark, request, job, capacity, table):
    table = request.getfixturevalue(table)
    docs = spark.read.parquet(f"{table}/documents.parquet").select("doc_id", "text").toPandas()
    encoder, want = Tokenizer.from_file(TOKENIZER), Counter()
    for i, text in zip(docs["doc_id"], docs["text"], strict=True):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for at in range(0, len(ids), capacity):
            part = ids[at : at + capacity]
            want[None if i != i else int(i), at, len(part), zlib.crc32(part.tobytes())] += 1
    got = job(spark, table).collect()
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32) for r in got) == want
    end = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= capacity and len(end) <= -(-sum(end.values()) // capacity) + 1
