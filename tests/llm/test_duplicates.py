import hashlib
import re
from collections import defaultdict

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from vectorlens.llm import exact_stream, line_chunks, queries, simhash, substrings

# Texts made up for these tests.
BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    (5, BASE),
    (3, BASE.replace(" ", "\n \t")),
    (9, BASE + " more words at the end"),
    (1, None),
    (2, ""),
    (4, "short"),
    (6, "short"),
    (7, " ".join(f"other{i}" for i in range(30)) + " " + BASE[:200]),
    (None, BASE),
    (8, "x " * 5000),
    (8, "x " * 5000),
]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like the operators' own must not disturb them.
    rows = [(i, t, "a", 1) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, id int").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def split(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies_are_found_whatever_the_digest(docs, weak):
    digest = F.lit("all alike") if weak else None
    groups = defaultdict(list)
    for i, t in TEXTS:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = sorted((i or 0, min(x for x in ids if x), len(ids)) for ids in groups.values() for i in ids)
    found = exact_stream.exact_duplicates(docs, digest=digest).collect()
    assert sorted((r.id or 0, r.keep_id, r["size"]) for r in found) == want
    assert all(r.kept == (r.id == r.keep_id) for r in found)


def test_state_remembers_texts_of_earlier_runs(spark, tmp_path):
    schema = "digest string, id long, file string"
    state = str(tmp_path / "state")
    for rows in ([("a", 7, "f"), ("b", 8, "f")], [("a", 3, "g"), ("c", 9, "g")]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(str(tmp_path / "in"))
        found = exact_stream.update_state(spark.readStream.schema(schema).parquet(str(tmp_path / "in")), state)
        got = {r.digest: (r.first["id"], r.first["file"], r["size"]) for r in found.collect()}
    assert got == {"a": (3, "g", 2), "b": (8, "f", 1), "c": (9, "g", 1)}


def test_exact_copies_agree_with_sql(spark, data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/documents.parquet')")
    want = sorted(con.execute(queries.EXACT_COPIES_SQL).fetchall())
    assert sorted(map(tuple, queries.exact_copies(spark, data_dir).collect())) == want


def fingerprint(text, shingle=3):
    found = split("".join(c.lower() if c.isascii() else c for c in text or ""))
    parts = [" ".join(found[i : i + shingle]) for i in range(max(1, len(found) - shingle + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components(spark, docs):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(TEXTS)
    by_id = {i: fingerprint(t) for i, t in TEXTS}
    assert all(r.fingerprint % (1 << 64) == by_id[r.id] for r in found)
    component = {r.id: r.component_id for r in found}
    assert (component[1], component[2]) == (1, 1) and component[5] == component[3] == component[None] == 3


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_links_equal_brute_force(spark, bits):
    rng = np.random.default_rng(1)
    marks = {int(x) for x in rng.integers(-(2**63), 2**63, 60)}
    for x in list(marks):
        for _ in range(4):
            flips = sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 5), replace=False))
            marks.add(x ^ flips)
    marks = list(marks)
    rows = spark.createDataFrame([(n, x) for n, x in enumerate(marks)], "node long, fingerprint long")
    want = {(a, b) for a in range(len(marks)) for b in range(a) if ((marks[a] ^ marks[b]) % (1 << 64)).bit_count() <= bits}
    assert {tuple(r) for r in simhash.links(rows, bits).collect()} == want


def without_repeats(rows, window=13):
    """Id, kept words, words and removed words of every row, each window looked up in a dictionary."""
    first = defaultdict(lambda: 10**9)
    for i, t in rows:
        found = split(t)
        for a in range(len(found) - window + 1):
            if i is not None:
                first[tuple(found[a : a + window])] = min(first[tuple(found[a : a + window])], i)
    out = []
    for i, t in rows:
        found, gone = split(t), set()
        for a in range(len(found) - window + 1):
            if i is not None and first[tuple(found[a : a + window])] < i:
                gone.update(range(a, a + window))
        out.append((i or 0, " ".join(w for n, w in enumerate(found) if n not in gone), len(found), len(gone)))
    return sorted(out)


def test_repeated_passages_are_cut(docs):
    found = substrings.remove_repeated(docs).collect()
    assert sorted((r.id or 0, r.text, r.n_words, r.n_removed) for r in found) == without_repeats(TEXTS)


def test_texts_that_share_an_id_are_told_apart(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(20)) for c in "pq")
    rows = [(5, one), (5, two), (5, two), (9, one + " tail"), (10, "head " + two), (10, one), (11, two), (4, "short"), (12, "short"), (12, one + " " + two)]
    found = substrings.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.id or 0, r.text, r.n_words, r.n_removed) for r in found) == without_repeats(rows)


def test_jobs_kept_passages_equal_brute_force(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    want = sorted((i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, text, n, gone in without_repeats(rows))
    got = queries.repeated_passages(spark, odd_dir).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept_sha256) for r in got) == want


def test_copied_lines_go_wherever_they_stand(spark):
    lines = [hashlib.sha256(bytes([n])).hexdigest() for n in range(200)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(["new", *lines[:90], "other", *lines[90:]]))]
    found = {r.id: r for r in line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == rows[0][1] and found[2].text == "new\nother" and found[2].n_removed == 200


def test_repeated_lines_are_cut_once(spark):
    block = "\n".join(f"line {n}" for n in range(40))
    rows = [(2, block), (1, "start\n" + block), (3, "own line"), (4, None), (5, "own line"), (None, block)]
    found = {r.id: r for r in line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == "start\n" + block and found[None].text == block and found[4].text == "" and found[4].n_lines == 0
    assert found[2].n_removed == found[2].n_lines == 40 and found[3].n_removed == found[5].n_removed == 0  # single lines stay


def test_short_repeated_blocks_are_cut(spark):
    block = {n: [f"block {n} line {i}" for i in range(n)] for n in range(2, 9)}
    rows = [(n, "\n".join([f"before {n}", *block[n], f"after {n}"])) for n in block]
    rows += [(10 + n, "\n".join([f"own {n}", *block[n], f"end {n}"])) for n in block]
    rows += [(30, "a\na\na\na\na"), (31, "x\n\n\ny"), (32, "z\n\n\nw"), (33, "one\ntwo"), (33, "first\none\ntwo"), (34, "one\ntwo\nlast")]
    found = sorted((r.id, r.text) for r in line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found[:14] == rows[:7] + [(10 + n, f"own {n}\nend {n}") for n in block]
    # A first pair keeps both its lines, spacing stays, and rows that share an id are told apart.
    assert found[14:] == [(30, "a\na"), (31, "x\n\n\ny"), (32, "z\n\n\nw"), (33, "first"), (33, "one\ntwo"), (34, "last")]


def test_empty_tables_give_no_rows(empty):
    for result in (exact_stream.exact_duplicates(empty), simhash.near_duplicates(empty), substrings.remove_repeated(empty), line_chunks.remove_repeated_chunks(empty)):
        assert result.count() == 0
