import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vectorlens.llm import collocations, queries


def expected(rows, least, top):
    """Every phrase of every text counted one by one."""
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            word = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(word)
            for k in range(1, 5):
                found[lang].update(tuple(word[i : i + k]) for i in range(len(word) - k + 1))
    out = []
    for lang, f in found.items():
        several = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        most = Counter()
        for p, a in several.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                most[part] = max(most[part], a)
        ranked = []
        for p, a in several.items():
            if 100 * most[p] < 80 * a:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least, top", [(3, 1000), (5, 7)])
def test_phrases_equal_plain_counts(spark, least, top):
    rng = np.random.default_rng(8)
    word = ["a", "B", "cc", "é", "<x>", "d-d", "the", "%", "Ünit", "zz"]
    share = np.array([8, 6, 5, 4, 3, 2, 8, 1, 1, 1]) / 39
    text = lambda n: "".join(w + s for w, s in zip(rng.choice(word, n, p=share), rng.choice([" ", "  ", "\t", ". ", ",", "\n", " ?"], n, p=[0.6, 0.1, 0.1, 0.05, 0.05, 0.05, 0.05]), strict=True))
    rows = [(lang, text(int(n))) for lang in ("en", "de", None, "und") for n in rng.integers(0, 60, 40)]
    rows += [("en", text(5000)), ("en", "the " * 3000), ("en", None), (None, ""), ("fr", ".,; \n"), ("fr", "one")] + [("de", text(300))] * 7
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, f int").repartition(3)
    got = collocations.collocations(docs, least=least, top=top)
    assert sorted(map(tuple, got.collect())) == expected(rows, least, top)


def test_equal_passages_become_equal_chunks(spark):
    passage = " ".join(map(str, np.random.default_rng(1).integers(0, 1000, 3000)))
    docs = spark.createDataFrame([("en", f"{n} {passage} {n}") for n in range(50)], "lang string, text string")
    found = collocations.chunks(docs)
    assert found.where("times = 50").count() > 0.8 * found.count() / 3
    assert found.selectExpr("sum(length(chunk))").first()[0] < 5 * len(passage)  # all copies have 50 times its length


def test_jobs_phrases_equal_plain_counts(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, queries.strongest_phrases(spark, odd_dir).collect())) == expected(rows, 30, 2000)


def test_empty_tables_have_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs).count() == 0
