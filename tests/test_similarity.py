import math

import numpy as np
import pyarrow as pa
import pytest

from vectorlens.operators import pairs


def _hand(spark):
    rows = [
        (1, "A", [1.0, 0.0]),
        (2, "B", [0.0, 1.0]),
        (3, "A", [4.0, 3.0]),
        (4, "B", [-3.0, 4.0]),
        (5, "A", [2.0, 0.0]),
        (6, "B", [2.0, 1.0]),
        (7, "C", [-1.0, 0.0]),
    ]
    return spark.createDataFrame(rows, "id long, label string, vec array<float>")


@pytest.mark.parametrize("blocks", [1, 2, 3, 7])
def test_tiles_give_the_same_answer_for_any_block_count(spark, blocks):
    v = _hand(spark)
    st = pairs.pair_stats(v, edges=(0.15, 0.25, 0.35), dim=2, blocks=blocks).collect()
    by_bin = {}
    for r in st:
        by_bin[r["bin"]] = by_bin.get(r["bin"], 0) + r["pairs"]
    assert sum(by_bin.values()) == 21
    assert [by_bin.get(i, 0) for i in range(4)] == [4, 3, 0, 14]
    mean = sum(r["sum_d"] for r in st) / 21
    assert round(mean, 4) == 0.8692
    within = pairs.pairs_within(v, 0.11, dim=2, blocks=blocks).orderBy("distance", "id1", "id2").collect()
    assert [(r["id1"], r["id2"]) for r in within][:4] == [(1, 5), (3, 6), (1, 6), (5, 6)]


def test_label_pair_counts_cover_all_pairs(spark):
    v = _hand(spark)
    stats = pairs.label_pair_stats(v, 0.15, dim=2)
    cross = {r["label_pair"]: r["total_pairs"] for r in pairs.cross_label_similarity(v, stats=stats).collect()}
    assert cross == {"A ↔ B": 9, "A ↔ C": 3, "B ↔ C": 3}
    legacy = {r["label_pair"]: r["total_pairs"] for r in pairs.cross_label_similarity(v, all_pairs=False, stats=stats).collect()}
    assert legacy["A ↔ B"] == 6
    intra = {r["department"]: r["total_pairs"] for r in pairs.intra_label_similarity(v, stats=stats).collect()}
    assert intra == {"A": 3, "B": 3}
    assert sum(cross.values()) + sum(intra.values()) == 21


@pytest.fixture(scope="module")
def many(spark):
    """400 labelled vectors around 8 centres, and their distances."""
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(8, 12))[rng.integers(0, 8, 400)] + 0.3 * rng.normal(size=(400, 12))).astype(np.float32)
    rows = [(i, "ABC"[i * i % 3], v.tolist()) for i, v in enumerate(x)]
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1)[:, None]
    return spark.createDataFrame(rows, "id long, label string, vec array<float>"), [r[1] for r in rows], np.round(1 - unit @ unit.T, 12)


def _rows_sent_once(frame) -> bool:
    """Whether the plan repeats no row for the tiles it takes part in."""
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    return "Generate" not in plan and "Join" in plan


@pytest.mark.parametrize("by", [{"edges": (0.15, 0.25, 0.35)}, {"width": 0.05, "bins": 40}], ids=["bands", "histogram"])
def test_statistics_of_many_blocks_send_rows_once(many, by):
    frame, _, distance = many
    stats = pairs.pair_stats(frame, **by, dim=12, blocks=12)
    assert _rows_sent_once(stats)
    d = distance[np.triu_indices(400, 1)]
    bins = np.digitize(d, by["edges"]) if "edges" in by else np.clip(np.floor(d / 0.05), 0, 39).astype(int)
    got = {r.bin: (r.pairs, r.sum_d) for r in stats.collect()}
    assert got == {b: (int((bins == b).sum()), pytest.approx(d[bins == b].sum())) for b in set(bins.tolist())}


def test_label_statistics_of_many_blocks_send_rows_once(many):
    frame, label, distance = many
    stats = pairs.pair_stats(frame, edges=[0.15], by_label=True, dim=12, blocks=12)
    assert _rows_sent_once(stats)
    want = {}
    for i, j in zip(*np.triu_indices(400, 1), strict=True):
        key = label[i], label[j], int(distance[i, j] >= 0.15)
        want[key] = want.get(key, 0) + 1
    assert {(r.label_a, r.label_b, r.bin): r.pairs for r in stats.collect()} == want


def test_label_statistics_look_closely_at_near_pairs_only(many, monkeypatch):
    frame, label, distance = many
    rows = pa.table({"id": range(400), "label": label, "vec": [r.vec for r in frame.orderBy("id").collect()]})
    rows = rows.set_column(2, "vec", rows["vec"].cast(pa.list_(pa.float32())))
    monkeypatch.setattr(pairs.tiles, "self_tiles", lambda df, spec, reducer, *rest: frame.sparkSession.createDataFrame(reducer(rows[:200], rows[200:], False).to_pylist(), pairs.STATS_SCHEMA))
    monkeypatch.setattr(pairs.tiles, "snapped", lambda products: pytest.fail("all pairs are looked at in double precision"))
    got = {(r.label_a, r.label_b): (r.pairs, r.sum_d) for r in pairs.pair_stats(frame, edges=[0.01], by_label=True, dim=12, blocks=2).where("bin = 1").collect()}
    far = {key: [distance[i, j] for i in range(200) for j in range(200, 400) if (label[i], label[j]) == key and distance[i, j] >= 0.01] for key in got}
    assert got == {key: (len(d), pytest.approx(sum(d), rel=1e-5)) for key, d in far.items()}


def test_statistics_by_label_add_up_to_those_of_all_rows(many):
    frame, _, _ = many
    unlabelled = frame.selectExpr("id", "if(id % 10 = 0, null, label) AS label", "vec")
    by_label = pairs.pair_stats(unlabelled, edges=(0.15, 0.25, 0.35), by_label=True, dim=12).cache()
    assert pairs.pair_summary(unlabelled, stats=by_label).collect() == pairs.pair_summary(unlabelled, dim=12).collect()
    assert {tuple(r)[:4] for r in pairs.label_pair_stats(unlabelled, stats=by_label).collect()} == {tuple(r)[:4] for r in pairs.label_pair_stats(unlabelled, dim=12).collect()}


def test_neighbours_of_many_blocks_send_rows_once(many):
    frame, label, distance = many
    found = pairs.nearest_neighbours(frame, 5, dim=12, with_labels=True, blocks=12)
    assert _rows_sent_once(found)
    others = distance + np.diag(np.full(400, np.inf))
    want = {(i, n + 1): int(j) for i in range(400) for n, j in enumerate(np.lexsort((np.arange(400), others[i]))[:5])}
    rows = found.collect()
    assert {(r.id, r["rank"]): r.neighbour_id for r in rows} == want
    assert all((r.label, r.neighbour_label) == (label[r.id], label[r.neighbour_id]) for r in rows)


def test_pairs_of_many_blocks_send_rows_once(many):
    frame, _, distance = many
    found = pairs.pairs_within(frame, 0.35, dim=12, blocks=12)
    assert _rows_sent_once(found)
    assert {(r.id1, r.id2) for r in found.collect()} == set(zip(*(x.tolist() for x in np.nonzero(np.triu(distance < 0.35, 1))), strict=True))


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_components_on_chains_stars_and_loops(spark):
    from vectorlens.operators import clustering

    chain = [(i, i + 1) for i in range(100, 140)]                   # long path: needs several rounds
    zigzag = [(200 + 2 * i, 300 - i) for i in range(15)] + [(300 - i, 202 + 2 * i) for i in range(15)]
    star = [(500, j) for j in range(501, 520)]                       # settled after the first step
    odd = [(7, 7), (8, 9), (9, 8), (8, 9)]                           # self loop, both directions, repeats
    edges = chain + zigzag + star + odd
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r["node"]: r["lab"] for r in clustering.connected_components(df).collect()}
    want = {n: root for n, root in _union_find([(a, b) for a, b in edges if a != b]).items()}
    assert got == want


def test_connected_components_star_only(spark):
    from vectorlens.operators import clustering

    df = spark.createDataFrame([(10, j) for j in range(11, 30)] + [(3, 4)], "a long, b long")
    got = {r["node"]: r["lab"] for r in clustering.connected_components(df).collect()}
    assert got == {**{j: 10 for j in range(10, 30)}, 3: 3, 4: 3}


def _knn_rows(spark):
    rng = np.random.default_rng(5)
    refs = [(i, [float(x) for x in rng.normal(size=4)], ["A", "B", None][i % 3]) for i in range(1, 61)]
    refs += [(100 + i, refs[i][1], "A") for i in range(5)]          # exact copies: ties broken by id
    queries = [(i, [float(x) for x in rng.normal(size=4)], k, f)
               for i, (k, f) in enumerate([(1, None), (3, "A"), (5, "B"), (80, None), (2, "Z"), (4, None)], start=1)]
    queries.append((7, refs[0][1], 3, None))                         # distance 0 to ref 1 and its copy 100
    return queries, refs


def _brute_knn(queries, refs):
    out = set()
    for qid, qv, k, f in queries:
        q = np.array(qv) / np.linalg.norm(qv)
        cand = []
        for rid, rv, lab in refs:
            if f is not None and lab != f:
                continue
            r = np.array(rv) / np.linalg.norm(rv)
            cand.append((round(1 - float(q @ r), 9), rid))
        for rank, (d, rid) in enumerate(sorted(cand)[:k], start=1):
            out.add((qid, rank, rid))
    return out


def test_neighbour_labels_from_tiles_with_many_copies(spark):
    from vectorlens.operators import pairs as pair_ops

    rng = np.random.default_rng(11)
    base = [float(x) for x in rng.normal(size=384)]
    # Thirty copies of one vector under alternating departments (one without), plus distinct rows.
    rows = [(i, ["A", "B", None][i % 3], base) for i in range(1, 31)]
    rows += [(100 + i, "C", [float(x) for x in rng.normal(size=384)]) for i in range(20)]
    df = spark.createDataFrame(rows, "id long, label string, vec array<float>")
    got = {(r["id"], r["rank"]): (r["neighbour_id"], r["label"], r["neighbour_label"])
           for r in pair_ops.nearest_neighbours(df, 5, with_labels=True).collect()}
    x = {i: np.array(v) / np.linalg.norm(v) for i, _, v in rows}
    lab = {i: l for i, l, _ in rows}
    want = {}
    for i in x:
        cand = sorted((round(1 - float(x[i] @ x[j]), 9), j) for j in x if j != i)[:5]
        for rank, (_, j) in enumerate(cand, start=1):
            want[(i, rank)] = (j, lab[i], lab[j])
    assert got == want


@pytest.mark.parametrize("bins", [{"width": 0.05, "bins": 40}, {"edges": (0.15, 0.25, 0.35)}])
def test_pairs_next_to_the_edge_of_a_bin_are_counted_in_it(spark, bins):
    edge = np.repeat([0.15, 0.25, 0.35], 20)
    cosine = 1 - edge + np.tile([2e-7, -2e-7], 30)  # closer to the edge than single precision tells
    rows = [(0, [1.0, 0.0]), *((n + 1, [c, s]) for n, (c, s) in enumerate(zip(cosine.tolist(), np.sqrt(1 - cosine**2).tolist())))]
    frame = spark.createDataFrame(rows, "id long, vec array<double>")
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    d = np.round(1 - x @ x.T, 12)[np.triu_indices(len(x), 1)]
    want = np.digitize(d, bins["edges"]) if "edges" in bins else np.clip(d / 0.05, 0, 39).astype(int)
    for blocks in (1, 3):
        got = {r["bin"]: (r.pairs, r.sum_d) for r in pairs.pair_stats(frame, dim=2, blocks=blocks, **bins).collect()}
        assert {b: n for b, (n, _) in got.items()} == dict(zip(*map(np.ndarray.tolist, np.unique(want, return_counts=True))))
        assert all(total == pytest.approx(d[want == b].sum(), abs=1e-4) for b, (_, total) in got.items())


def test_neighbours_closer_than_single_precision_tells_are_ranked(spark):
    angle = 0.5 + np.arange(64) * 1e-8
    rows = [(100, [1.0, 0.0]), *((n, [math.cos(a), math.sin(a)]) for n, a in zip(range(63, -1, -1), angle))]
    frame = spark.createDataFrame(rows, "id long, vec array<double>")
    for blocks in (1, 3):
        found = pairs.nearest_neighbours(frame, 3, dim=2, blocks=blocks).where("id = 100").orderBy("rank").collect()
        assert [r.neighbour_id for r in found] == [63, 62, 61]
