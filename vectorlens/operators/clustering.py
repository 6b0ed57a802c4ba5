"""Clustering of vectors: seeded and unseeded k-means, silhouettes, duplicate groups.

k-means runs as Lloyd iterations in which every pass is one distributed scan:
each Arrow batch is assigned to the current centres with one matrix product
and reduced to per-cluster partial sums before anything is shuffled, so a pass
moves k partial sums per partition, never the rows.  Only the k x d centre
matrix lives on the driver (its size is checked before it is collected).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlens.functions.vectors import l2_normalize
from vectorlens.operators import pivots, tiles
from vectorlens.operators.centroids import BROADCAST_BYTES, nearest_reference
from vectorlens.operators.joins import spread_join
from vectorlens.operators.tiles import TileSpec
from vectorlens.sources.tables import checkpointed

PASS_SCHEMA = "cluster int, n long, vec_sum array<double>, moved long"


def _raw_matrix(table: pa.Table, column: str, dim: int) -> np.ndarray:
    arr = table.column(column).combine_chunks()
    return arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(arr), dim)


def _unit_rows(m: np.ndarray) -> np.ndarray:
    n = np.linalg.norm(m, axis=1)
    n[n == 0] = 1.0
    return m / n[:, None]


def _assign(x_unit: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d = tiles.distances(x_unit, _unit_rows(centres))
    idx = np.argmin(d, axis=1)
    return idx, d[np.arange(len(idx)), idx]


def lloyd_pass(df: DataFrame, prev: np.ndarray | None, cur: np.ndarray, dim: int, unit_members: bool) -> tuple[np.ndarray, np.ndarray, int]:
    """One scan: assign rows to ``cur``; return member sums, counts and rows moved since ``prev``.

    Ties go to the lower centre index.  Members are summed as unit vectors when
    ``unit_members`` is set, else as stored.
    """
    k = cur.shape[0]
    bc = df.sparkSession.sparkContext.broadcast((prev, cur))

    def run(batches):
        p, c = bc.value
        sums = np.zeros((c.shape[0], dim))
        counts = np.zeros(c.shape[0], dtype=np.int64)
        moved = 0
        for t in tiles.pieces(batches):
            raw = _raw_matrix(t, "vec", dim)
            x = _unit_rows(raw)
            idx, _ = _assign(x, c)
            if p is not None:
                pidx, _ = _assign(x, p)
                moved += int(np.count_nonzero(pidx != idx))
            np.add.at(sums, idx, x if unit_members else raw)
            counts += np.bincount(idx, minlength=c.shape[0])
        nz = np.nonzero(counts)[0]
        yield pa.RecordBatch.from_pydict(
            {
                "cluster": pa.array(np.append(nz, -1).astype(np.int32), pa.int32()),
                "n": pa.array(np.append(counts[nz], 0), pa.int64()),
                "vec_sum": pa.array([list(sums[i]) for i in nz] + [[0.0] * dim], pa.list_(pa.float64())),
                "moved": pa.array([0] * len(nz) + [moved], pa.int64()),
            }
        )

    parts = df.select("vec").mapInArrow(run, PASS_SCHEMA)
    agg = parts.groupBy("cluster").agg(
        F.sum("n").alias("n"),
        vector_to_array(Summarizer.sum(array_to_vector("vec_sum"))).alias("vec_sum"),
        F.sum("moved").alias("moved"),
    )
    rows = agg.collect()
    bc.unpersist()
    sums = np.zeros((k, dim))
    counts = np.zeros(k, dtype=np.int64)
    moved = 0
    for r in rows:
        if r["cluster"] < 0:
            moved = int(r["moved"])
        else:
            sums[r["cluster"]] = np.asarray(r["vec_sum"])
            counts[r["cluster"]] = int(r["n"])
    return sums, counts, moved


def assign_to_centres(df: DataFrame, centres: np.ndarray, names: list, dim: int, name_type: str = "string") -> DataFrame:
    """Add ``cluster`` (the nearest centre's name) and its unrounded ``distance``."""
    bc = df.sparkSession.sparkContext.broadcast((centres, names))
    schema = f"id long, cluster {name_type}, distance double"
    ptype = pa.int32() if name_type == "int" else pa.string()

    def run(batches):
        c, nm = bc.value
        for t in tiles.pieces(batches):
            x = _unit_rows(_raw_matrix(t, "vec", dim))
            idx, d = _assign(x, c)
            yield pa.RecordBatch.from_pydict(
                {"id": t.column("id").combine_chunks(), "cluster": pa.array([nm[i] for i in idx], ptype), "distance": pa.array(d, pa.float64())}
            )

    return df.select("id", "vec").mapInArrow(run, schema)


def _check_centres(k: int, dim: int) -> None:
    if k * dim * 8 > BROADCAST_BYTES:
        raise ValueError(f"{k} centres of {dim} values exceed the broadcast budget")


def seeded_kmeans(rows: DataFrame, seeds: DataFrame, max_passes: int = 20) -> DataFrame:
    """Refine seed centres by reassignment until no row moves or ``max_passes`` passes.

    ``rows`` has ``id`` and ``vec``, ``seeds`` and the result ``label`` and ``centroid``.
    Ties go to the smaller label.  Centres are member means as stored (not
    renormalized); an empty cluster keeps its centre.  The centres stay in tables, so
    there may be any number of them.
    """
    rows = rows.select("id", "vec")
    before, now = None, checkpointed(seeds.select("label", "centroid"))
    for n in range(max_passes + 1):
        found = nearest_reference(rows, now)
        if before is None:
            found = found.withColumn("old", F.lit(None).cast("string"))
        else:
            found = nearest_reference(found, before, out_key="old", out_distance="old_distance")
        sums = checkpointed(
            found.groupBy(F.col("closest").alias("label")).agg(
                vector_to_array(Summarizer.mean(array_to_vector("vec"))).alias("mean"), F.count_if(~F.col("old").eqNullSafe(F.col("closest"))).alias("moved")
            )
        )
        if n == max_passes or sums.where("moved > 0").isEmpty():
            return now
        before, now = now, checkpointed(now.join(sums, "label", "left").select("label", F.coalesce("mean", "centroid").alias("centroid")))
    return now


def spherical_kmeans(df: DataFrame, k: int, seed: int = 7, max_passes: int = 100, dim: int = 384) -> np.ndarray:
    """k-means on unit vectors under cosine distance, run to a fixed point.

    Starts from Spark ML's k-means|| (cosine) and continues Lloyd passes until no
    row changes cluster, moving the centre of an emptied cluster to the row
    farthest from its own centre so that every cluster keeps a member.  Still
    moving after ``max_passes`` is an error, never a partial answer.
    """
    from pyspark.ml.clustering import KMeans

    _check_centres(k, dim)
    feats = df.select(array_to_vector(F.col("vec")).alias("features"))
    model = KMeans(k=k, seed=seed, distanceMeasure="cosine", maxIter=20, featuresCol="features").fit(feats)
    cur = _unit_rows(np.array([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()]))
    if cur.shape[0] < k:
        cur = np.vstack([cur, _farthest_rows(df, cur, k - cur.shape[0], dim)])
    sums, counts, _ = lloyd_pass(df, None, cur, dim, unit_members=True)
    for _ in range(max_passes):
        if np.any(counts == 0):
            empty = np.nonzero(counts == 0)[0]
            nxt = cur.copy()
            nz = counts > 0
            nxt[nz] = sums[nz] / counts[nz, None]
            nxt[empty] = _farthest_rows(df, nxt[nz], len(empty), dim)
        else:
            nxt = sums / counts[:, None]
        prev, cur = cur, nxt
        sums, counts, moved = lloyd_pass(df, prev, cur, dim, unit_members=True)
        if moved == 0 and np.all(counts > 0):
            return cur
    raise RuntimeError(f"no fixed point with {k} occupied clusters after {max_passes} passes")


def _farthest_rows(df: DataFrame, centres: np.ndarray, count: int, dim: int) -> np.ndarray:
    """Unit vectors of the ``count`` rows farthest from their nearest centre."""
    names = list(range(centres.shape[0]))
    far = assign_to_centres(df, centres, names, dim, "int").orderBy(F.desc("distance"), "id").limit(count)
    picked = far.select("id").join(df.select("id", "vec"), "id").toArrow()
    return _unit_rows(_raw_matrix(picked, "vec", dim))


def ticket_silhouettes(df: DataFrame, dim: int = 384, block_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Cosine silhouette of every labelled row, without comparing pairs.

    With S_L the sum of label L's unit vectors, a row's mean distance to L's rows
    is 1 - x.S_L / n_L (its own label excludes the row itself), so each row
    needs one product with the m label sums: O(n m d) instead of O(n^2 d).  The
    sums are broadcast in blocks of ``block_bytes``, one for up to 20,000 labels.

    Returns ``id, label, own_distance`` (mean distance to the other rows of its
    label, NULL for a label of one row), ``nearest_other`` (the other label
    with the smallest mean distance; ties go to the first label name),
    ``other_distance`` and ``s`` (0 for a label of one row or when both means
    are 0).  Means are snapped to 12 decimals before the nearest label is
    chosen, so exact ties do not depend on summation order.
    """
    labelled = df.where(F.col("label").isNotNull()).select(F.col("id").cast("long"), "label", "vec")
    unit = l2_normalize(labelled.select("label", "vec"), "vec", "u", out_type="double")
    sums = checkpointed(
        unit.groupBy("label").agg(F.count(F.lit(1)).alias("n"), vector_to_array(Summarizer.sum(array_to_vector("u"))).alias("s"))
    )
    size = max(1, block_bytes // (dim * 8))
    parts, labels = [], 0
    block = sums.orderBy("label").limit(size).toArrow()
    while block.num_rows:
        parts.append(_label_distances(labelled, block, dim))
        labels += block.num_rows
        block = sums.where(F.col("label") > block.column("label")[-1].as_py()).orderBy("label").limit(size).toArrow()
    if labels < 2:
        raise ValueError("a silhouette needs at least two labels")
    found = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            found = found.unionByName(part)
        found = found.groupBy("id", "label").agg(F.max("own_distance").alias("own_distance"), F.min("other").alias("other"))
    a, b = F.col("own_distance"), F.col("other.distance")
    s = F.when(a.isNull() | (F.greatest(a, b) == 0), 0.0).otherwise(F.try_divide(b - a, F.greatest(a, b)))
    return found.select("id", "label", a, F.col("other.label").alias("nearest_other"), b.alias("other_distance"), s.alias("s"))


def _label_distances(labelled: DataFrame, sums: pa.Table, dim: int) -> DataFrame:
    """Each row's mean distance to its own label, if among ``sums``, and to the nearest other one there."""
    names = sums.column("label").to_pylist()
    counts = np.asarray(sums.column("n").to_pylist(), dtype=np.float64)
    bc = labelled.sparkSession.sparkContext.broadcast((names, counts, _raw_matrix(sums, "s", dim)))

    def run(batches):
        nm, cnt, s = bc.value
        pos = {v: i for i, v in enumerate(nm)}
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):  # a bounded matrix however long the batch
                t = pa.Table.from_batches([batch.slice(at, 1024)])
                x = _unit_rows(_raw_matrix(t, "vec", dim))
                own = np.array([pos.get(v, -1) for v in t.column("label").to_pylist()])
                dots = x @ s.T
                here = np.nonzero(own >= 0)[0]
                mean = np.round(1.0 - dots / cnt[None, :], 12)
                mean[here, own[here]] = np.inf
                nearest = mean.argmin(axis=1)
                best = mean[np.arange(len(x)), nearest]
                a = np.full(len(x), np.nan)
                many = here[cnt[own[here]] > 1]
                rest = dots[many, own[many]] - np.einsum("ij,ij->i", x[many], x[many])
                a[many] = np.round(1.0 - rest / (cnt[own[many]] - 1), 12)
                alone = np.isinf(best)  # no other label among these sums
                other = pa.StructArray.from_arrays(
                    [pa.array(best), pa.array([nm[i] for i in nearest], pa.string())], ["distance", "label"], mask=pa.array(alone)
                )
                columns = [t.column("id").combine_chunks(), t.column("label").combine_chunks(), pa.array(a, mask=np.isnan(a)), other]
                yield pa.RecordBatch.from_arrays(columns, ["id", "label", "own_distance", "other"])

    return labelled.mapInArrow(run, "id long, label string, own_distance double, other struct<distance:double,label:string>")


def label_silhouette(df: DataFrame, dim: int = 384) -> DataFrame:
    """Mean silhouette per label under cosine distance (see :func:`ticket_silhouettes`)."""
    per_row = ticket_silhouettes(df, dim)
    return per_row.groupBy("label").agg(F.count(F.lit(1)).alias("tickets"), F.round(F.avg("s"), 4).alias("silhouette"))


# -- duplicate groups -------------------------------------------------------------------


def _local_components(adj: np.ndarray) -> np.ndarray:
    """Component label (smallest member index) of each node of a symmetric adjacency."""
    n = adj.shape[0]
    lab = np.arange(n)
    big = n + 1
    while True:
        neigh = np.where(adj, lab[None, :], big).min(axis=1)
        new = np.minimum(lab, neigh)
        new = new[new]
        if np.array_equal(new, lab):
            return lab
        lab = new


def duplicate_links(df: DataFrame, duplicate: float, dim: int = 384) -> DataFrame:
    """Edges ``(id, root)`` that connect the same components as all pairs under ``duplicate``.

    Inside each tile the linked rows are merged locally and only a star per local
    component leaves the task, so a large group of copies yields a number of
    edges linear in its size, not quadratic.
    """

    def reducer(left: pa.Table, right: pa.Table, diagonal: bool) -> pa.Table:
        i, j, _ = tiles.close_pairs(left, right, diagonal, "vec", dim, duplicate)
        ids = left.column("id").to_numpy()
        if not diagonal:
            j = j + len(ids)
            ids = np.concatenate([ids, right.column("id").to_numpy()])
        if not len(i):
            return pa.table({"id": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        keep = np.unique(np.concatenate([i, j]))
        i, j = np.searchsorted(keep, i), np.searchsorted(keep, j)
        sub = np.zeros((len(keep), len(keep)), dtype=bool)
        sub[i, j] = sub[j, i] = True
        lab = _local_components(sub)
        sub_ids = ids[keep]
        root = np.zeros(len(keep), dtype=np.int64)
        for comp in np.unique(lab):
            members = lab == comp
            root[members] = sub_ids[members].min()
        return pa.table({"id": pa.array(sub_ids, pa.int64()), "root": pa.array(root, pa.int64())})

    return pivots.near_tiles(df.select("id", "vec"), TileSpec("id", "vec", dim), reducer, "id long, root long", duplicate)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's component, for an undirected edge list (a, b).

    Min-label propagation with pointer jumping.  Every node starts at the
    smaller of its own id and its neighbours' smallest id (for groups found as
    stars, such as duplicates merged inside tiles, that is often already the
    answer, which one check over the edges confirms); each round then takes
    the neighbours' smallest label and jumps to the label's own label.  A round
    keeps the previous label next to the new one, so convergence is read from
    the round's checkpoint without joining it back.  Checkpoints go to the
    cluster's shared folder, so lineage stays one round long and a lost executor
    recomputes one round, not all of them.  It runs until no label changes.
    """
    e = edges.select(F.col("a"), F.col("b")).union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    e = checkpointed(e.where(F.col("a") != F.col("b")).distinct())
    labels = checkpointed(
        e.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("lab"))
    )
    # A node's label is always a member of its component, and the component's
    # smallest id keeps its own id as label; so once every edge joins equal
    # labels, each label is its component's smallest id.
    la = labels.select(F.col("node").alias("a"), F.col("lab").alias("la"))
    lb = labels.select(F.col("node").alias("b"), F.col("lab").alias("lb"))
    # The root of a large group is in many edges and the label of many nodes: its rows are dealt out.
    if spread_join(spread_join(e, la, ["a"], by="b"), lb, ["b"], by="a").where(F.col("la") != F.col("lb")).limit(1).count() == 0:
        return labels
    while True:
        nb = spread_join(e, labels.select(F.col("node").alias("b"), F.col("lab").alias("nlab")), ["b"], by="a")
        m = nb.groupBy(F.col("a").alias("node")).agg(F.min("nlab").alias("m"))
        step = labels.join(m, "node", "left").select(
            "node", F.col("lab").alias("old"), F.least("lab", F.coalesce("m", "lab")).alias("lab")
        )
        parent = step.select(F.col("node").alias("lab"), F.col("lab").alias("next"))  # every label is a node
        # A merge join: if ``step`` were broadcast, all rows of a group would end up where its root's row is.
        jumped = spread_join(step.hint("merge"), parent, ["lab"], by="node")
        jumped = checkpointed(jumped.select("node", "old", F.least("lab", "next").alias("lab")))
        labels = jumped.select("node", "lab")
        if jumped.where(F.col("lab") != F.col("old")).limit(1).count() == 0:
            return labels
