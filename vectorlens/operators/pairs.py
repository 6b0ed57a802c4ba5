"""Pair-similarity operators built on the tile engine.

Every function takes a DataFrame of usable vectors with columns ``id`` (bigint),
``label`` (string, may be NULL) and ``vec`` (``array<float>``) and returns a
DataFrame.  Pairs are unordered and oriented ``id1 < id2``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorlens.operators import pivots, tiles
from vectorlens.operators.tiles import TileSpec

STATS_SCHEMA = "label_a string, label_b string, bin int, pairs long, sum_d double"
PAIRS_SCHEMA = "id1 long, id2 long, distance double, label1 string, label2 string"
NEIGHBOUR_SCHEMA = "id long, neighbour_id long, distance double"


def _spec(df: DataFrame, dim: int, with_label: bool) -> TileSpec:
    return TileSpec("id", "vec", dim, ("label",) if with_label else ())


def default_blocks(df: DataFrame, block_rows: int = tiles.DEFAULT_BLOCK_ROWS) -> int:
    """Count the rows once and size the blocks from it."""
    n = df.count()
    return tiles.choose_blocks(n, df.sparkSession.sparkContext.defaultParallelism, block_rows)


def _tile_pairs(left: pa.Table, right: pa.Table, diagonal: bool, dim: int):
    """Distances of a tile plus a mask of the pairs it owns."""
    x = tiles.unit_matrix(left, "vec", dim)
    y = x if diagonal else tiles.unit_matrix(right, "vec", dim)
    d = tiles.distances(x, y)
    if diagonal:
        mask = np.triu(np.ones(d.shape, dtype=bool), k=1)
    else:
        mask = np.ones(d.shape, dtype=bool)
    return d, mask


def nearest(parts: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest neighbours of every ``id`` in the joint results of several tiles."""
    row, distance, other = (parts.column(c).to_numpy() for c in ("id", "distance", "neighbour_id"))
    return parts.take(pa.array(tiles.first_k(row, distance, other, k)))


def tile_neighbours(left: pa.Table, right: pa.Table, diagonal: bool, k: int, dim: int = 384) -> pa.Table:
    """For every row of a tile its ``k`` nearest rows there, with both labels if the tile has them.

    Products in single precision name the candidates; only their distances are computed in double precision.
    """
    x = tiles.unit_matrix(left, "vec", dim)
    y = x if diagonal else tiles.unit_matrix(right, "vec", dim)
    products = tiles.single_products(x, y)
    if diagonal:
        np.fill_diagonal(products, -np.inf)
    sides = [(left, x, right, y, products)]
    if not diagonal:
        sides.append((right, y, left, x, np.ascontiguousarray(products.T)))
    found = []
    for rows, u, others, v, near in sides:
        r, c = tiles.likely_nearest(near, k)
        distance = tiles.pair_distances(u, v, r, c)
        ids = others.column("id").to_numpy()[c]
        best = tiles.first_k(r, distance, ids, k)
        r, c = pa.array(r[best]), pa.array(c[best])
        columns = {"id": rows.column("id").take(r), "neighbour_id": ids[best], "distance": distance[best]}
        if "label" in left.column_names:
            columns |= {"label": rows.column("label").take(r), "neighbour_label": others.column("label").take(c)}
        found.append(pa.table(columns))
    return pa.concat_tables(found)


def _labels(table: pa.Table) -> list:
    return table.column("label").to_pylist() if "label" in table.column_names else [None] * table.num_rows


def _label_runs(table: pa.Table) -> tuple[list, np.ndarray]:
    """The labels of a table sorted by them, and where the rows of each start, with the end of the last."""
    labels = _labels(table)
    starts = [i for i, label in enumerate(labels) if i == 0 or label != labels[i - 1]]
    return [labels[i] for i in starts], np.array([*starts, len(labels)])


# -- band and histogram statistics ---------------------------------------------------


def pair_stats(
    df: DataFrame,
    edges=None,
    width: float | None = None,
    bins: int | None = None,
    by_label: bool = False,
    dim: int = 384,
    blocks: int | None = None,
) -> DataFrame:
    """Pair counts and distance sums per (label of smaller id, label of larger id, bin).

    Bins are either given by sorted ``edges`` (bin i holds edges[i-1] <= d < edges[i])
    or by ``width`` and ``bins`` (bin = floor(d / width) clamped to 0..bins-1).
    Only one row per (labels, bin) leaves each tile; Spark sums the tiles.
    """
    edges_arr = np.asarray(sorted(edges), dtype=np.float64) if edges is not None else None
    nb = (len(edges_arr) + 1) if edges_arr is not None else int(bins)
    blocks = blocks or default_blocks(df)

    def bin_of(d: np.ndarray) -> np.ndarray:
        return np.clip(d / width, 0, nb - 1).astype(np.int64) if edges_arr is None else np.digitize(d, edges_arr)

    def in_bins(d: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs and distance sums by bin."""
        if edges_arr is None:
            b = bin_of(d).ravel()
            return np.bincount(b, minlength=nb), np.bincount(b, weights=d.ravel(), minlength=nb)
        below = [d < edge for edge in edges_arr]
        pairs = [*map(np.count_nonzero, below), d.size]
        sums = [*(d[x].sum(dtype=np.float64) for x in below), d.sum(dtype=np.float64)]
        return np.diff(pairs, prepend=0), np.diff(sums, prepend=0)

    def at_edge(d: np.ndarray) -> np.ndarray:
        """Where a distance in single precision may have its exact value in the next bin."""
        if edges_arr is None:
            place = d / np.float32(width)
            return np.abs(place - np.rint(place)) < 2 * tiles.SINGLE / width
        return np.any([np.abs(d - np.float32(edge)) < 2 * tiles.SINGLE for edge in edges_arr], axis=0)

    def reducer(left: pa.Table, right: pa.Table, diagonal: bool) -> pa.Table:
        """Pairs are counted in single precision, and those next to the edge of a bin again in double precision."""
        x = tiles.unit_matrix(left, "vec", dim)
        y = x if diagonal else tiles.unit_matrix(right, "vec", dim)
        products = tiles.single_products(x, y)
        pairs, sums = np.zeros(nb, np.int64), np.zeros(nb)
        for at in range(0, len(x), tiles.STRIP_ROWS):
            rows = slice(at, at + tiles.STRIP_ROWS)
            strip = 1 - products[rows]
            own = np.arange(len(y)) > np.arange(at, at + len(strip))[:, None] if diagonal else None
            near = at_edge(strip)
            i, j = np.divmod(np.flatnonzero(near if own is None else near & own), len(y))
            exact, rough = in_bins(tiles.pair_distances(x[rows], y, i, j)), in_bins(strip[i, j])
            n, s = in_bins(strip if own is None else strip[own])
            pairs += n + exact[0] - rough[0]
            sums += s + exact[1] - rough[1]
        return stats(pairs[None, None, :, None], sums[None, None, :, None], [None], [None])

    def by_labels(left: pa.Table, right: pa.Table, diagonal: bool) -> pa.Table:
        """Pairs below the last bin are few as a rule: only they are looked at one by one, in double precision."""
        left = left.sort_by([("label", "ascending"), ("id", "ascending")])
        right = left if diagonal else right.sort_by("label")
        x, y = (tiles.unit_matrix(t, "vec", dim) for t in (left, right))
        products = tiles.single_products(x, y)
        il, ir = left.column("id").to_numpy(), right.column("id").to_numpy()
        if diagonal:  # a pair counts where its left row comes first, also among equal ids
            il = ir = np.argsort(np.argsort(il, kind="stable"))
        (ll, at_l), (lr, at_r) = _label_runs(left), _label_runs(right)
        label = np.repeat(np.arange(len(lr)), np.diff(at_r))
        last = (edges_arr[-1] if edges_arr is not None else width * (nb - 1)) if nb > 1 else -1.0
        pairs = np.zeros((2, len(ll), nb, len(lr)), np.int64)  # by whether the left row has the smaller id
        sums = np.zeros(pairs.shape)
        for a, (start, end) in enumerate(zip(at_l, at_l[1:])):
            first = np.searchsorted(il[start:end], ir, "left" if diagonal else "right")  # rows before each right one
            upto = np.zeros((end - start + 1, len(ir)))
            for row in range(start, end):  # much faster than a cumulative sum down the columns
                np.add(upto[row - start], products[row], out=upto[row - start + 1])
            before = upto[first, np.arange(len(ir))]
            for order, (n, s) in enumerate([(first, before), (end - start - first, upto[-1] - before)]):
                pairs[order, a, -1] = np.add.reduceat(n, at_r[:-1])
                sums[order, a, -1] = np.add.reduceat(n - s, at_r[:-1])
            for at in range(start, end, tiles.STRIP_ROWS):
                rows = slice(at, min(at + tiles.STRIP_ROWS, end))
                i, j = np.divmod(np.flatnonzero(products[rows] > 1 - last - tiles.SINGLE), len(ir))
                if len(i) > 4096:
                    d = tiles.distances(x[rows], y)[i, j]
                else:
                    d = np.round(1 - np.einsum("ij,ij->i", x[rows][i], y[j]), tiles.SNAP_DECIMALS)
                order = il[rows][i] >= ir[j] if diagonal else il[rows][i] > ir[j]
                key = (order * nb + bin_of(d)) * len(lr) + label[j]
                for total, weights in ((pairs, None), (sums, d)):
                    found = np.bincount(key, weights, 2 * nb * len(lr)).reshape(2, nb, len(lr))[:, :-1]
                    total[:, a, :-1] += found.astype(total.dtype)
                    total[:, a, -1] -= found.sum(axis=1).astype(total.dtype)
        if diagonal:
            pairs[1] = 0
        return stats(pairs, sums, ll, lr)

    def stats(pairs: np.ndarray, sums: np.ndarray, left: list, right: list) -> pa.Table:
        order, a, b, c = np.nonzero(pairs)
        own, other = np.array(left, dtype=object)[a], np.array(right, dtype=object)[c]
        return pa.table(
            {
                "label_a": pa.array(np.where(order == 0, own, other).tolist(), pa.string()),
                "label_b": pa.array(np.where(order == 0, other, own).tolist(), pa.string()),
                "bin": pa.array(b, pa.int32()),
                "pairs": pa.array(pairs[order, a, b, c], pa.int64()),
                "sum_d": pa.array(sums[order, a, b, c], pa.float64()),
            }
        )

    out = tiles.self_tiles(df, _spec(df, dim, by_label), by_labels if by_label else reducer, STATS_SCHEMA, blocks)
    return out.groupBy("label_a", "label_b", "bin").agg(F.sum("pairs").alias("pairs"), F.sum("sum_d").alias("sum_d"))


def pair_summary(df: DataFrame, bands=(0.15, 0.25, 0.35), dim: int = 384, stats: DataFrame | None = None) -> DataFrame:
    """All unordered pairs: count, mean distance and counts per similarity band; ``stats`` are :func:`pair_stats` in these bands."""
    stats = stats if stats is not None else pair_stats(df, edges=bands, dim=dim)
    agg = stats.agg(
        F.sum("pairs").alias("total_pairs"),
        F.sum("sum_d").alias("sum_d"),
        *[F.sum(F.when(F.col("bin") == i, F.col("pairs"))).alias(f"b{i}") for i in range(4)],
    )
    return agg.select(
        F.coalesce("total_pairs", F.lit(0)).cast("long").alias("total_pairs"),
        F.round(F.try_divide("sum_d", "total_pairs"), 4).alias("avg_distance"),
        *[F.coalesce(f"b{i}", F.lit(0)).cast("long").alias(n) for i, n in enumerate(["very_high", "high", "moderate", "low"])],
    )


def pair_distance_histogram(df: DataFrame, width: float = 0.05, bins: int = 40, dim: int = 384) -> DataFrame:
    """Pairs per distance bin of ``width``; every bin appears, empty ones with 0."""
    spark = df.sparkSession
    stats = pair_stats(df, width=width, bins=bins, dim=dim).groupBy("bin").agg(F.sum("pairs").alias("pairs"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(F.broadcast(stats), "bin", "left")
        .select(
            F.round(F.col("bin") * F.lit(width), 10).alias("bin_start"),
            F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
        )
        .orderBy("bin_start")
    )


def label_pair_stats(df: DataFrame, threshold: float = 0.15, dim: int = 384, stats: DataFrame | None = None) -> DataFrame:
    """Per (label of smaller id, label of larger id): pairs, pairs under ``threshold``, distance sum.

    Rows with a NULL label are skipped.  Same-label, cross-label and the
    id-ordered legacy cross-label statistics all derive from this one pass, or from
    ``stats``, :func:`pair_stats` by label whose first bin ends at ``threshold``.
    """
    if stats is None:
        stats = pair_stats(df.where(F.col("label").isNotNull()), edges=[threshold], by_label=True, dim=dim)
    return stats.dropna(subset=["label_a", "label_b"]).groupBy("label_a", "label_b").agg(
        F.sum("pairs").alias("pairs"),
        F.sum(F.when(F.col("bin") == 0, F.col("pairs")).otherwise(0)).alias("very_high"),
        F.sum("sum_d").alias("sum_d"),
    )


def within_label_stats(df: DataFrame, threshold: float = 0.15, dim: int = 384) -> DataFrame:
    """Per label: pairs, pairs under ``threshold`` and distance sum, over same-label pairs only.

    Tiles are formed inside each label (a large label is cut into bounded
    blocks), so the work is the sum of squared label sizes rather than the
    square of the table.  Same columns as :func:`label_pair_stats`.
    """
    from vectorlens.operators.approx import grouped_self_tiles

    labelled = df.where(F.col("label").isNotNull()).select("id", "label", "vec")

    def reducer(left: pa.Table, right: pa.Table, diagonal: bool) -> pa.Table:
        d, mask = _tile_pairs(left, right, diagonal, dim)
        dv = d[mask]
        lab = left.column("label")[0].as_py()
        return pa.table(
            {
                "label_a": pa.array([lab], pa.string()),
                "label_b": pa.array([lab], pa.string()),
                "pairs": pa.array([int(dv.size)], pa.int64()),
                "very_high": pa.array([int(np.count_nonzero(dv < threshold))], pa.int64()),
                "sum_d": pa.array([float(dv.sum())], pa.float64()),
            }
        )

    out = grouped_self_tiles(
        labelled, ["label"], reducer, "label_a string, label_b string, pairs long, very_high long, sum_d double"
    )
    return out.groupBy("label_a", "label_b").agg(
        F.sum("pairs").alias("pairs"), F.sum("very_high").alias("very_high"), F.sum("sum_d").alias("sum_d")
    )


def intra_label_similarity(df: DataFrame, threshold: float = 0.15, stats: DataFrame | None = None) -> DataFrame:
    """Same-label pair count, pairs under ``threshold``, their share and the mean distance."""
    s = stats if stats is not None else within_label_stats(df, threshold)
    return (
        s.where(F.col("label_a") == F.col("label_b"))
        .select(
            F.col("label_a").alias("department"),
            F.col("pairs").cast("long").alias("total_pairs"),
            F.col("very_high").cast("long").alias("very_high"),
            F.round(F.lit(100.0) * F.col("very_high") / F.col("pairs"), 1).alias("pct_very_high"),
            F.round(F.col("sum_d") / F.col("pairs"), 4).alias("avg_distance"),
        )
        .orderBy("department")
    )


def cross_label_similarity(
    df: DataFrame, threshold: float = 0.15, all_pairs: bool = True, stats: DataFrame | None = None
) -> DataFrame:
    """Pair statistics for each pair of different labels, named ``smaller ↔ larger``.

    With ``all_pairs=False`` a pair counts only when the row with the smaller id
    also has the smaller label, which is how the original report counted them.
    """
    s = stats if stats is not None else label_pair_stats(df, threshold)
    s = s.where(F.col("label_a") != F.col("label_b"))
    if not all_pairs:
        s = s.where(F.col("label_a") < F.col("label_b"))
    lo = F.least("label_a", "label_b")
    hi = F.greatest("label_a", "label_b")
    return (
        s.groupBy(F.concat_ws(" ↔ ", lo, hi).alias("label_pair"))
        .agg(F.sum("pairs").alias("p"), F.sum("very_high").alias("v"), F.sum("sum_d").alias("s"))
        .select(
            "label_pair",
            F.col("p").cast("long").alias("total_pairs"),
            F.col("v").cast("long").alias("very_high"),
            F.round(F.col("s") / F.col("p"), 4).alias("avg_distance"),
        )
        .orderBy("label_pair")
    )


# -- pairs under a cut -------------------------------------------------------------------


def pairs_within(df: DataFrame, max_distance: float, dim: int = 384, blocks: int | None = None) -> DataFrame:
    """Every unordered pair with unrounded distance below ``max_distance``, id1 < id2.

    Groups of rows that pivots show to be further apart are not compared.
    """

    def reducer(left: pa.Table, right: pa.Table, diagonal: bool) -> pa.Table:
        i, j, d = tiles.close_pairs(left, right, diagonal, "vec", dim, max_distance)
        il = left.column("id").to_numpy()[i]
        ir = right.column("id").to_numpy()[j]
        ll = np.array(_labels(left), dtype=object)[i]
        rl = np.array(_labels(right), dtype=object)[j]
        swap = il > ir
        return pa.table(
            {
                "id1": pa.array(np.where(swap, ir, il), pa.int64()),
                "id2": pa.array(np.where(swap, il, ir), pa.int64()),
                "distance": pa.array(d, pa.float64()),
                "label1": pa.array(np.where(swap, rl, ll).tolist(), pa.string()),
                "label2": pa.array(np.where(swap, ll, rl).tolist(), pa.string()),
            }
        )

    has_label = "label" in df.columns
    return pivots.near_tiles(df, _spec(df, dim, has_label), reducer, PAIRS_SCHEMA, max_distance, blocks)


def pairs_beyond(df: DataFrame, key: list, min_distance: float, dim: int = 384) -> DataFrame:
    """``id1, id2, distance`` of the pairs with equal ``key`` that are ``min_distance`` or more apart."""
    from vectorlens.operators.approx import grouped_self_tiles

    def reducer(left: pa.Table, right: pa.Table, diagonal: bool) -> pa.Table:
        d, mask = _tile_pairs(left, right, diagonal, dim)
        i, j = np.nonzero(mask & (d >= min_distance))
        a, b = left.column("id").to_numpy()[i], right.column("id").to_numpy()[j]
        return pa.table({"id1": np.minimum(a, b), "id2": np.maximum(a, b), "distance": d[i, j]})

    return grouped_self_tiles(df, key, reducer, "id1 long, id2 long, distance double")


def pairs_within_distance(df: DataFrame, max_distance: float = 0.35) -> DataFrame:
    """Pairs closer than ``max_distance`` with both labels; distance to 4 places."""
    return pairs_within(df, max_distance).select(
        "id1", "label1", "id2", "label2", F.round("distance", 4).alias("distance")
    )


def duplicate_pairs(df: DataFrame, duplicate: float = 0.02, near: float = 0.15) -> DataFrame:
    """Pairs under ``near`` tagged DUPLICATE (under ``duplicate``) or NEAR_DUPLICATE."""
    p = pairs_within(df.select("id", "vec"), near)
    return p.select(
        "id1",
        "id2",
        F.round("distance", 4).alias("distance"),
        F.when(F.col("distance") < duplicate, "DUPLICATE").otherwise("NEAR_DUPLICATE").alias("pair_type"),
    )


# -- ranking ---------------------------------------------------------------------------


def top_similar_pairs(df: DataFrame, k: int = 30, dim: int = 384, blocks: int | None = None) -> DataFrame:
    """The k closest pairs, ties by id1 then id2; each tile sends only its own k best.

    The k-th closest pair among rows of one block each is no closer than the k-th of
    all, so groups of rows that are further apart than that are not compared.
    """

    def reducer(left: pa.Table, right: pa.Table, diagonal: bool) -> pa.Table:
        d, mask = _tile_pairs(left, right, diagonal, dim)
        i, j = np.nonzero(mask)
        dv = d[i, j]
        il = left.column("id").to_numpy()[i]
        ir = right.column("id").to_numpy()[j]
        a, b = np.minimum(il, ir), np.maximum(il, ir)
        if len(dv) > k:
            kth = np.partition(dv, k - 1)[k - 1]
            keep = dv <= kth
            dv, a, b, i, j, il = dv[keep], a[keep], b[keep], i[keep], j[keep], il[keep]
        order = np.lexsort((b, a, dv))[:k]
        ll = np.array(_labels(left), dtype=object)[i[order]]
        rl = np.array(_labels(right), dtype=object)[j[order]]
        swap = (il[order] != a[order])
        return pa.table(
            {
                "id1": pa.array(a[order], pa.int64()),
                "id2": pa.array(b[order], pa.int64()),
                "distance": pa.array(dv[order], pa.float64()),
                "label1": pa.array(np.where(swap, rl, ll).tolist(), pa.string()),
                "label2": pa.array(np.where(swap, ll, rl).tolist(), pa.string()),
            }
        )

    def kth(inside: DataFrame) -> float:
        best = tiles.reduced(inside, reducer, PAIRS_SCHEMA).select("distance").orderBy("distance").limit(k).collect()
        return best[-1]["distance"] if len(best) == k else 2.0

    cands = pivots.near_tiles(df, _spec(df, dim, "label" in df.columns), reducer, PAIRS_SCHEMA, kth, blocks)
    return (
        cands.orderBy("distance", "id1", "id2")
        .limit(k)
        .select(
            "id1",
            "id2",
            "label1",
            "label2",
            F.round("distance", 4).alias("distance"),
            F.round((F.lit(1.0) - F.col("distance")) * 100, 2).alias("similarity_pct"),
        )
    )


def nearest_neighbours(df: DataFrame, k: int = 5, dim: int = 384, with_labels: bool = False, blocks: int | None = None) -> DataFrame:
    """For each row, its k nearest other rows, ties by smaller neighbour id, ranked 1..k.

    Returns ``id, rank, neighbour_id, distance`` with the unrounded distance;
    ``with_labels`` adds ``label`` and ``neighbour_label`` straight from the
    tiles, so no join on the neighbour id (which a popular row would skew) is
    needed to know whose neighbour is whose.
    """
    blocks = blocks or default_blocks(df)
    cols = ["id", "vec", "label"] if with_labels else ["id", "vec"]

    def reducer(left: pa.Table, right: pa.Table, diagonal: bool) -> pa.Table:
        return tile_neighbours(left, right, diagonal, k, dim)

    schema = NEIGHBOUR_SCHEMA + (", label string, neighbour_label string" if with_labels else "")
    spec = TileSpec("id", "vec", dim, ("label",) if with_labels else ())
    cands = tiles.self_tiles(df.select(*cols), spec, reducer, schema, blocks, lambda parts: nearest(parts, k))
    w = Window.partitionBy("id").orderBy("distance", "neighbour_id")
    keep = ["label", "neighbour_label"] if with_labels else []
    return (
        cands.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("id", F.col("rank").cast("int").alias("rank"), "neighbour_id", "distance", *keep)
    )


# -- closed forms ----------------------------------------------------------------------


def mean_pair_distance_closed_form(df: DataFrame, dim: int = 384) -> DataFrame:
    """Exact mean pair distance from the sum of unit vectors, without any pair.

    With S the sum of n unit vectors, the mean over unordered pairs of
    1 - x.y is 1 - (|S|^2 - n) / (n (n - 1)).
    """
    from vectorlens.operators.centroids import vector_sums

    from vectorlens.functions.vectors import l2_normalize

    unit = l2_normalize(df.select(F.lit(1).alias("g"), "vec"), "vec", out_type="double")
    sums = vector_sums(unit, "g", "vec")
    s2 = F.aggregate(F.col("vec_sum"), F.lit(0.0), lambda a, v: a + v * v)
    n = F.col("n").cast("double")
    return sums.select(
        F.col("n"),
        (F.lit(1.0) - (s2 - n) / (n * (n - F.lit(1.0)))).alias("avg_distance"),
    )
