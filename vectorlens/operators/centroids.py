"""Label centroids and nearest-centroid classification.

Centroids are per-label element-wise means of the usable vectors, computed with a
partial (map-side) vector sum, so only one partial sum per label and partition
crosses the network.  The centroid table has one row per label; it is broadcast
only after its row count has been checked against a byte budget, and the
nearest-centroid search falls back to the exact tile join beyond that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorlens.functions.vectors import cosine_distance
from vectorlens.operators import tiles
from vectorlens.operators.tiles import TileSpec

# Largest centroid table, in bytes, that is shipped whole to every task.
BROADCAST_BYTES = 64 * 1024 * 1024


def vector_sums(df: DataFrame, key: str, vec: str = "vec") -> DataFrame:
    """Per ``key``: row count ``n`` and element-wise sum ``vec_sum`` (array<double>)."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        vector_to_array(Summarizer.sum(array_to_vector(F.col(vec)))).alias("vec_sum"),
    )


def label_centroids(df: DataFrame, scope: str = "label") -> DataFrame:
    """Centroid and row count per label: ``label, ticket_count, centroid``.

    ``scope="global"`` gives every label the mean of all labelled rows, which is
    what a query that compares a column with itself in a correlated subquery
    computes; it exists to reproduce such results, not for analysis.
    """
    labelled = df.where(F.col("label").isNotNull())
    if scope == "global":
        total = vector_sums(labelled.withColumn("_g", F.lit(1)), "_g").select(
            F.transform("vec_sum", lambda x: x / F.col("n")).alias("centroid")
        )
        counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("ticket_count"))
        return counts.crossJoin(F.broadcast(total)).select("label", "ticket_count", "centroid").orderBy("label")
    sums = vector_sums(labelled, "label")
    return sums.select(
        "label",
        F.col("n").alias("ticket_count"),
        F.transform("vec_sum", lambda x: x / F.col("n")).alias("centroid"),
    )


def broadcast_if_small(df: DataFrame, row_bytes: int = 256, budget: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when a count proves it fits ``budget``, else unchanged."""
    return F.broadcast(df) if df.count() * row_bytes <= budget else df


def _max_broadcast_rows(dim: int) -> int:
    return BROADCAST_BYTES // (dim * 8 + 128)


def centroid_distances(
    df: DataFrame, centroids: DataFrame | None = None, dim: int = 384, keep_vec: bool = False
) -> DataFrame:
    """Each labelled row with ``distance`` (unrounded) to its own label's centroid.

    Rows whose label has no centroid are dropped.  A checked-size centroid table
    is shipped to every task and each Arrow batch is scored with NumPy (no
    shuffle of ``df``); a larger one is joined on the label instead.  The
    vector itself is dropped unless ``keep_vec`` asks for it, so it does not
    travel back from the Python workers when nothing downstream reads it.
    """
    labelled = df.where(F.col("label").isNotNull())
    cents = centroids if centroids is not None else label_centroids(labelled)
    cents = cents.select("label", "centroid")
    refs = _collect_references(cents, "label", "centroid", dim)
    if refs is None:
        joined = labelled.join(cents, "label")
        exact = cosine_distance(F.col("vec"), F.col("centroid"))
        out = joined.withColumn("distance", F.round(exact, tiles.SNAP_DECIMALS)).drop("centroid")
        return out if keep_vec else out.drop("vec")
    keys, mat = refs
    bc = df.sparkSession.sparkContext.broadcast((keys, mat))
    kept = [f for f in labelled.schema.fields if keep_vec or f.name != "vec"]
    schema = T.StructType(kept + [T.StructField("distance", T.DoubleType(), True)])

    def run(batches):
        ks, m = bc.value
        pos = {k: i for i, k in enumerate(ks)}
        for t in tiles.pieces(batches):
            idx = np.array([pos.get(v, -1) for v in t.column("label").to_pylist()], dtype=np.int64)
            keep = idx >= 0
            if not keep.all():
                t = t.filter(pa.array(keep))
                idx = idx[keep]
            if t.num_rows == 0:
                continue
            x = tiles.unit_matrix(t, "vec", dim)
            d = np.round(1.0 - np.einsum("ij,ij->i", x, m[idx]), tiles.SNAP_DECIMALS)
            if not keep_vec:
                t = t.drop_columns(["vec"])
            yield from t.append_column("distance", pa.array(d, pa.float64())).to_batches()

    return labelled.mapInArrow(run, schema)


def centroid_distance_matrix(centroids: DataFrame, dim: int = 384) -> DataFrame:
    """Cosine distance of every label pair with label_1 <= label_2, diagonal included."""
    a = centroids.select(F.col("label").alias("label_1"), F.col("centroid").alias("c1"))
    b = centroids.select(F.col("label").alias("label_2"), F.col("centroid").alias("c2"))
    d = cosine_distance(F.col("c1"), F.col("c2"))
    return (
        a.join(broadcast_if_small(b, dim * 8 + 128), F.col("label_1") <= F.col("label_2"))
        .select("label_1", "label_2", (F.round(d, 4) + F.lit(0.0)).alias("cosine_distance"))
        .orderBy("label_1", "label_2")
    )


def _collect_references(centroids: DataFrame, key: str, vec: str, dim: int):
    """``(keys, unit matrix)`` sorted by key, or None when the table is over the budget.

    One bounded job both proves the size and fetches the rows: at most one row
    past the budget's row count reaches the driver.
    """
    cap = _max_broadcast_rows(dim)
    table = centroids.select(key, vec).orderBy(key).limit(cap + 1).toArrow()
    if table.num_rows > cap:
        return None
    keys = table.column(key).to_pylist()
    mat = tiles.unit_matrix(table, vec, dim) if keys else np.zeros((0, dim))
    return keys, mat


def nearest_reference(
    df: DataFrame,
    centroids: DataFrame,
    key: str = "label",
    vec: str = "centroid",
    out_key: str = "closest",
    out_distance: str = "closest_distance",
    dim: int = 384,
    keep_vec: bool = True,
    own_distance: str | None = None,
) -> DataFrame:
    """Add the reference row closest to each row's ``vec`` and its unrounded distance.

    Without ``keep_vec`` the vectors do not travel back from the Python workers.
    ``own_distance`` names a column for the distance to the reference row of the row's own
    ``label``, as :func:`centroid_distances` gives it, from the same pass over the vectors.

    Ties go to the smaller key.  A checked-size reference table is broadcast and
    searched with one matrix product per Arrow batch (no shuffle of ``df``); a
    larger one goes through the exact tile join with k = 1.
    """
    refs = _collect_references(centroids, key, vec, dim)
    if refs is None:
        if own_distance:
            own = centroids.select(F.col(key).alias("label"), F.col(vec).alias("centroid"))
            df = centroid_distances(df, own, dim, keep_vec=True).withColumnRenamed("distance", own_distance)
        found = _nearest_reference_tiled(df, centroids, key, vec, out_key, out_distance, dim)
        return found if keep_vec else found.drop("vec")
    spark = df.sparkSession
    keys, mat = refs
    bc = spark.sparkContext.broadcast((keys, mat))
    schema = T.StructType(
        [f for f in df.schema.fields if keep_vec or f.name != "vec"]
        + [T.StructField(name, T.DoubleType(), True) for name in (own_distance,) if name]
        + [T.StructField(out_key, T.StringType(), True), T.StructField(out_distance, T.DoubleType(), True)]
    )

    def run(batches):
        ks, m = bc.value
        pos = {k: i for i, k in enumerate(ks)}
        for t in tiles.pieces(batches):
            own = pa.nulls(t.num_rows, pa.float64())
            if not ks:
                best_k = pa.nulls(t.num_rows, pa.string())
                best_d = pa.nulls(t.num_rows, pa.float64())
            else:
                d = tiles.distances(tiles.unit_matrix(t, "vec", dim), m)
                best_k = pa.array([ks[i] for i in np.argmin(d, axis=1)], pa.string())
                best_d = pa.array(d.min(axis=1), pa.float64())
                if own_distance:
                    at = np.array([pos.get(v, -1) for v in t.column("label").to_pylist()], dtype=np.int64)
                    own = pa.array(d[np.arange(len(d)), at], pa.float64(), mask=at < 0)
            if not keep_vec:
                t = t.drop_columns(["vec"])
            if own_distance:
                t = t.append_column(own_distance, own)
            t = t.append_column(out_key, best_k).append_column(out_distance, best_d)
            yield from t.to_batches()

    return df.mapInArrow(run, schema)


def _nearest_reference_tiled(df, centroids, key, vec, out_key, out_distance, dim):
    refs = centroids.select(F.col(key).alias("_rkey"), F.col(vec).alias("vec"))
    rows = df.select("id", "vec")
    n_rows, n_refs = rows.count(), refs.count()
    par = df.sparkSession.sparkContext.defaultParallelism
    lb = max(1, -(-n_rows // tiles.DEFAULT_BLOCK_ROWS), par)
    rb = max(1, -(-n_refs // tiles.DEFAULT_BLOCK_ROWS))

    def reducer(lt: pa.Table, rt: pa.Table) -> pa.Table:
        x = tiles.unit_matrix(lt, "vec", dim)
        y = tiles.unit_matrix(rt, "vec", dim)
        d = tiles.distances(x, y)
        rk = np.array(rt.column("_rkey").to_pylist(), dtype=object)
        order = np.argsort(rk.astype(str), kind="stable")
        d = d[:, order]
        rk = rk[order]
        idx = np.argmin(d, axis=1)
        return pa.table(
            {
                "id": lt.column("id"),
                "_k": pa.array(rk[idx].tolist(), pa.string()),
                "_d": pa.array(d[np.arange(len(idx)), idx], pa.float64()),
            }
        )

    cands = tiles.cross_tiles(
        rows, refs, TileSpec("id", "vec", dim), TileSpec("_rkey", "vec", dim), reducer,
        "id long, _k string, _d double", lb, rb,
    )
    w = Window.partitionBy("id").orderBy("_d", "_k")
    best = cands.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "id", F.col("_k").alias(out_key), F.col("_d").alias(out_distance)
    )
    return df.join(best, "id", "left")


def classify_rows(nearest: DataFrame) -> DataFrame:
    """Mark each labelled row Correct when its closest centroid is its own label."""
    return nearest.where(F.col("label").isNotNull()).withColumn(
        "classification_status",
        F.when(F.col("closest") == F.col("label"), "Correct").otherwise("Misclassified"),
    )


def classification_accuracy(classified: DataFrame) -> DataFrame:
    """Per actual label: totals, correct and misclassified rows, accuracy and mean distance."""
    ok = F.col("classification_status") == "Correct"
    return (
        classified.groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(ok).alias("correct"),
            F.avg("closest_distance").alias("avg_d"),
        )
        .select(
            F.col("label").alias("department"),
            F.col("total").cast("long").alias("total_tickets"),
            F.col("correct").cast("long").alias("correctly_classified"),
            (F.col("total") - F.col("correct")).cast("long").alias("misclassified"),
            F.round(F.lit(100.0) * F.col("correct") / F.col("total"), 1).alias("accuracy_pct"),
            F.round("avg_d", 4).alias("avg_distance_to_closest"),
        )
        .orderBy("accuracy_pct", "department")
    )
