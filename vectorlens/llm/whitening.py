"""Whitened embeddings: uncorrelated components of equal variance.

Vectors are rounded to whole steps, so their sums and products over all tasks are exact
integers and do not depend on the order in which tasks end.  The driver gets the
covariance alone.  Its eigenvectors come from a single-precision solver and are then
corrected by the iteration of Ogita and Aishima, a few matrix products in extended
precision; where eigenvalues lie too close together for it, a small eigenproblem of
their own turns them into place first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorlens.llm.tables import stored

SUMS = 32  # tasks that add up the other tasks' matrices


@dataclass
class Whitening:
    """What ``fit`` learned from ``n`` distinct vectors; ``axes`` has one unit eigenvector a row."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variance: np.ndarray
    explained: np.ndarray
    identity_error: float


def steps(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``steps`` (32-bit numbers) of every vector whose entries are all finite, rounded down to 1/``scale``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            size = np.diff(column.offsets.to_numpy())
            value = np.floor(column.flatten().to_numpy(zero_copy_only=False) * scale)
            if len(value) and np.abs(value).max() >= 1 << 31:
                raise ValueError(f"vector entries must lie below {(1 << 31) // scale}")
            bounds = np.concatenate([[0], np.cumsum(size)]).astype(np.int32) * 4
            data = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(bounds), pa.py_buffer(value.astype("<i4"))])
            yield pa.RecordBatch.from_arrays([batch.column("id"), data], ["id", "steps"])

    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))  # NaN is above infinity
    rows = vectors.select(F.col(id_col).alias("id"), vector.alias("vector")).where(F.col("vector").isNotNull() & finite)
    kind = vectors.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, steps binary")


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long ``steps`` as one matrix."""
    bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset :][: len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", "<i4")[bounds[0] // 4 : bounds[-1] // 4].reshape(len(column), -1).astype(np.int64)


def total(vectors: DataFrame, rows: int, block: Callable[[np.ndarray], np.ndarray], kind: type = np.int64) -> np.ndarray:
    """Sum over all ``steps`` of ``block``, which makes a matrix of ``rows`` rows and type ``kind`` from a block of them.

    Each task adds up its own blocks; a few tasks add up theirs, row by row.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            part = block(_matrix(batch.column("steps")))
            out = part if out is None else out + part
        if out is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(rows), pa.int32()), pa.array([r.tobytes() for r in out])], ["row", "value"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, value in zip(batch.column("row").to_pylist(), batch.column("value"), strict=True):
                value = np.frombuffer(value.as_buffer(), kind)
                out[row] = out[row] + value if row in out else value
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.int32()), pa.array([v.tobytes() for v in out.values()], pa.binary())], ["row", "value"])

    parts = vectors.select("steps").mapInArrow(partial, "row int, value binary")
    found = parts.repartition(min(SUMS, rows), "row").mapInArrow(add, "row int, value binary").collect()
    return np.stack([np.frombuffer(r["value"], kind) for r in sorted(found)])


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product in extended precision.

    Both are cut into slices of 20 bits, whose products are exact in double precision.
    """

    def slices(x: np.ndarray) -> tuple[np.longdouble, list[np.ndarray]]:
        size, out = np.abs(x).max(initial=0) or np.longdouble(1), []
        x = x / size
        for bits in (20, 40, 60):
            out.append((np.rint(x * 2.0**bits) / 2.0**bits).astype(np.float64))
            x = x - out[-1]
        return size, out

    (p, a), (q, b) = slices(a), slices(b)
    return p * q * sum((a[i] @ b[n - i]).astype(np.longdouble) for n in (2, 1, 0) for i in range(n + 1))


def eigenvectors(matrix: np.ndarray, limit: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and unit eigenvectors, one a column."""
    matrix = matrix.astype(np.longdouble)
    size = np.abs(matrix).max(initial=0) or np.longdouble(1)
    a = matrix / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    least = len(a) * 2.0**-58  # what the products leave undecided; closer eigenvalues count as equal
    for _ in range(limit):
        for turn in (True, False):
            off = np.eye(len(a), dtype=np.longdouble) - product(x.T, x)
            seen = product(x.T, product(a, x))
            seen = (seen + seen.T) / 2
            value = np.diag(seen) / (1 - np.diag(off))
            near = max(2 * (np.linalg.norm(seen - np.diag(value)) + np.linalg.norm(a) * np.linalg.norm(off)), least)
            order = np.argsort(-value)
            x, value = x[:, order], value[order]
            off, seen = off[np.ix_(order, order)], seen[np.ix_(order, order)]
            groups = np.split(np.arange(len(a)), np.flatnonzero(-np.diff(value) > near) + 1)
            groups = [g for g in groups if np.abs(np.triu(seen[np.ix_(g, g)], 1)).max() > least]
            if not turn or not groups:
                break
            for g in groups:  # eigenvalues too close for the correction below
                own = seen[np.ix_(g, g)] - np.eye(len(g)) * value[g].mean()
                own = own / (np.abs(own).max() or 1)
                x[:, g] = product(x[:, g], np.linalg.eigh(own.astype(np.float64))[1].astype(np.longdouble))
        gap = value[None, :] - value[:, None]
        close = np.abs(gap) <= near
        step = np.where(close, off / 2, (seen + value[None, :] * off) / np.where(close, 1, gap))
        x = x + product(x, step)
        if np.abs(step).max() < 1e-12:  # the next would be about its square
            break
    return (value * size).astype(np.float64), (x / np.sqrt((x * x).sum(axis=0))).astype(np.float64)


def fit(vectors: DataFrame, width: int, components: int) -> Whitening:
    """Learn from ``steps``, each distinct vector counted once; directions without variance are no components."""
    own = stored(vectors.select("steps").distinct(), "distinct-steps")
    first = total(own, 1, lambda x: np.append(len(x), x.sum(axis=0))[None, :])[0]
    n, sums = int(first[0]), first[1:]
    middle = (2 * sums + n) // (2 * n)  # the mean to the nearest step

    def products(x: np.ndarray) -> np.ndarray:
        x = (x - middle).astype(np.float64)
        return (x.T @ x).astype(np.int64)  # whole numbers below 2**53 in any one block

    left = (sums - n * middle).astype(np.longdouble) / n
    covariance = total(own, width, products).astype(np.longdouble) / n - np.outer(left, left)
    value, axes = eigenvectors(covariance)
    trace = float(np.trace(covariance))
    count = min(components, int((value > 1e-12 * max(trace, 1e-300)).sum()))
    model = Whitening(n, sums, axes.T[:count].copy(), value[:count], value[:count] / (trace or 1), 0.0)
    if count:

        def seen(x: np.ndarray) -> np.ndarray:
            white = projected(x, n, sums, model.axes, model.variance)
            return white.T @ white

        model.identity_error = float(np.abs(total(own, count, seen, np.float64) / n - np.eye(count)).max())
    return model


def projected(x: np.ndarray, n: int, sums: np.ndarray, axes: np.ndarray, variance: np.ndarray) -> np.ndarray:
    """Whitened components of a block of ``steps``."""
    return (n * x - sums) / n @ axes.T / np.sqrt(variance)


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16, scale: int = 64
) -> tuple[DataFrame, Whitening | None]:
    """``id``, ``deviation`` and ``whitened`` (an array) of every usable vector, and the model behind them.

    ``deviation`` is the sum over the dimensions of (n x - S)^2 for the vector x in steps
    of 1/``scale``, the number n of distinct vectors and their sum S; it is null where it
    passes 64 bits.  Vectors that are null or hold a null or an entry that is not finite
    are left out, and so are those shorter or longer than most.  Repeated rows each get their
    result but count once.  An empty table gives no rows and no model; if all vectors
    are equal, ``whitened`` is empty.
    """
    found = stored(steps(vectors, id_col, vector_col, scale), "vector-steps")
    widths = found.groupBy(F.length("steps").alias("bytes")).count().where("bytes > 0").orderBy(F.desc("count"), F.desc("bytes")).first()
    schema = f"id {found.schema['id'].dataType.simpleString()}, deviation long, whitened array<double>"
    if widths is None:
        return found.sparkSession.createDataFrame([], schema), None
    found = found.where(F.length("steps") == widths["bytes"])
    model = fit(found, widths["bytes"] // 4, components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("steps"))
            away = model.n * x - model.sums
            large = (away.astype(np.float64) ** 2).sum(axis=1) > 9.2e18
            white = projected(x, model.n, model.sums, model.axes, model.variance)
            ends = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            columns = [pa.array((away * away).sum(axis=1), mask=large), pa.ListArray.from_arrays(ends, white.ravel())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "deviation", "whitened"])

    return found.mapInArrow(run, schema), model


def components(found: DataFrame, model: Whitening | None) -> DataFrame:
    """One row per vector and component: number, value and share of the variance, and the fit's error."""
    explained: Column = F.array(*map(F.lit, model.explained.tolist() if model else [])).cast("array<double>")
    rows = found.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(explained, F.col("at") + 1).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )
