"""Exact all-pairs and query-to-table vector comparison by tiles.

A plain theta self-join (``a.id < b.id``) plans as a nested-loop join and
evaluates one higher-order dot product per pair.  Instead, every row is given a
block by hashing its id; each unordered pair of blocks forms a tile; a tile is
one dense float64 matrix product inside an Arrow-fed Python task.  Each tile is
reduced *before* anything leaves the task (band counts, pairs under a cut, local
top-k), so the unfiltered pair list is never materialized or shuffled.

Blocks are sized by a row budget, so every tile has bounded memory whatever the
key distribution: a label or text that holds a third of the table is spread over
all blocks like any other.  The work is still O(n^2 d).  Rows of a small table are
sent to each of its few tiles; those of a larger one are stored once, a block in a
row, and a cross join of the blocks reads them from there, so what is shuffled and
written grows with the table and not with its square.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorlens.sources.tables import checkpointed

# Distances are snapped to this many decimals before ranking and thresholding so
# that exact copies tie at 0 whatever matrix kernel computed them.
SNAP_DECIMALS = 12
DEFAULT_BLOCK_ROWS = 2048
FEW_BLOCKS = 8  # up to here every row is sent to each of its tiles
PARTS = 24  # of the stored blocks; each pair of parts is a task
STRIP_ROWS = 64  # of a tile that are worked on at once, so that they stay in the processor's cache
SINGLE = 3e-5  # above the rounding errors of unit rows' inner products in single precision
MERGE_ROWS = 1_000_000  # results of a task's tiles that are kept before they are merged


def pieces(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of bounded length, so that matrices made of them take little memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield pa.Table.from_batches([batch.slice(at, rows)])


def unit_matrix(table: pa.Table, column: str, dim: int) -> np.ndarray:
    """Stack a list<float> column into an (n, dim) float64 matrix of unit rows."""
    arr = table.column(column).combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, dim), dtype=np.float64)
    x = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, dim)
    norms = np.linalg.norm(x, axis=1)
    norms[norms == 0] = 1.0
    return x / norms[:, None]


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Cosine distance matrix between unit rows, snapped for stable ties."""
    return snapped(x @ y.T)


def single_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Inner products of unit rows in single precision: twice as fast, and within ``SINGLE`` of the exact ones."""
    return x.astype(np.float32) @ y.astype(np.float32).T


def pair_distances(x: np.ndarray, y: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Distances of the pairs ``x[i], y[j]`` in double precision, as :func:`distances` gives them."""
    if 32 * len(i) > len(x) * len(y):  # many, as among copies: all at once is faster
        return distances(x, y)[i, j]
    parts = [np.einsum("ij,ij->i", x[i[at : at + 4096]], y[j[at : at + 4096]]) for at in range(0, len(i), 4096)]
    return np.round(1.0 - np.concatenate(parts), SNAP_DECIMALS) if parts else np.zeros(0)


def close_pairs(left: pa.Table, right: pa.Table, diagonal: bool, column: str, dim: int, most: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows ``i`` of ``left`` and ``j`` of ``right`` less than ``most`` apart, and their distances; i < j on a diagonal tile."""
    x = unit_matrix(left, column, dim)
    y = x if diagonal else unit_matrix(right, column, dim)
    i, j = np.divmod(np.flatnonzero(single_products(x, y) > 1 - most - 2 * SINGLE), len(y))
    if diagonal:
        i, j = i[i < j], j[i < j]
    d = pair_distances(x, y, i, j)
    near = d < most
    return i[near], j[near], d[near]


def snapped(products: np.ndarray) -> np.ndarray:
    """Cosine distances in the place of inner ``products`` of unit rows."""
    for at in range(0, len(products), STRIP_ROWS):
        strip = products[at : at + STRIP_ROWS]
        np.round(np.subtract(1.0, strip, out=strip), SNAP_DECIMALS, out=strip)
    return products


def choose_blocks(n: int, parallelism: int, block_rows: int = DEFAULT_BLOCK_ROWS, min_rows: int = 256) -> int:
    """Number of blocks: bounded block size, and enough tiles to keep all cores busy."""
    if n <= 0:
        return 1
    b = max(1, math.ceil(n / block_rows))
    # B(B+1)/2 tiles; aim for at least twice the cores while blocks stay >= min_rows.
    while b * (b + 1) // 2 < 2 * parallelism and math.ceil(n / (b + 1)) >= min_rows:
        b += 1
    return b


@dataclass
class TileSpec:
    """Columns shipped into tiles. ``vec`` must hold usable vectors of length ``dim``."""

    id_col: str = "id"
    vec_col: str = "vec"
    dim: int = 384
    extra: tuple = ()


def self_tiles(
    df: DataFrame,
    spec: TileSpec,
    reducer: Callable[[pa.Table, pa.Table, bool], pa.Table],
    schema: str,
    blocks: int,
    merge: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Run ``reducer(left, right, diagonal)`` on every tile of unordered row pairs.

    ``left`` holds the rows of block ``ta`` and ``right`` those of block ``tb``
    (ta <= tb); on a diagonal tile both are the same rows and the reducer must
    only use pairs above the diagonal.  ``merge`` may shorten the joint results of
    several tiles before they leave a task.
    """
    cols = [spec.id_col, spec.vec_col, *spec.extra]
    b = F.pmod(F.xxhash64(F.col(spec.id_col)), F.lit(blocks)).cast("int")
    staged = df.select(*cols).withColumn("_block", b)
    if blocks > FEW_BLOCKS:
        return block_pairs(stored_blocks(staged), reducer, schema, merge=merge)
    staged = staged.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    staged = staged.withColumn("_ta", F.least("_block", "_other")).withColumn("_tb", F.greatest("_block", "_other"))
    return reduced(staged.drop("_other"), reducer, schema)


def stored_blocks(placed: DataFrame, keys: tuple = ()) -> DataFrame:
    """One row for each ``_block`` and ``keys`` of ``placed``: the block's rows as one Arrow stream, ``data``."""

    def pack(rows: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        content = rows.drop_columns("_block").combine_chunks()
        with pa.ipc.new_stream(sink, content.schema) as stream:
            stream.write_table(content)
        named = rows.select(["_block", *keys]).slice(0, 1)
        return named.append_column("data", pa.array([sink.getvalue().to_pybytes()], pa.binary()))

    schema = placed.select("_block", *keys).schema.add("data", "binary")
    return checkpointed(placed.groupBy("_block", *keys).applyInArrow(pack, schema))


def block_pairs(
    blocks: DataFrame,
    reducer: Callable[[pa.Table, pa.Table, bool], pa.Table],
    schema: str,
    near: Column | None = None,
    merge: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Run ``reducer`` on every pair of ``stored_blocks``, or on those for which ``near`` holds.

    ``near`` may use the columns of both blocks, those of the second with the suffix
    ``_2``.  Every task reads two parts of the stored blocks and hands them on pair by pair.
    """
    first = blocks.coalesce(PARTS)
    second = first.toDF(*(f"{c}_2" for c in blocks.columns))
    wanted = F.col("_block") <= F.col("_block_2")
    if near is not None:
        wanted &= near
    # The hint asks for a cartesian product, which neither shuffles nor broadcasts its inputs.
    met = first.join(second.hint("shuffle_replicate_nl"), wanted)
    met = met.select("data", F.when(F.col("_block") != F.col("_block_2"), F.col("data_2")).alias("other"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = [], 0
        for batch in batches:
            for data, other in zip(batch.column("data"), batch.column("other"), strict=True):
                left = pa.ipc.open_stream(data.as_buffer()).read_all()
                right = pa.ipc.open_stream(other.as_buffer()).read_all() if other.is_valid else left
                out = reducer(left, right, not other.is_valid)
                if merge is None:
                    yield from out.to_batches()
                    continue
                found.append(out)
                rows += out.num_rows
                if rows > MERGE_ROWS:
                    found = [merge(pa.concat_tables(found))]
                    rows = 0
        if found:
            yield from merge(pa.concat_tables(found)).to_batches()

    return met.mapInArrow(run, schema)


def reduced(staged: DataFrame, reducer: Callable[[pa.Table, pa.Table, bool], pa.Table], schema: str, keys: list | tuple = ()) -> DataFrame:
    """Run ``reducer`` on every tile; rows carry their ``_block`` and the two blocks ``_ta`` <= ``_tb`` of the tile.

    With ``keys`` every group of rows with equal keys has tiles of its own.
    """

    def run(table: pa.Table) -> pa.Table:
        ta = table.column("_ta")[0].as_py()
        tb = table.column("_tb")[0].as_py()
        block = table.column("_block").to_numpy()
        if ta == tb:
            return reducer(table, table, True)
        left = table.filter(pa.array(block == ta))
        right = table.filter(pa.array(block == tb))
        return reducer(left, right, False)

    return staged.groupBy(*keys, "_ta", "_tb").applyInArrow(run, schema)


def cross_tiles(
    left: DataFrame,
    right: DataFrame,
    left_spec: TileSpec,
    right_spec: TileSpec,
    reducer: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    left_blocks: int,
    right_blocks: int,
) -> DataFrame:
    """Run ``reducer(left_rows, right_rows)`` on every (left block, right block) tile."""
    lcols = [left_spec.id_col, left_spec.vec_col, *left_spec.extra]
    rcols = [right_spec.id_col, right_spec.vec_col, *right_spec.extra]
    l = (
        left.select(*[F.col(c).alias(f"l_{c}") for c in lcols])
        .withColumn("_tl", F.pmod(F.xxhash64(F.col(f"l_{left_spec.id_col}")), F.lit(left_blocks)).cast("int"))
        .withColumn("_tr", F.explode(F.sequence(F.lit(0), F.lit(right_blocks - 1))))
    )
    r = (
        right.select(*[F.col(c).alias(f"r_{c}") for c in rcols])
        .withColumn("_tr", F.pmod(F.xxhash64(F.col(f"r_{right_spec.id_col}")), F.lit(right_blocks)).cast("int"))
        .withColumn("_tl", F.explode(F.sequence(F.lit(0), F.lit(left_blocks - 1))))
    )

    def run(lt: pa.Table, rt: pa.Table) -> pa.Table:
        lt = lt.rename_columns([c[2:] if c.startswith("l_") else c for c in lt.column_names])
        rt = rt.rename_columns([c[2:] if c.startswith("r_") else c for c in rt.column_names])
        return reducer(lt, rt)

    return (
        l.groupBy("_tl", "_tr")
        .cogroup(r.groupBy("_tl", "_tr"))
        .applyInArrow(run, schema)
    )


def top_k_indices(d_row: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indices of the k smallest distances, ties by smaller id, in rank order."""
    n = d_row.shape[0]
    if k <= 0 or n == 0:
        return np.zeros(0, dtype=np.int64)
    if k < n:
        kth = np.partition(d_row, k - 1)[k - 1]
        cand = np.nonzero(d_row <= kth)[0]
    else:
        cand = np.arange(n)
    order = np.lexsort((ids[cand], d_row[cand]))
    return cand[order[:k]]


def row_top_k(d: np.ndarray, col_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row of ``d``, the k smallest finite entries, ties by smaller column id.

    Vectorized over the whole tile: the k-th smallest value per row bounds the
    candidates, which are then ordered by (row, distance, id) and cut at k.
    Returns (row indices, column indices) in rank order within each row.
    """
    n, m = d.shape
    if n == 0 or m == 0 or k <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    groups = m // 16
    if k <= groups:  # k columns at least are no farther than the k-th of the groups' minima
        least = d[:, : 16 * groups].reshape(n, 16, groups).min(axis=1)
        r, c = np.divmod(np.flatnonzero(d <= np.partition(least, k - 1, axis=1)[:, k - 1 : k]), m)
    else:
        r, c = np.divmod(np.arange(n * m), m)
    near = np.isfinite(d[r, c])
    r, c = r[near], c[near]
    keep = first_k(r, d[r, c], col_ids[c], k)
    return r[keep], c[keep]


def first_k(row: np.ndarray, distance: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of each ``row``'s k smallest distances, ties by smaller id, in rank order within the row."""
    order = np.lexsort((ids, distance, row))
    row = row[order]
    first = np.flatnonzero(np.diff(row, prepend=row[:1] - 1))
    rank = np.arange(len(row)) - np.repeat(first, np.diff(first, append=len(row)))
    return order[rank < k]


def likely_nearest(products: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of finite single-precision ``products`` that can be among their row's k largest exact ones."""
    n, m = products.shape
    groups = m // 16
    if k <= groups:  # k columns at least have products no smaller than the k-th of the groups' maxima
        most = products[:, : 16 * groups].reshape(n, 16, groups).max(axis=1)
        found = products >= np.partition(most, groups - k, axis=1)[:, groups - k : groups - k + 1] - 2 * SINGLE
    else:
        found = np.ones(products.shape, bool)
    r, c = np.divmod(np.flatnonzero(found), m)
    near = np.isfinite(products[r, c])
    return r[near], c[near]
