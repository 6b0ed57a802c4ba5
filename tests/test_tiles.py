import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from vectorlens.operators import tiles


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 9), st.integers(1, 12), st.integers(1, 6), st.integers(0, 10_000))
def test_row_top_k_matches_row_by_row(n, m, k, seed):
    rng = np.random.default_rng(seed)
    # Few distinct values so that ties are common; some entries masked out with inf.
    d = rng.integers(0, 4, size=(n, m)).astype(float) / 4
    d[rng.random((n, m)) < 0.2] = np.inf
    ids = rng.permutation(m).astype(np.int64) + 100
    r, c = tiles.row_top_k(d, ids, k)
    for row in range(n):
        exp = tiles.top_k_indices(d[row], ids, k)
        exp = exp[np.isfinite(d[row, exp])]
        assert list(c[r == row]) == list(exp)


def test_choose_blocks_bounds_block_size():
    for n in (1, 100, 5000, 10**6):
        b = tiles.choose_blocks(n, 8, block_rows=2048)
        assert -(-n // b) <= 2048


def test_long_batches_are_worked_on_in_pieces():
    batch = pa.RecordBatch.from_pydict({"id": range(5000), "vec": [[float(i), 1.0] for i in range(5000)]})
    found = list(tiles.pieces(iter([batch.slice(0, 0), batch.slice(3)])))
    assert max(t.num_rows for t in found) <= 1024
    assert pa.concat_tables(found).column("id").to_pylist() == list(range(3, 5000))
    rows = np.concatenate([tiles.unit_matrix(t, "vec", 2) for t in found])
    assert np.allclose(rows[:, 0] / rows[:, 1], np.arange(3, 5000))


def test_close_pairs_are_told_apart_next_to_the_limit():
    angle = np.concatenate([[0.0], np.arccos(0.85 + np.array([2e-9, -2e-9, 1e-7, -1e-7]))])  # finer than single precision
    rows = pa.table({"vec": pa.array(np.column_stack([np.cos(angle), np.sin(angle)]).tolist())})
    i, j, d = tiles.close_pairs(rows.slice(0, 1), rows, False, "vec", 2, 0.15)
    assert i.tolist() == [0, 0, 0] and j.tolist() == [0, 1, 3] and np.allclose(d, [0, 0.15, 0.15], atol=1e-6)
    i, j, _ = tiles.close_pairs(rows, rows, True, "vec", 2, 0.15)
    assert (i < j).all() and len(i) == 8
