"""Text quality from a linear classifier with naive Bayes features.

A text is the set of its hashed one- and two-token runs.  Each indicator is scaled
by the log-count ratio of its feature between good and bad texts, and a linear
hinge-loss model is fitted on that by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlens.llm.text import KINDS, blocks, mix, words

BITS = 18


@dataclass
class Model:
    """Weight of each hashed feature, and the line that turns margins into log odds."""

    weight: np.ndarray
    bias: float
    slope: float
    shift: float

    def scores(self, text: pa.Array) -> np.ndarray:
        """Probability of the good class, one for each text."""
        feature, first = features(text)
        total = np.concatenate([[0.0], np.cumsum(self.weight[feature], dtype=np.float64)])
        count = np.diff(first)
        margin = (total[first[1:]] - total[first[:-1]]) / np.sqrt(np.maximum(count, 1)) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of each text, and where each text's begin.

    Tokens are runs of letters, of digits or of other signs, as written.
    """
    found = words(text, KINDS)
    one, row = found.hashes(), found.rows()
    pair = np.flatnonzero(row[1:] == row[:-1])
    two = mix(one[pair] * np.uint64(3) + one[pair + 1])
    key = np.concatenate([row, row[pair]]).astype(np.uint64) << np.uint64(BITS)
    key |= np.concatenate([one, two]) >> np.uint64(64 - BITS)
    key = np.sort(key)
    key = key[np.concatenate([[True], key[1:] != key[:-1]])[: len(key)]]
    first = np.searchsorted(key >> np.uint64(BITS), np.arange(len(text) + 1, dtype=np.uint64))
    return (key & np.uint64((1 << BITS) - 1)).astype(np.int32), first


def log_count_ratio(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log of how much likelier each feature is in good texts than in bad ones, smoothed by one."""
    counts = [np.bincount(np.concatenate([np.zeros(0, np.int32), *(r for r, g in zip(rows, good, strict=True) if g == side)]), minlength=1 << BITS) + 1.0 for side in (True, False)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def dual_coordinate_descent(
    rows: list[np.ndarray], ratio: np.ndarray, good: np.ndarray, cost: float = 1.0, passes: int = 20, seed: int = 7
) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss classifier over unit-scaled rows ``ratio[row] / sqrt(len(row))``."""
    weight, bias, alpha = np.zeros(1 << BITS), 0.0, np.zeros(len(rows))
    values = [ratio[r] / np.sqrt(max(len(r), 1)) for r in rows]
    norms = np.array([v @ v + 1.0 for v in values])
    sign = np.where(good, 1.0, -1.0)
    # Both classes weigh the same however rare one is.
    share = good.mean()
    limit = cost * np.where(good, 0.5 / share, 0.5 / (1 - share))
    order = np.random.default_rng(seed)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            gradient = sign[i] * (weight[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), limit[i])
            if step := (new - alpha[i]) * sign[i]:
                weight[rows[i]] += step * values[i]
                bias += step
                alpha[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weight, bias


def fit(rows: list[np.ndarray], good: np.ndarray) -> Model:
    """Fit on four fifths of the rows and calibrate on the rest; one class alone gives a constant."""
    if not len(good) or good.all() or not good.any():
        odds = float(np.log((good.sum() + 1) / ((~good).sum() + 1))) if len(good) else 0.0
        return Model(np.zeros(1 << BITS), 0.0, 0.0, odds)
    aside = np.arange(len(rows)) % 5 == 4
    if len(set(good[aside])) < 2 or len(set(good[~aside])) < 2:
        aside[:] = False
    part = [r for r, a in zip(rows, aside, strict=True) if not a]
    ratio = log_count_ratio(part, good[~aside])
    weight, bias = dual_coordinate_descent(part, ratio, good[~aside])
    model = Model(weight * ratio, bias, 1.0, 0.0)
    test = aside if aside.any() else ~aside
    margin = np.array([model.weight[r].sum() / np.sqrt(max(len(r), 1)) + bias for r, t in zip(rows, test, strict=True) if t])
    model.slope, model.shift = calibrate(margin, good[test])
    return model


def calibrate(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the class on the margin, with smoothed targets, by Newton's method."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.stack([margin, np.ones(len(margin))], 1)
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * line)
        line = line + step
        if np.abs(step).max() < 1e-6:
            break
    return float(line[0]), float(line[1])


def train(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", max_rows: int = 16_000
) -> Model:
    """Model of ``label_col`` (1 good, 0 bad) from at most ``max_rows`` labelled texts.

    With more labels, those with the smallest hashed ids are taken: a random sample
    that is the same on every run.  Its size bounds the broadcast and what the driver
    gathers.  Rows without an id or a label are not used; a text counts once per label.
    """
    sample = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good"))
    sample = sample.orderBy(F.xxhash64("id"), "id").limit(max_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            feature, first = features(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(feature, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("good"), lists], ["id", "good", "features"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    kind = docs.schema[id_col].dataType.simpleString()
    table = rows.select("id", "good", "text").mapInArrow(run, f"id {kind}, good boolean, features array<int>").toArrow()
    order = np.argsort(table.column("id").to_numpy(), kind="stable")  # the same fit however the rows arrive
    good = table.column("good").to_numpy().astype(bool)[order]
    lists = pa.concat_arrays(table.column("features").chunks or [pa.array([], pa.list_(pa.int32()))])
    del table
    bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    return fit([values[bounds[i] : bounds[i + 1]] for i in order], good)


def score(docs: DataFrame, model: Model, text_col: str = "text", keep: list[str] | None = None, into: str = "score") -> DataFrame:
    """``docs`` (or its columns ``keep``) with the probability that the whole text is good in column ``into``.

    Null and empty texts get the score of a text without features.  A column that is
    already named ``into`` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != into]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text_col):
            found = pa.array(shared.value.scores(batch.column(text_col)), pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), found], [*keep, into])

    source = docs.select(*dict.fromkeys([*keep, text_col]))
    return source.mapInArrow(run, docs.select(*keep).withColumn(into, F.lit(0.0)).schema)
