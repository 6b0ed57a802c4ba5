"""Principal components of the vectors, fitted and applied on Spark.

Spark ML's PCA accumulates the d x d covariance on the executors (one partial
Gram matrix per partition, tree-aggregated) and decomposes only that matrix on
the driver, so the rows never leave the cluster.  Its model does not centre its
input, so the projection subtracts the column means itself; each component is
signed so that its largest-magnitude loading is positive, which makes the
result independent of the eigen-solver's sign choice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorlens.operators import tiles


def fit(df: DataFrame, k: int, dim: int = 384, least: int = 2) -> dict:
    """Fit k components on ``vec``; returns mean, components (k x d), eigenvalues and trace.

    Fewer than ``least`` rows are an error.  A single row lies in the origin of its projection.
    """
    feats = df.select(array_to_vector(F.col("vec")).alias("features"))
    n = feats.count()
    if n < least:
        raise ValueError(f"principal components need at least {least} usable rows")
    if n == 1:  # no direction has any variance
        row = np.asarray(df.select("vec").first()["vec"], dtype=np.float64)
        return {"n": 1, "mean": row, "components": np.eye(k, len(row)), "eigenvalues": np.zeros(k), "trace": 0.0}
    stats = feats.agg(Summarizer.metrics("mean", "variance").summary(F.col("features")).alias("s")).first()["s"]
    mean = np.asarray(stats["mean"].toArray(), dtype=np.float64)
    trace = float(np.sum(stats["variance"].toArray()))
    model = PCA(k=k, inputCol="features", outputCol="pcs").fit(feats)
    comps = np.array(model.pc.toArray(), dtype=np.float64).T.copy()
    for i in range(comps.shape[0]):
        j = int(np.argmax(np.abs(comps[i])))
        if comps[i, j] < 0:
            comps[i] = -comps[i]
    shares = np.asarray(model.explainedVariance.toArray(), dtype=np.float64)
    return {"n": n, "mean": mean, "components": comps, "eigenvalues": shares * trace, "trace": trace}


def project(df: DataFrame, model: dict, dim: int = 384, names=("pc1", "pc2")) -> DataFrame:
    """Add one column per component: the centred vector's dot product with it."""
    bc = df.sparkSession.sparkContext.broadcast((model["mean"], model["components"][: len(names)]))
    keep = [c for c in df.columns if c != "vec"]
    schema = df.select(*keep).schema
    full = T.StructType(schema.fields + [T.StructField(n, T.DoubleType()) for n in names])

    def run(batches):
        mu, comps = bc.value
        for t in tiles.pieces(batches):
            arr = t.column("vec").combine_chunks()
            x = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(arr), dim)
            p = (x - mu) @ comps.T
            t = t.drop_columns(["vec"])
            for i, n in enumerate(names):
                t = t.append_column(n, pa.array(p[:, i], pa.float64()))
            yield from t.to_batches()

    return df.mapInArrow(run, full)


def variance_table(df: DataFrame, model: dict) -> DataFrame:
    """component, variance (eigenvalue) and share of the trace, largest first."""
    spark = df.sparkSession
    ev = model["eigenvalues"]
    rows = [(i + 1, float(ev[i]), float(ev[i] / model["trace"]) if model["trace"] > 0 else 0.0) for i in range(len(ev))]
    return spark.createDataFrame(rows, "component int, variance double, share double")
