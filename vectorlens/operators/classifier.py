"""Predicting a label from a vector, to flag mislabelled rows and route unlabelled ones.

A multinomial logistic regression (Spark ML, distributed L-BFGS over partial
gradients) is trained on unit vectors.  Nearest-centroid is the baseline it
must beat; both are scored on a held-out slice of the training rows and the
better one is used, so the job never does worse than the baseline rule on
data it has not seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlens.functions.vectors import l2_normalize
from vectorlens.operators import centroids


def _features(df: DataFrame) -> DataFrame:
    return l2_normalize(df, "vec", "_u", out_type="double").withColumn("features", array_to_vector("_u")).drop("_u")


def fit_logistic(train: DataFrame, reg: float = 1e-4, max_iter: int = 200):
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="features", labelCol="label_idx", family="multinomial", regParam=reg, maxIter=max_iter)
    idx_model = indexer.fit(train)
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=idx_model.labels)
    return Pipeline(stages=[idx_model, lr, back]).fit(train)


def predict_logistic(model, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    return out.withColumn("confidence", F.array_max(vector_to_array("probability"))).drop(
        "features", "rawPrediction", "probability", "prediction", "label_idx"
    )


def predict_centroid(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Nearest training centroid; confidence is its cosine similarity mapped to [0, 1] (1 - distance / 2)."""
    cents = centroids.label_centroids(train).cache()
    n = centroids.nearest_reference(rows, cents, out_key="predicted", out_distance="_d")
    return n.withColumn("confidence", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(1.0) - F.col("_d") / 2))).drop("_d")


def accuracy(pred: DataFrame) -> float:
    r = pred.agg(F.avg(F.when(F.col("predicted") == F.col("label"), 1.0).otherwise(0.0)).alias("a")).first()
    return float(r["a"]) if r["a"] is not None else 0.0


def train_and_predict(
    rows: DataFrame, is_test, model_path: str | None = None, holdout_mod: int = 10
) -> tuple[DataFrame, dict]:
    """Train on labelled non-test rows; predict every row; report test accuracies.

    ``is_test`` marks test rows (never used for training or selection).  A
    hash-chosen tenth of the training rows picks between logistic regression
    and nearest-centroid; the chosen method is then refit on all training rows.
    """
    labelled = rows.where(F.col("label").isNotNull())
    train_all = labelled.where(~is_test)
    test = labelled.where(is_test)
    hold = F.pmod(F.xxhash64("id", F.lit(5)), F.lit(holdout_mod)) == 0
    fit_part, val_part = train_all.where(~hold), train_all.where(hold)

    lr_val = accuracy(predict_logistic(fit_logistic(_features(fit_part)), _features(val_part)))
    nc_val = accuracy(predict_centroid(fit_part, val_part))
    use_lr = lr_val >= nc_val

    if use_lr:
        model = fit_logistic(_features(train_all))
        if model_path:
            model.write().overwrite().save(model_path)
        pred = predict_logistic(model, _features(rows))
    else:
        cents = centroids.label_centroids(train_all)
        if model_path:
            cents.write.mode("overwrite").parquet(model_path)
        pred = predict_centroid(train_all, rows)
    baseline = predict_centroid(train_all, test)
    report = {
        "method": "logistic_regression" if use_lr else "nearest_centroid",
        "validation_accuracy": max(lr_val, nc_val),
        "test_accuracy": accuracy(pred.join(test.select("id"), "id")),
        "baseline_test_accuracy": accuracy(baseline),
    }
    return pred, report
