from pyspark.sql import functions as F

from vectorlens.operators import classifier
from vectorlens.plans import audit, common


def test_classifier_beats_nearest_centroid_on_test_rows(spark, data_dir, scratch_dir):
    pred = audit.department_classifier(spark, data_dir, out_dir=scratch_dir)
    rows = pred.collect()
    usable = common.vectors(common.tickets(spark, data_dir), require_label=False, payload=())
    assert len(rows) == usable.count()
    assert all(0.0 <= r["confidence"] <= 1.0 for r in rows)
    labelled = usable.where(F.col("label").isNotNull())
    train = labelled.where(F.pmod("id", F.lit(5)) != 0)
    seen = {r["label"] for r in train.select("label").distinct().collect()}
    assert all(r["predicted"] in seen for r in rows)
    test_ids = {r["id"] for r in labelled.where(F.pmod("id", F.lit(5)) == 0).select("id").collect()}
    test_rows = [r for r in rows if r["ticket_id"] in test_ids]
    acc = sum(r["predicted"] == r["department"] for r in test_rows) / len(test_rows)
    base = classifier.accuracy(classifier.predict_centroid(train, labelled.where(F.pmod("id", F.lit(5)) == 0)))
    assert acc >= base
    report = spark.read.parquet(f"{scratch_dir}/report").first()
    assert abs(report["test_accuracy"] - acc) < 1e-9
