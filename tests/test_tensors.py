from collections import Counter

from pyspark.sql import functions as F

from sparkworks.plans.tensors import classify_tensors


def test_labels_are_predicted_from_pixels_alone(spark, sf_dir, tmp_path):
    tensors = spark.read.parquet(f"{sf_dir.replace('sf0.01', 'sf0.1')}/image_tensors.parquet")
    got = classify_tensors(tensors, str(tmp_path / "a")).collect()
    test = tensors.where("batch_name = 'test_batch' AND label BETWEEN 0 AND 9")
    assert len(got) == test.select("tensor_id").distinct().count() >= 50
    right = sum(r["label"] == r["prediction"] for r in got) / len(got)
    assert right > Counter(r["label"] for r in got).most_common(1)[0][1] / len(got)
    metrics = spark.read.parquet(str(tmp_path / "a" / "metrics")).first()
    assert abs(metrics["accuracy"] - right) < 1e-9 and 0 <= metrics["weighted_f1"] <= 1
    # Other labels in the test batch, another order and repeated rows change no prediction.
    other = tensors.withColumn("label", F.when(F.col("batch_name") == "test_batch", (F.col("label") + 1) % 10).otherwise(F.col("label")))
    again = classify_tensors(other.union(other.limit(40)).repartition(7), str(tmp_path / "b"))
    assert {r["tensor_id"]: r["prediction"] for r in again.collect()} == {r["tensor_id"]: r["prediction"] for r in got}
