"""Cross-validated choice of the rating classifier."""

from pyspark.ml.classification import DecisionTreeClassificationModel, LogisticRegressionModel, NaiveBayesModel
from pyspark.sql import functions as F

from sparkworks.plans import rating_selection as rs
from sparkworks.plans import reviews as rv
from sparkworks.plans.review_model import split_part
from tests.conftest import rows_of_spark

MODELS = {"decision_tree": DecisionTreeClassificationModel, "logistic_regression": LogisticRegressionModel, "naive_bayes": NaiveBayesModel}


def test_held_out_text_has_no_influence_and_winner_is_saved(spark, sf_dir, tmp_path):
    typed = rv.type_reviews(spark.read.parquet(f"{sf_dir}/reviews_raw.parquet"))
    result = rs.select_classifier(typed, str(tmp_path / "a"))
    found = rows_of_spark(result)
    assert [r[0] for r in found] == sorted(MODELS) and all(0 <= x <= 1 for r in found for x in r[1:3])
    assert [r[0] for r in found if r[3]] == [max(found, key=lambda r: r[2])[0]]
    shares = [r["count"] for r in typed.select("_c0", "rating").distinct().groupBy("rating").count().collect()]
    assert max(r[1] for r in found) > max(shares) / sum(shares)

    best = str(tmp_path / "a" / "best")
    winner = next(r[0] for r in found if r[3])
    model = MODELS[winner].load(f"{best}/{winner}")
    held_out = model.transform(spark.read.parquet(f"{best}/features").where(split_part() == "test"))
    saved = spark.read.parquet(f"{best}/held-out-metrics").first()
    assert saved["n"] == held_out.count()
    assert abs(saved["accuracy"] - held_out.where("rating = prediction").count() / saved["n"]) < 1e-9

    changed = typed.repartition(5).withColumn("review", F.when(split_part() == "test", F.lit("made up")).otherwise(F.col("review")))
    assert rows_of_spark(rs.select_classifier(changed, str(tmp_path / "b"))) == found


def test_nothing_to_learn_from(spark, sf_dir, tmp_path):
    typed = rv.type_reviews(spark.read.parquet(f"{sf_dir}/reviews_raw.parquet").limit(0))
    assert rows_of_spark(rs.select_classifier(typed, str(tmp_path))) == [(name, None, None, False) for name in sorted(MODELS)]


def test_no_task_fits_on_many_more_reviews_than_it_should(spark, monkeypatch):
    monkeypatch.setattr(rs, "TASK_REVIEWS", 100)
    rows = spark.range(1000).selectExpr("cast(id AS string) AS _c0", "1 AS rating").coalesce(1)
    parts = rs.in_even_parts(rows).groupBy(F.spark_partition_id().alias("part")).count().collect()
    assert sum(p["count"] for p in parts) == 1000 and max(p["count"] for p in parts) < 200
    assert rs.in_even_parts(rows.limit(0)).count() == 0
