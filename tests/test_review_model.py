import pytest
from pyspark.sql import functions as F

from sparkworks.operators.metrics import classification_metrics
from sparkworks.plans import review_model as rm
from sparkworks.plans import reviews as rv
from sparkworks.session import fresh_dir
from sparkworks.streaming import sources


@pytest.fixture(scope="module")
def trained(spark, sf_dir):
    model_dir = fresh_dir(spark, "test-review-model")
    held = rm.review_rating_model(spark, sf_dir, model_dir)
    return model_dir, held


def test_model_beats_majority_and_predicts_ratings(spark, sf_dir, trained):
    model_dir, held = trained
    typed = rv.type_reviews(spark.read.parquet(f"{sf_dir}/reviews_raw.parquet"))
    index, fills = rv.load_preparation(spark, f"{model_dir}/preparation")
    rows = rm.model_rows(typed, index, fills)
    train = rows.where(F.col("part") == "train")
    n_train, n_all = train.count(), rows.count()
    assert 0.75 <= n_train / n_all <= 0.85
    top = train.groupBy("rating").count().orderBy(F.desc("count")).first()["count"] / n_train
    acc = classification_metrics(held, "rating", "prediction").first()["accuracy"]
    assert acc > top
    seen = {r[0] for r in train.select("rating").distinct().collect()}
    assert {r[0] for r in held.select("prediction").distinct().collect()} <= seen
    assert held.count() == held.select("_c0").distinct().count() == n_all - n_train


def test_reload_equals_fitted(spark, sf_dir, trained):
    model_dir, held = trained
    again = rm.review_model_reload_score(spark, sf_dir, model_dir)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, held.collect()))


def test_stream_equals_batch_and_restarts(spark, sf_dir, trained, tmp_path):
    model_dir, _ = trained
    src = tmp_path / "src"
    raw = spark.read.parquet(f"{sf_dir}/reviews_raw.parquet")
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(str(src / "reviews_raw.parquet"))
    out = str(tmp_path / "out")
    run = lambda: rm.run_scoring_stream(sources.table_stream(spark, str(src), "reviews_raw"), model_dir, out)
    run()
    second.union(first.limit(5)).write.mode("append").parquet(str(src / "reviews_raw.parquet"))
    run()
    run()
    streamed = spark.read.parquet(f"{out}/scored")
    features, classifier = rm.load_models(model_dir)
    typed = rv.type_reviews(raw)
    index, fills = rv.load_preparation(spark, f"{model_dir}/preparation")
    batch = rm.predict(rm.model_rows(typed, index, fills), features, classifier)
    got = sorted(map(tuple, streamed.collect()))
    assert len(got) == len({g[0] for g in got})
    # Copies delivered in a later micro-batch are not scored again.
    assert got == sorted(map(tuple, batch.collect()))
    mets = tmp_path / "mets"
    rm.run_running_metrics(sources.parquet_stream(spark, f"{out}/scored", 1), str(mets))
    log = spark.read.parquet(f"{mets}/metrics").orderBy("batch_id").collect()
    assert [r.n_scored for r in log] == sorted(r.n_scored for r in log)
    final = classification_metrics(streamed, "rating", "prediction").first()
    assert log[-1].n_scored == final.n
    assert log[-1].accuracy == pytest.approx(final.accuracy)
    assert log[-1].weighted_f1 == pytest.approx(final.weighted_f1)


def test_metrics_small_case(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 2), (3, 2), (3, 4)], "label int, pred int")
    m = classification_metrics(df, "label", "pred").first()
    assert m.accuracy == pytest.approx(0.5) and m.weighted_f1 == pytest.approx(0.483333, abs=1e-6)


def test_table_state_follows_the_files(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(5).write.parquet(path)
    before = rm._table_state(spark.read.parquet(path))
    assert rm._table_state(spark.read.parquet(path)) == before
    spark.range(5).write.mode("append").parquet(path)
    assert rm._table_state(spark.read.parquet(path)) != before


def test_raw_fields_are_parsed_once_for_training(spark, sf_dir, tmp_path, monkeypatch):
    kept, fit = [], rv.fit_preparation
    monkeypatch.setattr(rv, "fit_preparation", lambda typed: kept.append((typed, typed.storageLevel)) or fit(typed))
    rm.train_rating_model(spark, sf_dir, str(tmp_path / "model"))
    (typed, during), = kept
    assert during.useMemory and during.useDisk
    assert not typed.storageLevel.useMemory
