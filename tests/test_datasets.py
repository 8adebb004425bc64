import pytest

from sparkworks.operators.stats import pearson_pairs
from sparkworks.plans import reviews
from sparkworks.sources.datasets import replace_dataset


def test_dataset_is_replaced_only_by_a_complete_one(spark, tmp_path):
    path = str(tmp_path / "data")
    frame = lambda *values: spark.createDataFrame([(v,) for v in values], "v int")
    assert replace_dataset(spark, path, frame(1, 2).write.parquet) is None
    replaced = replace_dataset(spark, path, frame(3).write.parquet)
    assert [r[0] for r in spark.read.parquet(path).collect()] == [3]
    assert sorted(r[0] for r in spark.read.parquet(replaced).collect()) == [1, 2]

    def fail(new):
        frame(4).write.parquet(new)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        replace_dataset(spark, path, fail)
    assert [r[0] for r in spark.read.parquet(path).collect()] == [3]


def test_prepared_reviews_replace_those_of_an_earlier_run(spark, small_dir, tmp_path):
    out = str(tmp_path / "prepared")
    first = reviews.review_prepare(spark, small_dir, out)
    reviews.review_prepare(spark, small_dir, out)
    assert reviews.read_export(spark, f"{out}/csv", header=True, schema=first.schema).count() == first.count()


def test_correlation_stays_within_one(spark):
    rows = [(0.1 * i, 0.3 * i, -0.7 * i) for i in range(7)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = [r["corr"] for r in pearson_pairs(df, [("a", "b"), ("a", "c"), ("b", "c")]).collect()]
    assert all(-1 <= r <= 1 for r in got) and [round(r, 9) for r in got] == [1, -1, -1]
