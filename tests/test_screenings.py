import pytest

from sparkworks.plans import screenings as sc
from tests.conftest import assert_same_rows, duck_for

PAIRS = [("screening_typed", "SCREENING_TYPED_SQL"), ("screening_class_counts", "SCREENING_CLASS_COUNTS_SQL"),
         ("screening_null_profile", "SCREENING_NULL_PROFILE_SQL"), ("screening_split", "SCREENING_SPLIT_SQL"),
         ("screening_centered_features", "SCREENING_CENTERED_FEATURES_SQL"),
         ("screening_unit_norm_features", "SCREENING_UNIT_NORM_FEATURES_SQL"),
         ("screening_correlation_matrix", "SCREENING_CORRELATION_MATRIX_SQL")]


@pytest.mark.parametrize("query,sql", PAIRS)
def test_query_matches_sql(spark, sf_dir, odd_dir, query, sql):
    for d in (sf_dir, odd_dir):
        assert_same_rows(getattr(sc, query)(spark, d), duck_for(d), getattr(sc, sql))


def test_split_is_stable_and_balanced(spark, sf_dir):
    a = sc.screening_split(spark, sf_dir)
    b = sc.screening_split(spark, sf_dir).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    rows = a.collect()
    share = sum(r.part == "train" for r in rows) / len(rows)
    assert len(rows) >= 1000 and 0.75 <= share <= 0.85


@pytest.fixture
def screenings_file(spark, sf_dir, tmp_path):
    path = str(tmp_path / "screenings")
    spark.read.parquet(f"{sf_dir}/screenings.parquet").select("screening_id", *sc.MEASUREMENTS, "outcome").write.option(
        "header", "true").option("escape", '"').csv(path)
    return path


def test_classifier_comparison(spark, sf_dir, screenings_file):
    out = sc.compare_classifiers_on_file(spark, screenings_file).collect()
    assert len(out) == 6 and all(0 <= r.accuracy <= 1 for r in out)
    usable = sc.usable(sc.type_screenings(spark.read.parquet(f"{sf_dir}/screenings.parquet")))
    test = usable.where("part = 'test'")
    top = test.groupBy("outcome").count().orderBy("count", ascending=False).first()["count"] / test.count()
    assert max(r.accuracy for r in out) > top
    again = sc.compare_classifiers(usable.repartition(5, "age")).collect()  # other order, other partitions
    assert sorted(map(tuple, out)) == sorted(map(tuple, again))


def test_risk_scores(spark, screenings_file):
    typed = sc.type_screenings(sc.read_screenings_csv(spark, screenings_file))
    risks = {r["screening_id"]: r for r in sc.risk_scores_of_file(spark, screenings_file).collect()}
    assert len(risks) == typed.dropna(subset=sc.MEASUREMENTS).count()
    assert all(0 <= r["risk"] <= 1 for r in risks.values())
    test = [risks[r["screening_id"]] for r in sc.usable(typed).where("part = 'test'").collect()]
    ill, well = ([r["risk"] for r in test if r["outcome"] == o] for o in "10")
    assert abs(sum(r["risk"] for r in test) / len(test) - len(ill) / len(test)) < 0.06
    assert sum(a > b for a in ill for b in well) > 0.65 * len(ill) * len(well)
    few = typed.where("outcome = '1'")
    assert {r["risk"] for r in sc.risk_scores(few).collect()} == {1.0}
    assert sc.risk_scores(typed.where("false")).count() == 0
