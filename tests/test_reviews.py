import pytest
from pyspark.sql import functions as F

from sparkworks.operators import stats
from sparkworks.plans import reviews as rv
from tests.conftest import assert_same_rows, duck_for

PAIRS = [
    ("review_typed", "REVIEW_TYPED_SQL"),
    ("review_calendar_features", "REVIEW_CALENDAR_FEATURES_SQL"),
    ("review_part_of_day_index", "REVIEW_PART_OF_DAY_INDEX_SQL"),
    ("review_fill_values", "REVIEW_FILL_VALUES_SQL"),
    ("review_prepare", "REVIEW_PREPARE_SQL"),
    ("review_cleaning_counts", "REVIEW_CLEANING_COUNTS_SQL"),
    ("review_class_counts", "REVIEW_CLASS_COUNTS_SQL"),
    ("review_null_profile", "REVIEW_NULL_PROFILE_SQL"),
    ("review_feature_correlation", "REVIEW_FEATURE_CORRELATION_SQL"),
    ("review_pair_correlation", "REVIEW_PAIR_CORRELATION_SQL"),
    ("review_tokens", "REVIEW_TOKENS_SQL"),
    ("review_term_counts", "REVIEW_TERM_COUNTS_SQL"),
    ("review_document_frequency", "REVIEW_DOCUMENT_FREQUENCY_SQL"),
    ("review_tfidf", "REVIEW_TFIDF_SQL"),
    ("review_csv_roundtrip", "REVIEW_CSV_ROUNDTRIP_SQL"),
]


@pytest.mark.parametrize("query,sql", PAIRS)
def test_query_matches_sql(spark, sf_dir, odd_dir, query, sql):
    for d in (sf_dir, odd_dir):
        assert_same_rows(getattr(rv, query)(spark, d), duck_for(d), getattr(rv, sql))


def test_integer_rule_and_medians(spark):
    from sparkworks.functions.parsing import parse_int_truncated
    df = spark.createDataFrame([("4.0",), ("-1.9",), ("x",), ("99999999999",), (" 4",), ("1e2",), ("",), (None,)],
                               "t string")
    assert [r[0] for r in df.select(parse_int_truncated("t")).collect()] == [4, -1, None, None, 4, 100, None, None]
    nums = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "v int")
    assert stats.lower_medians(nums, ["v"]).first()["fill_value"] == 2
    empty = spark.createDataFrame([(None,)], "v int")
    assert stats.lower_medians(empty, ["v"]).first()["fill_value"] is None


def test_approx_medians_rank_error(spark, sf_dir):
    feats = rv.calendar_features(rv.type_reviews(spark.read.parquet(f"{sf_dir}/reviews_raw.parquet")))
    meds = {r["column_name"]: r["median"] for r in rv.review_column_medians(spark, sf_dir).collect()}
    for c in rv.FILL_COLUMNS:
        vals = [r[0] for r in feats.select(c).where(F.col(c).isNotNull()).collect()]
        n = len(vals)
        m = meds[c]
        assert m in vals
        assert sum(v <= m for v in vals) >= 0.49 * n and sum(v >= m for v in vals) >= 0.49 * n


def test_prepared_csv_reads_back(spark, sf_dir, tmp_path):
    out = str(tmp_path / "prep")
    prepared = rv.review_prepare(spark, sf_dir, out)
    back = rv.read_export(spark, f"{out}/csv", header=True, schema=prepared.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, prepared.collect()))
    nulls = prepared.select([F.count_if(F.col(c).isNull()) for c in prepared.columns]).first()
    assert sum(nulls) == 0


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0)], "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.corr for r in stats.pearson_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("c", "c")] is None and got[("a", "c")] is None
    assert got[("a", "b")] == pytest.approx(got[("b", "a")]) and -1 <= got[("a", "b")] <= 1


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    # Made-up review rows with nulls, empty and blank text, quotes, commas and line breaks.
    rows = [("a", None, "", " x ", 'q "z", y\nline2\r\nl3', "\r", "ü", "#c", '"'),
            ("a", None, "", " x ", 'q "z", y\nline2\r\nl3', "\r", "ü", "#c", '"'),
            ("b", "", None, "x\ry", "\r\n", "a,b", " ", "\\N", None)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in rv.RAW_COLUMNS))
    rv.write_export_csv(df, str(tmp_path / "csv"))
    back = rv.read_export(spark, str(tmp_path / "csv"))
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_running_sum_spread_over_partitions(spark):
    import random

    from pyspark.sql import Window

    from sparkworks.operators.ordering import running_sum_within_key

    rng = random.Random(9)
    rows = [("hot" if i % 3 else f"k{i % 7}", i, rng.randint(1, 5)) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, v int, n int")
    got = running_sum_within_key(df, "k", ["v"], "n", num_partitions=7)
    w = Window.partitionBy("k").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "v", "n", F.sum("n").over(w).alias("_cum"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
