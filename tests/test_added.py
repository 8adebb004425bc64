import pytest

from sparkworks.plans import files, logs, orders, reviews, screenings
from tests.conftest import assert_same_rows, duck_for

PAIRS = [(logs.log_action_counts, logs.LOG_ACTION_COUNTS_SQL),
         (orders.order_amount_by_product, orders.ORDER_AMOUNT_BY_PRODUCT_SQL),
         (reviews.review_rating_by_business, reviews.REVIEW_RATING_BY_BUSINESS_SQL),
         (files.text_duplicate_files, files.TEXT_DUPLICATE_FILES_SQL),
         (orders.order_late_messages, orders.ORDER_LATE_MESSAGES_SQL),
         (reviews.review_top_terms_by_rating, reviews.REVIEW_TOP_TERMS_BY_RATING_SQL),
         (screenings.screening_outcome_profile, screenings.SCREENING_OUTCOME_PROFILE_SQL)]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_sql(spark, sf_dir, odd_dir, query, sql):
    for d in (sf_dir, odd_dir):
        assert_same_rows(query(spark, d), duck_for(d), sql)


def test_duplicates_small_case(spark):
    df = spark.createDataFrame([("a", b"x"), ("b", b"x"), ("c", b"y"), ("d", b"x"), ("e", b"")],
                               "path string, content binary")
    got = sorted((r.path, r.n_copies) for r in files.duplicate_contents(df).collect())
    assert got == [("a", 3), ("b", 3), ("d", 3)]
