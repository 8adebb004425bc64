"""A key that occurs with several texts loses none of their links."""

import random

from sparkworks.llm.similar_sets import near_duplicate_groups


def test_every_text_of_a_repeated_id_is_compared(spark):
    rng = random.Random(9)  # made-up prose
    one, other = (" ".join(f"w{rng.randrange(10_000)}" for _ in range(100)) for _ in range(2))
    rows = [(5, one), (5, other), (2, one + " more"), (3, other + " more"), (9, other), (4, "alone")]
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, "doc_id bigint, text string").coalesce(1)
        got = sorted((r["doc_id"], r["component_id"]) for r in near_duplicate_groups(docs).collect())
        assert got == [(2, 2), (3, 3), (4, 4), (5, 2), (5, 3), (9, 3)]
