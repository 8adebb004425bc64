import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from sparkworks.operators.cooccurrence import closest_items, shared_owners
from sparkworks.plans import reviews
from tests.conftest import assert_same_rows, duck_for


def test_similar_businesses_match_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(reviews.review_similar_businesses(spark, folder), duck_for(folder), reviews.REVIEW_SIMILAR_BUSINESSES_SQL)


def test_owner_with_many_items_is_split(spark):
    rng = random.Random(6)
    pairs = {("all", i) for i in range(300)} | {(f"o{rng.randrange(40)}", rng.randrange(300)) for _ in range(900)}
    df = spark.createDataFrame(list(pairs), "owner string, item int").repartition(4)
    items = defaultdict(set)
    for owner, item in pairs:
        items[owner].add(item)
    want = Counter(c for held in items.values() for c in combinations(sorted(held), 2))
    for block in (7, 1000):
        got = {(r["a"], r["b"]): r["n_shared"] for r in shared_owners(df, "item", "owner", block).collect()}
        assert got == want
    owners = Counter(item for _, item in pairs)
    best = defaultdict(list)
    for (a, b), n in want.items():
        for x, y in ((a, b), (b, a)):
            best[x].append((-n / (owners[a] + owners[b] - n), y))
    got = closest_items(df.union(df), "item", "owner", 3, block=50).groupBy("item").agg(F.sort_array(F.collect_list(F.struct("rank", "similar"))).alias("r"))
    assert {r["item"]: [x["similar"] for x in r["r"]] for r in got.collect()} == {x: [y for _, y in sorted(v)[:3]] for x, v in best.items()}
