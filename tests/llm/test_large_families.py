"""Families of sets that unlike texts were chained into are taken apart, without parting similar texts."""

import numpy as np

from sparkworks.llm import similar_sets
from sparkworks.llm.similar_sets import Shingler, rarest_shingles, split_large_families


def test_a_large_family_is_split_between_unlike_texts(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK_SHINGLES", 2000)
    common = " ".join(f"menu{i}" for i in range(20))  # words are made up for the test
    texts = []
    for one in range(15):
        body = " ".join(f"w{one}x{i}" for i in range(100))
        texts += [f"{common} {body}", f"{common} {body} end"]
    sets = [Shingler(5)(t) for t in texts]
    members = spark.createDataFrame([(i, int(similar_sets._mix(s).sum().astype(np.int64)), len(s), 0) for i, s in enumerate(sets)],
                                    "first long, d1 long, n long, family long")
    split = split_large_families(members, spark.createDataFrame(list(enumerate(texts)), "first long, text string"), 5, 80)
    family = {r["first"]: r["family"] for r in split.collect()}
    assert len(family) == len(texts)
    assert all(family[i] == family[i + 1] for i in range(0, len(texts), 2))
    assert len(set(family.values())) == len(texts) // 2


def test_similar_sets_share_one_of_their_rarest_shingles():
    """With as little overlap as the similarity allows, and counts that say nothing about rarity."""
    random = np.random.default_rng(4)
    counts = random.integers(2, 6, similar_sets.COUNTERS).astype(np.uint8)
    for small in range(1, 60):
        for large in range(small, small * 100 // 80 + 1):
            both = min(small, -(-80 * (small + large) // 180))
            pool = random.integers(0, 1 << 63, small + large - both).astype(np.uint64) * np.uint64(2)
            a, b = np.unique(pool[:small]), np.unique(np.append(pool[:both], pool[small:]))
            assert len(np.intersect1d(rarest_shingles(a, counts, 80), rarest_shingles(b, counts, 80))), (small, large)
