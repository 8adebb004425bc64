"""How sets that share a list find each other without a task per list."""

import numpy as np
import pytest
import pyarrow as pa
from pyspark.sql import functions as F

from sparkworks.llm.common import likely_among
from sparkworks.llm.similar_sets import Lists, batch_entries, ties_within_lists


def test_a_batch_gives_each_list_once_and_ties_its_sets():
    base = np.unique(np.random.default_rng(5).integers(1, 1 << 63, 200).astype(np.uint64))
    sets = [base, base[1:], base[2:], np.unique(base * np.uint64(3))]
    names = np.array([40, 30, 20, 10], np.uint64)
    found, named = batch_entries(sets, names, Lists(90))
    own = {int(x) for s in sets for x in Lists(90)(s)}
    assert own <= set(found.tolist())
    ends = [x for x in found.tolist() if x not in own]
    assert len(found) == len(own) + len(ends)
    together = {frozenset(named[found == x].tolist()) for x in ends}
    assert together == {frozenset({40, 30}), frozenset({40, 20})}


def test_a_list_that_spans_batches_keeps_its_first_name():
    batch = lambda lists, names: pa.RecordBatch.from_arrays([pa.array(lists, pa.int64()), pa.array(names, pa.int64())], names=["list", "name"])
    batches = [batch([1, 2, 2], [5, 6, 7]), batch([], []), batch([2, 2], [8, 6]), batch([2, 3, 3], [9, 1, 2])]
    links = [tuple(r.values()) for b in ties_within_lists(iter(batches)) for r in b.to_pylist()]
    assert links == [(7, 6), (8, 6), (9, 6), (2, 1)]


def test_the_filter_keeps_every_wanted_row_and_few_others(spark):
    rows = spark.range(-5000, 20000).withColumn("text", F.lit("x"))
    wanted = spark.range(-50, 3000, 7)
    kept = likely_among(rows, "id", wanted)
    assert kept.columns == ["id", "text"]
    assert kept.join(wanted, "id").count() == wanted.count()
    assert kept.count() < 2 * wanted.count()
    assert likely_among(rows, "id", wanted.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_list(percent):
    """At every size, with as little overlap as the similarity allows; unlike sets
    share none, also where many blocks are empty."""
    lists, random = Lists(percent), np.random.default_rng(3)

    def draw(n):
        return random.integers(0, 1 << 63, n).astype(np.uint64)

    for small in range(1, 40):
        for large in range(small, small * 100 // percent + 1):
            both = min(small, -(-percent * (small + large) // (100 + percent)))
            for _ in range(5):
                pool = draw(small + large - both)
                a, b = np.unique(pool[:small]), np.unique(np.append(pool[:both], pool[small:]))
                assert len(np.intersect1d(lists(a), lists(b))), (small, large)
    entries = np.concatenate([np.unique(lists(np.unique(draw(n)))) for n in range(1, 300)])
    assert len(np.unique(entries)) == len(entries)
