"""Vectors of odd lengths, and how much of the index clustered ones need. Vectors are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from sparkworks.llm import neighbours


def table(spark, vectors):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")


def test_one_shorter_vector_does_not_replace_the_others(spark):
    vectors = np.random.default_rng(1).normal(size=(200, 6)).tolist()
    for odd in (0, 57, 123):
        shorter = [v[:3] if i == odd else v for i, v in enumerate(vectors)]
        found = neighbours.nearest(table(spark, shorter), F.col("vec_id") % 20 == 1).collect()
        assert len(found) == 50 and all(r["vec_id"] != odd for r in found)


def test_vectors_of_one_component(spark):
    found = neighbours.nearest(table(spark, [[3], [-1], [2], [-5], [7]]), F.col("vec_id") < 2, k=2).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 2, 1.0), (0, 2, 4, 1.0), (1, 1, 3, 1.0), (1, 2, 0, -1.0)]


def test_clustered_vectors_need_few_cells(spark):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(60, 16)), 50, axis=0) + rng.normal(size=(3000, 16)) * 0.1
    units = neighbours._units(vectors)
    index = neighbours.MultiIndex(neighbours._centroids(units[:, :8], 64), neighbours._centroids(units[:, 8:], 64))
    assert neighbours.share_to_visit(index, units, 5, 0.95) < 0.1
    likeness = units @ units.T
    np.fill_diagonal(likeness, -2)
    want = {(q, int(i)) for q in range(0, 3000, 50) for i in np.argsort(-likeness[q])[:5]}
    found = neighbours.nearest(table(spark, vectors), F.col("vec_id") % 50 == 0).collect()
    assert len(want & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(want)
