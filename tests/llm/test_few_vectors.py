"""Small tables give every query all the neighbours there are, up to the wanted number."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkworks.llm import neighbours


@pytest.mark.parametrize("n", [2, 3, 5, 6, 8, 10])
def test_few_vectors_give_enough_neighbours(spark, n):
    vectors = np.random.default_rng(n).normal(size=(n, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = {r["query_id"]: r["n"] for r in neighbours.nearest(df, F.lit(True)).groupBy("query_id").agg(F.count("*").alias("n")).collect()}
    assert found == dict.fromkeys(range(n), min(5, n - 1))
