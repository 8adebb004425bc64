"""Numbering and running values over range partitions."""

from pyspark.sql import functions as F

from sparkworks.operators.ordering import global_row_number, previous_within_key, running_sum_within_key


def _rows(spark):
    """One key holds most rows, so it spans several partitions."""
    return spark.range(600).select((F.when(F.col("id") < 500, 1).otherwise(F.col("id") % 7)).alias("k"), F.col("id").alias("v"))


def test_orders_hold_over_partitions_and_nothing_stays_cached(spark):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    want = sorted((r.k, r.v) for r in _rows(spark).collect())
    numbered = global_row_number(_rows(spark), [F.col("k"), F.col("v")], num_partitions=5).orderBy("row_number").collect()
    assert [(r.k, r.v) for r in numbered] == want
    assert [r.row_number for r in numbered] == list(range(1, 601))
    previous = {(r.k, r.v): r._prev for r in previous_within_key(_rows(spark), "k", ["v"], "v", 5).collect()}
    sums = {(r.k, r.v): r._cum for r in running_sum_within_key(_rows(spark), "k", ["v"], "v", 5).collect()}
    key, last, total = None, None, 0
    for k, v in want:
        if k != key:
            key, last, total = k, None, 0
        total += v
        assert previous[k, v] == last and sums[k, v] == total
        last = v
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
