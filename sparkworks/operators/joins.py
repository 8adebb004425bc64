"""Joins in which one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkworks.session import fresh_dir


def join_keyed(rows: DataFrame, keyed: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined with ``keyed``, a table worked out per key with one row for each.

    A table that comes straight from a ``groupBy`` on the join's key has its rows placed by
    that grouping, which keeps Spark from splitting a common key of ``rows`` over
    several tasks. So the table is written to the shared folder first. Its size is then
    known: a small one is broadcast, and beside a large one adaptive execution
    splits the partitions of ``rows`` that common keys fill.
    """
    spark, path = rows.sparkSession, fresh_dir(rows.sparkSession, "per-key")
    keyed.write.parquet(path)
    return rows.join(spark.read.schema(keyed.schema).parquet(path), on, how)
