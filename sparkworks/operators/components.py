"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.joins import join_keyed
from sparkworks.session import fresh_dir


def _written(df: DataFrame) -> DataFrame:
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, "links")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def linked_groups(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(member, group_id, n_members)`` for everything that ``links`` joins to something
    else; ``group_id`` is the group's smallest member. Repeated links, links in both
    directions and links of a thing to itself change nothing; a null end links nothing.

    In every round each thing points its neighbours, then itself, to the smallest one it
    knows, so a long chain shrinks by a constant share a round. Rounds are written to the
    shared folder, which keeps plans short and lets a member with very many links be split.
    """
    ends = (F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    now = _written(links.where(F.col(a) != F.col(b)).select(*ends).distinct())
    while True:
        both = now.unionByName(now.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
        upward = _written(join_keyed(both.where("low > high"), least, "high")
                          .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
        least = upward.groupBy("high").agg(F.min("low").alias("least"))
        after = _written(join_keyed(upward, least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
                         .unionByName(least.select("high", F.col("least").alias("low"))).where("high <> low").distinct())
        if after.exceptAll(now).isEmpty() and now.exceptAll(after).isEmpty():
            break
        now = after
    members = now.select(F.col("high").alias("member"), F.col("low").alias("group_id")).unionByName(
        now.select(F.col("low").alias("member"), F.col("low").alias("group_id")).distinct())
    return join_keyed(members, members.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_members")), "group_id").select(
        "member", "group_id", "n_members")
