"""How often two items belong to the same owner, and each item's closest others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.operators.joins import join_keyed
from sparkworks.session import fresh_dir


def shared_owners(pairs: DataFrame, item: str, owner: str, block: int = 1000) -> DataFrame:
    """``(a, b, n_shared)`` with ``a < b`` for all items that share an owner; ``pairs`` are distinct.

    An owner's items are dealt to blocks of about ``block``, and each pair of blocks is
    worked on by itself, so an owner with very many items is spread over many tasks
    and none pairs more than ``2 * block`` items. Counts are added up inside each task first.
    """
    sizes = pairs.groupBy(owner).agg(F.expr(f"1 + count(1) div {block}").alias("_blocks"))
    own = F.pmod(F.xxhash64(item), F.col("_blocks"))
    dealt = join_keyed(pairs, sizes, owner).select(
        F.col(owner).alias("owner"), F.col(item).alias("item"), own.alias("own"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)).alias("other")).select(
        "owner", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "item", "own")
    left = dealt.select("owner", "i", "j", F.col("item").alias("a"), F.col("own").alias("_a"))
    right = dealt.select("owner", "i", "j", F.col("item").alias("b"), F.col("own").alias("_b"))
    once = (F.col("a") < F.col("b")) & ((F.col("i") == F.col("j")) | (F.col("_a") != F.col("_b")))
    return left.join(right, ["owner", "i", "j"]).where(once).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_shared"))


def closest_items(pairs: DataFrame, item: str, owner: str, k: int = 10, block: int = 1000) -> DataFrame:
    """``(item, rank, similar, n_shared, similarity)``: the ``k`` others of each item with the highest share of
    common owners among all owners of the two, ties to the smaller one. Repeated pairs count once,
    pairs without an owner or item not at all.

    Only the best ``k`` of each task reach the final ranking of an item.
    """
    spark, path = pairs.sparkSession, fresh_dir(pairs.sparkSession, "item-owners")
    pairs.select(item, owner).dropna().distinct().write.parquet(path)
    pairs = spark.read.parquet(path)
    owners = pairs.groupBy(item).agg(F.count(F.lit(1)).alias("n"))
    shared = shared_owners(pairs, item, owner, block)
    for side in ("a", "b"):
        shared = join_keyed(shared, owners.select(F.col(item).alias(side), F.col("n").alias(f"n_{side}")), side)
    shared = shared.select("a", "b", "n_shared", (F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))).alias("similarity"))
    both = shared.select(F.explode(F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("similar")),
                                           F.struct(F.col("b").alias("item"), F.col("a").alias("similar")))).alias("_p"),
                         "n_shared", "similarity").select("_p.*", "n_shared", "similarity")
    best = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("similarity"), "similar"))
    return both.withColumn("rank", best).where(F.col("rank") <= k).select("item", "rank", "similar", "n_shared", "similarity")
