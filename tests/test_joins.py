from pyspark.sql import functions as F

from sparkworks.operators.joins import join_keyed


def test_common_key_is_spread_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = (spark.range(0, 300_000, 1, 12)
                .select(F.when(F.col("id") % 10 > 0, 7).otherwise(F.col("id")).alias("k"), F.md5(F.col("id").cast("string")).alias("v")))
        counts = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
        tasks = join_keyed(rows, counts, "k").groupBy(F.spark_partition_id().alias("task")).agg(
            F.max("v"), F.count(F.lit(1)).alias("rows"), F.count_if(F.col("n") == 270_000).alias("common")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(t["rows"] for t in tasks) == 300_000 and sum(t["common"] for t in tasks) == 270_000
    assert max(t["rows"] for t in tasks) < 60_000
