"""Global ordering helpers that stay distributed.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into one
task, and a window partitioned by a key moves each key's rows into one task.
These helpers avoid both: rows are range-partitioned on the order, which
spreads even a single huge key over many partitions; the work runs inside each
partition; and whatever crosses a partition boundary (a row count, a running
value) comes from one small row per partition. Those per-partition values are
applied through a join on the partition id. That table has exactly one row per
partition, a size known in advance, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkworks.session import fresh_dir


def _ranged(df: DataFrame, order: list, n: int) -> DataFrame:
    """Range-partitioned, sorted within partitions, tagged with the partition id
    (``_pid``) and a number that grows within it (``_mono``). The rows are written to
    the shared folder and read back, so every pass sees the same partitions, also
    after the loss of an executor, and no cached table is left behind."""
    spark = df.sparkSession
    tagged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id()))
    path = fresh_dir(spark, "ordered-rows")
    tagged.write.parquet(path)
    return spark.read.schema(tagged.schema).parquet(path)


def _per_partition(spark, rows: list[tuple], fields: list[T.StructField]) -> DataFrame:
    """A broadcast table of one row per partition (its size is the partition count)."""
    schema = T.StructType([T.StructField("_pid", T.IntegerType(), False), *fields])
    return F.broadcast(spark.createDataFrame(rows, schema))


def global_row_number(df: DataFrame, order: list, name: str = "row_number",
                      num_partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based ``name`` column numbering rows in ``order``.

    Each partition's size is counted (one row per partition reaches the
    driver); a row's number is its partition's offset plus its position inside
    the partition. Rows equal in every ordering column get consecutive numbers
    in an unspecified order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _ranged(df, order, n)
    sizes = sorted((r["_pid"], r["n"]) for r in
                   ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for pid, size in sizes:
        offsets.append((pid, running))
        running += size
    table = _per_partition(spark, offsets, [T.StructField("_off", T.LongType())])
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (ranged.join(table, "_pid", "left")
            .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + local + F.lit(1))
            .drop("_pid", "_mono", "_off"))


def _carry_over(spark, ranged: DataFrame, key: str, order: list[str], value: str, tail_agg,
                combine, start):
    """Walk the partitions in order and return, for each partition whose first
    key continues from earlier partitions, ``(pid, first_key, carried...)``.

    ``tail_agg`` aggregates ``value`` over each partition's rows of its last
    key. ``combine(state, partition_row, tail)`` folds that into the running
    state of a key that spans the partition; ``start(partition_row, tail)``
    begins the state for a new key.
    """
    position = F.struct(F.col(key), *[F.col(c) for c in order])  # sorts as the rows do, nulls first
    last_key = F.max_by(F.col(key), position)
    bounds = ranged.groupBy("_pid").agg(
        F.min_by(F.col(key), position).alias("first_key"), last_key.alias("last_key"),
        F.max_by(F.col(value), position).alias("last_value")).collect()
    tails = {r["_pid"]: r for r in (
        ranged.join(ranged.groupBy("_pid").agg(last_key.alias(key)), ["_pid", key])
        .groupBy("_pid").agg(tail_agg.alias("tail")).collect())}
    carried, run_key, state = [], None, None
    for r in sorted(bounds, key=lambda b: b["_pid"]):
        pid = r["_pid"]
        tail = tails[pid]["tail"] if pid in tails else None
        if run_key is not None and r["first_key"] == run_key:
            carried.append((pid, r["first_key"], *state))
        if r["first_key"] == r["last_key"] == run_key:
            state = combine(state, r, tail)
        else:
            run_key, state = r["last_key"], start(r, tail)
    return carried


def previous_within_key(df: DataFrame, key: str, order: list[str], value: str,
                        num_partitions: int | None = None) -> DataFrame:
    """``df`` plus, for each row in ``(key, *order)`` order, the previous row's
    ``value`` within the same key (``_prev``) and the largest ``value`` of all
    earlier rows of that key (``_prev_max``); both null on a key's first row.

    The window runs per range partition; a key that runs on from earlier
    partitions takes their last value and running maximum from the
    per-partition table.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    ranged = _ranged(df, sort_cols, n)
    w = Window.partitionBy("_pid", key).orderBy(*sort_cols)
    local = ranged.select(
        *df.columns, "_pid",
        F.lag(value).over(w).alias("_lprev"),
        F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_lmax"))

    def bigger(a, b):
        return b if a is None else a if b is None else max(a, b)

    carried = _carry_over(
        spark, ranged, key, order, value, F.max(value),
        combine=lambda st, r, tail: (r["last_value"], bigger(st[1], tail)),
        start=lambda r, tail: (r["last_value"], tail))
    vtype = df.schema[value].dataType
    table = _per_partition(spark, carried, [T.StructField("_first", df.schema[key].dataType),
                                            T.StructField("_cprev", vtype), T.StructField("_cmax", vtype)])
    joined = local.join(table, "_pid", "left")
    from_before = F.col("_first").isNotNull() & (F.col(key) == F.col("_first"))
    prev = F.when(from_before & F.col("_lprev").isNull(), F.col("_cprev")).otherwise(F.col("_lprev"))
    pmax = F.when(from_before, F.greatest(F.col("_lmax"), F.col("_cmax"))).otherwise(F.col("_lmax"))
    return joined.select(*df.columns, prev.alias("_prev"), pmax.alias("_prev_max"))


def running_sum_within_key(df: DataFrame, key: str, order: list[str], value: str,
                           num_partitions: int | None = None) -> DataFrame:
    """``df`` plus ``_cum``: the sum of ``value`` over the rows of the same key
    up to and including this one, in ``order``. Sums run per range partition;
    a key that runs on from earlier partitions adds their total for it from the
    per-partition table."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    ranged = _ranged(df, sort_cols, n)
    w = Window.partitionBy("_pid", key).orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select(*df.columns, "_pid", F.sum(value).over(w).alias("_lcum"))
    carried = _carry_over(
        spark, ranged, key, order, value, F.sum(value),
        combine=lambda st, r, tail: (st[0] + (tail or 0),),
        start=lambda r, tail: (tail or 0,))
    integral = isinstance(df.schema[value].dataType, T.IntegralType)
    table = _per_partition(spark, carried, [T.StructField("_first", df.schema[key].dataType),
                                            T.StructField("_carry", T.LongType() if integral else T.DoubleType())])
    joined = local.join(table, "_pid", "left")
    from_before = F.col("_first").isNotNull() & (F.col(key) == F.col("_first"))
    cum = F.when(from_before, F.col("_lcum") + F.col("_carry")).otherwise(F.col("_lcum"))
    return joined.select(*df.columns, cum.alias("_cum"))


def last_known_within_key(df: DataFrame, key: str, order: list[str], value: str,
                          num_partitions: int | None = None) -> DataFrame:
    """``df`` plus ``_last``: the ``value`` of the last row of the same key, up to and including
    this one in ``order`` (nulls first), that has one.

    The window runs per range partition; a key that runs on from earlier partitions
    takes the last value known there from the per-partition table."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    ranged = _ranged(df, sort_cols, n)
    w = Window.partitionBy("_pid", key).orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select(*df.columns, "_pid", F.last(value, ignorenulls=True).over(w).alias("_known"))
    position = F.struct(key, *order)
    ends = ranged.groupBy("_pid").agg(
        F.min(F.struct(key)).alias("first"), F.max(F.struct(key)).alias("last"),
        F.max_by(F.struct(key, value), F.when(F.col(value).isNotNull(), position)).alias("known")).collect()
    carried, run_key, state = [], None, None
    for r in sorted(ends, key=lambda e: e["_pid"]):
        if run_key is not None and r["first"][0] == run_key and state is not None:
            carried.append((r["_pid"], run_key, state))
        here = r["known"][1] if r["known"] is not None and r["known"][0] == r["last"][0] else None
        state = here if here is not None or r["last"][0] != run_key else state
        run_key = r["last"][0]
    table = _per_partition(spark, carried, [T.StructField("_first", df.schema[key].dataType),
                                            T.StructField("_carry", df.schema[value].dataType)])
    from_before = F.when(F.col(key) == F.col("_first"), F.col("_carry"))
    return local.join(table, "_pid", "left").select(*df.columns, F.coalesce("_known", from_before).alias("_last"))
