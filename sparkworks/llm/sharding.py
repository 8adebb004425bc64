"""Spreading documents over output shards of nearly equal size.

Equal texts must stay together, so they form atomic groups. The groups are
ordered by a hash of their text and cut into contiguous shards: the smallest
capacity with which the shards suffice is found by binary search, checking each
candidate greedily.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkworks.llm.common import stored
from sparkworks.session import ship_package
from sparkworks.sources.tables import read_table

#: Groups whose hashes share this many leading cells move together, so the driver
#: weighs at most so many sizes, whatever the corpus size.
CELLS = 1 << 16


def cut_minimax(sizes: list[int] | np.ndarray, shards: int) -> list[int]:
    """The shard of each of the ordered ``sizes``: contiguous, with the largest
    shard as small as possible. Within that capacity each cut lies as near as it can
    to an even share of what is left."""
    ends = np.concatenate([[0], np.cumsum(np.asarray(sizes, dtype=np.int64))])
    n, total = len(ends) - 1, int(ends[-1])
    if not n:
        return []
    reach = lambda start, capacity: int(np.searchsorted(ends, ends[start] + capacity, "right")) - 1

    def enough(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = reach(at, capacity)
        return at == n

    low, high = max(int(np.max(np.diff(ends))), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if enough(middle) else (middle + 1, high)
    latest_start = [n]  # from here on, 0, 1, 2... shards suffice
    for _ in range(shards - 1):
        latest_start.append(int(np.searchsorted(ends, ends[latest_start[-1]] - low, "left")))
    shard_of, start = np.empty(n, np.int64), 0
    for shard in range(shards):
        left = shards - shard
        even = ends[start] + (total - ends[start]) / left
        cut = int(np.searchsorted(ends, even))
        if cut > start and even - ends[cut - 1] < ends[min(cut, n)] - even:
            cut -= 1
        cut = min(max(cut, latest_start[left - 1], start), reach(start, low))
        shard_of[start:cut] = shard
        start = cut
    return shard_of.tolist()


def shard_texts(docs: DataFrame, shards: int = 8, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns in ``keep``), ``size`` (UTF-8 bytes and one), ``text_crc32``,
    ``shard`` and ``slot``, the row's place in its shard, without gaps from 0.

    Null and empty texts are equal, of size 1. Repeated rows get a slot each. The
    driver sees at most ``CELLS`` group sizes; slots come from a count per task, so
    no shard's rows ever meet in one task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    body = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    cell = F.pmod(F.xxhash64(body), F.lit(CELLS))
    size = (F.length(body) + 1).cast("bigint")
    cells = (docs.select(cell.alias("cell"), size.alias("size")).groupBy("cell").agg(F.sum("size").alias("size"))
             .toPandas().sort_values("cell"))
    shard_of = cut_minimax(cells["size"].to_numpy(), shards)
    plan = spark.createDataFrame(list(zip(cells["cell"].tolist(), shard_of)), "cell bigint, shard int")
    placed = (docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"),
                          size.alias("size"), F.crc32(body).alias("text_crc32"), cell.alias("cell"))
              .join(F.broadcast(plan), "cell").drop("cell"))  # at most CELLS rows

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(shards, np.int64)
        for batch in batches:
            shard = batch.column("shard").to_numpy()
            place = np.empty(len(shard), np.int64)
            for s in np.unique(shard):
                mine = shard == s
                place[mine] = seen[s] + np.arange(mine.sum())
                seen[s] += mine.sum()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place), pa.array(np.full(len(shard), task))],
                                             names=[*batch.schema.names, "place", "task"])

    numbered = stored(placed.mapInArrow(number, T.StructType([
        *placed.schema.fields, T.StructField("place", T.LongType()), T.StructField("task", T.LongType())])), "shards")
    counts = numbered.groupBy("shard", "task").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "task", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    return numbered.join(starts, ["shard", "task"]).select(
        "row", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, by bytes, with equal texts in one shard."""
    return shard_texts(read_table(spark, data_dir, "documents"), keep=["doc_id"]).select(
        F.col("row.doc_id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
