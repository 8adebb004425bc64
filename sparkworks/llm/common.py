"""What the corpus operators share.

Operators that run Python in tasks carry the caller's columns in one struct,
``row``, beside their own results, so a column of the input can have any name
without clashing with a result.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkworks.session import fresh_dir, ship_package

#: White space as the word and line rules here know it.
BLANKS = " \t\n\x0b\x0c\r"

#: Distinct strings that a worker remembers results for before it starts anew.
CACHE_ENTRIES = 400_000
#: The same for words, of which rare ones are quickly worked out again: some 25 MB.
CACHED_WORDS = 100_000

#: Size of the bit map in ``likely_among``: 8 MB.
FILTER_BITS = 1 << 26


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under the shared root and read back.

    Used where several later steps read the same intermediate rows: they are
    computed once, every reader sees the same rows, and the loss of an executor
    costs a read instead of a recomputation. The folder stays, since the
    returned frame reads it lazily.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sample_by_key(docs: DataFrame, key: str, rows: int, among: DataFrame | None = None) -> DataFrame:
    """At most ``rows`` rows of ``docs``, chosen by a hash of ``key`` (from the keys of
    ``among``, if given). Only keys are sorted; the chosen ones, at most ``rows``, are
    broadcast, so no other text moves. Null keys are never chosen."""
    keys = (docs if among is None else among).select(key).where(F.col(key).isNotNull())
    few = keys.orderBy(F.xxhash64(F.lit(7), F.col(key)), F.col(key)).limit(rows).distinct()
    return docs.join(F.broadcast(few), key, "left_semi").limit(rows)


def likely_among(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not in ``wanted``, to spare a
    join from moving them. None that is wanted gets lost.

    Hashed values set bits of a map that is broadcast, and that has at most ``FILTER_BITS``
    bits however many values there are; the fuller it is, the more other rows stay.
    """
    place = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)) + 1
    bits = wanted.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "_bucket")
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns))


def give_back_memory() -> None:
    """Return what Arrow and the C library keep for later use to the system."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc only
        trim(0)


def giving_back(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run``, for ``mapInArrow``, giving memory back when a task ends. Python workers stay
    for later tasks, and would keep it beside what the steps between need."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        give_back_memory()

    return task


def map_texts(docs: DataFrame, text: str, keep: list[str], results: T.StructType,
              work: Callable[[], Callable[..., list[list]]], beside: tuple[str, ...] = ()) -> DataFrame:
    """``row`` (the columns in ``keep``) and ``results`` for every row of ``docs``.

    ``work`` is called once per task and returns a function from the texts of a
    batch (null read as empty), and the values of the columns in ``beside``, to
    one list of values per result field.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
                       *[F.col(f"`{c}`") for c in beside])
    fields = [(f.name, _ARROW[f.dataType.simpleString()]) for f in results.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = work()
        for batch in batches:
            columns = each(*[c.to_pylist() for c in batch.columns[1:]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(v, kind) for v, (_, kind) in zip(columns, fields)]],
                names=["row", *[name for name, _ in fields]])

    return rows.mapInArrow(giving_back(run), T.StructType([rows.schema["row"], *results.fields]))


_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
          "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64())}


class Remembered(dict):
    """A dictionary that computes missing values with ``make`` and keeps at most
    ``entries`` of them; call ``trim`` between texts."""

    def __init__(self, make: Callable, entries: int = CACHE_ENTRIES):
        super().__init__()
        self.make, self.entries = make, entries

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value

    def trim(self) -> None:
        if len(self) > self.entries:
            self.clear()
