"""Document fingerprints that survive edits: context-triggered piecewise hashing.

A rolling hash over seven bytes decides where a piece ends, so an edit only
changes the pieces it touches. Only the first of equal windows ends a piece, so
repetition doesn't crowd out the rest of a text. Each piece contributes one symbol of 12 bits. The
piece length is doubled until at most 64 pieces remain; a fingerprint holds the
signatures at that length and the next three, so texts of different length or
regularity still have one in common. Likeness is one less the share of symbols to edit.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkworks.llm.common import map_texts
from sparkworks.session import ship_package
from sparkworks.sources.tables import read_table

WINDOW, MOST_PIECES, LEVELS = 7, 64, 4
_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+-"
_FACTORS = [pow(0x9E3779B1, 2 * i + 1, 1 << 32) | 1 for i in range(WINDOW)]


def _ends(data: np.ndarray) -> np.ndarray:
    """The rolling hash at each byte, for the window that ends there."""
    rolling = np.zeros(len(data), np.uint32)
    for back, factor in enumerate(_FACTORS[:len(data)]):
        rolling[back:] += (data[:len(data) - back] + np.uint32(1)) * np.uint32(factor)
    return rolling


def fingerprint(text: str) -> str:
    """``<length class>:<signature>:...``, with ``LEVELS`` signatures, each at twice the
    piece length of the one before."""
    raw = text.encode("utf-8", "surrogatepass")
    rolling = _ends(np.frombuffer(raw, np.uint8).astype(np.uint32))

    def cut_at(level: int) -> np.ndarray:
        cuts = np.flatnonzero(rolling < np.uint32(1 << 32 - level))
        return np.sort(cuts[np.unique(rolling[cuts], return_index=True)[1]])

    level = max(1, (len(raw) // MOST_PIECES).bit_length())
    cuts = cut_at(level)
    while level > 1 and len(cuts) < MOST_PIECES // 2 and len(finer := cut_at(level - 1)) < MOST_PIECES:
        level, cuts = level - 1, finer
    while len(cuts) >= MOST_PIECES and level < 31 - LEVELS:
        level, cuts = level + 1, cut_at(level + 1)
    return ":".join([str(level), *[_signature(raw, cuts[rolling[cuts] < np.uint32(1 << 32 - level - i)])
                                   for i in range(LEVELS)]])


def _signature(raw: bytes, cuts: np.ndarray) -> str:
    symbols, start = [], 0
    for end in [*(cuts + 1).tolist(), len(raw)]:
        if end > start:
            piece = zlib.crc32(raw[start:end])
            symbols.append(_SYMBOLS[piece >> 6 & 63] + _SYMBOLS[piece & 63])
        start = end
    return "".join(symbols)


def _edits(a: list[str], b: list[str]) -> int:
    """Edit distance, a column of the table at a time in the bits of one integer."""
    if not a:
        return len(b)
    places: dict[str, int] = {}
    for i, symbol in enumerate(a):
        places[symbol] = places.get(symbol, 0) | 1 << i
    every, top = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = every, 0, len(a)
    for symbol in b:
        same = places.get(symbol, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(level | up) & every, up & level
        distance += bool(rise & top) - bool(fall & top)
        rise = rise << 1 | 1
        up, down = (fall << 1 | ~(level | rise)) & every, rise & level
    return distance


def likeness(one: str, other: str) -> float:
    """0 (nothing in common) to 1 (equal) for two fingerprints, at the finest piece
    length that both hold; without one they can't be compared and give 0."""
    if one == other:
        return 1.0
    (level_a, *a), (level_b, *b) = one.split(":"), other.split(":")
    gap = int(level_b) - int(level_a)
    if abs(gap) >= LEVELS:
        return 0.0
    a, b = ([s[i:i + 2] for i in range(0, len(s), 2)] for s in (a[max(gap, 0)], b[max(-gap, 0)]))
    return 1 - _edits(a, b) / max(len(a), len(b), 1)


def fingerprint_texts(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns in ``keep``) and ``fingerprint``. Null and empty texts
    share one fingerprint; equal texts always do."""
    return map_texts(docs, text, keep or docs.columns,
                     T.StructType([T.StructField("fingerprint", T.StringType())]),
                     lambda: lambda texts: [[fingerprint(t) for t in texts]])


def _beside_next(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``text``, ``part`` and ``ahead``, partitioned by ``part`` and sorted by
    ``key`` within it. Parts are ranges of keys; each ends with a copy of the next
    one's first row, marked ``ahead`` (after the last part comes the first), so a
    task sees the successor of each of its rows, and each text moves once."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    firsts = (docs.select(key).repartitionByRange(parts, F.col(key)).groupBy(F.spark_partition_id().alias("part"))
              .agg(F.min(key).alias("first")).where(F.col("first").isNotNull()).collect())  # one row a partition
    starts = sorted({r["first"] for r in firsts})
    rows = [(k, i, (i - 1) % len(starts)) for i, k in enumerate(starts)]
    bounds = F.broadcast(spark.createDataFrame(rows, "bound bigint, own int, previous int"))
    sent = spark.sparkContext.broadcast(np.array(starts[1:], np.int64))
    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("part", T.IntegerType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()
            part = np.searchsorted(sent.value, keys, "right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part)], names=["key", "text", "part"])

    placed = docs.select(F.col(key).cast("bigint").alias("key"),
                         F.coalesce(F.col(text), F.lit("")).alias("text")).mapInArrow(place, schema)
    copies = F.when(F.col("previous").isNull(), F.array(F.struct("part", F.lit(False).alias("ahead")))).otherwise(
        F.array(F.struct("part", F.lit(False).alias("ahead")),
                F.struct(F.col("previous").alias("part"), F.lit(True).alias("ahead"))))
    return (placed.join(bounds, F.col("key") == F.col("bound"), "left")
            .select("key", "text", F.explode(copies).alias("to")).select("key", "text", "to.part", "to.ahead")
            .repartition("part").sortWithinPartitions("part", "ahead", "key", "text"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well fingerprints recognise an edited document. The last quarter of each
    text is replaced by the beginning of the next document's, by ascending id; the
    fingerprint's likeness to the edited text's should be high, and that to the
    next document's low. A null text is empty, a null id comes first."""
    pairs = _beside_next(read_table(spark, data_dir, "documents"), "doc_id", "text")
    ship_package(spark)
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for doc, text, part, ahead in zip(*[c.to_pylist() for c in batch.columns]):
                if last and last[2] == part and not last[3]:
                    before, own = last[1], last[4]
                    quarter = len(before) // 4
                    edited = before[:len(before) - quarter] + text[:quarter]
                    mark, following = fingerprint(edited), fingerprint(text)
                    out.append((last[0], len(before), hashlib.sha256(edited.encode()).hexdigest(), own, mark,
                                likeness(own, mark), likeness(own, following)))
                else:
                    following = None if ahead else fingerprint(text)
                last = (doc, text, part, ahead, following)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * 7, kinds)],
                                             names=names)

    return pairs.mapInArrow(compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                     "edited_fingerprint string, near_edited double, near_next double")
