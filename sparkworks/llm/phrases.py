"""Phrases whose words occur together more often than by chance.

Items (words, later phrases) get ids by falling frequency, so common ones have small
ids. A phrase one word longer is a pair of overlapping items, that is a cell of a
matrix addressed by two ids. The matrix is cut into square tiles. Tasks count the
cells of a tile with ``bincount`` where it is well filled and as sorted coordinates
where it is not. The counted cells are dealt by hash into parts and added up across
tasks, so a task hands on a row for each part however many tiles there are. Frequent
cells are the items of the next length, get ids by frequency in turn, and so on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.llm.common import Remembered, stored
from sparkworks.session import ship_package
from sparkworks.sources.tables import read_table

U = np.uint64
#: Ids along each side of a tile.
SIDE = 512
#: A tile is counted densely from this many pairs on.
DENSE = SIDE * SIDE // 16
#: Pairs that a task counts before it hands them on, and words that it names at once.
HELD, NAMED = 750_000, 100_000
#: Cells that are collected before those of one address are added up.
COLLECTED = 1_000_000
#: Most frequent items that get an id. Rarer ones are counted by hash instead.
DICTIONARY = 1 << 20
#: Bits of the map that tells frequent items without an id from rare ones.
MAP_BITS = 1 << 26

_SEPARATORS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"......... ")


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """64-bit name of a pair of named items."""
    x = left * U(0x9E3779B97F4A7C15) ^ (right + U(0xC2B2AE3D27D4EB4F))
    x = (x ^ (x >> U(32))) * U(0xFF51AFD7ED558CCD)
    return x ^ (x >> U(29))


def _tokens(text: str | None) -> list[bytes]:
    """Words in lower case (ASCII), with ``.`` where a piece ends."""
    return (text or "").encode().lower().translate(_SEPARATORS).replace(b".", b" . ").split()


def word_key(lang: bytes, word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, xxhash.xxh64_intdigest(lang))


class Ids:
    """Ids by falling frequency for the most frequent items; the others that may be
    frequent are told by a map of bits, which has one size however many they are."""

    def __init__(self, items: DataFrame, size: int):
        top = [r[0] for r in items.orderBy(F.desc("n"), "key").limit(size).select("key").collect()]
        self.by_id = np.array(top, np.int64).view(U)
        self.order = np.argsort(self.by_id)
        self.keys = self.by_id[self.order]
        self.bits = None
        if len(top) == size:
            place = F.col("key").bitwiseAND(F.lit(MAP_BITS - 1)) + 1
            self.bits = np.zeros(MAP_BITS // 8, np.uint8)
            for r in items.groupBy(F.bitmap_bucket_number(place).alias("b")).agg(
                    F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toLocalIterator():
                self.bits[(r["b"] - 1) * len(r["bits"]):r["b"] * len(r["bits"])] = np.frombuffer(r["bits"], np.uint8)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Ids of named items; -1 for a rare one, -2 for one that has none but may be frequent."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        found = np.where(self.keys[at] == keys, self.order[at], -1)
        if self.bits is not None:
            place = (keys & U(MAP_BITS - 1)).astype(np.int64)
            found[(found < 0) & (keys != 0) & (self.bits[place >> 3] >> (place & 7) & 1 == 1)] = -2
        return found


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of words by language; a null word has those of all words."""
    counts, kinds = {}, 0

    def rows():
        for lang, found in counts.items():
            found.pop(b".", None)
            words = list(found)
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * (len(words) + 1), "phrase": [*map(bytes.decode, words), None],
                "key": np.array([word_key(lang.encode(), w) for w in words] + [0], U).view(np.int64),
                "n": [*found.values(), sum(found.values())]})

    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            found = counts.setdefault(lang, Counter())
            before = len(found)
            found.update(_tokens(text))
            kinds += len(found) - before
            if kinds > NAMED:
                yield from rows()
                counts, kinds = {}, 0
    yield from rows()


def _cells(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Addresses of the different pairs of ids, the left id in the upper half, and how
    often each occurs."""
    tile = (left // SIDE << 32) | right // SIDE
    order = np.argsort(tile)
    left, right, tile = left[order], right[order], tile[order]
    starts = np.flatnonzero(np.append(True, tile[1:] != tile[:-1])) if len(tile) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(tile)))
    full, found = sizes >= DENSE, []
    for start, size in zip(starts[full], sizes[full]):
        row, column = left[start] // SIDE * SIDE, right[start] // SIDE * SIDE
        here = slice(start, start + size)
        dense = np.bincount((left[here] - row) * SIDE + right[here] - column, minlength=SIDE * SIDE)
        at = np.flatnonzero(dense)
        found.append(((row + at // SIDE << 32) | (column + at % SIDE), dense[at]))
    thin = ~np.repeat(full, sizes)
    found.append(np.unique((left[thin] << 32) | right[thin], return_counts=True))
    cells, counts = zip(*found)
    return np.concatenate(cells), np.concatenate(counts)


_COUNTED = "part int, cells binary, counts binary, left bigint, right bigint, n bigint"
_COUNTED_ARROW = pa.schema([("part", pa.int32()), ("cells", pa.binary()), ("counts", pa.binary()),
                            ("left", pa.int64()), ("right", pa.int64()), ("n", pa.int64())])


def _dealt(cells: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """A row for each part that has cells. An address always goes to the same part."""
    part = (_pair_key(cells.view(U), cells.view(U)) % U(parts)).astype(np.int32)
    order = np.argsort(part)
    part, cells, counts = part[order], cells[order], counts[order].astype(np.uint32)
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, np.int64)
    ends = np.append(starts[1:], len(part))
    return pa.RecordBatch.from_arrays(
        [pa.array(part[starts]), *[pa.array([x[i:j].tobytes() for i, j in zip(starts, ends)], pa.binary()) for x in (cells, counts)],
         *[pa.nulls(len(starts), pa.int64())] * 3], schema=_COUNTED_ARROW)


def _count_pairs(levels: list[Ids], parts: int):
    """Counts pairs of adjacent items of the last level. Cells are dealt into ``parts``;
    pairs with an item that has no id go on by name."""

    def counted(pairs: list[np.ndarray], rest: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield _dealt(*_cells(*np.concatenate(pairs, axis=1)), parts)
        rest = np.concatenate(rest, axis=1)
        if rest.shape[1]:
            found, counts = np.unique(rest, axis=1, return_counts=True)
            ends = found.view(np.int64)
            none = pa.nulls(len(counts))
            yield pa.RecordBatch.from_arrays(
                [none.cast(t) for t in _COUNTED_ARROW.types[:3]] + [pa.array(ends[0]), pa.array(ends[1]), pa.array(counts)],
                schema=_COUNTED_ARROW)

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Names of the words of some texts at a time; 0 ends a piece."""
        hashes, keys, held = {}, [], 0
        for batch in batches:
            for lang, text in zip(*batch.columns):
                lang = lang.as_py()
                if lang not in hashes:
                    seed = xxhash.xxh64_intdigest(lang.encode())
                    hashes[lang] = Remembered(lambda word, seed=seed: xxhash.xxh64_intdigest(word, seed), NAMED)
                known = hashes[lang]
                known[b"."] = 0
                words = _tokens(text.as_py())
                keys += [np.fromiter(map(known.__getitem__, words), U, len(words)), np.zeros(1, U)]
                known.trim()
                held += len(words)
                if held > NAMED:
                    yield np.concatenate(keys)
                    keys, held = [], 0
        if keys:
            yield np.concatenate(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, rest, held = [], [], 0
        for now in words_of(batches):
            for level in levels:
                ids = level(now)
                both = (ids[:-1] != -1) & (ids[1:] != -1)
                before, now = now, np.where(both, _pair_key(now[:-1], now[1:]), U(0))
                if not len(now):
                    break
            known = both & (ids[:-1] >= 0) & (ids[1:] >= 0)
            pairs.append(np.stack([ids[:-1][known], ids[1:][known]]))
            rest.append(np.stack([before[:-1][both & ~known], before[1:][both & ~known]]))
            held += int(both.sum())
            if held > HELD:
                yield from counted(pairs, rest)
                pairs, rest, held = [], [], 0
        if pairs:
            yield from counted(pairs, rest)

    return run


_NAMED_PAIRS = "left bigint, right bigint, n bigint, key bigint"


def _named_pairs(left: np.ndarray, right: np.ndarray, n) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(n), pa.array(_pair_key(left, right).view(np.int64))],
        names=["left", "right", "n", "key"])


def _frequent_cells(by_id: np.ndarray, min_count: int):
    """Adds up the cells of each part, whose rows come one after the other, and names
    those that occur at least ``min_count`` times. A task holds the different cells of one part."""

    def total(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        cells, counts = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(cells)
        cells = cells[order]
        first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
        return cells[first], np.add.reduceat(counts[order], first)

    def frequent(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        cells, counts = total(held)
        often = counts >= min_count
        cells = cells[often]
        return _named_pairs(by_id[cells >> 32], by_id[cells & 0xFFFFFFFF], counts[often])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, size, most = None, [], 0, COLLECTED
        for batch in batches:
            for part, cells, counts in zip(*batch.columns[:3]):
                if part.as_py() != now:
                    if held:
                        yield frequent(held)
                    now, held, size, most = part.as_py(), [], 0, COLLECTED
                held.append((np.frombuffer(cells.as_py(), np.int64), np.frombuffer(counts.as_py(), np.uint32).astype(np.int64)))
                size += len(held[-1][0])
                if size > most:
                    held = [total(held)]
                    size = len(held[0][0])
                    most = max(COLLECTED, 2 * size)
        if held:
            yield frequent(held)

    return run


def _frequent_pairs(docs: DataFrame, levels: list[Ids], min_count: int) -> DataFrame:
    """``left``, ``right`` (names of items of the last level), ``key`` and ``n`` of all
    pairs that occur at least ``min_count`` times."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = stored(docs.mapInArrow(_count_pairs(levels, parts), _COUNTED), "phrase-cells")
    cells = (counted.where("part IS NOT NULL").select("part", "cells", "counts").repartition("part").sortWithinPartitions("part")
             .mapInArrow(_frequent_cells(levels[-1].by_id, min_count), _NAMED_PAIRS))
    hashed = (counted.where("part IS NULL").groupBy("left", "right").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= min_count))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _named_pairs(*(batch.column(i).to_numpy().view(U) for i in (0, 1)), batch.column(2))

    return cells.unionByName(hashed.mapInArrow(name, _NAMED_PAIRS))


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = 5,
                     min_count: int = 100, dictionary: int = DICTIONARY) -> DataFrame:
    """``lang``, ``phrase``, ``words`` (how many) and ``n`` for every word and phrase that
    occurs at least ``min_count`` times in a language, and the number of all words of
    the language under a null phrase.

    Letters A to Z count as lower case. Phrases do not cross ``. , ; : ! ?`` or the end of a
    line. A null text is empty, a null language is ``und``, and repeated rows count
    again. At most ``dictionary`` items of a length have an id; it changes no result.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    words = (rows.mapInArrow(_count_words, "lang string, phrase string, key bigint, n bigint")
             .groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n"))
             .where((F.col("n") >= min_count) | F.col("phrase").isNull()))
    items = stored(words.select("lang", "phrase", F.lit(1).alias("words"), "key", "n"), "frequent-words")
    found, levels = [items], []
    items = items.where("phrase IS NOT NULL")
    for length in range(2, max_words + 1):
        levels.append(Ids(items, dictionary))
        if not len(levels[-1].keys):
            break
        named = items.select("lang", "phrase", "key")
        items = stored(
            _frequent_pairs(rows, levels, min_count)
            .join(named.select("lang", F.col("phrase").alias("_head"), F.col("key").alias("left")), "left")
            .join(named.select(F.substring_index("phrase", " ", -1).alias("_last"), F.col("key").alias("right")), "right")
            .select("lang", F.concat_ws(" ", "_head", "_last").alias("phrase"), F.lit(length).alias("words"), "key", "n"),
            "frequent-phrases")
        found.append(items)
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.drop("key")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = 5, min_count: int = 100,
                 top: int = 2000, dictionary: int = DICTIONARY) -> DataFrame:
    """The ``top`` phrases of each language by ``score``, with their ``rank``.

    A phrase is cut in two where the parts go together worst: ``1000 * a * n / (l * r)``, rounded
    down, is least, with ``a`` the occurrences of the phrase, ``l`` and ``r`` those of its parts and ``n``
    all words of the language. The first such cut counts. A phrase that only occurs inside
    one longer phrase is left out. Ties go to the more frequent phrase, then to the
    first in byte order.
    """
    known = frequent_phrases(docs, text, lang, max_words, min_count, dictionary)
    totals = known.where("phrase IS NULL").select("lang", F.col("n").alias("total"))
    counts = known.where("phrase IS NOT NULL")
    phrases = counts.where("words > 1").withColumn("parts", F.split("phrase", " "))
    inside = phrases.where("words > 2").select("lang", "n", F.explode(F.array(
        F.expr("array_join(slice(parts, 1, words - 1), ' ')"),
        F.expr("array_join(slice(parts, 2, words - 1), ' ')"))).alias("phrase"))
    covered = inside.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    own = (phrases.join(covered, ["lang", "phrase"], "left").where("longer IS NULL OR longer < n")
           .select("lang", "phrase", "parts", "words", F.col("n").alias("a")))
    cuts = own.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), "parts", "words").select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(parts, 1, k), ' ')").alias("head"),
        F.expr("array_join(slice(parts, k + 1, words - k), ' ')").alias("tail"))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
              .join(counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
              .join(totals, "lang")
              .withColumn("score", F.expr("(1000BD * cast(a AS decimal(14, 0)) * cast(total AS decimal(15, 0)))"
                                          " div (cast(l AS decimal(14, 0)) * cast(r AS decimal(14, 0)))")))
    weakest = (scored.groupBy("lang", "phrase", "a", F.col("total").alias("n"))
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
               .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words of every language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
