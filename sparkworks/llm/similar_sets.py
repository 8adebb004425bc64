"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join is aware of sizes. A small set is listed under all subsets that a partner
could share with it; a large one is cut into more blocks than a partner may differ
in, and listed under each block. The boundary is where subsets begin to cost more
than lists. Sets that share a list form families, and within a family the inverted
lists of single shingles are scanned, which counts every overlap exactly.

A common shingle that makes up a block by itself can chain unlike sets into one large
family. Such a family is formed anew by the rarest shingles of its sets: two similar
sets share one of these whatever the order, and unlike sets seldom do.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkworks.llm.common import CACHED_WORDS, Remembered, give_back_memory, giving_back, likely_among, map_texts, stored
from sparkworks.llm.components import connected_components
from sparkworks.session import ship_package
from sparkworks.sources.tables import read_table

U = np.uint64
_ODD = [U(0x9E3779B97F4A7C15), U(0xC2B2AE3D27D4EB4F), U(0x165667B19E3779F9), U(0xFF51AFD7ED558CCD), U(0xC4CEB9FE1A85EC53)]
#: Candidates that a list is expected to bring, in units of a key.
LIST_COST = 4
#: Ways to cut a set into blocks that are tried before empty blocks count.
CUTS = 6
#: Different sets that a task makes list entries of at once. Each has some hundreds.
ENTERED = 1000
#: Shingles that a task compares with as many others.
BLOCK_SHINGLES = 2_000_000
#: Counters for shingles of large families, and how many of them are added up together.
#: Shingles that meet in a counter only look less rare.
COUNTERS, COUNTER_SLICE = 1 << 26, 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(33))) * _ODD[3]
    x = (x ^ (x >> U(29))) * _ODD[4]
    return x ^ (x >> U(32))


class Shingler:
    """Sets of hashed word shingles. Words are runs of non-blanks, ASCII letters in
    lower case; a text of fewer words than a shingle is one shingle."""

    def __init__(self, words: int):
        self.words = words
        self.hashes = Remembered(xxhash.xxh64_intdigest, CACHED_WORDS)

    def __call__(self, text: str) -> np.ndarray:
        found = text.encode().lower().split()
        if not found:
            return np.empty(0, U)
        word = np.fromiter(map(self.hashes.__getitem__, found), U, len(found))
        self.hashes.trim()
        span = min(self.words, len(word))
        total = np.full(len(word) - span + 1, U(span))
        for i in range(span):
            total = _mix(total) + word[i:len(word) - span + 1 + i]
        return np.unique(_mix(total))


@dataclass
class Lists:
    """Which lists a set belongs to, for similarities of at least ``percent``: two
    such sets always share one."""

    percent: int

    def __post_init__(self):
        self.starts = [1]  # of size classes; partners are at most one class apart
        while self.starts[-1] < 1 << 40:
            self.starts.append(max(self.starts[-1] + 1, -(-self.starts[-1] * 100 // self.percent)))
        self.boundary = 1
        while self._subsets(self.boundary) <= LIST_COST * sum(self._blocks(c)[0] for c in self._classes(self.boundary)):
            self.boundary += 1

    def _missing(self, size: int) -> int:
        """The most elements of a set that a partner may lack."""
        return size * (100 - self.percent) // 100

    def _subsets(self, size: int) -> int:
        return sum(math.comb(size, i) for i in range(self._missing(size) + 1))

    def _classes(self, size: int) -> tuple[int, int]:
        own = int(np.searchsorted(self.starts, size, "right")) - 1
        return own, own + 1

    def _blocks(self, size_class: int) -> tuple[int, int]:
        """Blocks to cut a set into, and how many of them may be empty: partners
        differ in fewer blocks than there are, by more than the empty ones. Twice the
        empty blocks that the smallest set of the class leaves on average are allowed."""
        largest, smallest = self.starts[size_class + 1] - 1, self.starts[max(size_class - 1, 0)]
        differ = 2 * largest * (100 - self.percent) // (100 + self.percent)
        spare = 1 + int(2 * differ * math.exp(-smallest / (differ + 1)))
        return differ + 1 + spare, spare

    def _block_names(self, shingles: np.ndarray, size_class: int) -> Iterator[np.ndarray]:
        """Names of a set's blocks. Empty blocks are shared by unlike sets, so a set that
        has too many is cut anew by another hash, beside the first cut. Two partners go
        on together until one of them has few enough, and there share a full block."""
        blocks, spare = self._blocks(size_class)
        for cut in range(CUTS):
            spread = np.sort(_mix(shingles + np.array([cut], U) * _ODD[0]))
            first = np.searchsorted((spread >> U(32)) * U(blocks) >> U(32), np.arange(blocks, dtype=U))
            full = np.diff(np.append(first, len(spread))) > 0
            content = np.zeros(blocks, U)
            content[full] = np.add.reduceat(_mix(spread), first[full])
            names = _mix(content + np.arange(blocks, dtype=U) * _ODD[1] + np.array([size_class * CUTS + cut], U) * _ODD[2])
            yield names[full]
            if (~full).sum() <= spare:
                return
        yield names[~full]

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        size, keys = len(shingles), []
        if not size:
            return shingles
        mixed = _mix(shingles)
        if size < self.boundary:
            whole = mixed.sum()
            for n in range(self._missing(size) + 1):
                gone = [mixed[list(c)].sum() for c in combinations(range(size), n)]
                keys.append(_mix(whole - np.array(gone, U) + _ODD[0]))
        if 100 * size >= self.percent * self.boundary:
            for size_class in self._classes(size):
                keys.extend(self._block_names(shingles, size_class))
        return np.concatenate(keys) if keys else shingles[:0]


def batch_entries(sets: list[np.ndarray], names: np.ndarray, lists: Lists) -> tuple[np.ndarray, np.ndarray]:
    """Lists of a batch of different sets, and a name for each list.

    Sets that share a list are one family, so a list is given once, under the name of
    the family's first set. Every other set is tied to that one by a list of the two.
    However many copies a batch holds, a list gets one entry from it."""
    own = [np.unique(lists(s)) for s in sets]
    owner = np.repeat(np.arange(len(sets)), [len(o) for o in own])
    found, at = np.unique(np.concatenate(own), return_inverse=True)
    root, before = np.arange(len(sets)), None
    while not np.array_equal(root, before):
        before, least = root, np.full(len(found), len(sets))
        np.minimum.at(least, at, root[owner])
        root = root.copy()
        np.minimum.at(root, owner, least[at])
        root = root[root]
    other = np.flatnonzero(root != np.arange(len(sets)))
    ties = _mix(_mix(names[other]) + names[root[other]])
    return np.concatenate([found, ties, ties]), np.concatenate([names[least], names[other], names[root[other]]])


def list_entries(found: dict[np.uint64, np.ndarray], lists) -> Iterator[pa.RecordBatch]:
    """Entries of sets given by name, of ``ENTERED`` sets at a time, so that memory does not
    grow with the batches that a task is given."""
    sets, names = list(found.values()), np.array(list(found), U)
    for start in range(0, len(sets), ENTERED):
        entries = batch_entries(sets[start:start + ENTERED], names[start:start + ENTERED], lists)
        yield pa.RecordBatch.from_arrays([pa.array(e.view(np.int64)) for e in entries], names=["list", "name"])


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> U(32)).astype(np.int64) % COUNTERS


def count_shingles(texts: DataFrame, words: int) -> dict[int, bytes]:
    """How many of the ``text`` s hold the shingles of each counter, up to 255, as
    compressed slices that ``unpacked`` puts together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, total = Shingler(words), np.zeros(COUNTERS, np.uint8)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                found = [shingler(t) for t in batch.column(0)[start:start + 1000].to_pylist()]
                at, n = np.unique(_counter(np.concatenate(found)), return_counts=True)
                total[at] = np.minimum(total[at] + n, 255)
        parts = total.reshape(-1, COUNTER_SLICE)
        for i in np.flatnonzero(parts.any(axis=1)):
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([zlib.compress(parts[i], 1)])], names=["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(COUNTER_SLICE, np.int64)
        for counts in table["counts"]:
            total += np.frombuffer(zlib.decompress(counts.as_py()), np.uint8)
        return pa.table([table["part"][:1], pa.array([zlib.compress(np.minimum(total, 255).astype(np.uint8), 1)])], names=["part", "counts"])

    schema = "part int, counts binary"
    counted = texts.select("text").mapInArrow(giving_back(count), schema).groupBy("part").applyInArrow(add, schema)
    return {part: bytes(counts) for part, counts in counted.toLocalIterator()}


def unpacked(counts: dict[int, bytes]) -> np.ndarray:
    """All counters, from their compressed slices."""
    total = np.zeros((COUNTERS // COUNTER_SLICE, COUNTER_SLICE), np.uint8)
    for part, found in counts.items():
        total[part] = np.frombuffer(zlib.decompress(found), np.uint8)
    return total.reshape(-1)


def rarest_shingles(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """So many of a set's rarest shingles that each set similar by ``percent`` has one of
    them among its own, but for those that no other set holds."""
    held = counts[_counter(shingles)]
    few = np.lexsort((shingles, held))[:len(shingles) * (100 - percent) // 100 + 1]
    return shingles[few[held[few] > 1]]


def by_rarity(counts: dict[int, bytes], percent: int) -> Callable[[np.ndarray], np.ndarray]:
    """``rarest_shingles`` by ``counts``, which are unpacked here, for one task: a worker keeps
    what is broadcast after its task has ended."""
    total = unpacked(counts)
    return lambda shingles: rarest_shingles(shingles, total, percent)


def ties_within_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From entries sorted by list, a link from each name to the first one of its list."""
    last = first = None
    for batch in batches:
        lists, names = (c.to_numpy() for c in batch.columns)
        if not len(lists):
            continue
        starts = np.flatnonzero(np.append(lists[0] != last, lists[1:] != lists[:-1]))
        firsts = np.full(len(lists), names[0] if first is None else first)
        if len(starts):
            firsts[starts[0]:] = np.repeat(names[starts], np.diff(np.append(starts, len(lists))))
        last, first = lists[-1], firsts[-1]
        apart = names != firsts
        yield pa.RecordBatch.from_arrays([pa.array(names[apart]), pa.array(firsts[apart])], names=["a", "b"])


def linked_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The first member of each set's component under links of at least ``percent``.

    Scanning a set's inverted lists counts its overlap with all others at once. A
    scan is needed only while sets not scanned yet lie in different components, so a
    family of copies takes few."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    lists, first = owner[order], np.searchsorted(shingle[order], np.arange(shingle.max() + 2))
    begins = np.append(0, np.cumsum(sizes))
    root, waiting = np.arange(len(sets)), np.ones(len(sets), bool)
    while len(left := np.unique(root[waiting])) > 1:
        members = np.bincount(root[waiting], minlength=len(sets))
        part = left[members[left].argmin()]
        one = np.flatnonzero(waiting & (root == part))[0]
        waiting[one] = False
        own = shingle[begins[one]:begins[one + 1]]
        lengths = first[own + 1] - first[own]
        at = np.repeat(first[own] - np.append(0, np.cumsum(lengths)[:-1]), lengths) + np.arange(lengths.sum())
        overlap = np.bincount(lists[at], minlength=len(sets))
        near = np.unique(root[100 * overlap >= percent * (sizes + sizes[one] - overlap)])
        root[np.isin(root, near)] = near[0]
    return root


def _families(texts: DataFrame, words: int, make_lists: Callable[[], Callable[[np.ndarray], np.ndarray]]) -> DataFrame:
    """``d1``, the name of a set, and ``family``, for all sets of the ``text`` s that share a
    list with another, directly or over others. ``make_lists`` is called once per task."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, lists = Shingler(words), make_lists()
        for batch in batches:
            found = {_mix(s).sum(): s for s in map(shingler, batch.column(0).to_pylist()) if len(s)}
            yield from list_entries(found, lists)

    entries = texts.select("text").mapInArrow(giving_back(enter), "list bigint, name bigint")
    tied = connected_components(entries.repartition("list").sortWithinPartitions("list").mapInArrow(
        ties_within_lists, "a bigint, b bigint"))
    return tied.select(F.col("node").alias("d1"), F.col("root").alias("family")).unionByName(
        tied.select(F.col("root").alias("d1"), F.col("root").alias("family")).distinct())


def split_large_families(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``members`` (``first``, ``d1``, ``n``, ``family``) with new families for the sets of those that
    one task cannot hold. Similar sets stay together. This is repeated while it helps,
    since with fewer sets the rare shingles stand out more."""
    before = None
    while True:
        large = stored(members.groupBy("family").agg(F.sum("n").alias("held")).where(F.col("held") >= BLOCK_SHINGLES), "large-families")
        held = large.agg(F.sum("held")).first()[0]
        if not held or before and held > 0.9 * before:
            return members
        before = held
        inside = stored(members.join(large.select("family"), "family", "left_semi"), "large-family-sets")
        some = likely_among(texts, "first", inside)
        counts = texts.sparkSession.sparkContext.broadcast(count_shingles(some, words))
        families = _families(some, words, lambda: by_rarity(counts.value, percent))
        members = stored(members.join(large.select("family"), "family", "left_anti").select("first", "d1", "n", "family").unionByName(
            inside.drop("family").join(families, "d1").select("first", "d1", "n", "family")), "families")
        counts.destroy()


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5,
                          percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key that can be reached
    over links between documents whose shingle sets are similar by ``percent``.

    Keys are whole numbers. Null and texts without words have no shingles and stay
    alone, as do rows with a null key; a repeated key gives a row each. Equal sets are joined first, so copies
    cost nothing more, and no pair is lost: families larger than a task can hold are
    compared block by block.
    """
    spark = docs.sparkSession
    ship_package(spark)
    lists = Lists(percent)

    def work():
        shingler = Shingler(words)

        def each(texts: list[str]) -> list[list]:
            mixed = [_mix(shingler(t)) for t in texts]
            return [[len(m) for m in mixed], [m.sum().astype(np.int64) for m in mixed],
                    [_mix(m + _ODD[2]).sum().astype(np.int64) for m in mixed]]
        return each

    long = T.LongType()
    sets = stored(map_texts(docs, text, [key], T.StructType([
        T.StructField("n", long), T.StructField("d1", long), T.StructField("d2", long)]), work)
        .select(F.col(f"row.{key}").cast("bigint").alias("id"), "n", "d1", "d2"), "shingle-sets")
    known = sets.where("id IS NOT NULL AND n > 0")
    firsts = stored(known.groupBy("d1", "d2").agg(F.min("id").alias("first"), F.first("n").alias("n")), "distinct-sets")

    texts = docs.where(F.col(key).cast("bigint").isNotNull()).select(
        F.col(key).cast("bigint").alias("first"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    members = stored(firsts.join(_families(texts, words, lambda: lists), "d1").select("first", "d1", "n", "family"), "families")
    members = split_large_families(members, texts, words, percent)
    blocks = members.groupBy("family").agg(F.expr(f"1 + sum(n) div {BLOCK_SHINGLES}").alias("blocks"))
    own = F.pmod(F.xxhash64("d1"), F.col("blocks"))
    spread = stored(members.join(blocks, "family").select(
        "first", "d1", "family", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
        .select("first", "d1", "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")), "family-blocks")

    def link(table: pa.Table) -> pa.Table:
        """Links between sets, each named by its smallest key and its digest. A key that
        has several texts brings them all; each set takes the text with its digest."""
        shingler, found = Shingler(words), {}
        for first, digest, body in zip(*(table[c] for c in ("first", "d1", "text"))):
            if (name := (first.as_py(), digest.as_py())) not in found:
                shingles = shingler(body.as_py())
                if _mix(shingles).sum().astype(np.int64) == name[1] and len(shingles):
                    found[name] = shingles
        names = sorted(found)
        root = linked_roots([found[n] for n in names], percent)
        ends = np.array(names, np.int64), np.array(names, np.int64)[root]
        if sum(map(len, found.values())) > BLOCK_SHINGLES // 10:
            found.clear()
            give_back_memory()
        return pa.table([pa.array(e[:, i]) for e in ends for i in (0, 1)], names=["a", "a1", "b", "b1"])

    links = (spread.join(likely_among(texts, "first", spread), "first").groupBy("family", "i", "j")
             .applyInArrow(link, "a bigint, a1 bigint, b bigint, b1 bigint")
             .select(F.struct(F.col("a").alias("first"), F.col("a1").alias("d1")).alias("a"),
                     F.struct(F.col("b").alias("first"), F.col("b1").alias("d1")).alias("b")))
    groups = stored(connected_components(links).select("node.first", "node.d1", F.col("root.first").alias("root")), "near-duplicates")
    first_of = stored(firsts.join(groups, ["first", "d1"], "left")
                      .select("d1", "d2", F.coalesce("root", "first").alias("component")), "components")
    return (sets.select("id", "n", *[F.when(F.col("n") > 0, F.col(d)).alias(d) for d in ("d1", "d2")])
            .join(first_of, ["d1", "d2"], "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90% alike."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)
