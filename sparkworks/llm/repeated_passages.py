"""Removing passages that occurred before, however they are embedded.

A window of 20 words is a repeat if the same words also start earlier in the
corpus. Equal windows must meet in one shard to be compared, so each is routed by
its anchor, the six-word group in it with the smallest hash; windows whose anchor
occurs once in the corpus need no comparison. Each shard builds a compressed
FM-index of its fragments: the Burrows-Wheeler transform in a wavelet matrix of
packed bits. Backward search gives, for the end of every window, how far it matches
elsewhere, and where.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkworks.llm.common import Remembered, map_texts, stored
from sparkworks.session import ship_package
from sparkworks.sources.tables import read_table

ANCHOR = 6
#: Fragments that a shard indexes, roughly.
SHARD_FRAGMENTS = 40_000
#: Anchors found more often than this are routed by the whole window instead.
COMMON_ANCHOR = 5_000
#: Above the most windows with one anchor, which fit in the bits of a double.
LONGEST_RUN = 51
_ODD = np.uint64(0x9E3779B97F4A7C15)


def anchored_runs(words: list[bytes], window: int, hashes: Remembered) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with one anchor: its hash, first window, windows."""
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    word = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    groups = np.zeros(len(words) - ANCHOR + 1, np.uint64)
    for i in range(ANCHOR):
        groups = (groups ^ (groups >> np.uint64(31))) * _ODD + word[i:i + len(groups)]
    groups = (groups ^ (groups >> np.uint64(32))) * _ODD
    choices = np.lib.stride_tricks.sliding_window_view(groups, window - ANCHOR + 1)
    anchor = choices.argmin(1) + np.arange(len(choices))
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    return groups[anchor[first]].view(np.int64), first, np.diff(np.append(first, len(anchor)))


class WaveletMatrix:
    """Ranks of symbols in a sequence, one layer of packed bits per bit of a symbol."""

    def __init__(self, sequence: np.ndarray, bits: int):
        self.bits, self.layers = bits, []
        for bit in range(bits - 1, -1, -1):
            ones = (sequence >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))
            self.layers.append((packed, before, len(ones) - int(ones.sum())))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])

    def walk(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where ``places`` lie in the last layer's order. Less the same for place 0,
        this is the number of ``symbols`` before each place."""
        for depth, (packed, before, zeros) in enumerate(self.layers):
            block, rest = places >> 6, (places & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << rest) - np.uint64(1)))
            places = np.where(symbols >> (self.bits - 1 - depth) & 1, zeros + ones, places - ones)
        return places


class FMIndex:
    """Backward search for patterns of up to ``depth`` symbols. ``text`` holds
    positive integers, and 0 between fragments."""

    def __init__(self, text: np.ndarray, depth: int):
        order, length = text.astype(np.int64), 1
        while length < depth:
            behind = np.append(order[length:], np.zeros(min(length, len(text)), np.int64))[:len(text)]
            order = np.unique(order * (int(order.max()) + int(behind.max()) + 2) + behind, return_inverse=True)[1]
            length *= 2
        self.places = np.argsort(order, kind="stable")
        self.before = np.append(0, np.cumsum(np.bincount(text)))
        self.tree = WaveletMatrix(text[self.places - 1], int(text.max()).bit_length())
        self.zero = self.tree.walk(np.arange(len(self.before) - 1), np.zeros(len(self.before) - 1, np.int64))

    def matches(self, text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the symbols before each of ``ends``: how many match somewhere else too,
        up to ``length``, and the range of ``places`` that begin with the match."""
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.places))
        matched, going = np.zeros(len(ends), np.int64), np.arange(len(ends))
        for back in range(1, length + 1):
            symbol = text[ends[going] - back]
            start = self.before[symbol] - self.zero[symbol]
            low[going] = start + self.tree.walk(symbol, low[going])
            high[going] = start + self.tree.walk(symbol, high[going])
            going = going[high[going] - low[going] > 1]  # else only the text itself is left
            matched[going] = back
        return matched, low, high


def fresh_windows(fragments: list[bytes], ids: np.ndarray, starts: np.ndarray, window: int) -> list[int]:
    """For each fragment (words joined by spaces, found first at its id and start), a
    bit for each of its windows that starts nowhere earlier."""
    number: dict[bytes, int] = {}
    words = [[number.setdefault(w, len(number) + 1) for w in f.split()] for f in fragments]
    sizes = np.array([len(w) for w in words])
    text = np.array([x for w in words for x in (*w, 0)], np.int64)
    begins = np.append(0, np.cumsum(sizes + 1))[:-1]
    counts = sizes - window + 1
    which = np.repeat(np.arange(len(words)), counts)
    offset = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    index = FMIndex(text, window)
    matched, low, high = index.matches(text, begins[which] + offset + window, window)
    # the order in the corpus of every place in the text
    owner = np.repeat(np.arange(len(words)), sizes + 1)
    age = np.empty(len(text), np.int64)
    at = starts[owner] + np.arange(len(text)) - begins[owner]
    age[np.lexsort((at, ids[owner]))] = np.arange(len(text))
    fresh = np.ones(len(which), bool)
    again = np.flatnonzero(matched == window)
    if len(again):
        ranges, back = np.unique(low[again], return_inverse=True)
        ends = np.zeros(len(index.places) + 1, np.int64)
        ends[low[again]] = high[again]
        by_place = np.append(age[index.places], len(age))
        first = np.minimum.reduceat(by_place, np.column_stack([ranges, ends[ranges]]).ravel())[::2]
        fresh[again] = age[begins[which[again]] + offset[again]] <= first[back]
    return np.bincount(which, fresh * 2.0 ** offset, len(words)).astype(np.int64).tolist()


def drop_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", keep: list[str] | None = None,
                           window: int = 20) -> DataFrame:
    """``row`` (the columns in ``keep``), ``n_words``, ``n_removed`` and ``kept``: the words
    that no repeated window covers, joined by single spaces.

    ``key`` is a whole number that orders the documents; a null comes first. Of equal
    windows the one in the smallest key, then at the smallest place, stays. Rows that
    repeat key and text are one document and keep the same words. Windows are judged
    on the input. Texts shorter than a window, empty and null ones stay as they are.
    """
    if not ANCHOR <= window < LONGEST_RUN + ANCHOR - 1:
        raise ValueError(f"a window has {ANCHOR} to {LONGEST_RUN + ANCHOR - 2} words")
    spark = docs.sparkSession
    ship_package(spark)
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    names = keep or docs.columns
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), body.alias("text"),
                        F.coalesce(F.col(key).cast("bigint"), F.lit(-(1 << 63))).alias("id"), F.xxhash64(body).alias("t"))
    longs = T.ArrayType(T.LongType())

    def find():
        hashes = Remembered(xxhash.xxh64_intdigest)

        def each(texts: list[str]) -> list[list]:
            runs = [anchored_runs(t.encode().split(), window, hashes) for t in texts]
            hashes.trim()
            return [[a for a, _, _ in runs], [first * LONGEST_RUN + n for _, first, n in runs]]
        return each

    runs = (map_texts(whole, "text", ["id", "t"], T.StructType([
        T.StructField("anchors", longs), T.StructField("places", longs)]), find)
        .select("row.id", "row.t", F.explode(F.arrays_zip("anchors", "places")).alias("run"))
        .select("id", "t", "run.anchors", "run.places").toDF("id", "t", "anchor", "place"))
    repeated = stored(runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "anchors")
    suspects = stored(runs.join(repeated, "anchor").groupBy("id", "t").agg(F.collect_list(
        F.struct("place", F.when(F.col("n") <= COMMON_ANCHOR, F.col("anchor")).alias("anchor"))).alias("runs")), "suspects")

    def cut():
        def each(texts: list[str], runs: list) -> list[list]:
            out = []
            for body, found in zip(texts, runs):
                words, pieces = body.encode().split(), []
                for run in found:
                    start, n, anchor = run["place"] // LONGEST_RUN, run["place"] % LONGEST_RUN, run["anchor"]
                    for first, last in [(start, start + n)] if anchor is not None else zip(
                            range(start, start + n), range(start + 1, start + n + 1)):
                        piece = b" ".join(words[first:last + window - 1])
                        route = xxhash.xxh64_intdigest(piece) - (1 << 63) if anchor is None else anchor
                        pieces.append((route, first, piece.decode()))
                out.append(pieces)
            return [[[p[0] for p in ps] for ps in out], [[p[1] for p in ps] for ps in out],
                    ["\n".join([p[2] for p in ps]) for ps in out]]
        return each

    pieces = map_texts(whole.join(suspects, ["id", "t"]).dropDuplicates(["id", "t"]), "text", ["id", "t"], T.StructType([
        T.StructField("routes", longs), T.StructField("starts", longs), T.StructField("words", T.StringType())]),
        cut, beside=("runs",))
    fragments = stored(
        pieces.select("row.id", "row.t", F.explode(F.arrays_zip("routes", "starts", F.split("words", "\n").alias("words"))).alias("p"))
        .groupBy("p.routes", "p.words").agg(F.min(F.struct("id", F.col("p.starts").alias("start"), "t")).alias("first"))
        .select(F.col("routes").alias("route"), "words", "first.*"), "fragments")
    shards = 1 + fragments.count() // SHARD_FRAGMENTS

    def judge(table: pa.Table) -> pa.Table:
        masks = fresh_windows([w.encode() for w in table["words"].to_pylist()], table["id"].to_numpy(),
                              table["start"].to_numpy(), window)
        return pa.table([table["id"], table["t"], table["start"], pa.array(masks, pa.int64())],
                        names=["id", "t", "start", "mask"])

    fresh = (fragments.groupBy(F.pmod("route", F.lit(shards)).alias("shard")).applyInArrow(
        judge, "id bigint, t bigint, start bigint, mask bigint").where("mask <> 0")
        .groupBy("id", "t").agg(F.collect_list(F.struct("start", "mask")).alias("fresh")))
    verdicts = stored(suspects.select("id", "t", F.transform("runs", lambda r: r["place"]).alias("places"))
                      .join(fresh, ["id", "t"], "left"), "verdicts")

    def remove():
        def each(texts: list[str], places: list, fresh: list) -> list[list]:
            counts, removed, kept = [], [], []
            for body, suspect, first in zip(texts, places, fresh):
                words = body.encode().split()
                again = np.zeros(len(words) + 1, np.int64)
                for place in suspect or ():
                    again[place // LONGEST_RUN:place // LONGEST_RUN + place % LONGEST_RUN] = 1
                for f in first or ():
                    for i in range(f["mask"].bit_length()):
                        if f["mask"] >> i & 1:
                            again[f["start"] + i] = 0
                seen = np.cumsum(again)[:len(words)]
                covered = seen - np.append(np.zeros(min(window, len(words)), np.int64), seen[:-window]) > 0
                counts.append(len(words))
                removed.append(int(covered.sum()))
                kept.append(b" ".join([w for w, c in zip(words, covered.tolist()) if not c]).decode())
            return [counts, removed, kept]
        return each

    return map_texts(whole.join(verdicts, ["id", "t"], "left"), "text", ["row"], T.StructType([
        T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("kept", T.StringType())]), remove, beside=("places", "fresh")).select(
        "row.row", "n_words", "n_removed", "kept")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words before, words removed as repeats of earlier passages, and a digest of what
    stays, for every document."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents"), keep=["doc_id"]).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "n_removed",
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
