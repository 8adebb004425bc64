"""Near-duplicate documents by b-bit MinHash.

A document's set of word shingles is sketched by the least values of many hash
functions. Groups of minima form bands; sets that agree in a whole band are
candidates. After that only four bits of each minimum are kept, packed into words, and
the similarity of two sets is estimated by counting equal bits and correcting for
those that agree by chance. What looks similar is confirmed on the full sets.

Each set is first compared with one other of its band, which is enough for groups of
copies. Only where a band still holds sets of different groups are all its sketches
compared, and only sets that look similar across groups are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkworks.llm.common import CACHED_WORDS, Remembered, likely_among, map_texts, stored
from sparkworks.llm.components import connected_components
from sparkworks.session import ship_package
from sparkworks.sources.tables import read_table

U = np.uint64
#: Hash functions, minima that form a band (42 bands: of pairs 80% alike, 3 in a million share none), and bits kept of a minimum.
HASHES, BAND, BITS = 256, 6, 4
WORDS = HASHES // 64
#: An estimate may fall short of the true similarity by so many standard deviations.
DEVIATIONS = 5.5
#: Sketches of a band, and shingles of a group, that a task compares with as many others.
SKETCHES, SHINGLES = 8192, 1_000_000
#: Sets that one task compares with the same other set.
COMPARED = 500


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


_SEEDS = _mix(np.arange(1, 2 * HASHES + 1, dtype=U) * U(0x9E3779B97F4A7C15))


class ShingleSets:
    """Sets of hashed word shingles of texts: words are runs of non-blanks, ASCII letters in
    lower case; a text of fewer words than a shingle is one shingle."""

    def __init__(self, words: int):
        import xxhash

        self.words, self.hashes = words, Remembered(xxhash.xxh64_intdigest, CACHED_WORDS)

    def __call__(self, text: str) -> np.ndarray:
        found = text.encode().lower().split()
        if not found:
            return np.empty(0, U)
        word = np.fromiter(map(self.hashes.__getitem__, found), U, len(found))
        self.hashes.trim()
        span = min(self.words, len(word))
        total = np.full(len(word) - span + 1, U(span))
        for i in range(span):
            total = _mix(total) ^ word[i:len(word) - span + 1 + i]
        return np.unique(_mix(total))


def digest(shingles: np.ndarray) -> list[int]:
    """Two 64-bit names of a set."""
    return [int(_mix(shingles + s).sum().astype(np.int64)) for s in _SEEDS[:2]]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set that is not empty."""
    least = np.full(HASHES, U(2 ** 64 - 1))
    for i in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[i:i + 1024, None] * (_SEEDS[:HASHES] | U(1)) + _SEEDS[HASHES:]).min(axis=0), out=least)
    return _mix(least)


def band_names(least: np.ndarray) -> np.ndarray:
    bands = least[:HASHES // BAND * BAND].reshape(-1, BAND)
    total = np.arange(len(bands), dtype=U)
    for i in range(BAND):
        total = _mix(total) ^ bands[:, i]
    return _mix(total)


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of all minima: the first bits in ``WORDS`` words, then the second bits, and so on."""
    planes = [np.packbits((least >> U(b) & U(1)).astype(np.uint8)) for b in range(BITS)]
    return np.concatenate(planes).view(np.int64)


def corrected(equal):
    """Similarity, from how many minima agree in all bits; unlike ones do by chance."""
    chance = 1 / 2 ** BITS
    return (equal / HASHES - chance) / (1 - chance)


def estimate(a: Column, b: Column) -> Column:
    """Estimated similarity of two sets by their packed bits."""
    equal = F.lit(0)
    for w in range(WORDS):
        differ = F.lit(0).cast("bigint")
        for plane in range(BITS):
            differ = differ.bitwiseOR(a[plane * WORDS + w].bitwiseXOR(b[plane * WORDS + w]))
        equal = equal + F.bit_count(F.bitwise_not(differ))
    return corrected(equal)


def least_estimate(percent: int) -> float:
    """What sets that are alike by ``percent`` are estimated at, at least."""
    likeness = percent / 100
    agree = likeness + (1 - likeness) / 2 ** BITS
    return likeness - DEVIATIONS * math.sqrt(agree * (1 - agree) / HASHES) / (1 - 1 / 2 ** BITS)


def _first_of_band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From names with their bands, one row for each: the first name of the batch with
    that band. However many copies a batch holds, a band goes on from it once."""
    for batch in batches:
        names, lists = batch.column(0).to_numpy(), batch.column(1)
        bands = lists.flatten().to_numpy()
        owner = np.repeat(names, HASHES // BAND)
        order = np.lexsort((owner, bands))
        bands, owner = bands[order], owner[order]
        starts = np.flatnonzero(np.append(True, bands[1:] != bands[:-1])) if len(bands) else np.empty(0, int)
        first = np.repeat(owner[starts], np.diff(np.append(starts, len(bands))))
        yield pa.RecordBatch.from_arrays([pa.array(bands), pa.array(owner), pa.array(first)], names=["band", "name", "first"])


def _ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From names sorted by band, each name with the first one of its band."""
    last = first = None
    for batch in batches:
        bands, names = (c.to_numpy() for c in batch.columns)
        if not len(bands):
            continue
        starts = np.flatnonzero(np.append(bands[0] != last, bands[1:] != bands[:-1]))
        firsts = np.full(len(names), names[0] if first is None else first)
        if len(starts):
            firsts[starts[0]:] = np.repeat(names[starts], np.diff(np.append(starts, len(bands))))
        last, first = bands[-1], firsts[-1]
        apart = names != firsts
        yield pa.RecordBatch.from_arrays([pa.array(c[apart]) for c in (bands, names, firsts)], names=["band", "name", "first"])


def _grouped(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Tables of the rows that agree in the first ``keys`` columns and come together."""
    held, last = [], None
    for batch in batches:
        if not len(batch):
            continue
        by = [c.to_numpy() for c in batch.columns[:keys]]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in by], axis=0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            now = tuple(c[start] for c in by)
            if now != last and held:
                yield pa.Table.from_batches(held)
                held = []
            last = now
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _merge(root: np.ndarray, members: np.ndarray) -> None:
    """Gives all groups that ``members`` belong to the least of their names."""
    joined = np.unique(root[members])
    if len(joined) > 1:
        root[np.isin(root, joined)] = joined[0]


def _alike_across_groups(least: float):
    """From sketches of a band: sets that look similar to one of another group, each with
    the first of those that it hangs together with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _grouped(batches, 3):
            names, groups = table["name"].to_numpy(), table["group"].to_numpy()
            sketches = table["bits"].combine_chunks().flatten().to_numpy().view(U).reshape(-1, BITS, WORDS)
            root, found = np.arange(len(names)), np.zeros(len(names), bool)
            for i in range(len(names) - 1):
                equal = np.bitwise_count(~np.bitwise_or.reduce(sketches[i + 1:] ^ sketches[i], axis=1)).sum(axis=1)
                near = i + 1 + np.flatnonzero((corrected(equal) >= least) & (groups[i + 1:] != groups[i]))
                if len(near):
                    near = np.append(near, i)
                    found[near] = True
                    _merge(root, near)
            yield pa.RecordBatch.from_arrays([pa.array(names[found]), pa.array(names[root[found]])], names=["a", "b"])

    return run


def joined_groups(sets: list[np.ndarray], groups: np.ndarray, scan: np.ndarray, percent: int) -> np.ndarray:
    """The least group that each set's group is linked with, directly or over others, when the
    sets marked in ``scan`` are compared with all. Inverted lists of shingles give the
    overlap of one set with all others at once."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    holders, first = owner[order], np.searchsorted(shingle[order], np.arange(shingle.max() + 2))
    begins, root = np.append(0, np.cumsum(sizes)), groups.copy()
    for one in np.flatnonzero(scan):
        if (root == root[one]).all():
            continue
        own = shingle[begins[one]:begins[one + 1]]
        overlap = np.bincount(np.concatenate([holders[first[s]:first[s + 1]] for s in own]), minlength=len(sets))
        _merge(root, np.flatnonzero(100 * overlap >= percent * (sizes + sizes[one] - overlap)))
    return root


def minhash_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` (the smallest key that can be reached over links
    between documents whose shingle sets are similar by ``percent``) and ``kept`` (whether that
    is the document itself).

    Keys are whole numbers. Null and texts without words have no shingles and are linked
    with nothing. A row with a null key has no component and is kept. Repeated rows, and
    rows that repeat a key with another text, give a row each.
    """
    ship_package(docs.sparkSession)
    long, longs = T.LongType(), T.ArrayType(T.LongType())

    def sketch():
        shingles_of = ShingleSets(words)

        def each(texts: list[str]) -> list[list]:
            out = []
            for one in map(shingles_of, texts):
                least = minima(one) if len(one) else None
                out.append([len(one), *(digest(one) if len(one) else (None, None)),
                            None if least is None else band_names(least).view(np.int64),
                            None if least is None else packed_bits(least)])
            return [list(c) for c in zip(*out)] or [[]] * 5
        return each

    texts = docs.select(F.col(f"`{key}`").cast("bigint").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    texts = texts.withColumn("t", F.xxhash64("text"))
    sketched = stored(map_texts(texts, "text", ["id", "t"], T.StructType([
        T.StructField("n", long), T.StructField("d1", long), T.StructField("d2", long),
        T.StructField("bands", longs), T.StructField("bits", longs)]), sketch).select("row.id", "row.t", "n", "d1", "d2", "bands", "bits"), "sketches")
    # Each different set once, named by its digest, with a document that has it.
    sets = stored(sketched.where("id IS NOT NULL AND n > 0").groupBy("d1", "d2").agg(
        F.min(F.struct("id", "t")).alias("at"), F.first("n").alias("n"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
        .select(F.col("d1").alias("name"), "d2", "at.id", "at.t", "n", "bands", "bits"), "different-sets")
    wanted = sets.select("name", "id", "t", "n")

    def with_text(rows: DataFrame) -> DataFrame:
        """``rows`` (with ``id`` and ``t``) with the text of that document; repeated rows may repeat."""
        return likely_among(texts, "id", rows.select("id")).join(rows, ["id", "t"])

    entry = "band bigint, name bigint, first bigint"
    entries = stored(sets.select("name", "bands").mapInArrow(_first_of_band, entry), "bands")
    across = (entries.where("name = first").select("band", "name").repartition("band").sortWithinPartitions("band", "name")
              .mapInArrow(_ties, entry))
    tied = stored(entries.where("name <> first").unionByName(across), "band-ties")

    # One comparison for each set: with the smallest name that looks similar.
    sketches = sets.select("name", "bits")
    least = least_estimate(percent)
    other = sketches.select(F.col("name").alias("first"), F.col("bits").alias("_bits"))
    likely = (tied.select("name", "first").distinct().join(sketches, "name").join(other, "first")
              .where(estimate(F.col("bits"), F.col("_bits")) >= least).groupBy("name").agg(F.min("first").alias("first")))
    likely = stored(likely, "likely-copies")
    shares = likely.groupBy("first").agg(F.expr(f"1 + count(1) div {COMPARED}").alias("shares"))
    firsts = shares.select("first", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1)).alias("share"))
    compared = (likely.join(shares, "first").select("first", F.pmod(F.xxhash64("name"), "shares").alias("share"), "name")
                .unionByName(firsts.withColumn("name", F.col("first"))))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles_of, last, one = ShingleSets(words), None, None
        for batch in batches:
            links = []
            for first, share, _, name, body in zip(*(c.to_pylist() for c in batch.columns)):
                found = shingles_of(body)
                if name == first:
                    last, one = first, found
                elif last == first:
                    both = len(np.intersect1d(one, found, assume_unique=True))
                    if 100 * both >= percent * (len(one) + len(found) - both):
                        links.append((name, first))
            ends = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    links = (with_text(compared.join(wanted.drop("n"), "name"))
             .select("first", "share", (F.col("name") != F.col("first")).alias("other"), "name", "text")
             .repartition("first", "share").sortWithinPartitions("first", "share", "other").mapInArrow(confirm, "a bigint, b bigint"))
    copies = connected_components(links)

    def group_of(rows: DataFrame, name: str, group: str) -> DataFrame:
        found = copies.select(F.col("node").alias(name), F.col("root").alias("_root"))
        return rows.join(found, name, "left").withColumn(group, F.coalesce("_root", name)).drop("_root")

    # Bands that still hold several groups.
    placed = group_of(group_of(tied, "name", "group"), "first", "first_group")
    open_bands = stored(placed.where("group <> first_group").select("band").distinct(), "open-bands")
    members = tied.join(open_bands, "band", "left_semi")
    members = stored(group_of(members.select("band", "name").unionByName(members.select("band", F.col("first").alias("name"))).distinct(),
                              "name", "group"), "open-members")
    blocks = members.groupBy("band").agg(F.expr(f"1 + count(1) div {SKETCHES}").alias("blocks"))
    own = F.pmod(F.xxhash64("name"), F.col("blocks"))
    dealt = (members.join(blocks, "band").select("band", "name", "group", own.alias("own"),
                                                 F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
             .select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "name", "group"))
    alike = (dealt.join(sketches, "name").select("band", "i", "j", "name", "group", "bits").repartition("band", "i", "j")
             .sortWithinPartitions("band", "i", "j").mapInArrow(_alike_across_groups(least), "a bigint, b bigint"))
    families = connected_components(alike)
    families = stored(families.unionByName(families.select(F.col("root").alias("node"), "root").distinct())
                      .select(F.col("node").alias("name"), F.col("root").alias("family")), "families")

    # In each family, sets outside its largest group are compared with all.
    family = stored(group_of(families, "name", "group").join(wanted, "name"), "family-sets")
    sizes = family.groupBy("family", "group").agg(F.sum("n").alias("n"))
    whole = sizes.groupBy("family").agg(F.max_by("group", F.struct("n", "group")).alias("main"),
                                        F.expr(f"1 + sum(n) div {SHINGLES}").alias("columns"),
                                        F.expr(f"1 + (sum(n) - max(n)) div {SHINGLES}").alias("lines"))
    family = family.join(whole, "family").withColumn("scan", F.col("group") != F.col("main"))
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    line, column = (F.pmod(F.xxhash64("name"), F.col(n)) for n in ("lines", "columns"))
    cells = (family.select("family", spread("lines").alias("i"), column.alias("j"), "name", "group", "id", "t", F.lit(False).alias("scan"))
             .unionByName(family.where("scan").select("family", line.alias("i"), spread("columns").alias("j"), "name", "group", "id", "t", "scan")))

    def compare(table: pa.Table) -> pa.Table:
        shingles_of, found = ShingleSets(words), {}
        for name, group, scan, body in zip(*(table[c].to_pylist() for c in ("name", "group", "scan", "text"))):
            before = found.get(name)
            found[name] = (group, scan or bool(before and before[1]), before[2] if before else shingles_of(body))
        groups, scan, sets = zip(*found.values())
        root = joined_groups(list(sets), np.array(groups, np.int64), np.array(scan), percent)
        return pa.table([pa.array(groups, pa.int64()), pa.array(root)], names=["a", "b"])

    joined = connected_components(with_text(stored(cells, "family-blocks")).select("family", "i", "j", "name", "group", "scan", "text")
                                  .groupBy("family", "i", "j").applyInArrow(compare, "a bigint, b bigint"))
    known = group_of(sets.select("name", "d2", "id"), "name", "group").join(
        joined.select(F.col("node").alias("group"), F.col("root").alias("_joined")), "group", "left").withColumn(
        "group", F.coalesce("_joined", "group"))
    known = stored(known.select(F.col("name").alias("d1"), "d2", "id", "group"), "set-groups")
    smallest = known.groupBy("group").agg(F.min("id").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (sketched.select("id", "n", "d1", "d2").join(known.join(smallest, "group").select("d1", "d2", "component"), ["d1", "d2"], "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80% alike, and which one of each stays."""
    return minhash_groups(read_table(spark, data_dir, "documents"), words=4, percent=80)
