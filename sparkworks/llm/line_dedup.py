"""Dropping lines that many documents share: menus, notices, licence lines.

Lines are compared by a key (white space stripped at both ends, ASCII letters in
lower case). Only 128-bit hashes of keys and texts are shuffled to find what to
drop; the texts themselves move once, to be put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkworks.llm.common import BLANKS, likely_among, map_texts, stored
from sparkworks.llm.minhash import minhash_groups
from sparkworks.sources.tables import read_table

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(BLANKS)), _UPPER, _UPPER.lower())


def _hashes(value: Column, name: str) -> list[Column]:
    """Two independent 64-bit hashes, ``<name>1`` and ``<name>2``."""
    return [F.xxhash64(F.lit(seed), value).alias(f"{name}{seed}") for seed in (1, 2)]


def _rebuild():
    def each(texts: list[str], drops: list) -> list[list]:
        counts, dropped, kept = [], [], []
        for text, drop in zip(texts, drops):
            lines = text.split("\n")
            gone = set(drop or ())
            counts.append(len(lines))
            dropped.append(len(gone))
            kept.append("\n".join([x for i, x in enumerate(lines) if i not in gone]) if gone else text)
        return [counts, dropped, kept]

    return each


def _shared_by_different(held: DataFrame, texts: DataFrame, min_documents: int) -> DataFrame:
    """Keys (``k1``, ``k2``) in at least ``min_documents`` texts that are no near copies
    of each other. Only keys that enough different texts hold can be such, so groups
    of near copies are formed among the texts with one of those. A few other texts
    pass the filter; they add true links only. Of equal texts one goes on."""
    held = held.distinct()
    likely = held.groupBy("k1", "k2").count().where(F.col("count") >= min_documents).select("k1", "k2")
    held = stored(held.join(likely, ["k1", "k2"], "left_semi"), "likely-shared-lines")
    once = likely_among(texts, "t1", held).groupBy("t1").agg(F.first("text").alias("text"))
    groups = minhash_groups(once, key="t1")
    return (held.join(groups.groupBy("t1").agg(F.min("component_id").alias("group")), "t1")
            .select("k1", "k2", "group").distinct().groupBy("k1", "k2").count())


def drop_shared_lines(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                      min_documents: int = 10, min_length: int = 1, count_copies: bool = True) -> DataFrame:
    """``row`` (the columns in ``keep``), ``n_lines``, ``n_dropped`` and ``kept``, the
    text without the lines whose key has at least ``min_length`` characters and
    occurs in at least ``min_documents`` documents.

    Every row counts as a document, repeated rows too. Without ``count_copies``, equal
    texts and near copies (five-word shingles 80% alike) count as one document, so that
    a text does not lose its lines for having been copied often. A null or empty text is one
    empty line, and empty lines always stay unless ``min_length`` is 0. Common keys
    and positions to drop are written to the shared folder first, so that a line or
    text held by a large share of all documents can be split over tasks in the joins.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.split(body, "\n", -1)
    long_enough = lambda key: F.char_length(key) >= min_length
    keys = F.array_distinct(F.filter(F.transform(lines, line_key), long_enough))
    if count_copies:
        counted = docs.select(F.explode(keys).alias("key")).select(*_hashes(F.col("key"), "k")).groupBy("k1", "k2").count()
    else:
        text_id = _hashes(body, "t")[0]
        held = docs.select(text_id, F.explode(keys).alias("key")).select("t1", *_hashes(F.col("key"), "k"))
        counted = _shared_by_different(held, docs.select(text_id, body.alias("text")), min_documents)
    common = stored(counted.where(F.col("count") >= min_documents).select("k1", "k2"), "shared-lines")
    places = (docs.select(*_hashes(body, "t"), F.posexplode(lines).alias("place", "line"))
              .select("t1", "t2", "place", line_key(F.col("line")).alias("key")).where(long_enough(F.col("key")))
              .select("t1", "t2", "place", *_hashes(F.col("key"), "k")))
    drops = stored(places.join(common, ["k1", "k2"], "left_semi")
                   .groupBy("t1", "t2").agg(F.collect_set("place").alias("drops")), "dropped-lines")
    names = keep or docs.columns
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), body.alias("text"), *_hashes(body, "t"))
    rebuilt = map_texts(whole.join(drops, ["t1", "t2"], "left"), "text", ["row"], T.StructType([
        T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType()),
        T.StructField("kept", T.StringType())]), _rebuild, beside=("drops",))
    return rebuilt.select("row.row", "n_lines", "n_dropped", "kept")


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before, lines dropped and a digest of the text that stays, for every document."""
    return drop_shared_lines(read_table(spark, data_dir, "documents"), keep=["doc_id"]).select(
        F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped",
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


#: The same in SQL.
SHARED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
common AS (
    SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(c.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (c.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common c USING (key)
GROUP BY doc_id
"""
