"""Nearest neighbours by cosine through an inverted multi-index.

Unit vectors are split in two halves and each half is quantised with its own
centroids, so 64 centroids a side give 4,096 cells. A query visits the cells in
order of the summed distance of their two centroids, with a heap, until they
hold the wanted share of all vectors; what they hold is ranked exactly. That share
is the least one that finds enough of the true neighbours within a sample, so
clustered vectors need few cells.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.llm.common import stored
from sparkworks.session import ship_package
from sparkworks.sources.tables import read_table

#: Vectors and queries that one task compares at most, roughly.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 4_000


@dataclass
class MultiIndex:
    """Centroids of both halves and the share of all vectors in each cell."""

    first: np.ndarray
    second: np.ndarray
    share: np.ndarray | None = None

    def distances(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances to both sets of centroids."""
        half = self.first.shape[1]
        return _squared(units[:, :half], self.first), _squared(units[:, half:], self.second)

    def radius(self, near: np.ndarray, far: np.ndarray, wanted: float) -> float:
        """The summed distance up to which cells hold ``wanted`` of all vectors."""
        rows, columns = np.argsort(near), np.argsort(far)
        heap, seen, last = [(near[rows[0]] + far[columns[0]], 0, 0)], 0.0, 0.0
        while heap and seen < wanted:
            last, i, j = heapq.heappop(heap)
            seen += self.share[rows[i], columns[j]]
            if j + 1 < len(columns):
                heapq.heappush(heap, (near[rows[i]] + far[columns[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (near[rows[i + 1]] + far[columns[0]], i + 1, 0))
        return last if heap else np.inf


def _squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)


def _centroids(points: np.ndarray, wanted: int, rounds: int = 12) -> np.ndarray:
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(0).permutation(len(points))[:wanted]].copy()
    for _ in range(rounds):
        nearest = _squared(points, centres).argmin(1)
        for i in range(len(centres)):
            if (mine := nearest == i).any():
                centres[i] = points[mine].mean(0)
    return centres


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1) if len(column) else np.empty((0, 1))


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1. Those of one component get a second one, 0, to have two halves."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return units if units.shape[1] > 1 else np.hstack([units, np.zeros_like(units)])


def share_to_visit(index: MultiIndex, units: np.ndarray, k: int, recall: float, asked: int = 400) -> float:
    """The share of all vectors that a query must rank to find ``recall`` of its ``k`` nearest, measured for the
    first ``asked`` of the sampled ``units``. Neighbours are farther apart in a sample than among
    all vectors, so the share is rather too large than too small."""
    near, far = index.distances(units)
    a, b, needed = near.argmin(1), far.argmin(1), []
    for i in range(min(asked, len(units))):
        likeness, reach = units @ units[i], near[i, a] + far[i, b]
        likeness[i] = -np.inf
        best = np.argsort(-likeness, kind="stable")[:min(k, len(units) - 1)]
        needed.extend(np.searchsorted(np.sort(reach), reach[best], "right") / len(units))
    return float(np.quantile(needed, recall, method="higher")) if needed else 1.0


def _usable(vector: str) -> Column:
    """No missing or non-finite component, and not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.col(vector).isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
            centroids: int = 64, sample: int = 20_000, recall: float = 0.95) -> DataFrame:
    """The ``k`` nearest found for each row that satisfies ``is_query``: ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score`` (cosine); ties go to the smaller id.

    Centroids are fitted on at most ``sample`` vectors, chosen by a hash of the id;
    every vector is indexed. A query ranks as many vectors as it takes to find ``recall`` of all neighbours in
    the sample, and at least ``k`` if there are so many. Vectors that are null, zero, of
    another length than most (of two equally common lengths the shorter counts), or hold
    null or non-finite components take no part, nor do null ids. A repeated id stands
    for the smallest of its vectors. No task compares more than a block of vectors
    with a block of queries, however full a cell is.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = (vectors.where(F.col(key).isNotNull() & _usable(vector)).groupBy(F.col(key).cast("bigint").alias("id"))
            .agg(F.min(F.col(vector).cast("array<double>")).alias("v"), F.max(is_query).alias("asks")))
    schema = "query_id bigint, vec_id bigint, score double"
    common = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return spark.createDataFrame([], schema).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    rows = rows.where(F.size("v") == common["width"])
    few = rows.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()["v"].tolist()
    units = _units(np.array(few))
    half = units.shape[1] // 2
    index = MultiIndex(_centroids(units[:, :half], centroids), _centroids(units[:, half:], centroids))
    visited_share = share_to_visit(index, units, k, recall)
    sent = spark.sparkContext.broadcast(index)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, far = sent.value.distances(_units(_matrix(batch.column(1))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.argmin(1).astype(np.int32)),
                                              pa.array(far.argmin(1).astype(np.int32))],
                                             names=["id", "v", "asks", "a", "b"])

    indexed = stored(rows.mapInArrow(
        assign, "id bigint, v array<double>, asks boolean, a int, b int"), "vector-index")
    cells = indexed.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("q")).toPandas()
    share = np.zeros((len(index.first), len(index.second)))
    share[cells["a"], cells["b"]] = cells["n"] / cells["n"].sum()
    wanted = max(visited_share, (k + 1) / max(1, int(cells["n"].sum())))  # the query itself is among them
    chunks = [max(1, -(-int(n) // BLOCK_VECTORS)) for n in share.sum(1) * cells["n"].sum()]
    teams = max(1, -(-int(cells["q"].sum()) // BLOCK_QUERIES))
    full = spark.sparkContext.broadcast(MultiIndex(index.first, index.second, share))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each first-half centroid and chunk in a query's reach."""
        for batch in batches:
            near, far = full.value.distances(_units(_matrix(batch.column(1))))
            out = []
            for i, query in enumerate(batch.column(0).to_pylist()):
                reach = full.value.radius(near[i], far[i], wanted)
                out += [(i, a, c, query % teams, reach) for a in np.flatnonzero(near[i] + far[i].min() <= reach).tolist()
                        for c in range(chunks[a])]
            at, a, c, team, reach = map(list, zip(*out)) if out else ([], [], [], [], [])
            rows_at = pa.array(at, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows_at), batch.column(1).take(rows_at), pa.array(a, pa.int32()),
                 pa.array(c, pa.int32()), pa.array(team, pa.int32()), pa.array(reach, pa.float64())],
                names=["id", "v", "a", "chunk", "team", "reach"])

    def rank(queries: pa.Table, entries: pa.Table) -> pa.Table:
        out = ([], [], [])
        if queries.num_rows and entries.num_rows:
            asked, held = (_matrix(t["v"].combine_chunks()) for t in (queries, entries))
            ids, a = entries["id"].to_numpy(), queries["a"][0].as_py()
            near, far = full.value.distances(_units(asked))
            visited = near[:, a, None] + far[:, entries["b"].to_numpy()] <= queries["reach"].to_numpy()[:, None] + 1e-12
            lengths = np.linalg.norm(held, axis=1)
            for q, vector, own, mask in zip(queries["id"].to_pylist(), asked, _units(asked) @ _units(held).T, visited):
                at = np.flatnonzero(mask & (ids != q))
                if len(at) > k:
                    at = at[own[at] >= np.partition(own[at], -k)[-k] - 1e-9]
                exact = (held[at] * vector).sum(1) / (lengths[at] * np.linalg.norm(vector))
                best = np.lexsort((ids[at], -exact))[:k]
                out[0].extend([q] * len(best))
                out[1].extend(ids[at][best].tolist())
                out[2].extend(exact[best].tolist())
        return pa.table([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())],
                        names=["query_id", "vec_id", "score"])

    queries = indexed.where("asks").select("id", "v").mapInArrow(
        visit, "id bigint, v array<double>, a int, chunk int, team int, reach double")
    sizes = spark.createDataFrame(list(enumerate(chunks)), "a int, chunks int")
    entries = (indexed.join(F.broadcast(sizes), "a")  # one row per centroid
               .select("id", "v", "a", "b", F.pmod(F.xxhash64("id"), "chunks").cast("int").alias("chunk"),
                       F.explode(F.sequence(F.lit(0), F.lit(teams - 1))).alias("team")))
    block = ["a", "chunk", "team"]
    found = queries.groupBy(*block).cogroup(entries.groupBy(*block)).applyInArrow(rank, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, to watch how near the
    corpus's items lie to each other."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
