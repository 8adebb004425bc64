"""Packing tokenised documents into fixed-length training sequences.

Each task keeps a fixed number of open windows. The rest of a document that
does not fill a window of its own goes where it leaves the least room. When it
fits nowhere, the fullest window is topped up with its beginning and emitted.
What stays open at the end is merged: first within the task, then across tasks,
so padding does not grow with the number of tasks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkworks.llm.bpe import fast_encoder, read_definition
from sparkworks.llm.common import stored
from sparkworks.session import ship_package
from sparkworks.sources.tables import read_table

#: Tasks whose last, partly filled windows are merged together.
TASKS_MERGED = 512

_FIELDS = [("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
           ("sequence_id", pa.int64()), ("offset", pa.int64())]
_PIECE = T.StructType([T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType()),
                       T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
                       T.StructField("offset", T.LongType())])


class Packer:
    """Bounded-space packing of pieces ``(owner, start, ids, doc_tokens)``, where
    ``ids`` are packed 32-bit numbers. Emitted pieces gain sequence and offset."""

    def __init__(self, capacity: int, open_windows: int, first_sequence: int):
        self.room, self.limit, self.next = 4 * capacity, open_windows, first_sequence
        self.open: list[tuple[int, int]] = []  # (bytes free, window), fullest first
        self.windows: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for owner, start, ids, total in pieces:
            self.done.append((owner, start, ids, total, self.next, offset))
            offset += len(ids) // 4
        self.next += 1

    def add(self, owner, start: int, ids: bytes, total: int) -> None:
        while len(ids) >= self.room:
            self._emit([(owner, start, ids[:self.room], total)])
            start, ids = start + self.room // 4, ids[self.room:]
        while ids:
            at = bisect_left(self.open, (len(ids), -1))
            if at < len(self.open):
                free, window = self.open.pop(at)
            elif len(self.open) < self.limit:
                free, window = self.room, max(self.windows, default=-1) + 1
                self.windows[window] = []
            else:  # fits nowhere: fill up the fullest
                free, window = self.open.pop(0)
            part, ids = ids[:free], ids[free:]
            self.windows[window].append((owner, start, part, total))
            start += len(part) // 4
            if len(part) == free:
                self._emit(self.windows.pop(window))
            else:
                insort(self.open, (free - len(part), window))

    def merge_open(self) -> list[tuple]:
        """Close all windows: fill whole sequences from them and return the rest,
        less than one sequence."""
        pieces = [p for window in sorted(self.windows) for p in self.windows[window]]
        self.open, self.windows = [], {}
        self.limit = 1
        for piece in pieces:
            self.add(*piece)
        rest = [p for window in self.windows.values() for p in window]
        self.open, self.windows = [], {}
        return rest

    def emit_by_powers(self, rest: list[tuple]) -> None:
        """Emit ``rest`` as sequences whose lengths are powers of two, which need no padding."""
        left = sum(len(p[2]) for p in rest) // 4
        while left:
            size = 4 << (left.bit_length() - 1)
            left -= size // 4
            taken = []
            while size:
                owner, start, ids, total = rest.pop(0)
                taken.append((owner, start, ids[:size], total))
                if len(ids) > size:
                    rest.insert(0, (owner, start + size // 4, ids[size:], total))
                size -= len(taken[-1][2])
            self._emit(taken)


def _batch(pieces: list[tuple], row_type: pa.DataType, *more: pa.Array) -> pa.RecordBatch:
    columns = list(zip(*pieces)) or [[]] * 6
    arrays = [pa.array(columns[0], row_type), *[pa.array(c, kind) for c, (_, kind) in zip(columns[1:], _FIELDS)]]
    return pa.RecordBatch.from_arrays([*arrays, *more], names=["row", *[n for n, _ in _FIELDS], "open"][:6 + len(more)])


def pack_texts(docs: DataFrame, text: str = "text", keep: list[str] | None = None, capacity: int = 2048,
               open_windows: int = 64, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """One row per piece of a document: ``row`` (the columns in ``keep``), ``start``
    (the document's ids before it), ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.

    Every row is a document of its own, ended by ``end_id``; null and empty texts
    consist of that id alone. All sequences hold ``capacity`` ids but the very
    last ones, whose lengths are powers of two. The packed pieces are written to
    the shared folder once, and only the tasks' last windows are shuffled.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(read_definition(tokenizer))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    end = np.uint32(end_id).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, row_type = fast_encoder(sent.value), None
        packer = Packer(capacity, open_windows, TaskContext.get().partitionId() << 32)
        for batch in batches:
            row_type = batch.column(0).type
            for owner, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(body.as_py()) + end
                packer.add(owner, 0, ids, len(ids) // 4)
                if len(packer.done) >= 2000:
                    yield _batch(packer.done, row_type, pa.array([False] * len(packer.done)))
                    packer.done = []
        if row_type is not None:
            rest = packer.merge_open()
            last = [(*piece, packer.next, 0) for piece in rest]
            yield _batch(packer.done + last, row_type, pa.array([False] * len(packer.done) + [True] * len(last)))

    schema = T.StructType([rows.schema["row"], *_PIECE.fields])
    packed = stored(rows.mapInArrow(pack, T.StructType([*schema.fields, T.StructField("open", T.BooleanType())])),
                    "packed")

    def merge(table: pa.Table) -> pa.Table:
        pieces = sorted(table.drop_columns(["bucket"]).to_pylist(), key=lambda p: (p["sequence_id"], p["place"]))
        packer = Packer(capacity, 1, (1 << 62) + (pieces[0]["sequence_id"] >> 32 << 32))
        for p in pieces:
            packer.add(p["row"], p["start"], p["ids"], p["doc_tokens"])
        packer.emit_by_powers(packer.merge_open())
        return pa.Table.from_batches([_batch(packer.done, table.schema.field("row").type)])

    last = (packed.where("open").withColumn("place", F.monotonically_increasing_id())
            .withColumn("bucket", F.expr(f"shiftright(sequence_id, 32) div {TASKS_MERGED}")))
    merged = last.drop("open", "offset").groupBy("bucket").applyInArrow(merge, schema)
    return packed.where("NOT open").drop("open").unionByName(merged)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a
    checksum of its ids: the manifest to verify packed files against."""
    pieces = pack_texts(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return pieces.select(F.col("row.doc_id").alias("doc_id"), "start", F.expr("length(ids) div 4").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
