"""Which version of a key holds on which days, when versions overlap or leave gaps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.ordering import last_known_within_key
from sparkworks.session import ship_package


class Sweep:
    """Walks over one key's versions by start day and gives ``(first day, day after the
    last, version)`` for every run of days that one version holds.

    The newest version that is still valid holds, so versions form a stack: when the
    one on top ends, the one below holds again unless it has ended too."""

    def __init__(self, fill_gaps: bool, until: dt.date):
        self.fill_gaps, self.until = fill_gaps, until
        self.valid, self.now, self.open = [], None, None

    def _hold(self, first: dt.date, last: dt.date, version) -> Iterator[tuple]:
        """A run is handed on when the next one begins, since a gap may prolong it."""
        if self.open:
            yield self.open[0], first if self.fill_gaps else self.open[1], self.open[2]
        self.open = (first, last, version)

    def _advance(self, day: dt.date) -> Iterator[tuple]:
        while self.valid and self.now < day:
            end, version = self.valid[-1]
            if end > self.now:
                stop = min(end, day)
                yield from self._hold(self.now, stop, version)
                self.now = stop
            if end <= self.now:
                self.valid.pop()

    def add(self, start: dt.date, end: dt.date, version) -> Iterator[tuple]:
        end = min(end, self.until)
        if end > start:
            yield from self._advance(start)
            self.now = start
            self.valid.append((end, version))

    def close(self) -> Iterator[tuple]:
        yield from self._advance(self.until)
        if self.open:
            yield self.open[0], self.until if self.fill_gaps else self.open[1], self.open[2]


def holding_versions(versions: DataFrame, key: str, start: str, end: str, rank: list[str], fill_gaps: bool = False,
                     until: dt.date = dt.date.max) -> DataFrame:
    """``key``, ``held_from``, ``held_until`` and the version's ``start`` and ``rank`` columns for every
    longest run of days, before ``until``, that one version holds.

    Versions are valid in ``[start, end)``. Of several valid on a day, the one with the latest
    start holds, then the latest end, then the greatest ``rank`` columns in their order
    (nulls lowest). With ``fill_gaps`` a version also holds on the days after it that
    no version covers. Rows without a key, start or end are left out.

    Of a key's versions that start on the same day only the first in that order can
    ever hold. The others are dropped before the shuffle, so a key has at most one row
    for each day of the calendar, however often it occurs.
    """
    ship_package(versions.sparkSession)
    last = F.max(F.struct(F.col(end).alias("_end"), *rank)).alias("_v")
    best = (versions.where(F.col(key).isNotNull() & (F.col(end) > F.col(start))).groupBy(key, start).agg(last)
            .select(key, start, "_v._end", F.struct(start, *[F.col(f"_v.{c}").alias(c) for c in rank]).alias("_v")))
    kind = pa.date32()

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, walk = None, None
        for batch in batches:
            keys, starts, ends = (c.to_pylist() for c in batch.columns[:3])
            values, runs = batch.column(3).to_pylist(), []
            for k, first, stop, version in zip(keys, starts, ends, values):
                if k != now:
                    runs += [(now, *run) for run in walk.close()] if walk else []
                    now, walk = k, Sweep(fill_gaps, until)
                runs += [(now, *run) for run in walk.add(first, stop, version)]
            yield rows(runs, batch.schema)
            schema = batch.schema
        if walk:
            yield rows([(now, *run) for run in walk.close()], schema)

    def rows(runs: list, schema: pa.Schema) -> pa.RecordBatch:
        kinds = [schema.field(0).type, kind, kind, schema.field(3).type]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in runs], t) for i, t in enumerate(kinds)],
                                          names=[key, "held_from", "held_until", "_v"])

    types = dict(best.dtypes)
    held = (best.repartition(key).sortWithinPartitions(key, start)
            .mapInArrow(sweep, f"`{key}` {types[key]}, held_from date, held_until date, _v {types['_v']}"))
    return held.select(key, "held_from", "held_until", "_v.*")


def join_as_of(rows: DataFrame, row_key: str, day: str, unique: str, held: DataFrame, key: str,
               values: list[str]) -> DataFrame:
    """``rows`` with the ``values`` of the version in ``held`` (see ``holding_versions``) that holds on ``day``;
    null where none does. Every row comes back once.

    Rows and versions are put into one order by key and day, and each row takes the last
    version before it. The order is cut into ranges, also within a key (by
    ``unique``), so a key with a large share of the rows is spread over many tasks.
    """
    names = rows.columns
    version = F.struct("held_until", *values)
    both = held.select(F.col(key).cast("bigint").alias("_key"), F.col("held_from").alias("_day"), version.alias("_version")).unionByName(
        rows.select(F.col(row_key).cast("bigint").alias("_key"), F.col(day).cast("date").alias("_day"),
                    F.col(unique).alias("_unique"), F.struct(*names).alias("_row")), allowMissingColumns=True)
    known = last_known_within_key(both, "_key", ["_day", "_unique"], "_version").where("_row IS NOT NULL")
    valid = F.col("_last.held_until") > F.col("_day")
    return known.select("_row.*", *[F.when(valid, F.col(f"_last.{v}")).alias(v) for v in values])
