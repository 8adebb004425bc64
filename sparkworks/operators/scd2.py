"""Type 2 slowly changing dimension: apply dated changes while keeping history.

A dimension row is a version ``[validity_start, validity_end)`` of a key's
attributes; the open version ends on a far-future date. A change set for one
date closes the open version of each changed key on that date and adds a new
open version carrying the new value.

Only *effective* changes touch the dimension. A key changes when it has exactly
one open version, its changes for the date hold exactly one distinct non-null
value, that value differs from the open version's value (a null current value
differs from everything), and the date is after the open version's start.
Everything else is left as it was and can be listed with ``rejected_changes``.
These rules make a rerun of the same change set a no-op and make the result
independent of row order.

Plan shape: the dimension is deduplicated by a hash of whole rows (copies
collapse inside each task, and a key with many rows is spread over tasks). The
per-key open-version summary and the per-key change summary are aggregates with
map-side combining; their join yields one row per changed key, which is joined
back to the dimension. A key holding a large share of the rows therefore never
lands whole in one task: aggregates combine it per task, and AQE splits its
rows on the dimension side of the join. A key that changes very often costs
one partial row per task in the change summary's exchange. No side is forced
to broadcast; AQE picks a broadcast at run time when the changed keys are few.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.functions.parsing import parse_dmy_date
from sparkworks.operators.joins import join_keyed

OPEN_END = dt.date(9999, 12, 12)

# Reasons a change row is not applied, in the order they are tested.
REJECT_REASONS = ("unknown_key", "ambiguous_open", "null_value", "unchanged", "conflict",
                  "not_after_start")


def as_date(value) -> dt.date:
    """A ``dd-MM-yyyy`` text, an ISO text or a ``date`` as a ``date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value)
    if len(text) == 10 and text[2] == "-" and text[5] == "-":
        return dt.datetime.strptime(text, "%d-%m-%Y").date()
    return dt.date.fromisoformat(text)


def dmy_text(value) -> str:
    """A date as ``dd-MM-yyyy`` text, the form change dates are stored in."""
    return as_date(value).strftime("%d-%m-%Y")


def parse_dimension(raw: DataFrame, key: str = "cust_id",
                    start: str = "validity_start", end: str = "validity_end") -> DataFrame:
    """Validity texts to dates, and repeated identical rows once.

    The dedup hashes whole rows, so copies collapse inside each task and no key
    is gathered into one task. Rows without a key are not versions of anything
    and are left out, which also lets every use of the result share one plan.
    """
    cols = [c for c in raw.columns if c not in (start, end)]
    return (raw.where(F.col(key).isNotNull())
            .select(*cols, parse_dmy_date(start).alias(start), parse_dmy_date(end).alias(end))
            .distinct())


def round_changes(updates: DataFrame, as_of, date_col: str = "change_date") -> DataFrame:
    """The distinct change rows dated ``as_of``.

    Dates are compared as ``dd-MM-yyyy`` text, which is exact for well-formed
    dates and lets the comparison reach the Parquet scan as a pushed filter.
    """
    return updates.where(F.col(date_col) == F.lit(dmy_text(as_of))).dropDuplicates()


def _open_summary(dim: DataFrame, key: str, value: str, start: str, end: str,
                  carry: list[str]) -> DataFrame:
    """Per key: number of open versions and, for a single one, its start, value
    and carried columns.

    Conditional aggregates rather than a filter: the summary then reads the
    same deduplicated dimension as the join back, so Spark reuses one exchange
    and scans the dimension once. Keys with only closed versions get 0.
    """
    is_open = F.col(end) == F.lit(OPEN_END)
    fields = [F.col(start).alias("o_start"), F.col(value).alias("o_value")] + \
             [F.col(c).alias(f"o_{c}") for c in carry]
    return dim.groupBy(key).agg(F.count_if(is_open).alias("n_open"),
                                F.max(F.when(is_open, F.struct(*fields))).alias("o"))


def _change_summary(changes: DataFrame, key: str, new_value: str) -> DataFrame:
    """Per key: smallest and largest non-null new value; one distinct value iff equal."""
    return changes.groupBy(key).agg(F.min(new_value).alias("lo"), F.max(new_value).alias("hi"))


def _differs(current: Column, new: Column) -> Column:
    return current.isNull() | (current != new)


def effective_changes(dim: DataFrame, changes: DataFrame, as_of, key: str = "cust_id",
                      value: str = "dob", new_value: str = "updated_dob",
                      start: str = "validity_start", end: str = "validity_end",
                      carry: tuple[str, ...] = ("name",)) -> DataFrame:
    """One row per key whose change takes effect: key, carried columns of its
    open version and the new value. Both sides are per-key aggregates that
    combine inside each task before their shuffle, so a key with very many
    versions or changes costs one partial row per task."""
    as_of_d = as_date(as_of)
    opened = _open_summary(dim, key, value, start, end, list(carry))
    summary = _change_summary(changes, key, new_value)
    return (summary.join(opened, key)
            .where((F.col("n_open") == 1)
                   & F.col("lo").isNotNull() & (F.col("lo") == F.col("hi"))
                   & _differs(F.col("o.o_value"), F.col("lo"))
                   & (F.lit(as_of_d) > F.col("o.o_start")))
            .select(key, *[F.col(f"o.o_{c}").alias(c) for c in carry], F.col("lo").alias(value)))


def close_effective(dim: DataFrame, effective: DataFrame, as_of, key: str = "cust_id",
                    end: str = "validity_end") -> DataFrame:
    """Every dimension row; the open version of each effectively changed key
    ends at ``as_of``. One side of the join has one row per changed key, and a key
    with very many versions is spread over several tasks."""
    hit = effective.select(key, F.lit(True).alias("_changed"))
    closes = F.col("_changed").isNotNull() & (F.col(end) == F.lit(OPEN_END))
    return (join_keyed(dim, hit, key, "left")
            .withColumn(end, F.when(closes, F.lit(as_date(as_of))).otherwise(F.col(end)))
            .select(*dim.columns))


def open_effective(effective: DataFrame, as_of, columns: list[str],
                   start: str = "validity_start", end: str = "validity_end") -> DataFrame:
    """The new open versions: the effective value from ``as_of`` to the open end."""
    return (effective.withColumn(start, F.lit(as_date(as_of)))
            .withColumn(end, F.lit(OPEN_END))
            .select(*columns))


def close_versions(dim: DataFrame, changes: DataFrame, as_of, key: str = "cust_id",
                   value: str = "dob", new_value: str = "updated_dob",
                   start: str = "validity_start", end: str = "validity_end") -> DataFrame:
    """Every dimension row; the open version of each effectively changed key ends at ``as_of``."""
    eff = effective_changes(dim, changes, as_of, key, value, new_value, start, end)
    return close_effective(dim, eff, as_of, key, end)


def new_versions(dim: DataFrame, changes: DataFrame, as_of, key: str = "cust_id",
                 value: str = "dob", new_value: str = "updated_dob",
                 start: str = "validity_start", end: str = "validity_end") -> DataFrame:
    """The new open versions created by the effective changes at ``as_of``."""
    carry = tuple(c for c in dim.columns if c not in (key, value, start, end))
    eff = effective_changes(dim, changes, as_of, key, value, new_value, start, end, carry)
    return open_effective(eff, as_of, dim.columns, start, end)


def apply_changes(dim: DataFrame, changes: DataFrame, as_of, key: str = "cust_id",
                  value: str = "dob", new_value: str = "updated_dob",
                  start: str = "validity_start", end: str = "validity_end") -> DataFrame:
    """The dimension after one dated change set: all rows with changed keys'
    open versions closed, plus the new open versions."""
    carry = tuple(c for c in dim.columns if c not in (key, value, start, end))
    eff = effective_changes(dim, changes, as_of, key, value, new_value, start, end, carry)
    return close_effective(dim, eff, as_of, key, end).unionByName(
        open_effective(eff, as_of, dim.columns, start, end))


def rejected_changes(dim: DataFrame, changes: DataFrame, as_of, key: str = "cust_id",
                     value: str = "dob", new_value: str = "updated_dob",
                     start: str = "validity_start", end: str = "validity_end",
                     change_id: str = "update_id") -> DataFrame:
    """Change rows that do not take effect, with the first reason that applies."""
    as_of_d = as_date(as_of)
    opened = _open_summary(dim, key, value, start, end, [])
    summary = _change_summary(changes, key, new_value)
    rows = join_keyed(changes.select(change_id, key, new_value).dropDuplicates([change_id]),
                      summary.join(opened, key, "left"), key, "left")
    nv = F.col(new_value)
    reason = (F.when(F.coalesce(F.col("n_open"), F.lit(0)) == 0, F.lit("unknown_key"))
              .when(F.col("n_open") > 1, F.lit("ambiguous_open"))
              .when(nv.isNull(), F.lit("null_value"))
              .when(~_differs(F.col("o.o_value"), nv), F.lit("unchanged"))
              .when(F.col("lo") != F.col("hi"), F.lit("conflict"))
              .when(~(F.lit(as_of_d) > F.col("o.o_start")), F.lit("not_after_start")))
    return (rows.select(F.col(change_id), F.col(key), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
