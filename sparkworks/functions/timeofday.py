"""Time-of-day and calendar expressions.

All of these return native ``Column`` expressions, so they run inside
whole-stage code generation and work the same on tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkworks.functions.common import as_col


def hour_from_line(line, field: int = 2) -> Column:
    """Hour of a comma-separated log line: the first two characters of field
    ``field`` (1-based) read as an integer.

    Null when the field is missing or its first two characters are not two
    ASCII digits, so ``9:05``, blank lines and junk give null. Hours above 23 are
    returned as read; ``hour_bucket`` decides what is in range.
    """
    piece = F.get(F.split(as_col(line), ",", -1), F.lit(field - 1))
    head = F.substring(piece, 1, 2)
    return F.when(head.rlike("^[0-9]{2}$"), head.cast("int"))


def hour_bucket(hour, width: int = 6) -> Column:
    """Label of the ``width``-hour time-of-day bucket holding ``hour``.

    With the default width the labels are ``0-6``, ``6-12``, ``12-18`` and
    ``18-24``; the lower bound is inclusive. Hours outside 0-23 and null give null.
    """
    h = as_col(hour)
    lo = F.floor(h / F.lit(width)).cast("int") * F.lit(width)
    label = F.concat(lo.cast("string"), F.lit("-"), (lo + F.lit(width)).cast("string"))
    return F.when(h.between(0, 23), label)


def day_part(ts) -> Column:
    """``morning`` for hours 6-11, ``afternoon`` 12-17, ``evening`` 18-21,
    otherwise ``night``; a null time is also ``night``."""
    h = F.hour(as_col(ts))
    return (F.when(h.between(6, 11), F.lit("morning"))
            .when(h.between(12, 17), F.lit("afternoon"))
            .when(h.between(18, 21), F.lit("evening"))
            .otherwise(F.lit("night")))


def is_weekend(ts) -> Column:
    """1 on Saturday or Sunday, else 0; a null time gives 0."""
    return F.when(F.dayofweek(as_col(ts)).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def calendar_parts(ts) -> dict[str, Column]:
    """Hour, year, month and day of week (Sunday = 1 ... Saturday = 7) of ``ts``."""
    t = as_col(ts)
    return {
        "hour": F.hour(t),
        "year": F.year(t),
        "month": F.month(t),
        "day_of_week": F.dayofweek(t),
    }
