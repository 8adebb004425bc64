"""Strict text-to-value parsing that never fails a job.

Raw exports carry junk such as ``x``, ``12..5``, ``n/a`` or ``1,234.50``. These
expressions turn anything that is not a well-formed value into null instead of
raising, and do so with ANSI mode left on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkworks.functions.common import as_col

# A decimal number with optional sign, fraction and exponent, and optional
# surrounding ASCII white space. Group 1 is the number itself.
DECIMAL_PATTERN = r"^[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$"

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def parse_decimal(text) -> Column:
    """Text read as a decimal number, as a double; null when it is not one.

    Unlike a plain cast this rejects hexadecimal, ``Infinity``, ``NaN`` and the
    ``d``/``f`` suffixes that the JVM number parser would accept.
    """
    t = as_col(text)
    return F.when(t.rlike(DECIMAL_PATTERN),
                  F.regexp_extract(t, DECIMAL_PATTERN, 1).try_cast("double"))


def parse_int_truncated(text) -> Column:
    """Text read as a decimal number, truncated toward zero, as a 32-bit int.

    ``4.0`` gives 4, ``-1.9`` gives -1, ``1e2`` gives 100; junk, empty text and
    values outside the 32-bit range give null.
    """
    d = parse_decimal(text)
    # Casting a double to int truncates toward zero; the bounds keep the cast in range.
    return F.when((d > F.lit(INT32_MIN - 1.0)) & (d < F.lit(INT32_MAX + 1.0)), d.cast("int"))


def parse_dmy_date(text) -> Column:
    """A ``dd-MM-yyyy`` text as a date; null when malformed or not a real date
    (``31-02-1991``)."""
    t = as_col(text)
    return F.when(t.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"),
                  F.try_to_date(t, "dd-MM-yyyy"))


def parse_ymd_date(text) -> Column:
    """A ``yyyy-MM-dd`` text as a date; null when malformed or not a real date."""
    t = as_col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))


def parse_timestamp_exact(text, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text as a zone-less timestamp; anything else is null.

    The fields are checked by shape first and then assembled with
    ``try_make_timestamp_ntz``, so the session time zone plays no part.
    """
    if pattern != "yyyy-MM-dd HH:mm:ss":
        return F.try_to_timestamp(as_col(text), F.lit(pattern)).cast("timestamp_ntz")
    rx = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"
    t = as_col(text)
    parts = [F.regexp_extract(t, rx, i).cast("int") for i in range(1, 7)]
    return F.when(t.rlike(rx), F.try_make_timestamp_ntz(*parts))


def parse_dmy_hm(text) -> Column:
    """A ``dd-MM-yyyy HH:mm`` text as a zone-less timestamp; anything else is null."""
    rx = r"^([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{2}):([0-9]{2})\z"
    t = as_col(text)
    day, month, year, hour, minute = [F.regexp_extract(t, rx, i).cast("int") for i in range(1, 6)]
    return F.when(t.rlike(rx),
                  F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)))
