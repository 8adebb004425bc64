"""Byte and text expressions for whole files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkworks.functions.common import as_col


def utf8_text(content) -> Column:
    """Bytes decoded as UTF-8 exactly; null when they are not valid UTF-8.

    A binary-to-string cast keeps the bytes as they are; ``is_valid_utf8``
    rejects malformed, overlong and surrogate sequences, so only text that a
    strict decoder accepts is returned.
    """
    as_text = as_col(content).cast("string")
    return F.when(F.is_valid_utf8(as_text), as_text)


def is_utf8(content) -> Column:
    """Whether the bytes are valid UTF-8 (null bytes give null)."""
    return F.is_valid_utf8(as_col(content).cast("string"))


def newline_count(content) -> Column:
    """Number of line-feed bytes (0x0A) in binary content.

    The bytes are read as Latin-1, which maps each byte to one character, so
    the count is exact even when the content is not valid UTF-8.
    """
    latin = F.decode(as_col(content), "ISO-8859-1")
    return (F.length(latin) - F.length(F.replace(latin, F.lit("\n"), F.lit("")))).cast("bigint")


def line_count(content) -> Column:
    """Lines of a file: line feeds plus one, so empty content has one line."""
    return newline_count(content) + F.lit(1).cast("bigint")
