"""Message payload expressions: JSON objects, CSV lines wrapped in JSON strings,
and encoding rows back into messages. All are native ``Column`` expressions, so
they work the same on tables and streams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkworks.functions.common import as_col

# One CSV field after its leading comma: a double-quoted field (quotes doubled
# inside) or a run of non-comma characters. Lines get a comma in front, so every
# field, the first included, consumes the comma before it. The possessive repeat
# keeps the matcher's stack flat however long a field is.
_CSV_FIELD = r',("(?:[^"]|"")*+"|[^,]*)'


def json_object_fields(text, fields: list[str]) -> dict[str, Column]:
    """The named top-level members of a JSON object text, as strings.

    A member holding a JSON string gives that string exactly; an absent member
    or a JSON null gives null. Text that is not a JSON object gives null for
    every field. Used in a projection of its own, the text is parsed once.
    """
    parsed = F.from_json(as_col(text), ", ".join(f"`{f}` string" for f in fields))
    ok = is_json_object(text)
    return {f: F.when(ok, parsed.getField(f)) for f in fields}


def is_json_object(text) -> Column:
    """True when the text is one JSON object and nothing else; false otherwise, null included.

    Parsers stop after the first value and ignore what follows, so the text is
    also read as the only item of an array and as the only member of an object:
    no text with something after its object passes both."""
    t, strict = as_col(text), {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
    item = F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<struct<x: string>>", strict)
    member = F.from_json(F.concat(F.lit('{"x":'), t, F.lit("}")), "struct<x: struct<x: string>>", strict)
    return F.coalesce(F.json_object_keys(t).isNotNull() & (F.size(item) == 1) & item[0].isNotNull()
                      & member["x"].isNotNull(), F.lit(False))


def json_string_value(text) -> Column:
    """The value of a text that is a single JSON string; null otherwise."""
    v = F.try_parse_json(as_col(text))
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def csv_fields(line) -> Column:
    """A CSV line split into its fields (comma separated, double-quote quoting,
    doubled quotes inside quotes). Fields are not trimmed; an empty field is an
    empty string."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), as_col(line)), F.lit(_CSV_FIELD), 1)
    quoted = lambda f: f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    return F.transform(raw, lambda f: F.when(
        quoted(f), F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def encode_json(cols: list[str]) -> Column:
    """A row's columns as one JSON object text (null members omitted)."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def encode_csv(cols: list[str]) -> Column:
    """A row's columns as one CSV line: comma separated, fields with commas,
    quotes or line breaks quoted, quotes doubled; ``csv_fields`` reads it back."""
    return F.to_csv(F.struct(*[F.col(c) for c in cols]), {"escape": '"', "quote": '"'})


def encode_payload(cols: list[str], fmt: str = "json") -> Column:
    """A row as message bytes: ``json`` (an object), ``csv`` (one line) or
    ``raw`` (the single column's text as it is)."""
    if fmt == "json":
        text = encode_json(cols)
    elif fmt == "csv":
        text = encode_csv(cols)
    elif fmt == "raw":
        if len(cols) != 1:
            raise ValueError("raw payloads carry exactly one column")
        text = F.col(cols[0]).cast("string")
    else:
        raise ValueError(f"unknown payload format {fmt!r}")
    return F.encode(text, "UTF-8")


def split_field(col, sep: str, names: list[str]) -> list[Column]:
    """The parts of a composite text such as ``city,country``, one column per
    name; missing parts are empty strings."""
    c = as_col(col)
    return [F.split_part(c, F.lit(sep), F.lit(i + 1)).alias(n) for i, n in enumerate(names)]
