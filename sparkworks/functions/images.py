"""Image byte expressions that run in the JVM."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkworks.functions.common import as_col

# The eight bytes every PNG file starts with.
PNG_SIGNATURE_HEX = "89504E470D0A1A0A"


def _be_int(content: Column, offset: int) -> Column:
    """Big-endian unsigned 32-bit integer at a 0-based byte offset."""
    return F.conv(F.hex(F.substring(content, offset + 1, 4)), 16, 10).cast("bigint")


def png_size(content) -> Column:
    """``struct<width:int, height:int>`` from a PNG's header chunk; null when the
    bytes do not start with a PNG signature and an IHDR chunk. Only the first 24
    bytes are read, so a truncated file with an intact header still has a size."""
    c = as_col(content)
    ok = ((F.octet_length(c) >= 24)
          & (F.hex(F.substring(c, 1, 8)) == F.lit(PNG_SIGNATURE_HEX))
          & (F.substring(c, 13, 4) == F.lit(bytearray(b"IHDR"))))
    w, h = _be_int(c, 16), _be_int(c, 20)
    fits = (w <= F.lit(2**31 - 1)) & (h <= F.lit(2**31 - 1))
    return F.when(ok & fits, F.struct(w.cast("int").alias("width"), h.cast("int").alias("height")))


def file_name(path) -> Column:
    """The last segment of a path."""
    return F.regexp_extract(as_col(path), r"([^/]*)$", 1)


def glob_regex(glob: str) -> str:
    """A file-name glob (``*``, ``?``, literals) as an anchored regular expression."""
    out = []
    for ch in glob:
        out.append("[^/]*" if ch == "*" else "[^/]" if ch == "?" else re.escape(ch))
    return "^" + "".join(out) + "$"


def name_matches(path, glob: str) -> Column:
    """Whether the file name of ``path`` matches ``glob``, case-sensitively, as
    the ``pathGlobFilter`` of a file scan does."""
    return file_name(path).rlike(glob_regex(glob))


def label_below(path, root: str = "images/train") -> Column:
    """The folder name directly below ``root`` in the path; empty when the file
    lies directly in ``root`` (or outside it)."""
    return F.regexp_extract(as_col(path), "(?:^|/)" + re.escape(root.strip("/")) + "/([^/]+)/", 1)


def bytes_as_ints(content) -> Column:
    """Binary content as ``array<int>`` of its byte values (0-255).

    Each byte becomes one Latin-1 character, so the split and the code-point
    lookup are linear in the content length.
    """
    latin = F.decode(as_col(content), "ISO-8859-1")
    return F.transform(F.split(latin, "", -1), lambda ch: F.ascii(ch))


def channels_last_bytes(content, channels: int, height: int, width: int) -> Column:
    """Flat channel-first bytes as channel-last ``array<int>``:
    ``out[i] = in[(i mod c) * h * w + i div c]``.

    The bytes are cut into their ``c`` planes, the planes are zipped pixel by
    pixel and the zipped values flattened, so the work is linear in the size.
    """
    plane = height * width
    latin = F.decode(as_col(content), "ISO-8859-1")
    planes = [F.split(F.substring(latin, k * plane + 1, plane), "", -1).alias(f"p{k}") for k in range(channels)]
    zipped = F.arrays_zip(*planes)
    return F.flatten(F.transform(zipped, lambda px: F.array(*[F.ascii(px[f"p{k}"]) for k in range(channels)])))


def interleaved_to_rgb(data, channels) -> Column:
    """Pixel bytes stored B, G, R (optionally with alpha, or a single gray
    channel) per pixel, as R, G, B bytes.

    The bytes are read as Latin-1 text (one character per byte); three or four
    regular-expression passes pick each channel, so the work is linear in the
    image size and stays in the JVM.
    """
    latin = F.decode(as_col(data), "ISO-8859-1")
    n = as_col(channels)

    def pick(k: int, width: int) -> Column:
        return F.regexp_extract_all(latin, F.lit("(?s)" + "(.)" * width), k)

    def to_rgb(width: int) -> Column:
        zipped = F.arrays_zip(pick(3, width).alias("r"), pick(2, width).alias("g"), pick(1, width).alias("b"))
        return F.flatten(F.transform(zipped, lambda px: F.array(px["r"], px["g"], px["b"])))

    gray = F.transform(F.split(latin, "", -1), lambda ch: F.array_repeat(ch, 3))
    chars = (F.when(n == 3, to_rgb(3)).when(n == 4, to_rgb(4))
             .when(n == 1, F.flatten(F.filter(gray, lambda a: F.get(a, 0) != F.lit("")))))
    return F.encode(F.array_join(chars, ""), "ISO-8859-1")
