"""Text of HTML cells with built-in string expressions (no HTML parser, no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"

# Named entities decoded in cell text; '&amp;' is decoded last so '&amp;lt;' stays '&lt;'.
NAMED_ENTITIES = (("&nbsp;", NBSP), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'))
AMPERSAND = ("&amp;", "&")
NUMERIC_ENTITY = r"&#([0-9]{1,7}|[xX][0-9a-fA-F]{1,6});"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_tags(c) -> Column:
    """Remove every ``<...>`` tag, keeping the text between tags."""
    return F.regexp_replace(_col(c), r"<[^>]*>", "")


def _code_point_text(ref: Column) -> Column:
    """Character for a numeric reference body such as ``'38'`` or ``'x26'``.

    Code points are written as UTF-16 big-endian units (a surrogate pair above
    U+FFFF) and decoded, which keeps the work inside the JVM.
    """
    is_hex = F.lower(F.substring(ref, 1, 1)) == "x"
    cp = F.when(is_hex, F.conv(F.substring(ref, 2, 16), 16, 10)).otherwise(ref).cast("long")
    bmp = F.lpad(F.hex(cp), 4, "0")
    off = cp - F.lit(0x10000)
    pair = F.concat(F.lpad(F.hex(F.lit(0xD800) + F.shiftright(off, 10)), 4, "0"),
                    F.lpad(F.hex(F.lit(0xDC00) + (off % 1024)), 4, "0"))
    units = F.when(cp < 0xD800, bmp).when(cp < 0xE000, None).when(cp < 0x10000, bmp) \
             .when(cp <= 0x10FFFF, pair)
    return F.decode(F.unhex(units), "UTF-16BE")


def decode_entities(c) -> Column:
    """Decode ``&nbsp; &lt; &gt; &quot;``, numeric references, then ``&amp;``."""
    out = _col(c)
    refs = F.array_distinct(F.regexp_extract_all(out, F.lit(NUMERIC_ENTITY), 1))
    out = F.aggregate(
        refs, out,
        lambda acc, ref: F.replace(acc, F.concat(F.lit("&#"), ref, F.lit(";")),
                                   F.coalesce(_code_point_text(ref), F.concat(F.lit("&#"), ref, F.lit(";")))))
    for entity, text in NAMED_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(text))
    return F.replace(out, F.lit(AMPERSAND[0]), F.lit(AMPERSAND[1]))


def trim_space(c) -> Column:
    """Trim leading and trailing white space, non-breaking space included."""
    return F.regexp_replace(_col(c), r"^[\s\u00a0]+|[\s\u00a0]+$", "")


def cell_text(c) -> Column:
    """Visible text of a cell: tags removed, entities decoded, white space trimmed."""
    return trim_space(decode_entities(strip_tags(c)))
