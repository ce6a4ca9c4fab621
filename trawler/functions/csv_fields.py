"""CSV record splitting as native expressions.

Each physical line of a link file is one CSV record (comma separator, double
quote quoting, doubled quotes inside quotes). Splitting runs in the JVM with
one regular expression, so scanning never leaves whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trawler.functions.text import col_of

# One raw field: a quoted part (with "" standing for a quote) optionally
# followed by unquoted text up to the next comma, or plain unquoted text.
_FIELD = r'"(?:[^"]|"")*+"[^,]*+|[^,]*+'
# Every field of a record: each match starts at the line start or right after a comma.
_FIELDS = r"(?<=^|,)(" + _FIELD + ")"
_QUOTED = r'^"((?:[^"]|"")*)"(.*)$'

BOM = "\ufeff"


def unquote_field(f: Column) -> Column:
    """Remove CSV quoting from one raw field; text after the closing quote is kept."""
    inner = F.regexp_replace(F.regexp_extract(f, _QUOTED, 1), '""', '"')
    return F.when(f.startswith('"') & f.rlike(_QUOTED),
                  F.concat(inner, F.regexp_extract(f, _QUOTED, 2))).otherwise(f)


def csv_fields(line: Column | str) -> Column:
    """All fields of a CSV record as ``array<string>``, quotes removed, nothing trimmed.

    The empty line has no fields.
    """
    raw = F.regexp_extract_all(col_of(line), F.lit(_FIELDS), 1)
    return F.transform(raw, unquote_field)


def strip_bom(line: Column | str) -> Column:
    """Drop one leading U+FEFF."""
    c = col_of(line)
    return F.when(c.startswith(BOM), F.substring(c, 2, 1 << 30)).otherwise(c)


def field_at(fields: Column, position: Column) -> Column:
    """The 1-based ``position``-th field, null when the record is too short or the field empty."""
    value = F.when(position.isNotNull() & (F.size(fields) >= position),
                   F.element_at(fields, position.cast("int")))
    return F.when(value != "", value)
