"""Response bodies as text."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from trawler.functions.text import col_of

_REPLACEMENT = "\ufffd"


def decode_body(body: Column | str) -> Column:
    """Bytes to text as UTF-8, whatever charset the page declares.

    Each maximal invalid byte sequence becomes one U+FFFD; a byte-order mark
    stays as U+FEFF; an empty body gives ''.
    """
    return F.make_valid_utf8(col_of(body).cast("string"))


def is_valid_utf8(body: Column | str) -> Column:
    return F.is_valid_utf8(col_of(body).cast("string"))


def _count_replacement(text: Column) -> Column:
    return ((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(_REPLACEMENT), F.lit(""))))
            / 3).cast("long")


def invalid_sequence_count(body: Column | str) -> Column:
    """How many U+FFFD characters decoding inserts (replacement characters
    already present in the bytes do not count)."""
    raw = col_of(body).cast("string")
    return _count_replacement(decode_body(body)) - _count_replacement(raw)


def _as_gbk(body: bytes) -> str | None:
    try:
        return body.decode("gbk")
    except UnicodeDecodeError:
        return None


def _gbk_series(bodies: pd.Series) -> pd.Series:
    return bodies.map(_as_gbk, na_action="ignore").astype(object)


def decode_gbk(body: Column | str) -> Column:
    """Bytes to text as GBK; null unless every byte belongs to a character of GBK."""
    return F.pandas_udf(_gbk_series, "string")(col_of(body))
