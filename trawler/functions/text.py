"""Whitespace, NA-token and URL rules as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that Python's str.strip() removes by default, in code
# point order: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
      "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
      "\u2028\u2029\u202f\u205f\u3000")

# Cell values that the pandas CSV reader turns into a missing value by
# default; such a link is never fetched. Matching is exact and case-sensitive.
NA_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
             "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
             "n/a", "nan", "null")

# The placeholder that POI pages show instead of a phone number
# ("none" followed by a full-width comma).
PHONE_PLACEHOLDER = "\u65e0\uff0c"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove WS-set characters from both ends, like Python's ``str.strip()``."""
    return F.btrim(col_of(c), F.lit(WS))


def has_ws_edge(c: Column | str) -> Column:
    """True when the value starts or ends with a WS-set character."""
    c = col_of(c)
    return strip_ws(c) != c


def is_ws_only(c: Column | str) -> Column:
    """True for a non-null value made only of WS-set characters (or empty)."""
    return strip_ws(c) == F.lit("")


def is_na_token(c: Column | str) -> Column:
    return col_of(c).isin(*NA_TOKENS)


def is_blank_link(c: Column | str) -> Column:
    """A link not worth fetching: null, whitespace only, or an NA token."""
    c = col_of(c)
    return c.isNull() | is_na_token(c) | is_ws_only(c)


def request_url(link: Column | str) -> Column:
    """The URL actually requested for a link cell.

    The cell is stripped of WS-set characters, any ``#fragment`` is removed
    and the scheme (the text before ``://``) is lower-cased.
    """
    stripped = strip_ws(link)
    no_fragment = F.regexp_replace(stripped, r"(?s)#.*$", "")
    scheme = F.regexp_extract(no_fragment, r"^([^:/?#]+)://", 1)
    return (F.when(scheme == "", no_fragment)
            .otherwise(F.concat(F.lower(scheme), F.substring(no_fragment, F.length(scheme) + 1, 1 << 30))))


def url_host(url: Column | str) -> Column:
    """Lower-cased text between ``://`` and the next ``/``, ``?``, ``#`` or the end."""
    return F.lower(F.regexp_extract(col_of(url), r"://([^/?#]*)", 1))


def status_class(status: Column | str) -> Column:
    """'2xx' .. '5xx' by HTTP status, or 'error' when no status came back."""
    s = col_of(status)
    return (F.when(s.isNull(), F.lit("error"))
            .otherwise(F.concat((s / 100).cast("int").cast("string"), F.lit("xx"))))


def bigram_set(c: Column | str) -> Column:
    """Distinct adjacent-character pairs of a string (a 1-character string gives itself)."""
    c = col_of(c)
    n = F.length(c)
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                        lambda i: F.substring(c, i, 2))
    return F.when(n <= 1, F.array(c)).otherwise(F.array_distinct(pairs))
