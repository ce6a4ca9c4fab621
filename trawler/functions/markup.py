"""Lenient HTML to well-formed XML, so Spark's native ``xpath`` functions apply.

Spark evaluates XPath 1.0 in the JVM, but only over well-formed XML, and one
malformed value fails the whole job. Web pages are rarely well-formed, so a
single Arrow-batched pass repairs each page first. The repair follows HTML's
own recovery rules, kept deliberately small:

* end tags are implied: an open ``li`` closes at the next ``li`` of the same
  list, ``p`` closes at a block element, table cells and rows close at the
  next cell or row, and everything still open closes at the end;
* void elements (``br``, ``meta``, ``img`` ...) are empty;
* ``script`` and ``style`` text is raw: tag-like text inside stays text;
* character references are decoded as HTML5 does, including legacy ones
  written without a semicolon such as ``&amp``;
* every text node is kept, whitespace-only ones too, and comments are kept,
  because positional steps such as ``text()[4]`` count them;
* the doctype, processing instructions and namespace declarations are
  dropped, names are made XML-safe, and the result has one ``html`` root.

An end tag with no matching open element is ignored; ``</body>`` and
``</html>`` close nothing, so text after them stays in the document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = frozenset("area base basefont bgsound br col command embed frame hr image img input "
                 "isindex keygen link meta param source track wbr".split())

# Elements whose start closes an open ``p`` (HTML's "closes a p element" set).
_CLOSES_P = frozenset("address article aside blockquote center details dialog dir div dl "
                      "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
                      "hgroup hr main menu nav ol p pre section summary table ul".split())

# Open elements that a new start tag implicitly closes, keyed by the new tag.
_IMPLIED_CLOSE = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "option": ("option",),
    "optgroup": ("optgroup", "option"),
    "tr": ("tr", "td", "th"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "thead": ("tbody", "tfoot", "thead"),
    "tbody": ("tbody", "tfoot", "thead"),
    "tfoot": ("tbody", "tfoot", "thead"),
    "rt": ("rt", "rp"),
    "rp": ("rt", "rp"),
}

# A search for an element to close implicitly stops at these containers.
_SCOPE = frozenset("html body table template td th caption button object applet marquee "
                   "ul ol menu dl select".split())

# An open ``p`` is found through lists, but not through the other containers.
_P_SCOPE = _SCOPE - {"ul", "ol", "menu", "dl", "select"}

# Tags that need no recovery, as most do: templates repeat them on every page.
_PLAIN_START = re.compile(r'<([a-z][a-z0-9]*)(?: [a-z]+="[^"&<>]*")*>')
_PLAIN_ATTR = re.compile(r' ([a-z]+)="([^"]*)"')
_PLAIN_END = re.compile(r"</([a-z][a-z0-9]*)>")
_PLAIN_LENGTH = 200
_RAW_TEXT = frozenset(HTMLParser.CDATA_CONTENT_ELEMENTS)
# In raw text, markup that may end it or hide its end, other than the plain end tag.
_IN_RAW_TEXT = re.compile(r"!--|/\s*(?:script|style)", re.IGNORECASE)
# The root, and elements whose text the tokenizer reads in another way.
_NOT_PLAIN = frozenset(("html", "plaintext", *HTMLParser.CDATA_CONTENT_ELEMENTS,
                        *getattr(HTMLParser, "RCDATA_CONTENT_ELEMENTS", ())))

_NAME_OK = re.compile(r"[A-Za-z_][A-Za-z0-9._-]*\Z")
_NAME_BAD_CHAR = re.compile(r"[^A-Za-z0-9._-]")
# Characters XML 1.0 does not allow; WS-set members among them become spaces.
_XML_ILLEGAL = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff\ud800-\udfff]")
_NOT_TEXT = re.compile("[&<>\r\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff\ud800-\udfff]")
_XML_ILLEGAL_WS = {"\x0b": " ", "\x0c": " ", "\x1c": " ", "\x1d": " ", "\x1e": " ", "\x1f": " "}


def _xml_chars(text: str) -> str:
    return _XML_ILLEGAL.sub(lambda m: _XML_ILLEGAL_WS.get(m.group(0), ""), text)


def _escape_text(text: str) -> str:
    if _NOT_TEXT.search(text) is None:
        return text
    text = _xml_chars(text).replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
    # Keep carriage returns: an XML parser would otherwise turn them into newlines.
    return text.replace("\r", "&#13;")


def _escape_attr(value: str) -> str:
    value = _xml_chars(value).replace("&", "&amp;").replace("<", "&lt;").replace('"', "&quot;")
    return value.replace("\t", "&#9;").replace("\n", "&#10;").replace("\r", "&#13;")


def _tag_name(name: str) -> str:
    if _NAME_OK.match(name):
        return name
    name = _NAME_BAD_CHAR.sub("_", name)
    return name if _NAME_OK.match(name) else "_" + name


def _comment(text: str) -> str:
    text = _xml_chars(text)
    while "--" in text:
        text = text.replace("--", "- -")
    if text.endswith("-"):
        text += " "
    return f"<!--{text}-->"


@lru_cache(maxsize=4096)
def _plain_start(tag: str, text: str) -> str:
    """The start tag ``text`` of a ``tag`` element as XML."""
    return _Repairer._open_tag(tag, _Repairer._attrs(_PLAIN_ATTR.findall(text)), empty=tag in VOID)


@lru_cache(maxsize=4096)
def _plain_tag(text: str) -> tuple[str, str] | None:
    """The name and XML of the tag ``<text>``, both empty for an end tag that closes nothing; None unless it is plain."""
    text = f"<{text}>"
    end = _PLAIN_END.fullmatch(text)
    if end is not None:
        return ("", "") if _closes_nothing(end[1]) else (end[1], text)
    start = _PLAIN_START.fullmatch(text)
    if start is None or (start[1] in _NOT_PLAIN and start[1] not in _RAW_TEXT):
        return None
    return start[1], _plain_start.__wrapped__(start[1], text)


def _closes_nothing(end_tag: str) -> bool:
    return end_tag in ("html", "body") or end_tag in VOID


class _Repairer(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.out: list[str] = [""]  # slot 0 holds the root start tag
        self.stack: list[str] = []
        self.n_open: Counter[str] = Counter()  # spares the search for elements that aren't open
        self.root_attrs: dict[str, str] = {}

    # -- helpers ---------------------------------------------------------
    @staticmethod
    def _attrs(attrs) -> dict[str, str]:
        kept: dict[str, str] = {}
        for name, value in attrs:
            if not name or name == "xmlns" or ":" in name or not _NAME_OK.match(name):
                continue
            kept.setdefault(name, "" if value is None else value)
        return kept

    @staticmethod
    def _open_tag(name: str, attrs: dict[str, str], empty: bool = False) -> str:
        parts = "".join(f' {k}="{_escape_attr(v)}"' for k, v in attrs.items())
        return f"<{name}{parts}{'/' if empty else ''}>"

    def _close_to(self, index: int) -> None:
        while len(self.stack) > index:
            name = self.stack.pop()
            self.n_open[name] -= 1
            self.out.append(f"</{name}>")

    def _find_open(self, names, scope=_SCOPE) -> int:
        for name in names:
            if self.n_open[name]:
                break
        else:
            return -1
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i]
            if tag in names:
                return i
            if tag in scope:
                return -1
        return -1

    # -- shortcuts for plain tags ----------------------------------------
    def feed_plain(self, page: str) -> bool:
        """Take a whole page without the tokenizer; False if it has other than plain tags, and must be fed to a new parser."""
        parts = iter(page.split("<"))
        self.handle_data(unescape(next(parts)))
        out, stack, n_open = self.out, self.stack, self.n_open
        for part in parts:
            text, closed, data = part.partition(">")
            if not closed:
                return False
            plain = (_plain_tag if len(text) < _PLAIN_LENGTH else _plain_tag.__wrapped__)(text)
            if plain is None:
                if text.startswith("!--") and text.endswith("--", 3):
                    self.handle_comment(text[3:-2])
                elif text == "html":
                    self.handle_starttag(text, [])
                elif text[:8].lower() != "!doctype":
                    return False
            else:
                name, xml = plain
                if text[0] != "/":
                    self._open(name, name, xml)
                    if name in _RAW_TEXT:
                        data = self._raw_text(name, data, parts)
                        if data is None:
                            return False
                elif stack and stack[-1] == name:  # as most end tags do
                    stack.pop()
                    n_open[name] -= 1
                    out.append(xml)
                elif name:
                    self._close(name)
            if data:
                out.append(_escape_text(unescape(data)))
        return True

    def _raw_text(self, tag: str, data: str, parts: Iterator[str]) -> str | None:
        """Take the text of a ``tag`` element, which starts with ``data``; returns what follows its end tag."""
        raw, end = [data], f"/{tag}>"
        for part in parts:
            if part.startswith(end):
                self.handle_data("<".join(raw))
                self.handle_endtag(tag)
                return part[len(end):]
            if _IN_RAW_TEXT.match(part):
                return None
            raw.append(part)
        return None

    def parse_starttag(self, i):
        plain = _PLAIN_START.match(self.rawdata, i, i + _PLAIN_LENGTH)
        if plain is None or plain[1] in _NOT_PLAIN:
            return super().parse_starttag(i)
        self._open(plain[1], plain[1], _plain_start(plain[1], plain[0]))
        return plain.end()

    def parse_endtag(self, i):
        plain = _PLAIN_END.match(self.rawdata, i)
        if plain is None or self.cdata_elem is not None:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1])
        return plain.end()

    def updatepos(self, i, j):
        return j  # nobody asks for line numbers

    # -- parser callbacks ------------------------------------------------
    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs, self_closing=False)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs, self_closing=True)

    def _start(self, tag, attrs, self_closing):
        tag = tag.lower()
        kept = self._attrs(attrs)
        if tag == "html":
            for k, v in kept.items():
                self.root_attrs.setdefault(k, v)
            return
        name = _tag_name(tag)
        # As in HTML, a trailing slash makes only void elements empty.
        self._open(tag, name, self._open_tag(name, kept, empty=tag in VOID))

    def _open(self, tag, name, start_tag):
        if tag in _CLOSES_P:
            i = self._find_open(("p",), scope=_P_SCOPE)
            if i >= 0:
                self._close_to(i)
        closes = _IMPLIED_CLOSE.get(tag)
        if closes:
            i = self._find_open(closes)
            if i >= 0:
                self._close_to(i)
        self.out.append(start_tag)
        if tag not in VOID:
            self.stack.append(name)
            self.n_open[name] += 1

    def handle_endtag(self, tag):
        tag = tag.lower()
        if not _closes_nothing(tag):
            self._close(_tag_name(tag))

    def _close(self, name):
        if not self.n_open[name]:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i] == name:
                self._close_to(i)
                return

    def handle_data(self, data):
        if data:
            self.out.append(_escape_text(data))

    def handle_comment(self, data):
        self.out.append(_comment(data))

    def unknown_decl(self, data):
        # <![CDATA[...]]> and similar are comments in HTML content.
        self.out.append(_comment(data))

    def parse_marked_section(self, i, report=1):
        # The base class stops at sections that it doesn't know, such as "<![if x]>".
        return self.parse_bogus_comment(i, report)

    def handle_pi(self, data):
        # HTML has no processing instructions; "<?...>" is a comment there.
        self.out.append(_comment(data))

    def handle_decl(self, decl):
        pass  # the doctype carries no content

    def result(self) -> list[str]:
        self._close_to(0)
        self.out[0] = self._open_tag("html", self.root_attrs)
        self.out.append("</html>")
        return self.out


_UNCLOSED_TAG = re.compile(r"<(?=[A-Za-z/])")


def _repaired(text: str) -> list[str]:
    parser = _Repairer()
    if parser.feed_plain(text):
        return parser.result()
    # After the last ">" no tag is ever closed; as text, such tags cost the parser no search each.
    closed = text.rfind(">") + 1
    parser = _Repairer()
    parser.feed(text[:closed] + _UNCLOSED_TAG.sub("&lt;", text[closed:]))
    parser.close()
    return parser.result()


def repair_markup(text: str | None) -> str | None:
    """Well-formed XML for one HTML document; None for a missing or empty document."""
    return "".join(_repaired(text)) if text else None


def repaired_pieces(text: str | None) -> list[str] | None:
    """The XML of :func:`repair_markup` in pieces: each is one tag, one comment or (part of) a text.

    A page that the parser gives up on is one that could not be parsed, not the end of the job.
    """
    try:
        return _repaired(text) if text else None
    except (AssertionError, ValueError, RecursionError):
        return None


def repair_or_none(text: str) -> str | None:
    """As :func:`repair_markup`, but None for a page that the parser gives up on."""
    pieces = repaired_pieces(text)
    return None if pieces is None else "".join(pieces)


def _repair_series(texts: pd.Series) -> pd.Series:
    return texts.map(repair_or_none, na_action="ignore").astype(object).where(texts.notna(), None)


# Declared non-deterministic only so that the optimizer never copies the call
# into a pushed-down filter: each page is repaired exactly once.
_repair_udf = F.pandas_udf(_repair_series, T.StringType()).asNondeterministic()


def repair_html(text: Column | str) -> Column:
    """Column expression: HTML text to well-formed XML (null for null or empty text)."""
    return _repair_udf(F.col(text) if isinstance(text, str) else text)
