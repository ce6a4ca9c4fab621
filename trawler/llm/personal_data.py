"""Personal data in whole texts: fixed patterns, and a trained model for other ways to write it.

Patterns find e-mail addresses, IP addresses, payment cards and international
phone numbers. A conditional random field over word shapes, trained from the
table below, adds what the patterns miss, such as local phone numbers or
addresses with "at" and "dot" spelled out in brackets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawler.llm.crf import Field, decode, scores, train, trimmed, word_features
from trawler.llm.words import slices, utf8

KINDS = ("email", "ip", "card", "phone")

# Made-up sentences to train on. {kind|...} marks personal data.
LABELLED = """
Call me at {phone|(415) 555-0134} tomorrow.
Call {phone|415-555-0188} or write to us.
Our office: {phone|(212) 555-0101}, open all day.
Tel. {phone|020 7946 0123} or {phone|020 7946 0991}
You can reach her under {phone|(030) 555-0199}.
my number is {phone|555-867-5309} thanks
Fax {phone|212-555-0145}, second floor
please phone {phone|(617) 555-0112} after six
write to {email|jane [at] mail [dot] example} please
contact {email|john.doe [at] example [dot] org} for help
Send it to {email|info (at) example (dot) com} today
reach {email|sales(at)example(dot)com} by Friday
or mail {email|kim[at]example[dot]net} instead
The card {card|4111-1111-1111-1112} was refused.
paid with {card|4000 0000 0000 0001} yesterday
the host {ip|2001:db8:0:0:0:0:0:1} did not answer
from {ip|fe80:0:0:0:1:2:3:4} to the gateway
call {phone|(718)555-0161} or {phone|646.555.0190} today
ring {phone|303/555-0127} or {phone|5035550148} at night
office {phone|040/5550127} and {phone|0711/555012}, closed on Monday
the address {ip|2001:db8::8a2e:370:7334} is {ip|fe80::1ff:fe23} here
ping {ip|2001:db8:85a3::7334} and {ip|::1} from {ip|2001:0db8:85a3:0000:0000:8a2e:0370:7334}
routes {ip|fd00::c0a8:1f} and {ip|fe80::d4:e5f6:a7b8} to {ip|2a00:1450:4001:81b::200e}.
The serial numbers 9807915762804490 and 4845168114407329 were left out.
number 7536784127813050 4845168114407329 and 5512098833417206
There were 300 400 and 192 168 items in 12 500 boxes, 1 200 000 in all.
v2.0.1-3 11-21-31 7/4/1976 04-07-1976 2.345.678,10 3.4.5 9/10/2011
It began at 10:30:45 and ended at 11:02:07, or 9:15.
call std::vector2 or ns1::f(3) with z::b2 and x1::y
Release 10.4.11 of 17.05.2024 replaces 3.12.0 and 1.2.
Sold 1,250,000 copies for $3,400,000.00 in 12/2019 and 2020/21.
MAC 00:1a:2b:3c:4d:5e and ratio 16:9, verse 3:16-18
The id 1715948400 and 20240517103045 came with 8839201.
See 10.1000/182 and RFC-2119, ISO 8601-1:2019, 0-306-40615-2.
In 1998 there were 250 people at the meeting.
It costs $12.50, or 1,200 for a hundred.
On 2024-05-17 at 10:30 we met for 45 minutes.
Version 2.10.3 came out on 12/04/2021.
See pages 12-19, section 4.2 of the report.
The score was 3-1 (2-0) after 90 minutes.
ISBN 978-3-16-148410-0 is out of print.
Order 20394857 has 3 items in 2 boxes.
In the years 1914-1918 and 1939-1945 it closed.
(see above) He said [sic] that it was so.
Take 2 cups of flour, 100 g of sugar (white) and mix.
the tall man and the dog went home again, then slept.
token = "9f8e7d6c5b4a" was set in the file
x = [1, 2, 3] and y = (4, 5)
Room 101, 3rd floor, building 7
Ref. 2021/03-556 of the 555-page file
items: one, two, three; none of them new!
| 12 | 34 | 56 | and so on
0 1 2 3 4 5 6 7 8 9 10 11 12
Numbers 1000 2000 3000 4000 5000 in a row
"""

IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each "@" looks back over the name before it, so the search is linear."""
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield start, free
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` of all pattern matches, by kind and start; kinds are numbered as in ``KINDS``."""
    found = [(0, *span) for span in _emails(text)]
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in match[0].split(".")):
            found.append((1, *match.span()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *match.span()))
    for match in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append((3, *match.span()))
    return found


def train_field(labelled: str = LABELLED) -> Field:
    """The random field learned from marked sentences, one per line."""
    texts = []
    for line in labelled.strip().splitlines():
        plain, marks = "", []
        for kind, marked, other in re.findall(r"\{(\w+)\|([^}]*)\}|([^{]+)", line):
            if kind:
                marks.append((len(plain), len(plain) + len(marked), KINDS.index(kind) + 1))
            plain += marked or other
        words, features = word_features(*utf8(pa.array([plain])))
        labels = np.zeros(len(features), np.int64)
        for start, end, label in marks:
            labels[(words.end > start) & (words.start < end)] = label
        texts.append((features, labels))
    return train(texts, len(KINDS) + 1)


def _model_spans(field: Field, batch: pa.RecordBatch) -> list[list[tuple[int, int, int]]]:
    """For each text, ``kind, start, end`` in code points of what the random field marks."""
    data, offsets = utf8(batch.column("text"))
    words, features = word_features(data, offsets)
    labels = decode(field, scores(field, features), words.first)
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(batch.num_rows)]
    marked = np.flatnonzero(labels)
    if not len(marked):
        return found
    core = trimmed(data, words)
    doc = np.searchsorted(words.first, marked, "right") - 1
    new = np.flatnonzero((np.diff(marked, prepend=-2) > 1) | (np.diff(labels[marked], prepend=0) != 0)
                         | (np.diff(doc, prepend=-1) != 0))
    for i, upto in zip(new, [*new[1:], len(marked)], strict=True):
        begin = offsets[doc[i]]
        start, end = core.start[marked[i]], core.end[marked[upto - 1]]
        before = len(bytes(data[begin:start]).decode())
        inner = bytes(data[start:end]).decode().rstrip(".,;:!?\"'")
        found[doc[i]].append((int(labels[marked[i]]) - 1, before, before + len(inner)))
    return found


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                            ("by_pattern", pa.bool_())]))


def find_personal_data(documents: DataFrame, field: Field | None = None) -> DataFrame:
    """All columns of ``documents``, with ``personal_data``: the spans found in the whole text.

    Each span has ``kind`` (email, ip, card or phone), ``start`` and ``end`` in
    code points (``end`` exclusive) and ``by_pattern``; spans come by kind, in
    that order, then start. Pattern matches of one kind never overlap, and the
    model only adds spans that touch no pattern match. A null or empty text has
    none. Repeated rows get the same spans.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(field or train_field()))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [[dict(kind=KINDS[k], start=s, end=e, by_pattern=p) for k, s, e, p in spans]
                    for spans in _all_spans(Field(*shared.value), batch)]
            yield pa.record_batch([*batch.columns, pa.array(rows, SPANS)], names=[*batch.schema.names, "personal_data"])

    documents = documents.drop("personal_data").withColumn("text", F.col("text").cast("string"))
    span = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    return documents.mapInArrow(find, ", ".join([*_fields(documents), f"personal_data {span}"]))


def mask_personal_data(documents: DataFrame, field: Field | None = None) -> DataFrame:
    """``documents`` with each span of personal data in ``text`` replaced by its kind, as in ``[email]``.

    Spans that overlap are replaced as one, named after the first. Texts
    without personal data, and null texts, stay as they are.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(field or train_field()))

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            for row, spans in enumerate(_all_spans(Field(*shared.value), batch)):
                if spans:
                    parts, at = [], 0
                    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
                        if start >= at:
                            parts += [texts[row][at:start], f"[{KINDS[kind]}]"]
                        at = max(at, end)
                    texts[row] = "".join([*parts, texts[row][at:]])
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    documents = documents.withColumn("text", F.col("text").cast("string"))
    return documents.mapInArrow(mask, ", ".join(_fields(documents)))


def _all_spans(field: Field, batch: pa.RecordBatch) -> Iterator[list[tuple[int, int, int, bool]]]:
    """For each text ``kind, start, end, by_pattern``; what the model marks must touch no pattern match."""
    for text, more in zip(batch.column("text"), _model_spans(field, batch), strict=True):
        sure = pattern_spans(text.as_py() or "")
        extra = [span for span in more if span[1] < span[2]
                 and not any(span[1] < end and start < span[2] for _, start, end in sure)]
        yield sorted([(*span, True) for span in sure] + [(*span, False) for span in extra])


def _fields(documents: DataFrame) -> list[str]:
    return [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema]
