import csv
import random
import xml.dom.minidom
from html.parser import HTMLParser

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trawler.functions.body import decode_body, invalid_sequence_count, is_valid_utf8
from trawler.functions.csv_fields import csv_fields, strip_bom
from trawler.functions.markup import repair_markup
from trawler.functions.text import NA_TOKENS, WS, is_blank_link, request_url, strip_ws, url_host


def test_ws_is_python_strip_set():
    expected = "".join(c for c in map(chr, range(0x110000)) if c.strip() == "")
    assert WS == expected and len(WS) == 29


def test_strip_and_blank_rules(spark):
    values = ["  x ", "\u3000\t", " ", " NA", "NA", "Na", "", None, "\xa0http://a/\xa0", "nan", "#N/A N/A"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(strip_ws("v").alias("s"), is_blank_link(F.col("v")).alias("b")).collect()
    for v, row in zip(values, got):
        if v is None:
            assert row.s is None and row.b is True
            continue
        assert row.s == v.strip()
        assert row.b == (v.strip() == "" or v in NA_TOKENS)


def test_request_url_and_host(spark):
    cases = {
        " HTTPS://Poi.Example.com/a?x=1#frag ": ("https://Poi.Example.com/a?x=1", "poi.example.com"),
        "\u3000http://h/p#": ("http://h/p", "h"),
        "HtTp://x.test": ("http://x.test", "x.test"),
        "no-scheme/path#f": ("no-scheme/path", ""),
    }
    df = spark.createDataFrame([(k,) for k in cases], "link string")
    got = {r.link: (r.url, r.host) for r in df.select(
        "link", request_url("link").alias("url"), url_host(request_url("link")).alias("host")).collect()}
    assert got == cases


csv_cell = st.text(alphabet=st.sampled_from(list('ab ,"\u3000\t') + ["\u82f9"]), max_size=8)


@settings(max_examples=60, deadline=None)
@given(st.lists(csv_cell, min_size=1, max_size=5))
def test_csv_fields_match_python_csv(spark, cells):
    # A record written by Python's csv module must split back into the same cells.
    import io
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(cells)
    line = buf.getvalue()
    if line == "":
        return
    got = spark.createDataFrame([(line,)], "line string").select(csv_fields("line").alias("f")).first().f
    assert got == next(csv.reader([line]))


def test_csv_fields_quote_then_text_and_bom(spark):
    lines = ['"""a""b",c', 'x,"y,z",', '\ufefflink,id', '"ab"cd,e']
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    got = [r.f for r in df.select(csv_fields(strip_bom("line")).alias("f")).collect()]
    assert got == [next(csv.reader([v.lstrip("\ufeff")])) for v in lines]


def test_decode_matches_python_replacement(spark):
    samples = [bytes([0x61, 0xFF, 0x62]), b"\xef\xbb\xbfhi", b"", "\u65e0\uff0c".encode("gbk"),
               b"\xe4\xb8", b"\xf0\x9f\x98", b"ok\xef\xbf\xbdx\xc3", bytes(range(0x7b, 0x100))]
    df = spark.createDataFrame([(b,) for b in samples], "body binary")
    rows = df.select(decode_body("body").alias("t"), invalid_sequence_count("body").alias("n"),
                     is_valid_utf8("body").alias("v")).collect()
    for raw, row in zip(samples, rows):
        text = raw.decode("utf-8", "replace")
        assert row.t == text
        assert row.n == text.count("\ufffd") - raw.count(b"\xef\xbf\xbd")
        try:
            raw.decode("utf-8")
            assert row.v
        except UnicodeDecodeError:
            assert not row.v


POI_PAGE = """<html><body>
<div class="POILeftA"><h1> {name} </h1></div>
<ul class="POI_ulA">
<li>Updated</li>
<li> <span>Address:</span> <a>{city}</a> <a>{district}</a> {street} </li>
<li class="telCls"> <span>Phone:</span> {phone} </li>
<li><span>Type:</span> {type} </li>
</ul>
</body></html>"""


def _poi(spark, html):
    from trawler.operators.extract import poi_records
    df = spark.createDataFrame([(1, html.encode("utf-8") if html is not None else None)], "k int, body binary")
    return poi_records(df, ["k"]).first()


def _flat(row):
    p = row.poi
    return (p.name, p.address.city, p.address.district, p.address.street, p.phone_number, p.type)


def test_poi_page_tidy_and_variants(spark):
    page = POI_PAGE.format(name="Shop", city="C", district="D", street="1 Main St", phone="555-1", type="T")
    assert _flat(_poi(spark, page)) == ("Shop", "C", "D", "1 Main St", "555-1", "T")
    assert _flat(_poi(spark, page.replace("<a>D</a>", "<a></a>")))[2:4] == ("", "1 Main St")
    assert _flat(_poi(spark, page.replace(" <a>D</a>", "")))[2:4] == ("", "")
    assert _flat(_poi(spark, page.replace('<li> <span>Address', '<li><span>Address')))[3] == ""
    assert _flat(_poi(spark, page.replace('"POILeftA"', '"POILeftA x"')))[0] == ""
    assert _flat(_poi(spark, page.replace("<h1> Shop </h1>", "<h1> <b>x</b>Shop</h1>")))[0] == ""
    assert _flat(_poi(spark, page.replace("Shop", "A &amp; B")))[0] == "A & B"
    assert _flat(_poi(spark, page.replace("555-1", "\u65e0\uff0c")))[4] == ""


def test_poi_untidy_page_gives_tidy_record(spark):
    tidy = POI_PAGE.format(name="Shop", city="C", district="D", street="1 Main St", phone="555-1", type="T")
    untidy = ("<!DOCTYPE html>\n<html><head><meta charset=utf-8><script>if(a<b){x('</li>')}</script></head>"
              + tidy.replace("<html>", "").replace("</li>", "").replace(" Shop ", "&nbsp;Shop&nbsp;")
              .replace("</body></html>", ""))
    assert _flat(_poi(spark, untidy)) == _flat(_poi(spark, tidy))


def test_poi_no_markup_and_empty(spark):
    assert _flat(_poi(spark, "<html><body><p>verify you are human</p></body></html>")) == ("",) * 6
    empty = _poi(spark, "")
    assert empty.poi is None and empty.error is not None


html_piece = st.sampled_from(["<li>", "</li>", "<p>", "<br>", "<b>", "</div>", "<div class='a b'>", "&amp",
                              "&nbsp;", "<!-- c -- d -->", "<script>x</p>y</script>", "text", " ", "\u82f9",
                              "<a href=x>", "</a>", "<?pi?>", "<![CDATA[z]]>", "<o:p>", "<x xmlns='u'>", "\x0c",
                              "<td>", "<table>", "</html>", "</body>", "<html lang=zh>", "&#0;", "\r\n"])


@settings(max_examples=150, deadline=None)
@given(st.lists(html_piece, max_size=25))
def test_repair_always_well_formed(pieces):
    out = repair_markup("".join(pieces))
    if "".join(pieces) == "":
        assert out is None
    else:
        xml.dom.minidom.parseString(out.encode("utf-8"))


def test_repair_keeps_text_positions():
    out = repair_markup("<ul><li> a <!--x--> b<li>c</ul>")
    assert out == "<html><ul><li> a <!--x--> b</li><li>c</li></ul></html>"


def test_deep_and_mismatched_markup_is_repaired_fast():
    import time

    from trawler.functions.markup import repair_markup
    began = time.process_time()
    for markup in ("<div>" * 12_000, "<b>" * 10_000 + "</i>" * 7_500, "<p>" * 20_000, "<li>" * 15_000):
        repair_markup(markup)
    assert time.process_time() - began < 4


def _random_page(rng, depth=0) -> str:
    """Made up for the test: elements that the fields' paths name, nested in any way."""
    out = []
    for _ in range(rng.randint(1, 9)):
        kind = rng.choice(["div class='POILeftA'", "h1", "ul class='POI_ulA'", "ul", *["li"] * 4, "li class='telCls'", "a", "a", *["text"] * 6, "comment"])
        if kind == "text" or depth > 4:
            out.append(f" t{rng.randint(0, 999)}&amp; ")
        elif kind == "comment":
            out.append("<!-- c -->")
        else:
            out.append(f"<{kind}>{_random_page(rng, depth + 1)}</{kind.split()[0]}>")
    return "".join(out)


def test_plain_tags_need_no_tokenizing(monkeypatch):
    page = '<div class="a"><ul><li>one<li class="b">two</ul><p>x<div>y<br></div></div>'
    repaired = ('<html><div class="a"><ul><li>one</li><li class="b">two</li></ul><p>x</p><div>y<br/></div></div></html>')
    assert repair_markup(page) == repaired
    assert repair_markup(page.replace("class=", "CLASS = ")) == repaired
    for step in ("parse_starttag", "parse_endtag"):
        monkeypatch.setattr(HTMLParser, step, None)
    assert repair_markup(page) == repaired
