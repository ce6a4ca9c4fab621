"""Harvests that stop halfway, harvests over live requests, and corrections, on made-up link files and pages."""

import datetime as dt
import time

import pytest

from trawler.operators.fetch import StoredResponses
from trawler.operators.retry import HttpTransport
from trawler.plans import harvest as H
from trawler.sinks import keyed
from trawler.sources.link_files import route_by_source

NOW = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
PAGE = ("<div class='POILeftA'><h1>{name}</h1></div><ul class='POI_ulA'><li>x<li>\n<a>{city}</a>-<a>d</a>-<b></b>s t"
        "<li class='telCls'><b>T</b>1<li>food</ul>")


def tables(spark, files):
    lines = [(path, i + 1, line, NOW) for path, content in files.items() for i, line in enumerate(content)]
    return (spark.createDataFrame([(path, NOW, "\n") for path in files], "file_path string, created_at timestamp, newline string").coalesce(1),
            spark.createDataFrame(lines, "file_path string, line_no long, line string, written_at timestamp").coalesce(1))


def responses(spark, pages):
    rows = [(url, attempt, 200 if body is not None else 500, body, None, NOW) for url, attempt, body in pages]
    return spark.createDataFrame(rows, "url string, attempt int, status int, body binary, error string, fetched_at timestamp").coalesce(1)


def page(name, city="c", charset="utf-8"):
    return PAGE.format(name=name, city=city).encode(charset)


FILES = {"/r/a/links.csv": ["link", "http://h/1", "http://h/2", "", "http://h/3", "NA"], "/r/b.csv": ["id,link", "1,http://h/1", "2,http://h/4"],
         "/r/none.csv": ["url", "http://h/1"]}
PAGES = [("http://h/1", 1, page("one")), ("http://h/2", 1, None), ("http://h/2", 2, page("two")), ("http://h/3", 1, None),
         ("http://h/4", 1, b"")]


def state(run):
    """All that a harvest leaves behind, without ids and times of runs."""
    progress = {(r.source_file, r.row_no, r.outcome) for r in run.progress().collect()}
    exports = {(r.source_file, r.export_name, bytes(r.content)) for r in run.exports().collect()}
    return ({tuple(r) for r in run.details().collect()}, {tuple(r) for r in run.failures().collect()}, progress, exports)


@pytest.fixture(scope="module")
def inputs(spark):
    return (*tables(spark, FILES), StoredResponses(responses(spark, PAGES)))


@pytest.fixture(scope="module")
def clean(inputs, tmp_path_factory):
    return state(H.harvest(*inputs, str(tmp_path_factory.mktemp("clean"))))


def test_a_clean_harvest(clean):
    details, failures, progress, exports = clean
    assert {d[:4] for d in details} == {("/r/a/links.csv", 1, "http://h/1", "one"), ("/r/a/links.csv", 2, "http://h/2", "two"),
                                        ("/r/b.csv", 1, "http://h/1", "one")}
    assert {(f[0], f[1], f[3], f[4], f[5]) for f in failures} == {("/r/a/links.csv", 3, "fetch", 3, None), ("/r/b.csv", 2, "extract", 1, 200)}
    assert len(progress) == 5 and {e[1] for e in exports} == {"detail_links.csv", "detail_b.csv"}


@pytest.mark.parametrize("step", ["details", "failures", "manifest", "progress"])
def test_a_stop_at_any_write_ends_like_a_clean_run(inputs, clean, tmp_path, monkeypatch, step):
    def stop(write):
        def stopped(*args, **options):
            if any(isinstance(arg, str) and arg.endswith(f"/{step}") for arg in args):
                raise InterruptedError
            return write(*args, **options)
        return stopped

    with monkeypatch.context() as patch:
        patch.setattr(keyed, "_switch", stop(keyed._switch))
        patch.setattr(H, "append_table", stop(H.append_table))
        with pytest.raises(InterruptedError):
            H.harvest(*inputs, str(tmp_path))
    assert state(H.harvest(*inputs, str(tmp_path))) == clean


def test_a_stopped_merge_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    path, row = str(tmp_path / "t"), lambda *rows: spark.createDataFrame(rows, "k long, v string")
    keyed.merge_keyed(row((1, "a"), (2, "b")), path, ["k"], buckets=2)
    with monkeypatch.context() as patch:
        patch.setattr(keyed, "_switch", None)
        with pytest.raises(TypeError):
            keyed.merge_keyed(row((1, "A"), (3, "c")), path, ["k"], buckets=2)
    assert sorted(map(tuple, keyed.read_keyed(spark, path).collect())) == [(1, "a"), (2, "b")]
    assert keyed.merge_keyed(row(), f"{path}-empty", ["k"]).collect() == []


def test_a_renamed_source_and_a_harvest_without_successes(spark, inputs, tmp_path):
    none = H.harvest(*inputs[:2], StoredResponses(responses(spark, [])), str(tmp_path / "none"))
    assert none.exports().collect() == [] and none.manifest().collect() == []
    H.harvest(*inputs, str(tmp_path / "out"))
    later = tables(spark, FILES | {"/r/c/links.csv": ["link", "http://h/1"]})
    run = H.harvest(*later, inputs[2], str(tmp_path / "out"))
    names = {r.source_file: r.export_name for r in run.exports().collect()}
    assert names == {r.source_file: r.export_name for r in route_by_source(*later).collect()}
    assert len(set(names.values())) == 3 and "detail_links.csv" not in names.values()
    manifest = {r.source_file: (r.n_rows, r.n_bytes) for r in run.manifest().collect()}
    assert manifest == {r.source_file: (r.content.count(b"\r\n") - 1, len(r.content)) for r in run.exports().collect()}


def scripted_transport(log, max_in_flight=2):
    """Requests that a made-up web answers from PAGES; each is noted in ``log`` with its start and end."""
    pages = {(url, attempt): body for url, attempt, body in PAGES}

    class Session:
        def get(self, url, **_):
            with open(log, encoding="utf-8") as file:
                attempt = sum(line.split()[0] == url for line in file) + 1
            began = time.time()
            time.sleep(0.02)
            with open(log, "a", encoding="utf-8") as file:
                file.write(f"{url} {began} {time.time()}\n")
            if (url, attempt) not in pages:
                raise ConnectionError("no answer")
            body = pages[url, attempt]
            return type("Answer", (), {"status_code": 500 if body is None else 200, "content": body})

    return HttpTransport(max_in_flight=max_in_flight, delay=0, session_factory=Session)


def test_gbk_pages_are_corrected(spark, tmp_path):
    name, city = "满满斋", "芜湖"
    files = tables(spark, {"/r/a.csv": ["link", "http://h/gbk", "http://h/utf8", "http://h/broken", "http://h/gbk#x"]})
    pages = [("http://h/gbk", 1, page(name, city, "gbk")), ("http://h/utf8", 1, page(name, city)),
             ("http://h/broken", 1, page(name, city, "gbk") + b"\xff\xff")]
    run = H.harvest(*files, StoredResponses(responses(spark, pages)), str(tmp_path))
    garbled = {r.row_no: r.name for r in run.details().collect()}
    corrected = H.repair_gbk_details(run, route_by_source(*files))
    assert {(r.row_no, r.link, r.name, r.city) for r in corrected.collect()} == {(1, "http://h/gbk", name, city), (4, "http://h/gbk#x", name, city)}
    assert {r.row_no: r.name for r in run.details().collect()} == garbled | {1: name, 4: name}
    assert bytes(run.exports().first().content).decode().count(name) == 3
