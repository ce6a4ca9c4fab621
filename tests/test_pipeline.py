import csv
import datetime as dt
import io

import pandas as pd
import pytest
from pyspark.sql import functions as F

from trawler.functions.text import NA_TOKENS
from trawler.operators.fetch import StoredResponses, fetch_with_retry, url_fetch_outcomes
from trawler.sources.link_files import reject_link_files
from trawler.sources.link_rows import drop_blank_links, number_link_rows
from trawler.sources.progress import skip_done_rows
from trawler.tables import LinkTables


def plain_link_rows(folder):
    """Numbering and link binding done the plain way, file by file."""
    files = pd.read_parquet(f"{folder}/link_files.parquet")
    lines = pd.read_parquet(f"{folder}/link_lines.parquet").drop_duplicates(["file_path", "line_no"])
    out, rejected = {}, {}
    by_file = {k: g.sort_values("line_no") for k, g in lines.groupby("file_path")}
    for path in files.file_path:
        g = by_file.get(path)
        if g is None or len(g) == 0:
            rejected[path] = "empty"
            continue
        first = g.iloc[0]
        header = first.line[1:] if first.line.startswith("\ufeff") else first.line
        fields = next(csv.reader([header])) if header != "" else []
        if first.line_no != 1 or "link" not in fields:
            rejected[path] = "no_link_column"
            continue
        pos = fields.index("link")
        row_no = 0
        for line in g[g.line_no > 1].line:
            if line == "":
                continue
            row_no += 1
            rec = next(csv.reader(io.StringIO(line)))
            value = rec[pos] if pos < len(rec) else None
            out[(path, row_no)] = value if value != "" else None
    return out, rejected


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_numbering_and_binding_match_plain_reading(spark, data_root, which):
    folder = f"{data_root}/{which}"
    t = LinkTables(spark, folder)
    expected, rejected = plain_link_rows(folder)
    got = {(r.source_file, r.row_no): r.link for r in number_link_rows(t.link_files, t.link_lines).collect()}
    assert got == expected
    got_rej = {r.file_path: r.reason for r in reject_link_files(t.link_files, t.link_lines).collect()}
    assert got_rej == rejected


def test_numbering_does_not_depend_on_blocks(spark, sf001):
    from trawler.sources.link_rows import number_lines
    t = LinkTables(spark, sf001)
    a = number_lines(t.link_lines, block_lines=7).select("file_path", "line_no", "row_no")
    b = number_lines(t.link_lines.repartition(3), block_lines=1 << 20).select("file_path", "line_no", "row_no")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_drop_blank_links(spark, sf001):
    t = LinkTables(spark, sf001)
    rows = number_link_rows(t.link_files, t.link_lines)
    kept = {(r.source_file, r.row_no) for r in drop_blank_links(rows).collect()}
    for r in rows.collect():
        blank = r.link is None or r.link.strip() == "" or r.link in NA_TOKENS
        assert ((r.source_file, r.row_no) in kept) == (not blank)


def _responses(spark, rows):
    # Answers made up for the test: url, attempt, status, body, error.
    return spark.createDataFrame(rows, "url string, attempt int, status int, body binary, error string")


def test_fetch_retry_scripts(spark):
    resp = _responses(spark, [
        ("http://a/1", 1, 200, b"<p>x</p>", None),
        ("http://a/2", 1, 500, b"", None), ("http://a/2", 2, 200, b"ok", None),
        ("http://a/3", 1, None, None, "reset"), ("http://a/3", 2, None, None, "reset"),
        ("http://a/3", 3, 200, b"ok3", None), ("http://a/3", 3, 200, b"ok3", None),
        ("http://a/4", 1, 404, b"", None), ("http://a/4", 2, 404, b"", None), ("http://a/4", 3, 404, b"", None),
        ("http://a/4", 4, 200, b"late", None),
        ("http://a/5", 1, 204, b"", None), ("http://a/5", 2, 204, b"", None), ("http://a/5", 3, 204, b"", None),
        ("http://a/6", 1, None, None, "timeout"), ("http://a/6", 3, 503, b"", None),
    ])
    rows = spark.createDataFrame(
        [("f", i, link) for i, link in enumerate(
            ["http://a/1", " HTTP://a/2#top", "http://a/3", "http://a/4", "http://a/5", "http://a/6", "http://a/7",
             "http://a/1"], start=1)], "source_file string, row_no long, link string")
    got = {r.row_no: r for r in fetch_with_retry(rows, StoredResponses(resp)).with_bodies().collect()}
    assert (got[1].ok, got[1].attempts, got[1].status, got[1].body) == (True, 1, 200, b"<p>x</p>")
    assert (got[2].ok, got[2].attempts, got[2].url) == (True, 2, "http://a/2")
    assert (got[3].ok, got[3].attempts, got[3].body) == (True, 3, b"ok3")
    assert (got[4].ok, got[4].attempts, got[4].status) == (False, 3, 404) and got[4].body is None
    assert (got[5].ok, got[5].attempts, got[5].status) == (False, 3, 204)
    assert (got[6].ok, got[6].status) == (False, 503)
    assert (got[7].ok, got[7].attempts, got[7].status) == (False, 3, None) and got[7].error
    assert got[8].ok and got[8].attempts == 1
    assert all((r.error is None) == r.ok for r in got.values())
    outcomes = {r.url: r for r in url_fetch_outcomes(resp).collect()}
    assert outcomes["http://a/4"].attempts == 3 and not outcomes["http://a/4"].ok
    assert outcomes["http://a/6"].final_status == 503


def test_url_fetch_outcomes_match_replay(spark, sf001):
    t = LinkTables(spark, sf001)
    pdf = pd.read_parquet(f"{sf001}/responses.parquet", columns=["url", "attempt", "status"])
    answers = {(u, a): s for u, a, s in pdf.drop_duplicates(["url", "attempt"]).itertuples(index=False)}
    expected = {}
    for url in pdf.url.unique():
        made, status = 0, None
        for a in (1, 2, 3):
            made = a
            status = answers.get((url, a))
            status = None if pd.isna(status) else int(status)
            if status == 200:
                break
        expected[url] = (status == 200, made, status)
    got = {r.url: (r.ok, r.attempts, r.final_status) for r in url_fetch_outcomes(t.responses).collect()}
    assert got == expected


def test_skip_done_rows_cases(spark):
    rows = spark.createDataFrame([("f", i, f"http://x/{i}") for i in range(1, 6)],
                                 "source_file string, row_no long, link string")

    def left(progress, retry_failed=False):
        p = None if progress is None else spark.createDataFrame(
            progress, "source_file string, row_no long, outcome string")
        return sorted(r.row_no for r in skip_done_rows(rows, p, retry_failed).collect())

    assert left(None) == [1, 2, 3, 4, 5]
    assert left([("f", 1, "ok"), ("f", 2, "ok"), ("f", 3, "ok")]) == [4, 5]
    assert left([("f", 1, "ok"), ("f", 3, "ok")]) == [2, 4, 5]
    assert left([("f", 1, "ok"), ("f", 2, "failed")]) == [3, 4, 5]
    assert left([("f", 1, "ok"), ("f", 2, "failed")], retry_failed=True) == [2, 3, 4, 5]
    assert left([("g", 1, "ok"), ("f", 9, "ok")]) == [1, 2, 3, 4, 5]


def test_keyed_merge_replaces_inserts_and_is_idempotent(spark, tmp_path):
    from trawler.sinks.keyed import merge_keyed
    path = str(tmp_path / "t")
    schema = "k long, v string"
    merge_keyed(spark.createDataFrame([(1, "a"), (2, "b")], schema), path, ["k"], buckets=4)
    second = spark.createDataFrame([(2, "B"), (3, "c")], schema)
    t1 = sorted(map(tuple, merge_keyed(second, path, ["k"], buckets=4).collect()))
    assert t1 == [(1, "a"), (2, "B"), (3, "c")]
    t2 = sorted(map(tuple, merge_keyed(second, path, ["k"], buckets=4).collect()))
    assert t2 == t1


def test_harvest_resume_and_restart(spark, sf001, tmp_path):
    from trawler.plans.harvest import harvest
    t = LinkTables(spark, sf001)
    transport = StoredResponses(t.responses)
    clean = harvest(t.link_files, t.link_lines, transport, str(tmp_path / "clean")).details()
    # A first run that only saw early lines, then a rerun over everything.
    out = str(tmp_path / "resumed")
    early = t.link_lines.filter(F.col("written_at") < F.lit(dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)))
    harvest(t.link_files, early, transport, out, export=False)
    second = harvest(t.link_files, t.link_lines, transport, out)
    assert second.details().exceptAll(clean).count() == 0 and clean.exceptAll(second.details()).count() == 0
    third = harvest(t.link_files, t.link_lines, transport, out)
    assert third.run_details.count() == 0 and third.run_failures.count() == 0
    progress = third.progress()
    assert progress.groupBy("source_file", "row_no").count().filter("count > 1").count() == 0
    n_attempted = drop_blank_links(number_link_rows(t.link_files, t.link_lines)).count()
    assert progress.count() == n_attempted


def test_http_transport_with_scripted_session(spark):
    from trawler.operators.retry import HttpTransport

    def factory():
        # An in-process stand-in for the web: made-up answers per URL, one per attempt.
        script = {
            "http://s/ok": [200],
            "http://s/flaky": [500, "reset", 200],
            "http://s/gone": [404, 404, 404, 200],
            "http://s/down": ["reset", "reset", "reset"],
        }

        class Answer:
            def __init__(self, status, url):
                self.status_code = status
                self.content = f"<p>{url}</p>".encode()

        class Session:
            def __init__(self):
                self.calls = {}

            def get(self, url, headers=None, timeout=None):
                assert timeout is not None and headers["User-Agent"].startswith("trawler")
                n = self.calls.get(url, 0)
                self.calls[url] = n + 1
                step = script[url][n]
                if step == "reset":
                    raise ConnectionError("connection reset")
                return Answer(step, url)

        return Session()

    urls = spark.createDataFrame([(u,) for u in ["http://s/ok", "http://s/flaky", "http://s/gone", "http://s/down"]],
                                 "url string")
    got = {r.url: r for r in HttpTransport(max_in_flight=2, delay=0.0, session_factory=factory)
           .answer(urls).collect()}
    assert (got["http://s/ok"].ok, got["http://s/ok"].attempts, got["http://s/ok"].body) == (True, 1, b"<p>http://s/ok</p>")
    assert (got["http://s/flaky"].ok, got["http://s/flaky"].attempts) == (True, 3)
    assert got["http://s/flaky"].attempt_statuses == [500, None, 200]
    assert (got["http://s/gone"].ok, got["http://s/gone"].attempts, got["http://s/gone"].status) == (False, 3, 404)
    assert got["http://s/gone"].body is None and got["http://s/gone"].error
    assert (got["http://s/down"].ok, got["http://s/down"].status) == (False, None)
    assert "reset" in got["http://s/down"].error


def test_map_with_retry_counts_attempts(spark):
    from trawler.operators.retry import map_with_retry

    def shout(value):
        if value is None or "bad" in value:
            raise ValueError("cannot shout")
        return value.upper()

    df = spark.createDataFrame([(1, "ok"), (2, "bad one"), (3, None)], "k long, v string")
    got = {r.k: r for r in map_with_retry(df, shout, "v", ["k"], "string", retries=2).collect()}
    assert (got[1].result, got[1].attempts, got[1].error) == ("OK", 1, None)
    assert got[2].result is None and got[2].attempts == 3 and "ValueError" in got[2].error
    assert got[3].attempts == 3


def test_single_file_runs_keep_shared_basenames_apart(spark, sf001, tmp_path):
    from trawler.plans.harvest import harvest
    from trawler.sources.link_files import route_by_source
    t = LinkTables(spark, sf001)
    routes = {r.source_file: r for r in route_by_source(t.link_files, t.link_lines).collect()}
    by_name = {}
    for r in routes.values():
        by_name.setdefault(r.basename, []).append(r.source_file)
    shared = next(files for files in by_name.values() if len(files) > 1)
    out = str(tmp_path / "out")
    for path in shared:
        harvest(t.link_files, t.link_lines, StoredResponses(t.responses), out, file_path=path)
    run = harvest(t.link_files, t.link_lines, StoredResponses(t.responses), out, file_path=shared[0])
    exports = {r.source_file: r.export_name for r in run.exports().collect()}
    assert len({exports[p] for p in shared if p in exports}) == len([p for p in shared if p in exports]) >= 1
    details = run.details()
    assert details.filter(F.col("source_file").isin(shared)).select("source_file").distinct().count() >= 1
