import contextlib
import io
import itertools
import math
import re

import pytest
from pyspark.sql import functions as F

from trawler import jobs
from trawler.operators.components import connected_components
from trawler.operators.similarity import similar_pairs
from trawler.operators.sketches import heavy_hitters
from trawler.plans import reports as R


@pytest.fixture(scope="module")
def requested(spark, sf001):
    from trawler.tables import LinkTables
    t = LinkTables(spark, sf001)
    return R.requested_rows(t.link_files, t.link_lines).cache()


def test_heavy_hitters_bounds(spark, requested):
    exact = {r.url: r["count"] for r in requested.groupBy("url").count().collect()}
    n = sum(exact.values())
    for share in (0.01, 0.002):
        got = {r.value: r.est_rows for r in heavy_hitters(requested, "url", share).collect()}
        for url, c in exact.items():
            if c >= share * n:
                assert url in got
        for url, est in got.items():
            assert exact[url] >= 0.9 * share * n
            assert exact[url] - share / 10 * n <= est <= exact[url]


def test_heavy_hitters_skewed_partitions(spark):
    # Made-up values: one value fills a third of the rows, the rest are rare.
    rows = [("hot",)] * 3000 + [(f"v{i % 4000}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "v string").repartition(7)
    got = {r.value: r.est_rows for r in heavy_hitters(df, "v", 0.01).collect()}
    assert set(got) == {"hot"} and 3000 - 9 <= got["hot"] <= 3000


def test_approx_distinct_within_bounds(spark, sf001, requested):
    exact = {r.host: r.n for r in requested.groupBy("host").agg(F.countDistinct("url").alias("n")).collect()}
    for r in jobs.approx_distinct_links_by_host(spark, sf001).collect():
        assert abs(r.est_distinct_urls - exact[r.host]) <= max(0.05 * exact[r.host], 2)


def _bigrams(s):
    return {s} if len(s) <= 1 else {s[i:i + 2] for i in range(len(s) - 1)}


def test_similar_pairs_match_brute_force(spark):
    # Made-up shop names in two cities, with near copies.
    names = ["Golden Dragon", "Golden Dragons", "Golden Dragon!", "Silver Moon", "Silver Moon Inn",
             "a", "a", "ab", "Golden Dragon", "Tea House", "Tea Houses"]
    recs = [(f"u{i:02d}", "c1" if i % 3 else "c2", n) for i, n in enumerate(names)]
    df = spark.createDataFrame(recs, "url string, city string, name string")
    got = {(r.id_a, r.id_b): r.similarity for r in similar_pairs(df, "url", "city", "name", 0.8).collect()}
    expected = {}
    for (ua, ca, na), (ub, cb, nb) in itertools.combinations(recs, 2):
        if ca != cb:
            continue
        a, b = _bigrams(na), _bigrams(nb)
        j = len(a & b) / len(a | b)
        if j >= 0.8:
            expected[tuple(sorted((ua, ub)))] = j
    assert got.keys() == expected.keys()
    for k, v in got.items():
        assert abs(v - expected[k]) < 1e-12


def test_connected_components_match_union_find(spark):
    edges = [("a", "p1"), ("b", "p1"), ("b", "n1"), ("c", "n1"), ("d", "p2"), ("e", "p3"), ("f", "p3"),
             ("g", "p4"), ("h", "p4"), ("h", "n2"), ("a", "n3")]
    nodes = sorted({n for n, _ in edges} | {"z"})
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "node string, key string"),
        spark.createDataFrame([(n,) for n in nodes], "node string")).collect()}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    expected = {n: min(ms) for ms in comps.values() for n in ms}
    assert got == expected


def test_sample_is_reproducible_and_within_bounds(spark, sf001):
    a = jobs.sample_records_by_host(spark, sf001, fraction=0.2, seed=3)
    b = jobs.sample_records_by_host(spark, sf001, fraction=0.2, seed=3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    from trawler.tables import LinkTables
    all_rows = jobs._detail_rows(LinkTables(spark, sf001)).groupBy("host").count().collect()
    kept = {r.host: r["count"] for r in a.groupBy("host").count().collect()}
    for r in all_rows:
        n, f = r["count"], 0.2
        assert abs(kept.get(r.host, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_type_classifier_held_out_accuracy(spark, sf001):
    from trawler.operators.learn import poi_type_classifier
    from trawler.tables import LinkTables
    stored = jobs._stored_pages(LinkTables(spark, sf001))
    scored, info = poi_type_classifier(stored)
    assert info.n_held_out >= 0.2 * (info.n_train + info.n_held_out) - 5
    assert info.accuracy >= 0.85
    labels = {r.type for r in stored.filter("type != ''").select("type").distinct().collect()}
    assert {r.predicted_type for r in scored.select("predicted_type").distinct().collect()} <= labels


def test_extracted_records_match_markup_oracle(spark, sf001):
    # On tidy pages the name is the text of the first h1 inside POILeftA.
    import re

    import pandas as pd
    pdf = pd.read_parquet(f"{sf001}/responses.parquet")
    pdf = pdf[(pdf.status == 200) & pdf.body.notna()].drop_duplicates(["url", "attempt"])
    got = {(r.url, r.attempt): r.name for r in jobs.flatten_poi_records(spark, sf001).collect()}
    pattern = re.compile(r'<div class="POILeftA"><h1>([^<&]*)</h1>')
    checked = 0
    for url, attempt, body in pdf[["url", "attempt", "body"]].itertuples(index=False):
        text = body.decode("utf-8", "replace")
        m = pattern.search(text)
        if m and text.count("POILeftA") == 1:
            assert got[(url, attempt)] == m.group(1).strip()
            checked += 1
    assert checked > 100


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_page_headings_match_regex_oracle(spark, data_root, which):
    # The first h1 after <article>, with HTML5 character references decoded.
    import html
    import re

    import pandas as pd
    from trawler.functions.text import WS
    folder = f"{data_root}/{which}"
    got = {r.page_id: (r.heading, r.nav_second) for r in jobs.pages_heading_extract(spark, folder).collect()}
    pdf = pd.read_parquet(f"{folder}/pages.parquet")
    for pid, page in zip(pdf.page_id, pdf.html):
        if page is None:
            assert got[pid] == (None, None)
            continue
        m = re.search(r"<article[^>]*>.*?<h1>([^<]*)", page, re.S)
        assert got[pid][0] == (html.unescape(m.group(1)).strip(WS) if m else "")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_numbering_is_shuffled_by_file_and_block(spark, sf001):
    from trawler.sources.link_rows import number_lines
    from trawler.tables import LinkTables
    plan = _plan(number_lines(LinkTables(spark, sf001).link_lines))
    assert re.search(r"hashpartitioning\(file_path#\d+L?, block#\d+L?", plan)
    assert "ReadSchema: struct<file_path:string,line_no:bigint,line:string,written_at" in plan


def test_outcome_report_prunes_body_column(spark, sf001):
    plan = _plan(jobs.url_fetch_outcomes(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("body" not in line.split("ReadSchema")[-1] for line in scans)


def test_stored_pages_number_the_link_rows_once(spark, sf001):
    plan = jobs.extract_stored_pages(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "link_lines" not in plan


def test_template_clusters_repair_each_page_once(spark, sf001):
    clusters = jobs.page_template_clusters(spark, sf001)
    plan = clusters._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"ArrowEvalPython \[_repair_series", plan)) == 1
    answers = spark.read.parquet(f"{sf001}/responses.parquet").filter("status = 200 and length(body) > 0")
    assert clusters.agg(F.sum("n_pages")).first()[0] == answers.select("url", "attempt").distinct().count()
