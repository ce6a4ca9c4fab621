"""Broken pages, replayed batches and repeated retries."""

import random
import time

from pyspark.sql import functions as F

from trawler.functions.markup import repair_markup
from trawler.operators.fetch import StoredResponses
from trawler.operators.learn import poi_type_classifier
from trawler.operators.links import linked_groups
from trawler.plans import harvest as H
from trawler.sources.progress import legacy_log_offsets
from trawler.tables import LinkTables


def test_no_markup_stops_the_repair():
    # Made-up broken markup.
    random.seed(4)
    pieces = ["<![", "<![if x]>", "<!", "<a ", "<a", ">", "]]>", "<!--", "-->", "</", "<p>", "x", '"', "=", "&", "<?", "<script>", " "]
    for _ in range(3000):
        text = "".join(random.choices(pieces, k=random.randint(1, 12)))
        assert repair_markup(text).endswith("</html>")


def test_unclosed_tags_take_linear_time():
    began = time.time()
    repair_markup("<a " * 20_000)
    assert time.time() - began < 1


def test_classifier_keeps_pages_without_category(spark):
    # Made-up pages; the last three have an empty or unseen category.
    rows = [(f"u{i}", f"{'cafe' if i % 2 else 'hotel'} {i}", "food" if i % 2 else "stay") for i in range(40)]
    rows += [("v1", "cafe new", ""), ("v2", "hotel new", ""), ("v3", "bank", "money")]
    result, _ = poi_type_classifier(spark.createDataFrame(rows, "url string, name string, type string"))
    assert {r.url for r in result.collect()} == {r[0] for r in rows}


def test_retry_into_the_same_folder_retries_its_failed_rows(spark, data_root, tmp_path):
    t = LinkTables(spark, f"{data_root}/sf0.001")
    out, transport = str(tmp_path / "out"), StoredResponses(t.responses)
    first = H.harvest(t.link_files, t.link_lines, transport, out, export=False)
    failed = {(r.source_file, r.row_no) for r in first.run_failures.collect()}
    again = H.retry_failed_rows(t.link_files, t.link_lines, transport, out, first.run_progress)
    assert failed and {(r.source_file, r.row_no) for r in again.collect()} == failed


def test_linked_groups_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 150)] + [(7, i) for i in range(200, 260)] + [(5, 5), (1, 2), (2, 1), (None, 3)]
    random.seed(1)
    random.shuffle(links)
    got = {r.id: r.component for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 151)}, **{i: 7 for i in range(200, 260)}, 7: 7, 5: 5, 1: 1, 2: 1}


def test_log_numbers_of_any_length_are_counted(spark):
    # Made-up log lines, two of them longer than any decimal type.
    lines = ["7", " 007", "0", "000", "1" * 45, "0" + "1" * 45, "2" * 45, "x", "", None]
    logs = spark.createDataFrame([("root", "log", i, line) for i, line in enumerate(lines)],
                                 "links_root string, log_name string, line_no long, line string")
    row = legacy_log_offsets(logs).first()
    assert (row.n_lines, row.n_distinct) == (10, 4)


def test_linked_groups_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr("trawler.operators.links.HELD_LINKS", 3)
    chain = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1100)]
    links = spark.createDataFrame(chain, "a long, b long").repartition(20)
    got = {r.id: r.component for r in linked_groups(links).collect()}
    assert got == {**dict.fromkeys(range(301), 0), **dict.fromkeys(range(1000, 1100), 1000)}
