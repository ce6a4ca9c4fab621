"""URLs that growing link files name for the first time, however their lines are split into batches."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from trawler.streaming import new_links
from trawler.streaming.new_links import NEW_LINKS_SQL, add_new_links, new_links_stream, read_new_links

SCHEMA = "file_path string, line_no bigint, line string, written_at timestamp"


def at(minute):
    return dt.datetime(2026, 6, 1, 12, minute)


# Made-up lines: b.csv has its link column second, c.csv has none.
BATCHES = [
    [("a.csv", 1, "link", at(0)), ("a.csv", 2, "http://h/1", at(0)), ("b.csv", 1, "id,link", at(1)), ("c.csv", 1, "url", at(1))],
    [("a.csv", 3, "", at(2)), ("a.csv", 4, " HTTP://h/1#top ", at(2)), ("b.csv", 2, "7,http://h/2", at(3)), ("c.csv", 2, "http://h/9", at(3))],
    [("a.csv", 5, "http://h/2", at(3)), ("a.csv", 6, "NA", at(4)), ("a.csv", 7, "http://h/3", at(5)), ("b.csv", 3, "8,http://h/3", at(5))],
]
EXPECTED = {("http://h/1", "a.csv", 1, at(0)), ("http://h/2", "a.csv", 3, at(3)), ("http://h/3", "a.csv", 5, at(5))}


def found(spark, out):
    rows = [tuple(r) for r in read_new_links(spark, out).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_numbering_goes_on_and_ties_go_to_the_least_file(spark, tmp_path):
    for i, batch in enumerate(BATCHES):
        add_new_links(spark.createDataFrame(batch, SCHEMA), i, str(tmp_path))
    assert found(spark, str(tmp_path)) == EXPECTED


def test_batches_that_stop_and_run_again_change_nothing(spark, tmp_path, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    for i, batch in enumerate(BATCHES):
        lines = spark.createDataFrame(batch + batch[:1], SCHEMA)
        with monkeypatch.context() as m, pytest.raises(RuntimeError):
            m.setattr(new_links, "merge_keyed", stop)
            add_new_links(lines, i, str(tmp_path))
        for _ in range(2):
            add_new_links(lines, i, str(tmp_path))
    assert found(spark, str(tmp_path)) == EXPECTED
    assert spark.read.parquet(f"{tmp_path}/mentions").count() == 4  # one URL had to be corrected, none came twice


def test_stream_equals_sql_over_all_lines(spark, data_root, tmp_path):
    folder, con = f"{data_root}/odd", duckdb.connect()
    for name in ("link_files", "link_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    lines = spark.read.parquet(f"{folder}/link_lines.parquet")
    middle = lines.agg(F.percentile_approx(F.col("written_at").cast("double"), 0.5)).first()[0]
    late = F.col("written_at").cast("double") > middle
    for part in (~late, late):  # the second run goes on from the first one's checkpoint
        lines.filter(part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/incoming")
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/incoming")
        new_links_stream(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    expected = con.execute(NEW_LINKS_SQL).fetchall()
    assert found(spark, f"{tmp_path}/out") == {(*r[:3], r[3].astimezone(dt.timezone.utc).replace(tzinfo=None)) for r in expected}
