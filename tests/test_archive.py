"""The archive of answers gives back what was put in and stores each body once."""

import hashlib

from trawler import jobs
from trawler.sinks.archive import archive_answers, count_same, read_answers

SCHEMA = "url string, attempt int, status int, body binary, error string, fetched_at timestamp"
FIRST = [("u1", 1, 200, b"same", None, None), ("u1", 1, 200, b"same", None, None), ("u2", 1, 200, b"same", None, None),
         ("u2", 2, 404, b"", None, None), ("u3", 1, None, None, "reset", None)]
SECOND = [*FIRST, ("u4", 1, 200, b"same", None, None), ("u5", 1, 200, b"other \xff", None, None)]


def test_later_runs_add_only_new_bodies(spark, tmp_path):
    path = str(tmp_path)
    for rows, n_bodies in ((FIRST, 2), (SECOND, 3), (SECOND, 3)):
        answers = archive_answers(spark.createDataFrame(rows, SCHEMA), path)
        got = [(r.url, r.attempt, r.status, None if r.body is None else bytes(r.body), r.error, r.fetched_at) for r in read_answers(spark, path).collect()]
        assert sorted(got, key=repr) == sorted(set(rows), key=repr)
        bodies = spark.read.parquet(f"{path}/bodies").collect()
        assert len(bodies) == n_bodies
        assert all(r.sha256 == hashlib.sha256(r.body).hexdigest() and r.sha256.startswith(r.folder) for r in bodies)
    same = {(r.url, r.attempt): (r.n_bytes, r.n_same) for r in count_same(answers).collect()}
    assert same == {("u1", 1): (4, 3), ("u2", 1): (4, 3), ("u4", 1): (4, 3), ("u2", 2): (0, 1), ("u3", 1): (None, None), ("u5", 1): (7, 1)}


def test_pages_are_extracted_from_the_archive(spark, data_root, tmp_path):
    from trawler.operators.extract import extract_poi_records
    folder = f"{data_root}/sf0.001"
    jobs.archive_answers(spark, folder, str(tmp_path))
    got = extract_poi_records(read_answers(spark, str(tmp_path))).collect()
    assert got and set(got) == set(jobs.extract_poi_records(spark, folder).collect())
