"""Reading POI pages."""

from trawler.operators.extract import extract_poi_records
from trawler.operators.fetch import StoredResponses


def test_a_page_is_repaired_and_read_in_one_call(spark):
    rows = [("http://a.example/1", 1, 200, bytearray(b"<h1>A")), ("http://a.example/2", 1, 200, bytearray()),
            ("http://a.example/3", 1, 200, None)]
    records = extract_poi_records(spark.createDataFrame(rows, "url string, attempt int, status int, body binary"))
    plan = records._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    found = {row.url[-1]: (row.poi and row.poi.type, row.error) for row in records.collect()}
    assert found == {"1": ("", None), "2": (None, "empty document"), "3": (None, "no body")}


def test_bodies_are_shuffled_once(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [("http://a.example/1", 1, 200, bytearray(b"<h1>A"), None), ("http://a.example/2", 1, 503, None, None)]
        responses = spark.createDataFrame(rows, "url string, attempt int, status int, body binary, error string")
        answers = StoredResponses(responses).answer(responses.select("url").distinct())
        plan = answers._jdf.queryExecution().executedPlan().toString()
        assert plan.count("hashpartitioning(body_url") == 1
        assert {row.url[-1]: row.ok for row in answers.collect()} == {"1": True, "2": False}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
