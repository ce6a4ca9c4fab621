"""User functions that raise, hang or kill their process cost only their own row."""

import os
import signal
import time

from trawler import jobs
from trawler.operators.crashes import extract_despite_crashes, map_despite_crashes
from trawler.tables import LinkTables


def test_one_row_never_costs_another(spark, tmp_path):
    notes = str(tmp_path)

    def fn(value):
        if value is None:
            return None
        with open(f"{notes}/{value}", "a") as calls:
            calls.write("x")
        tried = os.path.getsize(f"{notes}/{value}")
        if value % 10 == 1:
            os.kill(os.getpid(), signal.SIGKILL)
        if value % 10 == 2:
            raise ValueError("two")
        if value % 10 == 3 and tried < 3:
            os._exit(0)
        if value == 4:
            time.sleep(60)
        return {"twice": 2 * value}

    rows = spark.createDataFrame([(i, i) for i in range(450)] + [(None, 7), (1000, None)], "id int, value int").coalesce(2)
    got = map_despite_crashes(rows, fn, "value", ["id"], "struct<twice:int>", timeout=5).collect()
    assert len(got) == 452
    for r in got:
        value = 7 if r.id is None else None if r.id == 1000 else r.id
        last = None if value is None else value % 10
        outcome = "crash" if last == 1 or value == 4 else "error" if last == 2 else "ok"
        assert (r.outcome, r.tries) == (outcome, 3 if outcome != "ok" or last == 3 else 1)
        assert (r.result and r.result.twice) == (2 * value if outcome == "ok" and value is not None else None)
        assert (r.error is None) == (outcome == "ok")
        if last == 2:
            assert r.error == "ValueError: two"
        if value is not None and value != 7:
            assert os.path.getsize(f"{notes}/{value}") == r.tries


def test_nothing_to_do(spark):
    empty = spark.createDataFrame([], "id int, value int")
    assert map_despite_crashes(empty, abs, "value", ["id"], "int").collect() == []


def test_records_equal_those_of_the_plain_extraction(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = extract_despite_crashes(LinkTables(spark, folder).responses).collect()
    want = jobs.extract_poi_records(spark, folder).collect()
    assert len(got) == len(want) > 0
    assert {(r.url, r.attempt, r.poi, r.outcome) for r in got} == {
        (r.url, r.attempt, r.poi, "ok" if r.error is None else "error") for r in want}
