"""Stretches of time with too many open requests, by hand; larger cases are compared with SQL."""

import datetime as dt

from trawler.plans.request_log import host_overload, request_times

SCHEMA = "request_id bigint, run_id string, url string, attempt int, started_at timestamp, ended_at timestamp, status int"


def log(spark, spans):
    at = lambda s: None if s is None else dt.datetime(2026, 6, 1) + dt.timedelta(seconds=s)
    rows = [(i, run, f"HTTP://{host}/{i}", 1, at(start), at(end), 200) for i, (run, host, start, end) in enumerate(spans)]
    return spark.createDataFrame(rows + rows[:2], SCHEMA)


def test_stretches_go_on_over_replaced_requests_and_blocks(spark):
    spans = [("r1", "A", 0, 300), ("r1", "a", 10, 20), ("r2", "a", 20, 200), ("r2", "a", 200, 250),  # 2 open from 10 to 250
             ("r3", "a", 100, 110), ("r1", "a", 260, 261), ("r1", "a", 5, None), ("r1", "a", 9, 9), ("r1", "b", 0, 50)]
    got = {tuple(r) for r in host_overload(log(spark, spans), cap=1).collect()}
    t = lambda s: dt.datetime(2026, 6, 1) + dt.timedelta(seconds=s)
    assert got == {("a", t(10), t(250), 3, 5, 3), ("a", t(260), t(261), 2, 2, 1)}


def test_percentiles_are_real_durations(spark):
    spans = [("r", "a", 0, s) for s in range(1, 21)] + [("r", "a", 5, 4), ("r", "a", 5, None), ("r", "b", 1, None), ("r", "c", 7, 7)]
    got = {r.host: tuple(r)[2:] for r in request_times(log(spark, spans)).collect()}
    assert got == {"a": (22, 2, 10_000, 19_000, 20_000), "b": (1, 1, None, None, None), "c": (1, 0, 0, 0, 0)}
