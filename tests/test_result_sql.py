import datetime as dt
import decimal

import duckdb
import pytest

from trawler import jobs
from trawler.operators import fetch
from trawler.plans import reports, request_log
from trawler.sources import link_files, link_rows, progress
from trawler.tables import TABLE_NAMES

CASES = {
    "list_link_files": link_files.LIST_LINK_FILES_SQL,
    "reject_link_files": link_files.REJECT_LINK_FILES_SQL,
    "number_link_rows": link_rows.NUMBER_LINK_ROWS_SQL,
    "scan_links": link_rows.SCAN_LINKS_SQL,
    "drop_blank_links": link_rows.DROP_BLANK_LINKS_SQL,
    "link_quality_by_file": link_rows.LINK_QUALITY_BY_FILE_SQL,
    "url_fetch_outcomes": fetch.URL_FETCH_OUTCOMES_SQL,
    "latest_progress": progress.LATEST_PROGRESS_SQL,
    "read_progress_offsets": progress.READ_PROGRESS_OFFSETS_SQL,
    "progress_by_day": progress.PROGRESS_BY_DAY_SQL,
    "legacy_log_offsets": progress.LEGACY_LOG_OFFSETS_SQL,
    "skip_done_rows": progress.SKIP_DONE_ROWS_SQL,
    "duplicate_links": reports.DUPLICATE_LINKS_SQL,
    "top_links": reports.TOP_LINKS_SQL,
    "attempts_histogram": reports.ATTEMPTS_HISTOGRAM_SQL,
    "fetch_cost_by_file": reports.FETCH_COST_BY_FILE_SQL,
    "file_progress_status": reports.FILE_PROGRESS_STATUS_SQL,
    "stale_progress": reports.STALE_PROGRESS_SQL,
    "grown_files": reports.GROWN_FILES_SQL,
    "header_layouts": reports.HEADER_LAYOUTS_SQL,
    "shared_legacy_logs": reports.SHARED_LEGACY_LOGS_SQL,
    "response_duplicates": reports.RESPONSE_DUPLICATES_SQL,
    "slow_hosts": reports.SLOW_HOSTS_SQL,
    "request_times": request_log.REQUEST_TIMES_SQL,
    "host_overload": request_log.HOST_OVERLOAD_SQL,
    "late_responses": reports.LATE_RESPONSES_SQL,
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_result_sql(spark, duck, name):
    folder, con = duck
    got = getattr(jobs, name)(spark, folder)
    expected = con.execute(CASES[name]).fetchall()
    cols = got.columns
    assert len(cols) == len(con.execute(CASES[name]).description)
    assert _rows(got.collect()) == _rows(expected)
