"""Reports over link rows, fetch outcomes and progress.

Every report pre-aggregates before it joins: link rows are first counted per
URL (map-side partial aggregation collapses a popular link), and only the
per-URL counts meet the per-URL outcomes, so no join ever sees a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trawler.functions.csv_fields import csv_fields, strip_bom
from trawler.functions.poi import DETAIL_FIELDS
from trawler.functions.text import is_blank_link, request_url, url_host
from trawler.operators.fetch import MAX_ATTEMPTS, RETRY_DELAY_SECONDS
from trawler.sources.link_files import accepted_files, basename, file_info, list_link_files
from trawler.sources.link_rows import drop_blank_links, number_link_rows
from trawler.sources.progress import KEY, legacy_log_offsets, latest_progress
from trawler.functions.sql_text import LINK_ROWS_CTE, URL_OUTCOMES_CTE, is_blank, request_url as sql_request_url


def _n(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def requested_rows(link_files: DataFrame, link_lines: DataFrame) -> DataFrame:
    """Non-blank link rows with their request URL and host."""
    rows = drop_blank_links(number_link_rows(link_files, link_lines))
    return (rows.withColumn("url", request_url(F.col("link")))
            .withColumn("host", url_host(F.col("url"))))


def rows_per_url(link_files: DataFrame, link_lines: DataFrame) -> DataFrame:
    """``url, host, n_rows``: how many non-blank link rows request each URL."""
    return (requested_rows(link_files, link_lines).groupBy("url")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("host", url_host(F.col("url"))))


def header_layouts(link_files: DataFrame, link_lines: DataFrame) -> DataFrame:
    """Files grouped by header layout, with where the link column sits."""
    info = file_info(list_link_files(link_files), link_lines).filter(F.col("header_raw").isNotNull())
    counts = (number_link_rows(link_files, link_lines).groupBy("source_file")
              .agg(F.count(F.lit(1)).alias("n")))
    header = F.array_join(csv_fields(strip_bom(F.col("header_raw"))), ",")
    return (info.join(counts.withColumnRenamed("source_file", "file_path"), "file_path", "left")
            .groupBy(header.alias("header"))
            .agg(F.first("link_position").alias("link_position"),
                 F.count(F.lit(1)).alias("n_files"),
                 _n(F.col("has_bom")).alias("n_bom"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows")))


def attempts_histogram(fetch_rows: DataFrame) -> DataFrame:
    return fetch_rows.groupBy("attempts", "ok").agg(F.count(F.lit(1)).alias("n_rows"))


def fetch_cost_by_file(link_files: DataFrame, link_lines: DataFrame, outcomes: DataFrame,
                       delay: float = RETRY_DELAY_SECONDS) -> DataFrame:
    """Requests and retry waiting each accepted file costs.

    ``outcomes``: ``url, attempts`` for every requested URL.
    """
    rows = number_link_rows(link_files, link_lines)
    blank = is_blank_link(F.col("link"))
    per_file_url = (rows.withColumn("url", F.when(~blank, request_url(F.col("link"))))
                    .groupBy("source_file", "url")
                    .agg(F.count(F.lit(1)).alias("n"), _n(blank).alias("n_blank")))
    # A URL the server never answered still costs every attempt.
    priced = (per_file_url.join(outcomes.select("url", "attempts"), "url", "left")
              .withColumn("attempts", F.coalesce(F.col("attempts"), F.lit(MAX_ATTEMPTS))))
    stats = priced.groupBy("source_file").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.sum("n_blank").cast("long").alias("n_blank"),
        F.coalesce(F.sum(F.when(F.col("url").isNotNull(), F.col("n") * F.col("attempts"))), F.lit(0))
        .cast("long").alias("n_requests"),
        F.coalesce(F.sum(F.when(F.col("url").isNotNull(), F.col("n") * (F.col("attempts") - 1))), F.lit(0))
        .cast("long").alias("retries"))
    files = accepted_files(link_files, link_lines).select(F.col("file_path").alias("source_file"))
    return (files.join(stats, "source_file", "left")
            .na.fill(0, ["n_rows", "n_blank", "n_requests", "retries"])
            .select("source_file", "n_rows", "n_blank", "n_requests",
                    (F.col("retries") * F.lit(float(delay))).cast("double").alias("wait_seconds")))


def fetch_outcome_by_host(per_url: DataFrame, outcomes: DataFrame, extracted_urls: DataFrame) -> DataFrame:
    """Per host: link rows, successes, fetch and extraction failures, mean attempts.

    ``per_url``: ``url, host, n_rows``; ``outcomes``: ``url, ok, attempts``;
    ``extracted_urls``: ``url`` of every URL whose page gave a record.
    """
    marked = extracted_urls.select("url").distinct().withColumn("extracted", F.lit(True))
    j = (per_url.join(outcomes.select("url", "ok", "attempts"), "url", "left")
         .join(marked, "url", "left"))
    ok = F.coalesce(F.col("ok"), F.lit(False))
    good = ok & F.coalesce(F.col("extracted"), F.lit(False))
    return j.groupBy("host").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum(F.when(good, F.col("n_rows")).otherwise(0)).cast("long").alias("n_ok"),
        F.sum(F.when(~ok, F.col("n_rows")).otherwise(0)).cast("long").alias("n_fetch_failed"),
        F.sum(F.when(ok & ~good, F.col("n_rows")).otherwise(0)).cast("long").alias("n_extract_failed"),
        (F.sum(F.col("n_rows") * F.coalesce(F.col("attempts"), F.lit(3))) / F.sum("n_rows")).alias("mean_attempts"))


def duplicate_links(requested: DataFrame) -> DataFrame:
    """URLs requested by two or more link rows, with how many rows and files."""
    per_file = requested.groupBy("url", "source_file").agg(F.count(F.lit(1)).alias("n"))
    return (per_file.groupBy("url")
            .agg(F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_files"))
            .filter(F.col("n_rows") >= 2))


def top_links(per_url: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested URLs, ties broken by URL (a distributed top-k)."""
    top = per_url.orderBy(F.col("n_rows").desc(), F.col("url").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col("url").asc()))
    return top.select(rank.cast("int").alias("rank"), "url", F.col("n_rows").cast("long").alias("n_rows"))


def file_progress_status(link_files: DataFrame, link_lines: DataFrame, progress: DataFrame) -> DataFrame:
    """Per accepted file: rows, blank rows, rows done, rows pending, last growth."""
    rows = number_link_rows(link_files, link_lines)
    done = progress.select(*KEY).distinct().withColumn("done", F.lit(True))
    j = rows.join(done, KEY, "left")
    is_done = F.coalesce(F.col("done"), F.lit(False))
    stats = j.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _n(is_blank_link(F.col("link"))).alias("n_blank"),
        _n(is_done).alias("n_done"),
        _n(~is_done & ~is_blank_link(F.col("link"))).alias("n_pending"))
    last = link_lines.groupBy(F.col("file_path").alias("source_file")).agg(
        F.max("written_at").alias("last_written_at"))
    files = accepted_files(link_files, link_lines).select(F.col("file_path").alias("source_file"))
    return (files.join(stats, "source_file", "left").join(last, "source_file", "left")
            .na.fill(0, ["n_rows", "n_blank", "n_done", "n_pending"])
            .select("source_file", "n_rows", "n_blank", "n_done", "n_pending", "last_written_at"))


def stale_progress(link_files: DataFrame, link_lines: DataFrame, progress: DataFrame) -> DataFrame:
    """Progress keys that no longer match a fetchable link row, with the reason."""
    keys = progress.select(*KEY).distinct()
    files = link_files.select(F.col("file_path").alias("source_file")).distinct().withColumn("known", F.lit(True))
    rows = number_link_rows(link_files, link_lines).select(*KEY, "link").withColumn("exists", F.lit(True))
    j = keys.join(files, "source_file", "left").join(rows, KEY, "left")
    reason = (F.when(F.col("known").isNull(), F.lit("missing_file"))
              .when(F.col("exists").isNull(), F.lit("missing_row"))
              .when(is_blank_link(F.col("link")), F.lit("blank_link")))
    return j.select(*KEY, reason.alias("reason")).filter(F.col("reason").isNotNull())


def grown_files(link_files: DataFrame, link_lines: DataFrame, progress: DataFrame) -> DataFrame:
    """Accepted files with rows written after their last recorded progress."""
    last = progress.groupBy("source_file").agg(F.max("recorded_at").alias("last_recorded_at"))
    rows = number_link_rows(link_files, link_lines, keep_line=True)
    return (rows.join(last, "source_file")
            .filter(F.col("written_at") > F.col("last_recorded_at"))
            .groupBy("source_file", "last_recorded_at")
            .agg(F.count(F.lit(1)).alias("n_new"), F.min("row_no").alias("first_new_row_no")))


def legacy_log_of_files(files: DataFrame) -> DataFrame:
    """``file_path, links_root, log_name`` for every root prefix of each file.

    A file belongs to log ``(R, 'done_' + basename + '.log')`` for every
    directory R above it; ancestors are enumerated so the match with the logs
    is an equi-join, not a prefix comparison between all pairs.
    """
    parts = F.split(F.col("file_path"), "/")
    n = F.size(parts)
    prefixes = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                           lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    return (files.select("file_path", F.explode(F.when(n > 1, prefixes)).alias("links_root"),
                         F.concat(F.lit("done_"), basename("file_path"), F.lit(".log")).alias("log_name"))
            .filter(F.col("links_root") != ""))


def legacy_offsets_by_file(link_files: DataFrame, link_lines: DataFrame, done_logs: DataFrame) -> DataFrame:
    """``source_file, links_root, log_name, offset`` for accepted files that have a log."""
    files = accepted_files(link_files, link_lines).select("file_path")
    logs = legacy_log_offsets(done_logs).select("links_root", "log_name", "offset")
    return (legacy_log_of_files(files).join(logs, ["links_root", "log_name"])
            .select(F.col("file_path").alias("source_file"), "links_root", "log_name", "offset"))


def shared_legacy_logs(link_files: DataFrame, link_lines: DataFrame, done_logs: DataFrame) -> DataFrame:
    """Old-format logs written by two or more accepted files sharing a basename."""
    files = accepted_files(link_files, link_lines).select("file_path")
    logs = done_logs.select("links_root", "log_name").distinct()
    owners = legacy_log_of_files(files).join(logs, ["links_root", "log_name"])
    return (owners.groupBy("links_root", "log_name")
            .agg(F.array_sort(F.collect_set("file_path")).alias("files"))
            .withColumn("n_files", F.size("files").cast("long"))
            .filter(F.col("n_files") >= 2)
            .select("links_root", "log_name", "n_files", "files"))


def resume_discrepancy(link_files: DataFrame, link_lines: DataFrame, progress: DataFrame,
                       done_logs: DataFrame) -> DataFrame:
    """Per file with an old-format log: rows the log would lose and rows it would redo."""
    offsets = (legacy_offsets_by_file(link_files, link_lines, done_logs)
               .groupBy("source_file").agg(F.max("offset").alias("offset")))
    rows = drop_blank_links(number_link_rows(link_files, link_lines))
    done = progress.select(*KEY).distinct().withColumn("done", F.lit(True))
    j = rows.join(done, KEY, "left").join(offsets, "source_file")
    is_done = F.coalesce(F.col("done"), F.lit(False))
    stats = j.groupBy("source_file").agg(
        _n((F.col("row_no") <= F.col("offset")) & ~is_done).alias("n_lost"),
        _n((F.col("row_no") > F.col("offset")) & is_done).alias("n_redone"))
    return (offsets.join(stats, "source_file", "left").na.fill(0, ["n_lost", "n_redone"])
            .select("source_file", "offset", "n_lost", "n_redone"))


def outcome_drift(progress: DataFrame, rows: DataFrame, detail_keys: DataFrame) -> DataFrame:
    """Rows whose recorded outcome differs from the outcome of fetching them now."""
    current = (drop_blank_links(rows).select(*KEY)
               .join(detail_keys.select(*KEY).withColumn("good", F.lit(True)), KEY, "left")
               .select(*KEY, F.when(F.col("good"), F.lit("ok")).otherwise(F.lit("failed")).alias("current")))
    recorded = latest_progress(progress).select(*KEY, F.col("outcome").alias("recorded"))
    return (recorded.join(current, KEY)
            .filter(F.col("recorded") != F.col("current"))
            .select(*KEY, "recorded", "current"))


def missing_fields_by_host(details: DataFrame) -> DataFrame:
    """Per host, how often each extracted field came out empty."""
    d = details.withColumn("host", url_host(request_url(F.col("link"))))
    return d.groupBy("host").agg(F.count(F.lit(1)).alias("n_rows"),
                                 *[_n(F.col(f) == "").alias(f"n_empty_{f}") for f in DETAIL_FIELDS])


def response_duplicates(responses: DataFrame) -> DataFrame:
    return (responses.groupBy("url", "attempt").agg(F.count(F.lit(1)).alias("n_copies"))
            .filter(F.col("n_copies") >= 2))


def late_responses(responses: DataFrame) -> DataFrame:
    """Answers timestamped before an earlier attempt of the same URL."""
    distinct = responses.groupBy("url", "attempt").agg(F.max("fetched_at").alias("fetched_at"))
    earlier = Window.partitionBy("url").orderBy("attempt").rowsBetween(Window.unboundedPreceding, -1)
    return (distinct.withColumn("prev_fetched_at", F.max("fetched_at").over(earlier))
            .filter(F.col("fetched_at") < F.col("prev_fetched_at"))
            .select("url", "attempt", "fetched_at", "prev_fetched_at",
                    ((F.unix_micros("prev_fetched_at") - F.unix_micros("fetched_at")) / F.lit(1e6))
                    .alias("lag_seconds")))


def utc_date(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def slow_hosts(responses: DataFrame) -> DataFrame:
    """Per host and UTC day, the share of attempts that ended in a transport error or a 5xx.

    A repeated answer is one attempt. Other answers, such as a 404, are no failures here.
    """
    attempts = responses.select("url", "attempt", "status", "fetched_at").dropDuplicates(["url", "attempt"])
    n = lambda condition: F.count_if(F.coalesce(condition, F.lit(False)))
    return (attempts.groupBy(url_host(F.col("url")).alias("host"), utc_date("fetched_at").alias("day"))
            .agg(F.count("*").alias("n_attempts"), n(F.col("status").isNull()).alias("n_transport_errors"),
                 n(F.col("status").between(500, 599)).alias("n_5xx"))
            .withColumn("failure_share", (F.col("n_transport_errors") + F.col("n_5xx")) / F.col("n_attempts")))


# SQL stating each result (DuckDB, tables as views named after them) for the reports above.
SLOW_HOSTS_SQL = """WITH attempts_ AS (SELECT DISTINCT ON (url, attempt) url, attempt, status, fetched_at FROM responses)
SELECT lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
  count(*) AS n_attempts, count(*) FILTER (WHERE status IS NULL) AS n_transport_errors,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_5xx,
  count(*) FILTER (WHERE status IS NULL OR status BETWEEN 500 AND 599) / count(*) AS failure_share
FROM attempts_ GROUP BY ALL"""

DUPLICATE_LINKS_SQL = f"""WITH {LINK_ROWS_CTE}
SELECT url, count(*) AS n_rows, count(DISTINCT source_file) AS n_files FROM nonblank_
GROUP BY url HAVING count(*) >= 2"""

TOP_LINKS_SQL = f"""WITH {LINK_ROWS_CTE}, counts_ AS (SELECT url, count(*) AS n_rows FROM nonblank_ GROUP BY url)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, url) AS INTEGER) AS rank, url, n_rows
FROM counts_ ORDER BY rank LIMIT 20"""

ATTEMPTS_HISTOGRAM_SQL = f"""WITH {LINK_ROWS_CTE}, {URL_OUTCOMES_CTE}
SELECT CAST(coalesce(o.attempts, 3) AS INTEGER) AS attempts, coalesce(o.ok, false) AS ok, count(*) AS n_rows
FROM nonblank_ n LEFT JOIN outcomes_ o ON o.url = n.url GROUP BY 1, 2"""

FETCH_COST_BY_FILE_SQL = f"""WITH {LINK_ROWS_CTE}, {URL_OUTCOMES_CTE},
rows_ AS (SELECT source_file, row_no, {is_blank('link')} AS blank, {sql_request_url('link')} AS url FROM link_rows_),
priced_ AS (SELECT r.*, CASE WHEN r.blank THEN 0 ELSE coalesce(o.attempts, 3) END AS n_req
            FROM rows_ r LEFT JOIN outcomes_ o ON o.url = r.url)
SELECT a.file_path AS source_file, count(p.row_no) AS n_rows, count(p.row_no) FILTER (WHERE p.blank) AS n_blank,
  coalesce(sum(p.n_req), 0) AS n_requests,
  CAST(coalesce(sum(CASE WHEN p.n_req > 0 THEN p.n_req - 1 ELSE 0 END), 0) AS DOUBLE) AS wait_seconds
FROM accepted_ a LEFT JOIN priced_ p ON p.source_file = a.file_path GROUP BY a.file_path"""

FILE_PROGRESS_STATUS_SQL = f"""WITH {LINK_ROWS_CTE},
done_ AS (SELECT DISTINCT source_file, row_no FROM run_progress),
rows_ AS (SELECT r.source_file, r.row_no, {is_blank('r.link')} AS blank, d.row_no IS NOT NULL AS is_done
          FROM link_rows_ r LEFT JOIN done_ d ON d.source_file = r.source_file AND d.row_no = r.row_no),
last_ AS (SELECT file_path, max(written_at) AS last_written_at FROM link_lines GROUP BY file_path)
SELECT a.file_path AS source_file, count(x.row_no) AS n_rows, count(x.row_no) FILTER (WHERE x.blank) AS n_blank,
  count(x.row_no) FILTER (WHERE x.is_done) AS n_done,
  count(x.row_no) FILTER (WHERE NOT x.is_done AND NOT x.blank) AS n_pending,
  max(l.last_written_at) AS last_written_at
FROM accepted_ a LEFT JOIN rows_ x ON x.source_file = a.file_path LEFT JOIN last_ l ON l.file_path = a.file_path
GROUP BY a.file_path"""

STALE_PROGRESS_SQL = f"""WITH {LINK_ROWS_CTE},
keys_ AS (SELECT DISTINCT source_file, row_no FROM run_progress),
checked_ AS (
  SELECT k.source_file, k.row_no,
    CASE WHEN f.file_path IS NULL THEN 'missing_file' WHEN r.row_no IS NULL THEN 'missing_row'
         WHEN {is_blank('r.link')} THEN 'blank_link' END AS reason
  FROM keys_ k LEFT JOIN link_files f ON f.file_path = k.source_file
  LEFT JOIN link_rows_ r ON r.source_file = k.source_file AND r.row_no = k.row_no)
SELECT source_file, row_no, reason FROM checked_ WHERE reason IS NOT NULL"""

GROWN_FILES_SQL = f"""WITH {LINK_ROWS_CTE},
last_ AS (SELECT source_file, max(recorded_at) AS last_recorded_at FROM run_progress GROUP BY source_file)
SELECT r.source_file, l.last_recorded_at, count(*) AS n_new, min(r.row_no) AS first_new_row_no
FROM link_rows_ r JOIN last_ l ON l.source_file = r.source_file
WHERE r.written_at > l.last_recorded_at GROUP BY r.source_file, l.last_recorded_at"""

HEADER_LAYOUTS_SQL = f"""WITH {LINK_ROWS_CTE},
joined_ AS (SELECT file_path, string_agg(fld, ',' ORDER BY k) AS header FROM header_fields_ GROUP BY file_path),
files_ AS (
  SELECT h.file_path, coalesce(j.header, '') AS header, starts_with(l.line, chr(65279)) AS bom, p.pos
  FROM headers_ h JOIN lines_ l ON l.file_path = h.file_path AND l.line_no = 1
  LEFT JOIN joined_ j ON j.file_path = h.file_path LEFT JOIN link_pos_ p ON p.file_path = h.file_path
  WHERE h.file_path IN (SELECT file_path FROM link_files)),
counts_ AS (SELECT source_file, count(*) AS n FROM link_rows_ GROUP BY source_file)
SELECT header, CAST(min(pos) AS INTEGER) AS link_position, count(*) AS n_files,
  count(*) FILTER (WHERE bom) AS n_bom, coalesce(sum(n), 0) AS n_rows
FROM files_ f LEFT JOIN counts_ c ON c.source_file = f.file_path GROUP BY header"""

SHARED_LEGACY_LOGS_SQL = f"""WITH {LINK_ROWS_CTE},
logs_ AS (SELECT DISTINCT links_root, log_name FROM done_logs)
SELECT g.links_root, g.log_name, count(*) AS n_files, list_sort(list(a.file_path)) AS files
FROM logs_ g JOIN accepted_ a ON starts_with(a.file_path, g.links_root || '/')
  AND g.log_name = 'done_' || regexp_extract(a.file_path, '[^/]*$') || '.log'
GROUP BY g.links_root, g.log_name HAVING count(*) >= 2"""

RESPONSE_DUPLICATES_SQL = """SELECT url, attempt, count(*) AS n_copies FROM responses
GROUP BY url, attempt HAVING count(*) >= 2"""

LATE_RESPONSES_SQL = """WITH d_ AS (SELECT url, attempt, max(fetched_at) AS fetched_at FROM responses GROUP BY url, attempt),
p_ AS (SELECT url, attempt, fetched_at, max(fetched_at) OVER (
         PARTITION BY url ORDER BY attempt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_fetched_at
       FROM d_)
SELECT url, attempt, fetched_at, prev_fetched_at, (epoch_us(prev_fetched_at) - epoch_us(fetched_at)) / 1e6 AS lag_seconds
FROM p_ WHERE fetched_at < prev_fetched_at"""
