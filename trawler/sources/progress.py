"""Progress recorded by earlier runs, in the keyed table and the old log format.

The keyed table holds ``source_file, row_no, outcome ('ok' | 'failed'),
run_id, recorded_at``; a row is done once it has an outcome, so rows that
finished out of order are skipped individually, never by a high-water mark.
Old-format logs hold one row number per line and resume from the last line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawler.functions.text import strip_ws
from trawler.functions.sql_text import LINK_ROWS_CTE, WS_SQL

KEY = ["source_file", "row_no"]


def done_keys(progress: DataFrame, retry_failed: bool = False) -> DataFrame:
    """Keys that count as done: any entry, or only an 'ok' one with ``retry_failed``."""
    p = progress.filter(F.col("outcome") == "ok") if retry_failed else progress
    return p.select(*KEY)


def skip_done_rows(rows: DataFrame, progress: DataFrame | None, retry_failed: bool = False) -> DataFrame:
    """Rows that still need work; entries without a matching row play no part."""
    if progress is None:
        return rows
    return rows.join(done_keys(progress, retry_failed), KEY, "left_anti")


def latest_progress(progress: DataFrame) -> DataFrame:
    """One current outcome per row: the latest entry wins, 'ok' on a tie."""
    latest = F.max(F.struct(F.col("recorded_at"), (F.col("outcome") == "ok").alias("is_ok"),
                            F.col("outcome")))
    return (progress.groupBy(*KEY)
            .agg(latest["outcome"].alias("outcome"),
                 F.count(F.lit(1)).alias("n_entries"),
                 F.min("recorded_at").alias("first_recorded_at"),
                 F.max("recorded_at").alias("last_recorded_at")))


def read_progress_offsets(progress: DataFrame) -> DataFrame:
    """Per recorded file: highest row, rows done, rows ok, rows only failed."""
    per_row = progress.groupBy(*KEY).agg(F.max((F.col("outcome") == "ok").cast("int")).alias("ok"))
    return (per_row.groupBy("source_file")
            .agg(F.max("row_no").alias("max_row_no"),
                 F.count(F.lit(1)).alias("n_done"),
                 F.sum("ok").cast("long").alias("n_ok"))
            .withColumn("n_failed_only", F.col("n_done") - F.col("n_ok")))


def progress_by_day(progress: DataFrame) -> DataFrame:
    """Per UTC day: entries by outcome, distinct rows and distinct runs."""
    day = F.to_date(F.col("recorded_at"))
    return (progress.withColumn("day", day).groupBy("day")
            .agg(F.sum((F.col("outcome") == "ok").cast("long")).alias("n_ok"),
                 F.sum((F.col("outcome") == "failed").cast("long")).alias("n_failed"),
                 F.countDistinct("source_file", "row_no").alias("n_rows"),
                 F.countDistinct("run_id").alias("n_runs")))


def log_offset(line) -> F.Column:
    """Offset of an old-format log from its last line: the number, else 0."""
    s = strip_ws(line)
    digits = s.rlike("^[0-9]+$")
    value = F.coalesce(s.try_cast("long"), F.lit((1 << 63) - 1))
    return F.when(line.isNotNull() & digits, value).otherwise(F.lit(0)).cast("long")


def legacy_log_offsets(done_logs: DataFrame) -> DataFrame:
    """Per old-format log: its last line, the offset it gives, and line counts."""
    logs = done_logs.dropDuplicates(["links_root", "log_name", "line_no"])
    s = strip_ws(F.col("line"))
    # Digits without leading zeros tell numbers of any length apart.
    numeric = F.when(s.rlike("^[0-9]+$"), F.regexp_replace(s, "^0+(?=[0-9])", ""))
    return (logs.groupBy("links_root", "log_name")
            .agg(F.max_by("line", "line_no").alias("last_line"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.countDistinct(numeric).alias("n_distinct"))
            .withColumn("offset", log_offset(F.col("last_line")))
            .select("links_root", "log_name", "last_line", "offset", "n_lines", "n_distinct"))


# SQL stating each result (DuckDB, tables as views named after them) for the queries above.
LATEST_PROGRESS_SQL = """WITH ranked_ AS (
  SELECT source_file, row_no, outcome, row_number() OVER (
    PARTITION BY source_file, row_no ORDER BY recorded_at DESC, (outcome = 'ok') DESC) AS rn
  FROM run_progress),
agg_ AS (
  SELECT source_file, row_no, count(*) AS n_entries, min(recorded_at) AS first_recorded_at,
         max(recorded_at) AS last_recorded_at
  FROM run_progress GROUP BY source_file, row_no)
SELECT a.source_file, a.row_no, r.outcome, a.n_entries, a.first_recorded_at, a.last_recorded_at
FROM agg_ a JOIN ranked_ r ON r.source_file = a.source_file AND r.row_no = a.row_no AND r.rn = 1"""

READ_PROGRESS_OFFSETS_SQL = """WITH per_row_ AS (
  SELECT source_file, row_no, bool_or(outcome = 'ok') AS ok FROM run_progress GROUP BY source_file, row_no)
SELECT source_file, max(row_no) AS max_row_no, count(*) AS n_done, count(*) FILTER (WHERE ok) AS n_ok,
       count(*) FILTER (WHERE NOT ok) AS n_failed_only
FROM per_row_ GROUP BY source_file"""

PROGRESS_BY_DAY_SQL = """SELECT CAST(timezone('UTC', recorded_at) AS DATE) AS day,
  count(*) FILTER (WHERE outcome = 'ok') AS n_ok, count(*) FILTER (WHERE outcome = 'failed') AS n_failed,
  count(DISTINCT (source_file, row_no)) AS n_rows, count(DISTINCT run_id) AS n_runs
FROM run_progress GROUP BY 1"""

LEGACY_LOG_OFFSETS_SQL = f"""WITH logs_ AS (SELECT DISTINCT links_root, log_name, line_no, line FROM done_logs),
per_log_ AS (
  SELECT links_root, log_name, arg_max(line, line_no) AS last_line, count(*) AS n_lines,
    count(DISTINCT CASE WHEN regexp_matches(trim(line, {WS_SQL}), '^[0-9]+$')
                        THEN regexp_replace(trim(line, {WS_SQL}), '^0+([0-9])', '\\1') END) AS n_distinct
  FROM logs_ GROUP BY links_root, log_name)
SELECT links_root, log_name, last_line,
  CASE WHEN regexp_matches(trim(last_line, {WS_SQL}), '^[0-9]+$') THEN CAST(trim(last_line, {WS_SQL}) AS BIGINT)
       ELSE 0 END AS "offset",
  n_lines, n_distinct
FROM per_log_"""

SKIP_DONE_ROWS_SQL = f"""WITH {LINK_ROWS_CTE}
SELECT r.source_file, r.row_no, r.link FROM link_rows_ r
WHERE NOT EXISTS (SELECT 1 FROM run_progress p WHERE p.source_file = r.source_file AND p.row_no = r.row_no)"""
