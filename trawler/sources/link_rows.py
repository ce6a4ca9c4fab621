"""Link rows: the data records of every accepted link file, numbered per file.

Numbering must not depend on partitioning, and one file may hold a large
share of all lines. Lines are therefore windowed by ``(file, block)`` where a
block is a fixed range of line numbers: each window partition is bounded by
the block size, and a small per-block running total carries counts across
blocks. No step gathers a whole file into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trawler.functions.csv_fields import csv_fields, field_at
from trawler.functions.text import has_ws_edge, is_blank_link, is_na_token, is_ws_only
from trawler.sources.link_files import accepted_files
from trawler.functions.sql_text import LINK_ROWS_CTE, WS_SQL, is_blank

DEFAULT_BLOCK_LINES = 1 << 16


def number_lines(link_lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Data records of every file with their 1-based ``row_no``.

    The header (line 1) and wholly empty lines take no number; copies of a
    line (same file and line number) count once. Each line is split into
    its CSV ``fields`` once, before the shuffle, so later expressions reuse
    the split instead of re-parsing the line. Output:
    ``file_path, line_no, row_no, fields, written_at``.
    """
    block = F.floor(F.col("line_no") / F.lit(block_lines)).cast("long")
    in_block = Window.partitionBy("file_path", "block").orderBy("line_no")
    data = (link_lines.filter(F.col("line_no") > 1)
            .withColumn("block", block)
            .withColumn("is_record", (F.col("line") != "").cast("long")))
    lines = (data.select("file_path", "line_no", csv_fields("line").alias("fields"), "written_at", "block",
                         "is_record")
             .withColumn("prev_line_no", F.lag("line_no").over(in_block))
             .filter(F.col("prev_line_no").isNull() | (F.col("prev_line_no") != F.col("line_no")))
             .withColumn("records_so_far",
                         F.sum("is_record").over(in_block.rowsBetween(Window.unboundedPreceding, 0))))
    # Counting per block reuses the partitioning of the windowed lines, so
    # the lines are shuffled once; only one small row per block moves again.
    per_block = (lines.groupBy("file_path", "block").agg(F.sum("is_record").alias("n_block"))
                 .withColumn("records_before",
                             F.coalesce(F.sum("n_block").over(
                                 Window.partitionBy("file_path").orderBy("block")
                                 .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                 .select("file_path", "block", "records_before"))
    return (lines.filter(F.col("is_record") == 1)
            .join(per_block, ["file_path", "block"])
            .select("file_path", "line_no",
                    (F.col("records_before") + F.col("records_so_far")).cast("long").alias("row_no"),
                    "fields", "written_at"))


def number_link_rows(link_files: DataFrame, link_lines: DataFrame,
                     roots: Sequence[str] | None = None,
                     keep_line: bool = False) -> DataFrame:
    """Every record of every accepted file: ``source_file, row_no, link``.

    ``link`` is the record's field under the header name 'link', quotes
    removed and untrimmed; null when empty or when the record is too short.
    ``keep_line`` also keeps ``line_no`` and ``written_at``.
    """
    files = accepted_files(link_files, link_lines, roots).select("file_path", "link_position")
    numbered = number_lines(link_lines).join(files, "file_path")
    cols = [F.col("file_path").alias("source_file"), "row_no",
            field_at(F.col("fields"), F.col("link_position")).alias("link")]
    if keep_line:
        cols += ["line_no", "written_at"]
    return numbered.select(*cols)


def scan_links(link_files: DataFrame, link_lines: DataFrame,
               roots: Sequence[str] | None = None) -> DataFrame:
    """The link column of every accepted file, bound by header name: ``source_file, link``."""
    return number_link_rows(link_files, link_lines, roots).select("source_file", "link")


def drop_blank_links(rows: DataFrame) -> DataFrame:
    """Rows whose link is worth fetching; the link is passed on untrimmed."""
    return rows.filter(~is_blank_link(F.col("link")))


def link_quality_by_file(link_files: DataFrame, link_lines: DataFrame,
                         roots: Sequence[str] | None = None) -> DataFrame:
    """Per accepted file, how untidy its link column is."""
    rows = number_link_rows(link_files, link_lines, roots)
    link = F.col("link")
    nonblank = ~is_blank_link(link)
    scheme = F.substring_index(link, "://", 1)

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    stats = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        n(link.isNull()).alias("n_null"),
        n(link.isNotNull() & is_ws_only(link)).alias("n_whitespace"),
        n(link.isNotNull() & is_na_token(link) & ~is_ws_only(link)).alias("n_na_token"),
        n(nonblank & has_ws_edge(link)).alias("n_padded"),
        n(nonblank & link.contains("#")).alias("n_fragment"),
        n(nonblank & link.contains("://") & (F.lower(scheme) != scheme)).alias("n_upper_scheme"),
    )
    files = accepted_files(link_files, link_lines, roots).select(F.col("file_path").alias("source_file"))
    counts = ["n_rows", "n_null", "n_whitespace", "n_na_token", "n_padded", "n_fragment", "n_upper_scheme"]
    return files.join(stats, "source_file", "left").na.fill(0, counts).select("source_file", *counts)


# SQL stating each result (DuckDB, tables as views named after them) for the queries above.
NUMBER_LINK_ROWS_SQL = f"WITH {LINK_ROWS_CTE} SELECT source_file, row_no, link FROM link_rows_"

SCAN_LINKS_SQL = f"WITH {LINK_ROWS_CTE} SELECT source_file, link FROM link_rows_"

DROP_BLANK_LINKS_SQL = f"WITH {LINK_ROWS_CTE} SELECT source_file, row_no, link FROM nonblank_"

LINK_QUALITY_BY_FILE_SQL = f"""WITH {LINK_ROWS_CTE},
rows_ AS (SELECT *, {is_blank('link')} AS blank, split_part(link, '://', 1) AS scheme FROM link_rows_)
SELECT a.file_path AS source_file, count(r.row_no) AS n_rows,
  count(r.row_no) FILTER (WHERE r.link IS NULL) AS n_null,
  count(r.row_no) FILTER (WHERE r.link IS NOT NULL AND trim(r.link, {WS_SQL}) = '') AS n_whitespace,
  count(r.row_no) FILTER (WHERE r.blank AND r.link IS NOT NULL AND trim(r.link, {WS_SQL}) <> '') AS n_na_token,
  count(r.row_no) FILTER (WHERE NOT r.blank AND trim(r.link, {WS_SQL}) <> r.link) AS n_padded,
  count(r.row_no) FILTER (WHERE NOT r.blank AND contains(r.link, '#')) AS n_fragment,
  count(r.row_no) FILTER (WHERE NOT r.blank AND contains(r.link, '://') AND lower(r.scheme) <> r.scheme)
    AS n_upper_scheme
FROM accepted_ a LEFT JOIN rows_ r ON r.source_file = a.file_path
GROUP BY a.file_path"""
