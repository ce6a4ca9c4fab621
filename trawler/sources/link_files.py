"""Link files: listing under roots, header checks, rejection and export names.

Link files are given as two tables: ``link_files`` (one row per file) and
``link_lines`` (one row per physical line, ``line_no`` 1 being the header).
Only the header line of each file is read here, so the work is one pushed-down
filter on ``line_no = 1`` plus a distinct over file paths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trawler.functions.csv_fields import BOM, csv_fields, strip_bom
from trawler.functions.sql_text import LINK_ROWS_CTE

LINK_COLUMN = "link"


def basename(path: Column | str) -> Column:
    """Text after the last '/'."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


def under_roots(path: Column, roots: Sequence[str] | None) -> Column:
    """True when ``path`` starts with one of ``roots`` followed by '/'.

    ``None`` means every path; empty root strings are ignored.
    """
    if roots is None:
        return F.lit(True)
    cond = F.lit(False)
    for root in roots:
        if root:
            cond = cond | path.startswith(root + "/")
    return cond


def list_link_files(link_files: DataFrame, roots: Sequence[str] | None = None) -> DataFrame:
    """Every file under the roots, whatever its name or extension: ``file_path, basename``."""
    return (link_files
            .filter(under_roots(F.col("file_path"), roots))
            .select("file_path", basename("file_path").alias("basename"))
            .dropDuplicates(["file_path"]))


def header_lines(link_lines: DataFrame) -> DataFrame:
    """Line 1 of each file: ``file_path, header_raw`` (copies collapsed)."""
    return (link_lines.filter(F.col("line_no") == 1)
            .groupBy("file_path").agg(F.min("line").alias("header_raw")))


def file_info(files: DataFrame, link_lines: DataFrame) -> DataFrame:
    """Per file: its header, header fields, link position and rejection reason.

    ``files`` needs a ``file_path`` column. ``reason`` is 'empty' for a file
    without lines, 'no_link_column' when the header has no field exactly
    equal to 'link', and null for an accepted file.
    """
    present = link_lines.select("file_path").distinct().withColumn("has_lines", F.lit(True))
    info = (files.join(present, "file_path", "left")
            .join(header_lines(link_lines), "file_path", "left"))
    fields = csv_fields(strip_bom(F.col("header_raw")))
    pos = F.array_position(F.col("header_fields"), LINK_COLUMN).cast("int")
    return (info
            .withColumn("header_fields", F.when(F.col("header_raw").isNotNull(), fields))
            .withColumn("link_position", F.when(pos > 0, pos))
            .withColumn("has_bom", F.coalesce(F.col("header_raw").startswith(BOM), F.lit(False)))
            .withColumn("reason",
                        F.when(F.col("has_lines").isNull(), F.lit("empty"))
                        .when(F.col("link_position").isNull(), F.lit("no_link_column")))
            .drop("has_lines"))


def reject_link_files(link_files: DataFrame, link_lines: DataFrame,
                      roots: Sequence[str] | None = None) -> DataFrame:
    """Files that cannot be read as link lists: ``file_path, reason``."""
    info = file_info(list_link_files(link_files, roots), link_lines)
    return info.filter(F.col("reason").isNotNull()).select("file_path", "reason")


def accepted_files(link_files: DataFrame, link_lines: DataFrame,
                   roots: Sequence[str] | None = None) -> DataFrame:
    """Files read as link lists: ``file_path, basename, link_position``."""
    info = file_info(list_link_files(link_files, roots), link_lines)
    return info.filter(F.col("reason").isNull()).select("file_path", "basename", "link_position")


def route_by_source(link_files: DataFrame, link_lines: DataFrame,
                    roots: Sequence[str] | None = None) -> DataFrame:
    """A stable export name for every accepted file.

    ``export_name`` is ``'detail_' + basename``; files sharing a basename get
    a suffix taken from a hash of their full path, so names never clash and
    stay the same from run to run.
    """
    acc = accepted_files(link_files, link_lines, roots)
    n_same = F.count(F.lit(1)).over(Window.partitionBy("basename"))
    plain = F.concat(F.lit("detail_"), F.col("basename"))
    return (acc.withColumn("collides", n_same > 1)
            .withColumn("export_name",
                        F.when(F.col("collides"),
                               F.concat(plain, F.lit("."), F.substring(F.sha2(F.col("file_path"), 256), 1, 16)))
                        .otherwise(plain))
            .select(F.col("file_path").alias("source_file"), "basename", "collides", "export_name"))


# SQL stating each result (DuckDB, tables as views named after them) for the queries above.
LIST_LINK_FILES_SQL = "SELECT file_path, regexp_extract(file_path, '[^/]*$') AS basename FROM link_files"

REJECT_LINK_FILES_SQL = f"""WITH {LINK_ROWS_CTE}
SELECT f.file_path,
  CASE WHEN f.file_path IN (SELECT file_path FROM link_lines) THEN 'no_link_column' ELSE 'empty' END AS reason
FROM link_files f WHERE f.file_path NOT IN (SELECT file_path FROM accepted_)"""

ROUTE_COLLISIONS_SQL = f"""WITH {LINK_ROWS_CTE},
named_ AS (SELECT file_path, regexp_extract(file_path, '[^/]*$') AS basename FROM accepted_)
SELECT file_path AS source_file, basename, count(*) OVER (PARTITION BY basename) > 1 AS collides FROM named_"""
