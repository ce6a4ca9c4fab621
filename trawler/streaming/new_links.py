"""Watching growing link files for URLs that no file has named before.

Each batch reads its own lines only. A small keyed table keeps, for every file,
where its link column is and how many lines and records have been read, so row
numbers go on where the last batch ended. It also keeps the counts from before
the file's latest batch: a batch that runs again after a stop starts from those
and finds the same rows. First mentions are appended to a table, and only those
earlier than the ones it has, so no batch rewrites what others found.

The lines of a file must arrive in their order, as they do when files only grow
at their end. How they are split into batches doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trawler.functions.csv_fields import field_at
from trawler.functions.sql_text import LINK_ROWS_CTE
from trawler.functions.text import request_url
from trawler.sinks.keyed import append_table, merge_keyed, read_appended, read_keyed
from trawler.sources.link_files import file_info
from trawler.sources.link_rows import drop_blank_links, number_lines

FILE_COUNTS = ("file_path string, link_position int, batch_id bigint, last_line bigint, n_rows bigint, "
               "last_line_before bigint, n_rows_before bigint")
MENTIONS = "url string, first struct<written_at:timestamp,source_file:string,row_no:bigint>"


def _files_before(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """What earlier batches have read of each file."""
    files = read_keyed(spark, f"{out_dir}/files")
    if files is None:
        files = spark.createDataFrame([], FILE_COUNTS)
    again = F.col("batch_id") == batch_id
    return files.select("file_path", F.col("link_position").alias("known_position"),
                        *(F.when(again, F.col(f"{c}_before")).otherwise(F.col(c)).alias(f"{c}_before") for c in ("last_line", "n_rows")))


def _first_mentions(spark: SparkSession, out_dir: str) -> DataFrame:
    mentions = read_appended(spark, f"{out_dir}/mentions", MENTIONS)
    if mentions is None:
        mentions = spark.createDataFrame([], MENTIONS)
    return mentions.groupBy("url").agg(F.min("first").alias("first"))


def add_new_links(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Number the batch's lines and note every URL that it names earlier than all lines so far."""
    spark = batch.sparkSession
    before = _files_before(spark, out_dir, batch_id)
    lines = (batch.select("file_path", "line_no", "line", "written_at").join(before, "file_path", "left")
             .filter(F.col("line_no") > F.coalesce("last_line_before", F.lit(0)))
             .select("file_path", "line_no", "line", "written_at"))
    numbered = number_lines(lines)
    ends = lines.groupBy("file_path").agg(F.max("line_no").alias("last_line"))
    files = (file_info(ends, lines).join(before, "file_path", "left")
             .select("file_path", F.coalesce("known_position", "link_position").alias("link_position"), "last_line",
                     F.coalesce("last_line_before", F.lit(0)).alias("last_line_before"),
                     F.coalesce("n_rows_before", F.lit(0)).alias("n_rows_before")))

    rows = numbered.join(files.filter("link_position is not null"), "file_path").select(
        F.struct("written_at", F.col("file_path").alias("source_file"),
                 (F.col("row_no") + F.col("n_rows_before")).alias("row_no")).alias("first"),
        field_at(F.col("fields"), F.col("link_position")).alias("link"))
    named = drop_blank_links(rows).groupBy(request_url(F.col("link")).alias("url")).agg(F.min("first").alias("first"))
    known = _first_mentions(spark, out_dir).withColumnRenamed("first", "known")
    earlier = F.col("known").isNull() | (F.col("first") < F.col("known"))
    append_table(named.join(known, "url", "left").filter(earlier).select("url", "first"), f"{out_dir}/mentions")

    # Last, so that a batch stopped before this line starts from the same counts again.
    added = numbered.groupBy("file_path").agg(F.max("row_no").alias("n_added"))
    merge_keyed(files.join(added, "file_path", "left").select(
        "file_path", "link_position", F.lit(batch_id).cast("long").alias("batch_id"), "last_line",
        (F.col("n_rows_before") + F.coalesce("n_added", F.lit(0))).alias("n_rows"), "last_line_before", "n_rows_before"),
        f"{out_dir}/files", ["file_path"])


def new_links_stream(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Follow a stream of ``file_path, line_no, line, written_at``; read the result with :func:`read_new_links`."""
    writer = (lines.writeStream.foreachBatch(lambda batch, batch_id: add_new_links(batch, batch_id, out_dir))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_new_links(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every URL named so far and the link row that named it first: ``url, source_file, row_no, first_seen_at``."""
    return _first_mentions(spark, out_dir).select("url", "first.source_file", "first.row_no",
                                                  F.col("first.written_at").alias("first_seen_at"))


# SQL stating the result over all lines (DuckDB, tables as views named after them).
NEW_LINKS_SQL = f"""WITH {LINK_ROWS_CTE}
SELECT DISTINCT ON (url) url, source_file, row_no, written_at AS first_seen_at
FROM nonblank_ ORDER BY url, written_at, source_file, row_no"""
