"""Structured Streaming versions of the harvest and its monitors.

Each job takes a streaming DataFrame (for example ``spark.readStream`` over
a folder where new Parquet files of lines or answers arrive), keeps its
progress in a checkpoint folder, and writes its result into a keyed table
through ``foreachBatch``. Batch outputs are merged by key, not appended,
so a batch replayed after a restart rewrites the same rows and adds none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trawler.functions.text import status_class, url_host
from trawler.session import apply_recommended_conf
from trawler.sinks.keyed import append_table, merge_keyed, read_keyed


def _run(query_builder, available_now: bool) -> StreamingQuery:
    if available_now:
        query_builder = query_builder.trigger(availableNow=True)
    return query_builder.start()


def link_arrivals_hourly(lines: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Lines and files per UTC hour of ``written_at``; no line is dropped as late.

    The stream keeps running ``(hour, file) -> lines`` counts in its state
    store and merges updated counts into ``out_dir/by_file``; read the
    per-hour view with :func:`read_link_arrivals_hourly`.
    """
    counts = (lines.groupBy(F.window("written_at", "1 hour").start.alias("window_start"), "file_path")
              .agg(F.count(F.lit(1)).alias("n_lines")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_keyed(batch, f"{out_dir}/by_file", ["window_start", "file_path"], buckets=16)

    return _run(counts.writeStream.outputMode("update").foreachBatch(sink)
                .option("checkpointLocation", checkpoint), available_now)


def read_link_arrivals_hourly(spark, out_dir: str) -> DataFrame:
    t = read_keyed(spark, f"{out_dir}/by_file")
    if t is None:
        return spark.createDataFrame([], "window_start timestamp, n_lines bigint, n_files bigint")
    return (t.groupBy("window_start")
            .agg(F.sum("n_lines").cast("long").alias("n_lines"), F.count(F.lit(1)).alias("n_files")))


def fetch_outcome_stream(responses: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running counts of distinct answers per host and status class.

    Exact repeated answers count once, even across batches: the stream
    deduplicates on ``(url, attempt)`` in its state store before counting.
    """
    distinct = responses.select("url", "attempt", "status").dropDuplicates(["url", "attempt"])
    counts = (distinct.groupBy(url_host(F.col("url")).alias("host"), status_class(F.col("status")).alias("status_class"))
              .agg(F.count(F.lit(1)).alias("n_answers")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_keyed(batch, f"{out_dir}/counts", ["host", "status_class"], buckets=8)

    return _run(counts.writeStream.outputMode("update").foreachBatch(sink)
                .option("checkpointLocation", checkpoint), available_now)


def read_fetch_outcome_stream(spark, out_dir: str) -> DataFrame:
    t = read_keyed(spark, f"{out_dir}/counts")
    if t is None:
        return spark.createDataFrame([], "host string, status_class string, n_answers bigint")
    return t.select("host", "status_class", "n_answers")


def harvest_stream(lines: DataFrame, link_files: DataFrame, transport, out_dir: str, checkpoint: str,
                   available_now: bool = True, export: bool = False) -> StreamingQuery:
    """Harvest link rows as their lines arrive.

    Every batch of lines is appended to a table of the lines seen so far; a
    replayed batch only adds copies of lines already there, which numbering
    counts once (copies share file and line number), so it changes nothing;
    then the harvest runs over the files that gained lines, skipping rows
    already recorded in the progress table. Row numbers depend only on file
    content and files grow only at the end, so numbers never shift. Each attempt
    at a batch has its own run id, so one that stopped halfway can be replayed. With
    ``export`` the CSV files of sources that gained rows are rewritten per batch.
    """
    from trawler.plans.harvest import harvest

    apply_recommended_conf(lines.sparkSession)  # batches get the settings that hold when the stream starts

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        columns = batch.select("file_path", "line_no", "line", "written_at")
        append_table(columns, f"{out_dir}/lines")
        seen = spark.read.schema(columns.schema).parquet(f"{out_dir}/lines")
        touched = batch.select("file_path").distinct()
        files = link_files.join(touched, "file_path", "left_semi")
        harvest(files, seen.join(touched, "file_path", "left_semi"), transport, f"{out_dir}/harvest",
                run_id=f"batch-{batch_id:08d}-{uuid.uuid4().hex[:8]}", export=export, known=(link_files, seen))

    return _run(lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint), available_now)
