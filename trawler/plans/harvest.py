"""The harvest job: link files to POI detail rows, with resume.

One run:

1. lists the files under the roots and records rejected ones with a reason;
2. numbers the records of every accepted file and skips rows that already
   have an outcome (keyed progress, never a high-water mark);
3. drops blank links and fetches each distinct URL with bounded retries,
   storing the answers once;
4. repairs and extracts each successful page once per URL;
5. merges detail rows into the keyed detail table, writes failures, appends
   one progress outcome per attempted row, and rewrites the CSV export of
   every source that gained rows.

Writes are ordered so that a stop at any point is safe: progress is written
only after the rows it covers are in the detail and failure tables, and both
are keyed, so a restart refetches only rows without an outcome and converges
to the same rows as a clean run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawler.functions.body import decode_gbk, is_valid_utf8
from trawler.functions.poi import DETAIL_FIELDS, flat_poi_columns
from trawler.operators.extract import poi_records, poi_records_of_text
from trawler.operators.fetch import Fetched, fetch_with_retry
from trawler.session import spread_for_cpu, store
from trawler.sinks.csv_export import read_detail_csv, read_manifest, write_detail_csv
from trawler.sinks.keyed import append_table, merge_keyed, read_appended, read_keyed
from trawler.sources.done_bitmaps import skip_done_by_bitmaps
from trawler.sources.link_files import file_info, list_link_files, route_by_source
from trawler.sources.link_rows import drop_blank_links, number_link_rows
from trawler.sources.progress import skip_done_rows

KEY = ["source_file", "row_no"]
DETAIL_COLUMNS = [*KEY, "link", *DETAIL_FIELDS]
FAILURE_COLUMNS = [*KEY, "link", "stage", "attempts", "status", "error"]
PROGRESS_COLUMNS = [*KEY, "outcome", "run_id", "recorded_at"]


@dataclass
class HarvestRun:
    """Where one harvest keeps its tables, and what a run produced."""

    spark: SparkSession
    out_dir: str
    run_id: str
    run_details: DataFrame | None = None
    run_failures: DataFrame | None = None
    run_progress: DataFrame | None = None
    fetched: Fetched | None = None
    live_outcomes: DataFrame | None = None

    @property
    def details_path(self) -> str:
        return f"{self.out_dir}/details"

    @property
    def failures_path(self) -> str:
        return f"{self.out_dir}/failures"

    @property
    def progress_path(self) -> str:
        return f"{self.out_dir}/progress"

    @property
    def rejected_path(self) -> str:
        return f"{self.out_dir}/rejected"

    @property
    def export_path(self) -> str:
        return f"{self.out_dir}/export"

    @property
    def run_dir(self) -> str:
        return f"{self.out_dir}/runs/run_id={self.run_id}"

    def details(self) -> DataFrame:
        t = read_keyed(self.spark, self.details_path)
        return self.spark.createDataFrame([], _detail_schema()) if t is None else t.select(*DETAIL_COLUMNS)

    def failures(self) -> DataFrame:
        """Every row that was attempted and has no detail row; one that succeeded later is none."""
        t = read_keyed(self.spark, self.failures_path)
        if t is None:
            return self.spark.createDataFrame([], _failure_schema())
        return t.select(*FAILURE_COLUMNS).join(self.details().select(*KEY), KEY, "left_anti")

    def progress(self) -> DataFrame | None:
        t = read_appended(self.spark, self.progress_path,
                          "source_file string, row_no bigint, outcome string, recorded_at timestamp, run_id string")
        return t.select(*PROGRESS_COLUMNS) if t is not None else None

    def rejected(self) -> DataFrame:
        schema = "file_path string, reason string, run_id string"
        t = read_appended(self.spark, self.rejected_path, schema)
        return self.spark.createDataFrame([], schema) if t is None else t.dropDuplicates(["file_path", "run_id"])

    def exports(self) -> DataFrame:
        """The delivered CSV files: ``source_file, export_name, content``."""
        return read_detail_csv(self.spark, self.export_path)

    def manifest(self) -> DataFrame:
        """What is delivered: ``source_file, export_name, run, n_rows, n_bytes, sha256``."""
        return read_manifest(self.spark, self.export_path)

    def publish(self, details: DataFrame, failures: DataFrame, routes: DataFrame | None) -> None:
        """Make the outcomes of this run part of the tables; progress comes last, as it marks rows as done.

        ``details`` and ``failures`` are stored tables. With ``routes``, the CSV
        files of sources that gained rows, or got another export name, are
        delivered anew.
        """
        merge_keyed(details, self.details_path, KEY)
        merge_keyed(failures, self.failures_path, KEY)
        if routes is not None:
            self.export(details.select("source_file"), routes)
        now = dt.datetime.now(dt.timezone.utc)
        outcomes = (details.select(*KEY, F.lit("ok").alias("outcome"))
                    .unionByName(failures.select(*KEY, F.lit("failed").alias("outcome")))
                    .withColumn("run_id", F.lit(self.run_id))
                    .withColumn("recorded_at", F.lit(now).cast("timestamp")))
        append_table(outcomes, self.progress_path, partition_by=["run_id"])
        self.run_progress = self.progress().filter(F.col("run_id") == self.run_id)

    def export(self, sources: DataFrame, routes: DataFrame) -> None:
        """Deliver the CSV files of ``sources`` and of all whose export name has changed."""
        moved = (self.manifest().select("source_file", F.col("export_name").alias("old_name")).join(routes, "source_file")
                 .filter("old_name != export_name").select("source_file"))
        write_detail_csv(self.details().join(sources.union(moved).distinct(), "source_file", "left_semi"), routes, self.export_path)


def _detail_schema() -> str:
    return "source_file string, row_no bigint, link string, " + ", ".join(f"{f} string" for f in DETAIL_FIELDS)


def _failure_schema() -> str:
    return ("source_file string, row_no bigint, link string, stage string, attempts int, "
            "status int, error string")


def new_run(spark: SparkSession, out_dir: str, run_id: str | None = None) -> HarvestRun:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return HarvestRun(spark, out_dir.rstrip("/"), run_id or f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def extract_fetched(fetched: Fetched, store_dir: str | None = None) -> DataFrame:
    """Per fetched row, the detail fields or why it failed.

    Pages are parsed once per URL (not once per row): ``url, poi, error``
    is computed over the stored answers and joined back to the rows.
    """
    records = poi_records(spread_for_cpu(fetched.pages.filter(F.col("ok"))), ["url"])
    records = records.select("url", *flat_poi_columns("poi"), F.col("error").alias("extract_error"))
    if store_dir:
        records = store(records, f"{store_dir}/records")
    return fetched.rows.join(records, "url", "left")


def split_outcomes(joined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Detail rows and failure rows of fetched-and-extracted rows."""
    good = F.col("ok") & F.col("extract_error").isNull()
    details = joined.filter(good).select(*DETAIL_COLUMNS)
    failures = (joined.filter(~good)
                .select(*KEY, "link",
                        F.when(~F.col("ok"), F.lit("fetch")).otherwise(F.lit("extract")).alias("stage"),
                        "attempts", "status",
                        F.when(~F.col("ok"), F.col("error"))
                        .otherwise(F.coalesce(F.col("extract_error"), F.lit("page could not be parsed")))
                        .alias("error")))
    return details, failures


def record_rejected(run: HarvestRun, link_files: DataFrame, link_lines: DataFrame, roots: Sequence[str] | None) -> DataFrame:
    """Note the files that can't be read as link lists; returns all files under ``roots``."""
    files = list_link_files(link_files, roots)
    # Each run has its own id, so its rejected files never collide with earlier ones: append.
    rejected = (file_info(files, link_lines).filter(F.col("reason").isNotNull())
                .select("file_path", "reason", F.lit(run.run_id).alias("run_id")))
    append_table(rejected, run.rejected_path)
    return files


def harvest(link_files: DataFrame, link_lines: DataFrame, transport, out_dir: str,
            roots: Sequence[str] | None = None, file_path: str | None = None,
            earlier_progress: DataFrame | None = None, retry_failed: bool = False,
            offsets: DataFrame | None = None, run_id: str | None = None,
            export: bool = True, skip_recorded: bool = True,
            known: tuple[DataFrame, DataFrame] | None = None,
            done_bitmaps: DataFrame | None = None) -> HarvestRun:
    """Run one harvest into ``out_dir`` and return its handle.

    ``earlier_progress`` adds outcomes recorded elsewhere (for example by
    older runs), ``done_bitmaps`` the same as bitmaps; the job's own progress table is always honoured unless
    ``skip_recorded`` is false. ``offsets`` (``source_file, offset``) skips
    each file's first rows, for resuming from old-format logs.
    ``file_path`` restricts the run to one file. ``known`` are all link files
    and lines so far, if this run gets only some: export names depend on them.

    The CSV files are written before progress is recorded, so a run that stops
    in between fetches and exports those rows again.
    """
    spark, all_files = link_files.sparkSession, link_files
    run = new_run(spark, out_dir, run_id)

    if file_path is not None:
        link_files = link_files.filter(F.col("file_path") == file_path)
    files = record_rejected(run, link_files, link_lines, roots)
    scoped = link_files.join(files.select("file_path"), "file_path", "left_semi")
    lines = link_lines.join(files.select("file_path"), "file_path", "left_semi")
    rows = number_link_rows(scoped, lines)
    if offsets is not None:
        rows = (rows.join(offsets.select("source_file", "offset"), "source_file", "left")
                .filter(F.col("row_no") > F.coalesce(F.col("offset"), F.lit(0))).drop("offset"))
    if done_bitmaps is not None:
        rows = skip_done_by_bitmaps(rows, done_bitmaps, retry_failed)
    progress_parts = [p for p in (earlier_progress.select(*KEY, "outcome") if earlier_progress is not None else None,
                                  run.progress().select(*KEY, "outcome")
                                  if skip_recorded and run.progress() is not None else None) if p is not None]
    if progress_parts:
        done = progress_parts[0]
        for p in progress_parts[1:]:
            done = done.unionByName(p)
        rows = skip_done_rows(rows, done, retry_failed)

    todo = drop_blank_links(rows)
    fetched = fetch_with_retry(todo, transport, store_dir=f"{run.run_dir}/fetch")
    run.fetched = fetched
    joined = extract_fetched(fetched, store_dir=f"{run.run_dir}/extract")
    details, failures = split_outcomes(joined)

    run.run_details = store(details, f"{run.run_dir}/details")
    run.run_failures = store(failures, f"{run.run_dir}/failures")
    # Names are decided over every file under the roots, so a single-file
    # run exports under the same name as a full run would.
    run.publish(run.run_details, run.run_failures,
                route_by_source(*(known or (all_files, link_lines)), roots) if export else None)
    return run


def harvest_links(link_files: DataFrame, link_lines: DataFrame, transport, out_dir: str,
                  roots: Sequence[str] | None = None) -> DataFrame:
    """The whole job over the files under ``roots``; returns the detail rows."""
    return harvest(link_files, link_lines, transport, out_dir, roots=roots).details()


def harvest_one_file(link_files: DataFrame, link_lines: DataFrame, transport, out_dir: str,
                     file_path: str) -> DataFrame:
    """The job for one link file; other files are neither read for output nor touched."""
    run = harvest(link_files, link_lines, transport, out_dir, file_path=file_path)
    return run.details().filter(F.col("source_file") == file_path)


def harvest_resume(link_files: DataFrame, link_lines: DataFrame, transport, out_dir: str,
                   earlier_progress: DataFrame | None, retry_failed: bool = False,
                   roots: Sequence[str] | None = None, done_bitmaps: DataFrame | None = None) -> DataFrame:
    """Harvest only the rows without a recorded outcome; returns this run's rows."""
    run = harvest(link_files, link_lines, transport, out_dir, roots=roots, earlier_progress=earlier_progress,
                  retry_failed=retry_failed, done_bitmaps=done_bitmaps)
    return run.run_details


def repair_gbk_details(run: HarvestRun, routes: DataFrame) -> DataFrame:
    """Correct the run's detail rows whose pages are GBK, not UTF-8; returns the corrected rows.

    Only bodies that are not valid UTF-8 and are valid GBK throughout count;
    the charset that a page declares is often wrong. The corrected rows replace
    the garbled ones, and their sources' CSV files are delivered anew.
    """
    pages = run.fetched.pages.filter(F.col("ok") & ~is_valid_utf8(F.col("body"))).select("url", decode_gbk(F.col("body")).alias("text"))
    records = poi_records_of_text(pages, ["url"]).filter("poi is not null").select("url", *flat_poi_columns("poi"))
    corrected = store(run.fetched.rows.filter("ok").join(records, "url").select(*DETAIL_COLUMNS), f"{run.run_dir}/gbk-details")
    merge_keyed(corrected, run.details_path, KEY)
    run.export(corrected.select("source_file"), routes)
    return corrected


def retry_failed_rows(link_files: DataFrame, link_lines: DataFrame, transport, out_dir: str,
                      earlier_progress: DataFrame) -> DataFrame:
    """Fetch again the rows whose earlier outcomes were all failures.

    Output: ``source_file, row_no, outcome`` and the six fields (null when
    the row failed again).
    """
    per_row = (earlier_progress.groupBy(*KEY)
               .agg(F.max((F.col("outcome") == "ok").cast("int")).alias("any_ok")))
    failed_only = per_row.filter(F.col("any_ok") == 0).select(*KEY)
    ok_keys = per_row.filter(F.col("any_ok") == 1).select(*KEY, F.lit("ok").alias("outcome"))
    # Rows with any 'ok' entry count as done; rows without entries are not retried here.
    rows_all = number_link_rows(link_files, link_lines).select(*KEY)
    never = rows_all.join(per_row.select(*KEY), KEY, "left_anti").select(*KEY, F.lit("ok").alias("outcome"))
    run = harvest(link_files, link_lines, transport, out_dir,
                  earlier_progress=ok_keys.unionByName(never), retry_failed=False, skip_recorded=False)
    outcomes = run.run_progress.select(*KEY, "outcome").join(failed_only, KEY, "left_semi")
    return (outcomes.join(run.run_details.drop("link"), KEY, "left")
            .select(*KEY, "outcome", *DETAIL_FIELDS))
