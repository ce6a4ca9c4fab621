"""Ready-to-run jobs: each reads the workload's tables from a folder and
returns its result as a DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds the Parquet
tables ``link_files``, ``link_lines``, ``responses``, ``run_progress``,
``done_logs``, ``extract_rules``, ``pages`` and ``request_log``. Jobs that store tables
(fetch results, keyed detail tables, exports, models) write them under a
fresh folder inside the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawler.functions.poi import DETAIL_FIELDS, poi_record
from trawler.functions.text import request_url, url_host
from trawler.operators import extract as X
from trawler.operators import fetch as FE
from trawler.operators.components import connected_components
from trawler.operators.learn import fetch_failure_model as _failure_model
from trawler.operators.learn import page_template_clusters as _templates
from trawler.operators.learn import poi_type_classifier as _type_classifier
from trawler.operators.retry import keep_sample
from trawler.operators.retry import map_with_retry as _map_with_retry
from trawler.operators.similarity import similar_pairs
from trawler.operators.sketches import approx_distinct_by, approx_quantiles_by, heavy_hitters
from trawler.plans import harvest as H
from trawler.plans import live as L
from trawler.plans import pois as P
from trawler.plans import reports as R
from trawler.plans import request_log as Q
from trawler.plans.rounds import retry_rounds_until_settled as _rounds
from trawler.session import apply_recommended_conf, new_work_dir, store
from trawler.sinks.archive import archive_answers as _archive
from trawler.sinks.archive import count_same
from trawler.sinks.keyed import append_table, merge_keyed, read_keyed
from trawler.sources import link_files as LF
from trawler.sources import link_rows as LR
from trawler.sources import progress as PR
from trawler.sources.done_bitmaps import merge_done_bitmaps
from trawler.tables import LinkTables

log = logging.getLogger(__name__)

DEFAULT_RULE_SET = "page_meta"
UPSERT_CUTOFF = dt.datetime(2026, 6, 5, tzinfo=dt.timezone.utc)


def _tables(spark: SparkSession, folder: str) -> LinkTables:
    apply_recommended_conf(spark)
    return LinkTables(spark, folder)


# -- link files and rows -----------------------------------------------------

def list_link_files(spark, folder, roots=None) -> DataFrame:
    return LF.list_link_files(_tables(spark, folder).link_files, roots)


def reject_link_files(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    return LF.reject_link_files(t.link_files, t.link_lines)


def scan_links(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    return LR.scan_links(t.link_files, t.link_lines)


def number_link_rows(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    return LR.number_link_rows(t.link_files, t.link_lines)


def drop_blank_links(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    return LR.drop_blank_links(LR.number_link_rows(t.link_files, t.link_lines))


def route_by_source(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    return LF.route_by_source(t.link_files, t.link_lines)


def header_layouts(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    return R.header_layouts(t.link_files, t.link_lines)


def link_quality_by_file(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    return LR.link_quality_by_file(t.link_files, t.link_lines)


def duplicate_links(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    return R.duplicate_links(R.requested_rows(t.link_files, t.link_lines))


def top_links(spark, folder, k: int = 20) -> DataFrame:
    t = _tables(spark, folder)
    return R.top_links(R.rows_per_url(t.link_files, t.link_lines), k)


# -- fetching ------------------------------------------------------------------

def url_fetch_outcomes(spark, folder) -> DataFrame:
    return FE.url_fetch_outcomes(_tables(spark, folder).responses)


def _fetch(spark, folder, name: str) -> FE.Fetched:
    t = _tables(spark, folder)
    rows = LR.drop_blank_links(LR.number_link_rows(t.link_files, t.link_lines))
    return FE.fetch_with_retry(rows, FE.StoredResponses(t.responses), store_dir=new_work_dir(spark, name))


def fetch_with_retry(spark, folder) -> DataFrame:
    return _fetch(spark, folder, "fetch").with_bodies()


def attempt_log(spark, folder) -> DataFrame:
    fetched = _fetch(spark, folder, "attempt-log")
    path = new_work_dir(spark, "attempt-log-table")
    append_table(FE.attempt_log(fetched), path)
    return spark.read.parquet(path)


def attempts_histogram(spark, folder) -> DataFrame:
    return R.attempts_histogram(_fetch(spark, folder, "attempts").rows)


def fetch_cost_by_file(spark, folder, delay: float = FE.RETRY_DELAY_SECONDS) -> DataFrame:
    t = _tables(spark, folder)
    return R.fetch_cost_by_file(t.link_files, t.link_lines, FE.url_fetch_outcomes(t.responses), delay)


def _good_urls(t: LinkTables, per_url: DataFrame) -> DataFrame:
    pages = P.answered_pages(t.responses, per_url.select("url"))
    return pages.filter(F.col("ok") & F.col("error").isNull())


def fetch_outcome_by_host(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    per_url = R.rows_per_url(t.link_files, t.link_lines)
    outcomes = FE.url_fetch_outcomes(t.responses)
    return R.fetch_outcome_by_host(per_url, outcomes, _good_urls(t, per_url).select("url"))


def retry_rounds_until_settled(spark, folder, max_rounds: int = 3) -> DataFrame:
    t = _tables(spark, folder)
    rows = R.requested_rows(t.link_files, t.link_lines).select("source_file", "row_no", "url")
    return _rounds(rows, t.responses, new_work_dir(spark, "retry-rounds"), max_rounds)


def map_with_retry(spark, folder) -> DataFrame:
    """Split every link row's request URL into its parts with a user function;
    malformed links raise and are reported after their retries."""
    from urllib.parse import urlsplit

    def parts(link):
        if link is None:
            raise ValueError("no link")
        u = urlsplit(link.strip())
        if not u.scheme or not u.netloc:
            raise ValueError(f"not an absolute URL: {link!r}")
        return json.dumps({"scheme": u.scheme.lower(), "host": u.hostname, "path": u.path}, ensure_ascii=False)

    t = _tables(spark, folder)
    rows = LR.number_link_rows(t.link_files, t.link_lines)
    return _map_with_retry(rows, parts, "link", ["source_file", "row_no"], "string", retries=2)


# -- bodies and extraction -----------------------------------------------------

def decode_bodies(spark, folder) -> DataFrame:
    return X.decode_bodies(_tables(spark, folder).responses)


def undecodable_bodies(spark, folder) -> DataFrame:
    return X.undecodable_bodies(_tables(spark, folder).responses)


def repair_html(spark, folder) -> DataFrame:
    return X.repaired_pages(_tables(spark, folder).responses)


def extract_poi_records(spark, folder) -> DataFrame:
    return X.extract_poi_records(_tables(spark, folder).responses)


def flatten_poi_records(spark, folder) -> DataFrame:
    return X.flatten_poi_records(X.extract_poi_records(_tables(spark, folder).responses))


def validate_xpath_rules(spark, folder) -> DataFrame:
    return X.validate_xpath_rules(spark, _tables(spark, folder).extract_rules).drop("reason")


def xpath_extract(spark, folder, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    t = _tables(spark, folder)
    rules = X.valid_rules(spark, t.extract_rules, rule_set)
    # Copies of an answer are identical: collapse them after extraction, where rows are small.
    pages = X.with_markup(X.successful_answers(t.responses))
    return X.xpath_extract(pages, rules, ["url", "attempt"]).dropDuplicates(["url", "attempt", "field", "xpath"])


def pages_heading_extract(spark, folder) -> DataFrame:
    return X.pages_heading_extract(_tables(spark, folder).pages)


def blocked_pages(spark, folder) -> DataFrame:
    return P.blocked_pages(P.answered_pages(_tables(spark, folder).responses))


def response_duplicates(spark, folder) -> DataFrame:
    return R.response_duplicates(_tables(spark, folder).responses)


def slow_hosts(spark, folder) -> DataFrame:
    return R.slow_hosts(_tables(spark, folder).responses)


def archive_answers(spark, folder, path: str | None = None) -> DataFrame:
    """Every answer and the hash of its body, stored once in the archive at ``path``."""
    return count_same(_archive(_tables(spark, folder).responses, path or new_work_dir(spark, "archive")))


def request_times(spark, folder) -> DataFrame:
    return Q.request_times(_tables(spark, folder).request_log)


def host_overload(spark, folder, cap: int = Q.REQUEST_CAP) -> DataFrame:
    return Q.host_overload(_tables(spark, folder).request_log, cap)


def late_responses(spark, folder) -> DataFrame:
    return R.late_responses(_tables(spark, folder).responses)


def approx_body_size_quantiles(spark, folder) -> DataFrame:
    pages = P.answered_pages(_tables(spark, folder).responses).filter(F.col("ok"))
    return (approx_quantiles_by(pages, "host", "body_bytes")
            .select("host", F.col("n").alias("n_bodies"), "p50", "p90", "p99"))


def approx_distinct_links_by_host(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    rows = R.requested_rows(t.link_files, t.link_lines)
    return (approx_distinct_by(rows, "host", "url")
            .select("host", "n_rows", F.col("est_distinct").alias("est_distinct_urls")))


def approx_heavy_links(spark, folder, share: float = 0.01) -> DataFrame:
    t = _tables(spark, folder)
    rows = R.requested_rows(t.link_files, t.link_lines)
    return heavy_hitters(rows, "url", share).select(F.col("value").alias("url"), "est_rows")


# -- POI pages -----------------------------------------------------------------

def _stored_pages(t: LinkTables) -> DataFrame:
    # Three joins read the linked URLs: number the link rows once, not for each of them.
    per_url = store(R.rows_per_url(t.link_files, t.link_lines), new_work_dir(t.spark, "linked-urls"))
    return P.extract_stored_pages(per_url, t.responses)


def extract_stored_pages(spark, folder) -> DataFrame:
    return _stored_pages(_tables(spark, folder))


def dedupe_pois(spark, folder) -> DataFrame:
    return P.dedupe_pois(_stored_pages(_tables(spark, folder)))


def poi_by_city_type(spark, folder) -> DataFrame:
    return P.poi_by_city_type(_stored_pages(_tables(spark, folder)))


def near_duplicate_names(spark, folder, threshold: float = 0.8) -> DataFrame:
    stored = _stored_pages(_tables(spark, folder)).filter((F.col("name") != "") & (F.col("city") != ""))
    stored = store(stored.select("url", "city", "name"), new_work_dir(spark, "near-duplicates"))
    return (similar_pairs(stored, "url", "city", "name", threshold)
            .select(F.col("id_a").alias("url_a"), F.col("id_b").alias("url_b"), "similarity"))


def poi_chain_groups(spark, folder) -> DataFrame:
    stored = store(_stored_pages(_tables(spark, folder)).select("url", "name", "street", "phone_number"),
                   new_work_dir(spark, "chains"))
    phone = stored.filter(F.col("phone_number") != "").select(
        F.col("url").alias("node"), F.concat(F.lit("phone:"), F.col("phone_number")).alias("key"))
    place = stored.filter((F.col("name") != "") & (F.col("street") != "")).select(
        F.col("url").alias("node"), F.concat(F.lit("place:"), F.to_json(F.array("name", "street"))).alias("key"))
    comps = connected_components(phone.unionByName(place), stored.select(F.col("url").alias("node")))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comps.join(sizes, "component")
            .select(F.col("node").alias("url"), F.col("component").alias("group_id"), "group_size"))


def poi_type_classifier(spark, folder) -> DataFrame:
    work = new_work_dir(spark, "type-classifier")
    stored = store(_stored_pages(_tables(spark, folder)).select("url", "name", "type"), f"{work}/pages")
    scored, info = _type_classifier(stored, model_path=f"{work}/model")
    metrics = {"held_out_accuracy": info.accuracy, "n_train": info.n_train, "n_held_out": info.n_held_out}
    spark.createDataFrame([metrics]).write.json(f"{work}/metrics")
    log.info("poi type classifier: %s", metrics)
    return scored


def fetch_failure_model(spark, folder) -> DataFrame:
    work = new_work_dir(spark, "failure-model")
    t = _tables(spark, folder)
    per_url = R.rows_per_url(t.link_files, t.link_lines)
    scored, metrics = _failure_model(per_url, FE.url_fetch_outcomes(t.responses), model_path=f"{work}/model")
    spark.createDataFrame([metrics]).write.json(f"{work}/metrics")
    log.info("fetch failure model: %s", metrics)
    return scored


def page_template_clusters(spark, folder) -> DataFrame:
    pages = X.with_markup(X.successful_answers(_tables(spark, folder).responses))
    return _templates(pages.withColumn("name", poi_record("xml")["name"]))


# -- progress --------------------------------------------------------------------

def latest_progress(spark, folder) -> DataFrame:
    latest = PR.latest_progress(_tables(spark, folder).run_progress)
    path = new_work_dir(spark, "latest-progress")
    return merge_keyed(latest, path, PR.KEY)


def done_row_bitmaps(spark, folder, path: str | None = None) -> DataFrame:
    """The recorded progress merged into the table of bitmaps at ``path``, from which a resume reads little."""
    return merge_done_bitmaps(_tables(spark, folder).run_progress, path or new_work_dir(spark, "done-bitmaps"))


def read_progress_offsets(spark, folder) -> DataFrame:
    return PR.read_progress_offsets(_tables(spark, folder).run_progress)


def progress_by_day(spark, folder) -> DataFrame:
    return PR.progress_by_day(_tables(spark, folder).run_progress)


def legacy_log_offsets(spark, folder) -> DataFrame:
    return PR.legacy_log_offsets(_tables(spark, folder).done_logs)


def skip_done_rows(spark, folder, retry_failed: bool = False) -> DataFrame:
    t = _tables(spark, folder)
    return PR.skip_done_rows(LR.number_link_rows(t.link_files, t.link_lines), t.run_progress, retry_failed)


def file_progress_status(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    return R.file_progress_status(t.link_files, t.link_lines, t.run_progress)


def stale_progress(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    return R.stale_progress(t.link_files, t.link_lines, t.run_progress)


def grown_files(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    return R.grown_files(t.link_files, t.link_lines, t.run_progress)


def shared_legacy_logs(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    return R.shared_legacy_logs(t.link_files, t.link_lines, t.done_logs)


def resume_discrepancy(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    return R.resume_discrepancy(t.link_files, t.link_lines, t.run_progress, t.done_logs)


# -- the harvest -------------------------------------------------------------------

def _transport(t: LinkTables, transport=None):
    """``transport``, or one that replays the stored answers."""
    return transport or FE.StoredResponses(t.responses)


def harvest_links(spark, folder, roots=None, out_dir: str | None = None, transport=None) -> DataFrame:
    """All detail rows of the link files under ``roots``; another run into ``out_dir`` fetches only what is left."""
    t = _tables(spark, folder)
    return H.harvest_links(t.link_files, t.link_lines, _transport(t, transport), out_dir or new_work_dir(spark, "harvest"), roots)


def harvest_live(spark, folder, roots=None, out_dir: str | None = None, transport=None, max_rounds: int = 3,
                 batch_urls: int = 5000) -> DataFrame:
    """Every link row's outcome after live requests, stored batch by batch; a stopped job goes on in ``out_dir``.

    The cap on requests in flight and the delay between attempts are the transport's.
    """
    t, out_dir = _tables(spark, folder), out_dir or new_work_dir(spark, "harvest-live")
    go_on = partial(L.harvest_live, t.link_files, t.link_lines, _transport(t, transport), out_dir, roots, max_rounds, batch_urls)
    # One batch first: it shows in the table of answers whether the sites answer at all.
    run = go_on(max_batches=1) or go_on()
    return run.live_outcomes


def repair_gbk_details(spark, folder, out_dir: str | None = None) -> DataFrame:
    """The detail rows that are corrected because their pages are GBK, not UTF-8."""
    t = _tables(spark, folder)
    run = H.harvest(t.link_files, t.link_lines, _transport(t), out_dir or new_work_dir(spark, "repair-gbk"), export=False)
    return H.repair_gbk_details(run, LF.route_by_source(t.link_files, t.link_lines))


def first_accepted_file(spark, folder) -> str | None:
    """The accepted link file with the least path (a default for single-file runs)."""
    t = _tables(spark, folder)
    row = LF.accepted_files(t.link_files, t.link_lines).agg(F.min("file_path")).first()
    return row[0] if row else None


def harvest_one_file(spark, folder, file_path: str | None = None) -> DataFrame:
    t = _tables(spark, folder)
    file_path = file_path or first_accepted_file(spark, folder)
    return H.harvest_one_file(t.link_files, t.link_lines, _transport(t), new_work_dir(spark, "harvest-one"),
                              file_path)


def harvest_resume(spark, folder, retry_failed: bool = False, roots=None, out_dir: str | None = None,
                   transport=None, bitmaps_path: str | None = None) -> DataFrame:
    """Detail rows of link rows without an outcome so far, neither in ``run_progress`` nor in ``out_dir``.

    With ``bitmaps_path``, earlier outcomes are read from that table of bitmaps, not from ``run_progress``.
    """
    t = _tables(spark, folder)
    bitmaps = read_keyed(spark, bitmaps_path) if bitmaps_path else None
    return H.harvest_resume(t.link_files, t.link_lines, _transport(t, transport), out_dir or new_work_dir(spark, "harvest-resume"),
                            t.run_progress if bitmaps is None else None, retry_failed, roots, bitmaps)


def harvest_legacy_resume(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    offsets = (R.legacy_offsets_by_file(t.link_files, t.link_lines, t.done_logs)
               .groupBy("source_file").agg(F.max("offset").alias("offset")))
    run = H.harvest(t.link_files, t.link_lines, _transport(t), new_work_dir(spark, "harvest-legacy"),
                    offsets=offsets)
    return run.run_details


def retry_failed_rows(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    return H.retry_failed_rows(t.link_files, t.link_lines, _transport(t), new_work_dir(spark, "retry-failed"),
                               t.run_progress)


def upsert_details(spark, folder, cutoff: dt.datetime = UPSERT_CUTOFF) -> DataFrame:
    """Two runs merged into one keyed detail table: lines before ``cutoff``, then all lines."""
    t = _tables(spark, folder)
    out = new_work_dir(spark, "upsert")
    early = t.link_lines.filter(F.col("written_at") < F.lit(cutoff))
    H.harvest(t.link_files, early, _transport(t), out, export=False)
    run = H.harvest(t.link_files, t.link_lines, _transport(t), out, skip_recorded=False)
    return run.details()


def _fetched_outcomes(spark, folder, name: str):
    t = _tables(spark, folder)
    work = new_work_dir(spark, name)
    rows = LR.drop_blank_links(LR.number_link_rows(t.link_files, t.link_lines))
    fetched = FE.fetch_with_retry(rows, _transport(t), store_dir=f"{work}/fetch")
    joined = H.extract_fetched(fetched, store_dir=f"{work}/extract")
    details, failures = H.split_outcomes(joined)
    return work, details, failures


def failed_rows(spark, folder) -> DataFrame:
    work, _, failures = _fetched_outcomes(spark, folder, "failed-rows")
    return store(failures, f"{work}/failures")


def rebuild_progress(spark, folder) -> DataFrame:
    work, details, failures = _fetched_outcomes(spark, folder, "rebuild-progress")
    outcomes = (details.select(*H.KEY, F.lit("ok").alias("outcome"))
                .unionByName(failures.select(*H.KEY, F.lit("failed").alias("outcome"))))
    return merge_keyed(outcomes, f"{work}/progress", H.KEY)


def _exported(spark, folder, out_dir: str | None) -> H.HarvestRun:
    t = _tables(spark, folder)
    return H.harvest(t.link_files, t.link_lines, _transport(t), out_dir or new_work_dir(spark, "export"))


def export_detail_csv(spark, folder, out_dir: str | None = None) -> DataFrame:
    """One CSV file per source with detail rows: its export name and exact bytes."""
    return _exported(spark, folder, out_dir).exports()


def export_manifest(spark, folder, out_dir: str | None = None) -> DataFrame:
    """Each delivered CSV file's source, name, rows, size and hash, to check a delivery by."""
    return _exported(spark, folder, out_dir).manifest().drop("run")


def _detail_rows(t: LinkTables) -> DataFrame:
    """Detail rows as the harvest gives them, without its tables of outcomes."""
    rows = store(R.requested_rows(t.link_files, t.link_lines), new_work_dir(t.spark, "requested-rows"))
    per_url = rows.groupBy("url").agg(F.count(F.lit(1)).alias("n_rows"))
    good = _good_urls(t, per_url).select("url", *DETAIL_FIELDS)
    return rows.join(good, "url").select("source_file", "row_no", "link", "host", *DETAIL_FIELDS)


def outcome_drift(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    rows = LR.number_link_rows(t.link_files, t.link_lines)
    return R.outcome_drift(t.run_progress, rows, _detail_rows(t))


def missing_fields_by_host(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    stored = _stored_pages(t).withColumn("host", url_host(F.col("url")))
    return stored.groupBy("host").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        *[F.sum(F.when(F.col(f) == "", F.col("n_rows")).otherwise(0)).cast("long").alias(f"n_empty_{f}")
          for f in DETAIL_FIELDS])


def sample_records_by_host(spark, folder, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    d = _detail_rows(_tables(spark, folder))
    return (d.filter(keep_sample(["source_file", "row_no"], fraction, seed))
            .select("source_file", "row_no", "host", "link", *DETAIL_FIELDS))


def request_urls(spark, folder) -> DataFrame:
    """Non-blank link rows with the URL that is requested for them."""
    t = _tables(spark, folder)
    rows = LR.drop_blank_links(LR.number_link_rows(t.link_files, t.link_lines))
    return rows.select("source_file", "row_no", "link", request_url(F.col("link")).alias("url"))
