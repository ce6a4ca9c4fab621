"""Fetching link rows with bounded retries.

A *transport* answers a table of distinct request URLs with one row per URL:
``url, ok, attempts, status, error, attempt_statuses`` plus the successful
``body``. Two transports exist:

* :class:`StoredResponses` replays a table of recorded server answers
  (``url, attempt, status, body, error``): the n-th request of a URL gets
  the row with attempt n. Fetching is then a join, planned by Catalyst.
* :class:`trawler.operators.retry.HttpTransport` makes real requests inside
  tasks, with the number of requests in flight capped.

:func:`fetch_with_retry` asks the transport once per distinct URL, stores
the answers once (so no later stage ever re-requests), and gives every link
row its URL's outcome. A link repeated in many rows therefore costs one
fetch, and the popular URL's body is stored once rather than once per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawler.functions.text import request_url
from trawler.functions.sql_text import URL_OUTCOMES_CTE

MAX_ATTEMPTS = 3
RETRY_DELAY_SECONDS = 1.0

ANSWER_COLUMNS = ["url", "ok", "attempts", "status", "error", "attempt_statuses"]


def failure_text(status: Column, present: Column, transport_error: Column) -> Column:
    """A description of a failed attempt."""
    return (F.when(status.isNotNull(), F.concat(F.lit("HTTP status "), status.cast("string")))
            .when(present & transport_error.isNotNull(), F.concat(F.lit("transport error: "), transport_error))
            .when(present, F.lit("transport error"))
            .otherwise(F.lit("no response")))


def outcomes_by_url(responses: DataFrame, first_attempt: int = 1,
                    max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Whether attempts ``first_attempt .. first_attempt + max_attempts - 1`` of
    each URL bring a 200, tried in order and stopping at the first success.

    Output: ``url, ok, attempts`` (made in this window), ``status`` and
    ``error`` of the last attempt made (error null when ok), ``first_ok``
    (absolute attempt number of the success) and ``attempt_statuses``
    (array of the statuses of the attempts made, null for a transport error
    or a missing answer). One aggregation with fixed-width buffers; exact
    repeated answers collapse because they carry equal values.
    """
    last = first_attempt + max_attempts - 1
    a, s = F.col("attempt"), F.col("status")
    in_window = (a >= first_attempt) & (a <= last)
    aggs = [F.min(F.when(in_window & (s == 200), a)).alias("first_ok")]
    for k in range(first_attempt, last + 1):
        aggs.append(F.max(F.when(a == k, s)).alias(f"s{k}"))
        aggs.append(F.max(F.when(a == k, F.lit(1))).alias(f"p{k}"))
    per_url = responses.select("url", "attempt", "status").groupBy("url").agg(*aggs)

    made = F.coalesce(F.col("first_ok"), F.lit(last))

    def pick(prefix: str) -> Column:
        expr = F.lit(None)
        for k in range(first_attempt, last + 1):
            expr = F.when(made == k, F.col(f"{prefix}{k}")).otherwise(expr)
        return expr

    statuses = F.slice(F.array(*[F.col(f"s{k}") for k in range(first_attempt, last + 1)]),
                       1, made - first_attempt + 1)
    out = (per_url
           .withColumn("ok", F.col("first_ok").isNotNull())
           .withColumn("attempts", (made - first_attempt + 1).cast("int"))
           .withColumn("status", pick("s").cast("int"))
           .withColumn("last_present", pick("p").isNotNull())
           .withColumn("attempt_statuses", statuses))
    # Transport error texts are needed only for URLs whose last attempt
    # ended without a status: a small subset, joined back by key.
    errors = (responses.filter(F.col("error").isNotNull() & F.col("status").isNull() & in_window)
              .groupBy("url", "attempt").agg(F.min("error").alias("transport_error")))
    failed_last = out.filter(~F.col("ok") & F.col("status").isNull() & F.col("last_present"))
    err = (failed_last.select("url", (F.col("attempts") + first_attempt - 1).alias("attempt"))
           .join(errors, ["url", "attempt"]).select("url", "transport_error"))
    return (out.join(err, "url", "left")
            .withColumn("error", F.when(~F.col("ok"), failure_text(F.col("status"), F.col("last_present"),
                                                                    F.col("transport_error"))))
            .select("url", "ok", "attempts", "status", "error", "first_ok", "attempt_statuses"))


def url_fetch_outcomes(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per URL the server knows: ``url, ok, attempts, final_status``."""
    return (outcomes_by_url(responses, 1, max_attempts)
            .select("url", "ok", "attempts", F.col("status").alias("final_status")))


class StoredResponses:
    """Transport that replays recorded answers; attempt n of a URL gets its attempt-n row."""

    one_pass = True  # each call reads all recorded answers, so ask for many URLs at once

    def __init__(self, responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> None:
        self.responses = responses
        self.max_attempts = max_attempts

    def answer(self, urls: DataFrame, first_attempt: int = 1) -> DataFrame:
        """Outcome and successful body for each distinct URL of ``urls``.

        A URL without any recorded answer cannot be reached: every attempt
        fails with no status.
        """
        outcomes = outcomes_by_url(self.responses, first_attempt, self.max_attempts)
        answers = urls.select("url").join(outcomes, "url", "left")
        made = self.max_attempts
        answers = (answers
                   .withColumn("ok", F.coalesce(F.col("ok"), F.lit(False)))
                   .withColumn("attempts", F.coalesce(F.col("attempts"), F.lit(made)).cast("int"))
                   .withColumn("error", F.when(~F.col("ok"), F.coalesce(F.col("error"), F.lit("no response"))))
                   .withColumn("attempt_statuses",
                               F.coalesce(F.col("attempt_statuses"),
                                          F.array_repeat(F.lit(None).cast("int"), made))))
        # Bodies move once, hash-partitioned by both keys of the join below (by
        # fewer, Spark would shuffle them again for it) into the configured number
        # of shuffle partitions; copies of an answer collapse inside each
        # partition, and page parsing downstream runs in that many tasks.
        spark = self.responses.sparkSession
        n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
        bodies = (self.responses
                  .filter((F.col("status") == 200) & (F.col("attempt") >= first_attempt)
                          & (F.col("attempt") < first_attempt + made))
                  .select(F.col("url").alias("body_url"), F.col("attempt").alias("body_attempt"), "body")
                  .repartition(n_parts, "body_url", "body_attempt")
                  .dropDuplicates(["body_url", "body_attempt"]))
        # Successes are joined onto the bodies (which keep their partitioning);
        # failures carry no body and are added without a join.
        on = (F.col("url") == F.col("body_url")) & (F.col("first_ok") == F.col("body_attempt"))
        with_body = bodies.join(answers.filter(F.col("ok")), on, "inner").select(*ANSWER_COLUMNS, "body")
        without = answers.filter(~F.col("ok")).select(*ANSWER_COLUMNS, F.lit(None).cast("binary").alias("body"))
        return with_body.unionByName(without)


@dataclass
class Fetched:
    """Stored results of one fetch: per-row outcomes and per-URL answers with bodies."""

    rows: DataFrame   # source_file, row_no, link, url, ok, attempts, status, error
    pages: DataFrame  # url, ok, attempts, status, error, attempt_statuses, body

    def with_bodies(self) -> DataFrame:
        """Rows with the successful body attached (body null unless ok)."""
        return (self.rows.join(self.pages.filter(F.col("ok")).select("url", "body"), "url", "left")
                .select("source_file", "row_no", "link", "url", "ok", "attempts", "status", "body", "error"))


def fetch_with_retry(rows: DataFrame, transport, store_dir: str | None = None) -> Fetched:
    """Fetch every row's link with the transport's retry policy.

    ``rows`` are non-blank link rows (``source_file, row_no, link``). The
    request URL is the stripped link without fragment, scheme lower-cased.
    Each distinct URL is asked once; with ``store_dir`` the answers and the
    per-row outcomes are written there once and read back, so later stages
    never repeat a request.
    """
    from trawler.session import store

    req = rows.select("source_file", "row_no", "link", request_url(F.col("link")).alias("url"))
    if store_dir:
        # The rows feed both the distinct URLs and the per-row outcomes: compute them once.
        req = store(req, f"{store_dir}/requests")
    pages = transport.answer(req.select("url").distinct())
    if store_dir:
        pages = store(pages, f"{store_dir}/pages")
    per_row = (req.join(pages.select(*ANSWER_COLUMNS[:-1]), "url", "left")
               .select("source_file", "row_no", "link", "url", "ok", "attempts", "status", "error"))
    if store_dir:
        per_row = store(per_row, f"{store_dir}/rows")
    return Fetched(rows=per_row, pages=pages)


def attempt_log(fetched: Fetched) -> DataFrame:
    """One row per request made for each link row, with its status."""
    statuses = fetched.pages.select("url", "attempt_statuses")
    return (fetched.rows.select("source_file", "row_no", "url")
            .join(statuses, "url")
            .select("source_file", "row_no", "url",
                    F.posexplode("attempt_statuses").alias("pos", "status"))
            .select("source_file", "row_no", (F.col("pos") + 1).cast("int").alias("attempt"), "url",
                    F.col("status").cast("int").alias("status"),
                    F.coalesce(F.col("status") == 200, F.lit(False)).alias("success")))


# SQL stating each result (DuckDB, tables as views named after them).
URL_FETCH_OUTCOMES_SQL = f"WITH {URL_OUTCOMES_CTE} SELECT url, ok, attempts, final_status FROM outcomes_"
