"""Reports on the log of requests that crawls sent: how long they took, and how many were open at once.

Both are exact. No step gathers a busy host into one task: durations are
counted in ranges first, and time is cut into short blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawler.functions.sql_text import host
from trawler.functions.text import url_host
from trawler.plans.reports import utc_date

REQUEST_CAP = 3
BLOCK_SECONDS = 60
RANGES = 64  # ranges of durations for each doubling


def _requests(request_log: DataFrame) -> DataFrame:
    """Every request once; repeated rows are copies."""
    return (request_log.select("request_id", "run_id", "url", "started_at", "ended_at").dropDuplicates(["request_id"])
            .select("run_id", url_host(F.col("url")).alias("host"), "started_at", "ended_at"))


def request_times(request_log: DataFrame) -> DataFrame:
    """Per host and UTC day: number of requests, and the median, 95th percentile and longest duration.

    Each is the duration of a real request: the least that so many of them
    don't exceed. Requests without an end, or with one before their start, are
    counted as untimed.
    """
    took = F.unix_micros("ended_at") - F.unix_micros("started_at")
    requests = _requests(request_log).select("host", utc_date("started_at").alias("day"), F.when(took >= 0, took).alias("took"))
    totals = requests.groupBy("host", "day").agg(
        F.count("*").alias("n_requests"), F.count_if(F.col("took").isNull()).alias("n_untimed"),
        (F.max("took") / 1000).alias("max_ms"))

    # The range that holds a percentile is found from counts; only its own durations are then put in order.
    group = ["host", "day"]
    durations = (requests.filter("took is not null")
                 .groupBy(*group, F.floor(F.log2(F.col("took") + 1) * RANGES).alias("range"), "took").agg(F.count("*").alias("n")))
    day = Window.partitionBy(*group)
    ranges = (durations.groupBy(*group, "range").agg(F.sum("n").alias("n_range"))
              .withColumn("before", F.sum("n_range").over(day.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_range"))
              .withColumn("n_timed", F.sum("n_range").over(day)))

    def reached(n: Column, percent: int) -> Column:
        return n * 100 >= F.col("n_timed") * percent

    holds = [~reached(F.col("before"), p) & reached(F.col("before") + F.col("n_range"), p) for p in (50, 95)]
    so_far = F.col("before") + F.sum("n").over(Window.partitionBy(*group, "range").orderBy("took")
                                               .rowsBetween(Window.unboundedPreceding, 0))
    percentiles = (durations.join(ranges.filter(holds[0] | holds[1]), [*group, "range"]).withColumn("so_far", so_far)
                   .groupBy(*group).agg(*((F.min(F.when(reached(F.col("so_far"), p), F.col("took"))) / 1000).alias(name)
                                          for p, name in ((50, "median_ms"), (95, "p95_ms")))))
    return totals.join(percentiles, group, "left").select(*group, "n_requests", "n_untimed", "median_ms", "p95_ms", "max_ms")


def _block(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / (BLOCK_SECONDS * 1_000_000))


def host_overload(request_log: DataFrame, cap: int = REQUEST_CAP) -> DataFrame:
    """Every longest stretch of time in which a host had more than ``cap`` requests open, from whichever crawls.

    A request is open from its start until just before its end, so one that
    starts as another ends takes its place. Requests without a positive
    duration are left out.
    """
    requests = _requests(request_log).filter("ended_at > started_at")
    changes = (requests.select("host", F.explode(F.array(F.struct(F.col("started_at").alias("at"), F.lit(1).alias("step")),
                                                         F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("step")))).alias("c"))
               .groupBy("host", "c.at").agg(F.sum("c.step").alias("step")).withColumn("block", _block(F.col("at"))))

    # How many are open is counted within blocks, from the number open as a block begins.
    key = ["host", "block"]
    earlier_blocks = Window.partitionBy("host").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    until_now = Window.partitionBy(*key).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    opening = changes.groupBy(*key).agg(F.sum("step").alias("n")).select(
        *key, F.coalesce(F.sum("n").over(earlier_blocks), F.lit(0)).alias("open_before"))
    over, was_over = F.col("open") > cap, F.col("open") - F.col("step") > cap
    levels = (changes.join(opening, key).withColumn("open", F.col("open_before") + F.sum("step").over(until_now))
              .filter(over | was_over).withColumn("begins", F.when(~was_over, F.col("at"))))

    # A stretch is known by its beginning: the last one in the block, or else in the blocks before.
    begun = levels.groupBy(*key).agg(F.max("begins").alias("begins")).select(
        *key, F.max("begins").over(earlier_blocks).alias("begun_before"))
    stretches = (levels.join(begun, key)
                 .withColumn("began_at", F.coalesce(F.max("begins").over(until_now), "begun_before"))
                 .groupBy("host", "began_at").agg(F.max("at").alias("stretch_end"), F.max("open").alias("peak")))

    # Requests meet stretches in the block in which both are first open.
    def blocks(start: str, end: str) -> Column:
        return F.explode(F.sequence(_block(F.col(start)), _block(F.col(end)))).alias("block")

    both = (F.col("started_at") < F.col("stretch_end")) & (F.col("ended_at") > F.col("began_at"))
    first = F.col("block") == _block(F.greatest("started_at", "began_at"))
    return (requests.select("*", blocks("started_at", "ended_at"))
            .join(stretches.select("*", blocks("began_at", "stretch_end")), key).filter(both & first)
            .groupBy("host", "began_at", F.col("stretch_end").alias("ended_at"), "peak")
            .agg(F.count("*").alias("n_requests"), F.countDistinct("run_id").alias("n_runs")))


# SQL stating each result (DuckDB, tables as views named after them).
REQUEST_TIMES_SQL = f"""WITH requests_ AS (
  SELECT DISTINCT request_id, {host('url')} AS host, CAST(timezone('UTC', started_at) AS DATE) AS day,
    CASE WHEN ended_at >= started_at THEN epoch_us(ended_at) - epoch_us(started_at) END AS took
  FROM request_log),
ranked_ AS (
  SELECT *, row_number() OVER (PARTITION BY host, day ORDER BY took NULLS LAST) AS rank,
    count(took) OVER (PARTITION BY host, day) AS n
  FROM requests_)
SELECT host, day, count(*) AS n_requests, count(*) - count(took) AS n_untimed,
  min(took) FILTER (WHERE rank * 100 >= n * 50) / 1000 AS median_ms,
  min(took) FILTER (WHERE rank * 100 >= n * 95) / 1000 AS p95_ms, max(took) / 1000 AS max_ms
FROM ranked_ GROUP BY host, day"""

HOST_OVERLOAD_SQL = f"""WITH requests_ AS (
  SELECT DISTINCT request_id, run_id, {host('url')} AS host, started_at, ended_at FROM request_log WHERE ended_at > started_at),
changes_ AS (
  SELECT host, moment, sum(step) AS step
  FROM (SELECT host, started_at AS moment, 1 AS step FROM requests_ UNION ALL SELECT host, ended_at, -1 FROM requests_)
  GROUP BY host, moment),
levels_ AS (SELECT *, sum(step) OVER (PARTITION BY host ORDER BY moment) AS open FROM changes_),
marked_ AS (
  SELECT *, count(*) FILTER (WHERE open > {REQUEST_CAP} AND open - step <= {REQUEST_CAP}) OVER (PARTITION BY host ORDER BY moment) AS stretch
  FROM levels_),
stretches_ AS (
  SELECT host, min(moment) AS began_at, max(moment) AS ended_at, max(open) AS peak
  FROM marked_ WHERE open > {REQUEST_CAP} OR open - step > {REQUEST_CAP} GROUP BY host, stretch)
SELECT s.host, s.began_at, s.ended_at, s.peak, count(*) AS n_requests, count(DISTINCT r.run_id) AS n_runs
FROM stretches_ s JOIN requests_ r ON r.host = s.host AND r.started_at < s.ended_at AND r.ended_at > s.began_at
GROUP BY ALL"""
