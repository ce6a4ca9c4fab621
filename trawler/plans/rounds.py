"""Retry rounds: fetch still-failing rows again until nothing new succeeds.

Round 1 is the ordinary fetch (attempts 1-3). Round r > 1 asks again for
every URL still failing, with attempts 3r-2 .. 3r, stopping at the first 200.
Rounds end after ``max_rounds`` or after a round with no new success. All
rows of one URL share its outcome, so each round works on distinct failing
URLs only; the per-URL state is stored after every round, which cuts the
lineage and records each round's outcomes in the progress table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawler.operators.fetch import MAX_ATTEMPTS, outcomes_by_url
from trawler.session import store
from trawler.sinks.keyed import append_table

KEY = ["source_file", "row_no"]


def retry_rounds_until_settled(rows: DataFrame, responses: DataFrame, work_dir: str,
                               max_rounds: int = 3, attempts_per_round: int = MAX_ATTEMPTS) -> DataFrame:
    """Per link row: ``ok, attempts, rounds, status`` after the retry rounds.

    ``rows``: non-blank link rows with ``source_file, row_no, url``.
    """
    urls = rows.select("url").distinct()
    state = None
    progress_path = f"{work_dir}/progress"
    for r in range(1, max_rounds + 1):
        first = (r - 1) * attempts_per_round + 1
        todo = urls if state is None else state.filter(~F.col("ok")).select("url")
        answered = (todo.join(outcomes_by_url(responses, first, attempts_per_round), "url", "left")
                    .select("url", F.coalesce(F.col("ok"), F.lit(False)).alias("ok_r"),
                            F.coalesce(F.col("attempts"), F.lit(attempts_per_round)).alias("att_r"),
                            F.col("status").alias("status_r")))
        if state is None:
            nxt = answered.select("url", F.col("ok_r").alias("ok"), F.col("att_r").alias("attempts"),
                                  F.lit(1).alias("rounds"), F.col("status_r").alias("status"))
        else:
            nxt = (state.join(answered, "url", "left")
                   .select("url",
                           (F.col("ok") | F.coalesce(F.col("ok_r"), F.lit(False))).alias("ok"),
                           (F.col("attempts") + F.coalesce(F.col("att_r"), F.lit(0))).alias("attempts"),
                           (F.col("rounds") + F.when(F.col("ok_r").isNotNull(), 1).otherwise(0)).alias("rounds"),
                           F.when(F.col("ok_r").isNotNull(), F.col("status_r")).otherwise(F.col("status"))
                           .alias("status")))
        state = store(nxt, f"{work_dir}/round={r}")
        now = dt.datetime.now(dt.timezone.utc)
        round_outcomes = (rows.join(answered.select("url", "ok_r"), "url")
                          .select(*KEY, F.when(F.col("ok_r"), F.lit("ok")).otherwise(F.lit("failed")).alias("outcome"),
                                  F.lit(f"round-{r}").alias("run_id"), F.lit(now).cast("timestamp").alias("recorded_at")))
        append_table(round_outcomes, progress_path, partition_by=["run_id"])
        new_successes = answered.filter(F.col("ok_r")).limit(1).count()
        if new_successes == 0 or state.filter(~F.col("ok")).limit(1).count() == 0:
            break
    return (rows.join(state, "url", "left")
            .select(*KEY, "ok", F.col("attempts").cast("int").alias("attempts"),
                    F.col("rounds").cast("int").alias("rounds"), F.col("status").cast("int").alias("status")))
