"""An archive of answers that stores each distinct body once.

``bodies`` holds every body under its SHA-256 hash, in folders by the hash's
first two digits; ``answers`` says which answer had which body. One body, such
as a verification page, may answer a large share of all URLs, so a single
answer is chosen for each new hash from hashes alone, and only its body moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawler.sinks.keyed import append_table, read_appended

KEY = ["url", "attempt"]
ANSWERS = "url string, attempt int, status int, error string, fetched_at timestamp, n_bytes bigint, sha256 string"
BODIES = "sha256 string, body binary, folder string"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    table = read_appended(spark, path, schema)
    return spark.createDataFrame([], schema) if table is None else table


def archive_answers(responses: DataFrame, path: str) -> DataFrame:
    """Add the answers that the archive at ``path`` lacks; returns all that it then holds.

    Bodies are written before the answers that name them, so a run that stops
    in between leaves no answer without its body, and the next run goes on.
    """
    spark = responses.sparkSession
    hashed = responses.withColumn("sha256", F.sha2("body", 256))
    answers = (hashed.select(*KEY, "status", "error", "fetched_at", F.octet_length("body").cast("long").alias("n_bytes"), "sha256")
               .dropDuplicates(KEY).join(_read(spark, f"{path}/answers", ANSWERS).select(*KEY), KEY, "left_anti"))
    chosen = (answers.filter("sha256 is not null").groupBy("sha256").agg(F.min(F.struct(*KEY)).alias("answer"))
              .join(_read(spark, f"{path}/bodies", BODIES).select("sha256"), "sha256", "left_anti")
              .select("sha256", "answer.*"))
    bodies = responses.select(*KEY, "body").join(chosen, KEY).dropDuplicates(KEY)
    # Rebalancing splits large folders over several tasks and files, and keeps small ones whole.
    append_table(bodies.select("sha256", "body", F.substring("sha256", 1, 2).alias("folder")).hint("rebalance", "folder"),
                 f"{path}/bodies", partition_by=["folder"])
    append_table(answers, f"{path}/answers")
    return _read(spark, f"{path}/answers", ANSWERS)


def count_same(answers: DataFrame) -> DataFrame:
    """Each archived answer and how many answers have the same body, itself included."""
    same = answers.groupBy("sha256").agg(F.count("sha256").alias("n_same")).filter("sha256 is not null")
    return answers.join(same, "sha256", "left").select(*KEY, "status", "fetched_at", "n_bytes", "sha256", "n_same")


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    """The archive in the shape of ``responses``, for fetching and extraction: ``url, attempt, status, body, error, fetched_at``."""
    bodies = _read(spark, f"{path}/bodies", BODIES).select("sha256", "body")
    return (_read(spark, f"{path}/answers", ANSWERS).join(bodies, "sha256", "left")
            .select(*KEY, "status", "body", "error", "fetched_at"))
