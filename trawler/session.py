"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every trawler job relies on: adaptive execution re-plans joins at
# run time (broadcasting a side only once its measured size is small, and
# splitting skewed partitions such as the one holding a very popular link).
# Keys of link rows take about 4 bytes a row on disk but over 200 in a broadcast
# table, so plans made from file sizes alone must count files as larger.
# Stored pages are about a tenth of their size in memory and slow to parse, so
# a task reads less of a file than by default.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.fileCompressionFactor": "20",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "trawler", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings trawler expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable recommended settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a live session
            pass


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for stored intermediate tables.

    This is the session's ``spark.checkpoint.dir`` (or the checkpoint folder
    set on the Spark context); it must be reachable by
    every executor (HDFS, S3, a shared mount), so it is never guessed here.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all "
            "executors share before running jobs that store tables")
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/trawler/{name}-{uuid.uuid4().hex[:16]}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet and return a DataFrame reading it back.

    Storing cuts the lineage: later stages read the written files instead of
    recomputing (and, for fetches, re-requesting) anything upstream.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Make sure CPU-heavy per-row work runs in at least as many tasks as there are cores.

    A small input (one Parquet file, one row group) can arrive in a single
    partition, which would leave every core but one idle during HTML repair
    and XPath evaluation. Large inputs already have enough partitions and
    pass through unchanged, so no shuffle is added at scale.

    Use it on inputs read straight from files: their partition count is known
    without running anything, whereas asking a plan with shuffles would run
    its upstream stages.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
