"""Keyed Parquet tables that take whole batches at once.

A keyed table is a folder of immutable Parquet files, dealt over buckets by a
hash of the key, and a list of the files that are current. A merge replaces
rows whose key is in the batch, inserts the others and deletes nothing. It
writes new files for the buckets that change, then adds one small file with the
new list. Readers follow the newest list, so a merge that stops anywhere leaves
the table as it was, and one that ends shows all its rows together. A batch
whose rows are all there already changes nothing.

One job at a time may write to a table. Files of earlier versions stay, for
readers that still use them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from trawler.session import store

DEFAULT_BUCKETS = 64
VERSION = "version bigint, columns string, folders map<string,string>"


def bucket_of(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The table that ``append_table`` wrote to ``path``, or None before its first rows."""
    try:
        table = spark.read.schema(schema).parquet(path)
        table.inputFiles()  # fails when the folder does not exist
        return table
    except AnalysisException:
        return None


def _current(spark: SparkSession, path: str) -> T.Row | None:
    """The newest list of files, or None before the first merge."""
    try:
        return spark.read.schema(VERSION).json(f"{path}/versions").orderBy(F.desc("version")).first()
    except AnalysisException:
        return None


def _read_buckets(spark: SparkSession, version: T.Row, path: str, buckets: list[int] | None = None) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(version.columns))
    chosen = [f"{path}/data/{folder}/bucket={bucket}" for bucket, folder in sorted(version.folders.items())
              if buckets is None or int(bucket) in buckets]
    return spark.read.schema(schema).parquet(*chosen) if chosen else spark.createDataFrame([], schema)


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """The current rows of the table at ``path``, or None before the first merge."""
    version = _current(spark, path)
    return None if version is None else _read_buckets(spark, version, path)


def _same_row(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def merge_keyed(batch: DataFrame, path: str, keys: list[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Upsert ``batch`` (one row per key) into the table at ``path`` and return the table after it.

    ``buckets`` must stay the same for all merges into one table.
    """
    spark, cols, name = batch.sparkSession, batch.columns, uuid.uuid4().hex[:16]
    version = _current(spark, path)
    changed = batch
    if version is not None:
        current = _read_buckets(spark, version, path).select(*cols)
        changed = batch.join(current, _same_row(batch, current, cols), "left_anti")
    changed = store(changed.withColumn("bucket", bucket_of(keys, buckets)), f"{path}/changes/{name}")
    touched = [row.bucket for row in changed.select("bucket").distinct().collect()]
    if version is not None and not touched:
        return _read_buckets(spark, version, path)
    rows = changed
    if version is not None:
        kept = _read_buckets(spark, version, path, touched).join(changed.select(*keys), keys, "left_anti")
        rows = kept.select(*cols).withColumn("bucket", bucket_of(keys, buckets)).unionByName(changed)
    rows.repartition("bucket").write.partitionBy("bucket").parquet(f"{path}/data/{name}")
    return _switch(spark, path, version, batch.schema, {str(bucket): name for bucket in touched})


def _switch(spark: SparkSession, path: str, version: T.Row | None, schema: T.StructType, new: dict[str, str]) -> DataFrame:
    """Make new files current. The list is one file, which appears at once or not at all."""
    number, old = (version.version + 1, version.folders) if version is not None else (1, {})
    columns = T.StructType([T.StructField(f.name, f.dataType) for f in schema]).json()
    folders = old | new
    spark.range(0, 1, 1, 1).select(
        F.lit(number).cast("long").alias("version"), F.lit(columns).alias("columns"),
        F.from_json(F.lit(json.dumps(folders)), "map<string,string>").alias("folders"),
    ).write.mode("append").json(f"{path}/versions")
    return _read_buckets(spark, T.Row(version=number, columns=columns, folders=folders), path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None, as_tasks_end: bool = False) -> None:
    """Add rows to the table at ``path``: all together, or with ``as_tasks_end`` each task's as soon as it ends."""
    writer = df.write.mode("append")
    if as_tasks_end:
        writer = writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
