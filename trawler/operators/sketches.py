"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ distinct estimate of ``value`` per ``group``."""
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("n_rows"),
                                 F.approx_count_distinct(value, rsd).cast("double").alias("est_distinct"))


def approx_quantiles_by(df: DataFrame, group: str, value: str, quantiles=(0.5, 0.9, 0.99),
                        accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quantiles (observed values, rank error about 1/accuracy)."""
    q = F.percentile_approx(F.col(value), list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(group, "n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)]))


def _misra_gries(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Per-partition Misra-Gries summary with ``k`` counters, fed batch by batch.

    Each batch is counted exactly (vectorised), merged into the summary, and
    the summary is cut back to ``k`` counters by subtracting the (k+1)-th
    largest count: estimates never exceed true counts and fall short by at
    most (rows seen) / (k + 1).
    """
    import pandas as pd

    summary = pd.Series(dtype="int64")
    n = 0
    for batch in batches:
        values = batch.column(0).to_pandas()
        n += len(values)
        counts = values.value_counts(dropna=True)
        summary = summary.add(counts, fill_value=0).astype("int64")
        if len(summary) > k:
            cut = summary.nlargest(k + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    yield pa.RecordBatch.from_pydict({
        "value": pa.array(list(summary.index) + [None], pa.string()),
        "est": pa.array(list(summary.values) + [0], pa.int64()),
        "n": pa.array([0] * len(summary) + [n], pa.int64()),
    })


def heavy_hitters(df: DataFrame, value: str, share: float = 0.01, eps: float | None = None) -> DataFrame:
    """Values used by at least ``share`` of all rows, in one bounded-memory pass.

    A Misra-Gries summary of ``k = ceil(1/eps)`` counters is built in every
    partition and the summaries are merged (add, then subtract the (k+1)-th
    largest). Estimates are never above the true count and at most
    ``eps * N`` below it; values whose estimate reaches ``(share - eps) * N``
    are returned, so every value with ``share * N`` rows is included and none
    below ``(share - eps) * N``. ``eps`` defaults to ``share / 10``.
    """
    import math

    eps = eps if eps is not None else share / 10
    k = int(math.ceil(1.0 / eps))
    parts = df.select(F.col(value).cast("string").alias("value")).mapInArrow(
        lambda it: _misra_gries(it, k), "value string, est long, n long").cache()
    total = parts.agg(F.sum("n")).first()[0] or 0
    merged = parts.filter(F.col("value").isNotNull()).groupBy("value").agg(F.sum("est").alias("est"))
    top = merged.orderBy(F.col("est").desc()).limit(k + 1).agg(F.count(F.lit(1)), F.min("est")).first()
    cut = top[1] if top[0] > k else 0
    return (merged.select(F.col("value"), (F.col("est") - F.lit(cut)).cast("double").alias("est_rows"))
            .filter((F.col("est_rows") > 0) & (F.col("est_rows") >= F.lit((share - eps) * total))))
