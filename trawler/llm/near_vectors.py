"""Near-duplicate embeddings, through randomly rotated binary codes.

A vector's code is the signs of its coordinates after a random rotation. Its
stored correction factor turns the product of a code and another vector into an
unbiased estimate of their cosine, with an error that shrinks with the number
of dimensions. Only pairs whose confidence interval reaches the threshold are
computed exactly, in double precision, so no pair below it is ever linked.

Vectors meet where a band of their code is equal. Bands get longer as the table
grows, so their buckets keep their size, and their number follows from
``missed``, the accepted share of lost pairs right at the threshold; closer
pairs are lost far less often.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawler.llm.vectors import matrix, usable
from trawler.operators.links import linked_groups
from trawler.session import new_work_dir, store

ERROR_BOUND = 4.0  # in units of the estimate's spread; beyond it lies less than one pair in ten thousand


@cache
def rotations(size: int, bits: int) -> np.ndarray:
    """As many random rotations side by side as give ``bits`` coordinates; alike in every process."""
    random = np.random.default_rng(size)
    turns = [np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(ceil(bits / size))]
    return np.concatenate(turns, 1)


def _units(column: pa.Array) -> np.ndarray:
    vectors = matrix(column).astype(float)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # keeps squares of tiny and huge values in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of unit vectors with at least this cosine."""
    size = left.shape[1]
    turn = rotations(size, size)[:, :size]
    turned, other = left @ turn, (right @ turn).astype(np.float32)
    code = np.where(turned >= 0, 1, -1) / np.sqrt(size)
    factor = (code * turned).sum(1)
    estimate = (code / factor[:, None]).astype(np.float32) @ other.T
    error = ERROR_BOUND * np.sqrt(np.maximum(1 - factor ** 2, 0) / max(size - 1, 1)) / factor
    # The estimate errs in the part of the other vector that is at right angles to this one; near pairs have little.
    rows, columns = np.nonzero(estimate >= threshold - (error * np.sqrt(1 - threshold ** 2) + 1e-4)[:, None])
    exact = np.concatenate([np.einsum("ij,ij->i", left[rows[at:at + 100_000]], right[columns[at:at + 100_000]])
                            for at in range(0, len(rows), 100_000)] or [np.empty(0)])
    return rows[exact >= threshold], columns[exact >= threshold]


def _stars(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` items the first one that it is connected with by pairs ``a, b``."""
    first = np.arange(n)
    while True:
        low = np.minimum(first[a], first[b])
        new = first.copy()
        for end in (a, b):
            np.minimum.at(new, first[end], low)
        new = new[new]
        if (new == first).all():
            return first
        first = new


def link_near_vectors(vectors: DataFrame, threshold: float = 0.95, missed: float = 0.002,
                      bucket: int = 500) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding``).

    ``n_links`` counts the other rows whose cosine with this one is at least
    ``threshold``. ``component_id`` is the least ``vec_id`` reachable over such
    links, itself included; that row is ``kept``. Equal vectors are compared
    once, however many rows hold them. Rows whose vector is null, empty or zero
    or holds null or non-finite components are linked with nothing and kept.
    Vectors of different length are never linked.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "near-vectors")
    rows = vectors.select("vec_id", F.when(
        usable("embedding") & F.exists("embedding", lambda x: x != 0), F.col("embedding")).alias("vector"))
    classes = store(rows.filter("vector is not null").groupBy("vector")
                    .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), f"{folder}/classes")
    bits = max(1, round(log2(max(classes.count(), 2) / bucket)))
    bands = ceil(log(missed) / log(1 - (1 - acos(threshold) / pi) ** bits))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column("vector")).to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                turned = _units(own.column("vector")) @ rotations(int(size), bits * bands)[:, :bits * bands]
                codes = (turned.reshape(own.num_rows, bands, bits) >= 0) @ places
                lists = pa.ListArray.from_arrays(np.arange(own.num_rows + 1, dtype=np.int32) * bands, codes.ravel())
                yield pa.record_batch([*own.columns, lists], names=[*own.schema.names, "codes"])

    kind = classes.schema["vector"].dataType.simpleString()
    coded = classes.mapInArrow(encode, f"vector {kind}, id long, copies long, codes array<bigint>")
    placed = coded.select("*", F.size("vector").alias("size"), F.posexplode("codes").alias("band", "code"))
    bucket_of = ["size", "band", "code"]
    # A bucket that is far too large is compared in pairs of parts.
    sizes = store(coded.select(F.size("vector").alias("size"), F.posexplode("codes").alias("band", "code"))
                  .groupBy(*bucket_of).count().filter(F.col("count") > 8 * bucket)
                  .select(*bucket_of, F.ceil(F.col("count") / (4 * bucket)).cast("int").alias("parts")), f"{folder}/sizes")
    placed = placed.join(sizes, bucket_of, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    placed = (placed.withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select(*bucket_of, "vector", "id", "copies", "codes", "part",
                      F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))

    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(list(batches)).combine_chunks().to_batches()
        if not group or group[0].num_rows < 2:
            return
        group, (_, band, _, low, high) = group[0], (part.as_py() for part in key)
        ids, copies, parts = (group.column(name).to_numpy() for name in ("id", "copies", "part"))
        units, codes = _units(group.column("vector")), matrix(group.column("codes"))
        left, right = np.flatnonzero(parts == low), np.flatnonzero(parts == high)
        a, b = near_pairs(units[left], units[right], threshold)
        a, b = left[a], right[b]
        if low == high:
            a, b = a[a < b], b[a < b]
        new = np.ones(len(a), bool)  # pairs that no earlier band has brought together
        for earlier in range(band):
            new &= codes[a, earlier] != codes[b, earlier]
        links = np.bincount(a[new], copies[b[new]], len(ids)) + np.bincount(b[new], copies[a[new]], len(ids))
        first = _stars(a, b, len(ids))
        some = np.flatnonzero((links > 0) | (first != np.arange(len(ids))))
        yield pa.record_batch({"id": pa.array(ids[some]), "links": pa.array(links[some].astype(np.int64)),
                               "first": pa.array(ids[first[some]])})

    found = store(placed.groupBy(*bucket_of, "low", "high").applyInArrow(compare, "id long, links long, first long"),
                  f"{folder}/found")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = linked_groups(found.select(F.col("id").alias("a"), F.col("first").alias("b")).filter("a != b"))
    labelled = store(classes.join(counts, "id", "left").join(groups, "id", "left").select(
        F.col("vector").alias("_vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), f"{folder}/labelled")
    result = rows.join(labelled, F.col("vector") == F.col("_vector"), "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
