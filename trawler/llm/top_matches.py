"""Exact search for the highest integer inner products, with a vector-approximation file.

Each component is scaled, rounded down and put in a cell of a few integers.
The cells of all vectors are scanned first: they bound each score from below
and above. Exact vectors are then read only where the upper bound still reaches
the scores that are already certain.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawler.llm.vectors import matrix, usable

CELL_BITS = 2  # four integers to a cell


def _blocks(vectors: DataFrame, rows: int, prefix: str) -> DataFrame:
    """Vectors packed into matrices of at most ``rows`` rows each, by dimension."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = defaultdict(list)

        def packed(size: int) -> pa.RecordBatch:
            ids, exact = (np.concatenate(parts) for parts in zip(*waiting.pop(size), strict=True))
            return pa.record_batch([pa.array([size], pa.int32()), pa.array([ids.tobytes()]), pa.array([exact.tobytes()]),
                                    pa.array([(exact >> CELL_BITS).tobytes()])], names=names)

        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column("vector")).to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                for at in range(0, own.num_rows, rows):
                    part = own.slice(at, rows)
                    waiting[size].append((part.column("id").to_numpy(), matrix(part.column("vector"))))
                    if sum(len(ids) for ids, _ in waiting[size]) >= rows:
                        yield packed(size)
        for size in list(waiting):
            yield packed(size)

    names = [prefix + name for name in ("size", "ids", "exact", "cells")]
    return vectors.mapInArrow(pack, "{} int, {} binary, {} binary, {} binary".format(*names))


def _search(queries: tuple[np.ndarray, ...], vectors: tuple[np.ndarray, ...], k: int) -> tuple[np.ndarray, ...]:
    """``query, vector, score`` positions of each query's ``k`` best vectors in one block."""
    (query_ids, query), (ids, exact, cells) = queries, vectors
    # A score is step * query . cells plus something between -below and above, which depends on the query only.
    rest = (1 << CELL_BITS) - 1
    above, below = rest * np.maximum(query, 0).sum(1), rest * np.maximum(-query, 0).sum(1)
    near = (query.astype(float) @ cells.T.astype(float)) * (1 << CELL_BITS)
    near[query_ids[:, None] == ids] = -np.inf
    k = min(k, len(ids))
    first = np.argpartition(near, -k, 1)[:, -k:]
    score = np.einsum("ijd,id->ij", exact[first], query)
    score[np.take_along_axis(near, first, 1) == -np.inf] = np.iinfo(np.int64).min
    certain = score.min(1)
    lowest = np.where(certain == np.iinfo(np.int64).min, -np.inf, certain - above)
    rows, columns = np.nonzero((near >= lowest[:, None]) & (near > -np.inf))
    score = np.einsum("id,id->i", exact[columns], query[rows])
    order = np.lexsort((ids[columns], -score, rows))
    rows, columns, score = rows[order], columns[order], score[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return tuple(x[rank < k] for x in (rows, columns, score))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, block: int = 2048) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest scores of each query against all other rows.

    ``vectors`` has ``vec_id, embedding``; ``is_query`` picks the queries among
    them. A component x counts as ``floor(scale * x)``, a score is the inner
    product, and ties go to the smaller ``vec_id``. A query with fewer than
    ``k`` others gets them all. Rows whose id or vector is null, and vectors
    that are empty or hold null or non-finite components, take no part; vectors
    of different length never match. Rows that repeat a ``vec_id`` with the
    same vector count once.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    rows = vectors.filter(usable("embedding") & F.col("vec_id").isNotNull())
    candidates = rows.select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector"))
    queries = rows.filter(is_query).select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                of = {name: batch.column(name)[row] for name in batch.schema.names}
                size = of["size"].as_py()
                if size != of["q_size"].as_py():
                    continue
                ids, exact, cells, query_ids, query = (
                    np.frombuffer(of[name].as_buffer(), np.int64) for name in ("ids", "exact", "cells", "q_ids", "q_exact"))
                found = _search((query_ids, query.reshape(-1, size)),
                                (ids, exact.reshape(-1, size), cells.reshape(-1, size)), k)
                yield pa.record_batch({"query_id": pa.array(query_ids[found[0]]), "vec_id": pa.array(ids[found[1]]),
                                       "score": pa.array(found[2])})

    # Whole blocks meet, not rows: each task scans its blocks of cells for all blocks of queries.
    pairs = _blocks(candidates, block, "").crossJoin(_blocks(queries, block // 4, "q_").drop("q_cells"))
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long").distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
