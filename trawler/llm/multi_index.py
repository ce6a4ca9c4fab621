"""Approximate nearest neighbours through an inverted multi-index.

Vectors are cut in two halves, and each half has its own centroids. A pair of
centroids is a cell, so few centroids give many cells, and every vector is
listed in the cell of its two nearest ones. A query walks through the cells in
the order of their summed distances, taken from a heap, until they list enough
vectors. The exact cosine then ranks those.

How many are enough depends on the data: in tight clusters a few cells hold all
neighbours, in noise they are spread over many. So the walk's length is measured
on the sample that the centroids come from, where all true neighbours are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawler.llm.vectors import matrix, usable
from trawler.session import new_work_dir, store

CENTROIDS = 128  # at most, for each half; their cells' counts and centroids reach every task
CENTROID_ROWS = 32  # sampled vectors to a centroid, at least
SAMPLE = 20_000  # vectors that the centroids are fitted on
PROBES = 256  # of them, those whose true neighbours decide on the length of a walk
BLOCK_ROWS = 4096  # listed vectors that one group compares


def units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaling first keeps squares of tiny and huge values in range."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids ** 2).sum(1)


def fit_centroids(points: np.ndarray, n: int, rounds: int = 12) -> np.ndarray:
    """``n`` centroids of ``points`` by k-means, or fewer if there are fewer different points."""
    points = np.unique(points, axis=0)
    centroids = points[np.random.default_rng(len(points)).permutation(len(points))[:n]]
    for _ in range(rounds):
        nearest = _distances(points, centroids).argmin(1)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


class MultiIndex:
    """Two sets of centroids, and where each of their cells' rows are: in blocks of similar size.

    ``first[c]:first[c + 1]`` are the places of cell ``c`` in the list of all rows.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray) -> None:
        self.left, self.right = left, right
        self.first = np.zeros(len(left) * len(right) + 1, np.int64)

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances of each vector's halves to the centroids."""
        cut = self.left.shape[1]
        return _distances(vectors[:, :cut], self.left), _distances(vectors[:, cut:], self.right)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        left, right = self.halves(vectors)
        return left.argmin(1) * len(self.right) + right.argmin(1)

    def blocks(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and last block that hold rows of each cell."""
        return self.first[cells] // BLOCK_ROWS, np.maximum(self.first[cells + 1] - 1, self.first[cells]) // BLOCK_ROWS

    def blocks_of(self, cells: np.ndarray) -> list[int]:
        """All blocks that hold rows of some of these cells."""
        cells = cells[self.first[cells] < self.first[cells + 1]]
        low, high = self.blocks(cells)
        wide = [np.arange(a, b) for a, b in zip(low[high > low], high[high > low], strict=True)]
        return np.unique(np.concatenate([high, *wide])).tolist()

    def cells_in(self, block: int) -> slice:
        """The cells that have rows in a block."""
        return slice(int(np.searchsorted(self.first, block * BLOCK_ROWS, "right")) - 1,
                     int(np.searchsorted(self.first, (block + 1) * BLOCK_ROWS)))

    def walk(self, left: np.ndarray, right: np.ndarray, rows: int) -> np.ndarray:
        """Which cells one query visits: the nearest ones, in order, until they list ``rows`` vectors."""
        by_left, by_right = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
        near_left, near_right = left[by_left].tolist(), right[by_right].tolist()
        counts = np.diff(self.first).reshape(len(left), -1)[by_left][:, by_right].tolist()
        heap, found = [(near_left[0] + near_right[0], 0, 0)], 0
        done = [0] * (len(near_left) + 1)  # how far each left centroid has come along the right ones
        while heap and found < rows:
            _, i, j = heappop(heap)
            found += counts[i][j]
            done[i] = j + 1
            # A pair is due once both pairs before it, one centroid nearer on either side, are done.
            if i + 1 < len(near_left) and done[i + 1] == j:
                heappush(heap, (near_left[i + 1] + near_right[j], i + 1, j))
            if j + 1 < len(near_right) and (i == 0 or done[i - 1] > j + 1):
                heappush(heap, (near_left[i] + near_right[j + 1], i, j + 1))
        visited = np.zeros((len(left), len(right)), bool)
        for i, upto in enumerate(done[:-1]):
            visited[by_left[i], by_right[:upto]] = True
        return visited.ravel()


def _fit(rows: DataFrame, size: int, k: int, recall: float) -> tuple[MultiIndex, float]:
    """An index without rows, and the share of all rows that a walk has to see."""
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(min(SAMPLE, ceil(32_000_000 / (8 * size)))).select("vector")
    points = units(np.array([row.vector for row in sample.collect()], float))
    n, cut = min(CENTROIDS, ceil(len(points) / CENTROID_ROWS)), (size + 1) // 2
    index = MultiIndex(fit_centroids(points[:, :cut], n), fit_centroids(points[:, cut:], n))
    near_left, near_right = (near.argmin(1) for near in index.halves(points))
    seen = []
    for probe, (left, right) in enumerate(zip(*index.halves(points[:PROBES]), strict=True)):
        cosine = points @ points[probe]
        cosine[probe] = -np.inf
        distance = left[near_left] + right[near_right]
        seen += [(distance <= distance[row]).mean() for row in np.argsort(-cosine)[:min(k, len(points) - 1)]]
    return index, float(np.quantile(seen, recall)) if seen else 1.0


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = 0.97) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query about the ``k`` other rows with the greatest cosine.

    ``vectors`` has ``vec_id, embedding``; ``is_query`` picks the queries among
    them. About ``recall`` of the true neighbours are found; a query with fewer
    than ``k`` others gets them all. ``score`` is the exact cosine in double
    precision, and ties go to the smaller ``vec_id``.

    Rows whose id or vector is null, and vectors that are empty, zero or hold
    null or non-finite components, take no part. Rows that repeat an id with the
    same vector count once. Of rows with equal vectors only the ``k + 1`` least
    ids are listed, as no others can be among the best. Vectors of different
    length never match: each length has an index of its own. Other columns are
    ignored.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "multi-index")
    rows = (vectors.filter(usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
            .select(F.col("vec_id").cast("long").alias("id"), F.transform("embedding", lambda x: x.cast("double")).alias("vector"),
                    is_query.alias("asks")))
    same = Window.partitionBy("vector").orderBy("id")
    listed = (rows.select("id", "vector").withColumn("nth", F.dense_rank().over(same)).filter(F.col("nth") <= k + 1)
              .select("id", "vector").distinct())
    listed = store(listed, f"{folder}/listed")
    queries = rows.filter("asks").select("id", "vector").distinct()
    result = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for length in listed.groupBy(F.size("vector").alias("size")).count().orderBy("size").toLocalIterator():
        of_length = F.size("vector") == length["size"]
        result = result.unionByName(_search(listed.filter(of_length), queries.filter(of_length), length["size"],
                                            length["count"], k, recall, f"{folder}/{length['size']}"))
    return result


def _from_bytes(column: pa.ChunkedArray) -> np.ndarray:
    return units(np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1))


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, seen: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query, id, cosine`` of each query's ``k`` best vectors among those that it has ``seen``."""
    near = np.where(seen & (query_ids[:, None] != ids), queries @ vectors.T, -np.inf)
    last = np.partition(near, -min(k, len(ids)), 1)[:, -min(k, len(ids))]
    # Matrix products round by position; equal vectors must tie, so all that may be among the best are computed again.
    row, column = np.nonzero((near >= last[:, None] - 1e-12) & (near > -np.inf))
    score = (queries[row] * vectors[column]).sum(1)
    order = np.lexsort((ids[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return query_ids[row[kept]], ids[column[kept]], score[kept]


def _search(listed: DataFrame, queries: DataFrame, size: int, n_rows: int, k: int, recall: float, folder: str) -> DataFrame:
    spark = listed.sparkSession
    index, share = _fit(listed, size, k, recall)
    entries = ceil(share * n_rows) + k + 1  # one of them may be the query itself
    fitted = spark.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch.column("vector"))
                yield pa.record_batch({"id": batch.column("id"), "cell": pa.array(fitted.value.cells(units(vectors))),
                                       "vector": pa.array([v.tobytes() for v in vectors], pa.binary())})

    placed = store(listed.mapInArrow(place, "id long, cell long, vector binary"), f"{folder}-cells")
    counts = np.zeros(len(index.first) - 1, np.int64)
    for row in placed.groupBy("cell").count().collect():  # at most CENTROIDS squared
        counts[row.cell] = row["count"]
    index.first[1:] = np.cumsum(counts)
    filled = spark.sparkContext.broadcast(index)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high = filled.value.blocks(batch.column("cell").to_numpy())
            block = low + batch.column("id").to_numpy() % (high - low + 1)  # a crowded cell spreads over several blocks
            yield pa.record_batch([*batch.columns, pa.array(block)], names=[*batch.schema.names, "block"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector")) if batch.num_rows else np.empty((0, size))
            for query, vector in zip(batch.column("id").to_pylist(), vectors, strict=True):
                left, right = filled.value.halves(units(vector[None]))
                visited = filled.value.walk(left[0], right[0], entries)
                out = [(query, vector.tobytes(), block, np.packbits(visited[filled.value.cells_in(block)]).tobytes())
                       for block in filled.value.blocks_of(np.flatnonzero(visited))]
                yield pa.record_batch([pa.array(column) for column in zip(*out, strict=True)],
                                      names=["query_id", "query", "block", "visited"])

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            cells = filled.value.cells_in(held["block"][0].as_py())
            cell = held["cell"].to_numpy() - cells.start
            ids, vectors = held["id"].to_numpy(), _from_bytes(held["vector"])
            for at in range(0, asked.num_rows, 256):
                part = asked.slice(at, 256)
                visited = np.frombuffer(b"".join(part["visited"].to_pylist()), np.uint8).reshape(part.num_rows, -1)
                seen = np.unpackbits(visited, axis=1)[:, cell].astype(bool)
                found.append(_best(part["query_id"].to_numpy(), _from_bytes(part["query"]), ids, vectors, seen, k))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    # Walks and comparisons take long for few bytes, so the number of tasks must not follow the size of the data.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    asked = queries.repartition(tasks, "id").mapInArrow(ask, "query_id long, query binary, block long, visited binary")
    held = placed.mapInArrow(deal, "id long, cell long, vector binary, block long")
    found = (asked.repartition(tasks, "block").groupBy("block").cogroup(held.repartition(tasks, "block").groupBy("block"))
             .applyInArrow(compare, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
