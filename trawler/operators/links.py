"""Connected groups of linked ids, in a number of steps that grows with the logarithm of their size.

Each task groups the links that it holds and points every id at one id of its
group. Ids that got several such pointers, from different tasks, link groups
with each other; only those links are grouped again, and so on until none are
left. Few links fit one task and take a single step. All else are aggregations
and joins on stored tables, so Spark can split the rows of an id that has very
many links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawler.session import new_work_dir, store

HELD_LINKS = 2_000_000  # so many links are grouped at a time


def first_reached(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of the numbers below ``n``, the least one that it is connected with by links ``a, b``."""
    first = np.arange(n)
    while True:
        low = np.minimum(first[a], first[b])
        new = first.copy()
        for end in (first[a], first[b], a, b):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == first).all():
            return first
        first = new


def _pointers(depth: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links ``a, b`` as ``id, root``: the first time the least id of a group is its root, later any one.

    In a chain of rising ids every id but the last would stay a root if the least were taken again.
    """
    def group(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ends = np.concatenate([batch.column(end).to_numpy(zero_copy_only=False) for end in "ab" for batch in held])
        ids, numbers = np.unique(ends, return_inverse=True)
        if depth:
            order = np.random.default_rng(depth).permutation(len(ids))
            ids, numbers = ids[np.argsort(order)], order[numbers]
        roots = first_reached(*np.split(numbers, 2), len(ids))
        kind = held[0].schema.field("a").type
        return pa.record_batch({"id": pa.array(ids, kind), "root": pa.array(ids[roots], kind)})

    def point(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= HELD_LINKS:
                yield group(held)
                held = []
        if held:
            yield group(held)

    return point


def _grouped(links: DataFrame, folder: str, depth: int = 0) -> tuple[DataFrame, int]:
    """``id, component`` with some id of each group as its component, and how many steps it took."""
    kind = links.schema["a"].dataType.simpleString()
    pointers = store(links.distinct().mapInArrow(_pointers(depth), f"id {kind}, root {kind}"), f"{folder}/{depth}/pointers")
    roots = store(pointers.groupBy("id").agg(F.min("root").alias("component"), F.max("root").alias("other")),
                  f"{folder}/{depth}/roots")
    groups = roots.select("id", "component")
    if roots.filter("component != other").isEmpty():
        return groups, depth
    between = pointers.join(groups, "id").filter("root != component").select(F.col("root").alias("a"), F.col("component").alias("b"))
    upper, steps = _grouped(between, folder, depth + 1)
    joined = groups.join(upper.select(F.col("id").alias("component"), F.col("component").alias("top")), "component", "left")
    return store(joined.select("id", F.coalesce("top", "component").alias("component")), f"{folder}/{depth}/groups"), steps


def linked_groups(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (columns ``a, b``, one type); the least id names its component.

    Links hold in both directions. Repeated links and links from an id to
    itself change nothing; links with a null are left out.
    """
    folder = new_work_dir(links.sparkSession, "links")
    groups, steps = _grouped(links.select("a", "b").filter("a is not null and b is not null"), folder)
    if not steps:
        return groups
    least = groups.groupBy("component").agg(F.min("id").alias("least"))
    return store(groups.join(least, "component").select("id", F.col("least").alias("component")), f"{folder}/least")
