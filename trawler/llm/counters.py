"""Counts of hashed items over a whole corpus in a table of fixed size.

Every task adds its items to ``width`` counters and hands them on in blocks of
``BLOCK``; Spark sums each block on its own. What reaches the driver is the
table, whose size depends on ``width`` alone, never on the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 1 << 16


def count_hashes(rows: DataFrame, items: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
                 width: int) -> np.ndarray:
    """How many items fall on each of ``width`` counters (a multiple of ``BLOCK``).

    ``items`` turns a task's batches into arrays of counter numbers.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting, n_waiting = np.zeros(width, np.int64), [], 0
        for found in items(batches):
            waiting.append(found)
            n_waiting += len(found)
            if n_waiting > width:
                counts += np.bincount(np.concatenate(waiting), minlength=width)
                waiting, n_waiting = [], 0
        if waiting:
            counts += np.bincount(np.concatenate(waiting), minlength=width)
        for block in range(width // BLOCK):
            part = counts[block * BLOCK:(block + 1) * BLOCK]
            if part.any():
                yield pa.record_batch({"block": pa.array([block], pa.int32()),
                                       "counts": pa.array([part.astype(np.uint32).tobytes()], pa.binary())})

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BLOCK, np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), np.uint32)
        yield pa.record_batch({"block": pa.array([key[0].as_py()], pa.int32()),
                               "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "block int, counts binary"
    result = np.zeros(width, np.int64)
    for row in rows.mapInArrow(tally, schema).groupBy("block").applyInArrow(add, schema).collect():
        result[row.block * BLOCK:(row.block + 1) * BLOCK] = np.frombuffer(row.counts, np.int64)
    return result
