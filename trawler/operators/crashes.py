"""Applying user functions that may kill their own process.

Native parsers can crash on some inputs or use up all memory. Called in Spark's
own Python worker, one such row ends the task, is retried with the whole
partition and in the end fails the job. Here each task calls the function in a
child process, one row at a time, and so knows which row a dead child had. That
row alone is tried again, in a new child; all others keep their results.
"""

from __future__ import annotations

import multiprocessing
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawler.functions.markup import repair_markup
from trawler.functions.poi import poi_record
from trawler.operators.extract import successful_answers
from trawler.operators.retry import arrow_schema

ROWS_AT_ONCE = 200  # results that a task holds before it hands them on


def _serve(fn: Callable, pipe, parents_end) -> None:
    """Answer calls until the parent closes its end or ends itself."""
    parents_end.close()
    while True:
        try:
            value = pipe.recv()
        except EOFError:
            return
        try:
            pipe.send(("ok", fn(value)))
        except Exception as exc:
            pipe.send(("error", f"{type(exc).__name__}: {exc}"))


class _Caller:
    """Calls ``fn`` in a child process, which is started anew after it has died."""

    def __init__(self, fn: Callable, timeout: float | None) -> None:
        self.fn, self.timeout, self.child = fn, timeout, None

    def __call__(self, value) -> tuple[str, object]:
        if self.child is None:
            # Forked, so the function needs no pickling and the child starts in milliseconds.
            processes = multiprocessing.get_context("fork")
            self.pipe, childs_end = processes.Pipe()
            self.child = processes.Process(target=_serve, args=(self.fn, childs_end, self.pipe), daemon=True)
            self.child.start()
            childs_end.close()
        try:
            self.pipe.send(value)
            if self.pipe.poll(self.timeout):
                return self.pipe.recv()
            reason = f"no result after {self.timeout} s"
        except (EOFError, OSError):
            self.child.join()
            reason = f"process ended with code {self.child.exitcode}"
        self.close()
        return "crash", reason

    def close(self) -> None:
        if self.child is not None:
            self.pipe.close()
            self.child.kill()
            self.child.join()
            self.child = None


def map_despite_crashes(df: DataFrame, fn: Callable, input_col: str, keys: list[str], result_type: str = "string",
                        tries: int = 3, timeout: float | None = None) -> DataFrame:
    """``keys + outcome, tries, result, error``: ``fn`` of ``input_col`` for each row, whatever ``fn`` does to its process.

    ``outcome`` is 'ok', or after the last try 'error' if that raised an exception, or 'crash' if it
    ended its process or took more than ``timeout`` seconds. ``result`` is null unless 'ok', ``error`` is null if so.
    """
    rows = df.select(*keys, input_col)
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema)
    out_type = f"{types}, outcome string, tries int, result {result_type}, error string"
    schema = arrow_schema(df.sparkSession, out_type)

    def settled(call: _Caller, value) -> tuple:
        for made in range(1, tries + 1):
            outcome, answer = call(value)
            if outcome == "ok":
                return outcome, made, answer, None
        return outcome, tries, None, answer

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call = _Caller(fn, timeout)
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                    part = batch.slice(start, ROWS_AT_ONCE)
                    results = zip(*(settled(call, value.as_py()) for value in part.column(len(keys))), strict=True)
                    columns = [*part.columns[:len(keys)], *results]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) if isinstance(c, tuple) else c for c, f in zip(columns, schema, strict=True)], schema=schema)
        finally:
            call.close()

    return rows.mapInArrow(run, out_type)


def parse_page(body: bytes) -> str:
    """The repaired markup of a page body; raises an exception for an empty one."""
    if not body:
        raise ValueError("empty document")
    return repair_markup(body.decode("utf-8", "replace"))


def extract_despite_crashes(responses: DataFrame, parse: Callable[[bytes], str] = parse_page) -> DataFrame:
    """POI records of all status-200 answers by a parser that may crash: ``url, attempt, outcome, tries, poi``.

    ``parse`` makes well-formed markup of a body. Copies of an answer are
    identical and collapse after extraction, where rows are small.
    """
    parsed = map_despite_crashes(successful_answers(responses), parse, "body", ["url", "attempt"])
    return (parsed.select("url", "attempt", "outcome", "tries", poi_record(F.col("result")).alias("poi"))
            .dropDuplicates(["url", "attempt"]))
