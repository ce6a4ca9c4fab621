"""Applying user functions and real HTTP requests inside tasks, with retries.

Both run in ``mapInArrow``: rows arrive in Arrow batches, and each row's
result, attempt count and final error are emitted next to its key. A failed
call is retried in place (with an optional delay); Spark's own task retry
would redo the whole partition, so it is the outer safety net only.
"""

from __future__ import annotations

import time
import traceback
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawler.operators.fetch import ANSWER_COLUMNS, MAX_ATTEMPTS, RETRY_DELAY_SECONDS


def map_with_retry(df: DataFrame, fn: Callable, input_col: str, keys: list[str],
                   result_type: str = "string", retries: int = 2, delay: float = 0.0) -> DataFrame:
    """Apply ``fn`` to ``input_col`` of each row with up to ``retries`` retries.

    Output: ``keys + result, attempts, error``; ``error`` holds the final
    exception and traceback when every attempt raised (``result`` is then null).
    """
    out_schema = ", ".join([f"`{k}` {t}" for k, t in
                            ((f.name, f.dataType.simpleString()) for f in df.schema.fields if f.name in keys)]
                           + [f"result {result_type}", "attempts int", "error string"])
    key_names = list(keys)
    schema = arrow_schema(df.sparkSession, out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.to_pydict()
            results, attempts, errors = [], [], []
            for value in table[input_col]:
                made, result, error = 0, None, None
                while made < retries + 1:
                    made += 1
                    try:
                        result, error = fn(value), None
                        break
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}\n{traceback.format_exc()}"
                        if delay and made < retries + 1:
                            time.sleep(delay)
                results.append(result)
                attempts.append(made)
                errors.append(error)
            data = {k: table[k] for k in key_names}
            data.update(result=results, attempts=attempts, error=errors)
            yield pa.RecordBatch.from_pydict(data, schema=schema)

    return df.select(*keys, input_col).mapInArrow(run, out_schema)


def arrow_schema(spark, ddl: str) -> pa.Schema:
    """Arrow schema of a DDL string, resolved on the driver."""
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(spark.createDataFrame([], ddl).schema)


class HttpTransport:
    """Real requests: one session per task, ``max_in_flight`` tasks at most.

    URLs are spread over exactly ``max_in_flight`` partitions and each task
    requests its URLs one after another, so no more than ``max_in_flight``
    requests are ever in flight. Attempts stop at the first 200; failed
    attempts wait ``delay`` seconds, except after the last one. A timeout is
    always set. Requests are at-least-once: store the answers once (see
    :func:`trawler.operators.fetch.fetch_with_retry`) and keep speculative
    execution off.
    """

    def __init__(self, max_in_flight: int = 3, max_attempts: int = MAX_ATTEMPTS,
                 delay: float = RETRY_DELAY_SECONDS, timeout: float = 30.0, session_factory=None,
                 user_agent: str = "trawler/1.0", batch_bytes: int = 16_000_000) -> None:
        self.max_in_flight = max_in_flight
        self.max_attempts = max_attempts
        self.delay = delay
        self.timeout = timeout
        self.session_factory = session_factory
        self.user_agent = user_agent
        self.batch_bytes = batch_bytes  # answers are handed on once their bodies reach this size

    def answer(self, urls: DataFrame, first_attempt: int = 1) -> DataFrame:
        max_attempts, delay, timeout = self.max_attempts, self.delay, self.timeout
        user_agent, factory, batch_bytes = self.user_agent, self.session_factory, self.batch_bytes

        answers = pa.schema([
            ("url", pa.string()), ("ok", pa.bool_()), ("attempts", pa.int32()), ("status", pa.int32()),
            ("error", pa.string()), ("attempt_statuses", pa.list_(pa.int32())), ("body", pa.binary())])

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if factory is not None:
                session = factory()
            else:
                import requests
                session = requests.Session()
            for batch in batches:
                out, held = {c: [] for c in ANSWER_COLUMNS + ["body"]}, 0
                for url in batch.column(0).to_pylist():
                    statuses, status, error, body = [], None, None, None
                    for made in range(1, max_attempts + 1):
                        try:
                            resp = session.get(url, headers={"User-Agent": user_agent}, timeout=timeout)
                            status, error = resp.status_code, None
                            if status == 200:
                                body = resp.content
                        except Exception as exc:
                            status, error = None, f"transport error: {type(exc).__name__}: {exc}"
                        statuses.append(status)
                        if status == 200:
                            break
                        if made < max_attempts and delay:
                            time.sleep(delay)
                    ok = status == 200
                    out["url"].append(url)
                    out["ok"].append(ok)
                    out["attempts"].append(len(statuses))
                    out["status"].append(status)
                    out["error"].append(None if ok else (error or f"HTTP status {status}"))
                    out["attempt_statuses"].append(statuses)
                    out["body"].append(body)
                    held += len(body or b"")
                    if held >= batch_bytes:
                        yield pa.RecordBatch.from_pydict(out, schema=answers)
                        out, held = {c: [] for c in out}, 0
                yield pa.RecordBatch.from_pydict(out, schema=answers)

        schema = ("url string, ok boolean, attempts int, status int, error string, "
                  "attempt_statuses array<int>, body binary")
        return urls.select("url").repartition(self.max_in_flight).mapInArrow(fetch, schema)


def keep_sample(keys: list[str], fraction: float, seed: int) -> F.Column:
    """Bernoulli choice with probability ``fraction`` that depends only on seed and key."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return u < F.lit(fraction)
