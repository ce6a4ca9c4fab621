"""Toxic passages of whole texts, by maximum-scoring segment search.

Each word weighs the log-odds of being seen in toxic rather than clean
documents, under a Dirichlet prior that follows the word's overall use, less
twice its standard error. All words also pay a fixed drift, chosen so that a
stretch of clean text is expected to gain nothing. One linear scan then finds
every stretch whose words together gain a lot. How high a clean text of the
same length would get by chance follows an extreme-value distribution; a
document's score is the share of toxic texts among labelled ones that exceed
that level as far as it does.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawler.llm.counters import count_hashes
from trawler.llm.words import PUNCTUATION, Words, find_words, slices


class Lexicon(NamedTuple):
    """``weights`` by the top bits of a word's hash; clean text reaches a gain of ``log(1 + rate * words)`` by chance.

    ``share`` of the labelled texts with this ``excess`` over chance are toxic.
    """

    weights: np.ndarray
    rate: float
    excess: np.ndarray
    share: np.ndarray


def _words(batch: pa.RecordBatch) -> Words:
    return find_words(batch.column("text"), lower=True, breaks=PUNCTUATION)


def _cells(words: Words, width: int) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - (width.bit_length() - 1))).astype(np.int64)


def log_odds(toxic: np.ndarray, clean: np.ndarray, prior: float = 1000.0) -> np.ndarray:
    """Weights of words from the numbers of toxic and clean documents that hold them."""
    both = toxic + clean
    prior_of = prior * both / max(both.sum(), 1) + 0.01
    a, b = toxic + prior_of, clean + prior_of
    odds = np.log(a / a.sum()) - np.log(b / b.sum())
    sure = np.sign(odds) * np.maximum(np.abs(odds) - 2 * np.sqrt(1 / a + 1 / b), 0)
    # With this drift a clean word's expected exp(weight) is 1, which makes chance passages fade as exp(-score).
    return sure - np.log((b / b.sum() * np.exp(sure)).sum())


def passages(words: Words, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``doc, start, stop, score`` of the best stretch of each run of words that stays above its start.

    A run ends where the sum of gains falls to a new low; ``start`` and
    ``stop`` are positions in ``gains``. What follows a run's best stretch may
    hold more stretches, which gain no more than that one; see ``stretches``.
    """
    doc = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    if not len(gains):
        return doc, doc, doc, gains
    total = np.cumsum(gains)
    apart = doc * (np.abs(gains).sum() + 1)  # lower than any sum of an earlier document
    before = total - gains - apart
    low = np.minimum.accumulate(before)
    excess = total - apart - low
    starts = np.flatnonzero(before <= low)
    score = np.maximum.reduceat(excess, starts)
    run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(gains))))
    peaks = np.flatnonzero(excess >= score[run])
    stop = peaks[np.unique(run[peaks], return_index=True)[1]] + 1
    return doc[starts], starts, stop, score


def stretches(gains: np.ndarray) -> list[tuple[int, int, float]]:
    """``start, stop, score`` of all maximal scoring stretches, in order, by Ruzzo and Tompa's linear scan.

    These are the best stretch, the best ones of what is left on both sides of it, and so on.
    """
    found: list[tuple[int, int, float, float, int]] = []  # start, stop, sums before and after, nearest earlier one from a lower sum
    total = 0.0
    for at, gain in enumerate(gains.tolist()):
        before, total = total, total + gain
        if gain <= 0:
            continue
        start, low, under = at, before, len(found) - 1
        while under >= 0:
            first, _, lower, high, next_under = found[under]
            if lower < low:
                if high >= total:
                    break
                del found[under:]
                start, low = first, lower
            under = next_under
        found.append((start, at + 1, low, total, under))
    return [(start, stop, high - low) for start, stop, low, high, _ in found]


def _best(words: Words, gains: np.ndarray) -> np.ndarray:
    """Each document's highest passage score, 0 at least."""
    best = np.zeros(len(words.first) - 1)
    doc, _, _, score = passages(words, gains)
    np.maximum.at(best, doc, score)
    return best


def fit(labelled: DataFrame, width: int = 1 << 20) -> Lexicon:
    """Learn from ``text, toxic`` rows (``toxic`` 0 or 1; rows with neither are left out).

    Only tables of fixed size come to the driver: ``width`` counters for each
    label, and counts of documents by rounded score.
    """
    labelled = labelled.select(F.col("text").cast("string").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    labelled = labelled.filter(F.col("toxic").isin(0, 1))

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slices(batches):
            words = _words(batch)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            once = np.unique(doc * width + _cells(words, width))
            yield once % width + width * batch.column("toxic").to_numpy()[once // width]

    counts = count_hashes(labelled, seen, 2 * width)
    weights = log_odds(counts[width:].astype(float), counts[:width].astype(float)).astype(np.float32)
    shared = labelled.sparkSession.sparkContext.broadcast(weights)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = _words(batch)
            gain = _best(words, shared.value[_cells(words, width)].astype(float))
            yield pa.record_batch({"toxic": batch.column("toxic"), "gain": pa.array(np.minimum(gain, 50).round(1)),
                                   "size": pa.array(np.log1p(np.diff(words.first)).round(1))})

    cells = labelled.mapInArrow(best, "toxic int, gain double, size double").groupBy("toxic", "gain", "size").count()
    toxic, gain, size, n = np.array([tuple(row) for row in cells.collect()], float).reshape(-1, 4).T
    words, high = np.expm1(size), 3.0
    clean = toxic == 0
    # Clean texts pass a high score at the rate of rate * words * exp(-score).
    rate = (n[clean & (gain > high)].sum() + 1) * np.exp(high) / ((n * words)[clean].sum() + 1)
    return Lexicon(weights, float(rate), *_rising(gain - np.log1p(rate * words), toxic, n))


def _rising(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing curve nearest to the shares ``y`` of counted rows: neighbours that fall are pooled."""
    pools: list[np.ndarray] = []  # rows, sum of x, sum of y
    for i in np.argsort(x, kind="stable"):
        pools.append(n[i] * np.array([1, x[i], y[i]]))
        while len(pools) > 1 and pools[-2][2] * pools[-1][0] >= pools[-1][2] * pools[-2][0]:
            pools[-2:] = [pools[-2] + pools[-1]]
    rows, at, share = np.array(pools or [[1.0, 0.0, 0.0]]).T
    return at / rows, share / rows


def score(documents: DataFrame, lexicon: Lexicon, chance: float = 0.01) -> DataFrame:
    """All columns of ``documents`` but the text, with ``toxicity, toxic_passages``; the text is read whole.

    ``toxicity`` lies between 0 and 1. ``toxic_passages`` are the stretches of
    words that clean text would reach with less than the probability
    ``chance``, as ``start, stop`` (words from 0, ``stop`` exclusive; words are
    runs of letters and digits) and ``score``. A null or empty text has no
    passage and scores as low as a text can. Repeated rows score alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(lexicon))  # tasks need no copy of the class
    keep = [c for c in documents.columns if c != "text"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, rate, excess, share = shared.value
        for batch in slices(batches):
            words = _words(batch)
            gains = weights[_cells(words, len(weights))].astype(float)
            doc, start, stop, gain = passages(words, gains)
            level = np.log1p(rate * np.diff(words.first))
            best = np.zeros(batch.num_rows)
            np.maximum.at(best, doc, gain)
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            least = level - np.log(-np.log1p(-chance))
            ends = np.append(start[1:], len(gains))
            for i in np.flatnonzero(gain > least[doc]):
                rest = [(stop[i] + a, stop[i] + b, more) for a, b, more in stretches(gains[stop[i]:ends[i]]) if more > least[doc[i]]]
                first = words.first[doc[i]]
                found[doc[i]] += [{"start": int(a - first), "stop": int(b - first), "score": float(high)}
                                  for a, b, high in [(start[i], stop[i], gain[i]), *rest]]
            toxicity = np.interp(best - level, excess, share)
            yield pa.record_batch([*(batch.column(c) for c in keep), pa.array(toxicity), pa.array(found, PASSAGES)],
                                  names=[*keep, "toxicity", "toxic_passages"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "text"]
    return documents.select(*(f"`{c}`" for c in keep), F.col("text").cast("string").alias("text")).mapInArrow(
        find, ", ".join([*fields, "toxicity double", "toxic_passages array<struct<start: int, stop: int, score: double>>"]))


PASSAGES = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())]))
