"""Ranked lexical search of many items in all documents, as dense matrix products.

Only terms that some item holds matter. A tile of documents becomes a matrix of
whole-number term impacts, the items become a matrix of term weights, and their
product is every document's score for every item. Products run in 64-bit
floats, which are exact below 2**53: the vocabulary is cut into tiles whose
greatest possible sum stays below that, and the tiles' sums are added as
integers. Each task keeps an item's best documents so far, all ties included,
and looks only at scores that reach the last of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trawler.llm.words import PUNCTUATION, find_words, slices

EXACT = 1 << 53
IMPACT = 10**6  # no term of a document reaches this impact
TILE = 512  # documents to a tile
WAVE_BYTES = 16_000_000  # text of the items that one pass over the documents ranks for


class Items:
    """Some items' vocabulary, sorted by hash, and how often each item holds each term."""

    def __init__(self, texts: list[str]) -> None:
        words = find_words(pa.array(texts, pa.string()), lower=True, breaks=PUNCTUATION)
        self.terms, term = np.unique(words.hashes, return_inverse=True)
        item = np.repeat(np.arange(len(texts)), np.diff(words.first))
        self.term, self.item, self.repeats = (x.astype(np.int64) for x in _counted(term, item, len(texts)))
        self.size = len(texts)


def _counted(term: np.ndarray, of: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct ``term, of`` and how often it occurs."""
    pairs, counts = np.unique(term.astype(np.int64) * width + of, return_counts=True)
    return pairs // max(width, 1), pairs % max(width, 1), counts


def _known_terms(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of terms, and ``text, term`` positions of all that are in ``terms``."""
    words = find_words(texts, lower=True, breaks=PUNCTUATION)
    at = np.minimum(np.searchsorted(terms, words.hashes), max(len(terms) - 1, 0))
    known = np.flatnonzero(terms[at] == words.hashes) if len(terms) else np.empty(0, np.int64)
    n_terms = np.diff(words.first)
    return n_terms, np.repeat(np.arange(len(texts)), n_terms)[known], at[known]


def _statistics(documents: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents that have terms, all their terms, and how many documents hold each of ``terms``."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = shared.value, np.zeros(len(shared.value) + 2, np.int64)
        for batch in slices(batches):
            n_terms, text, term = _known_terms(batch.column("text"), known)
            total[-2] += (n_terms > 0).sum()
            total[-1] += n_terms.sum()
            total[:-2] += np.bincount(_counted(term, text, batch.num_rows)[0], minlength=len(known))
        some = np.flatnonzero(total)
        yield pa.record_batch({"term": pa.array(some), "n": pa.array(total[some])})

    total = np.zeros(len(terms) + 2, np.int64)
    for row in documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        total[row.term] = row.n
    return int(total[-2]), int(total[-1]), total[:-2]


def _weights(items: Items, n_documents: int, holding: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """The matrix ``term x item`` of weights, and tiles of terms whose sums are exact."""
    of_term = np.array([floor(1000 * log((2 * n_documents + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    matrix = np.zeros((len(items.terms), items.size))
    matrix[items.term, items.item] = items.repeats * of_term[items.term]
    tiles, first, most = [], 0, np.zeros(items.size)
    for term, row in enumerate(matrix):
        if (most + row * IMPACT).max(initial=0) >= EXACT:
            tiles.append(slice(first, term))
            first, most = term, np.zeros(items.size)
        most += row * IMPACT
    return matrix, [*tiles, slice(first, len(matrix))]


class _Best:
    """The ``k`` best documents of each item so far; equal scores go to the smaller id."""

    def __init__(self, n_items: int, k: int) -> None:
        self.k, self.least = k, np.ones(n_items, np.int64)
        self.item, self.doc, self.score = (np.empty(0, np.int64) for _ in range(3))

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.least)
        if not len(row):
            return
        item, doc, score = (np.concatenate(x) for x in (
            (self.item, item), (self.doc, docs[row]), (self.score, scores[row, item])))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        new = np.append(True, (np.diff(item) != 0) | (np.diff(doc) != 0) | (np.diff(score) != 0))
        item, doc, score = item[new], doc[new], score[new]  # a repeated row counts once
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        self.item, self.doc, self.score = (x[rank < self.k] for x in (item, doc, score))
        last = rank == self.k - 1
        self.least[item[last]] = score[last]


def _scores(n_terms: np.ndarray, text: np.ndarray, term: np.ndarray, matrix: np.ndarray, tiles: list[slice],
            n_documents: int, all_terms: int) -> np.ndarray:
    """``document x item`` scores of one tile of documents."""
    used, column = np.unique(term, return_inverse=True)
    often = np.bincount(text * len(used) + column, minlength=len(n_terms) * len(used)).reshape(len(n_terms), len(used))
    length = 75 + 25 * n_terms * n_documents // all_terms
    impacts = (1_000_000_000 * often // (1000 * often + 12 * length[:, None])).astype(float)
    total = np.zeros((len(n_terms), matrix.shape[1]), np.int64)
    for tile in tiles:
        own = slice(*np.searchsorted(used, (tile.start, tile.stop)))
        total += (impacts[:, own] @ matrix[used[own]]).astype(np.int64)
    return total


def _waves(items: DataFrame) -> Iterator[list]:
    """The items in lists with at most ``WAVE_BYTES`` of text, or one item that has more."""
    wave, held = [], 0
    for row in items.toLocalIterator():
        if wave and held + len(row.text) > WAVE_BYTES:
            yield wave
            wave, held = [], 0
        wave.append(row)
        held += len(row.text)
    if wave:
        yield wave


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: each item's ``k`` best documents with a score above 0.

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII; only A-Z are lower-cased. With N documents that have terms,
    L terms in all and df documents that hold a term, its weight is
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A document with n terms has
    length ``75 + 25nN div L``, and a term that occurs tf times in it has impact
    ``10**9 * tf div (1000tf + 12 * length)``. A score sums weight times impact
    over the item's terms, repeats included. Equal scores go to the smaller
    ``doc_id``.

    Null and empty texts have no terms. Documents without an id count for N, L
    and df but are not ranked; a repeated row is ranked once. Rows that share
    an ``item_id`` are one item with all their distinct texts, and items
    without an id are left out. Other columns are ignored. The documents are
    read twice for every ``WAVE_BYTES`` of items.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    asked = (items.filter("item_id is not null and text is not null").select("item_id", F.col("text").cast("string").alias("text"))
             .groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text")))
    kind = items.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for wave in _waves(asked):
        result = result.unionByName(_rank_wave(texts, wave, kind, k))
    return result


def _rank_wave(texts: DataFrame, wave: list, kind: str, k: int) -> DataFrame:
    spark = texts.sparkSession
    items = Items([row.text for row in wave])
    n_documents, all_terms, holding = _statistics(texts, items.terms)
    shared = spark.sparkContext.broadcast((items.terms, *_weights(items, n_documents, holding)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, matrix, tiles = shared.value
        best = _Best(matrix.shape[1], k)
        for batch in (whole.slice(at, TILE) for whole in slices(batches) for at in range(0, whole.num_rows, TILE)):
            n_terms, text, term = _known_terms(batch.column("text"), terms)
            if len(term):
                named = np.flatnonzero(batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False))
                scores = _scores(n_terms, text, term, matrix, tiles, n_documents, all_terms)
                best.add(batch.column("doc_id").fill_null(0).to_numpy()[named], scores[named])
        yield pa.record_batch({"item": pa.array(best.item), "doc_id": pa.array(best.doc), "score": pa.array(best.score)})

    names = spark.createDataFrame([(at, row.item_id) for at, row in enumerate(wave)], f"item long, item_id {kind}")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = texts.mapInArrow(search, "item long, doc_id long, score long").distinct()
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
