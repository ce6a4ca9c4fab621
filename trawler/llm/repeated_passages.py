"""Removing passages that an earlier document already holds.

The corpus is its own reference: all runs of ``window`` words are indexed, in
blocks by hash, with the least document id that holds each. Every document is
read against every block and so parsed into factors, the longest stretches
whose windows all occur earlier; where one factor ends and the next begins, the
windows across the boundary were looked up like all others. The factors' words
are removed.

Windows travel as sorted, delta-coded arrays, one for each few megabytes of
text and block, not as rows. A window that many documents of one such slice
share is looked up once for the slice, so no passage is hot. A block answers
each document with whichever is shorter, its repeated or its new windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawler.llm.words import Words, blocks_of, find_words, from_planes, ngrams, planes, slices, utf8

LAST = np.iinfo(np.int64).max  # rows without an id come after all others


def _binary(data: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Consecutive runs of 64-bit values as binary cells."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64) * 8
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(
        np.ascontiguousarray(data))]).cast(pa.binary())


def _requests(batch: pa.RecordBatch, window: int, blocks: int) -> Iterator[pa.RecordBatch]:
    """For each block, the slice's windows with the documents that hold them."""
    hashes, doc = ngrams(find_words(batch.column("text")), window)
    ids, keys = (batch.column(name).to_numpy() for name in ("doc_id", "key"))
    order = np.lexsort((ids[doc], hashes))
    hashes, doc = hashes[order], doc[order]
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    hashes, doc = hashes[~again], doc[~again]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
    least = np.repeat(ids[doc[first]], np.diff(np.append(first, len(hashes))))
    known = ids[doc] > least  # repeats a window of this very slice
    # A document that is mostly known counts as repeated but for the windows that its blocks call new.
    n = batch.num_rows
    mostly = np.bincount(doc[known], minlength=n) > np.bincount(doc[~known], minlength=n)
    tell = known & ~mostly[doc]
    ask, block = ~known, blocks_of(hashes, blocks)
    ends = np.searchsorted(block, np.arange(blocks + 1))
    told_to = keys[doc] % blocks
    for b in range(blocks):
        part = slice(ends[b], ends[b + 1])
        asked = ask[part]
        own, own_doc = hashes[part][asked], doc[part][asked]
        told = np.flatnonzero(tell & (told_to == b)) if tell.any() else np.empty(0, np.int64)
        full = np.flatnonzero(mostly & (keys % blocks == b))
        if len(own) or len(told) or len(full):
            used, local = np.unique(np.concatenate([own_doc, doc[told], full]), return_inverse=True)
            local = local.astype(np.uint16)
            yield pa.record_batch({
                "block": pa.array([b], pa.int32()), "ids": pa.array([ids[used].tobytes()]),
                "keys": pa.array([keys[used].tobytes()]), "mostly": pa.array([mostly[used].tobytes()]),
                "asked": pa.array([planes(np.diff(own, prepend=np.uint64(0)))]),
                "asked_doc": pa.array([local[:len(own)].tobytes()]),
                "told": pa.array([hashes[told].tobytes()]),
                "told_doc": pa.array([local[len(own):len(own) + len(told)].tobytes()]),
                "full": pa.array([local[len(own) + len(told):].tobytes()])})


REQUEST = ("block int, ids binary, keys binary, mostly binary, asked binary, asked_doc binary, told binary, "
           "told_doc binary, full binary")
# ``windows`` are all repeated windows of the block, or with ``but`` all that are new. Block -1 holds in any block.
ANSWER = "key: bigint, block: int, but: boolean, windows: binary"


def _answer(keys: np.ndarray, block: int, but: bool, doc: np.ndarray, hashes: np.ndarray,
            always: np.ndarray) -> pa.RecordBatch:
    """One row for each document of ``always``, with its hashes."""
    order = np.argsort(doc, kind="stable")
    counts = np.bincount(doc, minlength=len(keys))[always]
    return pa.record_batch({"key": pa.array(keys[always]), "block": pa.array(np.full(len(always), block, np.int32)),
                            "but": pa.array(np.full(len(always), but)), "windows": _binary(hashes[order], counts)})


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each window's earliest document in this block and answer all documents."""
    rows = {}
    for batch in batches:
        for row in range(batch.num_rows):
            rows.setdefault(batch.column("block")[row].as_py(), []).append(
                {name: batch.column(name)[row] for name in batch.schema.names})
    for block, requests in rows.items():
        read = lambda name, kind: [np.frombuffer(r[name].as_buffer(), kind) for r in requests]
        ids, keys, mostly = (read(name, kind) for name, kind in (("ids", np.int64), ("keys", np.int64), ("mostly", bool)))
        base = np.cumsum([0] + [len(x) for x in ids])
        ids, keys, mostly = np.concatenate(ids), np.concatenate(keys), np.concatenate(mostly)
        place = lambda name: np.concatenate([d.astype(np.int64) + at for d, at in zip(read(name, np.uint16), base, strict=False)])
        hashes = np.concatenate([np.cumsum(from_planes(r["asked"]), dtype=np.uint64) for r in requests])
        doc = place("asked_doc")
        order = np.argsort(hashes, kind="stable")
        hashes, doc = hashes[order], doc[order]
        if len(hashes):
            first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            least = np.minimum.reduceat(ids[doc], first)
            repeated = ids[doc] > np.repeat(least, np.diff(np.append(first, len(hashes))))
            n_old, n_new = (np.bincount(doc[x], minlength=len(ids)) for x in (repeated, ~repeated))
            but = mostly | (n_old > n_new)
            for side, chosen in ((True, ~repeated & but[doc]), (False, repeated & ~but[doc])):
                always = np.flatnonzero((but & (n_old + n_new > 0)) if side else (~but & (n_old > 0)))
                if len(always):
                    yield _answer(keys, block, side, doc[chosen], hashes[chosen], always)
        told, told_doc = np.concatenate(read("told", np.uint64)), place("told_doc")
        if len(told):
            yield _answer(keys, -1, False, told_doc, told, np.unique(told_doc))
        full = place("full")
        if len(full):
            yield _answer(keys, -1, True, np.empty(0, np.int64), np.empty(0, np.uint64), full)


def _addressed(answers: pa.RecordBatch, blocks: int) -> pa.RecordBatch:
    """A block's answers in one row for each of ``blocks`` groups of documents, so rows don't multiply."""
    to = answers.column("key").to_numpy() % blocks
    order = np.argsort(to, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(to[order]) != 0))
    lists = pa.ListArray.from_arrays(np.append(first, len(to)).astype(np.int32),
                                     answers.take(pa.array(order)).to_struct_array())
    return pa.record_batch({"to": pa.array(to[order][first].astype(np.int32)), "answers": lists})


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All blocks' answers to each document, as ``key, answers``."""
    found = [batch.column("answers").flatten() for batch in batches]
    if sum(map(len, found)):
        answers = pa.concat_arrays(found)
        key = answers.field("key").to_numpy()
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
        lists = pa.ListArray.from_arrays(np.append(first, len(key)).astype(np.int32), answers.take(pa.array(order)))
        yield pa.record_batch({"_answered": pa.array(key[order][first]), "_answers": lists})


def _repeated(hashes: np.ndarray, answers: list, blocks: int) -> np.ndarray:
    """Which windows of one document occur earlier, by the blocks' answers."""
    lists = [(a["block"].as_py(), a["but"].as_py(), np.frombuffer(a["windows"].as_buffer(), np.uint64)) for a in answers]
    found = np.full(len(hashes), any(but for block, but, _ in lists if block < 0))
    of = blocks_of(hashes, blocks)
    but_blocks = np.zeros(blocks, bool)
    but_blocks[[block for block, but, _ in lists if but and block >= 0]] = True
    old = np.concatenate([w for _, but, w in lists if not but] or [np.empty(0, np.uint64)])
    new = np.concatenate([w for _, but, w in lists if but] or [np.empty(0, np.uint64)])
    return np.where(but_blocks[of], ~np.isin(hashes, new), found | np.isin(hashes, old))


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """``documents`` with ``n_words, n_removed, kept_text``.

    A word goes if it lies in a run of ``window`` words that also starts in a
    document with a smaller ``doc_id``. All runs are judged on the texts as
    they came. ``kept_text`` joins the words that stay by one space.

    Words are parted by ASCII white space and compared unchanged. A null text
    has no words. Rows without a ``doc_id`` come after all others. Rows that
    share a ``doc_id`` don't remove each other's words. Other columns stay.
    """
    spark = documents.sparkSession
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = ["n_words", "n_removed", "kept_text"]
    kept = [c for c in documents.columns if c not in own]
    texts = documents.select(*kept, F.xxhash64("doc_id", "text").alias("_key"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield from _requests(batch, window, blocks)

    requests = texts.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST))).alias("doc_id"),
                            F.col("_key").alias("key"), F.col("text").cast("string").alias("text")).mapInArrow(ask, REQUEST)
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_addressed(answers, blocks) for answers in _look_up(batches))

    answers = (requests.repartitionById(blocks, "block").mapInArrow(answer, f"to int, answers array<struct<{ANSWER}>>")
               .repartitionById(blocks, "to").mapInArrow(_gathered, f"_answered long, _answers array<struct<{ANSWER}>>"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            hashes, doc = ngrams(words, window)
            first = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            data, _ = utf8(batch.column("text"))
            removed, texts = [], []
            for row, answers in enumerate(batch.column("_answers")):
                begin, end = words.first[row:row + 2]
                stays = np.ones(end - begin, bool)
                if answers.is_valid and first[row] < first[row + 1]:
                    old = np.flatnonzero(_repeated(hashes[first[row]:first[row + 1]], list(answers), blocks))
                    edges = np.zeros(end - begin + 1, np.int64)
                    np.add.at(edges, old, 1)
                    np.add.at(edges, old + window, -1)
                    stays = np.cumsum(edges[:-1]) == 0
                removed.append(int((~stays).sum()))
                texts.append(_joined(data, words, begin + np.flatnonzero(stays)))
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(np.diff(words.first)), pa.array(removed, pa.int64()),
                                   pa.array(texts, pa.string())], names=[*kept, *own])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "_key"]
    joined = texts.join(answers, F.col("_key") == F.col("_answered"), "left").select(*kept, "_answers")
    return joined.mapInArrow(remove, ", ".join([*fields, "n_words long, n_removed long, kept_text string"]))


def _joined(data: np.ndarray, words: Words, which: np.ndarray) -> str:
    """These words of one text, joined by one space."""
    if not len(which):
        return ""
    start, end = words.start[which[0]], words.end[which[-1]]
    text = bytes(data[start:end])
    if len(which) == which[-1] - which[0] + 1:
        return b" ".join(text.split()).decode()
    return b" ".join(text[s:e] for s, e in zip(words.start[which] - start, words.end[which] - start, strict=True)).decode()
