"""Packing tokenized documents into training sequences of a fixed length.

Shortest-pack-first over the histogram of lengths: lengths are placed longest
first, each into the emptiest packs that still have room, and whole counts of
alike packs are handled at once. The work on the driver depends on the
sequence length, not on the number of documents. Documents then find their
place by their rank among all pieces of the same length.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trawler.llm.pretokens import WORD_END, PerPretoken, can_split, special_strings
from trawler.llm.running import with_running_sum
from trawler.session import new_work_dir, store


@cache
def token_ids(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function that gives a text's token ids as 32-bit integers, for lower-casing BPE with word ends.

    A process keeps it, with the words seen so far, for its later tasks.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def merged(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    ids = PerPretoken(merged)
    # White space always parts pre-tokens, so most words are looked up whole.
    of_words = PerPretoken(lambda word: b"".join(map(ids.__getitem__, WORD_END.findall(word))))
    specials = special_strings(tokenizer)

    def encode(text: str) -> bytes:
        # Lower-casing a sigma depends on its neighbours in Python but not in the library.
        if any(s in text for s in specials) or not can_split(text) or "Σ" in text:
            return merged(text)
        return b"".join(map(of_words.__getitem__, normalize("NFC", text).lower().split()))

    return encode


def tokenized_pieces(documents: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens``: documents cut after every ``capacity`` tokens."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(shared.value)
        end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column("text")):
                ids = encode(text.as_py() or "") + end
                for at in range(0, len(ids), step):
                    piece = ids[at:at + step]
                    rows.append(row)
                    pieces.append((at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            columns = np.array(pieces, np.int64).reshape(-1, 4).T
            yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())), **{
                name: pa.array(column) for name, column in
                zip(("start", "length", "ids_crc32", "doc_tokens"), columns, strict=True)}})

    schema = (f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
              "start long, length long, ids_crc32 long, doc_tokens long")
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(cut, schema)


def pack_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """``(count, lengths)``: how many packs hold these lengths, for all pieces of the histogram."""
    # A heap of (-free room, tie, count, pattern); a pattern links to the one it extends.
    packs: list[tuple[int, int, int, tuple | None]] = []
    ties = iter(range(1 << 62))
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and packs and -packs[0][0] >= length:
            room, _, count, pattern = heapq.heappop(packs)
            used = min(left, count)
            heapq.heappush(packs, (room + length, next(ties), used, (length, pattern)))
            if count > used:
                heapq.heappush(packs, (room, next(ties), count - used, pattern))
            left -= used
        if left:
            heapq.heappush(packs, (length - capacity, next(ties), left, (length, None)))
    found = []
    for _, _, count, pattern in packs:
        lengths = []
        while pattern:
            lengths.append(pattern[0])
            pattern = pattern[1]
        found.append((count, lengths[::-1]))
    return found


def places(patterns: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """For each length, rows of (first rank, first sequence, offset): ranks from there on fill those packs."""
    rows, ranks, first = defaultdict(list), defaultdict(int), 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rows[length].append((ranks[length], first, offset))
            ranks[length] += count
            offset += length
        first += count
    return {length: np.array(found, np.int64).T for length, found in rows.items()}


def pack(documents: DataFrame, tokenizer_json: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """``documents`` as pieces in sequences of at most ``capacity`` tokens, one row per piece.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``
    (tokens of the sequence before the piece, gapless from 0).

    Each document is its text's tokens and ``end_id``. Documents longer than a
    sequence are cut after every ``capacity`` tokens; others stay whole. A null
    text counts as empty and still takes one token. Each repeated row is packed
    as a document of its own; other columns are ignored. No rows give no rows.
    """
    spark = documents.sparkSession
    pieces = store(tokenized_pieces(documents, tokenizer_json, end_id, capacity), new_work_dir(spark, "pieces"))
    columns = pieces.columns
    histogram = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    shared = spark.sparkContext.broadcast(places(pack_patterns(histogram, capacity)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            sequence, offset = np.empty_like(rank), np.empty_like(rank)
            for size in np.unique(length):
                ranks, first, at = shared.value[int(size)]
                rows = length == size
                range_of = np.searchsorted(ranks, rank[rows], "right") - 1
                sequence[rows] = first[range_of] + rank[rows] - ranks[range_of]
                offset[rows] = at[range_of]
            yield pa.record_batch({**{name: batch.column(name) for name in columns},
                                   "sequence_id": pa.array(sequence), "offset": pa.array(offset)})

    ranked = with_running_sum(pieces.withColumn("one", F.lit(1).cast("long")), "length", "one",
                              ["doc_id", "start", "ids_crc32"], "rank").drop("one")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")
