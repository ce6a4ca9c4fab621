"""Words and word n-grams of whole Arrow batches as numpy arrays of hashes.

A word is a maximal run of bytes outside ASCII white space (space and 0x09 to
0x0D), which equals the same rule on code points, as UTF-8 never uses those
bytes inside a character. Work runs over slices of a few megabytes of text, so
a task's memory does not depend on how many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# White space and ASCII punctuation: what is left are letters, digits and all non-ASCII characters.
PUNCTUATION = SPACE.copy()
PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

MIX_A = np.uint64(0x9E3779B97F4A7C15)
MIX_B = np.uint64(0xBF58476D1CE4E5B9)
SHIFT = np.uint64(31)
KEEP = np.array([(1 << (8 * r)) - 1 for r in range(9)], dtype=np.uint64)


class Words(NamedTuple):
    """``first[d]:first[d + 1]`` are the words of document ``d``; ``start`` and ``end`` are byte positions."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled by a fixed bijection."""
    x = (x ^ (x >> SHIFT)) * MIX_B
    x = (x ^ (x >> SHIFT)) * MIX_A
    return x ^ (x >> SHIFT)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 4_000_000,
           max_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with at most ``max_bytes`` of text, or one row that has more."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch.column(column))
        at = 0
        while at < batch.num_rows:
            upto = int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1
            upto = min(max(upto, at + 1), at + max_rows, batch.num_rows)
            yield batch.slice(at, upto - at)
            at = upto


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in a row, and where each text starts and ends. A null counts as an empty text."""
    texts = column.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(column: pa.Array, lower: bool = False, breaks: np.ndarray = SPACE) -> Words:
    """The words of each text, split at the bytes that ``breaks`` marks; ``lower`` folds A-Z first."""
    data, offsets = utf8(column)
    return words_in(LOWER[data] if lower else data, offsets, breaks)


def words_in(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE) -> Words:
    """The words of texts given as bytes, as ``utf8`` returns them."""
    inside = ~breaks[data]
    before = np.empty(len(data) + 1, bool)
    before[0], before[1:] = False, inside
    after = before[1:].copy()
    after[:-1] = inside[1:]
    if len(data):
        after[-1] = False
        before[offsets[:-1]] = False
        after[offsets[1:][offsets[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before[:-1])
    end = np.flatnonzero(inside & ~after) + 1
    return Words(np.searchsorted(start, offsets), start, end, _word_hashes(data, start, end))


def _word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, which takes in eight bytes of all words at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    left = end - start
    hashes = mixed(left.astype(np.uint64) + MIX_A)
    rows, at = np.arange(len(start)), start
    while len(rows):
        piece = eight[at] & KEEP[np.minimum(left, 8)]
        value = (hashes[rows] ^ piece) * MIX_A
        hashes[rows] = value ^ (value >> SHIFT)
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return mixed(hashes)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one text, and each one's text; runs stay in text order."""
    total = len(words.hashes)
    doc = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    if total < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = words.hashes[:total - n + 1].copy()
    for k in range(1, n):
        hashes *= MIX_B
        hashes += words.hashes[k:total - n + 1 + k]
    whole = doc[:total - n + 1] == doc[n - 1:]
    return mixed(hashes[whole]), doc[:total - n + 1][whole]


def planes(values: np.ndarray) -> bytes:
    """64-bit values byte by byte, all high bytes first, so that equal ones compress."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(planes: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes.as_buffer(), np.uint8).reshape(8, -1).T).view("<u8").ravel()


def blocks_of(hashes: np.ndarray, blocks: int) -> np.ndarray:
    """Which of so many equal ranges of all hashes each one falls in."""
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
