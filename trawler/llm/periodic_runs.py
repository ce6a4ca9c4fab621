"""Periodic runs: stretches of a text whose words repeat with a fixed period.

A suffix automaton of the words has a tree of suffix links in which each node
stands for some word sequences with the same ends. Appended words are walked
through one by one: the path from a prefix up to the root holds all sequences
that end there. The path falls into segments by where their sequences ended
last, and is then recoloured with the new end. Where old and new end are no
further apart than a segment's longest sequence, the text repeats itself right
there, and the repetition is followed to both ends. A link-cut tree keeps the
segments, so a walk over a path of any length takes few steps.

A long run repeats windows of many words. Words outside windows that occur twice
are set aside first, so automata are built for a small part of a corpus only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trawler.llm.words import find_words, mixed, slices, utf8

FACTOR = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's ``links, lengths`` by node, and each prefix's node; node 0 is the root."""
    steps, links, lengths, prefixes, last = [{}], [-1], [0], [], 0
    for word in words:
        new, node = len(links), last
        steps.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        while node >= 0 and word not in steps[node]:
            steps[node][word] = new
            node = links[node]
        if node >= 0:
            to = steps[node][word]
            if lengths[to] > lengths[node] + 1:
                copy = len(links)
                steps.append(dict(steps[to]))
                links.append(links[to])
                lengths.append(lengths[node] + 1)
                links[to] = copy
                while node >= 0 and steps[node].get(word) == to:
                    steps[node][word] = copy
                    node = links[node]
                to = copy
            links[new] = to
        prefixes.append(new)
        last = new
    return links, lengths, prefixes


class LastEnds:
    """Where each node's sequences ended last: a link-cut tree over the suffix links.

    The nodes of a path segment, which ended last at the same word, form a splay
    tree ordered by depth. Its root holds that end, and the node above the
    segment. The root of all, node 0, stands for nothing and is left out.
    """

    def __init__(self, links: list[int]) -> None:
        self.up, self.ends = [0, *links[1:]], [-1] * len(links)
        self.higher, self.lower = [0] * len(links), [0] * len(links)

    def _turn(self, x: int) -> None:
        """Swap a node with the one above it in its splay tree."""
        up, higher, lower = self.up, self.higher, self.lower
        parent = up[x]
        above = up[parent]
        if higher[above] == parent:
            higher[above] = x
        elif lower[above] == parent:
            lower[above] = x
        if higher[parent] == x:
            moved = higher[parent] = lower[x]
            lower[x] = parent
        else:
            moved = lower[parent] = higher[x]
            higher[x] = parent
        if moved:
            up[moved] = parent
        up[parent], up[x] = x, above
        self.ends[x] = self.ends[parent]

    def _lift(self, x: int) -> None:
        """Make a node the root of its splay tree."""
        up, higher, lower = self.up, self.higher, self.lower
        while (parent := up[x]) and (higher[parent] == x or lower[parent] == x):
            above = up[parent]
            if above and (higher[above] == parent or lower[above] == parent):
                self._turn(parent if (higher[above] == parent) == (higher[parent] == x) else x)
            self._turn(x)

    def walk(self, node: int, end: int) -> Iterator[tuple[int, int]]:
        """From a prefix that ends at ``end`` up to the root: each segment's lowest node and last end.

        Afterwards the whole path is one segment that ended last at ``end``.
        """
        below = 0
        while node:
            self._lift(node)
            yield node, self.ends[node]
            if cut := self.lower[node]:
                self.ends[cut] = self.ends[node]
            self.lower[node] = below
            below, node = node, self.up[node]
        self.ends[below] = end


def runs_in(words: list[int], min_words: int = 24, min_repeats: int = 3) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run of at least so many words and periods, by start and period."""
    links, lengths, prefixes = suffix_links(words)
    tree, reached, runs = LastEnds(links), {}, []
    for end, prefix in enumerate(prefixes):
        for node, last in tree.walk(prefix, end):
            period = end - last
            # The longest sequence that ends at both words covers a period: the text up to here repeats with it.
            if last >= 0 and period <= lengths[node] and reached.get(period, -1) < end:
                start, stop = last - lengths[node] + 1, end + 1
                while stop < len(words) and words[stop] == words[stop - period]:
                    stop += 1
                reached[period] = stop - 1
                if stop - start >= max(min_words, min_repeats * period):
                    runs.append((start, stop - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _stretches(hashes: np.ndarray, of: np.ndarray, min_words: int, window: int) -> Iterator[tuple[int, int]]:
    """First and last word of all stretches that may hold a run; ``of`` tells each word's text.

    A stretch is covered by windows that occur twice in it.
    """
    at, stretch = np.arange(len(hashes)), of
    while len(at) >= window:
        begins = len(at) - window + 1
        windows = mixed(stretch[:begins].astype(np.uint64))
        for k in range(window):
            windows = windows * FACTOR + hashes[at[k:begins + k]]
        whole = np.flatnonzero(stretch[:begins] == stretch[window - 1:])
        order = whole[np.argsort(windows[whole])]
        same = windows[order[1:]] == windows[order[:-1]]
        edges = np.zeros(len(at) + 1, np.int64)
        for twice in (order[1:][same], order[:-1][same]):
            np.add.at(edges, twice, 1)
            np.add.at(edges, twice + window, -1)
        covered = np.cumsum(edges[:-1]) > 0
        first = np.append(True, np.diff(stretch) != 0)
        number = np.cumsum(covered & (first | np.append(True, ~covered[:-1])))
        kept = covered & (np.bincount(number[covered], minlength=number[-1] + 1)[number] >= min_words)
        if kept.all():
            starts = np.flatnonzero(first)
            yield from zip(at[starts].tolist(), at[np.append(starts[1:], len(at)) - 1].tolist(), strict=True)
            return
        at, stretch = at[kept], number[kept]


def _collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> str:
    """A text's words joined by one space, without those that a run repeats."""
    words = text.split()
    if runs:
        stays = bytearray(b"\1") * len(words)
        for start, length, period in runs:
            stays[start + period:start + length] = bytes(length - period)
        words = compress(words, stays)
    return b" ".join(words).decode()


def find_periodic_runs(documents: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """``documents`` with ``runs`` and ``collapsed_text``.

    Words are parted by ASCII white space, compared unchanged and numbered from
    0. A run is a stretch of words with a least ``period``, so that words a
    period apart are equal. It is at least ``min_words`` and ``min_repeats``
    periods long (two or more), and no word next to it continues it. Runs come
    by start, then period. ``collapsed_text`` joins all words by one space but
    those that lie in some run after its first period.

    Null and empty texts have no runs and collapse to an empty text. Each row
    is judged by itself, repeated ones too. Other columns stay, except earlier
    ones with the names of the results. A repeating stretch of a text takes
    about 600 bytes of memory a word while it is searched.
    """
    own = ["runs", "collapsed_text"]
    kept = documents.select(*(c for c in documents.columns if c not in own))
    window = -(-min_words * (min_repeats - 1) // min_repeats)  # a run has so many words before its last period

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            of = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            runs = [[] for _ in range(batch.num_rows)]
            for first, last in _stretches(words.hashes, of, min_words, window):
                numbers = np.unique(words.hashes[first:last + 1], return_inverse=True)[1].tolist()
                offset = first - int(words.first[of[first]])
                runs[of[first]] += [(start + offset, *rest) for start, *rest in runs_in(numbers, min_words, min_repeats)]
            data, offsets = utf8(batch.column("text"))
            texts = [_collapsed(data[a:b].tobytes(), found) for a, b, found in zip(offsets[:-1], offsets[1:], runs, strict=True)]
            flat = np.array([run for found in runs for run in found], np.int64).reshape(-1, 3)
            structs = pa.StructArray.from_arrays([pa.array(column) for column in flat.T], names=["start", "length", "period"])
            ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(ends, structs), pa.array(texts, pa.string())],
                                  names=[*batch.schema.names, *own])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
    return kept.mapInArrow(find, ", ".join([*fields, f"runs {RUNS}", "collapsed_text string"]))
