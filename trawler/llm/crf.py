"""A linear-chain conditional random field over word shapes, in numpy.

A word's shape keeps digits and signs and folds each run of letters into one;
punctuation around the word doesn't count. A word's features are its shape, the
shape with runs of digits folded too, its first and last signs, its number of
digits, whether it is built like an IPv6 address, and its neighbours' folded
shapes, so a format that was never seen is judged by its parts. Each feature has a weight per label; labels next to
each other have a weight too. Words without a digit, bracket or "@" in or right
beside them are always "outside", label 0.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from trawler.llm.words import Words, mixed, words_in

# Letters (and all bytes of non-ASCII characters) become "a", digits "9"; signs and spaces stay.
SHAPE = np.array([ord("9") if chr(b).isdigit() and b < 128 else ord("a") if b >= 128 or chr(b).isalpha() else b
                  for b in range(256)], np.uint8)
TELLING = np.zeros(256, np.int64)
TELLING[[*b"0123456789()[]{}<>@"]] = 1
DIGIT = SHAPE == ord("9")
HEX = np.isin(np.arange(256), [*b"0123456789abcdefABCDEF:"])
QUOTES = np.isin(np.arange(256), [*b"\"'"])
STOPS = np.isin(np.arange(256), [*b".,;:!?\"'"])
NEVER = -1e6


class Field(NamedTuple):
    """``features``: sorted hashes of the known features. ``emit[feature][label]``, where row 0 is for unknown ones."""

    features: np.ndarray
    emit: np.ndarray
    move: np.ndarray


def _counts(marks: np.ndarray, words: Words) -> np.ndarray:
    upto = np.concatenate([[0], np.cumsum(marks)])
    return upto[words.end] - upto[words.start]


def trimmed(data: np.ndarray, words: Words) -> Words:
    """The words without the quotes and stops around them, and without brackets around seven digits or more."""
    start, end = words.start.copy(), words.end.copy()
    long = _counts(DIGIT[data], words) >= 7
    closing = np.concatenate([[0], np.cumsum(data == ord(")"))])
    for _ in range(4):
        last = data[end - 1]
        end -= (end - start > 1) & (STOPS[last] | long & (last == ord(")")))
        first = data[start]
        start += (end - start > 1) & (QUOTES[first] | long & (first == ord("(")) & (closing[end] == closing[start]))
    return words._replace(start=start, end=end)


def _folded(shape: np.ndarray, offsets: np.ndarray, runs: bytes) -> np.ndarray:
    """Hashes of the words of ``shape``, with each run of one of the signs ``runs`` as one sign."""
    keep = np.ones(len(shape), bool)
    keep[1:] = (shape[1:] != shape[:-1]) | ~np.isin(shape[1:], [*runs])
    keep[offsets[:-1][offsets[:-1] < len(shape)]] = True
    return words_in(shape[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]).hashes


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of texts given as bytes, and a row of feature hashes for each; all 0 for words that are always outside."""
    words = words_in(data, offsets)
    telling = _counts(TELLING[data], words) > 0
    first, last = words.first[:-1], words.first[1:] - 1
    has = np.diff(words.first) > 0

    def beside(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the words before and after, 0 where a text has none."""
        before, after = np.roll(values, 1), np.roll(values, -1)
        before[first[has]] = 0
        after[last[has]] = 0
        return before, after

    left, right = beside(telling)
    near = telling | left | right
    core = trimmed(data, words)
    inside = np.zeros(len(data) + 1, np.int64)
    inside[core.start] += 1
    inside[core.end] -= 1
    shape = np.where(np.cumsum(inside)[:-1] > 0, SHAPE[data], ord(" ")).astype(np.uint8)
    exact, folded = _folded(shape, offsets, b"a"), _folded(shape, offsets, b"a9")
    at = lambda where: shape[np.clip(where, core.start, core.end - 1)].astype(np.uint64)
    pair = np.concatenate([(data[1:] == ord(":")) & (data[:-1] == ord(":")), [False]]) if len(data) else data
    colons = _counts(data == ord(":"), core)
    address = np.where((colons == 7) | (_counts(pair, core) > 0), 5, 1 + np.minimum(colons, 3)) * (_counts(~HEX[data], core) == 0)
    digits = np.minimum(_counts(DIGIT[data], core), 20)
    before, after = beside(folded)
    columns = [exact, folded, at(core.start) * np.uint64(256) + at(core.start + 1), at(core.end - 2) * np.uint64(256) + at(core.end - 1),
               digits, address, before, after]
    rows = np.stack([mixed(column.astype(np.uint64) ^ np.uint64((k + 1) << 56)) for k, column in enumerate(columns)], 1)
    return words, np.where(near[:, None], rows, np.uint64(0))


def scores(field: Field, features: np.ndarray) -> np.ndarray:
    """Each word's score for each label, the sum over its features."""
    score = np.zeros((len(features), field.emit.shape[1]))
    score[:, 1:] = NEVER
    near = np.flatnonzero(features.any(1))
    known = np.searchsorted(field.features, features[near]).clip(max=len(field.features) - 1)
    score[near] = field.emit[np.where(field.features[known] == features[near], known + 1, 0)].sum(1)
    return score


def decode(field: Field, score: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The best labels (Viterbi) of all texts' words; label 0 is "outside".

    Where "outside" leads by more than any two transitions can make up for, the
    best path passes through it. So texts fall apart there, and only the short
    chains between such words are searched, all of them side by side.
    """
    labels = np.zeros(len(score), np.int64)
    lead = score[:, 0] - score[:, 1:].max(1)
    doubtful = lead <= 2 * (field.move.max() - field.move.min())
    opens = doubtful.copy()
    opens[1:] &= ~doubtful[:-1]
    opens[first[:-1][first[:-1] < len(score)]] = doubtful[first[:-1][first[:-1] < len(score)]]
    start = np.flatnonzero(opens)
    if not len(start):
        return labels
    closes = np.concatenate([np.flatnonzero(~doubtful), first[1:], [len(score)]])
    closes.sort()
    length = closes[np.searchsorted(closes, start, "right")] - start
    start = start[np.argsort(-length, kind="stable")]
    length = -np.sort(-length)
    texts = np.concatenate([first[:-1], first[-1:]])
    edge = np.isin(start, texts)  # a text's first word has no word before it
    best = score[start] + np.where(edge[:, None], 0, field.move[0])
    back = []
    for step in range(1, int(length[0])):
        alive = int(np.searchsorted(-length, -step, "left"))  # chains longer than step
        paths = best[:alive, :, None] + field.move
        back.append(paths.argmax(1))
        best[:alive] = paths.max(1) + score[start[:alive] + step]
    end = start + length
    last = best + np.where(np.isin(end, texts)[:, None], 0, field.move[:, 0])
    label = last.argmax(1)
    labels[end - 1] = label
    for step in range(int(length[0]) - 1, 0, -1):
        alive = len(back[step - 1])
        label[:alive] = back[step - 1][np.arange(alive), label[:alive]]
        labels[start[:alive] + step - 1] = label[:alive]
    return labels


def train(texts: list[tuple[np.ndarray, np.ndarray]], n_labels: int, steps: int = 400, pull: float = 0.02) -> Field:
    """Fit to ``(features, labels)`` of a few texts by gradient ascent on the likelihood (Adam).

    Each text counts twice, once as if no word's exact shape were known, so that the other features learn to do without.
    """
    known = np.unique(np.concatenate([features.ravel() for features, _ in texts]))
    emit, move = np.zeros((len(known) + 1, n_labels)), np.zeros((n_labels, n_labels))
    longest = max(len(features) for features, _ in texts)
    texts = [*texts, *texts]
    number = np.zeros((len(texts), longest, texts[0][0].shape[1]), np.int64)
    outside = np.zeros((len(texts), longest), bool)
    truth = np.zeros((len(texts), longest), np.int64)
    here = np.zeros((len(texts), longest), bool)
    for row, (features, labels) in enumerate(texts):
        number[row, :len(labels)] = np.searchsorted(known, features) + 1
        outside[row, :len(labels)] = ~features.any(1)
        truth[row, :len(labels)], here[row, :len(labels)] = labels, True
    number[len(texts) // 2:, :, 0] = 0
    one = np.eye(n_labels)
    pairs = here[:, 1:]
    seen = np.einsum("ij,ija,ijb->ab", pairs, one[truth[:, :-1]], one[truth[:, 1:]])
    mean, spread = [np.zeros_like(emit), np.zeros_like(move)], [np.zeros_like(emit), np.zeros_like(move)]
    for step in range(1, steps + 1):
        score = emit[number].sum(2) * here[..., None]
        score[outside, 1:] = NEVER
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            came = np.logaddexp.reduce(ahead[:, t - 1, :, None] + move, 1)
            ahead[:, t] = np.where(pairs[:, t - 1, None], came + score[:, t], ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            goes = np.logaddexp.reduce(move + (score[:, t + 1] + behind[:, t + 1])[:, None], 2)
            behind[:, t] = np.where(pairs[:, t, None], goes, 0)
        total = np.logaddexp.reduce(ahead[:, -1], 1)
        share = np.exp(ahead + behind - total[:, None, None]) * here[..., None]
        both = np.exp(ahead[:, :-1, :, None] + move + (score + behind)[:, 1:, None] - total[:, None, None, None])
        slopes = [np.zeros_like(emit), seen - np.einsum("ij,ijab->ab", pairs, both) - pull * move]
        np.add.at(slopes[0], number[here], (one[truth] - share)[here][:, None])
        slopes[0] -= pull * emit
        for i, weights in enumerate((emit, move)):
            mean[i] = 0.9 * mean[i] + 0.1 * slopes[i]
            spread[i] = 0.99 * spread[i] + 0.01 * slopes[i] ** 2
            weights += 0.1 * mean[i] / (1 - 0.9 ** step) / (np.sqrt(spread[i] / (1 - 0.99 ** step)) + 1e-8)
    return Field(known, emit, move)
