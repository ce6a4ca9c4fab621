"""Splitting texts into a tokenizer's pre-tokens with Python's fast ``re``.

``re`` has no Unicode categories, and later Unicode versions assign new
letters. So a text is split here only when all its characters were assigned in
Unicode 3.2 and fall in the same class (letter, number, space or other) either
way. All other texts are left to the tokenizer library, which is slower.
"""

from __future__ import annotations

import re
from functools import cache
from unicodedata import ucd_3_2_0

import regex
from tokenizers import Tokenizer

SUFFIXES = "'s|'t|'re|'ve|'m|'ll|'d"
OTHER = r"(?:[^\s\w]|_)+"
# Pre-tokens of byte-level BPE: a word, number or sign run with the space before it, or white space.
BYTE_LEVEL = re.compile(rf"{SUFFIXES}| ?[^\W\d_]+| ?\d+| ?{OTHER}|\s+(?!\S)|\s+")
# Pre-tokens of BPE with word ends: words, single digits and sign runs; white space is dropped.
WORD_END = re.compile(rf"{SUFFIXES}|[^\W\d_]+|\d|{OTHER}")


@cache
def _same_class(char: str) -> bool:
    ours = [bool(re.match(kind, char)) for kind in (r"[^\W\d_]", r"\d", r"\s")]
    theirs = [bool(regex.match(kind, char)) for kind in (r"\p{L}", r"\p{N}", r"\s")]
    return ours == theirs and ucd_3_2_0.category(char) != "Cn"


def can_split(text: str) -> bool:
    """Whether the patterns above split this text as the tokenizer library does."""
    return all(map(_same_class, set(text)))


class PerPretoken(dict):
    """What ``of`` gives for each pre-token, kept for later texts up to ``most`` entries."""

    def __init__(self, of, known=(), most: int = 500_000):
        super().__init__(known)
        self.of, self.known, self.most = of, known, most

    def __missing__(self, pretoken: str):
        if len(self) >= self.most:
            self.clear()
            self.update(self.known)
        value = self[pretoken] = self.of(pretoken)
        return value


def special_strings(tokenizer: Tokenizer) -> list[str]:
    """Strings that the tokenizer takes for one token wherever they stand in a text."""
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]
