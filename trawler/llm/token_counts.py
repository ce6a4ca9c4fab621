"""Token counts of whole texts, without merging the words that are one token.

Most words of a text are whole entries of the vocabulary. Which vocabulary
strings encode alone as exactly one token is proved once, before the job, by
encoding each of them. Counting then looks pre-tokens up in that list; only
the rest goes through the tokenizer's merges, once per distinct pre-token.
Counts equal the tokenizer library's on every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trawler.llm.pretokens import BYTE_LEVEL, PerPretoken, can_split, special_strings


def whole_tokens(tokenizer: Tokenizer) -> tuple[str, ...]:
    """The vocabulary's strings that encode alone as one token."""
    strings = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return tuple(text for text, got in zip(strings, encoded, strict=True) if len(got.ids) == 1)


@cache
def token_counter(tokenizer_json: str, whole: tuple[str, ...]) -> Callable[[str], int]:
    """A function that counts a text's tokens, for byte-level BPE; a process keeps it for its later tasks."""
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def merged(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    cost = PerPretoken(merged, dict.fromkeys(whole, 1))
    specials = special_strings(tokenizer)

    def count(text: str) -> int:
        if any(s in text for s in specials) or not can_split(text):
            return merged(text)
        return sum(map(cost.__getitem__, BYTE_LEVEL.findall(text)))

    return count


def count_tokens(documents: DataFrame, tokenizer_json: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit``, one row for each row of ``documents``.

    ``tokenizer_json`` is a byte-level BPE tokenizer's definition (the text of
    its .json file), so executors need no file. No begin, end or other special
    tokens are added; special strings inside a text count as one token. A null
    text counts as empty: no bytes and no tokens. Repeated rows and rows
    without an id are counted like all others; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(
        (tokenizer_json, whole_tokens(Tokenizer.from_str(tokenizer_json))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = token_counter(*shared.value)
        for batch in batches:
            counts = [tokens_of(text.as_py() or "") for text in batch.column("text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"),
                                   "n_tokens": pa.array(counts, pa.int64())})

    sized = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                             F.col("text").cast("string").alias("text"))
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return sized.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)
