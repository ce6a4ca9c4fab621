"""From raw documents to packed training sequences.

``STAGES`` run in order. Each takes ``(spark, docs, folder)`` and works on all
that the one before it kept; every result is written as Parquet and read again,
so a lost executor costs at most one stage. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trawler.llm import mixing, near_documents, packing, personal_data, queries, toxicity
from trawler.session import new_work_dir, read_table, store


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic; ``labels`` in ``folder`` trains the lexicon."""
    rows = docs.select(F.struct("*").alias("row"), "text")  # the rows' own columns can't clash with the score's
    return toxicity.score(rows, queries.toxicity_lexicon(spark, folder)).filter("toxicity < 0.5").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies. Rows are told apart by id and text; repeated rows count once."""
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    groups = near_documents.group_near_documents(rows.select(F.col("key").alias("doc_id"), "row.text"))
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    same = Window.partitionBy("key").orderBy("key")
    return (rows.join(store(kept, new_work_dir(spark, "kept-documents")), "key")
            .withColumn("copy", F.row_number().over(same)).filter("copy = 1").select("row.*"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.mask_personal_data(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        masked = masked.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(kind))
    return masked


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, as often as it takes them, in training order."""
    return mixing.in_training_order(mixing.mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in training sequences of 4,096 tokens."""
    return packing.pack(docs, queries.tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs, work = read_table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, folder), f"{work}/{number}")
    return docs
