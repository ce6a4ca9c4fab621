"""Ready-to-run jobs over a folder of Parquet tables; each takes ``(spark, folder)``.

``documents`` holds ``doc_id, text, lang, source``, ``labels`` marks some of them
as toxic, ``benchmark`` holds ``item_id, text`` and ``embeddings`` ``vec_id, embedding``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trawler.llm import lexical_search, licenses, mixing, multi_index, near_documents, near_vectors, packing, personal_data
from trawler.llm import periodic_runs, repeated_passages, token_counts, top_matches, toxicity
from trawler.session import read_table

# At most so many labelled documents train the toxicity lexicon; their ids reach every task.
TRAINING_ROWS = 50_000


def tokenizer(name: str, folder: str | None = None) -> str:
    """A tokenizer's definition, from ``folder`` or the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a curriculum over all sources takes, in training order."""
    mixed = mixing.mix(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    first = F.get("moments", F.lit(0))
    return (mixed.select("doc_id", "size", "source_size", "target", "taken", first.alias("first_moment"))
            .orderBy("first_moment", "doc_id"))


def near_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 75% of their five-word shingles."""
    return near_documents.group_near_documents(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of byte-level BPE tokens, and whether it exceeds a context of 1,024."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces in training sequences of 4,096 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and a digest of pattern matches, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    sure = F.filter("personal_data", lambda span: span["by_pattern"])
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(kind) for kind in personal_data.KINDS),
                        F.sha2(joined(sure), 256).alias("base_sha256"), joined("personal_data").alias("spans"))


def top_vector_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    return top_matches.top_matches(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document an earlier one already holds, and a digest of the rest."""
    cleaned = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses whose notices stand in a document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"), licenses.notices(spark))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return near_vectors.link_near_vectors(read_table(spark, folder, "embeddings"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: one in five, by a hash of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxicity_lexicon(spark: SparkSession, folder: str) -> toxicity.Lexicon:
    """A lexicon learned from at most ``TRAINING_ROWS`` labelled documents that aren't held out."""
    labels = (read_table(spark, folder, "labels").filter(~held_out() & F.col("toxic").isin(0, 1))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    texts = read_table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.fit(texts.join(F.broadcast(labels), "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity from 0 to 1 and its number of toxic passages."""
    scored = toxicity.score(read_table(spark, folder, "documents").select("doc_id", "text"), toxicity_lexicon(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
                         F.size("toxic_passages").alias("n_passages"))


def run_report(documents: DataFrame) -> DataFrame:
    """Each document's periodic runs: their number, the one with most repeats, and digests of all and of the collapsed text."""
    found = periodic_runs.find_periodic_runs(documents.select("doc_id", "text"))
    exponent = lambda run: run["length"].cast("double") / run["period"]
    most = F.array_max(F.transform("runs", lambda run: F.struct(
        exponent(run).alias("exponent"), (-run["start"]).alias("before"), (-run["period"]).alias("shorter"), run["length"].alias("length"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *(run[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    found = found.withColumn("most", most)
    length, period = F.col("most.length"), -F.col("most.shorter")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.before")).alias("start"),
                        length.alias("length"), period.alias("period"), F.expr("1000 * most.length div -most.shorter").alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best, by weighted terms."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the five nearest of all embeddings for every fiftieth one."""
    return multi_index.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
