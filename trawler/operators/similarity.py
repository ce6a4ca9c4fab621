"""Near-duplicate names: pairs within a group whose bigram sets overlap a lot.

Similarity is the Jaccard index of the sets of adjacent-character pairs.
Candidates come from prefix filtering (the All-Pairs method): tokens are
ordered from rarest to most common, and two sets with Jaccard >= t must share
a token among the first ``|s| - ceil(t * |s|) + 1`` tokens of each. Only
records sharing such a rare token in the same group meet, sets whose sizes
cannot reach ``t`` are pruned, and every candidate's exact similarity is
computed before it is kept. The result is exact: no qualifying pair is
missed and none below the threshold is returned.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trawler.functions.text import bigram_set


def jaccard(a, b) -> F.Column:
    return (F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))).cast("double")


def similar_pairs(records: DataFrame, id_col: str, group_col: str, text_col: str,
                  threshold: float = 0.8) -> DataFrame:
    """``id_a, id_b, similarity`` for records of the same group with similarity >= threshold.

    ``id_a < id_b``; each pair appears once.
    """
    recs = records.select(F.col(id_col).alias("id"), F.col(group_col).alias("grp"),
                          bigram_set(F.col(text_col)).alias("toks"))
    recs = recs.withColumn("n_toks", F.size("toks"))
    tokens = recs.select("id", "grp", "n_toks", F.explode("toks").alias("tok"))
    freq = tokens.groupBy("tok").agg(F.count(F.lit(1)).alias("freq"))
    prefix_len = (F.col("n_toks") - F.ceil(F.col("n_toks") * F.lit(threshold) - F.lit(1e-9)) + 1)
    ranked = (tokens.join(freq, "tok")
              .withColumn("pos", F.row_number().over(Window.partitionBy("id").orderBy("freq", "tok")))
              .filter(F.col("pos") <= prefix_len)
              .select("id", "grp", "n_toks", "tok"))
    a = ranked.alias("a")
    b = ranked.alias("b")
    cands = (a.join(b, (F.col("a.grp") == F.col("b.grp")) & (F.col("a.tok") == F.col("b.tok"))
                    & (F.col("a.id") < F.col("b.id"))
                    & (F.col("b.n_toks") >= F.col("a.n_toks") * F.lit(threshold))
                    & (F.col("a.n_toks") >= F.col("b.n_toks") * F.lit(threshold)))
             .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"))
             .distinct())
    ta = recs.select(F.col("id").alias("id_a"), F.col("toks").alias("toks_a"))
    tb = recs.select(F.col("id").alias("id_b"), F.col("toks").alias("toks_b"))
    return (cands.join(ta, "id_a").join(tb, "id_b")
            .select("id_a", "id_b", jaccard(F.col("toks_a"), F.col("toks_b")).alias("similarity"))
            .filter(F.col("similarity") >= F.lit(threshold - 1e-12)))


def min_prefix_overlap(n: int, threshold: float) -> int:
    """Prefix length used for a set of ``n`` tokens (exposed for tests)."""
    return n - int(math.ceil(n * threshold - 1e-9)) + 1
