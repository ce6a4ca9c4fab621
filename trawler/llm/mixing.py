"""Mixing sources to target weights along a curriculum.

Each source has a schedule: its weight in each of several equal phases of the
training run. A document's place among its source's words is turned into the
moment of the run at which the schedule has asked for that many words, by
inverting the schedule's integral. Sorting by that moment gives the training
order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawler.llm.running import with_running_sum
from trawler.session import new_work_dir, store

WORD = r"[^\x20\x09-\x0D]+"
WORD_AFTER_SPACE = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
# Weights by phase of the first, second and third source, and so on in turn. Their means are 1, 2 and 3.
PHASES = ((1.5, 1.0, 0.5), (2.0, 2.0, 2.0), (2.0, 3.0, 4.0))


def source_targets(documents: DataFrame, phases: tuple[tuple[float, ...], ...], most: int) -> DataFrame:
    """``source, source_size, target, phase_start, phase_share``: how many words the mix takes from each source.

    Sources in code point order (null last) take the schedules in turn and
    share the sum of all sizes by mean weight. No target exceeds ``most`` times
    its source's size; the others share the excess by weight.
    """
    means = F.array(*(F.lit(sum(weights) / len(weights)) for weights in phases))
    shares = F.array(*(F.array(*(F.lit(w / sum(weights)) for w in weights)) for weights in phases))
    starts = F.array(*(F.array(*(F.lit(sum(weights[:k]) / sum(weights)) for k in range(len(weights))))
                       for weights in phases))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(phases)
    sources = (documents.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("turn", turn)
               .select("source", "source_size", F.get(means, "turn").alias("weight"),
                       F.get(starts, "turn").alias("phase_start"), F.get(shares, "turn").alias("phase_share"),
                       (F.col("source_size") * most).alias("cap")))
    # In the order in which sources reach their caps, the words per weight left for this one and all later ones.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))
    weights = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    leveled = sources.withColumn("level", left / weights)
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everywhere))
    return leveled.select("source", "source_size", target.alias("target"), "phase_start", "phase_share")


def _moment(words: Column) -> Column:
    """The moment of the run (0 to 1) at which the source's schedule has asked for so many words."""
    part = words / F.col("target")
    done = F.zip_with("phase_start", "phase_share", lambda start, share: F.when(
        share > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (part - start) / share))).otherwise(
        (part >= start).cast("double")))
    return F.aggregate(done, F.lit(0.0), lambda total, x: total + x) / F.size("phase_start")


def mix(documents: DataFrame, phases: tuple[tuple[float, ...], ...] = PHASES, most: int = 3) -> DataFrame:
    """``documents`` with ``size, source_size, target, taken, moments``.

    ``size`` is the text's number of words. Each source gives words up to its
    ``target``, in an order that a hash of the row fixes, so reruns agree. If
    that is more than the source holds, it starts again, ``most`` times at most.
    ``taken`` counts the words taken from this document, repeats included; the
    document at which the target is reached is cut. ``moments`` has the place of
    each copy in the training run, from 0 to 1.

    A null source is a source of its own. Documents without words, or with a
    null text, are never taken. Repeated rows are documents of their own.
    Columns of ``documents`` with the names above are replaced.
    """
    own = ["size", "source_size", "target", "taken", "moments"]
    kept = [c for c in documents.columns if c not in own]
    sized = documents.select(*kept, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    # Stored, so that its small size is known and it reaches every task whole.
    targets = store(source_targets(sized, phases, most), new_work_dir(documents.sparkSession, "targets"))
    targets = targets.withColumnRenamed("source", "_source")
    placed = with_running_sum(sized, "source", "size", ["doc_id", "size"], "_before")
    joined = placed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    passes = F.sequence(F.lit(0), F.lit(most - 1))
    begin = lambda k: F.col("_before") + k * F.col("source_size")
    parts = F.transform(passes, lambda k: F.greatest(
        F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - begin(k))))
    moments = F.transform(F.filter(passes, lambda k: (F.col("size") > 0) & (begin(k) < F.round("target"))),
                          lambda k: _moment(begin(k)))
    return joined.select(*kept, "size", "source_size", "target",
                         F.aggregate(parts, F.lit(0).cast("long"), lambda total, x: total + x).alias("taken"),
                         moments.alias("moments"))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """The copies that ``mix`` takes, one row each, sorted by their moment; ``text`` holds the words taken.

    Only the last copy of a document at which its source's target was reached is cut.
    """
    columns = [c for c in mixed.columns if c not in ("size", "source_size", "target", "taken", "moments")]
    copies = mixed.select(*columns, "size", "taken", F.posexplode("moments").alias("_copy", "_moment"))
    words = F.least(F.col("size"), F.col("taken") - F.col("_copy") * F.col("size"))
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD_AFTER_SPACE), F.lit(0)), F.lit(1), words.cast("int")), "")
    text = F.when(words < F.col("size"), cut).otherwise(F.col("text"))
    return (copies.withColumn("text", text).repartitionByRange("_moment", "doc_id")
            .sortWithinPartitions("_moment", "doc_id").select(*columns))
