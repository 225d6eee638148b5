"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.llm.shared import running_total, uniform
from moodgauge.session import stored

# Weights that sources take in turn, in order of their names.
WEIGHTS = (3.0, 1.0, 2.0)
# What the whole mix takes, and what it takes of any source at most, in times of what is there.
BUDGET = 1.5
MOST = 2.0
WORD = r"[^\x20\x09-\x0D]+"


def mix_counts(
    documents: DataFrame, quality: DataFrame | None = None, weights: tuple[float, ...] = WEIGHTS,
    budget: float = BUDGET, most: float = MOST,
) -> DataFrame:
    """How often the mix takes each document so that every source comes near its target of words.

    Returns ``row`` (a number per row), ``doc_id``, ``source``, ``size`` (words
    of the text), ``source_size``, ``target`` and ``copies``, for every row of
    ``documents`` (``doc_id``, ``text``, ``source``; other columns are ignored).
    Sources share ``budget`` times all words by weight.  No target exceeds
    ``most`` times its source; what is over goes to the others by weight.

    Complete epochs of a source come first.  What is then left of its target is
    drawn: each document gets an exponential key scaled by its weight in
    ``quality`` (``doc_id``, ``weight``; above 0, the largest of repeated rows,
    else 1), and documents are taken in order of their keys until their words
    reach the rest.  Documents are taken whole, so a
    source misses its target by half a document at most.  The keys come from
    hashes of doc_id and text, so reruns agree.  A null text has no words; null
    is a source of its own, ordered last.
    """
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "source",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("queue"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        uniform("doc_id", "text").alias("draw"),
    )
    weight = F.lit(1.0)
    if quality is not None:
        best = quality.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("weight").cast("double")).alias("weight"))
        rows, weight = rows.join(best, "doc_id", "left"), F.coalesce("weight", F.lit(1.0))
    # The largest of u ** (1 / weight) comes first: the order of exponential keys -ln(u) / weight.
    rows = stored(rows.select("row", "doc_id", "source", "queue", "size", (1 - F.pow("draw", 1 / weight)).alias("place")), "sizes")
    targets = stored(source_targets(rows, weights, budget, most), "targets")
    ranked = running_total(rows, "queue", "place", "size", ["doc_id", "row"]).join(targets, "queue")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    drawn = (F.col("before") + F.col("size") / 2 < rest).cast("long")
    return ranked.select("row", "doc_id", "source", "size", "source_size", "target", (epochs + drawn).alias("copies"))


def source_targets(rows: DataFrame, weights: tuple[float, ...], budget: float, most: float) -> DataFrame:
    """``source_size`` and ``target`` of each ``queue``.

    One task orders the sources, a row each.  With the sources sorted by how
    soon a rising water level of words per weight fills them up, the first
    that holds the level that is left for it and those after it gives the level.
    """
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    sources = (
        rows.groupBy("queue", "source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .withColumn("full", F.col("source_size") * most)
        .withColumn("budget", F.sum("source_size").over(everything) * budget)
    )
    by_level = Window.orderBy(F.col("full") / F.col("weight"), "queue")
    filled = F.coalesce(F.sum("full").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("budget") - filled) / open_weight
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("full"), F.col("level"))).over(everything))
        .select("queue", "source_size", F.least("full", F.coalesce(F.col("level") * F.col("weight"), "full")).alias("target"))
    )
