"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``(node, component)``.

    ``links`` has integer columns ``a`` and ``b``; direction, repeats, loops
    and nulls don't matter.  Nodes without a link to another node give no row.
    Every round hangs each node's larger neighbours, then its smaller ones, on
    the smallest node around it, until every component is a star.  A round's
    links are stored in the shared checkpoint folder; nothing is collected but
    a count and a checksum, and joins, also those with the result, are no
    broadcasts, as a small file can hold many links.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while (now := _state(links)) != before:
        before = now
        upward = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        links, _ = _hang(links.union(upward), upward)
        links, least = _hang(links, links)
        links = stored(links.union(least).where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).hint("merge")


def _hang(around: DataFrame, moved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Link every ``b`` of ``moved`` to the smallest node around its ``a``; also give each a's smallest node."""
    least = stored(around.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("b")), "least").hint("merge")
    hung = moved.join(least.withColumnRenamed("b", "least"), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return stored(hung.where("a <> b").distinct(), "links"), least


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
