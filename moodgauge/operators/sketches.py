"""Mergeable frequent-item summaries (Misra-Gries) as DataFrame operations.

A summary keeps at most ``k`` counters per group.  From exact counts it is
built by subtracting the (k+1)-th largest count of the group and keeping the
positive remainders; two summaries merge by adding counters and summarizing
again.  Every estimate is an underestimate by at most N / (k + 1), where N is
the group's total, and every item above that share keeps a counter.  All
steps are bounded per group: the ranking keeps at most k + 1 rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.operators.topk import top_k_per_group


def misra_gries(counts: DataFrame, group_cols: Sequence[str], item_col: str, count_col: str, k: int) -> DataFrame:
    """Reduce ``counts`` (one row per group and item) to a summary of at most ``k`` items per group."""
    order = [F.col(count_col).desc(), F.col(item_col).asc()]
    ranked = top_k_per_group(counts, group_cols, order, k + 1, spread_col=item_col, rank_col="_mg_rank")
    cut = F.max(F.when(F.col("_mg_rank") == k + 1, F.col(count_col))).over(Window.partitionBy(*group_cols))
    return (
        ranked.withColumn("_mg_cut", F.coalesce(cut, F.lit(0)))
        .where(F.col("_mg_rank") <= k)
        .withColumn(count_col, F.col(count_col) - F.col("_mg_cut"))
        .where(F.col(count_col) > 0)
        .drop("_mg_rank", "_mg_cut")
    )


def merge_summaries(summaries: DataFrame, group_cols: Sequence[str], item_col: str, count_col: str, k: int) -> DataFrame:
    """Merge stacked summaries of the same groups into one summary per group."""
    added = summaries.groupBy(*group_cols, item_col).agg(F.sum(count_col).cast("bigint").alias(count_col))
    return misra_gries(added, group_cols, item_col, count_col, k)
