"""Exact top-k per group that stays balanced when one group is huge.

A plain ``row_number()`` window over ``partitionBy(group)`` sends a whole group
to one task.  Here candidates are first ranked inside ``buckets`` hash buckets
of the group (any global top-k row is top-k in its bucket), then the at most
``k x buckets`` survivors per group are ranked once more.  The order must be a
total order (end it with a unique tie-breaker) for the result to be exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread_col: str,
    buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, with a 1-based rank.

    ``spread_col`` distributes a group's rows over ``buckets`` for the first
    pass; it should have many distinct values (e.g. the tie-breaker).
    """
    bucket = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(buckets))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    survivors = (
        df.withColumn("_bucket", bucket)
        .withColumn("_local_rank", F.row_number().over(local))
        .where(F.col("_local_rank") <= k)
        .drop("_local_rank", "_bucket")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
