"""Measures over the graphs that posts form: reply chains and reposts between accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.session import stored

DAMPING = 0.85
# Most by which an influence may differ from the exact one, as a share of it.
INFLUENCE_ERROR = 0.0005


def reply_depths(replies: DataFrame) -> DataFrame:
    """``post_id, depth`` of every post in ``replies`` (``post_id, parent_id``; one row per reply).

    A post's depth is the number of steps from the farthest other post whose
    chain of parents reaches it.  Each round doubles the steps that are looked
    back, so a chain of n replies takes about log2(n) rounds.  Chains may run in a ring:
    once the posts that are reached no longer get fewer, only rings are left.
    """
    parents = (
        replies.select("post_id", F.col("parent_id").alias("up"))
        .union(replies.select("parent_id", F.lit(None).cast("long")))
        .groupBy("post_id").agg(F.max("up").alias("up"))
    )
    first = posts = stored(parents.withColumn("depth", F.lit(0).cast("long")), "reply-chains")
    steps, before = 1, None
    while True:
        reached = stored(
            posts.where("up is not null").groupBy(F.col("up").alias("id")).agg((F.max("depth") + steps).alias("reach")), "reached-posts"
        )
        count = reached.count()
        if count in (0, before):
            break
        above = posts.select(F.col("post_id").alias("above"), F.col("up").alias("next"))
        posts = stored(
            posts.join(reached, posts.post_id == reached.id, "left").join(above, posts.up == above.above, "left")
            .select("post_id", F.col("next").alias("up"), F.greatest("depth", "reach").alias("depth")),
            "reply-chains",
        )
        steps, before = steps * 2, count
    if not count:
        return posts.select("post_id", "depth")
    ring = reached.select(F.col("id").alias("post_id"))
    beside = posts.join(ring, "post_id", "left_anti").select("post_id", "depth")
    under = beside.join(first.select("post_id", "up"), "post_id").groupBy("up").agg((F.max("depth") + 1).alias("reach"))
    links = first.join(ring, "post_id", "left_semi").select("post_id", "up")
    reach = links.join(under.withColumnRenamed("up", "post_id"), "post_id", "left").select(
        "post_id", "up", F.coalesce("reach", F.lit(0)).alias("reach")
    )
    return beside.union(_ring_depths(stored(reach, "rings")))


def _ring_depths(posts: DataFrame) -> DataFrame:
    """Depths of posts in rings, given each one's next post ``up`` and the ``reach`` of the chains beside the ring."""
    sizes = _ring_sizes(posts.select("post_id", "up"))
    posts, steps, found = stored(posts.join(sizes, "post_id"), "rings"), 1, []
    # ``reach`` covers the last ``steps`` posts of the ring; two such stretches cover any ring of up to twice that size.
    while not posts.isEmpty():
        ahead = posts.select(F.col("post_id").alias("ahead"), F.col("up").alias("next"), F.col("reach").alias("ahead_reach"))
        pairs = stored(posts.join(ahead, posts.up == ahead.ahead), "rings")
        found.append(pairs.where(F.col("size") < 2 * steps).select(
            "post_id", F.greatest("reach", F.col("size") - steps + F.col("ahead_reach")).alias("depth")
        ))
        larger = pairs.where(F.col("size") >= 2 * steps)
        behind = larger.select(F.col("ahead").alias("post_id"), (F.col("reach") + steps).alias("behind_reach"))
        posts = stored(
            larger.select("post_id", F.col("next").alias("up"), "reach", "size").join(behind, "post_id")
            .select("post_id", "up", F.greatest("reach", "behind_reach").alias("reach"), "size"),
            "rings",
        )
        steps *= 2
    return reduce(DataFrame.union, found)


def _ring_sizes(links: DataFrame) -> DataFrame:
    """``post_id, size``: each ring is named by its smallest post, which doubling steps find."""
    posts, changed = links.withColumn("least", F.col("post_id")), True
    while changed:
        ahead = posts.select(F.col("post_id").alias("ahead"), F.col("up").alias("next"), F.col("least").alias("other"))
        joined = stored(posts.join(ahead, posts.up == ahead.ahead), "ring-names")
        changed = not joined.where("other < least").isEmpty()
        posts = joined.select("post_id", F.col("next").alias("up"), F.least("least", "other").alias("least"))
    return posts.join(posts.groupBy("least").agg(F.count("*").alias("size")), "least").select("post_id", "size")


def account_influence(reposts: DataFrame, damping: float = DAMPING, error: float = INFLUENCE_ERROR) -> DataFrame:
    """``user_id, influence`` of all accounts in ``reposts`` (``user_id, author_id, reposts``; one row per pair).

    Accounts pass ``damping`` of their influence on to those they repost, in
    proportion to the reposts; the rest, and all that accounts without reposts
    hold, is shared evenly.  Influences sum to 1.  As even shares only scale
    the result, it is the sum of what one unit per account passes on in 0, 1,
    2, ... steps.  Steps end when all later ones together add less than ``error``.
    Joins are no broadcasts, which would pass through the driver in every step.
    """
    made = reposts.groupBy("user_id").agg(F.sum("reposts").alias("made")).hint("merge")
    shares = stored(
        reposts.join(made, "user_id").select("user_id", "author_id", (F.col("reposts") * damping / F.col("made")).alias("share")),
        "repost-shares",
    ).hint("merge")
    accounts = shares.select(F.explode(F.array("user_id", "author_id")).alias("user_id")).distinct()
    passed = [stored(accounts.withColumn("gain", F.lit(1.0)), "influence")]
    while (passed[-1].agg(F.sum("gain")).first()[0] or 0.0) * damping / (1 - damping) > error:
        gains = shares.join(passed[-1], "user_id").groupBy(F.col("author_id").alias("user_id"))
        passed.append(stored(gains.agg(F.sum(F.col("share") * F.col("gain")).alias("gain")), "influence"))
    gained = stored(reduce(DataFrame.union, passed).groupBy("user_id").agg(F.sum("gain").alias("gain")), "influence")
    total = gained.agg(F.sum("gain")).first()[0]
    return gained.select("user_id", (F.col("gain") / F.lit(total)).alias("influence"))
