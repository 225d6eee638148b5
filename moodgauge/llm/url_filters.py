"""Dated block lists for URLs, joined with captures as of their fetch time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.session import stored


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into the intervals in which they hold.

    ``entries`` has ``list``, ``rule`` (a domain, or a domain and the start of
    a path such as ``example.org/shop``), ``at`` (time) and ``listed`` (true:
    put on the list, false: taken off).  Returns ``list``, ``rule``, ``since``
    and ``until`` (null: still on the list).  Of entries of a rule at the same
    time, taking off counts.  Entries that change nothing, and those with a
    null, are ignored.
    """
    events = entries.na.drop(subset=["list", "rule", "at", "listed"]).groupBy(
        "list", F.lower(F.rtrim("rule", F.lit("/"))).alias("rule"), "at").agg(F.min("listed").alias("listed"))
    by_time = Window.partitionBy("list", "rule").orderBy("at")
    changes = events.withColumn("was", F.coalesce(F.lag("listed").over(by_time), F.lit(False))).where("listed <> was")
    return (
        changes.withColumn("until", F.lead("at").over(by_time)).where("listed")
        .select("list", "rule", F.col("at").alias("since"), "until")
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture by the list entries that held when it was fetched.

    Returns ``page_id``, ``fetched_at``, ``blocked``, ``lists`` (names of the
    lists that block it, sorted) and ``rule`` (the longest rule that does, the
    first in order of text on a tie) for every row of ``captures`` (``page_id``, ``url``,
    ``fetched_at``; other columns are ignored).  An entry holds from its
    ``since`` on and until just before its ``until``.  A domain covers its
    subdomains, a path start covers whole path segments.  A capture without
    URL or fetch time is never blocked.  Repeated rows give repeated results.
    """
    rows = stored(
        captures.select(F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("long"), "url",
                        F.col("fetched_at").cast("timestamp")),
        "captures",
    )
    # Each rule that could cover the URL is looked up by equality; only narrow rows are shuffled.
    asked = rows.where("url is not null and fetched_at is not null").select(
        "row", "fetched_at", F.explode(possible_rules("url")).alias("rule")
    )
    holds = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    intervals = stored(validity_intervals(entries), "list-intervals")
    found = (
        asked.join(intervals, "rule").where(holds).groupBy("row")
        .agg(F.array_sort(F.collect_set("list")).alias("lists"),
             F.min(F.struct((-F.char_length("rule")).alias("short"), "rule"))["rule"].alias("rule"))
    )
    return rows.join(found, "row", "left").select(
        "page_id", "fetched_at", F.col("rule").isNotNull().alias("blocked"),
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"), "rule",
    )


def possible_rules(url: str) -> Column:
    """All rules that would cover a URL: each parent domain of its host, alone and with each start of its path."""
    bare = F.regexp_replace(F.lower(F.btrim(url)), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_replace(F.substring_index(bare, "/", 1), r"^.*@|:\d*$|\.$", "")
    labels = F.split(host, r"\.")
    segments = F.filter(F.split(bare, "/"), lambda part, i: (i == 0) | (part != ""))
    domains = F.transform(
        F.sequence(F.lit(1), F.array_size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.array_size(labels)), "."),
    )
    paths = F.transform(
        F.sequence(F.lit(1), F.array_size(segments)),
        lambda n: F.array_join(F.concat(F.array(F.lit("")), F.slice(segments, 2, n - 1)), "/"),
    )
    return F.array_distinct(F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: F.concat(d, p)))))
