"""Misra-Gries summaries: error bound and merge against exact counts."""

import random
from collections import Counter

from moodgauge.operators.sketches import merge_summaries, misra_gries


def test_summary_bounds_and_merge(spark):
    # Made-up skewed item stream: a few heavy items over a long tail, in three parts.
    rng = random.Random(7)
    items = [f"h{int(rng.paretovariate(1.1))}" for _ in range(20000)]
    parts = [items[:5000], items[5000:12000], items[12000:]]
    k = 20
    summaries = None
    for part in parts:
        counts = spark.createDataFrame([("d", h, n) for h, n in Counter(part).items()], "day string, item string, n bigint")
        s = misra_gries(counts, ["day"], "item", "n", k)
        assert s.count() <= k
        summaries = s if summaries is None else summaries.unionByName(s)
    merged = {r.item: r.n for r in merge_summaries(summaries, ["day"], "item", "n", k).collect()}
    exact = Counter(items)
    total = len(items)
    assert len(merged) <= k
    for item, est in merged.items():
        assert 0 < est <= exact[item]
        assert exact[item] - est <= total / (k + 1)
    for item, n in exact.items():
        if n > total / (k + 1):
            assert item in merged
