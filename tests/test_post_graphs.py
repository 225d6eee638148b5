"""Reply depths and account influence against plain Python."""

import random

import numpy as np
import pytest

from moodgauge.operators import post_graphs
from moodgauge.operators.post_graphs import account_influence, reply_depths
from moodgauge.plans import feed_jobs
from moodgauge.sources.tables import read_table
from tests.helpers import clean

KEYWORDS = ["maga", "dictator", "impeach", "drain", "swamp", "comey"]


def plain_depths(parents):
    depths = dict.fromkeys([*parents, *parents.values()], 0)
    for post in parents:
        seen, at, steps = {post}, parents.get(post), 1
        while at is not None and at not in seen:
            depths[at] = max(depths[at], steps)
            seen.add(at)
            at, steps = parents.get(at), steps + 1
    return depths


def test_depths_with_long_chains_and_rings(spark):
    draw = random.Random(1)
    parents = {i: i - 1 for i in range(1, 40)} | {100: 100, 101: 100, 102: 101, 200: 201, 201: 200, 202: 200}
    parents |= {300 + i: 300 + (i + 1) % 11 for i in range(11)} | {i: draw.choice([304, 307, *range(320, i)]) for i in range(320, 350)}
    parents |= {i: draw.randrange(400, 460) for i in range(400, 450)}
    replies = spark.createDataFrame(list(parents.items()), "post_id long, parent_id long")
    got = [tuple(row) for row in reply_depths(replies).collect()]
    assert sorted(got) == sorted(plain_depths(parents).items())
    assert reply_depths(replies.limit(0)).collect() == []


def plain_influence(reposts):
    users = sorted({u for pair in reposts for u in pair})
    made = {u: sum(n for (a, _), n in reposts.items() if a == u) for u in users}
    matrix = np.eye(len(users))
    for i, a in enumerate(users):
        for j, b in enumerate(users):
            passed = reposts.get((b, a), 0) / made[b] if made[b] else 1 / len(users)
            matrix[i, j] -= 0.85 * passed
    return dict(zip(users, np.linalg.solve(matrix, np.full(len(users), 0.15 / len(users))), strict=True))


def test_influence_solves_its_equation(spark):
    reposts = {(1, 2): 3, (2, 1): 1, (3, 1): 2, (3, 4): 1, (5, 3): 4, (6, 1): 1, (2, 6): 1}
    rows = spark.createDataFrame([(a, b, n) for (a, b), n in reposts.items()], "user_id long, author_id long, reposts long")
    got = dict(account_influence(rows).collect())
    assert got == pytest.approx(plain_influence(reposts), rel=1e-3) and sum(got.values()) == pytest.approx(1)
    assert account_influence(rows.limit(0)).collect() == []


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_jobs_on_the_feed(spark, data_root, name):
    base = f"{data_root}/{name}"
    feed = read_table(spark, base, "feed_posts").select("post_id", "fetched_at", "user_id", "text", "reply_to_id", "repost_of_id")
    posts = {row.post_id: row for row in sorted(feed.collect(), key=lambda row: row.fetched_at)}
    found = {i: [k for k in KEYWORDS if k in clean(row.text or "")] for i, row in posts.items()}
    depths = plain_depths({i: row.reply_to_id for i, row in posts.items() if row.reply_to_id in posts})
    want = {}
    for k in KEYWORDS:
        deep = [depths.get(i, 0) for i in posts if k in found[i]]
        want[k] = (len(deep), sum(d > 0 for d in deep), max(deep), pytest.approx(sum(deep) / len(deep)))
    assert {row[0]: tuple(row[1:]) for row in feed_jobs.keyword_reply_depth(spark, base).collect()} == want

    reposts = {}
    for row in posts.values():
        if found.get(row.repost_of_id) and posts[row.repost_of_id].user_id != row.user_id:
            pair = row.user_id, posts[row.repost_of_id].user_id
            reposts[pair] = reposts.get(pair, 0) + 1
    got = feed_jobs.account_influence(spark, base).collect()
    received = {u: 0 for pair in reposts for u in pair}
    for (_, author), n in reposts.items():
        received[author] += n
    assert {row.user_id: row.reposts_received for row in got} == received
    assert sum(row.influence for row in got) == pytest.approx(1)


def test_influence_is_not_broadcast(spark, sf0001, monkeypatch):
    plans = []

    def noted(rows, name, store=post_graphs.stored):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return store(rows, name)

    monkeypatch.setattr(post_graphs, "stored", noted)
    monkeypatch.setattr(feed_jobs, "stored", noted)
    plans.append(feed_jobs.account_influence(spark, sf0001)._jdf.queryExecution().executedPlan().toString())
    assert len(plans) > 5 and not any("Broadcast" in plan for plan in plans)
