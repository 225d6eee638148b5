"""Feed jobs checked against pandas brute force over the real and odd tables."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from moodgauge.plans import feed_jobs
from moodgauge.sources.feed import latest_post_versions
from moodgauge.sources.tables import read_table
from tests.helpers import clean

KEYWORDS = ["maga", "dictator", "impeach", "drain", "swamp", "comey"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def latest_pd(spark, base):
    feed = read_table(spark, base, "feed_posts").toPandas()
    feed = feed.sort_values(["post_id", "fetched_at"]).groupby("post_id", dropna=False).tail(1)
    feed["kws"] = feed["text"].map(lambda t: [k for k in KEYWORDS if t is not None and k in clean(t)])
    return feed


def test_latest_versions(spark, base, latest_pd):
    got = latest_post_versions(read_table(spark, base, "feed_posts")).select("post_id", "fetched_at", "like_count").toPandas()
    assert len(got) == len(latest_pd)
    merged = got.merge(latest_pd[["post_id", "fetched_at", "like_count"]], on="post_id", suffixes=("", "_want"))
    assert (merged.fetched_at == merged.fetched_at_want).all()
    assert (merged.like_count == merged.like_count_want).all()


def test_top_accounts(spark, base, latest_pd):
    rows = latest_pd.explode("kws").dropna(subset=["kws"])
    counts = rows.groupby(["kws", "user_id"]).size().reset_index(name="posts")
    got = feed_jobs.top_accounts_per_keyword(spark, base).collect()
    for k in KEYWORDS:
        want = counts[counts.kws == k].sort_values(["posts", "user_id"], ascending=[False, True]).head(5)
        mine = sorted([r for r in got if r.keyword == k], key=lambda r: r["rank"])
        assert [(r.user_id, r.posts) for r in mine] == list(zip(want.user_id, want.posts))


def test_top_hashtags(spark, base, latest_pd):
    rows = latest_pd.explode("kws").dropna(subset=["kws"]).copy()
    rows["tags"] = rows["hashtags"].map(lambda h: sorted({x.lower() for x in h if x is not None}) if h is not None else [])
    rows = rows.explode("tags").dropna(subset=["tags"])
    counts = rows.groupby(["kws", "tags"]).size().reset_index(name="posts")
    got = feed_jobs.top_hashtags_per_keyword(spark, base).collect()
    for k in KEYWORDS:
        want = counts[counts.kws == k].sort_values(["posts", "tags"], ascending=[False, True]).head(10)
        mine = sorted([r for r in got if r.keyword == k], key=lambda r: r["rank"])
        assert [(r.hashtag, r.posts) for r in mine] == list(zip(want.tags, want.posts))


def test_most_reposted(spark, base, latest_pd):
    reposts = latest_pd.dropna(subset=["repost_of_id"]).groupby("repost_of_id").size()
    cands = latest_pd[latest_pd.kws.map(len) > 0].copy()
    cands["reposts"] = cands.post_id.map(reposts).fillna(0).astype(int)
    cands = cands[cands.reposts >= 1].sort_values(["reposts", "post_id"], ascending=[False, True]).head(20)
    got = sorted(feed_jobs.most_reposted_posts(spark, base).collect(), key=lambda r: r["rank"])
    assert [(r.post_id, r.reposts, r.keywords) for r in got] == [
        (p, n, sorted(k)) for p, n, k in zip(cands.post_id, cands.reposts, cands.kws)
    ]


def test_repost_share_and_language_mix(spark, base, latest_pd):
    rows = latest_pd.explode("kws").dropna(subset=["kws"])
    want = rows.groupby("kws").agg(posts=("post_id", "size"), reposts=("repost_of_id", "count"))
    got = {r.keyword: (r.posts, r.reposts) for r in feed_jobs.repost_share_per_keyword(spark, base).collect()}
    assert got == {k: (int(v.posts), int(v.reposts)) for k, v in want.iterrows()}
    feed = read_table(spark, base, "feed_posts").toPandas()
    feed["kws"] = feed["text"].map(lambda t: [k for k in KEYWORDS if t is not None and k in clean(t)])
    mix = feed.explode("kws").dropna(subset=["kws"]).fillna({"lang": "<null>"}).groupby(["kws", "lang"]).size()
    got_mix = {(r.keyword, r.lang if r.lang is not None else "<null>"): r.posts for r in feed_jobs.keyword_language_mix(spark, base).collect()}
    assert got_mix == {k: int(v) for k, v in mix.items()}


def test_cap_keeps_earliest(spark, base):
    capped = feed_jobs.cap_posts_per_cycle(spark, base, cap=25).toPandas()
    feed = read_table(spark, base, "feed_posts").toPandas()
    feed["cycle"] = feed.created_at.map(lambda t: int(t.timestamp()) // 120)
    feed = feed.sort_values(["cycle", "created_at", "post_id", "fetched_at"])
    feed["rank"] = feed.groupby("cycle").cumcount() + 1
    want = feed[feed["rank"] <= 25]
    assert len(capped) == len(want)
    got = sorted(zip(capped.cycle_start.map(lambda t: int(pd.Timestamp(t).timestamp()) // 120), capped["rank"], capped.post_id))
    assert got == sorted(zip(want.cycle, want["rank"], want.post_id))


def test_reply_sentiment_counts(spark, base, latest_pd):
    parents = latest_pd[latest_pd.kws.map(len) > 0][["post_id", "kws"]]
    replies = latest_pd.dropna(subset=["reply_to_id"])[["post_id", "reply_to_id"]]
    joined = replies.merge(parents, left_on="reply_to_id", right_on="post_id", suffixes=("", "_p")).explode("kws")
    want = joined.groupby("kws").size().to_dict()
    got = {r.keyword: r.replies for r in feed_jobs.reply_sentiment_by_parent_keyword(spark, base).collect()}
    assert got == want


def test_scored_feed_and_country(spark, base, latest_pd):
    scored = feed_jobs.score_feed_posts_frozen(spark, base)
    assert scored.count() == int(latest_pd.kws.map(len).sum())
    assert scored.where(~F.col("prediction").isin(0.0, 1.0)).count() == 0
    by_country = feed_jobs.sentiment_by_country(spark, base).agg(F.sum("posts")).first()[0]
    assert by_country == scored.count()


def test_cap_with_massive_copies(spark):
    import datetime as dt

    from moodgauge.operators.relay import cap_per_cycle, with_cycle

    # Made-up feed rows: one post copied 500 times inside a busy cycle, plus
    # distinct posts before and after it and a second, quiet cycle.
    t0 = dt.datetime(2026, 5, 4, 0, 0, 10)
    rows = [(1, t0, t0)] * 500
    rows += [(10 + i, t0 - dt.timedelta(seconds=5), t0) for i in range(7)]
    rows += [(100 + i, t0 + dt.timedelta(seconds=i + 1), t0) for i in range(40)]
    rows += [(900, t0 + dt.timedelta(minutes=5), t0)]
    df = with_cycle(spark.createDataFrame(rows, "post_id bigint, created_at timestamp, fetched_at timestamp"))
    got = sorted((r.cycle_start, r["rank"], r.post_id) for r in cap_per_cycle(df, 25).collect())
    busy = sorted(rows[:547], key=lambda r: (r[1], r[0], r[2]))[:25]
    want = sorted([(dt.datetime(2026, 5, 4, 0, 0), i + 1, r[0]) for i, r in enumerate(busy)] + [(dt.datetime(2026, 5, 4, 0, 4), 1, 900)])
    assert got == want


def test_sentiment_by_source_adds_up(spark, base):
    by_source = feed_jobs.keyword_sentiment_by_source(spark, base)
    scored = feed_jobs.score_feed_posts_frozen(spark, base)
    got = {r.keyword: (r.p, r.q) for r in by_source.groupBy("keyword").agg(F.sum("posts").alias("p"), F.sum("positive").alias("q")).collect()}
    want = {
        r.keyword: (r.p, r.q)
        for r in scored.groupBy("keyword").agg(F.count("*").alias("p"), F.count(F.when(F.col("prediction") == 1.0, 1)).alias("q")).collect()
    }
    assert got == want
    assert by_source.where((F.col("positive_share") < 0) | (F.col("positive_share") > 1)).count() == 0


def test_hourly_relay_volume(spark, base):
    vol = feed_jobs.hourly_relay_volume(spark, base, cap=25)
    assert vol.where(F.col("relayed") > F.col("passing")).count() == 0
    relayed_rows = feed_jobs.relay_cycle_drops(spark, base, cap=25).agg(F.sum("kept")).first()[0] or 0
    assert vol.count() > 0 and relayed_rows > 0
    uncapped = feed_jobs.hourly_relay_volume(spark, base, cap=10**6)
    assert uncapped.where(F.col("relayed") != F.col("passing")).count() == 0
