"""Jobs over the raw post feed ``feed_posts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodgauge import config
from moodgauge.functions.labels import ratio
from moodgauge.functions.time import epoch_floor
from moodgauge.operators import post_graphs, relay
from moodgauge.operators.feed_mentions import mentioning_posts, score_posts, with_post_keywords
from moodgauge.operators.frozen_model import load_classifier
from moodgauge.operators.topk import top_k_per_group
from moodgauge.plans.topic_jobs import duckdb_clean
from moodgauge.session import stored
from moodgauge.sources.feed import latest_post_versions
from moodgauge.sources.tables import FEED_COLUMNS, read_table
from moodgauge.sources.terms import load_tracked_terms


# DuckDB SQL stating each job's expected result over the same tables; the tests compare.

LANGUAGE_FILTER_POSTS_SQL = """
SELECT * FROM feed_posts
WHERE lang IN (SELECT lang FROM tracked_terms WHERE active)
"""

CAP_POSTS_PER_CYCLE_SQL = """
WITH ranked AS (
  SELECT *, CAST(row_number() OVER (
           PARTITION BY floor(epoch(created_at) / 120)
           ORDER BY created_at, post_id, fetched_at) AS INTEGER) AS "rank"
  FROM feed_posts)
SELECT to_timestamp(floor(epoch(created_at) / 120) * 120) AS cycle_start, "rank", post_id, created_at, fetched_at
FROM ranked
WHERE "rank" <= 4000
"""

HIGH_VOLUME_ACCOUNTS_SQL = """
WITH latest AS (
  SELECT * FROM feed_posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1),
per_minute AS (
  SELECT user_id, floor(epoch(created_at) / 60) AS minute, count(*) AS n FROM latest GROUP BY 1, 2),
per_user AS (
  SELECT user_id, CAST(SUM(n) AS BIGINT) AS posts, count(*) AS active_minutes,
         CAST(max(n) AS BIGINT) AS max_per_minute
  FROM per_minute GROUP BY 1)
SELECT user_id, posts, active_minutes, max_per_minute,
       posts::DOUBLE / (SELECT SUM(posts) FROM per_user) AS share
FROM per_user
WHERE posts::DOUBLE / (SELECT SUM(posts) FROM per_user) >= 0.01 OR max_per_minute >= 10
"""

TERM_FILTER_POSTS_SQL = """
SELECT f.* FROM feed_posts f
WHERE f.text IS NOT NULL
  AND EXISTS (SELECT 1 FROM tracked_terms t
              WHERE t.active AND contains(lower(f.text), lower(t.track_term)))
"""

RELAY_CYCLE_DROPS_SQL = f"""
WITH passing AS (
  {TERM_FILTER_POSTS_SQL.strip()}
  AND f.lang IN (SELECT lang FROM tracked_terms WHERE active)),
cycles AS (
  SELECT to_timestamp(floor(epoch(created_at) / 120) * 120) AS cycle_start, count(*) AS passing
  FROM passing GROUP BY 1)
SELECT cycle_start, passing, least(passing, 4000) AS kept, passing - least(passing, 4000) AS dropped
FROM cycles
"""


_LATEST_CLEANED = f"""
latest AS (
  SELECT * FROM feed_posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1),
cleaned AS (SELECT *, {duckdb_clean("text")} AS clean FROM latest WHERE text IS NOT NULL),
kw AS (SELECT keyword FROM tracked_terms WHERE active),
mentions AS (SELECT c.*, kw.keyword FROM cleaned c JOIN kw ON contains(c.clean, kw.keyword))
"""

KEYWORD_LANGUAGE_MIX_SQL = f"""
WITH cleaned AS (SELECT lang, {duckdb_clean("text")} AS clean FROM feed_posts WHERE text IS NOT NULL),
kw AS (SELECT keyword FROM tracked_terms WHERE active)
SELECT kw.keyword, c.lang, count(*) AS posts
FROM cleaned c JOIN kw ON contains(c.clean, kw.keyword)
GROUP BY 1, 2
"""

COUNTRY_HOURLY_VOLUME_SQL = f"""
WITH {_LATEST_CLEANED.strip()}
SELECT keyword, place.country_code AS country_code,
       to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour_start, count(*) AS posts
FROM mentions GROUP BY 1, 2, 3
"""

REPOST_SHARE_PER_KEYWORD_SQL = f"""
WITH {_LATEST_CLEANED.strip()}
SELECT keyword, count(*) AS posts, count(repost_of_id) AS reposts,
       count(repost_of_id)::DOUBLE / count(*) AS repost_share
FROM mentions GROUP BY 1
"""

TOP_ACCOUNTS_PER_KEYWORD_SQL = f"""
WITH {_LATEST_CLEANED.strip()},
counted AS (SELECT keyword, user_id, count(*) AS posts FROM mentions GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY keyword ORDER BY posts DESC, user_id ASC) AS INTEGER) AS "rank"
  FROM counted)
SELECT keyword, "rank", user_id, posts FROM ranked WHERE "rank" <= 5
"""

TOP_HASHTAGS_PER_KEYWORD_SQL = f"""
WITH {_LATEST_CLEANED.strip()},
tags AS (
  SELECT keyword, unnest(list_distinct(list_transform(hashtags, lambda h: lower(h)))) AS hashtag
  FROM mentions),
counted AS (SELECT keyword, hashtag, count(*) AS posts FROM tags WHERE hashtag IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY keyword ORDER BY posts DESC, hashtag ASC) AS INTEGER) AS "rank"
  FROM counted)
SELECT keyword, "rank", hashtag, posts FROM ranked WHERE "rank" <= 10
"""

MOST_REPOSTED_POSTS_SQL = f"""
WITH {_LATEST_CLEANED.strip()},
reposts AS (SELECT repost_of_id AS post_id, count(*) AS reposts FROM latest WHERE repost_of_id IS NOT NULL GROUP BY 1),
candidates AS (SELECT post_id, any_value(user_id) AS user_id, list_sort(list(keyword)) AS keywords FROM mentions GROUP BY 1),
best AS (
  SELECT c.post_id, c.user_id, r.reposts, c.keywords
  FROM candidates c JOIN reposts r USING (post_id)
  ORDER BY r.reposts DESC, c.post_id ASC LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY reposts DESC, post_id ASC) AS INTEGER) AS "rank",
       post_id, user_id, reposts, keywords
FROM best
"""


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_posts")


def _terms(spark: SparkSession, base_dir: str):
    return load_tracked_terms(read_table(spark, base_dir, "tracked_terms"))


def _latest(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return latest_post_versions(_feed(spark, base_dir), ["text", *columns])


def term_filter_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows whose text contains any tracked term, ignoring case."""
    return relay.term_filter(_feed(spark, base_dir), _terms(spark, base_dir).track_terms).select(*FEED_COLUMNS)


def preview_watch_list(spark: SparkSession, base_dir: str, terms: DataFrame) -> DataFrame:
    """Before the terms of a watch list go live: the posts each would bring in, and those the relay misses today."""
    active = _terms(spark, base_dir)
    posts = relay.language_filter(_latest(spark, base_dir, "lang"), active.languages)
    return relay.preview_terms(posts, terms, active.track_terms)


def language_filter_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows whose language code equals a tracked language exactly."""
    return relay.language_filter(_feed(spark, base_dir), _terms(spark, base_dir).languages).select(*FEED_COLUMNS)


def cap_posts_per_cycle(spark: SparkSession, base_dir: str, cap: int = config.INGEST_CAP) -> DataFrame:
    """At most ``cap`` feed rows per 120 s ingest cycle, earliest first."""
    capped = relay.cap_per_cycle(relay.with_cycle(_feed(spark, base_dir).select("post_id", "created_at", "fetched_at")), cap)
    return capped.select("cycle_start", "rank", "post_id", "created_at", "fetched_at")


def relay_cycle_drops(spark: SparkSession, base_dir: str, cap: int = config.INGEST_CAP) -> DataFrame:
    """Per ingest cycle: filtered feed rows, rows the cap keeps and rows it drops."""
    terms = _terms(spark, base_dir)
    passing = relay.language_filter(relay.term_filter(_feed(spark, base_dir), terms.track_terms), terms.languages)
    return relay.cycle_counts(relay.with_cycle(passing), cap)


def hourly_relay_volume(spark: SparkSession, base_dir: str, cap: int = config.INGEST_CAP) -> DataFrame:
    """Per hour and keyword: feed rows that pass the relay filters and rows the cap relays.

    A gap between the two columns shows hours in which the per-cycle cap
    dropped mentions of a keyword.
    """
    terms = _terms(spark, base_dir)
    passing = relay.with_cycle(relay.language_filter(relay.term_filter(_feed(spark, base_dir), terms.track_terms), terms.languages))
    kept = relay.cap_per_cycle(passing, cap).drop("rank").withColumn("_kept", F.lit(1))
    rows = passing.withColumn("_kept", F.lit(0)).unionByName(kept)
    tagged = with_post_keywords(rows, terms.keywords)
    return (
        tagged.select(
            epoch_floor(F.col("created_at"), 3600).alias("hour_start"),
            F.explode("keywords").alias("keyword"),
            "_kept",
        )
        .groupBy("hour_start", "keyword")
        .agg(
            F.count(F.when(F.col("_kept") == 0, 1)).alias("passing"),
            F.count(F.when(F.col("_kept") == 1, 1)).alias("relayed"),
        )
    )


def encode_post_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed row encoded as an unkeyed JSON message value."""
    return relay.encode_value(_feed(spark, base_dir)).select("post_id", "fetched_at", "value")


def _model(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "word_vectors"), load_classifier(read_table(spark, base_dir, "classifier_weights"))


def _scored_feed_mentions(spark: SparkSession, base_dir: str, carry=("user_id", "created_at")) -> DataFrame:
    vectors, classifier = _model(spark, base_dir)
    posts = mentioning_posts(_latest(spark, base_dir, *carry), _terms(spark, base_dir).keywords)
    scored = score_posts(posts, vectors, classifier, carry_cols=["keywords", *carry])
    return scored.select("post_id", F.explode("keywords").alias("keyword"), *carry, "probability", "prediction")


def score_feed_posts_frozen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frozen-model score of every deduplicated feed post per keyword it mentions."""
    return _scored_feed_mentions(spark, base_dir).select(
        "post_id", "keyword", "user_id", "created_at", "probability", "prediction"
    )


def sentiment_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frozen-model positive share of feed mentions per keyword and geotag country."""
    vectors, classifier = _model(spark, base_dir)
    posts = mentioning_posts(_latest(spark, base_dir, "place"), _terms(spark, base_dir).keywords).withColumn(
        "country_code", F.col("place.country_code")
    )
    scored = score_posts(posts, vectors, classifier, carry_cols=["keywords", "country_code"])
    return (
        scored.select(F.explode("keywords").alias("keyword"), "country_code", "prediction")
        .groupBy("keyword", "country_code")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count(F.when(F.col("prediction") == 1.0, 1)).alias("positive"),
        )
        .withColumn("positive_share", ratio(F.col("positive"), F.col("posts")))
    )


def keyword_sentiment_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frozen-model positive share of deduplicated feed mentions per keyword and posting client.

    Shows whether one client (an automated relay, say) pulls a keyword's share
    away from what other clients' posts say.
    """
    vectors, classifier = _model(spark, base_dir)
    posts = mentioning_posts(_latest(spark, base_dir, "source"), _terms(spark, base_dir).keywords)
    scored = score_posts(posts, vectors, classifier, carry_cols=["keywords", "source"])
    return (
        scored.select(F.explode("keywords").alias("keyword"), "source", "prediction")
        .groupBy("keyword", "source")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count(F.when(F.col("prediction") == 1.0, 1)).alias("positive"),
        )
        .withColumn("positive_share", ratio(F.col("positive"), F.col("posts")))
    )


def reply_sentiment_by_parent_keyword(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frozen-model sentiment of replies to feed posts, per keyword the parent mentions."""
    vectors, classifier = _model(spark, base_dir)
    latest = with_post_keywords(_latest(spark, base_dir, "reply_to_id"), _terms(spark, base_dir).keywords)
    parents = latest.where(F.size("keywords") > 0).select(
        F.col("post_id").alias("parent_id"), F.col("keywords").alias("parent_keywords")
    )
    replies = latest.where(F.col("reply_to_id").isNotNull())
    scored = score_posts(replies, vectors, classifier, carry_cols=["reply_to_id"])
    # Replies are counted per parent before the join, so a viral parent is one
    # row on each side of the join rather than a skewed key.
    per_parent = scored.groupBy("reply_to_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("prediction") == 1.0, 1)).alias("pos"),
    )
    joined = per_parent.join(parents, per_parent.reply_to_id == parents.parent_id, "inner")
    return (
        joined.select(F.explode("parent_keywords").alias("keyword"), "n", "pos")
        .groupBy("keyword")
        .agg(F.sum("n").cast("bigint").alias("replies"), F.sum("pos").cast("bigint").alias("positive_replies"))
        .withColumn("positive_share", ratio(F.col("positive_replies"), F.col("replies")))
    )


def most_reposted_posts(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The most reposted deduplicated feed posts that mention a tracked keyword."""
    latest = _latest(spark, base_dir, "user_id", "repost_of_id")
    reposts = (
        latest.where(F.col("repost_of_id").isNotNull())
        .groupBy(F.col("repost_of_id").alias("post_id"))
        .agg(F.count(F.lit(1)).alias("reposts"))
    )
    candidates = mentioning_posts(latest, _terms(spark, base_dir).keywords).select("post_id", "user_id", "keywords")
    best = (
        candidates.join(reposts, "post_id")
        .orderBy(F.col("reposts").desc(), F.col("post_id").asc())
        .limit(top)
    )
    order = Window.orderBy(F.col("reposts").desc(), F.col("post_id").asc())
    return best.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "post_id",
        "user_id",
        "reposts",
        F.array_sort("keywords").alias("keywords"),
    )


def top_hashtags_per_keyword(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """Most used hashtags among deduplicated feed posts mentioning each keyword."""
    posts = mentioning_posts(_latest(spark, base_dir, "hashtags"), _terms(spark, base_dir).keywords)
    tags = F.array_distinct(F.transform(F.coalesce(F.col("hashtags"), F.array().cast("array<string>")), lambda h: F.lower(h)))
    counted = (
        posts.select(F.explode("keywords").alias("keyword"), tags.alias("tags"))
        .select("keyword", F.explode("tags").alias("hashtag"))
        .where(F.col("hashtag").isNotNull())
        .groupBy("keyword", "hashtag")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    ranked = top_k_per_group(counted, ["keyword"], [F.col("posts").desc(), F.col("hashtag").asc()], top, spread_col="hashtag")
    return ranked.select("keyword", F.col("rank").cast("int").alias("rank"), "hashtag", "posts")


def top_accounts_per_keyword(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """Most active authors per keyword in the deduplicated feed."""
    posts = mentioning_posts(_latest(spark, base_dir, "user_id"), _terms(spark, base_dir).keywords)
    counted = (
        posts.select(F.explode("keywords").alias("keyword"), "user_id")
        .groupBy("keyword", "user_id")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    ranked = top_k_per_group(counted, ["keyword"], [F.col("posts").desc(), F.col("user_id").asc()], top, spread_col="user_id")
    return ranked.select("keyword", F.col("rank").cast("int").alias("rank"), "user_id", "posts")


def high_volume_accounts(
    spark: SparkSession, base_dir: str, min_share: float = 0.01, min_per_minute: int = 10
) -> DataFrame:
    """Accounts whose share of all posts or peak posts per minute look automated."""
    latest = latest_post_versions(_feed(spark, base_dir), ["user_id", "created_at"])
    per_minute = (
        latest.withColumn("minute", epoch_floor(F.col("created_at"), 60))
        .groupBy("user_id", "minute")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_user = per_minute.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("posts"),
        F.count(F.lit(1)).alias("active_minutes"),
        F.max("n").cast("bigint").alias("max_per_minute"),
    )
    all_posts = per_user.select(F.sum("posts")).scalar()
    return (
        per_user.withColumn("share", F.col("posts") / all_posts)
        .where((F.col("share") >= min_share) | (F.col("max_per_minute") >= min_per_minute))
        .select("user_id", "posts", "active_minutes", "max_per_minute", "share")
    )


def repost_share_per_keyword(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each keyword's deduplicated feed mentions that are reposts."""
    posts = mentioning_posts(_latest(spark, base_dir, "repost_of_id"), _terms(spark, base_dir).keywords)
    return (
        posts.select(F.explode("keywords").alias("keyword"), "repost_of_id")
        .groupBy("keyword")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count("repost_of_id").alias("reposts"),
        )
        .withColumn("repost_share", ratio(F.col("reposts"), F.col("posts")))
    )


def country_hourly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated feed mentions per keyword, geotag country and UTC hour of creation.

    Shows where and when a topic is discussed; a null country is its own group.
    """
    posts = mentioning_posts(_latest(spark, base_dir, "created_at", "place"), _terms(spark, base_dir).keywords)
    return (
        posts.select(
            F.explode("keywords").alias("keyword"),
            F.col("place.country_code").alias("country_code"),
            epoch_floor(F.col("created_at"), 3600).alias("hour_start"),
        )
        .groupBy("keyword", "country_code", "hour_start")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def keyword_language_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions per keyword and raw language code, before any language filter."""
    posts = mentioning_posts(_feed(spark, base_dir), _terms(spark, base_dir).keywords)
    return (
        posts.select(F.explode("keywords").alias("keyword"), "lang")
        .groupBy("keyword", "lang")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def keyword_reply_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long the reply chains under the posts that mention each keyword grow."""
    latest = _latest(spark, base_dir, "reply_to_id")
    posts = stored(
        with_post_keywords(latest, _terms(spark, base_dir).keywords).select("post_id", "reply_to_id", "keywords"), "post-keywords"
    )
    replies = posts.where("reply_to_id is not null").select("post_id", F.col("reply_to_id").alias("parent_id"))
    present = posts.select(F.col("post_id").alias("parent_id"))
    depths = post_graphs.reply_depths(replies.join(present, "parent_id", "left_semi").select("post_id", "parent_id"))
    mentions = posts.join(depths, "post_id", "left").select(
        F.explode("keywords").alias("keyword"), F.coalesce("depth", F.lit(0)).alias("depth")
    )
    return mentions.groupBy("keyword").agg(
        F.count("*").alias("posts"),
        F.count_if(F.col("depth") > 0).alias("answered_posts"),
        F.max("depth").alias("max_depth"),
        F.avg("depth").alias("mean_depth"),
    )


def account_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that carry the tracked topics: a repost counts for more if its author is reposted a lot."""
    latest = _latest(spark, base_dir, "user_id", "repost_of_id")
    # Both tables grow with the feed while their files stay small, so their joins are no broadcasts.
    posts = stored(
        with_post_keywords(latest, _terms(spark, base_dir).keywords)
        .select("post_id", "user_id", "repost_of_id", (F.size("keywords") > 0).alias("mentions")),
        "post-mentions",
    ).hint("merge")
    originals = posts.where("mentions").select(F.col("post_id").alias("repost_of_id"), F.col("user_id").alias("author_id"))
    reposts = stored(
        posts.where("repost_of_id is not null").join(originals, "repost_of_id").where("user_id <> author_id")
        .groupBy("user_id", "author_id").agg(F.count("*").alias("reposts")),
        "reposts",
    ).hint("merge")
    received = reposts.groupBy(F.col("author_id").alias("user_id")).agg(F.sum("reposts").alias("reposts_received"))
    return post_graphs.account_influence(reposts).join(received, "user_id", "left").select(
        "user_id", F.coalesce("reposts_received", F.lit(0)).alias("reposts_received"), "influence"
    )
