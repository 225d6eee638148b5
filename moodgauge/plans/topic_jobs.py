"""Jobs over the relay topic ``topic_messages``: decode, clean, tag and score."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge import config
from moodgauge.functions.text import remove_stop_words
from moodgauge.functions.time import epoch_floor, seconds_between, utc_day
from moodgauge.operators import mentions as M
from moodgauge.operators.frozen_model import embed_tokens, load_classifier
from moodgauge.operators.keywords import filter_keyword, tag_mentions, with_keywords
from moodgauge.operators.topk import top_k_per_group
from moodgauge.session import quarantine
from moodgauge.sources import messages
from moodgauge.sources.tables import read_table
from moodgauge.sources.terms import load_tracked_terms


# DuckDB SQL stating each job's expected result over the same tables; the tests compare.

ASSIGN_SCORING_WINDOWS_SQL = """
SELECT "partition", "offset",
       to_timestamp(floor(epoch("timestamp") / 60) * 60) AS window_start,
       to_timestamp(floor(epoch("timestamp") / 60) * 60 + 60) AS "dateTime"
FROM topic_messages
"""


# Text rules in DuckDB terms: Unicode whitespace, full lower-casing (DuckDB's
# lower maps final sigma and dotted capital I simply, so those two are mapped
# first), deleted punctuation and dropped token prefixes.
_WS = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def duckdb_clean(col: str) -> str:
    """DuckDB expression for the cleaned form of text column ``col``."""
    stripped = f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"
    full = f"replace(regexp_replace({stripped}, '(\\pL)\u03a3([^\\pL]|$)', '\\1\u03c2\\2', 'g'), '\u0130', 'i\u0307')"
    lowered = f"translate(lower({full}), '.()!|?;\"/,~{{}}-`', '')"
    tokens = f"regexp_split_to_array({lowered}, '{_WS}+')"
    kept = (
        f"list_filter({tokens}, lambda t: t <> '' AND NOT (starts_with(t, '@') OR starts_with(t, 'http') "
        "OR starts_with(t, '\"') OR starts_with(t, '&') OR starts_with(t, 'rt')))"
    )
    return f"array_to_string({kept}, ' ')"


DECODED_MESSAGES_SQL = """
WITH raw AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS s FROM topic_messages),
parsed AS (
  SELECT *, CASE WHEN s <> '' AND json_valid(s) THEN s END AS j FROM raw)
SELECT "partition", "offset", "timestamp", j,
  CASE WHEN j IS NULL THEN 'corrupt'
       WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
       WHEN json_type(j, '$.text') IS NULL OR json_type(j, '$.text') = 'NULL' THEN 'no_text'
       WHEN json_type(j, '$.text') <> 'VARCHAR' THEN 'bad_text' END AS reason
FROM parsed
"""

MESSAGE_REJECTS_SQL = f"""
SELECT "partition", "offset", reason FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NOT NULL
"""

CLEAN_POST_TEXT_SQL = f"""
SELECT "partition", "offset", {duckdb_clean("(j ->> '$.text')")} AS text
FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NULL
"""

TAG_KEYWORD_MENTIONS_SQL = f"""
WITH cleaned AS ({CLEAN_POST_TEXT_SQL}),
kw AS (SELECT keyword FROM tracked_terms WHERE active)
SELECT c."partition", c."offset", kw.keyword, c.text
FROM cleaned c JOIN kw ON contains(c.text, kw.keyword)
"""

POSTS_CONTAINING_KEYWORD_SWAMP_SQL = f"""
SELECT "partition", "offset", text FROM ({CLEAN_POST_TEXT_SQL}) WHERE contains(text, 'swamp')
"""

KEYWORD_COOCCURRENCE_SQL = f"""
WITH tagged AS ({TAG_KEYWORD_MENTIONS_SQL})
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS messages
FROM tagged a JOIN tagged b
  ON a."partition" = b."partition" AND a."offset" = b."offset" AND a.keyword < b.keyword
GROUP BY 1, 2
"""

KEYWORD_SPIKE_MINUTES_SQL = f"""
WITH tagged AS ({TAG_KEYWORD_MENTIONS_SQL}),
stamped AS (
  SELECT t.keyword, to_timestamp(floor(epoch(m."timestamp") / 60) * 60) AS minute_start
  FROM tagged t JOIN topic_messages m ON m."partition" = t."partition" AND m."offset" = t."offset"),
per_minute AS (SELECT keyword, minute_start, count(*) AS mentions FROM stamped GROUP BY 1, 2),
stats AS (SELECT keyword, avg(mentions) AS mean_mentions, stddev_pop(mentions) AS sd_mentions FROM per_minute GROUP BY 1)
SELECT p.keyword, p.minute_start, p.mentions, s.mean_mentions, s.sd_mentions
FROM per_minute p JOIN stats s USING (keyword)
WHERE p.mentions > s.mean_mentions + 3 * s.sd_mentions
"""

KEYWORD_FIRST_SEEN_SQL = f"""
WITH tagged AS ({TAG_KEYWORD_MENTIONS_SQL}),
stamped AS (
  SELECT t.keyword, m."timestamp", m."partition", m."offset",
         CAST(DATE '1970-01-01' + CAST(floor(epoch(m."timestamp") / 86400) AS INTEGER) AS DATE) AS day
  FROM tagged t JOIN topic_messages m ON m."partition" = t."partition" AND m."offset" = t."offset"),
firsts AS (
  SELECT day, keyword, "timestamp" AS first_seen, "partition", "offset" FROM stamped
  QUALIFY row_number() OVER (PARTITION BY day, keyword ORDER BY "timestamp", "partition", "offset") = 1),
counts AS (SELECT day, keyword, count(*) AS mentions FROM stamped GROUP BY 1, 2)
SELECT f.day, f.keyword, f.first_seen, f."partition", f."offset", c.mentions
FROM firsts f JOIN counts c ON c.day = f.day AND c.keyword = f.keyword
"""

LATE_ARRIVAL_REPORT_SQL = rf"""
WITH d AS (SELECT * FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NULL),
timed AS (
  SELECT "timestamp",
         CASE WHEN json_type(j, '$.ts') = 'VARCHAR'
                AND regexp_full_match(j ->> '$.ts',
                    '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}(:\d{{2}}(\.\d{{1,6}})?)?(Z|[+-]\d{{2}}(:?\d{{2}})?)')
              THEN TRY_CAST(j ->> '$.ts' AS TIMESTAMPTZ) END AS ts
  FROM d)
SELECT to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour_start,
       count(*) AS messages,
       count(*) FILTER (WHERE (epoch_us("timestamp") - epoch_us(ts)) / 1e6 > 600) AS late_messages,
       max((epoch_us("timestamp") - epoch_us(ts)) / 1e6) AS max_lag_seconds
FROM timed WHERE ts IS NOT NULL
GROUP BY 1
"""


def _topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_messages")


def _keywords(spark: SparkSession, base_dir: str) -> tuple[str, ...]:
    return load_tracked_terms(read_table(spark, base_dir, "tracked_terms")).keywords


def _model(spark: SparkSession, base_dir: str):
    vectors = read_table(spark, base_dir, "word_vectors")
    classifier = load_classifier(read_table(spark, base_dir, "classifier_weights"))
    return vectors, classifier


def decode_topic_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted topic messages decoded into typed posts; the others go to a quarantine with their reason."""
    topic = _topic(spark, base_dir)
    quarantine(spark, messages.message_rejects(topic), "messages")
    return messages.accepted_messages(topic).drop("topic")


def message_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic messages that cannot be scored, with the reason."""
    return messages.message_rejects(_topic(spark, base_dir))


def clean_post_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted messages with their text cleaned as the scorer does."""
    return M.cleaned_messages(_topic(spark, base_dir)).select("partition", "offset", "text")


def tag_keyword_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per accepted message and active keyword found in its cleaned text."""
    cleaned = M.cleaned_messages(_topic(spark, base_dir))
    return tag_mentions(cleaned, _keywords(spark, base_dir)).select("partition", "offset", "keyword", "text")


def posts_containing_keyword(spark: SparkSession, base_dir: str, keyword: str = "swamp") -> DataFrame:
    """Cleaned accepted messages whose text contains ``keyword``."""
    cleaned = M.cleaned_messages(_topic(spark, base_dir))
    return filter_keyword(cleaned, keyword).select("partition", "offset", "text")


def assign_scoring_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored message with its 60 s scoring window (start and end)."""
    topic = _topic(spark, base_dir)
    start = epoch_floor(F.col("timestamp"), config.SCORING_INTERVAL_SECONDS)
    return topic.select(
        "partition",
        "offset",
        start.alias("window_start"),
        (start + F.expr(f"INTERVAL {config.SCORING_INTERVAL_SECONDS} SECONDS")).alias("dateTime"),
    )


def embed_messages_frozen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean frozen word vector of every accepted message's cleaned tokens."""
    vectors, classifier = _model(spark, base_dir)
    cleaned = M.with_base_words(M.cleaned_messages(_topic(spark, base_dir)))
    embedded = embed_tokens(cleaned, M.MESSAGE_KEY, "base_words", vectors, dim=len(classifier.coefficients))
    return embedded.select("partition", "offset", "features")


def classify_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frozen classifier margin, probability and class of every accepted message."""
    vectors, classifier = _model(spark, base_dir)
    scored = M.score_texts(M.cleaned_messages(_topic(spark, base_dir)), M.MESSAGE_KEY, vectors, classifier)
    return scored.select("partition", "offset", "raw_margin", "probability", "prediction")


def _scored_mentions(spark: SparkSession, base_dir: str, extra=(), with_text: bool = False) -> DataFrame:
    vectors, classifier = _model(spark, base_dir)
    return M.scored_mentions(
        _topic(spark, base_dir), _keywords(spark, base_dir), vectors, classifier, extra_cols=extra, with_text=with_text
    )


def score_mentions_frozen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every keyword mention with its message's frozen-model score and batch time."""
    return _scored_mentions(spark, base_dir).select(
        "partition", "offset", "keyword", "dateTime", "probability", "prediction"
    )


def count_scored_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frozen-model mentions counted per keyword, class and scoring batch time."""
    return M.count_mentions(_scored_mentions(spark, base_dir))


def topic_sentiment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the stored topic with the frozen model and report each keyword's class shares.

    The batch form of the scoring service end to end: decode, clean, tag,
    score, count per batch window, then sum, label and share per keyword.
    """
    from moodgauge.operators.report import keyword_sentiment_report

    terms = load_tracked_terms(read_table(spark, base_dir, "tracked_terms"))
    vectors, classifier = _model(spark, base_dir)
    scored = M.scored_mentions(_topic(spark, base_dir), terms.keywords, vectors, classifier)
    return keyword_sentiment_report(M.count_mentions(scored), terms)


def frozen_counts_between(spark: SparkSession, base_dir: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Batch counts whose batch time lies in [start, end).

    The scan is narrowed to broker timestamps that such a batch can hold, and
    only whole batches are counted: those whose end lies in the range.
    """
    vectors, classifier = _model(spark, base_dir)
    step = dt.timedelta(seconds=config.SCORING_INTERVAL_SECONDS)
    topic = _topic(spark, base_dir).where(
        (F.col("timestamp") >= F.lit(start - step)) & (F.col("timestamp") < F.lit(end))
    )
    scored = M.scored_mentions(topic, _keywords(spark, base_dir), vectors, classifier)
    return M.count_mentions(scored.where((F.col("dateTime") >= F.lit(start)) & (F.col("dateTime") < F.lit(end))))


def preview_scored_mentions(spark: SparkSession, base_dir: str, rows: int = 20) -> DataFrame:
    """The first mentions in (partition, offset, keyword) order; only these are scored."""
    vectors, classifier = _model(spark, base_dir)
    key = ["partition", "offset", "keyword"]
    first = _mentions(spark, base_dir).orderBy(*key).limit(rows)
    scored = M.score_texts(first, key, vectors, classifier, "text", carry_cols=["text"])
    return scored.select(*key, "text", "probability", "prediction").orderBy(*key)


def _mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaned = M.cleaned_messages(_topic(spark, base_dir))
    return tag_mentions(cleaned, _keywords(spark, base_dir))


def keyword_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages holding each unordered pair of keywords together."""
    tagged = with_keywords(M.cleaned_messages(_topic(spark, base_dir)), _keywords(spark, base_dir))
    kws = F.array_sort(F.col("keywords"))
    pairs = F.flatten(
        F.transform(kws, lambda a: F.transform(F.filter(kws, lambda b: b > a), lambda b: F.struct(a.alias("keyword_a"), b.alias("keyword_b"))))
    )
    return (
        tagged.where(F.size("keywords") > 1)
        .select(F.explode(pairs).alias("p"))
        .groupBy("p.keyword_a", "p.keyword_b")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def keyword_pair_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frozen-model positive share of messages mentioning two keywords together, per pair.

    Shows whether co-mentions lean differently from a keyword's overall share.
    Each message is scored once; pairs come from its own (bounded) keyword set.
    """
    vectors, classifier = _model(spark, base_dir)
    tagged = with_keywords(M.cleaned_messages(_topic(spark, base_dir)), _keywords(spark, base_dir))
    pairs_only = tagged.where(F.size("keywords") > 1)
    scored = M.score_texts(pairs_only, M.MESSAGE_KEY, vectors, classifier, "text", carry_cols=["keywords"])
    kws = F.array_sort(F.col("keywords"))
    pairs = F.flatten(
        F.transform(kws, lambda a: F.transform(F.filter(kws, lambda b: b > a), lambda b: F.struct(a.alias("keyword_a"), b.alias("keyword_b"))))
    )
    return (
        scored.select(F.explode(pairs).alias("p"), "prediction")
        .groupBy("p.keyword_a", "p.keyword_b")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("prediction") == 1.0, 1)).alias("positive"),
        )
        .withColumn("positive_share", F.col("positive") / F.col("messages"))
    )


def keyword_context_words(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """Top words co-occurring with each keyword, stop words and keyword-bearing words excluded.

    Stop words are removed with MLlib's hash-set remover; each word counts once
    per mention row.
    """
    keywords = _keywords(spark, base_dir)

    def keep(w):
        cond = w != F.lit("")
        for k in keywords:
            cond = cond & ~w.contains(k)
        return cond

    mentions = _mentions(spark, base_dir).withColumn("_split", F.split(F.col("text"), " "))
    mentions = remove_stop_words(mentions, "_split", "_words")
    counted = (
        mentions.select("keyword", F.explode(F.filter(F.array_distinct("_words"), keep)).alias("word"))
        .groupBy("keyword", "word")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    ranked = top_k_per_group(
        counted, ["keyword"], [F.col("mentions").desc(), F.col("word").asc()], top, spread_col="word"
    )
    return ranked.select("keyword", F.col("rank").cast("int").alias("rank"), "word", "mentions")


def keyword_spike_minutes(spark: SparkSession, base_dir: str, sigmas: float = 3.0) -> DataFrame:
    """Minutes whose mention count exceeds the keyword's mean by more than ``sigmas`` deviations."""
    per_minute = (
        _mentions(spark, base_dir)
        .withColumn("minute_start", epoch_floor(F.col("timestamp"), 60))
        .groupBy("keyword", "minute_start")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    # One statistics row per keyword, joined back, instead of a window
    # that would put all of a keyword's minutes in one task.
    stats = per_minute.groupBy("keyword").agg(
        F.avg("mentions").alias("mean_mentions"), F.stddev_pop("mentions").alias("sd_mentions")
    )
    return (
        per_minute.join(stats, "keyword")
        .where(F.col("mentions") > F.col("mean_mentions") + F.lit(sigmas) * F.col("sd_mentions"))
        .select("keyword", "minute_start", "mentions", "mean_mentions", "sd_mentions")
    )


def keyword_burst_sources(spark: SparkSession, base_dir: str, top: int = 5, sigmas: float = 3.0) -> DataFrame:
    """The accounts behind each keyword spike minute: the most active authors in that minute.

    Tells organic bursts (many authors) from automated ones (one account).
    Spike minutes are those of ``keyword_spike_minutes``; authors are ranked
    by their mentions in the minute, then by user id.
    """
    spikes = keyword_spike_minutes(spark, base_dir, sigmas).select("keyword", "minute_start")
    mentions = _mentions(spark, base_dir).where(F.col("user_id").isNotNull())
    per_author = (
        mentions.withColumn("minute_start", epoch_floor(F.col("timestamp"), 60))
        .groupBy("keyword", "minute_start", "user_id")
        .agg(F.count(F.lit(1)).alias("mentions"))
        .join(spikes, ["keyword", "minute_start"], "left_semi")
    )
    ranked = top_k_per_group(
        per_author, ["keyword", "minute_start"], [F.col("mentions").desc(), F.col("user_id").asc()], top, spread_col="user_id"
    )
    return ranked.select("keyword", "minute_start", F.col("rank").cast("int").alias("rank"), "user_id", "mentions")


def late_arrival_report(spark: SparkSession, base_dir: str, late_seconds: float = 600.0) -> DataFrame:
    """Per broker hour: messages, late messages and the largest lag between post time and broker time."""
    decoded = messages.accepted_messages(_topic(spark, base_dir)).where(F.col("ts").isNotNull())
    lag = seconds_between(F.col("timestamp"), F.col("ts"))
    return (
        decoded.withColumn("lag", lag)
        .withColumn("hour_start", epoch_floor(F.col("timestamp"), 3600))
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("lag") > late_seconds, 1)).alias("late_messages"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def keyword_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and keyword: the first message that mentions it, by broker time, and the day's mentions.

    Times how fast a topic picks up each day.  Ties in broker time go to the
    lower (partition, offset).
    """
    first = F.struct("timestamp", "partition", "offset")
    return (
        _mentions(spark, base_dir)
        .withColumn("day", utc_day(F.col("timestamp")))
        .groupBy("day", "keyword")
        .agg(F.min(first).alias("_first"), F.count(F.lit(1)).alias("mentions"))
        .select(
            "day",
            "keyword",
            F.col("_first.timestamp").alias("first_seen"),
            F.col("_first.partition").alias("partition"),
            F.col("_first.offset").alias("offset"),
            "mentions",
        )
    )


def text_length_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of cleaned mention length per keyword."""
    qs = F.percentile_approx(F.char_length("text"), [0.25, 0.5, 0.75, 0.99], accuracy)
    return (
        _mentions(spark, base_dir)
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("mentions"), qs.alias("q"))
        .select(
            "keyword",
            "mentions",
            F.col("q")[0].cast("bigint").alias("p25"),
            F.col("q")[1].cast("bigint").alias("p50"),
            F.col("q")[2].cast("bigint").alias("p75"),
            F.col("q")[3].cast("bigint").alias("p99"),
        )
    )


def user_sentiment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author: scored mentions, positive mentions and positive share."""
    scored = _scored_mentions(spark, base_dir, extra=("user_id",)).where(F.col("user_id").isNotNull())
    return (
        scored.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("mentions"),
            F.count(F.when(F.col("prediction") == 1.0, 1)).alias("positive"),
        )
        .withColumn("positive_share", F.col("positive") / F.col("mentions"))
    )


def embedding_vocabulary_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per broker day: mentioning messages, their tokens and the share the frozen embedding knows."""
    vectors = read_table(spark, base_dir, "word_vectors")
    tagged = with_keywords(M.cleaned_messages(_topic(spark, base_dir)), _keywords(spark, base_dir))
    tokens = M.with_base_words(tagged.where(F.size("keywords") > 0))
    vocab = vectors.select(F.col("word").alias("token"), F.lit(True).alias("known"))
    exploded = tokens.select(
        utc_day(F.col("timestamp")).alias("day"),
        F.posexplode_outer("base_words").alias("pos", "token"),
    )
    return (
        exploded.join(vocab, on="token", how="left")
        .groupBy("day")
        .agg(
            F.count(F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, 1)).alias("messages"),
            F.count("token").alias("tokens"),
            F.count(F.when(F.col("known") & F.col("token").isNotNull(), 1)).alias("known_tokens"),
        )
        .withColumn("coverage", F.when(F.col("tokens") > 0, F.col("known_tokens") / F.col("tokens")))
    )


def sliding_sentiment_share(spark: SparkSession, base_dir: str, size_minutes: int = 60, slide_minutes: int = 10) -> DataFrame:
    """Positive share per keyword over sliding windows of the broker time.

    Mentions are first counted per keyword and slide-sized bucket; only those
    small partial counts are fanned out to the overlapping windows.
    """
    scored = _scored_mentions(spark, base_dir, extra=("timestamp",))
    slide = slide_minutes * 60
    per_bucket = (
        scored.withColumn("bucket", epoch_floor(F.col("timestamp"), slide))
        .groupBy("keyword", "bucket")
        .agg(
            F.count(F.lit(1)).alias("mentions"),
            F.count(F.when(F.col("prediction") == 1.0, 1)).alias("positive"),
        )
    )
    steps = size_minutes // slide_minutes
    offsets = F.array(*[F.lit(i) for i in range(steps)])
    fanned = per_bucket.select(
        "keyword",
        "mentions",
        "positive",
        F.explode(offsets).alias("k"),
        "bucket",
    ).withColumn(
        "window_start",
        F.timestamp_micros(F.unix_micros("bucket") - F.col("k").cast("bigint") * F.lit(slide * 1_000_000).cast("bigint")),
    )
    return (
        fanned.groupBy("keyword", "window_start")
        .agg(F.sum("mentions").cast("bigint").alias("mentions"), F.sum("positive").cast("bigint").alias("positive"))
        .withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {size_minutes} MINUTES"))
        .withColumn("positive_share", F.col("positive") / F.col("mentions"))
        .select("keyword", "window_start", "window_end", "mentions", "positive", "positive_share")
    )


def keyword_sentiment_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each known word pushes a keyword's frozen-model scores up or down.

    A word adds its vector's share of the score, divided by the number of the
    mention's words, once per occurrence.  Occurrences are summed per keyword
    and word before the vectors are looked up, so no single word is shuffled.
    """
    vectors, classifier = _model(spark, base_dir)
    tagged = with_keywords(M.cleaned_messages(_topic(spark, base_dir)), _keywords(spark, base_dir))
    sorted_words = M.with_base_words(tagged.where(F.size("keywords") > 0)).select(
        "keywords", F.array_sort("base_words").alias("words")
    )
    # In sorted order a word's first occurrence is the one that follows a different word.
    words = F.transform(
        "words",
        lambda word, i: F.struct(word.alias("word"), ((i == 0) | (F.get("words", i - 1) != word)).cast("int").alias("first")),
    )
    uses = (
        sorted_words.select("keywords", F.size("words").alias("size"), F.explode(words).alias("use"))
        .select(F.explode("keywords").alias("keyword"), "use.*", "size")
        .groupBy("keyword", "word")
        .agg(F.sum("first").alias("mentions"), F.sum(F.lit(1.0) / F.col("size")).alias("weight"))
    )
    push = replace(classifier, intercept=0.0).margin(F.col("vector"))
    return uses.join(vectors, "word").select("keyword", "word", "mentions", (F.col("weight") * push).alias("contribution"))
