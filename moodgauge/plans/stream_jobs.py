"""Streaming jobs run to completion over stored tables.

Each job starts its stream with a fresh checkpoint under the session's
checkpoint root, processes everything available (``availableNow``) and
returns the resulting table.  The same functions run live from the command
line with a processing-time trigger.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodgauge import config
from moodgauge.operators import report
from moodgauge.operators.counts_table import compact, register_stream
from moodgauge.operators.frozen_model import load_classifier
from moodgauge.operators.model import ModelParams, fit_sentiment_model
from moodgauge.plans.model_jobs import train_model
from moodgauge.session import quarantine, run_folder
from moodgauge.sources import corpus
from moodgauge.sources.tables import COUNT_COLUMNS, read_table, stream_table, table_path
from moodgauge.sources.terms import load_tracked_terms
from moodgauge.streaming import analytics, relay, scoring
from moodgauge.streaming.sinks import read_batches, read_folder, seed_table


def _terms(spark: SparkSession, base_dir: str):
    return load_tracked_terms(read_table(spark, base_dir, "tracked_terms"))


def _frozen(spark: SparkSession, base_dir: str) -> scoring.Scorer:
    vectors = read_table(spark, base_dir, "word_vectors")
    classifier = load_classifier(read_table(spark, base_dir, "classifier_weights"))
    return scoring.frozen_scorer(vectors, classifier)


def _run(query) -> None:
    query.awaitTermination()


def _count_stream(spark: SparkSession, base_dir: str, scorer: scoring.Scorer, folder: str) -> str:
    counts = f"{folder}/counts"
    _run(
        scoring.start_count_stream(
            stream_table(spark, base_dir, "topic_messages"),
            _terms(spark, base_dir).keywords,
            scorer,
            counts,
            f"{folder}/rejects",
            f"{folder}/checkpoint",
        )
    )
    return counts


def _read_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path, scoring.COUNTS_SCHEMA).select("keyword", "prediction", "dateTime", "total")


def stream_keyword_counts_frozen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring stream with the frozen model; the appended counts, one row per key."""
    folder = run_folder(spark, "frozen-counts")
    counts = _count_stream(spark, base_dir, _frozen(spark, base_dir), folder)
    return compact(_read_counts(spark, counts))


def append_counts_replay_safe(spark: SparkSession, base_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The stored count table plus the scoring stream's counts, one new row per key.

    A window cut by a batch border has its counts summed; stored rows stay as they are.
    """
    folder = run_folder(spark, "count-table")
    counts = f"{folder}/counts"
    seed_table(read_table(spark, base_dir, "prediction_counts"), counts)
    _run(
        scoring.start_count_stream(
            stream_table(spark, base_dir, "topic_messages", files_per_trigger),
            _terms(spark, base_dir).keywords,
            _frozen(spark, base_dir),
            counts,
            f"{folder}/rejects",
            f"{folder}/checkpoint",
        )
    )
    rows = read_batches(spark, counts, scoring.COUNTS_SCHEMA)
    stored = rows.where(F.col("stream_id") == "seed").select(*COUNT_COLUMNS)
    return stored.unionByName(compact(rows.where(F.col("stream_id") != "seed")))


def stream_keyword_sentiment(spark: SparkSession, base_dir: str, params: ModelParams = ModelParams()) -> DataFrame:
    """Train on the streaming corpus at start-up, then score the topic stream with the frozen fit."""
    folder = run_folder(spark, "trained-counts")
    model, _ = train_model(spark, base_dir, params=params, save_to=f"{folder}/model")
    counts = _count_stream(spark, base_dir, scoring.pipeline_scorer(model), folder)
    return compact(_read_counts(spark, counts))


def count_across_releases(
    spark: SparkSession, base_dir: str, registry: str, otherwise: scoring.Scorer, load: Callable[[str], scoring.Scorer],
    folder: str | None = None, files_per_trigger: int | None = None,
) -> DataFrame:
    """Count the topic stream's mentions, each window under the model that ``registry`` had in force when it began.

    A run with the same ``folder`` goes on where the last one ended.
    """
    folder = folder or run_folder(spark, "releases")
    counts = f"{folder}/counts"
    _run(
        scoring.start_count_stream(
            stream_table(spark, base_dir, "topic_messages", files_per_trigger), _terms(spark, base_dir).keywords,
            scoring.scorer_in_force(registry, otherwise, load), counts, f"{folder}/rejects", f"{folder}/checkpoint", by=["model"],
            rereads=True,
        )
    )
    rows = read_batches(spark, counts, f"{scoring.COUNTS_SCHEMA}, model string")
    return rows.groupBy("keyword", "prediction", "dateTime", "model").agg(F.sum("total").alias("total"))


def score_stream_with_refit(
    spark: SparkSession, base_dir: str, files_per_trigger: int | None = None, params: ModelParams = ModelParams()
) -> DataFrame:
    """How far each keyword's positive share moves if every batch learns its own word vectors."""
    folder = run_folder(spark, "refit")
    classifier = load_classifier(read_table(spark, base_dir, "classifier_weights"))
    _run(
        scoring.start_refit_comparison(
            stream_table(spark, base_dir, "topic_messages", files_per_trigger), _terms(spark, base_dir).keywords,
            read_table(spark, base_dir, "word_vectors"), classifier, f"{folder}/out", f"{folder}/checkpoint", params,
        )
    )
    counts = ["mentions", "frozen_positive", "refit_positive", "changed"]
    sums = read_batches(spark, f"{folder}/out", scoring.COMPARISON_SCHEMA).groupBy("keyword").agg(*(F.sum(c).alias(c) for c in counts))
    share = lambda c: F.bround((F.col(c) * 100).cast("decimal(20,0)") / F.col("mentions").cast("decimal(18,0)"), 1).cast("double")
    return sums.select(
        "keyword", "mentions", "frozen_positive", share("frozen_positive").alias("frozen_pct"),
        "refit_positive", share("refit_positive").alias("refit_pct"), "changed",
    )


UNSURE_MENTIONS_SQL = """
SELECT partition, offset, keyword, text, dateTime, probability, prediction
FROM scored_mentions
WHERE probability BETWEEN 0.49 AND 0.51
"""
UNSURE_MENTIONS_SCHEMA = (
    "partition int, offset bigint, keyword string, text string, dateTime timestamp, probability double, prediction double"
)


def unsure_mentions(spark: SparkSession, base_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The mentions that the model is unsure about, collected by an SQL statement on each scored batch."""
    folder = run_folder(spark, "sql-stream")
    _run(
        scoring.start_sql_stream(
            stream_table(spark, base_dir, "topic_messages", files_per_trigger), _terms(spark, base_dir).keywords,
            _frozen(spark, base_dir), UNSURE_MENTIONS_SQL, f"{folder}/out", f"{folder}/checkpoint",
        )
    )
    rows = read_batches(spark, f"{folder}/out", UNSURE_MENTIONS_SCHEMA)
    return rows.drop("stream_id", "batch_id")


def _relay(spark: SparkSession, base_dir: str, folder: str, cap: int) -> str:
    terms = _terms(spark, base_dir)
    out = table_path(folder, "topic_messages")
    relay.Relay(
        terms.track_terms, terms.languages, out, f"{folder}/staging", f"{folder}/relay-checkpoint", cap=cap
    ).run(stream_table(spark, base_dir, "feed_posts"))
    return out


def relay_tracked_posts(spark: SparkSession, base_dir: str, cap: int = config.INGEST_CAP) -> DataFrame:
    """Relay filtered feed posts as JSON topic messages, at most ``cap`` per 120 s cycle."""
    folder = run_folder(spark, "relay")
    out = _relay(spark, base_dir, folder, cap)
    return read_batches(spark, out, relay.RELAY_SCHEMA).select("cycle_start", "post_id", "created_at", "value")


def relay_score_report_frozen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relay, score the relayed messages as a stream and report class shares per keyword."""
    return _relay_score_report(spark, base_dir, run_folder(spark, "relay-report"), _frozen(spark, base_dir))


def run_sentiment_service(
    spark: SparkSession, base_dir: str, csv_folder: str, folder: str | None = None, params: ModelParams = ModelParams()
) -> DataFrame:
    """The whole service: train on CSV files, relay the feed, score the relayed stream and report class shares.

    ``folder`` holds the model, the relayed messages, the counts and the
    streams' checkpoints.  After a stop, a run with the same folder goes on
    where the last one ended, with the same model.
    """
    folder = folder or run_folder(spark, "service")
    saved = f"{folder}/model"
    # Written last, so that a model cut short is fitted again.
    mark = f"{folder}/model-ready"
    if read_folder(spark, mark, "model string").isEmpty():
        parsed = corpus.parse_lines(corpus.read_csv_lines(spark, csv_folder))
        quarantine(spark, corpus.rejected_lines(parsed).select("line_id", "file", "line", "reason"), "corpus")
        fit_sentiment_model(corpus.accepted_lines(parsed), params).write().overwrite().save(saved)
        spark.createDataFrame([(saved,)], "model string").write.mode("append").parquet(mark)
    shares = _relay_score_report(spark, base_dir, folder, scoring.pipeline_scorer(PipelineModel.load(saved)))
    return shares.withColumn("keyword_total", F.sum("total").over(Window.partitionBy("keyword")))


def _relay_score_report(spark: SparkSession, base_dir: str, folder: str, scorer: scoring.Scorer) -> DataFrame:
    _relay(spark, base_dir, folder, config.INGEST_CAP)
    relayed = stream_table(spark, folder, "topic_messages")
    terms = _terms(spark, base_dir)
    counts = f"{folder}/counts"
    # The report reads the count table through the catalog, as the report command does.
    table = "relay_counts_" + uuid.uuid5(uuid.NAMESPACE_URL, folder).hex
    register_stream(spark, table, counts)
    _run(
        scoring.start_count_stream(
            relayed, terms.keywords, scorer, counts, f"{folder}/rejects", f"{folder}/score-checkpoint"
        )
    )
    return report.keyword_sentiment_report(spark.table(table), terms)


def dedupe_topic_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the topic as a stream and keep the first copy of each post."""
    folder = run_folder(spark, "dedupe")
    _run(analytics.start_dedupe(stream_table(spark, base_dir, "topic_messages"), f"{folder}/out", f"{folder}/checkpoint"))
    return analytics.read_dedupe(spark, f"{folder}/out")


def stream_event_time_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions per keyword and 10-minute window of the post's own time, read as a stream."""
    folder = run_folder(spark, "event-time")
    _run(
        analytics.start_event_time_counts(
            stream_table(spark, base_dir, "topic_messages"), _terms(spark, base_dir).keywords,
            f"{folder}/out", f"{folder}/checkpoint",
        )
    )
    return analytics.read_event_time_counts(spark, f"{folder}/out")


def stream_distinct_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct authors per keyword and hour over the feed read as a stream."""
    folder = run_folder(spark, "distinct-users")
    _run(
        analytics.start_distinct_users(
            stream_table(spark, base_dir, "feed_posts"), _terms(spark, base_dir).keywords,
            f"{folder}/out", f"{folder}/checkpoint",
        )
    )
    return analytics.read_distinct_users(spark, f"{folder}/out")


def approx_top_hashtags(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The most frequent hashtags per day over the feed read as a stream."""
    folder = run_folder(spark, "hashtags")
    _run(analytics.start_hashtag_counts(stream_table(spark, base_dir, "feed_posts"), f"{folder}/out", f"{folder}/checkpoint"))
    return analytics.read_top_hashtags(spark, f"{folder}/out", top)


def upsert_latest_post_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the feed into a post table keyed by post_id; the copy fetched last wins."""
    from moodgauge.streaming.posts import read_posts, start_post_upserts

    folder = run_folder(spark, "posts")
    _run(start_post_upserts(stream_table(spark, base_dir, "feed_posts"), f"{folder}/posts", f"{folder}/checkpoint"))
    return read_posts(spark, f"{folder}/posts")


def land_feed_posts_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land valid feed rows in a table partitioned by UTC day; quarantine rows without text."""
    from moodgauge.streaming.posts import land_by_day, read_landed

    folder = run_folder(spark, "landing")
    land_by_day(read_table(spark, base_dir, "feed_posts"), f"{folder}/feed_by_day", f"{folder}/quarantine")
    return read_landed(spark, f"{folder}/feed_by_day")

