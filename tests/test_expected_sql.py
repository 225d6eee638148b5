"""Each job with DuckDB SQL returns exactly what DuckDB computes from the same tables."""

import pytest

from moodgauge.plans import corpus_jobs, count_jobs, feed_jobs, topic_jobs
from tests.helpers import duck_rows, spark_rows

TABLES = ["feed_posts", "topic_messages", "prediction_counts", "tracked_terms", "corpus_lines"]

CASES = [
    (count_jobs.sentiment_totals, count_jobs.SENTIMENT_TOTALS_SQL),
    (count_jobs.sentiment_share, count_jobs.SENTIMENT_SHARE_SQL),
    (count_jobs.keyword_sentiment_report, count_jobs.KEYWORD_SENTIMENT_REPORT_SQL),
    (count_jobs.keyword_report_slice, count_jobs.KEYWORD_REPORT_SLICE_SWAMP_SQL),
    (count_jobs.hourly_keyword_trend, count_jobs.HOURLY_KEYWORD_TREND_SQL),
    (count_jobs.daily_sentiment_share, count_jobs.DAILY_SENTIMENT_SHARE_SQL),
    (count_jobs.sentiment_shift_alerts, count_jobs.SENTIMENT_SHIFT_ALERTS_SQL),
    (count_jobs.sentiment_by_hour_of_day, count_jobs.SENTIMENT_BY_HOUR_OF_DAY_SQL),
    (count_jobs.dedupe_count_replays, count_jobs.DEDUPE_COUNT_REPLAYS_SQL),
    (count_jobs.compact_count_table, count_jobs.COMPACT_COUNT_TABLE_SQL),
    (feed_jobs.language_filter_posts, feed_jobs.LANGUAGE_FILTER_POSTS_SQL),
    (feed_jobs.term_filter_posts, feed_jobs.TERM_FILTER_POSTS_SQL),
    (feed_jobs.relay_cycle_drops, feed_jobs.RELAY_CYCLE_DROPS_SQL),
    (feed_jobs.cap_posts_per_cycle, feed_jobs.CAP_POSTS_PER_CYCLE_SQL),
    (feed_jobs.high_volume_accounts, feed_jobs.HIGH_VOLUME_ACCOUNTS_SQL),
    (topic_jobs.assign_scoring_windows, topic_jobs.ASSIGN_SCORING_WINDOWS_SQL),
    (topic_jobs.message_rejects, topic_jobs.MESSAGE_REJECTS_SQL),
    (topic_jobs.clean_post_text, topic_jobs.CLEAN_POST_TEXT_SQL),
    (topic_jobs.tag_keyword_mentions, topic_jobs.TAG_KEYWORD_MENTIONS_SQL),
    (topic_jobs.posts_containing_keyword, topic_jobs.POSTS_CONTAINING_KEYWORD_SWAMP_SQL),
    (topic_jobs.keyword_cooccurrence, topic_jobs.KEYWORD_COOCCURRENCE_SQL),
    (topic_jobs.keyword_spike_minutes, topic_jobs.KEYWORD_SPIKE_MINUTES_SQL),
    (topic_jobs.late_arrival_report, topic_jobs.LATE_ARRIVAL_REPORT_SQL),
    (topic_jobs.keyword_first_seen, topic_jobs.KEYWORD_FIRST_SEEN_SQL),
    (feed_jobs.keyword_language_mix, feed_jobs.KEYWORD_LANGUAGE_MIX_SQL),
    (feed_jobs.country_hourly_volume, feed_jobs.COUNTRY_HOURLY_VOLUME_SQL),
    (feed_jobs.repost_share_per_keyword, feed_jobs.REPOST_SHARE_PER_KEYWORD_SQL),
    (feed_jobs.top_accounts_per_keyword, feed_jobs.TOP_ACCOUNTS_PER_KEYWORD_SQL),
    (feed_jobs.top_hashtags_per_keyword, feed_jobs.TOP_HASHTAGS_PER_KEYWORD_SQL),
    (feed_jobs.most_reposted_posts, feed_jobs.MOST_REPOSTED_POSTS_SQL),
    (corpus_jobs.parse_labeled_corpus, corpus_jobs.PARSE_LABELED_CORPUS_SQL),
    (corpus_jobs.corpus_line_rejects, corpus_jobs.CORPUS_LINE_REJECTS_SQL),
    (corpus_jobs.corpus_label_balance, corpus_jobs.CORPUS_LABEL_BALANCE_SQL),
    (corpus_jobs.train_test_overlap, corpus_jobs.TRAIN_TEST_OVERLAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_duckdb_sql(spark, data_root, job, sql, scale):
    base = f"{data_root}/{scale}"
    got = spark_rows(job(spark, base))
    want = duck_rows(sql, base, TABLES)
    if scale == "sf0.01":
        assert sum(want.values()) > 0
    assert got == want
