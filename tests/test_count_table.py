"""Count-table maintenance: compaction law, merge and backfill idempotence, catalog switch."""

import datetime as dt
from collections import Counter

from moodgauge.operators import counts_table, report
from moodgauge.plans import count_jobs, topic_jobs
from moodgauge.sources.tables import read_table
from moodgauge.sources.terms import load_tracked_terms
from tests.helpers import spark_rows


def test_compaction_keeps_reports(spark, sf001):
    stored = read_table(spark, sf001, "prediction_counts")
    compacted = count_jobs.compact_count_table(spark, sf001)
    terms = load_tracked_terms(read_table(spark, sf001, "tracked_terms"))
    assert spark_rows(report.sentiment_totals(compacted)) == spark_rows(report.sentiment_totals(stored))
    assert spark_rows(report.keyword_sentiment_report(compacted, terms)) == spark_rows(report.keyword_sentiment_report(stored, terms))
    keys = Counter((r.keyword, r.prediction, r.dateTime) for r in compacted.collect())
    assert max(keys.values()) == 1


def test_merge_replaces_keys_and_is_idempotent(spark, sf001):
    stored = read_table(spark, sf001, "prediction_counts")
    fresh = topic_jobs.count_scored_mentions(spark, sf001)
    once = counts_table.merge_counts(stored, fresh)
    twice = counts_table.merge_counts(once, fresh)
    assert spark_rows(once) == spark_rows(twice)
    fresh_keys = {(r.keyword, r.prediction, r.dateTime) for r in fresh.collect()}
    want = Counter(r for r in spark_rows(stored).elements() if r[:3] not in fresh_keys) + spark_rows(fresh)
    assert spark_rows(count_jobs.merge_batch_counts(spark, sf001)) == want


def test_backfill_replaces_only_the_range_and_is_idempotent(spark, sf001):
    start = dt.datetime(2026, 5, 6, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 5, 8, tzinfo=dt.timezone.utc)
    stored = read_table(spark, sf001, "prediction_counts")
    fresh = topic_jobs.frozen_counts_between(spark, sf001, start, end)
    once = counts_table.replace_range(stored, fresh, start, end)
    assert spark_rows(counts_table.replace_range(once, fresh, start, end)) == spark_rows(once)
    result = count_jobs.backfill_keyword_counts(spark, sf001)
    assert spark_rows(result) == spark_rows(once)
    lo, hi = start.replace(tzinfo=None), end.replace(tzinfo=None)
    outside = Counter(r for r in spark_rows(stored).elements() if not (lo <= r[2] < hi))
    inside_all = Counter(r for r in spark_rows(topic_jobs.count_scored_mentions(spark, sf001)).elements() if lo <= r[2] < hi)
    assert spark_rows(result) == outside + inside_all


def test_publish_switches_catalog_location(spark, sf001, tmp_path):
    stored = read_table(spark, sf001, "prediction_counts")
    first = counts_table.publish_version(spark, stored, "counts_switch_test", str(tmp_path))
    second = counts_table.publish_version(spark, counts_table.compact(stored), "counts_switch_test", str(tmp_path))
    assert first != second
    assert spark.table("counts_switch_test").count() == counts_table.compact(stored).count()
    location = [r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED counts_switch_test").collect() if r.col_name == "Location"]
    assert location and location[0].endswith(second.rsplit("/", 1)[-1])
