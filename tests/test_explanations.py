"""Audit of the count table and the words behind the scores, against hand-worked rows and plain Python."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from moodgauge.operators.counts_table import audit_counts
from moodgauge.operators.frozen_model import load_classifier
from moodgauge.plans import count_jobs, topic_jobs
from moodgauge.sources.tables import SCHEMAS, read_table

TIME = dt.datetime(2026, 5, 4, 12, 0)


def test_audit_names_what_is_wrong(spark):
    def counts(*rows):
        return spark.createDataFrame([(k, 1.0, t, n) for k, t, n in rows], SCHEMAS["prediction_counts"])

    # Made-up counts, one key per case.
    stored = counts(
        ("right", TIME, 5), ("split", TIME, 2), ("split", TIME, 3), ("twice", TIME, 4), ("twice", TIME, 4),
        ("wrong", TIME, 7), ("extra", TIME, 1), ("timeless", None, 6),
    )
    recount = counts(
        ("right", TIME, 5), ("split", TIME, 5), ("twice", TIME, 4), ("wrong", TIME, 8), ("gone", TIME, 9), ("timeless", None, 6)
    )
    got = {r.keyword: (r.stored_rows, r.stored_total, r.recounted_total, r.finding) for r in audit_counts(stored, recount).collect()}
    assert got == {
        "twice": (2, 8, 4, "repeated"), "wrong": (1, 7, 8, "different"),
        "extra": (1, 1, 0, "unexpected"), "gone": (0, 0, 9, "missing"),
    }


def test_audit_differences_add_up(spark, sf001):
    audit = count_jobs.audit_count_table(spark, sf001).collect()
    active = [r.keyword for r in read_table(spark, sf001, "tracked_terms").where("active").collect()]
    stored = sum(r.total for r in read_table(spark, sf001, "prediction_counts").collect() if r.keyword in active)
    recount = sum(r.total for r in topic_jobs.count_scored_mentions(spark, sf001).collect())
    assert sum(r.stored_total - r.recounted_total for r in audit) == stored - recount


def test_words_explain_the_scores(spark, sf001):
    got = defaultdict(float)
    rows = topic_jobs.keyword_sentiment_words(spark, sf001).collect()
    for r in rows:
        got[r.keyword] += r.contribution
    intercept = load_classifier(read_table(spark, sf001, "classifier_weights")).intercept
    want = defaultdict(float)
    for r in topic_jobs.score_mentions_frozen(spark, sf001).collect():
        want[r.keyword] += math.log(r.probability / (1 - r.probability)) - intercept
    assert got == pytest.approx(want, abs=1e-6)

    # Mentions of a word, counted from the cleaned texts.
    holding = Counter()
    for r in topic_jobs.tag_keyword_mentions(spark, sf001).collect():
        holding.update((r.keyword, word) for word in set(r.text.split(" ")))
    assert all(r.mentions == holding[r.keyword, r.word] for r in rows if r.word)
    assert len({(r.keyword, r.word) for r in rows}) == len(rows) > 0
