"""Streams that score with changing models, with vectors learned per batch, or run a user's SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from moodgauge.operators.frozen_model import load_classifier
from moodgauge.plans import stream_jobs, topic_jobs
from moodgauge.sources.tables import read_table, stream_table, table_path
from moodgauge.streaming import scoring
from moodgauge.streaming.sinks import read_batches

UTC = dt.timezone.utc
PROMOTED = dt.datetime(2026, 5, 6, 12, tzinfo=UTC)
RESTORED = dt.datetime(2026, 5, 9, tzinfo=UTC)


@pytest.fixture(scope="module")
def tables(spark, sf0001, tmp_path_factory):
    """The small tables, with the topic in four files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("tracked_terms", "word_vectors", "classifier_weights"):
        read_table(spark, sf0001, name).write.parquet(table_path(folder, name))
    read_table(spark, sf0001, "topic_messages").repartition(4, "offset").write.parquet(table_path(folder, "topic_messages"))
    return folder


@pytest.fixture(scope="module")
def mentions(spark, tables):
    return topic_jobs.score_mentions_frozen(spark, tables).collect()


def _models(spark, tables):
    vectors = read_table(spark, tables, "word_vectors")
    frozen = load_classifier(read_table(spark, tables, "classifier_weights"))
    return {name: scoring.frozen_scorer(vectors, replace(frozen, intercept=frozen.intercept + more)) for name, more in (("A", 0.0), ("B", 0.2))}


def test_each_window_counts_under_the_model_of_its_time(spark, tables, mentions, tmp_path):
    models, registry, folder = _models(spark, tables), str(tmp_path / "registry"), str(tmp_path / "run")
    scoring.promote(spark, registry, "B", PROMOTED)
    scoring.promote(spark, registry, "A", RESTORED)
    count = lambda: stream_jobs.count_across_releases(spark, tables, registry, models["A"], models.__getitem__, folder, 1)
    found = Counter({(r.keyword, r.prediction, r.dateTime, r.model): r.total for r in count().collect()})
    wanted = Counter()
    for r in mentions:
        begun = r.dateTime.replace(tzinfo=UTC) - dt.timedelta(seconds=60)
        model = None if begun < PROMOTED else "B" if begun < RESTORED else "A"
        odds = r.probability / (1 - r.probability) * (2.718281828459045**0.2 if model == "B" else 1)
        wanted[r.keyword, float(odds > 1), r.dateTime, model] += 1
    assert found == wanted and {key[3] for key in found} == {None, "A", "B"}
    # Another run over the same folder has nothing to add.
    assert Counter({(r.keyword, r.prediction, r.dateTime, r.model): r.total for r in count().collect()}) == wanted


def test_releases_score_texts_that_are_cleaned_once(spark, tables, tmp_path):
    model, plans = _models(spark, tables)["A"], []

    def noted(rows, *columns):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return model(rows, *columns)

    stream_jobs.count_across_releases(spark, tables, str(tmp_path / "registry"), noted, {}.__getitem__)
    # Texts are cleaned and tagged by generators; none is left between the kept rows and the scorer.
    assert plans and all("InMemoryRelation" in p and "Generate" not in p.split("InMemoryRelation")[0] for p in plans)


def test_a_promotion_needs_no_restart_and_leaves_earlier_windows_alone(spark, tables, tmp_path):
    models, registry = _models(spark, tables), str(tmp_path / "registry")
    score = scoring.scorer_in_force(registry, models["A"], models.__getitem__)
    # Made-up messages, one in each of two windows.
    rows = spark.createDataFrame([(1, "drain", PROMOTED), (2, "drain", PROMOTED + dt.timedelta(seconds=60))], "id int, text string, dateTime timestamp")
    used = lambda: {r.id: r.model for r in score(rows, ["id"], ["dateTime"]).collect()}
    assert used() == {1: None, 2: None}
    scoring.promote(spark, registry, "B", PROMOTED)
    assert used() == {1: None, 2: "B"}
    scoring.promote(spark, registry, "A")
    assert used() == {1: None, 2: "B"}
    assert score(rows.limit(0), ["id"], ["dateTime"]).isEmpty()


def test_sql_on_each_scored_batch(spark, tables, mentions, tmp_path):
    found = stream_jobs.unsure_mentions(spark, tables, files_per_trigger=1)
    wanted = {(r.partition, r.offset, r.keyword, r.dateTime, r.prediction) for r in mentions if 0.49 <= r.probability <= 0.51}
    assert {(r.partition, r.offset, r.keyword, r.dateTime, r.prediction) for r in found.collect()} == wanted and found.count() == len(wanted) > 0
    texts = {(r.partition, r.offset): r.text for r in topic_jobs.clean_post_text(spark, tables).collect()}
    assert all(r.text == texts[r.partition, r.offset] for r in found.collect())
    # A statement may aggregate; each batch then adds its own rows.
    out = str(tmp_path / "out")
    scoring.start_sql_stream(
        stream_table(spark, tables, "topic_messages", 1), ["drain", "maga"], _models(spark, tables)["A"],
        "SELECT keyword, count(*) AS times FROM scored_mentions GROUP BY keyword", out, str(tmp_path / "checkpoint"),
    ).awaitTermination()
    rows = read_batches(spark, out, "keyword string, times long")
    assert rows.select("batch_id").distinct().count() == 4
    assert dict(map(tuple, rows.groupBy("keyword").agg(F.sum("times")).collect())) == Counter(
        r.keyword for r in mentions if r.keyword in ("drain", "maga")
    )


def test_refit_vectors_next_to_the_frozen_ones(spark, tables, mentions):
    rows = stream_jobs.score_stream_with_refit(spark, tables, files_per_trigger=2).collect()
    assert {r.keyword: (r.mentions, r.frozen_positive) for r in rows} == {
        k: (n, sum(m.keyword == k and m.prediction == 1 for m in mentions)) for k, n in Counter(m.keyword for m in mentions).items()
    }
    for r in rows:
        assert abs(r.refit_positive - r.frozen_positive) <= r.changed <= r.mentions
        assert r.refit_pct == pytest.approx(100 * r.refit_positive / r.mentions, abs=0.0501)
