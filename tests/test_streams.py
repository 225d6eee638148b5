"""Streams: replay safety, restart, stream equals batch, and stream-side analytics."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from moodgauge.operators.counts_table import compact
from moodgauge.operators.frozen_model import load_classifier
from moodgauge.plans import stream_jobs, topic_jobs
from moodgauge.sources.tables import SCHEMAS, read_table, stream_table
from moodgauge.streaming import analytics, scoring
from moodgauge.streaming.sinks import read_batches, seed_table, write_batch
from tests.helpers import clean, decode, spark_rows

KEYWORDS = ["maga", "dictator", "impeach", "drain", "swamp", "comey"]


def test_write_batch_replaces_only_its_own_batch(spark, tmp_path):
    # Made-up count rows; only their identity matters here.
    path = str(tmp_path / "counts")
    schema = "keyword string, total bigint"
    rows = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    seed_table(spark.createDataFrame([("old", 9)], schema), path)
    write_batch(rows, path, "s1", 0)
    write_batch(rows, path, "s1", 0)
    write_batch(rows.limit(1), path, "s1", 1)
    write_batch(spark.createDataFrame([], schema), path, "s1", 2)
    write_batch(rows, path, "s2", 0)
    got = Counter((r.keyword, r.total) for r in read_batches(spark, path, schema).collect())
    assert got == Counter({("old", 9): 1, ("a", 1): 3, ("b", 2): 2})


def _frozen_scorer(spark, base):
    return scoring.frozen_scorer(read_table(spark, base, "word_vectors"), load_classifier(read_table(spark, base, "classifier_weights")))


def test_stream_equals_batch_across_restart(spark, sf001, tmp_path):
    topic = read_table(spark, sf001, "topic_messages")
    cut = topic.approxQuantile("offset", [0.5], 0.0)[0]
    src = tmp_path / "src"
    topic.where(F.col("offset") < cut).coalesce(1).write.parquet(str(src / "topic_messages.parquet"))
    counts, rejects, ck = str(tmp_path / "counts"), str(tmp_path / "rejects"), str(tmp_path / "ck")

    def run():
        stream = stream_table(spark, str(src), "topic_messages")
        scoring.start_count_stream(stream, KEYWORDS, _frozen_scorer(spark, sf001), counts, rejects, ck).awaitTermination()

    run()
    first = read_batches(spark, counts, scoring.COUNTS_SCHEMA).count()
    run()  # restart with nothing new: no batch, nothing doubled
    assert read_batches(spark, counts, scoring.COUNTS_SCHEMA).count() == first
    topic.where(F.col("offset") >= cut).coalesce(1).write.mode("append").parquet(str(src / "topic_messages.parquet"))
    run()
    stored = read_batches(spark, counts, scoring.COUNTS_SCHEMA)
    assert stored.select("batch_id").distinct().count() == 2
    got = spark_rows(compact(stored.select("keyword", "prediction", "dateTime", "total")))
    assert got == spark_rows(topic_jobs.count_scored_mentions(spark, sf001))
    n_rejects = read_batches(spark, rejects, scoring.REJECTS_SCHEMA).count()
    assert n_rejects == topic_jobs.message_rejects(spark, sf001).count()


def test_stream_job_equals_batch_job(spark, sf001):
    assert spark_rows(stream_jobs.stream_keyword_counts_frozen(spark, sf001)) == spark_rows(
        topic_jobs.count_scored_mentions(spark, sf001)
    )


def test_appended_counts_do_not_depend_on_the_number_of_files(spark, sf001, tmp_path):
    for name in ("prediction_counts", "tracked_terms", "word_vectors", "classifier_weights"):
        read_table(spark, sf001, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    topic = read_table(spark, sf001, "topic_messages")
    topic.repartitionByRange(3, F.pmod("offset", F.lit(3))).write.parquet(str(tmp_path / "topic_messages.parquet"))
    split = stream_jobs.append_counts_replay_safe(spark, str(tmp_path), files_per_trigger=1)
    assert spark_rows(split) == spark_rows(stream_jobs.append_counts_replay_safe(spark, sf001))


def test_append_keeps_stored_rows(spark, sf001):
    table = spark_rows(stream_jobs.append_counts_replay_safe(spark, sf001))
    stored = spark_rows(read_table(spark, sf001, "prediction_counts"))
    fresh = spark_rows(topic_jobs.count_scored_mentions(spark, sf001))
    assert table == stored + fresh


def _decoded(spark, base):
    out = []
    for r in read_table(spark, base, "topic_messages").orderBy("partition", "offset").collect():
        status, obj = decode(r.value)
        if status == "ok":
            out.append((r, obj))
    return out


def test_dedupe_keeps_first_copy(spark, sf001):
    seen, want = set(), set()
    for r, obj in _decoded(spark, sf001):
        pid = obj.get("post_id") if isinstance(obj.get("post_id"), int) else None
        if pid is None:
            want.add((r.partition, r.offset))
        elif pid not in seen:
            seen.add(pid)
            want.add((r.partition, r.offset))
    got = {(r.partition, r.offset) for r in stream_jobs.dedupe_topic_messages(spark, sf001).collect()}
    assert got == want


def test_event_time_counts_brute_force(spark, sf001):
    mentions, posts = Counter(), {}
    for r, obj in _decoded(spark, sf001):
        ts = obj.get("ts")
        if not isinstance(ts, str):
            continue
        try:
            t = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
        except ValueError:
            continue
        w = int(t.timestamp()) // 600 * 600
        text = clean(obj["text"])
        pid = obj.get("post_id") if isinstance(obj.get("post_id"), int) else None
        for k in KEYWORDS:
            if k in text:
                mentions[(k, w)] += 1
                if pid is not None:
                    posts.setdefault((k, w), set()).add(pid)
    got = {
        (r.keyword, int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp())): (r.mentions, r.distinct_posts)
        for r in stream_jobs.stream_event_time_counts(spark, sf001).collect()
    }
    assert got == {k: (n, len(posts.get(k, ()))) for k, n in mentions.items()}


def test_distinct_users_within_five_percent(spark, sf001):
    feed = read_table(spark, sf001, "feed_posts").collect()
    users = {}
    for r in feed:
        if r.text is None:
            continue
        text = clean(r.text)
        h = int(r.created_at.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600 * 3600
        for k in KEYWORDS:
            if k in text:
                users.setdefault((k, h), set()).add(r.user_id)
    got = {
        (r.keyword, int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp())): r.users_approx
        for r in stream_jobs.stream_distinct_users_approx(spark, sf001).collect()
    }
    assert got.keys() == users.keys()
    for k, v in got.items():
        assert abs(v - len(users[k])) <= 0.05 * len(users[k])


def test_top_hashtags_error_bounds(spark, sf001):
    feed = read_table(spark, sf001, "feed_posts").collect()
    per_day = {}
    for r in feed:
        for h in r.hashtags or []:
            if h is not None:
                per_day.setdefault(r.created_at.date(), Counter())[h.lower()] += 1
    got = stream_jobs.approx_top_hashtags(spark, sf001).collect()
    for day, counts in per_day.items():
        n = sum(counts.values())
        rows = [r for r in got if r.day == day]
        assert len(rows) <= 20
        reported = {r.hashtag: r.count_estimate for r in rows}
        for h, c in reported.items():
            assert abs(c - counts[h]) <= 0.01 * n
        for h, c in counts.items():
            if c > 0.05 * n:
                assert h in reported
        twentieth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
        for h in reported:
            assert counts[h] >= twentieth - 0.02 * n


def test_upsert_and_landing(spark, sf001):
    posts = stream_jobs.upsert_latest_post_versions(spark, sf001)
    feed = read_table(spark, sf001, "feed_posts")
    assert posts.count() == feed.select("post_id").distinct().count()
    latest = feed.groupBy("post_id").agg(F.max("fetched_at").alias("m"))
    assert posts.join(latest, "post_id").where(F.col("fetched_at") != F.col("m")).count() == 0
    landed = stream_jobs.land_feed_posts_by_day(spark, sf001)
    assert landed.count() == feed.where(F.col("text").isNotNull()).count()
    assert landed.where(F.col("day") != F.to_date("created_at")).count() == 0


def test_relay_matches_batch_cap(spark, sf001):
    from moodgauge.plans import feed_jobs

    relayed = stream_jobs.relay_tracked_posts(spark, sf001, cap=25)
    drops = feed_jobs.relay_cycle_drops(spark, sf001, cap=25)
    assert relayed.count() == drops.agg(F.sum("kept")).first()[0]
    per_cycle = relayed.groupBy("cycle_start").count()
    assert per_cycle.where(F.col("count") > 25).count() == 0
    assert SCHEMAS["feed_posts"]


def test_relay_stream_equals_batch_relay(spark, sf001):
    import json

    from moodgauge.operators.relay import relay_messages
    from moodgauge.sources.terms import load_tracked_terms

    terms = load_tracked_terms(read_table(spark, sf001, "tracked_terms"))
    batch = relay_messages(read_table(spark, sf001, "feed_posts"), terms.track_terms, terms.languages, cap=25)
    stream = stream_jobs.relay_tracked_posts(spark, sf001, cap=25)

    def decoded(df):
        return Counter(
            (r.cycle_start, r.post_id, r.created_at, json.dumps(json.loads(bytes(r.value)), sort_keys=True))
            for r in df.collect()
        )

    assert decoded(stream) == decoded(batch)


def test_trained_stream_totals_are_mention_counts(spark, sf001):
    got = Counter()
    for r in stream_jobs.stream_keyword_sentiment(spark, sf001).collect():
        got[(r.keyword, r.dateTime)] += r.total
    want = Counter()
    for r in topic_jobs.count_scored_mentions(spark, sf001).collect():
        want[(r.keyword, r.dateTime)] += r.total
    assert got == want


def test_relanding_a_day_replaces_only_that_day(spark, sf001, tmp_path):
    from moodgauge.streaming.posts import land_by_day, read_landed

    feed = read_table(spark, sf001, "feed_posts")
    table, quarantine = str(tmp_path / "landed"), str(tmp_path / "quarantine")
    land_by_day(feed, table, quarantine)
    before = spark_rows(read_landed(spark, table))
    one_day = feed.where(F.to_date("created_at") == F.lit("2026-05-05"))
    land_by_day(one_day, table, quarantine)
    land_by_day(one_day, table, quarantine)
    assert spark_rows(read_landed(spark, table)) == before
    assert spark.read.parquet(quarantine).count() == feed.where(F.col("text").isNull()).count()


def test_upsert_batches_are_idempotent_and_order_free(spark, sf001, tmp_path):
    from moodgauge.streaming.posts import append_posts, read_posts

    feed = read_table(spark, sf001, "feed_posts")
    late = feed.where(F.col("fetched_at") >= F.lit("2026-05-07"))
    early = feed.where(F.col("fetched_at") < F.lit("2026-05-07"))
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    for batch_id, part in ((0, late), (1, early), (1, early)):
        append_posts(part, a, "s", batch_id)
    append_posts(feed, b, "s", 0)
    assert spark_rows(read_posts(spark, a)) == spark_rows(read_posts(spark, b))


def test_dedupe_keeps_lowest_copy_across_batches(spark, tmp_path):
    import json

    from moodgauge.sources.tables import SCHEMAS

    # Made-up messages: post 42 first arrives in partition 1, then a lower copy
    # arrives in partition 0 in a later file; one message has no post id.
    def msg(partition, offset, post_id, text):
        value = json.dumps({"post_id": post_id, "text": text}).encode()
        return ("t", partition, offset, dt.datetime(2026, 5, 4), None, value)

    src = tmp_path / "src" / "topic_messages.parquet"
    first = [msg(1, 5, 42, "copy in partition one"), msg(1, 6, 7, "other post")]
    second = [msg(0, 100, 42, "copy in partition zero"), msg(0, 101, None, "no id"), msg(0, 102, 7, "later copy")]
    for rows in (first, second):
        spark.createDataFrame(rows, SCHEMAS["topic_messages"]).coalesce(1).write.mode("append").parquet(str(src))
    stream = stream_table(spark, str(tmp_path / "src"), "topic_messages")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    analytics.start_dedupe(stream, out, ck).awaitTermination()
    got = sorted((r.partition, r.offset, r.post_id) for r in analytics.read_dedupe(spark, out).collect())
    assert got == [(0, 100, 42), (0, 101, None), (0, 102, 7)]


def test_replayed_batch_and_new_checkpoint(spark, sf001, tmp_path):
    import os

    counts, rejects = str(tmp_path / "counts"), str(tmp_path / "rejects")

    def run(ck):
        stream = stream_table(spark, sf001, "topic_messages")
        scoring.start_count_stream(stream, KEYWORDS, _frozen_scorer(spark, sf001), counts, rejects, ck).awaitTermination()

    def total():
        return read_batches(spark, counts, scoring.COUNTS_SCHEMA).agg(F.sum("total")).first()[0]

    first_ck = str(tmp_path / "ck1")
    run(first_ck)
    once = total()
    # Drop the commit marker of the last batch: the restart must replay it.
    commits = os.path.join(first_ck, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run(first_ck)
    assert total() == once
    # A second stream with its own checkpoint adds its rows beside the first stream's.
    run(str(tmp_path / "ck2"))
    stored = read_batches(spark, counts, scoring.COUNTS_SCHEMA)
    assert stored.select("stream_id").distinct().count() == 2
    assert total() == 2 * once


def test_processing_time_stamp(spark, sf001, tmp_path):
    counts = str(tmp_path / "counts")
    stream = stream_table(spark, sf001, "topic_messages")
    scoring.start_count_stream(
        stream, KEYWORDS, _frozen_scorer(spark, sf001), counts, str(tmp_path / "rejects"), str(tmp_path / "ck"),
        stamp="processing",
    ).awaitTermination()
    stored = read_batches(spark, counts, scoring.COUNTS_SCHEMA)
    assert stored.select("dateTime").distinct().count() == 1
    got = {(r.keyword, r.prediction): r.t for r in stored.groupBy("keyword", "prediction").agg(F.sum("total").alias("t")).collect()}
    want = {(r.keyword, r.prediction): r.t for r in topic_jobs.count_scored_mentions(spark, sf001).groupBy("keyword", "prediction").agg(F.sum("total").alias("t")).collect()}
    assert got == want


def test_relay_score_report_counts_relayed_mentions(spark, sf001):
    import json

    from moodgauge.operators.relay import relay_messages
    from moodgauge.sources.terms import load_tracked_terms

    terms = load_tracked_terms(read_table(spark, sf001, "tracked_terms"))
    relayed = relay_messages(read_table(spark, sf001, "feed_posts"), terms.track_terms, terms.languages).collect()
    want = Counter()
    for r in relayed:
        text = json.loads(bytes(r.value))["text"]
        for k in KEYWORDS:
            if text is not None and k in clean(text):
                want[k] += 1
    got = Counter()
    for r in stream_jobs.relay_score_report_frozen(spark, sf001).collect():
        got[r.keyword] += r.total
    assert got == want


def test_relay_hands_each_new_message_to_the_sink_once(spark, sf001, tmp_path):
    from moodgauge.sources.terms import load_tracked_terms
    from moodgauge.streaming.relay import Relay

    feed = read_table(spark, sf001, "feed_posts")
    cut = dt.datetime(2026, 5, 6, 12, 0)
    src = tmp_path / "src" / "feed_posts.parquet"
    feed.where(F.col("created_at") < F.lit(cut)).coalesce(1).write.parquet(str(src))
    terms = load_tracked_terms(read_table(spark, sf001, "tracked_terms"))
    sent = []

    def run():
        Relay(
            terms.track_terms, terms.languages, str(tmp_path / "topic"), str(tmp_path / "staging"), str(tmp_path / "ck"),
            cap=25, publish=lambda df: sent.extend((r.cycle, r["rank"], r.post_id) for r in df.collect()),
        ).run(stream_table(spark, str(tmp_path / "src"), "feed_posts"))

    run()
    feed.where(F.col("created_at") >= F.lit(cut)).coalesce(1).write.mode("append").parquet(str(src))
    run()
    stored = spark.read.parquet(str(tmp_path / "topic")).collect()
    assert len(sent) == len(set(sent)) == len(stored) > 0
