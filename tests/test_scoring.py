"""Frozen-model embedding and classification, checked with numpy."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodgauge.functions.text import default_stop_words
from moodgauge.operators import frozen_model
from moodgauge.operators.topk import top_k_per_group
from moodgauge.plans import topic_jobs
from moodgauge.sources.tables import read_table
from tests.helpers import clean, decode, tokenize

KEYWORDS = ["maga", "dictator", "impeach", "drain", "swamp", "comey"]


@pytest.fixture(scope="module")
def frozen(spark, sf001):
    vectors = {r.word: np.array(r.vector) for r in read_table(spark, sf001, "word_vectors").collect()}
    w = read_table(spark, sf001, "classifier_weights").first()
    return vectors, np.array(w.coefficients), w.intercept, w.threshold


@pytest.fixture(scope="module")
def messages(spark, sf001):
    rows = read_table(spark, sf001, "topic_messages").collect()
    out = {}
    for r in rows:
        status, obj = decode(r.value)
        if status == "ok":
            out[(r.partition, r.offset)] = (r.timestamp, clean(obj["text"]))
    return out


def _features(text, vectors, stop):
    toks = [t for t in tokenize(text) if t.lower() not in stop]
    if not toks:
        return np.zeros(3)
    s = np.zeros(3)
    for t in toks:
        if t in vectors:
            s += vectors[t]
    return s / len(toks)


def test_embedding_and_classifier_match_numpy(spark, sf001, frozen, messages):
    vectors, w, b, t = frozen
    stop = set(default_stop_words())
    emb = {(r.partition, r.offset): np.array(r.features) for r in topic_jobs.embed_messages_frozen(spark, sf001).collect()}
    cls = {(r.partition, r.offset): r for r in topic_jobs.classify_features(spark, sf001).collect()}
    assert emb.keys() == messages.keys() == cls.keys()
    for k, (_, text) in messages.items():
        f = _features(text, vectors, stop)
        assert np.allclose(emb[k], f, atol=1e-12)
        z = float(w @ f + b)
        p = 1 / (1 + math.exp(-z))
        assert cls[k].raw_margin == pytest.approx(z, abs=1e-12)
        assert cls[k].probability == pytest.approx(p, abs=1e-12)
        assert cls[k].prediction == (1.0 if p > t else 0.0)


def test_large_vocabularies_are_looked_up_in_two_parts(spark, monkeypatch):
    # Made-up texts: "the" is in all of them, "zz" is frequent but unknown, and one text is empty.
    texts = [(i, ["the", "zz", f"w{i % 7}", "the"] if i else []) for i in range(60)]
    rows = spark.createDataFrame(texts, "id long, words array<string>")
    known = {"the": [1.0, 2.0, 3.0]} | {f"w{i}": [float(i), 0.5, -1.0] for i in range(5)}
    vectors = spark.createDataFrame(list(known.items()), "word string, vector array<double>")
    monkeypatch.setattr(frozen_model, "FREQUENT_WORDS", 2)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = {r.id: r.features for r in frozen_model.embed_tokens(rows, ["id"], "words", vectors).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found.keys() == {i for i, _ in texts}
    for i, words in texts:
        want = np.sum([known.get(w, [0.0] * 3) for w in words] or [[0.0] * 3], axis=0) / max(len(words), 1)
        assert np.allclose(found[i], want)


def test_counts_are_mention_counts(spark, sf001, frozen, messages):
    vectors, w, b, t = frozen
    stop = set(default_stop_words())
    want = Counter()
    for ts, text in messages.values():
        kws = [k for k in KEYWORDS if k in text]
        if not kws:
            continue
        p = 1 / (1 + math.exp(-(float(w @ _features(text, vectors, stop)) + b)))
        pred = 1.0 if p > t else 0.0
        end = (int(ts.timestamp()) // 60 + 1) * 60
        for k in kws:
            want[(k, pred, end)] += 1
    got = {
        (r.keyword, r.prediction, int(r.dateTime.replace(tzinfo=__import__("datetime").timezone.utc).timestamp())): r.total
        for r in topic_jobs.count_scored_mentions(spark, sf001).collect()
    }
    assert got == dict(want)
    mentions = topic_jobs.score_mentions_frozen(spark, sf001).count()
    assert sum(got.values()) == mentions


def test_preview_is_first_rows_in_order(spark, sf001):
    rows = topic_jobs.preview_scored_mentions(spark, sf001).collect()
    keys = [(r.partition, r.offset, r.keyword) for r in rows]
    assert len(rows) == 20 and keys == sorted(keys)
    everything = sorted((r.partition, r.offset, r.keyword) for r in topic_jobs.score_mentions_frozen(spark, sf001).collect())
    assert keys == everything[:20]


def test_top_k_per_group_is_exact_under_skew(spark):
    # Made-up skewed counts: one group holds most rows, with ties broken by id.
    rows = [("hot", i, (i * 7919) % 50) for i in range(3000)] + [("cold", i, i % 3) for i in range(40)] + [("tiny", 1, 5)]
    df = spark.createDataFrame(rows, "g string, id int, n int")
    got = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("id").asc()], 5, spread_col="id", buckets=16)
    got = {(r.g, r["rank"]): r.id for r in got.collect()}
    for g in ("hot", "cold", "tiny"):
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        for i, r in enumerate(ranked):
            assert got[(g, i + 1)] == r[1]
    assert len(got) == 5 + 5 + 1


def test_context_words_brute_force(spark, sf001, messages):
    stop = set(default_stop_words())
    counts = Counter()
    for _, text in messages.values():
        for k in KEYWORDS:
            if k in text:
                for word in set(text.split(" ")):
                    if word and word not in stop and not any(x in word for x in KEYWORDS):
                        counts[(k, word)] += 1
    got = topic_jobs.keyword_context_words(spark, sf001).collect()
    for k in KEYWORDS:
        want = sorted([(w, n) for (kk, w), n in counts.items() if kk == k], key=lambda x: (-x[1], x[0]))[:10]
        mine = sorted([(r["rank"], r.word, r.mentions) for r in got if r.keyword == k])
        assert [(w, n) for _, w, n in mine] == want


def test_spikes_and_late_arrivals(spark, sf001):
    spikes = topic_jobs.keyword_spike_minutes(spark, sf001).collect()
    for r in spikes:
        assert r.mentions > r.mean_mentions + 3 * r.sd_mentions
    late = topic_jobs.late_arrival_report(spark, sf001).collect()
    assert late and all(r.late_messages <= r.messages for r in late)


def test_sliding_windows_cover_each_mention_six_times(spark, sf001):
    sliding = topic_jobs.sliding_sentiment_share(spark, sf001)
    total = sliding.agg(F.sum("mentions")).first()[0]
    assert total == 6 * topic_jobs.score_mentions_frozen(spark, sf001).count()
    assert sliding.where(F.col("positive") > F.col("mentions")).count() == 0


def test_quantiles_are_observed_lengths(spark, sf001):
    tagged = topic_jobs.tag_keyword_mentions(spark, sf001).collect()
    lengths = {}
    for r in tagged:
        lengths.setdefault(r.keyword, []).append(len(r.text))
    for r in topic_jobs.text_length_quantiles_approx(spark, sf001).collect():
        xs = sorted(lengths[r.keyword])
        n = len(xs)
        assert r.mentions == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= max(0.01 * n, 1)


def test_union_of_keyword_branches_equals_one_pass_tagging(spark, sf001):
    from moodgauge.operators.keywords import tag_mentions, union_mentions
    from moodgauge.operators.mentions import cleaned_messages
    from tests.helpers import spark_rows

    cleaned = cleaned_messages(read_table(spark, sf001, "topic_messages")).select("partition", "offset", "text")
    assert spark_rows(tag_mentions(cleaned, KEYWORDS)) == spark_rows(union_mentions(cleaned, KEYWORDS).select("partition", "offset", "text", "keyword"))


def test_sql_view_count_equals_dataframe_count(spark, sf001):
    from moodgauge.operators.mentions import count_mentions, count_mentions_sql
    from tests.helpers import spark_rows

    scored = topic_jobs.score_mentions_frozen(spark, sf001)
    assert spark_rows(count_mentions_sql(scored)) == spark_rows(count_mentions(scored))


def test_refit_scorer_keeps_mention_totals(spark, sf001, tmp_path):
    from moodgauge.operators import model as mdl
    from moodgauge.sources import corpus
    from moodgauge.sources.messages import DECODED_COLUMNS, decode_messages
    from moodgauge.streaming.scoring import count_batch, refit_embedding_scorer

    sentences = corpus.labeled_sentences(read_table(spark, sf001, "corpus_lines"), "stream_train")
    classifier = mdl.classifier_of(mdl.fit_sentiment_model(sentences))
    msgs = decode_messages(read_table(spark, sf001, "topic_messages")).where("reason IS NULL").select(*DECODED_COLUMNS)
    counts = count_batch(msgs, KEYWORDS, refit_embedding_scorer(classifier))
    per_key = {(r.keyword, r.dateTime): 0 for r in counts.collect()}
    for r in counts.collect():
        per_key[(r.keyword, r.dateTime)] += r.total
    frozen = {}
    for r in topic_jobs.count_scored_mentions(spark, sf001).collect():
        frozen[(r.keyword, r.dateTime)] = frozen.get((r.keyword, r.dateTime), 0) + r.total
    assert per_key == frozen


@pytest.fixture(scope="module")
def message_scores(spark, sf001, frozen):
    """(timestamp, user_id, cleaned text, tokens, prediction) per accepted message, by numpy."""
    vectors, w, b, t = frozen
    stop = set(default_stop_words())
    out = []
    for r in read_table(spark, sf001, "topic_messages").collect():
        status, obj = decode(r.value)
        if status != "ok":
            continue
        text = clean(obj["text"])
        toks = [x for x in tokenize(text) if x.lower() not in stop]
        p = 1 / (1 + math.exp(-(float(w @ _features(text, vectors, stop)) + b)))
        user = (obj.get("user") or {}).get("id")
        out.append((r.timestamp, user if isinstance(user, int) else None, text, toks, 1.0 if p > t else 0.0))
    return out


def test_vocabulary_coverage_brute_force(spark, sf001, frozen, message_scores):
    vectors = frozen[0]
    want = {}
    for ts, _, text, toks, _ in message_scores:
        if any(k in text for k in KEYWORDS):
            m, n, k = want.get(ts.date(), (0, 0, 0))
            want[ts.date()] = (m + 1, n + len(toks), k + sum(1 for x in toks if x in vectors))
    got = {r.day: (r.messages, r.tokens, r.known_tokens) for r in topic_jobs.embedding_vocabulary_coverage(spark, sf001).collect()}
    assert got == want


def test_user_profile_brute_force(spark, sf001, message_scores):
    want = {}
    for _, user, text, _, pred in message_scores:
        if user is None:
            continue
        for k in KEYWORDS:
            if k in text:
                m, p = want.get(user, (0, 0))
                want[user] = (m + 1, p + (pred == 1.0))
    got = {r.user_id: (r.mentions, r.positive) for r in topic_jobs.user_sentiment_profile(spark, sf001).collect()}
    assert got == want


def test_sliding_share_brute_force(spark, sf001, message_scores):
    import datetime as dt

    want = {}
    for ts, _, text, _, pred in message_scores:
        sec = int(ts.replace(tzinfo=dt.timezone.utc).timestamp())
        for k in KEYWORDS:
            if k in text:
                last = sec // 600 * 600
                for start in range(last - 3000, last + 1, 600):
                    m, p = want.get((k, start), (0, 0))
                    want[(k, start)] = (m + 1, p + (pred == 1.0))
    got = {
        (r.keyword, int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp())): (r.mentions, r.positive)
        for r in topic_jobs.sliding_sentiment_share(spark, sf001).collect()
    }
    assert got == want


def test_keyword_first_seen_brute_force(spark, sf001):
    want = {}
    for r in read_table(spark, sf001, "topic_messages").collect():
        status, obj = decode(r.value)
        if status != "ok":
            continue
        text = clean(obj["text"])
        for k in KEYWORDS:
            if k in text:
                key = (r.timestamp.date(), k)
                first, n = want.get(key, (None, 0))
                cand = (r.timestamp, r.partition, r.offset)
                want[key] = (cand if first is None or cand < first else first, n + 1)
    got = {
        (r.day, r.keyword): ((r.first_seen, r.partition, r.offset), r.mentions)
        for r in topic_jobs.keyword_first_seen(spark, sf001).collect()
    }
    assert got == want


def test_keyword_burst_sources_brute_force(spark, sf001):
    import datetime as dt

    spikes = {(r.keyword, r.minute_start) for r in topic_jobs.keyword_spike_minutes(spark, sf001).collect()}
    per = Counter()
    for r in read_table(spark, sf001, "topic_messages").collect():
        status, obj = decode(r.value)
        user = (obj or {}).get("user") or {}
        uid = user.get("id") if isinstance(user, dict) else None
        if status != "ok" or not isinstance(uid, int):
            continue
        minute = dt.datetime.fromtimestamp(int(r.timestamp.replace(tzinfo=dt.timezone.utc).timestamp()) // 60 * 60, dt.timezone.utc).replace(tzinfo=None)
        text = clean(obj["text"])
        for k in KEYWORDS:
            if k in text and (k, minute) in spikes:
                per[(k, minute, uid)] += 1
    got = {(r.keyword, r.minute_start, r["rank"]): (r.user_id, r.mentions) for r in topic_jobs.keyword_burst_sources(spark, sf001).collect()}
    want = {}
    for k, m in spikes:
        authors = sorted([(u, n) for (kk, mm, u), n in per.items() if (kk, mm) == (k, m)], key=lambda x: (-x[1], x[0]))[:5]
        for i, (u, n) in enumerate(authors):
            want[(k, m, i + 1)] = (u, n)
    assert got == want and got


def test_keyword_pair_sentiment_brute_force(spark, sf001, message_scores):
    want = {}
    for _, _, text, _, pred in message_scores:
        kws = sorted(k for k in KEYWORDS if k in text)
        for i, a in enumerate(kws):
            for b in kws[i + 1:]:
                m, p = want.get((a, b), (0, 0))
                want[(a, b)] = (m + 1, p + (pred == 1.0))
    got = {(r.keyword_a, r.keyword_b): (r.messages, r.positive) for r in topic_jobs.keyword_pair_sentiment(spark, sf001).collect()}
    assert got == want


def test_flagship_report_equals_report_of_batch_counts(spark, sf001):
    from moodgauge.operators.report import keyword_sentiment_report
    from moodgauge.sources.terms import load_tracked_terms
    from tests.helpers import spark_rows

    terms = load_tracked_terms(read_table(spark, sf001, "tracked_terms"))
    expected = keyword_sentiment_report(topic_jobs.count_scored_mentions(spark, sf001), terms)
    assert spark_rows(topic_jobs.topic_sentiment_report(spark, sf001)) == spark_rows(expected)
