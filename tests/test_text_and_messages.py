"""Cleaning, tagging and message decoding, checked against plain-Python versions of the rules."""

import json

import pytest
from pyspark.sql import functions as F

from moodgauge.functions.text import clean_text
from moodgauge.plans import topic_jobs
from moodgauge.sources.tables import read_table
from tests.helpers import clean, decode

KEYWORDS = ["maga", "dictator", "impeach", "drain", "swamp", "comey"]

# Inputs are made up for the test: posts with mentions, links, entities,
# repost markers and odd whitespace.
CLEANING_CASES = [
    ("RT @user: Drain the SWAMP!!! https://example.com/x #MAGA", "drain the swamp #maga"),
    ("Drain-the-swamp", "draintheswamp"),
    ("my magazine", "my magazine"),
    ("@comey resigned", "resigned"),
    ('(@comey) "Impeach" &amp; go', "impeach go"),
    ("rtx art rt", "art"),
    ("m.a.g.a", "maga"),
    ("maga maga", "maga maga"),
    ("comey's memo: 100%", "comey's memo: 100%"),
    ("swamp\u00a0@x\n\tdrain", "swamp drain"),
    ("RT @a http://b", ""),
    ("see:https://example.com/maga", "see:https:examplecommaga"),
    ("dictator\u2026", "dictator\u2026"),
    ('a.()!|?;"/,~{}-`b', "ab"),
    ("\u3000 zero\u200bwidth \u2028 end \u0085", "zero\u200bwidth end"),
    ("ΟΔΟΣ İstanbul", "οδος i̇stanbul"),
    ("", ""),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEANING_CASES)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", clean_text(F.col("t")).alias("c")).collect()}
    for i, (raw, want) in enumerate(CLEANING_CASES):
        assert got[i] == want, raw
        assert got[i] == clean(raw)


def test_clean_text_is_idempotent_and_tidy(spark, sf001):
    cleaned = topic_jobs.clean_post_text(spark, sf001)
    twice = cleaned.select("text", clean_text(F.col("text")).alias("again"))
    assert twice.where(F.col("text") != F.col("again")).count() == 0
    assert cleaned.where(F.col("text").rlike("^ | $|  ")).count() == 0


@pytest.fixture(scope="module")
def python_decoded(spark, sf001):
    rows = read_table(spark, sf001, "topic_messages").select("partition", "offset", "value").collect()
    return {(r.partition, r.offset): decode(r.value) for r in rows}


def test_decode_and_rejects_match_python(spark, sf001, python_decoded):
    accepted = topic_jobs.decode_topic_messages(spark, sf001).collect()
    rejects = topic_jobs.message_rejects(spark, sf001).collect()
    assert len(accepted) + len(rejects) == len(python_decoded)
    for r in rejects:
        assert python_decoded[(r.partition, r.offset)][0] == r.reason
    for r in accepted:
        status, obj = python_decoded[(r.partition, r.offset)]
        assert status == "ok"
        assert r.text == obj["text"]
        pid = obj.get("post_id")
        assert r.post_id == (pid if isinstance(pid, int) and not isinstance(pid, bool) else None)
        assert r.lang == obj.get("lang")
        user = obj.get("user") or {}
        assert r.handle == user.get("handle")
        assert r.hashtags == obj.get("hashtags")
        if isinstance(obj.get("ts"), str) and r.ts is not None:
            assert r.ts.strftime("%Y-%m-%dT%H:%M:%S") == obj["ts"][:19]


def test_clean_post_text_matches_python(spark, sf001, python_decoded):
    got = {(r.partition, r.offset): r.text for r in topic_jobs.clean_post_text(spark, sf001).collect()}
    want = {k: clean(obj["text"]) for k, (status, obj) in python_decoded.items() if status == "ok"}
    assert got == want


def test_tagging_law_and_python_match(spark, sf001, python_decoded):
    tagged = topic_jobs.tag_keyword_mentions(spark, sf001).collect()
    want = set()
    for k, (status, obj) in python_decoded.items():
        if status == "ok":
            text = clean(obj["text"])
            for kw in KEYWORDS:
                if kw in text:
                    want.add((k[0], k[1], kw))
    got = [(r.partition, r.offset, r.keyword) for r in tagged]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_posts_containing_keyword(spark, sf001, python_decoded):
    got = {(r.partition, r.offset) for r in topic_jobs.posts_containing_keyword(spark, sf001, "swamp").collect()}
    want = {k for k, (s, o) in python_decoded.items() if s == "ok" and "swamp" in clean(o["text"])}
    assert got == want


def test_decode_odd_values(spark):
    # Made-up message values: indented, compact, escaped, broken and mistyped JSON.
    values = [
        b'{\n      "post_id": 1,\n      "ts": "2026-05-04T00:00:11Z",\n      "text": "RT @u: Drain \\u00e9"\n}',
        '{"post_id":2,"text":"caf\u00e9 \U0001F600"}'.encode("utf-8"),
        b"",
        b"{oops",
        b"[1, 2]",
        b'"text"',
        b'{"other": 5}',
        b'{"text": null}',
        b'{"text": 5}',
        b'{"text": ""}',
        b'{"post_id": 1.5, "text": "x", "user": {"id": 7, "handle": "h"}, "ts": "yesterday"}',
    ]
    df = spark.createDataFrame(
        [("t", 0, i, None, None, v) for i, v in enumerate(values)],
        "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary",
    )
    from moodgauge.sources.messages import decode_messages

    got = {r.offset: r for r in decode_messages(df).collect()}
    for i, v in enumerate(values):
        status, obj = decode(v)
        assert (got[i].reason or "ok") == status, v
    assert got[0].text == "RT @u: Drain \u00e9" and got[0].post_id == 1
    assert got[1].text == "caf\u00e9 \U0001F600"
    assert got[9].text == ""
    assert got[10].post_id is None and got[10].user_id == 7 and got[10].ts is None


def test_keyword_cooccurrence_brute_force(spark, sf001, python_decoded):
    from collections import Counter

    want = Counter()
    for status, obj in python_decoded.values():
        if status == "ok":
            text = clean(obj["text"])
            kws = sorted(k for k in KEYWORDS if k in text)
            for i, a in enumerate(kws):
                for b in kws[i + 1:]:
                    want[(a, b)] += 1
    got = {(r.keyword_a, r.keyword_b): r.messages for r in topic_jobs.keyword_cooccurrence(spark, sf001).collect()}
    assert got == dict(want)


def test_encode_round_trip(spark, sf001):
    from moodgauge.plans import feed_jobs

    feed = read_table(spark, sf001, "feed_posts").collect()
    encoded = feed_jobs.encode_post_messages(spark, sf001).collect()
    assert len(encoded) == len(feed)
    by_key = {}
    for r in feed:
        by_key.setdefault((r.post_id, r.fetched_at), r)
    for e in encoded:
        obj = json.loads(bytes(e.value).decode("utf-8"))
        src = by_key[(e.post_id, e.fetched_at)]
        assert obj["post_id"] == src.post_id
        assert obj["text"] == src.text
        assert obj["lang"] == src.lang
        assert obj["user"] == {"id": src.user_id, "handle": src.user_handle}
        assert obj["hashtags"] == src.hashtags
        assert obj["ts"] == src.created_at.strftime("%Y-%m-%dT%H:%M:%S.") + f"{src.created_at.microsecond // 1000:03d}Z"
