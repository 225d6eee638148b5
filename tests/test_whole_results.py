"""Configurations and inputs beyond the usual size or form still give whole results."""

import datetime as dt

from pyspark.sql import functions as F

from moodgauge.cli import _utc, main
from moodgauge.operators.counts_table import publish_version
from moodgauge.operators.relay import language_filter
from moodgauge.plans import topic_jobs
from moodgauge.sources.messages import decode_messages
from moodgauge.sources.tables import SCHEMAS
from moodgauge.sources.terms import load_tracked_terms


def _terms(spark, count):
    rows = [(f"word{i}", i, f"Word {i}", f"WORD{i}", True, ("en", "de")[i % 2]) for i in range(count)]
    return spark.createDataFrame(rows, SCHEMAS["tracked_terms"])


def test_all_active_languages_and_keywords_count(spark):
    terms = load_tracked_terms(_terms(spark, 1_001))
    assert len(terms.keywords) == 1_001 and set(terms.languages) == {"en", "de"}
    feed = spark.createDataFrame([("en",), ("de",), ("EN",), ("fr",), (None,)], "lang string")
    assert {r.lang for r in language_filter(feed, terms.languages).collect()} == {"en", "de"}
    assert language_filter(feed, ()).count() == 0


def test_report_prints_every_row(spark, tmp_path, capsys):
    (tmp_path / "t").mkdir()
    _terms(spark, 15).write.parquet(str(tmp_path / "t" / "tracked_terms.parquet"))
    when = dt.datetime(2026, 5, 4)
    counts = [(f"word{i}", float(p), when, 1) for i in range(15) for p in (0, 1)]
    publish_version(spark, spark.createDataFrame(counts, SCHEMAS["prediction_counts"]), "counts_many_rows", str(tmp_path / "v"))
    main(["report", "--table", "counts_many_rows", "--terms", str(tmp_path / "t")])
    out = capsys.readouterr().out
    assert out.count("Positive") == out.count("Negative") == 15
    main(["report", "--table", "counts_many_rows", "--terms", str(tmp_path / "t"), "--out", str(tmp_path / "csv")])
    assert spark.read.option("header", True).csv(str(tmp_path / "csv")).count() == 30


def test_only_a_single_json_value_is_accepted(spark):
    # Deliberately damaged messages, made up for this test.
    values = {
        b'{"text":"hi"}': None, b' {"text":"hi"}\n': None, b'{"text":"no","text":"hi"}': None, b'{"text":"hi"} xyz': "corrupt",
        b'{"text":"hi"}{"text":"hi"}': "corrupt", b'{"text":"hi"},{"text":"hi"}': "corrupt", b'{"text":"\xff"}': "corrupt",
        b"": "corrupt", b"[1]": "not_object", b"1": "not_object", b"{}": "no_text", b'{"text":1}': "bad_text", b'{"text":"hi"}],[0': "corrupt",
        b'{"text":"maga"},0]': "corrupt", b'{"text":"maga"},0] x': "corrupt", b'{"text":"maga"}]': "corrupt",
    }
    rows = decode_messages(spark.createDataFrame([(bytearray(v),) for v in values], "value binary")).collect()
    assert {bytes(r.value): r.reason for r in rows} == values
    assert all(r.text == "hi" for r in rows if r.reason is None)


def test_backfill_counts_whole_windows_of_a_range_inside_minutes(spark, sf001):
    start, end = _utc("2026-05-06T10:00:30"), _utc("2026-05-06T14:00:30")
    inside = (F.col("dateTime") >= F.lit(start)) & (F.col("dateTime") < F.lit(end))
    whole = topic_jobs.count_scored_mentions(spark, sf001).where(inside)
    part = topic_jobs.frozen_counts_between(spark, sf001, start, end)
    assert sorted(map(tuple, part.collect())) == sorted(map(tuple, whole.select(*part.columns).collect())) != []
    assert start == dt.datetime(2026, 5, 6, 10, 0, 30, tzinfo=dt.timezone.utc)
