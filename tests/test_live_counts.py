"""The count table while a stream appends to it, and the commands from training to the report."""

import datetime as dt
import json
from collections import Counter

import pytest

from moodgauge.cli import main
from moodgauge.operators.counts_table import BatchMerger, register_stream
from moodgauge.plans.topic_jobs import count_scored_mentions
from moodgauge.sources.tables import SCHEMAS, read_table
from moodgauge.streaming.sinks import write_batch
from tests.helpers import clean

TIME = dt.datetime(2026, 5, 4, 12, 0)


def _totals(spark, table):
    got = Counter()
    for r in spark.table(table).collect():
        got[r.keyword] += r.total
    return got


def test_table_shows_each_batch_and_survives_rewrites(spark, sf001, tmp_path):
    # Made-up counts: only their sums matter here.
    counts, root, table = str(tmp_path / "counts"), str(tmp_path / "versions"), "live_counts.prediction_counts"

    def add(batch_id, total):
        rows = [("swamp", 1.0, TIME, total), ("swamp", 1.0, TIME, total)]
        write_batch(spark.createDataFrame(rows, SCHEMAS["prediction_counts"]), counts, "stream-a", batch_id)

    register_stream(spark, table, counts)
    assert spark.table(table).count() == 0
    add(0, 1)
    assert _totals(spark, table) == {"swamp": 2}
    add(1, 10)
    assert _totals(spark, table) == {"swamp": 22}
    main(["compact", "--table", table, "--root", root])
    assert spark.table(table).count() == 1 and _totals(spark, table) == {"swamp": 22}
    add(1, 10)  # a restarted stream repeats its last batch
    add(2, 100)
    register_stream(spark, table, counts)
    assert _totals(spark, table) == {"swamp": 222}
    for _ in range(2):
        main(["backfill", "--tables", sf001, "--table", table, "--root", root, "--start", "2026-05-04", "--end", "2026-05-12"])
        want = Counter()
        for r in count_scored_mentions(spark, sf001).collect():
            if dt.datetime(2026, 5, 4) <= r.dateTime < dt.datetime(2026, 5, 12):
                want[r.keyword] += r.total
        assert _totals(spark, table) == want
    add(3, 1000)
    assert _totals(spark, table)["swamp"] == want["swamp"] + 2000
    with pytest.raises(ValueError):
        register_stream(spark, table, str(tmp_path / "other"))


def test_merged_batches_leave_few_folders_and_every_total_right(spark, tmp_path):
    # Made-up counts: batch i adds 2 to the power of i, so a total tells which batches it holds.
    counts, table = tmp_path / "counts", "merged_counts.prediction_counts"
    register_stream(spark, table, str(counts))
    merger = BatchMerger(table, every=3)
    for batch in range(20):
        if batch == 9:
            main(["compact", "--table", table, "--root", str(tmp_path / "versions")])
        if batch == 14:
            merger = BatchMerger(table, every=3)  # the stream restarts and repeats its last batch
        for i in [13, 14] if batch == 14 else [batch]:
            write_batch(spark.createDataFrame([("swamp", 1.0, TIME, 2**i)], SCHEMAS["prediction_counts"]), str(counts), "stream-a", i)
            merger.batch_written(spark, "stream-a", i)
        assert _totals(spark, table) == {"swamp": 2 ** (batch + 1) - 1}
    assert len(list((counts / "stream_id=stream-a").iterdir())) <= 15
    assert len(list((tmp_path / "counts-runs").iterdir())) <= 10


def test_a_stream_merges_its_batches(spark, sf0001, tmp_path):
    folder = tmp_path / "topic" / "topic_messages.parquet"
    read_table(spark, sf0001, "topic_messages").repartition(6).write.parquet(str(folder))
    main([
        "score-stream", "--topic", str(tmp_path / "topic"), "--vectors", sf0001, "--counts", str(tmp_path / "counts"),
        "--checkpoint", str(tmp_path / "score"), "--table", "merging.prediction_counts", "--files-per-trigger", "1", "--merge-every", "2",
    ])
    want = Counter()
    for r in count_scored_mentions(spark, sf0001).collect():
        want[r.keyword] += r.total
    assert _totals(spark, "merging.prediction_counts") == want
    assert list((tmp_path / "counts-runs").iterdir())


def test_commands_from_csv_files_to_the_report(spark, sf0001, tmp_path):
    corpus = read_table(spark, sf0001, "corpus_lines").where("file LIKE 'stream_train/%'")
    corpus.orderBy("line_id").select("line").coalesce(1).write.text(str(tmp_path / "csv" / "stream_train"))
    model, topic, counts = (str(tmp_path / name) for name in ("model", "topic", "counts"))
    main(["train", "--csv", "--corpus", str(tmp_path / "csv"), "--model", model, "--quarantine", str(tmp_path / "rejects")])
    main(["relay", "--feed", sf0001, "--out", topic, "--checkpoint", str(tmp_path / "relay")])
    main([
        "score-stream", "--topic", topic, "--model", model, "--counts", counts, "--checkpoint", str(tmp_path / "score"),
        "--table", "service.prediction_counts",
    ])
    main(["report", "--table", "service.prediction_counts", "--out", str(tmp_path / "report")])
    want = Counter()
    for r in spark.read.parquet(f"{topic}/topic_messages.parquet").collect():
        text = clean(json.loads(bytes(r.value))["text"])
        want.update(k for k in ("maga", "dictator", "impeach", "drain", "swamp", "comey") if k in text)
    got = Counter()
    for r in spark.read.option("header", True).csv(str(tmp_path / "report")).collect():
        got[r.keyword] += int(r.total)
    assert got == want
