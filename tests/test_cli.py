"""Command-line entry points run in the current session."""

from pyspark.ml import PipelineModel

from moodgauge.cli import main
from moodgauge.operators.counts_table import publish_version
from moodgauge.sources.tables import read_table


def test_report_reads_the_catalog_table(spark, sf001, tmp_path, capsys):
    publish_version(spark, read_table(spark, sf001, "prediction_counts"), "counts_cli_test", str(tmp_path / "v"))
    main(["report", "--table", "counts_cli_test", "--terms", sf001])
    out = capsys.readouterr().out
    assert "swamp" in out and "Positive" in out and "collusion" not in out


def test_train_saves_a_reusable_model(spark, sf0001, tmp_path):
    model_dir = str(tmp_path / "model")
    main(["train", "--corpus", sf0001, "--model", model_dir, "--quarantine", str(tmp_path / "rejects")])
    model = PipelineModel.load(model_dir)
    assert len(model.stages) == 5
    assert spark.read.parquet(str(tmp_path / "rejects")).count() > 0


def test_backfill_and_compact_commands(spark, sf001, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path / "ck"))
    publish_version(spark, read_table(spark, sf001, "prediction_counts"), "counts_cli_backfill", str(tmp_path / "v"))
    before = spark.table("counts_cli_backfill").count()
    main([
        "backfill", "--tables", sf001, "--table", "counts_cli_backfill", "--root", str(tmp_path / "v"),
        "--start", "2026-05-06T00:00:00+00:00", "--end", "2026-05-08T00:00:00+00:00",
    ])
    after = spark.table("counts_cli_backfill").count()
    assert after > 0 and after != before
    main(["compact", "--table", "counts_cli_backfill", "--root", str(tmp_path / "v")])
    rows = spark.table("counts_cli_backfill").groupBy("keyword", "prediction", "dateTime").count()
    assert rows.where("count > 1").count() == 0


def test_score_stream_registers_count_table(spark, sf001, tmp_path):
    main([
        "score-stream", "--topic", sf001, "--vectors", sf001, "--weights", sf001,
        "--counts", str(tmp_path / "counts"), "--checkpoint", str(tmp_path / "ck"), "--table", "counts_stream_cli",
    ])
    from moodgauge.plans.topic_jobs import count_scored_mentions

    stored = spark.table("counts_stream_cli")
    assert stored.agg({"total": "sum"}).first()[0] == count_scored_mentions(spark, sf001).agg({"total": "sum"}).first()[0]
    main(["report", "--table", "counts_stream_cli", "--terms", sf001])


def test_holdout_relay_and_trained_stream_commands(spark, sf0001, tmp_path):
    main(["holdout", "--corpus", sf0001, "--model", str(tmp_path / "m"), "--scores", str(tmp_path / "scores")])
    scores = spark.read.parquet(str(tmp_path / "scores"))
    assert scores.columns == ["line_id", "label", "tweet", "probability", "prediction"] and scores.count() > 0

    main(["relay", "--feed", sf0001, "--out", str(tmp_path / "topic"), "--checkpoint", str(tmp_path / "rck"), "--cap", "25"])
    relayed = spark.read.parquet(str(tmp_path / "topic"))
    assert relayed.count() > 0
    assert relayed.groupBy("cycle_start").count().where("count > 25").count() == 0

    for flag in ([], ["--refit-embedding"]):
        out = tmp_path / ("refit" if flag else "frozen")
        main([
            "train-and-stream", "--corpus", sf0001, "--topic", sf0001, "--counts", str(out / "counts"),
            "--checkpoint", str(out / "ck"), *flag,
        ])
        assert spark.read.parquet(str(out / "counts")).count() > 0
