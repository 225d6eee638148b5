"""Command-line entry points of the service.

    python -m moodgauge train        --corpus DIR --model OUT
    python -m moodgauge holdout      --corpus DIR --model OUT --scores OUT
    python -m moodgauge retrain      --tables DIR --registry DIR
    python -m moodgauge relay        --feed DIR --out DIR --checkpoint DIR
    python -m moodgauge score-stream --topic DIR --model DIR --counts DIR --checkpoint DIR --table DB.TABLE
    python -m moodgauge train-and-stream --corpus DIR --topic DIR --counts DIR --checkpoint DIR
    python -m moodgauge report       --table DB.TABLE [--terms DIR]
    python -m moodgauge backfill     --tables DIR --table DB.TABLE --root DIR --start ISO --end ISO
    python -m moodgauge compact      --table DB.TABLE --root DIR

``--tables DIR`` names a folder with one Parquet dataset per table.  Streams
run live with ``--trigger-seconds N`` and process what is available and stop
without it.  Keywords, language, intervals, cap and hyperparameters default
to the service's standard settings.
"""

from __future__ import annotations

import argparse
import datetime as dt

from moodgauge import config
from moodgauge.session import build_session


def _terms(spark, folder):
    from moodgauge.sources.tables import read_table
    from moodgauge.sources.terms import default_terms, load_tracked_terms

    return load_tracked_terms(read_table(spark, folder, "tracked_terms")) if folder else default_terms()


def _model_params(args):
    from moodgauge.operators.model import ModelParams

    return ModelParams(
        vector_size=args.vector_size, min_count=args.min_count, seed=args.seed,
        max_iter=args.max_iter, reg_param=args.reg_param, elastic_net=args.elastic_net,
        embedding_partitions=args.embedding_partitions,
    )


def _add_corpus_args(p):
    p.add_argument("--csv", action="store_true", help="the corpus folder holds one folder of CSV text files per corpus name")
    _add_model_args(p)


def _add_model_args(p):
    p.add_argument("--vector-size", type=int, default=config.EMBEDDING_SIZE)
    p.add_argument("--min-count", type=int, default=config.EMBEDDING_MIN_COUNT)
    p.add_argument("--seed", type=int, default=config.EMBEDDING_SEED)
    p.add_argument("--max-iter", type=int, default=config.CLASSIFIER_MAX_ITER)
    p.add_argument("--reg-param", type=float, default=config.CLASSIFIER_REG_PARAM)
    p.add_argument("--embedding-partitions", type=int, default=config.EMBEDDING_PARTITIONS, help="tasks that train the embedding")
    p.add_argument("--elastic-net", type=float, default=config.CLASSIFIER_ELASTIC_NET)


def _corpus(spark, folder, name, quarantine, csv):
    from pyspark.sql import functions as F

    from moodgauge.sources import corpus
    from moodgauge.sources.tables import read_table

    if csv:
        lines = corpus.read_csv_lines(spark, f"{folder}/{name}")
    else:
        lines = read_table(spark, folder, "corpus_lines").where(corpus.corpus_name(F.col("file")) == name)
    parsed = corpus.parse_lines(lines)
    if quarantine:
        rejects = corpus.rejected_lines(parsed).select("line_id", "file", "line", "reason")
        rejects.write.mode("errorifexists").parquet(f"{quarantine}/corpus={name}")
    return corpus.accepted_lines(parsed).select("line_id", "file", "label", "sentence", "tweet")


def cmd_train(args):
    from moodgauge.operators.model import fit_sentiment_model

    spark = build_session("moodgauge-train")
    model = fit_sentiment_model(_corpus(spark, args.corpus, args.name, args.quarantine, args.csv), _model_params(args))
    model.write().save(args.model)


def cmd_holdout(args):
    from moodgauge.operators.model import fit_sentiment_model, score_sentences

    spark = build_session("moodgauge-holdout")
    model = fit_sentiment_model(_corpus(spark, args.corpus, args.train_name, args.quarantine, args.csv), _model_params(args))
    model.write().save(args.model)
    scored = score_sentences(model, _corpus(spark, args.corpus, args.test_name, args.quarantine, args.csv))
    scored.select("line_id", "label", "tweet", "probability", "prediction").write.mode("errorifexists").parquet(args.scores)


def cmd_retrain(args):
    from moodgauge.plans.model_jobs import retrain_and_promote_model

    spark = build_session("moodgauge-retrain")
    retrain_and_promote_model(spark, args.tables, args.registry, _model_params(args)).show(truncate=False)


def _trigger(args):
    return args.trigger_seconds or None


def cmd_relay(args):
    from moodgauge.sources.tables import stream_table, table_path
    from moodgauge.sources.topic import write_kafka
    from moodgauge.streaming.relay import Relay

    spark = build_session("moodgauge-relay")
    terms = args.terms.split(",") if args.terms else [k.upper() for k in config.KEYWORDS]
    publish = (lambda df: write_kafka(df, args.brokers, args.topic_name)) if args.brokers else None
    relay = Relay(
        terms, args.language.split(","), table_path(args.out, "topic_messages"),
        args.staging or f"{args.checkpoint}-staging", args.checkpoint,
        cap=args.cap, interval_seconds=args.interval, publish=publish,
    )
    feed = stream_table(spark, args.feed, "feed_posts", args.files_per_trigger)
    if args.trigger_seconds:
        relay.start(feed, args.trigger_seconds, args.delay).awaitTermination()
    else:
        relay.run(feed)


def _topic_stream(spark, args):
    from moodgauge.sources.tables import stream_table
    from moodgauge.sources.topic import kafka_stream

    if args.brokers:
        return kafka_stream(spark, args.brokers, args.topic_name)
    return stream_table(spark, args.topic, "topic_messages", args.files_per_trigger)


def _count(spark, args, scorer, rereads=False):
    """Register the count folder under ``--table`` (if given), then score and count the topic."""
    from moodgauge.operators.counts_table import BatchMerger, register_stream
    from moodgauge.streaming.scoring import start_count_stream

    merger = None
    if args.table:
        register_stream(spark, args.table, args.counts)
        merger = BatchMerger(args.table, args.merge_every)
    keywords = args.keywords.split(",") if args.keywords else list(config.KEYWORDS)
    start_count_stream(
        _topic_stream(spark, args), keywords, scorer, args.counts, args.rejects or f"{args.counts}-rejects",
        args.checkpoint, args.interval, _trigger(args), stamp=args.stamp, merger=merger, rereads=rereads,
    ).awaitTermination()


def cmd_score_stream(args):
    from pyspark.ml import PipelineModel

    from moodgauge.operators.frozen_model import load_classifier
    from moodgauge.sources.tables import read_table
    from moodgauge.streaming.scoring import frozen_scorer, pipeline_scorer, scorer_in_force, start_sql_stream

    spark = build_session("moodgauge-score")
    if args.model:
        scorer = pipeline_scorer(PipelineModel.load(args.model))
    else:
        weights = read_table(spark, args.weights or args.vectors, "classifier_weights")
        scorer = frozen_scorer(read_table(spark, args.vectors, "word_vectors"), load_classifier(weights))
    if args.registry:
        scorer = scorer_in_force(args.registry, scorer, interval_seconds=args.interval if args.stamp == "window" else 0)
    if args.sql:
        keywords = args.keywords.split(",") if args.keywords else list(config.KEYWORDS)
        start_sql_stream(
            _topic_stream(spark, args), keywords, scorer, args.sql, args.counts, args.checkpoint, args.interval, _trigger(args)
        ).awaitTermination()
        return
    _count(spark, args, scorer, rereads=bool(args.registry))


def cmd_train_and_stream(args):
    from moodgauge.operators.model import classifier_of, fit_sentiment_model
    from moodgauge.streaming.scoring import pipeline_scorer, refit_embedding_scorer

    spark = build_session("moodgauge-train-and-stream")
    params = _model_params(args)
    model = fit_sentiment_model(_corpus(spark, args.corpus, args.name, args.quarantine, args.csv), params)
    if args.model:
        model.write().save(args.model)
    scorer = refit_embedding_scorer(classifier_of(model), params) if args.refit_embedding else pipeline_scorer(model)
    _count(spark, args, scorer)


def cmd_report(args):
    from moodgauge.operators.report import keyword_sentiment_report

    spark = build_session("moodgauge-report")
    report = keyword_sentiment_report(spark.table(args.table), _terms(spark, args.terms)).orderBy("position", "keyword", "prediction")
    if args.out:
        report.write.mode("errorifexists").option("header", True).csv(args.out)
    else:
        report.show(report.count(), truncate=False)


def _utc(text: str) -> dt.datetime:
    """An ISO time; without a zone it means UTC."""
    time = dt.datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def cmd_backfill(args):
    from moodgauge.operators.counts_table import publish_version, replace_range, stored_counts
    from moodgauge.plans.topic_jobs import frozen_counts_between

    spark = build_session("moodgauge-backfill")
    start, end = _utc(args.start), _utc(args.end)
    fresh = frozen_counts_between(spark, args.tables, start, end)
    stored, read = stored_counts(spark, args.table)
    publish_version(spark, replace_range(stored, fresh, start, end), args.table, args.root, read)


def cmd_compact(args):
    from moodgauge.operators.counts_table import compact, publish_version, stored_counts

    spark = build_session("moodgauge-compact")
    stored, read = stored_counts(spark, args.table)
    publish_version(spark, compact(stored), args.table, args.root, read)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="moodgauge", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("train", help="fit embedding + classifier on a labeled corpus")
    p.add_argument("--corpus", required=True)
    p.add_argument("--name", default="stream_train")
    p.add_argument("--model", required=True)
    p.add_argument("--quarantine")
    _add_corpus_args(p)
    p.set_defaults(fn=cmd_train)

    p = sub.add_parser("holdout", help="fit on the offline corpus and score the held-out corpus")
    p.add_argument("--corpus", required=True)
    p.add_argument("--train-name", default="offline_train")
    p.add_argument("--test-name", default="offline_test")
    p.add_argument("--model", required=True)
    p.add_argument("--scores", required=True)
    p.add_argument("--quarantine")
    _add_corpus_args(p)
    p.set_defaults(fn=cmd_holdout)

    p = sub.add_parser("retrain", help="fit a new model and promote it if it errs less than the one in use")
    p.add_argument("--tables", required=True)
    p.add_argument("--registry", required=True, help="folder of promoted models")
    _add_model_args(p)
    p.set_defaults(fn=cmd_retrain)

    p = sub.add_parser("relay", help="relay filtered feed posts as capped topic messages")
    p.add_argument("--feed", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--staging")
    p.add_argument("--terms")
    p.add_argument("--language", default=config.LANGUAGE, help="language codes to keep, separated by commas")
    p.add_argument("--interval", type=int, default=config.INGEST_INTERVAL_SECONDS)
    p.add_argument("--cap", type=int, default=config.INGEST_CAP)
    p.add_argument("--trigger-seconds", type=int)
    p.add_argument(
        "--delay", type=int, default=config.INGEST_INTERVAL_SECONDS,
        help="seconds a live relay waits for late posts after a cycle's end",
    )
    p.add_argument("--files-per-trigger", type=int, help="most files read per micro-batch from a folder (default: all that have arrived)")
    p.add_argument("--brokers", help="also publish new messages to this Kafka cluster")
    p.add_argument("--topic-name", default="project-posts")
    p.set_defaults(fn=cmd_relay)

    for name, fn in (("score-stream", cmd_score_stream), ("train-and-stream", cmd_train_and_stream)):
        p = sub.add_parser(name, help="score the topic as a stream and append per-batch counts")
        p.add_argument("--topic", help="folder with topic_messages")
        p.add_argument("--brokers")
        p.add_argument("--topic-name", default="project-posts")
        p.add_argument("--counts", required=True, help="folder of the count table")
        p.add_argument("--table", help="catalog name to register the count table under")
        p.add_argument("--merge-every", type=int, default=config.MERGE_EVERY, help="stored batches of --table that are merged into one folder")
        p.add_argument("--rejects")
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--keywords")
        p.add_argument("--interval", type=int, default=config.SCORING_INTERVAL_SECONDS)
        p.add_argument("--trigger-seconds", type=int)
        p.add_argument("--files-per-trigger", type=int, help="most files read per micro-batch from a folder (default: all that have arrived)")
        p.add_argument(
            "--stamp", choices=("window", "processing"), default="window",
            help="date counts by the broker-time window (default) or by each micro-batch's trigger time",
        )
        if name == "score-stream":
            scorer = p.add_mutually_exclusive_group(required=True)
            scorer.add_argument("--model", help="model saved by train")
            scorer.add_argument("--vectors", help="folder with word_vectors")
            p.add_argument("--registry", help="folder of promoted models; each holds from its promotion on, also while the stream runs")
            p.add_argument("--sql", help="SQL statement on the table scored_mentions of each batch, whose rows --counts then gets instead of counts")
            p.add_argument("--weights", help="folder with classifier_weights (default: that of the vectors)")
        else:
            p.add_argument("--corpus", required=True)
            p.add_argument("--name", default="stream_train")
            p.add_argument("--model")
            p.add_argument("--quarantine")
            p.add_argument(
                "--refit-embedding", action="store_true",
                help="fit a new embedding on every batch under the fixed classifier",
            )
            _add_corpus_args(p)
        p.set_defaults(fn=fn)

    p = sub.add_parser("report", help="keyword sentiment report from the count table in the catalog")
    p.add_argument("--table", required=True)
    p.add_argument("--terms")
    p.add_argument("--out", help="new folder for the report as CSV, instead of printing it")
    p.set_defaults(fn=cmd_report)

    p = sub.add_parser("backfill", help="recount a time range with the frozen model and replace it")
    p.add_argument("--tables", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--start", required=True)
    p.add_argument("--end", required=True)
    p.set_defaults(fn=cmd_backfill)

    p = sub.add_parser("compact", help="rewrite the count table with one row per key")
    p.add_argument("--table", required=True)
    p.add_argument("--root", required=True)
    p.set_defaults(fn=cmd_compact)

    args = parser.parse_args(argv)
    args.fn(args)


if __name__ == "__main__":
    main()
