"""The scoring stream: topic messages in, per-batch keyword counts out.

For every micro-batch: decode (undecodable messages go to a quarantine),
clean, tag keywords, score each message once with a frozen model and append
the counts per keyword, class and 60 s window to the count table.  Both
outputs are written replay-safe per batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodgauge import config
from moodgauge.operators import mentions as M
from moodgauge.operators.counts_table import BatchMerger
from moodgauge.operators.frozen_model import Classifier
from moodgauge.operators.keywords import with_clean_text, with_keywords
from moodgauge.operators.model import ModelParams, embedding_stages
from moodgauge.sources.messages import DECODED_COLUMNS, accepted_messages, decode_messages
from moodgauge.sources.tables import COUNT_COLUMNS
from moodgauge.streaming.sinks import batch_handler, read_folder, write_batch

# A scorer maps rows with key columns and a cleaned ``text`` column to the same
# rows plus ``probability`` and ``prediction``.
Scorer = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]

COUNTS_SCHEMA = "keyword string, prediction double, dateTime timestamp, total bigint"
REJECTS_SCHEMA = "partition int, offset bigint, reason string"


def frozen_scorer(word_vectors: DataFrame, classifier: Classifier) -> Scorer:
    """Score with a frozen vocabulary table and classifier weights."""

    def score(df: DataFrame, key_cols: Sequence[str], carry: Sequence[str]) -> DataFrame:
        return M.score_texts(df, key_cols, word_vectors, classifier, "text", carry_cols=carry)

    return score


def pipeline_scorer(model: PipelineModel) -> Scorer:
    """Score with a fitted tokenizer/embedding/classifier pipeline, applied unchanged."""

    def score(df: DataFrame, key_cols: Sequence[str], carry: Sequence[str]) -> DataFrame:
        cols = list(dict.fromkeys([*key_cols, *carry, "text"]))
        scored = model.transform(df.select(*cols).withColumn("sentence", F.coalesce(F.col("text"), F.lit(""))))
        return scored.withColumn("probability", vector_to_array(F.col("probability"))[1]).select(
            *cols, "probability", "prediction"
        )

    return score


def refit_embedding_scorer(classifier, params=None) -> Scorer:
    """Fit a new embedding on each batch's mention rows, then apply a fixed classifier.

    In this mode the vector space changes from batch to batch under an
    unchanged classifier, so a message's class depends on its batch.  Offered as an opt-in only: the default scorers
    keep the fitted embedding frozen.  The embedding is fitted on one row per
    mention (a message with two keywords counts twice).
    """
    from pyspark.ml.feature import StopWordsRemover, Tokenizer

    params = params or ModelParams()

    def score(df: DataFrame, key_cols: Sequence[str], carry: Sequence[str]) -> DataFrame:
        cols = list(dict.fromkeys([*key_cols, *carry, "text"]))
        rows = df.select(*cols).withColumn("sentence", F.coalesce(F.col("text"), F.lit("")))
        tokens = StopWordsRemover(inputCol="words", outputCol="base_words").transform(
            Tokenizer(inputCol="sentence", outputCol="words").transform(rows)
        )
        mentions = tokens.select("base_words", F.explode("keywords").alias("_k"))
        w2v = embedding_stages(params)[-1]
        if mentions.isEmpty():
            return rows.select(*cols).withColumn("probability", F.lit(None).cast("double")).withColumn(
                "prediction", F.lit(None).cast("double")).where(F.lit(False))
        embedding = w2v.fit(mentions)
        scored = classifier.transform(embedding.transform(tokens))
        return scored.withColumn("probability", vector_to_array(F.col("probability"))[1]).select(
            *cols, "probability", "prediction"
        )

    return score


def count_batch(
    messages: DataFrame,
    keywords: Sequence[str],
    scorer: Scorer,
    interval_seconds: int = config.SCORING_INTERVAL_SECONDS,
    batch_time_col: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Counts per keyword, class and batch time for a frame of decoded, accepted messages.

    The batch time is the end of the epoch-aligned window holding the broker
    timestamp, or the value of ``batch_time_col`` when given.  Columns in
    ``by``, which the scorer must add, are counted apart.  Messages that have
    ``keywords`` already are taken as cleaned and tagged.
    """
    tagged = messages if "keywords" in messages.columns else with_keywords(with_clean_text(messages), keywords)
    tagged = tagged.where(F.size("keywords") > 0)
    if batch_time_col:
        tagged = tagged.withColumn("dateTime", F.col(batch_time_col))
    else:
        tagged = M.with_batch_time(tagged, "timestamp", interval_seconds)
    scored = scorer(tagged, list(M.MESSAGE_KEY), ["dateTime", "keywords"])
    mentions = scored.select(F.explode("keywords").alias("keyword"), "prediction", "dateTime", *by)
    return mentions.groupBy("keyword", "prediction", "dateTime", *by).agg(F.count(F.lit(1)).alias("total")).select(*COUNT_COLUMNS, *by)


def start_count_stream(
    topic_stream: DataFrame,
    keywords: Sequence[str],
    scorer: Scorer,
    counts_path: str,
    rejects_path: str,
    checkpoint: str,
    interval_seconds: int = config.SCORING_INTERVAL_SECONDS,
    trigger_seconds: int | None = None,
    stamp: str = "window",
    by: Sequence[str] = (),
    merger: BatchMerger | None = None,
    rereads: bool = False,
) -> StreamingQuery:
    """Start the scoring stream.

    With ``trigger_seconds`` it runs a batch every so many seconds; without,
    it processes what is available and stops.  ``stamp="window"`` dates counts
    by the 60 s window of the broker time (independent of batching);
    ``stamp="processing"`` dates them by the micro-batch's own trigger time,
    which the checkpoint keeps stable when a batch is replayed.
    ``merger`` keeps the number of stored batches small.  With ``rereads``, for
    a scorer that reads its rows several times, each batch is cleaned and
    tagged once, and only rejects and messages with keywords are kept for it.
    """
    if stamp not in ("window", "processing"):
        raise ValueError("stamp must be 'window' or 'processing'")
    time_col = "_batch_time" if stamp == "processing" else None
    if time_col:
        topic_stream = topic_stream.withColumn(time_col, F.current_timestamp())

    def process(batch: DataFrame, batch_id: int, sid: str) -> None:
        columns = [*DECODED_COLUMNS, *([time_col] if time_col else [])]
        decoded = decode_messages(batch)
        if rereads:
            columns.append("keywords")
            tagged = with_keywords(with_clean_text(decoded), keywords)
            decoded = tagged.where("reason IS NOT NULL OR size(keywords) > 0").select("reason", *columns)
        decoded.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejects = decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")
            write_batch(rejects, rejects_path, sid, batch_id)
            accepted = decoded.where(F.col("reason").isNull()).select(*columns)
            counts = count_batch(accepted, keywords, scorer, interval_seconds, time_col, by)
            write_batch(counts, counts_path, sid, batch_id)
            if merger:
                merger.batch_written(batch.sparkSession, sid, batch_id)
        finally:
            decoded.unpersist()

    writer = topic_stream.writeStream.foreachBatch(batch_handler(checkpoint, process)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(processingTime=f"{trigger_seconds} seconds") if trigger_seconds else writer.trigger(availableNow=True)
    return writer.start()


PROMOTIONS_SCHEMA = "promoted_at timestamp, model string"


def promote(spark: SparkSession, registry: str, model: str, at: dt.datetime | None = None) -> None:
    """Put ``model`` in force from ``at`` on, by default from now on; also running streams then take it up.

    A model is named by the folder it is saved in, or by any other name that
    the scorer's ``load`` understands.
    """
    when = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    row = spark.range(1).select(when.alias("promoted_at"), F.lit(model).alias("model"))
    row.write.mode("append").parquet(f"{registry}/promotions")


def load_pipeline(folder: str) -> Scorer:
    """The scorer of a saved pipeline."""
    return pipeline_scorer(PipelineModel.load(folder))


def scorer_in_use(spark: SparkSession, registry: str, otherwise: Scorer) -> Scorer:
    """The model promoted last in ``registry``, or ``otherwise`` if there is none."""
    promotions = read_folder(spark, f"{registry}/promotions", PROMOTIONS_SCHEMA)
    last = promotions.agg(F.max_by("model", "promoted_at")).first()[0]
    return load_pipeline(last) if last else otherwise


def scorer_in_force(
    registry: str, otherwise: Scorer, load: Callable[[str], Scorer] = load_pipeline,
    interval_seconds: int = config.SCORING_INTERVAL_SECONDS,
) -> Scorer:
    """Score each message with the model in force when its ``dateTime`` window began; adds ``model``.

    The registry is read again for every batch, so a promotion needs no
    restart.  A window's model depends on its time alone: a replayed batch is
    scored as before, and batch borders don't matter.  ``otherwise`` holds
    before the first promotion; its ``model`` is null.
    """
    loaded: dict[str | None, Scorer] = {None: otherwise}

    def score(df: DataFrame, key_cols: Sequence[str], carry: Sequence[str]) -> DataFrame:
        promotions = read_folder(df.sparkSession, f"{registry}/promotions", PROMOTIONS_SCHEMA)
        # One row per promotion; microseconds keep the borders exact.
        changes = promotions.select(F.unix_micros("promoted_at").alias("at"), "model").orderBy("at", "model").collect()
        begins = F.unix_micros("dateTime") - interval_seconds * 1_000_000
        first, last = df.agg(F.min(begins), F.max(begins)).first()
        spans = zip([None, *(c.at for c in changes)], [None, *(c.model for c in changes)], [*(c.at for c in changes), None], strict=True)
        parts = []
        for start, model, end in spans:
            if first is None or (start is not None and start > last) or (end is not None and end <= first):
                continue
            if model not in loaded:
                loaded[model] = load(model)
            inside = (F.lit(True) if start is None else begins >= start) & (F.lit(True) if end is None else begins < end)
            scored = loaded[model](df.where(inside), key_cols, carry)
            parts.append(scored.select(*key_cols, *carry, "probability", "prediction", F.lit(model).cast("string").alias("model")))
        if not parts:
            return otherwise(df, key_cols, carry).withColumn("model", F.lit(None).cast("string"))
        return reduce(DataFrame.unionByName, parts)

    return score


MENTION_COLUMNS = ["topic", "partition", "offset", "keyword", "dateTime", "text", "probability", "prediction"]


def _start(topic_stream: DataFrame, checkpoint: str, process, trigger_seconds: int | None) -> StreamingQuery:
    writer = topic_stream.writeStream.foreachBatch(batch_handler(checkpoint, process)).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=f"{trigger_seconds} seconds") if trigger_seconds else writer.trigger(availableNow=True)).start()


def _tagged(batch: DataFrame, keywords: Sequence[str], interval_seconds: int) -> DataFrame:
    tagged = with_keywords(with_clean_text(accepted_messages(batch)), keywords).where(F.size("keywords") > 0)
    return M.with_batch_time(tagged, "timestamp", interval_seconds)


def start_sql_stream(
    topic_stream: DataFrame, keywords: Sequence[str], scorer: Scorer, statement: str, out: str, checkpoint: str,
    interval_seconds: int = config.SCORING_INTERVAL_SECONDS, trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Run an SQL ``statement`` on each batch of scored mentions and append its rows to ``out``.

    The statement reads the mentions as table ``scored_mentions`` with
    ``MENTION_COLUMNS``.  It may also aggregate: its result is then one per
    batch.  A replayed batch replaces its own rows.
    """

    def process(batch: DataFrame, batch_id: int, sid: str) -> None:
        scored = scorer(_tagged(batch, keywords, interval_seconds), list(M.MESSAGE_KEY), ["dateTime", "keywords", "text"])
        mentions = scored.withColumn("keyword", F.explode("keywords")).select(*MENTION_COLUMNS)
        mentions.createOrReplaceTempView("scored_mentions")
        write_batch(batch.sparkSession.sql(statement), out, sid, batch_id)

    return _start(topic_stream, checkpoint, process, trigger_seconds)


COMPARISON_SCHEMA = "keyword string, mentions bigint, frozen_positive bigint, refit_positive bigint, changed bigint"


def start_refit_comparison(
    topic_stream: DataFrame, keywords: Sequence[str], word_vectors: DataFrame, classifier: Classifier, out: str, checkpoint: str,
    params: ModelParams | None = None, trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Score each batch with the frozen word vectors and with vectors learned from its own mentions.

    Appends per batch and keyword how many mentions are positive either way and
    how many change their class.  The classifier is the same.  A batch without
    mentions learns and writes nothing.
    """
    learner = embedding_stages(params or ModelParams())[-1]

    def process(batch: DataFrame, batch_id: int, sid: str) -> None:
        columns = [*M.MESSAGE_KEY, "keywords"]
        tagged = _tagged(batch, keywords, config.SCORING_INTERVAL_SECONDS).select(*columns, "text").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if tagged.isEmpty():
                return
            rows = M.with_base_words(tagged).select(F.explode("keywords"), "base_words")
            fresh = learner.fit(rows).getVectors().select("word", vector_to_array("vector").alias("vector"))
            old, new = (
                M.score_texts(tagged, M.MESSAGE_KEY, vectors, classifier, carry_cols=["keywords"]).select(*columns, F.col("prediction").alias(name))
                for name, vectors in (("old", word_vectors), ("new", fresh))
            )
            both = old.join(new.drop("keywords"), list(M.MESSAGE_KEY)).withColumn("keyword", F.explode("keywords"))
            write_batch(both.groupBy("keyword").agg(
                F.count(F.lit(1)).alias("mentions"), F.count_if(F.col("old") == 1).alias("frozen_positive"),
                F.count_if(F.col("new") == 1).alias("refit_positive"), F.count_if(F.col("old") != F.col("new")).alias("changed"),
            ), out, sid, batch_id)
        finally:
            tagged.unpersist()

    return _start(topic_stream, checkpoint, process, trigger_seconds)
