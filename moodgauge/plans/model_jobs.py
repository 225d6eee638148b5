"""Training, held-out scoring and tuning of the sentiment model.

The jobs take :class:`ModelParams`; for a large corpus, raise its
``embedding_partitions`` so that several tasks train the embedding.
"""

from __future__ import annotations

import uuid
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.operators import model as mdl
from moodgauge.operators.frozen_model import embed_tokens, load_classifier
from moodgauge.operators.mentions import with_base_words
from moodgauge.session import quarantine, run_folder
from moodgauge.sources import corpus
from moodgauge.sources.tables import read_table
from moodgauge.streaming.scoring import Scorer, frozen_scorer, pipeline_scorer, promote, scorer_in_use

STREAM_TRAIN = "stream_train"
OFFLINE_TRAIN = "offline_train"
OFFLINE_TEST = "offline_test"


def _sentences(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return corpus.labeled_sentences(read_table(spark, base_dir, "corpus_lines"), name)


def _quarantine_corpus(spark: SparkSession, base_dir: str, *names: str) -> None:
    """Set aside the unparsable lines of the named corpora."""
    lines = read_table(spark, base_dir, "corpus_lines").where(corpus.corpus_name(F.col("file")).isin(*names))
    rejects = corpus.rejected_lines(corpus.parse_lines(lines))
    quarantine(spark, rejects.select("line_id", "file", "line_no", "line", "reason"), "corpus")


def _accuracy(scored: DataFrame) -> F.Column:
    return F.avg(F.when(F.col("prediction") == F.col("label").cast("double"), 1.0).otherwise(0.0))


def train_model(spark: SparkSession, base_dir: str, corpus_name: str = STREAM_TRAIN, params: mdl.ModelParams = mdl.ModelParams(), save_to: str | None = None):
    """Fit the pipeline on one corpus and save it; returns (model, folder)."""
    model = mdl.fit_sentiment_model(_sentences(spark, base_dir, corpus_name), params)
    folder = save_to or run_folder(spark, "sentiment-model")
    model.write().overwrite().save(folder)
    return model, folder


def train_sentiment_model(spark: SparkSession, base_dir: str, params: mdl.ModelParams = mdl.ModelParams()) -> DataFrame:
    """Fit the model on the streaming training corpus; report rows, vocabulary and training accuracy."""
    _quarantine_corpus(spark, base_dir, STREAM_TRAIN)
    model, _ = train_model(spark, base_dir, params=params)
    train = mdl.binary_training_rows(_sentences(spark, base_dir, STREAM_TRAIN))
    scored = mdl.score_sentences(model, train)
    vocab_size = mdl.vocabulary(model).select(F.count(F.lit(1))).scalar()
    return scored.agg(
        F.count(F.lit(1)).alias("training_rows"),
        vocab_size.alias("vocabulary_size"),
        _accuracy(scored).alias("training_accuracy"),
    )


def score_training_rows(spark: SparkSession, base_dir: str, params: mdl.ModelParams = mdl.ModelParams()) -> DataFrame:
    """Score the streaming training rows with the model fitted on them."""
    model, _ = train_model(spark, base_dir, params=params)
    train = mdl.binary_training_rows(_sentences(spark, base_dir, STREAM_TRAIN))
    return mdl.score_sentences(model, train).select(
        "line_id", F.col("label").cast("bigint").alias("label"), "probability", "prediction"
    )


def _holdout(spark: SparkSession, base_dir: str, params: mdl.ModelParams = mdl.ModelParams()) -> DataFrame:
    model, _ = train_model(spark, base_dir, OFFLINE_TRAIN, params)
    return mdl.score_sentences(model, _sentences(spark, base_dir, OFFLINE_TEST))


def train_and_score_holdout(spark: SparkSession, base_dir: str, params: mdl.ModelParams = mdl.ModelParams()) -> DataFrame:
    """Fit on the offline training corpus, then score every held-out line with the model frozen."""
    _quarantine_corpus(spark, base_dir, OFFLINE_TRAIN, OFFLINE_TEST)
    return _holdout(spark, base_dir, params).select("line_id", "label", "tweet", "probability", "prediction")


def holdout_confusion_matrix(spark: SparkSession, base_dir: str, params: mdl.ModelParams = mdl.ModelParams()) -> DataFrame:
    """Held-out lines by true label and predicted class, with shares."""
    scored = _holdout(spark, base_dir, params).where(F.col("label").isin(0, 1))
    cells = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("lines"))
    total = cells.select(F.sum("lines")).scalar()
    return cells.withColumn("share", F.col("lines") / total)


def tune_classifier_regularization(
    spark: SparkSession, base_dir: str, grid=(0.0, 0.001, 0.01, 0.1), params: mdl.ModelParams = mdl.ModelParams()
) -> DataFrame:
    """Held-out accuracy of the offline model for each regularization strength.

    The embedding does not depend on the regularization, so it is fitted once
    and its features are reused by every classifier fit.
    """
    train = mdl.binary_training_rows(_sentences(spark, base_dir, OFFLINE_TRAIN))
    test = mdl.binary_training_rows(_sentences(spark, base_dir, OFFLINE_TEST))
    embedding = Pipeline(stages=mdl.embedding_stages(params)).fit(train)
    train_f = embedding.transform(train).select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    test_f = embedding.transform(test).select("line_id", "label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    estimator = mdl.classifier_stage(params)
    maps = [{estimator.regParam: float(reg)} for reg in grid]

    def evaluate(fitted):
        index, lr = fitted
        scored = lr.transform(test_f)
        row = scored.agg(F.count(F.lit(1)).alias("n"), _accuracy(scored).alias("acc")).first()
        return index, (float(grid[index]), int(row.n), float(row.acc) if row.acc is not None else None)

    try:
        # The fits are independent Spark jobs over one cached feature table:
        # run them side by side, as MLlib's tuning classes do.
        fits = estimator.fitMultiple(train_f, maps)
        with ThreadPool(len(maps)) as pool:
            results = dict(pool.map(lambda _: evaluate(next(fits)), range(len(maps))))
    finally:
        train_f.unpersist()
        test_f.unpersist()
    rows = [results[i] for i in range(len(maps))]
    return spark.createDataFrame(rows, "reg_param double, test_rows bigint, accuracy double")


def fit_word_embedding(spark: SparkSession, base_dir: str, params: mdl.ModelParams = mdl.ModelParams()) -> DataFrame:
    """Learn a vector for every distinct token of the streaming training corpus; save the embedding."""
    sentences = _sentences(spark, base_dir, STREAM_TRAIN)
    stages = mdl.embedding_stages(params)
    model = Pipeline(stages=stages).fit(sentences)
    model.write().overwrite().save(run_folder(spark, "word-embedding"))
    return mdl.vocabulary(model)


def fit_classifier_frozen_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the logistic classifier on streaming-corpus features built from the frozen word vectors."""
    vectors = read_table(spark, base_dir, "word_vectors")
    rows = mdl.binary_training_rows(_sentences(spark, base_dir, STREAM_TRAIN))
    tokens = with_base_words(rows.select("line_id", "label", "sentence"), "sentence")
    feats = embed_tokens(tokens, ["line_id"], "base_words", vectors, carry_cols=["label"])
    params = mdl.ModelParams()
    lr = mdl.fit_logistic(feats, params)
    iterations = int(lr.summary.totalIterations)
    return spark.createDataFrame(
        [([float(x) for x in lr.coefficients.toArray()], float(lr.intercept), iterations, iterations < params.max_iter)],
        "coefficients array<double>, intercept double, iterations int, converged boolean",
    )


def _errors(scorer: Scorer, lines: DataFrame) -> tuple[int, int]:
    """How many lines with label 0 are predicted 1, and the other way round."""
    scored = scorer(lines, ["line_id"], ["label"])
    wrong = lambda label: F.count_if((F.col("label") == label) & (F.col("prediction") == 1 - label))
    return tuple(scored.agg(wrong(0), wrong(1)).first())


def retrain_and_promote_model(
    spark: SparkSession, base_dir: str, registry: str | None = None, params: mdl.ModelParams = mdl.ModelParams()
) -> DataFrame:
    """Retrain the model and promote it if it errs less on the held-out lines than the one in use.

    ``registry`` is the folder from which scoring streams load the model in
    use; the frozen tables are in use as long as nothing was promoted there.
    A tie keeps the model in use.
    """
    registry = registry or run_folder(spark, "models")
    frozen = frozen_scorer(
        read_table(spark, base_dir, "word_vectors"), load_classifier(read_table(spark, base_dir, "classifier_weights"))
    )
    lines = mdl.binary_training_rows(_sentences(spark, base_dir, OFFLINE_TEST)).select("line_id", "label", F.col("sentence").alias("text"))
    current = _errors(scorer_in_use(spark, registry, frozen), lines)
    model, folder = train_model(spark, base_dir, OFFLINE_TRAIN, params, f"{registry}/model-{uuid.uuid4().hex}")
    candidate = _errors(pipeline_scorer(model), lines)
    promoted = sum(candidate) < sum(current)
    if promoted:
        promote(spark, registry, folder)
    return spark.createDataFrame(
        [(lines.count(), *current, *candidate, promoted)],
        "lines long, current_false_positives long, current_false_negatives long, "
        "candidate_false_positives long, candidate_false_negatives long, promoted boolean",
    )
