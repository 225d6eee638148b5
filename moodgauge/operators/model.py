"""The trainable sentiment model: tokenizer, stop words, Word2Vec and logistic regression.

Training and scoring are one MLlib ``Pipeline``; the fitted ``PipelineModel``
is saved as a single artifact that the scoring stream loads unchanged.  A
fitted model is frozen: scoring held-out or streamed text never refits it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StopWordsRemover, Tokenizer, Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge import config
from moodgauge.functions.text import final_sigma_sql


@dataclass(frozen=True)
class ModelParams:
    """Hyperparameters; defaults are the service's standard settings plus a fixed seed."""

    vector_size: int = config.EMBEDDING_SIZE
    min_count: int = config.EMBEDDING_MIN_COUNT
    seed: int = config.EMBEDDING_SEED
    embedding_partitions: int = config.EMBEDDING_PARTITIONS
    max_iter: int = config.CLASSIFIER_MAX_ITER
    reg_param: float = config.CLASSIFIER_REG_PARAM
    elastic_net: float = config.CLASSIFIER_ELASTIC_NET
    threshold: float = config.CLASSIFIER_THRESHOLD


def embedding_stages(params: ModelParams, text_col: str = "sentence") -> list:
    """Final-sigma fix -> tokenizer -> stop words -> Word2Vec (mean vector in ``features``)."""
    return [
        SQLTransformer(statement=f"SELECT *, {final_sigma_sql(text_col)} AS _sigma_fixed FROM __THIS__"),
        Tokenizer(inputCol="_sigma_fixed", outputCol="words"),
        StopWordsRemover(inputCol="words", outputCol="base_words"),
        Word2Vec(
            vectorSize=params.vector_size,
            minCount=params.min_count,
            seed=params.seed,
            numPartitions=params.embedding_partitions,
            inputCol="base_words",
            outputCol="features",
        ),
    ]


def classifier_stage(params: ModelParams) -> LogisticRegression:
    """Elastic-net logistic regression on ``features``."""
    return LogisticRegression(
        maxIter=params.max_iter,
        regParam=params.reg_param,
        elasticNetParam=params.elastic_net,
        threshold=params.threshold,
        featuresCol="features",
        labelCol="label",
    )


def binary_training_rows(sentences: DataFrame) -> DataFrame:
    """Rows with label 0 or 1, label as double (other labels are left out)."""
    return sentences.where(F.col("label").isin(0, 1)).withColumn("label", F.col("label").cast("double"))


def fit_sentiment_model(sentences: DataFrame, params: ModelParams = ModelParams(), text_col: str = "sentence") -> PipelineModel:
    """Fit embedding and classifier on ``sentences`` (label 0/1 rows only)."""
    train = binary_training_rows(sentences).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if train.isEmpty():
            raise ValueError("no accepted training rows with label 0 or 1: nothing to fit")
        pipeline = Pipeline(stages=[*embedding_stages(params, text_col), classifier_stage(params)])
        return pipeline.fit(train)
    finally:
        train.unpersist()


def score_sentences(model: PipelineModel, sentences: DataFrame) -> DataFrame:
    """Apply a fitted model unchanged; adds ``probability`` (class 1) and ``prediction``."""
    scored = model.transform(sentences)
    return scored.withColumn("probability", vector_to_array(F.col("probability"))[1])


def vocabulary(model: PipelineModel) -> DataFrame:
    """``word, vector`` (array<double>) of the fitted embedding."""
    w2v = [s for s in model.stages if hasattr(s, "getVectors")][0]
    return w2v.getVectors().select("word", vector_to_array("vector").alias("vector"))


def classifier_of(model: PipelineModel):
    """The fitted logistic-regression stage."""
    return model.stages[-1]


def fit_logistic(features: DataFrame, params: ModelParams = ModelParams(), features_col: str = "features"):
    """Fit the logistic classifier alone on an ``array<double>`` features column."""
    data = features.select(F.col("label").cast("double").alias("label"), array_to_vector(F.col(features_col)).alias("features"))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if data.isEmpty():
            raise ValueError("no training rows: nothing to fit")
        return classifier_stage(params).fit(data)
    finally:
        data.unpersist()
