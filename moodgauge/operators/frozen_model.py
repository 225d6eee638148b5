"""Scoring with a frozen word embedding and a frozen logistic classifier.

A text's features are the mean of its tokens' word vectors, where tokens the
embedding does not know add nothing but still count in the divisor; no token
(or none known) gives the zero vector.  The classifier computes
``z = w . features + b``, ``p = 1 / (1 + e^-z)`` and predicts 1.0 when
``p > threshold``.

Plan shape: tokens are exploded in place, looked up in the vocabulary and summed
back per text.  Spark broadcasts a small vocabulary.  Of a large one only the
vectors of frequent words are broadcast and all other words are joined by key,
so that no task gets all mentions of a common word.  The sum is a partial aggregate, so each task
combines all tokens of a text before the shuffle: the exchange carries one row
per text, never one per token.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge import config

# Words whose vectors every task holds if the vocabulary is too large for that.
FREQUENT_WORDS = 10_000


@dataclass(frozen=True)
class Classifier:
    """Linear weights, intercept and decision threshold of a binary classifier."""

    coefficients: tuple[float, ...]
    intercept: float
    threshold: float = config.CLASSIFIER_THRESHOLD

    def margin(self, features: Column) -> Column:
        z = F.lit(float(self.intercept))
        for i, w in enumerate(self.coefficients):
            z = z + F.lit(float(w)) * features[i]
        return z

    def probability(self, margin: Column) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))

    def prediction(self, probability: Column) -> Column:
        return F.when(probability > F.lit(float(self.threshold)), F.lit(1.0)).otherwise(F.lit(0.0))


def load_classifier(classifier_weights: DataFrame, model_id: str | None = None) -> Classifier:
    """Read the single classifier row (optionally selected by ``model_id``)."""
    df = classifier_weights
    if model_id is not None:
        df = df.where(F.col("model_id") == model_id)
    rows = df.select("coefficients", "intercept", "threshold").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one classifier row, found {len(rows)}")
    r = rows[0]
    return Classifier(tuple(float(x) for x in r.coefficients), float(r.intercept), float(r.threshold))


def embed_tokens(
    df: DataFrame,
    key_cols: Sequence[str],
    tokens_col: str,
    word_vectors: DataFrame,
    dim: int = config.EMBEDDING_SIZE,
    carry_cols: Sequence[str] = (),
) -> DataFrame:
    """Mean word vector of ``tokens_col`` per row identified by ``key_cols``.

    Returns ``key_cols + carry_cols + [features]`` where ``features`` is an
    ``array<double>`` of length ``dim``.  ``key_cols`` must identify rows.
    """
    vocab = word_vectors.select(F.col("word").alias("_tok"), F.col("vector").alias("_vec"))
    exploded = df.select(*key_cols, *carry_cols, F.explode_outer(F.col(tokens_col)).alias("_tok"))
    joined = _with_split_lookup(exploded, vocab) if _exceeds_broadcast(vocab) else exploded.join(vocab, on="_tok", how="left")
    sums = [F.sum(F.col("_vec")[i]).alias(f"_s{i}") for i in range(dim)]
    # Carried columns depend on the key, so grouping by them changes nothing
    # but keeps the aggregate a hash aggregate (no sort of token rows).
    agg = joined.groupBy(*key_cols, *carry_cols).agg(F.count("_tok").alias("_n"), *sums)
    features = F.when(
        F.col("_n") > 0,
        F.array(*[F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) / F.col("_n") for i in range(dim)]),
    ).otherwise(F.array(*[F.lit(0.0) for _ in range(dim)]))
    return agg.select(*key_cols, *carry_cols, features.alias("features"))


def _exceeds_broadcast(table: DataFrame) -> bool:
    """Whether Spark estimates ``table`` above its size limit for broadcast joins."""
    limit = table.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) > limit


def _with_split_lookup(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """Left join of ``_tok`` with a large vocabulary: frequent words by broadcast, all others by key.

    The most frequent words are counted in ``tokens`` itself, so any word
    joined by key makes up less than one in ``FREQUENT_WORDS`` of all tokens.
    Words that the vocabulary lacks can be frequent as well.
    """
    counts = tokens.where("_tok IS NOT NULL").groupBy("_tok").count()
    frequent = counts.orderBy(F.desc("count"), "_tok").limit(FREQUENT_WORDS).select("_tok", F.lit(True).alias("_frequent"))
    marked = tokens.join(F.broadcast(frequent.join(vocab, on="_tok", how="left")), on="_tok", how="left")
    # Rows without any token need no lookup; as null keys they would all meet in one task.
    done = F.col("_frequent").isNotNull() | F.col("_tok").isNull()
    rest = marked.where(~done).drop("_vec").join(vocab, on="_tok", how="left")
    return marked.where(done).unionByName(rest).drop("_frequent")


def classify(df: DataFrame, classifier: Classifier, features_col: str = "features") -> DataFrame:
    """Add ``raw_margin``, ``probability`` and ``prediction`` from ``features_col``."""
    margin = classifier.margin(F.col(features_col))
    return (
        df.withColumn("raw_margin", margin)
        .withColumn("probability", classifier.probability(F.col("raw_margin")))
        .withColumn("prediction", classifier.prediction(F.col("probability")))
    )
