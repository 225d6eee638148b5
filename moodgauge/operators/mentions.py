"""From topic messages to scored keyword mentions and per-batch counts.

The chain is: decode -> clean -> tag keywords -> tokenize and drop stop words
-> embed and classify each message once -> one row per (message, keyword)
-> count per keyword, class and 60 s scoring batch.  A message with several
keywords is embedded once and its score shared by its mention rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge import config
from moodgauge.functions.text import remove_stop_words, tokenize
from moodgauge.functions.time import epoch_ceil_end
from moodgauge.operators.frozen_model import Classifier, classify, embed_tokens
from moodgauge.operators.keywords import with_clean_text, with_keywords
from moodgauge.sources.messages import accepted_messages

MESSAGE_KEY = ("topic", "partition", "offset")


def cleaned_messages(topic_messages: DataFrame) -> DataFrame:
    """Accepted messages with ``text`` replaced by its cleaned form."""
    return with_clean_text(accepted_messages(topic_messages))


def with_base_words(df: DataFrame, text_col: str = "text", out_col: str = "base_words") -> DataFrame:
    """Add the tokenizer's tokens of ``text_col`` with stop words removed.

    A null text is treated as an empty text.
    """
    tmp = df.withColumn("_tok_in", F.coalesce(F.col(text_col), F.lit("")))
    tmp = tokenize(tmp, "_tok_in", "_words")
    tmp = remove_stop_words(tmp, "_words", out_col)
    return tmp.drop("_tok_in", "_words")


def with_batch_time(df: DataFrame, ts_col: str = "timestamp", seconds: int = config.SCORING_INTERVAL_SECONDS) -> DataFrame:
    """Add ``dateTime``: end of the epoch-aligned scoring window holding ``ts_col``."""
    return df.withColumn("dateTime", epoch_ceil_end(F.col(ts_col), seconds))


def score_texts(
    df: DataFrame,
    key_cols: Sequence[str],
    word_vectors: DataFrame,
    classifier: Classifier,
    text_col: str = "text",
    carry_cols: Sequence[str] = (),
) -> DataFrame:
    """Embed and classify ``text_col`` (already cleaned) once per row.

    Returns ``key_cols + carry_cols + features, raw_margin, probability, prediction``.
    """
    cols = list(dict.fromkeys([*key_cols, *carry_cols, text_col]))
    tokens = with_base_words(df.select(*cols), text_col)
    if text_col not in carry_cols:
        tokens = tokens.drop(text_col)
    embedded = embed_tokens(tokens, key_cols, "base_words", word_vectors,
                            dim=len(classifier.coefficients), carry_cols=carry_cols)
    return classify(embedded, classifier)


def scored_mentions(
    topic_messages: DataFrame,
    keywords: Sequence[str],
    word_vectors: DataFrame,
    classifier: Classifier,
    interval_seconds: int = config.SCORING_INTERVAL_SECONDS,
    extra_cols: Sequence[str] = (),
    with_text: bool = False,
) -> DataFrame:
    """One row per (message, keyword) with the message's frozen-model score.

    Columns: topic, partition, offset, keyword, dateTime, probability,
    prediction, the cleaned ``text`` when ``with_text`` is set, plus
    ``extra_cols`` of the decoded message.  Only the requested columns travel
    through the per-message shuffle.
    """
    tagged = with_keywords(cleaned_messages(topic_messages), keywords)
    tagged = tagged.where(F.size("keywords") > 0)
    tagged = with_batch_time(tagged, "timestamp", interval_seconds)
    text = ["text"] if with_text else []
    carry = ["dateTime", "keywords", *text, *extra_cols]
    scored = score_texts(tagged, MESSAGE_KEY, word_vectors, classifier, "text", carry_cols=carry)
    return scored.select(
        *MESSAGE_KEY,
        F.explode("keywords").alias("keyword"),
        "dateTime",
        *text,
        "probability",
        "prediction",
        *extra_cols,
    )


def count_mentions(scored: DataFrame) -> DataFrame:
    """Mentions per keyword, predicted class and batch time (no zero rows)."""
    return scored.groupBy("keyword", "prediction", "dateTime").agg(F.count(F.lit(1)).alias("total"))


COUNT_SQL = """
SELECT keyword, prediction, dateTime, count(*) AS total
FROM {view}
GROUP BY keyword, prediction, dateTime
"""


def count_mentions_sql(scored: DataFrame, view: str = "scored_mentions") -> DataFrame:
    """The per-batch count written in SQL over a temporary view of the scored mentions.

    Gives the same rows as :func:`count_mentions`; useful where counting rules
    are kept as SQL text.
    """
    scored.createOrReplaceTempView(view)
    return scored.sparkSession.sql(COUNT_SQL.format(view=view))
