"""Jobs over the labeled CSV corpora ``corpus_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.functions.labels import ratio
from moodgauge.functions.text import remove_stop_words as drop_stop_words
from moodgauge.functions.text import tokenize
from moodgauge.session import quarantine
from moodgauge.sources import corpus
from moodgauge.sources.tables import read_table


# DuckDB SQL stating the corpus jobs' expected results: the same field grammar as the
# parser, written with RE2 regular expressions.
_F = '(?:"(?:[^"]|"")*(?:"[^,]*)?|[^,"][^,]*|)'
_WS = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _duck_field(index: int) -> str:
    raw = f"regexp_extract(line, '^(?s)(?:{_F},){{{index}}}({_F})', 1)"
    quoted = f"""replace(regexp_extract({raw}, '^(?s)"((?:[^"]|"")*)"?(.*)$', 1), '""', '"') || regexp_extract({raw}, '^(?s)"((?:[^"]|"")*)"?(.*)$', 2)"""
    return f"""CASE WHEN starts_with({raw}, '"') THEN {quoted} ELSE {raw} END"""


def _duck_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


PARSED_LINES_SQL = f"""
WITH f AS (
  SELECT line_id, file, line_no, line,
         regexp_matches(line, '^(?s)(?:{_F},){{3}}') AS enough,
         {_duck_strip(_duck_field(1))} AS label_text,
         {_duck_field(3)} AS tweet
  FROM corpus_lines)
SELECT line_id, file, line_no, tweet,
       CASE WHEN regexp_full_match(label_text, '[+-]?[0-9]+') THEN TRY_CAST(label_text AS BIGINT) END AS label,
       CASE WHEN length(line) = 0 THEN 'empty'
            WHEN NOT enough THEN 'short'
            WHEN NOT regexp_full_match(label_text, '[+-]?[0-9]+') OR TRY_CAST(label_text AS BIGINT) IS NULL THEN 'label'
       END AS reason
FROM f
"""

PARSE_LABELED_CORPUS_SQL = f"""
SELECT line_id, file, label, {_duck_strip("tweet")} AS sentence, tweet
FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
"""

CORPUS_LINE_REJECTS_SQL = f"""
SELECT line_id, file, line_no, reason FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL
"""

CORPUS_LABEL_BALANCE_SQL = f"""
WITH p AS (SELECT split_part(file, '/', 1) AS corpus, reason, label FROM ({PARSED_LINES_SQL}))
SELECT corpus, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason IS NULL AND label = 1) AS positive,
       count(*) FILTER (WHERE reason IS NULL AND label = 0) AS negative,
       count(*) FILTER (WHERE reason IS NULL AND label NOT IN (0, 1)) AS other_label,
       CASE WHEN count(*) FILTER (WHERE reason IS NULL AND label IN (0, 1)) > 0
            THEN (count(*) FILTER (WHERE reason IS NULL AND label = 1))::DOUBLE
                 / count(*) FILTER (WHERE reason IS NULL AND label IN (0, 1)) END AS positive_share
FROM p GROUP BY 1
"""

TRAIN_TEST_OVERLAP_SQL = f"""
WITH s AS (
  SELECT split_part(file, '/', 1) AS corpus, sentence, label FROM ({PARSE_LABELED_CORPUS_SQL})
  WHERE split_part(file, '/', 1) IN ('offline_train', 'offline_test'))
SELECT sentence,
       count(*) FILTER (WHERE corpus = 'offline_train') AS train_lines,
       count(*) FILTER (WHERE corpus = 'offline_test') AS test_lines,
       min(label) = max(label) AS labels_agree
FROM s GROUP BY 1
HAVING count(*) FILTER (WHERE corpus = 'offline_train') > 0 AND count(*) FILTER (WHERE corpus = 'offline_test') > 0
"""


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "corpus_lines")


def parse_labeled_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted corpus lines as label, stripped sentence and raw text; rejected lines go to a quarantine."""
    parsed = corpus.parse_lines(_lines(spark, base_dir))
    quarantine(spark, corpus.rejected_lines(parsed).select("line_id", "file", "line_no", "line", "reason"), "corpus")
    return corpus.accepted_lines(parsed).select("line_id", "file", "label", "sentence", "tweet")


def corpus_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus lines that parsing rejects, with the reason."""
    parsed = corpus.parse_lines(_lines(spark, base_dir))
    return corpus.rejected_lines(parsed).select("line_id", "file", "line_no", "reason")


def corpus_label_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted, rejected, positive and negative line counts per corpus."""
    parsed = corpus.parse_lines(_lines(spark, base_dir)).withColumn("corpus", corpus.corpus_name(F.col("file")))
    accepted = F.col("reason").isNull()
    return (
        parsed.groupBy("corpus")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(accepted, 1)).alias("accepted"),
            F.count(F.when(~accepted, 1)).alias("rejected"),
            F.count(F.when(accepted & (F.col("label") == 1), 1)).alias("positive"),
            F.count(F.when(accepted & (F.col("label") == 0), 1)).alias("negative"),
            F.count(F.when(accepted & ~F.col("label").isin(0, 1), 1)).alias("other_label"),
        )
        .withColumn("positive_share", ratio(F.col("positive"), F.col("positive") + F.col("negative")))
    )


def _words(spark: SparkSession, base_dir: str, corpus_filter: str | None = None) -> DataFrame:
    sentences = corpus.labeled_sentences(_lines(spark, base_dir), corpus_filter)
    return tokenize(sentences, "sentence", "words")


def tokenize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-case tokens of every accepted corpus sentence, as the model's tokenizer splits them."""
    return _words(spark, base_dir).select("line_id", "words")


def remove_stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokenized corpus sentences with the default English stop words removed."""
    return drop_stop_words(_words(spark, base_dir), "words", "base_words").select("line_id", "base_words")


def corpus_vocabulary_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token frequencies of the streaming training corpus after stop-word removal.

    Each line contributes its distinct tokens once, with the number of times
    each occurs in it, so the shuffle is one partial aggregate per token.
    """
    base = drop_stop_words(_words(spark, base_dir, "stream_train"), "words", "base_words")
    per_line = base.select(
        F.explode(F.array_distinct("base_words")).alias("token"),
        "base_words",
    ).select("token", F.size(F.filter("base_words", lambda w: w == F.col("token"))).alias("n"))
    return per_line.groupBy("token").agg(
        F.sum("n").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).alias("lines"),
    )


def train_test_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentences found in both the offline training and the held-out corpus."""
    sentences = corpus.labeled_sentences(_lines(spark, base_dir)).withColumn(
        "corpus", corpus.corpus_name(F.col("file"))
    )
    both = sentences.where(F.col("corpus").isin("offline_train", "offline_test"))
    return (
        both.groupBy("sentence")
        .agg(
            F.count(F.when(F.col("corpus") == "offline_train", 1)).alias("train_lines"),
            F.count(F.when(F.col("corpus") == "offline_test", 1)).alias("test_lines"),
            (F.min("label") == F.max("label")).alias("labels_agree"),
        )
        .where((F.col("train_lines") > 0) & (F.col("test_lines") > 0))
    )
