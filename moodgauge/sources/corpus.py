"""Parse labeled CSV corpora line by line.

Every line is one record of ``item_id,label,source,text``: comma-separated
fields, optionally enclosed in double quotes, with a doubled quote standing for
one quote inside quotes.  Only field 1 (label) and field 3 (text) are used; an
unquoted comma therefore cuts the text.  Parsing is a handful of JVM regular
expressions per line, so it scales with the scan.

Lines are rejected with a reason: ``empty`` (length zero), ``short`` (fewer
than four fields) or ``label`` (field 1 is not a base-10 integer after
trimming).  The first reason in that order wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.functions.text import strip_whitespace

# One CSV field.  Quoted: an opening quote, quoted content where "" stands for
# a quote, then either end of line (unterminated) or a closing quote followed by
# any non-comma characters, which are kept literally.  Unquoted: anything up to
# the next comma.  Possessive quantifiers keep matching linear.
_FIELD = '(?:"(?:[^"]|"")*+(?:"[^,]*+)?|[^,"][^,]*+|)'
_QUOTED_PARTS = '(?s)^"((?:[^"]|"")*+)"?(.*)$'


def _raw_field(line: Column, index: int) -> Column:
    pattern = "(?s)^(?:" + _FIELD + ",){" + str(index) + "}(" + _FIELD + ")"
    return F.regexp_extract(line, pattern, 1)


def _has_fields(line: Column, count: int) -> Column:
    return line.rlike("(?s)^(?:" + _FIELD + ",){" + str(count - 1) + "}")


def _field_value(raw: Column) -> Column:
    """Decode a raw field: unquote and unescape doubled quotes."""
    unquoted = F.concat(
        F.replace(F.regexp_extract(raw, _QUOTED_PARTS, 1), F.lit('""'), F.lit('"')),
        F.regexp_extract(raw, _QUOTED_PARTS, 2),
    )
    return F.when(raw.startswith('"'), unquoted).otherwise(raw)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_id, file, line`` of the CSV text files in ``path``; ids rise within a file."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return lines.select(F.monotonically_increasing_id().alias("line_id"), F.input_file_name().alias("file"), "line")


def corpus_name(file: Column) -> Column:
    """Corpus of a file: the part of its path before the first '/'."""
    return F.substring_index(file, "/", 1)


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``reason``, ``label``, ``sentence`` and ``tweet`` to every line.

    ``reason`` is null for accepted lines.  ``tweet`` is field 3 unchanged and
    ``sentence`` is field 3 with Unicode whitespace removed at both ends.
    """
    line = F.col(line_col)
    label_text = strip_whitespace(_field_value(_raw_field(line, 1)))
    label = F.when(label_text.rlike("^[+-]?[0-9]+$"), label_text.try_cast("bigint"))
    enough = _has_fields(line, 4)
    tweet = _field_value(_raw_field(line, 3))
    reason = (
        F.when(F.length(line) == 0, F.lit("empty"))
        .when(~enough, F.lit("short"))
        .when(label.isNull(), F.lit("label"))
    )
    return (
        lines.withColumn("reason", reason)
        .withColumn("label", F.when(reason.isNull(), label))
        .withColumn("tweet", F.when(reason.isNull(), tweet))
        .withColumn("sentence", strip_whitespace(F.col("tweet")))
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Accepted lines of :func:`parse_lines` output."""
    return parsed.where(F.col("reason").isNull())


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines of :func:`parse_lines` output."""
    return parsed.where(F.col("reason").isNotNull())


def labeled_sentences(corpus_lines: DataFrame, corpus: str | None = None) -> DataFrame:
    """Accepted ``line_id, file, label, sentence, tweet`` rows, optionally of one corpus."""
    df = corpus_lines
    if corpus is not None:
        df = df.where(F.col("file").startswith(corpus + "/"))
    return accepted_lines(parse_lines(df)).select("line_id", "file", "label", "sentence", "tweet")
