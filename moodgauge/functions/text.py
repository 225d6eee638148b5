"""Text expressions that run inside the JVM.

Cleaning follows the scorer's rules: strip Unicode whitespace, lower-case,
delete a fixed set of punctuation characters, split at whitespace runs, drop
mention/link/entity/repost tokens and re-join with single spaces.  Each step is
a built-in Spark function, so a whole cleaning chain is one projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge import config

_WS = "[" + config.WHITESPACE_CLASS + "]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Unicode's Final_Sigma condition: a capital sigma lower-cases to the final
# form when a cased letter precedes it (case-ignorable characters may sit in
# between) and no cased letter follows (again across case-ignorables).
_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_CASE_IGNORABLE = (
    r"[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}'.:\u00B7\u0387\u055F\u05F4\u2018\u2019\u2024\u2027"
    r"\uFE13\uFE52\uFE55\uFF07\uFF0E\uFF1A]"
)
# The letter before the sigma and what lies between are matched as well and put back.
_FINAL_SIGMA = "(" + _CASED + _CASE_IGNORABLE + "*+)\u03a3(?!" + _CASE_IGNORABLE + "*" + _CASED + ")"


def final_sigma_sql(col: str) -> str:
    """The final-sigma rule as a Spark SQL expression over column ``col``."""
    pattern = _FINAL_SIGMA.replace("\\", "\\\\").replace("'", "\\'")
    return "replace(regexp_replace(" + col + ", '" + pattern + "', '$1\u03c2'), '\u03a3', '\u03c3')"


def unicode_lower(c: Column | str) -> Column:
    """Lower-case with full Unicode case mapping, final sigma by the Unicode rule.

    Spark's ``lower`` already applies the full mappings; only the final-sigma
    context differs, so capital sigmas are mapped by the Unicode rule first.
    """
    return F.lower(final_sigma(c))


def strip_whitespace(c: Column | str) -> Column:
    """Remove Unicode whitespace (Python's ``str.strip`` set) from both ends."""
    return F.regexp_replace(_col(c), "^" + _WS + "+|" + _WS + "+\\z", "")


def delete_punctuation(c: Column | str, chars: str = config.DELETED_PUNCTUATION) -> Column:
    """Delete every listed character; nothing is put in its place."""
    return F.translate(_col(c), chars, "")


def split_whitespace(c: Column | str) -> Column:
    """Split at whitespace runs, with no empty tokens (``str.split()``)."""
    return F.filter(F.split(_col(c), _WS + "+"), lambda t: t != F.lit(""))


def drop_prefixed_tokens(
    tokens: Column, prefixes: Sequence[str] = config.DROPPED_TOKEN_PREFIXES
) -> Column:
    """Drop tokens that start with any of the prefixes."""

    def keep(t: Column) -> Column:
        cond = F.lit(True)
        for p in prefixes:
            cond = cond & ~t.startswith(p)
        return cond

    return F.filter(tokens, keep)


def clean_text(
    c: Column | str,
    chars: str = config.DELETED_PUNCTUATION,
    prefixes: Sequence[str] = config.DROPPED_TOKEN_PREFIXES,
) -> Column:
    """The scorer's cleaning chain as one column expression.

    strip -> lower -> delete punctuation -> split -> drop prefixed tokens ->
    join with single spaces.  Null stays null.
    """
    text = delete_punctuation(unicode_lower(strip_whitespace(c)), chars)
    return F.array_join(drop_prefixed_tokens(split_whitespace(text), prefixes), " ")


def final_sigma(c: Column | str) -> Column:
    """Lower-case capital sigmas by the Unicode rule (final or medial form), leaving all else as is."""
    text = _col(c)
    mapped = F.replace(F.regexp_replace(text, _FINAL_SIGMA, "$1\u03c2"), F.lit("\u03a3"), F.lit("\u03c3"))
    return F.when(text.contains("\u03a3"), mapped).otherwise(text)


def tokenize(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Lower-case and split at each single ASCII whitespace character.

    This is MLlib's ``Tokenizer`` after final sigmas are fixed by the Unicode
    rule: empty tokens at the start and between adjacent separators are kept,
    trailing ones dropped, and an empty string gives one empty token.  The
    input column must not be null.
    """
    tmp = df.withColumn("_sigma_fixed", final_sigma(input_col))
    return Tokenizer(inputCol="_sigma_fixed", outputCol=output_col).transform(tmp).drop("_sigma_fixed")


def remove_stop_words(
    df: DataFrame,
    input_col: str,
    output_col: str,
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """Drop tokens equal, ignoring case, to a stop word (MLlib's default English list)."""
    remover = StopWordsRemover(inputCol=input_col, outputCol=output_col)
    if stop_words is not None:
        remover.setStopWords(list(stop_words))
    return remover.transform(df)


def default_stop_words() -> list[str]:
    """MLlib's default English stop words (181 words)."""
    return list(StopWordsRemover.loadDefaultStopWords("english"))
