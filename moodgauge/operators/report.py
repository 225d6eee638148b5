"""Reports over the append-only count table.

Counts are pre-aggregated per scoring batch, so every report is a scan, a
partial aggregation and a tiny final stage; share computations then run over
a handful of rows per keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.functions.labels import percent_share, ratio, sentiment_label
from moodgauge.functions.time import epoch_floor, utc_day
from moodgauge.sources.terms import TrackedTerms


def sentiment_totals(counts: DataFrame) -> DataFrame:
    """Sum of ``total`` per keyword and class label over all stored rows."""
    return (
        counts.withColumn("_label", sentiment_label(F.col("prediction")))
        .groupBy("keyword", "_label")
        .agg(F.sum("total").cast("bigint").alias("total"))
        .select("keyword", F.col("_label").alias("prediction"), "total")
    )


def sentiment_share(totals: DataFrame) -> DataFrame:
    """Add ``pct``, each label's percent of its keyword's total (one decimal, halves to even)."""
    keyword_total = F.sum("total").over(Window.partitionBy("keyword"))
    return totals.withColumn("pct", percent_share(F.col("total"), keyword_total))


def active_counts(counts: DataFrame, terms: TrackedTerms) -> DataFrame:
    """Count rows whose keyword equals an active keyword exactly.

    The keyword list is a literal IN filter, so it reaches the Parquet scan.
    """
    return counts.where(F.col("keyword").isin(list(terms.keywords)))


def keyword_sentiment_report(counts: DataFrame, terms: TrackedTerms) -> DataFrame:
    """Per active keyword and label: position, title, total and percent share."""
    shares = sentiment_share(sentiment_totals(active_counts(counts, terms)))
    return shares.select(
        terms.position_of(F.col("keyword")).alias("position"),
        terms.title_of(F.col("keyword")).alias("title"),
        "keyword",
        "prediction",
        "total",
        "pct",
    )


def keyword_report_slice(counts: DataFrame, terms: TrackedTerms, keyword: str) -> DataFrame:
    """The report rows of one keyword (none for a retired or unknown keyword)."""
    if keyword not in terms.keywords:
        return keyword_sentiment_report(counts.where(F.lit(False)), terms)
    return keyword_sentiment_report(counts.where(F.col("keyword") == keyword), terms)


def hourly_keyword_trend(counts: DataFrame) -> DataFrame:
    """Sum of ``total`` per keyword, UTC hour and class."""
    return (
        counts.withColumn("hour_start", epoch_floor(F.col("dateTime"), 3600))
        .groupBy("keyword", "hour_start", "prediction")
        .agg(F.sum("total").cast("bigint").alias("total"))
    )


def daily_sentiment_share(counts: DataFrame, terms: TrackedTerms) -> DataFrame:
    """Daily total, positive total and positive percent per active keyword."""
    return (
        active_counts(counts, terms)
        .withColumn("day", utc_day(F.col("dateTime")))
        .groupBy("keyword", "day")
        .agg(
            F.sum("total").cast("bigint").alias("total"),
            F.coalesce(F.sum(F.when(F.col("prediction") == 1.0, F.col("total"))), F.lit(0)).cast("bigint").alias("positive"),
        )
        .withColumn("pct_positive", percent_share(F.col("positive"), F.col("total")))
    )


def sentiment_shift_alerts(
    counts: DataFrame, terms: TrackedTerms, min_total: int = 20, min_shift: float = 0.15
) -> DataFrame:
    """Hours whose positive share moves more than ``min_shift`` from the keyword's previous hour.

    Both hours need ``total >= min_total``; the previous hour is the latest
    earlier hour with rows, adjacent or not.
    """
    hourly = (
        active_counts(counts, terms)
        .withColumn("hour_start", epoch_floor(F.col("dateTime"), 3600))
        .groupBy("keyword", "hour_start")
        .agg(
            F.sum("total").cast("bigint").alias("total"),
            F.coalesce(F.sum(F.when(F.col("prediction") == 1.0, F.col("total"))), F.lit(0)).alias("positive"),
        )
        .withColumn("share", ratio(F.col("positive"), F.col("total")))
    )
    w = Window.partitionBy("keyword").orderBy("hour_start")
    return (
        hourly.withColumn("previous_share", F.lag("share").over(w))
        .withColumn("previous_total", F.lag("total").over(w))
        .where(
            F.col("previous_share").isNotNull()
            & (F.abs(F.col("share") - F.col("previous_share")) > F.lit(min_shift))
            & (F.col("total") >= min_total)
            & (F.col("previous_total") >= min_total)
        )
        .select("keyword", "hour_start", "total", "share", "previous_share")
    )


def sentiment_by_hour_of_day(counts: DataFrame, terms: TrackedTerms) -> DataFrame:
    """Positive share per active keyword and UTC hour of the day (0-23), all days together.

    Separates a keyword's daily rhythm from real shifts in its sentiment.
    """
    hour = F.pmod(F.floor(F.unix_micros(F.col("dateTime")) / F.lit(3_600_000_000)), F.lit(24)).cast("int")
    return (
        active_counts(counts, terms)
        .withColumn("hour_of_day", hour)
        .groupBy("keyword", "hour_of_day")
        .agg(
            F.sum("total").cast("bigint").alias("total"),
            F.coalesce(F.sum(F.when(F.col("prediction") == 1.0, F.col("total"))), F.lit(0)).cast("bigint").alias("positive"),
        )
        .withColumn("positive_share", ratio(F.col("positive"), F.col("total")))
    )
