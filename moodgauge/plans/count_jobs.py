"""Jobs over the append-only count table ``prediction_counts``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.operators import counts_table, report
from moodgauge.plans import topic_jobs
from moodgauge.session import run_folder
from moodgauge.sources.tables import COUNT_COLUMNS, read_table
from moodgauge.sources.terms import load_tracked_terms


# DuckDB SQL stating each job's expected result over the same tables; the tests compare.

_LABEL = "CASE WHEN prediction = 1.0 THEN 'Positive' ELSE 'Negative' END"
_ACTIVE = "SELECT keyword FROM tracked_terms WHERE active"
_HOUR = "to_timestamp(floor(epoch(dateTime) / 3600) * 3600)"

SENTIMENT_TOTALS_SQL = f"""
SELECT keyword, {_LABEL} AS prediction, CAST(SUM(total) AS BIGINT) AS total
FROM prediction_counts
GROUP BY 1, 2
"""

SENTIMENT_SHARE_SQL = f"""
WITH totals AS ({SENTIMENT_TOTALS_SQL})
SELECT keyword, prediction, total,
       round_even(100.0::DOUBLE * total / SUM(total) OVER (PARTITION BY keyword), 1) AS pct
FROM totals
"""

KEYWORD_SENTIMENT_REPORT_SQL = f"""
WITH active AS (SELECT keyword, position, title FROM tracked_terms WHERE active),
totals AS (
  SELECT keyword, {_LABEL} AS prediction, CAST(SUM(total) AS BIGINT) AS total
  FROM prediction_counts
  WHERE keyword IN (SELECT keyword FROM active)
  GROUP BY 1, 2)
SELECT a.position, a.title, t.keyword, t.prediction, t.total,
       round_even(100.0::DOUBLE * t.total / SUM(t.total) OVER (PARTITION BY t.keyword), 1) AS pct
FROM totals t JOIN active a ON a.keyword = t.keyword
"""

KEYWORD_REPORT_SLICE_SWAMP_SQL = f"""
SELECT * FROM ({KEYWORD_SENTIMENT_REPORT_SQL}) WHERE keyword = 'swamp'
"""

HOURLY_KEYWORD_TREND_SQL = f"""
SELECT keyword, {_HOUR} AS hour_start, prediction, CAST(SUM(total) AS BIGINT) AS total
FROM prediction_counts
GROUP BY 1, 2, 3
"""

DAILY_SENTIMENT_SHARE_SQL = f"""
WITH d AS (
  SELECT keyword,
         CAST(DATE '1970-01-01' + CAST(floor(epoch(dateTime) / 86400) AS INTEGER) AS DATE) AS day,
         CAST(SUM(total) AS BIGINT) AS total,
         CAST(COALESCE(SUM(CASE WHEN prediction = 1.0 THEN total END), 0) AS BIGINT) AS positive
  FROM prediction_counts
  WHERE keyword IN ({_ACTIVE})
  GROUP BY 1, 2)
SELECT keyword, day, total, positive, round_even(100.0::DOUBLE * positive / total, 1) AS pct_positive
FROM d
"""

SENTIMENT_SHIFT_ALERTS_SQL = f"""
WITH hourly AS (
  SELECT keyword, {_HOUR} AS hour_start,
         CAST(SUM(total) AS BIGINT) AS total,
         COALESCE(SUM(CASE WHEN prediction = 1.0 THEN total END), 0) AS positive
  FROM prediction_counts
  WHERE keyword IN ({_ACTIVE})
  GROUP BY 1, 2),
shares AS (SELECT *, positive::DOUBLE / total AS share FROM hourly),
lagged AS (
  SELECT *,
         lag(share) OVER (PARTITION BY keyword ORDER BY hour_start) AS previous_share,
         lag(total) OVER (PARTITION BY keyword ORDER BY hour_start) AS previous_total
  FROM shares)
SELECT keyword, hour_start, total, share, previous_share
FROM lagged
WHERE previous_share IS NOT NULL AND abs(share - previous_share) > 0.15
  AND total >= 20 AND previous_total >= 20
"""

SENTIMENT_BY_HOUR_OF_DAY_SQL = f"""
SELECT keyword, CAST(floor(epoch(dateTime) / 3600) AS BIGINT) % 24 AS hour_of_day,
       CAST(SUM(total) AS BIGINT) AS total,
       CAST(COALESCE(SUM(CASE WHEN prediction = 1.0 THEN total END), 0) AS BIGINT) AS positive,
       COALESCE(SUM(CASE WHEN prediction = 1.0 THEN total END), 0)::DOUBLE / SUM(total) AS positive_share
FROM prediction_counts
WHERE keyword IN ({_ACTIVE})
GROUP BY 1, 2
"""

DEDUPE_COUNT_REPLAYS_SQL = """
SELECT DISTINCT keyword, prediction, dateTime, total FROM prediction_counts
"""

COMPACT_COUNT_TABLE_SQL = """
SELECT keyword, prediction, dateTime, CAST(SUM(total) AS BIGINT) AS total
FROM prediction_counts
GROUP BY 1, 2, 3
"""


def _counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "prediction_counts")


def _terms(spark: SparkSession, base_dir: str):
    return load_tracked_terms(read_table(spark, base_dir, "tracked_terms"))


def sentiment_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored batch counts summed per keyword and class label (every keyword)."""
    return report.sentiment_totals(_counts(spark, base_dir))


def sentiment_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each class label's percent share of its keyword's summed counts."""
    return report.sentiment_share(report.sentiment_totals(_counts(spark, base_dir)))


def keyword_sentiment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per active keyword and label: report position, title, total and percent share."""
    return report.keyword_sentiment_report(_counts(spark, base_dir), _terms(spark, base_dir))


def keyword_report_slice(spark: SparkSession, base_dir: str, keyword: str = "swamp") -> DataFrame:
    """The sentiment report rows of one keyword."""
    return report.keyword_report_slice(_counts(spark, base_dir), _terms(spark, base_dir), keyword)


def hourly_keyword_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly mention totals per keyword and predicted class."""
    return report.hourly_keyword_trend(_counts(spark, base_dir))


def daily_sentiment_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily positive percentage per active keyword."""
    return report.daily_sentiment_share(_counts(spark, base_dir), _terms(spark, base_dir))


def sentiment_shift_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours where a keyword's positive share moves more than 15 points from its previous hour."""
    return report.sentiment_shift_alerts(_counts(spark, base_dir), _terms(spark, base_dir))


def sentiment_by_hour_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive share per active keyword and UTC hour of the day across all stored days."""
    return report.sentiment_by_hour_of_day(_counts(spark, base_dir), _terms(spark, base_dir))


def dedupe_count_replays(spark: SparkSession, base_dir: str) -> DataFrame:
    """The count table with replayed duplicate rows kept once."""
    return counts_table.dedupe_replays(_counts(spark, base_dir))


def _catalog_copy(spark: SparkSession, base_dir: str, job: str) -> tuple[str, str]:
    """Register a working copy of the stored count table in the catalog.

    Returns the table name and the folder that holds its versions.
    """
    root = run_folder(spark, job)
    name = "counts_" + root.rsplit("-", 1)[-1]
    counts_table.publish_version(spark, _counts(spark, base_dir), name, root)
    return name, root


def _replace_table(spark: SparkSession, name: str, root: str, new_version: DataFrame) -> DataFrame:
    """Write ``new_version`` (cut from the old files first) and switch the table to it."""
    counts_table.publish_version(spark, new_version.checkpoint(), name, root)
    return spark.table(name).select(*COUNT_COLUMNS)


def compact_count_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the count table with one row per keyword, class and batch time.

    The compacted rows replace the table in one catalog switch; reports give
    the same numbers before and after.
    """
    name, root = _catalog_copy(spark, base_dir, "compact")
    return _replace_table(spark, name, root, counts_table.compact(spark.table(name)))


def merge_batch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert freshly computed batch counts of the topic into the count table."""
    name, root = _catalog_copy(spark, base_dir, "merge")
    merged = counts_table.merge_counts(spark.table(name), topic_jobs.count_scored_mentions(spark, base_dir))
    return _replace_table(spark, name, root, merged)


BACKFILL_FROM = dt.datetime(2026, 5, 6, tzinfo=dt.timezone.utc)
BACKFILL_TO = dt.datetime(2026, 5, 8, tzinfo=dt.timezone.utc)


def backfill_keyword_counts(
    spark: SparkSession,
    base_dir: str,
    start: dt.datetime = BACKFILL_FROM,
    end: dt.datetime = BACKFILL_TO,
) -> DataFrame:
    """Recount the topic for [start, end) with the frozen model and replace that range of the count table."""
    name, root = _catalog_copy(spark, base_dir, "backfill")
    fresh = topic_jobs.frozen_counts_between(spark, base_dir, start, end)
    replaced = counts_table.replace_range(spark.table(name), fresh, start, end)
    return _replace_table(spark, name, root, replaced)


def audit_count_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of active keywords whose stored counts differ from a full recount of the topic."""
    keywords = load_tracked_terms(read_table(spark, base_dir, "tracked_terms")).keywords
    stored = _counts(spark, base_dir).where(F.col("keyword").isin(list(keywords)))
    return counts_table.audit_counts(stored, topic_jobs.count_scored_mentions(spark, base_dir))
