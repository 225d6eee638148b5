"""Time buckets (windows, hours, days, cycles) do not depend on the session time zone."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from moodgauge.plans import count_jobs, feed_jobs, topic_jobs

JOBS = [count_jobs.daily_sentiment_share, feed_jobs.cap_posts_per_cycle, topic_jobs.late_arrival_report, feed_jobs.encode_post_messages]


def _rows(df):
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_any_session_time_zone(spark, sf001, job):
    utc = _rows(job(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = _rows(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
