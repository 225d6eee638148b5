"""Time bucketing that does not depend on the session time zone.

All buckets are aligned to the Unix epoch and computed from microseconds, so a
UTC day or hour is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def epoch_floor(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``.

    A timestamp exactly on a boundary starts a new bucket.
    """
    step = seconds * _MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def epoch_ceil_end(ts: Column, seconds: int) -> Column:
    """End of the epoch-aligned bucket that holds ``ts`` (start + ``seconds``)."""
    step = seconds * _MICROS
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / F.lit(step)) + F.lit(1)) * F.lit(step))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * _MICROS)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in fractional seconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_MICROS))


def iso_utc_millis(ts: Column) -> Column:
    """ISO-8601 UTC text with milliseconds and ``Z``, e.g. ``2026-05-04T00:02:02.070Z``.

    Built from epoch arithmetic so the session time zone cannot shift it.
    """
    micros = F.unix_micros(ts)
    day_micros = F.lit(86_400 * _MICROS)
    days = F.floor(micros / day_micros)
    of_day = micros - days * day_micros
    millis = F.floor(of_day / F.lit(1000))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd"),
        F.lit("T"),
        two(F.floor(millis / 3_600_000)),
        F.lit(":"),
        two(F.floor(millis / 60_000) % 60),
        F.lit(":"),
        two(F.floor(millis / 1000) % 60),
        F.lit("."),
        F.lpad((millis % 1000).cast("string"), 3, "0"),
        F.lit("Z"),
    )
