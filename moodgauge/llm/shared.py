"""Helpers that several corpus operators use."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# ASCII white space, the only separators between words: space and U+0009 to U+000D.
BLANKS = " \t\n\x0b\x0c\r"
_BLANK = re.compile(rb"[ \t\n\x0b\x0c\r]")
# Bytes of a text whose words are held at once.
STRETCH = 1 << 20


def uniform(*columns: Column | str) -> Column:
    """A repeatable pseudo-random number above 0 and below 1, drawn from the columns' hash."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12).cast("double") + 0.5) / F.lit(float(2**52))


def running_total(rows: DataFrame, queue: str, place: str, amount: str, ties: list[str], slices: int = 2048) -> DataFrame:
    """Add ``before``: the summed ``amount`` of the rows that precede a row in its queue.

    Rows are ordered by ``place`` (0 to 1, spread evenly) and then ``ties``.
    Each queue is cut into ``slices`` ranges of ``place``: one task sums up a
    slice, never a whole queue, so a queue with most of the rows stays spread.
    ``rows`` is read twice and should be a stored table; ``queue`` has no nulls.
    """
    rows = rows.withColumn("slice", F.least(F.floor(F.col(place) * slices), F.lit(slices - 1)))
    earlier = Window.partitionBy(queue).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(queue, "slice").agg(F.sum(amount).alias("slice_total")).select(
        queue, "slice", F.coalesce(F.sum("slice_total").over(earlier), F.lit(0)).alias("slice_start")
    )
    within = Window.partitionBy(queue, "slice").orderBy(place, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(starts, [queue, "slice"])
        .withColumn("before", F.col("slice_start") + F.coalesce(F.sum(amount).over(within), F.lit(0)))
        .drop("slice", "slice_start")
    )


def word_stretches(text: bytes) -> Iterator[list[bytes]]:
    """The words between ASCII white space of a text, about a megabyte at a time."""
    start = 0
    while start < len(text):
        cut = _BLANK.search(text, start + STRETCH)
        end = cut.start() if cut else len(text)
        yield text[start:end].split()
        start = end + 1
