"""Class labels and percentage shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sentiment_label(prediction: Column) -> Column:
    """'Positive' for class 1.0, 'Negative' for anything else, null included."""
    return F.when(prediction == F.lit(1.0), F.lit("Positive")).otherwise(F.lit("Negative"))


def percent_share(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded to one decimal, halves to even (6.25 -> 6.2); null when whole is 0."""
    return F.bround(F.try_divide(F.lit(100.0) * part, whole), 1)


def ratio(part: Column, whole: Column) -> Column:
    """part / whole as a double, null when whole is 0."""
    return F.try_divide(part.cast("double"), whole)
