"""Columns that are evaluated once per row even when later filtered on.

Catalyst pushes a filter below a projection by substituting the projected
expressions into the filter condition.  For cheap expressions that is a win;
for JSON parsing or text cleaning it means the expression runs once in the
filter and again in the projection.  Columns produced by a generator are not
substituted, so computing them with ``inline`` over a one-element array keeps
any later filter above them and each expression runs exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add (or replace) ``columns``, each evaluated once per row."""
    kept = [c for c in df.columns if c not in columns]
    struct = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*kept, F.inline(F.array(struct)))
