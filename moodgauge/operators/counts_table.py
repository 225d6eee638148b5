"""Maintenance of the count table: dedupe, compaction, merge, range backfill, publishing.

A rewrite never touches the files readers are scanning: the new version goes to
a fresh folder and the catalog entry is switched to it in one metadata
operation, so a reader sees the old or the new version, never a mix.

The catalog entry of a table that a stream appends to is a view over the folder
of its batches, so each batch is readable as soon as it is written.  Rewriting
such a table replaces the batches that the rewrite has read; the view adds later
ones to the new version.  While the stream runs, :class:`BatchMerger` merges its
batches into runs, so that a report reads a few dozen folders at most.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge import config
from moodgauge.session import delete_tables
from moodgauge.sources.tables import COUNT_COLUMNS, SCHEMAS

COUNT_KEY = ["keyword", "prediction", "dateTime"]

# View property that describes what the view shows.
SHOWN_PROPERTY = "moodgauge.shown"


def dedupe_replays(counts: DataFrame) -> DataFrame:
    """Rows equal in all four columns kept once; differing totals all kept."""
    return counts.select(*COUNT_COLUMNS).distinct()


def compact(counts: DataFrame) -> DataFrame:
    """One row per keyword, class and batch time with totals summed (repeats included)."""
    return counts.groupBy(*COUNT_KEY).agg(F.sum("total").cast("bigint").alias("total"))


def merge_counts(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into ``target`` on (keyword, prediction, dateTime).

    Every target row whose key occurs in the source is replaced by the source
    row; target rows with other keys stay as stored, repeats included.
    Merging the same source twice gives the same table.
    """
    keys = source.select(*COUNT_KEY).distinct()
    kept = target.select(*COUNT_COLUMNS).join(keys, on=COUNT_KEY, how="left_anti")
    return kept.unionByName(source.select(*COUNT_COLUMNS))


def audit_counts(stored: DataFrame, recount: DataFrame) -> DataFrame:
    """Keys whose stored total differs from a recount, with what is wrong.

    ``finding`` is ``missing`` (no stored row), ``unexpected`` (nothing was
    recounted), ``repeated`` (equal rows are stored more than once and the
    totals agree without the repeats) or ``different``.
    """
    once = stored.groupBy(*COUNT_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    none = F.lit(0).cast("bigint")
    # Both sides are summed in one aggregate rather than joined, so null keys match as well.
    sides = once.select(
        *COUNT_KEY, "rows", (F.col("rows") * F.col("total")).alias("stored"), F.col("total").alias("once"), none.alias("recounted")
    ).unionByName(recount.select(*COUNT_KEY, none.alias("rows"), none.alias("stored"), none.alias("once"), F.col("total").alias("recounted")))
    sums = sides.groupBy(*COUNT_KEY).agg(
        F.sum("rows").alias("stored_rows"),
        F.coalesce(F.sum("stored"), none).alias("stored_total"),
        F.coalesce(F.sum("once"), none).alias("once_total"),
        F.sum("recounted").alias("recounted_total"),
    )
    finding = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("recounted_total") == 0, "unexpected")
        .when(F.col("once_total") == F.col("recounted_total"), "repeated")
        .otherwise("different")
    )
    return sums.where(F.col("stored_total") != F.col("recounted_total")).select(
        *COUNT_KEY, "stored_rows", "stored_total", "recounted_total", finding.alias("finding")
    )


def replace_range(target: DataFrame, fresh: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Stored rows outside [start, end) plus the fresh rows inside it.

    Rerunning with the same fresh counts gives the same table.
    """
    inside = (F.col("dateTime") >= F.lit(start)) & (F.col("dateTime") < F.lit(end))
    return (
        target.select(*COUNT_COLUMNS)
        .where(~inside)
        .unionByName(fresh.select(*COUNT_COLUMNS).where(inside))
    )


@dataclass(frozen=True)
class Shown:
    """What the view of a stream's counts shows: all rows of ``runs``, and the batches that are in none of them."""

    # The folder the stream appends its batches to.
    batches: str
    # Folders of merged rows, each with its level.
    runs: list[tuple[int, str]] = field(default_factory=list)
    # For each stream its last batch that the runs hold.
    merged: dict[str, int] = field(default_factory=dict)


def register_stream(spark: SparkSession, table: str, batches: str) -> None:
    """Make the count batches in folder ``batches`` readable as ``table``.

    The database is created if missing.  A table that already shows this folder
    stays as it is; any other table of that name is an error.
    """
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.rsplit('.', 1)[0]}")
    if not spark.catalog.tableExists(table):
        # An empty batch declares the columns before the first real one arrives.
        empty = spark.createDataFrame([], SCHEMAS["prediction_counts"])
        empty.write.mode("ignore").parquet(f"{batches}/stream_id=none/batch_id=-1")
        _show(spark, table, Shown(batches))
        return
    shown = _shown(spark, table)
    if shown is None or shown.batches != batches:
        raise ValueError(f"{table} exists and does not show the batches in {batches}")


def stored_counts(spark: SparkSession, table: str) -> tuple[DataFrame, tuple[Shown, dict[str, int]] | None]:
    """The rows of ``table`` now and, for :func:`publish_version`, what its view shows and the last batch read of each stream.

    The latter is None for a table without a stream.  Batches that arrive later
    are not among the rows.
    """
    shown = _shown(spark, table)
    if shown is None:
        return spark.table(table), None
    # One row per stream that has ever written to the table.
    stored = spark.read.parquet(shown.batches).groupBy("stream_id").agg(F.max("batch_id").alias("batch_id")).collect()
    last = shown.merged | {r.stream_id: max(r.batch_id, shown.merged.get(r.stream_id, -1)) for r in stored}
    return spark.table(table).where(f"stream_id IS NULL OR NOT ({_later(last)})"), (shown, last)


def _later(last: dict[str, int]) -> str:
    """The condition that selects batches after the ``last`` of their stream."""
    return " AND ".join(f"NOT (stream_id = '{stream}' AND batch_id <= {batch})" for stream, batch in last.items()) or "true"


def _shown(spark: SparkSession, table: str) -> Shown | None:
    """What the view ``table`` shows, or None if no stream appends to it."""
    text = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get(SHOWN_PROPERTY)
    if text is None:
        return None
    batches, runs, merged = json.loads(text)
    return Shown(batches, [(level, folder) for level, folder in runs], merged)


def _show(spark: SparkSession, table: str, shown: Shown) -> None:
    """Define ``table`` as a view of ``shown``, in one metadata operation."""
    columns = ", ".join(COUNT_COLUMNS)
    parts = [f"SELECT {columns}, stream_id, CAST(batch_id AS BIGINT) AS batch_id FROM parquet.`{shown.batches}` WHERE {_later(shown.merged)}"]
    parts += [f"SELECT {columns}, CAST(NULL AS STRING), CAST(NULL AS BIGINT) FROM parquet.`{folder}`" for _, folder in shown.runs]
    text = json.dumps([shown.batches, shown.runs, shown.merged])
    spark.sql(f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ('{SHOWN_PROPERTY}' = '{text}') AS {' UNION ALL '.join(parts)}")


class BatchMerger:
    """Merges the batches of a stream into levelled runs while the stream goes on.

    ``every`` batches make a run of level 1, and ``every`` runs of a level one
    of the next: n batches leave about ``every`` folders per level, and each
    count is rewritten only log n times.  The view switches to a new run and
    away from what it replaces at once, so readers always see every count once.

    Replaced folders are deleted one merge later, when reports that still read
    them have had ``every`` batches of time to end.  Only folders that this
    object's stream has written since it started are deleted; those of earlier
    starts stay on storage, unread.
    """

    def __init__(self, table: str, every: int = config.MERGE_EVERY) -> None:
        if every < 2:
            raise ValueError("at least two batches are merged at a time")
        self.table, self.every = table, every
        # Folders of runs, and of batches with their number.
        self._written: dict[str, int | None] = {}
        self._replaced: list[str] = []

    def batch_written(self, spark: SparkSession, sid: str, batch_id: int) -> None:
        """Call after each batch; merges the batches before it, which the stream never writes again, once enough are there."""
        shown = _shown(spark, self.table)
        self._written[f"{shown.batches}/stream_id={sid}/batch_id={batch_id}"] = batch_id
        first = shown.merged.get(sid, -1) + 1
        if batch_id - first < self.every:
            return
        level, inputs = 1, []
        while len(same := [path for at, path in shown.runs if at == level]) >= self.every - 1:
            inputs, level = inputs + same, level + 1
        batches = spark.read.parquet(shown.batches).where((F.col("stream_id") == sid) & F.col("batch_id").between(first, batch_id - 1))
        rows = [part.select(*COUNT_COLUMNS) for part in (batches, *(spark.read.parquet(path) for path in inputs))]
        run = f"{shown.batches}-runs/{uuid.uuid4().hex}"
        compact(reduce(DataFrame.unionAll, rows)).write.parquet(run)
        self._written[run] = None
        if _shown(spark, self.table) != shown:
            # Another job has just rewritten the table; the next batch tries again.
            return
        kept = [(at, path) for at, path in shown.runs if path not in inputs]
        now = Shown(shown.batches, [*kept, (level, run)], shown.merged | {sid: batch_id - 1})
        _show(spark, self.table, now)
        delete_tables(spark, self._replaced)
        read = {path for _, path in now.runs}
        self._replaced = [path for path, batch in self._written.items() if path not in read and (batch is None or batch < batch_id)]
        for path in self._replaced:
            del self._written[path]


def publish_version(spark: SparkSession, df: DataFrame, table: str, root: str, read: tuple[Shown, dict[str, int]] | None = None) -> str:
    """Write ``df`` as a new version of catalog table ``table`` and switch to it atomically.

    The data lands in a fresh folder under ``root``; then the table is created
    there or its location is moved there.  Earlier versions stay on storage
    for readers still scanning them.  ``read`` comes from :func:`stored_counts`:
    batches that a stream has added since then are shown beside the new version.
    If the stream's batches were merged in the meantime, nothing changes and an
    error asks for another try.  Returns the new folder.
    """
    folder = f"{root.rstrip('/')}/version-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    if read is not None:
        shown, last = read
        if _shown(spark, table) != shown:
            raise RuntimeError(f"batches of {table} were merged during the rewrite; run it again")
        _show(spark, table, Shown(shown.batches, [(0, folder)], last))
    elif spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")
    return folder
