"""Replay-safe batch writes for ``foreachBatch`` sinks."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMNS = ("stream_id", "batch_id")


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id Structured Streaming stores in a checkpoint (stable across restarts)."""
    text = "".join(r.value for r in spark.read.text(f"{checkpoint}/metadata").collect())
    return json.loads(text)["id"]


def write_batch(df: DataFrame, path: str, sid: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as the (stream, batch) partition of ``path``, replacing any earlier copy.

    Dynamic partition overwrite replaces only the partitions present in
    ``df``, so an empty result creates no partition and replaces nothing.
    The frame is not probed for emptiness first: that would run its plan twice.
    Columns in ``by`` become partition levels between the stream id and the
    batch id, so readers can prune on them.  The rebalance hint lets adaptive
    execution merge small outputs into few files and split large ones.
    """
    (
        df.hint("rebalance", *by)
        .withColumn("stream_id", F.lit(sid))
        .withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("stream_id", *by, "batch_id")
        .parquet(path)
    )


def seed_table(df: DataFrame, path: str, label: str = "seed") -> None:
    """Store existing rows in ``path`` as their own partition, so appended batches never replace them."""
    write_batch(df, path, label, -1)


def read_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; a folder no batch has written yet reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read every batch partition of ``path`` (the declared columns only)."""
    return read_folder(spark, path, f"{schema}, stream_id string, batch_id bigint")


def batch_handler(checkpoint: str, fn: Callable[[DataFrame, int, str], None]) -> Callable[[DataFrame, int], None]:
    """Wrap ``fn(batch_df, batch_id, stream_id)`` for ``foreachBatch``.

    The stream id is read from the checkpoint once, on the first batch.
    """
    cache: dict[str, str] = {}

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        if "sid" not in cache:
            cache["sid"] = stream_id(batch_df.sparkSession, checkpoint)
        fn(batch_df, batch_id, cache["sid"])

    return handle
