"""Declared schemas of the service's tables and a reader that enforces them.

Schemas are declared, never inferred: a file whose columns do not match fails
at scan time instead of silently changing types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PLACE = "struct<country_code: string, place_name: string>"

SCHEMAS: dict[str, str] = {
    # Raw post feed, before any filter.
    "feed_posts": (
        "post_id bigint, created_at timestamp, fetched_at timestamp, user_id bigint, "
        "user_handle string, lang string, text string, hashtags array<string>, "
        "reply_to_id bigint, repost_of_id bigint, source string, like_count int, "
        f"place {PLACE}"
    ),
    # Messages on the relay topic, as a Kafka source delivers them.
    "topic_messages": (
        "topic string, partition int, offset bigint, timestamp timestamp, "
        "key binary, value binary"
    ),
    # Labeled CSV corpora, one row per raw line.
    "corpus_lines": "line_id bigint, file string, line_no bigint, line string",
    # Append-only count table of scored mentions.
    "prediction_counts": (
        "keyword string, prediction double, dateTime timestamp, total bigint"
    ),
    # Keyword configuration.
    "tracked_terms": (
        "keyword string, position int, title string, track_term string, "
        "active boolean, lang string"
    ),
    # Frozen word embedding.
    "word_vectors": "word string, vector array<double>",
    # Frozen classifier.
    "classifier_weights": (
        "model_id string, coefficients array<double>, intercept double, "
        "threshold double, trained_at timestamp"
    ),
}

FEED_COLUMNS = [
    "post_id", "created_at", "fetched_at", "user_id", "user_handle", "lang", "text",
    "hashtags", "reply_to_id", "repost_of_id", "source", "like_count", "place",
]

COUNT_COLUMNS = ["keyword", "prediction", "dateTime", "total"]


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of Parquet files with its declared schema.

    A batch takes all files that have arrived, or at most ``files_per_trigger``.  A
    table stored as a single file is streamed from ``base_dir`` with a file
    name filter, since a file stream always watches a folder.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith("/" + os.path.basename(path))
    if single_file:
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(base_dir)
    # Folders below the table's own only group its files: their names are not columns.
    return reader.option("recursiveFileLookup", "true").parquet(path)
