"""The relay topic as a Kafka stream, or as Parquet files with the same columns.

A Kafka source delivers ``topic, partition, offset, timestamp, key, value``
(plus ``timestampType``); the scoring jobs read only those columns, so a
folder of Parquet files with the same columns is an equivalent source.
Reading or writing Kafka needs Spark's ``spark-sql-kafka-0-10`` package on
the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def kafka_stream(
    spark: SparkSession,
    brokers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Subscribe to ``topic`` on ``brokers`` and return the message columns."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*TOPIC_COLUMNS)


def write_kafka(messages: DataFrame, brokers: str, topic: str) -> None:
    """Publish one unkeyed message per row of ``messages`` (column ``value``)."""
    (
        messages.selectExpr("CAST(NULL AS BINARY) AS key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .save()
    )
