"""Kafka topics as record frames (needs Spark's Kafka connector on the classpath).

The frames have the same columns as a Parquet export of a topic, so every job
of the library runs unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FRAME_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """All records of a topic, from the earliest offset, as a batch."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
        .select(*FRAME_COLUMNS)
    )


def read_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A topic as a stream of frames, starting from the earliest record on first run.

    Later runs resume from the offsets in the query's checkpoint.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*FRAME_COLUMNS)
