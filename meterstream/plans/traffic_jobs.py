"""Jobs for those who run the usage topic: peak load, silent organisations, and moving it to more partitions.

Every function takes ``(spark, tables_dir)``, a folder with ``usage_frames.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterstream.config import HOUR_MS, USAGE_FRAMES
from meterstream.operators import messages, traffic
from meterstream.sources import sinks
from meterstream.sources.frames import read_frames, table_path


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.accepted_usage(read_frames(spark, table_path(tables_dir, USAGE_FRAMES)))


def peak_hour_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest hour of each organisation and project, for rate limits and capacity plans."""
    return traffic.peak_loads(_accepted(spark, tables_dir))


def silent_organisations(spark: SparkSession, tables_dir: str, least_ms: int = 6 * HOUR_MS) -> DataFrame:
    """Organisations that sent nothing for hours, or have not come back: usage that never arrives is never billed."""
    return traffic.silences(_accepted(spark, tables_dir), least_ms)


def run_repartition(spark: SparkSession, frames_path: str, output_dir: str, partitions: int = 16) -> None:
    """Write a topic's frames for a topic with ``partitions`` partitions: a folder for each, its files in order of offset."""
    moved = traffic.moved_frames(read_frames(spark, frames_path), partitions)
    ordered = moved.repartitionByRange("new_partition", "new_offset").sortWithinPartitions("new_partition", "new_offset")
    ordered.write.partitionBy("new_partition").parquet(output_dir)


def usage_topic_repartition(spark: SparkSession, tables_dir: str, partitions: int = 16) -> DataFrame:
    """The usage topic moved to more partitions, so that more tasks can read it; returns what was written."""
    output_dir = f"{sinks.new_output(spark, 'usage_topic_repartition')}/frames"
    run_repartition(spark, table_path(tables_dir, USAGE_FRAMES), output_dir, partitions)
    return spark.read.parquet(output_dir).select("partition", "offset", "new_partition", "new_offset", "key", "value", "timestamp")
