"""Record encoders and writers for output topics and folders.

Records leave as (key binary, value binary), the shape of a Kafka record.
Folder outputs are Parquet written in append mode: a written file is never
rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.session import new_run_dir


def new_output(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return new_run_dir(spark, job)


def long_be_bytes(value: Column) -> Column:
    """A long as exactly 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(value.cast("bigint")), 16, "0"))


def utf8(text: Column) -> Column:
    """Text as UTF-8 bytes; null stays null and the empty text gives zero bytes."""
    return text.cast("binary")


def text_as_records(df: DataFrame) -> DataFrame:
    """Text key and value as record bytes."""
    return df.select(utf8(F.col("key")).alias("key"), utf8(F.col("value")).alias("value"))


def counts_as_records(counts: DataFrame) -> DataFrame:
    """Word counts as records: the word as key, the count as an 8-byte big-endian long."""
    return counts.select(utf8(F.col("word")).alias("key"), long_be_bytes(F.col("count")).alias("value"))


def reports_as_records(reports: DataFrame) -> DataFrame:
    """Final reports as records with a null key; statistic_time is kept for bookkeeping."""
    return reports.select(
        F.lit(None).cast("binary").alias("key"),
        utf8(F.col("report")).alias("value"),
        "statistic_time",
    )


def append_records(records: DataFrame, path: str) -> None:
    """Append records to a Parquet folder."""
    records.write.mode("append").parquet(path)


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write (key, value) records to a Kafka topic (needs Spark's Kafka connector)."""
    (
        records.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
