"""Nightly incremental billing: each day's frames revise the hourly usage lines.

Two tables grow by one folder for each day that is billed. ``added`` holds the
units that the day brought to each line. ``revisions`` holds those lines as
they stand after the day, to be published again. Both are split by the day of
usage, so a run reads earlier revisions of the few usage days that its frames
touch, however long the history is. A run that is repeated replaces its own
folders with the same rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.config import HOUR_MS, USAGE_FRAMES
from meterstream.functions.units import utc_day
from meterstream.operators import messages, usage
from meterstream.session import new_run_dir
from meterstream.sources.frames import broker_days, frames_of_day, read_frames, table_path

ADDED = "key string, period_end bigint, added_units bigint, ouId string, propertyName string, run_day string, usage_day string"
REVISIONS = "key string, period_end bigint, revision int, added_units bigint, ouId string, propertyName string, usage double, run_day string, usage_day string"


def bill_day(frames: DataFrame, billing_dir: str, day: date, period_ms: int = HOUR_MS) -> None:
    """Add one day of broker time to the tables in ``billing_dir``; days must be billed in order.

    A line takes its organisation and project from the last record to arrive,
    and that is always one of the newest day.
    """
    spark, run_day = frames.sparkSession, day.isoformat()
    totals = usage.window_totals(messages.accepted_usage(frames_of_day(frames, day)), period_ms)
    added = totals.select(
        "key",
        "period_end",
        F.col("units").alias("added_units"),
        F.col("orgId").alias("ouId"),
        F.col("project").alias("propertyName"),
        utc_day(F.col("period_end") - F.lit(1)).alias("usage_day"),
    )
    added.write.mode("overwrite").partitionBy("usage_day").parquet(f"{billing_dir}/added/run_day={run_day}")
    added = read_added(spark, billing_dir).where(F.col("run_day") == run_day)

    first, last = added.agg(F.min("usage_day"), F.max("usage_day")).first()
    earlier = read_added(spark, billing_dir).where((F.col("run_day") < run_day) & F.col("usage_day").between(first, last))
    before = earlier.groupBy("key", "period_end").agg(F.sum("added_units").alias("units_before"), F.count(F.lit(1)).alias("runs_before"))
    revised = added.join(before, ["key", "period_end"], "left").select(
        "key",
        "period_end",
        (F.coalesce("runs_before", F.lit(0)) + 1).cast("int").alias("revision"),
        "added_units",
        "ouId",
        "propertyName",
        (F.coalesce("units_before", F.lit(0)) + F.col("added_units")).cast("double").alias("usage"),
        "usage_day",
    )
    revised.write.mode("overwrite").partitionBy("usage_day").parquet(f"{billing_dir}/revisions/run_day={run_day}")


def read_added(spark: SparkSession, billing_dir: str) -> DataFrame:
    """Units that each billed day brought to each usage line."""
    return spark.read.schema(ADDED).parquet(f"{billing_dir}/added")


def read_revisions(spark: SparkSession, billing_dir: str) -> DataFrame:
    """Every published revision of every usage line."""
    return spark.read.schema(REVISIONS).parquet(f"{billing_dir}/revisions")


def nightly_usage_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bill the usage export day by day of broker time; returns the published revisions."""
    billing_dir = new_run_dir(spark, "nightly_usage_revisions")
    frames = read_frames(spark, table_path(tables_dir, USAGE_FRAMES))
    for day in broker_days(frames):
        bill_day(frames, billing_dir, day)
    return read_revisions(spark, billing_dir).select(
        "run_day", "key", "period_end", "revision", "added_units", "ouId", "propertyName", "usage"
    )
