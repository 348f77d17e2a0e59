"""The usage job on its own clock: a record's period is the time at which the job reads it.

No record is late on that clock, but time must pass even when no record comes,
or the last periods would stay open. A second source therefore sends one tick
a second. Ticks carry no usage; they only move the watermark, which closes each
period after its end.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterstream.config import PERIOD_MS, PRODUCT_ID, REPORT_OUTPUT_TOPIC, TAG_REPORT, USAGE_FRAMES
from meterstream.functions import tagged_json as tj
from meterstream.functions.units import billable_units
from meterstream.operators import messages
from meterstream.session import new_run_dir
from meterstream.streaming.runs import each_frame_once, finish, read_frames_stream
from meterstream.streaming.usage_stream import first_stage, lines_of, read_reports, start_usage_job

# How far the clock of a restarted job may lie behind that of the run before it.
CLOCK_SLACK_MS = 1000


def ticks(spark: SparkSession) -> DataFrame:
    """One row a second with its time ``ts``, also for the time between two runs."""
    clock = spark.readStream.format("rate").option("rowsPerSecond", "1").option("numPartitions", "1").load()
    return clock.select(F.col("timestamp").alias("ts"))


def live_lines(frames: DataFrame, period_ms: int = PERIOD_MS, slack_ms: int = CLOCK_SLACK_MS) -> DataFrame:
    """Closed usage lines of a frame stream, each accepted frame once, in the period in which it is read."""
    parsed = tj.with_decoded(messages.parsed_frames(frames, TAG_REPORT), (TAG_REPORT,))
    accepted = each_frame_once(parsed.where((F.col("reason") == tj.OK) & F.col("key").isNotNull()))
    records = accepted.select(
        "key",
        "partition",
        "offset",
        "broker_ms",
        "orgId",
        "project",
        "timestamp",
        "bytesNumber",
        billable_units("recordNumber", "bytesNumber").alias("units"),
        F.current_timestamp().alias("ts"),
    )
    timed = records.unionByName(ticks(frames.sparkSession), allowMissingColumns=True)
    timed = timed.withWatermark("ts", f"{slack_ms} milliseconds")
    # The filter reads ts, which keeps the optimizer from dropping the ticks before they have moved the watermark.
    usage = timed.where(F.when(F.col("ts").isNotNull(), F.col("key").isNotNull()))
    return lines_of(first_stage(usage.withColumn("window", F.window("ts", f"{period_ms} milliseconds"))))


def run_live_usage_reports(
    frames: DataFrame,
    run_dir: str,
    period_ms: int = PERIOD_MS,
    slack_ms: int = CLOCK_SLACK_MS,
    product_id: int = PRODUCT_ID,
    bootstrap_servers: str | None = None,
    report_topic: str = REPORT_OUTPUT_TOPIC,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Bill each accepted frame in the period in which it is read; every period is reported once, after its end.

    With ``every`` (an interval) the job keeps running until it is stopped.
    Otherwise it goes on until the input has ended and its last period is reported. Periods that are open when a job stops are
    reported by the next run on the same ``run_dir``, which holds ``reports/``,
    ``quarantine/`` and their checkpoints.
    """

    def run() -> list[StreamingQuery]:
        lines = live_lines(frames, period_ms, slack_ms)
        queries = start_usage_job(lines, frames, run_dir, product_id, bootstrap_servers, report_topic, every)
        return [finish(query, every) for query in queries]

    queries = run()
    while not every and not all_reported(queries[0]):
        time.sleep(period_ms / 1000)
        queries = run()
    return queries


def all_reported(reports: StreamingQuery) -> bool:
    """Whether an ended run of the reports query read no frames and left no period open."""
    batches = reports.recentProgress
    frames = sum(source.numInputRows for batch in batches for source in batch.sources if not source.description.startswith("RateStream"))
    still_open = [operator.numRowsTotal for batch in batches[-1:] for operator in batch.stateOperators if operator.operatorName == "stateStoreSave"]
    return not frames and still_open == [0]


def usage_reports_processing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the usage export through the usage job as if it arrived now; returns the reports."""
    run_dir = new_run_dir(spark, "usage_reports_processing_time")
    run_live_usage_reports(read_frames_stream(spark, tables_dir, USAGE_FRAMES), run_dir)
    return read_reports(spark, run_dir)
