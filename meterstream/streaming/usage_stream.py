"""The usage job as a Structured Streaming query.

Frames are read as a stream (Kafka, or a folder of Parquet exports for
replays), decoded by the same expressions as the batch job, and totalled in
two chained stateful aggregations inside one query:

1. per record key and period (stage 1), and
2. per period, gathering the closed stage 1 lines into one report (stage 2).

One event-time watermark serves both stages. Its delay is the merge grace
(30 s by default): a period is emitted once, after the watermark passes its
end, and never revised. Because Spark's watermark is global to the query
rather than per source partition, all lines of a period close in the same
micro-batch and reach stage 2 together, so stage 2 needs no extra wait.
Records arriving behind the watermark are dropped, as the first stage of the
usage job drops records whose period has closed.

Copies of a frame in a replayed export are removed by frame id within the
frame's period window, so that state lives only while the period is open. All state lives in the
query's checkpoint, so a stopped job resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterstream.config import MERGE_GRACE_MS, PERIOD_MS, PRODUCT_ID, REPORT_OUTPUT_TOPIC, TAG_REPORT, USAGE_FRAMES
from meterstream.functions import tagged_json as tj
from meterstream.functions.units import billable_units
from meterstream.operators import messages
from meterstream.operators.usage import arrival_order, merge_lines, sorted_lines
from meterstream.session import new_run_dir
from meterstream.sources import sinks
from meterstream.sources.frames import broker_ms, table_path
from meterstream.streaming.runs import each_frame_once, finish, read_frames_stream, replay_by_day, run_to_end, start, write_batch_once

BROKER_TIME = "broker"
PROCESSING_TIME = "processing"
PAYLOAD_TIME = "payload"


def _ms(duration_ms: int) -> str:
    return f"{int(duration_ms)} milliseconds"


def _period(period_ms: int) -> str:
    return _ms(period_ms)


def event_time_column(time_source: str) -> Column:
    """Event time of a streamed usage record.

    ``broker``: the frame's broker time; ``processing``: the wall clock of the
    micro-batch reading it; ``payload``: the device time in the message, else
    the broker time (as the batch jobs use).
    """
    if time_source == BROKER_TIME:
        return F.timestamp_millis(F.col("broker_ms"))
    if time_source == PROCESSING_TIME:
        return F.current_timestamp()
    if time_source == PAYLOAD_TIME:
        return F.timestamp_millis(F.coalesce(F.col("timestamp"), F.col("broker_ms")))
    raise ValueError(f"unknown time source {time_source}")


def accepted_stream(
    frames: DataFrame, watermark_ms: int, time_source: str = BROKER_TIME, period_ms: int = PERIOD_MS
) -> DataFrame:
    """Accepted usage records of a frame stream with event time ``ts``, a watermark and their ``window``.

    For broker and processing time the watermark follows every frame, rejected
    ones too: any frame shows that time has passed, so a period closes even if
    nothing is accepted after it.

    Copies of a frame are dropped by frame id within their period: the
    copy-removal state and its late rule both follow the period end, exactly
    as the window totals do, so the removal never drops a record the totals
    would still accept, and its state goes when the period closes. Where the
    message does not set the time, copies go before messages are parsed: the
    shuffle by frame id then deals the parse evenly to all tasks, however the
    frames lie in files.
    """

    def once_per_period(timed: DataFrame) -> DataFrame:
        windowed = timed.withWatermark("ts", _ms(watermark_ms)).withColumn("window", F.window("ts", _period(period_ms)))
        return windowed.dropDuplicates(["topic", "partition", "offset", "window"])

    early = time_source != PAYLOAD_TIME
    if early:
        stamped = frames.withColumn("broker_ms", broker_ms()).withColumn("ts", event_time_column(time_source))
        frames = once_per_period(stamped.drop("broker_ms"))
    parsed = tj.with_decoded(messages.parsed_frames(frames, TAG_REPORT, ("ts", "window") if early else ()), (TAG_REPORT,))
    accepted = parsed.where((F.col("reason") == tj.OK) & F.col("key").isNotNull())
    if not early:
        accepted = once_per_period(accepted.withColumn("ts", event_time_column(time_source)))
    return accepted.withColumn("units", billable_units("recordNumber", "bytesNumber"))


def rejected_stream(frames: DataFrame) -> DataFrame:
    """Rejected usage frames, each once, with their reason, bytes as received (null keys and values are skipped)."""
    parsed = messages.parsed_frames(frames, TAG_REPORT)
    rejected = parsed.where(~F.col("reason").isin(tj.OK, tj.NULL_VALUE) & F.col("key").isNotNull())
    return each_frame_once(rejected).select(
        "topic",
        "partition",
        "offset",
        "broker_ms",
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "reason",
    )


def first_stage(records: DataFrame) -> DataFrame:
    """Stage 1 state: per (key, period window) units, bytes and the last arrival's payload."""
    last = F.max_by(F.struct("orgId", "project", "timestamp"), arrival_order())
    return records.groupBy("key", "window").agg(
        F.sum("units").alias("units"),
        F.sum("bytesNumber").alias("bytes"),
        last.alias("last"),
    )


def second_stage(totals: DataFrame, period_ms: int = PERIOD_MS) -> DataFrame:
    """Stage 2 state: the closed stage 1 lines of each period in one sorted list."""
    lines = totals.select(
        "window",
        F.struct(
            F.col("last.orgId").alias("ouId"),
            F.lit(None).cast("string").alias("instanceId"),
            F.col("last.project").alias("propertyName"),
            F.col("units").cast("double").alias("usage"),
            F.lit(None).cast("double").alias("quota"),
        ).alias("line"),
    )
    merged = lines.groupBy(F.window("window", _period(period_ms))).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.collect_list("line").alias("lines"),
    )
    return merged.select(
        F.unix_millis(F.col("window.end")).alias("period_end"),
        "line_count",
        sorted_lines(F.col("lines")).alias("lines"),
    )


def report_stream(
    frames: DataFrame,
    period_ms: int = PERIOD_MS,
    grace_ms: int = MERGE_GRACE_MS,
    product_id: int = PRODUCT_ID,
    time_source: str = BROKER_TIME,
) -> DataFrame:
    """The usage job as one streaming DataFrame of (statistic_time, report), both stages in state."""
    merged = second_stage(first_stage(accepted_stream(frames, grace_ms, time_source, period_ms)), period_ms)
    return merged.select(
        F.col("period_end").alias("statistic_time"),
        tj.render_report(F.lit(product_id), F.lit(None), F.col("period_end"), F.col("lines")).alias("report"),
    )


def closed_lines(frames: DataFrame, period_ms: int, grace_ms: int, time_source: str) -> DataFrame:
    """Stage 1 as a stream of closed usage lines: period_end and the five line fields."""
    return lines_of(first_stage(accepted_stream(frames, grace_ms, time_source, period_ms)))


def lines_of(totals: DataFrame) -> DataFrame:
    """Closed stage 1 totals as usage lines: period_end and the five line fields."""
    return totals.select(
        F.unix_millis(F.col("window.end")).alias("period_end"),
        F.col("last.orgId").alias("ouId"),
        F.lit(None).cast("string").alias("instanceId"),
        F.col("last.project").alias("propertyName"),
        F.col("units").cast("double").alias("usage"),
        F.lit(None).cast("double").alias("quota"),
    )


def run_usage_report_stream(
    frames: DataFrame,
    run_dir: str,
    period_ms: int = PERIOD_MS,
    grace_ms: int = MERGE_GRACE_MS,
    time_source: str = BROKER_TIME,
    product_id: int = PRODUCT_ID,
    bootstrap_servers: str | None = None,
    report_topic: str = REPORT_OUTPUT_TOPIC,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Process all available frames: reports as null-key records, rejects to quarantine.

    With ``bootstrap_servers`` each batch's reports are also published to
    ``report_topic`` (at least once; the folder copy is exactly once).

    Stage 1 keeps its totals in the state store and emits a (key, period)
    line once the watermark passes the period end. All lines of a period
    close in the same micro-batch, so stage 2 merges them inside that batch
    with no state of its own and writes the batch's reports to the batch's
    own folder (rewritten only if Spark replays that very batch).

    Rejected frames go to ``quarantine/``, each once, whatever batch or run
    reads its copies. With ``every`` (an interval) the two queries keep running
    and are returned at once; otherwise the call waits for their end.
    ``run_dir`` holds ``reports/``, ``quarantine/`` and their checkpoints; a
    second call on the same ``run_dir`` resumes from the checkpoints and
    processes only new frames.
    """
    lines = closed_lines(frames, period_ms, grace_ms, time_source)
    queries = start_usage_job(lines, frames, run_dir, product_id, bootstrap_servers, report_topic, every)
    return [finish(query, every) for query in queries]


def start_usage_job(
    lines: DataFrame,
    frames: DataFrame,
    run_dir: str,
    product_id: int = PRODUCT_ID,
    bootstrap_servers: str | None = None,
    report_topic: str = REPORT_OUTPUT_TOPIC,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start the two queries of a usage job: reports from closed usage lines, and the quarantine of rejected frames.

    They read the same source but keep their own checkpoints, and run side by side.
    """
    reports_dir = f"{run_dir}/reports"

    def write_reports(batch: DataFrame, batch_id: int) -> None:
        merged = merge_lines(batch)
        reports = merged.select(
            F.col("period_end").alias("statistic_time"),
            tj.render_report(F.lit(product_id), F.lit(None), F.col("period_end"), F.col("lines")).alias("report"),
        )
        records = sinks.reports_as_records(reports)
        write_batch_once(records, batch_id, reports_dir)
        if bootstrap_servers:
            sinks.write_kafka(written_batch(records, batch_id, reports_dir), bootstrap_servers, report_topic)

    def write_rejected(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, batch_id, f"{run_dir}/quarantine")

    outputs = {
        "reports": lines.writeStream.foreachBatch(write_reports),
        "quarantine": rejected_stream(frames).writeStream.foreachBatch(write_rejected),
    }
    return [start(writer.option("checkpointLocation", f"{run_dir}/checkpoints/{name}"), every) for name, writer in outputs.items()]


def written_batch(records: DataFrame, batch_id: int, reports_dir: str) -> DataFrame:
    """The reports a batch wrote, read back so Kafka gets exactly what the folder holds."""
    return records.sparkSession.read.parquet(f"{reports_dir}/batch={batch_id}").select("key", "value")


def read_quarantine(spark: SparkSession, run_dir: str) -> DataFrame:
    """Rejected frames written by :func:`run_usage_report_stream`."""
    schema = "topic string, partition int, offset bigint, broker_ms bigint, key binary, value binary, reason string"
    return spark.read.schema(schema).parquet(f"{run_dir}/quarantine")


def read_reports(spark: SparkSession, run_dir: str) -> DataFrame:
    """Reports written by :func:`run_usage_report_stream`, as (statistic_time, report)."""
    written = spark.read.schema("key binary, value binary, statistic_time bigint").parquet(f"{run_dir}/reports")
    return written.select("statistic_time", F.col("value").cast("string").alias("report"))


def usage_reports_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the usage topic export through the streaming usage job; returns the reports."""
    run_dir = new_run_dir(spark, "usage_reports_stream")
    replay_by_day(spark, table_path(tables_dir, USAGE_FRAMES), run_dir, lambda frames: run_usage_report_stream(frames, run_dir))
    return read_reports(spark, run_dir)


def chained_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 1 totals fed into the stage 2 merge within one stream: one row per closed period."""
    run_dir = new_run_dir(spark, "chained_windows")

    def run(frames: DataFrame) -> None:
        merged = second_stage(first_stage(accepted_stream(frames, MERGE_GRACE_MS)))
        out = merged.select(
            "period_end",
            F.lit(PRODUCT_ID).alias("product_id"),
            "line_count",
            F.aggregate("lines", F.lit(0.0), lambda acc, x: acc + x["usage"]).alias("usage"),
            F.to_json("lines").alias("lines"),
        )
        run_to_end(out, f"{run_dir}/out", f"{run_dir}/checkpoint")

    replay_by_day(spark, table_path(tables_dir, USAGE_FRAMES), run_dir, run)
    return spark.read.parquet(f"{run_dir}/out")


# --------------------------------------------------------- stage 1 alone


def first_stage_results(records: DataFrame) -> DataFrame:
    """Closed stage 1 totals: key, period_end, units, bytes."""
    return first_stage(records).select(
        "key",
        F.unix_millis(F.col("window.end")).alias("period_end"),
        "units",
        "bytes",
    )


def run_final_results(
    frames: DataFrame,
    run_dir: str,
    period_ms: int = PERIOD_MS,
    grace_ms: int = 0,
    time_source: str = BROKER_TIME,
    every: str | None = None,
) -> StreamingQuery:
    """Stage 1 alone, emitting each (key, period) total once after its period closes."""
    totals = first_stage_results(accepted_stream(frames, grace_ms, time_source, period_ms))
    return run_to_end(totals, f"{run_dir}/out", f"{run_dir}/checkpoint", every=every)


def final_results_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the usage export through stage 1 with no grace; returns the emitted totals."""
    run_dir = new_run_dir(spark, "final_results_only")
    replay_by_day(spark, table_path(tables_dir, USAGE_FRAMES), run_dir, lambda frames: run_final_results(frames, run_dir))
    return spark.read.parquet(f"{run_dir}/out")


def held_window_state(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Per-key totals still held in the stage 1 state of a checkpoint.

    Reads the state store of the aggregation operator (``statestore`` data
    source) at the last committed batch. The stored aggregation buffer starts
    with the two sums (units, bytes), followed by any other buffers; its fields
    are named after the aggregate functions, so they are renamed by position.
    Works on the checkpoint of stage 1 alone and on that of the report job.
    """
    operators = spark.read.format("state-metadata").load(checkpoint_dir)
    agg_id = (
        operators.where(F.col("operatorName") == "stateStoreSave")
        .agg(F.max("operatorId"))
        .first()[0]
    )
    state = spark.read.format("statestore").option("operatorId", str(agg_id)).load(checkpoint_dir)
    buffers = state.schema["value"].dataType.fields
    names = ["units", "bytes", *[f"buffer_{i}" for i in range(2, len(buffers))]]
    renamed = "struct<" + ",".join(f"{n}:{f.dataType.simpleString()}" for n, f in zip(names, buffers)) + ">"
    totals = F.col("value").cast(renamed)
    return state.select(
        F.col("key.key").alias("key"),
        F.unix_millis(F.col("key.window.end")).alias("period_end"),
        totals["units"].alias("units"),
        totals["bytes"].alias("bytes"),
    )


def scan_window_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run stage 1 over the usage export, then list the totals it still holds in state."""
    run_dir = new_run_dir(spark, "scan_window_state")
    replay_by_day(spark, table_path(tables_dir, USAGE_FRAMES), run_dir, lambda frames: run_final_results(frames, run_dir))
    return held_window_state(spark, f"{run_dir}/checkpoint")


def processing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamp each streamed usage record, once, with the wall-clock time of the micro-batch reading it."""
    run_dir = new_run_dir(spark, "processing_time")
    frames = read_frames_stream(spark, tables_dir, USAGE_FRAMES)
    stamped = frames.withColumn("processing_ms", F.unix_millis(F.current_timestamp()))
    parsed = messages.parsed_frames(stamped, TAG_REPORT, ("processing_ms",))
    accepted = each_frame_once(parsed.where((F.col("reason") == tj.OK) & F.col("key").isNotNull()))
    columns = ["partition", "offset", "key", "broker_ms", "processing_ms"]
    run_to_end(accepted.select(columns), f"{run_dir}/out", f"{run_dir}/checkpoint")
    return spark.read.parquet(f"{run_dir}/out")


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected frames that the streaming usage job keeps, each once."""
    run_dir = new_run_dir(spark, "stream_quarantine")
    run_usage_report_stream(read_frames_stream(spark, tables_dir, USAGE_FRAMES), run_dir)
    return read_quarantine(spark, run_dir)
