"""Batch jobs of the usage topics over a folder of topic exports.

Every public function takes ``(spark, tables_dir)``, where ``tables_dir``
holds ``usage_frames.parquet``, ``report_frames.parquet`` and
``usage_records.parquet``, and returns a DataFrame; nothing is collected to
the driver. The job runners at the end also write their outputs (reports as
records with a null key, rejected frames to a quarantine table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.config import (
    HOUR_MS,
    MERGE_GRACE_MS,
    PERIOD_MS,
    PRODUCT_ID,
    REPORT_FRAMES,
    TAG_REPORT,
    TAG_REPORT_DTO,
    USAGE_FRAMES,
    USAGE_INPUT_TOPIC,
    USAGE_RECORDS,
)
from meterstream.functions import tagged_json as tj
from meterstream.functions.units import (
    billable_units,
    byte_blocks,
    event_ms,
    period_end,
    period_start,
    report_key,
    utc_day,
)
from meterstream.operators import lateness, messages, partials, recovery, usage
from meterstream.schemas import LINE_DDL
from meterstream.sources.frames import once_per_frame, read_frames, read_table, table_path
from meterstream.sources import sinks


def _usage_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_frames(spark, table_path(tables_dir, USAGE_FRAMES))


def _report_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_frames(spark, table_path(tables_dir, REPORT_FRAMES))


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.accepted_usage(_usage_frames(spark, tables_dir))


def _decoded_run(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """The usage frames decoded once into a table of this run, split by outcome."""
    return messages.decoded_once(_usage_frames(spark, tables_dir), f"{sinks.new_output(spark, job)}/frames")


# ------------------------------------------------------------ decode, validate


def source_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted usage records with their frame position and broker time; rejected frames stay in the run's quarantine table."""
    return messages.accepted_of(_decoded_run(spark, tables_dir, "source_reports"))


def validate_tagged_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usage frame once, with ``ok`` or the reason it is rejected; rejected frames stay in the run's quarantine table."""
    return _decoded_run(spark, tables_dir, "validate_tagged_json").select("partition", "offset", "reason")


def validate_partial_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partial-report frame with ``ok`` or the reason it is rejected; rejected frames stay in the run's quarantine table."""
    decoded = messages.decoded_reports(once_per_frame(_report_frames(spark, tables_dir)), with_value=True)
    kept = messages.split_by_outcome(decoded, f"{sinks.new_output(spark, 'validate_partial_reports')}/frames")
    return kept.select("partition", "offset", "reason")


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected usage frames, bytes as received, with their reason."""
    return messages.rejected_of(_decoded_run(spark, tables_dir, "quarantine"))


def bad_message_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected usage frames per UTC hour of broker time and reason."""
    reasons = messages.message_reasons(_usage_frames(spark, tables_dir), TAG_REPORT)
    return (
        reasons.where(F.col("reason") != tj.OK)
        .withColumn("hour_start", period_start("broker_ms", HOUR_MS))
        .groupBy("hour_start", "reason")
        .agg(F.count(F.lit(1)).alias("frames"))
    )


def decode_tagged_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages of both usage topics decoded into the type their tag names."""
    usage_part = once_per_frame(messages.decoded_any(_usage_frames(spark, tables_dir), TAG_REPORT))
    report_part = messages.decoded_any(_report_frames(spark, tables_dir), TAG_REPORT_DTO)
    both = usage_part.unionByName(report_part)
    is_report = F.col("tag") == TAG_REPORT
    return both.select(
        "topic",
        "partition",
        "offset",
        "tag",
        "orgId",
        "project",
        "timestamp",
        F.when(is_report, F.coalesce("recordNumber", F.lit(0).cast("bigint"))).alias("recordNumber"),
        F.when(is_report, F.coalesce("bytesNumber", F.lit(0).cast("bigint"))).alias("bytesNumber"),
        "ouId",
        "instanceId",
        "propertyName",
        "usage",
        "quota",
        "productId",
        "suitId",
        "statisticTime",
        "reportList",
    )


def encode_tagged_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records encoded again as tagged JSON, tag first and nulls written."""
    decoded = decode_tagged_json(spark, tables_dir)
    value = (
        F.when(
            F.col("tag") == TAG_REPORT,
            tj.encode_report(
                F.col("orgId"), F.col("project"), F.col("timestamp"), F.col("recordNumber"), F.col("bytesNumber")
            ),
        )
        .when(
            F.col("tag") == TAG_REPORT_DTO,
            tj.encode_report_dto(F.col("productId"), F.col("suitId"), F.col("statisticTime"), F.col("reportList")),
        )
        .otherwise(tj.encode_instance(usage.line_struct()))
    )
    return decoded.select("topic", "partition", "offset", value.alias("value"))


def payload_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of every decoded message: a report's statisticTime, else broker time."""
    usage_part = once_per_frame(
        messages.decoded_any(_usage_frames(spark, tables_dir), TAG_REPORT).select(
            "topic", "partition", "offset", "broker_ms", "tag", "statisticTime"
        )
    )
    report_part = messages.decoded_any(_report_frames(spark, tables_dir), TAG_REPORT_DTO).select(
        "topic", "partition", "offset", "broker_ms", "tag", "statisticTime"
    )
    both = usage_part.unionByName(report_part)
    chosen = F.when(
        (F.col("tag") == TAG_REPORT_DTO) & F.col("statisticTime").isNotNull(), F.col("statisticTime")
    ).otherwise(F.col("broker_ms"))
    return both.select("topic", "partition", "offset", "tag", chosen.alias("event_ms"))


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition, accepted usage records kept and those skipped for a null key."""
    decoded = messages.message_reasons(_usage_frames(spark, tables_dir), TAG_REPORT)
    ok = decoded.where(F.col("reason") == tj.OK)
    return ok.groupBy("partition").agg(
        F.count(F.when(F.col("key").isNotNull(), 1)).alias("kept"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("dropped"),
    )


# ------------------------------------------------------------- per record


def billable_units_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billable units per accepted usage record."""
    return _accepted(spark, tables_dir).select(
        "partition", "offset", billable_units("recordNumber", "bytesNumber").alias("units")
    )


def byte_blocks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """512-byte blocks per accepted usage record, rounded up."""
    return _accepted(spark, tables_dir).select("partition", "offset", byte_blocks("bytesNumber").alias("blocks"))


def report_key_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record key derived from organisation and project for every usage record row."""
    records = read_table(spark, tables_dir, USAGE_RECORDS)
    return records.select("orgId", "project", report_key("orgId", "project").alias("report_key"))


def tumbling_windows(spark: SparkSession, tables_dir: str, period_ms: int = PERIOD_MS) -> DataFrame:
    """The epoch-aligned half-open period of every accepted usage record."""
    e = event_ms("timestamp", "broker_ms")
    start = period_start(e, period_ms)
    return _accepted(spark, tables_dir).select(
        "partition",
        "offset",
        start.alias("window_start"),
        (start + F.lit(period_ms).cast("bigint")).alias("window_end"),
    )


def window_end_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusive end of the 3-second period of every accepted usage record."""
    return _accepted(spark, tables_dir).select(
        "partition", "offset", period_end(event_ms("timestamp", "broker_ms"), PERIOD_MS).alias("period_end")
    )


# ------------------------------------------------------------- stage 1


def window_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, bytes and records per record key and 3-second period."""
    return usage.window_sums(_accepted(spark, tables_dir), PERIOD_MS)


def window_last_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record key and period, the payload of the last record to arrive."""
    records = usage.with_period(_accepted(spark, tables_dir), PERIOD_MS)
    last = F.max_by(F.struct("orgId", "project", "timestamp"), usage.arrival_order())
    return (
        records.groupBy("key", "period_end")
        .agg(last.alias("last"))
        .select("key", "period_end", "last.orgId", "last.project", "last.timestamp")
    )


def usage_lines(spark: SparkSession, tables_dir: str, period_ms: int = PERIOD_MS) -> DataFrame:
    """One billable line per record key and period."""
    return usage.usage_lines(usage.window_totals(_accepted(spark, tables_dir), period_ms))


def partial_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage lines wrapped in one-line period reports keyed by period end."""
    return usage.partial_reports(usage_lines(spark, tables_dir))


def rekey_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 1 totals keyed anew by their period end."""
    return usage.rekey_by_period(window_sums(spark, tables_dir))


def merge_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All usage lines of a period merged into one report."""
    return usage.merge_reports(usage_lines(spark, tables_dir))


# ------------------------------------------------------------- reports


def usage_reports(spark: SparkSession, tables_dir: str, period_ms: int = PERIOD_MS) -> DataFrame:
    """The usage job as a batch backfill: one final JSON report per period.

    The run's folder keeps the rejected frames and the reports, written as
    records with a null key; the written reports are returned.
    """
    run_dir = sinks.new_output(spark, "usage_reports")
    run_usage_reports(spark, table_path(tables_dir, USAGE_FRAMES), f"{run_dir}/reports", f"{run_dir}/frames", period_ms)
    written = spark.read.parquet(f"{run_dir}/reports")
    return written.select("statistic_time", F.col("value").cast("string").alias("report"))


def hourly_usage_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage reports per UTC hour instead of per 3 seconds."""
    return usage_reports(spark, tables_dir, HOUR_MS)


def _late_marked(spark: SparkSession, tables_dir: str, grace_ms: int = 0) -> DataFrame:
    frames = _usage_frames(spark, tables_dir)
    records = usage.with_period(messages.accepted_usage(frames, drop_copies=False), PERIOD_MS)
    return lateness.mark_late(records, grace_ms, drop_copies=True, tasks=lateness.even_tasks(frames))


def _late_rule_reports(marked: DataFrame) -> DataFrame:
    on_time = marked.where(~F.col("late"))
    totals = usage.window_totals(on_time, PERIOD_MS, with_period_done=True)
    return usage.period_reports(usage.usage_lines(totals), PRODUCT_ID)


def usage_reports_late_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage reports leaving out records whose period had closed in their partition."""
    return _late_rule_reports(_late_marked(spark, tables_dir, 0))


def usage_reports_from_records(spark: SparkSession, tables_dir: str, period_ms: int = PERIOD_MS) -> DataFrame:
    """Usage reports straight from the typed usage-record table.

    Rows with a null timestamp belong to no period and are left out. A key's
    line takes organisation and project from the record with the greatest
    (orgId, project) pair, since the table has no arrival order.
    """
    records = read_table(spark, tables_dir, USAGE_RECORDS).where(F.col("timestamp").isNotNull())
    with_key = records.select(
        report_key("orgId", "project").alias("key"),
        "orgId",
        "project",
        billable_units("recordNumber", "bytesNumber").alias("units"),
        period_end("timestamp", period_ms).alias("period_end"),
    )
    totals = with_key.groupBy("key", "period_end").agg(
        F.sum("units").alias("units"),
        F.max(F.struct("orgId", "project")).alias("pair"),
    )
    lines = totals.select(
        "key",
        "period_end",
        F.col("pair.orgId").alias("ouId"),
        F.lit(None).cast("string").alias("instanceId"),
        F.col("pair.project").alias("propertyName"),
        F.col("units").cast("double").alias("usage"),
        F.lit(None).cast("double").alias("quota"),
        "units",
    )
    merged = lines.groupBy("period_end").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("units").alias("units"),
        usage.sorted_lines(F.collect_list(usage.line_struct())).alias("line_list"),
    )
    return merged.select(
        F.col("period_end").alias("statistic_time"),
        "lines",
        "units",
        tj.render_report(F.lit(PRODUCT_ID), F.lit(None), F.col("period_end"), F.col("line_list")).alias("report"),
    )


def publish_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish usage records, keyed by organisation and project, as tagged JSON; returns what was written."""
    output_dir = output_dir or sinks.new_output(spark, "publish_reports")
    run_publish_reports(spark, table_path(tables_dir, USAGE_RECORDS), output_dir)
    written = spark.read.parquet(output_dir)
    return written.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def daily_usage_by_org_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily billed usage per organisation and project from 3-second usage lines."""
    lines = usage_lines(spark, tables_dir)
    return (
        lines.withColumn("day", utc_day(F.col("period_end") - F.lit(1)))
        .groupBy("day", "ouId", "propertyName")
        .agg(F.sum("usage").alias("usage"), F.count(F.lit(1)).alias("lines"))
    )


# ------------------------------------------------------------- lateness


def late_no_grace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage records the first stage drops as late at grace 0."""
    return _late_marked(spark, tables_dir, 0).select("partition", "offset", "period_end", "late")


def late_with_grace(spark: SparkSession, tables_dir: str, grace_ms: int = MERGE_GRACE_MS) -> DataFrame:
    """Usage records late beyond the given grace."""
    return _late_marked(spark, tables_dir, grace_ms).select("partition", "offset", "period_end", "late")


def late_rows_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records lost as late per partition and hour, at grace 0 and at 30 s."""
    frames = _usage_frames(spark, tables_dir)
    records = usage.with_period(messages.accepted_usage(frames, drop_copies=False), PERIOD_MS)
    timed = lateness.with_stream_time(records, drop_copies=True, tasks=lateness.even_tasks(frames))
    late0 = lateness.late_flag(0)
    late30 = lateness.late_flag(MERGE_GRACE_MS)
    return (
        timed.withColumn("hour_start", period_start("period_end", HOUR_MS))
        .groupBy("partition", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(late0, 1)).alias("late_0"),
            F.count(F.when(late30, 1)).alias("late_30"),
            F.coalesce(F.sum(F.when(late0, F.col("units"))), F.lit(0).cast("bigint")).alias("late_units_0"),
        )
    )


def units_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly units received, reported and lost as late; they always add up.

    Reported units are the usage lines of the late-rule reports, summed per
    hour of period end, so the check covers the stage 1 and stage 2 path.
    """
    marked = _late_marked(spark, tables_dir, 0)
    inputs = (
        marked.withColumn("hour_start", period_start("period_end", HOUR_MS))
        .groupBy("hour_start")
        .agg(
            F.sum("units").alias("input_units"),
            F.coalesce(F.sum(F.when(F.col("late"), F.col("units"))), F.lit(0).cast("bigint")).alias("late_units"),
        )
    )
    reports = _late_rule_reports(marked)
    lines = reports.select(
        "statistic_time",
        F.explode(F.from_json("report", f"array<struct<reportList:array<{LINE_DDL}>>>")).alias("r"),
    ).select("statistic_time", F.explode("r.reportList").alias("line"))
    reported = (
        lines.withColumn("hour_start", period_start("statistic_time", HOUR_MS))
        .groupBy("hour_start")
        .agg(F.sum("line.usage").alias("reported"))
    )
    return inputs.join(reported, "hour_start", "left").select(
        "hour_start",
        "input_units",
        F.coalesce(F.col("reported"), F.lit(0.0)).cast("bigint").alias("reported_units"),
        "late_units",
    )


# ------------------------------------------------------------- audits


def key_collision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys that bill several (orgId, project) pairs or disagree with their payload.

    Pairs are counted exactly with a two-level aggregation: distinct
    (key, orgId, project) first, then per key, so no key's records are ever
    gathered in one place.
    """
    records = _accepted(spark, tables_dir).withColumn(
        "mismatch", (report_key("orgId", "project") != F.col("key")).cast("int")
    )
    per_pair = records.groupBy("key", "orgId", "project").agg(
        F.count(F.lit(1)).alias("n"), F.sum("mismatch").alias("m")
    )
    per_key = per_pair.groupBy("key").agg(
        F.sum("n").alias("records"),
        F.count(F.lit(1)).alias("pairs"),
        F.sum("m").alias("mismatched"),
    )
    return per_key.where((F.col("pairs") >= 2) | (F.col("mismatched") > 0)).select(
        "key", "records", "pairs", F.col("mismatched").cast("bigint").alias("mismatched")
    )


def duplicate_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage messages delivered more than once at different offsets, and the units billed twice.

    Copies of one frame are removed first (hash on the frame id); the
    remaining deliveries of one message are then counted per
    (partition, key, value text) with a map-side combine, so even a message
    repeated very many times ships one partial count per task.
    """
    records = messages.accepted_usage(_usage_frames(spark, tables_dir), with_value=True)
    grouped = records.groupBy("partition", "key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(billable_units("recordNumber", "bytesNumber")).alias("units"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "partition",
        "key",
        "value",
        "copies",
        ((F.col("copies") - 1) * F.col("units")).alias("extra_units"),
    )


def strict_stop_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a strict usage job would stop in each topic partition, and the accepted records before and behind that frame.

    Nothing stops here: the frames are decoded with quarantine, as by default.
    :func:`run_usage_reports` with ``strict`` is the run that ends at such a frame.
    """
    decoded = _decoded_run(spark, tables_dir, "strict_stop_points")
    first = F.min(F.struct("offset", "reason")).alias("stop")
    stops = decoded.where("outcome = 'rejected'").groupBy("partition").agg(first).select("partition", "stop.*")
    accepted = messages.accepted_of(decoded).select("partition", F.col("offset").alias("at"))
    return (
        stops.join(accepted, "partition", "left")
        .groupBy("partition", "offset", "reason")
        .agg(
            F.count(F.when(F.col("at") < F.col("offset"), 1)).alias("accepted_before"),
            F.count(F.when(F.col("at") > F.col("offset"), 1)).alias("accepted_after"),
        )
    )


def unbilled_usage_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extra hourly lines for usage that was skipped or rejected although its meaning is clear, beside what was billed.

    The run's folder keeps the frames that stay unbilled, with their reason.
    """
    decoded = _decoded_run(spark, tables_dir, "unbilled_usage_recovery")
    records = recovery.recovered_usage(decoded, f"{sinks.new_output(spark, 'unbilled_usage_recovery')}/unbilled")
    billed = usage.window_totals(messages.accepted_of(decoded), HOUR_MS).select("key", "period_end", F.col("units").alias("billed"))
    return usage.window_totals(records, HOUR_MS).join(billed, ["key", "period_end"], "left").select(
        "key",
        "period_end",
        F.col("orgId").alias("ouId"),
        F.col("project").alias("propertyName"),
        F.col("records").alias("frames"),
        F.col("units").cast("double").alias("added_usage"),
        F.coalesce("billed", F.lit(0)).cast("double").alias("billed_usage"),
    )


def active_keys_per_hour_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Records and an estimate of distinct record keys per UTC hour of event time (HyperLogLog++)."""
    records = _accepted(spark, tables_dir)
    return (
        records.withColumn("hour_start", period_start(event_ms("timestamp", "broker_ms"), HOUR_MS))
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.approx_count_distinct("key", rsd).alias("keys"),
        )
    )


def payload_size_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of payload bytes per project (quantile sketch)."""
    records = _accepted(spark, tables_dir)
    return records.groupBy("project").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("bytesNumber", 0.5, accuracy).alias("p50"),
        F.percentile_approx("bytesNumber", 0.99, accuracy).alias("p99"),
    )


# ------------------------------------------------------------- partial reports


def merge_partial_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial reports of other billing instances merged per period key.

    The run's folder keeps the rejected frames and the merged reports, written
    as records with a null key; what was written is returned.
    """
    run_dir = sinks.new_output(spark, "merge_partial_reports")
    run_merge_partial_reports(spark, table_path(tables_dir, REPORT_FRAMES), f"{run_dir}/merged", f"{run_dir}/frames")
    return spark.read.parquet(f"{run_dir}/merged").select(
        F.col("period_key").alias("key"),
        "period_end",
        "product_id",
        "statistic_time",
        "line_count",
        F.col("value").cast("string").alias("report"),
    )


def org_daily_usage_from_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily usage per organisation and property, as other billing instances report it."""
    return partials.daily_usage(partials.accepted_partials(once_per_frame(_report_frames(spark, tables_dir))))


def billing_instances_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily usage per organisation and property as billed here and as other billing instances report it.

    A side without lines counts as 0. Both sides are summed in one grouping,
    in which null organisations and properties match each other.
    """
    sides = {"own": daily_usage_by_org_project, "other": org_daily_usage_from_partials}

    def lines_of(side: str) -> DataFrame:
        values = [
            (F.col(c) if name == side else F.lit(0)).cast(kind).alias(f"{name}_{c}")
            for name in sides
            for c, kind in (("usage", "double"), ("lines", "bigint"))
        ]
        return sides[side](spark, tables_dir).select("day", "ouId", "propertyName", *values)

    both = lines_of("own").unionByName(lines_of("other")).groupBy("day", "ouId", "propertyName")
    columns = ("own_usage", "own_lines", "other_usage", "other_lines")
    return both.agg(*[F.sum(c).alias(c) for c in columns]).withColumn("difference", F.col("own_usage") - F.col("other_usage"))


def merge_partial_reports_with_grace(
    spark: SparkSession, tables_dir: str, grace_ms: int = MERGE_GRACE_MS
) -> DataFrame:
    """As merge_partial_reports, leaving out partials that arrive after the grace."""
    accepted = partials.accepted_partials(_report_frames(spark, tables_dir))
    marked = lateness.mark_late(accepted, grace_ms)
    return partials.merge_partials(marked.where(~F.col("late")).drop("late", "stream_ms"))


def report_lines_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial reports unnested into one row per usage line."""
    return partials.flat_lines(_report_frames(spark, tables_dir))


def render_report_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted partial report in its published form: a one-element JSON array."""
    return partials.rendered(_report_frames(spark, tables_dir))


# ------------------------------------------------------------- sinks


def sink_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Usage reports published as records with a null key; returns what was written."""
    reports = usage_reports(spark, tables_dir)
    records = sinks.reports_as_records(reports)
    out = output_dir or sinks.new_output(spark, "sink_reports")
    sinks.append_records(records.select("key", "value", "statistic_time"), out)
    written = spark.read.parquet(out)
    return written.select("statistic_time", "key", "value")


def run_usage_reports(
    spark: SparkSession,
    frames_path: str,
    output_dir: str,
    decoded_dir: str,
    period_ms: int = PERIOD_MS,
    drop_copies: bool = True,
    frames: DataFrame | None = None,
    strict: bool = False,
) -> None:
    """Backfill job: decode every frame once, quarantine rejects, write reports as null-key records.

    ``decoded_dir`` receives the decoded frames, split by outcome; its
    ``outcome=rejected`` part is the quarantine table. With ``strict``, the
    first rejected frame stops the job. ``frames`` may be given instead of a
    Parquet path (for instance a batch read of a Kafka topic). Frames read
    from Kafka never repeat a (topic, partition, offset), so
    ``drop_copies=False`` skips the shuffle that removes copies from exports.
    """
    frames = read_frames(spark, frames_path) if frames is None else frames
    decoded = messages.decoded_once(frames, decoded_dir, drop_copies, strict)
    reports = usage.reports_from_records(messages.accepted_of(decoded), period_ms, PRODUCT_ID)
    sinks.append_records(sinks.reports_as_records(reports), output_dir)


def run_publish_reports(
    spark: SparkSession,
    records_path: str,
    output_dir: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = USAGE_INPUT_TOPIC,
) -> None:
    """Publish a table of usage records: keyed by organisation and project, tagged JSON values.

    Writes to a Kafka topic when ``bootstrap_servers`` is given, else appends
    to the Parquet folder ``output_dir``.
    """
    records = spark.read.parquet(records_path)
    encoded = records.select(
        sinks.utf8(report_key("orgId", "project")).alias("key"),
        sinks.utf8(
            tj.encode_report(
                F.col("orgId"), F.col("project"), F.col("timestamp"), F.col("recordNumber"), F.col("bytesNumber")
            )
        ).alias("value"),
    )
    if bootstrap_servers:
        sinks.write_kafka(encoded, bootstrap_servers, topic)
    elif output_dir:
        sinks.append_records(encoded, output_dir)
    else:
        raise ValueError("name an output folder or Kafka servers")


def run_merge_partial_reports(
    spark: SparkSession,
    frames_path: str,
    output_dir: str,
    decoded_dir: str,
    grace_ms: int | None = None,
) -> None:
    """Merge partial reports of other billing instances, writing each merged report with a null key.

    ``decoded_dir`` receives the decoded frames, split by outcome; its
    ``outcome=rejected`` part is the quarantine table. With ``grace_ms``,
    partials arriving after the grace are left out.
    """
    frames = once_per_frame(read_frames(spark, frames_path))
    decoded = messages.split_by_outcome(messages.decoded_reports(frames, with_value=True), decoded_dir)
    accepted = partials.with_event_time(decoded.where("outcome = 'accepted'").drop("reason", "value", "outcome"))
    if grace_ms is not None:
        accepted = lateness.mark_late(accepted, grace_ms).where(~F.col("late")).drop("late", "stream_ms")
    merged = partials.merge_partials(accepted)
    sinks.append_records(
        merged.select(
            F.lit(None).cast("binary").alias("key"),
            sinks.utf8(F.col("report")).alias("value"),
            F.col("key").alias("period_key"),
            "period_end",
            "product_id",
            "statistic_time",
            "line_count",
        ),
        output_dir,
    )
