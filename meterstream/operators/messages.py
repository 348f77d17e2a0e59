"""Decode the frames of the usage topics into reasons and typed records.

Every frame is parsed once on the executors. Reasons, decoded fields and frame
positions travel together, so validation, quarantine and decoding all come
from the same pass. Copies of a frame (same topic, partition and offset) are
removed from the raw frames first (:func:`once_per_frame`): each message is
then parsed once, and in as many tasks as the shuffle has partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterstream.config import TAG_INSTANCE_DTO, TAG_REPORT, TAG_REPORT_DTO
from meterstream.functions import tagged_json as tj
from meterstream.sources.frames import as_text, broker_ms, once_per_frame

ALL_TAGS = (TAG_REPORT, TAG_REPORT_DTO, TAG_INSTANCE_DTO)


def parsed_frames(frames: DataFrame, expected_tag: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Frames with key and value text, broker_ms, reason and tag, plus the parsed message.

    The parsed message stays in working columns for :func:`meterstream.functions.tagged_json.with_decoded`.
    Copies of a frame are not removed here. ``keep`` names further columns to carry along.
    """
    text = frames.select(
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        as_text("key").alias("key"),
        as_text("value").alias("value"),
        broker_ms("timestamp").alias("broker_ms"),
        *keep,
    )
    return tj.parse_messages(text, "value", expected_tag)


def message_reasons(frames: DataFrame, expected_tag: str) -> DataFrame:
    """One row per distinct frame: topic, partition, offset, broker_ms, key, reason."""
    parsed = parsed_frames(once_per_frame(frames), expected_tag)
    return parsed.select("topic", "partition", "offset", "broker_ms", "key", "reason")


def decoded_usage(frames: DataFrame, drop_copies: bool = True, with_value: bool = False) -> DataFrame:
    """Every usage frame with reason and decoded usage fields.

    Columns: topic, partition, offset, broker_ms, key, reason, orgId, project,
    timestamp, recordNumber, bytesNumber (and the value text with
    ``with_value``). Fields are null unless reason is ok. Without
    ``drop_copies`` the caller removes copies of a frame itself.
    """
    parsed = parsed_frames(once_per_frame(frames) if drop_copies else frames, TAG_REPORT)
    decoded = tj.with_decoded(parsed, (TAG_REPORT,))
    ok = F.col("reason") == tj.OK
    return decoded.select(
        "topic",
        "partition",
        "offset",
        "broker_ms",
        "key",
        "reason",
        *[F.when(ok, F.col(c)).alias(c) for c in ("orgId", "project", "timestamp", "recordNumber", "bytesNumber")],
        *(["value"] if with_value else []),
    )


def accepted_usage(frames: DataFrame, drop_copies: bool = True, with_value: bool = False) -> DataFrame:
    """Accepted usage records with a non-null key (the input of the usage job).

    Columns: key, partition, offset, broker_ms, orgId, project, timestamp,
    recordNumber, bytesNumber (and value with ``with_value``). Messages
    re-sent at other offsets stay separate records. Without ``drop_copies``
    the caller must remove copies of a frame (rows repeating topic,
    partition and offset), for instance inside a shuffle it needs anyway.
    """
    decoded = decoded_usage(frames, drop_copies=drop_copies, with_value=with_value)
    return decoded.where((F.col("reason") == tj.OK) & F.col("key").isNotNull()).select(
        "key",
        "partition",
        "offset",
        "broker_ms",
        "orgId",
        "project",
        "timestamp",
        "recordNumber",
        "bytesNumber",
        *(["value"] if with_value else []),
    )


def decoded_reports(frames: DataFrame, with_value: bool = False) -> DataFrame:
    """Every partial-report frame with reason and decoded period report fields.

    Columns: topic, partition, offset, broker_ms, key, reason, productId,
    suitId, statisticTime, reportList (and value with ``with_value``). Copies are not removed: the partial
    report topic carries each frame once.
    """
    parsed = parsed_frames(frames, TAG_REPORT_DTO)
    decoded = tj.with_decoded(parsed, (TAG_REPORT_DTO,))
    ok = F.col("reason") == tj.OK
    return decoded.select(
        "topic",
        "partition",
        "offset",
        "broker_ms",
        "key",
        "reason",
        *[F.when(ok, F.col(c)).alias(c) for c in ("productId", "suitId", "statisticTime", "reportList")],
        *(["value"] if with_value else []),
    )


def decoded_any(frames: DataFrame, expected_tag: str) -> DataFrame:
    """Frames of either usage topic decoded by their own tag, all three record types.

    Only frames whose message is valid for the type its tag names are kept
    (``wrong_type`` is valid here). Columns: topic, partition, offset,
    broker_ms, tag and every field of the three record types.
    """
    parsed = parsed_frames(frames, expected_tag)
    valid = parsed.where(F.col("reason").isin(tj.OK, tj.WRONG_TYPE))
    decoded = tj.with_decoded(valid, ALL_TAGS)
    fields = [name for t in ALL_TAGS for name in tj.RECORD_FIELDS[t]]
    return decoded.select("topic", "partition", "offset", "broker_ms", "tag", *fields)


def split_by_outcome(decoded: DataFrame, output_dir: str, strict: bool = False) -> DataFrame:
    """Write decoded frames (with their value) into a table split by ``outcome``, and read it back.

    ``accepted`` holds decoded records, ``skipped`` the frames with a null key
    or value, and ``rejected`` (the quarantine table) the others, with their
    reason and value. With ``strict``, a rejected frame stops the job instead.
    """
    valid, complete = F.col("reason") == tj.OK, F.col("key").isNotNull() & F.col("value").isNotNull()
    outcome = F.when(~complete, "skipped").when(valid, "accepted")
    place = F.format_string("frame %s/%d/%d is rejected: %s", "topic", "partition", "offset", "reason")
    outcome = outcome.otherwise(F.raise_error(place).cast("string") if strict else F.lit("rejected"))
    split = decoded.withColumn("outcome", outcome).withColumn("value", F.when(~valid, F.col("value").cast("binary")))
    split.write.partitionBy("outcome").parquet(output_dir)
    return decoded.sparkSession.read.schema(split.schema).parquet(output_dir)


def decoded_once(frames: DataFrame, output_dir: str, drop_copies: bool = True, strict: bool = False) -> DataFrame:
    """Usage frames parsed once and kept by :func:`split_by_outcome`."""
    return split_by_outcome(decoded_usage(frames, drop_copies, with_value=True), output_dir, strict)


def accepted_of(decoded: DataFrame) -> DataFrame:
    """The accepted records of :func:`decoded_once`, with the columns of :func:`accepted_usage`."""
    return decoded.where("outcome = 'accepted'").select(
        "key", "partition", "offset", "broker_ms", "orgId", "project", "timestamp", "recordNumber", "bytesNumber"
    )


def rejected_of(decoded: DataFrame) -> DataFrame:
    """The rejected frames of :func:`decoded_once`: position, broker time, key and value bytes, reason."""
    return decoded.where("outcome = 'rejected'").select(
        "topic", "partition", "offset", "broker_ms", F.col("key").cast("binary").alias("key"), "value", "reason"
    )
