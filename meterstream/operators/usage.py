"""First and second stage of the usage job as DataFrame operators.

Stage 1 totals billable units per record key and period; stage 2 gathers the
lines of a period into one report. Each operator is a plain
``DataFrame -> DataFrame`` function, so batch backfills and streaming queries
share them.

Scale notes. Stage 1 groups by (record key, period): a hot key spreads over
all of its periods, and the aggregation combines map-side before the shuffle,
so a key holding a third of the traffic still ships only partial totals. The
last arrival of a group is taken with ``max_by`` over the arrival order
(broker time, partition, offset), which Spark evaluates as a sort-based
aggregation that spills instead of running out of memory. Stage 2 puts one
period's lines, already summed to one per key, into one report row: that row
is the published format itself and grows with the number of active keys in a
period, never with the raw record count. :func:`usage_lines` is the flat
form without that bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterstream.config import BLOCK_BYTES, PERIOD_MS, PRODUCT_ID
from meterstream.functions import tagged_json as tj
from meterstream.functions.units import billable_units, event_ms, millis_text, period_end

def arrival_order() -> Column:
    """Order of arrival of usage records: broker time, then partition, then offset."""
    return F.struct("broker_ms", "partition", "offset")


def with_period(
    records: DataFrame,
    period_ms: int = PERIOD_MS,
    time_col: Column | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add billable ``units``, ``event_ms`` and ``period_end``.

    Event time defaults to the payload timestamp, else the broker time.
    """
    e = time_col if time_col is not None else event_ms("timestamp", "broker_ms")
    return records.withColumns(
        {
            "units": billable_units("recordNumber", "bytesNumber", block_bytes),
            "event_ms": e,
        }
    ).withColumn("period_end", period_end("event_ms", period_ms))


def window_sums(records: DataFrame, period_ms: int = PERIOD_MS) -> DataFrame:
    """Units, bytes and record count per record key and period.

    Empty periods give no row; no late rule applies.
    """
    return (
        with_period(records, period_ms)
        .groupBy("key", "period_end")
        .agg(
            F.sum("units").alias("units"),
            F.sum("bytesNumber").alias("bytes"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def window_totals(records: DataFrame, period_ms: int = PERIOD_MS, with_period_done: bool = False) -> DataFrame:
    """Stage 1: per (key, period) the units total and the last arrival's payload.

    Returns key, period_end, units, bytes, records, orgId, project, timestamp;
    the last three come from the record with the greatest arrival order, as
    they are, nulls included.
    """
    df = records if with_period_done else with_period(records, period_ms)
    last = F.max_by(F.struct("orgId", "project", "timestamp"), arrival_order())
    return (
        df.groupBy("key", "period_end")
        .agg(
            F.sum("units").alias("units"),
            F.sum("bytesNumber").alias("bytes"),
            F.count(F.lit(1)).alias("records"),
            last.alias("last"),
        )
        .select(
            "key",
            "period_end",
            "units",
            "bytes",
            "records",
            F.col("last.orgId").alias("orgId"),
            F.col("last.project").alias("project"),
            F.col("last.timestamp").alias("timestamp"),
        )
    )


def usage_lines(totals: DataFrame) -> DataFrame:
    """Stage 1 output as usage lines: key, period_end and the five line fields.

    ouId and propertyName are the last arrival's orgId and project; usage is
    the units total as a double; instanceId and quota are null.
    """
    return totals.select(
        "key",
        "period_end",
        F.col("orgId").alias("ouId"),
        F.lit(None).cast("string").alias("instanceId"),
        F.col("project").alias("propertyName"),
        F.col("units").cast("double").alias("usage"),
        F.lit(None).cast("double").alias("quota"),
    )


def line_struct(prefix: str = "") -> Column:
    """The five fields of a usage line as one struct."""
    return F.struct(
        F.col(f"{prefix}ouId").alias("ouId"),
        F.col(f"{prefix}instanceId").alias("instanceId"),
        F.col(f"{prefix}propertyName").alias("propertyName"),
        F.col(f"{prefix}usage").alias("usage"),
        F.col(f"{prefix}quota").alias("quota"),
    )


def partial_reports(lines: DataFrame, product_id: int = PRODUCT_ID) -> DataFrame:
    """Each usage line wrapped in a one-line period report, keyed by its period end.

    Returns source_key, new_key (the period end as decimal text) and message,
    the tagged JSON report sent between the two stages.
    """
    return lines.select(
        F.col("key").alias("source_key"),
        millis_text("period_end").alias("new_key"),
        tj.encode_report_dto(
            F.lit(product_id),
            F.lit(None),
            F.col("period_end"),
            F.array(line_struct()),
        ).alias("message"),
    )


def rekey_by_period(sums: DataFrame) -> DataFrame:
    """Stage 1 rows keyed anew by their period end, so one period's lines meet."""
    return sums.select("key", "period_end", millis_text("period_end").alias("new_key"))


def sorted_lines(lines: Column) -> Column:
    """Lines ordered by ouId, propertyName, usage (nulls first), then the rest."""
    ordered = F.sort_array(
        F.transform(
            lines,
            lambda x: F.struct(
                x["ouId"].alias("ouId"),
                x["propertyName"].alias("propertyName"),
                x["usage"].alias("usage"),
                x["instanceId"].alias("instanceId"),
                x["quota"].alias("quota"),
            ),
        )
    )
    return F.transform(
        ordered,
        lambda x: F.struct(
            x["ouId"].alias("ouId"),
            x["instanceId"].alias("instanceId"),
            x["propertyName"].alias("propertyName"),
            x["usage"].alias("usage"),
            x["quota"].alias("quota"),
        ),
    )


def merge_lines(lines: DataFrame, group_col: str = "period_end") -> DataFrame:
    """Stage 2: all lines of a period in one list, no de-duplication or re-summing.

    Returns ``group_col``, line_count and lines, ordered as :func:`sorted_lines`.
    """
    return lines.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("line_count"),
        sorted_lines(F.collect_list(line_struct())).alias("lines"),
    )


def merge_reports(lines: DataFrame, product_id: int = PRODUCT_ID) -> DataFrame:
    """One report per period: period_end, product_id, line_count and the sorted lines."""
    merged = merge_lines(lines)
    return merged.select(
        "period_end",
        F.lit(product_id).cast("int").alias("product_id"),
        "line_count",
        "lines",
    )


def period_reports(lines: DataFrame, product_id: int = PRODUCT_ID, outer_tag: bool = False) -> DataFrame:
    """Final reports: statistic_time (period end) and the published JSON array."""
    merged = merge_lines(lines)
    return merged.select(
        F.col("period_end").alias("statistic_time"),
        tj.render_report(
            F.lit(product_id), F.lit(None), F.col("period_end"), F.col("lines"), outer_tag=outer_tag
        ).alias("report"),
    )


def reports_from_records(
    records: DataFrame,
    period_ms: int = PERIOD_MS,
    product_id: int = PRODUCT_ID,
) -> DataFrame:
    """The whole usage job over accepted records: stage 1, lines, stage 2, JSON."""
    return period_reports(usage_lines(window_totals(records, period_ms)), product_id)
