"""Load, silence and placement of usage traffic.

Each operator cuts time into slices and combines rows within a slice first, so
an organisation or partition with most of the traffic is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterstream.config import HOUR_MS
from meterstream.functions.key_hash import key_partition
from meterstream.functions.units import billable_units, event_ms, period_start
from meterstream.operators.lateness import even_tasks, with_stream_time
from meterstream.sources.frames import broker_ms

#: Arrival times in one slice of a moved topic, in milliseconds.
PLACING_MS = 60_000


def peak_loads(records: DataFrame, span_ms: int = HOUR_MS) -> DataFrame:
    """The most units that each organisation and project used within ``span_ms``, wherever that span starts.

    A record counts from its event time until ``span_ms`` later. Within one
    slice of time, the load starts with all units of the slice before, which
    leave one by one, so each slice is summed on its own.
    """
    e, units = event_ms(), billable_units()
    start = period_start(e, span_ms)
    none = F.lit(0).cast("bigint")
    changes = F.array(
        F.struct(start.alias("slice"), e.alias("at"), units.alias("change"), units.alias("own"), F.lit(True).alias("used")),
        F.struct((start + span_ms).alias("slice"), (start + span_ms).alias("at"), units.alias("change"), none.alias("own"), F.lit(False).alias("used")),
        F.struct((start + span_ms).alias("slice"), (e + span_ms).alias("at"), (-units).alias("change"), none.alias("own"), F.lit(False).alias("used")),
    )
    who = ["orgId", "project"]
    summed = records.select(*who, F.inline(changes)).groupBy(*who, "slice", "at").agg(F.sum("change").alias("change"), F.sum("own").alias("own"), F.max("used").alias("used"))
    so_far = Window.partitionBy(*who, "slice").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    loads = summed.withColumn("load", F.sum("change").over(so_far)).where("used")
    peak = F.max(F.struct("load", (-F.col("at")).alias("before"))).alias("peak")
    return loads.groupBy(*who).agg(peak, F.sum("own").alias("units")).select(*who, F.col("peak.load").alias("peak_units"), (-F.col("peak.before")).alias("peak_end"), "units")


def silences(records: DataFrame, least_ms: int) -> DataFrame:
    """Stretches of at least ``least_ms`` of broker time without a record of an organisation.

    The last silence of an organisation has no end if nothing came until the
    latest record of all. No silence fits into a slice of ``least_ms`` that has
    records at both ends, so the first and last record of each slice are enough.
    Records without an organisation count for nobody.
    """
    known = records.where(F.col("orgId").isNotNull())
    slices = known.groupBy("orgId", period_start("broker_ms", least_ms).alias("slice")).agg(F.min("broker_ms").alias("first"), F.max("broker_ms").alias("last"))
    slices = slices.checkpoint()  # read for the end of input and for the silences
    end = slices.agg(F.max("last")).scalar()
    following = F.lead("first").over(Window.partitionBy("orgId").orderBy("slice"))
    gaps = slices.select("orgId", F.col("last").alias("silent_from"), following.alias("silent_until"))
    return gaps.withColumn("silent_ms", F.coalesce("silent_until", end) - F.col("silent_from")).where(F.col("silent_ms") >= least_ms)


def moved_frames(frames: DataFrame, partitions: int) -> DataFrame:
    """Every frame once, with its place in a topic of ``partitions`` partitions: ``new_partition`` and ``new_offset``.

    Frames go where producers will send their key, in order of arrival, which
    never runs backwards within an old partition. Frames with a null key stay
    together by old partition. Offsets are counted within slices of arrival
    time, each starting at the number of frames in the slices before.
    """
    target = F.coalesce(key_partition(F.col("key"), partitions), F.col("partition") % partitions)
    # Keys are hashed here, before the stream times are written, so that both uses of the rows below find the result.
    sent = frames.withColumns({"broker_ms": broker_ms(), "new_partition": target})
    arrived = with_stream_time(sent, "broker_ms", drop_copies=True, tasks=even_tasks(frames))
    placed = arrived.select("*", period_start(F.coalesce("stream_ms", F.lit(0)), PLACING_MS).alias("slice"))
    slices = placed.groupBy("new_partition", "slice").agg(F.count(F.lit(1)).alias("frames"))
    before = F.sum("frames").over(Window.partitionBy("new_partition").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select("new_partition", "slice", F.coalesce(before, F.lit(0)).alias("before"))
    turn = F.row_number().over(Window.partitionBy("new_partition", "slice").orderBy("stream_ms", "partition", "offset"))
    numbered = placed.withColumn("turn", turn).join(slices, ["new_partition", "slice"])
    return numbered.select("partition", "offset", "new_partition", (F.col("before") + F.col("turn") - 1).alias("new_offset"), "key", "value", "timestamp")
