"""Late records: a record is late when its period end + grace <= its partition's stream time.

A partition's stream time at a record is the greatest event time among that
record and all earlier records of the same topic partition, by offset. This
is a running maximum per topic partition. A plain window over the whole
partition would sort one topic partition in one task, which does not scale:
a topic partition can hold terabytes. Instead the running maximum is built in
two levels:

1. Offsets are cut into fixed chunks of ``offsets_per_chunk``; a window
   ordered by offset inside each (partition, chunk) gives the running maximum
   within the chunk. A group never holds more than ``offsets_per_chunk``
   records, however skewed the keys are.
2. The maximum of each chunk is a small table (one row per chunk). A window
   over it gives, per chunk, the maximum of all earlier chunks of the
   partition, which is joined back on (partition, chunk). The join side is
   small, and adaptive execution broadcasts it when its measured size allows.

The stream time is the larger of the two maxima.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_OFFSETS_PER_CHUNK = 1 << 20
#: Rows that one task sorts by offset, about.
ROWS_PER_TASK = 1 << 18


def even_tasks(frames: DataFrame) -> int:
    """Number of tasks among which to deal the records of ``frames``, so that a task's share stays the same as a topic grows.

    Parquet files know their number of rows, so the count reads no column.
    """
    return max(frames.sparkSession.sparkContext.defaultParallelism, -(-frames.count() // ROWS_PER_TASK))


def with_stream_time(
    records: DataFrame,
    event_col: str = "event_ms",
    partition_col: str = "partition",
    offset_col: str = "offset",
    offsets_per_chunk: int = DEFAULT_OFFSETS_PER_CHUNK,
    drop_copies: bool = False,
    materialize: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``stream_ms``: the partition's stream time at each record.

    With ``drop_copies``, repeated rows (copies of a frame) are removed in
    the same sort that orders records by offset: copies end up side by side,
    and do not change the running maximum. ``tasks`` (see :func:`even_tasks`)
    is the number of tasks that share this sort; without it, Spark decides. With ``materialize`` (the default) the windowed rows are
    checkpointed under ``spark.checkpoint.dir`` before their two uses.
    """
    chunk = F.call_function("div", F.col(offset_col).cast("bigint"), F.lit(offsets_per_chunk).cast("bigint"))
    chunked = records.withColumn("_chunk", chunk)
    if tasks:
        chunked = chunked.repartition(tasks, partition_col, "_chunk")
    others = [c for c in records.columns if drop_copies and c not in (partition_col, offset_col)]
    by_offset = Window.partitionBy(partition_col, "_chunk").orderBy(offset_col, *others)
    within = by_offset.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = chunked.withColumn("_local_max", F.max(event_col).over(within))
    if drop_copies:
        row = F.struct(offset_col, *others)
        local = local.withColumn("_copy", F.lag(row).over(by_offset).eqNullSafe(row)).where(~F.col("_copy")).drop("_copy")
    if materialize:
        # Both the chunk maxima and the final join read these rows; writing
        # them once to the shared checkpoint folder keeps the upstream parse
        # from running twice and keeps the (partition, chunk) partitioning.
        local = local.checkpoint(eager=True)
    # Taken from the window output, so this aggregation reuses its partitioning.
    chunk_max = local.groupBy(partition_col, "_chunk").agg(F.max("_local_max").alias("_chunk_max"))
    earlier = Window.partitionBy(partition_col).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior = chunk_max.select(
        partition_col, "_chunk", F.max("_chunk_max").over(earlier).alias("_prior_max")
    )
    return (
        local.join(prior, [partition_col, "_chunk"], "left")
        .withColumn("stream_ms", F.greatest("_local_max", "_prior_max"))
        .drop("_chunk", "_local_max", "_prior_max")
    )


def late_flag(grace_ms: int, period_end_col: str = "period_end", stream_col: str = "stream_ms") -> Column:
    """True when the record's period closed, grace included, before it arrived."""
    return (F.col(period_end_col) + F.lit(grace_ms).cast("bigint")) <= F.col(stream_col)


def mark_late(
    records: DataFrame,
    grace_ms: int = 0,
    event_col: str = "event_ms",
    period_end_col: str = "period_end",
    offsets_per_chunk: int = DEFAULT_OFFSETS_PER_CHUNK,
    drop_copies: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``stream_ms`` and ``late`` for the given grace."""
    timed = with_stream_time(records, event_col, offsets_per_chunk=offsets_per_chunk, drop_copies=drop_copies, tasks=tasks)
    return timed.withColumn("late", late_flag(grace_ms, period_end_col))
