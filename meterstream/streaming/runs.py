"""Shared pieces of the streaming jobs: frame streams, run-to-end triggers, per-batch writes.

By default a job processes what is available and stops; run it again on the
same checkpoint to pick up new input. With ``every`` (an interval such as
``"3 seconds"``) it keeps running and its query handles are returned at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterstream.operators.lateness import even_tasks
from meterstream.schemas import FRAME_SCHEMA
from meterstream.sources.frames import broker_days, frames_of_day, read_frames, table_path


def read_frames_stream(
    spark: SparkSession, folder: str, table: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of Parquet topic exports as a stream of frames.

    With ``table``, only ``<table>.parquet`` of the folder is read, be it one
    file or a folder of part files.
    """
    reader = spark.readStream.schema(FRAME_SCHEMA)
    if table:
        # A stream takes a single file only from a pattern; this one matches just the table.
        folder = table_path(folder, f"{{{table}}}")
    else:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Give the session other settings for a while; a stream keeps those it was started with."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def replay_by_day(spark: SparkSession, frames_path: str, run_dir: str, run: Callable[[DataFrame], object]) -> None:
    """Replay a topic export as it arrived: each UTC day of broker time becomes new files, and ``run`` takes them in.

    ``run`` gets the frame stream, waits for the end of the available input,
    and resumes from its own checkpoint, so the periods of one day leave its
    state before the next day is read.

    Each micro-batch saves every partition of the state, however few rows it
    holds, so the state gets as many partitions as one day's frames ask for.
    Its rows are not counted for progress reports, as that takes a lookup for every row written or removed.
    """
    frames = read_frames(spark, frames_path)
    days = broker_days(frames)
    tasks = max(spark.sparkContext.defaultParallelism, -(-even_tasks(frames) // max(len(days), 1)))
    settings = {
        "spark.sql.shuffle.partitions": str(tasks),
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    with session_settings(spark, settings):
        for day in days:
            frames_of_day(frames, day).write.mode("overwrite").parquet(f"{run_dir}/source/day={day}")
            run(read_frames_stream(spark, f"{run_dir}/source"))


def start(writer: DataStreamWriter, every: str | None = None) -> StreamingQuery:
    """Start a stream: up to the end of the available input, or every so often until it is stopped."""
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def finish(query: StreamingQuery, every: str | None) -> StreamingQuery:
    """The query, ended unless it keeps running every so often."""
    if not every:
        query.awaitTermination()
    return query


def run_to_end(
    df: DataFrame, output_dir: str, checkpoint_dir: str, mode: str = "append", every: str | None = None
) -> StreamingQuery:
    """Run a stream into a Parquet folder (exactly-once file sink); waits for its end unless ``every`` is given."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode(mode)
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return finish(start(writer, every), every)


def write_batch_once(batch: DataFrame, batch_id: int, output_dir: str) -> None:
    """Write a micro-batch to its own folder; a replay of the batch replaces it."""
    batch.write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")


def each_frame_once(frames: DataFrame) -> DataFrame:
    """The first row of each frame, whatever batch or run reads its copies.

    The places of frames already seen are kept in the query's state store, so
    no earlier output is read again. That state grows with the frames of the
    topic; reading straight from a broker, which gives each frame once, needs
    no such step.
    """
    return frames.dropDuplicates(["topic", "partition", "offset"])


def run_to_kafka(
    records: DataFrame, bootstrap_servers: str, topic: str, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Run a stream of (key, value) records into a Kafka topic; waits for its end unless ``every`` is given.

    Needs Spark's Kafka connector; the Kafka sink delivers at least once.
    """
    writer = (
        records.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint_dir)
    )
    return finish(start(writer, every), every)
