"""Text jobs as Structured Streaming queries: pipe, line split and running word counts.

Stateless copies (pipe, line split) use Spark's file sink, whose commit log
makes the output exactly-once across restarts. Word counts keep their totals
in the aggregation state of the checkpoint and publish, per micro-batch, the
words whose total changed (``update`` output mode) through ``foreachBatch``;
each batch's changelog goes to its own folder and is overwritten if the batch
is replayed after a failure, so a restart neither loses nor repeats counts.

Every runner waits for the end of the available input. With ``every`` (an
interval) it keeps running instead, takes in new lines until it is stopped,
and its query is returned at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterstream.config import TEXT_FRAMES, USAGE_FRAMES
from meterstream.operators import text as T
from meterstream.session import new_run_dir
from meterstream.sources import sinks
from meterstream.sources.frames import text_records
from meterstream.streaming.runs import each_frame_once, finish, read_frames_stream, run_to_end, start, write_batch_once


def pipe_records(frames: DataFrame) -> DataFrame:
    """Records copied unchanged: key and value bytes."""
    return frames.select("key", "value")


def run_pipe(frames: DataFrame, output_dir: str, checkpoint_dir: str, every: str | None = None) -> StreamingQuery:
    """Copy every record of a frame stream unchanged into a folder (exactly-once file sink)."""
    return run_to_end(pipe_records(frames), output_dir, checkpoint_dir, every=every)


def pipe_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward every text record unchanged; returns the output folder's records."""
    run_dir = new_run_dir(spark, "pipe_stream")
    run_pipe(read_frames_stream(spark, tables_dir, TEXT_FRAMES), f"{run_dir}/out", f"{run_dir}/checkpoint")
    return spark.read.parquet(f"{run_dir}/out").select("key", "value")


def mirror_topic(
    frames: DataFrame, output_dir: str, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Mirror a topic's records unchanged, before any decoding, bad messages included.

    Copies of a frame at the same (topic, partition, offset) are written once,
    even if they are read in different batches or runs. With ``every`` the
    query keeps running and is returned at once.
    """
    copied = each_frame_once(frames).select("topic", "partition", "offset", "key", "value")
    return run_to_end(copied, output_dir, checkpoint_dir, every=every)


def pipe_usage_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirror the raw usage topic export; returns the mirrored records."""
    run_dir = new_run_dir(spark, "pipe_usage_topic")
    mirror_topic(read_frames_stream(spark, tables_dir, USAGE_FRAMES), f"{run_dir}/out", f"{run_dir}/checkpoint")
    return spark.read.parquet(f"{run_dir}/out").select("key", "value")


def split_lines(frames: DataFrame) -> DataFrame:
    """One row per word of each streamed line: partition, offset, pos, key and word (case kept)."""
    return T.tokens(text_records(frames), lower=False).select("partition", "offset", "pos", "key", "word")


def run_line_split(frames: DataFrame, output_dir: str, checkpoint_dir: str, every: str | None = None) -> StreamingQuery:
    """Write one record per word of each line into a folder (exactly-once file sink)."""
    return run_to_end(split_lines(frames), output_dir, checkpoint_dir, every=every)


def line_split_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each streamed line becomes one record per word, keys kept."""
    run_dir = new_run_dir(spark, "line_split_stream")
    run_line_split(read_frames_stream(spark, tables_dir, TEXT_FRAMES), f"{run_dir}/out", f"{run_dir}/checkpoint")
    return spark.read.parquet(f"{run_dir}/out")


def running_counts(frames: DataFrame) -> DataFrame:
    """Streaming lower-cased word histogram (stateful, never expires)."""
    return T.count_words(T.tokens(text_records(frames), lower=True))


def run_word_count(
    frames: DataFrame, changelog_dir: str, checkpoint_dir: str, label: str | None = None, every: str | None = None
) -> StreamingQuery:
    """Process all available lines, or new ones every so often, and publish each changed word total.

    The changelog rows are (label, batch, word, key, value, count): the word
    as UTF-8 key bytes and the count as an 8-byte big-endian value, plus the
    plain count for reading back. A later call on the same checkpoint resumes
    from the stored totals and processes only new input.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(
            F.lit(label).cast("string").alias("label"),
            F.lit(batch_id).cast("bigint").alias("batch"),
            "word",
            sinks.utf8(F.col("word")).alias("key"),
            sinks.long_be_bytes(F.col("count")).alias("value"),
            "count",
        )
        write_batch_once(changed, batch_id, changelog_dir)

    writer = running_counts(frames).writeStream.outputMode("update").foreachBatch(write)
    return finish(start(writer.option("checkpointLocation", checkpoint_dir), every), every)


def read_changelog(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """All published word totals: label, batch, word, key, value, count."""
    schema = "label string, batch bigint, word string, key binary, value binary, count bigint"
    return spark.read.schema(schema).parquet(changelog_dir)


def latest_counts(changelog: DataFrame) -> DataFrame:
    """The latest published total of each word (totals never decrease)."""
    return changelog.groupBy("word").agg(F.max_by("count", "batch").alias("count"))


def updates_per_label(changelog: DataFrame) -> DataFrame:
    """Per label (an input slice) and word, the total published last in that slice."""
    return changelog.groupBy("label", "word").agg(F.max_by("count", "batch").alias("count"))


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming word count over the text export; returns each word's latest total."""
    run_dir = new_run_dir(spark, "word_count_stream")
    frames = read_frames_stream(spark, tables_dir, TEXT_FRAMES)
    run_word_count(frames, f"{run_dir}/changelog", f"{run_dir}/checkpoint")
    return latest_counts(read_changelog(spark, f"{run_dir}/changelog"))
