"""Batch jobs of the text topic over a folder of topic exports.

Every public function takes ``(spark, tables_dir)`` where ``tables_dir``
holds ``text_frames.parquet``. The text topic carries each frame once, so no
copy removal (and no shuffle) happens before tokenising.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.config import TEXT_FRAMES
from meterstream.functions.text import lower_text, split_words
from meterstream.operators import text as T
from meterstream.sources import sinks
from meterstream.sources.frames import read_frames, table_path, text_records


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_frames(spark, table_path(tables_dir, TEXT_FRAMES))


def source_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and line of every text frame as text, with position and broker time."""
    return text_records(_frames(spark, tables_dir))


def split_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every non-null line, case kept."""
    lines = T.non_null_lines(source_text(spark, tables_dir))
    return lines.select("partition", "offset", split_words("value").alias("tokens"))


def lower_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null line lower-cased."""
    lines = T.non_null_lines(source_text(spark, tables_dir))
    return lines.select("partition", "offset", lower_text("value").alias("line"))


def explode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per lower-cased token occurrence, position kept."""
    return T.tokens(source_text(spark, tables_dir), lower=True).select("partition", "offset", "pos", "word")


def line_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every line, case kept, with the line's key."""
    return T.tokens(source_text(spark, tables_dir), lower=False).select("partition", "offset", "pos", "key", "word")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word histogram over all lines."""
    return T.count_words(T.tokens(source_text(spark, tables_dir), lower=True))


def count_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many frames carry each exact line text."""
    return T.count_lines(source_text(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent lower-cased words with their rank."""
    return T.top_k(word_count(spark, tables_dir), k)


def distinct_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct lower-cased words and the exact token count."""
    return T.distinct_words_approx(T.tokens(source_text(spark, tables_dir), lower=True))


def top_words_approx(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Words taking at least ``share`` of all tokens."""
    return T.heavy_hitters(T.tokens(source_text(spark, tables_dir), lower=True), share)


def pipe(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Copy every text record unchanged to an output folder; returns what was written."""
    frames = _frames(spark, tables_dir).select("key", "value")
    out = output_dir or sinks.new_output(spark, "pipe")
    sinks.append_records(frames, out)
    return spark.read.parquet(out).select("key", "value")


def sink_text(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write decoded text records as UTF-8 records and read them back."""
    records = sinks.text_as_records(source_text(spark, tables_dir))
    out = output_dir or sinks.new_output(spark, "sink_text")
    sinks.append_records(records, out)
    return spark.read.parquet(out).select("key", "value")


def sink_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish word counts as records: word bytes as key, 8-byte big-endian count as value."""
    records = sinks.counts_as_records(word_count(spark, tables_dir))
    out = output_dir or sinks.new_output(spark, "sink_counts")
    sinks.append_records(records, out)
    return spark.read.parquet(out).select("key", "value")


def run_line_split(spark: SparkSession, frames_path: str, output_dir: str) -> None:
    """Batch line split job: one record per word, the line's key kept."""
    words = T.tokens(text_records(read_frames(spark, frames_path)), lower=False)
    sinks.append_records(words.select(F.col("key").cast("binary").alias("key"), F.col("word").cast("binary").alias("value")), output_dir)
