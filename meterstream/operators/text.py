"""Text operators: lines to tokens, token histograms and their summaries.

Counting groups by the word and combines counts map-side before the shuffle,
so a word taking a large share of all tokens ships one partial count per
task, never its occurrences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterstream.functions.text import lower_text, split_words


def non_null_lines(records: DataFrame) -> DataFrame:
    """Text records with a value (null messages are skipped)."""
    return records.where(F.col("value").isNotNull())


def tokens(records: DataFrame, lower: bool = True) -> DataFrame:
    """One row per token: partition, offset, pos, key and word.

    With ``lower`` the line is lower-cased first (word count); without it
    case is kept (line split). Lines with no tokens give no rows.
    """
    line = lower_text("value") if lower else F.col("value")
    return non_null_lines(records).select(
        "partition",
        "offset",
        "key",
        F.posexplode(split_words(line)).alias("pos", "word"),
    ).select("partition", "offset", F.col("pos").cast("int").alias("pos"), "key", "word")


def count_words(token_rows: DataFrame) -> DataFrame:
    """word, count over all tokens."""
    return token_rows.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_lines(records: DataFrame) -> DataFrame:
    """line, count: how many frames carry each exact line text."""
    return (
        non_null_lines(records)
        .groupBy(F.col("value").alias("line"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_k(counts: DataFrame, k: int = 100) -> DataFrame:
    """The k words with the highest count, ties by word in UTF-8 byte order; rank from 1.

    Spark plans ``orderBy(...).limit(k)`` as a top-k per task and a merge of
    k rows per task, so only k rows per task reach a single place.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def distinct_words_approx(token_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """An estimate of distinct words (HyperLogLog++) and the exact token count, in one pass."""
    return token_rows.agg(
        F.approx_count_distinct("word", rsd).alias("distinct_words"),
        F.count(F.lit(1)).alias("tokens"),
    )


def heavy_hitters(token_rows: DataFrame, share: float = 0.001, tracked: int = 200_000) -> DataFrame:
    """Words taking at least ``share`` of all tokens, with approximate counts, in bounded memory.

    Every task keeps a frequent-items sketch of at most ``tracked`` words, and
    only sketches are merged, so no table of all words is built. Words just
    below the share (by up to a twentieth) can appear as well.
    """
    least = share * 0.95
    found = token_rows.agg(
        F.expr(f"approx_top_k(word, {int(1 / least) + 1}, {tracked})").alias("top"), F.count(F.lit(1)).alias("tokens")
    )
    return found.select(F.explode("top").alias("top"), "tokens").where(F.col("top.count") >= F.col("tokens") * F.lit(least)).select(
        F.col("top.item").alias("word"), F.col("top.count").alias("est_count")
    )
