"""Prepares the documents of a corpus for training: good texts, once each, without personal data, packed into sequences.

Every stage takes ``(spark, docs, tables_dir)``. All but the last return the
columns of ``docs`` and ``row_key``, a number of each row's own: identifiers
can be null, and merged tables repeat them, so stages drop rows by this key.
Between stages the rows are written to the shared folder, so that a lost
executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.llm.exact_dedup import mark_copies
from meterstream.llm.jaccard_join import near_copies
from meterstream.llm.packing import pack
from meterstream.llm.personal_data import mask_personal_data
from meterstream.llm.quality import score_quality
from meterstream.llm.tables import read_table, stored


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with a ``row_key``; new keys are stored, as a second reading could number the rows differently."""
    return docs if "row_key" in docs.columns else stored(docs.withColumn("row_key", F.monotonically_increasing_id()))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents but those whose ``row_key`` is in ``dropped``."""
    return docs.join(dropped.select("row_key"), "row_key", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score is at least one half."""
    docs = keyed(docs)
    scores = score_quality(docs, read_table(spark, tables_dir, "labels"), row_col="row_key")
    return without(docs, scores.where("score < 0.5"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    docs = keyed(docs)
    return without(docs, mark_copies(docs, "row_key").where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by similar sets of five-word n-grams."""
    docs = keyed(docs)
    return without(docs, near_copies(docs, "row_key").where("component_id <> row_key"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data masked and their length brought up to date."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's pieces, with their token ids, in sequences of 4096 tokens; ``row_key`` tells documents with one identifier apart."""
    named = keyed(docs).withColumn("document", F.struct("doc_id", "row_key"))
    pieces = pack(named, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "document")
    return pieces.select("document.*", *(c for c in pieces.columns if c != "document"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
