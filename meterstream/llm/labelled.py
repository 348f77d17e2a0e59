"""Training rows for the text classifiers: a bounded sample of labelled documents, as features."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterstream.llm.tables import flat_text, row_slices, stored, text_or_empty

#: Turns the bytes of some texts and their offsets into one array of feature numbers for each text.
Features = Callable[[np.ndarray, np.ndarray], list[np.ndarray]]


def row_features(column: pa.Array, features: Features) -> Iterator[np.ndarray]:
    """The features of each text of a column."""
    data, offsets = flat_text(column)
    for low, high in row_slices(offsets):
        yield from features(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its identifier as text, modulo the number of folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def _extract(batches: Iterable[pa.RecordBatch], features: Features) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [found.tobytes() for found in row_features(batch.column("text"), features)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(rows, pa.binary())], ["id", "label", "features"])


def training_texts(docs: DataFrame, labels: DataFrame, label_col: str, most_rows: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``label`` and ``text`` of at most ``most_rows`` labelled documents, chosen by a hash of their identifiers.

    The sample is drawn from the labels alone, and only its bounded list of
    identifiers is sent to the tasks that read the texts. Documents that
    repeat an identifier count once, by their first text in order. Rows
    without a label or identifier don't count.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(most_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    found = texts.join(F.broadcast(chosen), "id").select("id", "label", "text")
    return stored(found.groupBy("id", "label").agg(F.min("text").alias("text")))


def with_features(texts: DataFrame, features: Features) -> DataFrame:
    """``id``, ``label`` and the ``features`` (integers, as bytes) of training texts."""
    return texts.mapInArrow(partial(_extract, features=features), f"id {texts.schema['id'].dataType.simpleString()}, label int, features binary")


def training_rows(texts: DataFrame, features: Features, kind: type = np.int64) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels (0 or 1) of the bounded training texts, in the order of their identifiers; ``kind`` is the features' integer type."""
    found = sorted(with_features(texts, features).collect(), key=lambda row: row[:2])
    return [np.frombuffer(row[2], kind) for row in found], np.array([row[1] for row in found], np.int64)


def calibrate(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns margins into chances of label 1 (Newton's method)."""
    scale = max(1e-9, float(np.abs(margins).mean())) if len(margins) else 1.0
    design = np.stack([margins / scale, np.ones(len(margins))], axis=1)
    found = np.zeros(2)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        slope = design.T @ (chance - labels) + 1e-3 * found
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-3 * np.eye(2)
        found -= np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(found[0] / scale), float(found[1])


def _score(batches: Iterable[pa.RecordBatch], features: Features, margin: Callable[[np.ndarray], float], curve: tuple[float, float]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        margins = np.array([margin(found) for found in row_features(batch.column("text"), features)])
        scores = 1 / (1 + np.exp(-np.clip(curve[0] * margins + curve[1], -500, 500)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])


def scored(docs: DataFrame, features: Features, margin: Callable[[np.ndarray], float], curve: tuple[float, float], id_col: str, text_col: str) -> DataFrame:
    """Each row's identifier and ``score``, the chance of label 1."""
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    work = partial(_score, features=features, margin=margin, curve=curve)
    return texts.mapInArrow(work, f"id {kind}, score double").withColumnRenamed("id", id_col)
