"""Text quality: a linear support vector machine on n-gram indicators scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.llm.labelled import calibrate, fold, scored, training_rows, training_texts
from meterstream.llm.tables import read_table, small_batches
from meterstream.llm.words import mix, split_words, word_shapes

#: Features are hashed into 2 to this power of slots.
BITS = 18
#: Labelled rows that a model is fitted on, at most.
TRAINING_ROWS = 12_000

def quality_features(data: np.ndarray, offsets: np.ndarray, longest: int = 4) -> list[np.ndarray]:
    """Hashed indicators of each text: runs of word shapes up to ``longest``, and runs of one or two words.

    A shape tells which kinds of characters a word has, and whether the word
    and its neighbour stand together earlier in the text.
    """
    words = split_words(data, offsets)
    shape = word_shapes(data, words)
    found = []
    for low, high in zip(words.first[:-1], words.first[1:], strict=True):
        own, kinds = words.hash[low:high], shape[low:high]
        pairs = own[:-1] * np.uint64(3) + own[1:]
        if len(pairs):
            seen = np.ones(len(pairs), bool)
            seen[np.unique(pairs, return_index=True)[1]] = False
            kinds = kinds + np.uint64(32) * np.append(False, seen).astype(np.uint64)
        runs, total = [mix(own), mix(pairs)], np.zeros(len(kinds), np.uint64)
        for size in range(1, min(longest, len(kinds)) + 1):
            total = total[: len(kinds) - size + 1] * np.uint64(64) + kinds[size - 1 :]
            runs.append(mix(np.unique(total) + np.uint64(size << 40)))
        found.append(np.unique(np.concatenate(runs) >> np.uint64(64 - BITS)).astype(np.int32))
    return found


class Model(NamedTuple):
    """A weight for each slot (log-count ratio times fitted weight), the ratios, the bias and the logistic curve."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    curve: tuple[float, float]


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """How much likelier each indicator is in class 1 than in class 0, as a logarithm."""
    sums = [np.full(1 << BITS, smoothing), np.full(1 << BITS, smoothing)]
    for row, label in zip(rows, labels, strict=True):
        sums[label][row] += 1
    return np.log(sums[1] / sums[1].sum()) - np.log(sums[0] / sums[0].sum())


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 12) -> Model:
    """Dual coordinate descent on the hinge loss; each class has the same total cost.

    Without rows of both classes there is nothing to tell apart, and every
    text gets the share of label 1.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    none = np.zeros(1 << BITS)
    if len(set(labels.tolist())) < 2:
        return Model(none, none, 0.0, (0.0, float(np.log(share / (1 - share)))))
    ratios = log_count_ratios(rows, labels)
    rng = np.random.default_rng(7)
    apart = rng.random(len(rows)) < 0.2  # held apart for the logistic curve

    def descend(train: np.ndarray) -> tuple[np.ndarray, float]:
        weights, bias, dual = np.zeros(1 << BITS), 0.0, np.zeros(len(rows))
        values = {k: (ratios[rows[k]] / np.sqrt((ratios[rows[k]] ** 2).sum() + 1e-12)).astype(np.float32) for k in train}
        most = cost * len(train) / (2 * np.bincount(labels[train], minlength=2).clip(1))
        for _ in range(passes):
            for k in rng.permutation(train):
                sign = 2 * labels[k] - 1
                slope = sign * (weights[rows[k]] @ values[k] + bias) - 1
                new = min(max(dual[k] - slope / 2, 0.0), most[labels[k]])
                step, dual[k] = (new - dual[k]) * sign, new
                if step:
                    weights[rows[k]] += step * values[k]
                    bias += step
        return weights, bias

    weights, bias = descend(np.flatnonzero(~apart))
    model = Model(weights * ratios, ratios, bias, (1.0, 0.0))
    margins = np.array([margin(rows[k], model) for k in np.flatnonzero(apart)])
    return model._replace(curve=calibrate(margins, labels[apart]))


def margin(row: np.ndarray, model: Model) -> float:
    """The signed distance of a text from the boundary."""
    return float(model.weights[row].sum() / np.sqrt((model.ratios[row] ** 2).sum() + 1e-12) + model.bias)


def score_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", training_rows_at_most: int = TRAINING_ROWS, row_col: str | None = None) -> DataFrame:
    """Each document's identifier and ``score``, the chance (0 to 1) that its quality label is 1.

    Only the whole text is looked at. Null texts count as empty and are
    scored as well, repeated rows get equal scores, and without labelled rows
    every score is one half. An empty table gives no rows. Labels are found by
    ``id_col``; scores carry ``row_col`` in its place if that is given.
    """
    small_batches(docs.sparkSession)
    texts = training_texts(docs, labels, label_col, training_rows_at_most, id_col, text_col)
    model = fit(*training_rows(texts, quality_features, np.int32))
    return scored(docs, quality_features, partial(margin, model=model), model.curve, row_col or id_col, text_col)


def document_quality(spark: SparkSession, tables_dir: str, folds: int = 4, held_out: int = 2, threshold: float = 0.7) -> DataFrame:
    """Score every document with a model that never saw the labels of one fold."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scores = score_quality(docs, labels.where(fold("doc_id", folds) != held_out))
    return scores.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
