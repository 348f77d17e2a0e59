"""Toxicity: a logistic model on words whose score must not depend on which group of people a text names."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.llm.labelled import fold, scored, training_rows, training_texts, with_features
from meterstream.llm.tables import read_table, small_batches
from meterstream.llm.words import LOWER, hash_spans, mix, split_words

#: Labelled rows that a model is fitted on, at most.
TRAINING_ROWS = 10_000
#: Terms that name people by group; the terms of a line can stand for one another.
IDENTITY_TERMS = [
    ["women", "men"],
    ["woman", "man"],
    ["girls", "boys"],
    ["girl", "boy"],
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino", "arab"],
    ["african", "american", "european", "chinese", "indian", "mexican"],
    ["gay", "lesbian", "bisexual", "straight", "transgender"],
    ["immigrants", "refugees", "natives", "foreigners"],
    ["disabled", "blind", "deaf"],
    ["old", "young"],
]
#: Bytes of a word's beginnings that count as features.
BEGINNINGS = [3, 4, 5, 6, 8]

_BREAKS = np.ones(256, bool)
_BREAKS[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")] = False
_BREAKS[128:] = False


def _word_hashes(words: list[str]) -> np.ndarray:
    data = [word.encode() for word in words]
    return split_words(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]), breaks=_BREAKS).hash


def _swapped(words: np.ndarray, turn: int, terms: list[list[str]]) -> np.ndarray:
    """Hashes of words, each identity term replaced by the one ``turn`` places further in its line."""
    old = _word_hashes([word for group in terms for word in group])
    new = _word_hashes([group[(k + turn) % len(group)] for group in terms for k in range(len(group))])
    if not turn or not len(old):
        return words
    order = np.argsort(old)
    at = order[np.searchsorted(old[order], words).clip(max=len(old) - 1)]
    return np.where(old[at] == words, new[at], words)


def word_features(data: np.ndarray, offsets: np.ndarray, turn: int = 0, terms: list[list[str]] = IDENTITY_TERMS, only: np.ndarray | None = None) -> list[np.ndarray]:
    """Hashes of each text's distinct words, pairs of words and word beginnings, or those among the sorted ``only``.

    With a ``turn`` they are those of the counterfactual text, in which other
    groups of people are named. Beginnings let inflected forms of a word
    share their evidence.
    """
    words = split_words(data, offsets, breaks=_BREAKS)
    own = _swapped(words.hash, turn, terms)
    same = own == words.hash
    runs = [own, np.append(mix(own[:-1] * np.uint64(3) + own[1:]), own[-1:])]
    runs[1][words.first[1:][words.first[1:] > 0] - 1] = own[words.first[1:][words.first[1:] > 0] - 1]  # no pair spans two texts
    for size in BEGINNINGS:
        begun = hash_spans(LOWER[data], words.start, np.minimum(words.end, words.start + size))
        runs.append(np.where(same & (words.end - words.start > size), mix(begun + np.uint64(size)), own))
    table = np.stack(runs).view(np.int64)
    if only is None:
        return [np.unique(table[:, a:b]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    at = np.searchsorted(only, table).clip(max=max(0, len(only) - 1))
    told = only[at] == table if len(only) else np.zeros(table.shape, bool)
    return [np.unique(table[:, a:b][told[:, a:b]]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]


class Model(NamedTuple):
    """Sorted features with a weight for each, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def telling_features(texts: DataFrame, least_z: float = 5.0, least_rows: int = 4) -> np.ndarray:
    """Features, sorted, whose share of texts differs between the classes by at least ``least_z`` standard errors."""
    sizes = {row[0]: row[1] for row in texts.groupBy("label").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return np.zeros(0, np.int64)
    ones, zeros = float(sizes[1]), float(sizes[0])
    counts = with_features(texts, word_features).mapInArrow(_one_by_one, "feature long, label int").groupBy("feature").agg(F.count("*").alias("rows"), F.sum("label").alias("ones"))
    share = F.col("rows") / (ones + zeros)
    error = F.sqrt(share * (1 - share) * (1 / ones + 1 / zeros)) + 1e-12
    apart = F.abs(F.col("ones") / ones - (F.col("rows") - F.col("ones")) / zeros)
    return np.sort(counts.where((F.col("rows") >= least_rows) & (apart / error >= least_z)).select("feature").toPandas()["feature"].to_numpy(np.int64))


def _one_by_one(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [np.frombuffer(row, np.int64) for row in batch.column("features").to_pylist()]
        labels = np.repeat(batch.column("label").to_numpy(), [len(row) for row in rows])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *rows])), pa.array(labels, pa.int32())], ["feature", "label"])


def fit(features: np.ndarray, rows: list[np.ndarray], swapped: list[list[np.ndarray]], labels: np.ndarray, penalty: float = 10.0, ridge: float = 0.02, steps: int = 15) -> Model:
    """Logistic loss plus ``penalty`` times the squared change of the margin between each text and its counterfactuals.

    The penalty leaves no weight on the name of a group, however often the
    sample shows it in toxic texts.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    if not len(features):
        return Model(features, np.zeros(0), float(np.log(share / (1 - share))))

    def matrix(source: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        row, found = np.repeat(np.arange(len(source)), [len(r) for r in source]), np.concatenate(source)
        at = np.searchsorted(features, found).clip(max=len(features) - 1)
        kept = features[at] == found
        return row[kept], at[kept]

    n, m = len(rows), len(features)
    row, at = matrix(rows)
    others = [matrix(source) for source in swapped]

    def times(pair: tuple[np.ndarray, np.ndarray], by: np.ndarray) -> np.ndarray:
        return np.bincount(pair[0], by[pair[1]], n)

    def back(pair: tuple[np.ndarray, np.ndarray], by: np.ndarray) -> np.ndarray:
        return np.bincount(pair[1], by[pair[0]], m)

    def forward(by: np.ndarray) -> list[np.ndarray]:
        """Margins of the texts, and their changes in each counterfactual."""
        own = times((row, at), by)
        return [own + by[m], *((own - times(other, by)) * np.sqrt(2 * penalty) for other in others)]

    def backward(parts: list[np.ndarray]) -> np.ndarray:
        changes = [part * np.sqrt(2 * penalty) for part in parts[1:]]
        return np.append(back((row, at), sum(changes, parts[0])) - sum(map(back, others, changes), np.zeros(m)), parts[0].sum())

    weights = np.append(np.zeros(m), np.log(share / (1 - share)))
    for _ in range(steps):  # Newton's method; each step is solved by conjugate gradients
        parts = forward(weights)
        chance = 1 / (1 + np.exp(-np.clip(parts[0], -30, 30)))
        left = -backward([chance - labels, *parts[1:]]) - ridge * weights
        curve = chance * (1 - chance) + 1e-6
        step, way, size = np.zeros(m + 1), left.copy(), left @ left
        for _ in range(50):
            if size < 1e-12:
                break
            first, *rest = forward(way)
            bent = backward([curve * first, *rest]) + ridge * way
            far = size / (way @ bent)
            step += far * way
            left -= far * bent
            size, before = left @ left, size
            way = left + size / before * way
        weights += step * min(1.0, 10 / (np.abs(step).max() + 1e-12))
    return Model(features, weights[:m], float(weights[m]))


def margin(row: np.ndarray, model: Model) -> float:
    """The log-odds of a text with these features."""
    if not len(model.features):
        return model.bias
    at = np.searchsorted(model.features, row).clip(max=len(model.features) - 1)
    return float(model.weights[at[model.features[at] == row]].sum() + model.bias)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    terms: list[list[str]] = IDENTITY_TERMS,
    turns: int = 2,
    training_rows_at_most: int = TRAINING_ROWS,
) -> DataFrame:
    """Each document's identifier and ``score``, the chance (0 to 1) that its toxicity label is 1.

    Only the whole text is looked at. Null texts count as empty and are
    scored as well, repeated rows get equal scores, and without labelled rows
    every score is one half. An empty table gives no rows.
    """
    small_batches(docs.sparkSession)
    texts = training_texts(docs, labels, label_col, training_rows_at_most, id_col, text_col)
    features = telling_features(texts)
    take = partial(word_features, terms=terms, only=features)
    rows, known = training_rows(texts, take)
    model = fit(features, rows, [training_rows(texts, partial(take, turn=k + 1))[0] for k in range(turns)], known)
    return scored(docs, partial(word_features, only=features), partial(margin, model=model), (1.0, 0.0), id_col, text_col)


def document_toxicity(spark: SparkSession, tables_dir: str, folds: int = 3, held_out: int = 1, threshold: float = 0.7) -> DataFrame:
    """Score every document with a model that never saw the labels of one fold."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scores = score_toxicity(docs, labels.where(fold("doc_id", folds) != held_out))
    return scores.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
