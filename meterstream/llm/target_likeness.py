"""Quality rules: simple text statistics, and how much a text resembles trusted documents.

Resemblance is the log-likelihood ratio of a text's hashed n-grams between
two multinomials, one counted on trusted documents and one on the whole
corpus, for each n-gram of the text. Both have more slots the larger the corpus
is, so that its rarer n-grams can be told apart.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.llm.tables import flat_text, read_table, row_slices, small_batches, text_or_empty
from meterstream.llm.words import Words, mix, split_words, word_shapes

#: Slots of n-grams for each square root of the corpus's number of characters. Slots then fill up as the corpus
#: grows, so their shares settle, and a table for a thousand times the text takes 32 times the memory.
SLOTS = 16
#: Slots that travel together, as one compressed block.
_BLOCK = 1 << 12
#: The least log-likelihood ratio for each n-gram at which a text is kept.
THRESHOLD = -0.5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_LINE_END = np.zeros(256, bool)
_LINE_END[10] = True
_STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def slot_bits(characters: int) -> int:
    """The number of slots for a corpus, as a power of two."""
    return max(12, math.ceil(math.log2(SLOTS * math.sqrt(characters + 1))))


def _slots(words: Words, shapes: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The slot of every n-gram of a text: words, pairs of words, and runs of three word shapes."""
    low, high = words.first[row], words.first[row + 1]
    own, shape = words.hash[low:high], shapes[low:high]
    runs = shape[:-2] * np.uint64(1024) + shape[1:-1] * np.uint64(32) + shape[2:]
    grams = [mix(own), mix(own[:-1] * np.uint64(3) + own[1:]), mix(runs + np.uint64(1 << 40))]
    return (np.concatenate(grams) >> np.uint64(64 - bits)).astype(np.int64)


def _parts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, offsets = flat_text(column)
    for low, high in row_slices(offsets):
        yield data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]


def _count(batches: Iterable[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """How often each slot occurs in a task's texts, in blocks."""
    total = np.zeros(1 << bits, np.uint32)
    for batch in batches:
        for data, offsets in _parts(batch.column(0)):
            words = split_words(data, offsets)
            shapes = word_shapes(data, words)
            slots, times = np.unique(np.concatenate([_slots(words, shapes, row, bits) for row in range(len(offsets) - 1)]), return_counts=True)
            total[slots] += times.astype(np.uint32)
    blocks = total.reshape(-1, _BLOCK)
    filled = np.flatnonzero(blocks.any(axis=1))
    for block in filled.tolist():
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([zlib.compress(blocks[block].tobytes(), 1)], pa.binary())], ["block", "counts"])


def _add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each block over all tasks; blocks come sorted, and one is held at a time."""
    last, total = None, np.zeros(_BLOCK)

    def added() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([last]), pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["block", "counts"])

    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            if block != last:
                if last is not None:
                    yield added()
                last, total = block, np.zeros(_BLOCK)
            total += np.frombuffer(zlib.decompress(counts), np.uint32)
    if last is not None:
        yield added()


def ngram_shares(texts: DataFrame, bits: int, even: float = 0.05) -> np.ndarray:
    """The share of each of 2 to the power ``bits`` slots among all n-grams of the texts, mixed with a small ``even`` share for every slot."""
    blocks = texts.mapInArrow(partial(_count, bits=bits), "block long, counts binary").repartition("block").sortWithinPartitions("block")
    counts = np.zeros(1 << bits, np.float32).reshape(-1, _BLOCK)
    for row in blocks.mapInArrow(_add, "block long, counts binary").toLocalIterator():
        counts[row.block] = np.frombuffer(row.counts, np.float32)
    counts = counts.ravel()
    return (1 - even) * counts / max(1.0, float(counts.sum(dtype=np.float64))) + even / len(counts)


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Five numbers for each text: words, characters in words, symbols, repeated lines, and words in repeated runs of three."""
    words = split_words(data, offsets, lower=False)
    lines = split_words(data, offsets, lower=False, breaks=_LINE_END)
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, words.start, 1)
    np.add.at(inside, words.end, -1)
    characters = np.append(0, np.cumsum((np.cumsum(inside)[:-1] > 0) & (data & 0xC0 != 0x80)))
    symbols = np.append(0, np.cumsum(_SYMBOL[data]))
    out = np.zeros((len(offsets) - 1, 5), np.int64)
    out[:, 0] = np.diff(words.first)
    out[:, 1], out[:, 2] = np.diff(characters[offsets]), np.diff(symbols[offsets])
    for row in range(len(out)):
        span = slice(lines.first[row], lines.first[row + 1])
        own = lines.hash[span][filled[span]]
        out[row, 3] = len(own) - len(np.unique(own))
        own = words.hash[words.first[row] : words.first[row + 1]]
        if len(own) > 3:
            _, place, times = np.unique(mix(mix(own[:-2]) + own[1:-1]) + own[2:], return_inverse=True, return_counts=True)
            again = np.concatenate([[False, False], times[place] > 1, [False, False]])
            out[row, 4] = (again[:-2] | again[1:-1] | again[2:]).sum()
    return out


def _rate(batches: Iterable[pa.RecordBatch], ratios: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tables, likeness = [np.zeros((0, 5), np.int64)], []
        for data, offsets in _parts(batch.column("text")):
            tables.append(text_statistics(data, offsets))
            words = split_words(data, offsets)
            shapes = word_shapes(data, words)
            likeness += [float(ratios[slots].mean()) if len(slots := _slots(words, shapes, row, bits)) else 0.0 for row in range(len(offsets) - 1)]
        numbers = np.concatenate(tables)
        yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(numbers[:, k]) for k in range(5)), pa.array(likeness, pa.float64())], ["id", *_STATISTICS, "likeness"])


def rate_texts(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50, threshold: float = THRESHOLD) -> DataFrame:
    """Each document's text statistics, ``base_failed``, ``likeness`` to the trusted texts, and whether it is ``kept``.

    ``trusted`` has a column ``text``. A text fails the base rules with fewer
    than ``least_words`` words, or if over half of its words stand in repeated
    runs of three; it is kept if it passes and its likeness is at least
    ``threshold``. Null texts count as empty and fail. Repeated rows are rated
    alike, an empty table gives no rows, and other columns are not read.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    bits = slot_bits(texts.agg(F.sum(F.length("text"))).first()[0] or 0)
    good, all_texts = trusted.select(text_or_empty().alias("text")), texts.select("text")
    ratios = (np.log(ngram_shares(good, bits)) - np.log(ngram_shares(all_texts, bits))).astype(np.float32)
    kind = docs.schema[id_col].dataType.simpleString()
    rated = texts.mapInArrow(partial(_rate, ratios=ratios, bits=bits), f"id {kind}, {', '.join(f'{k} long' for k in _STATISTICS)}, likeness double")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return rated.withColumnRenamed("id", id_col).withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("likeness") >= threshold))


def rated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate every document against all those labelled as good."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    # Labels grow with the corpus, so they are joined alike at every size and never sent to all tasks.
    good = labels.where("quality = 1").select("doc_id").hint("merge")
    return rate_texts(docs, docs.select("doc_id", "text").join(good, "doc_id", "left_semi"))
