"""Packing documents into token sequences that keep the mixture of their sources.

Each source is a queue of tokens. With every token packed, a source earns
credit by its target share, and it sends a token once its credit allows. Credit
left over carries into the next sequence, so each sequence, and any run of
them, holds the target shares to within a token or two for each source. What a
source sends to one sequence stands together there, so that texts are cut no
more often than the mixture demands.

How many tokens each source has sent by any time follows from the shares
alone. Any task can therefore work out where its tokens go, and the queues
need not be read in order.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterstream.llm.tables import read_table, small_batches, stored, text_or_empty
from meterstream.llm.word_pairs import WordIds

#: Queues at most; sources are dealt into them by hash, which bounds what a task must know of the others.
QUEUES = 1 << 14
#: Words whose ids a worker remembers.
_KNOWN_WORDS = 800_000
#: Numbers in one table of tokens sent, for some moments and all queues.
_CELLS = 1 << 20


_word_ids = cache(WordIds)


def _encode(texts: list[str], path: str) -> list[bytes]:
    """Token ids of each text, as little-endian integers; each distinct word is encoded once."""
    known = _word_ids(path)
    if len(known) > _KNOWN_WORDS:
        known.clear()
    return [b"".join(map(known.__getitem__, text.encode().split())) for text in texts]


def _tokenize(batches: Iterable[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Ids of each document and its place in its queue's part of this task."""
    sent: dict[int, int] = {}
    chunk = TaskContext.get().partitionId()
    end = np.array([end_id], _word_ids(path).kind).tobytes()
    for batch in batches:
        ids = [found + end for found in _encode(batch.column("text").to_pylist(), path)]
        queues, starts, counts = batch.column("queue").to_pylist(), [], []
        for queue, own in zip(queues, ids, strict=True):
            starts.append(sent.get(queue, 0))
            counts.append(len(own) // len(end))
            sent[queue] = starts[-1] + counts[-1]
        places = [pa.array([chunk] * len(ids), pa.int32()), pa.array(starts, pa.int64()), pa.array(counts, pa.int64())]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("queue"), *places, pa.array(ids, pa.binary())], ["id", "queue", "chunk", "place", "n", "ids"])


class Schedule:
    """Where deficit round-robin puts each token of each queue."""

    def __init__(self, tokens: np.ndarray, shares: np.ndarray, length: int) -> None:
        """``tokens``: in each queue; ``shares``: its target share in parts; ``length``: of a sequence."""
        self.tokens, self.length, self.rates = tokens, length, shares / max(1, shares.sum())
        self.end = int(np.ceil((tokens + 1) / self.rates).max(initial=0))
        self.step = max(1, _CELLS // max(1, len(tokens)))

    def sent(self, time: np.ndarray) -> np.ndarray:
        """Tokens that each queue has sent by each time; time passes by one for each token while no queue has ended."""
        return np.minimum(self.tokens, np.floor(time[:, None] * self.rates + 0.5)).astype(np.int64)

    def before(self, window: np.ndarray) -> np.ndarray:
        """Tokens of each queue in all sequences before each of the given ones; those due at one time go by queue."""
        room, slack = window * self.length, len(self.tokens)
        low, high = np.clip(room - slack, 0, self.end), np.minimum(room + slack, self.end)
        high = np.where(self.sent(high).sum(axis=1) > room, high, self.end)
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.sent(middle).sum(axis=1) <= room
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        sent = self.sent(low)
        due = self.sent(low + 1) - sent
        return sent + np.clip((room - sent.sum(axis=1))[:, None] - (np.cumsum(due, axis=1) - due), 0, due)

    def windows(self, queue: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The sequence that token ``k`` of each queue goes to."""
        low, high = np.zeros(len(k), np.int64), np.full(len(k), self.end)
        rates = self.rates[queue]
        while (low < high).any():
            middle = (low + high + 1) // 2
            early = np.floor(middle * rates + 0.5) <= k
            low, high = np.where(early, middle, low), np.where(early, high, middle - 1)
        turns = np.zeros(len(k), np.int64)
        for at in range(0, len(k), self.step):
            part = slice(at, at + self.step)
            sent = self.sent(low[part])
            due = self.sent(low[part] + 1) - sent
            own = np.arange(len(sent)), queue[part]
            turns[part] = sent.sum(axis=1) + (np.cumsum(due, axis=1) - due)[own] + k[part] - sent[own]
        return turns // self.length

    def starts(self, queue: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the queue, and of all queues ahead of it, in the sequences before ``window``."""
        some, place = np.unique(window, return_inverse=True)
        own, ahead = np.zeros(len(queue), np.int64), np.zeros(len(queue), np.int64)
        for at in range(0, len(some), self.step):
            here = np.flatnonzero((place >= at) & (place < at + self.step))
            before = self.before(some[at : at + self.step])
            cell = place[here] - at, queue[here]
            own[here], ahead[here] = before[cell], (np.cumsum(before, axis=1) - before)[cell]
        return own, ahead

    def segments(self, queue: np.ndarray, begin: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pieces of documents at ``begin`` in their queues: document, start in it, length, place in the packed stream."""
        first, last = self.windows(queue, begin), self.windows(queue, begin + n - 1)
        sparse = last - first >= n  # a small source skips sequences, so its tokens are fewer than the sequences they span
        many = np.where(sparse, n, last - first + 1)
        doc = np.repeat(np.arange(len(n)), many)
        window = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        lone = sparse[doc]
        window[lone] = self.windows(queue[doc[lone]], begin[doc[lone]] + window[lone])
        window[~lone] += first[doc[~lone]]
        new = np.append(True, (doc[1:] != doc[:-1]) | (window[1:] != window[:-1]))
        doc, window = doc[new], window[new]
        (own, ahead), (own_end, ahead_end) = self.starts(queue[doc], window), self.starts(queue[doc], window + 1)
        low, high = np.maximum(own, begin[doc]), np.minimum(own_end, (begin + n)[doc])
        at = window * self.length + ahead_end - ahead + low - own
        full = high > low
        return doc[full], (low - begin[doc])[full], (high - low)[full], at[full]


def _cut(batches: Iterable[pa.RecordBatch], schedule: Schedule, queues: np.ndarray, length: int, kind: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        queue = np.searchsorted(queues, batch.column("queue").to_numpy())
        n, ids = batch.column("n").to_numpy(), batch.column("ids").to_pylist()
        doc, start, size, at = schedule.segments(queue, batch.column("begin").to_numpy(), n)
        wide = [np.frombuffer(own, kind).astype("<u4") for own in ids]
        pieces = [wide[d][s : s + m].tobytes() for d, s, m in zip(doc.tolist(), start.tolist(), size.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(doc)), *map(pa.array, (start, size, n[doc], at // length, at % length)), pa.array(pieces, pa.binary())],
            ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )


def _queue(source: Column) -> Column:
    return F.pmod(F.xxhash64(source), F.lit(QUEUES)).cast("int")


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    end_id: int = 2,
    length: int = 4096,
    shares: dict[str, int] | None = None,
) -> DataFrame:
    """Cut all documents into pieces and place them in sequences of ``length`` tokens.

    Returns a row for each piece: the document's identifier, ``start`` and
    ``length`` in its tokens, ``doc_tokens``, ``sequence_id``, ``offset`` and
    ``ids`` (little-endian 32-bit). Only the last sequence can be shorter.

    ``shares`` gives sources their parts of the mixture; one that it leaves
    out has one part. Without it, sources mix in proportion to their tokens.
    A source that runs out leaves its room to the others, and nothing is
    dropped. The tokenizer must drop white space and never join words.

    A null or empty text is the end token alone, null sources are a source of
    their own, and repeated rows are each packed. An empty table gives no
    rows, and other columns are not read.
    """
    if shares and min(shares.values()) < 1:
        raise ValueError("each share must be at least one part")
    spark = docs.sparkSession
    small_batches(spark)
    rows = docs.select(F.col(id_col).alias("id"), _queue(F.col(source_col)).alias("queue"), text_or_empty(text_col).alias("text"))
    id_kind = docs.schema[id_col].dataType.simpleString()
    tokens = stored(rows.mapInArrow(partial(_tokenize, path=tokenizer_file, end_id=end_id), f"id {id_kind}, queue int, chunk int, place long, n long, ids binary"))
    parts = tokens.groupBy("queue", "chunk").agg(F.sum("n").alias("n"))
    before = Window.partitionBy("queue").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    totals = parts.groupBy("queue").agg(F.sum("n").alias("n")).orderBy("queue").toPandas()  # QUEUES rows at most
    queues, n = totals["queue"].to_numpy(np.int64), totals["n"].to_numpy(np.int64)
    weights = n
    if shares:
        wanted = spark.createDataFrame(list(shares.items()), "source string, parts long").groupBy(_queue(F.col("source")).alias("queue")).agg(F.sum("parts")).collect()
        wanted = {row[0]: row[1] for row in wanted}
        weights = np.array([wanted.get(queue, 1) for queue in queues.tolist()], np.int64)
    cut = partial(_cut, schedule=Schedule(n, weights, length), queues=queues, length=length, kind=_word_ids(tokenizer_file).kind)
    placed = tokens.join(parts.select("queue", "chunk", "before"), ["queue", "chunk"]).withColumn("begin", F.col("before") + F.col("place"))
    pieces = placed.select("id", "queue", "begin", "n", "ids").mapInArrow(cut, f"id {id_kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    return pieces.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document into sequences of 4096 tokens that mix the sources in proportion."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(read_table(spark, tables_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
