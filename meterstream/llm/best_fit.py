"""Packing documents into as few token sequences as possible.

Pieces of documents are dealt into pools, and each pool is packed by best-fit
decreasing. Dual feasible functions give a number of sequences that no packing
of the pool can go below. A pool that reaches it is certified and keeps its
sequences, all but the emptiest. Pools with a gap give back every sequence that
isn't full. What was given back is dealt anew, into fewer pools, and packed
again, until that saves nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.llm.byte_pairs import as_ids, byte_vocabulary
from meterstream.llm.tables import by_key, read_table, small_batches, stored, text_or_empty

#: Pieces in one pool, about.
POOL_PIECES = 1 << 14


def least_sequences(counts: np.ndarray) -> int:
    """A number of sequences that no packing can go below; ``counts[n]`` pieces have n tokens, and the last n fills a sequence.

    A dual feasible function resizes pieces so that whatever fits into one
    sequence still does. The resized tokens therefore need no more sequences
    than the pieces do. The best of two families of such functions counts: one
    rounds large pieces up to a whole sequence and small ones down to nothing,
    the other rounds to multiples of a fraction.
    """
    length = len(counts) - 1
    size = np.arange(length + 1)
    pieces, tokens = np.cumsum(counts), np.cumsum(counts * size)
    least = np.arange(length // 2 + 1)
    rounded = length * (pieces[-1] - pieces[length - least]) + tokens[length - least] - tokens[np.maximum(least - 1, 0)]
    best = int(-(-rounded.max() // length))
    for parts in range(1, 33):
        scaled = np.where((parts + 1) * size % length == 0, size * parts, (parts + 1) * size // length * length)
        best = max(best, int(-(-(counts * scaled).sum() // (length * parts))))
    return best


def best_fit(sizes: list[int], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there, and the room left in each sequence.

    Every piece goes where it leaves the least room. With pieces from long to short this is best-fit decreasing.
    """
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms, left = 0, []  # bit r of rooms: a sequence has room for r more tokens
    place, offset = [], []
    for size in sizes:
        if fits := rooms >> size:
            room = size + (fits & -fits).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own = length, len(left)
            left.append(length)
        place.append(own)
        offset.append(length - room)
        left[own] = room = room - size
        if room:
            by_room[room].append(own)
            rooms |= 1 << room
    return np.array(place, np.int64), np.array(offset, np.int64), np.array(left, np.int64)


def _cut(batches: Iterable[pa.RecordBatch], path: str, end_id: int, length: int) -> Iterator[pa.RecordBatch]:
    """The pieces of each document with their ids."""
    vocabulary = byte_vocabulary(path)
    for batch in batches:
        rows, columns = [], ([], [], [], [])
        for row, text in enumerate(batch.column("text").to_pylist()):
            ids = as_ids([*vocabulary.marked(text), end_id])
            ends = range(len(ids), 0, -length)[::-1]
            for piece, (low, high) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
                rows.append(row)
                for column, value in zip(columns, (piece, low, high - low, ids[low:high].tobytes()), strict=True):
                    column.append(value)
        kinds = pa.int32(), pa.int64(), pa.int64(), pa.binary()
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)], ["id", "piece", "start", "length", "ids"])


def _pack_pools(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each pool's pieces in sequences named by their first piece; ``open`` marks those to deal anew."""
    for pool in by_key(batches, ["pool"]):
        keys, sizes = pool["key"].to_numpy(), pool["length"].to_numpy()
        place, offset, left = best_fit(sizes.tolist(), length)
        certified = len(left) == least_sequences(np.bincount(sizes, minlength=length + 1))
        loose = np.arange(len(left)) == left.argmax() if certified else left > 0
        first = keys[offset == 0]
        yield pa.RecordBatch.from_arrays([*map(pa.array, (keys, sizes, first[place], offset, (loose & (left > 0))[place]))], ["key", "length", "sequence_id", "offset", "open"])


def place_pieces(pieces: DataFrame, length: int, pool_pieces: int = POOL_PIECES, most_deals: int = 6) -> DataFrame:
    """``key``, ``sequence_id`` and ``offset`` of pieces with a ``key`` of their own and a ``length``; dealt anew ``most_deals`` times at most."""
    todo, settled = pieces.select("key", "length"), []
    number, before = todo.count(), None
    for deal in range(most_deals + 1):
        pools = -(-number // pool_pieces)
        pool = F.pmod(F.xxhash64("key", F.lit(deal)), F.lit(max(1, pools)))
        dealt = todo.select("key", "length", pool.alias("pool")).repartition("pool").sortWithinPartitions("pool", F.desc("length"), "key")
        packed = stored(dealt.mapInArrow(partial(_pack_pools, length=length), "key long, length long, sequence_id long, offset long, open boolean"))
        first = F.col("offset") == 0
        sequences, number, open_sequences = packed.agg(F.count_if(first), F.count_if("open"), F.count_if(first & F.col("open"))).first()
        if before is not None and sequences >= before[0]:
            settled.append(before[1])  # dealing anew has saved nothing
            break
        settled.append(packed.where("not open"))
        todo, before = packed.where("open"), (open_sequences, packed.where("open"))
        if pools <= 1 or not number or deal == most_deals:
            settled.append(todo)
            break
    return reduce(DataFrame.unionByName, settled).select("key", "sequence_id", "offset")


def pack_tightly(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0, length: int = 2048) -> DataFrame:
    """Place all documents in sequences of at most ``length`` tokens, as few as best-fit packing finds.

    Returns a row for each piece: the document's identifier, the number of the
    ``piece``, its ``start`` and ``length`` in the document's tokens, ``ids``
    (little-endian 32-bit), ``sequence_id`` and ``offset``. Only documents
    longer than a sequence are cut, into full pieces after a first one that
    can be shorter. Sequence numbers have gaps.

    A null or empty text is the end token alone, and rows that repeat, or have
    no identifier, are each packed. An empty table gives no rows, and other
    columns are not read.
    """
    small_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    cut = rows.mapInArrow(partial(_cut, path=tokenizer_file, end_id=end_id, length=length), f"id {kind}, piece int, start long, length long, ids binary")
    pieces = stored(cut.withColumn("key", F.monotonically_increasing_id()))
    placed = pieces.join(place_pieces(pieces, length), "key")
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids", "sequence_id", "offset")


def tightly_packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document into as few sequences of 2048 tokens as possible."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_tightly(read_table(spark, tables_dir, "documents"), path)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
