"""Exact duplicates: radix tries over whole byte strings find the smallest identifier of each text."""

from __future__ import annotations

import hashlib
import struct
import tempfile
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.llm.tables import read_table, small_batches, text_or_empty

#: Bytes of text that one task's trie holds before it spills a subtree.
TRIE_BYTES = 96 << 20
_NODE_BYTES = 250
_RECORD = struct.Struct("<qqq")
_NO_ID = (1 << 63) - 1


class _Node:
    """An edge label with the node below it; ``count`` is over 0 where a text ends."""

    __slots__ = ("count", "edges", "label", "smallest")

    def __init__(self, label: bytes) -> None:
        self.label, self.edges, self.smallest, self.count = label, None, _NO_ID, 0


class _Spilled:
    """A subtree on disk: every text of it, and how many leading bytes they all share."""

    __slots__ = ("file", "first", "shared")

    def __init__(self, first: bytes) -> None:
        self.file, self.first, self.shared = tempfile.TemporaryFile(), first, len(first)

    def add(self, text: bytes, smallest: int, count: int) -> None:
        if not text.startswith(self.first[: self.shared]):
            self.shared = _shared_length(self.first, text, 0)
        self.file.write(_RECORD.pack(len(text), smallest, count))
        self.file.write(text)

    def rows(self) -> Iterator[tuple[bytes, int, int]]:
        self.file.seek(0)
        while head := self.file.read(_RECORD.size):
            length, smallest, count = _RECORD.unpack(head)
            yield self.file.read(length), smallest, count


def _shared_length(label: bytes, text: bytes, at: int) -> int:
    """How many leading bytes of ``label`` stand in ``text`` from ``at`` on."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """Texts with equal first ``depth`` bytes in a compressed trie; each end holds the smallest identifier and the number of rows."""

    def __init__(self, depth: int = 0, most_bytes: int = TRIE_BYTES) -> None:
        self.depth, self.most_bytes, self.bytes = depth, most_bytes, 0
        self.root = _Node(b"")
        self.root.edges = {}
        self.prefix = b""

    def insert(self, text: bytes, smallest: int, count: int) -> None:
        """Add ``count`` rows of a text."""
        node, at = self.root, self.depth
        self.prefix = self.prefix or text[:at]
        while at < len(text):
            edges = node.edges
            if edges is None:
                edges = node.edges = {}
            below = edges.get(text[at])
            if below is None:
                below = edges[text[at]] = _Node(text[at:])
                self.bytes += len(text) - at + _NODE_BYTES
                node = below
                break
            if isinstance(below, _Spilled):
                below.add(text, smallest, count)
                return
            if not text.startswith(below.label, at):
                shared = _shared_length(below.label, text, at)
                middle = _Node(below.label[:shared])
                below.label = below.label[shared:]
                middle.edges = {below.label[0]: below}
                edges[text[at]] = below = middle
                self.bytes += _NODE_BYTES
            at += len(below.label)
            node = below
        node.smallest = min(node.smallest, smallest)
        node.count += count

    def full(self) -> bool:
        """Whether the trie holds more than it may."""
        return self.bytes > self.most_bytes

    def spill(self) -> None:
        """Move the subtrees below the root to disk; later texts of theirs follow them."""
        for byte, below in list(self.root.edges.items()):
            if isinstance(below, _Node):
                spilled = None
                for text, smallest, count in self._walk(below, self.prefix):
                    spilled = spilled or _Spilled(text)
                    spilled.add(text, smallest, count)
                self.root.edges[byte] = spilled
        self.bytes = 0

    def texts(self) -> Iterator[tuple[bytes, int, int]]:
        """Every distinct text with its smallest identifier and number of rows; subtrees on disk come last, one at a time."""
        if self.root.count:
            yield self.prefix, self.root.smallest, self.root.count
        edges, self.root.edges = self.root.edges, {}
        for below in edges.values():
            if isinstance(below, _Node):
                yield from self._walk(below, self.prefix)
        for below in edges.values():
            if isinstance(below, _Spilled):
                inner = RadixTrie(below.shared, self.most_bytes)
                for row in below.rows():
                    inner.insert(*row)
                    if inner.full():
                        inner.spill()
                below.file.close()
                yield from inner.texts()

    @staticmethod
    def _walk(top: _Node, prefix: bytes) -> Iterator[tuple[bytes, int, int]]:
        todo = [(top, prefix)]
        while todo:
            node, above = todo.pop()
            text = above + node.label
            if node.count:
                yield text, node.smallest, node.count
            todo += [(below, text) for below in (node.edges or {}).values()]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, int, int]]:
    for batch in batches:
        ids = batch.column("smallest").fill_null(_NO_ID).to_pylist()
        yield from zip(batch.column("content").to_pylist(), ids, batch.column("copies").to_pylist(), strict=True)


def _emit(rows: Iterable[tuple[bytes, int, int]], with_text: bool, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Batches of distinct texts: the text itself, or its SHA-256."""
    out: list[tuple] = []
    size = 0

    def batch() -> pa.RecordBatch:
        texts, ids, counts = zip(*out, strict=True)
        smallest = pa.array([None if i == _NO_ID else i for i in ids], pa.int64())
        first = pa.array(texts, pa.binary() if with_text else pa.string())
        return pa.RecordBatch.from_arrays([first, smallest, pa.array(counts, pa.int64())], ["content" if with_text else "text_sha256", "smallest", "copies"])

    for text, smallest, count in rows:
        out.append((text if with_text else hashlib.sha256(text).hexdigest(), smallest, count))
        size += len(text) if with_text else 64
        if size > most_bytes or len(out) >= 10_000:
            yield batch()
            out, size = [], 0
    if out:
        yield batch()


def _combine(batches: Iterable[pa.RecordBatch], most_bytes: int) -> Iterator[pa.RecordBatch]:
    """One row for each distinct text of a task's input; a full trie is sent on and begun anew."""
    trie = RadixTrie(0, most_bytes)
    for row in _rows(batches):
        trie.insert(*row)
        if trie.full():
            yield from _emit(trie.texts(), True)
            trie = RadixTrie(0, most_bytes)
    yield from _emit(trie.texts(), True)


def _own(batches: Iterable[pa.RecordBatch], most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The final owner of each distinct text of a partition."""
    trie = RadixTrie(0, most_bytes)
    for row in _rows(batches):
        trie.insert(*row)
        if trie.full():
            trie.spill()
    yield from _emit(trie.texts(), False)


def normalised(column: Column) -> Column:
    """The text with each run of ASCII white space as one blank."""
    return F.regexp_replace(column, r"[\x20\x09-\x0D]+", " ")


def text_owners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Each distinct normalised text: ``text_sha256``, its ``smallest`` identifier and its ``copies``.

    Every task first folds its own rows into a trie, so a text that a third
    of all rows share leaves each task once. The distinct texts then meet by
    length and content hash, and one trie for each partition names the owner.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("smallest"), normalised(text_or_empty(text_col)).cast("binary").alias("content"), F.lit(1).cast("long").alias("copies"))
    folded = rows.mapInArrow(partial(_combine, most_bytes=trie_bytes), "content binary, smallest long, copies long")
    dealt = folded.repartition(F.octet_length("content"), F.xxhash64("content"))
    return dealt.mapInArrow(partial(_own, most_bytes=trie_bytes), "text_sha256 string, smallest long, copies long")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Every row's identifier with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    A null text counts as empty. Of equal texts the row with the smallest
    identifier stays; a null identifier stays only where no other is there.
    Rows that repeat an identifier and its text are marked alike. An empty
    table gives no rows, and other columns are not read.
    """
    shared = text_owners(docs, id_col, text_col, trie_bytes).where("copies > 1")
    digests = docs.select(F.col(id_col), F.sha2(normalised(text_or_empty(text_col)).cast("binary"), 256).alias("text_sha256"))
    keep = F.when(F.col("copies").isNull(), F.col(id_col)).otherwise(F.col("smallest"))
    return digests.join(shared, "text_sha256", "left").select(
        F.col(id_col),
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col(id_col)).alias("kept"),
        "text_sha256",
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark every document as kept or as a copy of an earlier one."""
    return mark_copies(read_table(spark, tables_dir, "documents"))
