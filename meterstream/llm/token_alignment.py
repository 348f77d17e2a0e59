"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Places where tokens of both end cut a text into groups. A range of a text
gives a fragment: an open prefix before its first such place, closed groups,
and an open suffix after its last one. Putting two fragments together can only
close groups where they meet, whatever was put together before, so the
fragments of a very long text come from many tasks and are joined in a tree.

Links are pairs of tokens that share bytes. How many texts hold a pair is
counted over the whole corpus. To do so without a row for every token, texts
are taken together in chunks, and each chunk hands in, and gets back, one row
for each pair.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache, partial, reduce
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterstream.llm.byte_pairs import byte_vocabulary
from meterstream.llm.tables import by_key, flat_text, read_table, small_batches, stored, text_or_empty

#: Texts with more characters are cut into parts of about so many.
PART_CHARS = 1 << 16
#: Bytes of text in a chunk, about.
CHUNK_BYTES = 1 << 23
#: Fragments that one task joins at each level of the tree.
FAN_IN = 16

# Both tokenizers start afresh after these places: one after a run of letters, the other before a single blank.
_AFTER_LETTERS = re.compile(r"[A-Za-z](?=[\x00-@\[-`{-\x7f])")
_BEFORE_BLANK = re.compile(r"[^ ](?= [^ ])")
_TOKENS = "a binary, b binary, closes binary"


class Tokenizers:
    """A byte-level BPE vocabulary (A) and a SentencePiece model (B) that puts a blank before a text."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self.bytewise, self.pieces = byte_vocabulary(byte_file), SentencePieceProcessor(model_file=piece_file)
        names = [self.pieces.id_to_piece(k) for k in range(self.pieces.get_piece_size())]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError("a piece of this model spans two words")
        self.a_tokens = self.bytewise.tokens
        self.b_tokens = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(k) else name.replace("▁", " ").encode() for k, name in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array([*map(len, tokens)], np.int64) for tokens in (self.a_tokens, self.b_tokens))
        self.kind = "<u2" if max(len(self.a_tokens), len(self.b_tokens)) <= 1 << 16 else "<u4"
        #: How each token is written, alone and as the last of its group; B follows A.
        self.written = [f"{k}{end}" for tokens, last in ((self.a_tokens, "|"), (self.b_tokens, ";")) for k in range(len(tokens)) for end in (",", last)]

    def encode(self, a_text: str, b_text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of two texts, or None if the tokens of either spell something else; B's text begins with a blank, as its tokenizer adds one."""
        a = self.bytewise.plain(a_text) if a_text else []
        b = self.pieces.encode(b_text[1:]) if b_text else []
        if b"".join([self.a_tokens[k] for k in a]) != a_text.encode() or b"".join([self.b_tokens[k] for k in b]) != b_text.encode():
            return None
        return np.array(a, self.kind), np.array(b, self.kind)


_tokenizers = cache(Tokenizers)


def _common(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Whether each end of an A token is also the end of a B token; both rise."""
    if not len(a_ends) or not len(b_ends):
        return np.zeros(len(a_ends), bool)
    base = min(a_ends[0], b_ends[0])
    ends = np.zeros(max(a_ends[-1], b_ends[-1]) - base + 1, bool)
    ends[b_ends - base] = True
    return ends[a_ends - base]


class Fragment(NamedTuple):
    """Tokens of a range of a text, where each ends in the text's bytes, and whether each A token ends a group.

    A tokens up to the first that ends a group are the open prefix, those after the last one the open suffix.
    """

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    closes: np.ndarray

    @classmethod
    def of(cls, ids: tuple[np.ndarray, np.ndarray], starts: tuple[int, int], tokenizers: Tokenizers) -> Fragment:
        ends = starts[0] + np.cumsum(tokenizers.a_sizes[ids[0]]), starts[1] + np.cumsum(tokenizers.b_sizes[ids[1]])
        return cls(*ids, *ends, _common(*ends))

    def __add__(self, other: Fragment) -> Fragment:
        """The fragment of both ranges; only the open suffix and the open prefix between them are compared."""
        closed, first = np.flatnonzero(self.closes), np.flatnonzero(other.closes)
        suffix, prefix = closed[-1] + 1 if len(closed) else 0, first[0] if len(first) else len(other.a)
        b_suffix = np.searchsorted(self.b_ends, self.a_ends[suffix - 1], "right") if suffix else 0
        b_prefix = np.searchsorted(other.b_ends, other.a_ends[prefix]) if len(first) else len(other.b)
        met = _common(np.append(self.a_ends[suffix:], other.a_ends[:prefix]), np.append(self.b_ends[b_suffix:], other.b_ends[:b_prefix]))
        return Fragment(*map(np.append, self[:4], other[:4]), np.concatenate([self.closes[:suffix], met, other.closes[prefix:]]))


def _cut_places(text: str, place: re.Pattern[str], size: int) -> list[int]:
    """Where parts of about ``size`` characters begin, and the end of the text."""
    cuts = [0]
    while found := place.search(text, cuts[-1] + size):
        cuts.append(found.end())
    return [*cuts, len(text)]


def _cut(batches: Iterable[pa.RecordBatch], part_chars: int) -> Iterator[pa.RecordBatch]:
    """Each tokenizer's parts of a text with a blank before it, and the byte at which each part begins."""
    for batch in batches:
        for row, text in enumerate(batch.column("text").to_pylist()):
            parts = []
            for place in (_AFTER_LETTERS, _BEFORE_BLANK):
                cuts = _cut_places(text, place, part_chars)
                own = [text[low:high] for low, high in zip(cuts[:-1], cuts[1:], strict=True)]
                own[0] = f" {own[0]}"
                parts.append(own)
            starts = [0, 0]
            for part, texts in enumerate(zip_longest(*parts, fillvalue="")):
                columns = [pa.array([x]) for x in (part, *texts, *starts)]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, 1), batch.column("row").slice(row, 1), *columns], ["id", "row", "part", "a_text", "b_text", "a_start", "b_start"])
                starts = [start + len(text.encode()) for start, text in zip(starts, texts, strict=True)]


def _batch(keys: list[pa.Array], names: list[str], found: list[Fragment | None]) -> pa.RecordBatch:
    """Key columns and the tokens of each fragment; those of None are null."""
    tokens = [(f.a.tobytes(), f.b.tobytes(), np.packbits(f.closes).tobytes()) if f else (None, None, None) for f in found]
    return pa.RecordBatch.from_arrays([*keys, *(pa.array(column, pa.binary()) for column in zip(*tokens, strict=True))], [*names, "a", "b", "closes"])


_PART_KEYS = ["id", "row", "part", "a_start", "b_start"]


def _align_parts(batches: Iterable[pa.RecordBatch], files: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    tokenizers = _tokenizers(*files)
    for batch in batches:
        for k, row in enumerate(batch.drop_columns(["id"]).to_pylist()):
            ids = tokenizers.encode(row["a_text"], row["b_text"])
            found = Fragment.of(ids, (row["a_start"], row["b_start"]), tokenizers) if ids else None
            yield _batch([batch.column(name).slice(k, 1) for name in _PART_KEYS], _PART_KEYS, [found])


def _join_parts(batches: Iterable[pa.RecordBatch], files: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """One fragment for each run of parts; null if any of them is."""
    tokenizers = _tokenizers(*files)
    for run in by_key(batches, ["row", "above"]):
        joined = None
        if not run["a"].null_count:
            joined = reduce(Fragment.__add__, (_fragment(row, tokenizers) for row in run.drop_columns(["id"]).to_pylist()))
        first = run.slice(0, 1).combine_chunks()
        yield _batch([first[name].chunk(0) for name in ("id", "row", "above", "a_start", "b_start")], _PART_KEYS, [joined])


def _fragment(row: dict, tokenizers: Tokenizers) -> Fragment:
    a, b = np.frombuffer(row["a"], tokenizers.kind), np.frombuffer(row["b"], tokenizers.kind)
    closes = np.unpackbits(np.frombuffer(row["closes"], np.uint8), count=len(a)).astype(bool)
    return Fragment(a, b, row["a_start"] + np.cumsum(tokenizers.a_sizes[a]), row["b_start"] + np.cumsum(tokenizers.b_sizes[b]), closes)


def _align_texts(batches: Iterable[pa.RecordBatch], files: tuple[str, str], chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """The tokens of whole texts; texts that follow each other share a chunk until it is full."""
    tokenizers, chunk, size = _tokenizers(*files), TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        found, chunks = [], []
        for text in batch.column("text").to_pylist():
            ids = tokenizers.encode(f" {text}", f" {text}") if text else None
            found.append(Fragment.of(ids, (0, 0), tokenizers) if ids else None)
            chunks.append(chunk)
            size += len(text)
            if size >= chunk_bytes:
                chunk, size = chunk + 1, 0
        if found:
            yield _batch([batch.column("id"), pa.array(chunks)], ["id", "chunk"], found)


def align_tokens(docs: DataFrame, files: tuple[str, str], part_chars: int, chunk_bytes: int) -> DataFrame:
    """``id`` and ``chunk`` of each row of (``id``, ``text``), its ``a`` and ``b`` tokens, and which A tokens end a group, ``closes``."""
    kind = docs.schema["id"].dataType.simpleString()
    long = F.length("text") > part_chars
    short_texts = docs.where(~long).mapInArrow(partial(_align_texts, files=files, chunk_bytes=chunk_bytes), f"id {kind}, chunk long, {_TOKENS}")
    keys = f"id {kind}, row long, part long"
    parts = docs.where(long).withColumn("row", F.monotonically_increasing_id()).mapInArrow(partial(_cut, part_chars=part_chars), f"{keys}, a_text string, b_text string, a_start long, b_start long")
    parts = stored(parts)
    most = parts.agg(F.max("part")).first()[0] or 0
    schema = f"{keys}, a_start long, b_start long, {_TOKENS}"
    joined = parts.repartition("row", "part").mapInArrow(partial(_align_parts, files=files), schema)
    while most:
        dealt = joined.withColumn("above", F.floor(F.col("part") / FAN_IN)).repartition("row", "above").sortWithinPartitions("row", "above", "part")
        joined, most = dealt.mapInArrow(partial(_join_parts, files=files), schema), most // FAN_IN
    return stored(short_texts.unionByName(joined.select("id", (-1 - F.col("row")).alias("chunk"), "a", "b", "closes")))


class Chunk:
    """The tokens of some texts after one another, and their links."""

    def __init__(self, table: pa.Table, tokenizers: Tokenizers) -> None:
        (a, a_at), (b, b_at) = flat_text(pc.fill_null(table["a"], b"")), flat_text(pc.fill_null(table["b"], b""))
        self.a, self.b = a.view(tokenizers.kind), b.view(tokenizers.kind)
        width = self.a.itemsize
        self.a_first, self.b_first = a_at // width, b_at // width  # first token of each text
        self.a_ends, self.b_ends = np.cumsum(tokenizers.a_sizes[self.a]), np.cumsum(tokenizers.b_sizes[self.b])
        ends = np.zeros(self.a_ends[-1] + 1 if len(a) else 1, np.uint8)
        ends[self.a_ends] = 1
        ends[self.b_ends] += 2
        ends = ends[np.flatnonzero(ends)]  # between two ends of either kind, one A token and one B token overlap
        link_a, link_b = (np.cumsum(ends & bit > 0) - (ends & bit > 0) for bit in (1, 2))
        self.pair = self.a[link_a].astype(np.int64) * len(tokenizers.b_tokens) + self.b[link_b]
        self.first = np.searchsorted(link_a, self.a_first)  # first link of each text


def _count_pairs(batches: Iterable[pa.RecordBatch], files: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """How many texts of a chunk hold each pair."""
    tokenizers = _tokenizers(*files)
    most = len(tokenizers.a_tokens) * len(tokenizers.b_tokens)
    for table in by_key(batches, ["chunk"]):
        found = [np.zeros(0, np.int64)]
        for low in range(0, len(table), 1000):
            chunk = Chunk(table.slice(low, 1000), tokenizers)
            text = np.repeat(np.arange(len(chunk.first) - 1), np.diff(chunk.first))
            found.append(np.unique(text * most + chunk.pair) % most)
        pairs, texts = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), table["chunk"][0].as_py())), pa.array(pairs), pa.array(texts)], ["chunk", "pair", "n"])


def _write_groups(chunk: Chunk, closes: np.ndarray, tokenizers: Tokenizers) -> list[str]:
    """The groups of each text: A's ids, a bar, B's ids; a semicolon between groups."""
    ends = np.zeros(chunk.a_ends[-1] + 1 if len(chunk.a) else 1, bool)
    ends[chunk.a_ends[closes]] = True
    b_closes = ends[chunk.b_ends]
    a_group, b_group = np.cumsum(closes) - closes, np.cumsum(b_closes) - b_closes
    a_before, b_before = np.append(0, np.flatnonzero(closes) + 1), np.append(0, np.flatnonzero(b_closes) + 1)  # tokens before each group
    order = np.zeros(len(chunk.a) + len(chunk.b), np.int64)
    order[np.arange(len(chunk.a)) + b_before[a_group]] = 2 * chunk.a.astype(np.int64) + closes
    order[np.arange(len(chunk.b)) + a_before[b_group + 1]] = 2 * (len(tokenizers.a_tokens) + chunk.b.astype(np.int64)) + b_closes
    first = (chunk.a_first + chunk.b_first).tolist()
    return ["".join([tokenizers.written[k] for k in order[low:high].tolist()])[:-1] for low, high in zip(first[:-1], first[1:], strict=True)]


def _rate(texts: pa.Table, counts: pa.Table, files: tuple[str, str]) -> pa.Table:
    """Each text of a chunk with its numbers; ``counts`` has the corpus-wide count of each of the chunk's pairs."""
    tokenizers = _tokenizers(*files)
    pairs, place = np.unique(counts["pair"].to_numpy(), return_index=True)
    n, best = counts["n"].to_numpy()[place], counts["best"].to_numpy()[place]
    out = []
    for low in range(0, len(texts), 1000):
        part = texts.slice(low, 1000)
        chunk = Chunk(part, tokenizers)
        bits = [np.unpackbits(np.frombuffer(own or b"", np.uint8), count=many).astype(bool) for own, many in zip(part["closes"].to_pylist(), np.diff(chunk.a_first).tolist(), strict=True)]
        closes = np.concatenate([np.zeros(0, bool), *bits])
        at = np.searchsorted(pairs, chunk.pair)
        sums = [np.diff(np.append(0, np.cumsum(values))[first]) for values, first in ((closes, chunk.a_first), (best[at], chunk.first), (n[at], chunk.first))]
        columns = [np.diff(chunk.a_first), np.diff(chunk.b_first), sums[0], np.diff(chunk.first), *sums[1:]]
        out.append(pa.table([part["id"], *(pa.array(column, pa.int64()) for column in columns), pa.array(_write_groups(chunk, closes, tokenizers), pa.string())], ["id", *_NUMBERS, "groups"]))
    return pa.concat_tables(out)


_NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def align_tokenizers(
    docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text", part_chars: int = PART_CHARS, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and a SentencePiece BPE (B) in each text, with a blank before it.

    Returns the identifier of each row and

    - ``groups``: ids of A and B between places where both have a token's end, as ``a1,a2|b1;a3|b2,b3``;
    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: numbers of tokens, groups, and pairs of tokens that share bytes;
    - ``count_sum``: the sum over the links of how many texts of the corpus link the same two ids;
    - ``n_best``: links whose count is the highest for their A id, ties included.

    A text is taken to have no tokens, and no groups, if it is null or empty,
    or if the tokens of either vocabulary can't spell it. Repeated rows count
    each, an empty table gives no rows, and other columns are not read.
    """
    small_batches(docs.sparkSession)
    files = (byte_file, piece_file)
    kind = docs.schema[id_col].dataType.simpleString()
    aligned = align_tokens(docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")), files, part_chars, chunk_bytes)
    pairs = aligned.mapInArrow(partial(_count_pairs, files=files), "chunk long, pair long, n long")
    counts = stored(pairs.withColumn("n", F.sum("n").over(Window.partitionBy("pair"))))
    a_id = F.floor(F.col("pair") / len(_tokenizers(*files).b_tokens)).alias("a_id")
    highest = counts.groupBy(a_id).agg(F.max("n").alias("highest"))  # a row for each id of the vocabulary at most
    answers = counts.select("*", a_id).join(F.broadcast(highest), "a_id").select("chunk", "pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    rated = aligned.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(partial(_rate, files=files), f"id {kind}, {', '.join(f'{name} long' for name in _NUMBERS)}, groups string")
    return rated.withColumnRenamed("id", id_col)


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align both tokenizers in every document, with a digest of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    told = align_tokenizers(read_table(spark, tables_dir, "documents"), *files)
    return told.select("doc_id", *_NUMBERS, F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
