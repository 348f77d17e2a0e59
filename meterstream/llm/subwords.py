"""SentencePiece BPE encoding in numpy: all words of a batch are merged at once, round by round."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterstream.llm.tables import read_table, small_batches, text_or_empty

#: Stands for a blank in the pieces of a model.
BLANK = "▁"
#: Words whose ids a worker remembers.
_KNOWN_WORDS = 400_000
_NONE = np.iinfo(np.int64).max
_WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


class Vocabulary:
    """The pieces of a model and the rank of every pair of symbols that merges into one.

    The model must be a BPE model with byte fallback that leaves texts as
    they are and puts a blank before them, and no piece may have a blank
    after another character; words then merge independently.
    """

    def __init__(self, model_file: str) -> None:
        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(k) for k in range(size)]
        special = [model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k) for k in range(size)]
        self.bytes = np.array([model.piece_to_id(f"<0x{k:02X}>") for k in range(256)], np.int32)
        self.texts = [b"" if s else p.replace(BLANK, " ").encode() for p, s in zip(pieces, special, strict=True)]
        for byte, k in enumerate(self.bytes.tolist()):
            self.texts[k] = bytes([byte])
        self.ids = {p: k for k, (p, s) in enumerate(zip(pieces, special, strict=True)) if not s}
        if any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in self.ids):
            raise ValueError("a piece of this model spans two words")
        self.size = size + 0x110000  # a character without a piece is its code point above the pieces
        _, rank = np.unique([-model.get_score(k) for k in range(size)], return_inverse=True)
        merges = sorted(
            (self.symbol(p[:cut]) * self.size + self.symbol(p[cut:]), int(rank[k]), k)
            for p, k in self.ids.items()
            for cut in range(1, len(p))
            if (cut == 1 or p[:cut] in self.ids) and (cut == len(p) - 1 or p[cut:] in self.ids)
        )
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*merges, strict=True))
        self.known: dict[str, bytes] = {}
        self.spellings: dict[int, bytes] = {}

    def symbol(self, text: str) -> int:
        """The id of a piece, or a number for a character without one."""
        return self.ids[text] if text in self.ids else self.size - 0x110000 + ord(text)

    def spelled(self, point: int) -> bytes:
        """The ids of a character's bytes, as 32-bit integers."""
        if point not in self.spellings:
            self.spellings[point] = self.bytes[list(chr(point).encode())].tobytes()
        return self.spellings[point]

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols, highest number if it doesn't merge, and the merged piece."""
        key = left * self.size + right
        at = np.searchsorted(self.pairs, key).clip(max=len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], _NONE), self.merged[at]


def merge_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all words after all merges, one word after another, and the end of each word in them.

    Each round finds the lowest rank in every word and merges all pairs of
    that rank, from the left and without overlap. Where a merge makes a pair
    that would come before the next of these merges, only the word's first
    pair is merged in that round, which keeps the order of one-by-one merging.
    """
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    distinct, place = np.unique(points, return_inverse=True)
    symbols = np.array([vocabulary.symbol(chr(p)) for p in distinct.tolist()], np.int64)[place]
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    done_symbols, done_words = [], []

    def ranks(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        after = np.minimum(at + 1, len(symbols) - 1)
        rank, piece = vocabulary.find(symbols[at], symbols[after])
        return np.where((word[at] == word[after]) & (at != after), rank, _NONE), piece

    rank, piece = ranks(np.arange(len(symbols)))
    while len(symbols):
        first = np.flatnonzero(np.diff(word, prepend=-1))
        length = np.diff(np.append(first, len(word)))
        lowest = np.minimum.reduceat(rank, first)
        if (over := lowest == _NONE).any():
            over = np.repeat(over, length)
            done_symbols.append(symbols[over])
            done_words.append(word[over])
            symbols, word, rank, piece = symbols[~over], word[~over], rank[~over], piece[~over]
            if not len(symbols):
                break
            first = np.flatnonzero(np.diff(word, prepend=-1))
            length = np.diff(np.append(first, len(word)))
            lowest = np.minimum.reduceat(rank, first)
        chosen = np.flatnonzero(rank == np.repeat(lowest, length))
        run = np.flatnonzero(np.append(True, np.diff(chosen) != 1))
        chosen = chosen[(np.arange(len(chosen)) - np.repeat(run, np.diff(np.append(run, len(chosen))))) % 2 == 0]
        again = np.append(False, word[chosen[1:]] == word[chosen[:-1]])
        if again.any():
            marked = np.zeros(len(words), bool)
            marked[word[chosen[again]]] = True
            several = marked[word[chosen]]
            at = chosen[several]
            joined = np.append(False, (at[1:] == at[:-1] + 2) & (word[at[1:]] == word[at[:-1]]))
            before = np.where(joined, piece[np.append(at[:1], at[:-1])], symbols[at - 1])
            after = np.minimum(at + 2, len(symbols) - 1)
            left = np.where((at > 0) & (word[at - 1] == word[at]), vocabulary.find(before, piece[at])[0], _NONE)
            right = np.where((at + 2 == after) & (word[after] == word[at]), vocabulary.find(piece[at], symbols[after])[0], _NONE)
            marked[:] = False
            marked[word[at[np.minimum(left, right) <= rank[at]]]] = True
            chosen = chosen[~again | ~marked[word[chosen]]]
        symbols[chosen] = piece[chosen]
        kept = np.ones(len(symbols), bool)
        kept[chosen + 1] = False
        moved = chosen - np.arange(len(chosen))
        symbols, word, rank, piece = symbols[kept], word[kept], rank[kept], piece[kept]
        changed = np.concatenate([moved, np.maximum(moved - 1, 0)])
        rank[changed], piece[changed] = ranks(changed)
    flat, owner = np.concatenate([np.zeros(0, np.int64), *done_symbols]), np.concatenate([np.zeros(0, np.int64), *done_words])
    order = np.argsort(owner, kind="stable")
    return flat[order], np.cumsum(np.bincount(owner, minlength=len(words)))


def encode(texts: list[str], vocabulary: Vocabulary) -> list[np.ndarray]:
    """Piece ids of each text; characters without a piece become the pieces of their bytes."""
    known = vocabulary.known
    split = [_WORD.findall(BLANK + text.replace(" ", BLANK)) if text else [] for text in texts]
    if len(known) > _KNOWN_WORDS:
        known.clear()
    new = list({word for words in split for word in words if word not in known})
    symbols, ends = merge_words(new, vocabulary)
    pieces = vocabulary.size - 0x110000
    spelled = np.zeros(len(new), bool)
    spelled[np.searchsorted(ends, np.flatnonzero(symbols >= pieces), "right")] = True
    flat, begin = symbols.astype(np.int32).tobytes(), 0
    for word, end, bytewise in zip(new, (4 * ends).tolist(), spelled.tolist(), strict=True):
        own = flat[begin:end]
        if bytewise:
            own = b"".join([own[4 * at : 4 * at + 4] if k < pieces else vocabulary.spelled(k - pieces) for at, k in enumerate(np.frombuffer(own, np.int32).tolist())])
        known[word], begin = own, end
    return [np.frombuffer(b"".join([known[word] for word in words]), np.int32) for words in split]


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of piece ids, without the blank that encoding put before it."""
    text = b"".join([vocabulary.texts[k] for k in ids.tolist()]).decode(errors="replace")
    return text.removeprefix(" ")


_vocabulary = cache(Vocabulary)


def _encode(batches: Iterable[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    vocabulary = _vocabulary(model_file)
    for batch in batches:
        ids = encode(batch.column("text").to_pylist(), vocabulary)
        ends = np.cumsum([0, *map(len, ids)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
        yield pa.RecordBatch.from_arrays([batch.column("id"), lists, pa.array([decode(row, vocabulary) for row in ids], pa.string())], ["id", "ids", "decoded"])


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's identifier, the piece ``ids`` of its whole text, and the text ``decoded`` from them.

    No begin or end ids are added. Null texts count as empty and have no ids.
    Repeated rows are each encoded, an empty table gives no rows, and other
    columns are not read.
    """
    small_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(partial(_encode, model_file=model_file), f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document, with a digest of its ids and of the decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read_table(spark, tables_dir, "documents"), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
