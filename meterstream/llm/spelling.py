"""Spelling variants: words of a corpus that are one edit away from a more frequent word.

Two words that differ by one edit share their first or their last half. Words
are therefore dealt into groups by each half. In a group, the sorted list of
words is compared with every word in it: words next to each other share a
prefix, and so they share the row of the edit matrix for that prefix. Once no
value in a row is below two, all words with that prefix are skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterstream.llm.components import chain_ends
from meterstream.llm.tables import flat_text, small_batches, stored, text_or_empty

#: Takes a document's identifier and its distinct words, and returns the words to count in their place.
Rewrite = Callable[[object, list[str]], list[str]]
#: Distinct words that a task counts before it hands them on.
_HELD_WORDS = 400_000
#: Words whose groups are compared at once, and words of them that are looked up at once.
_LIST, _LOOKUPS = 1 << 16, 1 << 11
_FAR = 2


def _count(batches: Iterable[pa.RecordBatch], least_length: int, rewrite: Rewrite | None) -> Iterator[pa.RecordBatch]:
    run = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")
    total: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            own = Counter(run.findall(text.encode().lower().decode()))  # bytes.lower changes A to Z alone
            words = rewrite(key, list(own)) if rewrite else own
            for word, n in zip(words, own.values(), strict=True):
                if len(word) >= least_length:
                    total[word] += n
        if len(total) >= _HELD_WORDS:
            yield counted()
            total.clear()
    yield counted()


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_length: int = 5, rewrite: Rewrite | None = None) -> DataFrame:
    """Each ``word`` of the texts with at least ``least_length`` letters, and how often it occurs, ``n``.

    Words are runs of Latin letters, those with accents included; A to Z count
    as a to z. ``rewrite`` can replace a document's words before they are
    counted. Null and empty texts have no words, repeated rows count again,
    and an empty table gives no rows.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(partial(_count, least_length=least_length, rewrite=rewrite), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class SortedWords:
    """Groups of sorted words, one byte for each letter, to look up which words are one edit apart."""

    def __init__(self, letters: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> None:
        """``group``: the number of each word's group; words of a group stand together."""
        self.letters = np.append(letters, np.zeros(2, np.uint8))
        self.start, self.size = offsets[:-1], np.diff(offsets)
        self.shared = np.full(len(group), -1)  # letters that each word shares with the one before it
        open_ = np.flatnonzero(np.append(False, group[1:] == group[:-1]))
        depth = 0
        while len(open_):
            self.shared[open_] = depth
            open_ = open_[(self.size[open_] > depth) & (self.size[open_ - 1] > depth)]
            open_ = open_[self.letters[self.start[open_] + depth] == self.letters[self.start[open_ - 1] + depth]]
            depth += 1
        first = np.flatnonzero(self.shared < 0)
        self.low = np.repeat(first, np.diff(np.append(first, len(group))))
        self.high = np.repeat(np.append(first[1:], len(group)), np.diff(np.append(first, len(group))))
        self.branches = cache(self._branches)

    def _branches(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each prefix of ``depth`` + 1 letters begins in the list, and how many begin before each word."""
        new = self.shared <= depth
        return np.append(np.flatnonzero(new), len(new)), np.append(0, np.cumsum(new))

    def letter(self, word: np.ndarray, at: int) -> np.ndarray:
        """The letter of each word at a place; 0 where it has none."""
        return np.where((at >= 0) & (at < self.size[word]), self.letters[np.minimum(self.start[word] + max(at, 0), len(self.letters) - 1)], 0)

    def near(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of one of these words and a word of its group one edit away.

        ``row`` holds the distances of the prefix at hand from the word's
        first depth - 1, depth and depth + 1 letters; others are above one.
        """
        found = [(word[:0], word[:0])]
        low, high, depth = self.low[word], self.high[word], 0
        row = np.stack([np.full(len(word), _FAR), np.zeros(len(word), np.int64), np.where(self.size[word] > 0, 1, _FAR)]).astype(np.uint8)
        while len(word):
            begins, rank = self.branches(depth)
            many = rank[high] - rank[low]
            state = np.repeat(np.arange(len(word)), many)
            branch = np.arange(len(state)) - np.repeat(np.cumsum(many) - many - rank[low], many)
            low, high = begins[branch], np.minimum(begins[branch + 1], high[state])
            word, row = word[state], row[:, state]
            ended = self.size[low] == depth
            longer = self.size[word] - depth + 1
            hit = np.flatnonzero(ended & (longer >= 0) & (longer <= 2))
            hit = hit[row[longer[hit], hit] == 1]
            found.append((word[hit], low[hit]))
            going = np.flatnonzero(~ended)
            word, low, high, row = word[going], low[going], high[going], row[:, going]
            letter = self.letters[self.start[low] + depth]
            before = np.minimum(row[0] + (self.letter(word, depth - 1) != letter), row[1] + 1)
            level = np.minimum(np.minimum(row[1] + (self.letter(word, depth) != letter), row[2] + 1), before + 1)
            after = np.minimum(row[2] + (self.letter(word, depth + 1) != letter), level + 1)
            size = self.size[word]
            row = np.stack([before, np.where(size > depth, level, _FAR), np.where(size > depth + 1, after, _FAR)]).astype(np.uint8)
            going = np.flatnonzero(row.min(axis=0) < _FAR)
            word, low, high, row = word[going], low[going], high[going], row[:, going]
            depth += 1
        return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _whole_groups(batches: Iterable[pa.RecordBatch], least_rows: int) -> Iterator[pa.Table]:
    """Tables of at least so many rows, but for the last, that never cut a group; batches come sorted by ``group``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and batch.num_rows and sum(b.num_rows for b in held) >= least_rows:
            group = batch.column("group").to_numpy()
            new = np.flatnonzero(group != held[-1].column("group")[-1].as_py())
            if len(new):
                yield pa.Table.from_batches([*held, batch.slice(0, new[0])])
                held, batch = [], batch.slice(new[0])
        if batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_groups(batches, _LIST):
        words = SortedWords(*flat_text(table["rest"]), table["group"].to_numpy())
        other, longer = table["other"].to_numpy(), table["longer"].to_numpy()
        for low in range(0, len(other), _LOOKUPS):
            own, near = words.near(np.arange(low, min(low + _LOOKUPS, len(other))))
            new = (other[own] != other[near]) & ~(longer[own] & longer[near])
            own, near = pa.array(own[new]), pa.array(near[new])
            yield from pa.table({"word": table["word"].take(own), "near": table["word"].take(near), "near_n": table["n"].take(near)}).combine_chunks().to_batches()


def near_words(words: DataFrame) -> DataFrame:
    """Each ``word``, every ``near`` word that one inserted, deleted or replaced letter makes of it, and ``near_n``, how often that occurs.

    With m letters in the shorter word of a pair, both have their first or
    their last m / 2 letters in common. A word can be the shorter or the longer
    one, so it stands in up to four groups. A pair that shares both halves is
    taken from the group of its first half.
    """
    size, groups = F.length("word"), []
    for longer in (False, True):
        shorter = size - 1 if longer else size
        half = F.floor(shorter / 2).cast("int")
        start = F.substring("word", F.lit(1), half)
        for backward in (False, True):
            directed = F.reverse("word") if backward else F.col("word")
            key = F.xxhash64(F.lit(backward), shorter, F.substring(directed, F.lit(1), half))
            rest = F.encode(F.substring(directed, half + 1, size), "ISO-8859-1")
            groups.append(F.struct(key.alias("group"), rest.alias("rest"), F.xxhash64(start if backward else "word").alias("other"), F.lit(longer).alias("longer")))
    dealt = words.select("word", "n", F.explode(F.array(*groups)).alias("g")).select("g.*", "word", "n")
    return dealt.repartition("group").sortWithinPartitions("group", "rest").mapInArrow(_compare, "word string, near string, near_n long")


def group_spellings(words: DataFrame, least_count: int = 3, least_ratio: int = 2) -> DataFrame:
    """The spelling that each ``word`` is probably a variant of; ``words`` has every word once, with its count ``n``.

    Returns for each word with at least ``least_count`` occurrences: ``word``,
    ``n``, ``n_near`` (how many of these words are one edit away), ``form``
    (the most frequent of them, the first in alphabetical order among equals,
    if it occurs ``least_ratio`` times as often), ``form_n`` and ``root`` (the
    form's form and so on, the word itself without one).

    Words are made of Latin letters, as :func:`count_words` gives them. Rows
    with a null word or count are left out, and an empty table gives no rows.
    """
    words = stored(words.where((F.col("n") >= least_count) & F.col("word").isNotNull()).select("word", "n"))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    likely = -F.col("best.n") >= least_ratio * F.col("n")
    told = stored(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(likely, F.col("best.near")).alias("form"), F.when(likely, -F.col("best.n")).alias("form_n")
        )
    )
    roots = chain_ends(told.where("form is not null").select(F.col("word").alias("node"), F.col("form").alias("next")))
    return told.join(roots, told["word"] == roots["node"], "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("end", "word").alias("root"))
