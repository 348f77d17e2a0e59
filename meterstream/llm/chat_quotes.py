"""Conversations from messages that quote each other, as in mail and forums.

Quoted passages are recognised by their level of ``>`` marks. Each passage is
hashed in a normal form, as a whole and by paragraph and line, and joined to
the earlier message that wrote it, which gives every message its parent, and
the parents give the conversations.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterstream.llm.tables import small_batches, stored, text_or_empty

#: How far apart identifiers in one slice of time can be.
SLICE = 1 << 24

_QUOTE = re.compile(r"[ \t]*((?:>[ \t]?)+)(.*)", re.S)
_INTRO = re.compile(r".{0,200}\b(?:wrote|writes|schrieb|écrit|escribió)\s?:\s*\Z", re.I | re.S)


def split_quotes(text: str) -> list[tuple[int, str]]:
    """The passages of a message with their quote level; level 0 is its own text.

    Lines of one level that follow each other are one passage. A line that
    only introduces the quote below it belongs to no passage.
    """
    passages: list[tuple[int, list[str]]] = []
    for line in text.split("\n"):
        found = _QUOTE.match(line)
        level = found[1].count(">") if found else 0
        if not passages or passages[-1][0] != level:
            if passages and level > passages[-1][0] and _INTRO.match(passages[-1][1][-1]):
                passages[-1][1].pop()
            passages.append((level, []))
        passages[-1][1].append(found[2] if found else line)
    joined = [(level, "\n".join(lines).strip()) for level, lines in passages if lines]
    return [(level, passage) for level, passage in joined if passage]


def _hash(words: str) -> int:
    return int.from_bytes(hashlib.blake2b(words.encode(), digest_size=8).digest(), "little", signed=True)


def passage_parts(passage: str) -> tuple[str, set[str]]:
    """The passage's words in lower case, whatever its white space, and those of each of its paragraphs and lines."""
    lines = [" ".join(line.lower().split()) for line in passage.split("\n")]
    parts, paragraph = set(lines), []
    for line in [*lines, ""]:
        if line:
            paragraph.append(line)
        else:
            parts.add(" ".join(paragraph))
            paragraph = []
    whole = " ".join(line for line in lines if line)
    return whole, (parts | {whole}) - {""}


def quote_chains(passages: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """Passages with what they answer: ``level``, how many passages are taken together, and a hash of them.

    Takes level and hash of each passage, in order. A passage answers the
    nearest one before it that is quoted more deeply, which holds in every
    later quote of it as well. Chains of 2, 3, 4, 6, 8, 12 and so on are
    given, so that even endless quotes of quotes give few.
    """
    open_passages: list[int] = []
    doubled: list[list[tuple[int, int]]] = []  # for each passage: hash of the next 1, 2, 4 ... and the passage after them
    for at, (level, own) in enumerate(passages):
        while open_passages and passages[open_passages[-1]][0] <= level:
            open_passages.pop()
        steps = [(own, open_passages[-1] if open_passages else -1)]
        open_passages.append(at)
        doubled.append(steps)
        for step in range(len(passages)):
            joined, after = steps[step]
            if after < 0:
                break
            if step and len(doubled[after]) >= step:
                yield level, 3 << (step - 1), hash((joined, doubled[after][step - 1][0], 3))
            if len(doubled[after]) <= step:
                break
            further, end = doubled[after][step]
            steps.append((hash((joined, further)), end))
            yield level, 2 << step, steps[-1][0]


_PARSED = "message long, own string, own_hashes array<long>, quoted array<struct<level: int, hash: long, chain: int, size: int>>"


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Own and quoted passages as hashes; parts have the inverse hash, so that they only meet parts, and a chain of 0."""
    kind = pa.list_(pa.struct([("level", pa.int32()), ("hash", pa.int64()), ("chain", pa.int32()), ("size", pa.int32())]))
    for batch in batches:
        own, hashes, quoted = [], [], []
        for text in batch.column("text").to_pylist():
            passages = [(level, passage, *passage_parts(passage)) for level, passage in split_quotes(text)]
            written = [(passage, whole, parts) for level, passage, whole, parts in passages if not level]
            own.append("\n".join(passage for passage, _, _ in written))
            wholes = {whole for _, whole, _ in written} | {" ".join(whole for _, whole, _ in written if whole)}
            marks = [(level, _hash(whole)) for level, _, whole, _ in passages if whole]
            chains = {*quote_chains(marks), *quote_chains(marks[::-1])}  # replies stand below what they answer, or above it
            parts = wholes.union(*(parts for _, _, parts in written))
            hashes.append([*(_hash(whole) for whole in wholes if whole), *(~_hash(part) for part in parts if part), *{chain for level, _, chain in chains if not level}])
            found = [{"level": level, "hash": chain, "chain": n, "size": 0} for level, n, chain in chains if level]
            for level, _, whole, parts in passages:
                if level and whole:
                    found.append({"level": level, "hash": _hash(whole), "chain": 1, "size": len(whole)})
                    found += [{"level": level, "hash": ~_hash(part), "chain": 0, "size": len(part)} for part in parts]
            quoted.append(found)
        yield pa.RecordBatch.from_arrays([batch.column("message"), pa.array(own, pa.string()), pa.array(hashes, pa.list_(pa.int64())), pa.array(quoted, kind)], ["message", "own", "own_hashes", "quoted"])


def first_messages(parents: DataFrame) -> DataFrame:
    """``message`` and the ``first`` message of its conversation, for every message with a ``parent``.

    Each pass doubles how many replies a message looks back, so a chain of a
    million replies takes 20 passes. Messages that reached their first one
    are not joined again.
    """
    above = stored(parents.select("message", F.col("parent").alias("first"), F.lit(True).alias("open")))
    while not above.where("open").isEmpty():
        further = above.select(F.col("message").alias("first"), F.col("first").alias("next"), F.col("open").alias("next_open"))
        moved = above.where("open").join(further, "first", "left")
        moved = moved.select("message", F.coalesce("next", "first").alias("first"), F.coalesce("next_open", F.lit(False)).alias("open"))
        above = stored(above.where("not open").unionByName(moved))
    return above.select("message", "first")


def link_quotes(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Conversations of messages: ``conversation``, ``position``, ``parent``, ``depth`` and the message's own ``text``.

    Identifiers are whole numbers that rise with time. A message's parent is
    the author of the passage that it quotes at the lowest level. Where
    several earlier messages wrote that passage, deeper quotes decide: the
    author is the one who answered the same passages, as far back as both
    messages show, and of several such authors the latest. If none wrote it as
    a whole, the longest paragraph or line of it that just one earlier
    message wrote decides; a greeting that many wrote tells nothing. A
    conversation is named by its first message and ordered by identifier, so
    that every reply stands after what it answers. ``depth`` is the deepest
    quote level of the message.

    Passages that nobody is known to have written link nothing. Null texts
    count as empty, messages with a null identifier are left out, as they
    have no place in time, and rows that repeat an identifier count once. An
    empty table gives no rows, and other columns are not read.
    """
    small_batches(messages.sparkSession)
    rows = messages.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("message"), text_or_empty(text_col).alias("text"))
    parsed = stored(rows.groupBy("message").agg(F.min("text").alias("text")).mapInArrow(_parse, _PARSED))
    wrote = parsed.select(F.explode("own_hashes").alias("hash"), F.col("message").alias("author"), F.lit(None).cast("long").alias("reader"), F.lit(0).alias("level"), F.lit(0).alias("chain"), F.lit(0).alias("size"))
    quotes = parsed.select(F.col("message").alias("reader"), F.explode("quoted").alias("q")).select("q.hash", F.lit(None).cast("long").alias("author"), "reader", "q.level", "q.chain", "q.size")
    # The latest author before each reader is a running maximum over both; a slice of time keeps a common passage from one task.
    slices = F.expr(f"coalesce(author, reader) div {SLICE}").alias("slice")
    both = wrote.unionByName(quotes).select("*", slices)
    ends = both.groupBy("hash", "slice").agg(F.max("author").alias("latest"), F.min("author").alias("earliest"))
    earlier = Window.partitionBy("hash").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("hash", "slice", F.max("latest").over(earlier).alias("before"), F.min("earliest").over(Window.partitionBy("hash")).alias("earliest"))
    time = Window.partitionBy("hash", "slice").orderBy(F.coalesce("author", "reader"), F.col("reader").isNull()).rowsBetween(Window.unboundedPreceding, -1)
    near = both.withColumn("near", F.max("author").over(time)).where("reader is not null")
    found = near.join(ends, ["hash", "slice"]).select("reader", "level", "chain", "size", "earliest", F.coalesce("near", "before").alias("author"))
    found = found.where("author is not null and (chain > 0 or author = earliest)")
    parents = stored(found.groupBy(F.col("reader").alias("message")).agg(F.min(F.struct("level", -F.col("chain"), -F.col("size"), (-F.col("author")).alias("last"))).alias("best")).select("message", (-F.col("best.last")).alias("parent")))
    told = parsed.join(parents, "message", "left").join(first_messages(parents), "message", "left")
    order = Window.partitionBy("conversation").orderBy("message")
    return told.select(
        F.coalesce("first", "message").alias("conversation"),
        "message",
        "parent",
        F.coalesce(F.array_max("quoted.level"), F.lit(0)).alias("depth"),
        F.col("own").alias("text"),
    ).select("conversation", (F.row_number().over(order) - 1).alias("position"), F.col("message").alias(id_col), "parent", "depth", "text")
