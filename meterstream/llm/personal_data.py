"""Personal data in texts: an Aho-Corasick pass finds anchors, small parsers expand each into a checked span."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.llm.tables import read_table, small_batches, text_or_empty

#: The kinds of spans, in their order at equal starts. The last two are found through schemes and cues.
KINDS = ["email", "ip", "card", "phone", "login", "account"]
#: Words that announce an identifier of a person or an account.
CUES = ["account", "iban", "passport", "password", "secret", "ssn", "token"]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+[A-Za-z0-9]")
_VALUE = re.compile(r"(?: (?:no|number|id|key)\b\.?)?[ ]?[:=#][ ]?[\"']?([A-Za-z0-9][A-Za-z0-9+/_-]{6,}[A-Za-z0-9])(?![A-Za-z0-9])", re.I)

Span = tuple[int, str, int]
Parser = Callable[[str, int, int], tuple[int, int, bool] | None]


def _back(text: str, at: int, free: int, allowed: Callable[[str], object]) -> int:
    while at > free and allowed(text[at - 1]):
        at -= 1
    return at


def _digit(char: str) -> bool:
    return "0" <= char <= "9"


def _email(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    begin = _back(text, at, free, _LOCAL.match)
    domain = _DOMAIN.match(text, at + 1) if begin < at else None
    return domain and (begin, domain.end(), True)


def _ip(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = _IP.match(text, _back(text, at, free, _digit))
    return found and (*found.span(), all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found[0].split(".")))


def _card(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = _CARD.match(text, at)
    if not found:
        return None
    digits = [ord(c) - 48 for c in found[0] if _digit(c)]
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return *found.span(), 12 <= len(digits) <= 19 and (sum(doubled) + sum(digits[-1::-2])) % 10 == 0


def _phone(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = _PHONE.match(text, at)
    return found and (*found.span(), 9 <= sum(map(_digit, found[0])) <= 15)


def _login(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = _LOGIN.match(text, at)
    return found and (_back(text, at, free, str.isalpha), found.end(), True)


def _account(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    word = re.compile("[A-Za-z]+").match(text, at)
    found = _VALUE.match(text, word.end())
    return found and (*found.span(1), any(map(_digit, found[1])))


_PARSERS: dict[str, Parser] = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "login": _login, "account": _account}


@cache
def _anchors() -> ahocorasick.Automaton:
    """What can begin a span: at-signs, schemes, digit pairs, signed digits and cue words."""
    found = ahocorasick.Automaton()
    digits = "0123456789"
    for a in digits:
        found.add_word(f"+{a}", ("phone", 2))
        for b in digits:
            found.add_word(f"{a}.{b}", ("ip", 3))
            for gap in ("", " ", "-"):
                found.add_word(f"{a}{gap}{b}", ("card", 2 + len(gap)))
    found.add_word("@", ("email", 1))
    found.add_word("://", ("login", 3))
    for cue in CUES:
        for word in (cue, cue.capitalize(), cue.upper()):
            found.add_word(word, ("account", len(word)))
    found.make_automaton()
    return found


def find_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of each span in code points, by start, then kind.

    Spans of one kind don't overlap and the leftmost wins. A match whose
    digits or parts fail their check is dropped whole.
    """
    found: list[Span] = []
    free = dict.fromkeys(KINDS, 0)
    for last, (kind, length) in _anchors().iter(text):
        at = last + 1 - length
        if at >= free[kind] and (span := _PARSERS[kind](text, at, free[kind])):
            begin, end, valid = span
            free[kind] = end
            if valid:
                found.append((begin, kind, end))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


_FOUND = "array<struct<kind: string, start: int, end: int, value: string>>"


def _find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
    for batch in batches:
        rows = [[{"kind": k, "start": a, "end": b, "value": text[a:b]} for a, k, b in find_spans(text)] for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["id", "found"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's identifier with ``found``: kind, start, end (exclusive, code points) and value of every span.

    Null and empty texts have no spans. Repeated rows are each returned, an
    empty table gives no rows, and other columns are not read.
    """
    small_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(_find, f"id {kind}, found {_FOUND}").withColumnRenamed("id", id_col)


def masked(text: str) -> str:
    """The text with each span, or run of overlapping spans, replaced by the first one's kind in brackets."""
    out, done = [], 0
    for begin, kind, end in find_spans(text):
        if begin >= done:
            out += [text[done:begin], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def _mask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([masked(t) for t in batch.column(0).to_pylist()], pa.string()), *batch.columns[1:]], batch.schema.names)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns, with the personal data of the text column masked; a null text stays null."""
    small_batches(docs.sparkSession)
    columns = [F.coalesce(text_col, F.lit("")).alias("text"), F.col(text_col).isNull().alias("none"), F.struct(*docs.columns).alias("row")]
    rows = docs.select(*columns)
    done = rows.mapInArrow(_mask, rows.schema)
    return done.select(*(F.when(~F.col("none"), F.col("text")).alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and place the personal data of every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    places = "concat_ws(',', transform({}, x -> concat_ws(':', x.kind, x.start, x.end)))"
    base = f"filter(found, x -> x.kind in ({', '.join(repr(k) for k in KINDS[:4])}))"
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(found, x -> x.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS[:4]),
        F.sha2(F.expr(places.format(base)), 256).alias("base_sha256"),
        F.expr(places.format("found")).alias("spans"),
    )
