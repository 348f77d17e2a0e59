"""Span search and text statistics against plain versions on random texts, and the last pipeline stages."""

import os
import random
import re

import corpus_pipeline
import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from meterstream.llm import personal_data, tables, target_likeness


def digits(text):
    return [int(c) for c in text if c in "0123456789"]


def luhn(text):
    number = digits(text)[::-1]
    return 12 <= len(number) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(number)) % 10 == 0


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) <= 255 for part in found.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda found: 9 <= len(digits(found)) <= 15),
}


def test_spans_match_regular_expressions():
    """Texts of invented fragments, most of which meet to make odd matches."""
    rng = random.Random(11)
    fragments = ["a.b", "@", "x-y", ".", ".org", " ", "-", "+", "49 ", "(30) ", "555", "10.0", ".0.7", "256", "4111 1111", " 1111-1111", "é", "٣", "\n", "0", "://", "login: "]
    seen = dict.fromkeys(BASE, 0)
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        want = [(m.start(), kind, m.end()) for kind, (pattern, valid) in BASE.items() for m in re.finditer(pattern, text) if valid(m[0])]
        got = [span for span in personal_data.find_spans(text) if span[1] in BASE]
        assert got == sorted(want, key=lambda s: (s[0], list(BASE).index(s[1]))), text
        for _, kind, _ in got:
            seen[kind] += 1
    assert min(seen.values()) > 100


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n")]
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:k] for k, line in enumerate(lines))
    runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    repeated = {k + i for k, run in enumerate(runs) if runs.count(run) > 1 for i in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)]


def test_text_statistics_match_plain_counts():
    rng = random.Random(12)
    texts = ["", *("".join(rng.choices(["a", "b", "é ", " ", "\n", "\t", " ", "#", "a b a\n", "𝛼|", "\r\n"], k=rng.randint(0, 40))) for _ in range(4000))]
    got = target_likeness.text_statistics(*tables.flat_text(pa.array(texts)))
    assert got.tolist() == [plain_statistics(text) for text in texts]


def test_masked_texts_are_packed_whole(spark, tmp_path):
    """Invented addresses; the packed ids of each row give its masked text's ids and the end token."""
    rows = [(1, "write to x@y.org now", 20, "a"), (1, "call 10.0.0.1", 13, "b"), (None, None, None, None), (3, "", 0, "a"), (4, "stone " * 5000, 30_000, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, source string")
    docs = corpus_pipeline.hide_personal_data(spark, docs, str(tmp_path))
    masked = [(r.doc_id, r.text or "") for r in docs.collect()]
    assert {text for _, text in masked} >= {"write to [EMAIL] now", "call [IP]"}
    assert all(r.n_chars == len(r.text) for r in docs.collect() if r.text is not None)
    pieces = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).orderBy("row_key", "start").collect()
    packed = {}
    for piece in pieces:
        ids = packed.setdefault((piece.doc_id, piece.row_key), [])
        assert piece.start == len(ids) and piece.offset + piece.length <= 4096
        ids += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = [(doc_id, [*tokenizer.encode(text, add_special_tokens=False).ids, 2]) for doc_id, text in masked]
    assert sorted(((doc_id, ids) for (doc_id, _), ids in packed.items()), key=str) == sorted(want, key=str)
