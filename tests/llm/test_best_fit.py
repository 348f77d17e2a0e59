"""Packing into few sequences: every token in one place, and as few sequences as an exact search finds."""

import os
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from meterstream.llm import best_fit
from tokenizers import Tokenizer

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def fewest(sizes, length):
    """The fewest sequences, by trying every assignment."""
    for n in range(1, len(sizes) + 1):
        for places in product(range(n), repeat=len(sizes)):
            if np.bincount(places, weights=sizes, minlength=n).max() <= length:
                return n
    return 0


def test_bound_and_best_fit_enclose_the_fewest_sequences():
    rng = random.Random(3)
    for _ in range(60):
        length = rng.choice([10, 13, 20])
        sizes = sorted((rng.randint(1, length) for _ in range(rng.randint(1, 6))), reverse=True)
        place, offset, left = best_fit.best_fit(sizes, length)
        assert best_fit.least_sequences(np.bincount(sizes, minlength=length + 1)) <= fewest(sizes, length) <= len(left)
        filled = defaultdict(int)
        for size, own, at in zip(sizes, place.tolist(), offset.tolist(), strict=True):
            assert at == filled[own]
            filled[own] += size
        assert [length - filled[k] for k in range(len(left))] == left.tolist()


def test_bound_sees_pieces_that_cannot_share():
    assert best_fit.least_sequences(np.bincount([6] * 5, minlength=11)) == 5  # over half a sequence
    assert best_fit.least_sequences(np.bincount([34] * 6, minlength=101)) == 3  # over a third
    assert best_fit.least_sequences(np.zeros(11, np.int64)) == 0


def test_every_token_has_one_place(spark):
    tokenizer = Tokenizer.from_file(PATH)
    rng = random.Random(8)
    # Invented texts: empty, blank, repeated and long ones, and the name of a special token.
    texts = [None, "", " ", "one", "one", "a<|endoftext|>b  <|endoftext|>", "ü　\n" * 900, " " * 6000 + "x", "x" * 9000]
    texts += [" ".join(rng.choices(["word", "Wort", "mot", "12", "it's"], k=rng.randint(1, 300))) for _ in range(60)]
    rows = [(k if k % 7 else None, text, k, "x") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long, key string").repartition(3)
    got = defaultdict(list)
    room = defaultdict(list)
    for r in best_fit.pack_tightly(docs, PATH, length=200).collect():
        assert 0 < r.length <= 200 and len(r.ids) == 4 * r.length
        got[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        room[r.sequence_id].append((r.offset, r.length))
    for k, text, *_ in rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        if k is not None:
            pieces = sorted(got[k])
            assert [p[0] for p in pieces] == list(range(len(pieces)))
            assert sum((p[2] for p in pieces), []) == want
            assert [p[1] for p in pieces] == [sum(len(q[2]) for q in pieces[:n]) for n in range(len(pieces))]
            assert all(len(p[2]) == 200 for p in pieces[1:])
    assert sum(len(p[2]) for p in got[None]) == sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for k, t, *_ in rows if k is None)
    for parts in room.values():
        parts.sort()
        assert all(at == sum(n for _, n in parts[:k]) for k, (at, _) in enumerate(parts)) and sum(n for _, n in parts) <= 200


@pytest.mark.parametrize("most", [99, 40])
def test_pools_with_gaps_are_dealt_anew(spark, most):
    rng = random.Random(2)
    sizes = [rng.randint(1, most) for _ in range(3000)]
    pieces = spark.createDataFrame(list(enumerate(sizes)), "key long, length long")
    alone = best_fit.place_pieces(pieces, 100, pool_pieces=500, most_deals=0)
    shared = best_fit.place_pieces(pieces, 100, pool_pieces=500)
    assert alone.count() == shared.count() == shared.select("key").distinct().count() == len(sizes)
    least = best_fit.least_sequences(np.bincount(sizes, minlength=101))
    used = shared.select("sequence_id").distinct().count()
    assert least <= used <= 1.015 * least
    assert used < alone.select("sequence_id").distinct().count()


def test_empty_table(spark):
    assert best_fit.pack_tightly(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
