"""Spelling variants against trying every edit of every word."""

import random
from collections import Counter

import numpy as np
import pytest
from meterstream.llm import spelling
from meterstream.llm.components import chain_ends

LETTERS = "abcé"


def edits(word):
    """Every word with exactly one letter inserted, deleted or replaced."""
    found = {word[:k] + word[k + 1 :] for k in range(len(word))}
    found |= {word[:k] + c + word[k + cut :] for k in range(len(word) + 1) for cut in (0, 1) for c in LETTERS if k + cut <= len(word)}
    return found - {word}


def grouped(counts, least_count=3, least_ratio=2):
    words, out = {w: n for w, n in counts.items() if n >= least_count}, {}
    for word, n in words.items():
        near = sorted((-words[other], other) for other in edits(word) if other in words)
        form = near[0][1] if near and -near[0][0] >= least_ratio * n else None
        out[word] = (n, len(near), form, words.get(form))
    roots = {}
    for word in out:
        root = word
        while out[root][2]:
            root = out[root][2]
        roots[word] = root
    return {word: (*told, roots[word]) for word, told in out.items()}


@pytest.mark.parametrize(("rows_at_once", "lookups"), [(1 << 16, 1 << 11), (50, 7)])
def test_groups_against_every_edit(spark, monkeypatch, rows_at_once, lookups):
    monkeypatch.setattr(spelling, "_LIST", rows_at_once)
    monkeypatch.setattr(spelling, "_LOOKUPS", lookups)
    rng = random.Random(rows_at_once)
    counts = {"".join(rng.choices(LETTERS, k=rng.randint(3, 8))): rng.choice([1, 3, 3, 4, 6, 12, 24, 50]) for _ in range(2500)}
    counts |= {"a" * 3000: 9, "a" * 2999 + "b": 4, "a" * 3001: 3}
    rows = [(word, n, "x") for word, n in counts.items()] + [(None, 9, "x"), ("abcabc" * 3, None, "x")]
    words = spark.createDataFrame(rows, "word string, n long, near string").repartition(4)
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.group_spellings(words).collect()}
    assert got == grouped(counts)
    assert any(told[2] not in (None, told[4]) for told in got.values())


def test_pairs_in_one_list():
    rng = random.Random(4)
    words = sorted({"".join(rng.choices("ab", k=rng.randint(0, 6))) for _ in range(80)})
    data = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    groups = np.array([k // 30 for k in range(len(words))])
    found = spelling.SortedWords(data, np.cumsum([0, *map(len, words)]), groups).near(np.arange(len(words)))
    got = Counter(zip(*(side.tolist() for side in found), strict=True))
    want = {
        (a, b) for a, x in enumerate(words) for b, y in enumerate(words)
        if groups[a] == groups[b] and y in {x[:k] + c + x[k + cut :] for k in range(len(x) + 1) for cut in (0, 1) for c in ("a", "b", "") if k + cut <= len(x)} - {x}
    }
    assert got == Counter(want)


def test_count_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_HELD_WORDS", 2)
    texts = [None, "", "Straße STRASSE straße, École école", "naïveté3naïveté  don't  abcd", "Ça-va élan", "ÉCOLE"]
    docs = spark.createDataFrame([(k, t, 3, "x") for k, t in enumerate(texts)] * 2, "doc_id long, text string, n long, word string")
    got = {r.word: r.n for r in spelling.count_words(docs, least_length=4).collect()}
    assert got == {"straße": 4, "strasse": 2, "École": 4, "école": 2, "naïveté": 4, "abcd": 2, "élan": 2}  # only A to Z are lower-cased
    cut = spelling.count_words(docs, least_length=5, rewrite=lambda key, words: [w[:-1] if key == 2 else w for w in words])
    assert {r.word: r.n for r in cut.collect()} == {"straß": 4, "strass": 2, "École": 2, "naïveté": 4}  # shortened words can drop out


def test_chains_end(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 7), (200, 201)], "node long, next long")
    assert {r.node: r.end for r in chain_ends(links).collect()} == {**dict.fromkeys([*range(40), 100], 40), 200: 201}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.group_spellings(spelling.count_words(empty)).collect() == []
