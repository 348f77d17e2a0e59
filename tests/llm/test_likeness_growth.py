"""Likeness to trusted texts: counts against plain ones, and verdicts that hold as the corpus grows."""

import random
from collections import Counter

import numpy as np
from meterstream.llm import target_likeness
from meterstream.llm.words import split_words, word_shapes

SCHEMA = "doc_id long, text string"


def invented(rng, n, junk):
    """Invented texts from a wide vocabulary; junk has words of its own."""
    stems = ["".join(rng.choices("xqzkj" if junk else "aeioulnrst", k=3)) for _ in range(12)]
    return [" ".join(rng.choice(stems) + rng.choice(stems) for _ in range(120)) for _ in range(n)]


def test_shares_are_counted_over_all_texts(spark):
    texts = invented(random.Random(1), 30, False) + ["", "one"]
    bits, counts = 14, Counter()
    for text in texts:
        data, offsets = np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)])
        words = split_words(data, offsets)
        counts.update(target_likeness._slots(words, word_shapes(data, words), 0, bits).tolist())
    got = target_likeness.ngram_shares(spark.createDataFrame([(t,) for t in texts], "text string").repartition(4), bits, even=0)
    want = np.zeros(1 << bits)
    want[list(counts)] = list(counts.values())
    assert np.allclose(got, want / want.sum())


def test_verdicts_hold_as_the_corpus_grows(spark):
    rng = random.Random(9)
    good, junk = invented(rng, 1500, False), invented(rng, 150, True)
    verdicts = []
    for part in (5, 1):
        texts = [*good[: len(good) // part], *junk[: len(junk) // part]]
        docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], SCHEMA).repartition(4)
        trusted = docs.where(f"doc_id < {len(good) // part // 3}")
        verdicts.append({r.doc_id: r.kept for r in target_likeness.rate_texts(docs, trusted).collect()})
        assert [verdicts[-1][k] for k in range(len(texts))] == [True] * (len(good) // part) + [False] * (len(junk) // part)
    assert target_likeness.slot_bits(10**8) < target_likeness.slot_bits(10**10) < target_likeness.slot_bits(10**14) <= 30
