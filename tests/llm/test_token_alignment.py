"""Aligned tokens of two tokenizers against comparing every token of one with every token of the other."""

import os
import random
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest
from meterstream.llm import token_alignment
from meterstream.llm.token_alignment import Fragment, Tokenizers

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def tokenizers():
    return Tokenizers(*FILES)


@pytest.fixture(scope="module")
def texts():
    """Invented texts: null, empty, blank, with a character that no piece spells, with a special token's name, and long ones."""
    rng = random.Random(6)
    words = ["alignment", "tokenisation,", "Größe", "l'été", "don't", "12345", "x\ny", "語", "(a+b)", "<|endoftext|>", "\t", "", "https://a.org/b?c=d"]
    return [None, "", " ", "a", "   b  ", "one ▁ two", "ü" * 500, *(" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(60))]


def align(text, tokenizers):
    """Groups, as text, and links of a text, from comparing every token with every other."""
    ids = tokenizers.encode(f" {text}", f" {text}") if text else None
    if ids is None:
        return "", []
    spans = []
    for own, tokens in zip(ids, (tokenizers.a_tokens, tokenizers.b_tokens), strict=True):
        ends = np.cumsum([len(tokens[k]) for k in own.tolist()]).tolist()
        spans.append(list(zip([0, *ends[:-1]], ends, own.tolist(), strict=True)))
    shared = sorted({end for _, end, _ in spans[0]} & {end for _, end, _ in spans[1]})
    groups, low = [], 0
    for high in shared:
        groups.append("|".join(",".join(str(k) for start, end, k in side if low <= start and end <= high) for side in spans))
        low = high
    return ";".join(groups), [(a, b) for s, e, a in spans[0] for t, f, b in spans[1] if s < f and t < e]


@pytest.mark.parametrize(("part_chars", "chunk_bytes"), [(1 << 16, 1 << 23), (40, 300)])
def test_alignment(spark, texts, tokenizers, part_chars, chunk_bytes):
    rows = [(k, text, "x", 1) for k, text in enumerate(texts)] + [(3, "a", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, a string, chunk int").repartition(3)
    want = [(k, *align(text, tokenizers)) for k, text, *_ in rows]
    counts, highest = Counter(), defaultdict(int)
    for _, _, links in want:
        counts.update(set(links))
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    expected = Counter((k, groups, len(links), sum(counts[x] == highest[x[0]] for x in links), sum(counts[x] for x in links)) for k, groups, links in want)
    got = token_alignment.align_tokenizers(docs, *FILES, part_chars=part_chars, chunk_bytes=chunk_bytes).collect()
    assert Counter((r.doc_id, r.groups, r.n_links, r.n_best, r.count_sum) for r in got) == expected
    for r in got:
        sides = [side.split(",") for group in r.groups.split(";") for side in group.split("|")] if r.groups else []
        assert (r.n_groups, r.n_a, r.n_b) == (len(sides) // 2, sum(map(len, sides[::2])), sum(map(len, sides[1::2])))
    assert all(r.groups == "" for r in got if texts[r.doc_id] in (None, "", "one ▁ two"))


def test_fragments_join_in_any_order(texts, tokenizers):
    rng = random.Random(2)
    for text in texts[7:30]:
        a, b = tokenizers.encode(f" {text}", f" {text}")
        a_ends, b_ends = np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b])
        cuts = sorted(rng.randint(0, int(a_ends[-1])) for _ in range(5))
        parts, i, j = [], 0, 0
        for cut in [*cuts, int(a_ends[-1])]:
            k, m = np.searchsorted(a_ends, cut, "right"), np.searchsorted(b_ends, cut + rng.randint(0, 9), "right")
            k, m = (len(a), len(b)) if cut == a_ends[-1] else (max(i, k), max(j, m))
            starts = int(a_ends[i - 1]) if i else 0, int(b_ends[j - 1]) if j else 0
            parts.append(Fragment.of((a[i:k], b[j:m]), starts, tokenizers))
            i, j = k, m
        whole = Fragment.of((a, b), (0, 0), tokenizers)
        for joined in (reduce(Fragment.__add__, parts), reduce(lambda x, y: y + x, parts[::-1]), (parts[0] + parts[1]) + ((parts[2] + parts[3]) + (parts[4] + parts[5]))):
            assert all(np.array_equal(x, y) for x, y in zip(joined, whole, strict=True))


def test_empty_table(spark):
    assert token_alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []
