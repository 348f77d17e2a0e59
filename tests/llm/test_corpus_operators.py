"""The corpus operators on small invented rows, against plain versions of what they compute."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from meterstream.llm import (
    chat_quotes,
    exact_dedup,
    jaccard_join,
    main_text,
    packing,
    personal_data,
    quality,
    subwords,
    target_likeness,
    toxicity,
)
from tokenizers import Tokenizer

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, source string, copies long, label int"


@pytest.fixture(scope="module")
def rows():
    """Invented texts with nulls, empty and long ones, copies, near copies and a hot source; `copies` and `label` clash with names used inside."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abdeinorst", k=rng.randint(1, 7))) for _ in range(400)]
    texts = [None, "", " \t\n", "one", "one two", "One  two", "ü" * 3000, "word " * 4000]
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randint(3, 120))
        texts += [" ".join(words)] * rng.choice([1, 1, 2, 5])
        for _ in range(rng.choice([0, 0, 6])):
            near = list(words)
            near[rng.randrange(len(near))] = "changed"
            texts.append("  ".join(near))
    return [(k * 3, t, rng.choice(["hot", "hot", None, "a", "b"]), 7, 1) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("trie_bytes", [exact_dedup.TRIE_BYTES, 2000])
def test_exact_copies(docs, rows, trie_bytes):
    groups = defaultdict(list)
    for k, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(k)
    want = {k: (min(ids), len(ids), k == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for k in ids}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.mark_copies(docs, trie_bytes=trie_bytes).collect()} == want


def test_spilled_trie_loses_nothing():
    rng = random.Random(1)
    texts = [bytes(rng.choices(b"ab", k=rng.randint(0, 30))) for _ in range(3000)]
    trie = exact_dedup.RadixTrie(0, 3000)
    for k, text in enumerate(texts):
        trie.insert(text, k, 1)
        if trie.full():
            trie.spill()
    got = list(trie.texts())
    assert {t: (i, n) for t, i, n in got} == {t: (texts.index(t), n) for t, n in Counter(texts).items()}
    assert len(got) == len(set(texts))


@pytest.mark.parametrize(("size", "similarity", "block"), [(3, 90, 10**6), (5, 80, 10**6), (2, 60, 300)])
def test_near_copies(docs, rows, size, similarity, block):
    sets, links, root = {}, Counter(), {k: k for k, *_ in rows}
    for k, text, *_ in rows:
        words = (text or "").lower().split()
        sets[k] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    def top(k):
        return k if root[k] == k else top(root[k])

    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
            links.update((a, b))
            low, high = sorted((top(a), top(b)))
            root[high] = low
    got = jaccard_join.near_copies(docs, size=size, similarity=similarity, block_ngrams=block).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {k: (len(s), top(k), links[k]) for k, s in sets.items()}


def test_personal_data_spans():
    text = "Mail a.b@c.de, call +49 (30) 555-1234, host 10.0.0.300 and 10.0.0.30, card 4111 1111 1111 1111."  # invented
    assert [(kind, text[a:b]) for a, kind, b in personal_data.find_spans(text)] == [
        ("email", "a.b@c.de"), ("phone", "+49 (30) 555-1234"), ("ip", "10.0.0.30"), ("card", "4111 1111 1111 1111"),
    ]
    assert personal_data.masked("token = \"ab12cd34ef\" at http://me:pw1@host.org/x") == "token = \"[ACCOUNT]\" at [LOGIN]/x"  # invented


def test_masking_keeps_rows_and_columns(spark):
    some = spark.createDataFrame([(1, "to x@y.org", "a"), (2, None, "b"), (2, None, "b")], "row long, text string, none string")
    assert sorted(map(tuple, personal_data.mask_personal_data(some).collect())) == [(1, "to [EMAIL]", "a"), (2, None, "b"), (2, None, "b")]


@pytest.mark.parametrize("shares", [None, {"a": 3, "b": 1}])
def test_packing_places_every_token_once(docs, rows, shares):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    pieces = packing.pack(docs, path, length=256, shares=shares).collect()
    tokenizer = Tokenizer.from_file(path)
    want = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for k, t, *_ in rows}
    got, filled = defaultdict(dict), defaultdict(list)
    for p in pieces:
        got[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        filled[p.sequence_id].append((p.offset, p.length))
        assert p.doc_tokens == len(want[p.doc_id]) and len(got[p.doc_id][p.start]) == p.length
    assert {k: [i for _, part in sorted(parts.items()) for i in part] for k, parts in got.items()} == want
    for sequence, parts in filled.items():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 256 or sequence == len(filled) - 1


def test_packing_holds_the_mixture():
    schedule = packing.Schedule(np.array([64000, 32000, 6400]), np.array([10, 5, 1]), 64)
    windows = np.arange(1600)
    due = windows[:, None] * 64 * np.array([10, 5, 1]) / 16
    assert np.abs(schedule.before(windows) - due).max() <= 2


@pytest.mark.parametrize("shares", [None, np.array([1, 1, 7, 2] * 4 + [1, 1, 7, 1])])
def test_every_sequence_has_every_source(shares):
    """Twenty sources, one of them with fewer tokens than there are sequences."""
    tokens = np.array([*range(30_000, 30_019), 90])
    schedule = packing.Schedule(tokens, tokens if shares is None else shares, 4096)
    queue = np.arange(20)
    doc, start, size, at = schedule.segments(queue, 0 * queue, tokens)
    places = np.sort(np.concatenate([np.arange(a, a + m) for a, m in zip(at, size, strict=True)]))
    assert (places == np.arange(tokens.sum())).all() and (at // 4096 == (at + size - 1) // 4096).all()
    for window in range(20 if shares is None else 1):  # then the small source runs out and leaves its room
        held = np.bincount(doc[at // 4096 == window], size[at // 4096 == window], 20)
        target = schedule.rates * 4096
        assert np.abs(held - target)[:19].max() <= 2


def test_subwords_match_the_library():
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library, vocabulary, rng = subwords.SentencePieceProcessor(model_file=path), subwords.Vocabulary(path), random.Random(2)
    texts = ["", " ", "a", "<s>x</s><0x41>", "▁ a\0b", "日本語 é\U0001f600", " " * 50, "nnaa" * 40]
    texts += ["".join(rng.choices(letters, k=rng.randint(0, 80))) for letters in ("ab ", "eintrosth  ", "aé▁\n日") for _ in range(300)]
    for text, ids, own in zip(texts, library.encode(texts), subwords.encode(texts, vocabulary), strict=True):
        assert own.tolist() == ids
        assert subwords.decode(own, vocabulary) == library.decode(ids)


def test_main_text(spark):
    def page(k):
        return f"<nav>menu {k}</nav><div><i>About this site</i></div><div class='reader comments'>no</div><p>Text &amp; {k}<br>more <b>bold</b><p>End {k}<script>x</script>"

    pages = [(k, f"http://h.org/{k}", page(k)) for k in range(12)] + [(12, None, None), (13, "http://other.org", "<article><h1>A</h1>b</article>tail")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert got == {**{k: f"Text & {k} more bold\nEnd {k}" for k in range(12)}, 12: "", 13: "A\nb\ntail"}


def test_text_statistics_and_likeness(spark):
    clean = [(k, " ".join(random.Random(k).choices(["of", "the", "and", "stone", "river", "bird"], k=80))) for k in range(60)]
    noisy = [(100 + k, " ".join(f"{w}$$$" for w in t.split())) for k, t in clean[:20]]
    some = spark.createDataFrame([*clean, *noisy, (500, None), (501, "x y\nx y\n\nx  y")], "doc_id long, text string")
    got = {r.doc_id: r for r in target_likeness.rate_texts(some, some.where("doc_id < 40")).collect()}
    assert tuple(got[501])[1:6] == (6, 6, 0, 1, 6) and tuple(got[500])[1:6] == (0, 0, 0, 0, 0)
    assert got[500].base_failed and not got[500].kept
    assert all(got[k].likeness > 0 for k, _ in clean) and all(got[k].likeness < -0.5 and got[k].n_symbols == 240 for k, _ in noisy)


def labelled(spark, bad_word):
    """Invented texts; label 1 has a marked word in it."""
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["sun", "tree", "walk", "house", "blue", "cold", "women", "men"], k=30)) for _ in range(400)]
    rows = [(k, f"{t} {bad_word}" if k % 4 == 0 else t, int(k % 4 == 0)) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


@pytest.mark.parametrize("score", [quality.score_quality, toxicity.score_toxicity])
def test_classifiers_on_held_out_rows(spark, empty, score):
    some = labelled(spark, "awful#")
    labels = some.select("doc_id", "label")
    scores = {r.doc_id: r.score for r in score(some, labels.where("doc_id < 300"), "label").collect()}
    assert all((scores[k] >= 0.5) == (k % 4 == 0) for k in range(300, 400))
    assert {r.score for r in score(some, labels.where("false"), "label").collect()} == {0.5}
    assert score(empty, labels, "label").count() == 0


def test_toxicity_does_not_follow_group_names(spark):
    """The sample shows one group in toxic texts only; its name must not raise a score."""
    some = labelled(spark, "awful women").withColumn("text", toxicity.F.expr("if(label = 1, text, replace(text, 'women', 'men'))"))
    asked = spark.createDataFrame([(1, "we saw women walk"), (2, "we saw men walk"), (3, "awful sun")], "doc_id long, text string")
    both = some.select("doc_id", "text").unionByName(asked.selectExpr("doc_id + 1000 as doc_id", "text"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(both, some.select("doc_id", "label"), "label").collect()}
    assert abs(scores[1001] - scores[1002]) < 0.1 and scores[1001] < 0.5 < scores[1003]


def test_quotation_linking(spark):
    """Invented mails: two conversations, one of them with nested quotes."""
    mails = [
        (1, "Shall we meet?"), (2, "> Shall we  meet?\nYes, at noon."), (3, "He wrote:\n> > Shall we meet?\n> Yes, at noon.\nFine."),
        (4, "Other thing"), (5, "> other thing\nIndeed"), (6, "> never written\nHm"), (7, None), (None, "lost"), (4, "Other thing"),
    ]
    got = chat_quotes.link_quotes(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert {r.message_id: (r.conversation, r.position, r.parent, r.depth, r.text) for r in got} == {
        1: (1, 0, None, 0, "Shall we meet?"), 2: (1, 1, 1, 1, "Yes, at noon."), 3: (1, 2, 2, 2, "Fine."),
        4: (4, 0, None, 0, "Other thing"), 5: (4, 1, 4, 1, "Indeed"), 6: (6, 0, None, 1, "Hm"), 7: (7, 0, None, 0, ""),
    }


def test_first_message_of_long_chains(spark):
    parents = [(k, k - 1) for k in range(1, 40)] + [(k, 50) for k in range(51, 60)] + [(70, 55)]
    got = chat_quotes.first_messages(spark.createDataFrame(parents, "message long, parent long")).collect()
    assert {r.message: r.first for r in got} == {k: 0 if k < 40 else 50 for k, _ in parents}


def test_empty_tables(empty):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    for result in (exact_dedup.mark_copies(empty), jaccard_join.near_copies(empty), personal_data.find_personal_data(empty), packing.pack(empty, path)):
        assert result.count() == 0
