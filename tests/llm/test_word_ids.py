"""Ids of single words against the tokenizers library."""

import os
import random

import numpy as np
from meterstream.llm import packing
from tokenizers import Tokenizer

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_ids_of_texts():
    rng = random.Random(12)
    parts = ["Hello", "don't", "WE'LL", "x'S", "12,345.67", "a_b-c", "É", "ÀÉ", "ß", "İ", "語", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "\x1c", "\x85", " ", " ", "\n", "...!?", "''s", "𝟙", "é"]
    texts = ["".join(rng.choices([*parts, " ", " "], k=rng.randint(0, 30))) for _ in range(5000)]
    texts += ["".join(chr(rng.randrange(128)) for _ in range(40)) for _ in range(5000)]
    tokenizer = Tokenizer.from_file(PATH)
    want = [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert [np.frombuffer(found, "<u2").tolist() for found in packing._encode(texts, PATH)] == want
