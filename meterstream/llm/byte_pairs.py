"""Byte-level BPE ids of whole texts, from a vocabulary file of the tokenizers library."""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before it merges bytes.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: The byte that each letter of a token stands for: bytes that print are themselves, the others follow from 256 on.
BYTE_LETTERS = {chr(byte): byte for byte in _SHOWN} | {chr(256 + k): byte for k, byte in enumerate(byte for byte in range(256) if byte not in _SHOWN)}
#: Runs of white space that are too long for the regular expressions of tiktoken.
_LONG_BLANK = re.compile(r"\s{5000}")


class ByteVocabulary:
    """The tokens of a byte-level BPE file and their bytes.

    Texts are encoded by tiktoken, which gives the same ids as the tokenizers
    library several times faster, as long as tokens are numbered in the order
    of their merges. Other files are refused.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.special = {token["content"]: token["id"] for token in content["added_tokens"] if token["special"]}
        ranks = {bytes(BYTE_LETTERS[c] for c in token): k for token, k in content["model"]["vocab"].items() if token not in self.special}
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in content["model"]["merges"]]
        if [content["model"]["vocab"][left + right] for left, right in merges] != list(range(256, 256 + len(merges))):
            raise ValueError("the tokens of this file are not numbered in the order of their merges")
        self.fast = Encoding("bytes", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * self.tokenizer.get_vocab_size()
        for token, k in ranks.items():
            self.tokens[k] = token
        self._marks = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")

    def plain(self, text: str) -> list[int]:
        """Ids of a text in which the names of special tokens are ordinary text."""
        if len(text) >= 5000 and _LONG_BLANK.search(text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def marked(self, text: str) -> list[int]:
        """Ids of a text in which the name of a special token stands for that token."""
        ids, at = [], 0
        for mark in self._marks.finditer(text):
            ids += [*self.plain(text[at : mark.start()]), self.special[mark[0]]]
            at = mark.end()
        return ids + self.plain(text[at:]) if at else self.plain(text)


byte_vocabulary = cache(ByteVocabulary)


def as_ids(ids: list[int]) -> np.ndarray:
    """Ids as little-endian 32-bit integers."""
    return np.array(ids, "<u4")
