"""Ids of words for a BPE with word ends, which drops white space and so encodes each word alone."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable

from tiktoken import Encoding
from tokenizers import Tokenizer

from meterstream.llm.byte_pairs import BYTE_LETTERS

#: How such a tokenizer splits lower-case text before it merges bytes.
SPLITS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_ASCII_SPLITS = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")
#: Stands for the end of a word; no text has this byte in UTF-8.
_END = b"\xff"


def _merge(content: dict) -> Callable[[bytes], list[int]] | None:
    """Encodes one split of a lower-case ASCII word, if the file describes a tokenizer of this kind."""
    model, vocabulary = content["model"], content["model"]["vocab"]
    splits = [part.get("pattern", {}).get("Regex") for part in (content["pre_tokenizer"] or {}).get("pretokenizers", [])]
    changes = [part["type"] for part in (content["normalizer"] or {}).get("normalizers", [])]
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model.get("merges", [])]
    if splits[:1] != [SPLITS] or changes != ["NFC", "Replace", "Lowercase"] or model.get("end_of_word_suffix") != "</w>":
        return None
    if [vocabulary[left + right] for left, right in pairs] != list(range(512, 512 + len(pairs))):
        return None  # tiktoken needs tokens in the order of their merges
    special = {token["content"] for token in content["added_tokens"]}
    ranks = {}
    for token, k in vocabulary.items():
        if token not in special:
            ended = token.endswith("</w>")
            ranks[bytes(BYTE_LETTERS[c] for c in token.removesuffix("</w>")) + _END * ended] = k
    return Encoding("words", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={})._encode_single_piece


class WordIds(dict):
    """Ids of each word, as little-endian integers of type ``kind``; a word is encoded when it is first asked for."""

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.kind, self.code = ("<u2", "H") if self.tokenizer.get_vocab_size() <= 1 << 16 else ("<u4", "I")
        with open(path, encoding="utf-8") as file:
            self.merge = _merge(json.load(file))

    def __missing__(self, word: bytes) -> bytes:
        if self.merge and word.isascii() and b"<|" not in word:  # the name of a special token may be in the others
            lower = word.lower()
            ids = [k for part in ([lower] if lower.isalpha() else _ASCII_SPLITS.findall(lower)) for k in self.merge(part + _END)]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        found = self[word] = array(self.code, ids).tobytes()
        return found
