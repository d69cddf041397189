"""Tokenising whole texts with a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
import re

import numpy as np

#: The split pattern of byte-level BPE vocabularies of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: From so many blanks in a row on, the split pattern can exhaust the fast encoder's memory.
LONG_BLANKS = 100_000


def byte_characters() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes with: printable
    Latin-1 characters stand for themselves, the other bytes, in order, for the
    characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WholeTextTokenizer:
    """Ids of whole texts by a ``tokenizers`` JSON file, without special tokens
    added, as that library gives them.  The file's vocabulary runs in the faster
    ``tiktoken``."""

    _open: dict[str, WholeTextTokenizer] = {}

    def __init__(self, path: str) -> None:
        from tiktoken import Encoding

        self._path = path
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_byte = byte_characters()
        ranks = {bytes(map(to_byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in self._special}
        self._encoding = Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self._special)
        self.byte_lengths = np.zeros(max(*ranks.values(), *self._special.values()) + 1, np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in self._special.items())]:
            self.byte_lengths[i] = len(token)

    @classmethod
    def of(cls, path: str) -> WholeTextTokenizer:
        """One tokenizer per file and worker process."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids as unsigned 32-bit numbers; null and empty texts have none."""
        if not text:
            return np.zeros(0, "<u4")
        if len(text) >= LONG_BLANKS and re.search(r"\s{%d}" % LONG_BLANKS, text):
            from tokenizers import Tokenizer

            return np.array(Tokenizer.from_file(self._path).encode(text, add_special_tokens=False).ids, "<u4")
        if any(s in text for s in self._special):
            return np.array(self._encoding.encode(text, allowed_special="all"), "<u4")
        return np.array(self._encoding.encode_ordinary(text), "<u4")


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or the default one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
