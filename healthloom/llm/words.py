"""Words of texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

from healthloom.llm.perfect_hash import mixed
from healthloom.llm.pieces import kept_by_worker

MAX_WORDS = 1_000_000
MAX_WORD_BYTES = 64


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        found = xxhash.xxh64_intdigest(word)
        if len(word) <= MAX_WORD_BYTES:
            self[word] = found
        return found


def word_hashes(text: bytes, fold_case: bool = True) -> np.ndarray:
    """Hashes of a UTF-8 text's words: what stands between white space of ASCII, A to Z lower-cased if asked."""
    words = (text.lower() if fold_case else text).split()
    return np.fromiter(map(kept_by_worker("words", _Hashes).__getitem__, words), np.uint64, len(words))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """The distinct runs of ``width`` words, sorted, as hashes; fewer words form one run."""
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        runs = mixed(runs + words[i:len(words) - width + 1 + i])
    return np.unique(runs)
