"""Words as 64-bit hashes, for operators that compare word sequences."""

from __future__ import annotations

import hashlib

import numpy as np

#: Words that a task remembers; it starts afresh beyond that.
REMEMBERED = 400_000


class WordHashes(dict):
    """Hash of each word (bytes), worked out when it is first seen."""

    def __missing__(self, word: bytes) -> int:
        value = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(text: str | None) -> list[bytes]:
    """Runs of characters other than space and U+0009 to U+000D, in UTF-8."""
    return (text or "").encode("utf-8", "replace").split()


def mix(keys: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser (xor-shift and multiply)."""
    h = keys
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        h = (h ^ (h >> np.uint64(30))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; empty if there are fewer."""
    runs = len(words) - size + 1
    if runs <= 0:
        return np.zeros(0, np.uint64)
    h = np.zeros(runs, np.uint64)
    for i in range(size):
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + words[i : i + runs])
    return h
