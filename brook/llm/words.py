"""Words of a text as 64-bit ids, and runs of words as single numbers."""

from __future__ import annotations

import re

import numpy as np
import xxhash

WORD = re.compile(r"\w+")
#: Words whose id a worker remembers, some 30 megabytes; the ids of others, and of
#: longer ones, are computed anew.
REMEMBERED_WORDS = 150_000
REMEMBERED_LETTERS = 40
STEP = np.uint64(0x9E3779B97F4A7C15)


class WordIds(dict):
    """Ids that depend on the word alone, alike in every process."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
        if len(self) < REMEMBERED_WORDS and len(word) <= REMEMBERED_LETTERS:
            self[word] = value
        return value


_IDS = WordIds()


def word_ids(text: str) -> np.ndarray:
    """Ids of the words in order, letter case aside."""
    words = WORD.findall(text.lower())
    return np.fromiter(map(_IDS.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that any of them serve as a hash."""
    values = (values ^ values >> np.uint64(32)) * STEP
    return values ^ values >> np.uint64(29)


def shingles(text: str, length: int) -> np.ndarray:
    """One number for each run of `length` words, in order; a shorter text is
    a single run, and a text without words has none."""
    ids = word_ids(text)
    length = min(length, ids.size)
    if not length:
        return ids
    runs = np.zeros(ids.size - length + 1, np.uint64)
    for i in range(length):
        runs = runs * STEP + ids[i:ids.size - length + 1 + i]
    return mixed(runs)
