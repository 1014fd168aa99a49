"""Words, word hashes and word shingles of whole texts, for use inside Spark tasks.

A word is a run of characters other than the six ASCII white-space characters.
Hashes are 64 bits wide and the same in every process and on every machine.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: The same words as a regular expression for Spark's own string functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None, lower: bool = True) -> np.ndarray:
    """One hash per word, in order. ``lower`` folds A-Z only, as bytes do."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = (data.lower() if lower else data).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` consecutive words; empty if there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = total * _ODD[0] + mix(words[k:k + n] + _ODD[1 + k % 4])
    return mix(total)


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """The sorted distinct hashes of a text's ``width``-word shingles.

    A text with fewer words has one shingle, its whole sequence of words; a
    text without words has none.
    """
    words = word_hashes(text)
    return np.unique(window_hashes(words, min(width, max(1, len(words)))))
