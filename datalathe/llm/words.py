"""Words, word hashes and shingle hashes of whole texts.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D;
only A-Z is lower-cased, so every other character compares exactly.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
WORD = r"[^\x20\x09-\x0D]+"
WORD_GAP = r"[\x20\x09-\x0D]+"

_ODD = np.random.default_rng(11).integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def words(text: str | None) -> list[bytes]:
    """The words of ``text`` in order, A-Z lower-cased; none for NULL."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles of ``text``.

    A text of one to four words is one shingle, the whole sequence; a text
    without words has none.
    """
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words(text)), np.uint64)
    if not len(hashes):
        return hashes
    if len(hashes) < SHINGLE_WORDS:
        return mix((hashes * _ODD[:len(hashes)]).sum(keepdims=True) + np.uint64(len(hashes)))
    n = len(hashes) - SHINGLE_WORDS + 1
    total = np.zeros(n, np.uint64)
    for i, odd in enumerate(_ODD):
        total += hashes[i:i + n] * odd
    return np.unique(mix(total))
