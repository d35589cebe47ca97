"""64-bit word and n-gram hashes that are deterministic across machines."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return one hash per word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram of ``length`` words."""
    n_grams = max(len(hashes) - length + 1, 0)
    gram_hashes = hashes[:n_grams].copy()
    for offset in range(1, length):
        gram_hashes *= MULTIPLIER
        gram_hashes ^= gram_hashes >> HALF
        gram_hashes += hashes[offset : offset + n_grams]
    return gram_hashes
