"""Parity sketches of shingle sets: the per-text and per-tile steps of the Jaccard similarity join.

Each shingle hash is XORed into one bucket of a sketch. Shingles shared by two sets cancel out, so
the number of differing buckets is at most the size of the sets' symmetric difference. Sketches
come in two resolutions. Block sketches use 64 bits per bucket, which makes blocks selective enough
to serve as join keys. Bit sketches use one bit per bucket, so they are cheap to compare in full.
"""

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from worthline.llm.hashing import ngram_hashes, word_hashes

SKETCH_TYPE = (
    "n_shingles long, bands array<struct<band int, must_match int, blocks array<long>>>"
)

MIN_BLOCKS = 64
# Blocks per allowed difference. The surplus lets the join skip a text's most frequent blocks.
BLOCKS_PER_DIFFERENCE = 4 / 3
BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and similarity threshold for near-duplicate detection.

    Two texts match if their shingle sets have a Jaccard similarity of at least ``percent``.
    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    consecutive words; a shorter text is a single shingle, and a text without words has none.
    """

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words at least 1."
            )

    def max_difference(self, size, other_size):
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the set of word shingles in ``text``."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of ``text``."""
        words = word_hashes(text.lower().split())
        if not len(words):
            return words
        hashes = np.sort(ngram_hashes(words, min(self.shingle_words, len(words))))
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def block_sketches(
    text: bytes, similarity: SimilarityConfig
) -> tuple[int, list[tuple]]:
    """Return a text's shingle count and its sketch for each size band that could hold a match.

    Band ``b`` covers pairs whose smaller set has more than ``2**(b-1)`` and at most ``2**b``
    shingles. Any matching text shares at least ``must_match`` of a sketch's non-empty ``blocks``.
    """
    hashes = similarity.shingle_hashes(text)
    size = len(hashes)
    if not size:
        return 0, []
    min_match_size = -(-size * similarity.percent // 100)
    bands = range((min_match_size - 1).bit_length(), (size - 1).bit_length() + 1)
    return size, [_band_sketch(hashes, band, similarity) for band in bands]


def _band_sketch(hashes: np.ndarray, band: int, similarity: SimilarityConfig) -> tuple:
    size, upper_bound = len(hashes), 1 << band
    max_band_diff = similarity.max_difference(
        upper_bound, upper_bound * 100 // similarity.percent
    )
    sketch = np.zeros(
        max(MIN_BLOCKS, int(BLOCKS_PER_DIFFERENCE * max_band_diff)), np.uint64
    )
    np.bitwise_xor.at(sketch, (hashes % np.uint64(len(sketch))).astype(np.intp), hashes)

    blocks = sketch[sketch != 0]
    max_match_size = (
        size * 100 // similarity.percent if size <= upper_bound else upper_bound
    )
    must_match = len(blocks) - similarity.max_difference(size, max_match_size)
    if must_match < 1:
        # The sketch is so sparse that a matching pair might share only empty blocks. Both texts
        # then take this branch, so they can join on the empty block.
        blocks = np.append(blocks, np.uint64(0))
        must_match = 1
    return band, must_match, (blocks + np.uint64(band)).view(np.int64)


class Tile:
    """A bounded batch of texts for pairwise comparison. Each text must have at least one word.

    Pairs are prefiltered by the Hamming distance of their bit sketches, and only the remaining
    candidates are verified against their exact shingle sets.
    """

    def __init__(self, texts: Sequence[bytes], similarity: SimilarityConfig):
        text_hashes = [similarity.shingle_hashes(text) for text in texts]
        self._similarity = similarity
        self._sizes = np.array([len(hashes) for hashes in text_hashes])
        n_bits = 64 * (BITS_PER_SHINGLE * int(self._sizes.max()) // 64 + 1)
        self._sketches = np.stack(
            [_bit_sketch(hashes, n_bits) for hashes in text_hashes]
        )
        self._shingles = functools.cache(
            lambda index: similarity.shingles(texts[index])
        )

    def links(self, labels: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield (smaller label, larger label, Jaccard similarity) for each matching pair.

        Pairs with the same label are skipped. The caller may update ``labels`` during iteration.
        """
        for i in range(len(labels) - 1):
            candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            distances = np.bitwise_count(
                self._sketches[candidates] ^ self._sketches[i]
            ).sum(axis=1)
            max_distances = self._similarity.max_difference(
                self._sizes[i], self._sizes[candidates]
            )
            for j in candidates[distances <= max_distances]:
                if labels[i] != labels[j]:
                    left = self._shingles(i)
                    right = self._shingles(int(j))
                    intersection_size = len(left & right)
                    union_size = len(left) + len(right) - intersection_size
                    if 100 * intersection_size >= self._similarity.percent * union_size:
                        yield *sorted(
                            labels[[i, j]].tolist()
                        ), intersection_size / union_size

    def merged(self, labels: np.ndarray) -> np.ndarray:
        """Return the smallest label in each text's connected component.

        Two texts are connected if they match or share a label.
        """
        labels = labels.copy()
        for min_label, max_label, _ in self.links(labels):
            labels[labels == max_label] = min_label
        return labels


def _bit_sketch(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    counts = np.bincount((hashes % np.uint64(n_bits)).astype(np.intp), minlength=n_bits)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.uint64)
