"""Executor-side word shingling: MinHash half-keys, parity sketches and exact Jaccard comparison."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from acequia.llm.batches import (
    Words,
    distinct,
    ngram_hashes,
    sizes_to_offsets,
    mix_hashes,
)

SKETCH_BITS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate threshold and the MinHash LSH parameters used to find candidate pairs.

    Texts are ASCII-lowercased and split into words on ASCII whitespace. A text's shingle set contains its
    distinct n-grams of `shingle_words` words, or a single shingle of all its words if it has fewer. Two texts
    are near-duplicates if the Jaccard similarity of their shingle sets is at least `percent` percent.

    Each text gets `half_keys` hashes of `hashes_per_half` minhashes each, and every pair of them keys an LSH table.
    By default, 112 minhashes give 378 tables of 8 minhashes, with a 1 in 125,000 false negative rate at 80% similarity.
    """

    shingle_words: int = 5
    percent: int = 80
    half_keys: int = 28
    hashes_per_half: int = 4

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity match on fewer than two half-keys."""
        match_prob = similarity**self.hashes_per_half
        return (1 - match_prob) ** (self.half_keys - 1) * (
            1 + (self.half_keys - 1) * match_prob
        )

    def links(self, left: bytes, right: bytes) -> bool:
        """Check whether two UTF-8 texts are near-duplicates by the exact Jaccard similarity of unhashed shingles."""
        left_set = self._full_set(left)
        right_set = self._full_set(right)
        num_shared = len(left_set & right_set)
        return num_shared > 0 and 100 * num_shared >= self.percent * (
            len(left_set) + len(right_set) - num_shared
        )

    def signatures(self, texts: pa.Array) -> list:
        """Return each text's shingle count and half-keys. Half-keys at different indices never match."""
        shingle_sets = self._hashed_sets(texts)
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        shingles = np.concatenate(shingle_sets).astype(np.uint32)
        seeds = mix_hashes(
            np.arange(1, self.half_keys * self.hashes_per_half + 1, dtype=np.uint64)
        )
        half_keys = np.zeros((len(texts), self.half_keys), np.uint64)
        for key_idx, key_seeds in enumerate(seeds.reshape(self.half_keys, -1)):
            half_key = np.full(len(starts), key_seeds[0])
            for mask, factor in key_seeds.view(np.uint32).reshape(-1, 2):
                half_key = mix_hashes(
                    half_key
                    + np.minimum.reduceat((shingles ^ mask) * (factor | 1), starts)
                )
            half_keys[sizes > 0, key_idx] = half_key
        return [sizes, list(half_keys.view(np.int64))]

    def sketches(self, texts: pa.Array) -> list:
        """Return a sketch for each text: the parity of its shingle count in each of `SKETCH_BITS` hash buckets.

        Shared shingles cancel out, so the Hamming distance between two sketches is a lower bound on the
        size of the symmetric difference of their shingle sets.
        """
        buckets = (
            (hashes % SKETCH_BITS).astype(np.intp)
            for hashes in self._hashed_sets(texts)
        )
        return [
            [
                np.packbits(np.bincount(bucket, minlength=SKETCH_BITS) & 1).view(
                    np.int64
                )
                for bucket in buckets
            ]
        ]

    def _full_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        # Zero-pad short, non-empty texts to the length of one shingle.
        padding = np.where(
            words.counts > 0, np.maximum(self.shingle_words - words.counts, 0), 0
        )
        hashes = np.insert(
            words.hashes(), np.repeat(np.cumsum(words.counts), padding), 0
        )
        text_idx = np.repeat(np.arange(len(texts)), words.counts + padding)
        shingles, text_idx = ngram_hashes(hashes, text_idx, range(self.shingle_words))
        return [
            distinct(text_shingles)
            for text_shingles in np.split(
                shingles, np.searchsorted(text_idx, np.arange(1, len(texts)))
            )
        ]
