"""Shingling, MinHash signatures, and a Bayesian filter that prunes candidate pairs by comparing sketches incrementally.

The filter is BayesLSH-Lite (Satuluri and Parthasarathy 2012, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search").
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from cnvlake.llm.arrays import lengths_to_offsets, from_lists, concat_ranges
from cnvlake.llm.words import hash_words, span_hashes

BAND_VALUES = 5
SKETCH_VALUES = 128
_VALUES_PER_CHUNK = 32
# Sketches store each MinHash value modulo this prime to fit in one byte. The posterior accounts for the collisions.
_SKETCH_MODULUS = 251
_GRID_POINTS = 2000


@dataclass(frozen=True)
class Similarity:
    """Similarity criterion: two texts match if their shingle sets have a Jaccard index of at least `threshold`.

    Each shingle spans `shingle_words` words. `tolerance` bounds the probability that a pair at the threshold
    shares no LSH bucket. It is also the posterior probability of similarity below which a pair is pruned
    without exact verification.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6

    def __post_init__(self):
        if not (
            0.3 <= self.threshold < 1
            and 0 < self.tolerance < 0.5
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "Expected 0.3 <= threshold < 1, 0 < tolerance < 0.5 and shingle_words >= 1"
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.tolerance) / math.log1p(-(self.threshold**BAND_VALUES))
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as flat values and offsets.

        A text with at least one word but fewer than `shingle_words` produces a single shingle.
        """
        words = hash_words(texts)
        word_counts = np.diff(words.bounds)
        shingle_sizes = np.minimum(word_counts, self.shingle_words)
        counts = np.where(word_counts > 0, word_counts - shingle_sizes + 1, 0)
        hashes = span_hashes(
            words.hashes,
            concat_ranges(words.bounds[:-1], counts),
            shingle_sizes.repeat(counts),
        ).view(np.int64)
        offsets = lengths_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        return hashes[is_first], lengths_to_offsets(is_first)[offsets]

    def summaries(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's LSH bucket per band and its sketch.

        Buckets and sketches use disjoint MinHash values, which keeps the Bayesian filter unbiased.
        """
        signatures = _minhash(
            shingles, offsets, SKETCH_VALUES + self.bands * BAND_VALUES
        )
        banded = signatures[SKETCH_VALUES:].reshape(self.bands, BAND_VALUES, -1)
        buckets = (
            banded * _random_odd_numbers((self.bands, BAND_VALUES, 1), np.uint64)
        ).sum(axis=1)
        return (
            buckets.view(np.int64).T,
            (signatures[:SKETCH_VALUES] % _SKETCH_MODULUS).astype(np.uint8).T,
        )

    def posterior(self, n_compared: int) -> np.ndarray:
        """Return the probability of similarity for each match count from 0 to `n_compared`, given a uniform prior."""
        jaccard = (np.arange(_GRID_POINTS) + 0.5) / _GRID_POINTS
        match_prob = jaccard + (1 - jaccard) / _SKETCH_MODULUS
        matches = np.arange(n_compared + 1)[:, None]
        log_likelihood = matches * np.log(match_prob) + (
            n_compared - matches
        ) * np.log1p(-match_prob)
        likelihood = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        return likelihood[:, int(self.threshold * _GRID_POINTS) :].sum(
            axis=1
        ) / likelihood.sum(axis=1)

    @cached_property
    def _fewest_matches(self) -> dict[int, int]:
        chunk_ends = range(_VALUES_PER_CHUNK, SKETCH_VALUES + 1, _VALUES_PER_CHUNK)
        return {
            n_compared: int(np.argmax(self.posterior(n_compared) >= self.tolerance))
            for n_compared in chunk_ends
        }

    def plausible(
        self, sketches: np.ndarray, query_idx: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the `candidates` whose posterior against `query_idx` meets the tolerance after every chunk."""
        matches = np.zeros(len(candidates), np.int64)
        for n_compared, min_matches in self._fewest_matches.items():
            chunk = slice(n_compared - _VALUES_PER_CHUNK, n_compared)
            matches += (sketches[candidates, chunk] == sketches[query_idx, chunk]).sum(
                axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(candidates):
                break
        return candidates

    def is_reached(
        self, overlap: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        return (
            overlap * self.ratio.denominator
            >= (size + other_sizes - overlap) * self.ratio.numerator
        )


def bitsets(sets: pa.ChunkedArray) -> np.ndarray:
    """Encode each set as a bitset over values shared by multiple sets, so AND plus popcount gives intersection size."""
    values, offsets = from_lists(sets)
    _, value_idx, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts[value_idx] > 1
    row = np.repeat(np.arange(len(sets)), np.diff(offsets))[is_shared]
    column = lengths_to_offsets(counts > 1)[value_idx[is_shared]]
    bits = np.zeros((len(sets), np.count_nonzero(counts > 1) // 64 + 1), np.uint64)
    np.add.at(
        bits.ravel(),
        row * bits.shape[1] + column // 64,
        np.uint64(1) << (column % 64).astype(np.uint64),
    )
    return bits


def _minhash(
    shingles: np.ndarray, offsets: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Compute each set's MinHash signature from `n_permutations` permutations of 32-bit integers. Empty sets get 0."""
    elements = shingles.astype(np.uint32)
    permuted = np.empty(len(shingles), np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((n_permutations, len(offsets) - 1), np.uint32)
    for row, multiplier in zip(
        signatures, _random_odd_numbers((n_permutations,), np.uint32)
    ):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(elements, multiplier, out=permuted), offsets[non_empty]
        )
    return signatures


def _random_odd_numbers(shape: tuple[int, ...], dtype: type) -> np.ndarray:
    return np.random.default_rng(len(shape)).integers(
        np.iinfo(dtype).max, size=shape, dtype=dtype
    ) | dtype(1)
