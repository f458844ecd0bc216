"""Words and word n-grams as 64-bit hashes. A word is a run of non-whitespace characters."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cnvlake.llm.arrays import lengths_to_offsets, from_binaries

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.PCG64(0).random_raw(256)


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts: those of text `i` are `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    def by_text(self) -> list[np.ndarray]:
        return np.split(self.hashes, self.bounds[1:-1])


class EncodedWords(NamedTuple):
    """Dictionary-encoded words, as indices into `lowered`: those of text `i` are `words[bounds[i]:bounds[i + 1]]`."""

    lowered: pa.Array
    words: np.ndarray
    bounds: np.ndarray

    def hashed(self) -> HashedWords:
        return HashedWords(hash_strings(self.lowered)[self.words], self.bounds)


def split_words(texts: pa.Array) -> EncodedWords:
    fields = pc.utf8_split_whitespace(texts)
    encoded = fields.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
    offsets = lengths_to_offsets(is_word)[fields.offsets.to_numpy()]
    return EncodedWords(pc.utf8_lower(encoded.dictionary), indices[is_word], offsets)


def hash_words(texts: pa.Array) -> HashedWords:
    """Hash every word of the texts case-insensitively. Each distinct spelling is hashed only once."""
    return split_words(texts).hashed()


def hash_strings(strings: pa.Array) -> np.ndarray:
    content, offsets = from_binaries(strings)
    return span_hashes(_BYTE_CODES[content], offsets[:-1], np.diff(offsets))


def span_hashes(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a polynomial hash of each span of `codes`. Prefix sums make the cost independent of span length."""
    prefix_sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes)), out=prefix_sums[1:])
    hashes = (prefix_sums[starts + lengths] - prefix_sums[starts]) * _powers(
        _INVERSE_BASE, len(prefix_sums)
    )[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(_BASE)
    return hashes ^ hashes >> np.uint64(32)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
