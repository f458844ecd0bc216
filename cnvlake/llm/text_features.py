"""Document-level classifier features: text shape statistics and lexicon term densities.

A term is a word or a stem (a short prefix of a longer word). Stems pool the counts of related words
that are individually too rare to learn from a small labelled set.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cnvlake.llm.arrays import from_binaries
from cnvlake.llm.words import EncodedWords, HashedWords, hash_strings, split_words

STEM_LENGTHS = range(4, 8)
# Term counts are normalized per this many words, so a single occurrence cannot dominate a long text's score.
PASSAGE_WORDS = 200
# Floor on the word count, to avoid inflated term densities in very short texts.
_MIN_WORDS = 50
# Cap and scale for a lexicon's summed densities. Scaling makes the sum incur a smaller regularization
# penalty than individual terms, so rare terms borrow strength from the rest of their lexicon.
_POOL_LIMIT, _POOL_SCALE = 2.0, 3.0

# Lowercase letters and non-ASCII bytes, uppercase letters, digits, prose punctuation, whitespace and newlines.
_BYTE_CLASSES = (
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
    b".,;:?'\"()-",
    b" \t\r",
    b"\n",
)
_CLASS_OF_BYTE = np.array(
    [
        next(
            (n for n, members in enumerate(_BYTE_CLASSES) if byte in members),
            len(_BYTE_CLASSES),
        )
        for byte in range(256)
    ]
)
NUM_SHAPE_FEATURES = len(_BYTE_CLASSES) + 1 + 6


class TermCounts(NamedTuple):
    """Sparse document-term counts: `uses` per (`text`, `term`) pair, where `term` indexes the sorted `hashes`."""

    hashes: np.ndarray
    text: np.ndarray
    term: np.ndarray
    uses: np.ndarray


def extract_features(column: pa.Array, lexicons: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row per text: shape features, followed by each lexicon's per-term and pooled densities.

    A row is all zeros if and only if its text has no words.
    """
    encoded_words = split_words(column)
    vocabulary = np.unique(np.concatenate(lexicons))
    counts = count_terms(encoded_words, vocabulary)
    passage_counts = (
        np.maximum(np.diff(encoded_words.bounds), _MIN_WORDS) / PASSAGE_WORDS
    )
    densities = np.zeros((len(column), len(vocabulary)))
    densities[counts.text, counts.term] = np.sqrt(
        counts.uses / passage_counts[counts.text]
    )
    feature_blocks = [_extract_shape_features(column, encoded_words.hashed())]
    for lexicon in lexicons:
        lexicon_densities = densities[:, vocabulary.searchsorted(lexicon)]
        feature_blocks += [
            lexicon_densities,
            _POOL_SCALE
            * np.minimum(lexicon_densities.sum(axis=1, keepdims=True), _POOL_LIMIT),
        ]
    return np.hstack(feature_blocks)


def feature_lexicon_indices(lexicons: Sequence[np.ndarray]) -> np.ndarray:
    """Return the lexicon index of each `extract_features` column, or -1 for shape features."""
    return np.repeat(
        np.arange(-1, len(lexicons)),
        [NUM_SHAPE_FEATURES, *(len(lexicon) + 1 for lexicon in lexicons)],
    )


def count_terms(
    encoded_words: EncodedWords, vocabulary: np.ndarray | None = None
) -> TermCounts:
    """Count terms per text, restricted to the sorted term hashes in `vocabulary` if provided."""
    lengths = pc.utf8_length(encoded_words.lowered).to_numpy()
    forms = [
        encoded_words.lowered,
        *(
            pc.utf8_slice_codeunits(encoded_words.lowered, 0, size)
            for size in STEM_LENGTHS
        ),
    ]
    term_hashes = np.array([hash_strings(form).view(np.int64) for form in forms])
    is_counted = np.array([lengths > size for size in (0, *STEM_LENGTHS)])
    if vocabulary is None:
        vocabulary = np.sort(pc.unique(term_hashes[is_counted]))
    else:
        is_counted &= np.reshape(
            pc.is_in(term_hashes.ravel(), pa.array(vocabulary)), term_hashes.shape
        )
    word_to_text = np.repeat(
        np.arange(len(encoded_words.bounds) - 1), np.diff(encoded_words.bounds)
    )
    form, word_indices = np.nonzero(is_counted[:, encoded_words.words])
    term_indices = vocabulary.searchsorted(term_hashes)[
        form, encoded_words.words[word_indices]
    ]
    pair_keys, counts = np.unique(
        word_to_text[word_indices] * len(vocabulary) + term_indices, return_counts=True
    )
    return TermCounts(vocabulary, *np.divmod(pair_keys, len(vocabulary)), counts)


def _extract_shape_features(column: pa.Array, hashed_words: HashedWords) -> np.ndarray:
    """Compute language-independent features for each text: byte class frequencies (including a class for
    all other symbols), repetition ratios, word count and average word length.
    """
    content, offsets = from_binaries(column)
    features = np.zeros((len(column), NUM_SHAPE_FEATURES))
    for row, text, words in zip(
        features, np.split(content, offsets[1:-1]), hashed_words.by_text()
    ):
        if len(words):
            _, counts = np.unique(words, return_counts=True)
            trigrams = np.sort(
                words[:-2] + np.uint64(3) * words[1:-1] + np.uint64(7) * words[2:]
            )
            class_frequencies = np.bincount(
                _CLASS_OF_BYTE, np.bincount(text, minlength=256)
            ) / len(text)
            repetition_counts = np.array(
                [
                    len(counts),
                    counts.max(),
                    np.count_nonzero(trigrams[1:] == trigrams[:-1]),
                ]
            )
            length_features = (
                np.log(len(words)),
                len(words) ** -0.5,
                np.log(len(text) / len(words)),
            )
            row[:] = (
                *np.sqrt(class_frequencies),
                *repetition_counts / len(words),
                *length_features,
            )
    return features
