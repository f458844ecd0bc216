"""Broadcast tokenizer files to the executors, and cache token ids to avoid re-encoding repeated words."""

import os
from collections.abc import Callable, Sequence
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from cnvlake.llm.arrays import from_lists

MAX_FILE_BYTES = 64 << 20
CACHE_BYTES = 32 << 20
# The cache is scanned once per chunk of text, so larger chunks than usual amortise the cost.
CACHE_CHUNK_BYTES = 4 << 20

# A worker retains a broadcast across tasks until another job needs the worker. The tokenizer is evicted with it.
_TOKENIZER_CACHE: WeakKeyDictionary[Broadcast, object] = WeakKeyDictionary()


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class BroadcastTokenizer[Tokenizer]:
    """A vocabulary file that is broadcast once, and loaded as a tokenizer once per Python worker."""

    def __init__(
        self, spark: SparkSession, path: str, loader: Callable[[bytes], Tokenizer]
    ):
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to be a vocabulary")
        self._content = spark.sparkContext.broadcast(Path(path).read_bytes())
        self._load = loader

    def get(self) -> Tokenizer:
        if self._content not in _TOKENIZER_CACHE:
            _TOKENIZER_CACHE[self._content] = self._load(self._content.value)
        return _TOKENIZER_CACHE[self._content]


class WordTokenCache:
    """A cache of token ids by word. It evicts the newer half when full, which affects only performance."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], Sequence[Sequence[int]]],
        capacity: int = CACHE_BYTES,
        words_per_call: int = 4096,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._step = words_per_call
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, words: pa.BinaryArray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all `words` in order, and `offsets` converted from word to token offsets."""
        dict_encoded = words.dictionary_encode()
        cache_idx = self._remember(dict_encoded.dictionary)
        ids, id_offsets = from_lists(
            self._ids.take(cache_idx).take(dict_encoded.indices)
        )
        while self._words.nbytes + self._ids.nbytes > self._capacity:
            n_retained = len(self._words) // 2
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        return ids, id_offsets[offsets]

    def _remember(self, distinct_words: pa.BinaryArray) -> np.ndarray:
        """Cache any missing words and return each word's cache index. The hash table is built on the smaller side."""
        input_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        misses = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses[start : start + self._step]
            for start in range(0, len(misses), self._step)
        )
        new_ids = [
            pa.array(self._encode_words(batch), self._ids.type) for batch in batches
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, *new_ids])
        return cache_idx
