"""A Bloom filter built with Spark and broadcast to tasks for vectorized membership tests."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.session import broadcast_limit

# Size of one filter word when collected to the driver as a row.
_BYTES_PER_WORD = 32


class BloomFilter:
    """A blocked Bloom filter with one word for each of `count` hashes. Each 64-bit hash in `column` sets two bits in a word.

    The size is capped by `session.broadcast_limit`. Beyond that cap, more hashes raise the false positive rate.
    """

    def __init__(self, rows: DataFrame, column: str, count: int):
        spark = rows.sparkSession
        words = np.zeros(
            max(min(count, broadcast_limit(spark) // _BYTES_PER_WORD), 1), np.int64
        )
        bits = F.expr(
            f"bit_or(1L << int({column} & 63) | 1L << int({column} >> 6 & 63)) AS bits"
        )
        nonzero_words = (
            rows.groupBy(F.expr(f"pmod({column} >> 12, {len(words)}) AS place"))
            .agg(bits)
            .toArrow()
        )
        words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._words = spark.sparkContext.broadcast(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        words = self._words.value
        bits = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63)
        return words[(hashes >> 12) % len(words)] & bits == bits
