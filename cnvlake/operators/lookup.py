"""Join a large, skewed table to a smaller lookup table whose size is not known in advance."""

import re
from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from cnvlake.functions.sql import quoted
from cnvlake.session import (
    broadcast_limit,
    checkpoint,
    checkpoint_with_total,
    shuffle_partitions,
)

MAX_HOT_KEYS = 50_000
_SAMPLE_FRACTION = 0.01
# Sample counts below this are noise, or represent too few rows to matter.
_MIN_SAMPLED_COUNT = 10
# A key is salted once it would fill more than a quarter of an average shuffle partition.
_SLOTS_PER_PARTITION = 4
_STREAM_SPLITS = 16
# Size of one Bloom filter word when broadcast as a row.
_WORD_BYTES = 32
# The Bloom filter's false positive rate is about 1% at the planned load and about 16% at the maximum.
_PLANNED_KEYS_PER_WORD = 4
_MOST_KEYS_PER_WORD = 16


class Lookup:
    """A lookup table that is materialized and sized once, then joined to other DataFrames on `keys`.

    All join strategies give the same result. The first applicable one is used:

    1. Broadcast join: the table's measured size is within `session.broadcast_limit`, so the input
       is not shuffled.
    2. Partial broadcast join: most input rows have a hot key, and the lookup rows for those keys fit
       within the limit. These are broadcast, and only rows with cold keys are shuffled.
    3. Bloom filter join: input keys are unique, and the table's `KeyScreen` fits within the limit.
       Only rows that pass the filter are shuffled.
    4. Salted join: both sides are shuffled, with skewed keys salted across multiple tasks.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table, self.bytes = checkpoint_with_total(table, row_size_sql(table))

    @property
    def is_empty(self) -> bool:
        return self.bytes == 0

    @property
    def is_small(self) -> bool:
        return self.bytes <= broadcast_limit(self.table.sparkSession)

    def join(
        self,
        rows: DataFrame,
        how: str = "inner",
        where: str = "true",
        may_be_skewed: bool = True,
    ) -> DataFrame:
        """Join `rows` to this table on `keys` and the `where` condition, appending the table's non-key columns.

        `how` is `inner`, `left`, `semi` or `anti`. The two sides must not share column names other than
        the join keys. Unless the table is small enough to broadcast, `rows` may be scanned more than once.
        Set `may_be_skewed=False` to skip skew detection when the keys in `rows` are unique.
        """
        if self.is_small:
            return _join(rows, F.broadcast(self.table), self.keys, how, where)
        if not may_be_skewed:
            return self._screened_join(rows, how, where)
        if rows.isStreaming:
            # A stream cannot be sampled up front, so every key gets the same number of salt buckets.
            sides = (
                side.selectExpr("*", f"{_STREAM_SPLITS} AS _splits")
                for side in (rows, self.table)
            )
            return _salted_join(*sides, self.keys, how, where)

        hot_keys = HotKeys(rows, self.keys)
        rows, table = hot_keys.with_splits(rows), hot_keys.with_splits(self.table)
        if hot_keys.share >= 0.5:
            (hot_rows, cold_rows), (hot_table, cold_table) = _split_hot_and_cold(
                rows
            ), _split_hot_and_cold(table)
            hot_lookup = Lookup(hot_table, self.keys)
            if hot_lookup.is_small:
                cold_joined_df = _join(
                    cold_rows, cold_table.hint("merge"), self.keys, how, where
                )
                return hot_lookup.join(hot_rows, how, where).union(cold_joined_df)
        return _salted_join(rows, table, self.keys, how, where)

    def join_partitioned(
        self, rows: DataFrame, how: str = "inner", where: str = "true"
    ) -> DataFrame:
        """Like `join`, for rows just partitioned by `keys`. They are scanned once, with no shuffle or sort."""
        return _join(
            rows,
            self.table.hint("broadcast" if self.is_small else "shuffle_hash"),
            self.keys,
            how,
            where,
        )

    @cached_property
    def _screen(self) -> "KeyScreen | None":
        n_keys = self.table.count()
        n_words = min(
            n_keys // _PLANNED_KEYS_PER_WORD + 1,
            broadcast_limit(self.table.sparkSession) // _WORD_BYTES,
        )
        return (
            KeyScreen(self.table, self.keys, n_words)
            if n_keys <= _MOST_KEYS_PER_WORD * n_words
            else None
        )

    def _screened_join(self, rows: DataFrame, how: str, where: str) -> DataFrame:
        """Join with a Bloom filter. Left and anti joins must scan twice, so use it only if it rejects most of a sample."""

        def sort_merge_join(df: DataFrame) -> DataFrame:
            return _join(df, self.table.hint("merge"), self.keys, how, where)

        if (
            rows.isStreaming
            or not _keys_are_hash_compatible(rows, self.table, self.keys)
            or not (bloom_filter := self._screen)
        ):
            return sort_merge_join(rows)
        candidate_rows, unmatched_rows = bloom_filter.divide(rows)
        if how in ("inner", "semi"):
            return sort_merge_join(candidate_rows)
        if bloom_filter.passing_share(rows.sample(_SAMPLE_FRACTION, seed=0)) > 0.5:
            return sort_merge_join(rows)
        return sort_merge_join(candidate_rows).union(
            _join(unmatched_rows, self.table.limit(0), self.keys, how, where)
        )


class KeyScreen:
    """A Bloom filter over a table's keys, broadcast as a table of `n_words` words. Each key sets three bits in one word."""

    def __init__(self, table: DataFrame, keys: Sequence[str], n_words: int):
        key_hash = f"xxhash64({', '.join(keys)})"
        bitmask = " | ".join(
            f"(1L << int({key_hash} >> {shift} & 63))" for shift in (0, 6, 12)
        )
        self._place = f"pmod({key_hash} >> 18, {n_words})"
        self._passes = f"(~_word & ({bitmask}) = 0) IS TRUE"
        words = table.groupBy(F.expr(f"{self._place} AS _place")).agg(
            F.expr(f"bit_or({bitmask}) AS _word")
        )
        self._words = checkpoint(words)

    def divide(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into those whose key may be in the table and those whose key is definitely absent."""
        probed_df = self._probed(rows)
        return tuple(
            probed_df.where(condition).drop("_place", "_word")
            for condition in (self._passes, f"NOT ({self._passes})")
        )

    def passing_share(self, rows: DataFrame) -> float:
        return (
            self._probed(rows)
            .selectExpr(f"coalesce(avg(int({self._passes})), 0)")
            .first()[0]
        )

    def _probed(self, rows: DataFrame) -> DataFrame:
        return rows.join(
            F.broadcast(self._words), F.expr(f"{self._place} = _place"), "left"
        )


class HotKeys:
    """The most frequent keys in `rows`, estimated from a sample and capped at `MAX_HOT_KEYS`.

    Sampling affects only partitioning, never which rows are processed. A key is split if its rows would
    overload a task. With `finely`, it is split into buckets about the size of keys too rare for the sample to detect.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], finely: bool = False):
        # Hashing lets null keys be counted too. The casts keep hashes consistent across both sides of a join.
        cast_keys = (
            f"try_cast({key} AS {rows.schema[key].dataType.simpleString()})"
            for key in keys
        )
        self._hash = f"xxhash64({', '.join(cast_keys)})"
        sample = rows.sample(_SAMPLE_FRACTION, seed=0).selectExpr(
            f"{self._hash} AS _hash"
        )
        counts_df = (
            sample.rollup("_hash").count().where(f"count >= {_MIN_SAMPLED_COUNT}")
        )
        key_counts = dict(counts_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS + 1))
        sample_size = key_counts.pop(None, 1)
        n_slots = _SLOTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
        if finely:
            n_slots = max(n_slots, sample_size // _MIN_SAMPLED_COUNT)
        self._splits = {
            key: count * n_slots // sample_size + 1 for key, count in key_counts.items()
        }
        self.share = sum(key_counts.values()) / sample_size
        self.would_overload = any(n_splits > 1 for n_splits in self._splits.values())

    def with_splits(self, rows: DataFrame) -> DataFrame:
        """Add a `_splits` column: the number of salt buckets for a hot key, or null for a cold key."""
        if not self._splits:
            return rows.selectExpr("*", "int(NULL) AS _splits")
        splits = pa.table(
            {"_hash": list(self._splits), "_splits": list(self._splits.values())}
        )
        splits = F.broadcast(rows.sparkSession.createDataFrame(splits))
        return rows.join(splits, F.expr(f"{self._hash} = _hash"), "left").drop("_hash")


def skew_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join two large tables, balancing output rows across tasks regardless of each key's fan-out.

    Adaptive query execution detects skew from partition sizes before the join, so it misses hot keys with high
    fan-out. This salts every hot key into buckets of about a thousand rows and replicates its matches to each.
    """
    hot_keys = HotKeys(rows, keys, finely=True)
    return _salted_join(
        hot_keys.with_splits(rows), hot_keys.with_splits(table), list(keys), how, "true"
    )


def _join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, where: str
) -> DataFrame:
    key_aliases = {key: f"_key_{key}" for key in keys}
    key_condition = " AND ".join(
        f"{key} = {alias}" for key, alias in key_aliases.items()
    )
    joined_df = rows.join(
        table.withColumnsRenamed(key_aliases),
        F.expr(f"{key_condition} AND ({where})"),
        how,
    )
    return joined_df.drop(*key_aliases.values())


def _keys_are_hash_compatible(
    rows: DataFrame, table: DataFrame, keys: list[str]
) -> bool:
    """Return whether equal join keys are guaranteed to have equal hashes on both sides."""
    left_types, right_types = (
        [data_type for _, data_type in side.select(*keys).dtypes]
        for side in (rows, table)
    )
    return left_types == right_types and not re.search(
        "collate|float|double", " ".join(left_types)
    )


def _split_hot_and_cold(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.where("_splits IS NOT NULL").drop("_splits"), rows.where(
        "_splits IS NULL"
    ).drop("_splits")


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, where: str
) -> DataFrame:
    """Join on salted keys, assigning each input row one salt and replicating `table` rows across their key's salts."""
    n_splits = "coalesce(_splits, 1)"
    # Hashing the values spreads a key that arrives in one partition; hashing the partition ID spreads duplicate rows.
    # The salt is deterministic across task retries.
    hashable_columns = (
        quoted(name)
        for name, data_type in rows.dtypes
        if not re.search("map<|variant", data_type)
    )
    salt = f"if(_splits > 1, pmod(hash(spark_partition_id(), {', '.join(hashable_columns)}), _splits), 0)"
    rows = rows.selectExpr("* EXCEPT (_splits)", f"{salt} AS _salt")
    table = table.selectExpr(
        "* EXCEPT (_splits)", f"explode(sequence(0, {n_splits} - 1)) AS _salt"
    )
    return _join(rows, table.hint("merge"), [*keys, "_salt"], how, where).drop("_salt")


def row_size_sql(rows: DataFrame) -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes."""
    return " + ".join(
        [
            "16L",
            *(
                _value_size_sql(quoted(field.name), field.dataType)
                for field in rows.schema
            ),
        ]
    )


def _value_size_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the bytes a value occupies in a row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = (
            _value_size_sql(f"{value}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
        return " + ".join(["16", *field_sizes])
    if isinstance(data_type, ArrayType):
        element_size = _value_size_sql("item", data_type.elementType)
        return f"24 + coalesce(aggregate({value}, 0L, (bytes, item) -> bytes + {element_size}), 0)"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _value_size_sql(f"map_entries({value})", ArrayType(entry_type))
    return "8"
