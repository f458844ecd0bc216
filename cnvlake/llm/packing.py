"""Pack tokenized documents into training sequences using the minimum bin slack heuristic."""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from cnvlake.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    concat_ranges,
    to_binaries,
    to_lists,
)
from cnvlake.llm.corpus import KEY_TYPE, row_key, texts
from cnvlake.llm.tasks import arrow_schema, as_table, map_texts
from cnvlake.llm.vocabulary import CACHE_CHUNK_BYTES, BroadcastTokenizer, WordTokenCache
from cnvlake.operators.lookup import Lookup
from cnvlake.session import checkpoint

CAPACITY = 4096
MAX_CAPACITY = 1 << 17
MAX_PADDING = 0.01
_ID_TYPE = np.dtype("<u4")
# Target shard size and maximum shard count for numbering pieces of the same length. Shards grow once the cap is hit.
_SHARD_PIECES = 256
_MAX_SHARDS = 4096
# The tokenizer takes longer per word on longer inputs.
_WORDS_PER_CALL = 256


class PackingPattern(NamedTuple):
    """The piece count per length in one sequence, and the number of sequences packed that way."""

    counts: dict[int, int]
    repeats: int

    @property
    def tokens(self) -> int:
        return sum(length * count for length, count in self.counts.items())


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    max_padding: float = MAX_PADDING,
    reduce_ids: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Return the `token_pieces` of `docs` with a `sequence_id` and an `offset` within it, both contiguous from 0.

    Pieces stay whole when they fill a sequence with a padding ratio of at most `max_padding`. If no
    combination does, such as when most documents take just over half a sequence, one piece per sequence is
    split in two; only those documents are tokenized again. `reduce_ids` is applied to the `ids` column
    before it is checkpointed or shuffled, for callers that only need a checksum of it.
    Other columns are ignored, regardless of name. An empty input returns no rows.
    """
    encoder = BroadcastTokenizer(docs.sparkSession, tokenizer_path, TextEncoder)
    keyed_docs = texts(docs, row_key())
    pieces = _tokenize_keyed_docs(keyed_docs, encoder, end_id, capacity).withColumn(
        "ids", reduce_ids("ids")
    )
    packed = checkpoint(_place_pieces(pieces, capacity, max_padding))
    fits_in_sequence = F.col("offset") + F.col("length") <= capacity
    overflow_keys = Lookup(
        packed.where(~fits_in_sequence).select("key").distinct(), ["key"]
    )
    if not overflow_keys.is_empty:
        overflow_docs = overflow_keys.join(
            keyed_docs, "semi", may_be_skewed=False
        ).dropDuplicates(["key"])
        ids_lookup = Lookup(
            _tokenize_keyed_docs(overflow_docs, encoder, end_id, capacity).select(
                "key", "start", "ids"
            ),
            ["key", "start"],
        )
        split_pieces = _split_overflowing_pieces(
            ids_lookup.join(packed.where(~fits_in_sequence).drop("ids")), capacity
        )
        packed = packed.where(fits_in_sequence).unionByName(
            split_pieces.withColumn("ids", reduce_ids("ids"))
        )
    return packed.selectExpr("key.doc_id", "* EXCEPT (key)")


def token_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the token ids only if they exceed `capacity`.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`, `ids` as little-endian
    32-bit integers, and `doc_tokens`. A null or empty text produces just `end_id`. Rows with null ids and
    duplicate rows are treated as ordinary documents. `tokenizer_path` points to a `tokenizers` JSON file.
    """
    encoder = BroadcastTokenizer(docs.sparkSession, tokenizer_path, TextEncoder)
    return _tokenize_keyed_docs(
        texts(docs, row_key()), encoder, end_id, capacity
    ).selectExpr("key.doc_id", "* EXCEPT (key)")


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both contiguous from 0, without splitting pieces.

    Only `length` is read, and it must be between 1 and `capacity`. Other columns pass through, except that
    existing `sequence_id` and `offset` columns are replaced. Pieces of equal length are interchangeable, so
    the packing plan is built from the length histogram, whose size depends on `capacity` rather than on the
    corpus. Pieces are then numbered within each length, and that number determines their slot in the plan.
    Which slot goes to which piece of a given length depends on the input partitioning.
    """
    return _place_pieces(pieces, capacity, max_padding=1)


def build_sequences(
    packed: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: `sequence_id`, `n_tokens`, `doc_ids`, `offsets` and `ids`.

    `ids` is padded to `capacity` with `pad_id`, unless `n_tokens` is a power of two.
    """
    pad_literal = f"X'{np.array(pad_id, _ID_TYPE).tobytes().hex()}'"
    concat_expr = (
        "aggregate(pieces.ids, binary(''), (so_far, ids) -> concat(so_far, ids))"
    )
    padded_size = f"int(if(bit_count(n_tokens) = 1, n_tokens, {capacity}))"
    sequences = packed.groupBy("sequence_id").agg(
        F.expr("sum(length) AS n_tokens"),
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"),
    )
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        f"rpad({concat_expr}, {_ID_TYPE.itemsize} * {padded_size}, {pad_literal}) AS ids",
    )


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns that cover every piece in `histogram`.

    Each pattern starts with the longest remaining piece, fills the sequence as fully as possible, and repeats
    while enough pieces remain. It at least halves the remaining count of one length, which bounds the number
    of patterns.
    """
    remaining = dict(histogram)
    lengths = sorted(histogram)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        counts = solve_bounded_subset_sum(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        counts[longest] = counts.get(longest, 0) + 1
        repeats = min(remaining[length] // count for length, count in counts.items())
        for length, count in counts.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield PackingPattern(counts, repeats)


def solve_bounded_subset_sum(
    lengths: list[int], max_counts: Mapping[int, int], capacity: int
) -> dict[int, int]:
    """Return the count per length, up to `max_counts`, that maximizes the total without exceeding `capacity`.

    `lengths` must be sorted ascending. Bit `s` of `reachable` is set if some subset sums to `s`. Long pieces
    are tried first and backtracking uses as few short ones as possible, saving them for gaps in later sequences.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for index in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[index]
        history.append((length, reachable))
        available = min(max_counts[length], capacity // length)
        group_size = 1
        while available:
            n_pieces = min(group_size, available)
            reachable |= (reachable << n_pieces * length) & capacity_mask
            available = available - n_pieces
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    total, counts = reachable.bit_length() - 1, {}
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            counts[length] = counts.get(length, 0) + 1
    return counts


class TextEncoder:
    """Encodes a column of texts without special tokens."""

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A tokenizer that marks word ends and drops whitespace encodes words independently, so they can be cached.
        drops_whitespace = not self._encoding(" \t\n\v\f\r ").ids
        can_cache_words = drops_whitespace and getattr(
            self._tokenizer.model, "end_of_word_suffix", None
        )
        self._memo = (
            WordTokenCache(self._encode_words, words_per_call=_WORDS_PER_CALL)
            if can_cache_words
            else None
        )

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        if self._memo is None:
            return from_lists(
                pa.array(
                    (self._encoding(text).ids for text in column.to_pylist()),
                    pa.list_(pa.int32()),
                )
            )
        words = pc.ascii_split_whitespace(column)
        return self._memo.encode(
            words.flatten().cast(pa.binary()), words.offsets.to_numpy()
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode all words in one tokenizer call, then map tokens back to words by character offset."""
        words = words.cast(pa.string())
        encoding = self._encoding(" ".join(words.to_pylist()))
        separators = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1) - 1
        offsets = np.searchsorted([start for start, _ in encoding.offsets], separators)
        return to_lists(np.array(encoding.ids, np.int32), offsets)

    def _encoding(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)


def _tokenize_keyed_docs(
    keyed_docs: DataFrame, encoder: BroadcastTokenizer, end_id: int, capacity: int
) -> DataFrame:
    def tokenize_and_split(batch):
        ids, offsets = encoder.get().encode(batch["text"])
        ids = np.insert(ids.astype(_ID_TYPE), offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        start = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
        piece_offsets = np.append(offsets[doc_idx] + doc_idx + start, len(ids))
        return {
            "key": batch["key"].take(doc_idx),
            "start": start,
            "length": np.diff(piece_offsets),
            "ids": to_binaries(ids, piece_offsets * ids.itemsize),
            "doc_tokens": doc_lengths[doc_idx],
        }

    ddl = f"key {KEY_TYPE}, start bigint, length bigint, ids binary, doc_tokens bigint"
    return map_texts(
        keyed_docs.select("key", "text"), tokenize_and_split, ddl, CACHE_CHUNK_BYTES
    )


def _place_pieces(pieces: DataFrame, capacity: int, max_padding: float) -> DataFrame:
    """Like `assign_sequences`, but a piece may overflow into the next sequence to stay within `max_padding`."""
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"capacity must be from 1 to {MAX_CAPACITY}")
    spark = pieces.sparkSession
    checkpointed = checkpoint(
        pieces.drop("sequence_id", "offset").selectExpr(
            "struct(*) AS piece",
            f"if(length BETWEEN 1 AND {capacity}, bigint(length), NULL) AS length",
            "monotonically_increasing_id() AS serial",
        )
    )
    histogram = dict(checkpointed.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    def broadcast_rows(rows, ddl):
        return F.broadcast(spark.createDataFrame(as_table(rows, arrow_schema(ddl))))

    shard_counts = (
        (length, min(-(-count // _SHARD_PIECES), _MAX_SHARDS))
        for length, count in histogram.items()
    )
    numbered = _number_pieces_by_length(
        checkpointed.join(
            broadcast_rows(shard_counts, "length bigint, shards bigint"), "length"
        )
    )
    placements = broadcast_rows(
        _generate_placements(
            _with_strides(
                list(plan_patterns(histogram, capacity)), capacity, max_padding
            )
        ),
        "size bigint, first bigint, last bigint, per_repeat bigint, origin bigint, stride bigint",
    )
    position = "(origin + (number - first) DIV per_repeat * stride + (number - first) % per_repeat * size)"
    return numbered.join(
        placements, F.expr("length = size AND number BETWEEN first AND last")
    ).selectExpr(
        "piece.*",
        f"{position} DIV {capacity} AS sequence_id",
        f"{position} % {capacity} AS offset",
    )


def _split_overflowing_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    head_length = f"({capacity} - offset)"
    head_bytes = f"int({_ID_TYPE.itemsize} * {head_length})"
    head_fields = (
        f"start, {head_length}, substring(ids, 1, {head_bytes}), sequence_id, offset"
    )
    tail_fields = f"start + {head_length}, length - {head_length}, substring(ids, {head_bytes} + 1), sequence_id + 1, 0L"
    stack_expr = f"stack(2, {head_fields}, {tail_fields}) AS (start, length, ids, sequence_id, offset)"
    return pieces.selectExpr("key", "doc_tokens", stack_expr)


def _number_pieces_by_length(pieces: DataFrame) -> DataFrame:
    """Add a 0-based `number` within each length. Frequent lengths are sharded across tasks to avoid skew."""
    pieces = pieces.withColumn("shard", F.expr("pmod(xxhash64(serial), shards)"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    shard_offsets = (
        pieces.groupBy("length", "shard")
        .count()
        .select("length", "shard", preceding_count.alias("earlier"))
    )
    row_in_shard = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("serial")
    )
    return pieces.join(shard_offsets.hint("merge"), ["length", "shard"]).withColumn(
        "number", F.col("earlier") + row_in_shard - 1
    )


def _with_strides(
    patterns: list[PackingPattern], capacity: int, max_padding: float
) -> list[tuple[PackingPattern, int]]:
    """Pair each pattern with its stride, the token distance between its repeats when all sequences are concatenated.

    Each repeat normally takes one full sequence. Patterns that would exceed `max_padding` are instead placed
    last and packed contiguously, provided that this saves at least one sequence.
    """
    min_tokens = capacity * (1 - max_padding)
    aligned = [pattern for pattern in patterns if pattern.tokens >= min_tokens]
    underfilled = [pattern for pattern in patterns if pattern.tokens < min_tokens]
    if (
        sum((capacity - pattern.tokens) * pattern.repeats for pattern in underfilled)
        < capacity
    ):
        aligned, underfilled = patterns, []
    return [(pattern, capacity) for pattern in aligned] + [
        (pattern, pattern.tokens) for pattern in underfilled
    ]


def _generate_placements(
    patterns: list[tuple[PackingPattern, int]],
) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and length, with the range of piece numbers it covers and their target positions."""
    assigned_counts, origin = {}, 0
    for (counts, repeats), stride in patterns:
        offset = 0
        for length, count in sorted(counts.items(), reverse=True):
            first = assigned_counts.get(length, 0)
            assigned_counts[length] = first + count * repeats
            yield length, first, assigned_counts[
                length
            ] - 1, count, origin + offset, stride
            offset += length * count
        origin += repeats * stride
