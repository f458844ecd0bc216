"""Join the seed at every word position in a corpus to its first occurrence.

One row per seed would be several times larger than the source text, so seeds are shuffled in compressed
blocks instead. They are bucketed first by hash, and shared seeds are then bucketed by document.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cnvlake.llm.arrays import lengths_to_offsets, from_lists, concat_ranges, to_lists
from cnvlake.llm.tasks import Result, split_by_size, map_batches, map_groups, map_texts
from cnvlake.session import shuffle_partitions

RUNS_TYPE = (
    "struct<source: array<bigint>, x: array<int>, y: array<int>, span: array<int>>"
)

_BLOCKS_SCHEMA = "bucket int, size int, content binary"
# Minimum sampled occurrences per split. Limits how many buckets a frequent seed is salted across.
_OCCURRENCES_PER_SPLIT = 8
_CHUNK_WORDS = 1 << 17

# Returns the document ID, position and hash of every seed in a batch of texts.
Seeder = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


class Runs(NamedTuple):
    """Runs of seeds that a document shares with other documents, ordered by position.

    Seeds `x` through `x + span` first occur at position `y` of `source`, which may be the same document.
    """

    source: np.ndarray
    x: np.ndarray
    y: np.ndarray
    span: np.ndarray

    @classmethod
    def each(cls, column: pa.StructArray) -> Iterator["Runs"]:
        fields = [field.flatten().to_numpy() for field in column.flatten()]
        for start, end in pairwise(
            lengths_to_offsets(pc.list_value_length(column.field(0)).to_numpy())
        ):
            yield cls(*(field[start:end] for field in fields))

    @classmethod
    def end_to_end(
        cls, column: pa.StructArray, padding: int
    ) -> tuple["Runs", np.ndarray, np.ndarray]:
        """Concatenate all runs as if in a single text, with `padding` words around each document.

        Return the shifted runs, the row index of each run and the offset of each row.
        """
        runs = cls(*(field.flatten().to_numpy() for field in column.flatten()))
        row_indices = column.field(0).value_parent_indices().to_numpy()
        offsets = lengths_to_offsets(last_seed_positions(column) + padding) + padding
        return runs._replace(x=runs.x + offsets[row_indices]), row_indices, offsets

    def where(self, selection: np.ndarray) -> "Runs":
        return Runs(*(field[selection] for field in self))

    def seeds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand the runs into per-seed `source`, `x` and `y` arrays."""
        return (
            self.source.repeat(self.span + 1),
            concat_ranges(self.x, self.span + 1),
            concat_ranges(self.y, self.span + 1),
        )


@dataclass(frozen=True)
class ShuffleConfig:
    """Shuffle sizing: a bucket holds seeds for `bucket_bytes` of text, and a task writes to at most `fan_out` buckets.

    With more buckets, blocks are shuffled in stages through bucket groups so they stay large enough to compress.
    """

    bucket_bytes: int = 8 << 20
    fan_out: int = 4096

    def strides(self, buckets: int) -> list[int]:
        """Return the number of buckets a block covers at each shuffle stage."""
        num_stages = next(n for n in count(1) if self.fan_out**n >= buckets)
        return [
            math.ceil(buckets ** (1 / num_stages)) ** remaining
            for remaining in reversed(range(num_stages))
        ]


def find_first_occurrence_runs(
    docs: DataFrame,
    text_bytes: int,
    seeder: Seeder,
    seed_bits: int,
    config: ShuffleConfig,
) -> DataFrame:
    """Return `doc_id` and `runs` for each document with a shared seed.

    Within a bucket, seeds are identified by `seed_bits` bits of their hash.
    """
    num_partitions = shuffle_partitions(docs.sparkSession)
    buckets = num_partitions * (
        text_bytes // (num_partitions * config.bucket_bytes) + 1
    )
    strides = config.strides(buckets)
    frequent = _frequent_seeds(
        docs.sample(min(config.bucket_bytes / max(text_bytes, 1), 1.0), 0),
        seeder,
        buckets,
    )

    def map_buckets(
        blocks: DataFrame,
        width: int,
        function: Callable[[np.ndarray], Result],
        ddl: str,
    ) -> DataFrame:
        for stride, next_stride in pairwise(strides):
            salted_df = blocks.selectExpr(
                "*", f"spark_partition_id() % {stride} AS lane"
            )
            blocks = map_groups(
                salted_df,
                ["bucket", "lane"],
                partial(_redistribute_blocks, width, next_stride),
                _BLOCKS_SCHEMA,
            )
        partitioned_df = blocks.repartitionById(num_partitions, "bucket")
        return map_groups(
            partitioned_df,
            ["bucket"],
            lambda group: function(_unpack(group, width)),
            ddl,
        )

    encode_seeds = partial(
        _seed_blocks, seeder, seed_bits, frequent, buckets, strides[0]
    )
    seed_blocks_df = map_texts(
        docs, encode_seeds, _BLOCKS_SCHEMA, config.bucket_bytes // 2
    )
    match_blocks_df = map_buckets(
        seed_blocks_df,
        3,
        partial(_encode_match_blocks, buckets, strides[0]),
        _BLOCKS_SCHEMA,
    )
    return map_buckets(
        match_blocks_df,
        4,
        _group_matches_by_document,
        f"doc_id bigint, runs {RUNS_TYPE}",
    )


def last_seed_positions(runs: pa.StructArray) -> np.ndarray:
    """Return the start position of each document's last shared seed."""
    (x, offsets), (span, _) = from_lists(runs.field("x")), from_lists(
        runs.field("span")
    )
    return (x + span)[offsets[1:] - 1]


def map_runs(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Result], ddl: str
) -> DataFrame:
    """Apply `map_batches` to rows with a `runs` column, in chunks of about `_CHUNK_WORDS` words."""
    return map_batches(
        rows,
        function,
        ddl,
        lambda batch: split_by_size(
            batch, pa.array(last_seed_positions(batch["runs"])), _CHUNK_WORDS
        ),
    )


def find_consecutive_runs(
    x: np.ndarray, y: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and spans of runs where `x` and `y` increase by one and `group_keys` are constant."""
    is_run_start = np.ones(len(x), bool)
    is_run_start[1:] = np.any(
        [
            np.diff(x) != 1,
            np.diff(y) != 1,
            *(key[1:] != key[:-1] for key in group_keys),
        ],
        axis=0,
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(x)) - 1


def _frequent_seeds(sample_df: DataFrame, seeder: Seeder, buckets: int) -> pa.Table:
    """Return each `seed` expected to fill at least a quarter of a bucket, with the number of `splits` it needs.

    The sample is about one bucket of text, which bounds the result size. Sampling only affects load balancing.
    """
    seeds_df = map_texts(
        sample_df,
        lambda batch: {"seed": seeder(batch)[2].view(np.int64)},
        "seed bigint",
    )
    seed_counts = (
        seeds_df.rollup("seed")
        .count()
        .where(f"count >= {2 * _OCCURRENCES_PER_SPLIT}")
        .toArrow()
    )
    counts = seed_counts["count"].to_numpy()
    target_splits = 4 * buckets * counts // counts.max(initial=1) + 1
    splits = np.minimum(target_splits, counts // _OCCURRENCES_PER_SPLIT).clip(
        max=buckets
    )
    return (
        pa.table({"seed": seed_counts["seed"], "splits": splits})
        .filter(splits > 1)
        .drop_null()
    )


def _seed_blocks(
    seeder: Seeder,
    seed_bits: int,
    frequent: pa.Table,
    buckets: int,
    stride: int,
    batch: pa.RecordBatch,
) -> Iterator[tuple]:
    """Encode a batch's seeds into blocks, salting frequent seeds by document.

    A frequent seed's first and last occurrences in the batch are replicated to all of its buckets.
    """
    doc_ids, x, hashes = seeder(batch)
    frequent_idx = (
        pc.index_in(hashes.view(np.int64), frequent["seed"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    hot_rows = np.flatnonzero(frequent_idx >= 0)
    hot_rows = hot_rows[np.lexsort([doc_ids[hot_rows], frequent_idx[hot_rows]])]
    splits = frequent["splits"].to_numpy()[frequent_idx[hot_rows]]
    salts = np.zeros(len(doc_ids), np.int64)
    salts[hot_rows] = _hash_doc_ids(doc_ids[hot_rows]) % splits
    is_boundary = (np.diff(frequent_idx[hot_rows], prepend=-1) != 0) | (
        np.diff(frequent_idx[hot_rows], append=-1) != 0
    )
    replica_rows = hot_rows[is_boundary].repeat(splits[is_boundary])
    replica_salts = concat_ranges(np.zeros(is_boundary.sum(), int), splits[is_boundary])
    doc_ids, x, hashes = (
        np.append(column, column[replica_rows]) for column in (doc_ids, x, hashes)
    )
    seeds, base_buckets = (
        part.view(np.int64) for part in np.divmod(hashes, np.uint64(buckets))
    )
    return _pack(
        (base_buckets + np.append(salts, replica_salts)) % buckets,
        [doc_ids, x, seeds & (1 << seed_bits) - 1],
        stride,
    )


def _encode_match_blocks(
    buckets: int, stride: int, occurrences: np.ndarray
) -> Iterator[tuple]:
    doc_ids, x, seeds = occurrences
    sorted_seeds = np.sort(seeds)
    seed_ids = (
        pc.index_in(seeds, pa.array(sorted_seeds[1:][np.diff(sorted_seeds) == 0]))
        .fill_null(-1)
        .to_numpy()
    )
    repeated_rows = np.flatnonzero(seed_ids >= 0)
    repeated_rows = repeated_rows[
        np.lexsort([x[repeated_rows], doc_ids[repeated_rows]])
    ]
    doc_ids, x = doc_ids[repeated_rows], x[repeated_rows]
    _, first_rows, seed_ids = np.unique(
        seed_ids[repeated_rows], return_index=True, return_inverse=True
    )
    source_ids = doc_ids[first_rows][seed_ids]
    y = x[first_rows][seed_ids]
    is_shared = np.bincount(seed_ids, doc_ids != source_ids)[seed_ids] > 0
    columns = [
        column[is_shared] for column in (doc_ids, x, source_ids ^ doc_ids, y ^ x)
    ]
    return _pack(_hash_doc_ids(columns[0]) % buckets, columns, stride)


def _group_matches_by_document(matches: np.ndarray) -> dict:
    matches = matches.take(np.lexsort(matches[1::-1]), axis=1)
    doc_ids, x, source_ids, y = matches.compress(
        np.diff(matches[:2], prepend=-1).any(axis=0), axis=1
    )
    source_ids, y = source_ids ^ doc_ids, y ^ x
    starts, spans = find_consecutive_runs(x, y, doc_ids, source_ids)
    unique_doc_ids, counts = np.unique(doc_ids[starts], return_counts=True)
    fields = [
        source_ids[starts],
        *(field.astype(np.int32) for field in (x[starts], y[starts], spans)),
    ]
    list_arrays = [to_lists(field, lengths_to_offsets(counts)) for field in fields]
    return {
        "doc_id": unique_doc_ids,
        "runs": pa.StructArray.from_arrays(list_arrays, Runs._fields),
    }


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    return (
        doc_ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    ).view(np.int64)


def _redistribute_blocks(width: int, stride: int, blocks: pa.Table) -> Iterator[tuple]:
    *columns, bucket_offsets = _unpack(blocks, width + 1)
    return _pack(blocks["bucket"][0].as_py() + bucket_offsets, columns, stride)


def _pack(
    bucket_ids: np.ndarray, columns: list[np.ndarray], stride: int
) -> Iterator[tuple]:
    """Yield one compressed block per non-empty group of `stride` buckets.

    Document IDs and positions are delta-encoded, and values are split into byte planes to create runs of zeros.
    """
    group_ids, bucket_offsets = np.divmod(bucket_ids, stride)
    counts = np.bincount(group_ids)
    order = group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))).argsort(
        kind="stable"
    )
    columns, group_offsets = np.stack(
        [column[order] for column in columns + [bucket_offsets] * (stride > 1)]
    ), lengths_to_offsets(counts)
    for group_id in np.flatnonzero(counts).tolist():
        block = columns[:, group_offsets[group_id] : group_offsets[group_id + 1]].copy()
        block[:2, 1:] = np.diff(block[:2])
        byte_planes = np.ascontiguousarray(
            block.view(np.uint8).reshape(len(block), -1, 8).transpose(0, 2, 1)
        )
        yield group_id * stride, block.shape[1], pa.compress(
            byte_planes.ravel(), "zstd", asbytes=True
        )


def _unpack(blocks: pa.Table, width: int) -> np.ndarray:
    decoded_blocks = []
    for size, content in zip(blocks["size"].to_pylist(), blocks["content"].to_pylist()):
        byte_planes = np.frombuffer(
            pa.decompress(content, width * 8 * size, "zstd"), np.uint8
        ).reshape(width, 8, size)
        block = (
            byte_planes.transpose(0, 2, 1).copy().view(np.int64).reshape(width, size)
        )
        block[:2] = block[:2].cumsum(axis=1)
        decoded_blocks.append(block)
    return np.hstack(decoded_blocks)
