"""Match copies to hidden sources: documents whose own seeds first occur in fragments of earlier documents.

A hidden source and its copy reuse the same fragments. A single shared fragment, such as boilerplate, is not
evidence of copying, and joining on it would be quadratic. The join key is therefore a signature: two distinct
fragments within one passage length, combined with the distance between them.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.llm.arrays import lengths_to_offsets, concat_ranges, spread, window_sums
from cnvlake.llm.bloom import BloomFilter
from cnvlake.llm.chaining import Match, PassageConfig
from cnvlake.llm.seed_index import Runs, find_consecutive_runs, map_runs
from cnvlake.llm.tasks import Result
from cnvlake.session import checkpoint, checkpoint_with_total

# Seeds per fragment, counted in the document where they first occur. Edits rarely break all of them.
_FRAGMENT_SEEDS = 16
_CHUNK_FRAGMENTS = 1 << 14
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


class _Fragments(NamedTuple):
    """Reused fragments in a batch's concatenated documents, each with the bounds of its enclosing run."""

    row: np.ndarray
    holder: np.ndarray
    x: np.ndarray
    y: np.ndarray
    span: np.ndarray
    run_start: np.ndarray
    run_end: np.ndarray
    is_uncovered: np.ndarray


def compute_signatures(
    progress: DataFrame, repeats: PassageConfig
) -> tuple[DataFrame, DataFrame]:
    """Return (`doc_id`, `signature`) rows for hidden sources and unresolved copies, from `runs` and covered `spans`.

    Chance seed matches increase with corpus size, and their pairs would soon outnumber the words. Hidden
    source signatures are therefore computed first, and a Bloom filter of them prunes the copy signatures.
    """

    def map_signatures(signature_fn: Callable[[pa.RecordBatch], Result]) -> DataFrame:
        return map_runs(progress, signature_fn, "doc_id bigint, signature bigint")

    if repeats.exhaustive:
        return (checkpoint(map_signatures(_emit_seed_signatures)),) * 2
    hidden, count = checkpoint_with_total(
        map_signatures(partial(_compute_batch_signatures, repeats, None)), "1L"
    )
    return hidden, (
        map_signatures(
            partial(
                _compute_batch_signatures,
                repeats,
                BloomFilter(hidden, "signature", count),
            )
        )
        if count
        else hidden
    )


def with_first_holders(hidden: DataFrame, copies: DataFrame) -> DataFrame:
    """Pair each `doc_id` with the earliest hidden `source` for each of its signatures.

    This handles a large group of copies in linear time, including copies that are hidden sources themselves.
    """
    return _pairs(
        copies.union(hidden),
        checkpoint(hidden.groupBy("signature").agg(F.min("doc_id").alias("source"))),
    )


def with_all_holders(hidden: DataFrame, copies: DataFrame) -> DataFrame:
    """Join unresolved copies to all remaining hidden sources on signature, so that no source masks another."""
    return _pairs(copies, hidden.selectExpr("signature", "doc_id AS source"))


def common_matches(copy: Runs, source: Runs) -> list[Match]:
    """Match the seeds shared by two documents, each at its first position in `source`.

    A seed is identified by its first occurrence in the corpus.
    """
    (origin_ids, x, y), (source_origin_ids, source_x, source_y) = (
        copy.seeds(),
        source.seeds(),
    )
    copy_hashes, (source_hashes, first_idx) = _combine_hashes(origin_ids, y), np.unique(
        _combine_hashes(source_origin_ids, source_y), return_index=True
    )
    match_idx = source_hashes.searchsorted(copy_hashes).clip(max=len(source_hashes) - 1)
    is_common = source_hashes[match_idx] == copy_hashes
    x = x[is_common]
    y = source_x[first_idx[match_idx[is_common]]]
    starts, spans = find_consecutive_runs(x, y)
    return list(map(Match, x[starts].tolist(), y[starts].tolist(), spans.tolist()))


def _pairs(queries: DataFrame, sources: DataFrame) -> DataFrame:
    # A sort-merge join over two plain exchanges lets AQE split partitions skewed by a frequent signature.
    joined = queries.join(sources.hint("merge"), "signature").where("source < doc_id")
    return checkpoint(joined.select("doc_id", "source").distinct())


def _emit_seed_signatures(batch: pa.RecordBatch) -> Iterator[tuple]:
    for doc_id, runs in zip(batch["doc_id"].to_pylist(), Runs.each(batch["runs"])):
        origin_ids, _, y = runs.seeds()
        yield from (
            (doc_id, signature)
            for signature in np.unique(_combine_hashes(origin_ids, y)).tolist()
        )


def _compute_batch_signatures(
    repeats: PassageConfig, hidden: BloomFilter | None, batch: pa.RecordBatch
) -> dict:
    """Return the batch's hidden window signatures or, if `hidden` is given, the copy signatures that pass that filter."""
    fragments = _extract_fragments(repeats, batch, of_sources=hidden is None)
    tables = []
    for anchors in np.array_split(
        np.arange(len(fragments.x)), len(fragments.x) // _CHUNK_FRAGMENTS + 1
    ):
        left, right = _fragment_pairs(repeats, fragments, anchors)
        pair_hashes = _combine_hashes(
            *(
                _combine_hashes(side.holder, side.y // _FRAGMENT_SEEDS)
                for side in (left, right)
            )
        )
        distance = right.x - right.y - (left.x - left.y)
        # Insertions and deletions shift the distance, so index each source under both possible distance buckets.
        for shift in (
            (-repeats.max_edits, repeats.max_edits) if hidden is None else (0,)
        ):
            signatures = _combine_hashes(
                _combine_hashes(
                    pair_hashes, (distance + shift) // (2 * repeats.max_edits + 1)
                ),
                0,
            )
            table = pa.table(
                {"doc_id": batch["doc_id"].take(left.row), "signature": signatures}
            )
            if hidden is not None:
                table = table.filter(
                    (left.is_uncovered | right.is_uncovered)
                    & hidden.may_hold(signatures)
                )
            tables.append(table)
    distinct = (
        pa.concat_tables(tables)
        .group_by(["doc_id", "signature"], use_threads=False)
        .aggregate([])
    )
    return dict(zip(distinct.column_names, distinct.columns))


def _extract_fragments(
    repeats: PassageConfig, batch: pa.RecordBatch, of_sources: bool
) -> _Fragments:
    """Extract fragments from hidden windows if `of_sources`, else from windows with enough reused seeds to be a copy.

    A window is hidden if it starts and ends with reused words, has at most `max_edits` words that are not
    reused, and is not contained in any single passage.
    """
    window_size = repeats.min_words
    k = repeats.seed_words
    runs, row, offsets = Runs.end_to_end(batch["runs"], 3 * window_size)
    runs = runs.where(runs.source != batch["doc_id"].to_numpy()[row])
    origin_ids, x, y = runs.seeds()

    is_seed = np.bincount(x, minlength=offsets[-1])
    is_reused = spread(is_seed, k)
    is_hidden = window_sums(is_reused, window_size) >= window_size - repeats.max_edits
    is_hidden &= is_reused[: 1 - window_size] & is_reused[window_size - 1 :]
    is_uncovered = np.ones(len(is_reused), bool)
    for offset, spans in zip(offsets.tolist(), batch["spans"].to_pylist()):
        for start, end in spans or ():
            is_uncovered[offset + start : offset + end] = is_hidden[
                offset + start : offset + end - window_size + 1
            ] = False
    # A large negative sentinel prevents passages from crossing document boundaries.
    is_seed[offsets[1:] - 1] = -len(is_seed)
    is_selected = spread(
        is_hidden if of_sources else repeats.may_share_enough(is_seed, k),
        window_size - k + 1,
    )[x]
    origin_ids = origin_ids[is_selected]
    x = x[is_selected]
    y = y[is_selected]

    starts, span = find_consecutive_runs(x, y, origin_ids, y // _FRAGMENT_SEEDS)
    # Keep the first and last of consecutive repeats, since only they can be adjacent to a different fragment.
    is_repeat = (
        np.diff(_combine_hashes(origin_ids[starts], y[starts]), prepend=0, append=0)
        == 0
    )
    is_repeat &= (
        np.diff(x[starts], prepend=-window_size, append=offsets[-1]) < window_size
    )
    keep_mask = ~(is_repeat[:-1] & is_repeat[1:])
    starts = starts[keep_mask]
    span = span[keep_mask]
    uncovered_cumsum = lengths_to_offsets(is_uncovered)
    x, run_idx = x[starts], runs.x.searchsorted(x[starts], "right") - 1
    location_fields = (
        offsets.searchsorted(x, "right") - 1,
        origin_ids[starts],
        x,
        y[starts],
        span,
    )
    has_uncovered = uncovered_cumsum[x + span + k] > uncovered_cumsum[x]
    return _Fragments(
        *location_fields, runs.x[run_idx], (runs.x + runs.span)[run_idx], has_uncovered
    )


def _fragment_pairs(
    repeats: PassageConfig, fragments: _Fragments, anchors: np.ndarray
) -> list[_Fragments]:
    """Pair each anchor fragment with the later fragments in its window, and return the left and right sides."""
    window_size = repeats.min_words
    k = repeats.seed_words
    _, origin_ids, x, y, span, run_start, run_end, _ = fragments
    pair_counts = (
        x.searchsorted((x + span)[anchors] + window_size - k, "right") - anchors - 1
    )
    left = anchors.repeat(pair_counts)
    right = concat_ranges(anchors + 1, pair_counts)
    # Each run must extend at least one seed length beyond the other, and they must not come from the same passage.
    is_independent = (run_start[right] - run_start[left] >= k) & (
        run_end[right] - run_end[left] >= k
    )
    is_independent &= (origin_ids[left] != origin_ids[right]) | (
        np.abs(y[left] - y[right]) > window_size
    )
    return [
        _Fragments(*(field[side[is_independent]] for field in fragments))
        for side in (left, right)
    ]


def _combine_hashes(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    mixed = one * _HASH_MULTIPLIER
    return (mixed ^ mixed >> 29) * _HASH_MULTIPLIER + other
