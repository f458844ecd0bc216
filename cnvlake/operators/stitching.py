"""Merging of neighbouring intervals whose gap is small relative to their combined span."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cnvlake.functions.intervals import POSITIONS
from cnvlake.functions.sql import exprs
from cnvlake.operators.lookup import HotKeys
from cnvlake.operators.sweep import TILE_WIDTH, split_into_tiles

_MEASURES = (*POSITIONS, "n_fragments", "called_bases")


def stitch_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    gap_percent: int,
    tile_width: int = TILE_WIDTH,
) -> DataFrame:
    """Within non-null `keys`, merge neighbouring intervals whose gap is under `gap_percent` of their combined span.

    A merged segment is longer and may bridge further gaps, so merging repeats until no gap qualifies.
    Returns `keys`, `start_pos`, `end_pos`, the number of distinct intervals in the segment (`n_fragments`)
    and the number of bases they cover (`called_bases`).

    Merge order does not affect the result, so groups too large for one task are first stitched per
    tile, and only the resulting segments are shuffled by key. Other groups are shuffled once.
    """
    intervals = intervals.select(*keys, *POSITIONS)
    segment_exprs = [
        *keys,
        *POSITIONS,
        "1L AS n_fragments",
        f"{POSITIONS.length} AS called_bases",
    ]
    segments = intervals.selectExpr(*segment_exprs)
    hot_keys = HotKeys(intervals, keys)
    if hot_keys.would_overload:
        flagged = hot_keys.with_splits(intervals)
        tile_keys = [*keys, "tile"]
        pieces = (
            split_into_tiles(flagged.where("_splits > 1").distinct(), tile_width)
            .repartition(*tile_keys)
            .groupBy(*tile_keys, "piece_start", "piece_end")
            .agg(
                *exprs(
                    "count_if(piece_start = start_pos)", "piece_end - piece_start + 1"
                )
            )
            .toDF(*tile_keys, *_MEASURES)
        )
        tile_segments = _stitch_partitions(pieces, tile_keys, gap_percent).drop("tile")
        segments = (
            flagged.where("(_splits > 1) IS NOT TRUE")
            .selectExpr(*segment_exprs)
            .union(tile_segments)
        )
    return _stitch_partitions(segments.repartition(*keys).distinct(), keys, gap_percent)


def _stitch_partitions(
    segments: DataFrame, keys: Sequence[str], gap_percent: int
) -> DataFrame:
    """Stitch distinct segments that are partitioned by `keys`, in one pass over each sorted partition."""

    def can_merge(left_start, left_end, start, end):
        return 100 * (start - left_end - 1) < gap_percent * (end - left_start + 1)

    def merge_segments(rows):
        """Merge each segment with qualifying segments of its group from the top of the stack, then push it."""
        stack = []
        for row_index, group_id, start, end, fragments, bases in rows:
            while (
                stack
                and stack[-1][1] == group_id
                and can_merge(*stack[-1][2:4], start, end)
            ):
                _, _, left_start, left_end, left_fragments, left_bases = stack.pop()
                bases += left_bases - max(min(end, left_end) - start + 1, 0)
                start = left_start
                end = max(end, left_end)
                fragments = fragments + left_fragments
            stack.append((row_index, group_id, start, end, fragments, bases))
        return np.array(stack, dtype=np.int64).reshape(-1, 6)

    def stitch_table(table):
        """Return the stitched table and the number of its rows that precede the last group."""
        is_group_start = np.zeros(table.num_rows, dtype=bool)
        for key in keys:
            is_group_start[1:] |= pc.not_equal(
                table[key][1:], table[key][:-1]
            ).to_numpy()
        group_ids = np.cumsum(is_group_start)
        start, end, *totals = (table[name].to_numpy() for name in _MEASURES)
        rows = np.column_stack(
            [np.arange(table.num_rows), group_ids, start, end, *totals]
        )
        # Most groups have nothing to merge and skip the Python loop.
        is_mergeable = ~is_group_start[1:] & can_merge(
            start[:-1], end[:-1], start[1:], end[1:]
        )
        needs_merge = np.isin(group_ids, group_ids[1:][is_mergeable])
        merged = merge_segments(rows[needs_merge].tolist())
        keep_mask = ~needs_merge
        rows[merged[:, 0]], keep_mask[merged[:, 0]] = merged, True
        columns = [
            *table.select(keys).filter(keep_mask).columns,
            *rows[keep_mask, 2:].T,
        ]
        return pa.table(columns, schema=table.schema), np.count_nonzero(
            group_ids[keep_mask] < group_ids[-1]
        )

    def stitch_partition(batches):
        pending_batches = []
        for batch in batches:
            stitched, n_complete = stitch_table(
                pa.Table.from_batches([*pending_batches, batch])
            )
            yield from stitched[:n_complete].to_batches()
            pending_batches = stitched[n_complete:].to_batches()
        yield from pending_batches

    return segments.sortWithinPartitions(*keys, *POSITIONS).mapInArrow(
        stitch_partition, segments.schema
    )
