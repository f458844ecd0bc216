"""Sweep-line operations on genomic intervals: merging, overlap removal and coverage depth.

Input may be skewed toward one chromosome, sample or cohort, so each operation first runs within
tiles of about 1 Mb. Only the reduced per-tile results are combined across the chromosome.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cnvlake.functions.intervals import POSITIONS, bin_index, explode_bins
from cnvlake.functions.sql import PRECEDING_ROWS_FRAME, CUMULATIVE_FRAME, exprs, over

TILE_WIDTH = 2**20


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Merge overlapping intervals within `keys`, treating `end_pos` as inclusive.

    Returns `keys`, `start_pos` and `end_pos` for each merged interval, with its number of input rows
    (`n_rows`) and distinct intervals (`n_distinct`).
    """
    by_start = intervals.groupBy(*keys, "start_pos").agg(
        *exprs(
            "max(end_pos) AS end_pos",
            "count(*) AS n_rows",
            "count(DISTINCT end_pos) AS n_distinct",
        )
    )
    tiled = by_start.selectExpr("*", f"{bin_index('start_pos', tile_width)} AS tile")
    return _merge_overlapping(_merge_overlapping(tiled, [*keys, "tile"]), keys)


def _merge_overlapping(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    prev_max_end = f"max(end_pos) {over(keys, 'start_pos', PRECEDING_ROWS_FRAME)}"
    return (
        intervals.selectExpr("*", f"start_pos > {prev_max_end} AS opens_run")
        .selectExpr(
            "*",
            f"count_if(opens_run) {over(keys, 'start_pos', CUMULATIVE_FRAME)} AS run",
        )
        .groupBy(*keys, "run")
        .agg(
            *exprs(
                "min(start_pos) AS start_pos",
                "max(end_pos) AS end_pos",
                "sum(n_rows) AS n_rows",
                "sum(n_distinct) AS n_distinct",
            )
        )
        .drop("run")
    )


def split_into_tiles(intervals: DataFrame, tile_width: int = TILE_WIDTH) -> DataFrame:
    """Explode each interval into one row per overlapping `tile`, with clipped bounds `piece_start` and `piece_end`."""
    first_tile, last_tile = (bin_index(position, tile_width) for position in POSITIONS)
    return intervals.selectExpr(
        "*", f"{explode_bins(POSITIONS, tile_width)} AS tile"
    ).selectExpr(
        "*",
        f"if(tile = {first_tile}, start_pos, tile * {tile_width}) AS piece_start",
        f"if(tile = {last_tile}, end_pos, (tile + 1) * {tile_width} - 1) AS piece_end",
    )


def split_into_disjoint_pieces(
    intervals: DataFrame, keys: Sequence[str], tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Split each group's intervals, which must be distinct, into pieces that count every covered base once.

    Returns the rows of `split_into_tiles` plus `new_bases`, the number of trailing bases in the piece
    that no earlier piece in the group covers.
    """
    pieces = split_into_tiles(intervals, tile_width)
    prev_max_end = f"max(piece_end) {over([*keys, 'tile'], 'start_pos, end_pos', PRECEDING_ROWS_FRAME)}"
    return pieces.selectExpr(
        "*",
        f"greatest(piece_end - greatest({prev_max_end}, piece_start - 1), 0) AS new_bases",
    )


def depth_track(
    intervals: DataFrame, keys: Sequence[str], id_col: str, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Compute the maximal segments of constant, positive coverage depth.

    Returns `keys`, `start_pos`, `end_pos` and `depth`, the number of distinct `id_col` values covering
    the segment. Overlapping intervals with the same id count once.
    """
    tile_keys = [*keys, "tile"]
    deduplicated = intervals.groupBy(id_col, *keys, "start_pos").agg(
        *exprs("max(end_pos) AS end_pos")
    )
    depth_deltas = (
        split_into_disjoint_pieces(deduplicated, [id_col, *keys], tile_width)
        .where("new_bases > 0")
        .selectExpr(
            *tile_keys,
            "stack(2, piece_end - new_bases, 1, piece_end, -1) AS (boundary, step)",
        )
        .groupBy(*tile_keys, "boundary")
        .agg(*exprs("sum(step) AS step"))
        .where("step != 0")
    )
    segments = depth_deltas.selectExpr(
        *keys,
        "boundary + 1 AS start_pos",
        f"lead(boundary) {over(tile_keys, 'boundary')} AS end_pos",
        f"sum(step) {over(tile_keys, 'boundary', CUMULATIVE_FRAME)} AS depth",
    ).where("depth > 0")
    at_boundary = (
        f"start_pos % {tile_width} = 0 OR end_pos % {tile_width} = {tile_width - 1}"
    )
    return segments.where(f"NOT ({at_boundary})").unionByName(
        _merge_across_tiles(segments.where(at_boundary), keys)
    )


def _merge_across_tiles(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge equal-depth segments that were split at tile boundaries. The input has at most two per tile."""
    depth_keys = [*keys, "depth"]
    # Gaps and islands: contiguous segments share the same cumulative gap length.
    cumulative_gap = f"end_pos - sum({POSITIONS.length}) {over(depth_keys, 'start_pos', CUMULATIVE_FRAME)}"
    return (
        segments.selectExpr("*", f"{cumulative_gap} AS run")
        .groupBy(*depth_keys, "run")
        .agg(*exprs("min(start_pos) AS start_pos", "max(end_pos) AS end_pos"))
        .drop("run")
    )
