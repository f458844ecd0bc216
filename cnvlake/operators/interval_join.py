"""Interval overlap joins, implemented as equi-joins on hierarchical bins.

Joining on chromosome and a range condition would compare every pair on a chromosome. Adding the bin to the
join key limits comparisons to nearby targets. Each interval is assigned to the finest level at which it spans
only a few bins, and pairs are matched at the coarser of their levels, which bounds replication at any length.
Bin widths affect performance only. A span whose start exceeds its end is empty and overlaps nothing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cnvlake.functions.intervals import (
    BINNED_BASES,
    POSITIONS,
    Span,
    bin_index,
    explode_bins,
    intersection,
    overlaps,
)
from cnvlake.operators.lookup import Lookup

BIN_WIDTH = 2**17
# Ratio between the bin widths of consecutive levels.
_BIN_GROWTH_FACTOR = 16
# Intervals that cross more bin boundaries than this are assigned to a coarser level.
_MAX_BIN_CROSSINGS = 8


def overlap_join(
    df: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    target_span: Span,
    bin_width: int = BIN_WIDTH,
) -> DataFrame:
    """Join each row to the targets whose `target_span` overlaps its `start_pos` to `end_pos` interval.

    Intended for inputs of similar size, as both sides are shuffled. Binning distributes a large group
    across many tasks. Use `IntervalIndex` when `targets` is much smaller than `df`.
    """
    bins = BinHierarchy(bin_width)
    candidates = bins.probes(df, POSITIONS).join(
        bins.filed(targets, target_span).hint("merge"), [*keys, *bins.columns]
    )
    return candidates.where(bins.meet_first(POSITIONS, target_span)).drop(*bins.columns)


class BinHierarchy:
    """Hierarchical bins, with two grids per level so that two finer intervals are not matched at a coarser level.

    Grid `2 * level` matches rows of that level with targets of the same or a finer level. Grid `2 * level + 1`
    matches targets of that level with rows of any finer level.
    """

    columns = ("_grid", "_bin")

    def __init__(self, finest_width: int = BIN_WIDTH):
        self._widths = [finest_width]
        while self._widths[-1] * _MAX_BIN_CROSSINGS < BINNED_BASES:
            self._widths.append(self._widths[-1] * _BIN_GROWTH_FACTOR)
        self._width = (
            f"array({', '.join(f'{width}L' for width in self._widths)})[_grid DIV 2]"
        )
        self._own_grids = range(0, 2 * len(self._widths), 2)

    def probes(self, df: DataFrame, span: Span) -> DataFrame:
        """Explode the probe side to one row per bin to search, emitting every input row at least once."""
        grids = [
            [base, *(grid + 1 for grid in self._own_grids if grid > base)]
            for base in self._own_grids
        ]
        return self._copies(
            df, Span(span.start, f"greatest({span.start}, {span.end})"), grids
        )

    def filed(self, targets: DataFrame, span: Span) -> DataFrame:
        """Explode each target to one row per bin in which it may be probed."""
        grids = [
            [
                grid
                for grid in (*self._own_grids, base + 1)
                if grid >= base and grid != 1
            ]
            for base in self._own_grids
        ]
        return self._copies(targets.where(f"{span.start} <= {span.end}"), span, grids)

    def meet_first(self, span: Span, target_span: Span) -> str:
        """Build an overlap predicate that deduplicates pairs by matching only in the bin where the overlap starts."""
        is_first_bin = (
            f"_bin <=> {bin_index(intersection(span, target_span).start, self._width)}"
        )
        return f"{span.start} <= {span.end} AND {overlaps(span, target_span)} AND {is_first_bin}"

    def is_first_probe(self, span: Span) -> str:
        return f"(_grid % 2 = 0 AND _bin = {bin_index(span.start, self._width)})"

    def _copies(
        self, df: DataFrame, span: Span, grids_by_level: list[list[int]]
    ) -> DataFrame:
        cases = (
            f"WHEN {bin_index(span.end, width)} - {bin_index(span.start, width)} <= {_MAX_BIN_CROSSINGS} "
            f"THEN array({', '.join(map(str, grids))})"
            for width, grids in zip(self._widths, grids_by_level)
        )
        exploded_df = df.selectExpr(
            "*", f"explode(CASE {' '.join(cases)} END) AS _grid"
        )
        return exploded_df.selectExpr("*", f"{explode_bins(span, self._width)} AS _bin")


class IntervalIndex:
    """A `Lookup` of target intervals, binned by a `BinHierarchy`."""

    def __init__(
        self,
        targets: DataFrame,
        keys: Sequence[str],
        span: Span,
        bin_width: int = BIN_WIDTH,
    ):
        self._grids = BinHierarchy(bin_width)
        self._lookup = Lookup(
            self._grids.filed(targets, span), [*keys, *BinHierarchy.columns]
        )
        self._span = span

    def join(self, df: DataFrame, span: Span = POSITIONS) -> DataFrame:
        """Inner join each row to the targets it overlaps by at least one base."""
        return self._pairs(df, span, "inner").drop(*BinHierarchy.columns)

    def left_join(
        self, df: DataFrame, id_columns: Sequence[str], span: Span = POSITIONS
    ) -> DataFrame:
        """Like `join`, but keep each unmatched row once, with null target columns.

        `id_columns` must uniquely identify a row. No extra shuffle is needed if `df` was just
        grouped by these columns.
        """
        is_match = f"{self._span.start} IS NOT NULL"
        return (
            self._pairs(df, span, "left")
            .where(f"{is_match} OR {self._grids.is_first_probe(span)}")
            .drop(*BinHierarchy.columns)
            .selectExpr(
                "*",
                f"count({self._span.start}) OVER (PARTITION BY {', '.join(id_columns)}) AS _matches",
            )
            .where(f"{is_match} OR _matches = 0")
            .drop("_matches")
        )

    def _pairs(self, df: DataFrame, span: Span, how: str) -> DataFrame:
        return self._lookup.join(
            self._grids.probes(df, span), how, self._grids.meet_first(span, self._span)
        )


class SegmentIndex:
    """A `Lookup` of disjoint segments for point queries.

    A single bin width is enough here, because at most one segment crosses each bin boundary.
    """

    def __init__(
        self,
        segments: DataFrame,
        keys: Sequence[str],
        span: Span,
        bin_width: int = BIN_WIDTH,
    ):
        binned_df = segments.where(f"{span.start} <= {span.end}").selectExpr(
            "*", f"{explode_bins(span, bin_width)} AS _bin"
        )
        self._lookup = Lookup(binned_df, [*keys, "_bin"])
        self._span = span
        self._width = bin_width

    def locate(self, df: DataFrame, position: str) -> DataFrame:
        """Left join each row to the segment containing its `position`, with nulls if there is none."""
        probes = df.selectExpr("*", f"{bin_index(position, self._width)} AS _bin")
        contains_position = (
            f"{self._span.start} <= {position} AND {position} <= {self._span.end}"
        )
        return self._lookup.join(probes, "left", contains_position).drop("_bin")
