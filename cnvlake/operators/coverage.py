"""Compute the fraction of an interval covered by a set of regions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.intervals import POSITIONS, Span
from cnvlake.functions.sql import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    exprs,
    literal,
    literals,
    over,
)
from cnvlake.operators.interval_join import SegmentIndex

_MAX_POSITION = 2**63 - 1


class Coverage:
    """Prefix sums of the bases covered by each of several labelled region sets.

    An interval's covered base count is the prefix sum at its end minus the one at its start. Each
    interval therefore costs two lookups, regardless of its length or how many regions or sets it
    overlaps, and the input rows are never exploded or re-aggregated.

    `regions` must contain `keys`, `region_label`, and BED-style `start_pos` and `end_pos`. Overlapping
    and duplicate regions are allowed. Lower `bin_width` for sets with hundreds of regions per megabase.
    """

    def __init__(
        self,
        regions: DataFrame,
        keys: Sequence[str],
        labels: Sequence[str],
        bin_width: int = 2**20,
    ):
        self._labels = list(labels)
        segments = _build_coverage_segments(regions, list(keys), self._labels)
        self._stretch_columns = [name for name in segments.columns if name not in keys]
        self._index = SegmentIndex(segments, keys, Span("_from", "_to"), bin_width)

    def with_shares(
        self,
        df: DataFrame,
        span: Span = POSITIONS,
        closed: bool = False,
        prefix: str = "",
        where: str = "true",
    ) -> DataFrame:
        """Add or replace a `<prefix><label>_overlap` column per region set with the fraction of bases covered.

        By default, span coordinates are compared with the regions without conversion, as is the
        convention for calls: the first base is excluded, so full coverage gives (L - 1) / L.
        With `closed`, every base is included and full coverage gives 1. The fraction is null if a
        bound is null, the span is reversed or the row does not satisfy `where`.
        """
        df = self._with_totals(
            df, f"({span.start} - 1)" if closed else span.start, "_at_start"
        )
        df = self._with_totals(df, span.end, "_at_end")
        length = f"if({where} AND {span.start} <= {span.end}, double({span.end}) - {span.start} + 1, NULL)"
        overlap_fractions = {
            f"{prefix}{label}_overlap": F.expr(
                f"(_at_end_{i} - _at_start_{i}) / {length}"
            )
            for i, label in enumerate(self._labels)
        }
        prefix_sum_columns = [
            f"{name}_{i}"
            for name in ("_at_start", "_at_end")
            for i in range(len(self._labels))
        ]
        return df.withColumns(overlap_fractions).drop(*prefix_sum_columns)

    def _with_totals(
        self, df: DataFrame, position: str, column_prefix: str
    ) -> DataFrame:
        prefix_sum_exprs = [
            f"coalesce(_before_{i}, 0) + if(_inside_{i}, {position} - _from, 0) AS {column_prefix}_{i}"
            for i in range(len(self._labels))
        ]
        return (
            self._index.locate(df, position)
            .selectExpr("*", *prefix_sum_exprs)
            .drop(*self._stretch_columns)
        )


def _build_coverage_segments(
    regions: DataFrame, keys: list[str], labels: list[str]
) -> DataFrame:
    """Split each chromosome into segments wherever coverage by any region set starts or ends.

    For set i, `_inside_i` flags whether the segment is covered and `_before_i` counts the covered
    bases preceding it. The window functions process one row per distinct region boundary of a chromosome.
    """
    label_indices = range(len(labels))
    boundaries = (
        regions.where(f"start_pos < end_pos AND region_label IN ({literals(labels)})")
        .selectExpr(
            *keys,
            "region_label",
            "stack(2, start_pos, 1, end_pos, -1) AS (_from, step)",
        )
        .groupBy(*keys, "_from")
        .agg(
            *exprs(
                *(
                    f"sum(if(region_label = {literal(labels[i])}, step, 0)) AS step_{i}"
                    for i in label_indices
                )
            )
        )
    )
    inside_columns = [f"_inside_{i}" for i in label_indices]
    coverage_state = f"array({', '.join(inside_columns)})"
    window = over(keys, "_from")
    return (
        boundaries.selectExpr(
            "*",
            *(
                f"sum(step_{i}) {over(keys, '_from', CUMULATIVE_FRAME)} > 0 AS _inside_{i}"
                for i in label_indices
            ),
        )
        .selectExpr(
            "*", f"{coverage_state} <=> lag({coverage_state}) {window} AS unchanged"
        )
        .where("NOT unchanged")
        .selectExpr(
            *keys,
            "_from",
            f"lead(_from - 1L, 1, {_MAX_POSITION}) {window} AS _to",
            *inside_columns,
        )
        .selectExpr(
            "*",
            *(
                f"sum(if(_inside_{i}, _to - _from + 1, 0)) {over(keys, '_from', PRECEDING_ROWS_FRAME)} AS _before_{i}"
                for i in label_indices
            ),
        )
    )
