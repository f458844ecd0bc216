"""Reciprocal overlap operators. Two intervals are similar if each covers at least a given percentage of the other.

Similar intervals have similar lengths and nearby starts. Each interval is therefore assigned to one cell,
keyed by its length rounded down to a power of two and by its start on a grid of that width. A search
probes about four cells, and short intervals are never compared with much longer ones that span them.

When both sides grow with the data, a single locus can hold millions of similar intervals, too many to
compare pairwise. `count_similar` and `SimilarityClusters` therefore resolve whole groups of intervals
from their bounds, and compare individual ones only where the bounds are inconclusive. Both are exact.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.intervals import POSITIONS, Span, overlaps_reciprocally
from cnvlake.functions.sql import exprs
from cnvlake.operators.components import connected_components
from cnvlake.operators.lookup import Lookup
from cnvlake.operators.polygons import (
    signed_parts,
    tighten_bounds,
    sum_weights_in_polygons,
)
from cnvlake.session import checkpoint, ship_package

MIN_OVERLAP_PERCENT = 70
# A box with more targets than this is tested by its bounds before any pairwise comparison.
BOX_CAPACITY = 1024
# Approximate number of targets, and of sources, per sweep task in a skewed cell.
SWEEP_ROWS = 1_000_000
# An owner with more sources than this in one cell could produce too many inclusion-exclusion terms.
FEW_SOURCES_THRESHOLD = 16

# With at most this many rows on one side, pairwise comparison costs no more than a sweep.
_SMALL_GROUP_SIZE = 4
_SOURCE_SPAN = Span("source_start", "source_end")
_CELL_KEYS = ["_scale", "_x", "_y"]
_BOX_KEYS = ["_box_x", "_box_y"]
_FACES = range(6)
# The intervals similar to a given interval form a hexagon in the (start, end) plane. These are its sides in order.
_FACES_IN_ORDER = (0, 3, 4, 1, 2, 5)
_SIDE_COLUMNS = [f"_side_{i}" for i in _FACES_IN_ORDER]
_SIMILAR_COUNT_SQL = "coalesce(sum(weight), 0) + count(DISTINCT owner) AS similar"


def reciprocal_join(
    df: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    target_span: Span,
    how: str = "inner",
    percent: int = MIN_OVERLAP_PERCENT,
) -> DataFrame:
    """Join each row to the targets whose `target_span` reciprocally overlaps its `start_pos` to `end_pos` interval.

    Only the targets are replicated across cells, so `how` may also be `left`.
    """
    lookup = Lookup(
        _explode_to_nearby_cells(targets, target_span, target_span, percent),
        [*keys, *_CELL_KEYS],
    )
    return lookup.join(
        _with_cell_keys(df), how, overlaps_reciprocally(POSITIONS, target_span, percent)
    ).drop(*_CELL_KEYS)


def count_similar(
    targets: DataFrame,
    sources: DataFrame,
    keys: Sequence[str],
    percent: int = MIN_OVERLAP_PERCENT,
    capacity: int = BOX_CAPACITY,
    sweep_rows: int = SWEEP_ROWS,
    few_sources: int = FEW_SOURCES_THRESHOLD,
) -> DataFrame:
    """Return the targets that are similar to at least one source, with the weighted source count as `similar`.

    Both inputs must contain `keys`, `start_pos` and `end_pos` and should be checkpointed; targets must be distinct.
    Each source has either a `weight`, which is added to the count, or an `owner`, which is counted once
    however many of its sources match. The other of the two columns is null.

    In skewed cells, weights are summed by sorted sweeps that never enumerate source-target pairs.
    Owners are swept too: the region matched by an owner's sources is decomposed into polygons whose weights
    sum to 1 throughout it. Only owners with more than `few_sources` sources in a cell use box subdivision.
    The last three arguments affect performance only.
    """
    columns = targets.columns
    cell_keys = [*keys, *_CELL_KEYS]
    targets = _with_cell_keys(targets)
    sources = _explode_to_nearby_cells(
        sources.withColumnsRenamed(dict(zip(POSITIONS, _SOURCE_SPAN))),
        _SOURCE_SPAN,
        _SOURCE_SPAN,
        percent,
    )
    block_count_expr = f"ceil(_targets / {sweep_rows}) AS _target_blocks"
    skewed_cells = Lookup(
        _find_skewed_cells(targets, sources, cell_keys, capacity).selectExpr(
            *cell_keys, block_count_expr
        ),
        cell_keys,
    )
    if skewed_cells.is_empty:
        return _count_pairwise(targets, sources, columns, cell_keys, percent)

    owned_sources = checkpoint(
        skewed_cells.join(sources.where("owner IS NOT NULL"), "semi")
    )
    hot_owners = Lookup(
        owned_sources.groupBy(*cell_keys, "owner")
        .count()
        .where(f"count > {few_sources}")
        .drop("count"),
        [*cell_keys, "owner"],
    )
    faces = _faces(_SOURCE_SPAN, percent)
    bounds = [f"-({faces[i]}) AS _side_{i}" for i in _FACES_IN_ORDER]
    source_polygons = skewed_cells.join(
        sources.where("weight IS NOT NULL"), "semi"
    ).selectExpr(*cell_keys, "weight", *bounds)
    owner_polygons = _union_areas(
        hot_owners.join(owned_sources, "anti").selectExpr(*cell_keys, "owner", *bounds),
        cell_keys,
        percent,
    )
    polygons = (
        source_polygons.union(owner_polygons)
        .groupBy(*cell_keys, *_SIDE_COLUMNS)
        .agg(F.expr("sum(weight) AS weight"))
    )
    polygons = skewed_cells.join(checkpoint(polygons.where("weight != 0")))
    partial_counts = [
        _count_pairwise(
            skewed_cells.join(targets, "anti"),
            skewed_cells.join(sources, "anti"),
            columns,
            cell_keys,
            percent,
        ),
        _sum_weights_by_sweep(
            skewed_cells.join(targets),
            polygons,
            columns,
            cell_keys,
            percent,
            sweep_rows,
        ),
    ]
    if not hot_owners.is_empty:
        candidate_targets = Lookup(
            hot_owners.table.select(*cell_keys).distinct(), cell_keys
        ).join(targets, "semi")
        partial_counts += _count_by_boxes(
            candidate_targets,
            hot_owners.join(owned_sources, "semi"),
            columns,
            cell_keys,
            percent,
            capacity,
        )
    total = F.expr("sum(similar) AS similar")
    return (
        reduce(DataFrame.union, partial_counts)
        .groupBy(*columns)
        .agg(total)
        .where("similar > 0")
    )


def _find_skewed_cells(
    targets: DataFrame, sources: DataFrame, cell_keys: list[str], capacity: int
) -> DataFrame:
    """Find cells with too many pairs to enumerate. At the edge of a locus, these have few `_targets` and many sources."""
    tagged_df = targets.selectExpr(*cell_keys, "true AS _is_target").union(
        sources.selectExpr(*cell_keys, "false")
    )
    cell_counts = tagged_df.groupBy(*cell_keys).agg(
        *exprs(
            "count_if(_is_target) AS _targets", "count_if(NOT _is_target) AS _sources"
        )
    )
    count_columns = "_targets, _sources"
    return cell_counts.where(
        f"greatest({count_columns}) > {capacity} AND least({count_columns}) > {min(capacity, _SMALL_GROUP_SIZE)}"
    )


def _count_pairwise(
    targets: DataFrame,
    sources: DataFrame,
    columns: list[str],
    cell_keys: list[str],
    percent: int,
) -> DataFrame:
    pairs = Lookup(targets.drop(*_BOX_KEYS), cell_keys).join(
        sources, where=overlaps_reciprocally(_SOURCE_SPAN, POSITIONS, percent)
    )
    return pairs.groupBy(*columns).agg(F.expr(_SIMILAR_COUNT_SQL))


def _count_by_boxes(
    targets: DataFrame,
    sources: DataFrame,
    columns: list[str],
    cell_keys: list[str],
    percent: int,
    capacity: int,
) -> Iterator[DataFrame]:
    """Yield partial counts by repeatedly subdividing each cell into smaller boxes.

    A source that matches every target in a box is counted once for the whole box. Only sources for which
    the box's bounds are inconclusive are passed down to the next level.
    """
    box_keys = [*cell_keys, *_BOX_KEYS]
    faces = _faces(POSITIONS, percent)
    source_faces = _faces(_SOURCE_SPAN, percent)
    bounds = exprs(
        *(f"{agg}({faces[i]}) AS _{agg}_{i}" for i in _FACES for agg in ("min", "max"))
    )
    may_match, all_match = (
        _similarity_condition([f"_{agg}_{i}" for i in _FACES], source_faces)
        for agg in ("min", "max")
    )
    for depth in count(1, 2):
        shift = f"greatest(_scale - {depth}, 0)"
        targets = targets.selectExpr(
            "*",
            f"shiftright(start_pos, {shift}) AS _box_x",
            f"shiftright(end_pos, {shift}) AS _box_y",
        )
        boxes = targets.groupBy(*box_keys).agg(F.expr("count(*) AS _size"), *bounds)
        dense_boxes = Lookup(boxes.where(f"_size > {capacity}"), box_keys)
        yield _count_pairwise(
            dense_boxes.join(targets, "anti"), sources, columns, cell_keys, percent
        )
        if dense_boxes.is_empty:
            return

        targets = checkpoint(dense_boxes.join(targets, "semi"))
        candidates = Lookup(dense_boxes.table, cell_keys).join(sources, where=may_match)
        candidates = checkpoint(
            candidates.selectExpr(
                *sources.columns, *_BOX_KEYS, f"{all_match} AS _settled"
            )
        )
        resolved_df = candidates.where("_settled")
        unresolved_df = candidates.where("NOT _settled").drop("_settled")
        yield Lookup(
            resolved_df.groupBy(*box_keys).agg(F.expr(_SIMILAR_COUNT_SQL)), box_keys
        ).join(targets).select(*columns, "similar")
        if unresolved_df.isEmpty():
            return
        # Exclude owners that already matched a whole box, to avoid double counting them in its sub-boxes.
        counted_owners = Lookup(
            resolved_df.select(*box_keys, "owner").distinct(), [*box_keys, "owner"]
        )
        targets = _box_as_cell(targets)
        sources = _box_as_cell(counted_owners.join(unresolved_df, "anti"))


def _union_areas(polygons: DataFrame, cell_keys: list[str], percent: int) -> DataFrame:
    """Decompose the union of each owner's polygons in a cell into weighted polygons, bounded by `_SIDE_COLUMNS`."""
    ship_package(polygons.sparkSession)
    normals = [_face_slopes(percent)[i ^ 1] for i in _FACES_IN_ORDER]

    def decompose_unions(batches):
        for batch in batches:
            terms_by_owner = enumerate(map(signed_parts, batch["areas"].to_pylist()))
            rows = [
                (owner_index, weight, *term)
                for owner_index, terms in terms_by_owner
                for term, weight in terms.items()
            ]
            owner_indices, weights, *bounds = (
                np.array(rows, np.int64).reshape(-1, 2 + len(_SIDE_COLUMNS)).T
            )
            bounds, is_nonempty = tighten_bounds(np.column_stack(bounds), normals)
            arrays = [
                *batch.select(cell_keys).take(owner_indices).columns,
                weights,
                *bounds.T,
            ]
            yield pa.record_batch(
                arrays, [*cell_keys, "weight", *_SIDE_COLUMNS]
            ).filter(is_nonempty)

    grouped_df = (
        polygons.groupBy(*cell_keys, "owner")
        .agg(F.collect_list(F.array(*_SIDE_COLUMNS)).alias("areas"))
        .drop("owner")
    )
    return grouped_df.mapInArrow(
        decompose_unions,
        polygons.selectExpr(
            *cell_keys, "bigint(NULL) AS weight", *_SIDE_COLUMNS
        ).schema.toNullable(),
    )


def _sum_weights_by_sweep(
    targets: DataFrame,
    polygons: DataFrame,
    columns: list[str],
    cell_keys: list[str],
    percent: int,
    sweep_rows: int,
) -> DataFrame:
    """Return each target's `columns` with a partial sum, `similar`, per block of polygons in its cell, omitting zeros."""
    ship_package(targets.sparkSession)
    block_counts = Lookup(
        polygons.groupBy(*cell_keys).agg(
            F.expr(f"ceil(count(*) / {sweep_rows}) AS _source_blocks")
        ),
        cell_keys,
    )
    tile_keys = [*cell_keys, "_target_block", "_source_block"]

    def group_by_tile(
        df: DataFrame, block_column: str, other_block_column: str, *value_columns: str
    ):
        block_expr = f"pmod(xxhash64({', '.join([*value_columns, *_SIDE_COLUMNS])}), {block_column}s) AS {block_column}"
        replicate_expr = (
            f"explode(sequence(0L, {other_block_column}s - 1)) AS {other_block_column}"
        )
        key_exprs = (f"{name} AS {name}" for name in cell_keys)
        return (
            block_counts.join(df)
            .selectExpr(
                *key_exprs, *value_columns, *_SIDE_COLUMNS, block_expr, replicate_expr
            )
            .groupBy(*tile_keys)
        )

    def sweep_tile(tile_targets: pa.Table, tile_polygons: pa.Table) -> pa.Table:
        projections, bounds = (
            np.column_stack(table.select(_SIDE_COLUMNS).columns)
            for table in (tile_targets, tile_polygons)
        )
        weight_sums = sum_weights_in_polygons(
            -bounds, tile_polygons["weight"].to_numpy(), -projections
        )
        return tile_targets.select(columns).append_column("similar", [weight_sums])

    faces = _faces(POSITIONS, percent)
    projected_targets = targets.selectExpr(
        "*", *(f"{faces[i ^ 1]} AS _side_{i}" for i in _FACES)
    )
    tiles = group_by_tile(
        projected_targets,
        "_target_block",
        "_source_block",
        *(name for name in columns if name not in cell_keys),
    ).cogroup(group_by_tile(polygons, "_source_block", "_target_block", "weight"))
    schema = targets.selectExpr(*columns, "bigint(NULL) AS similar").schema
    return tiles.applyInArrow(sweep_tile, schema).where("similar != 0")


class SimilarityClusters:
    """Single-linkage clusters, by reciprocal overlap, of the `intervals` that share `keys`.

    Starts and ends are binned on a grid fine enough that all intervals in a square are similar to each
    other. The squares, whose number is bounded by the genome size, serve as the graph's nodes. Edges are
    first found by comparing the squares' boundary intervals. The few pairs of squares that remain in
    different clusters even though their bounds allow an edge are then checked exhaustively.
    """

    def __init__(
        self,
        intervals: DataFrame,
        keys: Sequence[str],
        percent: int = MIN_OVERLAP_PERCENT,
    ):
        self._percent = percent
        self._square = [*keys, "_scale", "_square_x", "_square_y"]
        members = self._with_square(intervals.select(*keys, *POSITIONS))
        squares = self._squares(members, keys)
        neighbours = checkpoint(self._neighbours(squares, keys))
        self._clusters = squares.selectExpr(*self._square, "_node", "_node AS cluster")
        self._merge(neighbours.where("_linked").select("_node", "_other"))
        unresolved_pairs = checkpoint(
            self._between_clusters(neighbours.where("NOT _linked"))
        )
        if not unresolved_pairs.isEmpty():
            self._merge(self._hidden_links(unresolved_pairs, squares, members))

    def label(self, df: DataFrame) -> DataFrame:
        """Add `cluster`, an arbitrary numeric ID, to rows whose intervals were part of the clustering input."""
        return self._labels.join(self._with_square(df)).select(*df.columns, "cluster")

    def _with_square(self, df: DataFrame) -> DataFrame:
        squares_per_cell = math.ceil(
            max(2 * self._percent, 100) / (100 - self._percent)
        )
        x, y = (
            f"shiftright({squares_per_cell} * {position}, _scale)"
            for position in POSITIONS
        )
        return _with_cell_keys(df).selectExpr(
            "*", f"{x} AS _square_x", f"{y} AS _square_y"
        )

    def _squares(self, members: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each non-empty square with its boundary interval for every face and a node ID in genomic order."""
        boundary_exprs = (
            f"min(struct({face} AS face, start_pos, end_pos))"
            for face in _faces(POSITIONS, self._percent)
        )
        return checkpoint(
            members.groupBy(*self._square, "_x", "_y")
            .agg(F.expr(f"array({', '.join(boundary_exprs)}) AS _rim"))
            .orderBy(*keys, F.expr("_rim[0].start_pos"), *self._square[len(keys) :])
            .selectExpr("*", "monotonically_increasing_id() AS _node")
        )

    def _neighbours(self, squares: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return pairs of squares whose bounds allow an edge, flagged `_linked` if any boundary intervals match."""
        inner_span = Span("array_max(_rim.start_pos)", "array_min(_rim.end_pos)")
        outer_span = Span("array_min(_rim.start_pos)", "array_max(_rim.end_pos)")
        probes = _explode_to_nearby_cells(
            squares.select(*keys, "_node", "_rim"),
            inner_span,
            outer_span,
            self._percent,
        )
        lookup = Lookup(
            squares.selectExpr(
                *keys, *_CELL_KEYS, "_node AS _other", "_rim AS _other_rim"
            ),
            [*keys, *_CELL_KEYS],
        )
        pairs = lookup.join(
            probes,
            where=f"_node < _other AND {_similarity_condition(_boundary_faces('_rim'), _boundary_faces('_other_rim'))}",
        )
        left_span = Span("a.start_pos", "a.end_pos")
        right_span = Span("b.start_pos", "b.end_pos")
        is_similar = overlaps_reciprocally(left_span, right_span, self._percent)
        return pairs.selectExpr(
            "_node",
            "_other",
            f"exists(_rim, a -> exists(_other_rim, b -> {is_similar})) AS _linked",
        )

    def _merge(self, edges: DataFrame) -> None:
        """Merge the clusters connected by `edges`."""
        merged_df = Lookup(
            connected_components(edges).toDF("cluster", "_into"), ["cluster"]
        ).join(self._clusters, "left")
        labels = merged_df.selectExpr(
            *self._square, "_node", "coalesce(_into, cluster) AS cluster"
        )
        self._labels = Lookup(labels, self._square)
        self._clusters = self._labels.table

    def _between_clusters(self, pairs: DataFrame) -> DataFrame:
        clusters = self._clusters.select("_node", "cluster")
        labelled_pairs = pairs.join(clusters, "_node").join(
            clusters.toDF("_other", "other_cluster"), "_other"
        )
        return labelled_pairs.where("cluster != other_cluster")

    def _hidden_links(
        self, unresolved_pairs: DataFrame, squares: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Find cluster pairs linked by interior intervals, comparing only those that satisfy the other square's bounds."""
        pair_keys = ["cluster", "other_cluster"]
        both_directions = "stack(2, true, _node, _other, false, _other, _node) AS (_first, _node, _other)"
        directed_pairs = (
            unresolved_pairs.selectExpr(*pair_keys, both_directions)
            .join(squares.select(*self._square, "_node"), "_node")
            .join(squares.selectExpr("_node AS _other", "_rim"), "_other")
        )
        may_match = _similarity_condition(
            _boundary_faces("_rim"), _faces(POSITIONS, self._percent)
        )
        candidates = Lookup(directed_pairs, self._square).join(members, where=may_match)
        candidates = checkpoint(
            candidates.select(*pair_keys, *POSITIONS, "_first").distinct()
        )
        sources = candidates.where("NOT _first").selectExpr(
            *pair_keys, *POSITIONS, "1L AS weight", "string(NULL) AS owner"
        )
        return count_similar(
            candidates.where("_first"), sources, pair_keys, self._percent
        ).select(*pair_keys)


def _faces(span: Span, percent: int) -> list[str]:
    """Return an interval's six linear terms (faces) for `_similarity_condition`, in hundredths of a base.

    A match must overlap `percent` of the interval's bases. The first two faces test whether the other
    interval starts early enough, the next two whether it ends late enough, and the last two whether
    it is long enough.
    """
    min_overlap = f"{percent} * {span.length}"
    start = f"100 * ({span.start})"
    end = f"100 * ({span.end} + 1)"
    return [
        start,
        f"{min_overlap} - {end}",
        f"-{end}",
        f"{min_overlap} + {start}",
        min_overlap,
        f"-100 * {span.length}",
    ]


def _face_slopes(percent: int) -> list[tuple[int, int]]:
    """Return the gradient of each `_faces` term with respect to an interval's start and end."""
    return [
        (100, 0),
        (-percent, percent - 100),
        (0, -100),
        (100 - percent, percent),
        (-percent, percent),
        (100, -100),
    ]


def _similarity_condition(faces: Sequence[str], other_faces: Sequence[str]) -> str:
    """Build the similarity predicate: each face of one interval plus the paired face of the other is at most 0.

    Given a group's minimum faces, it tests whether any member could be similar; given the maximum
    faces, whether all members are.
    """
    return " AND ".join(f"({faces[i]}) + ({other_faces[i ^ 1]}) <= 0" for i in _FACES)


def _boundary_faces(boundary_column: str) -> list[str]:
    return [f"{boundary_column}[{i}].face" for i in _FACES]


def _scale(length: str) -> str:
    return f"int(log2({length}))"


def _with_cell_keys(df: DataFrame) -> DataFrame:
    scale = _scale(POSITIONS.length)
    return df.selectExpr(
        "*", f"{scale} AS _scale", f"shiftright(start_pos, {scale}) AS _x", "0L AS _y"
    )


def _explode_to_nearby_cells(
    df: DataFrame, inner_span: Span, outer_span: Span, percent: int
) -> DataFrame:
    """Explode each row to every cell that could hold a match for an interval between `inner_span` and `outer_span`."""
    min_length = f"({percent} * {inner_span.length} + 99) DIV 100"
    max_length = f"(100 * {outer_span.length}) DIV {percent}"
    first_cell = f"shiftright({inner_span.end} + 1 - {max_length}, _scale)"
    last_cell = f"shiftright({outer_span.end} + 1 - {min_length}, _scale)"
    return (
        df.where(f"{inner_span.start} <= {inner_span.end}")
        .selectExpr(
            "*",
            f"explode(sequence({_scale(min_length)}, {_scale(max_length)})) AS _scale",
        )
        .selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS _x", "0L AS _y"
        )
    )


def _box_as_cell(df: DataFrame) -> DataFrame:
    return df.drop("_x", "_y").withColumnsRenamed({"_box_x": "_x", "_box_y": "_y"})
