"""Derive CNV regions, carrier depth, clusters and cohort frequencies from overlaps between calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.calls import CNV_ID, variant_id
from cnvlake.functions.intervals import POSITIONS, Span, bin_index, explode_bins
from cnvlake.functions.sql import PRECEDING_ROWS_FRAME, exprs, over
from cnvlake.operators.interval_join import SegmentIndex
from cnvlake.operators.lookup import Lookup
from cnvlake.operators.reciprocal import SimilarityClusters, count_similar
from cnvlake.operators.stitching import stitch_intervals
from cnvlake.operators.sweep import TILE_WIDTH, depth_track, merge_intervals
from cnvlake.plans.calls import distinct_variants, valid_calls
from cnvlake.session import checkpoint

# Calls must match on these columns to represent the same event.
_TRACK_KEYS = ["genome_version", "chrom", "cnv_type"]
_VARIANT_KEYS = [*_TRACK_KEYS, *POSITIONS]


def copy_number_regions(calls: DataFrame) -> DataFrame:
    """Merge each cohort's overlapping calls into regions, with call, variant and sample counts."""
    keys = ["genome_version", "cohort_tag", "chrom", "cnv_type"]
    calls = valid_calls(calls).select(*keys, *POSITIONS, "sample_id")
    region_span = Span("region_start", "region_end")
    regions = merge_intervals(calls, keys).toDF(
        *keys, *region_span, "n_calls", "n_variants"
    )
    # Tag calls with a surrogate key instead of the region columns; the checkpoint keeps the IDs stable.
    regions = checkpoint(
        regions.selectExpr("*", "monotonically_increasing_id() AS region")
    )
    sample_counts = (
        SegmentIndex(regions.select(*keys, *region_span, "region"), keys, region_span)
        .locate(calls, "start_pos")
        .groupBy("region")
        .agg(F.expr("count(DISTINCT sample_id) AS n_samples"))
    )
    return (
        regions.join(sample_counts, "region")
        .drop("region")
        .withColumnsRenamed(dict(zip(region_span, POSITIONS)))
    )


def carrier_depth(calls: DataFrame) -> DataFrame:
    """Build a depth track of the number of deletion or duplication carriers at each base."""
    return depth_track(valid_calls(calls), _TRACK_KEYS, "sample_id").selectExpr(
        *_VARIANT_KEYS, "depth AS carriers"
    )


def stitch_calls(calls: DataFrame, gap_percent: int = 20) -> DataFrame:
    """Merge events that the CNV caller split into fragments, within each sample and batch."""
    keys = ["genome_version", "sample_id", "batch_id", "chrom", "cnv_type"]
    return stitch_intervals(valid_calls(calls), keys, gap_percent)


def variant_clusters(calls: DataFrame) -> DataFrame:
    """Assign variants to single-linkage clusters at 70% reciprocal overlap.

    Each cluster takes the ID of its first variant and includes its bounds, variant count and sample count.
    """
    variants = checkpoint(distinct_variants(calls))
    clusters = SimilarityClusters(variants, _TRACK_KEYS)
    members = clusters.label(variants)
    extents = members.groupBy("cluster").agg(
        *exprs(
            "min(struct(start_pos, end_pos)) AS first",
            "count(*) AS size",
            "max(end_pos) AS cluster_end",
        )
    )
    sample_counts = (
        clusters.label(valid_calls(calls).select(*_VARIANT_KEYS, "sample_id"))
        .groupBy("cluster")
        .agg(F.expr("count(DISTINCT sample_id) AS cluster_samples"))
    )
    return (
        Lookup(extents.join(sample_counts, "cluster"), ["cluster"])
        .join(members)
        .selectExpr(
            "genome_version",
            f"{CNV_ID} AS cnv_id",
            f"{variant_id(Span('first.start_pos', 'first.end_pos'))} AS cluster_id",
            "size AS cluster_variants",
            "cluster_samples",
            "first.start_pos AS cluster_start",
            "cluster_end",
        )
    )


def cohort_frequencies(calls: DataFrame) -> DataFrame:
    """Compute each variant's exact carrier count, and its carrier count and frequency at 70% reciprocal overlap.

    Every call similar to a variant covers the variant's midpoint, so a sample can only be double-counted
    if two of its calls overlap. Those calls keep their sample ID in `owner` for deduplication, while all
    others, the vast majority, are pre-aggregated into one weight per variant.
    """
    calls = valid_calls(calls)
    tile_keys = [*_TRACK_KEYS, "tile"]
    window_keys = ["sample_id", *tile_keys]
    overlaps_in_sample = f"""start_pos <= max(end_pos) {over(window_keys, "start_pos, end_pos", PRECEDING_ROWS_FRAME)}
                           OR lead(start_pos) {over(window_keys, "start_pos, end_pos")} <= end_pos"""
    weighted_calls = checkpoint(
        calls.select("sample_id", *_VARIANT_KEYS)
        .distinct()
        .selectExpr("*", f"{explode_bins(POSITIONS, TILE_WIDTH)} AS tile")
        .selectExpr(
            *tile_keys,
            *POSITIONS,
            f"if({overlaps_in_sample}, sample_id, NULL) AS owner",
        )
        .groupBy(*tile_keys, *POSITIONS, "owner")
        .agg(F.expr("if(owner IS NULL, count(*), NULL) AS weight"))
    )
    variants = checkpoint(
        weighted_calls.where(
            f"tile = {bin_index('start_pos + (end_pos - start_pos) DIV 2', TILE_WIDTH)}"
        )
        .groupBy(*tile_keys, *POSITIONS)
        .agg(F.expr("sum(coalesce(weight, 1)) AS exact_carriers"))
    )
    sample_counts = calls.groupBy("genome_version").agg(
        F.expr("count(DISTINCT sample_id) AS n_samples")
    )
    return (
        Lookup(sample_counts, ["genome_version"])
        .join(count_similar(variants, weighted_calls, tile_keys))
        .selectExpr(
            "genome_version",
            f"{CNV_ID} AS cnv_id",
            "exact_carriers",
            "similar AS similar_carriers",
            "similar / n_samples AS frequency",
        )
    )
