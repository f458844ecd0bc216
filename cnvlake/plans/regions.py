"""Build the region catalog and compute variant overlaps against it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.calls import CNV_ID, IS_PRIMARY_CHROMOSOME, PROBLEMATIC_LIMIT
from cnvlake.functions.intervals import Span, shared_bases
from cnvlake.functions.parsing import to_position
from cnvlake.functions.samples import SEX
from cnvlake.functions.sql import exprs, literals
from cnvlake.genome import PROBLEMATIC, X_REGIONS
from cnvlake.operators.coverage import Coverage
from cnvlake.operators.interval_join import IntervalIndex
from cnvlake.operators.lookup import Lookup
from cnvlake.operators.sweep import merge_intervals
from cnvlake.plans.calls import (
    VARIANT_KEYS,
    distinct_variants,
    region_coverage,
    valid_calls,
)
from cnvlake.sources.schemas import REGIONS

# Maps each problematic region type to the predicate that selects its lines from the downloaded tracks.
DOWNLOADED_REGION_FILTERS = {
    "segmentaldup": "track = 'segmental_dups'",
    "centromere": "track = 'bands' AND contains(raw_line, 'acen')",
    "telomere": "track = 'gaps' AND contains(raw_line, 'telomere')",
    "exclusion": "track = 'exclusions'",
}
_MANUAL_REGIONS = ("MHC", *X_REGIONS)
_X_REGION_MIN_OVERLAP = 0.5


def track_intervals(track_lines: DataFrame) -> DataFrame:
    """Parse raw track lines into labelled intervals on the primary chromosomes, keeping duplicates.

    Header lines, other contigs and lines with invalid coordinates are dropped.
    """
    cases = " ".join(
        f"WHEN {condition} THEN '{label}'"
        for label, condition in DOWNLOADED_REGION_FILTERS.items()
    )
    # The gap track has an extra field before the chromosome.
    chrom, start, end = (
        f"get(fields, if(track = 'gaps', 1, 0) + {offset})" for offset in range(3)
    )
    return (
        track_lines.where("NOT startswith(raw_line, '#')")
        .selectExpr("*", r"split(raw_line, '\t') AS fields")
        .selectExpr(
            f"{chrom} AS chrom",
            f"{to_position(start)} AS start_pos",
            f"{to_position(end)} AS end_pos",
            f"CASE {cases} WHEN track IN ({literals(_MANUAL_REGIONS)}) THEN track END AS region_label",
            "genome_version",
        )
        .where(
            f"region_label IS NOT NULL AND {IS_PRIMARY_CHROMOSOME} AND start_pos < end_pos"
        )
    )


def region_catalog(intervals: DataFrame) -> DataFrame:
    """Merge unreliable intervals of all types into problematic regions; `X_REGIONS` are only deduplicated."""
    is_x_region = f"region_label IN ({literals(X_REGIONS)})"
    merged = merge_intervals(
        intervals.where(f"NOT {is_x_region}"), ["genome_version", "chrom"]
    )
    problematic = merged.withColumn("region_label", F.lit(PROBLEMATIC)).select(*REGIONS)
    return problematic.unionByName(intervals.where(is_x_region).distinct())


def variant_region_pairs(calls: DataFrame, regions: DataFrame) -> DataFrame:
    """Left join variants to overlapping catalog regions; unmatched variants get nulls and an overlap of 0.

    As in the call database, coordinates are compared without conversion, so both end positions are exclusive.
    """
    variant_span = Span("start_pos", "end_pos - 1")
    region_span = Span("region_start", "region_end - 1")
    targets = regions.distinct().withColumnsRenamed(
        {"start_pos": "region_start", "end_pos": "region_end"}
    )
    variants = distinct_variants(calls)
    index = IntervalIndex(targets, ["genome_version", "chrom"], region_span)
    return index.left_join(variants, variants.columns, variant_span).selectExpr(
        "genome_version",
        f"{CNV_ID} AS cnv_id",
        "region_label",
        "region_start",
        "region_end",
        f"if(region_start IS NULL, 0, {shared_bases(variant_span, region_span)}) AS overlap_bp",
    )


def overlap_changes(cnv_db: DataFrame, coverage: Coverage) -> DataFrame:
    """Return variants whose problematic region overlap changes under `coverage`, with the effect on filtering."""
    build_columns = [name for name in cnv_db.columns if name == "genome_version"]
    variants = (
        valid_calls(cnv_db)
        .groupBy(
            *build_columns,
            *VARIANT_KEYS,
            F.expr("problematic_regions_overlap AS old_overlap"),
        )
        .agg(F.expr("count(*) AS call_rows"))
    )
    was_excluded, is_excluded = (
        f"{name} >= {PROBLEMATIC_LIMIT}" for name in ("old_overlap", "new_overlap")
    )
    return (
        coverage.with_shares(variants)
        .withColumnRenamed("problematic_regions_overlap", "new_overlap")
        .where("old_overlap != new_overlap")
        .selectExpr(
            *build_columns,
            f"{CNV_ID} AS cnv_id",
            "old_overlap",
            "new_overlap",
            "call_rows",
            f"""CASE WHEN ({was_excluded}) = ({is_excluded}) THEN 'same_side'
                     WHEN {is_excluded} THEN 'now_excluded' ELSE 'now_included' END AS effect""",
        )
    )


def x_region_rates(
    calls: DataFrame, regions: DataFrame, samples: DataFrame
) -> DataFrame:
    """Compute chrX carriers per thousand registered samples by build, sex, region and CNV type."""
    sample_sexes = samples.selectExpr("genome_version", "sample_id", f"{SEX} AS sex")
    coverage = region_coverage(regions.where("chrom = 'chrX'"), labels=X_REGIONS)
    cases = " ".join(
        f"WHEN {label}_overlap >= {_X_REGION_MIN_OVERLAP} THEN '{label}'"
        for label in X_REGIONS
    )
    labelled_calls = coverage.with_shares(
        valid_calls(calls).where("chrom = 'chrX'")
    ).selectExpr(
        "genome_version",
        "sample_id",
        *VARIANT_KEYS,
        f"CASE {cases} ELSE 'other' END AS x_region",
    )
    return (
        Lookup(sample_sexes, ["genome_version", "sample_id"])
        .join(labelled_calls)
        .groupBy("genome_version", "sex", "x_region", "cnv_type")
        .agg(
            *exprs(
                "count(DISTINCT sample_id) AS carriers",
                "count(DISTINCT start_pos, end_pos) AS n_variants",
            )
        )
        .join(
            sample_sexes.groupBy("genome_version", "sex").count(),
            ["genome_version", "sex"],
        )
        .selectExpr("* EXCEPT (count)", "1000 * carriers / count AS per_thousand")
    )
