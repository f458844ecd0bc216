"""Quality control for CNV calls: summary statistics, conflicts, batch concordance and outlier samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.calls import (
    CNV_ID,
    IS_IN_RELIABLE_SEQUENCE,
    LENGTH,
    QUALITY_COLUMN,
    QUALITY_THRESHOLD,
    variant_id,
)
from cnvlake.functions.intervals import POSITIONS, Span, shared_bases
from cnvlake.functions.parsing import finite
from cnvlake.functions.sql import exprs, literal
from cnvlake.genome import CNV_TYPES
from cnvlake.operators.coverage import Coverage
from cnvlake.operators.interval_join import overlap_join
from cnvlake.operators.lookup import Lookup
from cnvlake.operators.reciprocal import count_similar
from cnvlake.operators.statistics import weighted_median, with_dropped_round
from cnvlake.plans.calls import VARIANT_KEYS, valid_calls
from cnvlake.session import checkpoint

_MAX_SKETCH_TASKS = 10_000
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
_MEASURES = {
    "length": LENGTH,
    "num_probes": "num_probes",
    "confidence": "confidence",
    "two_algorithm_overlap": "two_algorithm_overlap",
}


def call_summary(calls: DataFrame, coverage: Coverage) -> DataFrame:
    """Roll up counts, median length and pass rate of valid calls by build, cohort and CNV type.

    `detail` is the number of grouping columns used for the row, from 1 to 3.
    """
    rollup_keys = ["genome_version", "cohort_tag", "cnv_type"]
    grouping_sets = ", ".join(
        f"struct({detail} AS detail, "
        + ", ".join(
            name if depth < detail else f"string(NULL) AS {name}"
            for depth, name in enumerate(rollup_keys)
        )
        + ")"
        for detail in range(1, len(rollup_keys) + 1)
    )
    explode_levels = f"explode(array({grouping_sets})) AS level"

    calls = valid_calls(calls)
    # Length and region overlap depend only on the variant, so pre-aggregate the calls.
    variants = calls.groupBy("genome_version", "cohort_tag", *VARIANT_KEYS).agg(
        *exprs(
            "count(*) AS calls",
            f"count_if({QUALITY_COLUMN} >= {QUALITY_THRESHOLD}) AS supported",
        )
    )
    variants = checkpoint(coverage.with_shares(variants))
    # Repartition by variant or sample before exploding each row into its rollup levels.
    by_variant = variants.repartition(*VARIANT_KEYS).selectExpr("*", explode_levels)
    call_stats = by_variant.groupBy("level").agg(
        *exprs(
            "sum(calls) AS n_calls",
            f"count(DISTINCT {', '.join(VARIANT_KEYS)}) AS n_variants",
            f"sum(if({IS_IN_RELIABLE_SEQUENCE}, supported, 0)) / sum(calls) AS passing_share",
        )
    )
    sample_counts = (
        calls.select(*rollup_keys, "sample_id")
        .distinct()
        .repartition("sample_id")
        .selectExpr("sample_id", explode_levels)
        .groupBy("level")
        .agg(F.expr("count(DISTINCT sample_id) AS n_samples"))
    )
    return (
        call_stats.join(sample_counts, "level")
        .join(
            weighted_median(
                variants.selectExpr("*", explode_levels), ["level"], LENGTH, "calls"
            ),
            "level",
        )
        .selectExpr(
            "level.*",
            "n_calls",
            "n_samples",
            "n_variants",
            "median AS median_length",
            "passing_share",
        )
    )


def _limit_sketch_partitions(calls: DataFrame) -> DataFrame:
    """Filter to valid calls and cap partitions by cluster size, as one task merges a cohort's partial sketches."""
    parallelism = calls.sparkSession.sparkContext.defaultParallelism
    return valid_calls(calls).coalesce(max(_MAX_SKETCH_TASKS, 2 * parallelism))


def call_quantiles(calls: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate length and quality percentiles per cohort and type, with relative rank error up to 1 / `accuracy`."""
    fractions = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in PERCENTILES)})"
    )
    summaries = ", ".join(
        f"""struct('{name}' AS measure, count({name}) AS n_values,
                   percentile_approx({name}, {fractions}, {accuracy}) AS quantiles)"""
        for name in _MEASURES
    )
    return (
        _limit_sketch_partitions(calls)
        .selectExpr(
            "cohort_tag",
            "cnv_type",
            *(f"{finite(value)} AS {name}" for name, value in _MEASURES.items()),
        )
        .groupBy("cohort_tag", "cnv_type")
        .agg(F.expr(f"array({summaries}) AS summaries"))
        .selectExpr("cohort_tag", "cnv_type", "inline(summaries)")
        .selectExpr("*", "posexplode(quantiles) AS (slot, approx_value)")
        .selectExpr(
            "cohort_tag",
            "cnv_type",
            "measure",
            f"array{PERCENTILES}[slot] AS percentile",
            "n_values",
            "approx_value",
        )
    )


def frequent_variants(calls: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find variants that account for at least `min_support` of a cohort's calls, in one pass with bounded memory.

    The frequent-items sketch is sized to keep the frequency error below 0.1 * `min_support`.
    There are therefore no false negatives, and no variant below 0.8 * `min_support` is returned.
    """
    cutoff = 0.9 * min_support
    top_k = int(1.25 / min_support) + 1
    max_items_tracked = int(50 / min_support)
    return (
        _limit_sketch_partitions(calls)
        .groupBy("cohort_tag")
        .agg(
            *exprs(
                "count(*) AS cohort_calls",
                f"approx_top_k({CNV_ID}, {top_k}, {max_items_tracked}) AS top",
            )
        )
        .selectExpr(
            "cohort_tag", "cohort_calls", "inline(top) AS (cnv_id, approx_calls)"
        )
        .where(f"approx_calls >= {cutoff}D * cohort_calls")
        .select("cohort_tag", "cnv_id", "cohort_calls", "approx_calls")
    )


def conflicting_calls(calls: DataFrame) -> DataFrame:
    """Find overlapping deletion/duplication pairs within a sample and batch; one call per pair must be wrong."""
    join_keys = ["genome_version", "sample_id", "batch_id", "chrom"]
    deletions, duplications = (
        valid_calls(calls)
        .where(f"cnv_type = '{kind}'")
        .select(*join_keys, *POSITIONS)
        .distinct()
        for kind in CNV_TYPES
    )
    dup_span = Span("dup_start", "dup_end")
    overlap_bp = shared_bases(POSITIONS, dup_span)
    return overlap_join(
        deletions, duplications.toDF(*join_keys, *dup_span), join_keys, dup_span
    ).selectExpr(
        *join_keys[:-1],
        f"{variant_id(POSITIONS, literal('DEL'))} AS del_cnv_id",
        f"{variant_id(dup_span, literal('DUP'))} AS dup_cnv_id",
        f"{overlap_bp} AS overlap_bp",
        f"{overlap_bp} / least({POSITIONS.length}, {dup_span.length}) AS shorter_share",
    )


def recall_concordance(calls: DataFrame) -> DataFrame:
    """Compute variant concordance between the first and last batch of each sample called in multiple batches."""
    sample_keys = ["genome_version", "sample_id"]
    batch_columns = ["first_batch_id", "last_batch_id"]
    calls = valid_calls(calls).select(*sample_keys, "batch_id", *VARIANT_KEYS)
    multi_batch_samples = (
        calls.groupBy(*sample_keys)
        .agg(
            *exprs("min(batch_id) AS first_batch_id", "max(batch_id) AS last_batch_id")
        )
        .where("first_batch_id < last_batch_id")
    )
    variants = checkpoint(
        Lookup(multi_batch_samples, sample_keys)
        .join(calls, where="batch_id IN (first_batch_id, last_batch_id)")
        .selectExpr(
            *sample_keys,
            *batch_columns,
            *VARIANT_KEYS,
            "batch_id = first_batch_id AS is_first",
        )
        .distinct()
    )
    other_batch = variants.selectExpr(
        *sample_keys,
        *VARIANT_KEYS,
        "NOT is_first AS is_first",
        "1L AS weight",
        "string(NULL) AS owner",
    )
    matched = count_similar(
        variants, other_batch, [*sample_keys, "chrom", "cnv_type", "is_first"]
    )

    def count_per_batch(df: DataFrame, suffix: str) -> DataFrame:
        counts = exprs(
            f"count_if(is_first) AS first_{suffix}",
            f"count_if(NOT is_first) AS last_{suffix}",
        )
        return df.groupBy(*sample_keys, *batch_columns).agg(*counts)

    return (
        count_per_batch(variants, "variants")
        .join(
            count_per_batch(matched, "matched"), [*sample_keys, *batch_columns], "left"
        )
        .fillna(0, ["first_matched", "last_matched"])
        .selectExpr(
            "*",
            "(first_matched + last_matched) / (first_variants + last_variants) AS concordance",
        )
    )


def outlier_samples(calls: DataFrame, max_deviations: int = 3) -> DataFrame:
    """Return each sample's variant count and the trimming round, if any, that drops it as a cohort outlier."""
    # Repartition first: duplicates within a sample are rare, so map-side deduplication would only spill.
    counts = (
        valid_calls(calls)
        .repartition("cohort_tag", "sample_id")
        .groupBy("cohort_tag", "sample_id")
        .agg(F.expr(f"count(DISTINCT {', '.join(VARIANT_KEYS)}) AS n_variants"))
    )
    return with_dropped_round(
        checkpoint(counts), ["cohort_tag"], "n_variants", max_deviations
    )
