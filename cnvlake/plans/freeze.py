"""Determine which calls are eligible for analysis and record an exclusion reason for the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.calls import (
    IS_INVALID,
    PROBLEMATIC_LIMIT,
    QUALITY_COLUMN,
    QUALITY_THRESHOLD,
)
from cnvlake.functions.sql import exprs, quoted
from cnvlake.operators.coverage import Coverage
from cnvlake.operators.lookup import Lookup
from cnvlake.plans.calls import call_database
from cnvlake.plans.quality import outlier_samples

STATUS_KEPT = "kept"
_SAMPLE_KEYS = ["genome_version", "sample_id"]
_COHORT_KEYS = ["genome_version", "cohort_tag"]


def with_status(
    calls: DataFrame,
    samples: DataFrame,
    coverage: Coverage,
    quality_column: str = QUALITY_COLUMN,
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Build the call database with each call's `status` and an independent `is_withdrawn` flag for its sample.

    The first matching status applies: `invalid`, `unregistered`, `withdrawn`, `superseded` by a later batch,
    `noisy_sample`, `problematic` sequence, `low_quality`, otherwise `kept`. Noisy samples are detected using only
    calls that pass the earlier checks. The quality check is skipped for cohorts whose quality column is all null.
    """
    quality = quoted(quality_column)
    registry = samples.groupBy(*_SAMPLE_KEYS).agg(
        F.expr("bool_or(withdrawn_at IS NOT NULL) AS is_withdrawn")
    )
    # Most samples are registered, not withdrawn and in a single batch. Omitting them avoids shuffling their calls.
    flagged_samples = (
        calls.where("sample_id IS NOT NULL")
        .groupBy(*_SAMPLE_KEYS)
        .agg(*exprs("min(batch_id) AS _earliest", "max(batch_id) AS _latest"))
        .join(registry, _SAMPLE_KEYS, "left")
        .where("is_withdrawn IS NOT FALSE OR _earliest < _latest")
        .selectExpr(
            *_SAMPLE_KEYS,
            "_latest",
            "is_withdrawn",
            "is_withdrawn IS NULL AS _is_unregistered",
        )
    )
    precheck = f"""CASE WHEN {IS_INVALID} THEN 'invalid'
                        WHEN _is_unregistered OR genome_version IS NULL THEN 'unregistered'
                        WHEN is_withdrawn THEN 'withdrawn' WHEN batch_id < _latest THEN 'superseded' END"""
    checked_calls = Lookup(flagged_samples, _SAMPLE_KEYS).join(
        calls, "left", may_be_skewed=False
    )
    checked_calls = checked_calls.selectExpr(
        "* EXCEPT (_latest, _is_unregistered)", f"{precheck} AS _standing"
    )

    outliers = outlier_samples(checked_calls.where("_standing IS NULL")).where(
        "dropped_round IS NOT NULL"
    )
    noisy_samples = Lookup(
        outliers.selectExpr("cohort_tag", "sample_id", "true AS _is_noisy"),
        ["cohort_tag", "sample_id"],
    )
    cohort_flags = Lookup(
        calls.groupBy(*_COHORT_KEYS).agg(
            F.expr(f"count({quality}) > 0 AS _is_measured")
        ),
        _COHORT_KEYS,
    )
    status = f"""CASE WHEN _standing IS NOT NULL THEN _standing WHEN _is_noisy THEN 'noisy_sample'
                      WHEN problematic_regions_overlap >= {PROBLEMATIC_LIMIT} THEN 'problematic'
                      WHEN coalesce({quality} < {float(threshold)}D, _is_measured, true) THEN 'low_quality'
                      ELSE '{STATUS_KEPT}' END"""
    return call_database(
        cohort_flags.join(noisy_samples.join(checked_calls, "left"), "left"), coverage
    ).selectExpr(
        "* EXCEPT (is_withdrawn, _standing, _is_noisy, _is_measured)",
        f"{status} AS status",
        "is_withdrawn IS TRUE AS is_withdrawn",
    )


def status_counts(calls: DataFrame) -> DataFrame:
    """Count calls, distinct samples and distinct variants per build, cohort and status."""
    counts = (
        "count(*) AS call_rows",
        "count(DISTINCT sample_id) AS n_samples",
        "count(DISTINCT cnv_id) AS n_variants",
    )
    return calls.groupBy(*_COHORT_KEYS, "status").agg(*exprs(*counts))
