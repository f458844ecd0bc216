"""The call database: every call with its variant id and its overlap with problematic regions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cnvlake.functions.calls import CNV_ID, IS_INVALID, IS_VALID, REJECTION_REASONS
from cnvlake.functions.sql import quoted
from cnvlake.genome import PROBLEMATIC
from cnvlake.operators.coverage import Coverage
from cnvlake.sources.dataset import filter_by_build

# Columns that uniquely identify a variant within a build.
VARIANT_KEYS = ("chrom", "start_pos", "end_pos", "cnv_type")


def valid_calls(calls: DataFrame) -> DataFrame:
    """Return the calls that have a sample id, a primary chromosome, a known CNV type and ordered positions."""
    return calls.where(IS_VALID)


def rejected_calls(calls: DataFrame) -> DataFrame:
    """Return the invalid calls, with the failed validation rules listed in `reasons`."""
    return calls.where(IS_INVALID).selectExpr("*", f"{REJECTION_REASONS} AS reasons")


def with_cnv_id(df: DataFrame) -> DataFrame:
    """Prepend `cnv_id`, the join key between the call and gene databases, followed by `sample_id` if present."""
    other_cols = sorted(
        (name for name in df.columns if name.lower() != "cnv_id"),
        key="sample_id".__ne__,
    )
    return df.selectExpr(f"{CNV_ID} AS cnv_id", *map(quoted, other_cols))


def distinct_variants(calls: DataFrame) -> DataFrame:
    """Return each build's distinct valid variants. Most processing runs once per variant rather than per call."""
    return valid_calls(calls).select("genome_version", *VARIANT_KEYS).distinct()


def annotator_input(calls: DataFrame) -> DataFrame:
    """Return the distinct intervals of one build's calls, unvalidated and sorted as annotators require."""
    return (
        calls.select(*VARIANT_KEYS)
        .distinct()
        .orderBy(*VARIANT_KEYS)
        .selectExpr("*", "'.' AS strand")
    )


def region_coverage(
    regions: DataFrame, build: str | None = None, labels: Sequence[str] = (PROBLEMATIC,)
) -> Coverage:
    """Prepare region classes for measuring rows of `build`, or else of their own `genome_version`."""
    if build:
        return Coverage(filter_by_build(regions, build), ["chrom"], labels)
    return Coverage(regions, ["genome_version", "chrom"], labels)


def with_region_overlap(calls: DataFrame, coverage: Coverage) -> DataFrame:
    """Add or replace each call's region overlap fractions. Calls missing a field required for `cnv_id` get none."""
    return coverage.with_shares(
        calls, where="chrom IS NOT NULL AND cnv_type IS NOT NULL"
    )


def call_database(calls: DataFrame, coverage: Coverage) -> DataFrame:
    """Return one row per call, valid or not, with the ids, all input columns, then the overlap fractions."""
    return with_region_overlap(with_cnv_id(calls), coverage)
