"""Create a data freeze: the fixed call set used by downstream analyses."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnvlake.functions.calls import QUALITY_COLUMN, QUALITY_THRESHOLD
from cnvlake.genome import BUILDS
from cnvlake.jobs.databases import read_calls_for_build
from cnvlake.jobs.summary import publish_summary
from cnvlake.plans.calls import region_coverage
from cnvlake.plans.freeze import STATUS_KEPT, status_counts, with_status
from cnvlake.session import checkpoint, run_concurrently
from cnvlake.sources.catalogs import read_regions
from cnvlake.sources.headings import require_columns, union_by_name
from cnvlake.sources.tables import Source, read_table, stored, write_table

_REGISTRY_COLUMNS = ("sample_id", "genome_version", "withdrawn_at")


def freeze_calls(
    spark: SparkSession,
    calls: Source,
    samples: Source,
    regions: Source,
    output: str,
    quality_column: str = QUALITY_COLUMN,
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Write the valid, consented, current calls that pass quality filters, with an audit trail of exclusions.

    Retained calls are written to `<output>/<build>/cnvDB.parquet`, and excluded calls with their status to
    `<output>/left_out.parquet`. Calls from withdrawn samples, including invalid ones, are counted but never
    written. The returned counts are written to `status_counts.tsv` and the parameters to `run_summary.json`.
    """
    started_at = datetime.now(UTC)
    raw_calls = require_columns(
        read_calls_for_build(spark, calls),
        ["batch_id", "cohort_tag", quality_column],
        "The call table",
    )
    registry = require_columns(
        read_table(spark, samples), _REGISTRY_COLUMNS, "The sample register"
    )
    coverage = region_coverage(read_regions(spark, regions))
    classified = checkpoint(
        with_status(raw_calls, registry, coverage, quality_column, threshold)
    )

    def write_retained_calls(build: str) -> DataFrame:
        retained = classified.where(
            f"status = '{STATUS_KEPT}' AND genome_version = '{build}'"
        ).drop("status", "is_withdrawn")
        return status_counts(
            stored(retained, f"{output}/{build}/cnvDB.parquet").withColumn(
                "status", F.lit(STATUS_KEPT)
            )
        )

    def write_excluded_calls() -> DataFrame:
        excluded = classified.where(f"status != '{STATUS_KEPT}'")
        write_table(
            excluded.where("NOT is_withdrawn").drop("is_withdrawn"),
            f"{output}/left_out.parquet",
        )
        return status_counts(excluded)

    counts = union_by_name(
        run_concurrently(
            spark,
            write_excluded_calls,
            *(partial(write_retained_calls, build) for build in BUILDS),
        )
    )
    counts = stored(
        counts.orderBy("genome_version", "cohort_tag", "status"),
        f"{output}/status_counts.tsv",
    )
    inputs = {"calls": calls, "samples": samples, "regions": regions}
    options = {"quality_column": quality_column, "threshold": threshold}
    publish_summary(
        spark, f"{output}/run_summary.json", started_at, **inputs, **options
    )
    return counts
