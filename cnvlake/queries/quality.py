"""Quality control queries for the calls of both builds."""

from pyspark.sql import DataFrame, SparkSession

from cnvlake.jobs.freeze import freeze_calls
from cnvlake.plans import quality
from cnvlake.plans.calls import call_database
from cnvlake.plans.confirmation import threshold_sweep
from cnvlake.queries.study import Study


def cohort_call_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize call volume, median length and pass rate by build, cohort and type, with subtotals."""
    study = Study(spark, data_dir)
    return quality.call_summary(study.table("cnv_calls"), study.coverage)


def approx_call_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of call length and quality metrics per cohort and type."""
    return quality.call_quantiles(Study(spark, data_dir).table("cnv_calls"))


def approx_frequent_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cohort's most frequent variants, which indicate common polymorphisms or artefacts."""
    return quality.frequent_variants(Study(spark, data_dir).table("cnv_calls"))


def conflicting_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loci where a sample has both a deletion and a duplication in the same batch."""
    return quality.conflicting_calls(Study(spark, data_dir).table("cnv_calls"))


def recall_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure call concordance for samples that were called more than once."""
    return quality.recall_concordance(Study(spark, data_dir).table("cnv_calls"))


def trim_outlier_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count variants per sample and flag noisy samples by iterative outlier trimming."""
    return quality.outlier_samples(Study(spark, data_dir).table("cnv_calls"))


def quality_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report call retention and the laboratory confirmation rate at each quality threshold."""
    study = Study(spark, data_dir)
    return threshold_sweep(
        call_database(study.table("cnv_calls"), study.coverage),
        study.table("call_validations"),
    )


def freeze_analysis_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a data freeze and report each cohort's analysis-ready call count and exclusion reasons."""
    study = Study(spark, data_dir)
    return freeze_calls(
        spark,
        *map(study.path, ("cnv_calls", "cohort_samples", "genome_regions")),
        study.scratch
    )
