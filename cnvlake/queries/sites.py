"""Queries that merge, cluster and count overlapping or nearby calls in both builds."""

from pyspark.sql import DataFrame, SparkSession

from cnvlake.plans import sites
from cnvlake.queries.study import Study


def merge_call_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each cohort's calls into copy-number regions, with call, variant and sample counts."""
    return sites.copy_number_regions(Study(spark, data_dir).table("cnv_calls"))


def carrier_depth_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples with a deletion or duplication at each base, as intervals of constant depth."""
    return sites.carrier_depth(Study(spark, data_dir).table("cnv_calls"))


def stitch_call_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's calls with fragments of the same event merged."""
    return sites.stitch_calls(Study(spark, data_dir).table("cnv_calls"))


def cluster_reciprocal_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster variants with slightly different breakpoints into sites."""
    return sites.variant_clusters(Study(spark, data_dir).table("cnv_calls"))


def variant_cohort_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's frequency among the called samples, including near-identical intervals."""
    return sites.cohort_frequencies(Study(spark, data_dir).table("cnv_calls"))
