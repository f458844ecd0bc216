"""Queries for genome regions and the calls that overlap them."""

from pyspark.sql import DataFrame, SparkSession

from cnvlake.jobs import resources
from cnvlake.jobs.databases import add_region_overlaps
from cnvlake.plans import regions
from cnvlake.plans.calls import VARIANT_KEYS, valid_calls
from cnvlake.queries.study import Study


def read_region_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the downloaded track lines into labelled intervals on the primary chromosomes."""
    return regions.track_intervals(Study(spark, data_dir).table("region_tracks"))


def build_region_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new catalog of merged problematic regions and chrX regions for both builds."""
    study = Study(spark, data_dir)
    return resources.build_region_catalog(
        spark, study.table("region_tracks"), f"{study.scratch}/regions.tsv"
    )


def multi_region_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid call's overlap fraction with segmental duplications, centromeres, telomeres and exclusions."""
    study = Study(spark, data_dir)
    region_sets = resources.export_region_sets(
        spark, study.table("region_tracks"), study.scratch
    )
    calls = valid_calls(study.table("cnv_calls")).select(
        "sample_id", *VARIANT_KEYS, "genome_version"
    )
    return add_region_overlaps(spark, calls, region_sets, f"{study.scratch}/calls.tsv")


def interval_join_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join variants to catalog regions on interval overlap."""
    study = Study(spark, data_dir)
    return regions.variant_region_pairs(
        study.table("cnv_calls"), study.table("genome_regions")
    )


def x_region_calls_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chrX carrier rates by sex, inside and outside the regions shared with chrY."""
    study = Study(spark, data_dir)
    return regions.x_region_rates(
        *map(study.table, ("cnv_calls", "genome_regions", "cohort_samples"))
    )
