"""Queries that build transcript tables and recurrent gene sets from the gene models."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cnvlake.genome import BUILDS
from cnvlake.jobs import resources
from cnvlake.queries.study import Study
from cnvlake.session import run_concurrently


def load_locus_inputs(study: Study) -> list[DataFrame]:
    """Load the candidate loci, the gene models for both builds and the region catalog."""
    return [
        study.table(name)
        for name in (
            "candidate_loci",
            "gene_features",
            "gene_features",
            "genome_regions",
        )
    ]


def build_transcript_db(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transcript database for both builds, with exon counts and problematic-region overlap fractions."""
    study = Study(spark, data_dir)
    job = partial(
        resources.build_transcript_db,
        spark,
        study.table("gene_features"),
        study.table("genome_regions"),
    )
    per_build_jobs = [
        partial(job, build, f"{study.scratch}/transcripts_{build}.parquet")
        for build in BUILDS
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *per_build_jobs))


def export_locus_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the parseable candidate loci as intervals for each build."""
    study = Study(spark, data_dir)
    return resources.export_loci(spark, study.table("candidate_loci"), study.scratch)


def select_locus_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the genes mostly contained in each candidate locus and flag those reliable enough to keep."""
    study = Study(spark, data_dir)
    return resources.select_locus_genes(spark, *load_locus_inputs(study), study.scratch)


def build_genesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build catalog entries for the candidate loci that have a gene set in both builds."""
    study = Study(spark, data_dir)
    return resources.build_genesets(
        spark, *load_locus_inputs(study), f"{study.scratch}/genesets.tsv"
    )
