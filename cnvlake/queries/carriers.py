"""Queries for gene and exon carriers and per-sample CNV burden."""

from pyspark.sql import DataFrame, SparkSession

from cnvlake.jobs.models import sketch_carriers
from cnvlake.plans import carriers
from cnvlake.queries.study import REPORTED_BUILD, Study
from cnvlake.session import run_concurrently


def sample_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute variant, base and gene counts and summed inverse LOEUF per enrolled GRCh38 sample and CNV type."""
    study = Study(spark, data_dir)
    samples = study.samples().select("sample_id", "cohort_tag")
    return carriers.sample_burden(study.calls(), study.scored_gene_rows(), samples)


def rare_constrained_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare, high-confidence GRCh38 exonic deletions in constrained genes for clinical follow-up."""
    study = Study(spark, data_dir)
    gene_db, flags = run_concurrently(spark, study.gene_db, lambda: study.flags)
    return carriers.rare_constrained_deletions(study.cnv_db(), gene_db, flags)


def exon_carrier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deletion and duplication carriers per canonical exon in both builds."""
    study = Study(spark, data_dir)
    return carriers.exon_carriers(
        study.table("cnv_calls"), study.table("gene_features")
    )


def top_genes_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 genes most often affected by rare variants, per GRCh38 cohort and CNV type."""
    study = Study(spark, data_dir)
    return carriers.top_genes(study.calls(), study.gene_rows())


def approx_gene_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct carriers per gene across all GRCh38 cohorts from stored per-cohort sketches."""
    study = Study(spark, data_dir)
    output_path = f"{study.scratch}/sketches.parquet"
    sketches = sketch_carriers(
        spark, study.calls(), study.gene_rows(), output_path, REPORTED_BUILD
    )
    return carriers.estimated_carriers(sketches)
