"""Queries relating carrier frequency to gene constraint in the GRCh38 calls."""

from pyspark.sql import DataFrame, SparkSession

from cnvlake.jobs import reports
from cnvlake.plans import constraint
from cnvlake.plans.audits import constraint_coverage
from cnvlake.plans.genes import cast_effects, with_loeuf
from cnvlake.queries.study import REPORTED_BUILD, UNREPORTED_BUILD, Study


def sample_gene_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one exonic call per sample and gene, the input to the constraint curve."""
    study = Study(spark, data_dir)
    return constraint.sample_gene_carriers(study.cnv_db(), study.gene_rows())


def gene_carrier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count carriers per gene and CNV type, before and after quality filtering."""
    study = Study(spark, data_dir)
    carriers = constraint.carriage(study.cnv_db(), study.gene_rows())
    return constraint.gene_carrier_counts(
        carriers, study.table("gene_constraints")
    ).drop("rank")


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the constraint curve: carrier frequency per window of genes ranked by LOEUF."""
    study = Study(spark, data_dir)
    inputs = study.cnv_db(), study.gene_rows(), study.table("gene_constraints")
    return reports.constraint_report(
        spark, *inputs, f"{study.scratch}/constraint_curve.tsv", build=REPORTED_BUILD
    )


def constraint_report_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one constraint curve per cohort over equal windows, normalized by enrolled sample count."""
    study = Study(spark, data_dir)
    return constraint.cohort_curves(
        study.cnv_db(),
        study.gene_rows(),
        study.table("gene_constraints"),
        study.samples(),
    )


def bootstrap_constraint_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the constraint curve with error bars from bootstrapping over samples."""
    constraints = Study(spark, data_dir).table("gene_constraints")
    return constraint.bootstrap_curve(
        sample_gene_carriers(spark, data_dir), constraints
    )


def constraint_decile_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the depletion of rare variants in constrained genes by LOEUF decile."""
    study = Study(spark, data_dir)
    return constraint.decile_enrichment(
        study.calls(), study.gene_rows(), study.table("gene_constraints")
    )


def constraint_coverage_by_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gene hits per build that lack a LOEUF score, and those a gene-level lookup would recover."""
    study = Study(spark, data_dir)
    constraints = study.table("gene_constraints")
    reports_by_build = {
        REPORTED_BUILD: study.table("variant_effects"),
        UNREPORTED_BUILD: study.own_effects(UNREPORTED_BUILD),
    }
    gene_dbs = {
        build: with_loeuf(cast_effects(report), constraints)
        for build, report in reports_by_build.items()
    }
    return constraint_coverage(gene_dbs, constraints)
