"""Statistical tests and fitted models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cnvlake.jobs import models
from cnvlake.plans import association
from cnvlake.plans.calls import call_database
from cnvlake.queries.study import REPORTED_BUILD, UNREPORTED_BUILD, Study
from cnvlake.session import run_concurrently

HELD_OUT_FROM = "2024-05-15T00:00:00Z"


def gene_case_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each gene for carrier enrichment among affected GRCh38 samples."""
    study = Study(spark, data_dir)
    return association.case_control_tests(
        study.calls(), study.gene_rows(), study.samples()
    )


def recurrent_disease_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the disease odds ratio for each known recurrent variant, pooled over all cohorts of both builds."""
    study = Study(spark, data_dir)
    grch38_calls, grch37_calls = run_concurrently(
        spark, study.flagged_calls, partial(study.own_flagged_calls, UNREPORTED_BUILD)
    )
    catalog = study.table("recurrent_genesets")
    samples = study.table("cohort_samples")
    return association.estimate_recurrent_risks(
        grch38_calls.union(grch37_calls), catalog, samples
    )


def fit_carrier_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rare-variant carriers per gene as a function of LOEUF, adjusting for gene length."""
    study = Study(spark, data_dir)
    gene_tables = study.table("gene_constraints"), study.table(
        "gene_features", REPORTED_BUILD
    )
    return association.carrier_rate_model(
        study.calls(), study.gene_rows(), *gene_tables
    )


def fit_burden_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the odds of being affected as a function of burden in constrained genes."""
    study = Study(spark, data_dir)
    return association.burden_risk_model(
        study.calls(), study.scored_gene_rows(), study.samples()
    )


def sample_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project GRCh38 samples onto the top two common-variant principal components to show ancestry and batch effects."""
    study = Study(spark, data_dir)
    return models.project_samples(
        spark, study.table("cnv_calls"), REPORTED_BUILD, study.scratch
    )


def learn_call_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each finding's probability of being a true positive, training on validations before `HELD_OUT_FROM`."""
    study = Study(spark, data_dir)
    cnv_db = call_database(study.table("cnv_calls"), study.coverage)
    return models.learn_confirmation(
        spark, cnv_db, study.table("call_validations"), HELD_OUT_FROM, study.scratch
    )
