"""Queries for recurrent variants in the GRCh38 calls."""

from pyspark.sql import DataFrame, SparkSession

from cnvlake.jobs import databases
from cnvlake.plans import recurrent
from cnvlake.queries.study import REPORTED_BUILD, Study
from cnvlake.sources.tables import stored


def annotate_recurrent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the final CNV database, flagging calls that overlap every gene of a recurrent variant."""
    study = Study(spark, data_dir)
    inputs = study.cnv_db(), study.gene_rows(), study.table("recurrent_genesets")
    return databases.annotate_recurrent(
        spark, *inputs, REPORTED_BUILD, f"{study.scratch}/cnvDB.parquet"
    )


def recurrent_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count carrier samples for each known recurrent deletion and duplication, including zero counts."""
    study = Study(spark, data_dir)
    counts = recurrent.sample_counts(
        study.flagged_calls(), study.table("recurrent_genesets")
    )
    return stored(counts, f"{study.scratch}/recurrent_sample_counts.tsv")


def geneset_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched genes per variant and gene set to reveal partial and ambiguous matches."""
    study = Study(spark, data_dir)
    return recurrent.geneset_matches(
        study.gene_rows(), study.table("recurrent_genesets"), REPORTED_BUILD
    )


def recurrent_vs_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and published carrier rates as a sanity check on the recurrent flags."""
    study = Study(spark, data_dir)
    catalog = study.table("recurrent_genesets")
    published_rates = study.table("published_rates")
    return recurrent.rates_against_published(
        study.flagged_calls(), catalog, study.samples(), published_rates
    )


def recurrent_method_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure carrier concordance between flagging by gene set and flagging by coordinates."""
    study = Study(spark, data_dir)
    return recurrent.method_concordance(
        study.calls(), study.flags, study.table("recurrent_genesets"), REPORTED_BUILD
    )


def discover_recurrent_genesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog candidates: multi-gene sets affected in several samples that no existing entry explains."""
    study = Study(spark, data_dir)
    return recurrent.unexplained_genesets(study.calls(), study.gene_rows(), study.flags)
