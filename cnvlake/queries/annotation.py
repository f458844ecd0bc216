"""Queries for the built-in annotator and its individual stages."""

from pyspark.sql import DataFrame, SparkSession

from cnvlake.jobs import databases
from cnvlake.plans import audits, effects, genes
from cnvlake.plans.population import known_site_matches
from cnvlake.queries.study import REPORTED_BUILD, UNREPORTED_BUILD, Study


def _load_unreported_build(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    study = Study(spark, data_dir)
    return study.variants(UNREPORTED_BUILD), study.table(
        "gene_features", UNREPORTED_BUILD
    )


def overlap_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each GRCh37 variant to transcripts within 5,000 bases and compute its overlap with each."""
    return effects.transcript_overlaps(*_load_unreported_build(spark, data_dir))


def number_exons_introns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exons and introns that each GRCh37 variant overlaps, numbered in transcript order."""
    return effects.exon_intron_numbers(*_load_unreported_build(spark, data_dir))


def classify_consequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign positional consequence terms to each pair of GRCh37 variant and nearby transcript."""
    return effects.positional_consequences(*_load_unreported_build(spark, data_dir))


def predict_coding_consequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict all consequence terms for both builds, including frameshifts and start, stop and splice site loss."""
    study = Study(spark, data_dir)
    variants = effects.annotatable_variants(study.table("cnv_calls"), "genome_version")
    return effects.coding_consequences(variants, study.table("gene_features"))


def match_known_svs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each variant to the population sites of the same type with at least 70% reciprocal overlap."""
    study = Study(spark, data_dir)
    return known_site_matches(study.table("cnv_calls"), study.table("population_svs"))


def annotate_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the effect report for all GRCh37 variants as TSV and read it back."""
    study = Study(spark, data_dir)
    inputs = (
        study.table("cnv_calls"),
        study.table("gene_features"),
        study.table("population_svs"),
    )
    return databases.annotate_effects(
        spark, *inputs, UNREPORTED_BUILD, f"{study.scratch}/effects.tsv"
    )


def nearest_gene_intergenic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest gene on either side of each intergenic variant."""
    study = Study(spark, data_dir)
    return genes.nearest_genes(study.table("cnv_calls"), study.table("gene_features"))


def transcript_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the external annotator's gene set candidates that have a match in the GRCh38 gene model."""
    study = Study(spark, data_dir)
    return audits.transcript_match_audit(
        study.table("variant_effects"), study.table("gene_features", REPORTED_BUILD)
    )


def annotation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the external annotator's output by consequence, biotype and chromosome."""
    return genes.annotation_summary(Study(spark, data_dir).gene_rows())


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-field agreement between the built-in and external annotators on the GRCh38 variants."""
    study = Study(spark, data_dir)
    return audits.annotator_agreement(
        genes.cast_effects(study.own_effects(REPORTED_BUILD)), study.gene_rows()
    )
