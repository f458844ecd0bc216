"""Queries that preview database maintenance operations. Each query writes and modifies its own copy."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cnvlake.jobs import maintenance
from cnvlake.jobs.resources import build_genesets
from cnvlake.plans.calls import call_database
from cnvlake.plans.regions import region_catalog, track_intervals
from cnvlake.queries.resources import load_locus_inputs
from cnvlake.queries.study import REPORTED_BUILD, Study
from cnvlake.session import run_concurrently
from cnvlake.sources.tables import write_table


def extend_gene_db(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gene rows for GRCh38 variants that the external annotator missed, and return the added rows.

    A second pass confirms that no variant is left to add.
    """
    study = Study(spark, data_dir)
    gene_path = f"{study.scratch}/geneDB.parquet"
    write_table(study.gene_db(), gene_path)
    table_names = (
        "cnv_calls",
        "gene_features",
        "population_svs",
        "gene_constraints",
        "genome_regions",
    )
    backfill = partial(
        maintenance.extend_gene_db,
        spark,
        gene_path,
        *map(study.table, table_names),
        REPORTED_BUILD,
    )
    added_rows = backfill()
    if not backfill().isEmpty():
        raise RuntimeError(f"{gene_path} still lacked variants after it was extended")
    return added_rows


def refresh_region_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a new region catalog to the CNV database and return variants whose problematic-region overlap changes."""
    study = Study(spark, data_dir)
    cnv_path = f"{study.scratch}/cnvDB.parquet"
    write_table(call_database(study.table("cnv_calls"), study.coverage), cnv_path)
    new_catalog = region_catalog(track_intervals(study.table("region_tracks")))
    return maintenance.refresh_region_overlap(spark, cnv_path, new_catalog)


def extend_recurrent_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the candidate loci to the recurrent catalog and return the GRCh38 variants whose flag changes."""
    study = Study(spark, data_dir)
    cnv_path, additions_path, output_path = (
        f"{study.scratch}/{name}"
        for name in ("cnvDB.parquet", "new.tsv", "genesets.tsv")
    )
    run_concurrently(
        spark,
        lambda: write_table(study.finished_cnv_db(), cnv_path),
        partial(build_genesets, spark, *load_locus_inputs(study), additions_path),
    )
    inputs = study.gene_rows(), study.table("recurrent_genesets"), additions_path
    return maintenance.extend_recurrent_catalog(
        spark, cnv_path, *inputs, REPORTED_BUILD, output_path
    )


def remove_withdrawn_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete withdrawn samples and return the GRCh38 variants that lose calls and possibly their gene rows."""
    study = Study(spark, data_dir)
    cnv_path = f"{study.scratch}/cnvDB.parquet"
    gene_path = f"{study.scratch}/geneDB.parquet"
    run_concurrently(
        spark,
        partial(write_table, study.cnv_db(), cnv_path),
        lambda: write_table(study.gene_db(), gene_path),
    )
    return maintenance.remove_withdrawn_samples(
        spark, cnv_path, gene_path, study.table("cohort_samples")
    )
