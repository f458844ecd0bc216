"""Queries that build, profile and audit the CNV and gene databases."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cnvlake.functions.sql import exprs
from cnvlake.jobs import databases, intake, linking
from cnvlake.jobs.reports import describe_table
from cnvlake.plans import audits
from cnvlake.plans.calls import call_database
from cnvlake.plans.genes import variant_summaries
from cnvlake.queries.study import REPORTED_BUILD, UNREPORTED_BUILD, Study
from cnvlake.session import run_concurrently
from cnvlake.sources.tables import stored, write_table


def validate_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined calls with all their validation errors. Valid calls are written separately."""
    study = Study(spark, data_dir)
    output_paths = (
        f"{study.scratch}/valid.parquet",
        f"{study.scratch}/quarantine.parquet",
    )
    return intake.validate_calls(
        spark, study.table("cnv_calls"), *output_paths
    ).quarantine


def export_unique_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each build's distinct intervals as sorted files for an external annotator and read them back."""
    study = Study(spark, data_dir)
    return intake.export_variants(spark, study.table("cnv_calls"), study.scratch)


def build_cnv_db(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CNV database: all calls of both builds with variant ID and problematic-region overlap fraction."""
    study = Study(spark, data_dir)
    inputs = study.path("cnv_calls"), study.table("genome_regions")
    return databases.build_cnv_db(spark, *inputs, f"{study.scratch}/cnvDB.parquet")


def build_gene_db(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the GRCh38 gene database from the external annotator's report."""
    study = Study(spark, data_dir)
    inputs = (
        study.table("variant_effects"),
        study.table("gene_constraints"),
        study.transcript_db(REPORTED_BUILD),
    )
    return databases.build_gene_db(spark, *inputs, f"{study.scratch}/geneDB.parquet")


def build_gene_db_grch37(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the GRCh37 gene database directly from the calls using the built-in annotator."""
    study = Study(spark, data_dir)
    effects, transcripts = run_concurrently(
        spark,
        partial(study.own_effects, UNREPORTED_BUILD),
        partial(study.transcript_db, UNREPORTED_BUILD),
    )
    inputs = effects, study.table("gene_constraints"), transcripts
    return databases.build_gene_db(spark, *inputs, f"{study.scratch}/geneDB.parquet")


def build_call_gene_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each GRCh38 call to all gene rows for its variant."""
    study = Study(spark, data_dir)
    output_path = f"{study.scratch}/call_genes.parquet"
    return databases.build_call_gene_table(
        spark, study.cnv_db(), study.gene_db(), output_path, REPORTED_BUILD
    )


def join_bucketed_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join GRCh38 calls to their gene rows, using identically bucketed databases to avoid a shuffle."""
    study = Study(spark, data_dir)
    linked_dir = f"{study.scratch}/linked"
    linking.link_databases(
        spark, study.cnv_db(), study.gene_db(), linked_dir, REPORTED_BUILD
    )
    return linking.read_linked_call_genes(spark, linked_dir)


def variant_gene_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the GRCh38 gene database to one row per variant."""
    return variant_summaries(Study(spark, data_dir).scored_gene_rows())


def cnv_db_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flagged GRCh38 CNV database and profile it with histograms and most frequent values."""
    study = Study(spark, data_dir)
    table_path = f"{study.scratch}/cnvDB.parquet"
    write_table(study.finished_cnv_db(), table_path)
    return describe_table(spark, table_path)


def gene_db_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the GRCh38 gene database and profile it with histograms and most frequent values."""
    study = Study(spark, data_dir)
    table_path = f"{study.scratch}/geneDB.parquet"
    write_table(study.gene_db(), table_path)
    return describe_table(spark, table_path)


def database_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each GRCh38 variant is in both databases, with the reason if it is not."""
    study = Study(spark, data_dir)
    return audits.link_audit(study.calls(), study.gene_rows())


def convert_table_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the CNV database through each export format and return control totals."""
    study = Study(spark, data_dir)
    cnv_db = call_database(study.table("cnv_calls"), study.coverage)
    cohort_keys = ["genome_version", "cohort_tag"]
    writers = {
        "tsv": partial(stored, cnv_db, f"{study.scratch}/cnvDB.tsv", gzip=True),
        "csv": partial(stored, cnv_db, f"{study.scratch}/cnvDB.csv", gzip=True),
        "parquet": partial(stored, cnv_db, f"{study.scratch}/cnvDB.parquet"),
        "parquet_tree": partial(
            stored,
            cnv_db,
            f"{study.scratch}/cnvDB.parq",
            codec="lz4",
            partition_by=cohort_keys,
        ),
    }
    copies = zip(writers, run_concurrently(spark, *writers.values()))
    combined = reduce(
        DataFrame.unionByName,
        (df.selectExpr(f"'{name}' AS layout", "*") for name, df in copies),
    )
    return combined.groupBy("layout", *cohort_keys).agg(
        *exprs(
            "count(*) AS row_count",
            "count(DISTINCT nullif(sample_id, '')) AS samples",
            "count(DISTINCT cnv_id) AS variants",
            "coalesce(sum(length(note)), 0) AS note_chars",
            "coalesce(sum(problematic_regions_overlap), 0) AS overlap_sum",
            "max(called_at) AS last_called_at",
        )
    )
