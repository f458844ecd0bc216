"""Individual pipeline steps that build the call and gene databases from CNV calls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cnvlake.functions.sql import literal, literals
from cnvlake.genome import BUILDS, check_build
from cnvlake.plans import effects as annotator
from cnvlake.plans.calls import call_database, region_coverage
from cnvlake.plans.genes import call_gene_table, gene_database
from cnvlake.plans.recurrent import flag_calls, recurrent_flags, sample_counts
from cnvlake.sources.calls import read_calls
from cnvlake.sources.catalogs import read_genesets, read_region_sets, read_regions
from cnvlake.sources.databases import (
    GENE_HIT_COLUMNS,
    read_cnv_db,
    read_gene_db,
    read_transcript_db,
)
from cnvlake.sources.dataset import filter_by_build, filter_single_build
from cnvlake.sources.effects import read_effects, write_effects
from cnvlake.sources.genome_files import (
    read_constraints,
    read_gene_features,
    read_population_records,
)
from cnvlake.sources.headings import require_columns
from cnvlake.sources.tables import Source, read_table, stored, write_table


def build_cnv_db(
    spark: SparkSession,
    calls: Source,
    regions: Source,
    output: str,
    build: str | None = None,
) -> DataFrame:
    """Write every call with its variant ID and its fractional overlap with problematic regions.

    If `build` is set, only that genome version is processed. Otherwise, each call must specify its own.
    """
    calls = read_calls_for_build(spark, calls, build)
    return stored(
        call_database(calls, region_coverage(read_regions(spark, regions), build)),
        output,
    )


def add_region_overlaps(
    spark: SparkSession,
    calls: Source,
    region_sets: Sequence[str],
    output: str,
    build: str | None = None,
    headerless: bool = False,
    chrom_field: int = 1,
) -> DataFrame:
    """Append a `<name>_overlap` column to the calls for each `name:file` region set, in the order given.

    `chrom_field` is the 1-based index of the chromosome column in the region files; start and end must follow it.
    """
    paths_by_name = {}
    for region_set in region_sets:
        name, _, path = region_set.partition(":")
        if not name or not path or name in paths_by_name:
            raise ValueError(
                f"Expected name:file with a name not used before, got {region_set!r}"
            )
        paths_by_name[name] = path
    if not paths_by_name:
        raise ValueError("At least one region set is needed")
    regions = read_region_sets(
        spark, paths_by_name, not headerless, range(chrom_field, chrom_field + 3)
    )
    coverage = region_coverage(regions, build, list(paths_by_name))
    return stored(
        coverage.with_shares(read_calls_for_build(spark, calls, build)), output
    )


def annotate_effects(
    spark: SparkSession,
    calls: Source,
    gene_model: Source,
    population: Source,
    build: str,
    output: str,
) -> DataFrame:
    """Annotate the calls' distinct variants and write the report in the external annotator format."""
    report = annotator.annotate_effects(
        annotator.annotatable_variants(
            read_calls_for_build(spark, calls, check_build(build))
        ),
        read_gene_features(spark, gene_model, build),
        read_population_records(spark, population, build),
        build,
    )
    write_effects(report, output)
    return read_table(spark, output, report.schema)


def build_gene_db(
    spark: SparkSession,
    effects: Source,
    constraints: Source,
    transcript_db: Source,
    output: str,
) -> DataFrame:
    """Write an effect report as a typed table enriched with LOEUF scores and transcript metadata."""
    inputs = read_effects(spark, effects), read_constraints(spark, constraints)
    return stored(
        gene_database(*inputs, read_transcript_db(spark, transcript_db)), output
    )


def annotate_recurrent(
    spark: SparkSession,
    cnv_db: Source,
    gene_db: Source,
    genesets: Source,
    build: str,
    output: str,
    counts_output: str | None = None,
) -> DataFrame:
    """Store one build's call database with recurrent flags, and optionally the samples per flag."""
    calls = filter_by_build(read_cnv_db(spark, cnv_db), build)
    catalog = read_genesets(spark, genesets)
    flags = recurrent_flags(
        read_gene_db(spark, gene_db, GENE_HIT_COLUMNS), catalog, build
    )
    flagged_calls = stored(flag_calls(calls, flags), output)
    if counts_output:
        write_table(sample_counts(flagged_calls, catalog), counts_output)
    return flagged_calls


def build_call_gene_table(
    spark: SparkSession,
    cnv_db: Source,
    gene_db: Source,
    output: str,
    build: str | None = None,
) -> DataFrame:
    """Write the call-by-transcript table for downstream gene-level analyses.

    `build` is the gene database's genome build. It is required if the calls include both builds.
    """
    calls = filter_single_build(read_cnv_db(spark, cnv_db), build)
    return stored(
        call_gene_table(calls, read_gene_db(spark, gene_db), spread=True), output
    )


def read_calls_for_build(
    spark: SparkSession, source: Source, build: str | None = None
) -> DataFrame:
    """Read the calls for `build`. If it is omitted, read all calls and require a supported genome version on each."""
    calls = read_calls(spark, source)
    if build:
        return filter_by_build(calls, build)
    error_message = literal(
        f"Without `build`, every call must name its genome version as one of {', '.join(BUILDS)}"
    )
    build_check = f"if(genome_version IN ({literals(BUILDS)}), true, raise_error({error_message}))"
    return require_columns(calls, ["genome_version"], "The call table").where(
        build_check
    )
