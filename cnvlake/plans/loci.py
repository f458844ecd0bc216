"""Build catalog entries with gene sets from a curated sheet of recurrent loci."""

from pyspark.sql import DataFrame

from cnvlake.functions.calls import IS_IN_RELIABLE_SEQUENCE
from cnvlake.functions.intervals import POSITIONS, TRANSCRIPT, percent_of, shared_bases
from cnvlake.functions.parsing import parse_locus
from cnvlake.functions.sql import exprs
from cnvlake.genome import BUILDS
from cnvlake.operators.coverage import Coverage
from cnvlake.operators.interval_join import IntervalIndex
from cnvlake.operators.selection import get_first_per_group
from cnvlake.plans.gene_model import transcripts

# A transcript is assigned to a locus only if the overlap exceeds this percentage of the transcript's length.
MIN_PERCENT_INSIDE = 50


def _parse_candidate_loci(sheet: DataFrame) -> DataFrame:
    stack_args = ", ".join(f"'{build}', locus_{build.lower()}" for build in BUILDS)
    unpivoted = sheet.selectExpr(
        "rcnv_id", f"stack({len(BUILDS)}, {stack_args}) AS (genome_version, locus)"
    )
    return unpivoted.selectExpr("*", f"{parse_locus('locus')} AS parsed")


def locus_intervals(sheet: DataFrame) -> DataFrame:
    """Return the distinct intervals per `rcnv_id` and build, skipping null ids and unparseable loci."""
    valid_loci = _parse_candidate_loci(sheet).where(
        "rcnv_id IS NOT NULL AND parsed IS NOT NULL"
    )
    return valid_loci.select("rcnv_id", "genome_version", "parsed.*").distinct()


def find_invalid_loci(sheet: DataFrame) -> DataFrame:
    """Return the loci that `locus_intervals` rejects, each with a `reason`, for the curator to correct."""
    return (
        _parse_candidate_loci(sheet)
        .where("rcnv_id IS NULL OR parsed IS NULL")
        .selectExpr(
            "* EXCEPT (parsed)",
            """CASE WHEN rcnv_id IS NULL THEN 'missing_id'
                    WHEN locus IS NULL THEN 'missing_locus' ELSE 'malformed_locus' END AS reason""",
        )
    )


def locus_genes(sheet: DataFrame, features: DataFrame, coverage: Coverage) -> DataFrame:
    """Return the canonical protein-coding transcripts that lie mostly inside each locus.

    `kept` flags those that also lie mostly in reliable sequence; CNV callers often miss the others.
    """
    join_keys = ["genome_version", "seqname"]
    candidates = transcripts(features).where(
        "canonical AND transcript_biotype = 'protein_coding'"
    )
    candidates = candidates.select(
        *join_keys, "chrom", *TRANSCRIPT, "transcript_id", "gene_id"
    ).distinct()
    locus_transcripts = (
        IntervalIndex(candidates, join_keys, TRANSCRIPT)
        .join(locus_intervals(sheet))
        .selectExpr(
            "*",
            f"{percent_of(shared_bases(POSITIONS, TRANSCRIPT), TRANSCRIPT)} AS overlap_pc",
        )
        .where(f"overlap_pc > {MIN_PERCENT_INSIDE}")
    )
    return coverage.with_shares(locus_transcripts, TRANSCRIPT).selectExpr(
        "rcnv_id",
        *join_keys,
        *POSITIONS,
        "transcript_id",
        "gene_id",
        "double(overlap_pc) AS overlap_pc",
        "problematic_regions_overlap AS problematic_overlap",
        f"{IS_IN_RELIABLE_SEQUENCE} AS kept",
    )


def with_genesets(sheet: DataFrame, genes: DataFrame) -> DataFrame:
    """Add a sorted gene list per build, retaining only sheet rows whose id has kept `locus_genes` in both builds."""
    geneset_columns = {f"geneset_{build.lower()}": build for build in BUILDS}
    agg_exprs = (
        f"array_join(sort_array(collect_set(gene_id) FILTER (WHERE genome_version = '{build}')), ',') AS {name}"
        for name, build in geneset_columns.items()
    )
    genesets = genes.where("kept").groupBy("rcnv_id").agg(*exprs(*agg_exprs))
    return sheet.join(
        genesets.where(" AND ".join(f"{name} != ''" for name in geneset_columns)),
        "rcnv_id",
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by `rcnv_id`, which must be unique in a catalog. Duplicates share the same gene sets."""
    return get_first_per_group(
        entries, ["rcnv_id"], [f"locus_{build.lower()} IS NULL" for build in BUILDS]
    )


def upsert_catalog(catalog: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert `entries` into the catalog by `rcnv_id`, replacing existing entries with the same id."""
    entries = deduplicate_entries(entries)
    return entries.unionByName(
        catalog.join(entries, "rcnv_id", "anti"), allowMissingColumns=True
    )
