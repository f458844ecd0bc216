"""Consistency checks across the databases and their reference data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.calls import CNV_ID, IS_VALID, LENGTH
from cnvlake.functions.intervals import POSITIONS, TRANSCRIPT
from cnvlake.functions.parsing import to_number
from cnvlake.functions.sql import exprs, literal, literals
from cnvlake.genome import BUILDS, CNV_TYPES
from cnvlake.operators.interval_join import overlap_join
from cnvlake.operators.lookup import Lookup
from cnvlake.plans.effects import MAX_VARIANT_LENGTH
from cnvlake.plans.gene_model import transcripts
from cnvlake.plans.genes import constraint_scores
from cnvlake.plans.loci import MIN_PERCENT_INSIDE
from cnvlake.plans.recurrent import geneset_members


def transcript_match_audit(effects: DataFrame, features: DataFrame) -> DataFrame:
    """Count an effect report's gene-set candidates with and without a matching transcript in the gene model.

    Many unmatched rows indicate a release mismatch between the annotator and the gene model.
    """
    known_ids = (
        transcripts(features)
        .selectExpr("transcript_id AS feature", "true AS known")
        .distinct()
    )
    candidates = effects.where(
        f"canonical = 'YES' AND biotype = 'protein_coding' AND {to_number('overlap_pc')} > {MIN_PERCENT_INSIDE}"
    )
    count_exprs = (
        "count(*) AS total_transcripts",
        "count(known) AS matched",
        "count(*) - count(known) AS not_matched",
    )
    return (
        Lookup(known_ids, ["feature"])
        .join(candidates.select("feature"), "left")
        .agg(*exprs(*count_exprs))
    )


def link_audit(calls: DataFrame, gene_db: DataFrame) -> DataFrame:
    """Reconcile variant ids between the call and gene databases, returning row counts and a link status per id."""
    call_ids = calls.selectExpr(
        f"{CNV_ID} AS cnv_id",
        "true AS is_call",
        f"if({IS_VALID}, {LENGTH}, NULL) AS valid_length",
    )
    return (
        call_ids.unionByName(
            gene_db.selectExpr("cnv_id", "false AS is_call"), allowMissingColumns=True
        )
        .groupBy("cnv_id")
        .agg(
            *exprs(
                "count_if(is_call) AS call_rows",
                "count_if(NOT is_call) AS gene_rows",
                "max(valid_length) AS valid_length",
            )
        )
        .where("cnv_id IS NOT NULL")
        .selectExpr(
            "* EXCEPT (valid_length)",
            f"""CASE WHEN call_rows = 0 THEN 'no_calls'
                     WHEN gene_rows > 0 THEN 'linked'
                     WHEN valid_length IS NULL THEN 'invalid'
                     WHEN valid_length > {MAX_VARIANT_LENGTH} THEN 'oversized'
                     ELSE 'pending' END AS link_status""",
        )
    )


def constraint_coverage(
    gene_dbs: Mapping[str, DataFrame], constraints: DataFrame
) -> DataFrame:
    """Count the protein-coding hits that have a LOEUF score in each build's gene database.

    Scores are keyed by GRCh38 transcript ids. `recoverable_hits` counts the unscored hits whose gene
    has a scored canonical transcript.
    """
    is_hit = (
        "biotype = 'protein_coding' AND transcript_id IS NOT NULL AND exon_overlap > 0"
    )
    columns = ("canonical", "gene_id", "transcript_id", "loeuf IS NOT NULL AS scored")
    hits = [
        gene_db.where(is_hit).selectExpr(
            f"{literal(build)} AS genome_version", *columns
        )
        for build, gene_db in gene_dbs.items()
    ]
    scored_genes = constraint_scores(constraints).where(
        "canonical AND loeuf IS NOT NULL"
    )
    return (
        reduce(DataFrame.union, hits)
        .groupBy(*hits[0].columns)
        .count()
        .join(
            scored_genes.selectExpr("gene_id", "true AS gene_is_scored").distinct(),
            "gene_id",
            "left",
        )
        .groupBy("genome_version", "canonical")
        .agg(
            *exprs(
                "sum(count) AS n_hits",
                "sum(if(scored, count, 0)) AS scored_hits",
                "sum(if(NOT scored AND gene_is_scored, count, 0)) AS recoverable_hits",
                "count(DISTINCT if(scored, NULL, transcript_id)) AS unscored_transcripts",
            )
        )
        .selectExpr("*", "scored_hits / n_hits AS scored_share")
    )


def annotator_agreement(internal: DataFrame, external: DataFrame) -> DataFrame:
    """Compute per-field agreement between two annotators' gene rows, for variants annotated by both.

    The `row` field measures whether both report the same variant-transcript pair. The other fields are
    compared only for pairs present on both sides.
    """
    fields = (
        "gene_id",
        "biotype",
        "canonical",
        "consequence",
        "exon_overlap",
        "transcript_overlap",
        "gnomad_max_af",
    )
    values = f"struct({', '.join(fields)})"
    pairs = (
        internal.selectExpr("cnv_id", "transcript_id", f"{values} AS own")
        .unionByName(
            external.selectExpr("cnv_id", "transcript_id", f"{values} AS outside"),
            allowMissingColumns=True,
        )
        # A variant has at most one row per transcript on its chromosome, so the groupBy and window can share a shuffle.
        .repartition("cnv_id")
        .groupBy("cnv_id", "transcript_id")
        .agg(*exprs("max(own) AS own", "max(outside) AS outside"))
        .selectExpr(
            "*",
            *(
                f"count({side}) OVER (PARTITION BY cnv_id) AS {side}_rows"
                for side in ("own", "outside")
            ),
        )
        .where("own_rows > 0 AND outside_rows > 0")
    )
    in_both = "own IS NOT NULL AND outside IS NOT NULL"
    match_exprs = {"row": in_both} | {
        name: f"if({in_both}, own.{name} <=> outside.{name}, NULL)" for name in fields
    }
    count_structs = ", ".join(
        f"struct('{name}' AS field, count({is_match}) AS compared, count_if({is_match}) AS agreeing)"
        for name, is_match in match_exprs.items()
    )
    return (
        pairs.agg(*exprs(f"array({count_structs}) AS tallies"))
        .selectExpr("inline(tallies)")
        .selectExpr("*", "try_divide(agreeing, compared) AS agreement")
    )


def transcript_overview(
    transcript_db: DataFrame, sites: DataFrame, scores: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Enrich the transcripts of both builds with reference data for release validation.

    Adds `loeuf`, the recurrent variants whose gene set contains the transcript's gene (`rcnv_ids`), and
    the number of overlapping population deletions and duplications (`n_sites`).
    """
    keys = ["genome_version", "seqname", "transcript_id"]
    transcript_cols = [*keys, "gene_id", "transcript_problematic_regions_overlap"]
    distinct_transcripts = transcript_db.select(
        *transcript_cols, *TRANSCRIPT
    ).distinct()
    cnv_sites = sites.where(f"sv_type IN ({literals(CNV_TYPES)})").select(
        "genome_version", "chrom", *POSITIONS
    )
    intervals = distinct_transcripts.selectExpr(
        *keys, *TRANSCRIPT, "concat('chr', seqname) AS chrom"
    )
    site_counts = (
        overlap_join(cnv_sites, intervals, ["genome_version", "chrom"], TRANSCRIPT)
        .groupBy(*keys)
        .count()
    )
    members = (
        geneset_members(catalog, build).withColumn("genome_version", F.lit(build))
        for build in BUILDS
    )
    ids = F.expr("sort_array(collect_set(rcnv_id)) AS ids")
    rcnv_ids_by_gene = (
        reduce(DataFrame.union, members).groupBy("genome_version", "gene_id").agg(ids)
    )
    return (
        distinct_transcripts.join(site_counts, keys, "left")
        .join(
            scores.selectExpr("transcript AS transcript_id", "loeuf"),
            "transcript_id",
            "left",
        )
        .join(rcnv_ids_by_gene, ["genome_version", "gene_id"], "left")
        .selectExpr(
            *transcript_cols,
            "loeuf",
            "coalesce(ids, array()) AS rcnv_ids",
            "coalesce(count, 0) AS n_sites",
        )
    )
