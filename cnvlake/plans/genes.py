"""The gene database: one typed row per variant and transcript, with constraint scores and metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.functions import effects as cells
from cnvlake.functions.calls import CNV_ID
from cnvlake.functions.intervals import TRANSCRIPT, Span
from cnvlake.functions.parsing import to_number
from cnvlake.functions.sql import CUMULATIVE_FRAME, exprs, over
from cnvlake.operators.interval_join import SegmentIndex
from cnvlake.operators.lookup import Lookup, skew_join
from cnvlake.operators.selection import get_first_per_group
from cnvlake.plans.calls import distinct_variants
from cnvlake.plans.gene_model import parse_features
from cnvlake.sources.effects import dashes_to_nulls

# Gene database filter conditions shared across analyses.
IS_EXONIC = "gene_id IS NOT NULL AND exon_overlap > 0"
IS_CANONICAL_HIT = f"canonical AND {IS_EXONIC}"
IS_RARE = "gnomad_max_af < 0.01"


def cast_effects(effects: DataFrame) -> DataFrame:
    """Cast an effect report to the gene database's column types, without adding scores or metadata."""
    frequency_columns = [
        name for name in effects.columns if name.lower().startswith("gnomad_")
    ]
    return dashes_to_nulls(effects).selectExpr(
        f"{cells.CNV_ID_OF_EFFECT} AS cnv_id",
        "variant_location",
        f"{cells.ALLELE_TYPE} AS allele",
        "gene AS gene_id",
        "feature AS transcript_id",
        "split(consequence, ',') AS consequence",
        "biotype",
        f"{cells.IS_CANONICAL} AS canonical",
        *(["mane"] if "mane" in effects.columns else []),
        "exon",
        "intron",
        f"{cells.EXON_OVERLAP} AS exon_overlap",
        f"{cells.TRANSCRIPT_OVERLAP} AS transcript_overlap",
        f"{cells.max_frequency(frequency_columns)} AS gnomad_max_af",
    )


def constraint_scores(constraints: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each transcript's numeric LOEUF score; lower means less tolerant of loss of function.

    `in_universe` marks the one row per gene that gene-level reports use: the canonical transcript with
    an Ensembl gene id. The same genes also appear under other id schemes. `extra_columns` are appended.
    """
    return constraints.selectExpr(
        "transcript",
        "gene_id",
        "canonical",
        *(["mane_select"] if "mane_select" in constraints.columns else []),
        f"{to_number('lof_oe_ci_upper')} AS loeuf",
        "(canonical AND startswith(gene_id, 'ENS')) IS TRUE AS in_universe",
        *extra_columns,
    )


def with_loeuf(gene_rows: DataFrame, constraints: DataFrame) -> DataFrame:
    """Add `loeuf` by transcript id, with no fallback to other transcripts of the same gene."""
    return Lookup(_transcript_scores(constraints), ["transcript_id"]).join(
        gene_rows, "left"
    )


def _transcript_scores(constraints: DataFrame) -> DataFrame:
    return constraint_scores(constraints).selectExpr(
        "transcript AS transcript_id", "loeuf"
    )


def gene_database(
    effects: DataFrame, constraints: DataFrame, transcript_db: DataFrame
) -> DataFrame:
    """Cast each effect report row and enrich it with LOEUF and metadata from the same build's transcript table."""
    metadata_columns = [
        "gene_name",
        *TRANSCRIPT,
        "exon_count",
        "transcript_problematic_regions_overlap",
    ]
    # Deduplicate to avoid join fan-out: some gene models list a transcript twice, such as on both sex chromosomes.
    metadata = get_first_per_group(
        transcript_db.select("transcript_id", *metadata_columns), ["transcript_id"]
    )
    transcript_annotations = _transcript_scores(constraints).join(
        metadata, "transcript_id", "full"
    )
    return Lookup(transcript_annotations, ["transcript_id"]).join(
        cast_effects(effects), "left"
    )


def call_gene_table(
    cnv_db: DataFrame, gene_db: DataFrame, spread: bool = False
) -> DataFrame:
    """Left join calls to their gene rows on `cnv_id`.

    Both tables grow with the cohort, and each is shuffled at most once. `spread` enables a skew join, which
    samples the calls first and distributes the rows of common variants across all tasks.
    """
    if spread:
        return skew_join(cnv_db, gene_db, ["cnv_id"], "left").selectExpr(
            "cnv_id", "* EXCEPT (cnv_id)"
        )
    return cnv_db.join(gene_db, "cnv_id", "left")


def with_gene_counts(cnv_db: DataFrame, gene_db: DataFrame) -> DataFrame:
    """Add to each call its variant's `gene_rows` count and distinct genes with exon overlap (`exonic_genes`)."""
    counts = gene_db.groupBy("cnv_id").agg(
        *exprs(
            "count(*) AS gene_rows",
            f"count(DISTINCT if({IS_EXONIC}, gene_id, NULL)) AS exonic_genes",
        )
    )
    return (
        Lookup(counts, ["cnv_id"])
        .join(cnv_db, "left")
        .fillna(0, ["gene_rows", "exonic_genes"])
    )


def with_call_counts(gene_db: DataFrame, cnv_db: DataFrame) -> DataFrame:
    """Add to each gene row its variant's `call_rows`, `n_samples`, `n_cohorts` and recurrent flag."""
    # Two distinct counts in one aggregate would triple the input rows.
    # Variant-sample pairs are nearly unique, so repartition before deduplicating them.
    carriers = (
        cnv_db.select("cnv_id", "sample_id")
        .dropna()
        .repartition("cnv_id", "sample_id")
        .distinct()
    )
    variant_counts = (
        cnv_db.groupBy("cnv_id")
        .agg(*exprs("count(*) AS call_rows", "count(DISTINCT cohort_tag) AS n_cohorts"))
        .join(
            carriers.groupBy("cnv_id").agg(F.expr("count(*) AS n_samples")),
            "cnv_id",
            "left",
        )
        .select("cnv_id", "call_rows", "n_samples", "n_cohorts")
    )
    recurrent_flags = (
        cnv_db.where("rcnv_id IS NOT NULL")
        .groupBy("cnv_id")
        .agg(F.min("rcnv_id").alias("rcnv_id"))
    )
    enriched = gene_db.join(variant_counts, "cnv_id", "left").fillna(
        0, ["call_rows", "n_samples", "n_cohorts"]
    )
    return enriched.join(recurrent_flags, "cnv_id", "left")


def variant_summaries(gene_db: DataFrame) -> DataFrame:
    """Return one row per variant with its genes, consequences and most constrained affected gene."""
    hit_filter = f"FILTER (WHERE {IS_CANONICAL_HIT})"
    return (
        gene_db.groupBy("cnv_id")
        .agg(
            *exprs(
                "bigint(size(collect_set(transcript_id))) AS n_transcripts",
                "bigint(size(collect_set(gene_id))) AS n_genes",
                "sort_array(array_distinct(flatten(collect_set(consequence)))) AS consequences",
                "max(gnomad_max_af) AS gnomad_max_af",
                f"sort_array(collect_set(gene_id) {hit_filter}) AS exonic_genes",
                f"bigint(size(collect_set(if(transcript_overlap = 1, gene_id, NULL)) {hit_filter})) AS n_whole_genes",
                f"min(if(loeuf IS NULL, NULL, struct(loeuf, gene_id))) {hit_filter} AS lowest",
            )
        )
        .selectExpr(
            "* EXCEPT (lowest)",
            "lowest.loeuf AS min_loeuf",
            "lowest.gene_id AS most_constrained_gene",
        )
    )


def nearest_genes(calls: DataFrame, features: DataFrame) -> DataFrame:
    """Find the nearest gene on each side of every intergenic variant, with no distance limit.

    Chromosomes are split into segments at gene starts. Each segment stores the next gene and the preceding
    gene with the largest end position, so one lookup of a variant's end finds both neighbours.
    """
    join_keys = ["genome_version", "chrom"]
    genes = parse_features(features, "gene").select(
        *join_keys, "start_pos", "end_pos", "gene_id"
    )
    chromosome_starts = genes.select(*join_keys).distinct()
    order_by = "start_pos NULLS FIRST, gene_id"
    segments = genes.unionByName(
        chromosome_starts, allowMissingColumns=True
    ).selectExpr(
        *join_keys,
        "coalesce(start_pos, 0) AS stretch_start",
        f"""min(if(start_pos IS NULL, NULL, struct(-end_pos AS negated_end, gene_id)))
            {over(join_keys, order_by, CUMULATIVE_FRAME)} AS earlier""",
        f"lead(struct(start_pos, gene_id)) {over(join_keys, order_by)} AS later",
    )
    index = SegmentIndex(
        segments,
        join_keys,
        Span("stretch_start", f"coalesce(later.start_pos - 1, {2**63 - 1})"),
        2**20,
    )
    return (
        index.locate(distinct_variants(calls), "end_pos")
        .selectExpr(
            "genome_version",
            f"{CNV_ID} AS cnv_id",
            "earlier.gene_id AS left_gene_id",
            "start_pos + earlier.negated_end AS left_distance",
            "later.gene_id AS right_gene_id",
            "later.start_pos - end_pos AS right_distance",
        )
        .where("left_distance IS NULL OR left_distance > 0")
    )


def annotation_summary(gene_db: DataFrame) -> DataFrame:
    """Count annotated variants and rows by CNV type for each consequence, biotype and chromosome."""
    topics = """concat(transform(coalesce(consequence, array()), term -> struct('consequence' AS topic, term AS value)),
                       array(struct('biotype' AS topic, biotype AS value),
                             struct('chromosome' AS topic, substring_index(variant_location, ':', 1) AS value)))"""
    return (
        gene_db.selectExpr("cnv_id", "allele AS cnv_type", f"inline({topics})")
        .where("value IS NOT NULL")
        .groupBy("topic", "value", "cnv_type")
        .agg(*exprs("count(DISTINCT cnv_id) AS n_variants", "count(*) AS n_rows"))
    )
