"""Identify known recurrent CNVs by the genes they overlap rather than by their breakpoints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.calls import CNV_ID, EXPLODE_CNV_TYPES, IS_KNOWN_TYPE
from cnvlake.functions.intervals import POSITIONS, Span, shared_bases
from cnvlake.functions.parsing import ascii_lower, parse_locus
from cnvlake.functions.sql import exprs, over
from cnvlake.genome import check_build
from cnvlake.operators.interval_join import IntervalIndex
from cnvlake.operators.lookup import Lookup
from cnvlake.operators.selection import get_first_per_group
from cnvlake.plans.calls import VARIANT_KEYS, valid_calls
from cnvlake.plans.genes import IS_CANONICAL_HIT

_LABEL = f"concat(rcnv_id, '_', {ascii_lower('cnv_type')})"


def geneset_members(catalog: DataFrame, build: str) -> DataFrame:
    """Explode each catalog entry into one row per distinct gene, with the gene set size as `total_genes`."""
    genes = _geneset_array_sql(build)
    return catalog.selectExpr(
        "rcnv_id",
        f"bigint(size({genes})) AS total_genes",
        f"explode({genes}) AS gene_id",
    )


def _geneset_array_sql(build: str) -> str:
    return f"array_distinct(transform(split(geneset_{check_build(build).lower()}, ','), gene -> trim(gene)))"


def _join_geneset_members(
    gene_db: DataFrame, catalog: DataFrame, build: str
) -> DataFrame:
    hits = gene_db.where(IS_CANONICAL_HIT).selectExpr(
        "cnv_id", "allele AS cnv_type", "gene_id"
    )
    return Lookup(geneset_members(catalog, build), ["gene_id"]).join(hits)


def geneset_matches(gene_db: DataFrame, catalog: DataFrame, build: str) -> DataFrame:
    """Return match counts and missing genes per variant and gene set, flagging each variant's best full match."""
    genesets = Lookup(
        catalog.selectExpr(
            "rcnv_id", f"sort_array({_geneset_array_sql(build)}) AS genes"
        ),
        ["rcnv_id"],
    )
    matches = (
        _join_geneset_members(gene_db, catalog, build)
        .groupBy("cnv_id", "rcnv_id", "total_genes")
        .agg(F.expr("collect_set(gene_id) AS hit"))
        .selectExpr("*", "size(hit) = total_genes AS is_full")
        .selectExpr(
            "*",
            "size(array_distinct(flatten(collect_list(hit) OVER (PARTITION BY cnv_id)))) AS catalog_genes",
            f"row_number() {over(['cnv_id'], 'is_full DESC, total_genes DESC, rcnv_id')} AS place",
        )
    )
    return genesets.join(matches).selectExpr(
        "cnv_id",
        "rcnv_id",
        "bigint(size(hit)) AS matched_genes",
        "total_genes",
        "bigint(catalog_genes) AS catalog_genes",
        "array_except(genes, hit) AS missing_genes",
        "is_full AND place = 1 AS is_best",
    )


def recurrent_flags(gene_db: DataFrame, catalog: DataFrame, build: str) -> Lookup:
    """Build a lookup of recurrent CNV flags, such as `22q11_del`, for variants that fully match a gene set.

    If several gene sets match, select the largest and break ties by the smallest ID.
    """
    full_matches = (
        _join_geneset_members(gene_db, catalog, build)
        .groupBy("cnv_id", "cnv_type", "rcnv_id", "total_genes")
        .agg(F.expr("size(collect_set(gene_id)) AS matched_genes"))
        .where("matched_genes = total_genes")
    )
    best_matches = get_first_per_group(
        full_matches, ["cnv_id"], ["-total_genes", "rcnv_id"]
    )
    return Lookup(best_matches.selectExpr("cnv_id", f"{_LABEL} AS rcnv_id"), ["cnv_id"])


def flag_calls(cnv_db: DataFrame, flags: Lookup) -> DataFrame:
    """Add `rcnv_id` as the last column of the call database, replacing any existing flags."""
    return flags.join(cnv_db.drop("rcnv_id"), "left")


def explode_catalog_labels(catalog: DataFrame) -> DataFrame:
    """Explode each catalog entry into one row per `cnv_type`, with the corresponding flag as `label`."""
    return catalog.selectExpr("rcnv_id", EXPLODE_CNV_TYPES).selectExpr(
        "*", f"{_LABEL} AS label"
    )


def _count_carriers_per_label(flagged_calls: DataFrame) -> DataFrame:
    carriers = flagged_calls.where("rcnv_id IS NOT NULL").groupBy(
        F.expr("rcnv_id AS label")
    )
    return carriers.agg(F.expr("count(DISTINCT sample_id) AS num_samples"))


def sample_counts(flagged_calls: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count deletion and duplication carriers for each catalog entry, including zero counts."""
    counts = explode_catalog_labels(catalog).join(
        _count_carriers_per_label(flagged_calls), "label", "left"
    )
    return counts.selectExpr(
        "label AS rcnv_id", "coalesce(num_samples, 0) AS num_samples"
    ).orderBy("rcnv_id")


def rates_against_published(
    flagged_calls: DataFrame,
    catalog: DataFrame,
    samples: DataFrame,
    published_rates: DataFrame,
) -> DataFrame:
    """Compare each valid published carrier rate with the observed rate among the registered `samples`."""
    valid_rates = published_rates.where(
        f"{IS_KNOWN_TYPE} AND carriers IS NOT NULL AND study_size > 0"
    ).distinct()
    carriers = (
        flagged_calls.where("rcnv_id IS NOT NULL")
        .select("rcnv_id", "sample_id")
        .distinct()
    )
    return (
        valid_rates.join(explode_catalog_labels(catalog), ["rcnv_id", "cnv_type"])
        .join(
            _count_carriers_per_label(carriers.join(samples, "sample_id", "semi")),
            "label",
            "left",
        )
        .withColumn("cohort_size", samples.agg(F.expr("count(*)")).scalar())
        .selectExpr(
            *published_rates.columns,
            "coalesce(num_samples, 0) AS observed",
            "cohort_size",
        )
        .selectExpr(
            "*",
            "try_divide(observed, cohort_size) AS observed_rate",
            "carriers / study_size AS published_rate",
        )
        .selectExpr("*", "try_divide(observed_rate, published_rate) AS rate_ratio")
    )


def method_concordance(
    calls: DataFrame, flags: Lookup, catalog: DataFrame, build: str
) -> DataFrame:
    """Count carriers per catalog entry and type detected by gene set, by at least 50% locus overlap, or by both."""
    calls = valid_calls(calls).select("sample_id", *VARIANT_KEYS)
    gene_matches = flags.join(
        calls.selectExpr("sample_id", f"{CNV_ID} AS cnv_id")
    ).selectExpr("rcnv_id AS label", "sample_id", "true AS by_genes")
    locus_span = Span("locus.start_pos", "locus.end_pos")
    loci = catalog.selectExpr(
        "rcnv_id", f"{parse_locus(f'locus_{check_build(build).lower()}')} AS locus"
    )
    position_matches = (
        IntervalIndex(
            loci.selectExpr("*", "concat('chr', locus.seqname) AS chrom"),
            ["chrom"],
            locus_span,
        )
        .join(calls)
        .where(f"2 * {shared_bases(POSITIONS, locus_span)} >= {locus_span.length}")
        .selectExpr(f"{_LABEL} AS label", "sample_id", "false AS by_genes")
    )
    categories = {
        "both_methods": "genes AND position",
        "genes_only": "NOT position",
        "position_only": "NOT genes",
    }
    counts = (
        gene_matches.union(position_matches)
        .groupBy("label", "sample_id")
        .agg(*exprs("bool_or(by_genes) AS genes", "bool_or(NOT by_genes) AS position"))
        .groupBy("label")
        .agg(
            *exprs(
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in categories.items()
                )
            )
        )
    )
    return (
        explode_catalog_labels(catalog)
        .join(counts, "label", "left")
        .selectExpr(
            "rcnv_id",
            "cnv_type",
            *(f"coalesce({name}, 0) AS {name}" for name in categories),
        )
        .selectExpr(
            "*", f"try_divide(both_methods, {' + '.join(categories)}) AS agreement"
        )
    )


def unexplained_genesets(
    calls: DataFrame, gene_db: DataFrame, flags: Lookup, min_samples: int = 2
) -> DataFrame:
    """Find protein-coding gene sets shared by unflagged variants in at least `min_samples` samples.

    `core_start` and `core_end` bound the intersection of all calls for a gene set.
    """
    genesets = (
        flags.join(
            gene_db.where(f"{IS_CANONICAL_HIT} AND biotype = 'protein_coding'"), "anti"
        )
        .groupBy("cnv_id")
        .agg(F.expr("sort_array(collect_set(gene_id)) AS genes"))
        .where("size(genes) >= 2")
        .selectExpr("cnv_id", "array_join(genes, ',') AS geneset")
        # A gene list can be several kilobytes, so group the calls by its hash instead.
        .selectExpr("*", "unhex(sha2(geneset, 256)) AS digest")
    )
    geneset_lookup = Lookup(genesets, ["cnv_id"])
    sample_calls = calls.where("sample_id IS NOT NULL").selectExpr(
        "sample_id", *VARIANT_KEYS, f"{CNV_ID} AS cnv_id"
    )
    return (
        geneset_lookup.join(sample_calls)
        .groupBy("cnv_type", "digest")
        .agg(
            *exprs(
                "count(DISTINCT sample_id) AS n_samples",
                "count(DISTINCT cnv_id) AS n_variants",
                "max(start_pos) AS core_start",
                "min(end_pos) AS core_end",
            )
        )
        .where(f"n_samples >= {min_samples}")
        .join(geneset_lookup.table.select("digest", "geneset").distinct(), "digest")
        .select(
            "cnv_type", "geneset", "n_samples", "n_variants", "core_start", "core_end"
        )
    )


def flag_changes(flagged_calls: DataFrame, new_flags: Lookup) -> DataFrame:
    """Return variants whose stored flag differs from `new_flags`, with their call and sample counts."""
    calls = flagged_calls.selectExpr("cnv_id", "sample_id", "rcnv_id AS old_rcnv_id")
    return (
        new_flags.join(calls, "left")
        .where("NOT (old_rcnv_id <=> rcnv_id)")
        .groupBy("cnv_id", "old_rcnv_id", F.expr("rcnv_id AS new_rcnv_id"))
        .agg(*exprs("count(*) AS call_rows", "count(DISTINCT sample_id) AS n_samples"))
    )
