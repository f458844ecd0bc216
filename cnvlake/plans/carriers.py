"""Gene-level deletion and duplication carrier analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.calls import CNV_ID, passes_quality
from cnvlake.functions.intervals import POSITIONS, Span
from cnvlake.functions.sql import PRECEDING_ROWS_FRAME, exprs, over
from cnvlake.genome import CNV_TYPES
from cnvlake.operators.interval_join import IntervalIndex
from cnvlake.operators.lookup import Lookup
from cnvlake.operators.sweep import split_into_disjoint_pieces
from cnvlake.plans.calls import VARIANT_KEYS, valid_calls
from cnvlake.plans.gene_model import TRANSCRIPT_KEYS, parse_features, transcripts
from cnvlake.plans.genes import IS_CANONICAL_HIT, IS_EXONIC, IS_RARE
from cnvlake.session import checkpoint

CONSTRAINED_LOEUF = 0.6
# 2^13 registers: at most 8 kB per sketch, and a standard error of about 1.1%.
_SKETCH_BITS = 13


def join_calls_to_genes(
    calls: DataFrame, gene_db: DataFrame, condition: str, *extra_columns: str
) -> DataFrame:
    """Return one row per call and gene, using the `gene_db` rows that satisfy `condition`.

    The output has `sample_id`, `cnv_type`, `cnv_id`, the calls' `extra_columns` and `gene_id`. Gene rows are
    deduplicated by variant and gene before the join, so common variants do not fan out per transcript.
    """
    gene_lookup = Lookup(
        gene_db.where(condition).select("cnv_id", "gene_id").distinct(), ["cnv_id"]
    )
    calls = calls.where("sample_id IS NOT NULL")
    return gene_lookup.join(
        calls.selectExpr("sample_id", "cnv_type", f"{CNV_ID} AS cnv_id", *extra_columns)
    )


def rare_carrier_counts(calls: DataFrame, gene_db: DataFrame) -> DataFrame:
    """Count the distinct samples with a rare exonic variant per gene and CNV type."""
    gene_calls = join_calls_to_genes(calls, gene_db, f"{IS_EXONIC} AND {IS_RARE}")
    return gene_calls.groupBy("gene_id", "cnv_type").agg(
        F.expr("count(DISTINCT sample_id) AS carriers")
    )


def top_genes(calls: DataFrame, gene_db: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` genes with the most rare variant carriers per cohort and CNV type."""
    group_keys = ["cohort_tag", "cnv_type"]
    return (
        join_calls_to_genes(
            calls, gene_db, f"{IS_CANONICAL_HIT} AND {IS_RARE}", "cohort_tag"
        )
        .groupBy(*group_keys, "gene_id")
        .agg(
            *exprs(
                "count(DISTINCT sample_id) AS carriers",
                "count(DISTINCT cnv_id) AS n_variants",
            )
        )
        .selectExpr(
            *group_keys,
            f"row_number() {over(group_keys, 'carriers DESC, gene_id')} AS gene_rank",
            "gene_id",
            "carriers",
            "n_variants",
        )
        .where(f"gene_rank <= {top_n}")
    )


def carrier_sketches(calls: DataFrame, gene_db: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the carriers per cohort, gene and CNV type. Sketches store no sample ids."""
    return (
        join_calls_to_genes(calls, gene_db, IS_EXONIC, "cohort_tag")
        .groupBy("cohort_tag", "gene_id", "cnv_type")
        .agg(F.expr(f"hll_sketch_agg(sample_id, {_SKETCH_BITS}) AS sketch"))
    )


def estimated_carriers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct carriers per gene and CNV type by merging any subset of `carrier_sketches`."""
    return sketches.groupBy("gene_id", "cnv_type").agg(
        *exprs(
            "count(DISTINCT cohort_tag) AS n_cohorts",
            "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_carriers",
        )
    )


def exon_carriers(calls: DataFrame, features: DataFrame) -> DataFrame:
    """Count deletion and duplication carriers for each exon of the canonical transcripts."""
    join_keys = ["genome_version", "chrom"]
    canonical_transcripts = (
        transcripts(features).where("canonical").select(*TRANSCRIPT_KEYS)
    )
    # The join carries a surrogate key instead of the exon's identifiers; the checkpoint keeps that key stable.
    exons = checkpoint(
        parse_features(features, "exon")
        .join(canonical_transcripts, TRANSCRIPT_KEYS, "semi")
        .selectExpr(
            *join_keys,
            "transcript_id",
            "gene_id",
            *POSITIONS,
            "monotonically_increasing_id() AS exon",
        )
    )
    exon_intervals = exons.selectExpr(
        *join_keys, "exon", "start_pos AS exon_start", "end_pos AS exon_end"
    )
    # Count only a sample's first call overlapping an exon: the one whose preceding calls all end before the exon.
    # This avoids a distinct count, so the call-exon pairs are never buffered or shuffled.
    prev_max_end = f"max(end_pos) {over([*join_keys, 'sample_id', 'cnv_type'], 'start_pos, end_pos', PRECEDING_ROWS_FRAME)} AS reach"
    counts = (
        IntervalIndex(exon_intervals, join_keys, Span("exon_start", "exon_end"))
        .join(
            valid_calls(calls).selectExpr("genome_version", *VARIANT_KEYS, prev_max_end)
        )
        .where("reach IS NULL OR reach < exon_start")
        .groupBy("exon")
        .agg(
            *exprs(
                *(
                    f"count_if(cnv_type = '{cnv_type}') AS {cnv_type.lower()}_samples"
                    for cnv_type in CNV_TYPES
                )
            )
        )
    )
    return (
        exons.join(counts, "exon", "left")
        .drop("exon", "chrom")
        .fillna(0, counts.columns[1:])
    )


def sample_burden(
    calls: DataFrame, gene_db: DataFrame, samples: DataFrame
) -> DataFrame:
    """Add deletion and duplication burden metrics to `samples`, with zeros for samples without calls.

    The metrics per CNV type are distinct variants, bases covered, genes hit and the sum of 1 / LOEUF
    over those genes. Duplicate and overlapping calls are not double-counted.
    """
    calls = valid_calls(calls)
    segments = split_into_disjoint_pieces(
        calls.select("sample_id", *VARIANT_KEYS).distinct(),
        ["sample_id", "cnv_type", "chrom"],
    )
    variant_totals = _totals_by_type(
        segments, variants="bigint(piece_start = start_pos)", bases="new_bases"
    )

    gene_hits = gene_db.where(IS_CANONICAL_HIT).selectExpr(
        "cnv_id", "gene_id", "if(loeuf > 0, loeuf, NULL) AS loeuf"
    )
    sample_genes = (
        Lookup(gene_hits, ["cnv_id"])
        .join(calls.selectExpr("sample_id", "cnv_type", f"{CNV_ID} AS cnv_id"))
        .groupBy("sample_id", "cnv_type", "gene_id")
        .agg(F.expr("min(loeuf) AS loeuf"))
    )
    gene_totals = _totals_by_type(sample_genes, genes="1", inverse_loeuf="1 / loeuf")
    metrics = [*variant_totals.columns[1:], *gene_totals.columns[1:]]
    return (
        samples.join(variant_totals, "sample_id", "left")
        .join(gene_totals, "sample_id", "left")
        .fillna(0, metrics)
    )


def _totals_by_type(df: DataFrame, **metrics: str) -> DataFrame:
    agg_exprs = (
        f"sum({expr}) FILTER (WHERE cnv_type = '{cnv_type}') AS {cnv_type.lower()}_{name}"
        for name, expr in metrics.items()
        for cnv_type in CNV_TYPES
    )
    return df.groupBy("sample_id").agg(*exprs(*agg_exprs))


def rare_constrained_deletions(
    cnv_db: DataFrame,
    gene_db: DataFrame,
    recurrent_flags: Lookup,
    max_loeuf: float = CONSTRAINED_LOEUF,
) -> DataFrame:
    """Return high-quality rare exonic deletions in constrained genes, per sample, variant and transcript."""
    detail_columns = [
        "transcript_id",
        "gene_id",
        "gene_name",
        "exon_overlap",
        "loeuf",
        "gnomad_max_af",
    ]
    gene_hits = gene_db.where(
        f"allele = 'DEL' AND canonical AND exon_overlap > 0 AND {IS_RARE} AND loeuf < {max_loeuf}"
    )
    deletions = cnv_db.where(
        f"sample_id IS NOT NULL AND cnv_type = 'DEL' AND {passes_quality()}"
    )
    return (
        Lookup(
            recurrent_flags.join(gene_hits.select("cnv_id", *detail_columns), "left"),
            ["cnv_id"],
        )
        .join(deletions.select("sample_id", "cnv_id", "two_algorithm_overlap"))
        .groupBy("sample_id", "cnv_id", *detail_columns, "rcnv_id")
        .agg(F.expr("max(two_algorithm_overlap) AS two_algorithm_overlap"))
        .selectExpr("* EXCEPT (rcnv_id)", "rcnv_id")
    )
