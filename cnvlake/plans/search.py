"""Search for carriers by locus and for variants by sample.

Requests are always joined to the tables. Small request sets are also inlined as a literal filter. This does not
change the result, but enables predicate pushdown so the Parquet reader can skip row groups that cannot match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.intervals import POSITIONS, Span
from cnvlake.functions.sql import exprs, literal, literals
from cnvlake.operators.interval_join import IntervalIndex
from cnvlake.operators.lookup import Lookup
from cnvlake.plans.genes import IS_CANONICAL_HIT
from cnvlake.session import checkpoint

MOST_SPELLED_OUT = 500

_LOCUS_SPAN = Span("locus_start", "locus_end")
_FINDING_KEYS = ["sample_id", "cnv_id"]
_FINDING_AGGREGATES = ("count(*) AS call_rows", "min(rcnv_id) AS rcnv_id")


def prefilter_calls_by_loci(calls: DataFrame, loci: DataFrame) -> DataFrame:
    """Filter to calls overlapping `loci` (`chrom`, `start_pos`, `end_pos`); no-op with too many loci to inline."""
    bounds = (
        loci.select("chrom", *POSITIONS).dropna().distinct().take(MOST_SPELLED_OUT + 1)
    )
    if len(bounds) > MOST_SPELLED_OUT:
        return calls
    ranges = (
        f"chrom = {literal(chrom)} AND start_pos <= {end} AND end_pos >= {start}"
        for chrom, start, end in bounds
    )
    return calls.where(" OR ".join(ranges) or "false")


def filter_by_values(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join `rows` to `keys_df`, whose only column is the string join key."""
    (join_key,) = keys_df.columns
    lookup = Lookup(keys_df.dropna().distinct(), [join_key])
    values = [value for (value,) in lookup.table.take(MOST_SPELLED_OUT + 1)]
    if len(values) <= MOST_SPELLED_OUT:
        rows = rows.where(f"{join_key} IN ({literals(values)})" if values else "false")
    return lookup.join(rows, "semi")


def search(
    cnv_db: DataFrame, gene_db: DataFrame, loci: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return one row per request, sample and matching variant, with `call_rows`, `rcnv_id` and `exonic_genes`.

    `loci` has a `request_id` for each interval, and `samples` has `sample_id`. Intervals may share an ID, and
    duplicate requests are ignored.
    """
    flag_expr = "rcnv_id" if "rcnv_id" in cnv_db.columns else "string(NULL) AS rcnv_id"
    calls = cnv_db.selectExpr(*_FINDING_KEYS, "chrom", *POSITIONS, flag_expr)
    loci = checkpoint(loci.distinct())
    locus_matches = (
        IntervalIndex(
            loci.withColumnsRenamed(dict(zip(POSITIONS, _LOCUS_SPAN))),
            ["chrom"],
            _LOCUS_SPAN,
        )
        .join(prefilter_calls_by_loci(calls, loci))
        .groupBy("request_id", *_LOCUS_SPAN, *_FINDING_KEYS)
        .agg(*exprs(*_FINDING_AGGREGATES))
        .selectExpr("'locus' AS request_kind", f"* EXCEPT ({', '.join(_LOCUS_SPAN)})")
        .distinct()
    )
    sample_matches = (
        filter_by_values(calls, samples.select("sample_id"))
        .groupBy(*_FINDING_KEYS)
        .agg(*exprs(*_FINDING_AGGREGATES))
    )
    matches = checkpoint(
        locus_matches.union(
            sample_matches.selectExpr("'sample'", "sample_id AS request_id", "*")
        )
    )
    genes = (
        filter_by_values(gene_db.where(IS_CANONICAL_HIT), matches.select("cnv_id"))
        .groupBy("cnv_id")
        .agg(F.expr("sort_array(collect_set(gene_id)) AS exonic_genes"))
    )
    annotated_matches = Lookup(genes, ["cnv_id"]).join(matches, "left")
    return annotated_matches.withColumn(
        "exonic_genes", F.expr("coalesce(exonic_genes, array())")
    )
