"""Remove boilerplate lines shared across many sites, using only Spark SQL."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnvlake.llm.corpus import row_key, with_text, wrap_rows
from cnvlake.operators.lookup import Lookup
from cnvlake.session import checkpoint

MIN_SITES = 10
SKETCH_BITS = 10
# Two texts that add at most this fraction to the same shared lines are near-duplicates at a similarity of 0.8.
_MIN_ARTICLE_RETAINED_FRACTION = 0.1
# Skip the exact count only if the estimate is this many standard errors away from the threshold.
_CONFIDENCE_STD_ERRORS = 6

_LINE_HASHES = r"""
    transform(
        transform(split(string(text), '\n'), line -> btrim(line, ' \t\r')),
        line -> if(line = '', NULL, xxhash64(line))
    )"""
_LINES = r"split(string(row.text), '\n')"
# The outer transform just binds `lines` to a variable, so each text is split once, and only if it changes.
_CLEANED_TEXT = rf"""
    if(removed IS NULL, string(row.text), transform(array({_LINES}), lines -> array_join(
        transform(array_except(sequence(0, size(lines) - 1), removed), number -> lines[number]), '\n'
    ))[0])"""
_REMOVED_HASH = rf"""
    transform(array({_LINES}), lines -> xxhash64(
        transform(sort_array(removed), number -> btrim(lines[number], ' \t\r'))
    ))[0]"""


def strip_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return `doc_id`, `text` without boilerplate, the original `n_lines`, and `n_removed` for each input row.

    A line is boilerplate if it occurs on at least `min_sites` distinct sites, regardless of its frequency
    per site. All its occurrences are removed. Lines are split on line feeds and compared by 64-bit
    hash after trimming spaces, tabs and carriage returns. Blank lines are always kept.

    Null text stays null and has zero lines; text that is all boilerplate becomes empty. All null
    sites count as a single site. Null IDs and duplicate rows get no special handling.
    Texts and lines are never truncated. Other columns are ignored. Empty input returns no rows.
    """
    return _join_line_removals(
        docs, _find_line_removals(docs, site, min_sites, sketch_bits)
    ).selectExpr(
        "key.doc_id",
        f"{_CLEANED_TEXT} AS text",
        f"bigint(coalesce(array_size({_LINES}), 0)) AS n_lines",
        "bigint(coalesce(array_size(removed), 0)) AS n_removed",
    )


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Clean the text of `docs` as in `strip_boilerplate` and drop documents that contain only boilerplate.

    A document of any length that would lose at least 90% of its characters is treated as a syndicated
    article if at least `min_sites` sites have such a document with the same shared lines in the same order.
    Stripping every copy would erase the article from the corpus, so the copies are left intact for
    near-duplicate removal to keep one. All other documents are stripped, however little text remains.
    All other columns pass through unchanged, regardless of their names.
    """
    line_removals = _find_line_removals(docs, site, min_sites, sketch_bits)
    is_mostly_shared = f"is_emptied OR length({_CLEANED_TEXT}) <= {_MIN_ARTICLE_RETAINED_FRACTION} * length(string(row.text))"
    # Hash a document's shared lines together so their sites can be counted the same way as for a single line.
    candidates = checkpoint(
        line_removals.join(
            wrap_rows(docs, F.xxhash64(site).alias("site_hash")), may_be_skewed=False
        )
        .where(is_mostly_shared)
        .selectExpr("key", "site_hash", f"{_REMOVED_HASH} AS line_hash")
    )
    syndicated_articles = Lookup(
        find_boilerplate_lines(candidates, min_sites, sketch_bits), ["line_hash"]
    ).join(candidates, "semi")
    cleaned_df = (
        _join_line_removals(
            docs,
            Lookup(
                line_removals.table.join(syndicated_articles, "key", "anti"), ["key"]
            ),
        )
        .where("is_emptied IS NOT TRUE")
        .selectExpr("row", f"{_CLEANED_TEXT} AS text")
    )
    return cleaned_df.select(
        with_text(F.col("row"), F.col("text"), docs.columns).alias("row")
    ).select("row.*")


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each `line_hash` in `occurrences` that has at least `min_sites` distinct `site_hash` values.

    Each task builds a HyperLogLog sketch of the sites per line and the aggregation merges the sketches,
    so a line on a million sites costs a kilobyte per task. Exact distinct counts are computed only for
    lines whose estimate is too close to the threshold to be conclusive.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    occurrences = occurrences.select("line_hash", "site_hash")
    error_margin = max(
        1.0, min_sites * _CONFIDENCE_STD_ERRORS * 1.04 / math.sqrt(1 << sketch_bits)
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site_hash", sketch_bits))
    estimates = occurrences.groupBy("line_hash").agg(estimate.alias("sites"))
    candidates = checkpoint(estimates.where(F.col("sites") >= min_sites - error_margin))
    is_conclusive = F.col("sites") > min_sites + error_margin

    borderline_lines = Lookup(
        candidates.where(~is_conclusive).select("line_hash"), ["line_hash"]
    )
    exact_counts = (
        borderline_lines.join(occurrences, "semi")
        .groupBy("line_hash")
        .agg(F.count_distinct("site_hash").alias("sites"))
    )
    return (
        candidates.where(is_conclusive)
        .unionByName(exact_counts.where(F.col("sites") >= min_sites))
        .select("line_hash")
    )


def _join_line_removals(docs: DataFrame, line_removals: Lookup) -> DataFrame:
    return line_removals.join(wrap_rows(docs), "left", may_be_skewed=False)


def _find_line_removals(
    docs: DataFrame, site: Column | str, min_sites: int, sketch_bits: int
) -> Lookup:
    """Return a lookup by `key` of the `removed` line numbers and `is_emptied` flag for documents with boilerplate.

    Aggregations operate only on hashes and line numbers, never on the line text.
    """
    hashed_docs = checkpoint(
        docs.select(
            row_key(),
            F.xxhash64(site).alias("site_hash"),
            F.expr(f"{_LINE_HASHES} AS lines"),
        )
    )
    lines = (
        hashed_docs.selectExpr("*", "size(array_compact(lines)) AS n_filled")
        .selectExpr(
            "key", "site_hash", "n_filled", "posexplode(lines) AS (number, line_hash)"
        )
        .where("line_hash IS NOT NULL")
    )
    line_removals = (
        Lookup(find_boilerplate_lines(lines, min_sites, sketch_bits), ["line_hash"])
        .join(lines, "semi")
        .groupBy("key", "n_filled")
        .agg(F.collect_set("number").alias("removed"))
        .selectExpr("key", "removed", "size(removed) = n_filled AS is_emptied")
    )
    return Lookup(line_removals, ["key"])
