"""Extract genes, transcripts and exons from a GTF gene model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.intervals import TRANSCRIPT
from cnvlake.functions.parsing import gtf_attribute, has_gtf_tag
from cnvlake.functions.sql import PRECEDING_ROWS_FRAME, exprs, literals, over
from cnvlake.operators.coverage import Coverage

TRANSCRIPT_KEYS = ["genome_version", "transcript_id"]
_CANONICAL_TAG = "Ensembl_canonical"
_ATTRIBUTES = (
    "gene_id",
    "transcript_id",
    "gene_name",
    "transcript_biotype",
    "transcript_source",
)


def parse_features(features: DataFrame, *feature_types: str) -> DataFrame:
    """Parse `chrom`, attributes and tags into columns, filtering to `feature_types` if any are given.

    Missing attributes are null.
    """
    return (
        features.where(f"feature IN ({literals(feature_types)})")
        if feature_types
        else features
    ).selectExpr(
        "genome_version",
        "seqname",
        "concat('chr', seqname) AS chrom",
        "feature",
        "start_pos",
        "end_pos",
        "strand",
        *(f"{gtf_attribute(name)} AS {name}" for name in _ATTRIBUTES),
        f"{has_gtf_tag(_CANONICAL_TAG)} AS canonical",
        f"{has_gtf_tag('MANE_Select')} AS mane_select",
    )


def with_canonical_tags(features: DataFrame, canonical: DataFrame) -> DataFrame:
    """Tag the features whose `transcript_id` is in `canonical`, for gene models that predate the canonical tag."""
    canonical_ids = canonical.selectExpr("transcript_id AS listed").distinct()
    add_tag_expr = (
        f"concat(attribute_text, if(listed IS NULL, '', ' tag \"{_CANONICAL_TAG}\";'))"
    )
    return (
        features.join(
            canonical_ids, F.expr(f"{gtf_attribute('transcript_id')} = listed"), "left"
        )
        .withColumn("attribute_text", F.expr(add_tag_expr))
        .drop("listed")
    )


def select_canonical_transcripts(
    features: DataFrame, preferred: DataFrame | None = None
) -> DataFrame:
    """Select one canonical transcript per build and gene, recording the selection rule in `basis`.

    Tagged transcripts take priority, then those whose `transcript_id` is in `preferred`, then the rest.
    Ties are broken by most coding bases, then most exon bases, then smallest id.
    """
    prev_max_end = f"max(end_pos) {over([*TRANSCRIPT_KEYS, 'feature'], 'start_pos, end_pos', PRECEDING_ROWS_FRAME)}"
    lengths = (
        parse_features(features, "CDS", "exon")
        .selectExpr(
            *TRANSCRIPT_KEYS,
            "feature",
            f"greatest(end_pos - greatest(start_pos - 1, {prev_max_end}), 0) AS bases",
        )
        .groupBy(*TRANSCRIPT_KEYS)
        .agg(
            F.expr("sum(if(feature = 'CDS', bases, 0)) AS coding_length"),
            F.expr("sum(if(feature = 'exon', bases, 0)) AS exon_length"),
        )
    )
    candidates = (
        transcripts(features)
        .groupBy(*TRANSCRIPT_KEYS, "gene_id")
        .agg(F.expr("bool_or(canonical) AS is_tagged"))
    )
    preferred_ids = (
        (candidates.where("false") if preferred is None else preferred)
        .selectExpr("transcript_id AS listed")
        .distinct()
    )
    gene_keys = ["genome_version", "gene_id"]
    return (
        candidates.join(lengths, TRANSCRIPT_KEYS, "left")
        .fillna(0, ["coding_length", "exon_length"])
        .join(preferred_ids, F.expr("transcript_id = listed"), "left")
        .selectExpr(
            "*",
            "CASE WHEN is_tagged THEN 0 WHEN listed IS NOT NULL THEN 1 ELSE 2 END AS tier",
        )
        .selectExpr(
            *gene_keys,
            "transcript_id",
            "array('tag', 'list', 'longest')[tier] AS basis",
            f"count(*) {over(gene_keys, 'tier')} AS n_candidates",
            "coding_length",
            "exon_length",
            f"row_number() {over(gene_keys, 'tier, coding_length DESC, exon_length DESC, transcript_id')} AS place",
        )
        .where("place = 1")
        .drop("place")
    )


def remove_canonical_tags(features: DataFrame) -> DataFrame:
    """Remove standalone canonical tag attributes, leaving occurrences inside quoted values intact."""
    remove_tag_expr = rf"""regexp_replace(attribute_text, r'(?<![^;])\s*tag "{_CANONICAL_TAG}";?|("[^"]*")', '$1')"""
    return features.withColumn("attribute_text", F.expr(remove_tag_expr))


def feature_table(features: DataFrame) -> DataFrame:
    """Parse all features into typed columns, filling missing attributes with empty strings."""
    return parse_features(features).drop("seqname").fillna("", list(_ATTRIBUTES))


def transcripts(features: DataFrame) -> DataFrame:
    """Return the transcript features, with coordinates in `transcript_start` and `transcript_stop`."""
    transcript_rows = parse_features(features, "transcript").drop("feature")
    return transcript_rows.withColumnsRenamed(
        {"start_pos": TRANSCRIPT.start, "end_pos": TRANSCRIPT.end}
    )


def transcript_database(features: DataFrame, coverage: Coverage) -> DataFrame:
    """Return each transcript with its identifiers, exon count and fractional overlap with problematic regions."""
    exon_counts = (
        parse_features(features, "exon")
        .groupBy(*TRANSCRIPT_KEYS)
        .agg(F.expr("count(*) AS exon_count"))
    )
    return (
        coverage.with_shares(
            transcripts(features), TRANSCRIPT, closed=True, prefix="transcript_"
        )
        .join(exon_counts, TRANSCRIPT_KEYS, "left")
        .fillna("", list(_ATTRIBUTES))
        .selectExpr(
            "genome_version",
            "seqname",
            *TRANSCRIPT,
            "gene_id",
            "gene_name",
            "transcript_id",
            "transcript_biotype",
            "transcript_source",
            "coalesce(exon_count, 0) AS exon_count",
            "transcript_problematic_regions_overlap",
        )
    )


def transcript_structures(features: DataFrame) -> DataFrame:
    """Return each transcript with the exon and CDS structure needed to annotate variants.

    `exons` and `coding_parts` are arrays of (first_base, last_base) sorted by position; `coding_parts`
    includes the stop codon if the model lists it separately. `cds_start` and `cds_end` bound the
    CDS rows and are null for non-coding transcripts. Repeated GTF rows are deduplicated.
    """

    def collect_intervals(*feature_types: str) -> str:
        interval = "named_struct('first_base', start_pos, 'last_base', end_pos)"
        return f"sort_array(collect_set({interval}) FILTER (WHERE feature IN ({literals(feature_types)})))"

    structures = (
        parse_features(features, "exon", "CDS", "stop_codon")
        .groupBy(*TRANSCRIPT_KEYS)
        .agg(
            *exprs(
                f"{collect_intervals('exon')} AS exons",
                f"{collect_intervals('CDS', 'stop_codon')} AS coding_parts",
                "min(start_pos) FILTER (WHERE feature = 'CDS') AS cds_start",
                "max(end_pos) FILTER (WHERE feature = 'CDS') AS cds_end",
            )
        )
    )
    return (
        transcripts(features)
        .distinct()
        .join(structures, TRANSCRIPT_KEYS, "left")
        .selectExpr(
            *TRANSCRIPT_KEYS,
            "chrom",
            *TRANSCRIPT,
            "strand",
            "gene_id",
            "transcript_biotype AS biotype",
            "canonical",
            "mane_select",
            "coalesce(exons, array()) AS exons",
            "coalesce(coding_parts, array()) AS coding_parts",
            "cds_start",
            "cds_end",
        )
    )
