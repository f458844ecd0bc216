"""Input table schemas, using the library's canonical column names and types."""

from collections.abc import Mapping

from cnvlake.genome import FREQUENCY_FIELDS


def _text(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def frequency_columns(build: str) -> list[str]:
    """Return the population frequency columns of a variant effect report for a genome build."""
    return [f"gnomad_{field}".lower() for field in FREQUENCY_FIELDS[build].values()]


_POSITIONS = {"start_pos": "bigint", "end_pos": "bigint"}
BUILD = _text("genome_version")

# Coordinates are 1-based and inclusive at both ends.
CALL_CORE = _text("sample_id", "chrom") | _POSITIONS | _text("cnv_type")
CALL_EXTRAS = {
    "copy_number": "int",
    "num_probes": "int",
    "log_ratio": "double",
    "confidence": "double",
    "two_algorithm_overlap": "double",
    "note": "string",
    "called_at": "timestamp",
    "batch_id": "bigint",
    "cohort_tag": "string",
    **BUILD,
}
CALLS = CALL_CORE | CALL_EXTRAS

EFFECT_CORE = _text(
    "uploaded_variation",
    "variant_location",
    "allele",
    "gene",
    "feature",
    "consequence",
    "biotype",
    "canonical",
    "mane",
    "exon",
    "intron",
    "overlap_pc",
)

GTF = (
    _text("seqname", "feature_source", "feature")
    | _POSITIONS
    | _text("score", "strand", "phase", "attribute_text")
)
VCF = (
    _text("chrom")
    | {"pos": "bigint"}
    | _text("site_id", "ref_allele", "alt_allele", "qual", "filter_status", "info")
)

# Coordinates follow the BED convention: 0-based, end-exclusive.
BED = _text("chrom") | _POSITIONS
REGIONS = BED | _text("region_label") | BUILD

TRANSCRIPT_DB = {
    **_text("transcript_id", "gene_name"),
    "transcript_start": "bigint",
    "transcript_stop": "bigint",
    "exon_count": "bigint",
    "transcript_problematic_regions_overlap": "double",
}

LOCI = _text("rcnv_id", "locus_grch37", "locus_grch38", "citation")
GENESETS = LOCI | _text("geneset_grch37", "geneset_grch38")

VALIDATIONS = {
    "validation_id": "bigint",
    **_text("sample_id", "cnv_id", "assay"),
    "confirmed": "boolean",
    "tested_at": "timestamp",
}

TABLES = {
    "cnv_calls": CALLS,
    "variant_effects": EFFECT_CORE | _text(*frequency_columns("GRCh38")),
    "cohort_samples": {
        **_text("sample_id", "cohort_tag", "genome_version", "sex", "ancestry"),
        "affected": "boolean",
        "withdrawn_at": "timestamp",
    },
    "call_validations": VALIDATIONS,
    "gene_features": GTF | BUILD,
    "gene_constraints": {
        **_text("transcript", "gene", "gene_id"),
        "canonical": "boolean",
        "mane_select": "boolean",
        **_text("lof_obs", "lof_exp", "lof_oe_ci_upper"),
    },
    "population_svs": VCF | BUILD,
    "genome_regions": REGIONS,
    "region_tracks": _text("track", "raw_line") | BUILD,
    "recurrent_genesets": GENESETS,
    "candidate_loci": LOCI,
    "published_rates": _text("rcnv_id", "cnv_type", "study")
    | {"carriers": "bigint", "study_size": "bigint"},
}
