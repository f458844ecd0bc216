"""Parse population structural variants (SVs) and annotate called variants with allele frequencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.calls import CNV_ID, IS_KNOWN_TYPE
from cnvlake.functions.intervals import POSITIONS, Span, shared_bases
from cnvlake.functions.parsing import info_value, is_number, to_number, with_chr_prefix
from cnvlake.genome import FREQUENCY_FIELDS
from cnvlake.operators.reciprocal import reciprocal_join
from cnvlake.plans.calls import distinct_variants
from cnvlake.sources.schemas import frequency_columns

_SITE_SPAN = Span("site_start", "site_end")
_POPULATIONS = list(FREQUENCY_FIELDS["GRCh38"] | FREQUENCY_FIELDS["GRCh37"])


def population_sites(records: DataFrame) -> DataFrame:
    """Parse VCF records into typed intervals with per-population allele frequencies and their maximum."""
    return _parse_sites(records).drop("info")


def with_site_columns(records: DataFrame) -> DataFrame:
    """Return `population_sites` with the VCF columns retained, so the annotator can also read the table."""
    return _parse_sites(
        records, "pos", "ref_allele", "alt_allele", "qual", "filter_status"
    )


def _parse_sites(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    def build_frequency_sql(population: str) -> str:
        cases = (
            f"WHEN '{build}' THEN {info_value(fields[population])}"
            for build, fields in FREQUENCY_FIELDS.items()
            if population in fields
        )
        return f"CASE genome_version {' '.join(cases)} END"

    af_columns = [f"af_{name}" for name in _POPULATIONS]
    return (
        records.selectExpr(
            "site_id",
            "genome_version",
            f"{with_chr_prefix('chrom')} AS chrom",
            # For symbolic alleles, VCF POS is the base before the event.
            "pos + 1 AS start_pos",
            f"try_cast({info_value('END')} AS BIGINT) AS end_pos",
            f"{info_value('SVTYPE')} AS sv_type",
            *(f"{build_frequency_sql(name)} AS af_{name}" for name in _POPULATIONS),
            "info",
            *passthrough_columns,
        )
        .withColumns({name: F.expr(to_number(name)) for name in af_columns})
        .selectExpr("*", f"greatest({', '.join(af_columns)}) AS max_af")
    )


def _copy_number_sites(records: DataFrame, *columns: str) -> DataFrame:
    return (
        _parse_sites(records)
        .selectExpr(
            "chrom",
            "sv_type AS cnv_type",
            "start_pos AS site_start",
            "end_pos AS site_end",
            *columns,
        )
        .where(IS_KNOWN_TYPE)
    )


def known_site_matches(calls: DataFrame, records: DataFrame) -> DataFrame:
    """Join each variant to the population sites of the same type with at least 70% reciprocal overlap."""
    sites = _copy_number_sites(
        records, "genome_version", "site_id", "max_af AS site_max_af"
    )
    matches = reciprocal_join(
        distinct_variants(calls),
        sites,
        ["genome_version", "chrom", "cnv_type"],
        _SITE_SPAN,
    )
    overlap_bp = shared_bases(POSITIONS, _SITE_SPAN)
    return matches.selectExpr(
        "genome_version",
        f"{CNV_ID} AS cnv_id",
        "site_id",
        f"{overlap_bp} AS overlap_bp",
        f"{overlap_bp} / greatest({POSITIONS.length}, {_SITE_SPAN.length}) AS reciprocal_overlap",
        "site_max_af",
    )


def with_frequency_lists(
    variants: DataFrame, records: DataFrame, build: str
) -> DataFrame:
    """Annotate distinct variants with a comma-separated list of matching site frequencies per population.

    Frequencies keep their source formatting and are ordered by site ID. An empty list is an empty string.
    """
    columns = frequency_columns(build)
    raw_frequencies = ", ".join(
        info_value(field) for field in FREQUENCY_FIELDS[build].values()
    )
    valid_frequencies = f"transform(array({raw_frequencies}), text -> if({is_number('text')}, text, NULL))"
    sites = _copy_number_sites(
        records, f"struct(site_id, {valid_frequencies} AS frequencies) AS site"
    )
    list_exprs = (
        f"array_join(transform(sites, site -> site.frequencies[{index}]), ',') AS {name}"
        for index, name in enumerate(columns)
    )
    return (
        reciprocal_join(variants, sites, ["chrom", "cnv_type"], _SITE_SPAN, "left")
        .groupBy(*variants.columns)
        .agg(F.expr("sort_array(collect_list(site)) AS sites"))
        .selectExpr(*variants.columns, *list_exprs)
    )
