"""Readers and writers for curated catalogs: genome regions, their source tracks, and recurrent variants."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cnvlake.functions.sql import literal, literals, quoted
from cnvlake.genome import BUILDS, check_build
from cnvlake.sources.headings import (
    read_with_headers,
    read_tsv_by_header,
    standardize_column_names,
    cast_columns,
)
from cnvlake.sources.schemas import BED, GENESETS, LOCI, REGIONS
from cnvlake.sources.tables import (
    UNQUOTED_TSV,
    Source,
    require_existing_paths,
    write_table,
)

# Map standard column names to their headers in catalog files.
REGION_HEADERS = {
    "chrom": "Chr",
    "start_pos": "Start",
    "end_pos": "End",
    "region_label": "Region",
    "genome_version": "GenomeVersion",
}
GENESET_HEADERS = {
    "rcnv_id": "rCNV_ID",
    "locus_grch37": "GRCh37",
    "locus_grch38": "GRCh38",
    "citation": "Reference",
    "geneset_grch37": "geneset_GRCh37",
    "geneset_grch38": "geneset_GRCh38",
}


def read_regions(spark: SparkSession, source: Source) -> DataFrame:
    """Read the region catalog of labelled BED-style intervals for both builds."""
    return cast_columns(
        read_with_headers(spark, source, REGION_HEADERS, REGIONS, "The region catalog"),
        REGIONS,
    )


def write_regions(regions: DataFrame, path: str) -> None:
    """Write regions with the catalog's headers, sorted by build and genomic position."""
    sorted_regions = regions.orderBy("genome_version", "chrom", "start_pos", "end_pos")
    write_table(sorted_regions.withColumnsRenamed(REGION_HEADERS), path)


def read_intervals(
    spark: SparkSession,
    source: str | Sequence[str],
    header: bool = True,
    positions: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """BED-style intervals with their `genome_version`, from tab-separated text that is plain or gzipped.

    `positions` are the fields, counted from 1, of chromosome, start and end. Without a `header`, lines
    that start with `#` are comments. A file without a genome version column applies to both builds.
    """
    if len(positions) != len(BED) or min(positions) < 1:
        raise ValueError(
            f"Expected the fields of chromosome, start and end, counted from 1; got {positions}"
        )
    if header:
        parts = read_tsv_by_header(spark, source)
    else:
        reader = spark.read.schema(
            ", ".join(f"field{n} string" for n in range(max(positions)))
        )
        parts = [
            (
                source,
                reader.options(**UNQUOTED_TSV).csv(
                    require_existing_paths(spark, source), comment="#"
                ),
            )
        ]

    interval_dfs = []
    for path, df in parts:
        if len(df.columns) < max(positions):
            raise ValueError(
                f"{path} has too few columns for chromosome, start and end"
            )
        source_cols = [df.columns[position - 1] for position in positions]
        if source_cols[1].isdigit() and source_cols[2].isdigit():
            raise ValueError(
                f"{path} starts with an interval; read it as a file without a header"
            )
        df = standardize_column_names(
            df, {"genome_version": REGION_HEADERS["genome_version"]}
        )
        build_expr = (
            "genome_version" if "genome_version" in df.columns else literals(BUILDS)
        )
        select_exprs = (
            f"{quoted(source_col)} AS {target_col}"
            for source_col, target_col in zip(source_cols, BED)
        )
        interval_dfs.append(
            df.selectExpr(
                *select_exprs, f"explode(array({build_expr})) AS genome_version"
            )
        )
    return cast_columns(reduce(DataFrame.union, interval_dfs), BED)


def read_region_sets(
    spark: SparkSession,
    paths_by_label: Mapping[str, str],
    header: bool = True,
    positions: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Read files with `read_intervals` and union them into a region catalog, using each key as `region_label`."""
    region_dfs = (
        read_intervals(spark, path, header, positions).selectExpr(
            "*", f"{literal(label)} AS region_label"
        )
        for label, path in paths_by_label.items()
    )
    return reduce(DataFrame.union, region_dfs).select(*REGIONS)


def read_track_lines(
    spark: SparkSession, track_files: Iterable[Sequence[str]]
) -> DataFrame:
    """Read raw lines from downloaded track files, each specified as (genome version, track, path)."""
    track_dfs = [
        spark.read.text(require_existing_paths(spark, path)).selectExpr(
            f"{literal(track)} AS track",
            "value AS raw_line",
            f"{literal(check_build(build))} AS genome_version",
        )
        for build, track, path in track_files
    ]
    return reduce(DataFrame.union, track_dfs)


def read_loci(spark: SparkSession, source: Source) -> DataFrame:
    """Read a curated sheet of recurrent loci, keeping the values as entered."""
    return read_with_headers(
        spark, source, GENESET_HEADERS, LOCI, "The locus sheet"
    ).select(*LOCI)


def read_genesets(spark: SparkSession, source: Source) -> DataFrame:
    """Read the recurrent variant catalog. Duplicate IDs raise ValueError, as their flags would be ambiguous."""
    required_cols = ("rcnv_id", "geneset_grch37", "geneset_grch38")
    catalog = read_with_headers(
        spark, source, GENESET_HEADERS, required_cols, "The recurrent catalog"
    )
    duplicate = catalog.groupBy("rcnv_id").count().where("count > 1").first()
    if duplicate:
        raise ValueError(f"The recurrent catalog repeats the id {duplicate.rcnv_id!r}")
    return catalog


def write_genesets(catalog: DataFrame, path: str) -> None:
    """Write a recurrent variant catalog with its file headers, sorted by ID."""
    sorted_catalog = catalog.select(*GENESETS).orderBy("rcnv_id")
    write_table(sorted_catalog.withColumnsRenamed(GENESET_HEADERS), path, flatten=True)
