"""Access databases stored as Parquet or text, with either the library's column names or the published headers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession

from cnvlake.session import run_concurrently
from cnvlake.sources.amending import StoredTable
from cnvlake.sources.calls import BUILD_HEADER, CALL_HEADERS
from cnvlake.sources.cells import with_common_types
from cnvlake.sources.headings import (
    read_with_headers,
    read_parts,
    union_by_name,
    cast_columns,
)
from cnvlake.sources.layouts import Clustering
from cnvlake.sources.schemas import CALL_CORE, TRANSCRIPT_DB
from cnvlake.sources.tables import Source

# Maps each column name to its published header and data type.
_CNV_DB_FIELDS = {
    "cnv_id": ("CNV_ID", "string"),
    **{name: (header, CALL_CORE[name]) for name, header in CALL_HEADERS.items()},
    "problematic_regions_overlap": ("problematic_regions_Overlap", "double"),
    "rcnv_id": ("rCNV_ID", "string"),
}
_GENE_DB_FIELDS = {
    "cnv_id": ("CNV_ID", "string"),
    "variant_location": ("Location", "string"),
    "allele": ("Allele", "string"),
    "gene_id": ("Gene_ID", "string"),
    "transcript_id": ("Transcript_ID", "string"),
    "consequence": ("Consequence", "array<string>"),
    "biotype": ("BIOTYPE", "string"),
    "canonical": ("CANONICAL", "boolean"),
    "mane": ("MANE", "string"),
    "exon": ("EXON", "string"),
    "intron": ("INTRON", "string"),
    "exon_overlap": ("Exon_Overlap", "double"),
    "transcript_overlap": ("Transcript_Overlap", "double"),
    "gnomad_max_af": ("Gnomad_Max_AF", "double"),
    "loeuf": ("LOEUF", "double"),
    "gene_name": ("Gene_Name", "string"),
    "transcript_start": ("Transcript_Start", "bigint"),
    "transcript_stop": ("Transcript_Stop", "bigint"),
    "exon_count": ("Exon_count", "bigint"),
    "transcript_problematic_regions_overlap": (
        "Transcript_problematic_regions_Overlap",
        "double",
    ),
}
CNV_DB_COLUMNS = tuple(_CNV_DB_FIELDS)
# GRCh37 has no MANE transcripts.
GENE_DB_COLUMNS = tuple(name for name in _GENE_DB_FIELDS if name != "mane")
# Columns used to identify recurrent variants.
GENE_HIT_COLUMNS = ("cnv_id", "allele", "gene_id", "canonical", "exon_overlap")

# Sort calls within length classes, since one long call would extend its row group's min/max range over many loci.
_LENGTH_CLASS = "int(log(16, greatest(double(end_pos) - start_pos, 65536)))"
POSITION_CLUSTERING = Clustering(
    [_LENGTH_CLASS, "chrom", "start_pos", "end_pos", "sample_id"],
    ["sample_id", "cnv_id"],
)
VARIANT_CLUSTERING = Clustering(["cnv_id"], ["gene_id"])


def read_cnv_db(
    spark: SparkSession, source: Source, required: Iterable[str] = ("cnv_id",)
) -> DataFrame:
    """Read a call database with standardized column names, keeping all extra columns."""
    return _read_database(spark, source, _CNV_DB_FIELDS, required, "The call database")


def read_gene_db(
    spark: SparkSession, source: Source, required: Iterable[str] = ("cnv_id",)
) -> DataFrame:
    """Read a gene database with standardized column names."""
    return _read_database(spark, source, _GENE_DB_FIELDS, required, "The gene database")


def read_call_genes(
    spark: SparkSession, source: Source, required: Iterable[str] = ("cnv_id",)
) -> DataFrame:
    """Read a call-gene table, which has the columns of both databases."""
    return _read_database(
        spark, source, _CNV_DB_FIELDS | _GENE_DB_FIELDS, required, "The call-gene table"
    )


def read_cnv_dbs(spark: SparkSession, sources: Sequence[Source]) -> list[DataFrame]:
    """Read complete call databases with union-compatible types, preserving value formatting in extra columns."""
    return _read_with_common_types(
        spark,
        sources,
        _CNV_DB_FIELDS,
        CNV_DB_COLUMNS,
        "The call database",
        keep_spelling=True,
    )


def read_gene_dbs(spark: SparkSession, sources: Sequence[Source]) -> list[DataFrame]:
    """Read complete gene databases with union-compatible types, preserving value formatting in extra columns."""
    return _read_with_common_types(
        spark,
        sources,
        _GENE_DB_FIELDS,
        GENE_DB_COLUMNS,
        "The gene database",
        keep_spelling=True,
    )


def open_cnv_db(spark: SparkSession, path: str) -> StoredTable:
    """Open a Parquet call database for in-place updates."""
    return StoredTable(
        spark, path, _get_header_mapping(_CNV_DB_FIELDS), POSITION_CLUSTERING
    )


def open_gene_db(spark: SparkSession, path: str) -> StoredTable:
    """Open a Parquet gene database for in-place updates."""
    return StoredTable(
        spark, path, _get_header_mapping(_GENE_DB_FIELDS), VARIANT_CLUSTERING
    )


def read_transcript_db(spark: SparkSession, source: Source) -> DataFrame:
    """Read the transcript table that provides metadata for a gene database."""
    header_mapping = {name: _GENE_DB_FIELDS[name][0] for name in TRANSCRIPT_DB}
    return cast_columns(
        read_with_headers(
            spark, source, header_mapping, TRANSCRIPT_DB, "The transcript table"
        ),
        TRANSCRIPT_DB,
    )


def get_required_headers(build: str) -> dict[str, list[str]]:
    """Return the published headers required in the call and gene databases for a genome build."""
    gene_columns = _GENE_DB_FIELDS if build == "GRCh38" else GENE_DB_COLUMNS
    return {
        "cnvDB": [_CNV_DB_FIELDS[name][0] for name in _CNV_DB_FIELDS],
        "geneDB": [_GENE_DB_FIELDS[name][0] for name in gene_columns],
    }


def with_published_headers(df: DataFrame) -> DataFrame:
    """Rename the columns of either database, or a call-gene table, to the headers that other tools expect."""
    return df.withColumnsRenamed(
        {
            name: header
            for name, (header, _) in (_CNV_DB_FIELDS | _GENE_DB_FIELDS).items()
        }
    )


def _get_header_mapping(fields: Mapping[str, tuple[str, str]]) -> dict[str, str]:
    return {name: header for name, (header, _) in fields.items()} | BUILD_HEADER


def _read_database(
    spark: SparkSession,
    source: Source,
    fields: Mapping[str, tuple[str, str]],
    required: Iterable[str],
    source_label: str,
) -> DataFrame:
    return _read_with_common_types(spark, [source], fields, required, source_label)[0]


def _read_with_common_types(
    spark: SparkSession,
    sources: Sequence[Source],
    fields: Mapping[str, tuple[str, str]],
    required: Iterable[str],
    source_label: str,
    keep_spelling: bool = False,
) -> list[DataFrame]:
    header_mapping = _get_header_mapping(fields)
    fixed_types = {name: data_type for name, (_, data_type) in fields.items()}
    parts_by_source = run_concurrently(
        spark,
        *(
            partial(read_parts, spark, source, header_mapping, required, source_label)
            for source in sources
        )
    )
    typed_dfs = iter(
        with_common_types(list(chain(*parts_by_source)), fixed_types, keep_spelling)
    )
    return [union_by_name(islice(typed_dfs, len(parts))) for parts in parts_by_source]
