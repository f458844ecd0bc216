"""Read published genome resources: gene models (GTF), population catalogs (VCF) and constraint scores."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cnvlake.functions.sql import literal
from cnvlake.genome import check_build
from cnvlake.session import new_scratch_path
from cnvlake.sources.copies import copy_files
from cnvlake.sources.dataset import filter_by_build
from cnvlake.sources.files import Location
from cnvlake.sources.headings import read_with_headers, require_columns, cast_columns
from cnvlake.sources.schemas import GTF, TABLES, VCF, to_ddl
from cnvlake.sources.tables import (
    UNQUOTED_TSV,
    Source,
    require_existing_paths,
    get_extension,
    is_tab_separated,
    read_table,
)

CONSTRAINT_HEADERS = {
    "lof_obs": "lof.obs",
    "lof_exp": "lof.exp",
    "lof_oe_ci_upper": "lof.oe_ci.upper",
}


def read_gene_features(spark: SparkSession, source: Source, build: str) -> DataFrame:
    """One build's gene model, from GTF text or a table: the nine GTF columns and `genome_version`."""
    return _read_build(spark, source, build, GTF, "The gene model")


def read_population_records(
    spark: SparkSession, source: Source, build: str
) -> DataFrame:
    """One build's population catalog, from VCF text or a table: eight VCF columns and `genome_version`."""
    return _read_build(spark, source, build, VCF, "The population catalog")


def read_constraints(spark: SparkSession, source: Source) -> DataFrame:
    """Read constraint metrics, one row per transcript. IDs and scores are kept as raw strings."""
    required_columns = ("transcript", "gene_id", "canonical", "lof_oe_ci_upper")
    metrics_df = read_with_headers(
        spark, source, CONSTRAINT_HEADERS, required_columns, "The constraint table"
    )
    return cast_columns(metrics_df, TABLES["gene_constraints"])


def _read_build(
    spark: SparkSession,
    source: Source,
    build: str,
    column_types: Mapping[str, str],
    source_label: str,
) -> DataFrame:
    check_build(build)
    if is_tab_separated(source):
        paths = _stage_bgz_files(spark, require_existing_paths(spark, source))
        df = (
            spark.read.schema(to_ddl(column_types))
            .options(**UNQUOTED_TSV)
            .csv(paths, comment="#")
        )
    else:
        df = filter_by_build(
            require_columns(read_table(spark, source), column_types, source_label),
            build,
        )
    return df.selectExpr(*column_types, f"{literal(build)} AS genome_version")


def _stage_bgz_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """Copy `.bgz` files to shared storage as `.gz`. Block gzip is valid gzip, but Spark selects codecs by extension."""
    bgz_paths = [path for path in paths if get_extension(path) == "bgz"]
    if not bgz_paths:
        return paths
    staging_dir = new_scratch_path(spark)
    files = [
        file for path in bgz_paths for file, _, _ in Location(spark, path).data_files()
    ]
    copy_files(
        spark, [(file, f"{staging_dir}/{index}.gz") for index, file in enumerate(files)]
    )
    return [staging_dir, *(path for path in paths if get_extension(path) != "bgz")]
