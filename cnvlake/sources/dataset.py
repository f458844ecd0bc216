"""Read a study's input tables from a directory that stores each as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnvlake.functions.sql import literal, literals
from cnvlake.genome import BUILDS, check_build
from cnvlake.sources.schemas import TABLES, to_ddl


class Dataset:
    """Reads the tables listed in `schemas.TABLES` from one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, build: str | None = None) -> DataFrame:
        """Read a table with its declared schema, optionally filtered to one genome build."""
        df = self.spark.read.schema(to_ddl(TABLES[name])).parquet(self.path(name))
        return (
            df.where(f"genome_version = {literal(check_build(build))}") if build else df
        )


def filter_by_build(df: DataFrame, build: str) -> DataFrame:
    """Return the rows for one genome build, including rows with no build specified.

    Only rows from the other known build are dropped. An unknown build fails the job.
    """
    check_build(build)
    if not _has_build_column(df):
        return df
    error_message = f"concat('Unknown genome version ', genome_version, '; expected one of {', '.join(BUILDS)}')"
    is_known_build = f"if(genome_version IN ({literals(BUILDS)}), true, raise_error({error_message}))"
    return exclude_other_builds(df, build).where(is_known_build)


def exclude_other_builds(df: DataFrame, build: str) -> DataFrame:
    """Drop rows from other known builds and fill null or empty `genome_version` values with `build`."""
    other_builds = literals(name for name in BUILDS if name != check_build(build))
    filtered_df = df.where(
        f"genome_version IS NULL OR genome_version NOT IN ({other_builds})"
    )
    return filtered_df.withColumn(
        "genome_version",
        F.expr(f"coalesce(nullif(genome_version, ''), {literal(build)})"),
    )


def filter_single_build(df: DataFrame, build: str | None) -> DataFrame:
    """Filter by `build` if given; otherwise reject mixed builds. Variant IDs are not comparable across builds."""
    if build:
        return filter_by_build(df, build)
    if (
        _has_build_column(df)
        and len(df.select("genome_version").dropna().distinct().take(2)) > 1
    ):
        raise ValueError(
            "The calls are of more than one genome version; choose one with `build`"
        )
    return df


def _has_build_column(df: DataFrame) -> bool:
    return "genome_version" in map(str.lower, df.columns)
