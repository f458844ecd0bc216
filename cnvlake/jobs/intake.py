"""Ingest source files and export tables for downstream tools."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cnvlake.functions.sql import literal
from cnvlake.genome import BUILDS
from cnvlake.plans.calls import (
    annotator_input,
    rejected_calls,
    valid_calls,
    with_cnv_id,
)
from cnvlake.session import run_concurrently
from cnvlake.sources.calls import read_calls, read_deliveries
from cnvlake.sources.databases import read_call_genes, with_published_headers
from cnvlake.sources.dataset import filter_by_build
from cnvlake.sources.effects import read_effects
from cnvlake.sources.headings import PARSE_ERRORS_COLUMN, require_columns, cast_columns
from cnvlake.sources.schemas import CALLS
from cnvlake.sources.tables import Source, read_table, stored


class ValidationResult(NamedTuple):
    valid: DataFrame
    quarantine: DataFrame


def ingest_calls(spark: SparkSession, calls: Source, output: str) -> DataFrame:
    """Load raw call files into one typed table with variant IDs."""
    return stored(with_cnv_id(read_calls(spark, calls)), output)


def reconcile_deliveries(
    spark: SparkSession, deliveries: Source, output: str
) -> DataFrame:
    """Union call deliveries with mixed formats and schema drift, preserving all columns and original strings.

    `deliveries` is any mix of Parquet directories and text files. `<output>/calls.parquet` has the merged schema,
    with nulls for missing columns; an extra column that needs string type in any file is a string throughout. Rows
    with an unparseable position go to `<output>/quarantine.parquet`, with the raw values in `unreadable`. Fails if
    a file lacks a required column or if Parquet files have conflicting types. Returns the union of both tables.
    """
    calls = read_deliveries(spark, deliveries)
    is_parsed = f"size({PARSE_ERRORS_COLUMN}) = 0"
    parsed, quarantined = run_concurrently(
        spark,
        partial(
            stored,
            calls.where(is_parsed).drop(PARSE_ERRORS_COLUMN),
            f"{output}/calls.parquet",
        ),
        partial(
            stored, calls.where(f"NOT {is_parsed}"), f"{output}/quarantine.parquet"
        ),
    )
    return parsed.selectExpr(
        "*", f"CAST(array() AS array<string>) AS {PARSE_ERRORS_COLUMN}"
    ).union(quarantined)


def validate_calls(
    spark: SparkSession, calls: Source, output: str, quarantine: str
) -> ValidationResult:
    """Split calls into a valid table and a quarantine table that lists each row's failed validation rules."""
    calls = read_calls(spark, calls, parse_once=True)
    writes = partial(stored, valid_calls(calls), output), partial(
        stored, rejected_calls(calls), quarantine
    )
    return ValidationResult(*run_concurrently(spark, *writes))


def export_variants(
    spark: SparkSession, calls: Source, output: str, build: str | None = None
) -> DataFrame:
    """Write each build's distinct intervals, sorted and headerless, for an external annotator.

    Files are written to `<output>/<build>.tsv`. `build` is required if the calls have no `genome_version` column.
    """
    calls = require_columns(
        read_calls(spark, calls), [] if build else ["genome_version"], "The call table"
    )

    def export_build(name: str) -> DataFrame:
        variants = stored(
            annotator_input(filter_by_build(calls, name)),
            f"{output}/{name}.tsv",
            header=False,
        )
        return variants.selectExpr(f"{literal(name)} AS genome_version", "*")

    exports = (partial(export_build, name) for name in ([build] if build else BUILDS))
    return reduce(DataFrame.union, run_concurrently(spark, *exports))


def ingest_effects(spark: SparkSession, effects: Source, output: str) -> DataFrame:
    """Convert an external annotator's text report to a table, replacing missing-value placeholders with nulls."""
    return stored(read_effects(spark, effects), output)


def publish_database(spark: SparkSession, table: Source, output: str) -> DataFrame:
    """Export a call database, gene database or call-gene table with the published column names, such as `SampleID`."""
    return stored(with_published_headers(read_call_genes(spark, table)), output)


def convert_table(
    spark: SparkSession, table: Source, output: str, codec: str = "zstd"
) -> DataFrame:
    """Convert a table to the format given by the output's file extension.

    For text input, call database columns are cast to their schema types; other columns remain strings.
    """
    df = read_table(spark, table)
    overlap_types = {
        name.lower(): "double"
        for name in df.columns
        if name.lower().endswith("_overlap")
    }
    return stored(cast_columns(df, CALLS | overlap_types), output, codec=codec)
