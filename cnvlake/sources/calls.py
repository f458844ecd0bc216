"""Readers for call files: TSV with a header row, five core columns and optional extra columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cnvlake.functions.intervals import POSITIONS
from cnvlake.functions.sql import quoted
from cnvlake.session import checkpoint
from cnvlake.sources.cells import checkpoint_typed, with_common_types
from cnvlake.sources.headings import (
    PARSE_ERRORS_COLUMN,
    SourcePart,
    read_parts,
    union_by_name,
    try_cast_columns,
)
from cnvlake.sources.parquet import require_consistent_types
from cnvlake.sources.schemas import CALL_CORE, CALLS
from cnvlake.sources.tables import Source

CALL_HEADERS = {
    "sample_id": "SampleID",
    "chrom": "Chr",
    "start_pos": "Start",
    "end_pos": "End",
    "cnv_type": "Type",
}
BUILD_HEADER = {"genome_version": "GenomeVersion"}
_BATCH_SCHEMA = {"batch_id": CALLS["batch_id"]}


def read_calls(
    spark: SparkSession, source: Source, parse_once: bool = False
) -> DataFrame:
    """Read calls from plain or gzipped text files, tables, or both, without dropping or repairing rows.

    Files may differ in column order, header case and extra columns; see `cells.with_common_types`.
    With `parse_once`, text input is checkpointed to shared storage for jobs that read it repeatedly.
    An extra tab shifts the fields after it, so a job that reads all columns fails on a line with data
    beyond the last header column.
    """
    parts = _read_call_parts(spark, source)
    if parse_once and (text_parts := [part for part in parts if part.is_text]):
        raw_df = union_by_name(part.rows for part in text_parts)
        table_parts = [part for part in parts if not part.is_text]
        # A table source may widen a column to string, in which case the raw text values are needed.
        parts = [
            text_parts[0]._replace(
                rows=checkpoint(raw_df) if table_parts else checkpoint_typed(raw_df)
            ),
            *table_parts,
        ]
    return union_by_name(with_common_types(parts, CALL_CORE))


def read_incremental_calls(
    spark: SparkSession, source: Source, existing_dfs: Sequence[DataFrame] = ()
) -> DataFrame:
    """Read calls for an incremental load, like `read_calls`, reconciling column types with `existing_dfs`.

    Extra columns keep their raw text, since a later load may show that a numeric-looking column holds strings.
    """
    existing_parts = (
        SourcePart("The stored calls", df.drop(*CALL_CORE), is_text=False)
        for df in existing_dfs
    )
    parts = _read_call_parts(spark, source)
    return union_by_name(
        with_common_types(
            [*parts, *existing_parts], CALL_CORE | _BATCH_SCHEMA, keep_spelling=True
        )[: len(parts)]
    )


def read_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Read calls for archiving, like `read_calls`, preserving the raw text of extra columns.

    Column order is independent of file order: known columns first, then the others sorted by name, then
    `unreadable`, which lists the positions that failed to parse as `name=text`.
    """
    position_types = {name: CALL_CORE[name] for name in POSITIONS}
    parts = [
        part._replace(rows=try_cast_columns(part.rows, position_types))
        for part in _read_call_parts(spark, source)
    ]
    calls = union_by_name(
        with_common_types(
            parts,
            CALL_CORE | {PARSE_ERRORS_COLUMN: "array<string>"},
            keep_spelling=True,
        )
    )
    column_order = {name: index for index, name in enumerate(CALLS)} | {
        PARSE_ERRORS_COLUMN: len(CALLS) + 1
    }
    ordered_cols = sorted(
        calls.columns,
        key=lambda name: (column_order.get(name.lower(), len(CALLS)), name.lower()),
    )
    return calls.selectExpr(*map(quoted, ordered_cols))


def _read_call_parts(spark: SparkSession, source: Source) -> list[SourcePart]:
    parts = read_parts(
        spark,
        source,
        CALL_HEADERS | BUILD_HEADER,
        CALL_CORE,
        "The call table",
        strict=True,
    )
    require_consistent_types(
        (part.rows.schema for part in parts if not part.is_text), "The call table"
    )
    return parts
