"""Map the headers and raw values of input files to the library's column names and types."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cnvlake.functions.sql import literal, quoted
from cnvlake.session import checkpoint
from cnvlake.sources.files import FILE_COUNT_THRESHOLD, Location
from cnvlake.sources.parquet import (
    partition_columns,
    read_tree,
    require_consistent_types,
    require_in_every_file,
)
from cnvlake.sources.tables import (
    QUOTED_CSV,
    UNQUOTED_TSV,
    Source,
    detect_format,
    require_existing_paths,
)

PARSE_ERRORS_COLUMN = "unreadable"
# Holds lines whose field count differs from the header. Spark only detects these when it reads all columns.
CORRUPT_RECORD_COLUMN = "_ragged_line"
_MAX_OPEN_FILES = 16


class SourcePart(NamedTuple):
    """Rows that share a source format and schema. If `is_text` is true, the values are still raw strings."""

    origin: str
    rows: DataFrame
    is_text: bool


def overlong_line_expr(n_columns: int) -> str:
    """Return SQL for the corrupt record if it has non-empty extra fields that Spark would drop, or null otherwise."""
    return rf"if({CORRUPT_RECORD_COLUMN} RLIKE r'^([^\t]*\t){{{n_columns}}}\t*[^\t]', {CORRUPT_RECORD_COLUMN}, NULL)"


def read_tsv_by_header(
    spark: SparkSession,
    source: str | Sequence[str],
    preamble: str | None = None,
    strict: bool = False,
) -> list[tuple[str, DataFrame]]:
    """Read TSV files as string columns, using each file's own header.

    Returns a (representative path, DataFrame) pair for each distinct header. `preamble` is the prefix of
    the comment lines before the header; the header itself starts with the first character of that prefix.
    With `strict`, a job that reads all columns fails on any line with non-empty fields beyond the last column.
    """
    paths = require_existing_paths(spark, source)
    listings = [
        Location(spark, path).few_data_files()
        for path in paths[: FILE_COUNT_THRESHOLD + 1]
    ]
    if len(paths) > FILE_COUNT_THRESHOLD or None in listings:
        paths_by_header = _group_by_header_distributed(spark, paths, preamble)
    else:
        paths_by_header = _group_by_header_on_driver(
            spark, [file for listing in listings for file, _, _ in listing], preamble
        )
    if not paths_by_header:
        raise ValueError(f"No file with a header line in {source}")

    tables = []
    for header, paths in paths_by_header.items():
        column_names = header.split("\t") + ([CORRUPT_RECORD_COLUMN] if strict else [])
        reader = spark.read.schema(
            StructType([StructField(name, StringType()) for name in column_names])
        )
        reader = reader.options(
            **UNQUOTED_TSV,
            recursiveFileLookup=True,
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        )
        comment_char = preamble[0] if preamble else None
        is_header_commented = comment_char is not None and header.startswith(
            comment_char
        )
        raw_df = reader.csv(paths, header=not is_header_commented, comment=comment_char)
        tables.append((paths[0], _fail_on_overlong_lines(raw_df) if strict else raw_df))
    return tables


def _fail_on_overlong_lines(raw_df: DataFrame) -> DataFrame:
    *leading_columns, last_column, _ = map(quoted, raw_df.columns)
    overlong_line = overlong_line_expr(len(leading_columns) + 1)
    error_message = f"concat(_metadata.file_path, ' has a line with more cells than headings: ', {overlong_line})"
    return raw_df.selectExpr(
        *leading_columns,
        f"if({overlong_line} IS NULL, {last_column}, raise_error({error_message})) AS {last_column}",
    )


def _group_by_header_on_driver(
    spark: SparkSession, files: list[str], preamble: str | None
) -> dict[str, list[str]]:
    """Group files by header line, reading the headers on the driver."""
    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        headers = pool.map(
            lambda file: Location(spark, file).first_line(skip=preamble), files
        )
    paths_by_header = defaultdict(list)
    for file, header in zip(files, headers):
        if header:
            paths_by_header[header].append(file)
    return paths_by_header


def _group_by_header_distributed(
    spark: SparkSession, paths: list[str], preamble: str | None
) -> dict[str, list[str]]:
    """Group files by header line, using a Spark job that reads each file's first split.

    File names are collected to the driver only if the headers differ.
    """
    lines_df = spark.read.text(paths, recursiveFileLookup=True).where(
        "_metadata.file_block_start = 0"
    )
    lines_df = lines_df.selectExpr(
        "_metadata.file_path AS file",
        "trim(LEADING '\N{BYTE ORDER MARK}' FROM value) AS line",
    )
    headers_df = checkpoint(
        lines_df.where(
            "line != ''"
            + (f" AND NOT startswith(line, {literal(preamble)})" if preamble else "")
        )
        .selectExpr("*", "monotonically_increasing_id() AS position")
        .groupBy("file")
        .agg(F.min_by("line", "position").alias("header"))
    )
    distinct_headers = headers_df.select("header").distinct().take(2)
    if len(distinct_headers) < 2:
        return {row.header: paths for row in distinct_headers}
    grouped_df = (
        headers_df.groupBy("header")
        .agg(F.expr("sort_array(collect_list(file)) AS files"))
        .orderBy("files")
    )
    return {header: list(map(unquote, files)) for header, files in grouped_df.collect()}


def read_parts(
    spark: SparkSession,
    source: Source,
    headings: Mapping[str, str],
    required: Iterable[str],
    what: str,
    preamble: str | None = None,
    strict: bool = False,
) -> list[SourcePart]:
    """Read any mix of Parquet directories and text files with standardized column names, as one part per layout.

    Every file must have the `required` columns. For `preamble` and `strict`, see `read_tsv_by_header`.
    """
    if isinstance(source, DataFrame):
        return [
            SourcePart(
                what,
                require_columns(
                    standardize_column_names(source, headings), required, what
                ),
                False,
            )
        ]
    path_groups, parts = defaultdict(list), []
    for path in require_existing_paths(spark, source):
        file_format = detect_format(spark, path)
        read_separately = (
            file_format == "csv"
            or file_format == "parquet"
            and bool(partition_columns(spark, path))
        )
        path_groups[file_format, read_separately and path].append(path)
    for (file_format, _), paths in path_groups.items():
        if file_format == "tsv":
            parts += [
                SourcePart(*table, True)
                for table in read_tsv_by_header(spark, paths, preamble, strict)
            ]
        elif file_format == "csv":
            raw_df = spark.read.options(**QUOTED_CSV).csv(
                paths, header=True, enforceSchema=False
            )
            parts.append(SourcePart(paths[0], raw_df, True))
        else:
            parts.append(SourcePart(paths[0], read_tree(spark, paths), False))
            require_in_every_file(
                parts[-1].rows,
                paths,
                {name: headings.get(name, name) for name in required},
            )
    return [
        part._replace(
            rows=require_columns(
                standardize_column_names(part.rows, headings), required, part.origin
            )
        )
        for part in parts
    ]


def read_with_headers(
    spark: SparkSession,
    source: Source,
    headings: Mapping[str, str],
    required: Iterable[str],
    what: str,
    preamble: str | None = None,
) -> DataFrame:
    """Read a source with `read_parts` and union the parts, which must be all text or all typed."""
    parts = read_parts(spark, source, headings, required, what, preamble)
    if len({part.is_text for part in parts}) != 1:
        raise ValueError(f"{what} must be either text or Parquet, got {source}")
    require_consistent_types((part.rows.schema for part in parts), what)
    return union_by_name(part.rows for part in parts)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def standardize_column_names(df: DataFrame, headings: Mapping[str, str]) -> DataFrame:
    """Rename columns to the keys of `headings`, matching either the key or its header case-insensitively.

    If some files use the key and others use the header, the merged schema has both columns. These are
    coalesced into one, and conflicting values fail the job.
    """
    fields_by_name = {field.name.lower(): field for field in df.schema}
    for name, header in headings.items():
        if (
            name.lower() != header.lower()
            and {name.lower(), header.lower()} <= fields_by_name.keys()
        ):
            standard_field, header_field = (
                fields_by_name[name.lower()],
                fields_by_name[header.lower()],
            )
            require_consistent_types(
                (
                    StructType().add(name, field.dataType)
                    for field in (standard_field, header_field)
                ),
                "The table",
            )
            quoted_names = quoted(standard_field.name), quoted(header_field.name)
            error_message = literal(
                f"The columns {standard_field.name} and {header_field.name} contradict each other"
            )
            coalesce_expr = f"if({' != '.join(quoted_names)}, raise_error({error_message}), coalesce({', '.join(quoted_names)}))"
            df = df.withColumn(standard_field.name, F.expr(coalesce_expr)).drop(
                header_field.name
            )
    rename_mapping = {
        alias.lower(): name
        for name, header in headings.items()
        for alias in (name, header)
    }
    new_names = [rename_mapping.get(name.lower(), name) for name in df.columns]
    return df if new_names == df.columns else df.toDF(*new_names)


def require_columns(df: DataFrame, column_names: Iterable[str], what: str) -> DataFrame:
    """Return `df` unchanged, or raise a ValueError listing any missing columns."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in column_names if name.lower() not in existing_columns
    ]
    if missing_columns:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing_columns)}")
    return df


def cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to `target_types`, which is keyed by lowercase column name.

    `NA` becomes null. Any other unparseable value fails the job instead of silently becoming null.
    """

    def build_cast_expr(field: StructField) -> str:
        name = quoted(field.name)
        data_type = target_types.get(field.name.lower(), "string")
        if data_type == "string" or not isinstance(field.dataType, StringType):
            return name
        if data_type == "array<string>":
            return f"split({name}, ',') AS {name}"
        error_message = f"concat({literal(f'Column {field.name} must be {data_type} but holds ')}, {name})"
        fallback_expr = f"if({name} != 'NA', raise_error({error_message}), NULL)"
        return f"coalesce(try_cast({name} AS {data_type}), {fallback_expr}) AS {name}"

    return df.selectExpr(*map(build_cast_expr, df.schema))


def try_cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast like `cast_columns`, but set unparseable values to null and record them in `unreadable` as `name=text`."""
    if PARSE_ERRORS_COLUMN in map(str.lower, df.columns):
        raise ValueError(
            f"The column name {PARSE_ERRORS_COLUMN} is reserved for the cells that cannot be read"
        )
    string_columns = {
        name.lower(): name for name, data_type in df.dtypes if data_type == "string"
    }
    cast_exprs = {
        string_columns[name]: f"try_cast({quoted(name)} AS {data_type})"
        for name, data_type in target_types.items()
        if name in string_columns and data_type != "string"
    }
    error_exprs = (
        f"if({cast_expr} IS NULL, concat({literal(f'{name}=')}, nullif({quoted(name)}, 'NA')), NULL)"
        for name, cast_expr in cast_exprs.items()
    )
    flagged_df = df.selectExpr(
        "*",
        f"array_compact(array({', '.join([*error_exprs, 'string(NULL)'])})) AS {PARSE_ERRORS_COLUMN}",
    )
    return flagged_df.withColumns(
        {name: F.expr(cast_expr) for name, cast_expr in cast_exprs.items()}
    )
